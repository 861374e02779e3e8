"""Tables of the catalog: the three ways to load over an existing one, and joins without a shuffle."""

from __future__ import annotations

import pytest

from haulstar import runs
from haulstar.plans import cleaning_jobs
from haulstar.sources.catalog import TableExists, load_table
from haulstar.sources.tables import Sources


def _rows(spark, name):
    return sorted(map(tuple, spark.table(f"loading.{name}").collect()), key=str)


def test_replace_append_and_fail(spark):
    first, more = (spark.createDataFrame(rows, "k int, v string") for rows in ([(1, "a"), (1, "a"), (None, None)], [(2, "b")]))
    for mode in ("append", "fail", "replace"):  # each creates a table that is not there
        load_table(first, f"by_{mode}", "loading", mode)
        assert len(_rows(spark, f"by_{mode}")) == 3
    load_table(more.select("v", "k"), "by_append", "loading", "append")
    assert _rows(spark, "by_append") == [(1, "a"), (1, "a"), (2, "b"), (None, None)]
    with pytest.raises(TableExists):
        load_table(more, "by_fail", "loading", "fail")
    assert len(_rows(spark, "by_fail")) == 3
    load_table(more.withColumnRenamed("v", "w"), "by_replace", "loading", "replace")
    assert spark.table("loading.by_replace").columns == ["k", "w"] and _rows(spark, "by_replace") == [(2, "b")]
    load_table(spark.table("loading.by_append").where("k = 1"), "by_append", "loading", "replace")  # from itself
    assert _rows(spark, "by_append") == [(1, "a"), (1, "a")]
    with pytest.raises(ValueError):
        load_table(more.withColumnRenamed("v", "w"), "by_append", "loading", "append")
    with pytest.raises(ValueError):
        load_table(more, "by_append", "loading", "merge")


def test_a_failed_load_keeps_the_old_rows(spark):
    load_table(spark.range(3), "kept", "loading")
    with pytest.raises(Exception, match="no such row"):
        load_table(spark.range(5).selectExpr("if(id = 4, raise_error('no such row'), id) AS id"), "kept", "loading")
    assert spark.table("loading.kept").count() == 3


def test_staging_schema_joins_by_trip_without_a_shuffle(spark, odd):
    for _ in range(2):
        found = {r.table_name: r.stored_rows for r in runs.load_staging_schema(spark, odd).collect()}
    sources = Sources(spark, odd)
    expected = {name: sources.table(name).count() for name in found}
    expected["maintenance_records"] = cleaning_jobs.clean_maintenance_records(sources.maintenance_records)[0].count()
    assert found == expected and len(found) == 14
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        joined = spark.table("staging.trips")
        for name in ("delivery_events", "fuel_purchases", "safety_incidents"):
            joined = joined.join(spark.table(f"staging.{name}").groupBy("trip_id").count().withColumnRenamed("count", name), "trip_id", "left")
        assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
        # Joining the loads moves only the trips' side.
        assert joined.join(spark.table("staging.loads"), "load_id")._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
