"""Whole-folder runs: the cleaning run's counts, schema checks and the plans Spark builds."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from haulstar import runs
from haulstar.plans import cleaning_jobs
from haulstar.sources.schemas import RAW_SCHEMAS
from haulstar.sources.tables import SchemaMismatch


def test_cleaning_run_accounts_for_every_row(spark, sf001, tmp_path):
    out = str(tmp_path / "clean")
    counts = {r.table_name: r for r in cleaning_jobs.clean_raw_folder(spark, sf001, out).collect()}
    assert set(counts) == set(RAW_SCHEMAS)
    for r in counts.values():
        assert r.rows_read == r.rows_written + r.rows_quarantined
    assert counts["maintenance_records"].rows_quarantined > 0
    assert all(r.rows_quarantined == 0 for name, r in counts.items() if name != "maintenance_records")
    quarantine = spark.read.parquet(f"{out}/maintenance_records_quarantine")
    assert quarantine.filter("total_cost >= 0 OR total_cost IS NULL").count() == 0
    # A rerun replaces the outputs instead of adding to them.
    again = {r.table_name: r.rows_written for r in cleaning_jobs.clean_raw_folder(spark, sf001, out).collect()}
    assert again == {name: r.rows_written for name, r in counts.items()}


def test_a_changed_source_fails_the_run(spark, sf001, tmp_path):
    folder = tmp_path / "raw"
    folder.mkdir()
    for name in RAW_SCHEMAS:
        os.symlink(os.path.join(sf001, f"{name}.parquet"), folder / f"{name}.parquet")
    os.unlink(folder / "routes.parquet")
    routes = pq.read_table(os.path.join(sf001, "routes.parquet"))
    # Made up for the test: the rate column renamed, as a changed export would deliver it.
    pq.write_table(routes.rename_columns(
        [("rate_per_mile" if c == "base_rate_per_mile" else c) for c in routes.column_names]),
        folder / "routes.parquet")
    with pytest.raises(SchemaMismatch):
        cleaning_jobs.clean_raw_folder(spark, str(folder), str(tmp_path / "out"))
    os.unlink(folder / "routes.parquet")
    pq.write_table(pa.table({"route_id": ["R1"]}), folder / "routes.parquet")
    with pytest.raises(SchemaMismatch):
        runs.fact_shipment(spark, str(folder))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PLANNED_JOBS = ["fact_shipment", "shipment_sla_attribution", "monthly_shipment_measures",
                "trend_summary", "cost_decomposition", "trip_details", "categorize_safety_text",
                "categorize_maintenance_text", "check_relationships", "measures_by_customer_type",
                "approx_distinct_trips_by_facility_month", "approx_delay_quantiles_by_route"]


@pytest.mark.parametrize("job", PLANNED_JOBS)
def test_plans_stay_in_the_jvm(spark, sf001, job):
    plan = _plan(getattr(runs, job)(spark, sf001))
    assert "PythonUDF" not in plan and "EvalPython" not in plan and "ArrowEval" not in plan


def test_shipment_plan_is_distributed_and_pruned(spark, sf001):
    from haulstar.plans.warehouse import Warehouse
    df = Warehouse(spark, sf001).fact_shipment
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
    events_scan = [line for line in plan.splitlines() if "delivery_events" in line and "ReadSchema" in line]
    assert events_scan and all("location_city" not in line for line in events_scan)
    assert all("EqualTo(event_type,Arrival)" in line for line in events_scan)


def test_csv_sources_clean_like_parquet(spark, odd, tmp_path):
    folder = tmp_path / "csv"
    folder.mkdir()
    for name in RAW_SCHEMAS:
        pq.read_table(os.path.join(odd, f"{name}.parquet")).to_pandas().to_csv(
            folder / f"{name}.csv", index=False)
    from_csv = {r.table_name: tuple(r) for r in
                cleaning_jobs.clean_raw_folder(spark, str(folder), str(tmp_path / "a")).collect()}
    from_parquet = {r.table_name: tuple(r) for r in
                    cleaning_jobs.clean_raw_folder(spark, odd, str(tmp_path / "b")).collect()}
    assert from_csv == from_parquet


def test_marts_are_queryable_by_name(spark, sf001):
    from haulstar.plans.warehouse import Warehouse
    Warehouse(spark, sf001).register_views(("dim_route", "fact_shipment"))
    row = spark.sql("SELECT count(*) AS n, count(DISTINCT r.route_sk) AS routes FROM fact_shipment f "
                    "JOIN dim_route r USING (route_id)").first()
    assert row.n > 0 and row.routes > 0
    staged = spark.sql("SELECT count(*) AS n, max(at_fault_flag) AS flag, "
                       "max(typeof(incident_date)) AS day FROM stg_safety_incidents").first()
    assert staged.n > 0 and staged.flag == 1 and staged.day == "date"
    assert spark.sql("SELECT count(*) FROM stg_trailers WHERE trailer_id = 'UNKNOWN_TRAILER'").first()[0] == 1


def test_build_warehouse_stores_marts_and_checks_them(spark, sf001):
    suite = {r.check_name: r.failures for r in runs.build_warehouse(spark, sf001).collect()}
    assert len(suite) == 121
    assert suite["check_ghost_members"] == 0 and suite["check_sla_flag"] == 0
    assert suite["unique_dim_driver_driver_sk"] == 0 and suite["not_null_dim_date_full_date"] == 0


def test_driver_month_snapshot_keys_every_supplied_row(spark, sf001):
    supplied = spark.read.parquet(f"{sf001}/driver_monthly_metrics.parquet")
    drivers = spark.read.parquet(f"{sf001}/drivers.parquet")
    snapshot = runs.fact_driver_monthly_snapshot(spark, sf001)
    assert snapshot.count() == supplied.count()
    # Only driver IDs without a master row lack a key.
    unknown = supplied.join(drivers, "driver_id", "left_anti").count()
    assert snapshot.where("driver_sk IS NULL").count() == unknown


def test_trailer_dimension_is_dense_and_holds_the_placeholder(spark, sf001):
    rows = runs.dim_trailer(spark, sf001).collect()
    assert sorted(r.trailer_sk for r in rows) == list(range(1, len(rows) + 1))
    assert "UNKNOWN_TRAILER" in {r.trailer_id for r in rows}
    assert len({r.trailer_id for r in rows}) == len(rows)


def test_flags_take_both_values(spark, data_dir):
    from pyspark.sql import functions as F
    from haulstar.plans.warehouse import Warehouse
    wh = Warehouse(spark, os.path.join(data_dir, "sf0.1"))
    ships = wh.shipment_rows.agg(*[F.collect_set(c).alias(c) for c in
                                   ("is_sla_breached", "is_telematics_drop")]).first()
    assert sorted(ships.is_sla_breached) == [0, 1] and sorted(ships.is_telematics_drop) == [0, 1]
    trucks = {r[0] for r in wh.truck_rows.select("is_underutilized_asset").distinct().collect()}
    drivers = {r[0] for r in wh.staged_drivers.select("is_active_driver").distinct().collect()}
    assert trucks == {0, 1} and drivers == {0, 1}


def test_concurrent_writes_store_every_table_and_raise_on_failure(spark, tmp_path):
    from haulstar.sources.tables import write_tables
    tables = {str(tmp_path / f"t{i}"): spark.range(i + 1) for i in range(5)}
    write_tables(tables, concurrency=3)
    assert [spark.read.parquet(path).count() for path in tables] == [1, 2, 3, 4, 5]
    blocker = tmp_path / "a-file"
    blocker.write_text("made up for the test: a file where a folder is expected")
    with pytest.raises(Exception):
        write_tables({str(tmp_path / "ok"): spark.range(1),
                      str(blocker / "table"): spark.range(1)}, mode="errorifexists", concurrency=2)
