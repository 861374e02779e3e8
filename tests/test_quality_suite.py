"""The whole quality suite on the odd sample, against counts computed independently in DuckDB."""

from __future__ import annotations

import pytest

from haulstar.oracles import reference_sql
from haulstar.plans import quality
from haulstar.plans.warehouse import Warehouse
from haulstar.sources.schemas import SOURCE_KEYS
from tests.compare import duckdb_with_sources


@pytest.fixture(scope="module")
def suite(spark, odd):
    return {r.check_name: r for r in quality.quality_suite(Warehouse(spark, odd)).collect()}


def test_every_check_reports_once(suite):
    assert len(suite) == 121
    assert all(r.failures >= 0 for r in suite.values())


def test_source_keys_match_duckdb(suite, odd):
    duck = duckdb_with_sources(odd)
    for table, key in SOURCE_KEYS.items():
        repeated, missing = duck.execute(
            f"SELECT coalesce(sum(n) FILTER (WHERE k IS NOT NULL AND n > 1), 0), "
            f"coalesce(sum(n) FILTER (WHERE k IS NULL), 0) "
            f"FROM (SELECT {key} AS k, count(*) AS n FROM {table} GROUP BY 1)").fetchone()
        assert suite[f"source_unique_{table}_{key}"].failures == repeated
        assert suite[f"source_not_null_{table}_{key}"].failures == missing


def test_relationships_match_duckdb(suite, odd):
    duck = duckdb_with_sources(odd)
    orphans = dict(duck.execute(
        f"SELECT relationship, sum(orphan_rows) FROM ({reference_sql('check_relationships')}) "
        f"GROUP BY relationship").fetchall())
    for name, row in suite.items():
        if row.check_type == "relationships":
            relationship = name.removeprefix("relationships_")
            assert row.failures == orphans.get(relationship, 0), relationship


def test_counts_taken_at_writing_equal_those_of_a_pass(spark, odd, suite, tmp_path):
    stored = Warehouse(spark, odd).store(str(tmp_path / "marts"), quality.counts_while_written)
    assert {r.check_name: r.failures for r in quality.quality_suite(stored).collect()} == {name: r.failures for name, r in suite.items()}


def test_row_rules_count_the_rows_that_they_list(spark, odd, suite):
    warehouse = Warehouse(spark, odd)
    for name in quality.ROW_RULES:
        assert suite[name].failures == getattr(quality, name)(warehouse).count()


def test_repeated_driver_months_are_found(spark, odd, tmp_path):
    stored = Warehouse(spark, odd).store(str(tmp_path / "marts"))
    months = stored.fact_driver_monthly_snapshot
    first = months.where("driver_sk IS NOT NULL").limit(1)
    before = quality.check_driver_month_grain(stored).count()
    clean = months.dropDuplicates(["month_sk", "driver_sk"]).cache()
    stored.fact_driver_monthly_snapshot = clean
    assert quality.check_driver_month_grain(stored).count() == 0 <= before
    key = first.select("month_sk", "driver_sk").first()
    stored.fact_driver_monthly_snapshot = clean.union(first)
    assert [(r.month_sk, r.driver_sk, r.duplicate_count) for r in quality.check_driver_month_grain(stored).collect()] == [(*key, 2)]


def test_planted_faults_are_found(suite):
    # The odd sample repeats rows, so the shipment fact repeats trip IDs.
    assert suite["unique_fact_shipment_trip_id"].failures > 0
    assert suite["check_fuel_math"].failures > 0
    assert suite["check_positive_gallons"].failures > 0
    assert suite["check_ghost_members"].failures == 0
    assert suite["check_sla_flag"].failures == 0
    assert suite["not_null_dim_date_full_date"].failures == 0
