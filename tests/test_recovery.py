"""Lost drivers and stray receipts on hand-made rows, and the dashboard restated with them (rows are made up for the tests)."""

from __future__ import annotations

import os
import shutil

import pytest

from haulstar import runs
from haulstar.oracles import oracle_queries
from haulstar.plans import dimensions, recovery, reports
from haulstar.plans.cleaning_jobs import clean_fuel_purchases, clean_trips
from haulstar.plans.warehouse import MART_TABLES, Warehouse
from tests.builders import table
from tests.compare import diff_rows, duckdb_with_sources


def _trips(spark, *rows):
    names = ("trip_id", "truck_id", "driver_id", "dispatch_date")
    return clean_trips(table(spark, "trips", [dict(zip(names, row)) for row in rows]))


def _receipts(spark, *rows):
    names = ("fuel_purchase_id", "trip_id", "truck_id", "driver_id", "purchase_date", "fuel_card_number")
    return clean_fuel_purchases(table(spark, "fuel_purchases", [dict(zip(names, row)) | {"total_cost": 10.0} for row in rows]))


def test_trip_of_a_stray_receipt(spark):
    ran = _trips(spark, ("A", "T1", "D1", "2022-01-01"), ("A", "T1", "D1", "2022-01-01"), ("B", "T1", None, "2022-01-03"),
                 ("C", "T1", "D2", "2022-01-03"), ("D", None, "D1", "2022-01-02"), ("E", None, None, "2022-01-03"), ("F", "T1", "D1", None))
    noon = "2022-01-03 12:00:00"
    receipts = _receipts(
        spark, ("both", None, "T1", "D1", noon), ("truck", "gone", "T1", None, noon), ("driver", None, None, "D1", noon),
        ("neither", None, None, None, noon), ("early", None, "T1", "D1", "2021-12-31 23:59:59"), ("undated", None, "T1", "D1", None),
        ("known", "A", "T1", "D1", noon), ("both", None, "T1", "D1", noon))
    found = {r.fuel_purchase_id: (r.matched_trip_id, r.fitting_trips, r.total_cost)
             for r in recovery.assign_stray_fuel(receipts, ran).collect()}
    assert found == {"both": ("A", 3, 10.0), "truck": ("B", 3, 10.0), "driver": ("D", 2, 10.0), "neither": (None, 0, 10.0),
                     "early": (None, 0, 10.0), "undated": (None, 0, 10.0)}


def test_driver_of_a_trip_without_one(spark):
    ran = _trips(spark, ("A", "T1", None, None), ("A", "T1", None, None), ("B", "T1", None, None), ("C", "T1", None, None), ("D", "T1", "D9", None))
    receipts = _receipts(
        spark, ("1", "A", None, "D2", None, "c1"), ("2", "A", None, None, None, "c2"), ("3", "A", None, None, None, "c2"),
        ("3", "A", None, None, None, "c2"), ("4", "D", None, "D1", None, "c2"), ("5", "B", None, None, None, ""), ("6", "D", None, "D7", None, ""))
    found = {r.trip_id: tuple(r)[1:] for r in recovery.recover_missing_drivers(ran, receipts).collect()}
    assert found == {"A": ("D1", 2, 1), "B": (None, 0, 0), "C": (None, 0, 0)}


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_restated_dashboard(spark, data_dir, sample, tmp_path):
    """The second value of each number is that of a dashboard over raw tables that hold the restored IDs."""
    folder = os.path.join(data_dir, sample)
    duck, statements = duckdb_with_sources(folder), oracle_queries()
    for name in os.listdir(folder):
        if name not in ("trips.parquet", "fuel_purchases.parquet"):
            shutil.copyfile(os.path.join(folder, name), tmp_path / name)
    for name, job, key, lost, restored in (
            ("trips", "recover_missing_drivers", "trip_id", "driver_id", "recovered_driver_id"),
            ("fuel_purchases", "assign_stray_fuel", "fuel_purchase_id", "trip_id", "matched_trip_id")):
        duck.execute(f"COPY (SELECT r.* REPLACE (coalesce(f.{restored}, r.{lost}) AS {lost}) FROM {name} r LEFT JOIN ({statements[job]}) f "
                     f"ON f.{key} = r.{key}) TO '{tmp_path}/{name}.parquet'")

    runs.restate_dashboard(spark, folder)
    rows = runs.restate_dashboard(spark, folder).collect()
    assert len({r[:3] for r in rows}) == len(rows)
    for side, source in (("value_before", folder), ("value_after", str(tmp_path))):
        expected = {tuple(r)[:3]: r.value for r in runs.refresh_dashboard(spark, source).collect()}
        found = {tuple(r)[:3]: r[side] for r in rows}
        assert expected.keys() <= found.keys() and all(found[k] is None for k in found.keys() - expected.keys())
        assert not diff_rows([(*k, found[k]) for k in expected], [(*k, v) for k, v in expected.items()])
    steady = [r for r in rows if r.visual in ("executive_kpis", "facility_performance", "trend_summary")
              and r.measure in ("total_revenue", "sla_compliance", "shipments", "shipment_count")]
    assert steady and not diff_rows([(r.row_key, r.value_before) for r in steady], [(r.row_key, r.value_after) for r in steady])
    assert any(r.value_before != r.value_after for r in rows if r.visual == "driver_ranking")


def test_what_repairs_leave_alone_is_built_once(spark, data_dir, tmp_path, monkeypatch):
    built = []
    for module, name in ((dimensions, "dim_driver"), (dimensions, "dim_truck"), (dimensions, "dim_customer"),
                         *((reports, name) for name in recovery.STEADY_VISUALS)):
        build = getattr(module, name)
        monkeypatch.setattr(module, name, lambda *args, name=name, build=build: built.append(name) or build(*args))
    recovery.restate_dashboard(Warehouse(spark, os.path.join(data_dir, "sf0.001")), str(tmp_path))
    assert sorted(built) == sorted(["dim_customer", "dim_driver", "dim_truck", *recovery.STEADY_VISUALS])
    for name in recovery.STEADY_VISUALS:
        before, after = (spark.read.parquet(f"{tmp_path}/{side}_numbers/{name}") for side in ("before", "after"))
        assert before.count() == after.count() > 0 and before.exceptAll(after).isEmpty()
    for name in MART_TABLES:
        before, after = (spark.read.parquet(f"{tmp_path}/{side}/{name}") for side in ("before", "after"))
        assert before.count() == after.count()
        if name not in recovery.REPAIRED_MARTS:
            assert before.exceptAll(after).isEmpty()
