"""Stored shipment details answer for any facility or truck and read few files for it."""

from __future__ import annotations

from pyspark.sql import functions as F

from haulstar.plans import drill_through, reports
from haulstar.plans.warehouse import Warehouse


def test_stored_details_equal_the_report_and_read_few_files(spark, sf001, tmp_path):
    wh, path = Warehouse(spark, sf001), str(tmp_path / "details")
    drill_through.store_details(wh.shipment_rows, wh.facilities, path, files=16)
    drill_through.store_details(wh.shipment_rows, wh.facilities, path, files=16)  # replaces, not adds
    every = reports.trip_details(wh.shipment_rows, wh.facilities)
    truck = every.where("truck_id <> 'UNKNOWN_TRUCK'").select("truck_id").first().truck_id
    name = every.where("facility_name IS NOT NULL").select("facility_name").first().facility_name
    for asked in ({"truck_id": truck}, {"facility_name": name}, {"truck_id": truck, "facility_name": name}, {"truck_id": "none"}, {}):
        stored = drill_through.details(spark, path, **asked)
        expected = reports.trip_details(wh.shipment_rows, wh.facilities, **asked)
        assert sorted(map(str, stored.select(*expected.columns).collect())) == sorted(map(str, expected.collect()))
    files = drill_through.details(spark, path, truck_id=truck).select("_metadata.file_path").distinct().count()
    share = every.where(F.col("truck_id") == truck).count() / every.count()  # few trucks drive in the sample
    assert files <= 2 + 16 * share < 16 and "PushedFilters: [IsNotNull(truck_id), EqualTo(truck_id" in (
        drill_through.details(spark, path, truck_id=truck)._jdf.queryExecution().executedPlan().toString())


def test_no_shipments_give_no_rows(spark, sf001, tmp_path):
    wh, path = Warehouse(spark, sf001), str(tmp_path / "details")
    drill_through.store_details(wh.shipment_rows.limit(0), wh.facilities, path)
    assert drill_through.worst_facility_details(spark, path, wh.facilities).count() == 0
