"""Report operators on the sample: slices, grains and row-level filters agree with plain aggregates."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from haulstar.plans import reports
from haulstar.plans.warehouse import Warehouse


@pytest.fixture(scope="module")
def wh(spark, sf001):
    return Warehouse(spark, sf001)


def test_slice_by_dimension_attribute_with_a_slicer(wh):
    ships = wh.shipment_rows
    sliced = reports.slice_measures(ships, {"route": wh.route_rows, "date": wh.dim_date},
                                    ["origin_state", "quarter"], where=F.col("year") == 2023)
    got = {(r.origin_state, r.quarter): (r.total_trips, r.total_revenue) for r in sliced.collect()}
    expected = (ships.join(wh.route_rows.select("route_id", "origin_state"), "route_id", "left")
                .filter(F.year("load_date") == 2023)
                .groupBy("origin_state", F.quarter("load_date").alias("quarter"))
                .agg(F.count(F.lit(1)).alias("n"), F.sum("revenue").alias("rev")))
    want = {(r.origin_state, r.quarter): (r.n, r.rev) for r in expected.collect()}
    assert set(got) == set(want)
    for key, (trips, revenue) in want.items():
        assert got[key][0] == trips and got[key][1] == pytest.approx(revenue)


def test_volume_grains_add_up(wh):
    ships = wh.shipment_rows
    by_month = reports.volume_vs_sla(ships, "month").collect()
    by_quarter = reports.volume_vs_sla(ships, "quarter").collect()
    by_year = {r.year: r.total_trips for r in reports.volume_vs_sla(ships, "year").collect()}
    for year, trips in by_year.items():
        assert sum(r.total_trips for r in by_month if r.year == year) == trips
        assert sum(r.total_trips for r in by_quarter if r.year == year) == trips
    with pytest.raises(ValueError):
        reports.volume_vs_sla(ships, "week")


def test_entitlements_keep_only_a_managers_facilities(spark, wh):
    # Made-up entitlements for the test: one manager sees two facilities.
    entitlements = spark.createDataFrame(
        [("FAC00001", "East", "manager.one@example.com"), ("FAC00007", "East", "manager.one@example.com"),
         ("FAC00002", "West", "manager.two@example.com")],
        "facility_id string, region string, manager_email string")
    kept = reports.restrict_to_entitlements(wh.shipment_rows, entitlements, user="manager.one@example.com")
    assert {r.facility_id for r in kept.select("facility_id").distinct().collect()} <= {"FAC00001", "FAC00007"}
    expected = wh.shipment_rows.filter(F.col("facility_id").isin("FAC00001", "FAC00007")).count()
    assert kept.count() == expected > 0


def test_drill_through_filters(wh):
    everything = reports.trip_details(wh.shipment_rows, wh.facilities)
    one_truck = reports.trip_details(wh.shipment_rows, wh.facilities, truck_id="TRK00000001")
    assert one_truck.count() == everything.filter(F.col("truck_id") == "TRK00000001").count() > 0
    name = wh.facilities.filter(F.col("facility_id") == "FAC00007").first().facility_name
    at_hub = reports.trip_details(wh.shipment_rows, wh.facilities, facility_name=name)
    assert at_hub.count() == everything.filter(F.col("facility_name") == name).count() > 0
