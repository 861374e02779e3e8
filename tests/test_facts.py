"""Shipment fact and its attribution columns on hand-built trips."""

from __future__ import annotations

import datetime as dt

import pytest

from haulstar.plans import cleaning_jobs, facts
from tests.builders import table

D = dt.date(2023, 3, 1)


def _load(i, **kw):
    row = dict(load_id=f"L{i}", customer_id="C1", route_id="R1", load_date=D, load_type="Dry Van",
               weight_lbs=1.0, pieces=1, revenue=1000.0, fuel_surcharge=100.0, accessorial_charges=0.0,
               load_status="Completed", booking_type="Spot")
    row.update(kw)
    return row


def _trip(i, **kw):
    row = dict(trip_id=f"T{i}", load_id=f"L{i}", driver_id="D1", truck_id="K1", trailer_id="X1",
               dispatch_date="2023-03-01", actual_distance_miles=100.0, actual_duration_hours=2.0,
               fuel_gallons_used=10.0, average_mpg=6.0, idle_time_hours=1.0, trip_status="Completed")
    row.update(kw)
    return row


def _arrival(i, scheduled, actual, **kw):
    row = dict(event_id=f"E{i}", load_id=f"L{i}", trip_id=f"T{i}", event_type="Arrival", facility_id="F1",
               scheduled_datetime=scheduled, actual_datetime=actual, detention_minutes=0.0,
               on_time_flag=True, location_city="C", location_state="S")
    row.update(kw)
    return row


@pytest.fixture(scope="module")
def shipments(spark):
    loads = table(spark, "loads", [_load(1), _load(2), _load(3), _load(4), _load(5),
                                   _load(6, route_id="NOPE"), _load(9)])
    trips = table(spark, "trips", [_trip(1), _trip(2), _trip(3), _trip(4), _trip(5, actual_distance_miles=0.0),
                                   _trip(6, driver_id=None), _trip(7)])
    events = table(spark, "delivery_events", [
        _arrival(1, "2023-03-01 10:00:00", "2023-03-01 11:59:00"),           # 119 minutes: on time
        _arrival(2, "2023-03-01 10:00:00", "2023-03-01 11:59:00.000001"),    # just late, no incident
        _arrival(3, "2023-03-01 10:00:00", "2023-03-01 14:00:00"),           # late with incidents
        _arrival(4, "2023-03-01 10:00:00", None),                            # no actual time
        _arrival(5, "2023-03-01 10:00:00", "2023-03-01 09:00:00", event_type="Delivery"),
    ])
    fuel = table(spark, "fuel_purchases", [
        dict(fuel_purchase_id="P1", trip_id="T1", purchase_date="2023-03-01 08:00:00", total_cost=30.0),
        dict(fuel_purchase_id="P2", trip_id="T1", purchase_date="2023-03-01 09:00:00", total_cost=20.0),
    ])
    incidents = table(spark, "safety_incidents", [
        dict(incident_id="I1", trip_id="T1", vehicle_damage_cost=100.0, cargo_damage_cost=50.0, claim_amount=30.0,
             description="Minor incident involving traffic", incident_type="Collision"),
        dict(incident_id="I2", trip_id="T1", vehicle_damage_cost=100.0, cargo_damage_cost=0.0, claim_amount=None,
             description="Minor incident involving weather", incident_type="Slide"),
        dict(incident_id="I3", trip_id="T3", description="Severe incident involving weather", incident_type="A"),
        dict(incident_id="I4", trip_id="T3", description="Severe incident involving traffic", incident_type="B"),
        dict(incident_id="I5", trip_id="T3", description="Severe incident involving weather", incident_type="C"),
    ])
    routes = table(spark, "routes", [dict(route_id="R1", base_rate_per_mile=2.0)])
    util = table(spark, "truck_utilization_metrics", [
        dict(truck_id="K1", month=D, average_mpg=5.0), dict(truck_id="K1", month=D, average_mpg=None),
        dict(truck_id="K1", month=D, average_mpg=7.0)])
    rows = facts.shipments(loads, cleaning_jobs.clean_trips(trips), cleaning_jobs.clean_delivery_events(events),
                           cleaning_jobs.clean_fuel_purchases(fuel), cleaning_jobs.clean_safety_incidents(incidents),
                           routes, util)
    return {r.trip_id: r for r in rows.collect()}


def test_rows_per_matched_trip(shipments):
    # Load 9 has no trip and trip 7 has no load: neither appears.
    assert sorted(shipments) == ["T1", "T2", "T3", "T4", "T5", "T6"]


def test_trip_cost_counts_each_receipt_and_incident_once(shipments):
    t1 = shipments["T1"]
    # 100 miles x 2.0 + fuel 50 + safety (100 + 50 - 30); the NULL-claim incident adds nothing.
    assert t1.total_trip_cost == pytest.approx(370.0)
    assert t1.net_trip_margin == pytest.approx(1100.0 - 370.0)
    assert t1.total_billed_revenue == pytest.approx(1100.0)


def test_sla_boundaries_and_causes(shipments):
    assert (shipments["T1"].delay_duration_minutes, shipments["T1"].is_sla_breached,
            shipments["T1"].delay_cause) == (pytest.approx(119.0), 0, "No Delay")
    assert shipments["T2"].is_sla_breached == 1
    assert shipments["T2"].delay_cause == "Unknown / Unreported Delay"
    assert shipments["T3"].delay_cause == "Weather-Related"
    assert shipments["T3"].driver_efficiency_score == 0
    t4 = shipments["T4"]
    assert (t4.delay_duration_minutes, t4.is_sla_breached, t4.delay_cause, t4.is_telematics_drop) == (None, 0, None, 1)
    # Only the exact Arrival type counts: trip 5's Delivery scan leaves its arrival fields empty.
    assert shipments["T5"].facility_id is None and shipments["T5"].delay_duration_minutes is None


def test_ratios_at_zero_miles(shipments):
    t5 = shipments["T5"]
    assert (t5.runtime_efficiency_ratio, t5.trip_revenue_per_mile, t5.trip_cost_per_mile) == (None, None, None)
    assert shipments["T1"].runtime_efficiency_ratio == pytest.approx(2.0 / (100.0 / 50.0))


def test_unknown_route_and_missing_driver(shipments):
    assert shipments["T6"].total_trip_cost is None and shipments["T6"].net_trip_margin is None
    assert shipments["T6"].driver_id == "UNKNOWN_DRIVER"


def test_fuel_efficiency_against_truck_baseline(shipments):
    assert shipments["T1"].fuel_efficiency_divergence == pytest.approx(0.0)
