"""Hand-worked cases of empty moves, double bookings and driver months (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import math

from haulstar.plans import trips
from haulstar.plans.cleaning_jobs import clean_delivery_events, clean_trips
from tests.builders import table


def _trips(spark, *rows):
    return clean_trips(table(spark, "trips", [
        {"trip_id": t, "load_id": f"L{t}", "truck_id": truck, "driver_id": driver, "actual_distance_miles": 100.0,
         "trip_status": "Completed"} for t, truck, driver in rows]))


def _scans(spark, *rows):
    made = []
    for trip, start, end, pickup, dropoff in rows:
        for kind, time, facility in (("Pickup", start, pickup), ("Delivery", end, dropoff)):
            made.append({"event_id": f"{trip}{kind}", "load_id": f"L{trip}", "trip_id": trip, "event_type": kind,
                         "facility_id": facility, "actual_datetime": time and f"2022-01-01 {time}:00"})
    return clean_delivery_events(table(spark, "delivery_events", made))


def test_clashes_and_shared_minutes(spark):
    # A runs 8-12; B 9-10 and C 9:30-11 lie inside it; D begins as A ends; E has no end.
    ran = _trips(spark, *[(t, "T1", None) for t in "ABCDE"], ("A", "T1", None))
    scans = _scans(spark, ("A", "08:00", "12:00", "F1", "F1"), ("B", "09:00", "10:00", "F1", "F1"),
                   ("C", "09:30", "11:00", "F1", "F1"), ("D", "12:00", "13:00", "F1", "F1"), ("E", "09:00", None, "F1", "F1"))
    found = {r.trip_id: (r.asset_type, r.clashing_trips, r.clash_minutes)
             for r in trips.double_booked_assets(ran, scans).collect()}
    assert found == {"A": ("truck", 2, 120.0), "B": ("truck", 2, 60.0), "C": ("truck", 2, 90.0)}


def test_trucks_and_drivers_clash_apart(spark):
    # A and B start together and share truck and driver; C, listed twice, has the same driver only and starts as both end.
    # D lacks both IDs, and E ends as it starts.
    ran = _trips(spark, ("A", "X", "X"), ("B", "X", "X"), ("C", "Y", "X"), ("C", "Y", "X"), ("D", None, ""), ("E", "X", "X"))
    scans = _scans(spark, ("A", "08:00", "09:00", "F1", "F1"), ("B", "08:00", "09:00", None, None), ("C", "09:00", "10:00", "F1", "F1"),
                   ("D", "08:00", "10:00", "F1", "F1"), ("E", "08:30", "08:30", "F1", "F1"), (None, "08:00", "10:00", "F1", "F1"))
    found = sorted(tuple(r) for r in trips.double_booked_assets(ran, scans.unionAll(scans)).collect())
    eight, nine = dt.datetime(2022, 1, 1, 8), dt.datetime(2022, 1, 1, 9)
    assert found == [(kind, "X", trip, eight, nine, 1, 60.0) for kind in ("driver", "truck") for trip in "AB"]


def test_double_bookings_shuffle_each_trip_few_times(spark):
    found = trips.double_booked_assets(_trips(spark, ("A", "T1", "D1")), _scans(spark, ("A", "08:00", "09:00", "F1", "F1")))
    plan = found._jdf.queryExecution().executedPlan().toString()
    # Trips and their scans by trip, trips by asset, and their ends by trip again.
    assert plan.count("Exchange hashpartitioning") == 4


def test_empty_moves(spark):
    ran = _trips(spark, *[(t, "T1", "D1") for t in "ABC"])
    scans = _scans(spark, ("A", "01:00", "02:00", "F1", "F1"), ("B", "03:00", "04:00", "F2", None), ("C", "05:00", "06:00", "F1", "F1"))
    places = table(spark, "facilities", [{"facility_id": "F1", "latitude": 0.0, "longitude": 0.0},
                                         {"facility_id": "F2", "latitude": 0.0, "longitude": 90.0}])
    [row] = trips.truck_empty_miles(ran, scans, places).collect()
    quarter = 3958.8 * math.pi / 2
    assert (row.truck_id, row.month, row.trips, row.loaded_miles, row.unknown_moves) == ("T1", dt.date(2022, 1, 1), 3, 300.0, 1)
    assert math.isclose(row.empty_miles, quarter) and math.isclose(row.empty_share, quarter / (quarter + 300))


def test_driver_months(spark):
    ran = _trips(spark, ("A", "T1", "D1"), ("B", "T1", "D2"), ("C", "T1", "D3"), ("D", "T1", None))
    loads = table(spark, "loads", [{"load_id": f"L{t}", "load_date": dt.date(2022, 3, 9), "revenue": 50.0} for t in "ABCD"])
    march = dt.date(2022, 3, 1)
    supplied = table(spark, "driver_monthly_metrics", [
        {"driver_id": d, "month": march, "trips_completed": n, "total_miles": miles, "total_revenue": 50.0}
        for d, n, miles in (("D1", 1, 100.04), ("D2", 1, 100.06), ("D4", 2, 9.0), ("D1", 1, 100.04))])
    found = {r.driver_id: r.status for r in trips.reconcile_driver_months(ran, loads, supplied).collect()}
    assert found == {"D1": "agrees", "D2": "differs", "D3": "missing", "D4": "unsupported"}
