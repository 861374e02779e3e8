"""Approximate quantiles and distinct counts against exact values on the sample."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pytest

from haulstar import runs
from haulstar.plans.warehouse import Warehouse


SAMPLES = ("sf0.01", "odd", "sf0.1")


@pytest.mark.parametrize("sample", SAMPLES)
def test_delay_quantiles_within_rank_error(spark, data_dir, sample):
    folder = os.path.join(data_dir, sample)
    approx = {r.route_id: r for r in runs.approx_delay_quantiles_by_route(spark, folder).collect()}
    delays = defaultdict(list)
    for r in Warehouse(spark, folder).shipment_rows.select("route_id", "delay_duration_minutes").collect():
        if r.route_id is not None and r.delay_duration_minutes is not None:
            delays[r.route_id].append(r.delay_duration_minutes)
    assert set(approx) == set(delays)
    for route, values in delays.items():
        values.sort()
        n = len(values)
        row = approx[route]
        assert row.n == n
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert positions, f"{route}: {got} is not one of the route's delays"
            assert min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9
        assert row.p50 <= row.p90 <= row.p99


@pytest.mark.parametrize("sample", SAMPLES)
def test_distinct_trips_within_five_percent(spark, data_dir, sample):
    folder = os.path.join(data_dir, sample)
    approx = {(r.facility_id, r.year, r.month): r.distinct_trips
              for r in runs.approx_distinct_trips_by_facility_month(spark, folder).collect()}
    exact = defaultdict(set)
    for r in Warehouse(spark, folder).clean_events.select(
            "facility_id", "trip_id", "scheduled_datetime").collect():
        if r.facility_id and r.trip_id and r.scheduled_datetime:
            exact[(r.facility_id, r.scheduled_datetime.year, r.scheduled_datetime.month)].add(r.trip_id)
    assert set(approx) == set(exact)
    for key, trips in exact.items():
        assert abs(approx[key] - len(trips)) <= 0.05 * len(trips)
