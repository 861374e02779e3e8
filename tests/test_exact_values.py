"""Values worked out by hand at the edges of the rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from haulstar.functions.timestamps import parse_time_text
from haulstar.operators.cleaning import flag_structural_missing
from haulstar.plans import dimensions, reports


def test_time_text_with_a_final_line_end_is_no_time(spark):
    rows = spark.createDataFrame([("2022-01-01\n",), ("2022-01-01",)], "t string").select(parse_time_text(F.col("t")).alias("t"))
    assert [r.t for r in rows.collect()] == [None, dt.datetime(2022, 1, 1)]


def test_only_null_or_empty_text_means_still_employed(spark):
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "  "), (4, "unknown")], "k int, day string")
    flagged = flag_structural_missing(rows, "day", "active").orderBy("k").collect()
    assert [r.active for r in flagged] == [True, True, False, False]


def test_risk_index_is_rounded_once(spark):
    # One at-fault incident in 278 days: 365 / 278 = 1.312949..., which is 1.3129 and not 1.3130.
    day = dt.date(2022, 1, 1)
    drivers = spark.createDataFrame([("D", day, day + dt.timedelta(278))], "driver_id string, hire_date date, termination_date date")
    trips = spark.createDataFrame([("T", dt.datetime(2024, 1, 1))], "trip_id string, dispatch_date timestamp_ntz")
    incidents = spark.createDataFrame([("D", True)], "driver_id string, at_fault_flag boolean")
    assert dimensions.driver_rows(drivers, trips, incidents).first().driver_safety_risk_index == 1.3129


def test_correlation_is_null_if_all_trucks_are_alike(spark):
    trucks = spark.createDataFrame([("A", 2.0), ("B", 2.0), ("C", 2.0)], "truck_id string, truck_age_years double")
    repairs = spark.createDataFrame([("A", 10.0), ("B", 20.0)], "truck_id string, total_cost double")
    assert {r.age_cost_correlation for r in reports.truck_age_vs_maintenance(trucks, repairs).collect()} == {None}
    older = trucks.withColumn("truck_age_years", F.when(F.col("truck_id") == "B", 3.0).otherwise(2.0))
    assert {round(r.age_cost_correlation, 9) for r in reports.truck_age_vs_maintenance(older, repairs).collect()} == {1.0}
