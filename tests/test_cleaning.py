"""Cleaning steps and jobs on small hand-built tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from haulstar.operators.cleaning import (fill_missing_ids, flag_missing, flag_structural_missing,
                                         split_quarantine, standardize_timestamps)
from haulstar.plans import cleaning_jobs
from haulstar.sources.schemas import RAW_SCHEMAS


def test_time_text_rule(spark):
    texts = ["2022-01-01", "2022-01-01 18:00:00", " 2022-01-01T18:00:00.5 ", "2022-01-01 18:00:00.1234567",
             "01/15/2022", "garbage", "", None, "1970-01-01", "1970-01-01 00:00:00.000000",
             "1970-01-01 00:00:01", "2023-02-30", "2022-01-01 24:00:00", "2022-1-1", "2022"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in standardize_timestamps(df, ["t"]).collect()]
    assert got == [dt.datetime(2022, 1, 1), dt.datetime(2022, 1, 1, 18), dt.datetime(2022, 1, 1, 18, 0, 0, 500000),
                   None, None, None, None, None, None, None, dt.datetime(1970, 1, 1, 0, 0, 1), None, None,
                   None, None]


def test_epoch_seconds(spark):
    df = spark.createDataFrame([(0,), (1641060000,), (None,), (10 ** 15,)], "t bigint")
    got = [r[0] for r in standardize_timestamps(df, ["t"]).collect()]
    assert got == [None, dt.datetime(2022, 1, 1, 18), None, None]


def test_absent_columns(spark):
    df = spark.createDataFrame([(1,)], "a int")
    assert standardize_timestamps(df, ["missing"]).columns == ["a"]
    assert flag_missing(df, "missing").select("is_telematics_drop").first()[0] is False
    assert flag_structural_missing(df, "missing", "flag").columns == ["a"]
    assert fill_missing_ids(df, {"missing": "X"}).columns == ["a"]


def test_placeholders_fill_only_missing(spark):
    df = spark.createDataFrame([(None,), ("",), ("DRV9",), (" drv ",)], "driver_id string")
    got = [r[0] for r in fill_missing_ids(df, {"driver_id": "UNKNOWN_DRIVER"}).collect()]
    assert got == ["UNKNOWN_DRIVER", "UNKNOWN_DRIVER", "DRV9", " drv "]


def test_quarantine_keeps_every_row(spark):
    df = spark.createDataFrame([(-0.01,), (0.0,), (None,), (5.0,)], "total_cost double")
    clean, bad = split_quarantine(df, F.col("total_cost") < 0)
    assert sorted(r[0] for r in bad.collect()) == [-0.01]
    assert clean.count() + bad.count() == df.count() == 4


def test_driver_flag_before_parsing(spark):
    rows = [("D1", "A", "B", "2020-01-01", None, "L", "S", "1980-01-01", "H", "Active", "A", 3),
            ("D2", "A", "B", "2020-01-01", "unknown", "L", "S", "1970-01-01", "H", "Terminated", "A", 3),
            ("D3", "A", "B", "01/02/2020", "2023-05-01", "L", "S", "1980-01-01", "H", "Terminated", "A", None)]
    out = cleaning_jobs.clean_drivers(spark.createDataFrame(rows, RAW_SCHEMAS["drivers"])).orderBy("driver_id")
    got = [(r.driver_id, r.is_active_driver, r.termination_date, r.hire_date, r.date_of_birth)
           for r in out.collect()]
    assert got == [("D1", True, None, dt.datetime(2020, 1, 1), dt.datetime(1980, 1, 1)),
                   ("D2", False, None, dt.datetime(2020, 1, 1), None),
                   ("D3", False, dt.datetime(2023, 5, 1), None, dt.datetime(1980, 1, 1))]


def test_events_flag_after_parsing(spark):
    rows = [("E1", "L", "T", "Arrival", "F", "2022-01-01 10:00:00", "garbage", 0.0, True, "C", "S"),
            ("E2", "L", "T", "Arrival", "F", "2022-01-01 10:00:00", "1970-01-01 00:00:00", 0.0, True, "C", "S"),
            ("E3", "L", "T", "Arrival", "F", "2022-01-01 10:00:00", "2022-01-01 11:00:00", 0.0, None, "C", "S")]
    out = cleaning_jobs.clean_delivery_events(spark.createDataFrame(rows, RAW_SCHEMAS["delivery_events"]))
    got = {r.event_id: r.is_telematics_drop for r in out.collect()}
    assert got == {"E1": True, "E2": True, "E3": False}


def test_time_rules_do_not_depend_on_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        text = spark.createDataFrame([("1970-01-01 00:00:00",), ("2022-01-01 18:00:00",)], "t string")
        assert [r[0] for r in standardize_timestamps(text, ["t"]).collect()] == [
            None, dt.datetime(2022, 1, 1, 18)]
        seconds = spark.createDataFrame([(0,), (1641060000,)], "t bigint")
        assert [r[0] for r in standardize_timestamps(seconds, ["t"]).collect()] == [
            None, dt.datetime(2022, 1, 1, 18)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_casts_each_value_on_its_own(spark):
    from haulstar.operators.cleaning import cast_columns
    df = spark.createDataFrame([("1.5", "7"), ("oops", None), (None, "x")], "a string, b string")
    got = [tuple(r) for r in cast_columns(df, {"a": "double", "b": "int", "missing": "int"}).collect()]
    assert got == [(1.5, 7), (None, None), (None, None)]
