"""Cleaning jobs: raw operational tables to cleaned tables.

Each job is a chain of narrow steps (no shuffle), so Spark runs it as one
pipelined scan-transform-write per partition. The order of steps matters and
is part of each job's meaning: drivers are flagged active *before* their dates
are parsed, delivery scans are flagged as telematics drops *after*.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulstar.operators.cleaning import (add_text_category, fill_missing_ids, flag_missing,
                                         flag_structural_missing, split_quarantine,
                                         standardize_timestamps)
from haulstar.rules import UNKNOWN_DRIVER, UNKNOWN_TRAILER, UNKNOWN_TRUCK
from haulstar.sources.tables import read_source, write_tables

CLEANED_TABLES = ("drivers", "trips", "fuel_purchases", "delivery_events",
                  "maintenance_records", "safety_incidents")
COPIED_TABLES = ("customers", "trucks", "loads", "routes", "facilities",
                 "truck_utilization_metrics")
QUARANTINE_TABLE = "maintenance_records_quarantine"


def clean_drivers(drivers: DataFrame) -> DataFrame:
    """Flag active drivers (no termination date), then repair the three dates."""
    return (drivers
            .transform(flag_structural_missing, "termination_date", "is_active_driver")
            .transform(standardize_timestamps, ["hire_date", "termination_date", "date_of_birth"]))


def clean_trips(trips: DataFrame) -> DataFrame:
    """Parse the dispatch date; missing driver, truck and trailer IDs become placeholders."""
    return (trips
            .transform(standardize_timestamps, ["dispatch_date"])
            .transform(fill_missing_ids, {"driver_id": UNKNOWN_DRIVER,
                                          "truck_id": UNKNOWN_TRUCK,
                                          "trailer_id": UNKNOWN_TRAILER}))


def clean_fuel_purchases(fuel: DataFrame) -> DataFrame:
    """Parse the purchase time; missing driver and truck IDs become placeholders."""
    return (fuel
            .transform(standardize_timestamps, ["purchase_date"])
            .transform(fill_missing_ids, {"driver_id": UNKNOWN_DRIVER,
                                          "truck_id": UNKNOWN_TRUCK}))


def clean_delivery_events(events: DataFrame) -> DataFrame:
    """Parse scheduled and actual times, then flag scans with no actual time
    (garbage and placeholder times included) as telematics drops."""
    return (events
            .transform(standardize_timestamps, ["scheduled_datetime", "actual_datetime"])
            .transform(flag_missing, "actual_datetime", "is_telematics_drop"))


def clean_maintenance_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Derive the delay reason from the service text; set aside negative-cost rows.

    Returns ``(clean, quarantined)``; NULL and zero costs stay clean.
    """
    categorized = add_text_category(records, "service_description", "delay_reason",
                                    "maintenance")
    return split_quarantine(categorized, F.col("total_cost") < 0)


def clean_safety_incidents(incidents: DataFrame) -> DataFrame:
    """Parse the incident time, fill missing driver and truck IDs, and
    categorize the description."""
    return (incidents
            .transform(standardize_timestamps, ["incident_date"])
            .transform(fill_missing_ids, {"driver_id": UNKNOWN_DRIVER,
                                          "truck_id": UNKNOWN_TRUCK})
            .transform(add_text_category, "description", "incident_category", "safety"))


def clean_all(sources: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Clean every raw table of ``sources``; tables without a cleaning job pass unchanged.

    The result also holds the maintenance quarantine under
    ``maintenance_records_quarantine``.
    """
    out = dict(sources)
    out["drivers"] = clean_drivers(sources["drivers"])
    out["trips"] = clean_trips(sources["trips"])
    out["fuel_purchases"] = clean_fuel_purchases(sources["fuel_purchases"])
    out["delivery_events"] = clean_delivery_events(sources["delivery_events"])
    clean, quarantined = clean_maintenance_records(sources["maintenance_records"])
    out["maintenance_records"] = clean
    out[QUARANTINE_TABLE] = quarantined
    out["safety_incidents"] = clean_safety_incidents(sources["safety_incidents"])
    return out


def clean_raw_folder(spark: SparkSession, raw_folder: str, out_folder: str) -> DataFrame:
    """Whole cleaning run over a folder of raw tables.

    Reads every source with its declared schema (a missing table or a column
    mismatch fails the run), cleans six tables, copies the other six, and
    writes all of them plus the maintenance quarantine (always, even empty)
    with ``overwrite``, so a rerun after a stop leaves no duplicates. Returns
    one row per source: rows read, rows written and rows quarantined, counted
    from the stored outputs.
    """
    names = CLEANED_TABLES + COPIED_TABLES
    raw = {name: read_source(spark, raw_folder, name) for name in names}
    cleaned = clean_all(raw)
    out = out_folder.rstrip("/")
    write_tables({f"{out}/{name}": cleaned[name] for name in names + (QUARANTINE_TABLE,)})

    def count(df: DataFrame):
        return df.agg(F.count(F.lit(1))).scalar()

    summaries = []
    for name in names:
        written = spark.read.parquet(f"{out}/{name}")
        quarantined = (count(spark.read.parquet(f"{out}/{QUARANTINE_TABLE}"))
                       if name == "maintenance_records" else F.lit(0))
        summaries.append(spark.range(1).select(
            F.lit(name).alias("table_name"), count(raw[name]).cast("long").alias("rows_read"),
            count(written).cast("long").alias("rows_written"),
            quarantined.cast("long").alias("rows_quarantined")))
    result = summaries[0]
    for part in summaries[1:]:
        result = result.unionByName(part)
    return result

