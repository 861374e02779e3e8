"""Staging: typed projections of the cleaned tables.

Staging casts every column it keeps to its warehouse type and appends the
placeholder ("ghost") members that missing IDs resolve to. Nothing is
filtered or deduplicated. Each function is a lazy ``select``; Spark folds it
into the plans that read it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulstar.functions.arithmetic import flag01
from haulstar.rules import UNKNOWN_DRIVER, UNKNOWN_TRAILER, UNKNOWN_TRUCK

EPOCH_DAY = dt.date(1970, 1, 1)


def _with_member(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Append one literal row, typed like ``df``, without deduplicating."""
    types = {f.name: f.dataType for f in df.schema.fields}
    member = df.sparkSession.range(1).select(
        *[F.lit(values.get(name)).cast(types[name]).alias(name) for name in df.columns])
    return df.unionByName(member)


def stage_customers(customers: DataFrame) -> DataFrame:
    return customers.select(
        "customer_id", "customer_name", "customer_type",
        F.col("credit_terms_days").cast("int").alias("credit_terms_days"),
        "primary_freight_type", "account_status",
        F.col("contract_start_date").cast("date").alias("contract_start_date"),
        F.col("annual_revenue_potential").cast("double").alias("annual_revenue_potential"))


def stage_delivery_events(events: DataFrame) -> DataFrame:
    """Typed scans: flags as 0/1, the two location columns dropped."""
    return events.select(
        "event_id", "load_id", "trip_id", "event_type", "facility_id",
        F.col("scheduled_datetime").cast("timestamp_ntz").alias("scheduled_datetime"),
        F.col("actual_datetime").cast("timestamp_ntz").alias("actual_datetime"),
        F.col("detention_minutes").cast("double").alias("detention_minutes"),
        flag01(F.col("on_time_flag")).alias("on_time_flag"),
        flag01(F.col("is_telematics_drop")).alias("is_telematics_drop"))


def stage_drivers(drivers: DataFrame) -> DataFrame:
    """Typed drivers (dates without time of day) plus the placeholder driver."""
    typed = drivers.select(
        "driver_id", "first_name", "last_name",
        F.to_date("hire_date").alias("hire_date"),
        F.to_date("termination_date").alias("termination_date"),
        "license_number", "license_state",
        F.to_date("date_of_birth").alias("date_of_birth"),
        "home_terminal", "employment_status", "cdl_class",
        F.col("years_experience").cast("int").alias("years_experience"),
        flag01(F.col("is_active_driver")).alias("is_active_driver"))
    return _with_member(typed, {
        "driver_id": UNKNOWN_DRIVER, "first_name": "Unknown", "last_name": "Unknown",
        "hire_date": EPOCH_DAY, "termination_date": None, "license_number": "UNKNOWN",
        "license_state": "UNK", "date_of_birth": EPOCH_DAY, "home_terminal": "UNKNOWN",
        "employment_status": "Unknown", "cdl_class": "Unknown", "years_experience": 0,
        "is_active_driver": 0})


def stage_trucks(trucks: DataFrame) -> DataFrame:
    """Typed trucks (fleet number as text) plus the placeholder truck."""
    typed = trucks.select(
        "truck_id", F.col("unit_number").cast("string").alias("unit_number"), "make",
        F.col("model_year").cast("int").alias("model_year"), "vin",
        F.col("acquisition_date").cast("date").alias("acquisition_date"),
        F.col("acquisition_mileage").cast("double").alias("acquisition_mileage"),
        "fuel_type",
        F.col("tank_capacity_gallons").cast("double").alias("tank_capacity_gallons"),
        "status", "home_terminal")
    return _with_member(typed, {
        "truck_id": UNKNOWN_TRUCK, "unit_number": "UNKNOWN", "make": "Unknown",
        "model_year": 1970, "vin": "UNKNOWN", "acquisition_date": EPOCH_DAY,
        "acquisition_mileage": 0.0, "fuel_type": "Unknown", "tank_capacity_gallons": 0.0,
        "status": "Unknown", "home_terminal": "UNKNOWN"})


def stage_trailers(trailers: DataFrame) -> DataFrame:
    """Typed trailers plus the placeholder trailer."""
    typed = trailers.select(
        "trailer_id", "trailer_number", "trailer_type", F.col("length_feet").cast("int").alias("length_feet"),
        F.col("model_year").cast("int").alias("model_year"), "vin", "acquisition_date", "status", "current_location")
    return _with_member(typed, {
        "trailer_id": UNKNOWN_TRAILER, "trailer_number": "UNKNOWN", "trailer_type": "Unknown",
        "length_feet": 0, "model_year": 1970, "vin": "UNKNOWN", "acquisition_date": EPOCH_DAY,
        "status": "Unknown", "current_location": "Unknown"})


def stage_facilities(facilities: DataFrame) -> DataFrame:
    return facilities.select(
        "facility_id", "facility_name", "facility_type", "city", "state",
        F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude"),
        F.col("dock_doors").cast("int").alias("dock_doors"), "operating_hours")


def stage_routes(routes: DataFrame) -> DataFrame:
    return routes.select(
        "route_id", "origin_city", "origin_state", "destination_city", "destination_state",
        F.col("typical_distance_miles").cast("double").alias("typical_distance_miles"),
        F.col("base_rate_per_mile").cast("double").alias("base_rate_per_mile"),
        F.col("fuel_surcharge_rate").cast("double").alias("fuel_surcharge_rate"),
        F.col("typical_transit_days").cast("int").alias("typical_transit_days"))


def stage_truck_utilization(metrics: DataFrame) -> DataFrame:
    return metrics.select(
        "truck_id", F.col("month").cast("date").alias("month"),
        F.col("trips_completed").cast("int").alias("trips_completed"),
        "total_miles", "total_revenue", "average_mpg",
        F.col("maintenance_events").cast("int").alias("maintenance_events"),
        "maintenance_cost", "downtime_hours", "utilization_rate")


def stage_driver_monthly_metrics(metrics: DataFrame) -> DataFrame:
    return metrics.select(
        "driver_id", "month", F.col("trips_completed").cast("int").alias("trips_completed"), "total_miles",
        "total_revenue", "average_mpg", "total_fuel_gallons", "on_time_delivery_rate", "average_idle_hours")


def stage_fuel_purchases(fuel: DataFrame) -> DataFrame:
    """Typed fuel receipts; the purchase time is cut to its day."""
    return fuel.select(
        "fuel_purchase_id", "trip_id", "truck_id", "driver_id",
        F.to_date("purchase_date").alias("purchase_date"), "location_city", "location_state",
        "gallons", "price_per_gallon", "total_cost", "fuel_card_number")


def stage_loads(loads: DataFrame) -> DataFrame:
    return loads.select(
        "load_id", "customer_id", "route_id", F.col("load_date").cast("date").alias("load_date"),
        "load_type", "booking_type", "load_status", "weight_lbs", F.col("pieces").cast("int").alias("pieces"),
        "revenue", "fuel_surcharge", "accessorial_charges")


def stage_maintenance_records(records: DataFrame) -> DataFrame:
    """Typed clean repairs with their delay reason."""
    return records.select(
        "maintenance_id", "truck_id", F.col("maintenance_date").cast("date").alias("maintenance_date"),
        "maintenance_type", "odometer_reading", "labor_hours", "labor_cost", "parts_cost",
        "total_cost", "downtime_hours", "facility_location", "service_description", "delay_reason")


def stage_safety_incidents(incidents: DataFrame) -> DataFrame:
    """Typed incidents: three flags as 0/1 and the incident time cut to its day."""
    return incidents.select(
        "incident_id", "trip_id", "truck_id", "driver_id",
        F.to_date("incident_date").alias("incident_date"), "incident_type", "location_city",
        "location_state", flag01(F.col("at_fault_flag")).alias("at_fault_flag"),
        flag01(F.col("injury_flag")).alias("injury_flag"), "vehicle_damage_cost",
        "cargo_damage_cost", "claim_amount", flag01(F.col("preventable_flag")).alias("preventable_flag"),
        "description", "incident_category")


def stage_trips(trips: DataFrame) -> DataFrame:
    """Typed trips; the dispatch time is cut to its day."""
    return trips.select(
        "trip_id", "load_id", "driver_id", "truck_id", "trailer_id",
        F.to_date("dispatch_date").alias("dispatch_date"), "actual_distance_miles",
        "actual_duration_hours", "fuel_gallons_used", "average_mpg", "idle_time_hours",
        "trip_status")
