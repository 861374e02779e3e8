"""Declared schemas of the twelve raw fleet tables.

IDs are text, measures are doubles and the time columns that cleaning must
repair are raw text, as the operational systems deliver them.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, L, B, DT = T.StringType(), T.DoubleType(), T.LongType(), T.BooleanType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "facilities": _schema(
        ("facility_id", S), ("facility_name", S), ("facility_type", S), ("city", S), ("state", S),
        ("latitude", D), ("longitude", D), ("dock_doors", L), ("operating_hours", S)),
    "routes": _schema(
        ("route_id", S), ("origin_city", S), ("origin_state", S), ("destination_city", S),
        ("destination_state", S), ("typical_distance_miles", D), ("base_rate_per_mile", D),
        ("fuel_surcharge_rate", D), ("typical_transit_days", L)),
    "customers": _schema(
        ("customer_id", S), ("customer_name", S), ("customer_type", S), ("credit_terms_days", L),
        ("primary_freight_type", S), ("account_status", S), ("contract_start_date", DT),
        ("annual_revenue_potential", D)),
    "drivers": _schema(
        ("driver_id", S), ("first_name", S), ("last_name", S), ("hire_date", S),
        ("termination_date", S), ("license_number", S), ("license_state", S),
        ("date_of_birth", S), ("home_terminal", S), ("employment_status", S), ("cdl_class", S),
        ("years_experience", L)),
    "trucks": _schema(
        ("truck_id", S), ("unit_number", L), ("make", S), ("model_year", L), ("vin", S),
        ("acquisition_date", DT), ("acquisition_mileage", D), ("fuel_type", S),
        ("tank_capacity_gallons", D), ("status", S), ("home_terminal", S)),
    "loads": _schema(
        ("load_id", S), ("customer_id", S), ("route_id", S), ("load_date", DT), ("load_type", S),
        ("weight_lbs", D), ("pieces", L), ("revenue", D), ("fuel_surcharge", D),
        ("accessorial_charges", D), ("load_status", S), ("booking_type", S)),
    "trips": _schema(
        ("trip_id", S), ("load_id", S), ("driver_id", S), ("truck_id", S), ("trailer_id", S),
        ("dispatch_date", S), ("actual_distance_miles", D), ("actual_duration_hours", D),
        ("fuel_gallons_used", D), ("average_mpg", D), ("idle_time_hours", D), ("trip_status", S)),
    "delivery_events": _schema(
        ("event_id", S), ("load_id", S), ("trip_id", S), ("event_type", S), ("facility_id", S),
        ("scheduled_datetime", S), ("actual_datetime", S), ("detention_minutes", D),
        ("on_time_flag", B), ("location_city", S), ("location_state", S)),
    "fuel_purchases": _schema(
        ("fuel_purchase_id", S), ("trip_id", S), ("truck_id", S), ("driver_id", S),
        ("purchase_date", S), ("location_city", S), ("location_state", S), ("gallons", D),
        ("price_per_gallon", D), ("total_cost", D), ("fuel_card_number", S)),
    "safety_incidents": _schema(
        ("incident_id", S), ("trip_id", S), ("truck_id", S), ("driver_id", S),
        ("incident_date", S), ("incident_type", S), ("location_city", S), ("location_state", S),
        ("at_fault_flag", B), ("injury_flag", B), ("vehicle_damage_cost", D),
        ("cargo_damage_cost", D), ("claim_amount", D), ("preventable_flag", B), ("description", S)),
    "maintenance_records": _schema(
        ("maintenance_id", S), ("truck_id", S), ("maintenance_date", DT), ("maintenance_type", S),
        ("odometer_reading", D), ("labor_hours", D), ("labor_cost", D), ("parts_cost", D),
        ("total_cost", D), ("facility_location", S), ("downtime_hours", D),
        ("service_description", S)),
    "truck_utilization_metrics": _schema(
        ("truck_id", S), ("month", DT), ("trips_completed", L), ("total_miles", D),
        ("total_revenue", D), ("average_mpg", D), ("maintenance_events", L),
        ("maintenance_cost", D), ("downtime_hours", D), ("utilization_rate", D)),
}

# Tables that the fleet supplies beside the twelve of the cleaning run.
SUPPLIED_SCHEMAS: dict[str, T.StructType] = {
    "trailers": _schema(
        ("trailer_id", S), ("trailer_number", S), ("trailer_type", S), ("length_feet", L),
        ("model_year", L), ("vin", S), ("acquisition_date", DT), ("status", S), ("current_location", S)),
    "driver_monthly_metrics": _schema(
        ("driver_id", S), ("month", DT), ("trips_completed", L), ("total_miles", D),
        ("total_revenue", D), ("average_mpg", D), ("total_fuel_gallons", D),
        ("on_time_delivery_rate", D), ("average_idle_hours", D)),
    "tagger_words": _schema(("word", S), ("label", S), ("lemma", S), ("weight", L)),
    "tagger_pairs": _schema(("label", S), ("next_label", S), ("weight", L)),
}
SOURCE_SCHEMAS = RAW_SCHEMAS | SUPPLIED_SCHEMAS

# Natural key of each keyed source table.
SOURCE_KEYS: dict[str, str] = {
    "trips": "trip_id",
    "loads": "load_id",
    "delivery_events": "event_id",
    "drivers": "driver_id",
    "trucks": "truck_id",
    "customers": "customer_id",
    "routes": "route_id",
    "facilities": "facility_id",
    "fuel_purchases": "fuel_purchase_id",
    "maintenance_records": "maintenance_id",
    "safety_incidents": "incident_id",
}
