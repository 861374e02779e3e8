"""Facts of the fleet star schema.

The shipment fact is the center of the warehouse. Its plan joins everything
keyed by trip first (trip, arrival scan, per-trip fuel and incident totals),
so those joins share one hash partitioning on ``trip_id``; per-trip totals
are aggregated before the join, so a trip's receipts never fan out its row.
Only then does the result meet the loads on ``load_id``. Lookups carry no
broadcast hints: Spark broadcasts a side only when its size, estimated from
the files or measured at runtime by adaptive execution, is under the
broadcast threshold, and falls back to a sort-merge join beyond it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulstar.functions.arithmetic import flag01
from haulstar.functions.timestamps import minutes_between
from haulstar.rules import NO_DELAY, RULES, UNKNOWN_DELAY

FACT_SHIPMENT_COLUMNS = (
    "load_id", "trip_id", "load_date", "customer_id", "route_id", "driver_id", "truck_id",
    "trailer_id", "facility_id", "load_type", "booking_type", "weight_lbs", "pieces",
    "actual_distance_miles", "actual_duration_hours", "detention_minutes", "fuel_gallons_used",
    "average_mpg", "idle_time_hours", "revenue", "fuel_surcharge", "accessorial_charges",
    "is_telematics_drop", "total_billed_revenue", "total_trip_cost", "net_trip_margin",
    "runtime_efficiency_ratio", "trip_revenue_per_mile", "trip_cost_per_mile")

SLA_COLUMNS = ("load_id", "trip_id", "net_trip_margin", "delay_duration_minutes",
               "is_sla_breached", "delay_cause", "fuel_efficiency_divergence",
               "driver_efficiency_score")


def trip_fuel_cost(clean_fuel: DataFrame) -> DataFrame:
    """Fuel spend per trip (NULL costs skipped)."""
    return clean_fuel.groupBy("trip_id").agg(F.sum("total_cost").alias("fuel_cost"))


def trip_safety_cost(clean_incidents: DataFrame) -> DataFrame:
    """Net incident cost per trip (damage minus claims; a row with a NULL part
    adds nothing) and the trip's alphabetically last incident category."""
    net = F.col("vehicle_damage_cost") + F.col("cargo_damage_cost") - F.col("claim_amount")
    return clean_incidents.groupBy("trip_id").agg(
        F.sum(net).alias("safety_cost"),
        F.max("incident_category").alias("trip_incident_category"))


def truck_mpg_baseline(truck_utilization: DataFrame) -> DataFrame:
    """Mean monthly MPG per truck over every supplied month."""
    return truck_utilization.groupBy("truck_id").agg(F.avg("average_mpg").alias("baseline_mpg"))


def arrival_scans(clean_events: DataFrame,
                  arrival_event_type: str = RULES.arrival_event_type) -> DataFrame:
    """The scans that mark arrival at the destination facility."""
    return clean_events.filter(F.col("event_type") == F.lit(arrival_event_type)).select(
        "trip_id", "facility_id", "detention_minutes",
        flag01(F.col("is_telematics_drop")).alias("is_telematics_drop"),
        "scheduled_datetime", "actual_datetime")


def shipments(loads: DataFrame, clean_trips: DataFrame, clean_events: DataFrame,
              clean_fuel: DataFrame, clean_incidents: DataFrame, routes: DataFrame,
              truck_utilization: DataFrame | None = None,
              rules=RULES) -> DataFrame:
    """Every shipment row with its money, ratio, delay and attribution columns.

    One row per load, trip of that load and arrival scan of that trip (a trip
    without one keeps a row with NULL arrival fields). Public facts select
    from this frame; Catalyst prunes what a caller does not use.
    """
    trips = (clean_trips
             .join(arrival_scans(clean_events, rules.arrival_event_type), "trip_id", "left")
             .join(trip_fuel_cost(clean_fuel), "trip_id", "left")
             .join(trip_safety_cost(clean_incidents), "trip_id", "left"))
    rates = routes.select("route_id", "base_rate_per_mile")
    df = (loads.join(trips, "load_id", "inner")
          .join(rates, "route_id", "left"))
    if truck_utilization is not None:
        df = df.join(truck_mpg_baseline(truck_utilization), "truck_id", "left")
    else:
        df = df.withColumn("baseline_mpg", F.lit(None).cast("double"))

    miles = F.col("actual_distance_miles")
    billed = F.col("revenue") + F.col("fuel_surcharge") + F.col("accessorial_charges")
    cost = (miles * F.col("base_rate_per_mile") + F.coalesce(F.col("fuel_cost"), F.lit(0.0))
            + F.coalesce(F.col("safety_cost"), F.lit(0.0)))
    df = df.withColumns({
        "pieces": F.col("pieces").cast("int"),
        "total_billed_revenue": billed,
        "total_trip_cost": cost,
    })
    df = df.withColumns({
        "net_trip_margin": F.col("total_billed_revenue") - F.col("total_trip_cost"),
        "runtime_efficiency_ratio": F.try_divide(F.col("actual_duration_hours"),
                                                 F.try_divide(miles, F.lit(rules.reference_speed_mph))),
        "trip_revenue_per_mile": F.try_divide(F.col("total_billed_revenue"), miles),
        "trip_cost_per_mile": F.try_divide(F.col("total_trip_cost"), miles),
        "delay_duration_minutes": minutes_between(F.col("scheduled_datetime"),
                                                  F.col("actual_datetime")),
    })
    late = F.col("delay_duration_minutes") > F.lit(rules.sla_limit_minutes)
    df = df.withColumns({
        "is_sla_breached": F.when(late, 1).otherwise(0),
        "delay_cause": (F.when(F.col("delay_duration_minutes").isNull(), F.lit(None))
                        .when(~late, F.lit(NO_DELAY))
                        .otherwise(F.coalesce(F.col("trip_incident_category"),
                                              F.lit(UNKNOWN_DELAY)))),
        "fuel_efficiency_divergence": F.col("average_mpg") - F.coalesce(
            F.col("baseline_mpg"), F.col("average_mpg")),
    })
    return df.withColumn("driver_efficiency_score",
                         F.col("net_trip_margin") * (1 - F.col("is_sla_breached")))


def fact_shipment(shipment_rows: DataFrame) -> DataFrame:
    """The stored shipment fact: natural keys, measures and calculated columns."""
    return shipment_rows.select(*FACT_SHIPMENT_COLUMNS)


def shipment_sla_attribution(shipment_rows: DataFrame) -> DataFrame:
    """The shipment fact's delay columns: minutes late, breach flag, cause,
    fuel efficiency divergence and driver efficiency score."""
    return shipment_rows.select(*SLA_COLUMNS)


def facility_of_place(facilities: DataFrame) -> DataFrame:
    """The lowest facility ID per (city, state): at most one facility per place."""
    return facilities.groupBy("city", "state").agg(F.min("facility_id").alias("facility_id"))


def fact_fuel_purchase(clean_fuel: DataFrame, facilities: DataFrame) -> DataFrame:
    """Fuel receipts with their purchase day and the facility in the same place."""
    places = facility_of_place(facilities)
    joined = clean_fuel.join(
        places, (clean_fuel["location_city"] == places["city"])
        & (clean_fuel["location_state"] == places["state"]), "left")
    return joined.select(
        "fuel_purchase_id", "trip_id", "truck_id", "driver_id",
        F.to_date("purchase_date").alias("purchase_day"), places["facility_id"],
        "fuel_card_number", "location_city", "location_state", "gallons", "price_per_gallon",
        "total_cost")


def fact_maintenance_event(clean_maintenance: DataFrame) -> DataFrame:
    """Clean repairs with their cost per hour of downtime (NULL at zero downtime)."""
    return clean_maintenance.select(
        "maintenance_id", "truck_id", "maintenance_date", "maintenance_type",
        "service_description", "facility_location", "odometer_reading", "labor_hours",
        "labor_cost", "parts_cost", "total_cost", "downtime_hours",
        F.try_divide(F.col("total_cost"), F.col("downtime_hours")).alias("cost_per_downtime_hour"))


def _type_or_none(column: Column) -> Column:
    return F.coalesce(column, F.lit("None"))


def fact_safety_incident(clean_incidents: DataFrame, incident_categories: DataFrame) -> DataFrame:
    """Incidents with their day and the key of their (category, type) cause.

    A missing type matches the cause whose type is missing or the text ``None``.
    """
    causes = incident_categories.select(
        "incident_category_sk", F.col("incident_category").alias("__category"),
        _type_or_none(F.col("incident_type")).alias("__type"))
    joined = clean_incidents.join(
        causes, (clean_incidents["incident_category"] == causes["__category"])
        & (_type_or_none(clean_incidents["incident_type"]) == causes["__type"]), "left")
    return joined.select(
        "incident_id", "trip_id", "truck_id", "driver_id",
        F.to_date("incident_date").alias("incident_day"), "incident_category_sk",
        "location_city", "location_state", "description",
        F.col("preventable_flag").cast("int").alias("preventable_flag"),
        "vehicle_damage_cost", "cargo_damage_cost", "claim_amount")


def month_key(month: Column, start=RULES.calendar_start, end=RULES.calendar_end) -> Column:
    """A month's date as the integer yyyymmdd when inside the calendar, else NULL."""
    return F.when(month.between(F.lit(start), F.lit(end)),
                  F.date_format(month, "yyyyMMdd").cast("int"))


def fact_truck_monthly_snapshot(truck_utilization: DataFrame, truck_dim: DataFrame) -> DataFrame:
    """Supplied truck-month metrics keyed by month and truck surrogate keys."""
    keys = truck_dim.select("truck_id", "truck_sk")
    return truck_utilization.join(keys, "truck_id", "left").select(
        month_key(F.col("month")).alias("month_sk"), "truck_sk",
        F.col("trips_completed").cast("int").alias("trips_completed"), "total_miles",
        "total_revenue", "average_mpg",
        F.col("maintenance_events").cast("int").alias("maintenance_events"),
        "maintenance_cost", "downtime_hours", "utilization_rate")


def fact_driver_monthly_snapshot(driver_metrics: DataFrame, driver_dim: DataFrame) -> DataFrame:
    """Supplied driver-month metrics keyed by month and driver surrogate keys."""
    keys = driver_dim.select("driver_id", "driver_sk")
    return driver_metrics.join(keys, "driver_id", "left").select(
        month_key(F.col("month")).alias("month_sk"), "driver_sk", "trips_completed",
        "total_miles", "total_revenue", "average_mpg", "total_fuel_gallons",
        "on_time_delivery_rate", "average_idle_hours")
