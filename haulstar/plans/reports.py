"""Report queries behind the fleet dashboard's visuals.

Every report aggregates the facts to its grain first and joins dimension
attributes to the small result. Orderings over an unbounded set (drivers,
routes) use the range-partitioned numbering of ``operators.keys`` or a
top-k, never a single-partition window over fact rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulstar.functions.arithmetic import minus0, plus0, share
from haulstar.operators.keys import numbered, running_sums
from haulstar.plans.measures import sla_compliance, with_ratios
from haulstar.rules import RULES, UNKNOWN_DRIVER, UNKNOWN_TRUCK


def _sla_parts(rows: DataFrame, *by) -> DataFrame:
    return rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.sum("is_sla_breached").cast("long").alias("late_trips"))


def route_sla_ranking(shipment_rows: DataFrame, route_dim: DataFrame) -> DataFrame:
    """Routes from worst to best SLA compliance, with the lane name."""
    parts = (_sla_parts(shipment_rows.filter(F.col("route_id").isNotNull()), "route_id")
             .withColumn("sla_compliance",
                         sla_compliance(F.col("total_trips"), F.col("late_trips"))))
    named = parts.join(route_dim.select("route_id", "route_name"), "route_id", "left")
    ranked = numbered(named, [F.col("sla_compliance").asc_nulls_last(),
                              F.col("route_id").asc_nulls_last()], "rank")
    return ranked.select("route_id", "route_name", "total_trips", "late_trips",
                         "sla_compliance", F.col("rank").cast("int").alias("rank"))


def measures_by_customer_type(shipment_rows: DataFrame, customers: DataFrame) -> DataFrame:
    """Core measures by customer type and load type, as a dashboard filter
    on the customer dimension would slice them.

    Shipments are first summed per (customer, load type), so a customer
    booking a large share of all loads reaches the customer join as one row.
    """
    return slice_measures(shipment_rows, {"customer": customers},
                          ["customer_type", "load_type"]).select(
        "customer_type", "load_type", "total_revenue", "total_profit", "total_trips",
        "sla_compliance")


# Dimension tables a slice can draw attributes from, with the key they share with shipments.
SLICE_KEYS = {"customer": "customer_id", "route": "route_id", "driver": "driver_id",
              "truck": "truck_id", "facility": "facility_id", "date": "load_date"}


def _additive_parts() -> list:
    delayed = F.col("delay_duration_minutes") > 0
    return [
        F.sum("revenue").alias("total_revenue"),
        F.sum("total_trip_cost").alias("total_cost"),
        F.sum("net_trip_margin").alias("total_profit"),
        F.sum("actual_distance_miles").alias("total_miles"),
        F.count(F.lit(1)).alias("total_trips"),
        F.sum("is_sla_breached").cast("long").alias("late_trips"),
        F.count_if(delayed).alias("delay_incident_count"),
        F.sum(F.when(delayed, F.col("delay_duration_minutes"))).alias("__delay_sum"),
    ]


def _combine_parts() -> list:
    return [
        F.sum("total_revenue").alias("total_revenue"),
        F.sum("total_cost").alias("total_cost"),
        F.sum("total_profit").alias("total_profit"),
        F.sum("total_miles").alias("total_miles"),
        F.sum("total_trips").cast("long").alias("total_trips"),
        F.sum("late_trips").cast("long").alias("late_trips"),
        F.sum("delay_incident_count").cast("long").alias("delay_incident_count"),
        F.sum("__delay_sum").alias("__delay_sum"),
    ]


def slice_measures(shipment_rows: DataFrame, dimensions: dict[str, DataFrame],
                   by: Sequence[str], where=None) -> DataFrame:
    """Core measures by any shipment columns and dimension attributes.

    ``dimensions`` maps a dimension name of ``SLICE_KEYS`` to its table;
    ``by`` names shipment columns or attributes of those tables, and
    ``where`` optionally filters on them, as a dashboard slicer would.
    Shipments are summed per natural key first (every measure is built from
    additive parts), so hot keys are pre-aggregated before any join.
    """
    by = list(by)
    ship_columns = set(shipment_rows.columns)
    keys = [SLICE_KEYS[name] for name in dimensions]
    group = sorted({c for c in by if c in ship_columns} | set(keys))
    parts = shipment_rows.groupBy(*group).agg(*_additive_parts())
    for name, table in dimensions.items():
        key = SLICE_KEYS[name]
        wanted = [c for c in table.columns if c != key and c not in parts.columns]
        dim_key = "full_date" if name == "date" else key
        dim = table.select(F.col(dim_key).alias(key), *wanted)
        parts = parts.join(dim, key, "left")
    if where is not None:
        parts = parts.filter(where)
    combined = parts.groupBy(*by).agg(*_combine_parts())
    return with_ratios(combined).withColumn(
        "avg_delay_minutes", F.try_divide(F.col("__delay_sum"), F.col("delay_incident_count"))
    ).drop("__delay_sum")


def volume_vs_sla(shipment_rows: DataFrame, grain: str = "quarter") -> DataFrame:
    """Shipment volume against SLA compliance per calendar month, quarter or year."""
    periods = {"month": [F.month("load_date").alias("month")],
               "quarter": [F.quarter("load_date").alias("quarter")],
               "year": []}
    if grain not in periods:
        raise ValueError(f"grain must be one of {sorted(periods)}")
    dated = shipment_rows.filter(F.col("load_date").isNotNull())
    parts = _sla_parts(dated, F.year("load_date").alias("year"), *periods[grain])
    return parts.select("year", *[grain] if grain != "year" else [], "total_trips", "late_trips",
                        sla_compliance(F.col("total_trips"), F.col("late_trips"))
                        .alias("sla_compliance"))


def volume_vs_sla_by_quarter(shipment_rows: DataFrame) -> DataFrame:
    """Shipment volume against SLA compliance per calendar quarter."""
    return volume_vs_sla(shipment_rows, "quarter")


def facility_performance(shipment_rows: DataFrame, facilities: DataFrame) -> DataFrame:
    """Volume and profit per arrival facility, with coordinates for the map."""
    per_facility = (shipment_rows.filter(F.col("facility_id").isNotNull())
                    .groupBy("facility_id")
                    .agg(F.count(F.lit(1)).alias("shipments"),
                         F.sum("net_trip_margin").alias("total_profit")))
    return (facilities.select("facility_id", "facility_name", "latitude", "longitude")
            .join(per_facility, "facility_id", "left")
            .select("facility_id", "facility_name", "latitude", "longitude",
                    F.coalesce(F.col("shipments"), F.lit(0)).cast("long").alias("shipments"),
                    "total_profit"))


def top_bottom_routes(shipment_rows: DataFrame, k: int = 5) -> DataFrame:
    """The k most and k least profitable routes by summed trip margin.

    Each side is a top-k (partial top-k per task, then a merge of k rows per
    task), so no task sees more than k rows per partition.
    """
    totals = (shipment_rows.filter(F.col("route_id").isNotNull())
              .groupBy("route_id").agg(F.sum("net_trip_margin").alias("total_profit"))
              .filter(F.col("total_profit").isNotNull()))
    top = totals.orderBy(F.col("total_profit").desc(), F.col("route_id").asc()).limit(k)
    bottom = totals.orderBy(F.col("total_profit").asc(), F.col("route_id").asc()).limit(k)
    # k rows per side: ranking them is a window over at most k rows.
    top = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("total_profit").desc(), F.col("route_id").asc())))
    bottom = bottom.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("total_profit").asc(), F.col("route_id").asc())))
    return (top.select(F.lit("top").alias("side"), F.col("rank").cast("int").alias("rank"),
                       "route_id", "total_profit")
            .unionByName(bottom.select(F.lit("bottom").alias("side"),
                                       F.col("rank").cast("int").alias("rank"),
                                       "route_id", "total_profit")))


def delay_pareto(shipment_rows: DataFrame, min_delay: float = 0.0) -> DataFrame:
    """Delayed shipments by cause, largest first, with the cumulative share."""
    counts = (shipment_rows.filter(F.col("delay_duration_minutes") > min_delay)
              .groupBy("delay_cause").agg(F.count(F.lit(1)).alias("delayed_shipments")))
    ranked = running_sums(counts, [F.col("delayed_shipments").desc(), F.col("delay_cause").asc_nulls_last()],
                          {"rank": F.lit(1), "__so_far": F.col("delayed_shipments")})
    everything = ranked.agg(F.sum("delayed_shipments")).scalar()
    return ranked.select("delay_cause", F.col("rank").cast("int").alias("rank"), "delayed_shipments",
                         (F.col("__so_far").cast("double") / everything.cast("double")).alias("cumulative_share"))


def driver_ranking(shipment_rows: DataFrame, driver_dim: DataFrame) -> DataFrame:
    """Drivers ranked by on-time share, then by lowest safety risk index."""
    parts = (_sla_parts(shipment_rows.filter(F.col("driver_id") != UNKNOWN_DRIVER), "driver_id")
             .withColumnRenamed("total_trips", "trips")
             .withColumn("sla_compliance", sla_compliance(F.col("trips"), F.col("late_trips"))))
    risk = (driver_dim.filter(F.col("driver_id") != UNKNOWN_DRIVER)
            .groupBy("driver_id").agg(F.min("driver_safety_risk_index")
                                      .alias("driver_safety_risk_index")))
    rows = parts.join(risk, "driver_id", "left").withColumn(
        "__sla_desc", -F.col("sla_compliance"))
    ranked = numbered(rows, ["__sla_desc", "driver_safety_risk_index"], "rank", method="rank")
    return ranked.select("driver_id", "trips", "sla_compliance", "driver_safety_risk_index",
                         F.col("rank").cast("int").alias("rank"))


def truck_age_vs_maintenance(truck_dim: DataFrame, maintenance_fact: DataFrame) -> DataFrame:
    """Each truck's age beside its maintenance spend, with the fleet-wide correlation."""
    spend = maintenance_fact.groupBy("truck_id").agg(F.sum("total_cost").alias("maintenance_cost"))
    trucks = (truck_dim.filter(F.col("truck_id") != UNKNOWN_TRUCK)
              .select("truck_id", "truck_age_years")
              .join(spend, "truck_id", "left"))
    both = trucks.filter(F.col("truck_age_years").isNotNull()
                         & F.col("maintenance_cost").isNotNull())
    age = F.col("truck_age_years").cast("double")
    corr = both.agg(F.try_divide(F.covar_pop(age, "maintenance_cost"),
                                 F.stddev_pop(age) * F.stddev_pop("maintenance_cost"))).scalar()
    return trucks.select("truck_id", "truck_age_years", "maintenance_cost",
                         F.when(~F.isnan(corr), corr).alias("age_cost_correlation"))


def cost_decomposition(shipment_rows: DataFrame, maintenance_fact: DataFrame) -> DataFrame:
    """Trip cost split into mileage, fuel and safety parts by year and truck,
    with year and overall subtotals, and repair downtime beside each truck."""
    parts = shipment_rows.select(
        F.year("load_date").alias("year"), "truck_id",
        (F.col("actual_distance_miles") * F.col("base_rate_per_mile")).alias("base"),
        F.coalesce(F.col("fuel_cost"), F.lit(0.0)).alias("fuel"),
        F.coalesce(F.col("safety_cost"), F.lit(0.0)).alias("safety"),
        F.col("total_trip_cost").alias("total"))
    rolled = parts.rollup("year", "truck_id").agg(
        F.sum("base").alias("base_cost"), F.sum("fuel").alias("fuel_cost"),
        F.sum("safety").alias("safety_cost"), F.sum("total").alias("total_cost"),
        F.grouping_id().alias("__level"))
    level = (F.when(F.col("__level") == 0, "truck").when(F.col("__level") == 1, "year")
             .otherwise("all"))
    downtime = (maintenance_fact.groupBy("truck_id", F.year("maintenance_date").alias("year"))
                .agg(F.sum("downtime_hours").alias("__downtime")))
    joined = rolled.join(downtime, ["truck_id", "year"], "left")
    return joined.select(
        level.alias("level"), "year", "truck_id", "base_cost", "fuel_cost", "safety_cost",
        "total_cost",
        F.when(F.col("__level") == 0, F.col("__downtime")).alias("downtime_hours"))


def damage_by_category(incident_rows: DataFrame) -> DataFrame:
    """Incident counts and damage cost per incident category (claims not deducted)."""
    sums = incident_rows.groupBy("incident_category").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.sum("vehicle_damage_cost").alias("vehicle_damage"),
        F.sum("cargo_damage_cost").alias("cargo_damage"))
    return sums.withColumn("total_damage", plus0(F.col("vehicle_damage"), F.col("cargo_damage")))


def asset_watchlist(truck_dim: DataFrame, maintenance_fact: DataFrame,
                    costly: float = RULES.costly_repair_per_downtime_hour) -> DataFrame:
    """Trucks to review: underutilized ready trucks and trucks with repairs
    costing at least ``costly`` per hour of downtime."""
    repairs = maintenance_fact.groupBy("truck_id").agg(
        F.count_if(F.col("cost_per_downtime_hour") >= costly).alias("costly_repairs"),
        F.max("cost_per_downtime_hour").alias("max_cost_per_downtime_hour"))
    trucks = (truck_dim.filter(F.col("truck_id") != UNKNOWN_TRUCK)
              .select("truck_id", "status", "is_underutilized_asset")
              .join(repairs, "truck_id", "left")
              .withColumn("costly_repairs", F.coalesce(F.col("costly_repairs"), F.lit(0)).cast("long")))
    return trucks.filter((F.col("is_underutilized_asset") == 1) | (F.col("costly_repairs") > 0)).select(
        "truck_id", "status", "is_underutilized_asset", "costly_repairs",
        "max_cost_per_downtime_hour")


def restrict_to_facilities(shipment_rows: DataFrame, facilities: DataFrame,
                           states: Sequence[str] = ("TX", "GA")) -> DataFrame:
    """Row-level filter: shipments arriving at facilities in the entitled states.

    A semi join keeps each shipment row at most once, however many facility
    rows match.
    """
    allowed = facilities.filter(F.col("state").isin(list(states))).select("facility_id")
    return (shipment_rows.join(allowed, "facility_id", "left_semi")
            .select("load_id", "trip_id", "facility_id", "net_trip_margin"))


def restrict_to_entitlements(shipment_rows: DataFrame, entitlements: DataFrame,
                             region: str | None = None, user: str | None = None) -> DataFrame:
    """Row-level filter by an entitlement table of (facility_id, region, manager_email)."""
    allowed = entitlements
    if region is not None:
        allowed = allowed.filter(F.col("region") == region)
    if user is not None:
        allowed = allowed.filter(F.col("manager_email") == user)
    return shipment_rows.join(allowed.select("facility_id"), "facility_id", "left_semi")


def trip_details(shipment_rows: DataFrame, facilities: DataFrame,
                 facility_name: str | None = None, truck_id: str | None = None) -> DataFrame:
    """Drill-through shipment list with arrival times, cost, margin and delay,
    optionally for one arrival facility (by name) or one truck."""
    names = facilities.select("facility_id", "facility_name")
    rows = shipment_rows.join(names, "facility_id", "left")
    if facility_name is not None:
        rows = rows.filter(F.col("facility_name") == facility_name)
    if truck_id is not None:
        rows = rows.filter(F.col("truck_id") == truck_id)
    return rows.select(
        "load_id", "trip_id", "truck_id", "facility_name", "scheduled_datetime",
        "actual_datetime", "total_trip_cost", "net_trip_margin", "delay_duration_minutes")


def safety_yoy(shipment_rows: DataFrame, incident_rows: DataFrame,
               years: Sequence[int] = (2022, 2023, 2024)) -> DataFrame:
    """Per year: incidents and damage beside the year-over-year change in SLA compliance."""
    spark = shipment_rows.sparkSession
    year_list = spark.createDataFrame([(y,) for y in years], "year int")
    incident_year = F.year(F.to_date("incident_date"))
    incidents = (incident_rows.groupBy(incident_year.alias("year"))
                 .agg(F.count(F.lit(1)).alias("incidents"),
                      F.sum("vehicle_damage_cost").alias("__vehicle"),
                      F.sum("cargo_damage_cost").alias("__cargo")))
    sla = _sla_parts(shipment_rows, F.year("load_date").alias("year")).withColumn(
        "sla_compliance", sla_compliance(F.col("total_trips"), F.col("late_trips")))
    rows = (year_list.join(incidents, "year", "left").join(sla, "year", "left"))
    # One row per requested year: a handful of rows.
    prev = F.lag("sla_compliance").over(Window.orderBy("year"))
    return rows.select(
        "year", F.coalesce(F.col("incidents"), F.lit(0)).cast("long").alias("incidents"),
        plus0(F.col("__vehicle"), F.col("__cargo")).alias("damage"), "sla_compliance",
        minus0(F.col("sla_compliance"), prev).alias("sla_yoy_variance"))


def unallocated_delay_share(shipment_rows: DataFrame) -> DataFrame:
    """Split delayed shipments between placeholder ("unallocated") and known assets."""
    delayed = shipment_rows.filter(F.col("delay_duration_minutes") > 0)
    unallocated = (F.col("driver_id") == UNKNOWN_DRIVER) | (F.col("truck_id") == UNKNOWN_TRUCK)
    counts = delayed.agg(
        F.count_if(F.coalesce(unallocated, F.lit(False))).alias("unallocated"),
        F.count(F.lit(1)).alias("__all"))
    both = counts.select(F.explode(F.array(
        F.struct(F.lit("unallocated").alias("allocation"),
                 F.col("unallocated").alias("delayed_shipments")),
        F.struct(F.lit("allocated").alias("allocation"),
                 (F.col("__all") - F.col("unallocated")).alias("delayed_shipments")))).alias("r"),
        "__all")
    return both.select(
        "r.allocation", F.col("r.delayed_shipments").cast("long").alias("delayed_shipments"),
        F.coalesce(share(F.col("r.delayed_shipments"), F.col("__all")), F.lit(0.0)).alias("share"))


def customer_concentration(billing: DataFrame) -> DataFrame:
    """Each customer's share of company billed revenue and its risk tier."""
    return billing.select("customer_id", "customer_name", "billed_revenue", "revenue_share",
                          "concentration_risk_tier")


def approx_delay_quantiles_by_route(shipment_rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile delay per route.

    ``percentile_approx`` keeps a mergeable sketch per task, so a busy route
    is summarised without gathering its delays in one place; with the default
    accuracy the rank error is at most n/10000.
    """
    delays = shipment_rows.filter(F.col("route_id").isNotNull()
                                  & F.col("delay_duration_minutes").isNotNull())
    q = F.percentile_approx("delay_duration_minutes", [0.5, 0.9, 0.99], accuracy)
    return (delays.groupBy("route_id")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
            .select("route_id", "n", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"),
                    F.col("__q")[2].alias("p99")))


def approx_distinct_trips_by_facility_month(clean_events: DataFrame,
                                            lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct trips scanned per facility and month.

    Uses mergeable HyperLogLog sketches (``hll_sketch_agg``): each task builds
    a sketch per group and the sketches are unioned, so a busy hub is never
    gathered in one place. Small groups are counted exactly (the sketch keeps
    a list of hashes until it fills); with ``lg_config_k = 14`` the relative
    standard error of large groups is about 0.8%.
    """
    scans = clean_events.filter(F.col("facility_id").isNotNull() & F.col("trip_id").isNotNull()
                                & F.col("scheduled_datetime").isNotNull())
    return scans.groupBy("facility_id", F.year("scheduled_datetime").alias("year"),
                         F.month("scheduled_datetime").alias("month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("trip_id", lg_config_k)).cast("double")
        .alias("distinct_trips"))
