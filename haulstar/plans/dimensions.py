"""Dimensions of the fleet star schema.

Each dimension carries a dense surrogate key (1..n in natural-key byte
order, built without a single-partition window), every staged column, and its
calculated columns. Fleet-wide scalars (the data's last dispatch date, the
company's billed revenue) are one-row aggregates attached as scalar
subqueries, so no join fans out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from haulstar.operators.keys import dense_keys
from haulstar.rules import HIGH_RISK_TIER, NO_DELAY, NORMAL_TIER, RULES, UNKNOWN_DELAY


def last_dispatch_day(clean_trips: DataFrame) -> Column:
    """The data's "as of" day: the latest dispatch date of the cleaned trips."""
    return clean_trips.agg(F.max(F.to_date("dispatch_date"))).scalar()


def billed_revenue(loads: DataFrame) -> Column:
    """A load's billed revenue: revenue plus surcharges, NULL if any part is NULL."""
    return F.col("revenue") + F.col("fuel_surcharge") + F.col("accessorial_charges")


def driver_rows(staged_drivers: DataFrame, clean_trips: DataFrame,
                clean_incidents: DataFrame) -> DataFrame:
    """Drivers with tenure in days and at-fault incidents per year of tenure (no key)."""
    as_of = last_dispatch_day(clean_trips)
    at_fault = (clean_incidents.filter(F.col("at_fault_flag"))
                .groupBy("driver_id").agg(F.count(F.lit(1)).alias("__at_fault")))
    tenure = F.datediff(F.coalesce(F.col("termination_date"), as_of), F.col("hire_date"))
    # These widths leave the quotient enough places to be rounded only once.
    incidents = (F.coalesce(F.col("__at_fault"), F.lit(0)) * 365).cast("decimal(16,0)")
    per_year = F.try_divide(incidents, F.col("driver_tenure_days").cast("decimal(10,0)"))
    drivers = (staged_drivers.join(at_fault, "driver_id", "left")
               .withColumn("driver_tenure_days", tenure.cast("int"))
               .withColumn("driver_safety_risk_index",
                           F.round(per_year, 4).cast("double"))
               .select(*staged_drivers.columns, "driver_tenure_days",
                       "driver_safety_risk_index"))
    return drivers


def dim_driver(staged_drivers: DataFrame, clean_trips: DataFrame,
               clean_incidents: DataFrame) -> DataFrame:
    """Driver dimension: driver rows with a dense key by driver ID."""
    return dense_keys(driver_rows(staged_drivers, clean_trips, clean_incidents),
                      ["driver_id"], "driver_sk")


def truck_rows(staged_trucks: DataFrame, clean_trips: DataFrame,
               ready_status: str = RULES.ready_status,
               min_days_owned: int = RULES.underutilized_min_days_owned,
               max_miles: float = RULES.underutilized_max_miles) -> DataFrame:
    """Trucks with age in years and a flag for ready trucks that have barely
    been driven (no key)."""
    as_of = last_dispatch_day(clean_trips)
    miles = clean_trips.groupBy("truck_id").agg(F.sum("actual_distance_miles").alias("__miles"))
    lifetime_miles = F.coalesce(F.col("__miles"), F.lit(0.0))
    underused = ((F.col("status") == F.lit(ready_status))
                 & (F.datediff(as_of, F.col("acquisition_date")) > min_days_owned)
                 & (lifetime_miles < max_miles))
    trucks = (staged_trucks.join(miles, "truck_id", "left")
              .withColumn("truck_age_years", (F.year(as_of) - F.col("model_year")).cast("int"))
              .withColumn("is_underutilized_asset",
                          F.when(F.coalesce(underused, F.lit(False)), 1).otherwise(0))
              .select(*staged_trucks.columns, "truck_age_years", "is_underutilized_asset"))
    return trucks


def dim_truck(staged_trucks: DataFrame, clean_trips: DataFrame, **rules) -> DataFrame:
    """Truck dimension: truck rows with a dense key by truck ID."""
    return dense_keys(truck_rows(staged_trucks, clean_trips, **rules), ["truck_id"], "truck_sk")


def customer_billing(customers: DataFrame, loads: DataFrame,
                     share_limit: float = RULES.concentration_share) -> DataFrame:
    """Customers with their billed revenue, share of company revenue and risk tier.

    The company total covers every load, including loads of unknown or
    missing customers. Both sums pre-aggregate per task, so a customer
    booking a large share of all loads does not skew the shuffle.
    """
    billed = loads.select("customer_id", billed_revenue(loads).alias("__billed"))
    total = billed.agg(F.sum("__billed")).scalar()
    own = billed.groupBy("customer_id").agg(F.sum("__billed").alias("billed_revenue"))
    share = F.try_divide(F.col("billed_revenue"), total)
    return (customers.join(own, "customer_id", "left")
            .withColumn("revenue_share", share)
            .withColumn("concentration_risk_tier",
                        F.when(F.coalesce(share > share_limit, F.lit(False)),
                               F.lit(HIGH_RISK_TIER)).otherwise(F.lit(NORMAL_TIER))))


def customer_rows(staged_customers: DataFrame, loads: DataFrame,
                  share_limit: float = RULES.concentration_share) -> DataFrame:
    """Customers with a concentration tier for those billing over the share limit (no key)."""
    return customer_billing(staged_customers, loads, share_limit).select(
        *staged_customers.columns, "concentration_risk_tier")


def dim_customer(staged_customers: DataFrame, loads: DataFrame,
                 share_limit: float = RULES.concentration_share) -> DataFrame:
    """Customer dimension: customer rows with a dense key by customer ID."""
    return dense_keys(customer_rows(staged_customers, loads, share_limit),
                      ["customer_id"], "customer_sk")


def dim_facility(staged_facilities: DataFrame) -> DataFrame:
    return dense_keys(staged_facilities, ["facility_id"], "facility_sk")


def route_name() -> Column:
    """``<origin city>, <origin state> -> <destination city>, <destination state>``."""
    return F.concat(F.col("origin_city"), F.lit(", "), F.col("origin_state"), F.lit(" -> "),
                    F.col("destination_city"), F.lit(", "), F.col("destination_state"))


def route_rows(staged_routes: DataFrame) -> DataFrame:
    """Routes with their readable lane name (no key)."""
    return staged_routes.withColumn("route_name", route_name())


def dim_route(staged_routes: DataFrame) -> DataFrame:
    return dense_keys(route_rows(staged_routes), ["route_id"], "route_sk")


def dim_trailer(staged_trailers: DataFrame) -> DataFrame:
    return dense_keys(staged_trailers, ["trailer_id"], "trailer_sk")


def incident_category_rows(clean_incidents: DataFrame) -> DataFrame:
    """Delay causes: each (category, type) seen on incidents, plus the two defaults (no key).

    Flags are 1 when any incident of the pair has them. The pairs are few
    (categories times types), so the grouped result is small.
    """
    def flag(column: str) -> Column:
        return F.max(F.col(column).cast("int"))

    seen = (clean_incidents.filter(F.col("incident_category").isNotNull())
            .groupBy("incident_category", "incident_type")
            .agg(flag("at_fault_flag").alias("at_fault_flag"),
                 flag("injury_flag").alias("injury_flag"),
                 flag("preventable_flag").alias("is_preventable")))
    spark = clean_incidents.sparkSession
    schema = T.StructType([T.StructField("incident_category", T.StringType()),
                           T.StructField("incident_type", T.StringType()),
                           T.StructField("at_fault_flag", T.IntegerType()),
                           T.StructField("injury_flag", T.IntegerType()),
                           T.StructField("is_preventable", T.IntegerType())])
    defaults = spark.createDataFrame([(NO_DELAY, "None", 0, 0, 0),
                                      (UNKNOWN_DELAY, "Unknown", 0, 0, 0)], schema)
    return seen.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).unionByName(defaults)


def dim_incident_category(clean_incidents: DataFrame) -> DataFrame:
    """Delay-cause dimension keyed by category, then type (NULL type last)."""
    return dense_keys(incident_category_rows(clean_incidents),
                      ["incident_category", "incident_type"], "incident_category_sk")


def dim_date(spark: SparkSession, start: dt.date = RULES.calendar_start,
             end: dt.date = RULES.calendar_end, pad_names: bool = False) -> DataFrame:
    """One row per calendar day from ``start`` to ``end`` (both included).

    The spine's size is set by the two dates, not by the data. With
    ``pad_names`` the day and month names are padded with spaces to nine
    characters, as some reporting databases print them.
    """
    return _calendar_days(spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("full_date")), pad_names)


def dim_date_covering(dated: DataFrame, column: str, start: dt.date = RULES.calendar_start,
                      end: dt.date = RULES.calendar_end, pad_names: bool = False) -> DataFrame:
    """The date dimension over the calendar span widened to cover every date of
    ``column`` in ``dated``, so no fact date lacks a day. The bounds are one-row
    aggregates of the data, computed when the dimension is."""
    span = dated.agg(F.min(column), F.max(column))
    first = F.least(F.lit(start), span.select(F.col(f"min({column})")).scalar())
    last = F.greatest(F.lit(end), span.select(F.col(f"max({column})")).scalar())
    return _calendar_days(dated.sparkSession.range(1).select(
        F.explode(F.sequence(first, last)).alias("full_date")), pad_names)


def _calendar_days(days: DataFrame, pad_names: bool) -> DataFrame:
    def name(fmt: str) -> Column:
        text = F.date_format("full_date", fmt)
        return F.rpad(text, 9, " ") if pad_names else text

    return days.select(
        F.date_format("full_date", "yyyyMMdd").cast("int").alias("date_sk"),
        "full_date",
        name("EEEE").alias("day_of_week"),
        name("MMMM").alias("month_name"),
        F.month("full_date").alias("month_number"),
        F.quarter("full_date").alias("quarter"),
        F.year("full_date").alias("year"),
        F.dayofweek("full_date").isin(1, 7).cast("int").alias("is_weekend"))
