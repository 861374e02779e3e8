"""Jobs on single trips: empty moves, double bookings, driver months, repair costs, and arrivals without a time.

Rows that repeat a trip, a load or a supplied month are copies and count once. A trip runs from its first
pickup scan to its last delivery scan; scans without an actual time don't count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulstar.functions.timestamps import minutes_between
from haulstar.rules import RULES, UNKNOWN_DRIVER, UNKNOWN_TRUCK

EARTH_RADIUS_MILES = 3_958.8


def _trip_ends(clean_events: DataFrame) -> DataFrame:
    """``trip_id`` with the times of its first pickup and last delivery and, as ``first`` and ``last``, those scans' facilities.

    Whatever a trip lacks is NULL. Times and scans are aggregates of their own, so each job shuffles only those it uses.
    """
    time, pickup, delivery = F.col("actual_datetime"), F.col("event_type") == "Pickup", F.col("event_type") == "Delivery"
    # The longer before the end of time, the later a scan ranks: the last delivery is a minimum too, so ties
    # go to the smallest event ID at both ends.
    back = F.lit(dt.datetime(9999, 12, 31)).cast("timestamp_ntz") - time
    scans = clean_events.where(time.isNotNull() & F.col("event_type").isin("Pickup", "Delivery"))
    return scans.groupBy("trip_id").agg(
        F.min(F.when(pickup, time)).alias("trip_start"), F.max(F.when(delivery, time)).alias("trip_end"),
        F.min(F.when(pickup, F.struct(time.alias("time"), "event_id", "facility_id"))).alias("first"),
        F.min(F.when(delivery, F.struct(back, "event_id", "facility_id"))).alias("last"))


def _miles(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance between two points given in degrees."""
    a, b = F.radians(lat1), F.radians(lat2)
    half = (F.pow(F.sin((b - a) / 2), 2)
            + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2))
    return 2 * EARTH_RADIUS_MILES * F.asin(F.sqrt(F.when(half > 1, 1.0).otherwise(half)))


def truck_empty_miles(clean_trips: DataFrame, clean_events: DataFrame, facilities: DataFrame) -> DataFrame:
    """Miles that each truck runs empty between its trips, per month, beside its loaded miles.

    An empty move leads from the facility of one trip's delivery to that of the next trip's pickup, as the crow
    flies. Its length is unknown where a facility is. Moves count in the month in which they end.
    """
    ends = _trip_ends(clean_events).where("first IS NOT NULL AND last IS NOT NULL").select(
        "trip_id", F.col("first.time").alias("trip_start"), F.col("first.facility_id").alias("pickup_facility"),
        F.col("last.facility_id").alias("dropoff_facility"))
    trips = (clean_trips.dropDuplicates(["trip_id"]).where(F.col("truck_id") != UNKNOWN_TRUCK)
             .select("trip_id", "truck_id", "actual_distance_miles").join(ends, "trip_id"))
    order = Window.partitionBy("truck_id").orderBy("trip_start", "trip_id")
    moves = trips.select(
        "truck_id", F.trunc(F.to_date("trip_start"), "month").alias("month"), "actual_distance_miles", "pickup_facility",
        F.lag("dropoff_facility").over(order).alias("left_facility"), (F.row_number().over(order) > 1).alias("moved"))

    def places(column: str, prefix: str) -> DataFrame:
        return facilities.select(F.col("facility_id").alias(column), F.col("latitude").alias(f"{prefix}_lat"),
                                 F.col("longitude").alias(f"{prefix}_lon"))

    located = (moves.join(places("left_facility", "left"), "left_facility", "left")
               .join(places("pickup_facility", "pickup"), "pickup_facility", "left")
               .withColumn("miles", F.when(F.col("moved"), _miles(*(F.col(c) for c in ("left_lat", "left_lon", "pickup_lat", "pickup_lon"))))))
    months = located.groupBy("truck_id", "month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.coalesce(F.sum("actual_distance_miles"), F.lit(0.0)).alias("loaded_miles"),
        F.coalesce(F.sum("miles"), F.lit(0.0)).alias("empty_miles"),
        F.count_if(F.col("moved") & F.col("miles").isNull()).alias("unknown_moves"))
    return months.withColumn("empty_share", F.try_divide("empty_miles", F.col("loaded_miles") + F.col("empty_miles")))


def double_booked_assets(clean_trips: DataFrame, clean_events: DataFrame) -> DataFrame:
    """Trips during which the same truck or driver was on another trip too, with the number of such trips and the
    minutes shared with any of them.

    No pairs of trips are built. Each asset's starts and ends are put in order of time with running counts, and a trip
    reads off at its own two ends how many others began before it ended, how many had ended when it began, and for
    how long two or more trips were running in between.
    """
    trips = (clean_trips.dropDuplicates(["trip_id"]).select("trip_id", "truck_id", "driver_id")
             .join(_trip_ends(clean_events), "trip_id").where("trip_start < trip_end"))
    asset = ["is_truck", "asset_id"]
    booked = trips.select("trip_id", "trip_start", "trip_end", F.inline(F.array(
        F.struct(F.lit(True).alias("is_truck"), F.col("truck_id").alias("asset_id")),
        F.struct(F.lit(False).alias("is_truck"), F.col("driver_id").alias("asset_id"))))
    ).where(~F.col("asset_id").isin(UNKNOWN_TRUCK, UNKNOWN_DRIVER))
    # Trips are split into their two ends only after the shuffle, which halves its rows.
    moments = booked.repartition(*asset).select(*asset, "trip_id", F.inline(F.array(
        F.struct(F.col("trip_start").alias("at"), F.lit(1).alias("starts")),
        F.struct(F.col("trip_end").alias("at"), F.lit(0).alias("starts")))))
    # Trips that end at a time come before those that start then: they don't clash.
    order = Window.partitionBy(*asset).orderBy("at", "starts")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    started = F.sum("starts").over(so_far) - F.col("starts")
    ended = F.row_number().over(order) - 1 - started
    since = F.timestamp_diff("MICROSECOND", F.lag("at").over(order), F.col("at"))
    counted = moments.select(*asset, "trip_id", "at", F.when(F.col("starts") == 1, ended).otherwise(started).alias("others"),
                             F.when(started - ended > 1, since).otherwise(0).alias("shared"))
    by_time = Window.partitionBy(*asset).orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    timeline = counted.withColumn("shared", F.sum("shared").over(by_time))
    # The end of each trip looks back at its start. Dealt by trip, a busy asset's rows are spread over all tasks.
    trip = Window.partitionBy("trip_id", "is_truck").orderBy("at")
    return timeline.repartition("trip_id").select(
        F.when(F.col("is_truck"), "truck").otherwise("driver").alias("asset_type"), "asset_id", "trip_id",
        F.lag("at").over(trip).alias("trip_start"), F.col("at").alias("trip_end"),
        (F.col("others") - F.lag("others").over(trip) - 1).alias("clashing_trips"),
        ((F.col("shared") - F.lag("shared").over(trip)) / F.lit(60_000_000.0)).alias("clash_minutes")).where("clashing_trips > 0")


def reconcile_driver_months(clean_trips: DataFrame, loads: DataFrame, supplied: DataFrame,
                            tolerance: float = 0.05) -> DataFrame:
    """Supplied monthly driver figures beside those of the completed trips behind them.

    ``status`` says whether a driver's month is ``missing`` from the supplied figures, ``unsupported`` by any trip, or
    whether both sides have it and it ``differs`` (in trips, or by more than ``tolerance`` in miles or revenue) or ``agrees``.
    """
    trips = (clean_trips.dropDuplicates(["trip_id"])
             .where((F.col("trip_status") == "Completed") & (F.col("driver_id") != UNKNOWN_DRIVER))
             .select("load_id", "driver_id", "actual_distance_miles"))
    actual = (trips.join(loads.dropDuplicates(["load_id"]).select("load_id", "load_date", "revenue"), "load_id")
              .groupBy("driver_id", F.trunc("load_date", "month").alias("month"))
              .agg(F.count(F.lit(1)).alias("actual_trips"),
                   F.coalesce(F.sum("actual_distance_miles"), F.lit(0.0)).alias("actual_miles"),
                   F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("actual_revenue")))
    given = supplied.dropDuplicates(["driver_id", "month"]).select(
        "driver_id", "month", F.col("trips_completed").cast("long").alias("supplied_trips"),
        F.col("total_miles").alias("supplied_miles"), F.col("total_revenue").alias("supplied_revenue"))
    differs = ((F.col("supplied_trips") != F.col("actual_trips"))
               | (F.abs(F.col("supplied_miles") - F.col("actual_miles")) > tolerance)
               | (F.abs(F.col("supplied_revenue") - F.col("actual_revenue")) > tolerance))
    status = (F.when(F.col("supplied_trips").isNull(), "missing").when(F.col("actual_trips").isNull(), "unsupported")
              .when(differs, "differs").otherwise("agrees"))
    return given.join(actual, ["driver_id", "month"], "full").select(
        "driver_id", "month", "supplied_trips", "actual_trips", "supplied_miles", "actual_miles",
        "supplied_revenue", "actual_revenue", status.alias("status"))


def profit_after_maintenance(shipment_rows: DataFrame, clean_maintenance: DataFrame) -> DataFrame:
    """Each trip's margin less its part of what its truck's repairs cost in that month.

    A truck's trips of a month share its repairs by their miles (NULL or negative: none). Trips of the placeholder
    truck carry no repairs, nor do those of a month in which the truck has no miles.
    """
    month = ["truck_id", "month"]
    miles = F.greatest(F.coalesce("actual_distance_miles", F.lit(0.0)), F.lit(0.0))
    trips = shipment_rows.select("trip_id", "truck_id", F.trunc("load_date", "month").alias("month"), "net_trip_margin",
                                 miles.alias("miles")).dropDuplicates(["trip_id"])
    repairs = (clean_maintenance.dropDuplicates(["maintenance_id"])
               .groupBy("truck_id", F.trunc("maintenance_date", "month").alias("month")).agg(F.sum("total_cost").alias("repair_cost")))
    driven = trips.where(F.col("truck_id") != UNKNOWN_TRUCK).groupBy(*month).agg(F.sum("miles").alias("month_miles"))
    charged = driven.where("month_miles > 0").join(repairs, month)
    share = F.coalesce(F.col("repair_cost") * (F.col("miles") / F.col("month_miles")), F.lit(0.0))
    return (trips.join(charged, month, "left").withColumn("maintenance_share", share)
            .select("trip_id", *month, "net_trip_margin", "maintenance_share",
                    (F.col("net_trip_margin") - F.col("maintenance_share")).alias("profit_after_maintenance")))


def sla_compliance_bounds(clean_events: DataFrame, limit_minutes: float = RULES.sla_limit_minutes) -> DataFrame:
    """Lowest and highest possible SLA compliance per month, given that some arrivals have no actual time.

    Such an arrival lies between the trip's first pickup and last delivery. It is late if the pickup was past the
    limit already, on time if the delivery was within it, and open if neither holds or the two contradict each other.
    """
    arrivals = (clean_events.where((F.col("event_type") == RULES.arrival_event_type) & F.col("scheduled_datetime").isNotNull())
                .dropDuplicates(["event_id"]).select("trip_id", "scheduled_datetime", "actual_datetime"))
    scan_time = F.col("actual_datetime")
    ends = clean_events.where(scan_time.isNotNull() & F.col("event_type").isin("Pickup", "Delivery")).groupBy("trip_id").agg(
        F.min(F.when(F.col("event_type") == "Pickup", scan_time)).alias("picked_up"),
        F.max(F.when(F.col("event_type") == "Delivery", scan_time)).alias("delivered"))

    def past_limit(time: str) -> Column:
        return minutes_between(F.col("scheduled_datetime"), F.col(time)) > limit_minutes

    month = F.trunc(F.to_date("scheduled_datetime"), "month").alias("month")
    timed = arrivals.where(scan_time.isNotNull()).select(
        month, F.lit(False).alias("dropped"), past_limit("actual_datetime").alias("late"), F.lit(False).alias("open"))
    surely_late, surely_on_time = F.coalesce(past_limit("picked_up"), F.lit(False)), F.coalesce(~past_limit("delivered"), F.lit(False))
    dropped = arrivals.where(scan_time.isNull()).join(ends, "trip_id", "left").select(
        month, F.lit(True), surely_late & ~surely_on_time, surely_late == surely_on_time)
    counts = timed.unionAll(dropped).groupBy("month").agg(
        F.count(F.lit(1)).alias("arrivals"), F.count_if("dropped").alias("telematics_drops"),
        F.count_if("late").alias("late_arrivals"), F.count_if("open").alias("open_arrivals"))
    on_time_or_open = F.col("arrivals") - F.col("late_arrivals")
    return counts.select("*", ((on_time_or_open - F.col("open_arrivals")) / F.col("arrivals")).alias("lowest_compliance"),
                         (on_time_or_open / F.col("arrivals")).alias("highest_compliance"))
