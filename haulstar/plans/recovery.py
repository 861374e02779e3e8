"""Lost links between trips, drivers and fuel receipts, and what the dashboard shows once they are restored.

Rows that repeat a trip or a receipt are copies and count once. Placeholder IDs are no IDs: they match nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulstar.plans.dashboard import as_measures, visuals
from haulstar.plans.warehouse import MART_TABLES, Warehouse
from haulstar.rules import UNKNOWN_DRIVER, UNKNOWN_TRUCK
from haulstar.sources.tables import write_tables

# The marts that depend on a trip's driver or a receipt's trip. All others are the same before and after the repairs.
REPAIRED_MARTS = ("shipment_rows", "fact_shipment", "fact_fuel_purchase")

# The visuals that show neither drivers nor costs of trips. They are the same before and after the repairs, too.
STEADY_VISUALS = ("volume_vs_sla_by_quarter", "delay_pareto", "truck_age_vs_maintenance", "damage_by_category", "asset_watchlist")

# Stands for every truck or every driver among the counted trips; cleaned IDs are never empty.
ANY = ""


def _trips_by_day(clean_trips: DataFrame) -> DataFrame:
    """Trips and smallest trip ID per dispatch day of each truck and driver, of each truck, and of each driver."""
    trips = clean_trips.select("trip_id", "truck_id", "driver_id", F.to_date("dispatch_date").alias("day")).distinct()
    return (trips.where("day IS NOT NULL")
            .groupingSets([["truck_id", "driver_id", "day"], ["truck_id", "day"], ["driver_id", "day"]], "truck_id", "driver_id", "day")
            .agg(F.count(F.lit(1)).alias("trips"), F.min("trip_id").alias("first_trip"))
            .fillna(ANY, ["truck_id", "driver_id"]))


def assign_stray_fuel(clean_fuel: DataFrame, clean_trips: DataFrame, max_days: int = 2) -> DataFrame:
    """The likely trip of each receipt whose trip ID is missing or unknown.

    A trip fits if it has the receipt's truck or driver, contradicts neither, and left on the day of purchase or up to
    ``max_days`` before. One with both the truck and the driver comes first, then the latest, then the smallest ID.

    Receipts never meet single trips: each looks up a few counts of trips by truck, driver and day, so a truck with
    very many trips and receipts costs no more than others.
    """
    strays = (clean_fuel.join(clean_trips.select("trip_id"), "trip_id", "left_anti")
              .select("fuel_purchase_id", "truck_id", "driver_id", "total_cost", F.to_date("purchase_date").alias("bought")).distinct())
    truck, driver = F.col("truck_id"), F.col("driver_id")
    has_truck, has_driver = truck != UNKNOWN_TRUCK, driver != UNKNOWN_DRIVER

    def lookup(truck_id: Column, driver_id: Column, rank: int) -> Column:
        return F.struct(truck_id.alias("truck_id"), driver_id.alias("driver_id"), F.lit(rank).alias("rank"))

    lookups = (F.when(has_truck & has_driver, F.array(lookup(truck, driver, 0), lookup(truck, F.lit(UNKNOWN_DRIVER), 1),
                                                      lookup(F.lit(UNKNOWN_TRUCK), driver, 1)))
               .when(has_truck, F.array(lookup(truck, F.lit(ANY), 1)))
               .when(has_driver, F.array(lookup(F.lit(ANY), driver, 1))))
    asked = (strays.select("fuel_purchase_id", "total_cost", "bought", F.inline_outer(lookups))
             .select("*", F.explode_outer(F.sequence(F.date_sub("bought", max_days), F.col("bought"))).alias("day")))
    best = F.min(F.when(F.col("trips").isNotNull(), F.struct("rank", F.date_diff("bought", "day").alias("age"), "first_trip")))
    return (asked.join(_trips_by_day(clean_trips), ["truck_id", "driver_id", "day"], "left")
            .groupBy("fuel_purchase_id")
            .agg(best.alias("best"), F.coalesce(F.sum("trips"), F.lit(0)).alias("fitting_trips"), F.any_value("total_cost").alias("total_cost"))
            .select("fuel_purchase_id", F.col("best.first_trip").alias("matched_trip_id"), "fitting_trips", "total_cost"))


def _most_frequent_driver(receipts: DataFrame, key: str) -> DataFrame:
    """Per ``key`` the driver on most receipts (the smallest ID of several), their number, and that of all receipts."""
    counted = receipts.groupBy(key, "driver_id").agg(F.count(F.lit(1)).alias("n"))
    return (counted.groupBy(key).agg(F.min(F.struct((-F.col("n")).alias("fewer"), "driver_id")).alias("top"), F.sum("n").alias("receipts"))
            .select(key, F.col("top.driver_id").alias("driver_id"), (-F.col("top.fewer")).alias("agreeing"), "receipts"))


def recover_missing_drivers(clean_trips: DataFrame, clean_fuel: DataFrame) -> DataFrame:
    """The likely driver of each trip without one, from the receipts of the trip.

    A receipt speaks for the driver on it or else for the holder of its fuel card: the driver on most of the card's
    receipts. The driver for whom most receipts speak is named, with the number of receipts for and against.
    """
    receipts = clean_fuel.select("fuel_purchase_id", "trip_id", "driver_id", "fuel_card_number").distinct()
    named = F.col("driver_id") != UNKNOWN_DRIVER
    holders = (_most_frequent_driver(receipts.where(named & (F.col("fuel_card_number") != "")), "fuel_card_number")
               .select("fuel_card_number", F.col("driver_id").alias("holder")))
    lost = clean_trips.where(~named).select("trip_id").distinct()
    theirs = receipts.join(lost, "trip_id", "left_semi")
    spoken = theirs.where(named).select("trip_id", "driver_id").unionAll(
        theirs.where(~named).join(holders, "fuel_card_number").select("trip_id", "holder"))
    return lost.join(_most_frequent_driver(spoken, "trip_id"), "trip_id", "left").select(
        "trip_id", F.col("driver_id").alias("recovered_driver_id"), F.coalesce("agreeing", F.lit(0)).alias("supporting_receipts"),
        F.coalesce(F.col("receipts") - F.col("agreeing"), F.lit(0)).alias("opposing_receipts"))


def restore_links(clean_trips: DataFrame, clean_fuel: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Trips with their recovered drivers and receipts with their matched trips.

    Both are decided on the tables as given. Copies of a row change alike; rows for which nothing is found stay.
    """
    drivers = recover_missing_drivers(clean_trips, clean_fuel).where("recovered_driver_id IS NOT NULL").select("trip_id", "recovered_driver_id")
    matches = assign_stray_fuel(clean_fuel, clean_trips).where("matched_trip_id IS NOT NULL").select("fuel_purchase_id", "matched_trip_id")
    trips = clean_trips.join(drivers, "trip_id", "left").withColumn("driver_id", F.coalesce("recovered_driver_id", "driver_id"))
    fuel = clean_fuel.join(matches, "fuel_purchase_id", "left").withColumn("trip_id", F.coalesce("matched_trip_id", "trip_id"))
    return trips.select(*clean_trips.columns), fuel.select(*clean_fuel.columns)


def restate_dashboard(warehouse: Warehouse, out_folder: str) -> DataFrame:
    """Every dashboard number before and after lost drivers and stray receipts find their trips.

    Below ``out_folder``, ``cleaned`` and ``restored`` hold the trips and receipts, ``before`` and ``after`` the star
    schemas built from them, and ``before_numbers`` and ``after_numbers`` their visuals. A rerun replaces all of them.
    """
    spark, out = warehouse.spark, out_folder.rstrip("/")

    def stored(name: str, trips: DataFrame, fuel: DataFrame) -> dict[str, DataFrame]:
        paths = {"clean_trips": f"{out}/{name}/trips", "clean_fuel": f"{out}/{name}/fuel_purchases"}
        write_tables(dict(zip(paths.values(), (trips, fuel))))
        return {table: spark.read.parquet(path) for table, path in paths.items()}

    cleaned = stored("cleaned", warehouse.clean_trips, warehouse.clean_fuel)
    restored = stored("restored", *restore_links(**cleaned))
    sides, same, steady = [], {}, {}
    for side, tables in (("before", cleaned), ("after", restored)):
        Warehouse(spark, warehouse.folder, cleaned=tables | same).store(f"{out}/{side}")
        marts = Warehouse(spark, warehouse.folder, stored=f"{out}/{side}", cleaned=tables)
        same = {name: getattr(marts, name) for name in MART_TABLES if name not in REPAIRED_MARTS}
        # Each visual is stored by itself, which keeps every plan small.
        shown = {name: as_measures(name, *visual) for name, visual in visuals(marts, leave_out=steady).items()} | steady
        numbers = {f"{out}/{side}_numbers/{name}": table for name, table in shown.items()}
        write_tables(numbers)
        steady = {name: spark.read.parquet(f"{out}/{side}_numbers/{name}") for name in STEADY_VISUALS}
        sides.append(spark.read.parquet(*numbers).withColumn("side", F.lit(side)))
    value = {side: F.max(F.when(F.col("side") == side, F.col("value"))).alias(f"value_{side}") for side in ("before", "after")}
    return sides[0].unionAll(sides[1]).groupBy("visual", "row_key", "measure").agg(value["before"], value["after"])
