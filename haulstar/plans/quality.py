"""Data-quality checks over the sources and the marts.

Each ``check_*`` returns its failing rows (no rows is a pass).
``quality_suite`` runs every declared check and reports one failure count per
check: key uniqueness and presence on the sources, required columns,
accepted values, relationships between facts and dimensions, and the
business rules of the marts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulstar.operators.checks import count_failures, stacked_orphan_keys, unexpected_values
from haulstar.plans.warehouse import MART_TABLES, Warehouse
from haulstar.rules import (HIGH_RISK_TIER, NORMAL_TIER, RULES, UNKNOWN_DRIVER, UNKNOWN_TRUCK)
from haulstar.sources.schemas import SOURCE_KEYS


def _union(frames: list[DataFrame]) -> DataFrame:
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result


def check_source_keys(wh: Warehouse) -> DataFrame:
    """Missing or repeated IDs in the keyed source tables, read as given."""
    parts = []
    for table, key in SOURCE_KEYS.items():
        ids = wh.sources.table(table).select(F.col(key).alias("key_value"))
        counted = ids.groupBy("key_value").agg(F.count(F.lit(1)).alias("occurrences"))
        failing = counted.filter(F.col("key_value").isNull() | (F.col("occurrences") > 1))
        parts.append(failing.select(F.lit(table).alias("table_name"), "key_value",
                                    F.col("occurrences").cast("long")))
    return _union(parts)


# Columns that must hold a value after cleaning.
REQUIRED_COLUMNS = (
    ("trips", ("load_id", "driver_id", "truck_id", "trailer_id")),
    ("loads", ("customer_id", "route_id")),
    ("maintenance_records", ("truck_id",)),
    ("truck_utilization_metrics", ("truck_id", "month")),
)


def _required_tables(wh: Warehouse) -> dict[str, DataFrame]:
    return {"trips": wh.clean_trips, "loads": wh.loads,
            "maintenance_records": wh.clean_maintenance,
            "truck_utilization_metrics": wh.truck_utilization}


def check_source_not_null(wh: Warehouse) -> DataFrame:
    """NULL counts of required source columns (one aggregate per table)."""
    tables = _required_tables(wh)
    parts = []
    for table, columns in REQUIRED_COLUMNS:
        counts = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("null_rows"))
            for c in columns])).alias("r"))
        parts.append(stacked.select(F.lit(table).alias("table_name"), "r.column_name",
                                    "r.null_rows").filter(F.col("null_rows") > 0))
    return _union(parts)


# Name, mart that holds the column, column, and the values that it may take.
ACCEPTED_VALUES = (
    ("dim_truck.is_underutilized_asset", "dim_truck", "is_underutilized_asset", [0, 1]),
    ("dim_customer.concentration_risk_tier", "dim_customer", "concentration_risk_tier", [HIGH_RISK_TIER, NORMAL_TIER]),
    ("dim_incident_category.at_fault_flag", "dim_incident_category", "at_fault_flag", [0, 1]),
    ("dim_incident_category.injury_flag", "dim_incident_category", "injury_flag", [0, 1]),
    ("dim_incident_category.is_preventable", "dim_incident_category", "is_preventable", [0, 1]),
    ("dim_date.is_weekend", "dim_date", "is_weekend", [0, 1]),
    ("shipment_sla_attribution.is_sla_breached", "shipment_rows", "is_sla_breached", [0, 1]),
)


def check_accepted_values(wh: Warehouse) -> DataFrame:
    """Flag and tier values outside their allowed sets, with their row counts."""
    # Rows without surrogate keys do, where they exist.
    unkeyed = {"dim_truck": "truck_rows", "dim_customer": "customer_rows", "dim_incident_category": "incident_category_rows"}
    parts = [unexpected_values(getattr(wh, unkeyed.get(mart, mart)), column, allowed).select(
        F.lit(name).alias("column_name"), F.col(column).cast("string").alias("value"), F.col("rows").cast("long"))
        for name, mart, column, allowed in ACCEPTED_VALUES]
    return _union(parts)


def _relationships(wh: Warehouse) -> list[tuple[str, DataFrame, str, DataFrame, str]]:
    ship = wh.shipment_rows
    fuel = wh.fact_fuel_purchase
    return [
        ("fact_shipment.driver_id", ship, "driver_id", wh.driver_rows, "driver_id"),
        ("fact_shipment.truck_id", ship, "truck_id", wh.truck_rows, "truck_id"),
        ("fact_shipment.customer_id", ship, "customer_id", wh.customer_rows, "customer_id"),
        ("fact_shipment.route_id", ship, "route_id", wh.route_rows, "route_id"),
        ("fact_shipment.load_date", ship, "load_date", wh.dim_date, "full_date"),
        ("fact_shipment.delay_cause", ship, "delay_cause", wh.incident_category_rows,
         "incident_category"),
        ("fact_fuel_purchase.purchase_day", fuel, "purchase_day", wh.dim_date, "full_date"),
        ("fact_fuel_purchase.truck_id", fuel, "truck_id", wh.truck_rows, "truck_id"),
        ("fact_fuel_purchase.driver_id", fuel, "driver_id", wh.driver_rows, "driver_id"),
        ("fact_fuel_purchase.facility_id", fuel, "facility_id", wh.facility_rows, "facility_id"),
        ("fact_maintenance_event.truck_id", wh.fact_maintenance_event, "truck_id", wh.truck_rows,
         "truck_id"),
        ("fact_safety_incident.truck_id", wh.fact_safety_incident, "truck_id", wh.truck_rows,
         "truck_id"),
        ("fact_safety_incident.driver_id", wh.fact_safety_incident, "driver_id", wh.driver_rows,
         "driver_id"),
        ("fact_truck_monthly_snapshot.truck_sk", wh.fact_truck_monthly_snapshot, "truck_sk",
         wh.dim_truck, "truck_sk"),
        ("fact_shipment.trailer_id", ship, "trailer_id", wh.staged_trailers, "trailer_id"),
        ("fact_safety_incident.incident_day", wh.fact_safety_incident, "incident_day", wh.dim_date, "full_date"),
        ("fact_safety_incident.incident_category_sk", wh.fact_safety_incident, "incident_category_sk",
         wh.dim_incident_category, "incident_category_sk"),
        ("fact_driver_monthly_snapshot.driver_sk", wh.fact_driver_monthly_snapshot, "driver_sk",
         wh.dim_driver, "driver_sk"),
    ]


def _orphans(relationships: list[tuple[str, DataFrame, str, DataFrame, str]]) -> DataFrame:
    by_child: dict[int, tuple[DataFrame, list]] = {}
    for name, child, column, parent, parent_column in relationships:
        by_child.setdefault(id(child), (child, []))[1].append((name, column, parent, parent_column))
    return _union([stacked_orphan_keys(child, rels).select(
        "relationship", "key_value", F.col("orphan_rows").cast("long"))
        for child, rels in by_child.values()])


def check_relationships(wh: Warehouse) -> DataFrame:
    """Fact keys that point to no dimension member, with their row counts.

    The relationships of each fact are checked together: one pass stacks its
    key columns, one aggregation counts them and one anti join finds orphans.
    """
    return _orphans(_relationships(wh))


def _off(value: Column, expected: Column, tolerance: float) -> Column:
    return F.abs(value - expected) > tolerance


def wrong_total(tolerance: float = RULES.money_tolerance) -> Column:
    return _off(F.col("total_cost"), F.col("gallons") * F.col("price_per_gallon"), tolerance)


def wrong_margin(tolerance: float = RULES.money_tolerance) -> Column:
    return _off(F.col("net_trip_margin"), F.col("total_billed_revenue") - F.col("total_trip_cost"), tolerance)


def wrong_breach_flag(limit: float = RULES.sla_limit_minutes) -> Column:
    late, flag = F.col("delay_duration_minutes") > limit, F.col("is_sla_breached")
    return (late & (flag == 0)) | (~late & (flag == 1))


def flagged_but_not_ready(ready_status: str = RULES.ready_status) -> Column:
    return (F.col("is_underutilized_asset") == 1) & F.coalesce(F.col("status") != ready_status, F.lit(True))


def no_gallons() -> Column:
    return F.coalesce(F.col("gallons"), F.lit(0.0)) <= 0


# Rules on single rows: the mart that is read, the table that the rule is about, and the condition of a failure.
ROW_RULES: dict[str, tuple[str, str, Callable[[], Column]]] = {
    "check_driver_tenure": ("dim_driver", "dim_driver", lambda: F.col("driver_tenure_days") < 0),
    "check_risk_index": ("dim_driver", "dim_driver", lambda: F.col("driver_safety_risk_index") < 0),
    "check_underutilized_trucks": ("dim_truck", "dim_truck", flagged_but_not_ready),
    "check_margin_identity": ("fact_shipment", "fact_shipment", wrong_margin),
    "check_sla_flag": ("shipment_rows", "fact_shipment", wrong_breach_flag),
    "check_fuel_math": ("fact_fuel_purchase", "fact_fuel_purchase", wrong_total),
    "check_positive_gallons": ("fact_fuel_purchase", "fact_fuel_purchase", no_gallons),
}


def check_driver_tenure(wh: Warehouse) -> DataFrame:
    """Drivers with negative tenure (hired after the last dispatch or after leaving)."""
    return wh.driver_rows.filter(F.col("driver_tenure_days") < 0).select(
        "driver_id", "driver_tenure_days")


def check_fuel_math(wh: Warehouse, tolerance: float = RULES.money_tolerance) -> DataFrame:
    """Fuel receipts whose total differs from gallons times price by more than the tolerance."""
    return wh.fact_fuel_purchase.filter(wrong_total(tolerance)).select(
        "fuel_purchase_id", "gallons", "price_per_gallon", "total_cost")


def check_ghost_members(wh: Warehouse) -> DataFrame:
    """The placeholder driver and truck members missing from their dimensions."""
    spark = wh.spark
    has_driver = wh.driver_rows.filter(F.col("driver_id") == UNKNOWN_DRIVER).exists()
    has_truck = wh.truck_rows.filter(F.col("truck_id") == UNKNOWN_TRUCK).exists()
    driver = spark.range(1).filter(~has_driver).select(F.lit(UNKNOWN_DRIVER).alias("missing_member"))
    truck = spark.range(1).filter(~has_truck).select(F.lit(UNKNOWN_TRUCK).alias("missing_member"))
    return driver.unionByName(truck)


def check_margin_identity(wh: Warehouse, tolerance: float = RULES.money_tolerance) -> DataFrame:
    """Shipments whose margin is not billed revenue minus trip cost within the tolerance."""
    return wh.fact_shipment.filter(wrong_margin(tolerance)).select("load_id", "trip_id", "net_trip_margin")


def check_positive_gallons(wh: Warehouse) -> DataFrame:
    """Fuel receipts with zero, negative or missing gallons."""
    return wh.fact_fuel_purchase.filter(no_gallons()).select("fuel_purchase_id", "gallons")


def check_risk_index(wh: Warehouse) -> DataFrame:
    """Drivers with a negative safety risk index."""
    return wh.driver_rows.filter(F.col("driver_safety_risk_index") < 0).select(
        "driver_id", "driver_safety_risk_index")


def check_sla_flag(wh: Warehouse, limit: float = RULES.sla_limit_minutes) -> DataFrame:
    """Shipments whose breach flag disagrees with the delay and the limit."""
    return wh.shipment_rows.filter(wrong_breach_flag(limit)).select("trip_id", "delay_duration_minutes",
                                                                    "is_sla_breached")


def check_underutilized_trucks(wh: Warehouse, ready_status: str = RULES.ready_status) -> DataFrame:
    """Trucks flagged underutilized whose status is not the ready status."""
    return wh.truck_rows.filter(flagged_but_not_ready(ready_status)).select("truck_id", "status")


def _grain_duplicates(snapshot: DataFrame, keys: list[str]) -> DataFrame:
    return (snapshot.groupBy(*keys).agg(F.count(F.lit(1)).alias("duplicate_count"))
            .filter(F.col("duplicate_count") > 1))


def check_truck_month_grain(wh: Warehouse) -> DataFrame:
    """Truck-months that appear more than once in the truck snapshot."""
    return _grain_duplicates(wh.fact_truck_monthly_snapshot, ["month_sk", "truck_sk"])


def check_driver_month_grain(wh: Warehouse) -> DataFrame:
    """Driver-months that appear more than once in the driver snapshot."""
    return _grain_duplicates(wh.fact_driver_monthly_snapshot, ["month_sk", "driver_sk"])


def _count(failing: Column) -> Column:
    return F.count_if(F.coalesce(failing, F.lit(False)))


# Keys of each mart that are unique, and all columns that hold a value in each row.
MART_KEYS = {
    "dim_driver": ("driver_sk", "driver_id"), "dim_truck": ("truck_sk", "truck_id"), "dim_trailer": ("trailer_sk", "trailer_id"),
    "dim_customer": ("customer_sk", "customer_id"), "dim_facility": ("facility_sk", "facility_id"), "dim_route": ("route_sk", "route_id"),
    "dim_incident_category": ("incident_category_sk",), "dim_date": ("date_sk", "full_date"), "fact_shipment": ("trip_id",),
    "fact_fuel_purchase": ("fuel_purchase_id",), "fact_maintenance_event": ("maintenance_id",), "fact_safety_incident": ("incident_id",),
}
MART_REQUIRED = {
    "dim_driver": ("driver_tenure_days",), "dim_truck": ("truck_age_years", "is_underutilized_asset"), "dim_route": ("route_name",),
    "fact_shipment": ("load_id", "load_date", "total_billed_revenue"), "fact_fuel_purchase": ("total_cost",),
    "fact_maintenance_event": ("total_cost",), "fact_driver_monthly_snapshot": ("month_sk", "driver_sk"),
    "fact_truck_monthly_snapshot": ("month_sk", "truck_sk"),
}


def row_checks(mart: str) -> list[tuple[str, str, str, str | None, Column]]:
    """``name, type, table, column, failures`` of every check that looks at single rows of a mart.

    ``failures`` is an aggregate, so all of a mart's checks can be counted in one pass, or while the mart is written.
    """
    checks = [(f"not_null_{mart}_{c}", "not_null", mart, c, F.count_if(F.col(c).isNull()))
              for c in (*MART_KEYS.get(mart, ()), *MART_REQUIRED.get(mart, ()))]
    for name, stored_in, column, allowed in ACCEPTED_VALUES:
        if stored_in == mart:
            checks.append((f"accepted_values_{name}", "accepted_values", name.split(".")[0], column, _count(~F.col(column).isin(allowed))))
    for name, (stored_in, table, failing) in ROW_RULES.items():
        if stored_in == mart:
            checks.append((name, "business_rule", table, None, _count(failing())))
    for stored_in, column, member in (("dim_driver", "driver_id", UNKNOWN_DRIVER), ("dim_truck", "truck_id", UNKNOWN_TRUCK)):
        if stored_in == mart:
            absent = F.when(_count(F.col(column) == member) == 0, 1).otherwise(0)
            checks.append(("check_ghost_members", "business_rule", "dim_driver", None, absent))
    return checks


def counts_while_written(mart: str) -> list[Column]:
    """The aggregates of ``row_checks``, numbered, for ``Warehouse.store`` to observe."""
    return [failures.alias(f"c{k}") for k, (*_, failures) in enumerate(row_checks(mart))]


_RESULT = "check_name string, check_type string, table_name string, column_name string, failures long"


def _single_rows(wh: Warehouse) -> DataFrame:
    """Failure counts of all checks on single rows of the marts: those counted at writing, or else one pass per mart."""
    known, parts = [], []
    for mart in MART_TABLES:
        checks = row_checks(mart)
        if not checks:
            continue
        if mart in wh.observed:
            known += [(*about, int(wh.observed[mart].get(f"c{k}") or 0)) for k, (*about, _) in enumerate(checks)]
        else:
            counts = getattr(wh, mart).agg(*counts_while_written(mart))
            parts.append(counts.select(F.inline(F.array(*(
                F.struct(*(F.lit(x).cast("string").alias(n) for x, n in zip(about, ("check_name", "check_type", "table_name", "column_name"), strict=True)),
                         F.col(f"c{k}").cast("long").alias("failures")) for k, (*about, _) in enumerate(checks))))))
    return (_union([wh.spark.createDataFrame(known, _RESULT), *parts])
            .groupBy("check_name", "check_type", "table_name", "column_name").agg(F.sum("failures").alias("failures")))


def table_checks(table: str, df: DataFrame, keys: Sequence[str], required: Sequence[str] = (), prefix: str = "",
                 missing_keys: bool = True) -> DataFrame:
    """Uniqueness of each key, and presence of the keys (unless ``missing_keys`` is off) and of the required columns.

    One pass over ``df`` whatever the number of columns: a grouping-sets aggregation counts the rows of every key value
    for all keys at once, and the NULLs of the required columns on the way (both partially aggregated per task).
    Failures of a uniqueness check are the rows holding a repeated non-NULL value.
    """
    nulls = [F.count_if(F.col(c).isNull()).alias(f"__null_{c}") for c in required]
    counted = df.groupingSets([[k] for k in keys], *keys).agg(F.count(F.lit(1)).alias("__n"), F.grouping_id().alias("__gid"), *nulls)
    sets = {k: F.col("__gid") == ((1 << len(keys)) - 1) ^ (1 << (len(keys) - 1 - i)) for i, k in enumerate(keys)}

    def rows(which: Column, value: str = "__n") -> Column:
        return F.coalesce(F.sum(F.when(which, F.col(value))), F.lit(0)).cast("long")

    found = [("unique", k, rows(own & F.col(k).isNotNull() & (F.col("__n") > 1))) for k, own in sets.items()]
    if missing_keys:
        found += [("not_null", k, rows(own & F.col(k).isNull())) for k, own in sets.items()]
    found += [("not_null", c, rows(sets[keys[0]], f"__null_{c}")) for c in required]
    return counted.agg(*(n.alias(f"c{k}") for k, (*_, n) in enumerate(found))).select(F.inline(F.array(*(
        F.struct(F.lit(f"{prefix}{kind}_{table}_{column}").alias("check_name"), F.lit(kind).alias("check_type"), F.lit(table).alias("table_name"),
                 F.lit(column).alias("column_name"), F.col(f"c{k}").alias("failures")) for k, (kind, column, _) in enumerate(found)))))


def quality_suite(wh: Warehouse) -> DataFrame:
    """Every declared check with its failure count (0 is a pass).

    Columns: check_name, check_type, table_name, column_name, failures. Checks on single rows were counted while the
    marts were written, if ``wh`` was stored with ``counts_while_written``. Only keys and relationships, which compare
    rows with each other, read the tables: each table once for its keys and each fact once for its relationships.
    """
    required, cleaned = dict(REQUIRED_COLUMNS), _required_tables(wh)
    parts = [_single_rows(wh)]
    # Cleaning keeps the keys, so the columns required after it are counted in the same pass.
    for table, key in (SOURCE_KEYS | {"trailers": "trailer_id"}).items():
        parts.append(table_checks(table, cleaned.get(table, wh.sources.table(table)), [key], required.get(table, ()), "source_"))
    for table in ("truck_utilization_metrics", "driver_monthly_metrics"):
        first, second = (f"{table.split('_')[0]}_id", "month")
        nulls = wh.sources.table(table).agg(*(F.count_if(F.col(c).isNull()).alias(c) for c in (first, second)))
        parts.append(nulls.unpivot([], [first, second], "column_name", "failures").select(
            F.concat(F.lit(f"source_not_null_{table}_"), "column_name").alias("check_name"), F.lit("not_null").alias("check_type"),
            F.lit(table).alias("table_name"), "column_name", "failures"))
    for mart, keys in MART_KEYS.items():
        parts.append(table_checks(mart, getattr(wh, mart), keys, missing_keys=False))
    relationships = _relationships(wh)
    orphans = _orphans(relationships).groupBy("relationship").agg(
        F.sum("orphan_rows").alias("__orphans"))
    names = wh.spark.createDataFrame(
        [(name, name.split(".")[0], column) for name, _, column, _, _ in relationships],
        "relationship string, table_name string, column_name string")
    parts.append(names.join(orphans, "relationship", "left").select(
        F.concat(F.lit("relationships_"), F.col("relationship")).alias("check_name"),
        F.lit("relationships").alias("check_type"), "table_name", "column_name",
        F.coalesce(F.col("__orphans"), F.lit(0)).cast("long").alias("failures")))
    for rule, table in ((check_driver_month_grain, "fact_driver_monthly_snapshot"), (check_truck_month_grain, "fact_truck_monthly_snapshot")):
        parts.append(count_failures(rule(wh), rule.__name__, table, None, "business_rule"))
    return _union(parts)
