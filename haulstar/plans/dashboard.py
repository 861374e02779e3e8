"""The whole dashboard computed from a stored warehouse, as one long table of numbers."""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from haulstar.plans import measures, reports
from haulstar.plans.warehouse import Warehouse


def categorized_incidents(fact: DataFrame, causes: DataFrame) -> DataFrame:
    """Each incident once, with its category.

    In a category that has both a cause without a type and one of the type ``None``, the fact holds each incident of
    either for both. The rows of the cause without a type are left out there.
    """
    named = F.max(F.coalesce(F.col("incident_type") == "None", F.lit(False))).over(Window.partitionBy("incident_category"))
    once = causes.select("incident_category_sk", "incident_category", (F.col("incident_type").isNull() & named).alias("again"))
    return fact.join(once, "incident_category_sk", "left").where(~F.coalesce("again", F.lit(False))).drop("again")


def visuals(stored: Warehouse, leave_out: Collection[str] = ()) -> dict[str, tuple[DataFrame, list[str]]]:
    """Each visual's table and its key columns, read from the stored dimensions and facts.

    Nothing is computed for the visuals in ``leave_out``; ranked ones run jobs as soon as they are built.
    """
    shipments, repairs = stored.shipment_rows, stored.fact_maintenance_event
    incidents = categorized_incidents(stored.fact_safety_incident, stored.dim_incident_category)
    build = {
        "executive_kpis": lambda: (measures.executive_kpis(shipments), []),
        "volume_vs_sla_by_quarter": lambda: (reports.volume_vs_sla_by_quarter(shipments), ["year", "quarter"]),
        "facility_performance": lambda: (reports.facility_performance(shipments, stored.dim_facility), ["facility_id"]),
        "top_bottom_routes": lambda: (reports.top_bottom_routes(shipments), ["side", "rank"]),
        "trend_summary": lambda: (measures.trend_summary(shipments), ["year", "month"]),
        "delay_pareto": lambda: (reports.delay_pareto(shipments), ["delay_cause"]),
        "unallocated_delay_share": lambda: (reports.unallocated_delay_share(shipments), ["allocation"]),
        "driver_ranking": lambda: (reports.driver_ranking(shipments, stored.driver_rows), ["driver_id"]),
        "truck_age_vs_maintenance": lambda: (reports.truck_age_vs_maintenance(stored.truck_rows, repairs), ["truck_id"]),
        "cost_decomposition": lambda: (reports.cost_decomposition(shipments, repairs), ["level", "year", "truck_id"]),
        "damage_by_category": lambda: (reports.damage_by_category(incidents), ["incident_category"]),
        "asset_watchlist": lambda: (reports.asset_watchlist(stored.truck_rows, repairs), ["truck_id"]),
    }
    return {name: visual() for name, visual in build.items() if name not in leave_out}


def as_measures(name: str, table: DataFrame, key: list[str]) -> DataFrame:
    """``visual, row_key, measure, value``: a row for every number in ``table`` outside its key."""
    numbers = [f.name for f in table.schema if isinstance(f.dataType, NumericType) and f.name not in key]
    row_key = F.concat_ws("|", *(F.coalesce(F.col(c).cast("string"), F.lit("")) for c in key)) if key else F.lit("")
    return (table.select(row_key.alias("row_key"), *(F.col(c).cast("double").alias(c) for c in numbers))
            .unpivot("row_key", numbers, "measure", "value")
            .select(F.lit(name).alias("visual"), "row_key", "measure", "value"))


def all_visuals(stored: Warehouse) -> DataFrame:
    """Every number of the dashboard."""
    return reduce(DataFrame.unionAll, [as_measures(name, *visual) for name, visual in visuals(stored).items()])
