"""Shipment details stored for drilling through from a chart to one facility or one truck.

Details are kept twice, once in the order of facilities and once in that of trucks. A question about one of them reads
the few files, and in them the few row groups, whose value range can hold it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulstar.plans.reports import facility_performance

DETAIL_COLUMNS = ("facility_id", "facility_name", "load_id", "trip_id", "truck_id", "scheduled_datetime", "actual_datetime",
                  "total_trip_cost", "net_trip_margin", "delay_duration_minutes")

#: Bytes of a row group: small ones can be skipped more often.
ROW_GROUP_BYTES = 8 << 20


def store_details(shipment_rows: DataFrame, facilities: DataFrame, path: str, files: int | None = None) -> None:
    """Write the details of all shipments, in place of earlier ones. ``files`` fixes the number of files of each order."""
    details = shipment_rows.join(facilities.select("facility_id", "facility_name"), "facility_id", "left").select(*DETAIL_COLUMNS)

    def write(rows: DataFrame, order: str, column: str) -> None:
        # A busy facility or truck spreads over several files, by load.
        keys = (column, "load_id")
        placed = rows.repartitionByRange(files, *keys) if files else rows.repartitionByRange(*keys)
        placed.sortWithinPartitions(*keys).write.mode("overwrite").option("parquet.block.size", ROW_GROUP_BYTES).parquet(f"{path}/{order}")

    write(details, "by_facility", "facility_name")
    write(details.sparkSession.read.parquet(f"{path}/by_facility"), "by_truck", "truck_id")


def details(spark: SparkSession, path: str, facility_name: str | None = None, truck_id: str | None = None) -> DataFrame:
    """Stored details of one facility name, one truck, both, or all shipments. Names and IDs match exactly."""
    rows = spark.read.parquet(f"{path}/{'by_truck' if truck_id is not None else 'by_facility'}")
    for column, value in (("facility_name", facility_name), ("truck_id", truck_id)):
        if value is not None:
            rows = rows.where(F.col(column) == value)
    return rows


def worst_facility_details(spark: SparkSession, path: str, facilities: DataFrame) -> DataFrame:
    """Details of the facility with the lowest total profit (ties: the smallest ID), and of any others of its name.

    Facilities whose profit is unknown are left out; if it is for all, there are no rows.
    """
    profits = facility_performance(details(spark, path), facilities).where("total_profit IS NOT NULL")
    worst = profits.orderBy("total_profit", "facility_id").select("facility_name").first()
    return details(spark, path).limit(0) if worst is None else details(spark, path, facility_name=worst.facility_name)
