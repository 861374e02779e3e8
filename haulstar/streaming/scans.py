"""Structured Streaming versions of the scan and receipt jobs.

Sources are read as file streams with their declared schema, in file order.
Each job records its progress in a checkpoint folder, so a stop and restart
neither loses nor repeats rows:

* cleaned scans go to a file sink, whose commit log makes appends exactly-once;
* duplicate scans are dropped with a streaming ``dropDuplicates`` whose state
  (every event ID seen, kept in the RocksDB state store) survives restarts, so
  a copy arriving much later still produces no second row;
* running counts per facility-day and totals per truck-day are kept without
  streaming state: each micro-batch is pre-aggregated and written under its
  batch ID with ``overwrite`` (a replayed batch replaces its own output), and
  the result sums those partial aggregates. A row arriving however late still
  updates its day, and nothing is dropped for lateness. Compactions fold the
  partial aggregates into running totals now and then, so reading the totals
  does not slow down as batches accumulate.

Each job has two forms: ``start_<job>`` starts the streaming query and returns
its handle (``available_now=False`` keeps it running for new files), and
``<job>`` processes everything present, stops, and returns the stored result.
``files_per_batch`` bounds how many new files one micro-batch takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from haulstar.functions.timestamps import minutes_between
from haulstar.plans.cleaning_jobs import clean_delivery_events, clean_fuel_purchases
from haulstar.rules import RULES
from haulstar.sources.schemas import RAW_SCHEMAS
from haulstar.sources.tables import file_status, read_or_empty, table_path


def read_stream(spark: SparkSession, folder: str, table: str,
                files_per_batch: int | None = None) -> DataFrame:
    """A table of ``folder`` as a file stream with its declared schema."""
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = table_path(spark, folder, table)
    status = file_status(spark, path)
    if path.endswith(".csv"):
        reader = reader.option("header", True).option("enforceSchema", False).option("mode", "FAILFAST")
    source = reader.csv if path.endswith(".csv") else reader.parquet
    if status is not None and status.isFile():
        # A table stored as one file: stream the folder, keeping only that file.
        reader.option("pathGlobFilter", path.rsplit("/", 1)[1])
        return source(folder)
    return source(path)


def _start(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        return writer.trigger(availableNow=True).start()
    return writer.start()


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()


def start_stream_clean_delivery_events(spark: SparkSession, folder: str, out: str,
                                       available_now: bool = True,
                                       files_per_batch: int | None = None) -> StreamingQuery:
    """Start cleaning scans as they arrive, appending them to ``out/table``."""
    cleaned = clean_delivery_events(
        read_stream(spark, folder, "delivery_events", files_per_batch)).select(
        "event_id", "trip_id", "event_type", "facility_id", "scheduled_datetime",
        "actual_datetime", "is_telematics_drop")
    writer = (cleaned.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", f"{out}/_checkpoint").option("path", f"{out}/table"))
    return _start(writer, available_now)


def stream_clean_delivery_events(spark: SparkSession, folder: str, out: str,
                                 files_per_batch: int | None = None) -> DataFrame:
    """Clean every scan present, then return the stored cleaned scans."""
    _finish(start_stream_clean_delivery_events(spark, folder, out, True, files_per_batch))
    return spark.read.parquet(f"{out}/table")


def start_stream_dedupe_delivery_events(spark: SparkSession, folder: str, out: str,
                                        available_now: bool = True,
                                        files_per_batch: int | None = None) -> StreamingQuery:
    """Start dropping scans delivered twice: one row per non-NULL event ID, ever."""
    scans = (read_stream(spark, folder, "delivery_events", files_per_batch)
             .filter(F.col("event_id").isNotNull())
             .select("event_id", "trip_id", "event_type", "scheduled_datetime", "actual_datetime")
             .dropDuplicates(["event_id"]))
    writer = (scans.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", f"{out}/_checkpoint").option("path", f"{out}/table"))
    return _start(writer, available_now)


def stream_dedupe_delivery_events(spark: SparkSession, folder: str, out: str,
                                  files_per_batch: int | None = None) -> DataFrame:
    """Deduplicate every scan present, then return the stored distinct scans."""
    _finish(start_stream_dedupe_delivery_events(spark, folder, out, True, files_per_batch))
    return spark.read.parquet(f"{out}/table")


def _partials_writer(stream: DataFrame, out: str, keys: list[str], aggregates: list):
    """Write each micro-batch's pre-aggregate under its batch ID (replays overwrite)."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy(*keys).agg(*aggregates)
         .write.mode("overwrite").parquet(f"{out}/partials/batch_id={batch_id}"))
    return (stream.writeStream.foreachBatch(write_batch)
            .option("checkpointLocation", f"{out}/_checkpoint"))


def _combined(spark: SparkSession, out: str, keys: list[str], combine: list,
              partial_schema: str) -> DataFrame:
    """Running totals: the latest compaction plus the partial aggregates of
    the micro-batches after it."""
    compactions = read_or_empty(spark, f"{out}/compacted", f"{partial_schema}, upto long")
    partials = read_or_empty(spark, f"{out}/partials", f"{partial_schema}, batch_id long")
    upto = F.coalesce(compactions.agg(F.max("upto")).scalar(), F.lit(-1))
    latest = compactions.filter(F.col("upto") == upto).drop("upto")
    newer = partials.filter(F.col("batch_id") > upto).drop("batch_id")
    return latest.unionByName(newer).groupBy(*keys).agg(*combine)


def _compact(spark: SparkSession, out: str, keys: list[str], combine: list,
             partial_schema: str, every: int) -> None:
    """Fold the partial aggregates into a new compaction once more than
    ``every`` batches are uncompacted, so reading the totals stays bounded.
    Earlier compactions and partials are left in place and no longer read."""
    compactions = read_or_empty(spark, f"{out}/compacted", f"{partial_schema}, upto long")
    partials = read_or_empty(spark, f"{out}/partials", f"{partial_schema}, batch_id long")
    done = compactions.agg(F.max("upto")).first()[0]
    newest = partials.agg(F.max("batch_id")).first()[0]
    if newest is None or newest - (done if done is not None else -1) <= every:
        return
    (_combined(spark, out, keys, combine, partial_schema)
     .write.mode("overwrite").parquet(f"{out}/compacted/upto={newest}"))


FACILITY_DAY_KEYS = ["facility_id", "day"]
TRUCK_DAY_KEYS = ["truck_id", "day"]


def start_stream_facility_daily_sla(spark: SparkSession, folder: str, out: str,
                                    available_now: bool = True,
                                    files_per_batch: int | None = None,
                                    arrival_event_type: str = RULES.arrival_event_type,
                                    limit_minutes: float = RULES.sla_limit_minutes) -> StreamingQuery:
    """Start counting arrivals, late arrivals and telematics drops per facility and day."""
    scans = clean_delivery_events(read_stream(spark, folder, "delivery_events", files_per_batch))
    arrivals = (scans.filter((F.col("event_type") == arrival_event_type)
                             & F.col("facility_id").isNotNull()
                             & F.col("scheduled_datetime").isNotNull())
                .select("facility_id", F.to_date("scheduled_datetime").alias("day"),
                        (minutes_between(F.col("scheduled_datetime"), F.col("actual_datetime"))
                         > limit_minutes).alias("late"),
                        F.col("is_telematics_drop").alias("drop")))
    writer = _partials_writer(arrivals, out, FACILITY_DAY_KEYS, [
        F.count(F.lit(1)).alias("arrivals"),
        F.count_if(F.coalesce(F.col("late"), F.lit(False))).alias("late_arrivals"),
        F.count_if(F.col("drop")).alias("telematics_drops")])
    return _start(writer, available_now)


FACILITY_DAY_TOTALS = ("facility_id string, day date, arrivals bigint, late_arrivals bigint, "
                       "telematics_drops bigint")


def _facility_day_combine() -> list:
    return [F.sum("arrivals").cast("long").alias("arrivals"),
            F.sum("late_arrivals").cast("long").alias("late_arrivals"),
            F.sum("telematics_drops").cast("long").alias("telematics_drops")]


def facility_daily_sla(spark: SparkSession, out: str) -> DataFrame:
    """The running per-facility-day counts stored so far under ``out``."""
    return _combined(spark, out, FACILITY_DAY_KEYS, _facility_day_combine(), FACILITY_DAY_TOTALS)


def compact_facility_daily_sla(spark: SparkSession, out: str, every: int = 100) -> None:
    """Fold the per-batch counts into one compaction once more than ``every`` are new."""
    _compact(spark, out, FACILITY_DAY_KEYS, _facility_day_combine(), FACILITY_DAY_TOTALS, every)


def stream_facility_daily_sla(spark: SparkSession, folder: str, out: str,
                              files_per_batch: int | None = None,
                              compact_every: int = 100) -> DataFrame:
    """Count every scan present, then return the per-facility-day counts."""
    _finish(start_stream_facility_daily_sla(spark, folder, out, True, files_per_batch))
    compact_facility_daily_sla(spark, out, compact_every)
    return facility_daily_sla(spark, out)


def start_stream_fuel_spend_by_truck_day(spark: SparkSession, folder: str, out: str,
                                         available_now: bool = True,
                                         files_per_batch: int | None = None) -> StreamingQuery:
    """Start totalling fuel spend, gallons and receipts per truck and day."""
    receipts = clean_fuel_purchases(read_stream(spark, folder, "fuel_purchases", files_per_batch))
    dated = (receipts.withColumn("day", F.to_date("purchase_date"))
             .filter(F.col("day").isNotNull()))
    writer = _partials_writer(dated, out, TRUCK_DAY_KEYS, [
        F.count(F.lit(1)).alias("purchases"), F.sum("gallons").alias("gallons"),
        F.sum("total_cost").alias("spend")])
    return _start(writer, available_now)


TRUCK_DAY_TOTALS = "truck_id string, day date, purchases bigint, gallons double, spend double"


def _truck_day_combine() -> list:
    return [F.sum("purchases").cast("long").alias("purchases"), F.sum("gallons").alias("gallons"),
            F.sum("spend").alias("spend")]


def fuel_spend_by_truck_day(spark: SparkSession, out: str) -> DataFrame:
    """The running per-truck-day fuel totals stored so far under ``out``."""
    return _combined(spark, out, TRUCK_DAY_KEYS, _truck_day_combine(), TRUCK_DAY_TOTALS)


def compact_fuel_spend_by_truck_day(spark: SparkSession, out: str, every: int = 100) -> None:
    """Fold the per-batch totals into one compaction once more than ``every`` are new."""
    _compact(spark, out, TRUCK_DAY_KEYS, _truck_day_combine(), TRUCK_DAY_TOTALS, every)


def stream_fuel_spend_by_truck_day(spark: SparkSession, folder: str, out: str,
                                   files_per_batch: int | None = None,
                                   compact_every: int = 100) -> DataFrame:
    """Total every receipt present, then return the per-truck-day totals."""
    _finish(start_stream_fuel_spend_by_truck_day(spark, folder, out, True, files_per_batch))
    compact_fuel_spend_by_truck_day(spark, out, compact_every)
    return fuel_spend_by_truck_day(spark, out)
