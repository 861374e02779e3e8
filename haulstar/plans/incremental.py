"""Keeping the stored shipment fact current with batches of new and late rows.

Rebuilding the shipment fact on every delivery of source rows rereads all of
history. ``merge_shipment_batch`` instead:

1. lands the batch's raw rows under ``sources/<table>/batch_id=<n>``
   (``overwrite``, so a replayed batch replaces its own rows), dealt to folders
   by the key that they are looked up by, so that the next steps open only
   the folders that can hold the keys they ask for;
2. finds the loads the batch can change: loads and trips in the batch, loads
   of trips whose arrival scans, fuel receipts or incidents are in the batch
   (late rows change an earlier trip's cost), and loads on re-priced routes;
3. recomputes the shipment rows of exactly those loads from all rows landed so
   far, with the same plan as the full build;
4. writes only the recomputed rows and the list of affected loads, then records
   the batch as committed. A committed batch is never merged again, so repeating
   or restarting a merge leaves the table unchanged.

A load's current rows are those of the newest batch that affected it. Every
``compact_every`` merges the current rows are written as one table, so a read
never looks further back than that.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from haulstar.plans import cleaning_jobs, facts
from haulstar.sources.schemas import RAW_SCHEMAS
from haulstar.sources.tables import read_or_empty, subfolders, write_table

# The shipment sources in the order that the fact takes them, with their cleaning.
_CLEANING = {
    "loads": lambda rows: rows,
    "trips": cleaning_jobs.clean_trips,
    "delivery_events": cleaning_jobs.clean_delivery_events,
    "fuel_purchases": cleaning_jobs.clean_fuel_purchases,
    "safety_incidents": cleaning_jobs.clean_safety_incidents,
    "routes": lambda rows: rows,
}
SHIPMENT_SOURCES = tuple(_CLEANING)

# Landed tables with the key that deals their rows to folders. ``trip_loads`` leads from a trip to its load.
_KEYS = {"loads": "load_id", "trips": "load_id", "trip_loads": "trip_id", "delivery_events": "trip_id",
         "fuel_purchases": "trip_id", "safety_incidents": "trip_id"}
_LANDED = RAW_SCHEMAS | {"trip_loads": T.StructType([RAW_SCHEMAS["trips"]["trip_id"], RAW_SCHEMAS["trips"]["load_id"]])}

#: Folders per landed table and batch. More make small batches cheaper over a long history and large ones dearer.
#: A store keeps the number that it began with.
BUCKETS = 32

#: Rows that a landed file should hold at least on average, where a batch has enough of them.
ROWS_PER_FILE = 1000

#: All landed rows and versions of the fact are kept, so they are packed tighter than Spark does it by default.
COMPRESSION = "zstd"


def _bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def _commits(spark: SparkSession, store: str) -> list[tuple[int, bool]]:
    rows = read_or_empty(spark, f"{store}/commits", "batch_id int, compacted boolean")
    return sorted((r.batch_id, r.compacted) for r in rows.distinct().collect())


def committed_batches(spark: SparkSession, store: str) -> list[int]:
    """IDs of the batches already merged into the stored fact (a small list)."""
    return [batch for batch, _ in _commits(spark, store)]


def _landed(spark: SparkSession, store: str, table: str, up_to: int) -> DataFrame:
    schema = T.StructType([*_LANDED[table].fields, T.StructField("batch_id", T.IntegerType()), T.StructField("bucket", T.IntegerType())])
    rows = spark.read.schema(schema).parquet(f"{store}/sources/{table}")
    return rows.filter(F.col("batch_id") <= up_to).drop("batch_id")


def folders_of(keys: DataFrame, buckets: int = BUCKETS) -> list[int]:
    """The folders that the keys in the only column of ``keys`` are dealt to (``buckets`` at most)."""
    return [r.bucket for r in keys.select(_bucket(keys.columns[0], buckets).alias("bucket")).distinct().collect()]


def landed_rows(spark: SparkSession, store: str, table: str, up_to: int, keys: DataFrame, folders: list[int]) -> DataFrame:
    """All rows landed so far whose key is in ``keys``, read only from ``folders``, which these keys are dealt to."""
    rows = _landed(spark, store, table, up_to).where(F.col("bucket").isin(folders))
    return rows.join(keys, _KEYS[table], "left_semi").drop("bucket")


def fills_folders(rows: DataFrame, buckets: int = BUCKETS) -> bool:
    """Whether the partitions of ``rows`` hold enough rows on average for each to write a file of its own to every folder."""
    n, partitions = (rows.select(F.spark_partition_id().alias("partition"))
                     .agg(F.count(F.lit(1)), F.count_distinct("partition")).first())
    return n >= partitions * buckets * ROWS_PER_FILE


def _land(rows: DataFrame, paths: dict[str, str], buckets: int) -> None:
    """Store ``rows`` at the path of each table, with that table's columns and key."""
    # Rows of large batches are dealt to the folders where they are; only those of small ones are first brought together.
    gathered = any(table in _KEYS for table in paths) and not fills_folders(rows, buckets)
    for table, path in paths.items():
        dealt = rows.select(*_LANDED[table].names)
        if table in _KEYS:
            dealt = dealt.withColumn("bucket", _bucket(_KEYS[table], buckets))
            dealt = (dealt.repartition("bucket") if gathered else dealt).sortWithinPartitions("bucket", _KEYS[table])
        else:
            dealt = dealt.withColumn("bucket", F.lit(0))
        write_table(dealt, path, partition_by=["bucket"], compression=COMPRESSION)


def stored_fact(spark: SparkSession, store: str) -> DataFrame:
    """The current stored shipment fact (empty before the first merge)."""
    return _current(spark, store.rstrip("/"), _commits(spark, store.rstrip("/")))


def _current(spark: SparkSession, store: str, commits: list[tuple[int, bool]]) -> DataFrame:
    base = max((batch for batch, compacted in commits if compacted), default=None)
    newer = [batch for batch, _ in commits if base is None or batch > base]
    empty = facts.fact_shipment(facts.shipments(*(
        clean(spark.createDataFrame([], RAW_SCHEMAS[table])) for table, clean in _CLEANING.items())))
    rows = empty if base is None else spark.read.schema(empty.schema).parquet(f"{store}/compacted/batch_id={base}")
    if not newer:
        return rows
    changed = (spark.read.schema("load_id string, batch_id int").parquet(f"{store}/affected")
               .where(F.col("batch_id").isin(newer)).groupBy("load_id").agg(F.max("batch_id").alias("batch_id")))
    versions = spark.read.schema(T.StructType([*empty.schema.fields, T.StructField("batch_id", T.IntegerType())]))
    stored = versions.parquet(f"{store}/fact")
    # No later batch can have changed the rows of the newest one.
    latest = stored.where(F.col("batch_id") == newer[-1])
    if newer[:-1]:
        earlier = stored.where(F.col("batch_id").isin(newer[:-1])).join(changed, ["load_id", "batch_id"], "left_semi")
        latest = latest.unionByName(earlier.select(*latest.columns))
    return rows.join(changed, "load_id", "left_anti").select(*rows.columns).unionByName(latest.select(*rows.columns))


def merge_shipment_batch(spark: SparkSession, store: str, batch_id: int,
                         batch: dict[str, DataFrame], compact_every: int = 20, buckets: int = BUCKETS) -> DataFrame:
    """Merge one batch of raw source rows into the stored shipment fact.

    ``batch`` maps each of the six shipment sources to its new rows (a table
    without new rows may be absent). Batch IDs must increase. Returns the
    stored fact after the merge.
    """
    store = store.rstrip("/")
    done = committed_batches(spark, store)
    if batch_id in done:
        return stored_fact(spark, store)
    if done and batch_id < done[-1]:
        raise ValueError(f"batch {batch_id} arrives after batch {done[-1]} was merged")
    new = {t: batch[t] if batch.get(t) is not None else spark.createDataFrame([], RAW_SCHEMAS[t]) for t in SHIPMENT_SOURCES}
    tables = {t: ("trips", "trip_loads") if t == "trips" else (t,) for t in SHIPMENT_SOURCES}
    with ThreadPoolExecutor(max_workers=4) as pool:
        for landing in [pool.submit(_land, rows, {landed: f"{store}/sources/{landed}/batch_id={batch_id}" for landed in tables[t]}, buckets)
                        for t, rows in new.items()]:
            landing.result()

    def new_rows(table: str) -> DataFrame:
        return spark.read.schema(_LANDED[table]).parquet(f"{store}/sources/{table}/batch_id={batch_id}")

    def landed(keys: DataFrame, *tables: str) -> dict[str, DataFrame]:
        folders = folders_of(keys, buckets)
        return {table: landed_rows(spark, store, table, batch_id, keys, folders) for table in tables}

    touched_trips = (new_rows("trips").select("trip_id")
                     .unionByName(new_rows("delivery_events").select("trip_id"))
                     .unionByName(new_rows("fuel_purchases").select("trip_id"))
                     .unionByName(new_rows("safety_incidents").select("trip_id"))
                     .filter(F.col("trip_id").isNotNull()).distinct())
    # The batch's own folders tell where these trips are, as all four tables are dealt by trip.
    by_trip = [subfolders(spark, f"{store}/sources/{table}/batch_id={batch_id}")
               for table in ("trip_loads", "delivery_events", "fuel_purchases", "safety_incidents")]
    touched_folders = sorted({int(name.removeprefix("bucket=")) for names in by_trip for name in names})
    touched_loads = landed_rows(spark, store, "trip_loads", batch_id, touched_trips, touched_folders)
    affected = new_rows("loads").select("load_id").unionByName(touched_loads.select("load_id"))
    new_prices = new_rows("routes").select("route_id")
    if not new_prices.isEmpty():  # any load may be on these routes
        affected = affected.unionByName(_landed(spark, store, "loads", batch_id).join(new_prices.distinct(), "route_id", "left_semi").select("load_id"))
    write_table(affected.filter(F.col("load_id").isNotNull()).distinct(), f"{store}/affected/batch_id={batch_id}")
    affected = spark.read.schema("load_id string").parquet(f"{store}/affected/batch_id={batch_id}")

    needed = landed(affected, "loads", "trips")
    # Stored, as three tables are looked up by these trips.
    write_table(needed["trips"].select("trip_id").distinct(), f"{store}/affected_trips/batch_id={batch_id}")
    trip_ids = spark.read.schema("trip_id string").parquet(f"{store}/affected_trips/batch_id={batch_id}")
    needed |= landed(trip_ids, "delivery_events", "fuel_purchases", "safety_incidents")
    needed["routes"] = _landed(spark, store, "routes", batch_id).drop("bucket")
    recomputed = facts.fact_shipment(facts.shipments(*(clean(needed[table]) for table, clean in _CLEANING.items())))
    write_table(recomputed, f"{store}/fact/batch_id={batch_id}", compression=COMPRESSION)
    commits = [*_commits(spark, store), (batch_id, False)]
    compact = sum(not compacted for _, compacted in commits) % compact_every == 0
    if compact:
        write_table(_current(spark, store, commits), f"{store}/compacted/batch_id={batch_id}")
    write_table(spark.createDataFrame([(batch_id, compact)], "batch_id int, compacted boolean").coalesce(1),
                f"{store}/commits/batch={batch_id}")
    return stored_fact(spark, store)
