"""Tables are found through the file system that owns their path, and merges keep every column."""

from __future__ import annotations

import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from haulstar.plans import cleaning_jobs, facts, incremental
from haulstar.plans.incremental import BUCKETS, SHIPMENT_SOURCES, fills_folders, folders_of, landed_rows, merge_shipment_batch, stored_fact
from haulstar.sources.schemas import SOURCE_SCHEMAS
from haulstar.sources.tables import SchemaMismatch, Sources, read_source
from haulstar.streaming import scans
from tests.builders import table


@pytest.fixture(scope="module")
def as_folder(sf001, tmp_path_factory):
    """The scans and receipts as folders of two part files named like the single files."""
    top = tmp_path_factory.mktemp("parts")
    for name in ("delivery_events", "fuel_purchases"):
        whole = pq.read_table(os.path.join(sf001, f"{name}.parquet"))
        (top / f"{name}.parquet").mkdir()
        half = whole.num_rows // 2
        pq.write_table(whole.slice(0, half), top / f"{name}.parquet" / "part-0.parquet")
        pq.write_table(whole.slice(half), top / f"{name}.parquet" / "part-1.parquet")
    return str(top)


@pytest.mark.parametrize("job", [scans.stream_facility_daily_sla, scans.stream_fuel_spend_by_truck_day,
                                 scans.stream_clean_delivery_events, scans.stream_dedupe_delivery_events])
def test_streams_read_files_folders_and_uris_alike(spark, sf001, as_folder, tmp_path, job):
    def rows(source, out):
        result = job(spark, source, out)
        keys = [f.name for f in result.schema.fields if f.dataType.simpleString() != "double"]
        return sorted(map(str, result.select(keys).collect())) if job is not scans.stream_dedupe_delivery_events else \
            sorted(r.event_id for r in result.select("event_id").collect())

    single = rows(sf001, str(tmp_path / "a"))
    assert single
    assert rows(as_folder, f"file:{tmp_path / 'b'}") == single


def test_a_part_file_with_another_column_fails(spark, tmp_path):
    folder = tmp_path / "trailers.parquet"
    good = spark.createDataFrame([], SOURCE_SCHEMAS["trailers"])
    good.coalesce(1).write.parquet(str(folder))
    assert read_source(spark, str(tmp_path), "trailers").count() == 0
    good.withColumnRenamed("status", "state").coalesce(1).write.mode("append").parquet(str(folder))
    with pytest.raises(SchemaMismatch):
        read_source(spark, str(tmp_path), "trailers")


def test_merges_keep_every_column_and_write_only_changed_loads(spark, sf001, tmp_path):
    sources = {t: Sources(spark, sf001).table(t) for t in SHIPMENT_SOURCES}
    store = f"file:{tmp_path / 'store'}"
    # Trips, scans and receipts of a third of the loads come later than the rest.
    late = F.pmod(F.xxhash64("load_id"), F.lit(3)) == 0
    trips = sources["trips"].select("trip_id", late.alias("late")).distinct()

    def part(name, second):
        rows = sources[name]
        if name == "routes":
            return rows.where(F.lit(not second))
        if name in ("loads", "trips"):
            return rows.where(late == F.lit(second))
        marked = rows.join(trips, "trip_id", "left").where(F.coalesce("late", F.lit(False)) == F.lit(second))
        return marked.select(*rows.columns)

    def same(found, expected):
        assert found.columns == list(facts.FACT_SHIPMENT_COLUMNS)
        rounded = [F.round(f.name, 6).alias(f.name) if f.dataType.simpleString() == "double" else F.col(f.name) for f in found.schema.fields]
        assert sorted(map(str, found.select(rounded).collect())) == sorted(map(str, expected.select(rounded).collect()))

    merge_shipment_batch(spark, store, 1, {t: part(t, False) for t in SHIPMENT_SOURCES}, compact_every=2)
    merge_shipment_batch(spark, store, 2, {t: part(t, True) for t in SHIPMENT_SOURCES}, compact_every=2)
    full = facts.fact_shipment(facts.shipments(
        sources["loads"], cleaning_jobs.clean_trips(sources["trips"]), cleaning_jobs.clean_delivery_events(sources["delivery_events"]),
        cleaning_jobs.clean_fuel_purchases(sources["fuel_purchases"]), cleaning_jobs.clean_safety_incidents(sources["safety_incidents"]),
        sources["routes"]))
    same(stored_fact(spark, store), full)
    # Keys are looked up in the folders that can hold them.
    one = sources["trips"].select("trip_id").limit(1)
    events = landed_rows(spark, store, "delivery_events", 2, one, folders_of(one))
    assert events.count() == sources["delivery_events"].join(one, "trip_id", "left_semi").count() > 0
    assert "bucket" in re.search(r"PartitionFilters: \[.*?\]", events._jdf.queryExecution().toString()).group()
    opened, every = (len({r[0] for r in rows.select("_metadata.file_path").distinct().collect()}) for rows in (
        spark.read.parquet(f"{store}/sources/delivery_events").where(F.col("bucket") == one.select(F.pmod(F.xxhash64("trip_id"), F.lit(BUCKETS))).first()[0]),
        spark.read.parquet(f"{store}/sources/delivery_events")))
    assert opened == 2 and every > 30
    # One more receipt changes one load, and only that load is written.
    receipt = sources["fuel_purchases"].where("trip_id IS NOT NULL AND total_cost > 0").join(sources["trips"].select("trip_id"), "trip_id", "left_semi")
    receipt = receipt.select(*sources["fuel_purchases"].columns).limit(1)
    merge_shipment_batch(spark, store, 3, {"fuel_purchases": receipt}, compact_every=2)
    assert spark.read.parquet(f"{store}/affected/batch_id=3").count() == 1
    merge_shipment_batch(spark, store, 3, {"fuel_purchases": receipt}, compact_every=2)
    assert stored_fact(spark, store).count() == full.count()


def test_large_batches_are_landed_without_moving_their_rows(spark, tmp_path):
    store = f"file:{tmp_path / 'store'}"

    def loads(first, n):
        ids = spark.range(first, first + n, 1, 2).select(F.format_string("LOAD%012d", "id").alias("load_id"))
        return ids.select(*(F.col("load_id") if f.name == "load_id" else F.lit(None).cast(f.dataType).alias(f.name)
                            for f in SOURCE_SCHEMAS["loads"].fields))

    def files_per_folder(batch):
        landed = spark.read.parquet(f"{store}/sources/loads").where(F.col("batch_id") == batch)
        assert landed.select("load_id").distinct().count() == landed.count()
        return {r.n for r in landed.groupBy("bucket").agg(F.count_distinct("_metadata.file_path").alias("n")).collect()}, landed.count()

    merge_shipment_batch(spark, store, 1, {"loads": loads(0, 6000)}, buckets=2)
    merge_shipment_batch(spark, store, 2, {"loads": loads(6000, 60)}, buckets=2)
    assert files_per_folder(1) == ({2}, 6000)  # each of the two partitions deals its own rows
    assert files_per_folder(2) == ({1}, 60)  # few rows share a file


def test_a_batch_is_counted_once_and_its_folders_are_listed(spark, tmp_path, monkeypatch):
    # One trip without an ID and one whose load comes later; the receipts repeat, and one has no trip.
    counted, looked_up = [], []
    monkeypatch.setattr(incremental, "fills_folders", lambda rows, n: counted.append(rows.columns) or fills_folders(rows, n))
    monkeypatch.setattr(incremental, "folders_of", lambda keys, n: looked_up.append(keys.columns) or folders_of(keys, n))
    store = f"file:{tmp_path / 'store'}"
    trips = table(spark, "trips", [{"trip_id": "T1", "load_id": "L1"}, {"trip_id": None, "load_id": "L1"}, {"trip_id": "T2", "load_id": "L2"}])
    merge_shipment_batch(spark, store, 1, {"trips": trips, "loads": table(spark, "loads", [{"load_id": "L1"}])})
    assert len(counted) == 5  # the trips, which are landed twice, too
    assert looked_up == [["load_id"], ["trip_id"]]  # of the loads to recompute and of their trips
    receipts = table(spark, "fuel_purchases", [{"trip_id": t, "total_cost": 5.0} for t in ("T1", "T1", None)])
    merge_shipment_batch(spark, store, 2, {"fuel_purchases": receipts})
    assert [r.load_id for r in spark.read.parquet(f"{store}/affected/batch_id=2").collect()] == ["L1"]
    merge_shipment_batch(spark, store, 3, {"loads": table(spark, "loads", [{"load_id": "L2"}])})
    assert sorted(str(r.trip_id) for r in stored_fact(spark, store).collect()) == ["None", "T1", "T2"]
