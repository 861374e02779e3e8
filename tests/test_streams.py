"""Streaming jobs: same result as the batch jobs, and restarts neither lose nor repeat rows."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from haulstar.plans import cleaning_jobs
from haulstar.sources.tables import read_source
from haulstar.streaming import scans
from tests.compare import diff_rows


def _split_table(src: str, table: str, folder: str, parts: int) -> list[str]:
    """Write the table as ``parts`` files in file order; returns the file paths."""
    whole = pq.read_table(src)
    size = -(-whole.num_rows // parts)
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(whole.slice(i * size, size), path)
        paths.append(path)
    return paths


def test_clean_stream_survives_restarts(spark, sf001, tmp_path):
    source = tmp_path / "source"
    table_dir = source / "delivery_events"
    paths = _split_table(os.path.join(sf001, "delivery_events.parquet"), "delivery_events", str(table_dir), 3)
    # The last file arrives only after the first run.
    held_back = str(tmp_path / "arrives-later.parquet")
    os.rename(paths[-1], held_back)
    out = str(tmp_path / "out")
    scans.stream_clean_delivery_events(spark, str(source), out, files_per_batch=1)
    # A restart with nothing new changes nothing.
    scans.stream_clean_delivery_events(spark, str(source), out, files_per_batch=1)
    os.rename(held_back, paths[-1])
    result = scans.stream_clean_delivery_events(spark, str(source), out, files_per_batch=1)
    batch = cleaning_jobs.clean_delivery_events(read_source(spark, sf001, "delivery_events")).select(
        *result.columns)
    assert not diff_rows(result.collect(), batch.collect())


def test_dedupe_keeps_one_row_per_event(spark, sf001, tmp_path):
    source = tmp_path / "source"
    _split_table(os.path.join(sf001, "delivery_events.parquet"), "delivery_events",
                 str(source / "delivery_events"), 2)
    out = str(tmp_path / "out")
    result = scans.stream_dedupe_delivery_events(spark, str(source), out)
    again = scans.stream_dedupe_delivery_events(spark, str(source), out)
    rows = again.collect()
    ids = [r.event_id for r in rows]
    raw = read_source(spark, sf001, "delivery_events")
    expected_ids = {r.event_id for r in raw.select("event_id").distinct().collect() if r.event_id is not None}
    assert len(ids) == len(set(ids)) == len(expected_ids) and set(ids) == expected_ids
    originals = {tuple(r) for r in raw.select(*result.columns).collect()}
    assert all(tuple(r) in originals for r in rows)


def test_running_counts_survive_restarts(spark, sf001, tmp_path):
    source = tmp_path / "source"
    paths = _split_table(os.path.join(sf001, "fuel_purchases.parquet"), "fuel_purchases",
                         str(source / "fuel_purchases"), 4)
    held_back = str(tmp_path / "arrives-later.parquet")
    os.rename(paths[-1], held_back)
    out = str(tmp_path / "out")
    # One file per micro-batch: the totals are summed over several batches' partial aggregates.
    # Compacting after every second batch: totals come from a compaction plus newer batches.
    scans.stream_fuel_spend_by_truck_day(spark, str(source), out, files_per_batch=1, compact_every=1)
    os.rename(held_back, paths[-1])
    scans.stream_fuel_spend_by_truck_day(spark, str(source), out, files_per_batch=1, compact_every=1)
    result = scans.stream_fuel_spend_by_truck_day(spark, str(source), out, files_per_batch=1,
                                                  compact_every=1)
    assert spark.read.parquet(f"{out}/partials").select("batch_id").distinct().count() == 4
    assert spark.read.parquet(f"{out}/compacted").select("upto").distinct().count() >= 1
    batch = (cleaning_jobs.clean_fuel_purchases(read_source(spark, sf001, "fuel_purchases"))
             .withColumn("day", F.to_date("purchase_date")).filter(F.col("day").isNotNull())
             .groupBy("truck_id", "day").agg(F.count(F.lit(1)).alias("purchases"),
                                             F.sum("gallons").alias("gallons"),
                                             F.sum("total_cost").alias("spend")))
    assert not diff_rows(result.collect(), batch.select(*result.columns).collect())


def test_continuous_facility_counts(spark, sf001, tmp_path):
    source = tmp_path / "source"
    _split_table(os.path.join(sf001, "delivery_events.parquet"), "delivery_events",
                 str(source / "delivery_events"), 2)
    out = str(tmp_path / "out")
    query = scans.start_stream_facility_daily_sla(spark, str(source), out, available_now=False,
                                                  files_per_batch=1)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    result = scans.facility_daily_sla(spark, out)
    events = cleaning_jobs.clean_delivery_events(read_source(spark, sf001, "delivery_events"))
    arrivals = events.filter((F.col("event_type") == "Arrival") & F.col("facility_id").isNotNull()
                             & F.col("scheduled_datetime").isNotNull())
    assert result.agg(F.sum("arrivals")).first()[0] == arrivals.count()


def test_a_replaced_table_streams_anew(spark, sf001, tmp_path):
    from haulstar import runs
    whole = pq.read_table(os.path.join(sf001, "delivery_events.parquet"))
    pq.write_table(whole, str(tmp_path / "delivery_events.parquet"))
    first = runs.stream_dedupe_delivery_events(spark, str(tmp_path)).count()
    assert runs.stream_dedupe_delivery_events(spark, str(tmp_path)).count() == first == len(set(whole["event_id"].to_pylist()))
    half = whole.slice(0, whole.num_rows // 2)
    pq.write_table(half, str(tmp_path / "delivery_events.parquet"))
    assert runs.stream_dedupe_delivery_events(spark, str(tmp_path)).count() == len(set(half["event_id"].to_pylist()))
