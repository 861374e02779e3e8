"""Dense keys and ranks built without a single-partition window."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from haulstar.operators.keys import dense_keys, numbered


def test_dense_keys_follow_byte_order(spark):
    ids = ["b", "a", "B", "é", "a ", None, "c", "b"]
    df = spark.createDataFrame([(i,) for i in ids], "id string").repartition(5)
    got = [(r.sk, r.id) for r in dense_keys(df, ["id"], "sk").orderBy("sk").collect()]
    assert [sk for sk, _ in got] == list(range(1, len(ids) + 1))
    assert [i for _, i in got] == ["B", "a", "a ", "b", "b", "c", "é", None]


def test_keys_do_not_depend_on_partitioning(spark):
    df = spark.range(2000).select(F.format_string("K%05d", (F.col("id") * 7919) % 2000).alias("id"))
    first = dense_keys(df.repartition(3), ["id"], "sk")
    second = dense_keys(df.repartition(11), ["id"], "sk")
    assert sorted(first.collect()) == sorted(second.collect())
    expected = df.select("id", F.row_number().over(Window.orderBy("id")).alias("sk"))
    assert sorted((r.sk, r.id) for r in first.collect()) == sorted((r.sk, r.id) for r in expected.collect())


def test_competition_rank(spark):
    rows = [("d1", 0.9, 1.0), ("d2", 0.9, 1.0), ("d3", 0.9, None), ("d4", 1.0, 5.0), ("d5", 0.5, 0.0)]
    df = spark.createDataFrame(rows, "d string, neg double, risk double").withColumn("neg", -F.col("neg"))
    got = {r.d: r.rank for r in numbered(df, ["neg", "risk"], "rank", partitions=3, method="rank").collect()}
    assert got == {"d4": 1, "d1": 2, "d2": 2, "d3": 4, "d5": 5}


def test_competition_rank_matches_brute_force_across_batches(spark):
    import random
    rng = random.Random(7)
    rows = [(f"d{i}", rng.choice([0.5, 0.75, 1.0, None]), rng.choice([0.0, 1.5, None]))
            for i in range(3000)]
    df = spark.createDataFrame(rows, "d string, a double, b double").repartition(4)
    previous = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    try:
        got = {r.d: r.rank for r in numbered(df, ["a", "b"], "rank", partitions=5, method="rank").collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", previous)

    def key(row):
        # Ascending, NULLs last, as the numbering orders them.
        return tuple((v is None, v if v is not None else 0.0) for v in row[1:])

    ordered = sorted(rows, key=key)
    expected, rank = {}, 0
    for position, row in enumerate(ordered, start=1):
        if position == 1 or key(row) != key(ordered[position - 2]):
            rank = position
        expected[row[0]] = rank
    assert got == expected


def test_keys_stay_ordered_when_adaptive_execution_merges_partitions(spark):
    previous = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "2k")
    try:
        df = spark.range(5000).select(F.format_string("K%05d", (F.col("id") * 7919) % 5000).alias("id"))
        keyed = dense_keys(df.repartition(7), ["id"], "sk")
        got = sorted((r.sk, r.id) for r in keyed.collect())
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", previous)
    assert got == [(i + 1, f"K{i:05d}") for i in range(5000)]
