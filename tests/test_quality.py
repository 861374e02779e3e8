"""Quality checks find planted faults and pass on clean rows."""

from __future__ import annotations

from haulstar.operators.checks import orphan_keys, repeated_values, unexpected_values


def test_unique_ignores_nulls_and_counts_repeats(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), (None,), ("b",)], "k string")
    assert [(r.k, r.occurrences) for r in repeated_values(df, "k").collect()] == [("a", 2)]


def test_relationships_pass_null_children(spark):
    child = spark.createDataFrame([("x",), ("x",), ("y",), (None,)], "k string")
    parent = spark.createDataFrame([("y",), (None,)], "id string")
    assert [(r.k, r.orphan_rows) for r in orphan_keys(child, "k", parent, "id").collect()] == [("x", 2)]


def test_accepted_values(spark):
    df = spark.createDataFrame([(0,), (1,), (2,), (2,), (None,)], "f int")
    assert [(r.f, r.rows) for r in unexpected_values(df, "f", [0, 1]).collect()] == [(2, 2)]
