"""Generic data-quality checks. Each returns the failing rows; no rows is a pass.

Checks that count (``unique``, ``relationships``) aggregate with Spark's
partial aggregation, so a hot key costs one pre-aggregated row per task, not
a skewed shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repeated_values(df: DataFrame, column: str, count_name: str = "occurrences") -> DataFrame:
    """Non-NULL values of ``column`` held by more than one row, with their count."""
    return (df.filter(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias(count_name))
            .filter(F.col(count_name) > 1))


def null_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.filter(F.col(column).isNull())


def unexpected_values(df: DataFrame, column: str, allowed: Sequence) -> DataFrame:
    """Non-NULL values of ``column`` outside ``allowed``, with their row count."""
    return (df.filter(F.col(column).isNotNull() & ~F.col(column).isin(list(allowed)))
            .groupBy(column).agg(F.count(F.lit(1)).alias("rows")))


def orphan_keys(child: DataFrame, child_column: str, parent: DataFrame,
                parent_column: str) -> DataFrame:
    """Non-NULL child keys with no parent row, with the child rows holding them.

    The child is pre-aggregated to one row per key before the anti join, so
    the join moves distinct keys, not fact rows.
    """
    keys = (child.filter(F.col(child_column).isNotNull()).groupBy(child_column)
            .agg(F.count(F.lit(1)).alias("orphan_rows")))
    parents = parent.select(F.col(parent_column).alias("__parent")).filter(
        F.col("__parent").isNotNull()).distinct()
    return keys.join(parents, keys[child_column] == parents["__parent"], "left_anti")


def stacked_orphan_keys(child: DataFrame, relationships: list[tuple[str, str, DataFrame, str]]
                        ) -> DataFrame:
    """Orphan keys of several relationships of one child table in one pass.

    ``relationships`` holds ``(name, child_column, parent, parent_column)``.
    The child's key columns are stacked into (relationship, key) pairs and
    counted with one partial aggregation; the parents' keys are stacked the
    same way and one anti join finds the pairs without a parent. Keys are
    compared as text.
    """
    pairs = child.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("relationship"), F.col(column).cast("string").alias("key_value"))
        for name, column, _, _ in relationships])).alias("__pair")).select("__pair.*")
    counts = (pairs.filter(F.col("key_value").isNotNull())
              .groupBy("relationship", "key_value").agg(F.count(F.lit(1)).alias("orphan_rows")))
    parent_keys = None
    for name, _, parent, parent_column in relationships:
        keys = parent.select(F.lit(name).alias("relationship"),
                             F.col(parent_column).cast("string").alias("key_value"))
        parent_keys = keys if parent_keys is None else parent_keys.unionByName(keys)
    parent_keys = parent_keys.filter(F.col("key_value").isNotNull()).distinct()
    return counts.join(parent_keys, ["relationship", "key_value"], "left_anti")


def count_failures(failing: DataFrame, check_name: str, table: str, column: str | None,
                   kind: str, weight_column: str | None = None) -> DataFrame:
    """One row summarising a check: its name and number of failing rows."""
    measure = F.sum(weight_column) if weight_column else F.count(F.lit(1))
    return failing.agg(F.coalesce(measure, F.lit(0)).cast("long").alias("failures")).select(
        F.lit(check_name).alias("check_name"), F.lit(kind).alias("check_type"),
        F.lit(table).alias("table_name"), F.lit(column).cast("string").alias("column_name"),
        "failures")
