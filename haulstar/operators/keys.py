"""Dense surrogate keys and global ranks without a single-partition window.

``row_number() over (order by key)`` with no partition moves every row into
one task. Here rows are range-partitioned on the sort key and sorted inside
each partition (one shuffle); the sorted result is checkpointed to the shared
checkpoint folder, so every later read sees the same partitions even after a
lost executor; the per-partition row counts (one small row per partition) are
turned into starting offsets; and each row's number is its offset plus its
position inside the partition. Running sums work the same way, and competition
ranks are running sums over the counts of the distinct sort keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulstar.session import checkpoint_root

_PID = "__partition"
_MONO = "__mono"


def _order_columns(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order]


def _in_order(df: DataFrame, order: Sequence[Column | str], partitions: int | None) -> DataFrame:
    """``df`` sorted across its partitions and checkpointed, with each row's partition and place."""
    checkpoint_root(df.sparkSession)
    # Without a fixed count, adaptive execution merges adjacent small range
    # partitions; merging contiguous ranges keeps the order the numbering needs.
    ranged = (df.repartitionByRange(partitions, *_order_columns(order)) if partitions
              else df.repartitionByRange(*_order_columns(order)))
    return (ranged
            .sortWithinPartitions(*_order_columns(order))
            .withColumn(_PID, F.spark_partition_id())
            .withColumn(_MONO, F.monotonically_increasing_id())
            .checkpoint(eager=True))


def running_sums(df: DataFrame, order: Sequence[Column | str], sums: Mapping[str, Column],
                 partitions: int | None = None) -> DataFrame:
    """Add a column for each of ``sums``: the total of its expression over all rows up to this one in ``order``.

    Each range partition is summed on its own; the totals of the partitions before it are added.
    """
    ordered = _in_order(df, order, partitions)
    # One row per partition: bounded by the partition count, safe to broadcast.
    totals = ordered.groupBy(_PID).agg(*(F.sum(value).alias(name) for name, value in sums.items()))
    earlier = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(_PID, *(F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"__before_{name}") for name in sums))
    so_far = Window.partitionBy(_PID).orderBy(_MONO).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = ordered.select("*", *(F.sum(value).over(so_far).alias(name) for name, value in sums.items()))
    return summed.join(F.broadcast(offsets), _PID).select(
        *df.columns, *((F.col(name) + F.col(f"__before_{name}")).alias(name) for name in sums))


def numbered(df: DataFrame, order: Sequence[Column | str], name: str,
             partitions: int | None = None, method: str = "row_number") -> DataFrame:
    """Add ``name``: 1..n in ``order`` (strings sort by bytes, NULLs last).

    ``method="row_number"`` gives dense distinct numbers (ties in any order);
    ``method="rank"`` gives competition ranks (ties share the lowest number,
    and the next number skips).
    """
    if method == "rank":
        return _ranked(df, order, name, partitions)
    if method != "row_number":
        raise ValueError(f"unknown numbering method {method!r}")
    ordered = _in_order(df, order, partitions)
    # One row per partition: bounded by the partition count, safe to broadcast.
    counts = ordered.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        _PID,
        (F.sum("__n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)))
        .alias("__offset"))
    position = F.col(_MONO) - F.shiftleft(F.col(_PID).cast("long"), 33)
    return (ordered.join(F.broadcast(offsets), _PID)
            .withColumn(name, F.coalesce(F.col("__offset"), F.lit(0)) + position + 1)
            .drop(_PID, _MONO, "__offset"))


def _ranked(df: DataFrame, keys: Sequence[Column | str], name: str, partitions: int | None) -> DataFrame:
    """Competition ranks: distinct keys are counted and put in order, so rows that tie never meet in one task."""
    if not all(isinstance(k, str) for k in keys):
        raise ValueError("rank needs column names as its order")
    checkpoint_root(df.sparkSession)
    rows = df.checkpoint()
    groups = running_sums(rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n")), keys, {"__upto": F.col("__n")}, partitions)
    ranks = groups.select(*(F.col(k).alias(f"__key{i}") for i, k in enumerate(keys)),
                          (F.col("__upto") - F.col("__n") + 1).alias(name))
    same = reduce(and_, (F.col(k).eqNullSafe(F.col(f"__key{i}")) for i, k in enumerate(keys)))
    return rows.join(ranks, same).select(*df.columns, name)


def dense_keys(df: DataFrame, natural_key: Sequence[Column | str], key_name: str) -> DataFrame:
    """Surrogate key ``key_name`` numbering rows 1..n by ``natural_key``,
    placed as the first column."""
    keyed = numbered(df, natural_key, key_name)
    return keyed.select(key_name, *df.columns)
