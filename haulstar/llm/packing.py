"""Packing documents into training sequences of a fixed length with as few sequences as possible.

Only the number of pieces of each length matters for the plan, so it is made from a table with one row for each
length. Starting from the longest, a piece's gap is filled exactly if one, two or three of the lengths that are left
add up to it, as many times as they are there; what has no exact complement gets the longest pieces that still fit.
Each kind of sequence in the plan then takes the next pieces of its lengths.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulstar.llm.shared import held, share
from haulstar.llm.tokens import Encoder
from haulstar.llm.words import slices
from haulstar.session import checkpoint_root

#: Encoding needs about 70 times a slice's size in memory.
SLICE_BYTES = 4 << 20


class Slots(NamedTuple):
    """Where the pieces of each length go: those numbered from ``first`` on stand at ``offset`` in the sequences from
    ``sequence`` on. Sorted by length and first number."""

    length: np.ndarray
    first: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray


def exact_complement(count: np.ndarray, gap: int) -> list[int] | None:
    """One, two or three lengths that add up to ``gap`` and of which enough pieces are left, longest first."""
    if count[gap]:
        return [gap]
    there = np.flatnonzero(count[:gap + 1])[::-1]

    def pair(total: int, left: np.ndarray) -> list[int] | None:
        a = np.arange((total + 1) // 2, total)
        b = total - a
        good = np.flatnonzero((left[a] > 0) & (left[b] > (a == b)))
        return [int(a[good[-1]]), int(b[good[-1]])] if len(good) else None

    if two := pair(gap, count):
        return two
    for a in there.tolist():
        if 3 * a < gap:
            break
        count[a] -= 1
        rest = pair(gap - a, count)
        count[a] += 1
        if rest:
            return [a, *rest]
    return None


def plan(counts: np.ndarray) -> Slots:
    """Slots for ``counts[n]`` pieces of each length n; the last length is that of a sequence."""
    count, capacity = counts.astype(np.int64).copy(), len(counts) - 1
    used, sequence, rows = np.zeros(len(count), np.int64), 0, []
    for longest in range(capacity, 0, -1):
        while count[longest]:
            kind, gap = [longest], capacity - longest
            count[longest] -= 1
            rest = exact_complement(count, gap) if gap else []
            if rest is None:  # the longest that fit
                rest = []
                while gap and len(fits := np.flatnonzero(count[:gap + 1])):
                    rest.append(int(fits[-1]))
                    count[fits[-1]] -= 1
                    gap -= int(fits[-1])
                for n in rest:
                    count[n] += 1
            count[longest] += 1
            kind += rest
            lengths, needed = np.unique(kind, return_counts=True)
            times = int((count[lengths] // needed).min())
            offset = 0
            for n in kind:
                rows.append((n, used[n], sequence, offset))
                used[n] += times
                count[n] -= times
                offset += n
            sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return Slots(*table.T)


def pack(pieces: DataFrame, length_column: str, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, its place there; a sequence's places are filled from 0 without gaps.

    Lengths are whole numbers from 1 to ``capacity``; another length, or none, is an error. Pieces of one length are
    alike: which of them goes where follows their order in the table. The driver gets a row for each length.
    """
    checkpoint_root(pieces.sparkSession)
    # Written once, so that every piece keeps its number if an executor is lost.
    kept = pieces.select("*", F.spark_partition_id().alias("__part"), F.monotonically_increasing_id().alias("__row")).checkpoint()
    counts = kept.groupBy("__part", length_column).agg(F.count("*").alias("n"))
    earlier = Window.partitionBy(length_column).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("__part", length_column, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("__before"))
    histogram = np.zeros(capacity + 1, np.int64)
    for length, n in counts.groupBy(length_column).agg(F.sum("n")).limit(capacity + 1).collect():
        if length is None or not 0 < length <= capacity:
            raise ValueError(f"a piece of length {length} doesn't fit into sequences of {capacity}")
        histogram[length] = n
    slots = share(pieces.sparkSession, plan(histogram))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, first, sequence, offset = held(slots)
        keys = (length << 48) + first
        for batch in batches:
            n, number = (batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in (length_column, "__number"))
            at = np.searchsorted(keys, (n << 48) + number, side="right") - 1
            rest = batch.drop_columns(["__number"])
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(sequence[at] + number - first[at]), pa.array(offset[at])],
                                             [*rest.schema.names, "sequence_id", "offset"])

    rank = F.row_number().over(Window.partitionBy("__part", length_column).orderBy("__row")) - 1
    numbered = (kept.withColumn("__rank", rank).join(before, ["__part", length_column])
                .select(*pieces.columns, (F.col("__before") + F.col("__rank")).alias("__number")))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return numbered.mapInArrow(place, f"{kinds}, sequence_id long, offset long")


def cut_documents(docs: DataFrame, encoder: Encoder, end: int, capacity: int, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """``id_column, piece, start, length, token_ids``: each document's ids with ``end`` after them, in pieces.

    Only documents longer than ``capacity`` are cut, so that all pieces but the first have that length. A null text is
    empty. Ids are little-endian 32-bit numbers.
    """
    shared = share(docs.sparkSession, encoder)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                ids, sizes = held(shared).encode(part.column("text"), end)
                pieces = -(-sizes // capacity)
                owner = np.repeat(np.arange(len(sizes)), pieces)
                number = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                first = sizes - (pieces - 1) * capacity
                length = np.where(number == 0, first[owner], capacity)
                start = np.where(number == 0, 0, first[owner] + (number - 1) * capacity)
                data = pa.BinaryArray.from_buffers(pa.binary(), len(owner), [
                    None, pa.py_buffer(np.append(0, np.cumsum(length) * 4).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(owner)), pa.array(number.astype(np.int32)), pa.array(start), pa.array(length), data],
                    ["id", "piece", "start", "length", "token_ids"])

    kind = docs.schema[id_column].dataType.simpleString()
    return (docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
            .mapInArrow(cut, f"id {kind}, piece int, start long, length long, token_ids binary").withColumnRenamed("id", id_column))
