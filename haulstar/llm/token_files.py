"""Token files: the ids of a corpus in the order of its documents, packed with a grammar.

Re-Pair compression works on blocks of ids. Again and again, the pairs of neighbours that occur most often are given
a new symbol, and a rule says which pair it stands for. A block keeps its symbols, its rules and how many ids each
rule expands to, so any stretch of ids can be decoded without the ones before it. Pairs never reach across the end
of a document.

A token file is a Parquet folder with a row for each block, so that it can be in any store that Spark writes to.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulstar.llm.shared import held, share
from haulstar.llm.tokens import Encoder
from haulstar.llm.words import places, slices

#: Ids in a block, times that pairs are replaced, and how often a pair must occur to get a symbol.
BLOCK, ROUNDS, LEAST = 4_000_000, 4, 64
_TABLE = 20  # bits of a slot's number in the table that counts pairs


def _frequent(pairs: np.ndarray, allowed: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The most frequent pairs, where they stand, and the number of the pair at each of those places.

    Pairs are counted in a table with one pair for each slot: that which was written last, so most likely the most
    frequent one. Its count is exact. A pair that loses its slot can win it in a later round.
    """
    slot = (pairs * pairs.dtype.type(0x9E3779B1)) >> pairs.dtype.type(pairs.dtype.itemsize * 8 - _TABLE)
    held = np.zeros(1 << _TABLE, pairs.dtype)
    held[slot] = pairs
    at = np.flatnonzero((held[slot] == pairs) & allowed)
    slot = slot[at]
    times = np.bincount(slot, minlength=1 << _TABLE)
    best = np.flatnonzero(times >= LEAST)
    best = best[np.argsort(-times[best], kind="stable")[:room]]
    number = np.full(1 << _TABLE, -1, np.int32)
    number[best] = np.arange(len(best))
    found = number[slot]
    return held[best], at[found >= 0], found[found >= 0]


def pack(ids: np.ndarray, end: int, vocabulary: int) -> tuple[np.ndarray, np.ndarray]:
    """``symbols, rules``: symbol ``vocabulary + k`` stands for the two symbols of rule k."""
    kind, wide = (np.uint16, np.uint32) if vocabulary <= 60_000 else (np.uint32, np.uint64)
    bits = wide(8 * np.dtype(kind).itemsize)
    symbols, rules, most = ids.astype(kind), [], min(np.iinfo(kind).max + 1 - vocabulary, 1 << 20)
    made = 0
    for k in range(ROUNDS):
        if len(symbols) < 2 or made == most:
            break
        pairs = (symbols[:-1].astype(wide) << bits) | symbols[1:]
        allowed = (symbols[:-1] != end) & (symbols[1:] != end)
        found, hits, rule = _frequent(pairs, allowed, (most - made) // (ROUNDS - k))
        if not len(found):
            break
        # Of pairs that overlap, every second one is replaced, counted from the start of their run.
        runs = np.flatnonzero(np.diff(hits, prepend=-2) > 1)
        offset = np.arange(len(hits)) - np.repeat(runs, np.diff(np.append(runs, len(hits))))
        hits, rule = hits[offset % 2 == 0], rule[offset % 2 == 0]
        symbols[hits] = (vocabulary + made + rule).astype(kind)
        stay = np.ones(len(symbols), bool)
        stay[hits + 1] = False
        symbols = symbols[stay]
        rules.append(np.stack([(found >> bits).astype(kind), found.astype(kind)], axis=1))
        made += len(found)
    return symbols, np.concatenate(rules) if rules else np.empty((0, 2), kind)


def rule_lengths(rules: np.ndarray, vocabulary: int) -> np.ndarray:
    """The number of ids that each rule expands to."""
    lengths = np.ones(vocabulary + len(rules), np.int64)
    for k, (a, b) in enumerate(rules.tolist(), vocabulary):
        lengths[k] = lengths[a] + lengths[b]
    return lengths[vocabulary:]


def unpack(symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray, vocabulary: int,
           start: int = 0, stop: int | None = None) -> np.ndarray:
    """The ids from place ``start`` up to ``stop`` of a block; only symbols that reach into them are expanded."""
    sizes = np.concatenate([np.ones(vocabulary, np.int64), lengths])
    ends = np.cumsum(sizes[symbols])
    stop = (int(ends[-1]) if len(ends) else 0) if stop is None else stop
    first, last = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left")
    used = symbols[first:last + 1]
    skipped = int(ends[first - 1]) if first else 0
    # All rules are expanded side by side, and then each symbol takes its stretch of ids.
    grown = np.arange(vocabulary, vocabulary + len(rules))
    while (big := grown >= vocabulary).any():
        pairs = rules[grown[big] - vocabulary]
        grown = np.repeat(grown, np.where(big, 2, 1))
        at = np.flatnonzero(big) + np.arange(int(big.sum()))
        grown[at], grown[at + 1] = pairs.T
    table = np.concatenate([np.arange(vocabulary), grown])
    at, _ = places((np.cumsum(sizes) - sizes)[used], sizes[used])
    return table[at][start - skipped:stop - skipped]


def write_token_file(docs: DataFrame, path: str, encoder: Encoder, end: int, id_column: str = "doc_id",
                     text_column: str = "text") -> None:
    """Encode ``docs`` and write their ids to the new folder ``path``, in the order of ``id_column``.

    A null text is empty, and every document ends with the id ``end``. Rows that repeat an id are written each, one
    after the other; a row without an id comes first.
    """
    shared, vocabulary = share(docs.sparkSession, encoder), encoder.vocabulary

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        names, ids, sizes = [], [], []

        def block() -> pa.RecordBatch:
            nonlocal before
            all_ids = np.concatenate(ids)
            symbols, rules = pack(all_ids, end, vocabulary)
            row = {"part": part, "start": before, "ids": pa.scalar(names, pa.list_(pa.int64())).as_py(),
                   "sizes": np.concatenate(sizes).tolist(), "vocabulary": vocabulary, "width": symbols.dtype.itemsize,
                   "symbols": symbols.tobytes(), "rules": rules.tobytes(),
                   "rule_lengths": rule_lengths(rules, vocabulary).astype(np.uint32).tobytes()}
            before += len(all_ids)
            for x in (names, ids, sizes):
                x.clear()
            return pa.RecordBatch.from_pylist([row], _BLOCK_SCHEMA)

        for batch in batches:
            for piece in slices(batch, "text"):
                found, n = held(shared).encode(piece.column("text"), end)
                names += piece.column("id").to_pylist()
                ids.append(found.astype(np.uint32))
                sizes.append(n)
                if sum(map(len, ids)) >= BLOCK:
                    yield block()
        if ids:
            yield block()

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    (rows.repartitionByRange("id").sortWithinPartitions("id")
     .mapInArrow(blocks, _BLOCK_COLUMNS).write.parquet(path))


_BLOCK_COLUMNS = ("part int, start long, ids array<long>, sizes array<long>, vocabulary int, width int, symbols binary, "
                  "rules binary, rule_lengths binary")
_BLOCK_SCHEMA = pa.schema([("part", pa.int32()), ("start", pa.int64()), ("ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())),
                           ("vocabulary", pa.int32()), ("width", pa.int32()), ("symbols", pa.binary()), ("rules", pa.binary()),
                           ("rule_lengths", pa.binary())])


def read_token_file(spark: SparkSession, path: str, id_column: str = "doc_id") -> DataFrame:
    """``id_column, start, n_tokens, token_ids``: each document's ids as little-endian 32-bit numbers, and the number
    of ids of all documents before it."""
    blocks = spark.read.schema(_BLOCK_COLUMNS).parquet(path)
    # A row per part of the file, however many documents it has.
    totals = blocks.groupBy("part").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    before = totals.select("part", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)),
                                              F.lit(0)).alias("before"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                b = {name: batch.column(name)[row] for name in batch.schema.names}
                kind = np.uint16 if b["width"].as_py() == 2 else np.uint32
                symbols, rules = (np.frombuffer(b[k].as_buffer(), kind) for k in ("symbols", "rules"))
                ids = unpack(symbols, rules.reshape(-1, 2), np.frombuffer(b["rule_lengths"].as_buffer(), np.uint32).astype(np.int64),
                             b["vocabulary"].as_py()).astype("<u4")
                sizes = b["sizes"].values.to_numpy(zero_copy_only=False)
                ends = np.cumsum(sizes)
                data = pa.BinaryArray.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(np.append(0, ends * 4).astype(np.int32)),
                                                                             pa.py_buffer(ids)])
                out = pa.RecordBatch.from_arrays(
                    [b["ids"].values, pa.array(b["before"].as_py() + b["start"].as_py() + ends - sizes), pa.array(sizes), data],
                    ["id", "start", "n_tokens", "token_ids"])
                yield from slices(out, "token_ids")

    return (blocks.join(F.broadcast(before), "part")
            .mapInArrow(documents, "id long, start long, n_tokens long, token_ids binary").withColumnRenamed("id", id_column))
