"""Removing every byte that belongs to a long string which stands elsewhere too, in the same text or another one.

Comparing all strings of a corpus takes three steps:

1. Each string of ``length`` bytes has an anchor, the stretch of ``GRAM`` bytes in it whose hash is smallest. Equal
   strings have equal anchors, wherever they stand. Neighbouring strings with one anchor make a snippet. Anchors that
   occur once in the whole corpus end the matter for their snippets, which is so for most of a clean corpus.
2. The other snippets, equal ones as one with a count, are dealt to shards by their anchor. Each shard sorts all
   suffixes of its snippets (Larsson and Sadakane's doubling) and takes the common prefixes of neighbours (Kasai's rule,
   for all places at once). Neighbours that share ``length`` bytes are the strings that repeat.
3. An anchor with very many different snippets fills several shards. Each of them cuts the sorted hashes of its strings
   into ranges, and the shards' parts of a range are merged by binary search.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from zstandard import ZstdCompressor, ZstdDecompressor

from haulstar.llm.words import mixed, places, slices, sums
from haulstar.session import checkpoint_root

#: Bytes of an anchor.
GRAM = 40

#: Different snippets of one anchor in a shard, and the bytes of snippets sorted at once: more would not fit a core's cache.
SNIPPETS, SHARD_BYTES = 20_000, 1 << 17

#: Texts are hashed in slices of this many bytes, for the same reason.
SLICE_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse


@lru_cache(maxsize=2)
def _powers(size: int, base: int) -> np.ndarray:
    return np.multiply.accumulate(np.append(np.uint64(1), np.full(size, base, np.uint64)))


class Hashes:
    """Hashes of any stretches of some bytes; equal stretches have equal hashes in every task."""

    def __init__(self, data: np.ndarray):
        self._size = max(1 << 16, 1 << int(len(data)).bit_length())
        terms = mixed(np.arange(1, 257, dtype=np.uint64))[data] * _powers(self._size, _BASE)[:len(data)]
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])

    def of(self, start, end) -> np.ndarray:
        """The hashes of the stretches from ``start`` up to ``end`` (arrays or slices)."""
        return mixed((self._sums[end] - self._sums[start]) * _powers(self._size, pow(_BASE, -1, 1 << 64))[start])


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours, by the first."""
    rows = np.append(values, np.full(-len(values) % width, np.iinfo(np.uint64).max, np.uint64)).reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column without nulls, and the place where each value starts, with the end."""
    texts = pa.concat_arrays([texts.cast(pa.large_binary())])
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if len(offsets) and offsets[-1] else np.empty(0, np.uint8)
    return data, offsets - offsets[0] if len(offsets) else np.zeros(1, np.int64)


def _snippets(length: int):
    """``owner, mark, start, strings, anchors, anchor, print`` for each run of neighbouring strings that have one anchor."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                data, starts = _bytes(pc.fill_null(part.column("text"), ""))
                at, text = places(starts[:-1], np.maximum(np.diff(starts) - length + 1, 0))
                if not len(at):
                    continue
                hashes = Hashes(data)
                grams = hashes.of(slice(None, len(data) - GRAM + 1), slice(GRAM, None))
                # Of equal hashes, the first counts: its place fills the lower half of the number.
                low = np.uint64(0xFFFFFFFF)
                least = _least((grams & ~low) | np.arange(len(grams), dtype=np.uint64), length - GRAM + 1)[at] & low
                anchor = grams[least.astype(np.int64)]
                opens = np.diff(text, prepend=-1) != 0
                moves = opens | np.append(True, np.diff(least) != 0)
                opens |= np.append(True, anchor[1:] != anchor[:-1])
                first = np.flatnonzero(opens)
                strings = np.diff(np.append(first, len(at)))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c).take(pa.array(text[first])) for c in ("owner", "mark")), pa.array(at[first] - starts[text[first]]), pa.array(strings),
                     pa.array(np.add.reduceat(moves.astype(np.int64), first)), pa.array(anchor[first].view(np.int64)),
                     pa.array(hashes.of(at[first], at[first] + strings + length - 1).view(np.int64))],
                    ["owner", "mark", "start", "strings", "anchors", "anchor", "print"])
    return run


def suffix_array(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes of all snippets in order, and how many bytes each shares with the one before.

    ``starts`` holds the place of each snippet in ``data``, with the end. The end of a snippet is smaller than any
    byte and equals no other end, so no prefix reaches past it.
    """
    n, sizes = len(data), np.diff(starts)
    ends, snippet = np.repeat(starts[1:], sizes), np.repeat(np.arange(len(sizes)), sizes)
    # As many bytes in one number as fit, with zeros past the end of a snippet.
    used = np.bincount(data, minlength=256) > 0
    bits = int(used.sum()).bit_length()
    depth, keys, left = 63 // bits, np.zeros(n, np.int64), ends - np.arange(n)
    values = np.append(np.cumsum(used)[data], np.zeros(depth, np.int64))
    for k in range(depth):
        keys = (keys << bits) | np.where(left > k, values[k:k + n], 0)
    order = np.argsort(keys)
    opens = np.append(True, np.diff(keys[order]) != 0)
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(opens, np.arange(n), 0))
    seen = depth
    while len(at := np.flatnonzero(~(opens & np.append(opens[1:], True)))):
        # What follows the bytes seen so far has a rank already; the end of a snippet comes before all of them.
        group = order[at]
        more = left[group] > seen
        after = np.where(more, len(sizes) + rank[np.where(more, group + seen, 0)], snippet[group])
        both = (rank[group] << 32) | after
        by = np.argsort(both, kind="stable")  # the groups are in order already, which this kind makes use of
        order[at], both = group[by], both[by]
        opens[at] = np.append(True, np.diff(both) != 0)
        rank[order[at]] = np.maximum.accumulate(np.where(opens[at], at, 0))
        seen *= 2
    # Kasai's rule: a suffix shares at least one byte less with its neighbour than the suffix one byte longer does, and
    # exactly so many if both neighbours have the same byte before them. Only the others are compared.
    previous = np.full(n, -1)
    previous[order[1:]] = order[:-1]
    before = np.append(-1, data[:-1].astype(np.int64))
    before[starts[:-1]] = -1 - np.arange(len(sizes))  # nothing stands before a snippet
    inner = (previous >= 0) & (before == before[previous])
    active = np.flatnonzero(~inner & (previous >= 0))
    shared = np.zeros(n, np.int64)
    steps = 1 << (bits * np.arange(depth))
    while len(active):
        a, b = active + shared[active], previous[active] + shared[active]
        differ = keys[a] ^ keys[b]
        most = np.minimum(ends[active] - a, ends[previous[active]] - b)
        same = np.minimum(depth - np.searchsorted(steps, differ, side="right"), most)
        shared[active] += same
        active = active[(same == depth) & (most > depth)]
    source = np.maximum.accumulate(np.where(inner, 0, np.arange(n)))
    return order, (shared[source] - (np.arange(n) - source))[order]


def _by_groups(batches: Iterator[pa.RecordBatch], keys: list[str], most: int) -> Iterator[pa.RecordBatch]:
    """Sorted batches put together to about ``most`` bytes, without tearing rows with equal keys apart."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        rest.append(batch)
        if sum(b.nbytes for b in rest) >= most:
            whole = pa.concat_batches(rest)
            last = np.ones(whole.num_rows, bool)
            for key in keys:
                column = whole.column(key).to_numpy()
                last &= column == column[-1]
            cut = int(last.argmax())
            if cut:
                yield whole.slice(0, cut)
            rest = [whole.slice(cut)]
    if rest:
        yield pa.concat_batches(rest)


_VERDICT = "anchor long, print long, first int, last int, range int, hashes binary, prints binary, places binary"
_VERDICT_SCHEMA = pa.schema([("anchor", pa.int64()), ("print", pa.int64()), ("first", pa.int32()), ("last", pa.int32()), ("range", pa.int32()),
                             ("hashes", pa.binary()), ("prints", pa.binary()), ("places", pa.binary())])


def _judged(length: int):
    """Which strings of the snippets repeat in their shard, as ``first`` to ``last`` string of a snippet; and for anchors
    with more shards, a row for each range of hashes with one string of every kind."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        small = (part for batch in batches for part in slices(batch, "snippet", SHARD_BYTES))
        for shard in _by_groups(small, ["anchor", "part"], SHARD_BYTES):
            data, starts = _bytes(shard.column("snippet"))
            anchor, print_, n, parts = (shard.column(c).to_numpy() for c in ("anchor", "print", "n", "parts"))
            order, shared = suffix_array(data, starts)
            snippet = np.repeat(np.arange(len(n)), np.diff(starts))
            whole = starts[snippet + 1] - np.arange(len(data)) >= length
            kinds = np.flatnonzero(shared < length)
            often = np.add.reduceat(n[snippet[order]], kinds) > 1
            repeats = np.zeros(len(data) + 1, bool)
            repeats[order] = np.repeat(often, np.diff(np.append(kinds, len(order))))
            repeats[:-1] &= whole
            # Snippets end with places where no whole string starts, so a run of places is in one snippet.
            edges = np.flatnonzero(np.diff(repeats, prepend=False))
            first, last = edges[::2], edges[1::2] - 1
            owner = snippet[first]
            nothing = [pa.nulls(len(first), f.type) for f in list(_VERDICT_SCHEMA)[4:]]
            yield pa.RecordBatch.from_arrays([pa.array(anchor[owner]), pa.array(print_[owner]),
                                              *(pa.array((x - starts[owner]).astype(np.int32)) for x in (first, last)), *nothing], schema=_VERDICT_SCHEMA)
            one = order[kinds]
            one = one[whole[one] & (parts[snippet[one]] > 1)]
            if len(one):
                hashes = Hashes(data).of(one, one + length)
                by = np.lexsort((hashes, anchor[snippet[one]]))
                one, hashes = one[by], hashes[by]
                owner = snippet[one]
                rows = []
                opens = np.flatnonzero(np.diff(anchor[owner], prepend=~anchor[owner[0]]))
                for a, b in zip(opens.tolist(), [*opens[1:].tolist(), len(one)], strict=True):
                    count = int(parts[owner[a]])
                    limits = np.array([(k << 64) // count for k in range(1, count)], np.uint64)
                    cuts = [a, *(a + np.searchsorted(hashes[a:b], limits)).tolist(), b]
                    rows += [{"anchor": int(anchor[owner[a]]), "range": k, "hashes": hashes[x:y].tobytes(), "prints": print_[owner[x:y]].tobytes(),
                              "places": (one[x:y] - starts[owner[x:y]]).tobytes()} for k, (x, y) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if y > x]
                yield pa.RecordBatch.from_pylist(rows, _VERDICT_SCHEMA)
    return run


def _merged(shards: pa.Table) -> pa.Table:
    """Strings of one anchor and one range of hashes that several shards hold."""
    parts = [np.frombuffer(x, np.uint64) for x in shards.column("hashes").to_pylist()]
    every = np.sort(np.concatenate(parts))
    hashes = np.concatenate(parts)
    several = np.searchsorted(every, hashes, side="right") - np.searchsorted(every, hashes) > 1
    prints, at = (np.frombuffer(b"".join(shards.column(c).to_pylist()), np.int64)[several] for c in ("prints", "places"))
    place = pa.array(at.astype(np.int32))
    return pa.table({"anchor": pa.array(np.full(len(at), shards.column("anchor")[0].as_py())), "print": pa.array(prints), "first": place, "last": place})


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as compressed bytes, for their way to other tasks."""
    pack = ZstdCompressor().compress
    for batch in batches:
        for part in slices(batch, "text", SLICE_BYTES):
            texts = [pack(t.as_buffer()) for t in part.column("text")]
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("id", "owner", "mark")), pa.array(texts, pa.binary())], ["id", "owner", "mark", "packed"])


def _unpacked(column: pa.Array) -> list[bytes]:
    unpack = ZstdDecompressor().decompress
    return [unpack(t.as_buffer()) for t in column]


def _cut_snippets(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "packed", SLICE_BYTES):
                wanted = part.column("wanted")
                text = pc.list_parent_indices(wanted).to_pylist()
                fields = wanted.flatten()
                names = [f.name for f in fields.type]
                columns = dict(zip(names, fields.flatten(), strict=True))
                data = _unpacked(part.column("packed"))
                cut = [data[t][s:s + n + length - 1] for t, s, n in zip(text, columns["start"].to_pylist(), columns["strings"].to_pylist(), strict=True)]
                yield pa.RecordBatch.from_arrays([*(columns[c] for c in ("anchor", "part", "parts", "print", "n")), pa.array(cut, pa.binary())],
                                                 ["anchor", "part", "parts", "print", "n", "snippet"])
    return run


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "packed", SLICE_BYTES):
            data, starts = _bytes(pa.array(_unpacked(part.column("packed")), pa.large_binary()))
            spans = part.column("spans")
            found = spans.flatten()
            offset = starts[pc.list_parent_indices(spans).to_numpy()]
            begin, end = (x.to_numpy(zero_copy_only=False) + offset for x in found.flatten())
            depth = np.cumsum(np.bincount(begin, minlength=len(data) + 1) - np.bincount(end, minlength=len(data) + 1))[:len(data)]
            gone = depth > 0
            opens = gone & ~np.append(False, gone[:-1])
            opens[starts[:-1][starts[:-1] < len(data)]] |= gone[starts[:-1][starts[:-1] < len(data)]]
            n_removed = sums(gone.astype(np.int64), starts)
            kept = data[~gone]
            ends = np.cumsum(np.diff(starts) - n_removed)
            kept = pa.BinaryArray.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(np.append(0, ends).astype(np.int32)), pa.py_buffer(kept)])
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(np.diff(starts)), pa.array(n_removed), pa.array(sums(opens.astype(np.int64), starts)), kept],
                                             ["id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_bytes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", *, length: int = 200,
                          snippets: int = SNIPPETS) -> DataFrame:
    """``id_column, n_bytes, n_removed, n_spans, kept`` for every row of ``docs``.

    A text is taken as its UTF-8 bytes. Every byte goes that is part of a string of ``length`` bytes which also starts
    at another place of any text; the strings may overlap, and all are judged on the texts as given. ``kept`` holds the
    other bytes, ``n_spans`` counts the stretches that went. ``length`` is over ``GRAM``.

    A null text is empty. Rows that repeat an id are texts of their own, so two equal rows lose all that is long enough.
    Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    kind = docs.schema[id_column].dataType.simpleString()
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    # Rows are known by the hashes of their id and text: rows that agree on both have the same result.
    key = ["owner", "mark"]
    texts = docs.select(F.col(id_column).alias("id"), F.xxhash64(id_column).alias("owner"), F.xxhash64(text).alias("mark"), text.alias("text"))
    snippets_ = texts.select(*key, "text").mapInArrow(
        _snippets(length), "owner long, mark long, start long, strings long, anchors long, anchor long, print long")
    # Hashing the texts twice costs less than storing all of their snippets.
    several = snippets_.groupBy("anchor").agg(F.sum("anchors").alias("times")).where("times > 1").select("anchor")
    found = snippets_.drop("anchors").join(several, "anchor").checkpoint()
    kinds = found.groupBy("anchor", "print").agg(F.count("*").alias("n"), *(F.first(c).alias(c) for c in (*key, "start", "strings")))
    parts = kinds.groupBy("anchor").agg(F.ceil(F.count("*") / snippets).cast("int").alias("parts"))
    wanted = kinds.join(parts, "anchor").select(*key, F.struct(
        "anchor", F.pmod("print", F.col("parts").cast("long")).cast("int").alias("part"), "parts", "print", "n", "start", "strings").alias("w"))
    packed = texts.mapInArrow(_packed, f"id {kind}, owner long, mark long, packed binary")
    shards = (packed.select(*key, "packed").join(wanted.groupBy(*key).agg(F.collect_list("w").alias("wanted")), key)
              .mapInArrow(_cut_snippets(length), "anchor long, part int, parts int, print long, n long, snippet binary")
              .repartition("anchor", "part").sortWithinPartitions("anchor", "part"))
    judged = shards.mapInArrow(_judged(length), _VERDICT).checkpoint()
    merged = judged.where("range IS NOT NULL").groupBy("anchor", "range").applyInArrow(_merged, "anchor long, print long, first int, last int")
    repeated = judged.where("range IS NULL").select("anchor", "print", "first", "last").union(merged)
    spans = (found.join(repeated, ["anchor", "print"]).groupBy(*key)
             .agg(F.collect_list(F.struct((F.col("start") + F.col("first")).alias("begin"), (F.col("start") + F.col("last") + length).alias("end"))).alias("spans")))
    return (packed.join(spans, key, "left").select("id", "packed", F.coalesce("spans", F.array().cast("array<struct<begin: long, end: long>>")).alias("spans"))
            .mapInArrow(_remove, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("id", id_column))
