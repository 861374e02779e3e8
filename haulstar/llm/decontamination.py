"""Finding the items of benchmarks in texts.

Windows of an item's size are laid over a text and given a SimHash fingerprint of their shingles. An index over
blocks of the items' fingerprints returns every item within a Hamming radius of a window, and the shingles of both,
weighted by how often they occur, decide. A window that shares no shingle with an item can't pass, so windows are
laid only where a shingle of some item stands, lined up with its place in the item. At a text's start and end they are
clipped, so that an item that lacks words there is compared too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulstar.llm.shared import held, share
from haulstar.llm.words import LOWER_ALPHANUMERIC, places, slices, split_words, window_hashes

#: A fingerprint's blocks of eight bits, and the bits that may differ within the one block that finds an item.
BLOCKS, FLIPS = 8, 2
#: If more than FLIPS bits differ in every block, then more than this many differ in all.
RADIUS = BLOCKS * (FLIPS + 1) - 1

_ONES = np.array([bin(k).count("1") for k in range(256)], np.uint8)


def fingerprints(hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The SimHash of each run of shingles, as eight bytes: a bit is set if it is set in over half of them."""
    at, owner = places(starts, lengths)
    bits = np.unpackbits(hashes[at].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1)
    edges = np.cumsum(lengths) - lengths
    votes = np.add.reduceat(bits.astype(np.int32), edges, axis=0) if len(edges) else np.empty((0, 64), np.int32)
    return np.packbits(2 * votes > lengths[:, None], axis=1)


class ItemIndex:
    """The items' shingles and fingerprints, and for each block and each of its values the items near it."""

    def __init__(self, names: np.ndarray, texts: list[str], width: int):
        words = split_words(pa.array(texts, pa.string()), LOWER_ALPHANUMERIC)
        sizes = np.diff(words.starts)
        use = np.flatnonzero(sizes >= width)
        self.width, self.names, self.sizes = width, names[use], sizes[use]
        runs = window_hashes(words.hashes(), width)
        self.runs = [np.sort(runs[a:a + n - width + 1]) for a, n in zip(words.starts[use].tolist(), self.sizes.tolist(), strict=True)]
        self.prints = fingerprints(runs, words.starts[use], self.sizes - width + 1)
        at, owner = places(words.starts[use], self.sizes - width + 1)
        # Each shingle with the items' sizes and its place there: the windows to lay where it is found.
        spots = np.unique(np.stack([runs[at].view(np.int64), at - words.starts[use][owner], self.sizes[owner]], axis=1), axis=0) \
            if len(at) else np.empty((0, 3), np.int64)
        spots = spots[np.argsort(spots[:, 0].view(np.uint64), kind="stable")]
        self.shingles, self.first = np.unique(spots[:, 0].view(np.uint64), return_index=True)
        self.many = np.diff(np.append(self.first, len(spots)))
        self.spots = spots[:, 1:]
        near = [[np.flatnonzero(_ONES[self.prints[:, b] ^ value] <= FLIPS) for value in range(256)] for b in range(BLOCKS)]
        self.near = near

    def within_radius(self, fingerprint: np.ndarray) -> np.ndarray:
        """All items whose fingerprint differs from this one in at most RADIUS bits."""
        found = np.unique(np.concatenate([self.near[b][v] for b, v in enumerate(fingerprint.tolist())]))
        return found[_ONES[self.prints[found] ^ fingerprint].sum(axis=1) <= RADIUS]


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two sorted arrays, where each value weighs as often as it occurs."""
    values, times = np.unique(b, return_counts=True)
    mine = np.searchsorted(a, values, "right") - np.searchsorted(a, values, "left")
    both = int(np.minimum(mine, times).sum())
    return both / (len(a) + len(b) - both)


def _search(shared, least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index: ItemIndex = held(shared)
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part.column("text"), LOWER_ALPHANUMERIC)
                runs = window_hashes(words.hashes(), index.width)
                if not len(runs) or not len(index.shingles):
                    continue
                place = np.minimum(np.searchsorted(index.shingles, runs), len(index.shingles) - 1)
                hits = np.flatnonzero(index.shingles[place] == runs)
                text = np.searchsorted(words.starts, hits, "right") - 1
                whole = hits + index.width <= words.starts[text + 1]
                hits, text = hits[whole], text[whole]
                spot, owner = places(index.first[place[hits]], index.many[place[hits]])
                start, size, text = hits[owner] - index.spots[spot, 0], index.spots[spot, 1], text[owner]
                first, end = np.maximum(start, words.starts[text]), np.minimum(start + size, words.starts[text + 1])
                windows = np.unique(np.stack([text, first, end - first], axis=1), axis=0)
                best: dict[tuple[int, int], tuple[float, int, int]] = {}
                prints = fingerprints(runs, windows[:, 1], windows[:, 2] - index.width + 1)
                for (k, at, n), fingerprint in zip(windows.tolist(), prints, strict=True):
                    mine = np.sort(runs[at:at + n - index.width + 1])
                    for item in index.within_radius(fingerprint).tolist():
                        share = similarity(mine, index.runs[item])
                        if share >= least and share > best.get((k, item), (0,))[0]:
                            best[k, item] = share, at - int(words.starts[k]), n
                if best:
                    rows, items = zip(*best, strict=True)
                    share, first, n = zip(*best.values(), strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [part.column("id").take(pa.array(rows)), pa.array(index.names[list(items)].tolist(), pa.string()),
                         pa.array(first, pa.int64()), pa.array(n, pa.int64()), pa.array(share, pa.float64())],
                        ["id", "item", "first_word", "n_words", "similarity"])
    return run


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               item_column: str = "item_id", item_text_column: str = "text", *, width: int = 5, least: float = 0.8,
               index_bytes: int = 64 << 20) -> DataFrame:
    """``id_column, item_column, first_word, n_words, similarity``: the best window of each text for each item in it.

    Words are runs of letters and digits in lower case (A-Z). Items are searched in as many passes over ``docs`` as
    keep each pass's index near ``index_bytes`` of text, so a large benchmark takes more passes and not more memory. A
    null text holds nothing, an item with fewer words than a shingle is never found, and repeated rows are all reported.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_column).cast("string").alias("item"), F.col(item_text_column).cast("string").alias("text")) \
        .where("text IS NOT NULL")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + total // index_bytes
    kind, item_kind = (t.schema[c].dataType.simpleString() for t, c in ((docs, id_column), (benchmark, item_column)))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")).where("text IS NOT NULL")
    found = None
    for k in range(passes):
        block: pd.DataFrame = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == k).toPandas()
        shared = share(spark, ItemIndex(block["item"].to_numpy(object), block["text"].tolist(), width))
        part = texts.mapInArrow(_search(shared, least), f"id {kind}, item string, first_word long, n_words long, similarity double")
        found = part if found is None else found.union(part)
    return found.select(F.col("id").alias(id_column), F.col("item").cast(item_kind).alias(item_column), "first_word", "n_words", "similarity")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """``docs`` without the documents that hold an item of ``benchmark``."""
    leaked = find_leaks(docs, benchmark, id_column, text_column, **options).select(id_column).distinct()
    return docs.join(leaked, id_column, "left_anti").select(*docs.columns)
