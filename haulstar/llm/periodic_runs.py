"""Stretches of text that repeat themselves: the same words again and again at one distance.

A run is a stretch of words whose smallest period is ``q`` words, that holds the period at least four times, and that
no neighbouring word continues. Runs are searched at block sizes of 1, 2, 4, ... words. A run whose period is at least
one block and less than two holds a whole block that stands again one period later, so each block is compared with
every place in the stretch after it at once: the sum of squared differences of the word numbers, which a convolution
gives for all distances together, is zero exactly where the block occurs. The convolution is a number-theoretic
transform, so there is no rounding. Neighbouring blocks that agree on a distance are joined and extended word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulstar.llm.words import places, slices, split_words, sums

#: A run holds its period this often, and has at least ``LEAST`` words.
TIMES, LEAST = 4, 6

#: A prime that is one more than a multiple of 2**23, and a generator of its multiplicative group.
_PRIME, _GENERATOR = 998244353, 3

#: Numbers in one transform, or one block if that is longer.
_AT_ONCE = 1 << 20


@lru_cache(maxsize=64)
def _powers(size: int, inverse: bool) -> np.ndarray:
    """The first half of the powers of a root of unity of order ``size``."""
    root = pow(_GENERATOR, (_PRIME - 1) // size, _PRIME)
    root = pow(root, -1, _PRIME) if inverse else root
    powers = np.ones(1, np.uint64)
    while len(powers) < size // 2:
        powers = np.concatenate([powers, powers * np.uint64(pow(root, len(powers), _PRIME)) % np.uint64(_PRIME)])
    return powers


def transform(rows: np.ndarray) -> np.ndarray:
    """The number-theoretic transform of each row, in bit-reversed order. Rows are as long as a power of two."""
    p, rows = np.uint64(_PRIME), rows.copy()
    size = rows.shape[1]
    while size > 1:
        pairs = rows.reshape(len(rows), -1, 2, size // 2)
        low, high = pairs[:, :, 0].copy(), pairs[:, :, 1]
        pairs[:, :, 0] = (low + high) % p
        pairs[:, :, 1] = (low + p - high) % p * _powers(size, False) % p
        size //= 2
    return rows


def restored(rows: np.ndarray) -> np.ndarray:
    """The rows that ``transform`` was given."""
    p, rows = np.uint64(_PRIME), rows.copy()
    size = 2
    while size <= rows.shape[1]:
        pairs = rows.reshape(len(rows), -1, 2, size // 2)
        low, high = pairs[:, :, 0].copy(), pairs[:, :, 1] * _powers(size, True) % p
        pairs[:, :, 0] = (low + high) % p
        pairs[:, :, 1] = (low + p - high) % p
        size *= 2
    return rows * np.uint64(pow(rows.shape[1], -1, _PRIME)) % p


def _occurrences(codes: np.ndarray, blocks: np.ndarray, known: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``block, distance`` for every distance from ``size`` up to twice that at which the block's words stand again,
    unless that place too lies before ``known``, where a run ends that holds the block."""
    p, found = np.uint64(_PRIME), []
    for k in range(0, len(blocks), step := max(1, _AT_ONCE // (2 * size))):
        part = blocks[k:k + step]
        near = codes[part[:, None] * size + np.arange(size)].astype(np.uint64) % p
        window = np.zeros((len(part), 2 * size), np.uint64)
        window[:, :-1] = codes[part[:, None] * size + np.arange(size, 3 * size - 1)].astype(np.uint64) % p
        turned = np.zeros_like(window)
        turned[:, :size] = near[:, ::-1]
        products = restored(transform(turned) * transform(window) % p)[:, size - 1:2 * size - 1]
        squares = np.cumsum(np.pad(window * window % p, ((0, 0), (1, 0))), axis=1)
        total = (near * near % p).sum(axis=1)[:, None] + squares[:, size:2 * size] - squares[:, :size]
        row, offset = np.nonzero((total + 2 * (p - products)) % p == 0)
        news = (part[row] + 1) * size + offset + size > known[k:k + step][row]
        found.append((part[row[news]], offset[news] + size))
    block, distance = (np.concatenate(x) for x in zip(*found, strict=True))
    # A sum that is a multiple of the prime is zero here too, so the words themselves have the last say.
    same = np.ones(len(block), bool)
    for k in range(0, len(block), step):
        at = block[k:k + step, None] * size + np.arange(size)
        same[k:k + step] = (codes[at] == codes[at + distance[k:k + step, None]]).all(axis=1)
    return block[same], distance[same]


def _agreeing(codes: np.ndarray, at: np.ndarray, distance: np.ndarray, size: int, step: int) -> np.ndarray:
    """How many words from each place on, up to ``size``, equal those one distance later. ``step`` -1 goes backwards."""
    found = np.empty(len(at), np.int64)
    for k in range(0, len(at), rows := max(1, _AT_ONCE // size)):
        places_ = at[k:k + rows, None] + step * np.arange(size)
        same = (places_ >= 0) & (codes[np.maximum(places_, 0)] == codes[np.maximum(places_, 0) + distance[k:k + rows, None]])
        found[k:k + rows] = np.where(same.all(axis=1), size, same.argmin(axis=1))
    return found


def find_runs(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``start, length, period`` of every run of a sequence of numbers below 2**32, by start and period."""
    n = len(codes)
    # Behind the end stand numbers that equal no other.
    codes = np.concatenate([codes, int(codes.max(initial=0)) + 1 + np.arange(n + 4)])
    order = np.argsort(codes[:n], kind="stable")
    again = np.full(n, n + 1, np.int64)  # the distance to a word's next occurrence
    same = codes[order[1:]] == codes[order[:-1]]
    again[order[:-1][same]] = np.diff(order)[same]
    runs = np.empty((0, 3), np.int64)
    size, farthest = 1, again
    while len(farthest) and TIMES * size <= n:
        blocks = np.flatnonzero(farthest < 2 * size)  # all words of these occur again soon enough
        known = np.zeros(len(blocks), np.int64)
        if len(runs):  # inside a known run, any further distance is a multiple of its period
            starts = np.argsort(runs[:, 0], kind="stable")
            ends = np.maximum.accumulate((runs[:, 0] + runs[:, 1])[starts])
            known = np.append(0, ends)[np.searchsorted(runs[starts, 0], blocks * size, side="right")]
            blocks, known = (x[known < (blocks + 3) * size] for x in (blocks, known))
        if len(blocks):
            block, distance = _occurrences(codes, blocks, known, size)
            order = np.lexsort((block, distance))
            block, distance = block[order], distance[order]
            first = np.flatnonzero((np.diff(block, prepend=-2) != 1) | (np.diff(distance, prepend=-1) != 0))
            last = np.append(first, len(block))[1:] - 1
            start, end, period = block[first] * size, (block[last] + 1) * size, distance[first]
            long = end - start >= (TIMES - 1) * period - 2 * (size - 1)
            start, end, period = start[long], end[long], period[long]
            start = start - _agreeing(codes, start - 1, period, size, -1)
            length = end + _agreeing(codes, end, period, size, 1) - start + period
            whole = length >= np.maximum(LEAST, TIMES * period)
            runs = np.concatenate([runs, np.stack([start, length, period], axis=1)[whole]])
        if len(farthest) % 2:
            farthest = farthest[:-1]
        farthest, size = farthest.reshape(-1, 2).max(axis=1), 2 * size
    # The same stretch is found again at multiples of its period.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.any(np.diff(runs[:, :2], axis=0, prepend=-1) != 0, axis=1)]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    return runs[:, 0], runs[:, 1], runs[:, 2]


_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            words = split_words(part.column("text"))
            n = np.diff(words.starts)
            # All texts one after the other, with a number of its own between two, which no run can cross.
            codes = len(words.distinct) + np.arange(len(words.codes) + len(n))
            at, text = places(words.starts[:-1] + np.arange(len(n)), n)
            codes[at] = words.codes
            start, length, period = find_runs(codes)
            owner = np.searchsorted(words.starts[:-1] + np.arange(len(n)), start, side="right") - 1
            again, _ = places(start - owner + period, length - period)
            kept = np.ones(len(words.codes), bool)
            kept[again] = False
            start = start - owner - words.starts[owner]
            runs = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(n)))])
            strongest = []
            for a, b in zip(runs[:-1].tolist(), runs[1:].tolist(), strict=True):
                found = zip(start[a:b].tolist(), length[a:b].tolist(), period[a:b].tolist(), strict=True)
                best = max(found, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=None)
                strongest.append(best and dict(zip(("start", "length", "period"), best, strict=True)))
            left = np.concatenate([[0], np.cumsum(sums(kept.astype(np.int64), words.starts))])
            texts = pa.LargeListArray.from_arrays(pa.array(left), words.distinct.take(pa.array(words.codes[kept])))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(n),
                 pa.ListArray.from_arrays(pa.array(runs, pa.int32()), pa.StructArray.from_arrays([pa.array(x) for x in (start, length, period)], fields=list(_RUN))),
                 pa.array(strongest, _RUN), pc.binary_join(texts, pa.scalar(" ", pa.large_string())).cast(pa.string())],
                ["id", "n_words", "runs", "strongest", "collapsed"])


def collapse_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column, n_words, runs, strongest, collapsed`` for every row of ``docs``.

    ``runs`` holds every run's ``start, length, period`` in words, counted from 0, by start and period. ``strongest``
    is the run that holds its period most often (ties: the first one, then the shortest period; null without a run).
    ``collapsed`` is the text with each run cut to its first period, its words joined by single spaces. Words are what
    ASCII white space separates. A null text is empty; rows that repeat an id are judged each; other columns are
    ignored.
    """
    kind, run = docs.schema[id_column].dataType.simpleString(), "struct<start: long, length: long, period: long>"
    return (docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
            .mapInArrow(_search, f"id {kind}, n_words long, runs array<{run}>, strongest {run}, collapsed string")
            .withColumnRenamed("id", id_column))
