"""Words and shingles of whole batches of texts, as numpy arrays.

The functions here run inside Spark tasks on Arrow batches. A batch is split
into words in one pass, every distinct word is handled once, and each text is
then a slice of an array of word numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked on in slices of about this many bytes, which bounds the memory of a task.
SLICE_BYTES = 8 << 20

#: Byte maps for ``split_words``: A-Z to lower case; the second also turns every ASCII character that is
#: no letter or digit into a space. Bytes of other characters stay as they are.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
LOWER_ALPHANUMERIC = bytes(c if b >= 128 or chr(c).isalnum() else 32 for b, c in enumerate(LOWER))

#: The same, with digits as spaces too.
LOWER_LETTERS = bytes(32 if chr(c).isdigit() and b < 128 else c for b, c in enumerate(LOWER_ALPHANUMERIC))

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """``codes[starts[i]:starts[i + 1]]`` are the words of text i, as places in ``distinct``."""

    distinct: pa.Array
    codes: np.ndarray
    starts: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, in order; the same in every task."""
        return hash_strings(self.distinct)[self.codes]


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose texts take about ``most`` bytes, or one row if that is longer."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    at = 0
    while at < batch.num_rows:
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + most, side="right")))
        yield batch.slice(at, to - at)
        at = to


def split_words(texts: pa.Array, bytemap: bytes | None = None) -> Words:
    """Split texts at ASCII white space (after mapping their bytes); a null text has no words."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if bytemap is not None and len(texts):
        texts = pa.concat_arrays([texts])
        _, offsets, data = texts.buffers()
        mapped = (data.to_pybytes() if data is not None else b"").translate(bytemap)
        texts = pa.LargeStringArray.from_buffers(len(texts), offsets, pa.py_buffer(mapped), None, 0, texts.offset)
    lists = pc.ascii_split_whitespace(texts)
    values = lists.flatten()
    starts = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))]).astype(np.int64)
    full = pc.greater(pc.binary_length(values), 0)
    kept = full.to_numpy(zero_copy_only=False).astype(bool)
    if not kept.all():
        starts = np.concatenate([[0], np.cumsum(kept)])[starts]
        values = values.filter(full)
    coded = values.dictionary_encode()
    if isinstance(coded, pa.ChunkedArray):
        coded = coded.combine_chunks()
    return Words(coded.dictionary, coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), starts)


def hash_strings(values: pa.Array) -> np.ndarray:
    if not len(values):
        return np.empty(0, np.uint64)
    return pd.util.hash_array(values.to_numpy(zero_copy_only=False).astype(object), categorize=False)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (the finishing step of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """The hash of every run of ``width`` consecutive words, by its first word."""
    n = max(0, len(hashes) - width + 1)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total = total * _MULTIPLIER + hashes[k:k + n]
    return mixed(total)


def shingle_sets(words: Words, width: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingles of ``width`` words; a shorter text is one shingle, none if it has no word."""
    hashes = words.hashes()
    runs = window_hashes(hashes, width)
    for a, b in zip(words.starts[:-1].tolist(), words.starts[1:].tolist(), strict=True):
        if b - a >= width:
            yield np.unique(runs[a:b - width + 1])
        else:
            yield window_hashes(hashes[a:b], b - a) if b > a else np.empty(0, np.uint64)


def characters(words: pa.Array, margin: int) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words with ``margin`` spaces before, between and after them, and the place where each word starts."""
    gap = " " * margin
    points = np.frombuffer((gap + gap.join(words.to_pylist()) + gap).encode("utf-32-le"), np.uint32)
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    return points, margin + np.concatenate([[0], np.cumsum(lengths + margin)[:-1]]).astype(np.int64)


def places(starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``lengths[i]`` places from ``starts[i]`` on, for every i, and the i of each place."""
    owner = np.repeat(np.arange(len(starts)), lengths)
    before = np.cumsum(lengths) - lengths
    return np.arange(len(owner)) - np.repeat(before - starts, lengths), owner


def sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The sum of ``values[starts[i]:starts[i + 1]]`` for every i."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[starts])
