"""Removed bytes against a table of every string at every place."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from haulstar.llm import repeated_bytes
from haulstar.llm.repeated_bytes import remove_repeated_bytes, suffix_array


def plainly(texts: list[str | None], length: int) -> list[tuple[int, int, int, bytes]]:
    data = [(t or "").encode() for t in texts]
    times = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    rows = []
    for d in data:
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - length + 1):
            if times[d[i:i + length]] > 1:
                gone[i:i + length] = True
        rows.append((len(d), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) > 0).sum()), bytes(b for b, g in zip(d, gone, strict=False) if not g)))
    return rows


def test_suffixes_are_in_order_with_their_common_prefixes():
    pick = random.Random(1)
    for _ in range(300):
        snippets = [bytes(pick.choice([0, 97, 98, 255][:pick.choice([1, 2, 4])]) for _ in range(pick.randrange(1, 60))) for _ in range(pick.randrange(1, 6))]
        starts = np.cumsum([0] + [len(s) for s in snippets])
        order, shared = suffix_array(np.frombuffer(b"".join(snippets), np.uint8), starts)
        suffixes = sorted((s[i:], at + i) for s, at in zip(snippets, starts.tolist(), strict=False) for i in range(len(s)))
        assert order.tolist() == [at for _, at in suffixes]
        assert shared.tolist() == [0] + [len(os.path.commonprefix([a, b])) for (a, _), (b, _) in zip(suffixes, suffixes[1:], strict=False)]


def test_a_large_batch_is_sorted_in_small_shards(monkeypatch):
    sizes = []

    def sort(data, starts):
        sizes.append(len(data))
        return suffix_array(data, starts)

    monkeypatch.setattr(repeated_bytes, "suffix_array", sort)
    monkeypatch.setattr(repeated_bytes, "SHARD_BYTES", 1 << 16)
    pick = random.Random(3)
    pairs = [pick.randbytes(250) for _ in range(2_000)]
    snippets = [s for p in pairs for s in (p, p[:240] + b"0123456789")]
    n = len(snippets)
    batch = pa.record_batch({"anchor": np.arange(n) // 2, "part": np.zeros(n, np.int32), "parts": np.ones(n, np.int32), "print": np.arange(n),
                             "n": np.ones(n, np.int64), "snippet": pa.array(snippets, pa.binary())})
    found = pa.Table.from_batches(repeated_bytes._judged(200)(iter([batch])))
    assert max(sizes) <= 2 * repeated_bytes.SHARD_BYTES and sum(sizes) == 250 * n
    assert found.num_rows == n and set(found["first"].to_pylist()) == {0} and set(found["last"].to_pylist()) <= set(range(40, 51))


@pytest.mark.parametrize("snippets", [20_000, 3])  # the second deals each frequent anchor to many shards
def test_removed_bytes_are_those_of_a_full_table(spark, snippets):
    pick = random.Random(7)

    def made(n: int, letters: str = "abcdefghij é漢") -> str:
        return "".join(pick.choice(letters) for _ in range(n))

    passage, line = made(500), made(230)
    near = [passage[:k] + "#" + passage[k + 1:] for k in range(0, 500, 37)]
    texts = [None, "", "short", made(199), "x" * 700, "xy" * 300, "z" * 200, "z" * 199, passage, passage, *near,
             *(made(50) + line + made(50) for _ in range(30)), *(made(60) + passage[100:k] + made(60) for k in range(250, 500, 9)), made(3000)]
    docs = spark.createDataFrame([(k % 60, t, "kept out") for k, t in enumerate(texts)], "doc_id long, text string, mark string").repartition(5)
    found = remove_repeated_bytes(docs, snippets=snippets)
    rows = sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found.collect())
    assert rows == sorted((k % 60, *row) for k, row in enumerate(plainly(texts, 200)))
    assert remove_repeated_bytes(docs.limit(0)).count() == 0
