"""Runs of repeated words against a search that tries every period at every place."""

from __future__ import annotations

import random

import numpy as np
import pytest

from haulstar.llm import periodic_runs


def every_run(words: list) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > at and end - at + period >= max(6, 4 * period):
                found.setdefault((at, end - at + period), period)
            at = end + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("letters", [1, 2, 3, 6])
def test_runs_equal_those_of_a_full_search(letters):
    pick = random.Random(letters)
    for _ in range(300):
        words = [pick.randrange(letters) for _ in range(pick.randrange(80))]
        again = [pick.randrange(3) for _ in range(pick.randrange(1, 12))]
        words[(at := pick.randrange(len(words) + 1)):at] = (again * 9)[:pick.randrange(70)]
        found = periodic_runs.find_runs(np.array(words, np.int64))
        assert list(zip(*(x.tolist() for x in found), strict=True)) == every_run(words)


def test_transform_is_undone_and_multiplies():
    rows = np.random.default_rng(1).integers(0, 1000, (3, 16)).astype(np.uint64)
    assert (periodic_runs.restored(periodic_runs.transform(rows)) == rows).all()
    product = periodic_runs.restored(periodic_runs.transform(rows[:1]) * periodic_runs.transform(rows[1:2]) % np.uint64(998244353))
    assert product[0].tolist() == [int(sum(rows[0, i] * rows[1, (k - i) % 16] for i in range(16))) for k in range(16)]


def test_runs_of_texts(spark):
    # Made-up texts that repeat themselves, beside odd ones.
    texts = [None, "", " \n ", "a b c d e", "x x x\tx x  x", "go " + "a b " * 5 + "stop", "q " * 50_000, "a b a b a b", "a b a b a b", "é é é é é é z"]
    docs = spark.createDataFrame([(k, t, "kept out") for k, t in enumerate(texts)], "doc_id long, text string, runs string")
    rows = {r.doc_id: r for r in periodic_runs.collapse_runs(docs).collect()}
    assert len(rows) == len(texts)
    for k, text in enumerate(texts):
        words = (text or "").split()
        runs = every_run(words) if k != 6 else [(0, 50_000, 1)]
        kept = [w for i, w in enumerate(words) if not any(s + q <= i < s + n for s, n, q in runs)]
        assert [tuple(r) for r in rows[k].runs] == runs and rows[k].collapsed == " ".join(kept) and rows[k].n_words == len(words)
    assert rows[5].strongest == (1, 10, 2) and rows[3].strongest is None
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0
