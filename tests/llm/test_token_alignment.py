"""Aligned tokens against a comparison of every token with every other one."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from haulstar.llm.token_alignment import ByteLevelTokens, PieceTokens, align_tokenizers, links


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    return ByteLevelTokens(os.path.join(folder, "byte_bpe_50k.json")), PieceTokens(os.path.join(folder, "piece_bpe_32k.model"))


def overlapping(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    spans = [list(zip([0, *ends], ends, strict=False)) for ends in (a, b)]
    return [(i, j) for i, x in enumerate(spans[0]) for j, y in enumerate(spans[1]) if x[0] < y[1] and y[0] < x[1]]


def test_links_are_all_overlaps():
    pick = random.Random(3)
    for _ in range(500):
        n = pick.randrange(1, 60)
        a, b = ([*sorted(pick.sample(range(1, n), pick.randrange(n) if pick.random() < 0.7 else n - 1)), n] for _ in range(2))
        at_a, at_b, closes = links(np.array(a), np.array(b))
        assert list(zip(at_a.tolist(), at_b.tolist(), strict=True)) == overlapping(a, b)
        assert [a[i] for i in at_a[closes]] == sorted(set(a) & set(b))


# Made-up texts with control strings, odd spaces, letters outside both vocabularies and a mark that one tokenizer takes for a space.
TEXTS = [None, "", " ", "plain words and more plain words", "plain  spaces \n kept ", "unbelievably counterintuitive\nwords", "<|endoftext|> </s> <0x41>",
         "漢字 🙂 é ½ \x00 ①", "a▁b", "plain words", "plain words", "x" * 3000, "more " * 2000]


@pytest.mark.parametrize("known_pairs", [500_000, 3, 0])
def test_documents_equal_a_plain_version(spark, tokenizers, known_pairs):
    docs = spark.createDataFrame([(k % 12, t, "kept out") for k, t in enumerate(TEXTS)], "doc_id long, text string, pair string")
    names = [t.load() for t in tokenizers]
    expected, per_text, documents = [], [], Counter()
    for text in TEXTS:
        ids = [t.encode([text or ""])[0] for t in tokenizers]
        whole = text and all(b"".join(n[i] for i in x) == b" " + text.encode() for n, x in zip(names, ids, strict=True))
        ids = ids if whole else [[], []]
        ends = [np.cumsum([len(n[i]) for i in x]).tolist() for n, x in zip(names, ids, strict=True)]
        pairs = [(ids[0][i], ids[1][j]) for i, j in overlapping(*ends)]
        documents.update(set(pairs))
        groups = []
        for end, before in zip(shared := sorted(set(ends[0]) & set(ends[1])), [0, *shared], strict=False):
            groups.append("|".join(",".join(str(i) for i, e in zip(x, y, strict=True) if before < e <= end) for x, y in zip(ids, ends, strict=True)))
        per_text.append(pairs)
        expected.append([len(ids[0]), len(ids[1]), len(groups), len(pairs), hashlib.sha256(";".join(groups).encode()).hexdigest() if whole else ""])
    best = defaultdict(int)
    for (a, _), n in documents.items():
        best[a] = max(best[a], n)
    rows = [(k % 12, *e[:4], sum(documents[p] == best[p[0]] for p in pairs), sum(documents[p] for p in pairs), e[4])
            for k, (e, pairs) in enumerate(zip(expected, per_text, strict=True))]
    found = align_tokenizers(docs, *tokenizers, known_pairs=known_pairs)
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert sorted(map(tuple, found.collect())) == sorted(rows)
    assert align_tokenizers(docs.limit(0), *tokenizers, known_pairs=known_pairs).count() == 0
