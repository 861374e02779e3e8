"""Which tokens of one tokenizer stand for the same text as which tokens of another.

Both tokenizers cut the same bytes. Where tokens of both end, the text falls into groups; in a group, tokens whose
bytes overlap are linked. Most groups are one token to one token, so the two lists of token ends agree for long
stretches once the second list is shifted by as many places as it has had more tokens. Such stretches are jumped by
comparing ever longer pieces of the lists; only the groups between them are walked token by token, and the shift is
set anew behind each.

Over a whole corpus, the links say which tokens of two vocabularies correspond: each pair of ids is counted by the
documents that link it.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulstar.llm.shared import held, share
from haulstar.llm.tokens import UNCUT
from haulstar.llm.words import places, slices, sums
from haulstar.session import checkpoint_root

#: Texts are aligned in slices of about this many bytes, which bounds the memory of a task.
SLICE_BYTES = 1 << 20

#: Id pairs whose counts every worker gets; the counts of all others are joined.
KNOWN_PAIRS = 500_000


class ByteLevelTokens:
    """A byte-level tokenizer file of the ``tokenizers`` library. Special tokens' names in a text are ordinary text."""

    def __init__(self, path: str):
        self._file = Path(path).read_text(encoding="utf-8")
        self.size = len(self.load())

    def __getstate__(self):
        return {"_file": self._file, "size": self.size}

    def load(self) -> list[bytes]:
        """Prepare for encoding on this worker; gives the bytes that each id stands for."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(self._file)
        self._tokenizer.encode_special_tokens = True
        # Printable characters stand for their own byte; the others follow from code point 256 on.
        own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
        byte = {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(sorted(set(range(256)) - set(own)))}
        names = {i: token for token, i in self._tokenizer.get_vocab().items()}
        return [bytes(byte.get(c, 0) for c in names.get(i, "")) for i in range(max(names) + 1)]

    def encode(self, texts: list[str]) -> list[list[int]]:
        """The ids of each text with a space before it."""
        return [e.ids for e in self._tokenizer.encode_batch_fast([f" {t}" for t in texts], add_special_tokens=False)]


class PieceTokens:
    """A model file of the ``sentencepiece`` library that puts a space before each text by itself."""

    def __init__(self, path: str):
        self._file = Path(path).read_bytes()
        self.size = len(self.load())

    def __getstate__(self):
        return {"_file": self._file, "size": self.size}

    def load(self) -> list[bytes]:
        """As for ``ByteLevelTokens``."""
        from sentencepiece import SentencePieceProcessor

        self._model = SentencePieceProcessor(model_proto=self._file)
        names = [(self._model.id_to_piece(i), self._model.is_byte(i)) for i in range(self._model.get_piece_size())]
        return [bytes([int(name[3:5], 16)]) if byte else name.replace("▁", " ").encode() for name, byte in names]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)


def links(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``a, b, closes``: the places of the tokens of every overlapping pair, in order, and whether a group ends with it.

    Both arrays grow strictly and end with the same number.
    """
    a_list, b_list = a_ends.tolist(), b_ends.tolist()
    i = j = 0
    steps: list[tuple[int, int, int, bool]] = []
    while i < len(a_list):
        run, step = 0, 1
        while a_list[i + run] == b_list[j + run]:
            near, far = a_ends[i + run:i + run + step], b_ends[j + run:j + run + step]
            size = min(len(near), len(far))
            differ = near[:size] != far[:size]
            first = int(differ.argmax())
            run += first if differ[first] else size
            step *= 2
            if differ[first] or i + run == len(a_list):
                break
        if run:
            steps.append((i, j, run, True))
            i, j = i + run, j + run
        while i < len(a_list):
            closed = a_list[i] == b_list[j]
            steps.append((i, j, 1, closed))
            a_first, b_first = a_list[i] <= b_list[j], b_list[j] <= a_list[i]
            i, j = i + a_first, j + b_first
            if closed:
                break
    first_a, first_b, size, closes = (np.array(x, np.int64) for x in zip(*steps, strict=True)) if steps else [np.empty(0, np.int64)] * 4
    at, step_of = places(first_a, size)
    return at, at + (first_b - first_a)[step_of], closes[step_of].astype(bool)


class Aligned(NamedTuple):
    """Texts with their numbers of tokens, groups and links, their links as numbers of id pairs, and their groups as text."""

    whole: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    pairs: np.ndarray
    groups: list[str]

    def joined(self, other: Aligned) -> Aligned:
        return Aligned(*(x + y if isinstance(x, list) else np.concatenate([x, y]) for x, y in zip(self, other, strict=True)))


class Aligner:
    """Aligns texts of two tokenizers; each distinct piece between two spaces once, as neither tokenizer joins letters
    across a space. Pieces are remembered, ``REMEMBERED`` at most; then the memory starts anew."""

    REMEMBERED = 300_000

    def __init__(self, a: ByteLevelTokens, b: PieceTokens):
        self.a, self.b = a, b
        #: A pair of ids is one number of this kind.
        self.kind = np.uint32 if a.size * b.size < 1 << 32 else np.uint64

    def _start(self) -> None:
        self._a_bytes, self._b_bytes = self.a.load(), self.b.load()
        self._a_sizes, self._b_sizes = (np.array([len(x) for x in t]) for t in (self._a_bytes, self._b_bytes))
        # With a token that holds a space behind a letter, texts can't be cut at spaces.
        self._cuts = not any(" " in x.decode(errors="replace").lstrip() for x in self._a_bytes + self._b_bytes)
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._memory = self.align([])

    def align(self, texts: list[str]) -> Aligned:
        """Align texts as they are. Those whose tokens don't give back their bytes have none."""
        encoded = []
        for tokens, table in ((self.a, self._a_bytes), (self.b, self._b_bytes)):
            ids = tokens.encode(texts) if texts else []
            encoded.append((ids, [b"".join([table[i] for i in x]) for x in ids]))
        (a_ids, a_text), (b_ids, b_text) = encoded
        wanted = [b" " + t.encode() for t in texts]
        whole = np.array([x == y == z and len(x) > 1 for x, y, z in zip(wanted, a_text, b_text, strict=True)], bool)
        a_ids, b_ids = ([x if ok else [] for x, ok in zip(ids, whole.tolist(), strict=True)] for ids in (a_ids, b_ids))
        n_a, n_b = (np.array([len(x) for x in ids], np.int64) for ids in (a_ids, b_ids))
        a, b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (a_ids, b_ids))
        at_a, at_b, closes = links(np.cumsum(self._a_sizes[a]), np.cumsum(self._b_sizes[b]))
        text = np.repeat(np.arange(len(texts)), n_a)[at_a]
        # A group's ids, of which each is new at the first link that holds it.
        first = np.append(True, closes[:-1]) if len(closes) else closes
        a_names, b_names, groups, lists = a.tolist(), b.tolist(), [[] for _ in texts], ([], [])
        for x, y, opens, ends, owner in zip(at_a.tolist(), at_b.tolist(), first.tolist(), closes.tolist(), text.tolist(), strict=True):
            if opens:
                lists, last = ([str(a_names[x])], [str(b_names[y])]), (x, y)
            else:
                if x != last[0]:
                    lists[0].append(str(a_names[x]))
                if y != last[1]:
                    lists[1].append(str(b_names[y]))
                last = x, y
            if ends:
                groups[owner].append(f"{','.join(lists[0])}|{','.join(lists[1])}")
        return Aligned(whole, n_a, n_b, np.array([len(g) for g in groups], np.int64), np.bincount(text, minlength=len(texts)),
                       (a[at_a] * self.b.size + b[at_b]).astype(self.kind), [";".join(g) for g in groups])

    def tables(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, Aligned]]:
        """``rows, counts, codes, aligned``: some rows of ``texts``, the number of pieces of each, and each piece's place in ``aligned``."""
        if "_cuts" not in self.__dict__:
            self._start()
        uncut = (pc.match_substring_regex(texts, UNCUT).to_numpy(zero_copy_only=False).astype(bool) if self._cuts
                 else np.ones(len(texts), bool))
        rows = np.flatnonzero(uncut)
        if len(rows):
            yield rows, np.ones(len(rows), np.int64), np.arange(len(rows)), self.align(texts.take(pa.array(rows)).to_pylist())
        rows = np.flatnonzero(~uncut)
        lists = pc.split_pattern(texts.take(pa.array(rows)), " ")
        pieces = lists.flatten().dictionary_encode()
        distinct = pieces.dictionary.to_pylist()
        if len(self._known) + len(distinct) > self.REMEMBERED:
            self._forget()
        new = [p for p in distinct if p not in self._known]
        if new:
            self._known.update(zip(new, range(len(self._known), len(self._known) + len(new)), strict=True))
            self._memory = self._memory.joined(self.align(new))
        codes = np.array([self._known[p] for p in distinct], np.int64)[pieces.indices.to_numpy(zero_copy_only=False)]
        yield rows, pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64), codes, self._memory


_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def _aligned_rows(shared, part: pa.RecordBatch) -> pa.RecordBatch:
    texts = pc.fill_null(part.column("text").cast(pa.large_string()), "")
    counts = np.zeros((len(_COUNTS), len(texts)), np.int64)
    digests, pairs, times = [""] * len(texts), [b""] * len(texts), [b""] * len(texts)
    for rows, n, codes, table in held(shared).tables(texts):
        starts = np.concatenate([[0], np.cumsum(n)])
        whole = sums(~table.whole[codes], starts) == 0
        for k, name in enumerate(_COUNTS):
            counts[k, rows] = np.where(whole, sums(getattr(table, name)[codes], starts), 0)
        link_starts = np.cumsum(table.n_links) - table.n_links
        at, piece = places(link_starts[codes], table.n_links[codes])
        found = table.pairs[at]
        ends = np.searchsorted(piece, starts)
        names = codes.tolist()
        for k in np.flatnonzero(whole & (n > 0)).tolist():
            row = int(rows[k])
            groups = ";".join([table.groups[c] for c in names[starts[k]:starts[k + 1]]])
            digests[row] = hashlib.sha256(groups.encode()).hexdigest()
            own, often = np.unique(found[ends[k]:ends[k + 1]], return_counts=True)
            pairs[row], times[row] = own.tobytes(), often.astype(np.uint32).tobytes()
    return pa.RecordBatch.from_arrays(
        [part.column("row"), part.column("id"), *map(pa.array, counts), pa.array(digests), pa.array(pairs, pa.binary()), pa.array(times, pa.binary())],
        ["row", "id", *_COUNTS, "groups_sha256", "pairs", "times"])


def _numbers(column: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of a binary column, and how many each row holds."""
    values = column.to_pylist()
    return np.frombuffer(b"".join(values), kind).astype(np.int64), np.array([len(v) for v in values], np.int64) // np.dtype(kind).itemsize


def align_tokenizers(docs: DataFrame, a: ByteLevelTokens, b: PieceTokens, id_column: str = "doc_id", text_column: str = "text", *,
                     known_pairs: int = KNOWN_PAIRS) -> DataFrame:
    """``id_column, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256`` for every row of ``docs``.

    Each text is cut by both tokenizers with a space before it. ``n_a`` and ``n_b`` are its tokens, ``n_groups`` the
    stretches between places where tokens of both end, ``n_links`` the pairs of tokens that overlap. The count of an
    id pair is the number of rows that link it; ``count_sum`` adds up the counts of a text's links, and ``n_best``
    is how many of them have the highest count of their ``a`` id. ``groups_sha256`` digests the groups as
    ``a1,a2|b1;a3|b2,b3``.

    A null or empty text, or one whose bytes a tokenizer changes, has no tokens: zeros and an empty digest. Rows that
    repeat an id are aligned each; other columns are ignored.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    aligner = Aligner(a, b)
    shared, pair_kind = share(spark, aligner), aligner.kind
    columns = f"row long, id {docs.schema[id_column].dataType.simpleString()}, " + ", ".join(f"{c} long" for c in _COUNTS)

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                yield _aligned_rows(shared, part)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "pairs", SLICE_BYTES):
                pairs, n = np.unique(_numbers(part.column("pairs"), pair_kind)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], ["pair", "n"])

    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    rows = texts.mapInArrow(aligned, f"{columns}, groups_sha256 string, pairs binary, times binary").checkpoint()
    # An ``a`` id has as many pairs as the other vocabulary has ids, at most.
    same_a = Window.partitionBy(F.expr(f"pair div {b.size}"))
    counts = (rows.select("pairs").mapInArrow(counted, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
              .withColumn("best", F.col("n") == F.max("n").over(same_a)).checkpoint())
    top = counts.orderBy(F.desc("n"), "pair").limit(known_pairs).orderBy("pair").toArrow()
    known = share(spark, [top.column(c).to_numpy() for c in ("pair", "n", "best")])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, n, best = held(known)
        for batch in batches:
            for part in slices(batch, "pairs", SLICE_BYTES):
                pairs, sizes = _numbers(part.column("pairs"), pair_kind)
                times, _ = _numbers(part.column("times"), np.uint32)
                starts = np.concatenate([[0], np.cumsum(sizes)])
                at = np.minimum(np.searchsorted(keys, pairs), max(0, len(keys) - 1))
                found = keys[at] == pairs if len(keys) else np.zeros(len(pairs), bool)
                part_best, part_sum = (sums(np.where(found, times * x[at], 0) if len(keys) else times * 0, starts) for x in (best, n))
                others = pa.StructArray.from_arrays([pa.array(pairs[~found]), pa.array(times[~found])], ["pair", "times"])
                rest = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sums(~found, starts))]), pa.int32()), others)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("row", "id", *_COUNTS, "groups_sha256")),
                                                  pa.array(part_best), pa.array(part_sum), rest],
                                                 ["row", "id", *_COUNTS, "groups_sha256", "n_best", "count_sum", "rest"])

    found = rows.mapInArrow(scored, f"{columns}, groups_sha256 string, n_best long, count_sum long, rest array<struct<pair: long, times: long>>").checkpoint()
    rest = (found.select("row", F.inline("rest")).join(counts, "pair").groupBy("row")
            .agg(F.sum(F.col("times") * F.col("n")).alias("more_sum"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best")))
    return (found.join(rest, "row", "left")
            .select(F.col("id").alias(id_column), *_COUNTS, (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
                    (F.col("count_sum") + F.coalesce("more_sum", F.lit(0))).alias("count_sum"), "groups_sha256"))
