"""Token ids of whole batches of texts, with a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from haulstar.llm.words import places

#: White space that tokenizers keep together: next to a space, it is no place to cut a text.
_SPACE = r"[\t\n\v\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
UNCUT = f"^ | $| {_SPACE}|{_SPACE} "


class Encoder:
    """Encodes texts, each distinct piece between two spaces once.

    A byte-level tokenizer first cuts a text into words that take the space before them along. So a text can be cut
    at single spaces and the ids of the pieces put together again, which gives the ids of the whole text. Texts with
    other runs of white space, and all texts if the tokenizer is of another kind, are encoded as they are. A special
    token's name inside a text becomes that token, as the library has it by default, or with ``plain_names`` ordinary
    text. The object holds the file's content and can be sent to any worker.

    Pieces are remembered with their ids, ``REMEMBERED`` at most; then the memory starts anew.
    """

    REMEMBERED = 1_500_000

    def __init__(self, path: str, plain_names: bool = False):
        self._file = Path(path).read_text(encoding="utf-8")
        self._plain_names = plain_names
        kind = json.loads(self._file)
        names = [] if plain_names else [re.escape(t["content"]) for t in kind.get("added_tokens", [])]
        self._uncut = "|".join([UNCUT, *names])
        first = kind.get("pre_tokenizer") or {}
        self._cuts = (not kind.get("normalizer") and first.get("type") == "ByteLevel" and first.get("use_regex", True)
                      and not first.get("add_prefix_space") and kind["model"]["type"] == "BPE")
        self.vocabulary = 1 + max([*kind["model"]["vocab"].values(), *(t["id"] for t in kind.get("added_tokens", []))])

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k not in ("_loaded", "_known")}

    def _tokenizer(self):
        if "_loaded" not in self.__dict__:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            from tokenizers import Tokenizer

            tokenizer = Tokenizer.from_str(self._file)
            tokenizer.encode_special_tokens = self._plain_names
            opens = np.zeros(self.vocabulary, bool)
            opens[[n for token, n in tokenizer.get_vocab().items() if token.startswith("Ġ")]] = True
            self._loaded = tokenizer, opens
        return self._loaded

    def _whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [e.ids for e in self._tokenizer()[0].encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter((i for x in ids for i in x), np.int64), np.array([len(x) for x in ids], np.int64)

    def _pieces(self, pieces: pa.Array, at_once: int = 2000) -> tuple[np.ndarray, np.ndarray]:
        """The ids of pieces without a space, each with one space before it: a new piece begins where an id does so."""
        if not len(pieces):
            return np.empty(0, np.int32), np.empty(0, np.int32)
        tokenizer, opens = self._tokenizer()
        words = pieces.to_pylist()
        joined = [" " + " ".join(words[k:k + at_once]) for k in range(0, len(words), at_once)]
        ids = np.concatenate([np.array(e.ids, np.int32) for e in tokenizer.encode_batch_fast(joined, add_special_tokens=False)])
        return ids, np.diff(np.append(np.flatnonzero(opens[ids]), len(ids))).astype(np.int32)

    def _remembered(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The place of each of these distinct pieces in the memory, and all of its ids and sizes."""
        none = np.empty(0, np.int32)
        known, ids, sizes = self.__dict__.get("_known", (pieces.slice(0, 0), none, none))
        if len(known) + len(pieces) > self.REMEMBERED:
            known, ids, sizes = pieces.slice(0, 0), none, none
        place = pc.index_in(pieces, value_set=known)
        new = place.is_null()
        more = pieces.filter(new)
        at, fresh = pc.fill_null(place, 0).to_numpy(zero_copy_only=False).astype(np.int64), new.to_numpy(zero_copy_only=False)
        at[fresh] = len(known) + np.arange(len(more))
        more_ids, more_sizes = self._pieces(more)
        self._known = pa.concat_arrays([known, more]), np.concatenate([ids, more_ids]), np.concatenate([sizes, more_sizes])
        return at, *self._known[1:]

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids, with ``end`` after each text, and the number of ids of each. A null text is empty."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        whole = (np.ones(len(texts), bool) if not self._cuts else
                 pc.match_substring_regex(texts, self._uncut).to_numpy(zero_copy_only=False).astype(bool))
        lists = pc.split_pattern(texts.filter(pa.array(~whole)), " ")
        n = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
        values = lists.flatten()
        heads = np.zeros(len(values), bool)  # a text's first piece has no space before it
        heads[np.cumsum(n) - n] = True
        rest = values.filter(pa.array(~heads)).dictionary_encode()
        place, known_ids, known_sizes = self._remembered(rest.dictionary)
        ids, sizes = zip((known_ids, known_sizes), self._whole(values.filter(pa.array(heads)).to_pylist()),
                         self._whole(texts.filter(pa.array(whole)).to_pylist()), (np.array([end]), np.array([1])), strict=True)
        ids = np.concatenate([x.astype(np.int32) for x in ids])
        sizes = np.concatenate(sizes).astype(np.int64)
        starts = np.cumsum(sizes) - sizes
        # Every text as a row of pieces: its head or all of it, the rest, and the end.
        codes = np.empty(len(values), np.int64)
        codes[~heads] = place[rest.indices.to_numpy(zero_copy_only=False)]
        codes[heads] = len(known_sizes) + np.arange(len(n))
        count = np.ones(len(texts), np.int64)
        count[~whole] = n
        pieces = np.full(int(count.sum()) + len(texts), len(sizes) - 1, np.int64)
        first = np.cumsum(count + 1) - count - 1
        pieces[places(first[~whole], n)[0]] = codes
        pieces[first[whole]] = len(known_sizes) + len(n) + np.arange(int(whole.sum()))
        at, _ = places(starts[pieces], sizes[pieces])
        ends = np.cumsum(sizes[pieces])[first + count]
        return ids[at], np.diff(ends, prepend=0)
