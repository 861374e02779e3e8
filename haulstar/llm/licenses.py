"""Finding licences in texts with a suffix automaton over the words of licence texts.

The automaton holds every run of words that occurs in a template. Streaming a text through it gives, at each word,
the longest run ending there that some template has too. Long runs that follow each other in the text and in a
template are chained into a span, and a span that covers enough of the template names the licence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulstar.llm.license_texts import PHRASES, TEMPLATES
from haulstar.llm.shared import held, share
from haulstar.llm.words import LOWER_ALPHANUMERIC, hash_strings, slices, split_words, window_hashes

#: The shortest run of words that counts, and how many words may lie between the runs of a span.
LEAST_RUN, MOST_GAP = 3, 12


class SuffixAutomaton:
    """Generalised over several word lists. State 0 is the start; ``longest[s]`` words reach state s at most, and
    ``link[s]`` is the state of its runs' longest suffix that occurs elsewhere too."""

    def __init__(self, texts: list[list[str]]):
        self.next: list[dict[str, int]] = [{}]
        self.link, self.longest = [-1], [0]
        self.ends: list[set[tuple[int, int]]] = [set()]
        for number, words in enumerate(texts):
            last = 0
            for k, word in enumerate(words):
                last = self._grow(last, word)
                self.ends[last].add((number, k + 1))
        for s in sorted(range(1, len(self.link)), key=lambda s: -self.longest[s]):
            self.ends[self.link[s]] |= self.ends[s]

    def _state(self, longest: int, follow: dict[str, int], link: int) -> int:
        self.next.append(follow)
        self.link.append(link)
        self.longest.append(longest)
        self.ends.append(set())
        return len(self.link) - 1

    def _split(self, before: int, word: str) -> int:
        """The state of exactly the runs of ``before`` and ``word``, parted from longer ones if need be."""
        at = self.next[before][word]
        if self.longest[at] == self.longest[before] + 1:
            return at
        part = self._state(self.longest[before] + 1, dict(self.next[at]), self.link[at])
        self.link[at] = part
        while before >= 0 and self.next[before].get(word) == at:
            self.next[before][word] = part
            before = self.link[before]
        return part

    def _grow(self, last: int, word: str) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.longest[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def stream(self, words: list[str]) -> Iterator[tuple[int, int]]:
        """At each word, the state and length of the longest run ending there."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.longest[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield state, length


class LicenseIndex:
    def __init__(self, phrases: dict[str, str], templates: dict[str, str]):
        texts = [split_words(pa.array([t]), LOWER_ALPHANUMERIC) for t in [*phrases, *templates.values()]]
        words = [np.array(w.distinct.to_pylist(), object)[w.codes].tolist() for w in texts]
        self.phrases, self.labels = len(phrases), [*phrases.values(), *templates]
        self.sizes = [len(w) for w in words]
        self.automaton = SuffixAutomaton(words)
        # For each state, the phrases that its runs end with, and the words that a run must have for that.
        last = [[*self.automaton.stream(w)][-1][0] for w in words[:self.phrases]]
        self.ended: dict[int, list[tuple[int, int]]] = {0: []}
        for s in sorted(range(1, len(self.automaton.link)), key=self.automaton.longest.__getitem__):
            self.ended[s] = [*self.ended[self.automaton.link[s]], *((p, self.sizes[p]) for p, at in enumerate(last) if at == s)]
        self.runs = np.unique(np.concatenate([window_hashes(hash_strings(pa.array(w)), LEAST_RUN) for w in words]))

    def scan(self, words: list[str], least: float) -> tuple[list[tuple[int, int]], list[tuple[int, int, int, float]]]:
        """Phrases as (template, first word), and spans as (template, first word, words, covered share)."""
        phrases, open_, spans = [], {}, []

        def close(template: int) -> None:
            first, last, _, covered = open_.pop(template)
            if covered >= least * self.sizes[template]:
                spans.append((template, first, last - first, covered / self.sizes[template]))

        found = [*self.automaton.stream(words), (0, 0)]
        for k, ((state, length), (_, after)) in enumerate(zip(found, found[1:], strict=False), 1):
            if length < LEAST_RUN:
                continue
            phrases += [(phrase, k - size) for phrase, size in self.ended[state] if size <= length]
            if after == length + 1:  # the run goes on
                continue
            for template, end in sorted(self.automaton.ends[state]):
                if template >= self.phrases:
                    begin = end - length
                    if template in open_:
                        first, last, reached, covered = open_[template]
                        new = min(length, end - reached, k - last)
                        if end > reached and new > 0 and begin - reached <= MOST_GAP and k - length - last <= MOST_GAP:
                            open_[template] = first, k, end, covered + new
                            continue
                        if end <= reached and k - last <= MOST_GAP:
                            continue  # a run from an earlier place in the template, within the span
                        close(template)
                    open_[template] = k - length, k, end, length
        for template in list(open_):
            close(template)
        return phrases, spans


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", *, phrases: dict[str, str] = PHRASES,
                  templates: dict[str, str] = TEMPLATES, least: float = 0.6) -> DataFrame:
    """``id_column, n_words, phrases, spans`` for every row.

    ``phrases`` lists each place of a phrase (``label, first_word``), and ``spans`` the stretches that cover at least
    the share ``least`` of a template (``label, first_word, n_words, covered``). Words are runs of letters and digits in
    lower case (A-Z), counted from 0. A null text has none.
    """
    index = share(docs.sparkSession, LicenseIndex(phrases, templates))
    phrase_type = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64())]))
    span_type = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64()), ("covered", pa.float64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = held(index)
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part.column("text"), LOWER_ALPHANUMERIC)
                found: list[list[dict]] = [[] for _ in range(part.num_rows)]
                covered: list[list[dict]] = [[] for _ in range(part.num_rows)]
                # A run that counts is made of three-word runs of the templates: only there is the text streamed.
                runs = window_hashes(words.hashes(), LEAST_RUN)
                marks = np.flatnonzero(known.runs[np.minimum(np.searchsorted(known.runs, runs), len(known.runs) - 1)] == runs)
                text = np.searchsorted(words.starts, marks, "right") - 1
                marks, text = (x[marks + LEAST_RUN <= words.starts[text + 1]] for x in (marks, text))
                breaks = np.flatnonzero((np.diff(marks, prepend=-2 * MOST_GAP - 9) > MOST_GAP + LEAST_RUN) | (np.diff(text, prepend=-1) > 0))
                for a, b in zip(breaks, np.append(breaks, len(marks))[1:], strict=True):
                    row, first = int(text[a]), int(marks[a])
                    stretch = words.distinct.take(pa.array(words.codes[first:int(marks[b - 1]) + LEAST_RUN])).to_pylist()
                    at = first - int(words.starts[row])
                    places, spans = known.scan(stretch, least)
                    found[row] += [{"label": known.labels[t], "first_word": at + k} for t, k in places]
                    covered[row] += [{"label": known.labels[t], "first_word": at + k, "n_words": n, "covered": c} for t, k, n, c in spans]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(np.diff(words.starts)), pa.array(found, phrase_type), pa.array(covered, span_type)],
                    ["id", "n_words", "phrases", "spans"])

    kind = docs.schema[id_column].dataType.simpleString()
    return (docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
            .mapInArrow(scan, f"id {kind}, n_words long, phrases array<struct<label: string, first_word: long>>, "
                              "spans array<struct<label: string, first_word: long, n_words: long, covered: double>>")
            .withColumnRenamed("id", id_column))
