"""Labelling the words of free text with a small language model, and categories from the labels.

The model is two tables: how well each word takes each label, and how well a label follows another. A label is a part
of speech and a role in the sentence, such as ``NOUN.pobj`` for the object of a preposition. A text gets the labels
with the greatest sum of weights over all of its words and neighbouring pairs, so a word is judged in its sentence:
"repair" is a noun in "brake repair" and a verb elsewhere.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulstar.functions.text import (MAINTENANCE_GENERIC_WORDS, MAINTENANCE_NO_WORD, MISSING_TEXT, SAFETY_GENERIC_WORD, SAFETY_NO_WORD,
                                     SAFETY_SUFFIX, capitalized, last_word)

#: Rows that each table of a model may have, as every worker gets all of them.
LARGEST_MODEL = 2_000_000

#: Prepositions, by their base form, whose object an incident is about.
CAUSE_PREPOSITIONS = ("involve", "to", "with")
#: Adjectives that say when a repair was done and not what it was.
TIMING_ADJECTIVES = ("routine", "emergency", "scheduled")

#: Label of a word that the model doesn't know.
UNKNOWN = "X.unknown"

_NEVER = -(1 << 50)
_WORD = pa.struct([("word", pa.string()), ("lemma", pa.string()), ("part", pa.string()), ("role", pa.string())])


class LabelModel(NamedTuple):
    """``fit[w, l]`` weighs label ``l`` for word ``w``, ``follows[k, l]`` weighs label ``l`` after label ``k``."""

    words: pa.Array
    lemmas: pa.Array
    labels: list[str]
    fit: np.ndarray
    follows: np.ndarray


def read_model(words: DataFrame, pairs: DataFrame) -> LabelModel:
    """A model from rows of ``word, label, lemma, weight`` and of ``label, next_label, weight``.

    A word takes only labels that it has a row for. Labels without a row as a pair may follow each other, at a weight of 0.
    """
    word_rows, pair_rows = (t.limit(LARGEST_MODEL + 1).toPandas() for t in (words, pairs))
    if max(len(word_rows), len(pair_rows)) > LARGEST_MODEL:
        raise ValueError(f"a table of the language model has over {LARGEST_MODEL} rows")
    labels = sorted({*word_rows["label"], *pair_rows["label"], *pair_rows["next_label"]}) + [UNKNOWN]
    place = {label: k for k, label in enumerate(labels)}
    known = word_rows.sort_values(["word", "label"]).drop_duplicates("word")
    row = {word: k for k, word in enumerate(known["word"])}
    fit = np.full((len(row) + 1, len(labels)), _NEVER)
    fit[word_rows["word"].map(row).to_numpy(int), word_rows["label"].map(place).to_numpy(int)] = word_rows["weight"]
    fit[-1, -1] = 0
    follows = np.zeros((len(labels), len(labels)), np.int64)
    follows[pair_rows["label"].map(place).to_numpy(int), pair_rows["next_label"].map(place).to_numpy(int)] = pair_rows["weight"]
    return LabelModel(pa.array(known["word"], pa.string()), pa.array(known["lemma"], pa.string()), labels, fit, follows)


def best_labels(model: LabelModel, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The label of every word; ``words[starts[i]:starts[i + 1]]`` are the rows of text i's words in ``model.fit``.

    All texts advance together, word by word: for each label of a word, the best way to reach it is that through the
    best label before it. Of equally good labels, the first in alphabetical order wins, decided from the last word on.
    """
    sizes = np.diff(starts)
    came_from = np.zeros((len(words), len(model.labels)), np.int16)
    score = np.zeros((len(sizes), len(model.labels)), np.int64)
    order = np.argsort(-sizes, kind="stable")
    longest = int(sizes.max(initial=0))
    active = np.searchsorted(-sizes[order], -np.arange(longest), side="left")  # texts with a word at each place
    for at in range(longest):
        text = order[:active[at]]
        word = starts[text] + at
        if at:
            ways = score[text][:, :, None] + model.follows
            came_from[word] = ways.argmax(axis=1)
            score[text] = ways.max(axis=1)
        score[text] += model.fit[words[word]]
    found = np.zeros(len(words), np.int64)
    for at in range(longest - 1, -1, -1):
        text = order[:active[at]]
        word = starts[text] + at
        ends = sizes[text] == at + 1
        after = np.minimum(word + 1, len(words) - 1)
        found[word] = np.where(ends, score[text].argmax(axis=1), came_from[after, found[after]])
    return found


def labelled_words(text: Column, model: LabelModel) -> Column:
    """``array<struct<word, lemma, part, role>>``: the words of a text (runs of the letters a-z, after lower-casing) in order.

    A null text has no words. A word that the model doesn't know has the part ``X`` and itself as its base form.
    """
    parts, roles = (pa.array(x) for x in zip(*(label.split(".", 1) for label in model.labels), strict=True))

    @F.arrow_udf("array<struct<word: string, lemma: string, part: string, role: string>>")
    def label(texts: pa.Array) -> pa.Array:
        lowered = pc.utf8_lower(pc.fill_null(texts, ""))
        lists = pc.split_pattern(pc.utf8_trim_whitespace(pc.replace_substring_regex(lowered, "[^a-z]+", " ")), " ")
        words = lists.flatten()
        full = pc.greater(pc.binary_length(words), 0)
        starts = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False))])[
            np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))]).astype(np.int64)]
        words = words.filter(full)
        place = pc.index_in(words, value_set=model.words)
        found = best_labels(model, pc.fill_null(place, len(model.words)).to_numpy(zero_copy_only=False).astype(np.int64), starts)
        lemmas = pc.coalesce(model.lemmas.take(place), words)
        values = pa.StructArray.from_arrays([words, lemmas, parts.take(pa.array(found)), roles.take(pa.array(found))], fields=list(_WORD))
        return pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), values)

    return label(text.cast("string"))


def _lemmas(words: Column, *conditions) -> Column:
    for condition in conditions:
        words = F.filter(words, condition)
    return F.transform(words, lambda w: w["lemma"])


def safety_category_by_labels(text: Column, words: Column) -> Column:
    """``<Thing>-Related`` for the first object of a preposition such as "involving"; else for the last noun but "incident"."""
    def step(state: Column, word: Column) -> Column:
        governed = (word["role"] == "pobj") & state["preposition"].isin(*CAUSE_PREPOSITIONS)
        return F.struct(F.when(word["role"] == "prep", word["lemma"]).otherwise(state["preposition"]).alias("preposition"),
                        F.coalesce(state["cause"], F.when(governed, word["lemma"])).alias("cause"))

    nothing = F.struct(F.lit(None).cast("string").alias("preposition"), F.lit(None).cast("string").alias("cause"))
    nouns = _lemmas(words, lambda w: w["part"] == "NOUN", lambda w: w["lemma"] != SAFETY_GENERIC_WORD)
    cause = F.coalesce(F.aggregate(words, nothing, step)["cause"], last_word(nouns))
    return (F.when(text.isNull(), F.lit(MISSING_TEXT)).when(cause.isNull(), F.lit(SAFETY_NO_WORD))
            .otherwise(F.concat(capitalized(cause), F.lit(SAFETY_SUFFIX))))


def maintenance_category_by_labels(text: Column, words: Column) -> Column:
    """The last noun that is no generic action; else the last noun; else the last adjective that isn't about timing."""
    nouns = _lemmas(words, lambda w: w["part"].isin("NOUN", "PROPN"))
    specific = F.filter(nouns, lambda lemma: ~lemma.isin(*MAINTENANCE_GENERIC_WORDS))
    adjectives = _lemmas(words, lambda w: w["part"] == "ADJ", lambda w: ~w["lemma"].isin(*TIMING_ADJECTIVES))
    focus = F.coalesce(last_word(specific), last_word(nouns), last_word(adjectives))
    return (F.when(text.isNull(), F.lit(MISSING_TEXT)).when(focus.isNull(), F.lit(MAINTENANCE_NO_WORD)).otherwise(capitalized(focus)))


def categorize_by_labels(texts: DataFrame, model: LabelModel, text_column: str, context: str) -> DataFrame:
    """``texts`` with ``labelled_words`` and the ``category`` in context ``safety`` or ``maintenance``."""
    category = {"safety": safety_category_by_labels, "maintenance": maintenance_category_by_labels}[context]
    labelled = texts.withColumn("labelled_words", labelled_words(F.col(text_column), model))
    return labelled.withColumn("category", category(F.col(text_column), F.col("labelled_words")))
