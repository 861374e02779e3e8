"""Naming the language of texts with multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulstar.llm.shared import held, share
from haulstar.llm.words import LOWER_LETTERS, Words, characters, mixed, places, slices, split_words, sums

#: Lengths of the n-grams, within a word and one space on either side; and the number of features they are hashed to.
SIZES = (1, 2, 3, 4)
FEATURES = 1 << 16

UNKNOWN = "und"


class LanguageModel(NamedTuple):
    """Logarithms of each language's share of the texts, and of each feature's share of a language (a row per feature)."""

    languages: list[str]
    priors: np.ndarray
    features: np.ndarray


def _features(words: Words, sizes: tuple[int, ...], features: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n: the feature of every n-gram of the distinct words, and the word it is from."""
    if not len(words.distinct):
        return
    points, starts = characters(words.distinct, 1)
    lengths = np.diff(np.append(starts, len(points))) - 1
    for n in sizes:
        at, word = places(starts - 1, np.maximum(lengths + 3 - n, 0))
        total = np.full(len(at), n, np.uint64)
        for k in range(n):
            total = mixed(total + points[at + k])
        yield (total % np.uint64(features)).astype(np.int64), word


def train(docs: DataFrame, text_column: str = "text", language_column: str = "lang", *,
          sizes: tuple[int, ...] = SIZES, features: int = FEATURES, most_languages: int = 500) -> LanguageModel:
    """Count features per language over all rows that have a text and a language.

    Spark adds the counts up; the driver gets one number per feature and language at most. More than
    ``most_languages`` labels are taken as a wrong column and refused, which bounds the model's size.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        texts: dict[str, int] = {}
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part.column("text"), LOWER_LETTERS)
                labels = np.array(part.column("lang").to_pylist(), object)
                grams = list(_features(words, sizes, features))
                by_word = np.repeat(labels, np.diff(words.starts))
                for label in set(labels.tolist()):
                    texts[label] = texts.get(label, 0) + int((labels == label).sum())
                    weight = np.bincount(words.codes[by_word == label], minlength=len(words.distinct))
                    total = found.setdefault(label, np.zeros(features))
                    for feature, word in grams:
                        total += np.bincount(feature, weights=weight[word], minlength=features)
        for label, total in found.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([label] * (len(used) + 1), pa.string()), pa.array(np.append(used, -1)),
                 pa.array(np.append(total[used], texts[label]).astype(np.int64))], ["lang", "feature", "n"])

    labelled = docs.select(F.col(text_column).cast("string").alias("text"),
                           F.col(language_column).cast("string").alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    counts = labelled.mapInArrow(count, "lang string, feature long, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n"))
    counts = counts.persist()
    try:
        labels = counts.where("feature = -1").select("lang", "n").limit(most_languages + 1).toPandas().sort_values("lang")
        if len(labels) > most_languages:
            raise ValueError(f"{language_column} has more than {most_languages} values; is it a language?")
        table = counts.where("feature >= 0").toArrow().to_pandas()
    finally:
        counts.unpersist()
    languages = labels["lang"].tolist()
    seen = np.ones((features, len(languages)))  # add-one smoothing
    column = {label: k for k, label in enumerate(languages)}
    seen[table["feature"].to_numpy(np.int64), table["lang"].map(column).to_numpy(np.int64)] += table["n"].to_numpy(float)
    shares = labels["n"].to_numpy(float)
    return LanguageModel(languages, np.log(shares / max(shares.sum(), 1)), np.log(seen / seen.sum(axis=0)))


def name_languages(docs: DataFrame, model: LanguageModel, id_columns: list[str], text_column: str = "text", *,
                   sizes: tuple[int, ...] = SIZES) -> DataFrame:
    """``id_columns``, ``lang_pred`` and ``score``, the posterior probability of that language, for every row.

    A text that is null or has no letter gets ``und`` and 0, and so does every text if nothing was learned. Of
    equally likely languages the first by name is taken. Only the text is looked at.
    """
    shared = share(docs.sparkSession, model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, priors, features = held(shared)
        names = np.array([*languages, UNKNOWN], object)
        for batch in batches:
            for part in slices(batch, "__text"):
                text = part.column("__text")
                known = pc.fill_null(pc.match_substring_regex(text, r"\p{L}"), False).to_numpy(zero_copy_only=False)
                best, share = np.full(len(text), len(languages)), np.zeros(len(text))
                if languages:
                    words = split_words(text, LOWER_LETTERS)
                    by_word = np.zeros((len(languages), len(words.distinct)))
                    for feature, word in _features(words, sizes, len(features)):
                        for k in range(len(languages)):
                            by_word[k] += np.bincount(word, weights=features[feature, k], minlength=len(words.distinct))
                    total = np.stack([sums(row[words.codes], words.starts) for row in by_word]) + priors[:, None]
                    odds = np.exp(total - total.max(axis=0))
                    best = np.where(known, total.argmax(axis=0), len(languages))
                    share = np.where(known, 1 / odds.sum(axis=0), 0.0)
                yield pa.RecordBatch.from_arrays([*part.select(id_columns).columns, pa.array(names[best], pa.string()), pa.array(share)],
                                                 [*id_columns, "lang_pred", "score"])

    rows = docs.select(*id_columns, F.col(text_column).cast("string").alias("__text"))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInArrow(score, f"{kinds}, lang_pred string, score double")
