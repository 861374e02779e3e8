"""Quality rules for texts: repetition and length counts, and perplexity bands of a character n-gram model.

The language model is trained on the corpus itself. Spark counts the n-grams of the running texts, across the borders of
words, and smooths the counts (modified Kneser-Ney) into the probability of each n-gram's last character after the
others, a table with sorted n-grams. Each character counts with the language in which it is likeliest, so a passage in
another language does no harm. A text is rejected if its perplexity lies outside the band that holds for its language:
above it lies text that is unlike the rest, such as words in a random order or between signs, and below it text that
says the same over and over.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulstar.llm.shared import held, share
from haulstar.llm.words import Words, characters, mixed, places, slices, split_words, sums, window_hashes
from haulstar.session import checkpoint_root

#: Characters of an n-gram. Four code points of 16 bits fill a 64-bit number; higher ones are folded.
ORDER = 4

#: The band reaches this many times the width of the middle half below and above the median of log perplexity, at least ``LEAST``.
BELOW, ABOVE, LEAST = 5.0, 2.5, 0.04

#: Texts are worked on in slices of about this many bytes, which bounds the memory of a task.
SLICE_BYTES = 1 << 20

#: N-grams that a worker looks up at a time. A longer table is used in several passes over the texts.
TABLE_ROWS = 2_000_000

#: Signs that prose holds few of. The model learns from texts with at most ``MOST_SIGNS`` of them per character.
SIGNS, MOST_SIGNS = "#*$%&|<>", 0.01

_SYMBOLS = f"[{SIGNS}]"
_BITS = np.uint64(16)


def _grams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram ending at each character of each text, whose words stand between single spaces, and where texts start."""
    texts = len(words.starts) - 1
    points, first = characters(words.distinct, 1)
    first = first[:len(words.distinct)]
    lengths = pc.utf8_length(words.distinct).to_numpy(zero_copy_only=False).astype(np.int64) + 1
    # Before each text stand as many spaces as an n-gram looks back.
    points = np.concatenate([points, np.full(ORDER - 1, 32, np.uint32)]).astype(np.uint64) & np.uint64(0xFFFF)
    codes = np.insert(words.codes, words.starts[:-1], len(first))
    at, _ = places(np.append(first, len(points) - ORDER + 1)[codes], np.append(lengths, ORDER - 1)[codes])
    running = points[at]
    grams = np.zeros(len(running), np.uint64)
    for k in range(ORDER):
        grams[k:] |= running[:len(running) - k] << (_BITS * np.uint64(k))
    sizes = sums(lengths[words.codes], words.starts)
    ends = np.cumsum(sizes + ORDER - 1)
    kept, _ = places(ends - sizes, sizes)
    return grams[kept].view(np.int64), np.concatenate([[0], np.cumsum(sizes)]) if texts else np.zeros(1, np.int64)


def _by_language(part: pa.RecordBatch, grams: np.ndarray, starts: np.ndarray) -> Iterator[tuple[str, np.ndarray, np.ndarray, np.ndarray]]:
    """``language, at, place, names``: where its texts' n-grams stand, and each as a place in ``names``."""
    labels = part.column("lang").dictionary_encode()
    owner = np.repeat(labels.indices.to_numpy(zero_copy_only=False), np.diff(starts))
    for k, label in enumerate(labels.dictionary.to_pylist()):
        at = np.flatnonzero(owner == k)
        if len(at):
            yield label, at, *pd.factorize(grams[at])


def count_grams(docs: DataFrame, text_column: str = "text", language_column: str = "lang") -> DataFrame:
    """``lang, gram, n``: how often each n-gram occurs in the texts of each language (null: the empty name).

    Texts with many signs add to no count, so that junk that is common in the corpus doesn't look usual; n-grams that
    only they hold have a count of 0.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for part in slices(batch, "text", SLICE_BYTES):
                grams, starts = _grams(split_words(part.column("text")))
                learned = np.repeat(part.column("learned").to_numpy(zero_copy_only=False).astype(bool), np.diff(starts))
                for label, at, place, names in _by_language(part, grams, starts):
                    n = np.bincount(place[learned[at]], minlength=len(names))
                    found.append(pd.DataFrame({"lang": label, "gram": names, "n": n}))
            if found:
                total = pd.concat(found).groupby(["lang", "gram"], as_index=False)["n"].sum()
                yield pa.RecordBatch.from_pandas(total, preserve_index=False)

    texts = docs.select(F.col(text_column).cast("string").alias("text"), F.coalesce(F.col(language_column).cast("string"), F.lit("")).alias("lang"))
    signs = F.length("text") - F.length(F.translate("text", SIGNS, ""))
    return (texts.where("text IS NOT NULL").withColumn("learned", signs <= MOST_SIGNS * F.length("text")).mapInArrow(count, "lang string, gram long, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")))


def _discounts(counts: DataFrame) -> DataFrame:
    """``lang, d1, d2, d3``: what modified Kneser-Ney smoothing takes off a count of 1, 2, and 3 or more."""
    n = [F.greatest(F.count_if(F.col("n") == k), F.lit(1)) for k in (1, 2, 3, 4)]
    y = n[0] / (n[0] + 2 * n[1])
    return counts.groupBy("lang").agg(*(
        F.greatest(F.lit(0.0), F.least(F.lit(0.95 * k), k - (k + 1) * y * n[k] / n[k - 1])).alias(f"d{k}") for k in (1, 2, 3)))


def smoothed(counts: DataFrame) -> DataFrame:
    """``lang, gram, probability``: that of each counted n-gram's last character after the others.

    A shorter n-gram counts once for each character seen before it. What the discounts take from the counts after some
    characters goes to the probabilities after one character less.
    """
    levels = [counts]
    for size in range(ORDER - 1, 0, -1):
        levels.append(levels[-1].groupBy("lang", _last(size).alias("gram")).agg(F.count_if(F.col("n") > 0).alias("n")).checkpoint())
    shorter = None
    for size, level in enumerate(reversed(levels), 1):
        less = F.when(F.col("n") == 0, 0.0).when(F.col("n") == 1, F.col("d1")).when(F.col("n") == 2, F.col("d2")).otherwise(F.col("d3"))
        # At most one row for each character that can follow.
        after = Window.partitionBy("lang", F.shiftrightunsigned("gram", 16))
        # In a large corpus nothing may be taken from any count. An n-gram that has none gets half a count then, as no
        # probability may be zero.
        taken = F.sum("less").over(after)
        taken = F.when((F.col("n") == 0) & (taken == 0), 0.5).otherwise(taken)
        rows = (level.join(_discounts(level), "lang").withColumn("less", less)
                .withColumn("total", F.sum("n").over(after))
                .select("lang", "gram", F.when(F.col("total") > 0, (F.col("n") - F.col("less")) / F.col("total")).otherwise(0.0).alias("own"),
                        F.when(F.col("total") > 0, taken / F.col("total")).otherwise(1.0).alias("passed")))
        if shorter is None:
            rows = rows.withColumn("before", F.lit(1 / (1 << 16)))
        else:
            rows = rows.withColumn("short", _last(size - 1)).join(
                shorter.select("lang", F.col("gram").alias("short"), F.col("probability").alias("before")), ["lang", "short"])
        shorter = rows.select("lang", "gram", (F.col("own") + F.col("passed") * F.col("before")).alias("probability"))
    return shorter


def _last(size: int) -> Column:
    return F.col("gram").bitwiseAND(F.lit((1 << 16 * size) - 1))


def _repeated_words(words: Words) -> np.ndarray:
    """Which words stand in a run of three that occurs twice or more in their text."""
    marked = np.zeros(len(words.codes), bool)
    lengths = np.diff(words.starts)
    at, text = places(words.starts[:-1], np.maximum(lengths - 2, 0))
    runs = window_hashes(words.hashes(), 3)[at] if len(at) else np.empty(0, np.uint64)
    _, place, times = np.unique(mixed(runs + text.astype(np.uint64)), return_inverse=True, return_counts=True)
    often = at[times[place] > 1]
    for k in range(3):
        marked[often + k] = True
    return marked


def _measured(part: pa.RecordBatch, words: Words, logs: np.ndarray) -> pa.RecordBatch:
    size = pc.utf8_length(words.distinct).to_numpy(zero_copy_only=False).astype(np.int64)
    signs = pc.count_substring_regex(words.distinct, _SYMBOLS).to_numpy(zero_copy_only=False).astype(np.int64)
    n, chars = np.diff(words.starts), sums(size[words.codes], words.starts)
    lines = [[x for x in (text or "").split("\n") if x.strip(" \t\v\f\r")] for text in part.column("text").to_pylist()]
    return pa.RecordBatch.from_arrays(
        [part.column("id"), part.column("lang"), pa.array(n), pa.array(chars), pa.array(sums(signs[words.codes], words.starts)),
         pa.array([len(x) - len(set(x)) for x in lines], pa.int64()), pa.array(sums(_repeated_words(words), words.starts)),
         pa.array(-logs / np.maximum(chars + n, 1), mask=n == 0)],
        ["id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "log_perplexity"])


def score_texts(docs: DataFrame, model: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                language_column: str = "lang", *, table_rows: int = TABLE_ROWS) -> DataFrame:
    """The counts behind the rules, and the log perplexity (null without words), for every row.

    ``model`` is what ``smoothed`` gives for texts that include these. An n-gram has its highest probability in any
    language. Workers get ``table_rows`` n-grams at a time, and the texts' sums go from pass to pass.
    """
    spark = docs.sparkSession
    kind = docs.schema[id_column].dataType.simpleString()
    likeliest = model.groupBy("gram").agg(F.log(F.max("probability")).alias("log")).checkpoint()
    passes = max(1, -(-likeliest.count() // table_rows))

    def add(shared, last: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            keys, values = held(shared)
            for batch in batches:
                for part in slices(batch, "text", SLICE_BYTES):
                    words = split_words(part.column("text"))
                    grams, starts = _grams(words)
                    place, names = pd.factorize(grams)
                    found = np.searchsorted(keys[:-1], names)
                    logs = np.where(keys[found] == names, values[found], 0.0)[place]
                    total = part.column("logs").to_numpy() + sums(logs, starts)
                    if last:
                        yield _measured(part, words, total)
                    else:
                        yield pa.RecordBatch.from_arrays([*part.select(["id", "lang", "text"]).columns, pa.array(total)], ["id", "lang", "text", "logs"])
        return run

    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(language_column).cast("string"), F.lit("")).alias("lang"),
                       F.col(text_column).cast("string").alias("text"), F.lit(0.0).alias("logs"))
    for k in range(passes):
        table = likeliest.where(F.pmod(F.xxhash64("gram"), F.lit(passes)) == k).toArrow().to_pandas().sort_values("gram")
        # The last row stands for n-grams beyond the table and adds nothing.
        table = np.append(table["gram"].to_numpy(), 0), np.append(table["log"].to_numpy(), 0.0)
        if k + 1 < passes:
            rows = rows.mapInArrow(add(share(spark, table), False), f"id {kind}, lang string, text string, logs double").checkpoint()
    return rows.mapInArrow(add(share(spark, table), True), f"id {kind}, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                                                           "n_repeat_words long, log_perplexity double")


def judge_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang", *,
                least_words: int = 50, most_repeated: int = 50, below: float = BELOW, above: float = ABOVE) -> DataFrame:
    """The counts of ``score_texts`` with ``base_failed``, ``kept``, and the band ``low``-``high`` of the text's language.

    ``base_failed``: fewer than ``least_words`` words, or more than ``most_repeated`` per cent of them in repeated
    three-word runs. The band is set by the texts that pass: it reaches from ``below`` to ``above`` times the width of
    their middle half around the median, so that it cuts off outliers and not a fixed share. Words are what white space
    separates. A null or blank text has no words and fails. A null language is a language of its own.
    """
    checkpoint_root(docs.sparkSession)
    model = smoothed(count_grams(docs, text_column, language_column).checkpoint()).checkpoint()
    scored = (score_texts(docs, model, id_column, text_column, language_column)
              .withColumn("base_failed", (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words")))
              .checkpoint())
    quarters = (scored.where("NOT base_failed").groupBy("lang")
                .agg(F.percentile_approx("log_perplexity", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), 10_000).alias("q")))
    low, high = (F.greatest(F.lit(LEAST), spread * (F.col("q")[2] - F.col("q")[0])) for spread in (below, above))
    bands = quarters.select("lang", (F.col("q")[1] - low).alias("low"), (F.col("q")[1] + high).alias("high"))
    # A row for each language, of which the model holds more.
    inside = F.col("log_perplexity").between(F.col("low"), F.col("high"))
    return (scored.join(F.broadcast(bands), "lang", "left").withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(False)))
            .withColumnRenamed("id", id_column))


def drop_poor_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang") -> DataFrame:
    """The rows of ``docs`` whose text is kept."""
    failed = judge_texts(docs, id_column, text_column, language_column).where("NOT kept").select(id_column).distinct()
    return docs.join(failed, id_column, "left_anti").select(*docs.columns)
