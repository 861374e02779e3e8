"""Removing passages of lines that other documents have too.

Two kinds of spans are looked up in the whole corpus. The first are chunks whose borders depend only on the lines around
them: a hash rolls over the hashes of two neighbouring lines at a time, and a chunk begins where it is smaller than just
before and just after. They find short passages. The second are the shortest runs of whole lines that reach
``PASSAGE_WORDS`` words, from every line on and back from every line. Each line of a longer repeated passage is in a run
that lies within the passage, so such a passage is found whole, whatever stands around it.

Spans are matched by hash first. Of those that occur more than once, as many as cover the same lines are then compared
byte by byte with the place where they stand first, and their lines are removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulstar.session import checkpoint_root

#: The words that make lines a passage.
PASSAGE_WORDS = 50


def chunks(text: Column, passage_words: int = PASSAGE_WORDS) -> Column:
    """The chunks of a text in order: ``text``, ``start`` and ``lines``, and ``movable`` for those that can be removed if
    they are repeated.

    Joining the texts with line ends gives the whole text again.
    """
    lines = F.transform(F.split(text, "\n"), lambda x: F.struct(
        x.alias("text"), F.xxhash64(x).alias("hash"),
        (F.length(x) - F.length(F.replace(x, F.lit(" "))) >= passage_words - 1).alias("passage")))

    def opens(k: Column, all_lines: Column) -> Column:
        def rolled(at: Column) -> Column:  # null beyond the ends
            return F.when((at > 0) & (at < F.size(all_lines)), F.xxhash64(F.get(all_lines, at - 1)["hash"], F.get(all_lines, at)["hash"]))

        least = F.coalesce(rolled(k) < rolled(k - 1), F.lit(True)) & F.coalesce(rolled(k) < rolled(k + 1), F.lit(True))
        return (k == 0) | F.get(all_lines, k)["passage"] | F.get(all_lines, k - 1)["passage"] | least

    def cut(all_lines: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.size(all_lines) - 1), lambda k: opens(k, all_lines))
        return F.transform(starts, lambda start, n: F.struct(start.alias("start"), F.slice(
            all_lines, start + 1, F.coalesce(F.get(starts, n + 1), F.size(all_lines)) - start).alias("lines")))

    # A list of one element binds the lines to a name, so that they are split and hashed once.
    groups = F.flatten(F.transform(F.array(lines), cut))
    return F.transform(groups, lambda group: F.struct(
        F.array_join(F.transform(group["lines"], lambda x: x["text"]), "\n").alias("text"),
        group["start"].alias("start"), F.size(group["lines"]).alias("lines"),
        ((F.size(group["lines"]) > 1) | F.get(group["lines"], F.lit(0))["passage"]).alias("movable")))


def _runs(texts: DataFrame, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """``id, start, lines, hash``: the shortest runs of at least ``passage_words`` words on from and back from each line.

    Blank lines don't count, so passages are the same with more or fewer of them in between.
    """
    lines = (texts.withColumn("row", F.monotonically_increasing_id()).select("id", "row", F.posexplode(F.split("text", "\n")).alias("k", "line"))
             .select("id", "row", "k", F.xxhash64("line").alias("line"), F.regexp_count("line", F.lit(r"\S+")).alias("words")).where("words > 0")
             .withColumn("until", F.sum("words").over(Window.partitionBy("row").orderBy("k").rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("before", F.col("until") - F.col("words")))
    onward = Window.partitionBy("row").orderBy("before").rangeBetween(0, passage_words - 1)
    back = Window.partitionBy("row").orderBy("until").rangeBetween(1 - passage_words, 0)
    # The two kinds have their own hashes, so that a run of both kinds isn't taken for a repeated one.
    both = F.array(
        F.struct(F.col("k").alias("start"), F.max("k").over(onward).alias("last"), F.xxhash64(F.collect_list("line").over(onward)).alias("hash"),
                 (F.max("until").over(onward) - F.col("before")).alias("words")),
        F.struct(F.min("k").over(back).alias("start"), F.col("k").alias("last"), F.xxhash64(F.collect_list("line").over(back), F.lit("back")).alias("hash"),
                 (F.col("until") - F.min("before").over(back)).alias("words")))
    return (lines.select("id", both.alias("both")).select("id", F.explode("both").alias("run")).where(F.col("run.words") >= passage_words)
            .select("id", "run.start", (F.col("run.last") - F.col("run.start") + 1).alias("lines"), "run.hash"))


def spans(texts: DataFrame, **options) -> DataFrame:
    """``id, start, lines, hash`` of all chunks and runs that can be removed if they are repeated."""
    cut = (texts.select("id", F.explode(chunks(F.col("text"), **options)).alias("chunk")).where(r"chunk.movable AND chunk.text RLIKE '\\S'")
           .select("id", "chunk.start", "chunk.lines", F.xxhash64("chunk.text").alias("hash")))
    return cut.union(_runs(texts, **options))


def _cover(found: Column) -> Column:
    """As few of the spans, sorted by ``start``, as cover the same lines."""
    first = F.get(found, F.lit(0))
    none = F.struct(first["start"].alias("until"), first.alias("best"), F.slice(found, 1, 0).alias("kept"))

    def step(done: Column, x: Column) -> Column:
        late = x["start"] > done["until"]
        return F.struct(F.when(late, F.greatest(done["best"]["end"], x["start"])).otherwise(done["until"]).alias("until"),
                        F.when(x["end"] > done["best"]["end"], x).otherwise(done["best"]).alias("best"),
                        F.when(late, F.concat(done["kept"], F.array(done["best"]))).otherwise(done["kept"]).alias("kept"))

    return F.aggregate(found, none, step, lambda done: F.concat(done["kept"], F.array(done["best"])))


def _with_text(texts: DataFrame, found: DataFrame) -> DataFrame:
    """A row for each of the ``spans`` of each id, with the text of its lines that aren't blank."""
    def cut(lines: Column) -> Column:
        return F.transform("spans", lambda x: F.struct(
            x.alias("span"), F.array_join(F.filter(F.slice(lines, x["at"] + 1, x["lines"]), lambda line: line.rlike(r"\S")), "\n").alias("text")))

    return (texts.join(found, "id").select("id", F.explode(F.flatten(F.transform(F.array(F.split("text", "\n")), cut))).alias("x"))
            .select("id", "x.span.*", "x.text"))


def repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """``id, gone``: the lines, by their place from 0, whose span stands in an earlier document or earlier in the same one.

    Where a span overlaps with its own first stand, the lines of that stay.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    found = spans(texts, **options).checkpoint()
    often = (found.groupBy("hash").agg(F.count("*").alias("n"), F.min(F.struct("id", "start")).alias("first"))
             .where("n > 1").select("hash", "first"))
    start = F.when(F.col("id") == F.col("first.id"), F.greatest("start", F.col("first.start") + F.col("lines"))).otherwise(F.col("start"))
    later = (found.join(often, "hash").where(F.struct("id", "start") != F.col("first"))
             .select("id", F.struct(start.alias("start"), (F.col("start") + F.col("lines")).alias("end"), F.col("start").alias("at"),
                                    "lines", "hash", "first").alias("span"))
             .where("span.start < span.end"))
    chosen = later.groupBy("id").agg(F.sort_array(F.collect_list("span")).alias("spans")).select("id", _cover(F.col("spans")).alias("spans")).checkpoint()
    firsts = (chosen.select(F.explode("spans").alias("x")).select("x.first.id", F.struct("x.first.start", "x.lines", "x.hash").alias("x")).distinct()
              .groupBy("id").agg(F.collect_list(F.struct(F.col("x.start").alias("at"), "x.lines", "x.hash")).alias("spans")))
    same = _with_text(texts, chosen).join(_with_text(texts, firsts).select("hash", "text").distinct(), ["hash", "text"])
    return same.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list(F.sequence("start", F.col("end") - 1)))).alias("gone"))


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", removed_column: str | None = None,
                        **options) -> DataFrame:
    """``docs`` with each repeated passage left only where it stands first, by id and place.

    All rows stay, some with less text or none. ``removed_column`` adds the number of lines taken out. A null text stays
    null. A row without an id is left as it is, and rows that repeat an id are one document.
    """
    gone = repeated_lines(docs, id_column, text_column, **options).select(F.col("id").alias("__id"), F.col("gone").alias("__gone"))

    def left(lines: Column) -> Column:
        return F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("__gone")), lambda k: F.get(lines, k))

    text = F.when(F.col("__gone").isNull(), F.col(text_column)).otherwise(
        F.array_join(F.flatten(F.transform(F.array(F.split(text_column, "\n")), left)), "\n"))
    rows = docs.join(gone, F.col(id_column) == F.col("__id"), "left")
    columns = [text.alias(c) if c == text_column else F.col(c) for c in docs.columns]
    extra = [F.coalesce(F.size("__gone"), F.lit(0)).alias(removed_column)] if removed_column else []
    return rows.select(*columns, *extra)
