"""Formatting conversations as training text that can be read back exactly.

A turn is written as ``[INST:role]text</s>``. What is written is parsed again and compared with its source. Where the
two differ, because a text holds one of the marks or looks like an escape, that turn is written with escapes, and if
need be every turn, until the parser returns the source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "[INST:", "</s>"

#: Strings that trainers of chat models give a meaning. None may stand in a text as it is.
_MARKS = r"(?:\[(?=/?INST)|<(?=/?s>)|<(?=</?SYS>>))"
_TURN = r"(?s)^\[INST:((?:[^\]\\]|\\.)*)\](.*)$"


def escape(text: Column) -> Column:
    """Double each backslash, and put one after the first character of each mark."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), f"({_MARKS})", r"$1\\")


def unescape(text: Column) -> Column:
    """Undo ``escape``: take each backslash away and leave the character after it."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def parse(formatted: Column) -> Column:
    """The turns of a formatted conversation as ``role, text``; a turn that breaks the grammar has null for both."""
    def turn(written: Column) -> Column:
        text = F.regexp_extract(written, _TURN, 2)
        good = written.rlike(_TURN) & ~text.rlike(_MARKS)
        return F.struct(F.when(good, unescape(F.regexp_extract(written, _TURN, 1))).alias("role"),
                        F.when(good, unescape(text)).alias("text"))

    pieces = F.split(formatted, CLOSE)
    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def _written(role: Column, text: Column) -> Column:
    name = F.replace(escape(role), F.lit("]"), F.lit("\\]"))
    return F.concat(F.lit(OPEN), name, F.lit("]"), text, F.lit(CLOSE))


def format_chats(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role",
                 text_column: str = "text", trained_role: str = "assistant") -> DataFrame:
    """``id_column, formatted, loss_spans`` for every conversation.

    ``loss_spans`` holds the place (from 0) and length, in characters, of each text of ``trained_role``: what a model
    is trained to say. Turns follow ``turn_column``, a null first; equal ones follow role and text, and repeated rows
    stay. A null role or text is empty. Rows without an id make up one conversation.
    """
    blank = F.lit("")
    grouped = turns.groupBy(F.col(id_column).alias("id")).agg(F.sort_array(F.collect_list(F.struct(
        F.col(turn_column).alias("turn"), F.coalesce(F.col(role_column), blank).alias("role"),
        F.coalesce(F.col(text_column), blank).alias("text")))).alias("turns"))
    source = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))

    def conflicts(t: Column) -> Column:
        alone = parse(_written(t["role"], t["text"]))
        return ~(alone.eqNullSafe(F.array(F.struct(t["role"].alias("role"), t["text"].alias("text")))))

    tries = [F.transform("turns", lambda t: t["text"]),
             F.transform("turns", lambda t: F.when(conflicts(t), escape(t["text"])).otherwise(t["text"])),
             F.transform("turns", lambda t: escape(t["text"]))]

    def joined(texts: Column) -> Column:
        return F.array_join(F.zip_with("turns", texts, lambda t, text: _written(t["role"], text)), "")

    checked = [F.when(parse(joined(texts)).eqNullSafe(source), texts) for texts in tries]
    failed = F.raise_error(F.concat(F.lit("can't be read back: conversation "), F.coalesce(F.col("id").cast("string"), blank)))
    texts = F.coalesce(*checked, failed.cast("array<string>"))
    written = grouped.select("id", "turns", texts.alias("texts")).select(
        "id", F.zip_with("turns", "texts", lambda t, text: F.struct(
            _written(t["role"], text).alias("all"), (t["role"] == trained_role).alias("trained"),
            F.length(text).alias("length"))).alias("parts"))
    start = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start: int, length: int>>").alias("spans"))

    def mark(done: Column, part: Column) -> Column:
        end = done["end"] + F.length(part["all"])
        span = F.struct((end - len(CLOSE) - part["length"]).alias("start"), part["length"].alias("length"))
        return F.struct(end.alias("end"), F.when(part["trained"], F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    return written.select(F.col("id").alias(id_column), F.array_join(F.transform("parts", lambda p: p["all"]), "").alias("formatted"),
                          F.aggregate("parts", start, mark)["spans"].alias("loss_spans"))


def loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"]))), "")
