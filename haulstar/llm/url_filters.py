"""Judging web captures by the domain lists that were in force when they were fetched.

A list is kept as dated changes: an entry is added one day and may be removed, and added again, later. The changes
become intervals in which an entry holds, and each capture is joined with the intervals of its host and parent
domains that its fetch time falls into.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_HOST = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"


def host(url: Column) -> Column:
    """The lower-case host of a URL, without a final dot; null if there is none."""
    return F.nullif(F.lower(F.rtrim(F.regexp_extract(url, _HOST, 1), F.lit("."))), F.lit(""))


def domains(name: Column) -> Column:
    """A host and all its parent domains: a.b.c, b.c, c."""
    parts = F.split(name, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(parts)), lambda k: F.array_join(F.slice(parts, k, F.size(parts)), "."))


def validity_intervals(changes: DataFrame) -> DataFrame:
    """``list_name, domain, valid_from, valid_to`` from rows of ``list_name, domain, changed_at, listed``.

    An entry holds from the change that lists it until the next change of the same entry; ``valid_to`` is null if none
    follows. Of changes at the same time, listing wins. A change with a null column says nothing and is left out.
    """
    once = (changes.where("list_name IS NOT NULL AND domain IS NOT NULL AND changed_at IS NOT NULL AND listed IS NOT NULL")
            .groupBy("list_name", F.lower("domain").alias("domain"), "changed_at").agg(F.bool_or("listed").alias("listed")))
    entry = Window.partitionBy("list_name", "domain").orderBy("changed_at")
    return (once.withColumn("valid_to", F.lead("changed_at").over(entry)).where("listed")
            .select("list_name", "domain", F.col("changed_at").alias("valid_from"), "valid_to"))


def judge_captures(captures: DataFrame, changes: DataFrame, id_column: str = "page_id", url_column: str = "url",
                   time_column: str = "fetched_at") -> DataFrame:
    """``id_column, time_column, host, blocked, lists, domains`` for every different capture.

    ``lists`` and ``domains`` are the sorted names of the lists that held the host or a parent domain at the fetch time,
    and those domains. Years part the join, so that a capture meets only the changes of its own year; a busy host's
    captures can be split over tasks. A capture without a host or a time is not blocked. Repeated rows count once.
    """
    rows = captures.select(F.col(id_column).alias("id"), F.col(time_column).alias("at"), host(F.col(url_column)).alias("host"))
    # A row for each year that captures are from, whatever today's date is.
    years = rows.where("at IS NOT NULL").select(F.year("at").alias("year")).distinct()
    held = validity_intervals(changes).join(F.broadcast(years), F.col("year").between(
        F.year("valid_from"), F.coalesce(F.year("valid_to"), F.col("year"))))
    asked = rows.where("host IS NOT NULL AND at IS NOT NULL").select(
        "id", "at", "host", F.year("at").alias("year"), F.explode(domains(F.col("host"))).alias("domain"))
    hits = (asked.join(held, ["domain", "year"])
            .where((F.col("at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("at") < F.col("valid_to"))))
            .select("id", "at", "host", "list_name", "domain"))
    none = F.lit(None).cast("string")
    return (rows.select("id", "at", "host", none.alias("list_name"), none.alias("domain")).union(hits)
            .groupBy("id", "at", "host")
            .agg(F.sort_array(F.collect_set("list_name")).alias("lists"), F.sort_array(F.collect_set("domain")).alias("domains"))
            .select(F.col("id").alias(id_column), F.col("at").alias(time_column), "host", (F.size("lists") > 0).alias("blocked"),
                    "lists", "domains"))
