"""From raw documents to packed training sequences, stage by stage.

``run(spark, folder)`` takes the tables ``documents`` and ``benchmark`` of a folder. Each stage works on what the one
before has written, so a failed run can go on from the last stage that ended, if it is given the same ``work`` folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulstar.llm import decontamination, line_dedup, near_duplicates, quality, queries
from haulstar.session import checkpoint_root
from haulstar.sources.tables import file_status


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.drop_poor_texts(docs)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take passages out of documents that an earlier document has too; ``n_chars`` follows the text."""
    left = line_dedup.drop_repeated_lines(docs)
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the benchmarks."""
    return decontamination.drop_leaks(docs, spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give each document's token ids their place in a training sequence."""
    return queries.pack_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good_texts),
    ("line dedup", remove_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """All stages over the folder's documents.

    Each result is written below ``work``, by default a new folder in the shared checkpoint folder. Stages that have ended
    there are not run again.
    """
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    base = (work or f"{checkpoint_root(spark).rstrip('/')}/haulstar/corpus/{uuid.uuid4().hex}").rstrip("/")
    for k, (_, stage) in enumerate(STAGES):
        if file_status(spark, f"{base}/{k}/_SUCCESS") is None:
            stage(spark, docs, folder).write.mode("overwrite").parquet(f"{base}/{k}")
        docs = spark.read.parquet(f"{base}/{k}")
    return docs
