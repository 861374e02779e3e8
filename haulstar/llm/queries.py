"""The corpus operators applied to a folder of tables, one Parquet table each: ``documents``, ``benchmark``, ...

Each function takes ``(spark, folder)`` and returns its whole result, with digests in place of long texts and token ids.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulstar.llm import decontamination, language_id, licenses, line_dedup, near_duplicates, packing, quality, repeated_bytes, token_alignment, token_files
from haulstar.llm.tokens import Encoder
from haulstar.session import checkpoint_root

#: The id that ends a document, and the length of a training sequence.
END, CAPACITY = 2, 1024


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _encoder() -> Encoder:
    """The byte-level tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or quoted in each document."""
    found = licenses.scan_licenses(_table(spark, folder, "documents"))
    base = F.transform("phrases", lambda x: x["label"])
    at = F.transform("phrases", lambda x: x["first_word"])

    def names(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(at).alias("first_word"),
        F.array_max(at).alias("last_word"), names(base).alias("base_labels"),
        names(F.concat(base, F.transform("spans", lambda x: x["label"]))).alias("labels"),
        F.greatest(F.when(F.size("phrases") > 0, 1.0).otherwise(0.0), F.coalesce(F.array_max(F.transform("spans", lambda x: x["covered"])), F.lit(0.0)))
        .alias("score"), "spans")


def repeated_lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the passages of lines that stand in an earlier one."""
    return (line_dedup.drop_repeated_lines(_table(spark, folder, "documents"), removed_column="n_removed")
            .select("doc_id", "n_removed", "text"))


def token_file(spark: SparkSession, folder: str) -> DataFrame:
    """A token file of all documents, read back: where each begins, its length and a checksum of its ids."""
    path = f"{checkpoint_root(spark).rstrip('/')}/haulstar/token-files/{uuid.uuid4().hex}"
    token_files.write_token_file(_table(spark, folder, "documents"), path, _encoder(), END)
    return (token_files.read_token_file(spark, path)
            .select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The counts and the verdict of the quality rules for each document."""
    return quality.judge_texts(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "log_perplexity", "low", "high")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, with its place and similarity."""
    return decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near duplicates by shingles of four words, and whether it is the one to keep."""
    return near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"), width=4, percent=80)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, as learned from the labels of three quarters of the documents."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language_id.train(docs.where(~held_out))
    return language_id.name_languages(docs.withColumn("held_out", held_out), model, ["doc_id", "held_out"])


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece tokenizer correspond in each document."""
    files = os.environ["TOKENIZER_DIR"]
    return token_alignment.align_tokenizers(
        _table(spark, folder, "documents"), token_alignment.ByteLevelTokens(os.path.join(files, "byte_bpe_50k.json")),
        token_alignment.PieceTokens(os.path.join(files, "piece_bpe_32k.model")))


def repeated_bytes_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands elsewhere too, and a digest of what is left."""
    left = repeated_bytes.remove_repeated_bytes(_table(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's pieces in training sequences, with a checksum of each piece's ids."""
    return pack_documents(_table(spark, folder, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    pieces = packing.cut_documents(docs, _encoder(), END, CAPACITY)
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32")), "length", CAPACITY)
