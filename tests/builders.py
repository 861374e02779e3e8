"""Small raw-shaped tables built row by row for tests (values are made up for the tests)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulstar.sources.schemas import SOURCE_SCHEMAS


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A raw table with every declared column; columns a row leaves out are NULL."""
    schema = SOURCE_SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)
