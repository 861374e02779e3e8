"""Loading tables into a schema of the catalog, where later models read them by name."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame

from haulstar.session import checkpoint_root

#: What to do if the table is already there.
REPLACE, APPEND, FAIL = "replace", "append", "fail"


class TableExists(ValueError):
    """A table that was to be created is already there."""


def load_table(df: DataFrame, name: str, schema: str = "staging", if_exists: str = REPLACE, *, bucket_by: Sequence[str] = (),
               buckets: int = 16) -> None:
    """Store ``df`` as ``schema.name``; the schema and a missing table are created.

    ``replace`` leaves only the new rows and columns. They are complete before the old table goes, so a load that fails
    changes nothing, and rows may come from the table that they replace. ``append`` adds rows to a table with the same
    columns. ``fail`` raises ``TableExists``.

    Rows of a table with ``bucket_by`` lie together by these columns: tables that are bucketed alike join on them
    without a shuffle. An appended table keeps the buckets that it has. Files are kept below the shared checkpoint
    folder; those of a replaced table stay until the folder is cleared.
    """
    spark = df.sparkSession
    if if_exists not in (REPLACE, APPEND, FAIL):
        raise ValueError(f"if_exists is {if_exists!r}, not {REPLACE!r}, {APPEND!r} or {FAIL!r}")
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}`")
    target = f"`{schema}`.`{name}`"
    there = spark.catalog.tableExists(target)
    if there and if_exists == FAIL:
        raise TableExists(f"{schema}.{name} is already there")
    if there and if_exists == APPEND:
        columns = spark.table(target).columns
        if sorted(columns) != sorted(df.columns):
            raise ValueError(f"{schema}.{name} has the columns {columns}, the new rows have {df.columns}")
        df.select(*columns).write.insertInto(target)
        return
    run = uuid.uuid4().hex
    writer = (df.repartition(buckets, *bucket_by) if bucket_by else df).write.format("parquet")
    if bucket_by:
        writer = writer.bucketBy(buckets, *bucket_by).sortBy(*bucket_by)
    fresh = f"`{schema}`.`{name}_{run}`"
    writer.option("path", f"{checkpoint_root(spark).rstrip('/')}/haulstar/catalog/{schema}/{name}/{run}").saveAsTable(fresh)
    if there:
        spark.sql(f"DROP TABLE {target}")
    spark.sql(f"ALTER TABLE {fresh} RENAME TO {target}")
