"""Reading and writing the warehouse's tables.

Sources are read with their declared schema and rejected when the stored
columns differ, so a renamed or retyped column fails the run instead of
silently shifting values. Outputs are written with ``overwrite``, so a rerun
after a stop replaces partial output rather than adding to it.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from haulstar.sources.schemas import SOURCE_SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table's columns differ from the declared schema."""


def file_status(spark: SparkSession, path: str):
    """What the file system that owns ``path`` says about it, or None if nothing is there.

    The driver's own disk isn't asked: a path without a scheme belongs to the cluster's default file system.
    """
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    system = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return system.getFileStatus(target) if system.exists(target) else None


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders right below ``path``, such as a stored table's partitions."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [entry.getPath().getName() for entry in system.listStatus(target) if entry.isDirectory()]


def table_path(spark: SparkSession, folder: str, name: str) -> str:
    """Path of table ``name`` in ``folder``: ``<name>.parquet``, ``<name>.csv`` or ``<name>``, a file or a folder."""
    base = f"{folder.rstrip('/')}/{name}"
    for candidate in (f"{base}.parquet", f"{base}.csv"):
        if file_status(spark, candidate) is not None:
            return candidate
    return base


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The stored table at ``path``, or no rows if nothing has been written there yet. Any other failure is raised."""
    if file_status(spark, path) is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _same_shape(actual: T.StructType, declared: T.StructType) -> bool:
    return [(f.name, f.dataType) for f in actual.fields] == [
        (f.name, f.dataType) for f in declared.fields]


def stored_schema(spark: SparkSession, path: str) -> T.StructType:
    """Columns of a stored Parquet table, from the footers of all of its files.

    Files that disagree on a column's type make the read fail. A column that only some have shows up as an extra one.
    """
    return spark.read.option("mergeSchema", True).parquet(path).schema


def read_source(spark: SparkSession, folder: str, name: str,
                schema: T.StructType | None = None) -> DataFrame:
    """Read one Parquet source table and check it against its declared schema.

    Only the file footer is read for the check; the scan itself uses the
    declared schema and stays lazy, so filters and column pruning still reach
    the Parquet reader.
    """
    declared = schema if schema is not None else SOURCE_SCHEMAS[name]
    path = table_path(spark, folder, name)
    if path.endswith(".csv"):
        return read_csv_source(spark, path, declared)
    stored = stored_schema(spark, path)
    if not _same_shape(stored, declared):
        raise SchemaMismatch(
            f"{name}: stored columns {stored.simpleString()} differ from "
            f"declared {declared.simpleString()}")
    return spark.read.schema(declared).parquet(path)


def read_csv_source(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV source with a header, checking the header against ``schema``.

    ``enforceSchema=False`` makes Spark compare the header with the declared
    names instead of applying the schema by position. Bad values fail the read
    (``FAILFAST``) rather than turning into silent NULLs.
    """
    return (spark.read.option("header", True).option("enforceSchema", False)
            .option("mode", "FAILFAST").schema(schema).csv(path))


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None, fmt: str = "parquet", compression: str | None = None) -> None:
    """Store a table; ``overwrite`` replaces earlier output as one unit.

    ``fmt="csv"`` writes a header line, as the operational system's exports have.
    Without ``compression``, the session's setting holds.
    """
    writer = df.write.mode(mode).format(fmt)
    if compression:
        writer = writer.option("compression", compression)
    if fmt == "csv":
        writer = writer.option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_tables(tables: dict[str, DataFrame], mode: str = "overwrite",
                 concurrency: int = 4) -> None:
    """Store several independent tables, submitting up to ``concurrency``
    Spark jobs at once so small tables do not wait on each other."""
    if concurrency <= 1 or len(tables) <= 1:
        for path, df in tables.items():
            write_table(df, path, mode)
        return
    with ThreadPoolExecutor(max_workers=concurrency) as pool:
        for done in [pool.submit(write_table, df, path, mode) for path, df in tables.items()]:
            done.result()


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite",
               properties: dict[str, str] | None = None, batch_size: int = 10000) -> None:
    """Load a table into a relational database over JDBC, in parallel batches."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.jdbc(url, table, mode=mode, properties=props)


class Sources:
    """Lazy access to the raw source tables of one folder.

    ``Sources(spark, folder).trips`` reads and checks ``trips`` on first use
    and returns the same DataFrame afterwards.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_source(self.spark, self.folder, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCE_SCHEMAS:
            return self.table(name)
        raise AttributeError(name)
