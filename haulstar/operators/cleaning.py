"""Reusable cleaning steps: each takes a DataFrame and returns a new one.

All steps are narrow (no shuffle) and tolerate absent columns where the
step says so, so they can be chained with ``DataFrame.transform`` over any
table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from haulstar.functions.text import categorize
from haulstar.functions.timestamps import parse_epoch_seconds, parse_time_text

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
            T.DecimalType)


def standardize_timestamps(df: DataFrame, time_columns: Sequence[str]) -> DataFrame:
    """Parse each time column to ``timestamp_ntz``; bad values become NULL.

    Text is parsed by the strict ISO rule, numbers are read as epoch seconds,
    and the 1970 placeholder becomes NULL. Absent columns are skipped.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    parsed: dict[str, Column] = {}
    for name in time_columns:
        if name not in types:
            continue
        dtype = types[name]
        if isinstance(dtype, _NUMERIC):
            parsed[name] = parse_epoch_seconds(F.col(name))
        elif isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
            parsed[name] = parse_time_text(F.col(name).cast("timestamp_ntz").cast("string"))
        else:
            parsed[name] = parse_time_text(F.col(name))
    return df.withColumns(parsed) if parsed else df


def flag_missing(df: DataFrame, target_column: str,
                 flag_name: str = "is_telematics_drop") -> DataFrame:
    """Add ``flag_name``: true where ``target_column`` is NULL; rows are kept.

    An absent target column gives an all-false flag.
    """
    if target_column in df.columns:
        return df.withColumn(flag_name, F.col(target_column).isNull())
    return df.withColumn(flag_name, F.lit(False))


def flag_structural_missing(df: DataFrame, target_column: str, flag_name: str) -> DataFrame:
    """Add ``flag_name``: true where a NULL or empty value carries meaning
    (for example, no termination date means still employed).

    An absent column adds no flag.
    """
    if target_column not in df.columns:
        return df
    value = F.col(target_column)
    return df.withColumn(flag_name, value.isNull() | (value.cast("string") == ""))


def fill_missing_ids(df: DataFrame, placeholders: Mapping[str, str]) -> DataFrame:
    """Replace NULL or empty IDs with a placeholder member per column.

    Other values, including IDs with no master row, are kept as written.
    Absent columns are skipped.
    """
    filled = {c: F.when(F.col(c).isNull() | (F.col(c) == ""), F.lit(label)).otherwise(F.col(c))
              for c, label in placeholders.items() if c in df.columns}
    return df.withColumns(filled) if filled else df


def cast_columns(df: DataFrame, type_mapping: Mapping[str, str]) -> DataFrame:
    """Cast columns by mapping; a value that does not convert becomes NULL.

    Each value is cast on its own, so one bad value never blocks the column.
    Absent columns are skipped.
    """
    cast = {c: F.col(c).try_cast(t) for c, t in type_mapping.items() if c in df.columns}
    return df.withColumns(cast) if cast else df


def add_text_category(df: DataFrame, text_column: str, category_column: str,
                      context: str) -> DataFrame:
    """Add the category of a free-text column (``safety`` or ``maintenance`` rules).

    An absent or non-text column gives ``Uncategorized`` on every row.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    if not isinstance(types.get(text_column), T.StringType):
        return df.withColumn(category_column, F.lit("Uncategorized"))
    return df.withColumn(category_column, categorize(F.col(text_column), context))


def split_quarantine(df: DataFrame, reject_when: Column) -> tuple[DataFrame, DataFrame]:
    """Split rows into (clean, rejected) by a predicate.

    A predicate that is NULL keeps the row clean, so the two parts always
    add up to the input.
    """
    bad = F.coalesce(reject_when, F.lit(False))
    return df.filter(~bad), df.filter(bad)
