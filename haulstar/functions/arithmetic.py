"""NULL-aware arithmetic of the dashboard measures.

Measures follow the blank rules of BI tools: a ratio with nothing to divide
by is 0 rather than an error, and a difference with one blank side treats it
as 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def div0(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator``; NULL when the numerator is NULL, 0 when the
    denominator is 0 or NULL."""
    return F.when(numerator.isNotNull(),
                  F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0)))


def plus0(a: Column, b: Column) -> Column:
    """``a + b`` with one NULL side read as 0; NULL when both are NULL."""
    return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(
        F.coalesce(a, F.lit(0.0)) + F.coalesce(b, F.lit(0.0)))


def minus0(a: Column, b: Column) -> Column:
    """``a - b`` with one NULL side read as 0; NULL when both are NULL."""
    return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(
        F.coalesce(a, F.lit(0.0)) - F.coalesce(b, F.lit(0.0)))


def change_ratio(current: Column, prior: Column) -> Column:
    """Relative change ``(current - prior) / prior`` with the blank rules:
    NULL when both are NULL, 0 when the prior value is NULL or 0."""
    diff = minus0(current, prior)
    return F.when(diff.isNotNull(), F.coalesce(F.try_divide(diff, prior), F.lit(0.0)))


def share(part: Column, whole: Column) -> Column:
    """``part / whole`` as a double, NULL when ``whole`` is 0 or NULL."""
    return F.try_divide(part.cast("double"), whole.cast("double"))


def flag01(condition: Column) -> Column:
    """A boolean as a 0/1 small integer (NULL stays NULL)."""
    return condition.cast("smallint")
