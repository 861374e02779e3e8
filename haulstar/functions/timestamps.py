"""Repairing raw time text.

The operational systems write times as text in several layouts, with junk
values and a ``1970-01-01 00:00:00`` placeholder for "unknown". The rule here
is strict and per value: after trimming, only ISO dates and ISO date-times
(space or ``T`` separator, up to six fraction digits) that name a real
calendar time parse; everything else, and the 1970 placeholder, is NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layouts: yyyy-MM-dd, optionally followed by [ T]HH:mm:ss[.f{1,6}].
ISO_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?\z"
# The value the source systems write when a time is unknown.
EPOCH_PLACEHOLDER = dt.datetime(1970, 1, 1, 0, 0, 0)


def _ntz(moment: dt.datetime) -> Column:
    # Built from text, so the literal does not depend on the session or machine time zone.
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def parse_time_text(text: Column, placeholder: dt.datetime | None = EPOCH_PLACEHOLDER) -> Column:
    """Parse raw time text to ``timestamp_ntz`` (NULL when it does not parse).

    The layout check comes first, so the lenient forms a plain cast would
    accept (single-digit fields, a bare year, zones) stay NULL; the cast then
    rejects impossible dates and times such as February 30 or hour 24.
    """
    trimmed = F.trim(text)
    parsed = F.when(trimmed.rlike(ISO_TIME_PATTERN),
                    F.regexp_replace(trimmed, "T", " ").try_cast("timestamp_ntz"))
    if placeholder is None:
        return parsed
    return F.when(parsed != _ntz(placeholder), parsed)


def parse_epoch_seconds(seconds: Column, placeholder: dt.datetime | None = EPOCH_PLACEHOLDER) -> Column:
    """Read a numeric column as seconds since the epoch, as ``timestamp_ntz``.

    Values outside the years 1 to 9999 are NULL, and so is the placeholder
    (0 seconds).
    """
    in_range = seconds.between(-62_135_596_800, 253_402_300_799)
    micros = F.when(in_range, (seconds * 1_000_000).cast("long"))
    parsed = F.timestamp_add("MICROSECOND", micros, _ntz(dt.datetime(1970, 1, 1)))
    if placeholder is None:
        return parsed
    return F.when(parsed != _ntz(placeholder), parsed)


def minutes_between(start: Column, end: Column) -> Column:
    """Signed, fractional minutes from ``start`` to ``end`` (microsecond exact)."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(60_000_000.0)
