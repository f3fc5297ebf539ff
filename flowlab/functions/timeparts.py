"""UTC calendar parts of timestamps, independent of the session time zone."""
from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_day(ts: Column) -> Column:
    """The UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86_400)).cast("int"))


def utc_truncate(ts: Column, seconds: int) -> Column:
    """The timestamp cut down to a whole multiple of ``seconds`` since the epoch (UTC-aligned)."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(seconds)) * F.lit(seconds))


def utc_hour(ts: Column) -> Column:
    return utc_truncate(ts, 3_600)
