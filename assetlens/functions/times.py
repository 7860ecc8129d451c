"""Scan time parsing and day partitions (UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCAN_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
DAY_FORMAT = "yyyyMMdd"


def parse_scan_time(text: Column, pattern: str = SCAN_TIME_FORMAT) -> Column:
    """Strict parse of scan time text; anything else is null, never the clock."""
    return F.try_to_timestamp(text, F.lit(pattern))


def day_of(ts: Column) -> Column:
    return F.date_format(ts, DAY_FORMAT)


def days_back(ts: Column, days: int) -> Column:
    """The calendar day ``days`` before ``ts`` as ``yyyyMMdd``."""
    return F.date_format(F.date_sub(F.to_date(ts), days), DAY_FORMAT)


def epoch_ms_text(ts_text: str) -> Column:
    """A fixed clock value (``yyyy-MM-dd HH:mm:ss`` UTC) as epoch ms text."""
    return F.unix_millis(F.to_timestamp(F.lit(ts_text), SCAN_TIME_FORMAT)).cast("string")


#: Epoch milliseconds beyond these have no timestamp.
_MOST_MS = 9_223_372_036_854_775


def timestamp_of(ms: Column) -> Column:
    """The timestamp of epoch milliseconds, null where it would be out of range."""
    return F.when(ms.between(-_MOST_MS, _MOST_MS), F.timestamp_millis(ms))
