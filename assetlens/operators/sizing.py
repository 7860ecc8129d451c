"""Size checks that guard every explicit broadcast.

A side is broadcast only when a count proves it small; otherwise the caller's
join runs as an ordinary shuffle join and adaptive execution may still pick
a broadcast at run time from real sizes.  Counts are taken only on
dimension-sized inputs (ranges, dictionaries, blacklists), never on facts,
and afresh for every plan, as a dimension may have been replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def is_small(df: DataFrame, max_rows: int) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows (reads at most that many)."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``."""
    return F.broadcast(df) if is_small(df, max_rows) else df
