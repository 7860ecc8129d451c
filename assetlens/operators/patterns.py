"""Per-user message patterns bounded by a time limit.

Both patterns only ever relate events less than ``within`` apart, so the
ordered work runs per (user, time block): blocks are at least ``within``
long and each also holds the first ``within`` of the next block (see
:func:`assetlens.operators.sequences.time_blocks_with_lookahead`).  A very
active user is thus spread over many window partitions, and matches found
from a block's own rows are exactly those of a window over the user's whole
history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assetlens.operators.sequences import time_blocks_with_lookahead

BANNED_WORD = "TMD"
BLOCK_MS = 60_000


def detect_repeats(
    events: DataFrame,
    key: str = "user_id",
    word: str = BANNED_WORD,
    times: int = 3,
    within_ms: int = 5000,
    block_ms: int = BLOCK_MS,
) -> DataFrame:
    """Every ``times`` consecutive qualifying events of a key spanning less
    than ``within_ms``; qualifying means the message contains ``word``
    (case-sensitive).  Matches may overlap.

    Returns ``(key, first_seq, mid_seq, last_seq, first_ms, last_ms)`` for
    ``times == 3``; for other counts ``mid_seq`` is the second event.
    """
    hits = events.filter(F.col("message").contains(word)).select(key, "seq", "event_ms")
    blocked = time_blocks_with_lookahead(hits, "event_ms", within_ms, block_ms)
    order = Window.partitionBy(key, "_block").orderBy("event_ms", "seq")
    last = times - 1
    found = (
        blocked.withColumn("_mid_seq", F.lead("seq", 1).over(order) if times > 1 else F.col("seq"))
        .withColumn("_last_seq", F.lead("seq", last).over(order))
        .withColumn("_last_ms", F.lead("event_ms", last).over(order))
        .filter(
            F.col("_home")
            & F.col("_last_seq").isNotNull()
            & (F.col("_last_ms") - F.col("event_ms") < F.lit(within_ms))
        )
    )
    return found.select(
        key,
        F.col("seq").alias("first_seq"),
        F.col("_mid_seq").alias("mid_seq"),
        F.col("_last_seq").alias("last_seq"),
        F.col("event_ms").alias("first_ms"),
        F.col("_last_ms").alias("last_ms"),
    )


def detect_changes(
    events: DataFrame, key: str = "user_id", within_ms: int = 2000, block_ms: int = BLOCK_MS
) -> DataFrame:
    """Adjacent events of a key whose messages differ (null-safe) and whose
    times are less than ``within_ms`` apart:
    ``(key, first_seq, last_seq, first_ms, last_ms)``."""
    rows = events.select(key, "seq", "event_ms", "message")
    blocked = time_blocks_with_lookahead(rows, "event_ms", within_ms, block_ms)
    order = Window.partitionBy(key, "_block").orderBy("event_ms", "seq")
    found = (
        blocked.withColumn("_next_seq", F.lead("seq").over(order))
        .withColumn("_next_ms", F.lead("event_ms").over(order))
        .withColumn("_next_msg", F.lead("message").over(order))
        .filter(
            F.col("_home")
            & F.col("_next_seq").isNotNull()
            & (F.col("_next_ms") - F.col("event_ms") < F.lit(within_ms))
            & ~F.col("message").eqNullSafe(F.col("_next_msg"))
        )
    )
    return found.select(
        key,
        F.col("seq").alias("first_seq"),
        F.col("_next_seq").alias("last_seq"),
        F.col("event_ms").alias("first_ms"),
        F.col("_next_ms").alias("last_ms"),
    )
