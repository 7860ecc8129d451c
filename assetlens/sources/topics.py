"""Messages of a partitioned topic as one ordered line source.

A topic keeps the order of its messages within each partition only.  Their
timestamps relate the partitions, but may step back within one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlens.operators.sequences import number_rows, running_max_within

#: More partitions than a topic has.
MOST_PARTITIONS = 1 << 14


def topic_options(servers: str, group: str | None = None, starting_offsets: str = "earliest") -> dict[str, str]:
    """Options of the topic source.  A restarted stream goes on after the offsets in its checkpoint."""
    options = {"kafka.bootstrap.servers": servers, "startingOffsets": starting_offsets}
    return options | ({"kafka.group.id": group} if group else {})


def read_topic(spark: SparkSession, servers: str, topic: str, group: str | None = None,
               starting_offsets: str = "earliest", streaming: bool = False) -> DataFrame:
    """The messages of a topic as lines ``(seq, received_at, value)``."""
    from assetlens.sources.tables import read_lines

    return read_lines(spark, topic, streaming, "kafka", options=topic_options(servers, group, starting_offsets))


def topic_lines(records: DataFrame) -> DataFrame:
    """Topic records ``(partition, offset, timestamp, value)`` as lines.

    ``seq`` is unique over all partitions and grows within each; across
    partitions, order lines by ``received_at``.
    """
    return records.select(
        (F.col("offset") * MOST_PARTITIONS + F.col("partition")).alias("seq"),
        F.col("timestamp").alias("received_at"),
        F.col("value").cast("string").alias("value"),
    )


def in_arrival_order(records: DataFrame) -> DataFrame:
    """Add ``position``: one order of arrival over all partitions, from 0.

    ``records`` has ``partition``, ``offset``, ``timestamp_ms`` and others.  A
    record counts as no earlier than those before it in its partition; ties go
    by partition, then offset.  However the records are read, the order is the same.
    """
    timed = running_max_within(records, ["partition"], ["offset"], "timestamp_ms", "_time", time_col="offset")
    return number_rows(timed, ["_time", "partition", "offset"], "position").drop("_time")
