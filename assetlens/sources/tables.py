"""Readers for the stored tables and line-oriented message sources.

Every reader declares its schema, so a scan never samples files to infer
one, and Parquet column pruning and filter pushdown apply unchanged.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlens import schemas
from assetlens.operators.common import spread
from assetlens.session import prepare
from assetlens.sources.topics import topic_lines


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table ``<base_dir>/<name>.parquet`` with its declared schema."""
    prepare(spark)
    schema = schemas.TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(base_dir, name))


def read_lines(
    spark: SparkSession,
    source: str,
    streaming: bool = False,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read a line source as ``(seq, received_at, value)``.

    ``source`` is a Parquet table (file or folder of files) of
    ``(seq, received_at, line)`` rows; with ``fmt="text"``, a folder of
    text files with one message per line (no arrival position or time is
    available then); with ``fmt="kafka"``, a topic name (see
    :func:`assetlens.sources.topics.topic_lines`), where ``options`` are those
    of the topic source.  With ``streaming=True`` the same source is read
    incrementally; files are picked up in name order, which the stream
    writers in this library keep equal to arrival order.  Lines are kept
    byte for byte: nothing is trimmed or dropped.
    """
    prepare(spark)
    if fmt == "kafka":
        reader = spark.readStream if streaming else spark.read
        return topic_lines(reader.format("kafka").options(**options or {}).option("subscribe", source).load())
    if fmt == "text":
        reader = spark.readStream if streaming else spark.read
        raw = reader.format("text").load(source)
        return raw.select(
            F.lit(None).cast("bigint").alias("seq"),
            F.lit(None).cast("timestamp").alias("received_at"),
            F.col("value"),
        )
    if streaming:
        reader = spark.readStream.schema(schemas.LINE_SOURCE)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        raw = reader.parquet(source)
    else:
        raw = spread(spark.read.schema(schemas.LINE_SOURCE).parquet(source))
    return raw.select("seq", "received_at", F.col("line").alias("value"))
