"""Landing stored history as an ordered file stream.

Backfills and recovery drills replay a stored table through the streaming
jobs.  The table is written once, range-partitioned by arrival order, so that
each file holds a contiguous part of it.  A file stream takes files by their
modification time, so the files are then stamped in the order of their parts.
A micro-batch may have many files, so that many tasks share its work; files of
one batch bear the same time.
"""

from __future__ import annotations

import math
import time

from pyspark.sql import DataFrame

#: Rows that one landed file has, at most about; larger batches get more files.
FILE_ROWS = 20_000
#: Rows that one micro-batch has, at most about; larger inputs get more batches.
BATCH_ROWS = 4_000_000


def land_in_order(df: DataFrame, folder: str, order_col: str, parts: int) -> int:
    """Write ``df`` to the new folder ``folder`` for ``parts`` micro-batches or, for large inputs, more.

    Reads the table three times, however many files there are: to count its
    rows, to find the ranges and to write them.  Returns the number of files.
    """
    rows = df.count()
    parts = max(parts, math.ceil(rows / BATCH_ROWS))
    files = parts * max(1, math.ceil(rows / parts / FILE_ROWS))
    df.repartitionByRange(files, order_col).sortWithinPartitions(order_col).write.mode("errorifexists").parquet(folder)
    return stamp_in_order(df.sparkSession, folder, parts)


def _files(spark, folder: str):
    """The file system of a folder and the part files of one write in it, by name."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, sorted((s for s in fs.listStatus(hpath) if s.getPath().getName().startswith("part-")), key=lambda s: s.getPath().getName())


def stamp_in_order(spark, folder: str, parts: int) -> int:
    """Deal the part files of one write out to ``parts`` batches, in the order of their names.

    The files of each batch get one modification time, a second after those of the batch before.
    """
    fs, files = _files(spark, folder)
    size = max(1, math.ceil(len(files) / parts))
    first = int(time.time()) - parts
    for k, file in enumerate(files):
        fs.setTimes(file.getPath(), (first + k // size) * 1000, -1)
    return len(files)


def files_per_batch(spark, folder: str) -> int:
    """How many files a stream has to take at a time to read a landed folder batch by batch."""
    times = [file.getModificationTime() for file in _files(spark, folder)[1]]
    return max(1, times.count(min(times, default=0)))
