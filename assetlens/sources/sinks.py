"""Writers for the result tables: Parquet folders or a JDBC database.

Appends that may be retried (a replayed micro-batch) go to a folder keyed by
the batch, so the retry overwrites rather than duplicates; see
:mod:`assetlens.streaming.store`.  JDBC writes use batched inserts; a merge
into an existing database table goes through a staging table and one
set-based statement run by the database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

JDBC_BATCH_ROWS = 10_000


def write_parquet(df: DataFrame, target: str, mode: str = "append", partition_by: list[str] | None = None) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str], mode: str = "append",
               batch_rows: int = JDBC_BATCH_ROWS) -> None:
    """Write rows to a database table with batched inserts."""
    props = dict(properties)
    props.setdefault("batchsize", str(batch_rows))
    df.write.jdbc(url, table, mode=mode, properties=props)


def stage_for_merge(df: DataFrame, url: str, staging_table: str, properties: dict[str, str]) -> None:
    """Replace a staging table with ``df``; the caller's database then merges
    it into the target in one statement (update matched keys, insert others)."""
    write_jdbc(df, url, staging_table, properties, mode="overwrite")
