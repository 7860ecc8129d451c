"""Reading the corpus tables: ``documents``, ``labels``, ``benchmark``, ``pages`` and ``conversations``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlens.session import prepare


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table, ``<folder>/<name>.parquet``; the folder may be in any store that Spark reads."""
    prepare(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def row_hash(df: DataFrame, columns: list[str]) -> Column:
    """A hash of some columns of a row; maps, which have no hash, count as JSON."""
    kinds = {f.name: f.dataType.simpleString() for f in df.schema}
    return F.xxhash64(*(F.to_json(F.struct(c)) if "map<" in kinds[c] else F.col(c) for c in columns))
