"""Exact quantiles per group, also where one group holds most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 60_000


def exact_quantiles(counts: DataFrame, keys: list[str], value: str, rows: str, percents: dict[str, int]) -> DataFrame:
    """Per group, the smallest values that the given percentages of its rows do not exceed.

    ``counts`` has one row per group and distinct whole-number ``value``, with
    the number of its ``rows``; null values are left out, and groups without
    any value have no row.  Keys are not null.  ``percents`` maps output columns to percentages.
    Ranks are counted inside blocks of ``BLOCK`` neighbouring values, on top of
    the totals of the blocks below, so no task gets a whole group.
    """
    parts = counts.filter(F.col(value).isNotNull()).withColumn("_block", F.floor(F.col(value) / BLOCK))
    below = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = parts.groupBy(*keys, "_block").agg(F.sum(rows).alias("_rows")).select(
        *keys, "_block",
        F.coalesce(F.sum("_rows").over(below), F.lit(0)).alias("_below"),
        F.sum("_rows").over(Window.partitionBy(*keys)).alias("_all"),
    )
    inside = Window.partitionBy(*keys, "_block").orderBy(value)
    ranked = parts.join(blocks, [*keys, "_block"]).withColumn("_rank", F.col("_below") + F.sum(rows).over(inside))
    return ranked.groupBy(*keys).agg(
        *[F.min(F.when(F.col("_rank") * 100 >= F.col("_all") * p, F.col(value))).alias(name) for name, p in percents.items()]
    )
