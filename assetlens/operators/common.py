"""Plan-shaping helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pin_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add computed columns that later filters cannot be pushed beneath.

    The optimizer pushes filters below projections by substituting the
    projected expressions, and it prunes ``from_json`` to the single field
    each copy reads, so a filter over several fields of one parsed document
    would parse it once per field.  Producing the columns from a one-row
    generator keeps each expression evaluated exactly once per input row;
    the generator itself is a map-side, per-row step.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))


def keep_whole(df: DataFrame) -> DataFrame:
    """The same rows, for a plan that uses them several times.

    Each use would otherwise lose the columns and rows that it does not need
    far below, so that no two uses read the same shuffle and all that comes
    before it, such as parsing, runs again for each.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))


def spread(df: DataFrame) -> DataFrame:
    """Spread an input that scans into far fewer partitions than there are cores.

    A small table stored as a single file would otherwise be parsed by one
    task.  Tables that keep a quarter of the cores busy are not worth the
    shuffle and are left alone.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) keep the scan as it is.
        return df
    return df.repartition(cores) if splits * 4 <= cores else df
