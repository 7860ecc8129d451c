"""Connected components of a large graph, by alternating star operations.

Each round hangs the neighbours of a node below the smallest of them, first
the larger neighbours, then the smaller ones.  Edges never multiply, a busy
node is never gathered into one task, and each round's edges are checkpointed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assetlens.session import work_root


def components(links: DataFrame) -> DataFrame:
    """The smallest reachable id of every node that is not itself the smallest, as ``(id, component)``.

    ``links`` has the columns ``a`` and ``b``; direction, repeats, nulls and
    self-links do not matter.
    """
    work_root(links.sparkSession)
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("m")).distinct().checkpoint()
    state = None
    while True:
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("v", "m").cast("decimal(38,0)"))).first())
        if now == state or not now[0]:
            return edges.select(F.col("v").alias("id"), F.col("m").alias("component"))
        state = now
        both = edges.select(F.col("v").alias("u"), F.col("m").alias("w")).union(edges.select("m", "v"))
        least = both.groupBy("u").agg(F.least("u", F.min("w")).alias("least"))
        large = both.where("w > u").join(least, "u").select(F.col("w").alias("v"), F.col("least").alias("m"))
        large = large.union(edges.join(least.select(F.col("u").alias("v"), "least"), "v").select("v", "least")).where("v <> m").distinct()
        lowest = large.groupBy("v").agg(F.min("m").alias("least"))
        small = large.join(lowest, "v").where("m <> least").select(F.col("m").alias("v"), F.col("least").alias("m"))
        edges = small.union(lowest).distinct().checkpoint()
