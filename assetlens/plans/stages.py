"""Shared stages of the batch plans over a folder of stored tables.

Every plan reads the tables under ``base_dir`` with declared schemas and
composes operators; nothing is materialised until the caller acts on the
returned DataFrame, so Catalyst sees (and prunes, pushes down and reuses)
the whole plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlens.functions.times import epoch_ms_text
from assetlens.operators import alarms as alarm_ops
from assetlens.operators import inventory as inv_ops
from assetlens.operators import labels as label_ops
from assetlens.operators import scans as scan_ops
from assetlens.session import prepare
from assetlens.sources.tables import read_lines, read_table, table_path

# Clock of the replayed reporting period: the end of the stored data.
AS_OF = "2026-03-09 00:00:00"
THRESHOLD = alarm_ops.DEFAULT_THRESHOLD


def lines(spark: SparkSession, base_dir: str, name: str = "scan_messages") -> DataFrame:
    prepare(spark)
    return read_lines(spark, table_path(base_dir, name))


def seq_edges(spark: SparkSession, base_dir: str, name: str):
    """Arrival-order bucket edges from a stored table's ``seq`` column alone."""
    from assetlens.operators.sequences import bucket_edges

    return bucket_edges(read_table(spark, base_dir, name).select("seq"), "seq")


def arrival_edges(spark: SparkSession, base_dir: str, names: list[str]):
    """Arrival-time bucket edges (epoch micros) over several stored tables."""
    from functools import reduce

    from assetlens.operators.sequences import bucket_edges

    times = [read_table(spark, base_dir, n).select(F.unix_micros("received_at").alias("_t")) for n in names]
    return bucket_edges(reduce(lambda a, b: a.unionByName(b), times), "_t")


def routed(spark: SparkSession, base_dir: str) -> DataFrame:
    return scan_ops.route_scan_messages(lines(spark, base_dir))


def parsed(spark: SparkSession, base_dir: str, keep: list[str] | None = None) -> DataFrame:
    return scan_ops.parse_scans(routed(spark, base_dir), keep)


def dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    return label_ops.label_dictionary(
        read_table(spark, base_dir, "label_defs"), read_table(spark, base_dir, "label_keywords")
    )


def inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "asset_inventory")


def current_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    return inv_ops.inventory_by_ip(inventory(spark, base_dir), inv_ops.ENRICH_COLUMNS + ["asset_id", "ips"])


def enriched(spark: SparkSession, base_dir: str, scans: DataFrame | None = None) -> DataFrame:
    scans = scans if scans is not None else parsed(spark, base_dir)
    return inv_ops.enrich_with_inventory(scans, current_inventory(spark, base_dir))


def judged(spark: SparkSession, base_dir: str, scans: DataFrame | None = None) -> DataFrame:
    """Scans enriched with the inventory and flagged against the blacklist."""
    return alarm_ops.flag_blacklisted(
        enriched(spark, base_dir, scans), read_table(spark, base_dir, "ip_blacklist")
    )


def labeled(spark: SparkSession, base_dir: str, scans: DataFrame | None = None) -> DataFrame:
    scans = scans if scans is not None else parsed(spark, base_dir)
    return label_ops.collect_label_ids(scans, dictionary(spark, base_dir))


def now_ms_text(now: str = AS_OF):
    return epoch_ms_text(now)


