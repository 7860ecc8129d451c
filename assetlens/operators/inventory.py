"""Inventory lookups and the inventory writes a batch of scans causes.

The inventory grows with the estate, so it is never force-broadcast: joins
against it are left to the planner, with adaptive execution converting to a
broadcast when the real size allows and splitting the hot scan addresses
(skew join) when it does not.  It can only split a join whose inputs come
straight from a shuffle, so the lookup joins on the address and its hash: the
one-row-per-address aggregate is then shuffled again, small as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assetlens.schemas import INVENTORY_COLUMNS

ENRICH_COLUMNS = ["os_info", "attribution_group", "responsible_person", "is_permitted"]


def inventory_by_ip(inventory: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One inventory row per non-null ``ips``: the one with the greatest asset_id."""
    columns = columns or INVENTORY_COLUMNS
    others = [c for c in columns if c not in ("ips", "asset_id")]
    best = (
        inventory.filter(F.col("ips").isNotNull())
        .groupBy("ips")
        .agg(F.max(F.struct("asset_id", *others)).alias("_row"))
    )
    return best.select("ips", *[F.col(f"_row.{c}").alias(c) for c in ["asset_id", *others]])


def enrich_with_inventory(
    scans: DataFrame, current: DataFrame, ip_col: str = "ip", key: str = "ips"
) -> DataFrame:
    """Scans plus ``known`` and the stored rule fields as ``inv_*`` columns.

    ``current`` has at most one row per ``key`` (see :func:`inventory_by_ip`).
    The scan address is compared exactly and untrimmed.
    """
    stored = current.select(
        F.col(key).alias("_inv_key"), F.xxhash64(key).alias("_inv_hash"), *[F.col(c).alias(f"inv_{c}") for c in ENRICH_COLUMNS]
    )
    same = (F.xxhash64(ip_col) == F.col("_inv_hash")) & (F.col(ip_col) == F.col("_inv_key"))
    joined = scans.join(stored, same, "left")
    return joined.withColumn("known", F.col("_inv_key").isNotNull()).drop("_inv_key", "_inv_hash")


def split_new_and_known(enriched: DataFrame):
    """``(new, known)`` scans by the ``known`` flag of an enriched scan table."""
    return enriched.filter(~F.col("known")), enriched.filter(F.col("known"))


def latest_per_ip(scans: DataFrame, columns: list[str], ip_col: str = "ip") -> DataFrame:
    """For each address, the named columns of its scan with the greatest seq.

    ``max`` over a struct led by ``seq`` aggregates map-side first, so an
    address with a third of all scans still ships one partial row per task.
    """
    return (
        scans.groupBy(ip_col)
        .agg(F.max(F.struct("seq", *columns)).alias("_last"))
        .select(ip_col, *[F.col(f"_last.{c}").alias(c) for c in ["seq", *columns]])
    )


def insert_new_assets(new_scans: DataFrame, now_ms_text, columns: list[str]) -> DataFrame:
    """One new inventory row per unseen address, from its latest scan.

    ``asset_id``, ``ips`` and ``ip_address`` are the address, ``os_info`` and
    ``type`` (the label ids) come from the scan, ``collection_time`` is the
    clock as epoch ms text; every other column is null.
    """
    latest = latest_per_ip(new_scans, ["os_info", "label_id"])
    values = {
        "asset_id": F.col("ip"),
        "ips": F.col("ip"),
        "ip_address": F.col("ip"),
        "os_info": F.col("os_info"),
        "collection_time": now_ms_text,
        "type": F.col("label_id"),
    }
    return latest.select(
        *[(values[c] if c in values else F.lit(None).cast("string")).alias(c) for c in columns]
    )


def update_known_assets(
    inventory: DataFrame, known_scans: DataFrame, now_ms_text, columns: list[str]
) -> DataFrame:
    """Every inventory row; rows whose ``ips`` was scanned get the latest scan.

    ``ips``, ``ip_address``, ``os_info``, ``collection_time`` and ``type`` are
    overwritten on every row sharing the scanned address; all other columns
    and unscanned rows stay as they were.
    """
    latest = latest_per_ip(known_scans, ["os_info", "label_id"]).select(
        F.col("ip").alias("_ip"), F.col("os_info").alias("_os"), F.col("label_id").alias("_labels")
    )
    joined = inventory.join(latest, inventory["ips"] == F.col("_ip"), "left")
    hit = F.col("_ip").isNotNull()
    updates = {
        "ips": F.col("_ip"),
        "ip_address": F.col("_ip"),
        "os_info": F.col("_os"),
        "collection_time": now_ms_text,
        "type": F.col("_labels"),
    }
    return joined.select(
        *[
            (F.when(hit, updates[c]).otherwise(F.col(c)) if c in updates else F.col(c)).alias(c)
            for c in columns
        ]
    )


def upsert_inventory(
    inventory: DataFrame, labeled_enriched: DataFrame, now_ms_text, columns: list[str]
) -> DataFrame:
    """The next inventory version: updated old rows, then one row per new address."""
    new, known = split_new_and_known(labeled_enriched)
    return update_known_assets(inventory, known, now_ms_text, columns).unionByName(
        insert_new_assets(new, now_ms_text, columns)
    )


def finish_tasks(tasks: DataFrame, routed: DataFrame, now_text: str) -> DataFrame:
    """Tasks with an end marker get state 2 and ``finish_time = now``.

    Markers for unknown tasks add nothing; the distinct marker task ids are a
    partial aggregate, so repeated markers collapse map-side.
    """
    marked = (
        routed.filter((F.col("route") == "marker") & F.col("task_id").isNotNull())
        .select(F.col("task_id").alias("_marked"))
        .distinct()
    )
    joined = tasks.join(marked, tasks["task_id"] == F.col("_marked"), "left")
    hit = F.col("_marked").isNotNull()
    return joined.select(
        "task_id",
        "task_name",
        F.when(hit, F.lit(2)).otherwise(F.col("task_state")).cast("int").alias("task_state"),
        "create_time",
        F.when(hit, F.lit(now_text)).otherwise(F.col("finish_time")).alias("finish_time"),
    )
