"""Batch plans over the change log and the name lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlens import schemas
from assetlens.operators import changes as change_ops
from assetlens.operators import inventory as inv_ops
from assetlens.operators import names as name_ops
from assetlens.plans import stages
from assetlens.schemas import INVENTORY_COLUMNS, INVENTORY_RULE_COLUMNS

ASSET_DB, ASSET_TABLE = "assetdb", "assets_base"
USER_DB, USER_TABLE = "test", "user"
APPLY_COLUMNS = [
    "ips", "asset_id", "ip_address", "os_info", "attribution_group", "responsible_person",
    "is_permitted", "collection_time", "type",
]


def envelopes(spark: SparkSession, base_dir: str) -> DataFrame:
    return change_ops.parse_envelopes(stages.lines(spark, base_dir, "change_log"))


def asset_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return change_ops.type_changes(envelopes(spark, base_dir), schemas.INVENTORY, ASSET_DB, ASSET_TABLE)


def user_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return change_ops.type_changes(envelopes(spark, base_dir), schemas.USER_ROW, USER_DB, USER_TABLE)


def read_changelog(spark: SparkSession, base_dir: str, database: str = ASSET_DB, table: str = ASSET_TABLE) -> DataFrame:
    """One source table's envelopes, images as JSON text."""
    return change_ops.read_changelog(envelopes(spark, base_dir), database, table)


def normalize_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return change_ops.normalize_changes(envelopes(spark, base_dir))


def type_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Asset changes with images bound to the 35-column inventory row."""
    typed = asset_changes(spark, base_dir)
    return typed.select(
        "seq",
        "op",
        F.col("before.ips").alias("before_ips"),
        F.col("after.ips").alias("after_ips"),
        F.col("before.os_info").alias("before_os_info"),
        F.col("after.os_info").alias("after_os_info"),
        F.col("after.asset_id").alias("after_asset_id"),
    )


def change_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    return change_ops.change_rejects(envelopes(spark, base_dir))


def snapshot_by_ip(spark: SparkSession, base_dir: str, columns: list[str] = INVENTORY_COLUMNS) -> DataFrame:
    return inv_ops.inventory_by_ip(stages.inventory(spark, base_dir), columns)


def apply_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current inventory: the stored snapshot with every asset change folded in."""
    return change_ops.apply_changes(
        asset_changes(spark, base_dir), "ips", APPLY_COLUMNS, snapshot_by_ip(spark, base_dir, APPLY_COLUMNS)
    ).select(*APPLY_COLUMNS)


def current_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """The user table folded from its changelog, keyed by name."""
    return change_ops.apply_changes(user_changes(spark, base_dir), "name", ["id", "name"]).select("name", "id")


def scans_as_of(spark: SparkSession, base_dir: str, scans: DataFrame) -> DataFrame:
    """Scans (with ``received_at``) plus the inventory state at their arrival,
    as ``known`` and ``inv_*`` columns."""
    state_cols = [c for c in INVENTORY_RULE_COLUMNS]
    seen = change_ops.state_as_of(
        scans, "ip", asset_changes(spark, base_dir), "ips", state_cols, snapshot_by_ip(spark, base_dir, state_cols),
        edges=stages.arrival_edges(spark, base_dir, ["scan_messages", "change_log"]),
    )
    live = F.coalesce(F.col("_state.live"), F.lit(False))
    out = seen.withColumn("known", live)
    for c in inv_ops.ENRICH_COLUMNS:
        out = out.withColumn(f"inv_{c}", F.when(live, F.col(f"_state.image.{c}")))
    return out.drop("_state")


def enrich_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each scan looked up in the inventory exactly as it stood at arrival."""
    scans = stages.parsed(spark, base_dir, keep=["seq", "received_at"]).select("seq", "received_at", "ip")
    return scans_as_of(spark, base_dir, scans).select(
        "seq", "ip", "known", "inv_os_info", "inv_attribution_group", "inv_responsible_person",
        "inv_is_permitted",
    )


def name_records(spark: SparkSession, base_dir: str):
    return name_ops.parse_with_dead_letters(stages.lines(spark, base_dir, "name_lines"), keep=["seq", "received_at"])


def parse_with_dead_letters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed ``(seq, name, value)`` records of the name lines."""
    return name_records(spark, base_dir)[0].select("seq", "name", "value")


def dead_letters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Name lines that fail to parse, verbatim."""
    return name_records(spark, base_dir)[1].select("seq", "line")


def filter_known_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Name records whose name exists in the user table as of their arrival."""
    records, _ = name_records(spark, base_dir)
    edges = stages.arrival_edges(spark, base_dir, ["name_lines", "change_log"])
    return name_ops.filter_known_users(records, user_changes(spark, base_dir), edges=edges)


# Reference SQL (DuckDB dialect) for the name parsing plans.
_NAME_FIELDS_SQL = r"""
WITH fields AS (
    SELECT seq, line,
           string_split(regexp_replace(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ',+$', ''), ',') AS f
    FROM name_lines
),
parsed AS (
    SELECT seq, line, len(f) AS n,
           regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name,
           regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS v
    FROM fields
),
records AS (
    SELECT seq, name, TRY_CAST(v AS INTEGER) AS value FROM parsed
    WHERE n >= 2 AND regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS INTEGER) IS NOT NULL
)"""

PARSE_WITH_DEAD_LETTERS_SQL = _NAME_FIELDS_SQL + "\nSELECT seq, name, value FROM records\n"

DEAD_LETTERS_SQL = _NAME_FIELDS_SQL + "\nSELECT seq, line FROM name_lines WHERE seq NOT IN (SELECT seq FROM records)\n"
