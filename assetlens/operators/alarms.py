"""The five alarm rules and the alarm table rows.

All rules are column predicates over an enriched scan table, evaluated in
one projection: each scan yields an array of the alarms it raises, which is
exploded, so a scan produces zero to five rows without any join or shuffle
beyond the inventory and blacklist lookups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assetlens.operators.sizing import broadcast_if_small

OPEN_PORT = "ABNORMAL_OPEN_PORT"
ASSET_CHANGE = "ABNORMAL_ASSET_CHANGE"
NO_GROUP = "ABNORMAL_ASSET_NO_GROUP"
UNKNOWN = "ABNORMAL_ASSET_UNKNOWN"
# The blacklist alarm keeps its historical spelling.
PROCESS = "ABNORMAL_PROESS"
ALARM_KINDS = [OPEN_PORT, ASSET_CHANGE, NO_GROUP, UNKNOWN, PROCESS]

# Alarm table constants: kind -> (event_type id, event_description).
ALARM_TABLE_KINDS = {
    OPEN_PORT: ("caeb35e1f83740cdae23256c43993ce3", "开放了超过阈值数量的端口/服务"),
    ASSET_CHANGE: ("4e9c17e2ce384e62b6c9513363734c03", "疑似资产被替换"),
    NO_GROUP: ("20f75493ed6545599b6243e05acb8e64", "资产未配置所属单位、责任人"),
    UNKNOWN: ("0340328f7c3349298f723391676d0b04", "未在纳管范围内却已经在线联网的资产"),
    PROCESS: ("8e498d7349094e49a245c33ca1139471", "由后门、木马、病毒等恶意程序引起的端口进程异常变化"),
}
ALARM_TITLE = "异常资产"
ALARM_LEVEL = "III"
ALARM_COUNT = "1"
PERMITTED = "_PERMITTED"
DEFAULT_THRESHOLD = 1

MAX_BROADCAST_BLACKLIST = 1_000_000


def flag_blacklisted(scans: DataFrame, blacklist: DataFrame, ip_col: str = "ip") -> DataFrame:
    """Add ``blacklisted``: the untrimmed address equals an entry exactly."""
    entries = broadcast_if_small(
        blacklist.select(F.col("ip").alias("_bl_ip")).distinct(), MAX_BROADCAST_BLACKLIST
    )
    joined = scans.join(entries, F.col(ip_col) == F.col("_bl_ip"), "left")
    return joined.withColumn("blacklisted", F.col("_bl_ip").isNotNull()).drop("_bl_ip")


def _blank(c: Column) -> Column:
    return F.coalesce(c, F.lit("")) == ""


def rule_open_ports(threshold: int = DEFAULT_THRESHOLD) -> Column:
    return F.size("open_services") > threshold


def rule_os_changed() -> Column:
    return (
        F.col("known")
        & F.col("inv_os_info").isNotNull()
        & ~F.col("inv_os_info").eqNullSafe(F.col("os_info"))
    )


def rule_unowned() -> Column:
    return F.col("known") & (
        _blank(F.col("inv_attribution_group")) | _blank(F.col("inv_responsible_person"))
    )


def rule_unmanaged() -> Column:
    return ~F.coalesce(F.col("known") & (F.col("inv_is_permitted") == PERMITTED), F.lit(False))


def rule_blacklisted() -> Column:
    return F.col("blacklisted")


def alarm_rules(threshold: int = DEFAULT_THRESHOLD) -> dict[str, Column]:
    return {
        OPEN_PORT: rule_open_ports(threshold),
        ASSET_CHANGE: rule_os_changed(),
        NO_GROUP: rule_unowned(),
        UNKNOWN: rule_unmanaged(),
        PROCESS: rule_blacklisted(),
    }


def raised_alarms(kinds: list[str] = ALARM_KINDS, threshold: int = DEFAULT_THRESHOLD) -> Column:
    """The alarms of the selected kinds that a scan raises, as an array."""
    rules = alarm_rules(threshold)
    return F.array_compact(F.array(*[F.when(F.coalesce(rules[k], F.lit(False)), F.lit(k)) for k in kinds]))


def alarms_for(enriched: DataFrame, kinds: list[str], threshold: int = DEFAULT_THRESHOLD,
               keep: list[str] | None = None) -> DataFrame:
    """``(seq, task_id, ip, alarm)`` for the selected rules, independently.

    ``enriched`` carries ``known``, the ``inv_*`` fields and ``blacklisted``
    (only the columns the selected rules read are needed).
    """
    keep = keep or ["seq", "task_id", "ip"]
    return enriched.select(*keep, F.explode(raised_alarms(kinds, threshold)).alias("alarm"))


def evaluate_alarms(enriched: DataFrame, threshold: int = DEFAULT_THRESHOLD,
                    keep: list[str] | None = None) -> DataFrame:
    """All five rules: zero to five alarm rows per scan."""
    return alarms_for(enriched, ALARM_KINDS, threshold, keep)


def event_id(cols: list[Column]) -> Column:
    """A stable 32-hex id of an alarm, so a replayed batch writes the same ids."""
    return F.md5(F.concat_ws("\u0001", *[F.coalesce(c.cast("string"), F.lit("\u0000")) for c in cols]))


def alarm_rows(alarms: DataFrame, now_text: str) -> DataFrame:
    """Alarm table rows for ``(seq, task_id, ip, alarm)`` alarms."""
    kind_type = F.create_map(*[x for k, (t, _) in ALARM_TABLE_KINDS.items() for x in (F.lit(k), F.lit(t))])
    kind_desc = F.create_map(*[x for k, (_, d) in ALARM_TABLE_KINDS.items() for x in (F.lit(k), F.lit(d))])
    return alarms.select(
        "seq",
        event_id([F.col("task_id"), F.col("ip"), F.col("seq"), F.col("alarm")]).alias("event_id"),
        F.lit(ALARM_TITLE).alias("event_title"),
        kind_type[F.col("alarm")].alias("event_type"),
        F.lit(ALARM_LEVEL).alias("event_level"),
        F.lit(now_text).alias("event_time"),
        F.lit(ALARM_COUNT).alias("event_count"),
        F.col("ip").alias("event_target_ip"),
        F.col("ip").alias("event_affected_dev"),
        kind_desc[F.col("alarm")].alias("event_description"),
        "task_id",
    )
