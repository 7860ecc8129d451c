"""Reports for the people who run the scans: history, exposure, clean-up and tuning.

Each function takes a session and the folder holding the stored tables.
Where a report follows a host from scan to scan, the order is that of arrival
(``seq``) and is worked through in buckets, so one address may hold a large
share of all scans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assetlens import schemas
from assetlens.functions import times
from assetlens.functions.network import is_address
from assetlens.functions.text import strip_blanks
from assetlens.operators import alarms as alarm_ops
from assetlens.operators import changes as change_ops
from assetlens.operators import inventory as inv_ops
from assetlens.operators.common import keep_whole
from assetlens.operators.quantiles import exact_quantiles
from assetlens.operators.sequences import previous_within, running_max_within
from assetlens.operators.traffic import later
from assetlens.plans import assets, changes, events, stages
from assetlens.sources.tables import read_table

ASSET_DOWN = "ABNORMAL_ASSET_DOWN"
STATE_COLUMNS = ["asset_id", "os_info", "attribution_group", "responsible_person", "is_permitted"]

# ------------------------------------------------------------ hosts over time


def os_change_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per address, the operating systems it reported in order of first appearance, and how often they changed."""
    scans = previous_within(
        stages.parsed(spark, base_dir).select("seq", "ip", "os_info"), ["ip"], "seq", ["os_info"],
        edges=stages.seq_edges(spark, base_dir, "scan_messages"),
    )
    changed = F.col("prev").isNotNull() & (F.col("prev.os_info") != F.col("os_info"))
    per_os = scans.groupBy("ip", "os_info").agg(
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
        F.count(F.lit(1)).alias("scans"), F.count_if(changed).alias("changes"),
    )
    return per_os.groupBy("ip").agg(
        F.sort_array(F.collect_list(F.struct("first_seq", "os_info"))).alias("_seen"),
        F.sum("scans").alias("scans"), F.sum("changes").alias("changes"), F.max_by("os_info", "last_seq").alias("last_os"),
    ).select(
        "ip", F.col("_seen.os_info").alias("os_values"), F.col("_seen.first_seq").alias("first_seqs"),
        "scans", "changes", "last_os",
    )


def service_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ports that opened or closed on a host between one scan and the next."""
    ports = F.array_distinct(F.array_compact(F.col("open_services.port")))
    scans = previous_within(
        stages.parsed(spark, base_dir).select("seq", "ip", "task_id", ports.alias("ports")), ["ip"], "seq", ["seq", "ports"],
        edges=stages.seq_edges(spark, base_dir, "scan_messages"),
    ).filter(F.col("prev").isNotNull())

    def only_in(one: str, other: str, change: str) -> Column:
        return F.transform(F.array_except(one, other), lambda port: F.struct(port.alias("port"), F.lit(change).alias("change")))

    moved = F.concat(only_in("ports", "prev.ports", "opened"), only_in("prev.ports", "ports", "closed"))
    return scans.select("seq", "ip", "task_id", F.col("prev.seq").alias("previous_seq"), F.explode(moved).alias("_moved")).select(
        "seq", "_moved.port", "_moved.change", "ip", "task_id", "previous_seq"
    )


def component_census(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many hosts run which version of which software, by each host's latest scan."""
    kinds = {"open_services": "service", "middleware": "middleware", "databases": "database"}
    latest = inv_ops.latest_per_ip(stages.parsed(spark, base_dir), list(kinds))

    def installed(column: str, kind: str) -> Column:
        return F.transform(column, lambda c: F.struct(F.lit(kind).alias("kind"), c["name"].alias("name"), c["version"].alias("version")))

    found = F.concat(*[installed(column, kind) for column, kind in kinds.items()])
    return latest.select("ip", F.explode(found).alias("_c")).select("ip", "_c.*").groupBy("kind", "name", "version").agg(
        F.countDistinct("ip").alias("hosts"), F.count(F.lit(1)).alias("installs")
    )


def alarm_incidents(spark: SparkSession, base_dir: str, threshold: int = stages.THRESHOLD) -> DataFrame:
    """Runs of consecutive scans of a host that all raise the same alarm, one row per run."""
    edges = stages.seq_edges(spark, base_dir, "scan_messages")
    scans = stages.parsed(spark, base_dir, keep=["seq", "received_at"])
    judged = assets.history_judged(
        scans, stages.current_inventory(spark, base_dir), read_table(spark, base_dir, "ip_blacklist"), edges=edges
    ).select("seq", "received_at", "ip", "task_id", alarm_ops.raised_alarms(threshold=threshold).alias("alarms"))
    raised = previous_within(judged, ["ip"], "seq", ["alarms"], edges=edges).select(
        "seq", "received_at", "ip", "task_id", "prev", F.explode("alarms").alias("alarm")
    )
    goes_on = F.coalesce(F.array_contains("prev.alarms", F.col("alarm")), F.lit(False))
    runs = running_max_within(
        raised.withColumn("_start", F.when(~goes_on, F.col("seq"))), ["ip", "alarm"], ["seq"], "_start", "first_seq", "seq", edges=edges
    )
    incidents = runs.groupBy("ip", "alarm", "first_seq").agg(
        F.max("seq").alias("last_seq"),
        F.min_by("received_at", "seq").alias("first_at"),
        F.max_by("received_at", "seq").alias("last_at"),
        F.count(F.lit(1)).alias("scans"),
        F.countDistinct("task_id").alias("tasks"),
    )
    last_scans = scans.groupBy("ip").agg(F.max("seq").alias("_last"))
    return incidents.join(last_scans, "ip").withColumn("ongoing", F.col("last_seq") == F.col("_last")).drop("_last")


# ------------------------------------------------------------------ inventory


def alarm_asset_down(spark: SparkSession, base_dir: str, now: str = stages.AS_OF, silence_hours: int = 24) -> DataFrame:
    """An alarm for every address of the current inventory that no scan has reported lately."""
    scans = stages.parsed(spark, base_dir, keep=["seq", "received_at"])
    seen = scans.groupBy("ip").agg(F.max(F.struct("received_at", "seq", "task_id")).alias("_last"))
    silent_since = F.lit(now).cast("timestamp") - F.make_dt_interval(hours=F.lit(silence_hours))
    live = changes.apply_changes(spark, base_dir).select(F.col("ips").alias("ip"))
    return live.join(seen, "ip", "left").filter(
        F.col("_last").isNull() | (F.col("_last.received_at") <= silent_since)
    ).select("ip", F.lit(ASSET_DOWN).alias("alarm"), F.col("_last.received_at").alias("last_seen"), F.col("_last.task_id").alias("last_task_id"))


def inventory_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every state that each inventory address has had, with when it began and ended.

    Changes take effect in binlog order, and one delivered repeatedly counts once.
    """
    typed = change_ops.type_changes(
        changes.envelopes(spark, base_dir), schemas.INVENTORY, changes.ASSET_DB, changes.ASSET_TABLE, keep=("env.ts_ms",)
    )
    stored = change_ops.snapshot_events(changes.snapshot_by_ip(spark, base_dir, ["ips", *STATE_COLUMNS]), "ips", STATE_COLUMNS)
    position = [F.col(f"event.{part}").alias(f"_{part}") for part in ("phase", "file", "pos", "row", "step")]
    once = (
        change_ops.change_events(typed, "ips", STATE_COLUMNS, keep=("ts_ms",))
        .select("ips", "event", "ts_ms")
        .unionByName(stored.withColumn("ts_ms", F.lit(None).cast("bigint")))
        .groupBy("ips", *position)
        .agg(F.max(F.struct("event", "ts_ms")).alias("_e"))
        .select("ips", "_e.event", "_e.ts_ms")
    )
    in_order = Window.partitionBy("ips").orderBy("event")
    states = once.withColumn("_next", F.lead(F.struct("ts_ms")).over(in_order)).withColumn(
        "version", F.count_if(F.col("event.live")).over(in_order).cast("int")
    )
    return states.filter("event.live").select(
        "ips", "version", *[F.col(f"event.image.{c}").alias(c) for c in STATE_COLUMNS],
        F.col("ts_ms").alias("valid_from_ms"), F.col("_next.ts_ms").alias("valid_to_ms"), F.col("_next").isNull().alias("live"),
    )


def blacklist_hygiene(spark: SparkSession, base_dir: str) -> DataFrame:
    """Blacklist entries that are no addresses and match no scan: empty, padded or malformed ones."""
    trimmed = strip_blanks(F.col("ip"))
    reason = F.when(trimmed == "", "empty").when(is_address(trimmed), "padded").otherwise("malformed")
    odd = read_table(spark, base_dir, "ip_blacklist").filter(F.col("ip").isNotNull() & ~is_address(F.col("ip")))
    unused = odd.groupBy("ip").agg(F.count(F.lit(1)).alias("copies")).join(
        stages.parsed(spark, base_dir).select("ip").distinct(), "ip", "left_anti"
    )
    return unused.withColumn("reason", reason).select(
        "ip", "reason", "copies", F.when(F.col("reason") == "padded", trimmed).alias("replacement")
    )


# --------------------------------------------------------------------- tuning


def scan_arrival_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per task and day of arrival, how far the scanners' clocks lie behind arrival."""
    group = ["task_id", "arrival_day"]
    arrived = F.col("received_at")
    counts = (
        assets.with_scan_times(stages.parsed(spark, base_dir, keep=["seq", "received_at"]))
        .select(
            "task_id", times.day_of(arrived).alias("arrival_day"), (F.unix_millis(arrived) - F.col("scan_ms")).alias("lag"),
            F.date_diff(F.to_date(arrived), F.to_date("scan_ts")).alias("days"),
        )
        .groupBy(*group, "lag")
        .agg(F.count(F.lit(1)).alias("n"), F.max("days").alias("days"))
    )
    counts = keep_whole(counts)
    totals = counts.groupBy(*group).agg(
        F.sum("n").alias("scans"),
        F.coalesce(F.sum(F.when(F.col("lag").isNull(), F.col("n"))), F.lit(0)).alias("untimed"),
        F.max("lag").alias("max_lag_ms"),
        F.max("days").alias("max_days_back"),
    )
    lags = exact_quantiles(counts, group, "lag", "n", {"p50_lag_ms": 50, "p95_lag_ms": 95, "p99_lag_ms": 99})
    return totals.join(lags, group, "left").select(
        *group, "scans", "untimed", "p50_lag_ms", "p95_lag_ms", "p99_lag_ms", "max_lag_ms", "max_days_back"
    )


def watermark_delay_sizing(spark: SparkSession, base_dir: str, delay_ms: int = 2000) -> DataFrame:
    """Per protocol, the watermark delay that late traffic needs, and what ``delay_ms`` loses."""
    newest, end = F.col("max_before_ms"), F.col("window_end_ms")
    behind = later(F.coalesce(F.try_subtract(newest, end), F.lit(2**63 - 1)), 1)
    counts = (
        events.lateness(spark, base_dir)
        .withColumn("delay", F.when(newest >= end, behind).otherwise(F.lit(0)))
        .groupBy("protocol", "delay")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("traffic").alias("traffic"))
    )

    def above(column: str, limit: int, none) -> Column:
        return F.coalesce(F.sum(F.when(F.col("delay") > limit, F.col(column))), F.lit(none))

    totals = counts.groupBy("protocol").agg(
        F.sum("n").alias("events"), above("n", 0, 0).alias("late"), above("n", delay_ms, 0).alias("lost"),
        above("traffic", delay_ms, 0.0).alias("lost_traffic"), F.max("delay").alias("max_delay_ms"),
    )
    delays = exact_quantiles(counts, ["protocol"], "delay", "n", {"p95_delay_ms": 95, "p99_delay_ms": 99})
    return totals.join(delays, "protocol").select(
        "protocol", "events", "late", "lost", "lost_traffic", "p95_delay_ms", "p99_delay_ms", "max_delay_ms"
    )


def poll_period_sizing(spark: SparkSession, base_dir: str, periods: tuple[int, ...] = (60, 600, 3600, 21600, 86400)) -> DataFrame:
    """How many alarms go missing or are raised in vain when the inventory is polled, for each period in seconds.

    A scan sees the last poll before its arrival.  All periods are judged in
    one pass, together with the exact inventory (period 0), and compared.
    """
    scans = stages.parsed(spark, base_dir, keep=["seq", "received_at"]).select("seq", "received_at", "ip", "os_info", "open_services")
    t, step = F.unix_micros("received_at"), F.greatest("period_s", F.lit(1)).cast("long") * 1_000_000
    polled = F.when(F.col("period_s") == 0, F.col("received_at")).otherwise(F.timestamp_micros(t - F.pmod(t, step)))
    looked = scans.withColumn("period_s", F.explode(F.array(*map(F.lit, (0, *periods))))).withColumn("received_at", polled)
    seen = alarm_ops.flag_blacklisted(changes.scans_as_of(spark, base_dir, looked), read_table(spark, base_dir, "ip_blacklist"))
    raised = alarm_ops.evaluate_alarms(seen, stages.THRESHOLD, keep=["seq", "period_s"])
    # An alarm of a scan is raised under some of the few periods.
    under = raised.groupBy("seq", "alarm").agg(F.collect_set("period_s").alias("under"))
    each = under.select("alarm", "under", F.explode(F.array(*map(F.lit, periods))).alias("period_s"))
    has, exact = F.expr("array_contains(under, period_s)"), F.array_contains("under", 0)
    return each.where(has | exact).groupBy("period_s", "alarm").agg(
        F.count_if(has).alias("alarms"), F.count_if(exact & ~has).alias("missed"), F.count_if(has & ~exact).alias("extra")
    )
