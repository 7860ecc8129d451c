"""Batch plans of the asset pipeline: scans, labels, inventory and alarms.

Each function takes a session and the folder holding the stored tables and
returns a DataFrame; parameters (threshold, clock) are keyword arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlens.functions import times
from assetlens.operators import alarms as alarm_ops
from assetlens.operators import geo as geo_ops
from assetlens.operators import inventory as inv_ops
from assetlens.operators import labels as label_ops
from assetlens.operators import scans as scan_ops
from assetlens.operators.sequences import previous_within
from assetlens.plans import stages
from assetlens.plans.stages import AS_OF, THRESHOLD
from assetlens.schemas import INVENTORY_COLUMNS, INVENTORY_RULE_COLUMNS
from assetlens.session import new_run_dir
from assetlens.sources.tables import read_table
from assetlens.streaming.store import BatchStore

# ---------------------------------------------------------------- messages


def read_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The scan message source verbatim: ``(seq, received_at, value)``."""
    return stages.lines(spark, base_dir)


def route_scan_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(seq, route, task_id)`` for every message."""
    return stages.routed(spark, base_dir).select("seq", "route", "task_id")


def parse_scans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed scan rows with three component arrays."""
    return stages.parsed(spark, base_dir)


def scan_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unusable messages with the raw line and ``invalid``/``incomplete``."""
    return scan_ops.scan_rejects(stages.routed(spark, base_dir))


def task_end_markers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tasks with at least one end marker."""
    return scan_ops.task_end_markers(stages.routed(spark, base_dir))


def redelivered_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines stored more than once, with their route."""
    return scan_ops.redelivered_messages(stages.routed(spark, base_dir))


# ------------------------------------------------------------ scan fields


def build_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    return label_ops.build_fingerprints(stages.parsed(spark, base_dir)).select("seq", "fingerprint")


def _components_json(arr: str):
    return F.to_json(
        F.transform(
            F.col(arr),
            lambda c: F.struct(c["name"].alias("name"), c["port"].alias("port"), c["version"].alias("version")),
        )
    )


def serialize_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """The component arrays as compact JSON text for relational export."""
    return stages.parsed(spark, base_dir).select(
        "seq",
        _components_json("open_services").alias("open_service_of_port"),
        _components_json("middleware").alias("message_oriented_middleware"),
        _components_json("databases").alias("data_base_info"),
    )


def with_scan_times(scans: DataFrame, days: int = 7, pattern: str = times.SCAN_TIME_FORMAT,
                    fallback=None) -> DataFrame:
    """Add ``scan_ts``, ``scan_ms``, ``scan_day`` and ``lookback_day``.

    Text that does not match ``pattern`` exactly gives null, or ``fallback``
    (a timestamp column) when one is given explicitly; never the clock.
    """
    ts = times.parse_scan_time(F.col("scan_time"), pattern)
    if fallback is not None:
        ts = F.coalesce(ts, fallback)
    return (
        scans.withColumn("scan_ts", ts)
        .withColumn("scan_ms", F.unix_millis("scan_ts"))
        .withColumn("scan_day", times.day_of(F.col("scan_ts")))
        .withColumn("lookback_day", times.days_back(F.col("scan_ts"), days))
    )


def normalize_scan_times(spark: SparkSession, base_dir: str, days_back: int = 7) -> DataFrame:
    return with_scan_times(stages.parsed(spark, base_dir), days_back).select(
        "seq", "scan_ts", "scan_ms", "scan_day", "lookback_day"
    )


def geolocate(spark: SparkSession, base_dir: str) -> DataFrame:
    located = geo_ops.geolocate(stages.parsed(spark, base_dir), read_table(spark, base_dir, "ip_ranges"))
    return located.select("seq", "ip", "ip_num", "region")


# ------------------------------------------------------------------ labels


def label_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    return stages.dictionary(spark, base_dir)


def match_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return label_ops.match_labels(stages.parsed(spark, base_dir), stages.dictionary(spark, base_dir))


def collect_label_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    scans = stages.parsed(spark, base_dir).select(
        "seq", "os_info", "system_fingerprint_info", "device_type", "running",
        "open_services", "middleware", "databases",
    )
    return label_ops.collect_label_ids(scans, stages.dictionary(spark, base_dir)).select("seq", "label_id")


def labels_by_distinct_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which software texts the scans report, how often, and with which labels; those without any need keywords."""
    return label_ops.label_distinct_texts(stages.parsed(spark, base_dir), stages.dictionary(spark, base_dir))


def write_labeled_scans_rows(scans: DataFrame, ranges: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Labeled-scan export rows for parsed scans (located and labeled)."""
    located = geo_ops.geolocate(scans, ranges)
    return labeled_export(label_ops.collect_label_ids(located, dictionary))


def labeled_export(labeled: DataFrame) -> DataFrame:
    """Export columns of located (``region``) and labeled (``label_id``) scans."""
    return labeled.select(
        "seq",
        "resource_name",
        "task_id",
        "scan_time",
        F.col("ip").alias("device_ip_address"),
        F.col("region").alias("ip_address_ownership"),
        "device_type",
        "os_info",
        "system_fingerprint_info",
        _components_json("open_services").alias("open_service_of_port"),
        _components_json("middleware").alias("message_oriented_middleware"),
        _components_json("databases").alias("data_base_info"),
        "running",
        "label_id",
        F.lit(1).alias("collect_type"),
    )


def appended(spark: SparkSession, table: str, new: DataFrame, target: str | None, batch_id: int) -> DataFrame:
    """Append rows to a table and return what the table has for this batch.

    ``target`` is the folder that holds the table, by default a new one under
    the shared work folder.  A repeated batch replaces its own rows.
    """
    store = BatchStore(spark, target or new_run_dir(spark, table))
    store.append(table, batch_id, new)
    return spark.read.schema(new.schema).parquet(f"{store.path(table)}/batch={batch_id:012d}")


def new_version(spark: SparkSession, table: str, rows: DataFrame, target: str | None, version: int) -> DataFrame:
    """Write a table's next version beside the older ones and return it; a retry writes the same one."""
    store = BatchStore(spark, target or new_run_dir(spark, table))
    store.write_version(table, version, rows)
    return store.read_version(table, version, rows.schema)


def write_labeled_scans(spark: SparkSession, base_dir: str, target: str | None = None, batch_id: int = 0) -> DataFrame:
    """Append the export rows of all parsed scans to the labeled-scan table."""
    return appended(spark, "labeled_scans", labeled_scan_rows(spark, base_dir), target, batch_id)


def labeled_scan_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """One export row per parsed scan, with region and label ids."""
    return write_labeled_scans_rows(
        stages.parsed(spark, base_dir),
        read_table(spark, base_dir, "ip_ranges"),
        stages.dictionary(spark, base_dir),
    )


#: What the labels of a scan depend on.
FINGERPRINT_COLUMNS = [
    "os_info", "system_fingerprint_info", "device_type", "running", "open_services", "middleware", "databases",
]


def host_label_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labels of each address's latest scan, with label names."""
    latest = inv_ops.latest_per_ip(stages.parsed(spark, base_dir), FINGERPRINT_COLUMNS)
    matched = label_ops.match_labels(latest, stages.dictionary(spark, base_dir))
    return matched.join(latest.select("seq", "ip"), "seq").select(
        "ip", "id", "label_1", "label_2", F.col("seq").alias("last_seq")
    )


def latest_scan_per_host(spark: SparkSession, base_dir: str) -> DataFrame:
    """Most recent parsed scan of every address, located and labeled."""
    scans = stages.parsed(spark, base_dir)
    cols = [
        "task_id", "scan_time", "os_info", "system_fingerprint_info", "device_type", "running",
        "open_services", "middleware", "databases",
    ]
    latest = scans.groupBy("ip").agg(
        F.max(F.struct("seq", *cols)).alias("_last"), F.count(F.lit(1)).alias("scans")
    ).select("ip", "scans", *[F.col(f"_last.{c}").alias(c) for c in ["seq", *cols]])
    located = geo_ops.geolocate(latest, read_table(spark, base_dir, "ip_ranges"))
    labeled = label_ops.collect_label_ids(located, stages.dictionary(spark, base_dir))
    return labeled.select(
        "ip",
        F.col("seq").alias("last_seq"),
        "task_id",
        "scan_time",
        "os_info",
        "region",
        "label_id",
        F.size("open_services").cast("int").alias("open_ports"),
        "scans",
    )


# --------------------------------------------------------------- inventory


def enrich_with_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    return stages.enriched(spark, base_dir, stages.parsed(spark, base_dir).select("seq", "ip")).select(
        "seq", "ip", "known", "inv_os_info", "inv_attribution_group", "inv_responsible_person",
        "inv_is_permitted",
    )


def _labeled_enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    scans = stages.parsed(spark, base_dir)
    return stages.enriched(spark, base_dir, stages.labeled(spark, base_dir, scans))


def _latest_enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each address's latest scan, labeled and looked up: all that an inventory write depends on."""
    latest = inv_ops.latest_per_ip(stages.parsed(spark, base_dir), FINGERPRINT_COLUMNS)
    return stages.enriched(spark, base_dir, stages.labeled(spark, base_dir, latest))


def new_scans(spark: SparkSession, base_dir: str) -> DataFrame:
    new, _ = inv_ops.split_new_and_known(_labeled_enriched(spark, base_dir))
    return new.select("seq", "ip", "os_info", "label_id")


def known_scans(spark: SparkSession, base_dir: str) -> DataFrame:
    _, known = inv_ops.split_new_and_known(_labeled_enriched(spark, base_dir))
    return known.select("seq", "ip", "os_info", "label_id")


def insert_new_assets(spark: SparkSession, base_dir: str, now: str = AS_OF) -> DataFrame:
    new, _ = inv_ops.split_new_and_known(_latest_enriched(spark, base_dir))
    return inv_ops.insert_new_assets(new, stages.now_ms_text(now), INVENTORY_RULE_COLUMNS)


def update_known_assets(spark: SparkSession, base_dir: str, now: str = AS_OF) -> DataFrame:
    _, known = inv_ops.split_new_and_known(_latest_enriched(spark, base_dir))
    return inv_ops.update_known_assets(
        stages.inventory(spark, base_dir), known, stages.now_ms_text(now), INVENTORY_RULE_COLUMNS
    )


def upsert_inventory(
    spark: SparkSession, base_dir: str, now: str = AS_OF, target: str | None = None, version: int = 0
) -> DataFrame:
    """Write the inventory after all scans as a new version with all columns; return its rule columns."""
    after = new_version(spark, "inventory", next_inventory(spark, base_dir, now), target, version)
    return after.select(*INVENTORY_RULE_COLUMNS)


def next_inventory(spark: SparkSession, base_dir: str, now: str = AS_OF) -> DataFrame:
    """Every stored asset, updated by its latest scan, and one new row per new address."""
    return inv_ops.upsert_inventory(
        stages.inventory(spark, base_dir),
        _latest_enriched(spark, base_dir),
        stages.now_ms_text(now),
        INVENTORY_COLUMNS,
    )


def finish_tasks(
    spark: SparkSession, base_dir: str, now: str = AS_OF, target: str | None = None, version: int = 0
) -> DataFrame:
    """Write the task table with all marked tasks finished as a new version."""
    tasks = inv_ops.finish_tasks(read_table(spark, base_dir, "scan_tasks"), stages.routed(spark, base_dir), now)
    return new_version(spark, "tasks", tasks, target, version)


# ------------------------------------------------------------------ alarms


def _rule(kind: str):
    def plan(spark: SparkSession, base_dir: str, threshold: int = THRESHOLD) -> DataFrame:
        return alarm_ops.alarms_for(stages.judged(spark, base_dir), [kind], threshold)

    plan.__name__ = kind.lower()
    plan.__doc__ = f"``(seq, task_id, ip, alarm)`` for rule {kind} alone."
    return plan


alarm_open_ports = _rule(alarm_ops.OPEN_PORT)
alarm_os_changed = _rule(alarm_ops.ASSET_CHANGE)
alarm_unowned = _rule(alarm_ops.NO_GROUP)
alarm_unmanaged = _rule(alarm_ops.UNKNOWN)
alarm_blacklisted = _rule(alarm_ops.PROCESS)


def evaluate_alarms(spark: SparkSession, base_dir: str, threshold: int = THRESHOLD) -> DataFrame:
    """All five rules against the stored inventory: the flagship alarm answer."""
    return alarm_ops.evaluate_alarms(stages.judged(spark, base_dir), threshold)


def write_alarms(
    spark: SparkSession, base_dir: str, now: str = AS_OF, threshold: int = THRESHOLD, target: str | None = None, batch_id: int = 0
) -> DataFrame:
    """Append a row to the alarm table for every alarm of :func:`evaluate_alarms`."""
    return appended(spark, "alarms", alarm_ops.alarm_rows(evaluate_alarms(spark, base_dir, threshold), now), target, batch_id)


def history_judged(scans: DataFrame, current: DataFrame, blacklist: DataFrame, edges=None) -> DataFrame:
    """Scans judged against the inventory as left by earlier scans of the host.

    A host's first scan sees the stored row; every later scan sees a known
    host whose OS is the previous scan's and whose owner and permit fields
    come from the stored row (null when it had none).
    """
    with_prev = inv_ops.enrich_with_inventory(
        previous_within(scans, ["ip"], "seq", ["os_info"], out_col="_prev", edges=edges), current
    )
    later = F.col("_prev").isNotNull()
    judged = (
        with_prev.withColumn("inv_os_info", F.when(later, F.col("_prev.os_info")).otherwise(F.col("inv_os_info")))
        .withColumn("known", later | F.col("known"))
        .drop("_prev")
    )
    return alarm_ops.flag_blacklisted(judged, blacklist)


def evaluate_scan_history(spark: SparkSession, base_dir: str, threshold: int = THRESHOLD) -> DataFrame:
    """Alarms when each scan is judged against the inventory its host's
    earlier scans wrote (zero feedback delay)."""
    judged = history_judged(
        stages.parsed(spark, base_dir),
        stages.current_inventory(spark, base_dir),
        read_table(spark, base_dir, "ip_blacklist"),
        edges=stages.seq_edges(spark, base_dir, "scan_messages"),
    )
    return alarm_ops.evaluate_alarms(judged, threshold)


# ----------------------------------------------------------------- reports


def alarm_counts_by_day(spark: SparkSession, base_dir: str, threshold: int = THRESHOLD) -> DataFrame:
    """Daily alarm counts per kind and task, with distinct hosts."""
    scans = with_scan_times(stages.parsed(spark, base_dir))
    alarms = alarm_ops.evaluate_alarms(
        stages.judged(spark, base_dir, scans), threshold, keep=["seq", "task_id", "ip", "scan_day"]
    )
    return alarms.groupBy("scan_day", "task_id", "alarm").agg(
        F.count(F.lit(1)).alias("alarms"), F.countDistinct("ip").alias("hosts")
    )


def approx_distinct_hosts_per_day(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct addresses per (day, task) with HyperLogLog++.

    ``rsd`` is the relative standard deviation of each estimate; the default
    1% keeps the relative error under 5% with probability far above 0.95.
    """
    scans = with_scan_times(stages.parsed(spark, base_dir))
    return scans.groupBy("scan_day", "task_id").agg(
        F.approx_count_distinct("ip", rsd).cast("double").alias("hosts"),
        F.count(F.lit(1)).alias("scans"),
    )


def scans_per_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed scans and distinct located addresses per region and day."""
    scans = with_scan_times(stages.parsed(spark, base_dir))
    located = geo_ops.geolocate(scans, read_table(spark, base_dir, "ip_ranges"))
    return located.groupBy("region", "scan_day").agg(
        F.count(F.lit(1)).alias("scans"), F.countDistinct("ip_num").alias("hosts")
    )


def new_hosts_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Addresses absent from the inventory, counted on the day first scanned."""
    scans = with_scan_times(stages.parsed(spark, base_dir).select("seq", "ip", "scan_time"))
    new, _ = inv_ops.split_new_and_known(stages.enriched(spark, base_dir, scans))
    first = new.groupBy("ip").agg(F.min(F.struct("seq", "scan_day")).alias("_first"))
    return first.groupBy(F.col("_first.scan_day").alias("scan_day")).agg(F.count(F.lit(1)).alias("new_hosts"))


def task_scan_report(spark: SparkSession, base_dir: str, threshold: int = THRESHOLD) -> DataFrame:
    """Per task: scans, distinct hosts, alarms, markers and whether it is listed."""
    routed = stages.routed(spark, base_dir)
    scans = scan_ops.parse_scans(routed)
    per_scan = scans.groupBy("task_id").agg(
        F.count(F.lit(1)).alias("scans"), F.countDistinct("ip").alias("hosts")
    )
    alarms = (
        alarm_ops.evaluate_alarms(stages.judged(spark, base_dir, scans), threshold)
        .groupBy("task_id")
        .agg(F.count(F.lit(1)).alias("alarms"))
    )
    markers = (
        routed.filter((F.col("route") == scan_ops.ROUTE_MARKER) & F.col("task_id").isNotNull())
        .groupBy("task_id")
        .agg(F.count(F.lit(1)).alias("markers"))
    )
    listed = read_table(spark, base_dir, "scan_tasks").select("task_id", F.lit(True).alias("listed"))
    joined = (
        listed.join(per_scan, "task_id", "full")
        .join(alarms, "task_id", "full")
        .join(markers, "task_id", "full")
    )
    return joined.filter(F.col("task_id").isNotNull()).select(
        "task_id",
        F.coalesce("listed", F.lit(False)).alias("listed"),
        F.coalesce("scans", F.lit(0)).cast("bigint").alias("scans"),
        F.coalesce("hosts", F.lit(0)).cast("bigint").alias("hosts"),
        F.coalesce("alarms", F.lit(0)).cast("bigint").alias("alarms"),
        F.coalesce("markers", F.lit(0)).cast("bigint").alias("markers"),
    )


# Reference SQL (DuckDB dialect) for the label dictionary.
LABEL_DICTIONARY_SQL = """
SELECT keyword, max(id) AS id, arg_max(label_1, id) AS label_1, arg_max(label_2, id) AS label_2
FROM (SELECT DISTINCT k.keyword, d.id, d.label_1, d.label_2
      FROM label_keywords k JOIN label_defs d ON k.label_id = d.id
      WHERE k.keyword IS NOT NULL)
GROUP BY keyword
"""
