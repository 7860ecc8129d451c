"""The streaming asset job and the change-capture jobs.

:class:`AssetScanJob` reads scan messages and the change log as one stream
(both are line sources; a ``_src`` column tells them apart) and, per
micro-batch:

1. routes messages; markers finish tasks, unusable lines are quarantined;
2. parses, locates and labels host scans (label dictionary reloaded on a
   fixed period) and appends the labeled-scan export rows;
3. judges every scan against the inventory as changes and earlier scans
   left it (:mod:`assetlens.operators.asset_state`), appends alarm rows;
4. writes the changed rows of the inventory and state tables and the next
   version of the task table.

Every output is keyed by batch id (:mod:`assetlens.streaming.store`), so a
replayed batch rewrites the same rows and a restart resumes exactly.  The two
inputs may advance unevenly: lines wait until both have been read past their
arrival time (:mod:`assetlens.streaming.gate`).
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlens import schemas
from assetlens.functions.times import epoch_ms_text
from assetlens.operators import alarms as alarm_ops
from assetlens.operators import asset_state, asset_table
from assetlens.operators import changes as change_ops
from assetlens.operators import geo as geo_ops
from assetlens.operators import inventory as inv_ops
from assetlens.operators import labels as label_ops
from assetlens.operators import names as name_ops
from assetlens.operators import scans as scan_ops
from assetlens.operators.sequences import bucket_edges
from assetlens.plans.assets import labeled_export
from assetlens.session import prepare
from assetlens.sources.dimension import Dimension
from assetlens.sources.tables import read_lines
from assetlens.streaming.gate import ArrivalGate
from assetlens.streaming.runner import run_to_end
from assetlens.streaming.store import END, BatchStore, KeyedTable
from assetlens.streaming.traffic_jobs import StoppedForDrill

LABEL_REFRESH_SECONDS = 30 * 60

RAISED = "seq long, task_id string, ip string, alarm string"
#: What an alarm was raised against: the scan's OS, the stored row and what last wrote that row.
JUDGED = (
    "os_info string, known boolean, inv_os_info string, inv_attribution_group string, "
    "inv_responsible_person string, inv_is_permitted string, written_by string, written_at timestamp"
)
WAITS = "seq long, released_by long, wait_ms long"
ROUTES = "seq long, route string, task_id string"
SCAN_REJECTS = "seq long, line string, reason string"
ALARM_TABLE = (
    "seq long, event_id string, event_title string, event_type string, event_level string, "
    "event_time string, event_count string, event_target_ip string, event_affected_dev string, "
    "event_description string, task_id string"
)
LABELED = (
    "seq long, resource_name string, task_id string, scan_time string, device_ip_address string, "
    "ip_address_ownership string, device_type string, os_info string, system_fingerprint_info string, "
    "open_service_of_port string, message_oriented_middleware string, data_base_info string, "
    "running string, label_id string, collect_type int"
)


def _schema(spark: SparkSession, ddl: str):
    return spark.createDataFrame([], ddl).schema


def merged_lines(spark: SparkSession, sources: dict[str, str], max_files_per_trigger: int | list[int] = 1) -> DataFrame:
    """Several line sources as one stream tagged with ``_src``; each may have its own number of files per trigger."""
    files = max_files_per_trigger if isinstance(max_files_per_trigger, list) else [max_files_per_trigger] * len(sources)
    streams = [
        read_lines(spark, path, streaming=True, max_files_per_trigger=most)
        .withColumn("_src", F.lit(name))
        for (name, path), most in zip(sources.items(), files, strict=True)
    ]
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out


class MessageRouteJob:
    """Route scan messages to one output per route and, given a task table, finish the tasks that are marked."""

    def __init__(self, spark: SparkSession, target: str, tasks: DataFrame | None = None, now: str | None = None):
        self.spark = prepare(spark)
        self.store = BatchStore(spark, target)
        self.now, self.with_tasks = now, tasks is not None
        if tasks is not None:
            self.store.init_version("tasks", tasks)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # Only the routes are kept: the lines are many times as long.
        routed = scan_ops.route_scan_messages(batch).select("seq", "route", "task_id").cache()
        self.write_routes(routed, batch_id)
        if self.with_tasks:
            self.finish_tasks(routed, batch_id)
        routed.unpersist()

    def write_routes(self, routed: DataFrame, batch_id: int) -> None:
        """One output folder per route (``routes/batch=<id>/route=<name>``), one write."""
        self.store.append("routes", batch_id, routed.select("seq", "route", "task_id"), partition_by=["route"])

    def finish_tasks(self, routed: DataFrame, batch_id: int) -> None:
        """The task table's next version."""
        tasks = self.store.latest_version("tasks", batch_id, schemas.SCAN_TASKS)
        self.store.write_version("tasks", batch_id, inv_ops.finish_tasks(tasks, routed, self.now))

    def routes(self, route: str | None = None) -> DataFrame:
        """Routed lines; with ``route``, only that route's own output folders."""
        schema = _schema(self.spark, ROUTES)
        if not self.store.has_any("routes"):
            return self.spark.createDataFrame([], schema)
        glob = f"{self.store.path('routes')}/batch=*/route={route}" if route else f"{self.store.path('routes')}/batch=*/route=*"
        df = self.spark.read.schema(schema).option("basePath", self.store.path("routes")).parquet(glob)
        return df.select(*schema.fieldNames())

    def tasks(self) -> DataFrame:
        return self.store.latest_version("tasks", END, schemas.SCAN_TASKS)


class LabeledScansJob:
    """Parse, locate and label host scans as they arrive, without the inventory."""

    def __init__(self, spark: SparkSession, target: str, ranges: DataFrame, labels_loader: Callable[[], DataFrame],
                 label_refresh_seconds: float = LABEL_REFRESH_SECONDS, clock: Callable[[], float] = time.time):
        self.spark = prepare(spark)
        self.store = BatchStore(spark, target)
        self.ranges = ranges
        self.labels = Dimension(self.store, "labels", labels_loader, label_refresh_seconds, clock)
        self.labels.current()

    def process(self, batch: DataFrame, batch_id: int) -> None:
        located = geo_ops.geolocate(scan_ops.parse_scans(scan_ops.route_scan_messages(batch)), self.ranges)
        labeled = label_ops.collect_label_ids(located, self.labels.get(batch_id))
        self.store.append("labeled_scans", batch_id, labeled_export(labeled))

    def labeled_scans(self) -> DataFrame:
        return self.store.appended("labeled_scans", _schema(self.spark, LABELED))


def run_labeled_scans(spark: SparkSession, source: str, target: str, checkpoint: str, *, ranges: DataFrame,
                      labels_loader: Callable[[], DataFrame], max_files_per_trigger: int = 1, **options) -> LabeledScansJob:
    """Label the scans of a source until its current end."""
    job = LabeledScansJob(spark, target, ranges, labels_loader, **options)
    return _run(job, read_lines(spark, source, streaming=True, max_files_per_trigger=max_files_per_trigger), checkpoint, None)


class AssetScanJob(MessageRouteJob):
    def __init__(
        self,
        spark: SparkSession,
        target: str,
        inventory: DataFrame,
        tasks: DataFrame,
        ranges: DataFrame,
        labels_loader: Callable[[], DataFrame],
        blacklist: DataFrame,
        now: str,
        threshold: int = alarm_ops.DEFAULT_THRESHOLD,
        feedback: bool = True,
        label_refresh_seconds: float = LABEL_REFRESH_SECONDS,
        clock: Callable[[], float] = time.time,
        stop_after: int | None = None,
        with_waits: bool = False,
    ):
        super().__init__(spark, target, tasks, now)
        self.ranges, self.blacklist = ranges, blacklist
        self.threshold, self.feedback = threshold, feedback
        self.stop_after, self.with_waits = stop_after, with_waits
        self.gate = ArrivalGate(self.store, ["scan", "change"])
        self.state = KeyedTable(self.store, "state", asset_state.state_schema(), "ips")
        self.state.init(asset_state.snapshot_state(inv_ops.inventory_by_ip(inventory, schemas.INVENTORY_COLUMNS)))
        self.assets = KeyedTable(self.store, "inventory", _schema(spark, asset_table.TABLE_SCHEMA), "asset_id")
        self.assets.init(asset_table.first_version(inventory))
        self.labels = Dimension(self.store, "labels", labels_loader, label_refresh_seconds, clock)
        self.labels.current()

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.cache()
        self._process(self.gate.release(batch, batch_id), batch_id)
        batch.unpersist()
        if self.stop_after is not None and batch_id > self.stop_after:
            raise StoppedForDrill(batch_id)

    def finish(self) -> None:
        """Both inputs have ended: process the lines that still wait for the other input."""
        rest = self.gate.rest()
        if rest is not None:
            self._process(rest[1], rest[0])

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.cache()
        lines = batch.filter(F.col("_src") == "scan").drop("_src")
        change_lines = batch.filter(F.col("_src") == "change").drop("_src")
        if self.with_waits:
            self.store.append("waits", batch_id, self.gate.released_by(batch, batch_id, "scan", "change"))

        routed = scan_ops.route_scan_messages(lines).cache()
        self.write_routes(routed, batch_id)
        parsed = scan_ops.parse_payloads(routed).cache()
        self.store.append("scan_rejects", batch_id, scan_ops.scan_rejects(routed, parsed=parsed))
        self.finish_tasks(routed, batch_id)

        scans, _ = scan_ops.split_parsed(parsed, keep=["seq", "received_at"])
        located = geo_ops.geolocate(scans, self.ranges)
        labeled = self.store.keep("batch_scans", batch_id, label_ops.collect_label_ids(located, self.labels.get(batch_id)))
        self.store.append("labeled_scans", batch_id, labeled_export(labeled))

        envelopes = change_ops.parse_envelopes(change_lines).cache()
        self.store.append("change_rejects", batch_id, change_ops.change_rejects(envelopes))
        typed = self.store.keep("batch_changes", batch_id, change_ops.type_changes(envelopes, schemas.INVENTORY, "assetdb", "assets_base"))
        for df in (envelopes, parsed, routed, batch):
            df.unpersist()

        facts = labeled.select("seq", "received_at", "task_id", "ip", "os_info", "open_services", "label_id")
        rows = asset_state.merge_rows(asset_state.scan_rows(facts, feedback=self.feedback), asset_state.change_rows(typed))
        keys = rows.where("_k is not null").select(F.col("_k").alias("ips")).distinct()
        touched = self.store.keep("batch_state", batch_id, self.state.before(batch_id).join(keys, "ips", "left_semi"))
        edges = bucket_edges(rows.select("_t"), "_t")
        judged, changed = asset_state.advance(touched, rows, edges=edges)
        judged = self.store.keep("batch_judged", batch_id, alarm_ops.flag_blacklisted(judged, self.blacklist))
        seen = _schema(self.spark, JUDGED).fieldNames()
        raised = alarm_ops.evaluate_alarms(judged, self.threshold, keep=["seq", "task_id", "ip", *seen])
        self.store.append("raised", batch_id, raised)
        self.store.append("alarms", batch_id, alarm_ops.alarm_rows(raised, self.now))
        self.state.write(batch_id, changed.where("ips is not null"))

        scans = judged if self.feedback else None
        assets = self.store.keep("batch_assets", batch_id, asset_table.touched_rows(self.assets.before(batch_id), typed, scans))
        self.assets.write(batch_id, asset_table.next_version(assets, typed, scans, epoch_ms_text(self.now)))
        self.state.forget(batch_id)
        self.assets.forget(batch_id)
        self.store.forget("tasks", batch_id)

    # outputs ---------------------------------------------------------------

    def raised(self) -> DataFrame:
        return self.store.appended("raised", _schema(self.spark, RAISED))

    def alarm_table(self) -> DataFrame:
        return self.store.appended("alarms", _schema(self.spark, ALARM_TABLE))

    def labeled_scans(self) -> DataFrame:
        return self.store.appended("labeled_scans", _schema(self.spark, LABELED))

    def rejects(self) -> DataFrame:
        return self.store.appended("scan_rejects", _schema(self.spark, SCAN_REJECTS))

    def inventory(self) -> DataFrame:
        """The stored asset table with all its columns, every asset kept."""
        return asset_table.live_assets(self.assets.current())

    def alarm_history(self) -> DataFrame:
        """Every alarm with the inventory row it was raised against and what last wrote that row."""
        return self.store.appended("raised", _schema(self.spark, f"{RAISED}, {JUDGED}"))

    def waits(self) -> DataFrame:
        """For each scan message, the change line that let it go and how long it waited, if the job records that."""
        return self.store.appended("waits", _schema(self.spark, WAITS))


def _run(job, stream: DataFrame, checkpoint: str, stop_after: int | None, finish: bool = False):
    """Run a job to the current end of its input; ``finish`` if that end is final."""
    try:
        run_to_end(stream, job.process, checkpoint)
    except Exception as exc:
        if stop_after is None or "StoppedForDrill" not in str(exc):
            raise
    else:
        if finish:
            job.finish()
    return job


def run_message_routes(spark: SparkSession, source: str, target: str, checkpoint: str,
                       tasks: DataFrame | None = None, now: str | None = None, max_files_per_trigger: int = 1) -> MessageRouteJob:
    """Route the messages of a source until its current end."""
    job = MessageRouteJob(spark, target, tasks, now)
    return _run(job, read_lines(spark, source, streaming=True, max_files_per_trigger=max_files_per_trigger), checkpoint, None)


def run_asset_scan_job(spark: SparkSession, scan_source: str, change_source: str, target: str, checkpoint: str,
                       *, inventory: DataFrame, tasks: DataFrame, ranges: DataFrame,
                       labels_loader: Callable[[], DataFrame], blacklist: DataFrame, now: str,
                       threshold: int = alarm_ops.DEFAULT_THRESHOLD, feedback: bool = True,
                       max_files_per_trigger: int | list[int] = 1, stop_after: int | None = None, finish: bool = True,
                       **kwargs) -> AssetScanJob:
    """Run the asset job over the scan and change sources until their current end.

    Lines that arrived after the last line of the other source are processed
    if the inputs have ended for good (``finish``); else they wait for the next run.
    """
    job = AssetScanJob(spark, target, inventory, tasks, ranges, labels_loader, blacklist, now, threshold,
                       feedback, stop_after=stop_after, **kwargs)
    stream = merged_lines(spark, {"scan": scan_source, "change": change_source}, max_files_per_trigger)
    return _run(job, stream, checkpoint, stop_after, finish)


class ChangeSyncJob:
    """Keep a current copy of one table from its snapshot and change stream.

    Changes apply by binlog position; a change delivered twice counts once
    because the state keeps the winning position per key.  A batch writes the
    rows of the keys it changes; malformed and unknown-op lines are quarantined.
    """

    def __init__(self, spark: SparkSession, target: str, database: str, table: str, row_schema, key: str,
                 columns: list[str], snapshot: DataFrame | None = None, stop_after: int | None = None):
        self.spark = prepare(spark)
        self.store = BatchStore(spark, target)
        self.database, self.table, self.row_schema = database, table, row_schema
        self.key, self.columns, self.stop_after = key, columns, stop_after
        self.state_schema = asset_state.state_schema(key, columns)
        initial = (
            asset_state.snapshot_state(snapshot, key, columns)
            if snapshot is not None
            else spark.createDataFrame([], self.state_schema)
        )
        self.state = KeyedTable(self.store, "state", self.state_schema, key)
        self.state.init(initial)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # The batch is read for the rejects and for the changes: keeping every
        # line and its parts in memory would cost more than reading it again.
        envelopes = change_ops.parse_envelopes(batch)
        self.store.append("rejects", batch_id, change_ops.change_rejects(envelopes))
        typed = change_ops.type_changes(envelopes, self.row_schema, self.database, self.table)
        rows = asset_state.change_rows(typed, self.key, self.columns).where("_k is not null").cache()
        keys = rows.select(F.col("_k").alias(self.key)).distinct()
        touched = self.state.before(batch_id).join(keys, self.key, "left_semi")
        self.state.write(batch_id, asset_state.fold_state(touched, rows, self.key))
        self.state.forget(batch_id)
        rows.unpersist()
        if self.stop_after is not None and batch_id > self.stop_after:
            raise StoppedForDrill(batch_id)

    def current(self) -> DataFrame:
        return asset_state.live_images(self.state.current(), self.columns)


def run_change_sync(spark: SparkSession, source: str, target: str, checkpoint: str, *, database: str, table: str,
                    row_schema, key: str, columns: list[str], snapshot: DataFrame | None = None,
                    max_files_per_trigger: int = 1, stop_after: int | None = None) -> ChangeSyncJob:
    job = ChangeSyncJob(spark, target, database, table, row_schema, key, columns, snapshot, stop_after)
    stream = read_lines(spark, source, streaming=True, max_files_per_trigger=max_files_per_trigger)
    return _run(job, stream, checkpoint, stop_after)


class UserLookupJob:
    """Parse name lines and report names live in the user table at arrival.

    Name lines and the change log arrive as one stream; unparsable lines go
    unchanged to a dead-letter output; the user table is carried as state.
    """

    COLUMNS = ["id", "name"]

    def __init__(self, spark: SparkSession, target: str, stop_after: int | None = None):
        self.spark = prepare(spark)
        self.store = BatchStore(spark, target)
        self.stop_after = stop_after
        self.gate = ArrivalGate(self.store, ["names", "change"])
        state_schema = asset_state.state_schema("name", self.COLUMNS)
        self.state = KeyedTable(self.store, "state", state_schema, "name")
        self.state.init(spark.createDataFrame([], state_schema))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.cache()
        self._process(self.gate.release(batch, batch_id), batch_id)
        batch.unpersist()
        if self.stop_after is not None and batch_id > self.stop_after:
            raise StoppedForDrill(batch_id)

    def finish(self) -> None:
        """Both inputs have ended: look up the names that still wait for changes."""
        rest = self.gate.rest()
        if rest is not None:
            self._process(rest[1], rest[0])

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        names = batch.filter(F.col("_src") == "names").drop("_src")
        changes = batch.filter(F.col("_src") == "change").drop("_src")
        records, dead = name_ops.parse_with_dead_letters(names, keep=["seq", "received_at"])
        self.store.append("dead_letters", batch_id, dead.select("seq", "line"))
        # The steps below read names and changes several times, the lines only here.
        records = self.store.keep("batch_names", batch_id, records)
        envelopes = change_ops.parse_envelopes(changes)
        typed = self.store.keep("batch_changes", batch_id, change_ops.type_changes(envelopes, schemas.USER_ROW, "test", "user"))
        rows = asset_state.merge_rows(
            asset_state.scan_rows(records, ip_col="name", feedback=False, columns=self.COLUMNS),
            asset_state.change_rows(typed, "name", self.COLUMNS),
        )
        keys = rows.where("_k is not null").select(F.col("_k").alias("name")).distinct()
        touched = self.state.before(batch_id).join(keys, "name", "left_semi").cache()
        edges = bucket_edges(rows.select("_t"), "_t")
        judged, changed = asset_state.advance(touched, rows, key="name", rule_fields=[], edges=edges)
        hits = judged.filter("known").select(
            "seq", "name", F.concat(F.col("name"), F.lit(name_ops.KNOWN_SUFFIX)).alias("message")
        )
        self.store.append("hits", batch_id, hits)
        self.state.write(batch_id, changed.where("name is not null and (c is not null or w is not null)"))
        self.state.forget(batch_id)
        touched.unpersist()

    def hits(self) -> DataFrame:
        return self.store.appended("hits", _schema(self.spark, "seq long, name string, message string"))

    def dead_letters(self) -> DataFrame:
        return self.store.appended("dead_letters", _schema(self.spark, "seq long, line string"))


def run_user_lookup(spark: SparkSession, names_source: str, change_source: str, target: str, checkpoint: str,
                    max_files_per_trigger: int | list[int] = 1, stop_after: int | None = None) -> UserLookupJob:
    job = UserLookupJob(spark, target, stop_after)
    stream = merged_lines(spark, {"names": names_source, "change": change_source}, max_files_per_trigger)
    return _run(job, stream, checkpoint, stop_after, finish=True)


class PolledInventoryAlarmsJob:
    """Alarms against an inventory that is polled on a fixed period.

    The alternative to following every change: a scan sees the inventory as it
    stood at the last whole multiple of the period before its arrival.  The
    copy of the last poll is kept as state; changes after it wait for the next.
    """

    def __init__(self, spark: SparkSession, target: str, inventory: DataFrame, blacklist: DataFrame,
                 threshold: int = alarm_ops.DEFAULT_THRESHOLD, poll_seconds: int = 60):
        self.spark = prepare(spark)
        self.store = BatchStore(spark, target)
        self.blacklist, self.threshold, self.period = blacklist, threshold, poll_seconds * 1_000_000
        self.gate = ArrivalGate(self.store, ["scan", "change"])
        self.state = KeyedTable(self.store, "polled", asset_state.state_schema(), "ips")
        self.state.init(asset_state.snapshot_state(inv_ops.inventory_by_ip(inventory, schemas.INVENTORY_COLUMNS)))
        self.changes = _schema(spark, "seq long, received_at timestamp, op string, file string, pos long, row int")
        self.changes = self.changes.add("before", schemas.INVENTORY).add("after", schemas.INVENTORY)
        self.store.init_version("later_changes", spark.createDataFrame([], self.changes))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.cache()
        self._process(self.gate.release(batch, batch_id), batch_id)
        batch.unpersist()

    def finish(self) -> None:
        """Both inputs have ended: judge the scans that still wait for changes."""
        rest = self.gate.rest()
        if rest is not None:
            self._process(rest[1], rest[0])

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        scans = scan_ops.parse_scans(scan_ops.route_scan_messages(batch.where("_src = 'scan'")), keep=["seq", "received_at"])
        scans = scans.select("seq", F.unix_micros("received_at").alias("t"), "task_id", "ip", "os_info", "open_services")
        polled = F.timestamp_micros(F.col("t") - F.pmod("t", F.lit(self.period)))
        facts = self.store.keep("batch_scans", batch_id, scans.withColumn("received_at", polled).drop("t"))
        typed = change_ops.type_changes(change_ops.parse_envelopes(batch.where("_src = 'change'")), schemas.INVENTORY, "assetdb", "assets_base")
        waiting = self.store.latest_version("later_changes", batch_id, self.changes)
        typed = self.store.keep("batch_changes", batch_id, waiting.unionByName(typed.select(*self.changes.fieldNames())))

        changed = asset_state.change_rows(typed)
        rows = asset_state.merge_rows(asset_state.scan_rows(facts, feedback=False), changed)
        keys = rows.where("_k is not null").select(F.col("_k").alias("ips")).distinct()
        touched = self.store.keep("batch_state", batch_id, self.state.before(batch_id).join(keys, "ips", "left_semi"))
        judged, _ = asset_state.advance(touched, rows)
        raised = alarm_ops.evaluate_alarms(alarm_ops.flag_blacklisted(judged, self.blacklist), self.threshold)
        self.store.append("raised", batch_id, raised)

        # Every later scan sees at least the poll before the time up to which all lines have been let through.
        poll = self.gate.horizon(batch_id) // self.period * self.period
        known = changed.where((F.col("_t") <= poll) & F.col("_k").isNotNull())
        keys = known.select(F.col("_k").alias("ips")).distinct()
        self.state.write(batch_id, asset_state.fold_state(touched.join(keys, "ips", "left_semi"), known, "ips"))
        self.store.write_version("later_changes", batch_id, typed.where(F.unix_micros("received_at") > poll))
        self.state.forget(batch_id)
        self.store.forget("later_changes", batch_id)

    def raised(self) -> DataFrame:
        return self.store.appended("raised", _schema(self.spark, RAISED))


def run_polled_inventory_alarms(spark: SparkSession, scan_source: str, change_source: str, target: str, checkpoint: str, *,
                                inventory: DataFrame, blacklist: DataFrame,
                                threshold: int = alarm_ops.DEFAULT_THRESHOLD, poll_seconds: int = 60,
                                max_files_per_trigger: int | list[int] = 1) -> PolledInventoryAlarmsJob:
    job = PolledInventoryAlarmsJob(spark, target, inventory, blacklist, threshold, poll_seconds)
    stream = merged_lines(spark, {"scan": scan_source, "change": change_source}, max_files_per_trigger)
    return _run(job, stream, checkpoint, None, finish=True)
