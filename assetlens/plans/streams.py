"""Streaming jobs run over the stored tables, replayed as ordered file streams.

Each plan lands the stored table(s) in a fresh run folder under the shared
work folder as several arrival-ordered files (so the job sees several
micro-batches), runs the job until the input is exhausted, and returns the
job's output table.  The jobs themselves take source folders, targets and
checkpoints as arguments and run unchanged on Kafka-fed or continuously
landed folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlens.operators import traffic as traffic_ops
from assetlens.schemas import INVENTORY_RULE_COLUMNS
from assetlens.session import new_run_dir, prepare
from assetlens.sources.replay import files_per_batch, land_in_order
from assetlens.sources.tables import read_table
from assetlens.streaming.traffic_jobs import run_traffic_job

REPLAY_PARTS = 4


def land(spark: SparkSession, base_dir: str, table: str, folder: str, parts: int = REPLAY_PARTS) -> str:
    """Land a stored line table in ``folder``, in seq order and for ``parts`` micro-batches."""
    land_in_order(read_table(spark, base_dir, table), folder, "seq", parts)
    return folder


def _traffic_run(spark, base_dir, name, delay_ms, lateness_ms, parts=REPLAY_PARTS):
    prepare(spark)
    run = new_run_dir(spark, name)
    source = land(spark, base_dir, "traffic_logs", f"{run}/source", parts)
    return run_traffic_job(spark, source, f"{run}/out", f"{run}/checkpoint", delay_ms=delay_ms,
                           lateness_ms=lateness_ms, max_files_per_trigger=files_per_batch(spark, source))


def _firings_out(firings: DataFrame) -> DataFrame:
    return traffic_ops.as_window_times(firings)


def late_traffic_job(spark: SparkSession, base_dir: str, delay_ms: int = 0, lateness_ms: int = 2000) -> DataFrame:
    """Whole late-data traffic job; returns every firing with its report text."""
    job = _traffic_run(spark, base_dir, "late-traffic", delay_ms, lateness_ms)
    return _firings_out(job.firings()).select(
        "protocol", "window_start", "window_end", "firing", "traffic",
        traffic_ops.report_text(F.col("window_start_ms"), F.col("window_end_ms"), F.col("traffic")).alias("report"),
    )


def stream_late_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Too-late traffic rows diverted by the streaming late-data job."""
    return _traffic_run(spark, base_dir, "late-records", 0, 2000).late()


def _watermarked(spark, base_dir, name, delay_ms):
    job = _traffic_run(spark, base_dir, name, delay_ms, 0)
    return _firings_out(job.firings()).select("protocol", "window_start", "window_end", "traffic")


def watermarked_traffic_job(spark: SparkSession, base_dir: str, delay_ms: int = 2000) -> DataFrame:
    """Whole traffic-sum job: each window emitted once after it closes."""
    return _watermarked(spark, base_dir, "watermarked-traffic", delay_ms)


def stream_tumbling_traffic(spark: SparkSession, base_dir: str, delay_ms: int = 2000) -> DataFrame:
    """Per-protocol 10 s totals from the traffic stream, each emitted once."""
    return _watermarked(spark, base_dir, "tumbling-traffic", delay_ms)


def traffic_job_restart(spark: SparkSession, base_dir: str, stop_after: int = 1) -> DataFrame:
    """Recovery drill: interrupt the late-data job after batch ``stop_after``
    (after the next batch has written but before it commits), restart it
    from its checkpoint and let it finish.  Returns the firings written over
    both runs."""
    prepare(spark)
    run = new_run_dir(spark, "traffic-restart")
    source = land(spark, base_dir, "traffic_logs", f"{run}/source")
    args = (spark, source, f"{run}/out", f"{run}/checkpoint")
    files = files_per_batch(spark, source)
    run_traffic_job(*args, stop_after=stop_after, max_files_per_trigger=files)
    job = run_traffic_job(*args, max_files_per_trigger=files)
    return _firings_out(job.firings()).select("protocol", "window_start", "window_end", "firing", "traffic")


def _pattern_run(spark: SparkSession, base_dir: str, name: str, **params):
    from assetlens.streaming.pattern_jobs import run_message_patterns

    prepare(spark)
    run = new_run_dir(spark, name)
    source = land(spark, base_dir, "user_messages", f"{run}/source")
    return run_message_patterns(spark, source, f"{run}/out", f"{run}/checkpoint",
                                max_files_per_trigger=files_per_batch(spark, source), **params)


def message_pattern_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole behaviour job: repeat and change matches over the message stream."""
    return _pattern_run(spark, base_dir, "message-patterns").matches().drop("released_by")


def out_of_order_message_job(spark: SparkSession, base_dir: str, delay_ms: int = 2000) -> DataFrame:
    """The behaviour job for messages that arrive out of order: it waits
    ``delay_ms`` for stragglers, matches in event-time order and tells which
    event made each match final."""
    return _pattern_run(spark, base_dir, "out-of-order-messages", delay_ms=delay_ms).matches()


def stream_repeat_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Banned-word repeats found continuously over the message stream."""
    return _pattern_run(spark, base_dir, "repeat-patterns").repeats()


def stream_change_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Adjacent changed messages found continuously over the message stream."""
    return _pattern_run(spark, base_dir, "change-patterns").changes()


def asset_job_inputs(spark: SparkSession, base_dir: str) -> dict:
    """The stored snapshot, dimension tables and parameters of the asset job."""
    from assetlens.plans import stages

    return dict(
        inventory=read_table(spark, base_dir, "asset_inventory"),
        tasks=read_table(spark, base_dir, "scan_tasks"),
        ranges=read_table(spark, base_dir, "ip_ranges"),
        labels_loader=lambda: stages.dictionary(spark, base_dir),
        blacklist=read_table(spark, base_dir, "ip_blacklist"),
        now=stages.AS_OF,
    )


def _asset_run(spark: SparkSession, base_dir: str, name: str, feedback: bool = True, restart_after: int | None = None,
               change_parts: int = REPLAY_PARTS, **options):
    from assetlens.streaming.asset_jobs import run_asset_scan_job

    prepare(spark)
    run = new_run_dir(spark, name)
    scans = land(spark, base_dir, "scan_messages", f"{run}/scans")
    changes = land(spark, base_dir, "change_log", f"{run}/changes", change_parts)
    args = (spark, scans, changes, f"{run}/out", f"{run}/checkpoint")
    inputs = asset_job_inputs(spark, base_dir) | {"max_files_per_trigger": [files_per_batch(spark, f) for f in (scans, changes)]}
    if restart_after is not None:
        run_asset_scan_job(*args, feedback=feedback, stop_after=restart_after, **inputs, **options)
    return run_asset_scan_job(*args, feedback=feedback, **inputs, **options)


def asset_scan_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole asset job over the scan stream; returns every alarm raised."""
    return _asset_run(spark, base_dir, "asset-job").raised()


def asset_job_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """The asset table as the whole asset job leaves it, every stored asset kept."""
    return _asset_run(spark, base_dir, "asset-inventory").inventory().select(*INVENTORY_RULE_COLUMNS)


def asset_job_restart(spark: SparkSession, base_dir: str, stop_after: int = 1) -> DataFrame:
    """Recovery drill: the asset job interrupted after batch ``stop_after``
    (the next batch has written, not committed) and restarted; returns the
    alarms written over both runs."""
    return _asset_run(spark, base_dir, "asset-restart", restart_after=stop_after).raised()


def alarm_table_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every alarm of the asset job with the inventory row it was raised
    against and what last wrote that row: the snapshot, a change or a scan."""
    return _asset_run(spark, base_dir, "alarm-history").alarm_history()


def asset_job_uneven_streams(spark: SparkSession, base_dir: str) -> DataFrame:
    """The asset job while change capture lags behind the scans.

    The change log comes in twice as many pieces, so the scans are read far
    ahead of it and wait.  Each alarm tells which change line let its scan go
    and how much later than the scan that line arrived."""
    job = _asset_run(spark, base_dir, "uneven-streams", change_parts=2 * REPLAY_PARTS, with_waits=True)
    return job.raised().join(job.waits(), "seq", "left").select("seq", "task_id", "ip", "alarm", "released_by", "wait_ms")


def stream_scan_alarms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alarms from the scan stream against the inventory kept current by
    change capture only (the scans' own writes are not fed back)."""
    return _asset_run(spark, base_dir, "scan-alarms", feedback=False).raised()


def _route_run(spark: SparkSession, base_dir: str, name: str, **tasks):
    from assetlens.streaming.asset_jobs import run_message_routes

    prepare(spark)
    run = new_run_dir(spark, name)
    source = land(spark, base_dir, "scan_messages", f"{run}/source")
    return run_message_routes(spark, source, f"{run}/out", f"{run}/checkpoint",
                              max_files_per_trigger=files_per_batch(spark, source), **tasks)


def stream_route_scans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Routes of the scan stream, written to one output per route."""
    return _route_run(spark, base_dir, "route-scans").routes()


def stream_finish_tasks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The task table after the scan stream's end markers."""
    from assetlens.plans.stages import AS_OF

    return _route_run(spark, base_dir, "finish-tasks", tasks=read_table(spark, base_dir, "scan_tasks"), now=AS_OF).tasks()


def stream_labeled_scans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labeled and located scans appended by the stream."""
    from assetlens.plans import stages
    from assetlens.streaming.asset_jobs import run_labeled_scans

    prepare(spark)
    run = new_run_dir(spark, "labeled-scans")
    source = land(spark, base_dir, "scan_messages", f"{run}/source")
    job = run_labeled_scans(spark, source, f"{run}/out", f"{run}/checkpoint", ranges=read_table(spark, base_dir, "ip_ranges"),
                            labels_loader=lambda: stages.dictionary(spark, base_dir),
                            max_files_per_trigger=files_per_batch(spark, source))
    return job.labeled_scans().select(
        "seq", "device_ip_address", "ip_address_ownership", "label_id", "collect_type"
    )


SYNC_COLUMNS = [
    "asset_id", "ips", "ip_address", "os_info", "attribution_group", "responsible_person", "is_permitted",
    "collection_time", "type",
]


def inventory_sync_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current asset table kept from its snapshot and the change stream."""
    from assetlens import schemas
    from assetlens.operators.inventory import inventory_by_ip
    from assetlens.streaming.asset_jobs import run_change_sync

    prepare(spark)
    run = new_run_dir(spark, "inventory-sync")
    source = land(spark, base_dir, "change_log", f"{run}/source")
    snapshot = inventory_by_ip(read_table(spark, base_dir, "asset_inventory"), schemas.INVENTORY_COLUMNS)
    job = run_change_sync(spark, source, f"{run}/out", f"{run}/checkpoint", database="assetdb",
                          table="assets_base", row_schema=schemas.INVENTORY, key="ips",
                          columns=schemas.INVENTORY_COLUMNS, snapshot=snapshot,
                          max_files_per_trigger=files_per_batch(spark, source))
    return job.current().select(*SYNC_COLUMNS)


def stream_user_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """The user table kept current from its change stream, keyed by name."""
    from assetlens import schemas
    from assetlens.streaming.asset_jobs import run_change_sync

    prepare(spark)
    run = new_run_dir(spark, "user-state")
    source = land(spark, base_dir, "change_log", f"{run}/source")
    job = run_change_sync(spark, source, f"{run}/out", f"{run}/checkpoint", database="test", table="user",
                          row_schema=schemas.USER_ROW, key="name", columns=["id", "name"],
                          max_files_per_trigger=files_per_batch(spark, source))
    return job.current().select("name", F.col("id").cast("int").alias("id"))


def user_lookup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole lookup job: name lines checked against the user table at arrival."""
    from assetlens.streaming.asset_jobs import run_user_lookup

    prepare(spark)
    run = new_run_dir(spark, "user-lookup")
    names, changes = (land(spark, base_dir, t, f"{run}/{t}") for t in ("name_lines", "change_log"))
    job = run_user_lookup(spark, names, changes, f"{run}/out", f"{run}/checkpoint",
                          max_files_per_trigger=[files_per_batch(spark, f) for f in (names, changes)])
    return job.hits()


def read_dimension(spark: SparkSession, base_dir: str, refresh_seconds: float = 30 * 60) -> DataFrame:
    """The label dictionary as a streaming job loads it: read from the label
    tables, pinned as a version, replaced on each refresh."""
    from assetlens.plans import stages
    from assetlens.sources.dimension import Dimension
    from assetlens.streaming.store import BatchStore

    prepare(spark)
    run = new_run_dir(spark, "dimension")
    dim = Dimension(BatchStore(spark, run), "labels", lambda: stages.dictionary(spark, base_dir), refresh_seconds)
    return dim.current()


def polled_inventory_alarms(spark: SparkSession, base_dir: str, poll_seconds: int = 60) -> DataFrame:
    """Alarms from the scan stream against an inventory that is polled every
    ``poll_seconds`` instead of followed through change capture."""
    from assetlens.streaming.asset_jobs import run_polled_inventory_alarms

    prepare(spark)
    run = new_run_dir(spark, "polled-inventory")
    scans, changes = (land(spark, base_dir, t, f"{run}/{t}") for t in ("scan_messages", "change_log"))
    job = run_polled_inventory_alarms(
        spark, scans, changes, f"{run}/out", f"{run}/checkpoint", inventory=read_table(spark, base_dir, "asset_inventory"),
        blacklist=read_table(spark, base_dir, "ip_blacklist"), poll_seconds=poll_seconds,
        max_files_per_trigger=[files_per_batch(spark, f) for f in (scans, changes)],
    )
    return job.raised()
