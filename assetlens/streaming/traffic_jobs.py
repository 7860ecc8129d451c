"""Streaming traffic totals with exact, batch-size-independent lateness.

Spark's native watermark advances once per micro-batch, so which late rows
it keeps depends on how input is cut into batches.  These jobs instead
carry the exact per-record watermark ``M`` (the greatest event time of all
earlier arrivals) across batches as state, classify every row as the batch
is processed, and keep per-window totals as versioned state.  The result
equals the batch plans in :mod:`assetlens.plans.events` whatever the batch
sizes, and survives restarts (see :mod:`assetlens.streaming.store`).

Outputs (folders under the job's target):

* ``firings``: ``(protocol, window_start_ms, window_end_ms, firing, traffic)``;
  firing 0 is a window's on-time total, emitted once when the watermark
  closes the window (or when the input ends), and firing ``k`` is emitted
  for the ``k``-th allowed late row with the new running total;
* ``late``: rows that arrived after the grace period;
* ``rejects``: lines that do not parse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assetlens.operators import traffic as traffic_ops
from assetlens.operators.sequences import max_before
from assetlens.operators.traffic import later
from assetlens.session import prepare
from assetlens.sources.tables import read_lines
from assetlens.streaming.runner import run_to_end
from assetlens.streaming.store import BatchStore

HWM = T.StructType([T.StructField("max_ts", T.LongType(), True)])
WINDOWS = T.StructType(
    [
        T.StructField("protocol", T.StringType(), True),
        T.StructField("window_start_ms", T.LongType(), True),
        T.StructField("window_end_ms", T.LongType(), True),
        T.StructField("on_sum", T.DoubleType(), True),
        T.StructField("allowed_sum", T.DoubleType(), True),
        T.StructField("allowed_n", T.IntegerType(), True),
        T.StructField("emitted", T.BooleanType(), True),
    ]
)
FIRINGS = T.StructType(
    [
        T.StructField("protocol", T.StringType(), True),
        T.StructField("window_start_ms", T.LongType(), True),
        T.StructField("window_end_ms", T.LongType(), True),
        T.StructField("firing", T.IntegerType(), True),
        T.StructField("traffic", T.DoubleType(), True),
    ]
)
LATE = T.StructType(
    [
        T.StructField("seq", T.LongType(), True),
        T.StructField("protocol", T.StringType(), True),
        T.StructField("traffic", T.DoubleType(), True),
        T.StructField("ts_ms", T.LongType(), True),
    ]
)
REJECTS = T.StructType([T.StructField("seq", T.LongType(), True), T.StructField("line", T.StringType(), True)])


class TrafficWindowJob:
    """Windowed traffic totals with allowed lateness, one batch at a time."""

    def __init__(self, spark: SparkSession, target: str, size_ms: int = traffic_ops.WINDOW_MS,
                 delay_ms: int = 0, lateness_ms: int = 2000, stop_after: int | None = None):
        self.spark = prepare(spark)
        self.store = BatchStore(spark, target)
        self.size_ms, self.delay_ms, self.lateness_ms = size_ms, delay_ms, lateness_ms
        self.stop_after = stop_after
        self.store.init_version("hwm", spark.createDataFrame([], HWM))
        self.store.init_version("windows", spark.createDataFrame([], WINDOWS))

    # one micro-batch ----------------------------------------------------------

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._process(batch, batch_id)
        if self.stop_after is not None and batch_id > self.stop_after:
            # Simulated failure after the batch's writes but before its commit:
            # a restart replays this batch id with the same input.
            raise StoppedForDrill(batch_id)

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        parsed = traffic_ops.parse_fields(batch).cache()
        events, rejects = traffic_ops.split_parsed(parsed)
        self.store.append("rejects", batch_id, rejects)
        prev_m = self._before("hwm", batch_id, HWM).agg(F.max("max_ts").alias("m")).first()["m"]
        prev_windows = self._before("windows", batch_id, WINDOWS).cache()

        windowed = max_before(traffic_ops.with_window(events, self.size_ms), "seq", "ts_ms", "_m_local")
        m = F.greatest(F.col("_m_local"), F.lit(prev_m).cast("bigint"))
        close = later(F.col("window_end_ms"), self.delay_ms)
        cls = (
            F.when(m.isNull() | (m < close), F.lit(traffic_ops.ON_TIME))
            .when(m < later(close, self.lateness_ms), F.lit(traffic_ops.ALLOWED))
            .otherwise(F.lit(traffic_ops.TOO_LATE))
        )
        classed = windowed.withColumn("class", cls).cache()
        batch_max = classed.agg(F.max("ts_ms").alias("m")).first()["m"]
        m_after = max([v for v in (prev_m, batch_max) if v is not None], default=None)

        key = ["protocol", "window_start_ms", "window_end_ms"]
        on_add = (
            classed.filter(F.col("class") == traffic_ops.ON_TIME)
            .groupBy(*key)
            .agg(F.sum("traffic").alias("_on_add"))
        )
        merged = prev_windows.join(on_add, key, "full").select(
            *key,
            F.when(F.col("on_sum").isNull() & F.col("_on_add").isNull(), F.lit(None).cast("double"))
            .otherwise(F.coalesce("on_sum", F.lit(0.0)) + F.coalesce("_on_add", F.lit(0.0)))
            .alias("on_sum"),
            F.coalesce("allowed_sum", F.lit(0.0)).alias("allowed_sum"),
            F.coalesce("allowed_n", F.lit(0)).alias("allowed_n"),
            F.coalesce("emitted", F.lit(False)).alias("emitted"),
        )

        in_order = Window.partitionBy(*key).orderBy("seq")
        allowed = (
            classed.filter(F.col("class") == traffic_ops.ALLOWED)
            .withColumn("_k", F.row_number().over(in_order))
            .withColumn("_run", F.sum("traffic").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        )
        refired = allowed.join(merged, key, "left").select(
            *key,
            (F.coalesce("allowed_n", F.lit(0)) + F.col("_k")).cast("int").alias("firing"),
            (F.coalesce("on_sum", F.lit(0.0)) + F.coalesce("allowed_sum", F.lit(0.0)) + F.col("_run")).alias("traffic"),
        )
        allowed_add = allowed.groupBy(*key).agg(
            F.sum("traffic").alias("_a_sum"), F.count(F.lit(1)).cast("int").alias("_a_n")
        )
        updated = merged.join(allowed_add, key, "full").select(
            *key,
            "on_sum",
            (F.coalesce("allowed_sum", F.lit(0.0)) + F.coalesce("_a_sum", F.lit(0.0))).alias("allowed_sum"),
            (F.coalesce("allowed_n", F.lit(0)) + F.coalesce("_a_n", F.lit(0))).cast("int").alias("allowed_n"),
            F.coalesce("emitted", F.lit(False)).alias("emitted"),
        )
        closed = (
            F.lit(m_after).cast("bigint") >= later(F.col("window_end_ms"), self.delay_ms)
            if m_after is not None else F.lit(False)
        )
        due = updated.filter(closed & ~F.col("emitted") & F.col("on_sum").isNotNull())
        first = due.select(*key, F.lit(0).alias("firing"), F.col("on_sum").alias("traffic"))
        self.store.append("firings", batch_id, first.unionByName(refired))
        self.store.append(
            "late", batch_id, classed.filter(F.col("class") == traffic_ops.TOO_LATE).select(*LATE.fieldNames())
        )

        emitted = F.col("emitted") | (closed & F.col("on_sum").isNotNull())
        expired = (
            F.lit(m_after).cast("bigint") >= later(F.col("window_end_ms"), self.delay_ms + self.lateness_ms)
            if m_after is not None else F.lit(False)
        )
        keep = updated.withColumn("emitted", emitted).filter(~(expired & F.col("emitted"))).filter(
            ~(expired & F.col("on_sum").isNull())
        )
        self.store.write_version("windows", batch_id, keep.select(*WINDOWS.fieldNames()))
        self.store.write_version("hwm", batch_id, self.spark.createDataFrame([(m_after,)], HWM))
        for df in (classed, prev_windows, parsed):
            df.unpersist()

    # end of input ---------------------------------------------------------------

    def _before(self, table: str, batch_id: int, schema: T.StructType) -> DataFrame:
        """The state before a batch: after an end of input, if that came last."""
        batches = [v for v in self.store.versions("hwm") if v < batch_id]
        last = batches[-1] if batches else -1
        if last in self.store.versions("ended_hwm"):
            return self.store.read_version(f"ended_{table}", last, schema)
        return self.store.latest_version(table, batch_id, schema)

    def finish(self) -> None:
        """The input has ended: emit the on-time total of every open window.

        The watermark moves to the end of the last open window, and the state
        says so.  If more input follows after all, its rows for these windows
        are late: each gives an updated total or goes to the late rows.
        """
        batches = self.store.versions("hwm")
        if not batches or batches[-1] in self.store.versions("ended_hwm"):
            return
        last = batches[-1]
        windows = self.store.read_version("windows", last, WINDOWS)
        is_due = ~F.col("emitted") & F.col("on_sum").isNotNull()
        due = windows.filter(is_due).select(
            "protocol", "window_start_ms", "window_end_ms", F.lit(0).alias("firing"), F.col("on_sum").alias("traffic")
        )
        self.store.append("final_firings", last, due)
        self.store.write_version("ended_windows", last, windows.withColumn("emitted", F.col("emitted") | is_due))
        open_until = windows.filter(is_due).select(later(F.col("window_end_ms"), self.delay_ms).alias("max_ts"))
        reached = self.store.read_version("hwm", last, HWM).unionByName(open_until)
        self.store.write_version("ended_hwm", last, reached.agg(F.max("max_ts").alias("max_ts")))

    def firings(self) -> DataFrame:
        return self.store.appended("firings", FIRINGS).unionByName(self.store.appended("final_firings", FIRINGS))

    def late(self) -> DataFrame:
        return self.store.appended("late", LATE)

    def rejects(self) -> DataFrame:
        return self.store.appended("rejects", REJECTS)


class StoppedForDrill(Exception):
    """Raised to interrupt a job in a recovery drill."""


def run_traffic_job(spark: SparkSession, source: str, target: str, checkpoint: str,
                    size_ms: int = traffic_ops.WINDOW_MS, delay_ms: int = 0, lateness_ms: int = 2000,
                    max_files_per_trigger: int = 1, finish: bool = True,
                    stop_after: int | None = None) -> TrafficWindowJob:
    """Run the traffic job over a line source folder until its current end.

    ``stop_after`` stops the run once that batch id has been committed (for
    recovery drills); ``finish`` closes all windows when the input has ended.
    """
    job = TrafficWindowJob(spark, target, size_ms, delay_ms, lateness_ms, stop_after)
    stream = read_lines(spark, source, streaming=True, max_files_per_trigger=max_files_per_trigger)
    try:
        run_to_end(stream, job.process, checkpoint)
    except Exception as exc:
        if stop_after is None or "StoppedForDrill" not in str(exc):
            raise
    if finish and stop_after is None:
        job.finish()
    return job
