"""Streaming message patterns in event-time order, with a buffer for stragglers.

Events behind the watermark (``event_ms < M - delay``, ``M`` the greatest
event time of all earlier arrivals) are dropped, exactly per record, with
``M`` carried across batches.  The others may still arrive out of order, so
they are kept until the watermark has passed them, and a match is written when
no event that could alter it can count any more: once ``M`` is more than
``delay`` past its last event.  Each match is written once, however the input
is cut into batches.

The buffer is bounded by time: it holds the events that a later match can
begin with, those less than the pattern's span behind the watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assetlens import schemas
from assetlens.operators import patterns as pattern_ops
from assetlens.operators.sequences import max_before, next_above
from assetlens.session import prepare
from assetlens.streaming.runner import run_to_end
from assetlens.streaming.store import BatchStore
from assetlens.streaming.traffic_jobs import StoppedForDrill

HWM = T.StructType([T.StructField("max_ms", T.LongType(), True), T.StructField("ended", T.BooleanType(), True)])
EVENT = T.StructType(
    [
        T.StructField("user_id", T.StringType(), True),
        T.StructField("seq", T.LongType(), True),
        T.StructField("event_ms", T.LongType(), True),
        T.StructField("message", T.StringType(), True),
    ]
)
MATCH = T.StructType(
    [T.StructField("pattern", T.StringType(), True), T.StructField("user_id", T.StringType(), True)]
    + [T.StructField(c, T.LongType(), True) for c in ("first_seq", "mid_seq", "last_seq", "first_ms", "last_ms", "released_by")]
)


class MessagePatternJob:
    def __init__(self, spark: SparkSession, target: str, word: str = pattern_ops.BANNED_WORD,
                 times: int = 3, repeat_within_ms: int = 5000, change_within_ms: int = 2000,
                 delay_ms: int = 0, stop_after: int | None = None):
        self.spark = prepare(spark)
        self.store = BatchStore(spark, target)
        self.word, self.times = word, times
        self.repeat_within, self.change_within, self.delay = repeat_within_ms, change_within_ms, delay_ms
        self.stop_after = stop_after
        self.store.init_version("hwm", spark.createDataFrame([], HWM))
        self.store.init_version("buffer", spark.createDataFrame([], EVENT))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._process(batch, batch_id)
        if self.stop_after is not None and batch_id > self.stop_after:
            raise StoppedForDrill(batch_id)

    def _reached(self, batch_id: int) -> int | None:
        return self.store.latest_version("hwm", batch_id, HWM).agg(F.max("max_ms")).first()[0]

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        before = self._reached(batch_id)
        marked = max_before(batch.select(*EVENT.fieldNames()), "seq", "event_ms", "_m")
        m = F.greatest(F.col("_m"), F.lit(before).cast("bigint"))
        marked = self.store.keep("batch_events", batch_id, marked.withColumn("_m", m))
        newest = marked.agg(F.max("event_ms")).first()[0]
        after = max([v for v in (before, newest) if v is not None], default=None)
        kept = marked.filter(F.col("_m").isNull() | (F.col("event_ms") >= F.col("_m") - F.lit(self.delay)))
        pool = self.store.latest_version("buffer", batch_id, EVENT).unionByName(kept.select(*EVENT.fieldNames()))
        pool = self.store.keep("batch_pool", batch_id, pool)

        found = self._matches(pool, before)
        if after is not None:
            found = found.where(F.col("last_ms") + F.lit(self.delay) < F.lit(after))
        records = marked.where(F.col("_m").isNull() | (F.col("event_ms") > F.col("_m"))).select("event_ms", "seq")
        found = next_above(found, F.col("last_ms") + F.lit(self.delay), records, F.col("event_ms"), ["seq"], "_by")
        self.store.append("matches", batch_id, found.withColumn("released_by", F.col("_by.seq")).select(*MATCH.fieldNames()))

        if after is not None:
            behind = F.lit(after - self.delay) - F.col("event_ms")
            is_hit = F.coalesce(F.col("message").contains(self.word), F.lit(False))
            pool = pool.where((behind < self.change_within) | (is_hit & (behind < self.repeat_within)))
        self.store.write_version("buffer", batch_id, pool)
        self._mark(batch_id, after, False)
        self.store.forget("buffer", batch_id)

    def _matches(self, pool: DataFrame, before: int | None) -> DataFrame:
        """Matches of both patterns that were not final when ``M`` was ``before``."""
        repeats = pattern_ops.detect_repeats(pool, "user_id", self.word, self.times, self.repeat_within)
        changes = pattern_ops.detect_changes(pool, "user_id", self.change_within).withColumn("mid_seq", F.lit(None).cast("long"))
        both = repeats.withColumn("pattern", F.lit("repeat")).unionByName(changes.withColumn("pattern", F.lit("change")))
        return both if before is None else both.where(F.col("last_ms") + F.lit(self.delay) >= F.lit(before))

    def _mark(self, batch_id: int, reached: int | None, ended: bool) -> None:
        row = (F.lit(reached).cast("long").alias("max_ms"), F.lit(ended).alias("ended"))
        self.store.write_version("hwm", batch_id, self.spark.range(0, 1, 1, 1).select(*row))
        self.store.forget("hwm", batch_id)

    def finish(self) -> None:
        """The input has ended: write the matches that still waited for stragglers.

        If input follows after all, its first batch takes the place of this one.
        """
        batches = self.store.versions("hwm")
        if not batches or self.store.read_version("hwm", batches[-1], HWM).where("ended").head(1):
            return
        batch_id = batches[-1] + 1
        pool = self.store.latest_version("buffer", batch_id, EVENT)
        found = self._matches(pool, self._reached(batch_id)).withColumn("released_by", F.lit(None).cast("long"))
        self.store.append("matches", batch_id, found.select(*MATCH.fieldNames()))
        self.store.write_version("buffer", batch_id, pool)
        self._mark(batch_id, self._reached(batch_id), True)

    def matches(self) -> DataFrame:
        """Both patterns; ``released_by`` is the event that made a match final, null if the input ended first."""
        return self.store.appended("matches", MATCH)

    def repeats(self) -> DataFrame:
        return self.matches().where("pattern = 'repeat'").drop("pattern", "released_by")

    def changes(self) -> DataFrame:
        return self.matches().where("pattern = 'change'").drop("pattern", "mid_seq", "released_by")


def run_message_patterns(spark: SparkSession, source: str, target: str, checkpoint: str,
                         max_files_per_trigger: int = 1, stop_after: int | None = None, **params):
    """Run both patterns over a folder of message files until its current end."""
    job = MessagePatternJob(spark, target, stop_after=stop_after, **params)
    stream = (
        spark.readStream.schema(schemas.USER_MESSAGES)
        .option("maxFilesPerTrigger", str(max_files_per_trigger))
        .parquet(source)
    )
    try:
        run_to_end(stream, job.process, checkpoint)
    except Exception as exc:
        if stop_after is None or "StoppedForDrill" not in str(exc):
            raise
    else:
        job.finish()
    return job
