"""Batch plans over the traffic logs and the user message stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlens.functions.times import timestamp_of
from assetlens.operators import patterns as pattern_ops
from assetlens.operators import traffic as traffic_ops
from assetlens.operators.sequences import max_before
from assetlens.plans import stages
from assetlens.sources.tables import read_table

WINDOW_MS = traffic_ops.WINDOW_MS


def traffic_events(spark: SparkSession, base_dir: str, keep: list[str] | None = None):
    return traffic_ops.parse_traffic(stages.lines(spark, base_dir, "traffic_logs"), keep=keep)


def parse_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed traffic events ``(seq, protocol, traffic, ts_ms, ts)``."""
    return traffic_events(spark, base_dir)[0]


def traffic_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Traffic lines that do not parse, verbatim."""
    return traffic_events(spark, base_dir)[1]


def tumbling_traffic(spark: SparkSession, base_dir: str, size_ms: int = WINDOW_MS) -> DataFrame:
    sums = traffic_ops.tumbling_traffic(parse_traffic(spark, base_dir), size_ms)
    return traffic_ops.as_window_times(sums).select("protocol", "window_start", "window_end", "traffic")


def traffic_window_report(spark: SparkSession, base_dir: str, size_ms: int = WINDOW_MS) -> DataFrame:
    sums = traffic_ops.tumbling_traffic(parse_traffic(spark, base_dir), size_ms)
    return sums.select(
        "protocol",
        "window_start_ms",
        traffic_ops.report_text(F.col("window_start_ms"), F.col("window_end_ms"), F.col("traffic")).alias("report"),
    )


def lateness(spark: SparkSession, base_dir: str, size_ms: int = WINDOW_MS, delay_ms: int = 0,
             lateness_ms: int = 2000) -> DataFrame:
    return traffic_ops.lateness_classes(
        parse_traffic(spark, base_dir), size_ms, delay_ms, lateness_ms,
        edges=stages.seq_edges(spark, base_dir, "traffic_logs"),
    )


def traffic_lateness_classes(spark: SparkSession, base_dir: str, size_ms: int = WINDOW_MS, delay_ms: int = 0,
                             lateness_ms: int = 2000) -> DataFrame:
    """Each event's class against the global per-record watermark."""
    classes = lateness(spark, base_dir, size_ms, delay_ms, lateness_ms)
    return classes.select(
        "seq",
        "protocol",
        timestamp_of(F.col("window_start_ms")).alias("window_start"),
        "class",
        "max_before_ms",
    )


def watermarked_traffic(spark: SparkSession, base_dir: str, size_ms: int = WINDOW_MS,
                        delay_ms: int = 2000) -> DataFrame:
    """Window sums of the rows accepted under a bounded-disorder watermark."""
    classes = lateness(spark, base_dir, size_ms, delay_ms, 0)
    sums = traffic_ops.accepted_window_sums(classes)
    return traffic_ops.as_window_times(sums).select("protocol", "window_start", "window_end", "traffic")


def late_window_updates(spark: SparkSession, base_dir: str, size_ms: int = WINDOW_MS, delay_ms: int = 0,
                        lateness_ms: int = 2000) -> DataFrame:
    """On-time total per window, then a new total per allowed late row."""
    firings = traffic_ops.late_window_updates(lateness(spark, base_dir, size_ms, delay_ms, lateness_ms))
    return traffic_ops.as_window_times(firings).select(
        "protocol", "window_start", "window_end", "firing", "traffic"
    )


def late_records(spark: SparkSession, base_dir: str, size_ms: int = WINDOW_MS, delay_ms: int = 0,
                 lateness_ms: int = 2000) -> DataFrame:
    """Events that arrive after their window's grace period."""
    classes = lateness(spark, base_dir, size_ms, delay_ms, lateness_ms)
    return classes.filter(F.col("class") == traffic_ops.TOO_LATE).select("seq", "protocol", "traffic", "ts_ms")


def messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "user_messages")


def detect_repeats(spark: SparkSession, base_dir: str, word: str = pattern_ops.BANNED_WORD, times: int = 3,
                   within_ms: int = 5000) -> DataFrame:
    return pattern_ops.detect_repeats(messages(spark, base_dir), "user_id", word, times, within_ms)


def detect_changes(spark: SparkSession, base_dir: str, within_ms: int = 2000) -> DataFrame:
    return pattern_ops.detect_changes(messages(spark, base_dir), "user_id", within_ms)


def in_order_messages(spark: SparkSession, base_dir: str, delay_ms: int = 0) -> DataFrame:
    """Messages not behind the global watermark of earlier arrivals."""
    marked = max_before(messages(spark, base_dir), "seq", "event_ms", "_m")
    return marked.filter(
        F.col("_m").isNull() | (F.col("event_ms") >= F.col("_m") - F.lit(delay_ms))
    ).drop("_m")


# Reference SQL (DuckDB dialect) for the traffic and pattern plans, over views
# named after the stored tables.  Used by the test suite as an independent
# statement of each plan's result.

_TRAFFIC_FIELDS_SQL = r"""
fields AS (
    SELECT seq, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM traffic_logs
),
trimmed AS (
    SELECT seq, line, len(f) AS n,
           regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS p,
           regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t,
           regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS m
    FROM fields
),
typed AS (
    SELECT seq, line, p AS protocol,
           CASE WHEN regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(t AS DOUBLE) END AS traffic,
           CASE WHEN regexp_full_match(m, '[+-]?[0-9]+') THEN TRY_CAST(m AS BIGINT) END AS ts_ms,
           n
    FROM trimmed
),
events AS (
    SELECT seq, protocol, traffic, ts_ms FROM typed
    WHERE n >= 3 AND traffic IS NOT NULL AND ts_ms IS NOT NULL
)"""

PARSE_TRAFFIC_SQL = "WITH" + _TRAFFIC_FIELDS_SQL + """
SELECT seq, protocol, traffic, ts_ms, epoch_ms(ts_ms) AS ts FROM events
"""

TRAFFIC_REJECTS_SQL = "WITH" + _TRAFFIC_FIELDS_SQL + """
SELECT seq, line FROM traffic_logs WHERE seq NOT IN (SELECT seq FROM events)
"""

TUMBLING_TRAFFIC_SQL = "WITH" + _TRAFFIC_FIELDS_SQL + """
SELECT protocol, epoch_ms(floor(ts_ms / 10000)::BIGINT * 10000) AS window_start,
       epoch_ms(floor(ts_ms / 10000)::BIGINT * 10000 + 10000) AS window_end, sum(traffic) AS traffic
FROM events GROUP BY 1, 2, 3
"""


def _classes_sql(delay_ms: int, lateness_ms: int) -> str:
    return "WITH" + _TRAFFIC_FIELDS_SQL + f""",
marked AS (
    SELECT *, floor(ts_ms / 10000)::BIGINT * 10000 AS ws,
           max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
    FROM events
),
classes AS (
    SELECT *, CASE WHEN m IS NULL OR m < ws + 10000 + {delay_ms} THEN 'on_time'
                   WHEN m < ws + 10000 + {delay_ms} + {lateness_ms} THEN 'allowed'
                   ELSE 'too_late' END AS class
    FROM marked
)"""


TRAFFIC_LATENESS_CLASSES_SQL = _classes_sql(0, 2000) + """
SELECT seq, protocol, epoch_ms(ws) AS window_start, class, m AS max_before_ms FROM classes
"""

LATE_RECORDS_SQL = _classes_sql(0, 2000) + """
SELECT seq, protocol, traffic, ts_ms FROM classes WHERE class = 'too_late'
"""

WATERMARKED_TRAFFIC_SQL = _classes_sql(2000, 0) + """
SELECT protocol, epoch_ms(ws) AS window_start, epoch_ms(ws + 10000) AS window_end, sum(traffic) AS traffic
FROM classes WHERE class = 'on_time' GROUP BY 1, 2, 3
"""

LATE_WINDOW_UPDATES_SQL = _classes_sql(0, 2000) + """,
on_time AS (
    SELECT protocol, ws, sum(traffic) AS total FROM classes WHERE class = 'on_time' GROUP BY 1, 2
),
allowed AS (
    SELECT protocol, ws,
           row_number() OVER (PARTITION BY protocol, ws ORDER BY seq) AS firing,
           sum(traffic) OVER (PARTITION BY protocol, ws ORDER BY seq
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
    FROM classes WHERE class = 'allowed'
)
SELECT protocol, epoch_ms(ws) AS window_start, epoch_ms(ws + 10000) AS window_end, 0 AS firing,
       total AS traffic FROM on_time
UNION ALL
SELECT a.protocol, epoch_ms(a.ws), epoch_ms(a.ws + 10000), a.firing, coalesce(o.total, 0) + a.running
FROM allowed a LEFT JOIN on_time o ON a.protocol = o.protocol AND a.ws = o.ws
"""

DETECT_REPEATS_SQL = """
WITH hits AS (
    SELECT user_id, seq, event_ms,
           lead(seq, 1) OVER w AS mid_seq, lead(seq, 2) OVER w AS last_seq, lead(event_ms, 2) OVER w AS last_ms
    FROM user_messages WHERE contains(message, 'TMD')
    WINDOW w AS (PARTITION BY user_id ORDER BY event_ms, seq)
)
SELECT user_id, seq AS first_seq, mid_seq, last_seq, event_ms AS first_ms, last_ms
FROM hits WHERE last_seq IS NOT NULL AND last_ms - event_ms < 5000
"""

DETECT_CHANGES_SQL = """
WITH pairs AS (
    SELECT user_id, seq, event_ms, message,
           lead(seq) OVER w AS next_seq, lead(event_ms) OVER w AS next_ms, lead(message) OVER w AS next_msg
    FROM user_messages
    WINDOW w AS (PARTITION BY user_id ORDER BY event_ms, seq)
)
SELECT user_id, seq AS first_seq, next_seq AS last_seq, event_ms AS first_ms, next_ms AS last_ms
FROM pairs WHERE next_seq IS NOT NULL AND next_ms - event_ms < 2000 AND message IS DISTINCT FROM next_msg
"""
