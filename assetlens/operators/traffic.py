"""Traffic logs: parsing, tumbling windows and late-data handling.

Lateness is judged against a global, per-record watermark: ``M`` is the
greatest event time among all earlier arrivals, whatever the protocol.  An
event is ``on_time`` while ``M < end + delay``, ``allowed`` while ``M`` is
within ``lateness`` after that, and ``too_late`` beyond.  ``M`` is a global
running maximum, computed in bounded buckets of arrival order (see
:mod:`assetlens.operators.sequences`) so no single task sees every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assetlens.functions.text import field, split_fields, strict_double, strict_long, strip_blanks
from assetlens.functions.times import timestamp_of
from assetlens.operators.common import pin_columns
from assetlens.operators.sequences import max_before

ON_TIME, ALLOWED, TOO_LATE = "on_time", "allowed", "too_late"
WINDOW_MS = 10_000
_LAST_MS, _FIRST_MS = 2**63 - 1, -(2**63)


def later(ms, by: int):
    """A time some milliseconds later; the last possible one where there is none."""
    return F.coalesce(F.try_add(ms, F.lit(by).cast("bigint")), F.lit(_LAST_MS))


def parse_fields(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Traffic lines with their three typed fields and whether all are there.

    Callers that need both events and rejects can cache this frame, so each
    line is parsed once (see :func:`split_parsed`).
    """
    fields = pin_columns(lines, _f=split_fields(F.col(value_col)))
    out = pin_columns(
        fields,
        _protocol=strip_blanks(field(F.col("_f"), 0)),
        _traffic=strict_double(strip_blanks(field(F.col("_f"), 1))),
        _ts_ms=strict_long(strip_blanks(field(F.col("_f"), 2))),
    )
    ok = (F.size("_f") >= 3) & F.col("_traffic").isNotNull() & F.col("_ts_ms").isNotNull()
    return out.withColumn("_ok", F.coalesce(ok, F.lit(False)))


def split_parsed(parsed: DataFrame, value_col: str = "value", keep: list[str] | None = None):
    """``(events, rejects)`` from :func:`parse_fields` output."""
    keep = keep or ["seq"]
    events = parsed.filter("_ok").select(
        *keep,
        F.col("_protocol").alias("protocol"),
        F.col("_traffic").alias("traffic"),
        F.col("_ts_ms").alias("ts_ms"),
        timestamp_of(F.col("_ts_ms")).alias("ts"),
    )
    return events, parsed.filter("not _ok").select(*keep, F.col(value_col).alias("line"))


def parse_traffic(lines: DataFrame, value_col: str = "value", keep: list[str] | None = None):
    """``(events, rejects)`` from ``protocol,traffic,epoch_ms`` lines.

    Fields are split on ``,`` (trailing empty fields dropped), trimmed of
    characters up to U+0020; extra fields are ignored.  ``events`` has
    ``seq, protocol, traffic, ts_ms, ts``; ``rejects`` keeps the raw line.
    """
    return split_parsed(parse_fields(lines, value_col), value_col, keep)


def with_window(events: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Add epoch-aligned ``window_start_ms`` / ``window_end_ms``.

    The first and the last window end where 64-bit times do.
    """
    ts, size = F.col("ts_ms"), F.lit(size_ms).cast("bigint")
    start = F.coalesce(F.try_subtract(ts, F.pmod(ts, size)), F.lit(_FIRST_MS))
    end = F.coalesce(F.try_add(ts, size - F.pmod(ts, size)), F.lit(_LAST_MS))
    return events.withColumn("window_start_ms", start).withColumn("window_end_ms", end)


def tumbling_traffic(events: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Sum per protocol and tumbling window, however late the events are."""
    return (
        with_window(events, size_ms)
        .groupBy("protocol", "window_start_ms", "window_end_ms")
        .agg(F.sum("traffic").alias("traffic"))
    )


def as_window_times(df: DataFrame) -> DataFrame:
    return df.withColumn("window_start", timestamp_of(F.col("window_start_ms"))).withColumn(
        "window_end", timestamp_of(F.col("window_end_ms"))
    )


def report_text(start_ms, end_ms, traffic):
    """``<start_ms>~<end_ms>: <sum>`` with the sum as decimal text (``3.0``)."""
    return F.concat(
        start_ms.cast("string"), F.lit("~"), end_ms.cast("string"), F.lit(": "), traffic.cast("string")
    )


def lateness_classes(
    events: DataFrame, size_ms: int = WINDOW_MS, delay_ms: int = 0, lateness_ms: int = 2000, edges=None
) -> DataFrame:
    """Events plus windows, ``max_before_ms`` (``M``) and ``class``.

    ``edges`` are the arrival-order bucket edges over ``seq``.
    """
    windowed = max_before(with_window(events, size_ms), "seq", "ts_ms", "max_before_ms", edges=edges)
    m = F.col("max_before_ms")
    close = later(F.col("window_end_ms"), delay_ms)
    cls = (
        F.when(m.isNull() | (m < close), F.lit(ON_TIME))
        .when(m < later(close, lateness_ms), F.lit(ALLOWED))
        .otherwise(F.lit(TOO_LATE))
    )
    return windowed.withColumn("class", cls)


def accepted_window_sums(classes: DataFrame) -> DataFrame:
    """Per (protocol, window): the sum of on-time events only."""
    return (
        classes.filter(F.col("class") == ON_TIME)
        .groupBy("protocol", "window_start_ms", "window_end_ms")
        .agg(F.sum("traffic").alias("traffic"))
    )


def late_window_updates(classes: DataFrame) -> DataFrame:
    """Firings: the on-time total as firing 0, then one firing per allowed
    event in arrival order with the running total including it.

    Only allowed events (a small share) are ordered, within their own
    (protocol, window), so the window partitions stay small.
    """
    on_time = accepted_window_sums(classes)
    first = on_time.select(
        "protocol", "window_start_ms", "window_end_ms", F.lit(0).alias("firing"), "traffic"
    )
    in_order = Window.partitionBy("protocol", "window_start_ms").orderBy("seq")
    late = (
        classes.filter(F.col("class") == ALLOWED)
        .withColumn("firing", F.row_number().over(in_order))
        .withColumn(
            "_running",
            F.sum("traffic").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        )
    )
    base = on_time.select(
        "protocol", "window_start_ms", F.col("traffic").alias("_base")
    )
    refired = late.join(base, ["protocol", "window_start_ms"], "left").select(
        "protocol",
        "window_start_ms",
        "window_end_ms",
        "firing",
        (F.coalesce(F.col("_base"), F.lit(0.0)) + F.col("_running")).alias("traffic"),
    )
    return first.unionByName(refired)
