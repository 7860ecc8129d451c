"""Routing and parsing of scanner messages.

A scanner sends one JSON message per host it scanned, plus an end marker
(an empty ``ResourceInfo`` object) when a task finishes.  Every stage here is
a projection or a filter over the message table, so it runs map-side inside
whole-stage code generation with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assetlens import schemas
from assetlens.functions.json import is_empty_object, json_object, parse_components
from assetlens.operators.common import pin_columns

ROUTE_MARKER = "marker"
ROUTE_SCAN = "scan"
ROUTE_INVALID = "invalid"


def _route_expr(info_is_empty):
    return F.when(info_is_empty.isNull(), ROUTE_INVALID).when(info_is_empty, ROUTE_MARKER).otherwise(ROUTE_SCAN)


def route_scan_messages(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Classify each message as ``marker``, ``scan`` or ``invalid``.

    Input has ``seq`` and the raw text in ``value_col``.  Output keeps every
    input column and adds ``route``, ``task_id`` (the envelope's TaskID as
    text, null for invalid lines) and ``envelope`` (the parsed envelope, null if
    the line is not one JSON object).
    Only the shape of ``ResourceInfo`` decides the route.
    """
    parsed = pin_columns(lines, envelope=json_object(F.col(value_col), schemas.SCAN_ENVELOPE))
    parsed = pin_columns(parsed, _info_is_empty=is_empty_object(F.col("envelope.ResourceInfo")))
    route = _route_expr(F.col("_info_is_empty"))
    return (
        parsed.withColumn("route", route)
        .withColumn("task_id", F.when(F.col("route") != ROUTE_INVALID, F.col("envelope.TaskID")))
        .drop("_info_is_empty")
    )


def _parse_payload(routed: DataFrame) -> DataFrame:
    payload = F.from_json(F.col("envelope.ResourceInfo"), schemas.SCAN_PAYLOAD)
    with_payload = pin_columns(routed, payload=payload)
    return pin_columns(
        with_payload,
        open_services=parse_components(F.col("payload.OpenServiceOfPort")),
        middleware=parse_components(F.col("payload.MessageOrientedMiddleware")),
        databases=parse_components(F.col("payload.DataBaseInfo")),
    )


def _complete(df: DataFrame):
    required = [
        F.col("envelope.ResourceName"),
        F.col("envelope.TaskID"),
        F.col("envelope.ScanTime"),
        F.col("payload.DeviceIPAddress"),
        F.col("payload.IPAddressOwnership"),
        F.col("payload.DeviceType"),
        F.col("payload.OSInfo"),
        F.col("payload.SystemFingerprintInfo"),
        F.col("payload.Running"),
        F.col("open_services"),
        F.col("middleware"),
        F.col("databases"),
    ]
    cond = F.col("payload").isNotNull()
    for c in required:
        cond = cond & c.isNotNull()
    return cond


def _scan_columns(df: DataFrame, keep: list[str]) -> DataFrame:
    return df.select(
        *keep,
        F.col("envelope.ResourceName").alias("resource_name"),
        F.col("envelope.TaskID").alias("task_id"),
        F.col("envelope.ScanTime").alias("scan_time"),
        F.col("payload.DeviceIPAddress").alias("ip"),
        F.col("payload.IPAddressOwnership").alias("ip_address_ownership"),
        F.col("payload.DeviceType").alias("device_type"),
        F.col("payload.OSInfo").alias("os_info"),
        F.col("payload.SystemFingerprintInfo").alias("system_fingerprint_info"),
        F.col("payload.Running").alias("running"),
        "open_services",
        "middleware",
        "databases",
    )


def parse_payloads(routed: DataFrame) -> DataFrame:
    """The ``scan`` route with its payload parsed and a ``_complete`` flag.

    Callers that need both scans and incomplete rejects can cache this frame
    so each payload is parsed once (see :func:`split_parsed`).
    """
    parsed = _parse_payload(routed.filter(F.col("route") == ROUTE_SCAN))
    return parsed.withColumn("_complete", _complete(parsed))


def split_parsed(parsed: DataFrame, keep: list[str] | None = None):
    """``(scans, incomplete)`` from :func:`parse_payloads` output."""
    keep = keep or ["seq"]
    return _scan_columns(parsed.filter(F.col("_complete")), keep), parsed.filter(~F.col("_complete"))


def split_scans(routed: DataFrame, keep: list[str] | None = None):
    """Parse the ``scan`` route into typed scans and incomplete rejects.

    Returns ``(scans, incomplete)``.  A scan needs the three envelope fields
    and all nine payload keys non-null, with the three component arrays being
    JSON arrays.  ``keep`` lists extra input columns to carry (``seq`` by
    default).
    """
    return split_parsed(parse_payloads(routed), keep)


def parse_scans(routed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed scan rows (see :func:`split_scans`)."""
    return split_scans(routed, keep)[0]


def scan_rejects(routed: DataFrame, value_col: str = "value", parsed: DataFrame | None = None) -> DataFrame:
    """Messages that cannot be used: ``(seq, line, reason)``.

    ``reason`` is ``invalid`` for unroutable messages and ``incomplete`` for
    host scans missing a required field.  ``parsed`` reuses an existing
    :func:`parse_payloads` result.
    """
    invalid = routed.filter(F.col("route") == ROUTE_INVALID).select(
        "seq", F.col(value_col).alias("line"), F.lit("invalid").alias("reason")
    )
    incomplete = (parsed if parsed is not None else parse_payloads(routed)).filter(~F.col("_complete"))
    incomplete = incomplete.select(
        "seq", F.col(value_col).alias("line"), F.lit("incomplete").alias("reason")
    )
    return invalid.unionByName(incomplete)


def task_end_markers(routed: DataFrame) -> DataFrame:
    """Tasks with at least one end marker: ``(task_id, markers, first_seq)``.

    A plain grouped count with map-side partial aggregation, so a task with
    very many markers still shuffles one row per map task.
    """
    return (
        routed.filter((F.col("route") == ROUTE_MARKER) & F.col("task_id").isNotNull())
        .groupBy("task_id")
        .agg(F.count(F.lit(1)).alias("markers"), F.min("seq").alias("first_seq"))
    )


def redelivered_messages(routed: DataFrame, value_col: str = "value") -> DataFrame:
    """Lines delivered more than once: ``(first_seq, last_seq, copies, route)``.

    Lines are compared byte for byte by grouping on the text itself; the
    partial aggregate sends each distinct line once per map task, so a line
    repeated many times does not multiply shuffle volume.
    """
    grouped = routed.groupBy(F.col(value_col).alias("line")).agg(
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.count(F.lit(1)).alias("copies"),
        F.first("route").alias("route"),
    )
    return grouped.filter(F.col("copies") >= 2).select("first_seq", "last_seq", "copies", "route")
