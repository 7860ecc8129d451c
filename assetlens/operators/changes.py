"""Change capture: reading, normalising and folding table changelogs.

A changelog envelope carries ``before``/``after`` row images, an ``op``
(``r`` snapshot read, ``c`` create, ``u`` update, ``d`` delete) and the
binlog position ``source.(file, pos, row)`` that orders changes.

Folding a changelog into the current table is an aggregation, not a loop:
every change becomes a tombstone for its old key and/or a put for its new
key, tagged with its binlog position, and the state of a key is the event
with the greatest position (a tombstone is a non-null event with
``live = false``, so it wins over earlier puts instead of being skipped).
``max`` over that tagged struct combines map-side, so a key changed very
often does not gather its changes into one task.  Deliveries repeated under
a later ``seq`` carry the same position and so count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assetlens import schemas
from assetlens.functions.json import is_json_object, keep_numbers, plain_numbers
from assetlens.operators.common import pin_columns
from assetlens.operators.sequences import running_max_within

KNOWN_OPS = ["r", "c", "u", "d"]
TYPE_NAMES = {"c": "insert", "r": "read", "u": "update", "d": "delete"}

_ENVELOPE_TEXT = T.StructType(
    [
        T.StructField("before", T.StringType(), True),
        T.StructField("after", T.StringType(), True),
        T.StructField("op", T.StringType(), True),
        T.StructField("ts_ms", T.LongType(), True),
        T.StructField("source", T.StringType(), True),
    ]
)


def parse_envelopes(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``env`` (the envelope with images as JSON text), ``src`` (the
    parsed source block) and ``well_formed`` (line and source are objects)."""
    env = F.from_json(F.col(value_col), _ENVELOPE_TEXT)
    out = pin_columns(lines, env=env, _line_is_object=is_json_object(F.col(value_col)))
    out = pin_columns(
        out,
        src=F.from_json(F.col("env.source"), schemas.CHANGE_SOURCE),
        _source_is_object=F.coalesce(is_json_object(F.col("env.source")), F.lit(False)),
    )
    return out.withColumn("well_formed", F.col("_line_is_object") & F.col("_source_is_object")).drop(
        "_source_is_object"
    )


def read_changelog(envelopes: DataFrame, database: str, table: str) -> DataFrame:
    """One table's envelopes: ``(seq, received_at, op, before, after, file,
    pos, row, ts_ms)`` with images kept as JSON text."""
    picked = envelopes.filter(
        F.col("_line_is_object")
        & (F.col("src.db") == database)
        & (F.col("src.table") == table)
    )
    return picked.select(
        "seq",
        "received_at",
        F.col("env.op").alias("op"),
        F.col("env.before").alias("before"),
        F.col("env.after").alias("after"),
        F.col("src.file").alias("file"),
        F.col("src.pos").alias("pos"),
        F.col("src.row").alias("row"),
        F.col("env.ts_ms").alias("ts_ms"),
    )


def change_rejects(envelopes: DataFrame, value_col: str = "value") -> DataFrame:
    """Lines that cannot be applied: ``malformed`` or ``unknown_op``."""
    reason = F.when(~F.col("well_formed"), F.lit("malformed")).when(
        ~F.coalesce(F.col("env.op").isin(KNOWN_OPS), F.lit(False)), F.lit("unknown_op")
    )
    return (
        envelopes.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select("seq", F.col(value_col).alias("line"), "reason")
    )


def normalize_changes(envelopes: DataFrame, value_col: str = "value") -> DataFrame:
    """Any table's changes in one shape: ``(seq, database, table, type,
    before, after)`` with map images (empty map when missing) that keep
    numbers as the line has them."""
    empty = F.create_map().cast("map<string,string>")

    def as_map(c: Column) -> Column:
        read = F.from_json(c, "map<string,string>")
        return F.coalesce(F.transform_values(read, lambda _, value: plain_numbers(value)), empty)

    kind = F.create_map(*[x for k, v in TYPE_NAMES.items() for x in (F.lit(k), F.lit(v))])
    picked = envelopes.filter(
        F.col("_line_is_object") & F.coalesce(F.col("env.op").isin(KNOWN_OPS), F.lit(False))
    )
    images = F.from_json(keep_numbers(F.col(value_col)), "before string, after string")
    picked = pin_columns(picked, images=images)
    return picked.select(
        "seq",
        F.col("src.db").alias("database"),
        F.col("src.table").alias("table"),
        kind[F.col("env.op")].alias("type"),
        as_map(F.col("images.before")).alias("before"),
        as_map(F.col("images.after")).alias("after"),
    )


def type_changes(
    envelopes: DataFrame, row_schema: T.StructType, database: str, table: str, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Applicable changes of one table with images bound to ``row_schema``.

    Output keeps ``seq``, ``received_at``, ``op``, binlog ``file``, ``pos``,
    ``row`` and typed ``before``/``after`` structs (null when missing).  The
    before-image is read from ``before`` only.  ``keep`` names further columns
    of the envelope to carry, such as ``env.ts_ms``.
    """
    picked = envelopes.filter(
        F.col("well_formed")
        & (F.col("src.db") == database)
        & (F.col("src.table") == table)
        & F.coalesce(F.col("env.op").isin(KNOWN_OPS), F.lit(False))
    )
    return picked.select(
        "seq",
        "received_at",
        F.col("env.op").alias("op"),
        F.col("src.file").alias("file"),
        F.col("src.pos").alias("pos"),
        F.col("src.row").alias("row"),
        F.from_json(F.col("env.before"), row_schema).alias("before"),
        F.from_json(F.col("env.after"), row_schema).alias("after"),
        *keep,
    )


def change_events(changes: DataFrame, key: str, columns: list[str], keep: tuple[str, ...] = ()) -> DataFrame:
    """Tombstones and puts: ``(seq, received_at, key, event)`` and the columns to ``keep``.

    ``event`` is ``struct(phase=1, file, pos, row, step, live, row image)``;
    a delete or update removes ``before.<key>`` (step 0), a snapshot read,
    create or update puts ``after`` under ``after.<key>`` (step 1).  Images
    whose key is null produce no event.
    """
    after_image = F.struct(*[F.col(f"after.{c}").alias(c) for c in columns])
    null_image = F.when(F.lit(False), after_image)

    def event(step: int, live: bool, img: Column) -> Column:
        return F.struct(
            F.lit(1).alias("phase"),
            F.col("file").alias("file"),
            F.col("pos").alias("pos"),
            F.col("row").alias("row"),
            F.lit(step).alias("step"),
            F.lit(live).alias("live"),
            img.alias("image"),
        )

    tomb = F.when(
        F.col("op").isin("d", "u") & F.col(f"before.{key}").isNotNull(),
        F.struct(F.col(f"before.{key}").alias("k"), event(0, False, null_image).alias("e")),
    )
    put = F.when(
        F.col("op").isin("r", "c", "u") & F.col(f"after.{key}").isNotNull(),
        F.struct(F.col(f"after.{key}").alias("k"), event(1, True, after_image).alias("e")),
    )
    exploded = changes.select(
        "seq", "received_at", *keep, F.explode(F.array_compact(F.array(tomb, put))).alias("_ev")
    )
    return exploded.select("seq", "received_at", F.col("_ev.k").alias(key), F.col("_ev.e").alias("event"), *keep)


def snapshot_events(snapshot: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Rows of a starting snapshot as phase-0 puts: ``(key, event)``."""
    null_pos = F.lit(None)
    return snapshot.select(
        F.col(key),
        F.struct(
            F.lit(0).alias("phase"),
            null_pos.cast("string").alias("file"),
            null_pos.cast("bigint").alias("pos"),
            null_pos.cast("int").alias("row"),
            F.lit(1).alias("step"),
            F.lit(True).alias("live"),
            F.struct(*[F.col(c) for c in columns]).alias("image"),
        ).alias("event"),
    )


def fold_events(events: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Current live rows: the greatest event per key, tombstones dropped."""
    final = events.groupBy(key).agg(F.max("event").alias("_last"))
    live = final.filter(F.col("_last.live"))
    return live.select(*[F.col(f"_last.image.{c}").alias(c) for c in columns])


def apply_changes(changes: DataFrame, key: str, columns: list[str], snapshot: DataFrame | None = None) -> DataFrame:
    """Fold typed changes (and an optional starting snapshot with one row per
    key) into the current table."""
    events = change_events(changes, key, columns).select(key, "event")
    if snapshot is not None:
        events = snapshot_events(snapshot, key, columns).unionByName(events)
    return fold_events(events, key, columns)


def state_as_of(
    facts: DataFrame,
    fact_key: str,
    changes: DataFrame,
    key: str,
    columns: list[str],
    snapshot: DataFrame | None = None,
    edges: list[int] | None = None,
) -> DataFrame:
    """Facts plus ``_state``: the key's row image as the changes received at or
    before each fact left it (changes first on equal ``received_at``).

    ``_state`` is the winning event struct (``live`` false or null when the
    key is absent).  Later changes never revise a fact's state.  The state is
    a running maximum of events in arrival order, computed in bounded time
    buckets (see :func:`running_max_within`), so a hot key is not gathered
    into one task.  ``edges`` are time-bucket edges over arrival time in
    epoch microseconds (see :func:`assetlens.operators.sequences.bucket_edges`).
    """
    events = change_events(changes, key, columns)
    payload_type = T.StructType([facts.schema[c] for c in facts.columns])
    ev_rows = events.select(
        F.col(key).alias("_k"),
        F.unix_micros("received_at").alias("_t"),
        F.lit(0).alias("_tb"),
        F.col("seq").alias("_s"),
        F.col("event").alias("_ev"),
        F.lit(None).cast("long").alias("_fact"),
        F.lit(None).cast(payload_type).alias("_payload"),
    )
    fact_rows = facts.select(
        F.col(fact_key).alias("_k"),
        F.unix_micros("received_at").alias("_t"),
        F.lit(1).alias("_tb"),
        F.col("seq").alias("_s"),
        F.lit(None).cast(events.schema["event"].dataType).alias("_ev"),
        F.col("seq").alias("_fact"),
        F.struct(*[F.col(c) for c in facts.columns]).alias("_payload"),
    )
    both = ev_rows.unionByName(fact_rows)
    ran = running_max_within(both, ["_k"], ["_t", "_tb", "_s"], "_ev", "_state", time_col="_t", edges=edges)
    out = ran.filter(F.col("_fact").isNotNull()).select(
        *[F.col(f"_payload.{c}").alias(c) for c in facts.columns], "_state"
    )
    if snapshot is not None:
        snap = snapshot_events(snapshot, key, columns).select(
            F.col(key).alias("_snap_key"), F.col("event").alias("_snap")
        )
        out = out.join(snap, F.col(fact_key) == F.col("_snap_key"), "left")
        out = out.withColumn("_state", F.greatest("_state", "_snap")).drop("_snap_key", "_snap")
    return out
