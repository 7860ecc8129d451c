"""Plans against their reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime, timezone

import duckdb
import pytest
from helpers import norm

from assetlens.plans import assets, changes, events

CASES = {
    "parse_traffic": (events.parse_traffic, events.PARSE_TRAFFIC_SQL),
    "traffic_rejects": (events.traffic_rejects, events.TRAFFIC_REJECTS_SQL),
    "tumbling_traffic": (events.tumbling_traffic, events.TUMBLING_TRAFFIC_SQL),
    "traffic_lateness_classes": (events.traffic_lateness_classes, events.TRAFFIC_LATENESS_CLASSES_SQL),
    "late_records": (events.late_records, events.LATE_RECORDS_SQL),
    "watermarked_traffic": (events.watermarked_traffic, events.WATERMARKED_TRAFFIC_SQL),
    "late_window_updates": (events.late_window_updates, events.LATE_WINDOW_UPDATES_SQL),
    "detect_repeats": (events.detect_repeats, events.DETECT_REPEATS_SQL),
    "detect_changes": (events.detect_changes, events.DETECT_CHANGES_SQL),
    "parse_with_dead_letters": (changes.parse_with_dead_letters, changes.PARSE_WITH_DEAD_LETTERS_SQL),
    "dead_letters": (changes.dead_letters, changes.DEAD_LETTERS_SQL),
    "label_dictionary": (assets.label_dictionary, assets.LABEL_DICTIONARY_SQL),
}


def _value(v):
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        return int(v.timestamp() * 1000)
    return norm(v)


def _duck(base: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(base):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(base, f)}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


@pytest.mark.parametrize("name", sorted(CASES))
def test_plan_matches_reference_sql(spark, base, name):
    plan, sql = CASES[name]
    cols, want = _duck(base, sql)
    got = plan(spark, base).select(*cols).collect()
    assert Counter(tuple(_value(x) for x in r) for r in got) == Counter(tuple(_value(x) for x in r) for r in want)
