"""Order across topic partitions, on records shaped like the source's.  All messages are made up for the test."""

from __future__ import annotations

import random
from datetime import datetime, timezone

from assetlens.operators import sequences
from assetlens.sources.topics import in_arrival_order, topic_lines, topic_options


def test_one_order_over_all_partitions(spark, monkeypatch):
    rng = random.Random(8)
    records = [(p, o, 1000 + 3 * o + rng.randrange(-20, 20), f"m{p}.{o}") for p in range(5) for o in range(rng.randrange(60))]
    timed, newest = [], {}
    for p, o, t, v in records:
        newest[p] = max(t, newest.get(p, t))
        timed.append((newest[p], p, o, v))
    want = {v: i for i, (*_, v) in enumerate(sorted(timed))}
    rng.shuffle(records)
    df = spark.createDataFrame(records, "partition int, offset long, timestamp_ms long, value string")
    for rows in (2_000_000, 7):
        monkeypatch.setattr(sequences.bucket_edges, "__defaults__", (rows,))
        assert {r.value: r.position for r in in_arrival_order(df).collect()} == want


def test_lines_of_records(spark):
    at = datetime(2026, 3, 2, tzinfo=timezone.utc)
    df = spark.createDataFrame([(p, o, at, b" x\n") for p in range(3) for o in range(4)], "partition int, offset long, timestamp timestamp, value binary")
    lines = topic_lines(df).collect()
    assert len({r.seq for r in lines}) == 12 and {r.value for r in lines} == {" x\n"}
    assert topic_options("a:1", "g") == {"kafka.bootstrap.servers": "a:1", "startingOffsets": "earliest", "kafka.group.id": "g"}
