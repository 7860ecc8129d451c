"""Traffic windows, lateness and message patterns."""

from __future__ import annotations

from collections import defaultdict

import brute
from helpers import expect, rows

from assetlens.plans import events


def _ms(ts):
    return None if ts is None else int(ts.timestamp() * 1000)


def test_parse_traffic(spark, base):
    evs, rejects = brute.parse_traffic(base)
    expect(rows(events.parse_traffic(spark, base), ["seq", "protocol", "traffic", "ts_ms"]),
           [(e["seq"], e["protocol"], e["traffic"], e["ts_ms"]) for e in evs])
    expect(rows(events.traffic_rejects(spark, base)), rejects)


def test_tumbling_and_report(spark, base):
    evs, _ = brute.parse_traffic(base)
    sums = defaultdict(float)
    for e in evs:
        sums[(e["protocol"], (e["ts_ms"] // 10_000) * 10_000)] += e["traffic"]
    got = {(r["protocol"], _ms(r["window_start"])): r for r in events.tumbling_traffic(spark, base).collect()}
    assert set(got) == set(sums)
    for k, v in sums.items():
        assert brute.close(got[k]["traffic"], v)
        assert _ms(got[k]["window_end"]) == k[1] + 10_000
    reports = {(r["protocol"], r["window_start_ms"]): r["report"] for r in events.traffic_window_report(spark, base).collect()}
    for k, v in sums.items():
        head, num = reports[k].split(": ")
        assert head == f"{k[1]}~{k[1] + 10_000}"
        assert brute.close(float(num), v) and ("." in num or "E" in num)


def test_lateness_classes(spark, base):
    evs, _ = brute.parse_traffic(base)
    want = [(c["seq"], c["protocol"], c["window_start_ms"], c["cls"], c["m"]) for c in brute.classes(evs)]
    got = events.traffic_lateness_classes(spark, base)
    got_rows = [(r["seq"], r["protocol"], _ms(r["window_start"]), r["class"], r["max_before_ms"]) for r in got.collect()]
    from collections import Counter

    assert Counter(got_rows) == Counter(want)


def test_watermarked_and_late(spark, base):
    evs, _ = brute.parse_traffic(base)
    sums = defaultdict(float)
    for c in brute.classes(evs, delay=2000, lateness=0):
        if c["cls"] == "on_time":
            sums[(c["protocol"], c["window_start_ms"])] += c["traffic"]
    got = {(r["protocol"], _ms(r["window_start"])): r["traffic"] for r in events.watermarked_traffic(spark, base).collect()}
    assert set(got) == set(sums) and all(brute.close(got[k], v) for k, v in sums.items())
    want = brute.late_window_updates(evs)
    got = {(r["protocol"], _ms(r["window_start"]), r["firing"]): r["traffic"] for r in events.late_window_updates(spark, base).collect()}
    assert set(got) == {w[:3] for w in want}
    assert all(brute.close(got[w[:3]], w[3]) for w in want)
    late = [(c["seq"], c["protocol"], c["traffic"], c["ts_ms"]) for c in brute.classes(evs) if c["cls"] == "too_late"]
    expect(rows(events.late_records(spark, base)), late)


def test_patterns(spark, base):
    msgs = brute.load(base, "user_messages")
    expect(rows(events.detect_repeats(spark, base)), brute.detect_repeats(msgs))
    expect(rows(events.detect_changes(spark, base)), brute.detect_changes(msgs))


def test_patterns_fixed_case(spark):
    from assetlens.operators.patterns import detect_changes, detect_repeats

    df = spark.createDataFrame(
        [(1, "001", "TMD", 1000), (2, "002", "hehe", 2000), (3, "001", "hehe", 3000), (4, "002", "xixi", 4000),
         (5, "001", "TMD", 4100), (6, "001", "TMD", 5000)],
        "seq long, user_id string, message string, event_ms long",
    )
    assert [tuple(r) for r in detect_repeats(df).collect()] == [("001", 1, 5, 6, 1000, 5000)]
    assert [tuple(r) for r in detect_changes(df).collect()] == [("001", 3, 5, 3000, 4100)]


def test_patterns_across_time_blocks(spark):
    """Matches straddling the internal time-block boundaries are all found."""
    from assetlens.operators.patterns import detect_changes, detect_repeats

    rows_in = []
    seq = 0
    for base_ms in (59_000, 119_990, 179_999, 240_000):
        for d in (0, 1500, 2900, 4800, 4999):
            seq += 1
            rows_in.append((seq, "u", "TMD" if d != 2900 else "x", base_ms + d))
    df = spark.createDataFrame(rows_in, "seq long, user_id string, message string, event_ms long")
    msgs = [dict(seq=s, user_id=u, message=m, event_ms=t) for s, u, m, t in rows_in]
    expect(rows(detect_repeats(df, block_ms=60_000)), brute.detect_repeats(msgs))
    expect(rows(detect_changes(df, block_ms=60_000)), brute.detect_changes(msgs))


def test_in_order_messages(spark, base):
    msgs = brute.load(base, "user_messages")
    kept = brute.in_order(msgs)
    assert sorted(r["seq"] for r in events.in_order_messages(spark, base).collect()) == sorted(m["seq"] for m in kept)
