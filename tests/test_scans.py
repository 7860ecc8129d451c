"""Scan routing, parsing and per-scan fields against the brute-force rules."""

from __future__ import annotations

import json

import brute
from helpers import expect, rows

from assetlens.plans import assets


def test_route_scan_messages(spark, base):
    want = [(r["seq"], r["route"], r["task_id"] if r["route"] != "invalid" else None) for r in brute.routed(base)]
    expect(rows(assets.route_scan_messages(spark, base)), want)


def test_parse_scans(spark, base):
    want = [
        (s["seq"], s["resource_name"], s["task_id"], s["scan_time"], s["ip"], s["ip_address_ownership"],
         s["device_type"], s["os_info"], s["system_fingerprint_info"], s["running"],
         s["open_services"], s["middleware"], s["databases"])
        for s in brute.parsed(base)
    ]
    expect(rows(assets.parse_scans(spark, base)), want)


def test_scan_rejects_partition_the_input(spark, base):
    expect(rows(assets.scan_rejects(spark, base)), brute.scan_rejects(base))
    routed = brute.routed(base)
    markers = sum(r["route"] == "marker" for r in routed)
    assert len(brute.parsed(base)) + markers + len(brute.scan_rejects(base)) == len(routed)


def test_task_end_markers(spark, base):
    acc = {}
    for r in brute.routed(base):
        if r["route"] == "marker" and r["task_id"] is not None:
            n, first = acc.get(r["task_id"], (0, None))
            acc[r["task_id"]] = (n + 1, r["seq"] if first is None else min(first, r["seq"]))
    expect(rows(assets.task_end_markers(spark, base)), [(k, n, f) for k, (n, f) in acc.items()])


def test_redelivered_messages(spark, base):
    groups = {}
    for r in brute.routed(base):
        groups.setdefault(r["line"], []).append(r)
    want = [(min(x["seq"] for x in g), max(x["seq"] for x in g), len(g), g[0]["route"])
            for g in groups.values() if len(g) > 1]
    expect(rows(assets.redelivered_messages(spark, base)), want)


def test_fingerprints(spark, base):
    want = [(s["seq"], brute.fingerprint(s)) for s in brute.parsed(base)]
    expect(rows(assets.build_fingerprints(spark, base)), want)


def test_serialize_components_round_trips(spark, base):
    got = {r["seq"]: r for r in assets.serialize_components(spark, base).collect()}
    for s in brute.parsed(base):
        r = got[s["seq"]]
        for col, arr in (("open_service_of_port", s["open_services"]),
                         ("message_oriented_middleware", s["middleware"]),
                         ("data_base_info", s["databases"])):
            want = [{k: v for k, v in zip(("name", "port", "version"), c) if v is not None} for c in arr]
            assert json.loads(r[col]) == want
            for obj_text in r[col][1:-1].split("},{"):
                if obj_text:
                    keys = list(json.loads("{" + obj_text.strip("{}") + "}").keys())
                    assert keys == [k for k in ("name", "port", "version") if k in keys]


def test_normalize_scan_times(spark, base):
    want = []
    for s in brute.parsed(base):
        dt = brute.scan_day(s["scan_time"])
        ms = None if dt is None else int(dt.timestamp() * 1000)
        want.append((s["seq"], ms, brute.day_text(dt), brute.lookback(dt)))
    expect(rows(assets.normalize_scan_times(spark, base), ["seq", "scan_ms", "scan_day", "lookback_day"]), want)


def test_geolocate(spark, base):
    find = brute.region_lookup(base)
    want = [(s["seq"], s["ip"], brute.ip_num(s["ip"]), find(brute.ip_num(s["ip"]))) for s in brute.parsed(base)]
    expect(rows(assets.geolocate(spark, base)), want)


def test_geolocate_plans_a_hash_join(spark, small):
    plan = assets.geolocate(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan
    assert "HashJoin" in plan
