"""Reports over scans and alarms against brute-force counts."""

from __future__ import annotations

from collections import defaultdict

import brute
from helpers import expect, rows

from assetlens.plans import assets


def _days(base):
    return {s["seq"]: brute.day_text(brute.scan_day(s["scan_time"])) for s in brute.parsed(base)}


def test_alarm_counts_by_day(spark, base):
    day = _days(base)
    acc = defaultdict(lambda: [0, set()])
    for seq, task, ip, alarm in brute.evaluate_alarms(base):
        a = acc[(day[seq], task, alarm)]
        a[0] += 1
        a[1].add(ip)
    expect(rows(assets.alarm_counts_by_day(spark, base)), [(*k, n, len(ips)) for k, (n, ips) in acc.items()])


def test_approx_distinct_hosts_within_error(spark, base):
    day = _days(base)
    acc = defaultdict(lambda: [0, set()])
    for s in brute.parsed(base):
        a = acc[(day[s["seq"]], s["task_id"])]
        a[0] += 1
        a[1].add(s["ip"])
    got = {(r["scan_day"], r["task_id"]): r for r in assets.approx_distinct_hosts_per_day(spark, base).collect()}
    assert set(got) == set(acc)
    for k, (n, ips) in acc.items():
        assert got[k]["scans"] == n
        assert abs(got[k]["hosts"] - len(ips)) <= 0.05 * len(ips)


def test_scans_per_region(spark, base):
    day = _days(base)
    find = brute.region_lookup(base)
    acc = defaultdict(lambda: [0, set()])
    for s in brute.parsed(base):
        n = brute.ip_num(s["ip"])
        a = acc[(find(n), day[s["seq"]])]
        a[0] += 1
        if n is not None:
            a[1].add(n)
    expect(rows(assets.scans_per_region(spark, base)), [(*k, n, len(h)) for k, (n, h) in acc.items()])


def test_new_hosts_per_day(spark, base):
    inv = brute.inventory_by_ip(brute.load(base, "asset_inventory"))
    first = {}
    for s in sorted(brute.parsed(base), key=lambda s: s["seq"]):
        if s["ip"] not in inv and s["ip"] not in first:
            first[s["ip"]] = brute.day_text(brute.scan_day(s["scan_time"]))
    counts = defaultdict(int)
    for d in first.values():
        counts[d] += 1
    expect(rows(assets.new_hosts_per_day(spark, base)), list(counts.items()))


def test_task_scan_report(spark, base):
    listed = {t["task_id"] for t in brute.load(base, "scan_tasks")}
    scans = brute.parsed(base)
    alarms = brute.evaluate_alarms(base)
    markers = defaultdict(int)
    for r in brute.routed(base):
        if r["route"] == "marker" and r["task_id"] is not None:
            markers[r["task_id"]] += 1
    tasks = listed | {s["task_id"] for s in scans} | set(markers)
    want = []
    for t in tasks:
        mine = [s for s in scans if s["task_id"] == t]
        want.append((t, t in listed, len(mine), len({s["ip"] for s in mine}),
                     sum(1 for a in alarms if a[1] == t), markers.get(t, 0)))
    expect(rows(assets.task_scan_report(spark, base)), want)


def test_latest_scan_and_profile(spark, base):
    dic = brute.dictionary(base)
    names = {v[0]: v for v in dic.values()}
    find = brute.region_lookup(base)
    scans = brute.parsed(base)
    latest, count = {}, defaultdict(int)
    for s in scans:
        count[s["ip"]] += 1
        if s["ip"] not in latest or s["seq"] > latest[s["ip"]]["seq"]:
            latest[s["ip"]] = s
    want = [(ip, s["seq"], s["task_id"], s["scan_time"], s["os_info"], find(brute.ip_num(ip)),
             ",".join(str(i) for i in brute.label_ids(s, dic)), len(s["open_services"]), count[ip])
            for ip, s in latest.items()]
    expect(rows(assets.latest_scan_per_host(spark, base)), want)
    prof = [(ip, i, names[i][1], names[i][2], s["seq"]) for ip, s in latest.items() for i in brute.label_ids(s, dic)]
    expect(rows(assets.host_label_profile(spark, base)), prof)


def test_write_labeled_scans(spark, base):
    import json

    dic = brute.dictionary(base)
    find = brute.region_lookup(base)
    got = {r["seq"]: r for r in assets.write_labeled_scans(spark, base).collect()}
    scans = brute.parsed(base)
    assert set(got) == {s["seq"] for s in scans}
    for s in scans:
        r = got[s["seq"]]
        assert (r["resource_name"], r["task_id"], r["scan_time"], r["device_ip_address"], r["device_type"],
                r["os_info"], r["system_fingerprint_info"], r["running"]) == (
            s["resource_name"], s["task_id"], s["scan_time"], s["ip"], s["device_type"], s["os_info"],
            s["system_fingerprint_info"], s["running"])
        assert r["ip_address_ownership"] == find(brute.ip_num(s["ip"]))
        assert r["label_id"] == ",".join(str(i) for i in brute.label_ids(s, dic))
        assert r["collect_type"] == 1
        want = [{k: v for k, v in zip(("name", "port", "version"), c) if v is not None} for c in s["open_services"]]
        assert json.loads(r["open_service_of_port"]) == want
