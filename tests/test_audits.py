"""The reports for operators against plain Python loops over the same tables."""

from __future__ import annotations

import ipaddress
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import brute
from helpers import expect, rows
from pyspark.sql import functions as F
from assetlens.operators.quantiles import exact_quantiles
from assetlens.plans import audits, changes

UTC = timezone.utc
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def by_host(base):
    hosts = defaultdict(list)
    for scan in sorted(brute.parsed(base), key=lambda s: s["seq"]):
        hosts[scan["ip"]].append(scan)
    return hosts


def aware(t):
    return t if t.tzinfo else t.replace(tzinfo=UTC)


def epoch_ms(t):
    return (aware(t) - EPOCH) // timedelta(milliseconds=1)


def smallest(values, percent):
    """The smallest value that at least ``percent`` of the values do not exceed."""
    values = sorted(values)
    return next((v for i, v in enumerate(values, 1) if 100 * i >= percent * len(values)), None)


def test_os_change_history(spark, base):
    want = []
    for ip, scans in by_host(base).items():
        first = {}
        for s in scans:
            first.setdefault(s["os_info"], s["seq"])
        moves = sum(a["os_info"] != b["os_info"] for a, b in zip(scans, scans[1:]))
        want.append((ip, list(first), list(first.values()), len(scans), moves, scans[-1]["os_info"]))
    expect(rows(audits.os_change_history(spark, base)), want)


def test_service_changes(spark, base):
    want = []
    for ip, scans in by_host(base).items():
        for a, b in zip(scans, scans[1:]):
            old, new = ({p for _, p, _ in s["open_services"] if p is not None} for s in (a, b))
            want += [(b["seq"], p, "opened", ip, b["task_id"], a["seq"]) for p in new - old]
            want += [(b["seq"], p, "closed", ip, b["task_id"], a["seq"]) for p in old - new]
    expect(rows(audits.service_changes(spark, base)), want)


def test_component_census(spark, base):
    hosts, installs = defaultdict(set), Counter()
    for ip, scans in by_host(base).items():
        for kind, column in (("service", "open_services"), ("middleware", "middleware"), ("database", "databases")):
            for name, _, version in scans[-1][column]:
                hosts[kind, name, version].add(ip)
                installs[kind, name, version] += 1
    expect(rows(audits.component_census(spark, base)), [(*k, len(v), installs[k]) for k, v in hosts.items()])


def test_alarm_incidents(spark, base):
    raised = defaultdict(set)
    for seq, _, _, alarm in brute.evaluate_scan_history(base):
        raised[seq].add(alarm)
    want = []
    for ip, scans in by_host(base).items():
        for kind in {k for s in scans for k in raised[s["seq"]]}:
            run = []
            for s in [*scans, None]:
                if s is not None and kind in raised[s["seq"]]:
                    run.append(s)
                elif run:
                    want.append((ip, kind, run[0]["seq"], run[-1]["seq"], len(run), len({r["task_id"] for r in run}), s is None))
                    run = []
    got = audits.alarm_incidents(spark, base)
    expect(rows(got, ["ip", "alarm", "first_seq", "last_seq", "scans", "tasks", "ongoing"]), want)
    arrived = {s["seq"]: s["received_at"].replace(tzinfo=None) for s in brute.parsed(base)}
    for r in got.select("first_seq", "last_seq", F.date_format("first_at", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("a"),
                        F.date_format("last_at", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("b")).collect():
        assert (r.a, r.b) == tuple(arrived[s].isoformat(" ", "microseconds") for s in (r.first_seq, r.last_seq))


def test_alarm_asset_down(spark, base):
    hosts, limit = by_host(base), datetime(2026, 3, 8, tzinfo=UTC)
    want = []
    for ip in brute.apply_changes(base):
        last = max(hosts.get(ip, []), key=lambda s: (s["received_at"], s["seq"]), default=None)
        if last is None or aware(last["received_at"]) <= limit:
            want.append((ip, "ABNORMAL_ASSET_DOWN", last and epoch_ms(last["received_at"]), last and last["task_id"]))
    expect(rows(audits.alarm_asset_down(spark, base).withColumn("last_seen", F.unix_millis("last_seen"))), want)


def test_inventory_history(spark, base):
    got = audits.inventory_history(spark, base)
    live = ["ips", *audits.STATE_COLUMNS]
    assert rows(got.filter("live"), live) == rows(changes.apply_changes(spark, base), live)
    sent = {r["seq"]: brute.loads(r["line"]).get("ts_ms") for r in brute.load(base, "change_log") if isinstance(brute.loads(r["line"]), dict)}
    states = {ip: [[None, None]] for ip in brute.inventory_by_ip(brute.load(base, "asset_inventory"))}
    open_now, seen = set(states), set()
    for c in sorted(brute.changes(base, "assetdb", "assets_base"), key=lambda c: (tuple((x is not None, x) for x in c["pos"]), c["seq"])):
        if c["pos"] in seen:
            continue
        seen.add(c["pos"])
        at = sent[c["seq"]]
        for image, ops, put in ((c["before"], "du", False), (c["after"], "rcu", True)):
            ip = image and image.get("ips")
            if ip is None or c["op"] not in ops:
                continue
            if ip in open_now:
                states[ip][-1][1] = at
                open_now.discard(ip)
            if put:
                states.setdefault(ip, []).append([at, None])
                open_now.add(ip)
    want = [(ip, i, *span, ip in open_now and i == len(spans)) for ip, spans in states.items() for i, span in enumerate(spans, 1)]
    expect(rows(got, ["ips", "version", "valid_from_ms", "valid_to_ms", "live"]), want)


def well_formed(text):
    try:
        return "%" not in text and bool(ipaddress.ip_address(text))
    except ValueError:
        return False


def test_blacklist_hygiene(spark, base):
    scanned = {s["ip"] for s in brute.parsed(base)}
    want = []
    for ip, copies in Counter(r["ip"] for r in brute.load(base, "ip_blacklist")).items():
        if ip is None or well_formed(ip) or ip in scanned:
            continue
        text = ip.strip(brute.BLANKS)
        reason = "empty" if not text else "padded" if well_formed(text) else "malformed"
        want.append((ip, reason, copies, text if reason == "padded" else None))
    expect(rows(audits.blacklist_hygiene(spark, base)), want)


def test_scan_arrival_lag(spark, base):
    groups = defaultdict(list)
    for s in brute.parsed(base):
        at, scanned = aware(s["received_at"]), brute.scan_day(s["scan_time"])
        timed = scanned and (epoch_ms(at) - epoch_ms(scanned), (at.date() - scanned.date()).days)
        groups[s["task_id"], at.strftime("%Y%m%d")].append(timed)
    want = []
    for key, all_scans in groups.items():
        timed = [t for t in all_scans if t]
        lags = [lag for lag, _ in timed]
        want.append((*key, len(all_scans), len(all_scans) - len(timed), *[smallest(lags, p) for p in (50, 95, 99)],
                     max(lags, default=None), max((d for _, d in timed), default=None)))
    expect(rows(audits.scan_arrival_lag(spark, base)), want)


def test_scan_arrival_lag_reads_the_messages_once(spark, small):
    lags = audits.scan_arrival_lag(spark, small)
    lags.collect()
    plan = lags._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("FileScan") == 1


def test_watermark_delay_sizing(spark, base):
    needed = defaultdict(list)
    for e in brute.classes(brute.parse_traffic(base)[0]):
        end = e["window_start_ms"] + 10_000
        needed[e["protocol"]].append((0 if e["m"] is None or e["m"] < end else e["m"] - end + 1, e["traffic"]))
    want = []
    for protocol, found in needed.items():
        delays = [d for d, _ in found]
        lost = [t for d, t in found if d > 2000]
        want.append((protocol, len(found), sum(d > 0 for d in delays), len(lost), float(sum(lost)),
                     smallest(delays, 95), smallest(delays, 99), max(delays)))
    expect(rows(audits.watermark_delay_sizing(spark, base)), want)


def test_quantiles_across_blocks(spark):
    values = [-200_000, -1, 0, 0, 59_999, 60_000, 500_000, 500_000, 10**12]
    counts = spark.createDataFrame([("a", v, n) for v, n in Counter(values).items()] + [("a", None, 5), ("b", None, 1)], "k string, v long, n long")
    percents = {f"p{p}": p for p in (1, 25, 50, 75, 99, 100)}
    expect(rows(exact_quantiles(counts, ["k"], "v", "n", percents)), [("a", *[smallest(values, p) for p in percents.values()])])
