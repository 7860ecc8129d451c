"""Labels, inventory lookups, alarm rules and inventory writes."""

from __future__ import annotations

import re

import brute
from helpers import expect, rows

from assetlens.plans import assets

NOW_MS = "1773014400000"


def test_label_dictionary(spark, base):
    want = [(k, *v) for k, v in brute.dictionary(base).items()]
    expect(rows(assets.label_dictionary(spark, base)), want)


def test_match_and_collect_labels(spark, base):
    dic = brute.dictionary(base)
    names = {v[0]: v for v in dic.values()}
    scans = brute.parsed(base)
    want_match = [(s["seq"], i, names[i][1], names[i][2]) for s in scans for i in brute.label_ids(s, dic)]
    expect(rows(assets.match_labels(spark, base)), want_match)
    want_ids = [(s["seq"], ",".join(str(i) for i in brute.label_ids(s, dic))) for s in scans]
    expect(rows(assets.collect_label_ids(spark, base)), want_ids)


def test_enrich_with_inventory(spark, base):
    inv = brute.inventory_by_ip(brute.load(base, "asset_inventory"))
    want = []
    for s in brute.parsed(base):
        r = inv.get(s["ip"])
        want.append((s["seq"], s["ip"], r is not None, *(r[c] if r else None for c in (
            "os_info", "attribution_group", "responsible_person", "is_permitted"))))
    expect(rows(assets.enrich_with_inventory(spark, base)), want)


def test_evaluate_alarms_and_single_rules(spark, base):
    want = brute.evaluate_alarms(base)
    expect(rows(assets.evaluate_alarms(spark, base)), want)
    for kind, plan in (("ABNORMAL_OPEN_PORT", assets.alarm_open_ports),
                       ("ABNORMAL_ASSET_CHANGE", assets.alarm_os_changed),
                       ("ABNORMAL_ASSET_NO_GROUP", assets.alarm_unowned),
                       ("ABNORMAL_ASSET_UNKNOWN", assets.alarm_unmanaged),
                       ("ABNORMAL_PROESS", assets.alarm_blacklisted)):
        expect(rows(plan(spark, base)), [w for w in want if w[3] == kind])


def test_evaluate_scan_history(spark, base):
    expect(rows(assets.evaluate_scan_history(spark, base)), brute.evaluate_scan_history(base))


def test_write_alarms(spark, base):
    out = assets.write_alarms(spark, base).collect()
    assert len(out) == len(brute.evaluate_alarms(base))
    ids = [r["event_id"] for r in out]
    assert len(set(ids)) == len(ids)
    assert all(re.fullmatch(r"[0-9a-f]{32}", i) for i in ids)
    again = {r["event_id"] for r in assets.write_alarms(spark, base).collect()}
    assert again == set(ids)
    for r in out:
        assert r["event_title"] == "异常资产" and r["event_level"] == "III" and r["event_count"] == "1"
        assert r["event_time"] == "2026-03-09 00:00:00"
        assert r["event_target_ip"] == r["event_affected_dev"]


def _labeled_scans(base):
    dic = brute.dictionary(base)
    inv = brute.inventory_by_ip(brute.load(base, "asset_inventory"))
    out = []
    for s in brute.parsed(base):
        out.append(dict(s, label_id=",".join(str(i) for i in brute.label_ids(s, dic)), known=s["ip"] in inv))
    return out


def test_new_and_known_scans_partition(spark, base):
    scans = _labeled_scans(base)
    expect(rows(assets.new_scans(spark, base)), [(s["seq"], s["ip"], s["os_info"], s["label_id"]) for s in scans if not s["known"]])
    expect(rows(assets.known_scans(spark, base)), [(s["seq"], s["ip"], s["os_info"], s["label_id"]) for s in scans if s["known"]])


def _latest(scans):
    latest = {}
    for s in scans:
        if s["ip"] not in latest or s["seq"] > latest[s["ip"]]["seq"]:
            latest[s["ip"]] = s
    return latest


def test_upsert_inventory(spark, base):
    scans = _labeled_scans(base)
    new = _latest([s for s in scans if not s["known"]])
    known = _latest([s for s in scans if s["known"]])
    cols = ["asset_id", "ips", "ip_address", "os_info", "collection_time", "type", "attribution_group",
            "responsible_person", "is_permitted"]
    inserts = [(ip, ip, ip, s["os_info"], NOW_MS, s["label_id"], None, None, None) for ip, s in new.items()]
    updates = []
    for r in brute.load(base, "asset_inventory"):
        s = known.get(r["ips"])
        if s is None:
            updates.append(tuple(r[c] for c in cols))
        else:
            updates.append((r["asset_id"], s["ip"], s["ip"], s["os_info"], NOW_MS, s["label_id"],
                            r["attribution_group"], r["responsible_person"], r["is_permitted"]))
    expect(rows(assets.insert_new_assets(spark, base), cols), inserts)
    expect(rows(assets.update_known_assets(spark, base), cols), updates)
    expect(rows(assets.upsert_inventory(spark, base), cols), updates + inserts)


def test_finish_tasks(spark, base):
    marked = {r["task_id"] for r in brute.routed(base) if r["route"] == "marker" and r["task_id"] is not None}
    want = []
    for t in brute.load(base, "scan_tasks"):
        if t["task_id"] in marked:
            want.append((t["task_id"], t["task_name"], 2, t["create_time"], "2026-03-09 00:00:00"))
        else:
            want.append((t["task_id"], t["task_name"], t["task_state"], t["create_time"], t["finish_time"]))
    expect(rows(assets.finish_tasks(spark, base)), want)


def test_labels_beyond_the_broadcast_limit(spark, base, monkeypatch):
    """A dictionary over the size limit takes the join path, with the same result."""
    from assetlens.operators import labels

    monkeypatch.setattr(labels, "MAX_BROADCAST_LABELS", 0)
    dic = brute.dictionary(base)
    names = {v[0]: v for v in dic.values()}
    scans = brute.parsed(base)
    expect(rows(assets.match_labels(spark, base)),
           [(s["seq"], i, names[i][1], names[i][2]) for s in scans for i in brute.label_ids(s, dic)])
    expect(rows(assets.collect_label_ids(spark, base)),
           [(s["seq"], ",".join(str(i) for i in brute.label_ids(s, dic))) for s in scans])


def test_distinct_texts_with_their_labels(spark, base):
    dic = brute.dictionary(base)
    texts = {}
    for s in brute.parsed(base):
        texts.setdefault(brute.fingerprint(s).lower(), []).append((s["seq"], ",".join(str(i) for i in brute.label_ids(s, dic))))
    expect(rows(assets.labels_by_distinct_text(spark, base)),
           [(t, len(found), min(found)[0], max(found)[0], found[0][1]) for t, found in texts.items()])


KINDS = {  # event type and description of each alarm kind
    "OPEN_PORT": ("caeb35e1f83740cdae23256c43993ce3", "开放了超过阈值数量的端口/服务"),
    "ASSET_CHANGE": ("4e9c17e2ce384e62b6c9513363734c03", "疑似资产被替换"),
    "ASSET_NO_GROUP": ("20f75493ed6545599b6243e05acb8e64", "资产未配置所属单位、责任人"),
    "ASSET_UNKNOWN": ("0340328f7c3349298f723391676d0b04", "未在纳管范围内却已经在线联网的资产"),
    "PROESS": ("8e498d7349094e49a245c33ca1139471", "由后门、木马、病毒等恶意程序引起的端口进程异常变化"),
}


def test_writes_survive_a_repeated_batch(spark, small, tmp_path):
    want = sorted((a[0], *KINDS[a[3].removeprefix("ABNORMAL_")]) for a in brute.evaluate_alarms(small))
    for _ in range(2):
        got = assets.write_alarms(spark, small, target=f"{tmp_path}", batch_id=3)
        expect(rows(got, ["seq", "event_type", "event_description"]), want)
        assets.upsert_inventory(spark, small, target=f"{tmp_path}", version=1)
    assert spark.read.parquet(f"{tmp_path}/alarms").count() == len(want)
    assert len(spark.read.parquet(f"{tmp_path}/inventory/v=000000000001").columns) == 35
