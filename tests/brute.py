"""Brute-force versions of the queries, written as plain Python loops.

They follow the stated rules literally (one row at a time, whole history
re-folded where the rule says "as of"), so they are slow but easy to check
by eye.  Tests compare the Spark plans against them on small tables.
"""

from __future__ import annotations

import json
import math
import os
import re
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq

BLANKS = "".join(chr(i) for i in range(0x21))


def load(base: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(base, f"{name}.parquet")).to_pylist()


def as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def loads(text):
    try:
        return json.loads(text)
    except Exception:
        return ValueError


# ------------------------------------------------------------------ scans


def route(line: str):
    obj = loads(line)
    if not isinstance(obj, dict) or "ResourceInfo" not in obj:
        return "invalid", None, None
    ri = obj["ResourceInfo"]
    if isinstance(ri, str):
        ri = loads(ri)
    if not isinstance(ri, dict):
        return "invalid", None, None
    kind = "marker" if not ri else "scan"
    return kind, as_text(obj.get("TaskID")), (obj, ri)


def routed(base: str):
    out = []
    for r in load(base, "scan_messages"):
        kind, task, parts = route(r["line"])
        out.append({"seq": r["seq"], "received_at": r["received_at"], "line": r["line"], "route": kind,
                    "task_id": task, "parts": parts})
    return out


PAYLOAD_KEYS = ["DeviceIPAddress", "IPAddressOwnership", "DeviceType", "OSInfo", "SystemFingerprintInfo",
                "Running", "OpenServiceOfPort", "MessageOrientedMiddleware", "DataBaseInfo"]


def _components(v):
    if isinstance(v, str):
        v = loads(v)
    if not isinstance(v, list):
        return None
    out = []
    for c in v:
        if not isinstance(c, dict):
            return None
        out.append((as_text(c.get("Name")), as_text(c.get("Port")), as_text(c.get("Version"))))
    return out


def parse_one(row):
    obj, ri = row["parts"]
    env = [obj.get(k) for k in ("ResourceName", "TaskID", "ScanTime")]
    if any(v is None for v in env):
        return None
    if any(ri.get(k) is None for k in PAYLOAD_KEYS):
        return None
    arrays = [_components(ri[k]) for k in ("OpenServiceOfPort", "MessageOrientedMiddleware", "DataBaseInfo")]
    if any(a is None for a in arrays):
        return None
    return {
        "seq": row["seq"], "received_at": row["received_at"],
        "resource_name": as_text(env[0]), "task_id": as_text(env[1]), "scan_time": as_text(env[2]),
        "ip": as_text(ri["DeviceIPAddress"]), "ip_address_ownership": as_text(ri["IPAddressOwnership"]),
        "device_type": as_text(ri["DeviceType"]), "os_info": as_text(ri["OSInfo"]),
        "system_fingerprint_info": as_text(ri["SystemFingerprintInfo"]), "running": as_text(ri["Running"]),
        "open_services": arrays[0], "middleware": arrays[1], "databases": arrays[2],
    }


def parsed(base: str):
    out = []
    for r in routed(base):
        if r["route"] == "scan":
            p = parse_one(r)
            if p is not None:
                out.append(p)
    return out


def scan_rejects(base):
    out = []
    for r in routed(base):
        if r["route"] == "invalid":
            out.append((r["seq"], r["line"], "invalid"))
        elif r["route"] == "scan" and parse_one(r) is None:
            out.append((r["seq"], r["line"], "incomplete"))
    return out


def fingerprint(s):
    items = [f"({'null' if n is None else n},{'null' if v is None else v})"
             for arr in (s["middleware"], s["databases"], s["open_services"]) for (n, _, v) in arr]
    return ",".join(items) + "," + ",".join(
        "null" if s[k] is None else s[k] for k in ("os_info", "system_fingerprint_info", "device_type", "running"))


# ------------------------------------------------------------- geo, labels


def ip_num(ip):
    if ip is None:
        return None
    parts = ip.strip(BLANKS).split(".")
    if len(parts) < 4:
        return None
    vals = []
    for p in parts[:4]:
        if not re.fullmatch(r"[+-]?[0-9]+", p):
            return None
        v = int(p)
        if v < -(2 ** 31) or v > 2 ** 31 - 1:
            return None
        vals.append(v & 255)
    return (vals[0] << 24) + (vals[1] << 16) + (vals[2] << 8) + vals[3]


def region_lookup(base):
    ranges = sorted(load(base, "ip_ranges"), key=lambda r: r["ip_start"])
    starts = [r["ip_start"] for r in ranges]
    import bisect

    def find(n):
        if n is None:
            return "中国"
        i = bisect.bisect_right(starts, n) - 1
        if i < 0:
            return "中国"
        c = ranges[i]["country"]
        return c if c not in (None, "") else "中国"

    return find


def dictionary(base):
    defs = {d["id"]: d for d in load(base, "label_defs")}
    best = {}
    for k in load(base, "label_keywords"):
        if k["keyword"] is None or k["label_id"] not in defs:
            continue
        d = defs[k["label_id"]]
        cur = best.get(k["keyword"])
        if cur is None or d["id"] > cur["id"]:
            best[k["keyword"]] = d
    return {kw: (d["id"], d["label_1"], d["label_2"]) for kw, d in best.items()}


def label_ids(s, dic):
    text = fingerprint(s).lower()
    return sorted({v[0] for kw, v in dic.items() if kw.lower() in text})


# ---------------------------------------------------------------- inventory


def inventory_by_ip(rows):
    best = {}
    for r in rows:
        if r["ips"] is None:
            continue
        if r["ips"] not in best or r["asset_id"] > best[r["ips"]]["asset_id"]:
            best[r["ips"]] = r
    return best


def alarms_for(s, inv_row, known, blacklist, threshold=1):
    out = []
    if len(s["open_services"]) > threshold:
        out.append("ABNORMAL_OPEN_PORT")
    if known and inv_row["os_info"] is not None and inv_row["os_info"] != s["os_info"]:
        out.append("ABNORMAL_ASSET_CHANGE")
    if known and (inv_row["attribution_group"] in (None, "") or inv_row["responsible_person"] in (None, "")):
        out.append("ABNORMAL_ASSET_NO_GROUP")
    if not (known and inv_row["is_permitted"] == "_PERMITTED"):
        out.append("ABNORMAL_ASSET_UNKNOWN")
    if s["ip"] in blacklist:
        out.append("ABNORMAL_PROESS")
    return out


def evaluate_alarms(base):
    inv = inventory_by_ip(load(base, "asset_inventory"))
    bl = {r["ip"] for r in load(base, "ip_blacklist")}
    out = []
    for s in parsed(base):
        row = inv.get(s["ip"])
        for a in alarms_for(s, row, row is not None, bl):
            out.append((s["seq"], s["task_id"], s["ip"], a))
    return out


def evaluate_scan_history(base):
    inv = inventory_by_ip(load(base, "asset_inventory"))
    bl = {r["ip"] for r in load(base, "ip_blacklist")}
    out = []
    prev_os = {}
    for s in sorted(parsed(base), key=lambda s: s["seq"]):
        row = inv.get(s["ip"])
        if s["ip"] in prev_os:
            stored = {"os_info": prev_os[s["ip"]],
                      "attribution_group": row["attribution_group"] if row else None,
                      "responsible_person": row["responsible_person"] if row else None,
                      "is_permitted": row["is_permitted"] if row else None}
            alarms = alarms_for(s, stored, True, bl)
        else:
            alarms = alarms_for(s, row, row is not None, bl)
        prev_os[s["ip"]] = s["os_info"]
        out += [(s["seq"], s["task_id"], s["ip"], a) for a in alarms]
    return out


# ------------------------------------------------------------------ changes

ASSET_COLS = ["ips", "asset_id", "ip_address", "os_info", "attribution_group", "responsible_person",
              "is_permitted", "collection_time", "type"]


def changes(base, db, table):
    out = []
    for r in load(base, "change_log"):
        o = loads(r["line"])
        if not isinstance(o, dict) or not isinstance(o.get("source"), dict):
            continue
        src = o["source"]
        if src.get("db") != db or src.get("table") != table or o.get("op") not in ("r", "c", "u", "d"):
            continue
        before = o.get("before") if isinstance(o.get("before"), dict) else None
        after = o.get("after") if isinstance(o.get("after"), dict) else None
        out.append({"seq": r["seq"], "received_at": r["received_at"], "op": o["op"], "before": before,
                    "after": after, "pos": (src.get("file"), src.get("pos"), src.get("row"))})
    return out


def fold(chs, key, start=None):
    state = dict(start or {})
    seen = set()
    for c in sorted(chs, key=lambda c: (tuple((x is None, x) for x in c["pos"]), c["seq"])):
        if c["pos"] in seen:
            continue
        seen.add(c["pos"])
        if c["op"] in ("d", "u") and c["before"] is not None and c["before"].get(key) is not None:
            state.pop(as_text(c["before"][key]), None)
        if c["op"] in ("r", "c", "u") and c["after"] is not None and c["after"].get(key) is not None:
            state[as_text(c["after"][key])] = c["after"]
    return state


def apply_changes(base):
    start = inventory_by_ip(load(base, "asset_inventory"))
    return fold(changes(base, "assetdb", "assets_base"), "ips", start)


def current_users(base):
    return fold(changes(base, "test", "user"), "name")


def as_of_states(facts, chs, key, start=None):
    """For each fact (sorted by arrival) the folded state of changes received at or before it."""
    chs = sorted(chs, key=lambda c: (c["received_at"], c["seq"]))
    out = {}
    i = 0
    current = []
    cache = None
    for f in sorted(facts, key=lambda f: (f["received_at"], f["seq"])):
        moved = False
        while i < len(chs) and chs[i]["received_at"] <= f["received_at"]:
            current.append(chs[i])
            i += 1
            moved = True
        if moved or cache is None:
            cache = fold(current, key, start)
        out[f["seq"]] = cache
    return out


def name_records(base):
    recs, dead = [], []
    for r in load(base, "name_lines"):
        line = r["line"].strip(BLANKS)
        fields = line.split(",")
        while fields and fields[-1] == "" and len(fields) > 1:
            fields.pop()
        if fields == [""]:
            fields = [""] if line == "" else fields
        ok = False
        if len(fields) >= 2:
            v = fields[1].strip(BLANKS)
            if re.fullmatch(r"[+-]?[0-9]+", v) and -(2 ** 31) <= int(v) <= 2 ** 31 - 1:
                recs.append({"seq": r["seq"], "received_at": r["received_at"], "name": fields[0].strip(BLANKS),
                             "value": int(v)})
                ok = True
        if not ok:
            dead.append((r["seq"], r["line"]))
    return recs, dead


# ------------------------------------------------------------------ traffic


def parse_traffic(base):
    events, rejects = [], []
    for r in load(base, "traffic_logs"):
        fields = r["line"].split(",")
        while fields and fields[-1] == "":
            fields.pop()
        ev = None
        if len(fields) >= 3:
            p, t, ts = (f.strip(BLANKS) for f in fields[:3])
            if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t) and re.fullmatch(r"[+-]?[0-9]+", ts):
                tsv = int(ts)
                if -(2 ** 63) <= tsv < 2 ** 63:
                    ev = {"seq": r["seq"], "protocol": p, "traffic": float(t), "ts_ms": tsv}
        if ev is None:
            rejects.append((r["seq"], r["line"]))
        else:
            events.append(ev)
    return events, rejects


def classes(events, size=10_000, delay=0, lateness=2000):
    out = []
    m = None
    for e in sorted(events, key=lambda e: e["seq"]):
        start = (e["ts_ms"] // size) * size
        end = start + size
        if m is None or m < end + delay:
            c = "on_time"
        elif m < end + delay + lateness:
            c = "allowed"
        else:
            c = "too_late"
        out.append(dict(e, window_start_ms=start, cls=c, m=m))
        m = e["ts_ms"] if m is None else max(m, e["ts_ms"])
    return out


def late_window_updates(events, size=10_000, delay=0, lateness=2000):
    totals = defaultdict(float)
    firings = defaultdict(int)
    out = []
    cl = classes(events, size, delay, lateness)
    for e in cl:
        if e["cls"] == "on_time":
            totals[(e["protocol"], e["window_start_ms"])] += e["traffic"]
    for k, v in totals.items():
        out.append((k[0], k[1], 0, v))
    for e in cl:
        if e["cls"] == "allowed":
            k = (e["protocol"], e["window_start_ms"])
            totals[k] += e["traffic"]
            firings[k] += 1
            out.append((k[0], k[1], firings[k], totals[k]))
    return out


# ----------------------------------------------------------------- patterns


def detect_repeats(msgs, word="TMD", times=3, within=5000):
    by_user = defaultdict(list)
    for m in msgs:
        if m["message"] is not None and word in m["message"]:
            by_user[m["user_id"]].append(m)
    out = []
    for u, ev in by_user.items():
        ev.sort(key=lambda m: (m["event_ms"], m["seq"]))
        for i in range(len(ev) - times + 1):
            if ev[i + times - 1]["event_ms"] - ev[i]["event_ms"] < within:
                out.append((u, ev[i]["seq"], ev[i + 1]["seq"], ev[i + 2]["seq"], ev[i]["event_ms"],
                            ev[i + 2]["event_ms"]))
    return out


def detect_changes(msgs, within=2000):
    by_user = defaultdict(list)
    for m in msgs:
        by_user[m["user_id"]].append(m)
    out = []
    for u, ev in by_user.items():
        ev.sort(key=lambda m: (m["event_ms"], m["seq"]))
        for a, b in zip(ev, ev[1:]):
            if b["event_ms"] - a["event_ms"] < within and a["message"] != b["message"]:
                out.append((u, a["seq"], b["seq"], a["event_ms"], b["event_ms"]))
    return out


def in_order(msgs, delay=0):
    out, m = [], None
    for e in sorted(msgs, key=lambda e: e["seq"]):
        if m is None or e["event_ms"] >= m - delay:
            out.append(e)
        m = e["event_ms"] if m is None else max(m, e["event_ms"])
    return out


def scan_day(text):
    try:
        if not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", text or ""):
            return None
        dt = datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)
    except ValueError:
        return None
    return dt


def day_text(dt):
    return None if dt is None else dt.strftime("%Y%m%d")


def lookback(dt, days=7):
    return None if dt is None else (dt - timedelta(days=days)).strftime("%Y%m%d")


def close(a, b):
    return a == b or (isinstance(a, float) and isinstance(b, float) and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6))


def alarm_history(base):
    """The job's alarms with the stored row each was raised against and its last writer."""
    history = []
    asset_scan_job(base, history=history)
    return history


def polled_alarms(base, period):
    """The alarms if each scan sees the inventory as of the last whole multiple of ``period`` seconds."""
    return asset_scan_job(base, feedback=False, poll=period)[0]


def asset_scan_job(base, feedback=True, now_ms="1773014400000", history=None, poll=None):
    """Replay changes and scans in arrival order against a mutable inventory."""
    writers = {}
    state = {k: dict(v) for k, v in inventory_by_ip(load(base, "asset_inventory")).items()}
    bl = {r["ip"] for r in load(base, "ip_blacklist")}
    dic = dictionary(base)
    events = [((c["received_at"], 0, c["seq"]), "c", c) for c in changes(base, "assetdb", "assets_base")]
    seen_at = lambda t: t if poll is None else datetime.fromtimestamp(t.timestamp() // poll * poll, t.tzinfo)
    events += [((seen_at(s["received_at"]), 1, s["seq"]), "s", s) for s in parsed(base)]
    applied = set()
    out = []
    table = [dict(r) for r in load(base, "asset_inventory")]
    last_change = {}

    def replace(image, put, at):
        """Take an asset out of the table and, if asked to, put its new row in."""
        asset = image and as_text(image.get("asset_id"))
        if asset is None or last_change.get(asset, ((),)) >= at:
            return
        last_change[asset] = at
        table[:] = [r for r in table if r["asset_id"] != asset] + [dict(image)] * put

    for _, kind, e in sorted(events, key=lambda x: x[0]):
        if kind == "c":
            at = tuple((x is not None, x) for x in e["pos"])
            if e["op"] in ("d", "u"):
                replace(e["before"], 0, (at, 0))
            if e["op"] in ("r", "c", "u"):
                replace(e["after"], 1, (at, 1))
            if e["pos"] in applied:
                continue
            applied.add(e["pos"])
            if e["op"] in ("d", "u") and e["before"] and e["before"].get("ips") is not None:
                state.pop(e["before"]["ips"], None)
            if e["op"] in ("r", "c", "u") and e["after"] and e["after"].get("ips") is not None:
                state[e["after"]["ips"]] = dict(e["after"])
                writers[e["after"]["ips"]] = ("change", e["received_at"])
            continue
        row = state.get(e["ip"])
        raised = [(e["seq"], e["task_id"], e["ip"], a) for a in alarms_for(e, row, row is not None, bl)]
        out += raised
        if history is not None:
            by = writers.get(e["ip"], ("snapshot", None)) if row else (None, None)
            at = by[1] and round(by[1].timestamp() * 1_000_000)
            fields = ("os_info", "attribution_group", "responsible_person", "is_permitted")
            found = [as_text((row or {}).get(f)) for f in fields]
            history += [(*r, e["os_info"], row is not None, *found, by[0], at) for r in raised]
        if feedback:
            writers[e["ip"]] = ("scan", e["received_at"])
            labels = ",".join(str(i) for i in label_ids(e, dic))
            written = {"ips": e["ip"], "ip_address": e["ip"], "os_info": e["os_info"], "collection_time": now_ms, "type": labels}
            if row is None:
                table[:] = [r for r in table if r["asset_id"] != e["ip"]] + [{"asset_id": e["ip"], **written}]
            else:
                for r in table:
                    if r.get("ips") == e["ip"]:
                        r.update(written)
            if row is None:
                row = {"asset_id": e["ip"], "attribution_group": None, "responsible_person": None,
                       "is_permitted": None}
            row = dict(row, ips=e["ip"], ip_address=e["ip"], os_info=e["os_info"], collection_time=now_ms,
                       type=labels)
            state[e["ip"]] = row
    return out, table
