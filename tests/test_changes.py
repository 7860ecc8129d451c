"""Change capture folds, temporal lookups and name parsing."""

from __future__ import annotations

import brute
from helpers import expect, rows

from assetlens.plans import changes


def test_apply_changes(spark, base):
    state = brute.apply_changes(base)
    want = [(k, *(brute.as_text(r.get(c)) for c in brute.ASSET_COLS[1:])) for k, r in state.items()]
    expect(rows(changes.apply_changes(spark, base)), want)


def test_current_users(spark, base):
    want = [(k, r.get("id")) for k, r in brute.current_users(base).items()]
    expect(rows(changes.current_users(spark, base)), want)


def test_change_rejects(spark, base):
    want = []
    for r in brute.load(base, "change_log"):
        o = brute.loads(r["line"])
        if not isinstance(o, dict) or not isinstance(o.get("source"), dict):
            want.append((r["seq"], r["line"], "malformed"))
        elif o.get("op") not in ("r", "c", "u", "d"):
            want.append((r["seq"], r["line"], "unknown_op"))
    expect(rows(changes.change_rejects(spark, base)), want)


def test_type_changes(spark, base):
    want = []
    for c in brute.changes(base, "assetdb", "assets_base"):
        b, a = c["before"] or {}, c["after"] or {}
        want.append((c["seq"], c["op"], b.get("ips"), a.get("ips"), b.get("os_info"), a.get("os_info"),
                     a.get("asset_id")))
    expect(rows(changes.type_changes(spark, base)), want)


def test_read_changelog_and_normalize(spark, base):
    n = 0
    kinds = {"c": "insert", "r": "read", "u": "update", "d": "delete"}
    want_norm = []
    for r in brute.load(base, "change_log"):
        o = brute.loads(r["line"])
        if not isinstance(o, dict):
            continue
        src = o.get("source") if isinstance(o.get("source"), dict) else {}
        if src.get("db") == "assetdb" and src.get("table") == "assets_base":
            n += 1
        if o.get("op") in kinds:
            imgs = [{k: brute.as_text(v) for k, v in (o.get(s) or {}).items()} if isinstance(o.get(s), dict) else {}
                    for s in ("before", "after")]
            want_norm.append((r["seq"], src.get("db"), src.get("table"), kinds[o["op"]], imgs[0], imgs[1]))
    assert changes.read_changelog(spark, base).count() == n
    expect(rows(changes.normalize_changes(spark, base)), want_norm)


def test_enrich_as_of(spark, base):
    start = brute.inventory_by_ip(brute.load(base, "asset_inventory"))
    scans = brute.parsed(base)
    states = brute.as_of_states(scans, brute.changes(base, "assetdb", "assets_base"), "ips", start)
    want = []
    for s in scans:
        r = states[s["seq"]].get(s["ip"])
        want.append((s["seq"], s["ip"], r is not None, *(brute.as_text(r.get(c)) if r else None for c in (
            "os_info", "attribution_group", "responsible_person", "is_permitted"))))
    expect(rows(changes.enrich_as_of(spark, base)), want)


def test_names_and_known_users(spark, base):
    recs, dead = brute.name_records(base)
    expect(rows(changes.parse_with_dead_letters(spark, base)), [(r["seq"], r["name"], r["value"]) for r in recs])
    expect(rows(changes.dead_letters(spark, base)), dead)
    states = brute.as_of_states(recs, brute.changes(base, "test", "user"), "name")
    want = [(r["seq"], r["name"], r["name"] + ": 信息完全！") for r in recs if r["name"] in states[r["seq"]]]
    expect(rows(changes.filter_known_users(spark, base)), want)


def test_name_parsing_examples(spark):
    from assetlens.operators.names import parse_with_dead_letters

    lines = spark.createDataFrame(
        [(1, "rob,4,extra"), (2, "bob"), (3, "bob,1.5"), (4, "bob,2147483648"), (5, " ann , -7 "), (6, ",3"),
         (7, ""), (8, "x,+2,"), (9, "\tzed\t,\t9")],
        "seq long, value string",
    )
    recs, dead = parse_with_dead_letters(lines)
    assert sorted(tuple(r) for r in recs.collect()) == [(1, "rob", 4), (5, "ann", -7), (6, "", 3), (8, "x", 2), (9, "zed", 9)]
    assert sorted(r["seq"] for r in dead.collect()) == [2, 3, 4, 7]
