"""Lines that are nearly right.  All lines are made up for the test."""

from pyspark.sql import functions as F

from assetlens.operators import changes, names, scans, traffic


def lines(spark, values):
    rows = [(i, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "seq long, value string").withColumn("received_at", F.lit(None).cast("timestamp"))


def test_only_whole_json_objects_are_messages(spark):
    good = '{"ResourceInfo": {}, "TaskID": "t"}'
    texts = [good, f" {good}\n", f"{good} trailing", good + good, f"{good},{good}", good.replace('"', "'"), '{"ResourceInfo": "{} x"}', '{"ResourceInfo": "{}"}', "[]", "", None]
    routes = {r.seq: r.route for r in scans.route_scan_messages(lines(spark, texts)).collect()}
    assert [routes[i] for i in range(len(texts))] == ["marker"] * 2 + ["invalid"] * 5 + ["marker"] + ["invalid"] * 3


def test_component_arrays_are_whole_arrays(spark):
    from assetlens.functions.json import parse_components

    table = lines(spark, ["[]", "[] junk", '[{"Name": "a"}]', "{}", "[1"]).select("seq", parse_components(F.col("value")).alias("c"))
    assert [r.seq for r in table.where("c is not null").orderBy("seq").collect()] == [0, 2]


def test_changes_keep_numbers_and_need_whole_lines(spark):
    source = '"source": {"db": "d", "table": "t", "pos": 1}'
    image = r'{"a": 1.10, "b": 1e2, "c": "x 1.50 \" 2.0", "d": -3, "e": null, "f": {"g": [1.0, "2.0"]}, "h\\": "\\"}'
    good = f'{{"op": "c", "before": null, "after": {image}, {source}}}'
    envelopes = changes.parse_envelopes(lines(spark, [good, good + " x", good.replace('"c", "bef', "'c', \"bef")]))
    (row,) = changes.normalize_changes(envelopes).collect()
    assert row.before == {} and row.after == {
        "a": "1.10", "b": "1e2", "c": 'x 1.50 " 2.0', "d": "-3", "e": None, "f": '{"g":[1.0,"2.0"]}', "h\\": "\\"}
    assert [r.seq for r in changes.change_rejects(envelopes).collect()] == [1, 2]


def test_any_64_bit_time_is_an_event(spark):
    texts = ["http,1,9223372036854775807", "http,2,-9223372036854775808", "http,3,5", "http,4,9223372036854775808"]
    events, rejects = traffic.parse_traffic(lines(spark, texts))
    assert [(r.ts_ms, r.ts is None) for r in events.orderBy("seq").collect()] == [(2**63 - 1, True), (-(2**63), True), (5, False)]
    assert rejects.count() == 1
    assert sorted(r.traffic for r in traffic.as_window_times(traffic.tumbling_traffic(events)).collect()) == [1, 2, 3]
    assert [r["class"] for r in traffic.lateness_classes(events, delay_ms=2000).orderBy("seq").collect()] == ["on_time", "too_late", "too_late"]


def test_only_low_characters_are_trimmed(spark):
    records = names.parse_with_dead_letters(lines(spark, ["a \u0085,1", "\t b \n,2"]))[0].orderBy("seq").collect()
    assert [r[1] for r in records] == ["a \u0085", "b"]
