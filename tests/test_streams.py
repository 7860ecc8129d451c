"""Streaming jobs replayed over stored tables equal the batch answers,
and interrupted runs resume without lost or repeated output."""

from __future__ import annotations

import bisect
import os
from datetime import timedelta

import brute
import pytest
from pyspark.sql import functions as F
from helpers import expect, rows

from assetlens.plans import assets, audits, changes, events, streams
from assetlens.session import new_run_dir
from assetlens.streaming.asset_jobs import run_asset_scan_job


@pytest.fixture(scope="module")
def base():
    from conftest import data_root

    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="module")
def asset_runs(spark, base):
    """One uninterrupted run and one run stopped after batch 1 and resumed."""
    out = {}
    for name, stop in (("whole", None), ("resumed", 1)):
        run = new_run_dir(spark, f"test-asset-{name}")
        scans, changes = (streams.land(spark, base, t, f"{run}/{t}") for t in ("scan_messages", "change_log"))
        args = (spark, scans, changes, f"{run}/out", f"{run}/checkpoint")
        inputs = streams.asset_job_inputs(spark, base)
        if stop is not None:
            run_asset_scan_job(*args, stop_after=stop, **inputs)
        out[name] = run_asset_scan_job(*args, **inputs)
    return out


def test_asset_job_alarms(asset_runs, base):
    want, _ = brute.asset_scan_job(base)
    expect(rows(asset_runs["whole"].raised()), want)


def test_alarms_tell_what_they_were_raised_against(asset_runs, base):
    want = brute.alarm_history(base)
    history = asset_runs["whole"].alarm_history()
    expect(rows(history.withColumn("written_at", F.unix_micros("written_at"))), want)


def test_asset_job_restart_is_exact(asset_runs):
    whole, resumed = asset_runs["whole"], asset_runs["resumed"]
    assert rows(resumed.raised()) == rows(whole.raised())
    ids = [r["event_id"] for r in resumed.alarm_table().collect()]
    assert len(ids) == len(set(ids))
    assert set(ids) == {r["event_id"] for r in whole.alarm_table().collect()}
    assert rows(resumed.tasks()) == rows(whole.tasks())
    assert rows(resumed.inventory()) == rows(whole.inventory())
    assert rows(resumed.labeled_scans()) == rows(whole.labeled_scans())


def test_old_versions_are_deleted(asset_runs):
    """Of each versioned table, what the last batch needed and what it wrote are left."""
    store = asset_runs["whole"].store
    assert len(store.versions("tasks")) <= 2 and len(store.versions("reached")) <= 2
    assert len(store.batches("batch_judged")) == 1 and len(store.batches("raised")) >= 4


def test_asset_job_outputs(spark, asset_runs, base):
    job = asset_runs["whole"]
    assert rows(job.routes()) == rows(assets.route_scan_messages(spark, base))
    for route in ("marker", "scan", "invalid"):
        assert all(r["route"] == route for r in job.routes(route).collect())
    assert rows(job.tasks()) == rows(assets.finish_tasks(spark, base))
    assert rows(job.labeled_scans()) == rows(assets.write_labeled_scans(spark, base))
    assert rows(job.rejects()) == rows(assets.scan_rejects(spark, base))
    _, table = brute.asset_scan_job(base)
    cols = ["asset_id", "ips", "os_info", "type", "attribution_group", "responsible_person", "is_permitted"]
    expect(rows(job.inventory(), cols), [tuple(brute.as_text(r.get(c)) for c in cols) for r in table])


def test_scan_alarms_without_feedback(spark, base):
    want, _ = brute.asset_scan_job(base, feedback=False)
    expect(rows(streams.stream_scan_alarms(spark, base)), want)


def test_change_streams(spark, base):
    cols = streams.SYNC_COLUMNS
    assert rows(streams.inventory_sync_job(spark, base), cols) == rows(changes.apply_changes(spark, base), cols)
    assert rows(streams.stream_user_state(spark, base)) == rows(changes.current_users(spark, base))
    assert rows(streams.user_lookup_job(spark, base)) == rows(changes.filter_known_users(spark, base))


def test_traffic_streams(spark, base):
    cols = ["protocol", "window_start", "firing", "traffic"]
    want = rows(events.late_window_updates(spark, base), cols)
    got = streams.late_traffic_job(spark, base)
    assert rows(got, cols) == want
    for r in got.collect():
        head, num = r["report"].split(": ")
        assert brute.close(float(num), r["traffic"])
    assert rows(streams.traffic_job_restart(spark, base), cols) == want
    assert rows(streams.stream_late_records(spark, base)) == rows(events.late_records(spark, base))
    wm = ["protocol", "window_start", "window_end", "traffic"]
    assert rows(streams.watermarked_traffic_job(spark, base), wm) == rows(events.watermarked_traffic(spark, base), wm)


def test_pattern_streams(spark, base):
    kept = brute.in_order(brute.load(base, "user_messages"))
    expect(rows(streams.stream_repeat_patterns(spark, base)), brute.detect_repeats(kept))
    expect(rows(streams.stream_change_patterns(spark, base)), brute.detect_changes(kept))


def test_labeled_scans(spark, base):
    cols = ["seq", "device_ip_address", "ip_address_ownership", "label_id", "collect_type"]
    assert rows(streams.stream_labeled_scans(spark, base), cols) == rows(assets.write_labeled_scans(spark, base), cols)


def test_dimension(spark, base):
    assert rows(streams.read_dimension(spark, base)) == rows(assets.label_dictionary(spark, base))


def test_polled_inventory_changes_between_polls(spark, base):
    """With a day between polls, some alarms differ from those that follow every change."""
    day = 86_400
    expect(rows(streams.polled_inventory_alarms(spark, base, day)), brute.polled_alarms(base, day))
    assert set(brute.polled_alarms(base, day)) != set(brute.asset_scan_job(base, feedback=False)[0])


def test_poll_periods(spark, base):
    exact = set(brute.asset_scan_job(base, feedback=False)[0])
    want = []
    for period in (60, 600, 3600, 21600, 86400):
        polled = set(brute.polled_alarms(base, period))
        for kind in sorted({a[3] for a in exact | polled}):
            own = [{a for a in s if a[3] == kind} for s in (polled, exact)]
            want.append((period, kind, len(own[0]), len(own[1] - own[0]), len(own[0] - own[1])))
    expect(rows(audits.poll_period_sizing(spark, base)), want)


def test_scans_wait_for_the_change_log(spark, base):
    """However far behind the change log is, the alarms are the same; each tells what let its scan go."""
    lines = sorted((c["received_at"], c["seq"]) for c in brute.load(base, "change_log"))
    arrived = {s["seq"]: s["received_at"] for s in brute.load(base, "scan_messages")}
    want = []
    for alarm in brute.asset_scan_job(base)[0]:
        at = arrived[alarm[0]]
        later = lines[bisect.bisect_right(lines, (at, float("inf"))):]
        want.append((*alarm, *((later[0][1], (later[0][0] - at) // timedelta(milliseconds=1)) if later else (None, None))))
    expect(rows(streams.asset_job_uneven_streams(spark, base)), want)


def test_messages_out_of_order(spark, base):
    messages = brute.load(base, "user_messages")
    got = streams.out_of_order_message_job(spark, base)
    kept, by_seq = brute.in_order(messages, 2000), sorted(messages, key=lambda m: m["seq"])
    assert len(brute.in_order(messages)) < len(kept)
    want = [("repeat", *m) for m in brute.detect_repeats(kept)]
    want += [("change", u, a, None, b, t, v) for u, a, b, t, v in brute.detect_changes(kept)]
    release = lambda last: next((m["seq"] for m in by_seq if m["event_ms"] > last + 2000), None)
    expect(rows(got), [(*m, release(m[6])) for m in want])


def test_read_lines_stream_equals_batch(spark, base):
    from assetlens.sources.tables import read_lines
    from assetlens.streaming.runner import run_to_end
    from assetlens.streaming.store import BatchStore

    run = new_run_dir(spark, "test-read-lines")
    source = streams.land(spark, base, "scan_messages", f"{run}/source")
    store = BatchStore(spark, f"{run}/out")
    run_to_end(read_lines(spark, source, streaming=True, max_files_per_trigger=1),
               lambda df, i: store.append("lines", i, df), f"{run}/checkpoint")
    got = store.appended("lines", read_lines(spark, source).schema)
    assert rows(got) == rows(assets.read_lines(spark, base))
    assert len(store.spark.read.parquet(store.path("lines")).select("batch").distinct().collect()) >= 3


def test_windows_fire_first_once_when_input_goes_on(spark, tmp_path):
    """Traffic lines made up for the test arrive after the input seemed to have ended."""
    from assetlens.streaming.traffic_jobs import run_traffic_job

    def land(seq, *lines):
        data = [(seq + i, line) for i, line in enumerate(lines)]
        table = spark.createDataFrame(data, "seq long, line string").withColumn("received_at", F.lit(None).cast("timestamp"))
        table.coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")

    land(0, "http,1,1000", "http,2,2000")
    run = lambda finish: run_traffic_job(spark, f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/check", finish=finish)
    expect(rows(run(True).firings()), [("http", 0, 10_000, 0, 3.0)])
    land(2, "http,4,3000", "http,8,25000")
    job = run(False)
    expect(rows(job.firings()), [("http", 0, 10_000, 0, 3.0), ("http", 0, 10_000, 1, 7.0)])
    land(4, "http,16,26000")
    run(True)
    job = run(True)
    expect(rows(job.firings()), [("http", 0, 10_000, 0, 3.0), ("http", 0, 10_000, 1, 7.0), ("http", 20_000, 30_000, 0, 24.0)])


def test_routes_and_tasks_without_the_whole_job(spark, small):
    assert rows(streams.stream_route_scans(spark, small)) == rows(assets.route_scan_messages(spark, small))
    assert rows(streams.stream_finish_tasks(spark, small)) == rows(assets.finish_tasks(spark, small))
