"""Shape of the physical plans: pruning, joins, shuffles and no Python."""

from __future__ import annotations

import os

import pytest

from assetlens.plans import assets, changes, events


@pytest.fixture(scope="module")
def small():
    from conftest import data_root

    return os.path.join(data_root(), "sf0.001")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BATCH_PLANS = [
    assets.evaluate_alarms, assets.labeled_scan_rows, assets.evaluate_scan_history, assets.next_inventory,
    changes.enrich_as_of, changes.filter_known_users, events.late_window_updates, events.detect_repeats,
]


@pytest.mark.parametrize("plan", BATCH_PLANS, ids=lambda p: p.__name__)
def test_no_python_in_batch_plans(spark, small, plan):
    text = _plan(plan(spark, small))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_scan_messages_read_two_columns(spark, small):
    text = _plan(assets.evaluate_alarms(spark, small))
    assert "ReadSchema: struct<seq:bigint,line:string>" in text


def test_labels_add_no_shuffle(spark, small, monkeypatch):
    from assetlens.operators import labels
    from assetlens.plans import stages

    def plan():
        scans = stages.parsed(spark, small)
        return _plan(labels.collect_label_ids(scans, stages.dictionary(spark, small)))

    within_limit = plan()
    assert "hashpartitioning(seq" not in within_limit and "NestedLoopJoin" not in within_limit
    monkeypatch.setattr(labels, "MAX_BROADCAST_LABELS", 0)
    beyond_limit = plan()
    assert "hashpartitioning(_key" in beyond_limit and "NestedLoopJoin" not in beyond_limit


def test_hot_piece_and_hot_text_are_split(spark, monkeypatch):
    """Most texts share the rarest piece of a keyword, and a third of the scans share one text."""
    from pyspark.sql import functions as F

    from assetlens.operators import labels

    monkeypatch.setattr(labels, "MAX_BROADCAST_LABELS", 0)
    none = F.array().cast("array<struct<name:string,port:int,version:string>>")
    scans = spark.range(60_000, numPartitions=8).select(
        F.col("id").alias("seq"),
        F.when(F.col("id") % 3 == 0, "Qqq").when(F.col("id") % 3 == 1, F.concat(F.lit("qqQ "), F.hex("id")))
        .otherwise(F.concat(F.lit("v"), F.col("id") % 50)).alias("os_info"),
        *[F.lit("").alias(c) for c in ("system_fingerprint_info", "device_type", "running")],
        *[none.alias(c) for c in ("open_services", "middleware", "databases")],
    )
    dictionary = spark.createDataFrame([("qqq", 1, "a", None), ("V7", 2, "b", None), ("zzz", 3, "c", None)], "keyword string, id int, label_1 string, label_2 string")
    low = {
        "spark.sql.shuffle.partitions": "64", "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50KB",
    }
    before = {key: spark.conf.get(key, None) for key in low}
    try:
        for key, value in low.items():
            spark.conf.set(key, value)
        matched = labels.match_labels(scans, dictionary)
        rows = matched.collect()
        assert sum(r["id"] == 1 for r in rows) == 40_000
        assert sum(r["id"] == 2 for r in rows) == sum(i % 50 == 7 for i in range(2, 60_000, 3)) > 0
        assert len({r["seq"] for r in rows}) == len(rows)
        assert _plan(matched).count("skew=true") >= 2
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_hot_address_is_split_in_the_inventory_lookup(spark):
    """Without broadcasts, the tasks that look up an address with most of the scans are split."""
    from pyspark.sql import functions as F

    from assetlens.operators.inventory import ENRICH_COLUMNS, enrich_with_inventory, inventory_by_ip

    scans = spark.range(200_000, numPartitions=8).select(
        F.col("id").alias("seq"),
        F.when(F.col("id") % 3 > 0, "10.0.0.1").otherwise(F.concat(F.lit("h"), F.col("id") % 5000)).alias("ip"),
        F.sha2(F.col("id").cast("string"), 256).alias("payload"),
    )
    inventory = spark.range(5000).select(
        F.col("id").cast("string").alias("asset_id"),
        F.when(F.col("id") == 1, "10.0.0.1").otherwise(F.concat(F.lit("h"), "id")).alias("ips"),
        *[F.lit("x").alias(c) for c in ENRICH_COLUMNS],
    )
    low = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "200KB",
    }
    before = {key: spark.conf.get(key, None) for key in low}
    try:
        for key, value in low.items():
            spark.conf.set(key, value)
        joined = enrich_with_inventory(scans, inventory_by_ip(inventory, ["asset_id", "ips", *ENRICH_COLUMNS]))
        rows = joined.collect()
        assert len(rows) == 200_000
        assert {r["ip"] for r in rows if not r["known"]} == {"h1"}
        assert "skew=true" in _plan(joined)
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_range_lookup_is_a_hash_join(spark, small):
    text = _plan(assets.geolocate(spark, small))
    assert "NestedLoopJoin" not in text and "HashJoin" in text
