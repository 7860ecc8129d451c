"""Bucketed ordered helpers equal their plain single-window definitions.

Buckets are made tiny (a few rows each) so that every carry across buckets
is exercised, and one key is made hot.
"""

from __future__ import annotations

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from assetlens.operators.sequences import (
    bucket_edges, bucket_of, max_before, previous_within, running_max_within, time_blocks_with_lookahead,
)

ROWS = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b"]), st.integers(-50, 50)), min_size=1, max_size=40
)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frame(spark, rows):
    data = [(i * 7 + 3, k, v) for i, (k, v) in enumerate(rows)]
    return data, spark.createDataFrame(data, "seq long, k string, v long")


@SETTINGS
@given(rows=ROWS, per_bucket=st.integers(1, 5))
def test_previous_within(spark, rows, per_bucket):
    data, df = _frame(spark, rows)
    got = {r["seq"]: (r["prev"]["v"] if r["prev"] else None)
           for r in previous_within(df, ["k"], "seq", ["v"], rows_per_bucket=per_bucket).collect()}
    last = {}
    for seq, k, v in data:
        assert got[seq] == last.get(k)
        last[k] = v


@SETTINGS
@given(rows=ROWS, per_bucket=st.integers(1, 5))
def test_max_before(spark, rows, per_bucket):
    data, df = _frame(spark, rows)
    got = {r["seq"]: r["m"] for r in max_before(df, "seq", "v", "m", rows_per_bucket=per_bucket).collect()}
    m = None
    for seq, _, v in data:
        assert got[seq] == m
        m = v if m is None else max(m, v)


@SETTINGS
@given(rows=ROWS, per_bucket=st.integers(1, 5))
def test_running_max_within(spark, rows, per_bucket):
    data, df = _frame(spark, rows)
    out = running_max_within(df.withColumn("t", F.col("seq")), ["k"], ["t"], ["v"], ["m"], time_col="t",
                             rows_per_bucket=per_bucket)
    got = {r["seq"]: r["m"] for r in out.collect()}
    best = defaultdict(lambda: None)
    for seq, k, v in data:
        best[k] = v if best[k] is None else max(best[k], v)
        assert got[seq] == best[k]


@SETTINGS
@given(times=st.lists(st.integers(0, 400), min_size=1, max_size=30), within=st.integers(1, 60),
       extra=st.integers(0, 60))
def test_time_blocks_hold_every_follower(spark, times, within, extra):
    block = within + extra
    df = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "seq long, t long")
    rows = time_blocks_with_lookahead(df, "t", within, block).collect()
    members = defaultdict(set)
    for r in rows:
        members[r["_block"]].add(r["seq"])
    home = {r["seq"]: r["_block"] for r in rows if r["_home"]}
    for i, ti in enumerate(times):
        for j, tj in enumerate(times):
            if 0 <= tj - ti < within:
                assert j in members[home[i]]


def test_outliers_leave_buckets_even(spark):
    """One value far from all others, in either direction, does not fill a bucket with the rest."""
    df = spark.range(10_000).union(spark.createDataFrame([(10**15,), (-(10**15),)], "id long"))
    edges = bucket_edges(df, "id", rows_per_bucket=100)
    counts = [r["count"] for r in df.groupBy(bucket_of(F.col("id"), edges).alias("b")).count().collect()]
    assert len(counts) > 90 and max(counts) < 250


@SETTINGS
@given(edges=st.sets(st.integers(-60, 60), max_size=20), values=st.lists(st.integers(-70, 70), min_size=1, max_size=20))
def test_bucket_is_the_number_of_edges_passed(spark, edges, values):
    df = spark.createDataFrame([(v,) for v in values], "v long")
    for v, b in df.select("v", bucket_of(F.col("v"), sorted(edges)).alias("b")).collect():
        assert b == sum(edge <= v for edge in edges)


def test_rows_are_made_once_for_all_uses(spark):
    from assetlens.operators import sequences

    for step in (
        lambda df: sequences.previous_within(df, ["k"], "t", ["v"], edges=[5]),
        lambda df: sequences.max_before(df, "t", "v", "m", edges=[5]),
        lambda df: sequences.running_max_within(df, ["k"], ["t"], "v", "m", "t", edges=[5]),
    ):
        calls = spark.sparkContext.accumulator(0)

        @F.udf("long")
        def costly(t):
            calls.add(1)
            return t % 7

        rows = spark.range(10).select(F.lit("a").alias("k"), F.col("id").alias("t"), F.lit("x").alias("other")).withColumn("v", costly("t"))
        assert len(step(rows).collect()) == 10 and calls.value == 10
