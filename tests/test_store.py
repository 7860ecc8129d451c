"""Keyed tables against a dictionary, across folds, replays and restarts."""

from __future__ import annotations

import os
import random

from assetlens.streaming.store import BatchStore, KeyedTable


def test_changes_replace_keys(spark, tmp_path):
    rng = random.Random(4)
    schema = spark.createDataFrame([], "k string, n long").schema
    frame = lambda rows: spark.createDataFrame(rows, schema)
    table = KeyedTable(BatchStore(spark, str(tmp_path)), "t", schema, "k", fold_every=3)
    want = {str(i): [i] for i in range(20)} | {None: [-1]}
    table.init(frame([(k, n) for k, own in want.items() for n in own]))
    for batch in range(8):
        before = dict(want)
        for attempt in range(2):
            # The second attempt is a replay: it sees what the first one saw.
            got = sorted(map(str, table.before(batch).collect()))
            assert got == sorted(map(str, frame([(k, n) for k, own in before.items() for n in own]).collect()))
            changed = {k: [rng.randrange(100)] * rng.randrange(1, 3) for k in rng.sample([*map(str, range(25)), None], 4)}
            table.write(batch, frame([(k, n) for k, own in changed.items() for n in own]))
            want = before | changed
        table.forget(batch)
        if batch == 4:
            table = KeyedTable(BatchStore(spark, str(tmp_path)), "t", schema, "k", fold_every=3)
    assert sorted(map(str, table.current().collect())) == sorted(map(str, frame([(k, n) for k, own in want.items() for n in own]).collect()))


def test_a_batch_writes_what_it_changes(spark, tmp_path):
    schema = spark.createDataFrame([], "k long, text string").schema
    store = BatchStore(spark, str(tmp_path))
    table = KeyedTable(store, "t", schema, "k")
    table.init(spark.range(100_000).selectExpr("id k", "sha2(string(id), 512) text"))
    size = lambda path: sum(os.path.getsize(os.path.join(path, f)) for f in os.listdir(path))
    table.write(0, spark.range(10).selectExpr("id k", "'new' text"))
    assert size(store.version_path("t_changes", 0)) < size(store.version_path("t", -1)) / 100


def test_only_own_folders_are_deleted(spark, tmp_path):
    store, other = BatchStore(spark, str(tmp_path)), BatchStore(spark, str(tmp_path))
    for version in range(4):
        (other if version == 1 else store).write_version("t", version, spark.range(1))
    store.forget("t", 4)
    assert store.versions("t") == [1, 3]
