"""Counts against a plain version of their rules; the trees on held-out rows.  All texts are made up."""

import random
import re
from collections import Counter

import numpy as np

from assetlens.llm import quality
from assetlens.llm.trees import fit_trees


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n")]
    dup = sum(bool(re.search(r"[^\x20\x09-\x0D]", x)) and x in lines[:i] for i, x in enumerate(lines))
    grams = Counter(zip(words, words[1:], words[2:]))
    hit = {j for i in range(len(words) - 2) if grams[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), dup, len(hit))


def texts():
    rng = random.Random(3)
    made = ["".join(rng.choice(["a", "b", " ", " ", "é", "\n", "#", "c d e\n", "x y z "]) for _ in range(rng.randrange(120))) for _ in range(200)]
    return [None, "", "  \n \n", "a\n\na\na \n", "one", " ".join(map(str, range(90))), *made]


def test_counts_follow_the_rules(spark):
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts())], "doc_id long, text string, kept string")
    model = fit_trees(np.empty((0, len(quality.FEATURES))), np.empty(0), np.zeros(len(quality.FEATURES)))
    got = {r.doc_id: r for r in quality.judge(docs, model).collect()}
    for i, text in enumerate(texts()):
        want = plain(text)
        assert tuple(got[i][c] for c in quality.COUNTS) == want
        assert got[i].base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
    assert quality.judge(docs.limit(0), model).count() == 0
    kept = quality.keep_good(docs, model)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, r in got.items() if r.kept}


def test_trees_learn_and_obey_their_constraints():
    rng = np.random.default_rng(1)
    x = rng.random((6000, 3))
    y = ((x[:, 0] > 0.4) & (x[:, 1] < 0.7) ^ (rng.random(6000) < 0.05)).astype(float)
    model = fit_trees(x[:4000], y[:4000], np.array([1, -1, 0]))
    assert ((model.score(x[4000:]) > 0.5) == y[4000:]).mean() > 0.93
    line = np.full((200, 3), 0.5)
    line[:, 0] = np.linspace(0, 1, 200)
    assert (np.diff(model.score(line)) >= -1e-12).all()
    line[:, 0], line[:, 1] = 0.6, np.linspace(0, 1, 200)
    assert (np.diff(model.score(line)) <= 1e-12).all()


def test_labels_with_nulls_and_repeats(spark):
    good = " ".join(f"w{i}" for i in range(80))
    docs = spark.createDataFrame([(1, good), (1, good), (2, "### " * 60), (None, good), (3, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, 0), (None, 1), (3, None), (9, 1)], "doc_id long, quality int")
    out = quality.judge(docs, quality.fit_quality(docs, labels)).collect()
    assert len(out) == 5 and all(0 <= r.score <= 1 for r in out)
    assert quality.fit_quality(docs, labels.limit(0)).score(np.zeros((1, len(quality.FEATURES))))[0] == 0.5


def test_held_out_accuracy(spark, small):
    from assetlens.llm.tables import corpus_table

    docs, labels = (corpus_table(spark, small.replace("sf0.001", "sf0.1"), t) for t in ("documents", "labels"))
    model = quality.fit_quality(docs, labels.where("crc32(cast(doc_id as string)) % 3 != 1"))
    held = quality.judge(docs, model).join(labels.where("crc32(cast(doc_id as string)) % 3 = 1"), "doc_id").collect()
    assert np.mean([(r.score >= quality.LEAST_SCORE) == (r.quality == 1) for r in held]) > 0.95
