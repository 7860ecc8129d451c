"""Segments against a search of all segments, and accuracy on held-out documents.  All texts are made up."""

import random
import time

from assetlens.llm import toxicity
from assetlens.llm.tables import corpus_table


def plain_segments(scores):
    """The best segment, then the same in what is left of it and right of it."""
    if not scores or max(scores) <= 0:
        return []
    spans = [(sum(scores[a:b]), a - b, -a, a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    best, *_, a, b = max(spans)
    return plain_segments(scores[:a]) + [(a, b - 1, best)] + [(x + b, y + b, s) for x, y, s in plain_segments(scores[b:])]


def test_segments_are_maximal():
    rng = random.Random(7)
    for _ in range(400):
        scores = [rng.choice([-1.0, -1.0, -1.0, 2.0 + rng.random(), 1.0 + rng.random()]) for _ in range(rng.randrange(25))]
        places = [i for i, s in enumerate(scores) if s > 0]
        got = toxicity.maximal_segments(places, [scores[i] for i in places], other=-1.0)
        want = plain_segments(scores)
        assert [g[:2] for g in got] == [w[:2] for w in want]
        assert all(abs(g[2] - w[2]) < 1e-9 for g, w in zip(got, want))


def test_time_is_linear_in_isolated_words():
    """Each listed word is a segment of its own, and each begins lower than all before it or higher than all."""
    n = 200_000
    for other in (-2.0, -0.5):
        start = time.process_time()
        found = toxicity.maximal_segments(list(range(0, 3 * n, 3)), [1.0] * n, other=other)
        assert len(found) == n and time.process_time() - start < 10


def test_held_out_documents(spark, small):
    folder = small.replace("sf0.001", "sf0.1")
    labels = corpus_table(spark, folder, "labels").groupBy("doc_id").agg({"toxic": "max"}).toDF("doc_id", "toxic")
    rows = toxicity.toxicity_scores(spark, folder).where("held_out").join(labels, "doc_id").collect()
    hits = sum(r.predicted == r.toxic == 1 for r in rows)
    assert hits > 0.85 * sum(r.toxic for r in rows) and hits > 0.95 * sum(r.predicted for r in rows)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "you vile vile thing", 1.0), (2, "a good day", None), (2, None, None), (None, "", None)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, 1), (2, 0), (None, 1), (2, None)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0), labels.where("toxic = 1")):
        out = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, known)).collect()
        assert len(out) == 4 and all(0 <= r.score <= 1 for r in out)
    assert toxicity.score_toxicity(docs.limit(0), toxicity.fit_toxicity(docs, labels)).count() == 0
