"""Groups against a comparison of all pairs.  All texts are made up for the test."""

import random
import re

import numpy as np

from assetlens.llm import near_duplicates as nd
from assetlens.llm.components import components


def plain(rows, n):
    sets = {}
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
        sets[i] = {tuple(w[k : k + n]) for k in range(len(w) - n + 1)} if len(w) >= n else {tuple(w)} if w else set()
    group = {i: i for i in sets}
    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in ids}


def corpus():
    rng = random.Random(8)
    word = lambda: f"w{rng.randrange(4000)}"
    common = " ".join(word() for _ in range(60))
    texts = [None, "", " ", "one", "ONE", "one two", "one two three four", "One two three four "]
    for size in (1, 2, 5, 40, 160):
        base = [word() for _ in range(rng.choice([30, 150, 600]))]
        for _ in range(size):
            copy = list(base)
            for _ in range(rng.randrange(1 + len(base) // 40)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    texts += [f"{common} {' '.join(word() for _ in range(rng.randrange(10, 300)))}" for _ in range(80)]
    texts += rng.choices(texts, k=40)
    rng.shuffle(texts)
    return list(enumerate(texts, 5))


def test_groups_equal_those_of_all_pairs(spark, monkeypatch):
    rows = corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for n, block in ((4, nd.BLOCK), (5, 25)):
        monkeypatch.setattr(nd, "BLOCK", block)
        got = nd.near_duplicates(docs, shingle_words=n).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == plain(rows, n) and len(got) == len(rows)
        assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_odd_rows(spark):
    text = " ".join(map(str, range(30)))
    docs = spark.createDataFrame([(1, text, "a"), (1, text, "a"), (None, text, "b"), (2, text, "c"), (3, None, "d")], "doc_id long, text string, kept string")
    assert sorted((r.doc_id or 0, r.kept) for r in nd.keep_first(docs).collect()) == [(0, "b"), (1, "a"), (1, "a"), (3, "d")]
    assert nd.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    rng = np.random.default_rng(3)
    names = rng.permutation(400)
    edges = [(int(names[i]), int(names[i + 1])) for i in range(399) if i % 80] + [(1000, 1000 + i) for i in range(50)] + [(5, None), (7, 7)]
    got = {r.id: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    for start in range(1, 400, 80):
        chain = [int(x) for x in names[start : start + 80]]
        assert {got.get(x, x) for x in chain} == {min(chain)}
    assert all(got[1000 + i] == 1000 for i in range(1, 50))
