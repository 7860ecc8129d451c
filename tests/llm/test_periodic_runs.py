"""Runs against a comparison of all words with each other.  All texts are made up for the test."""

import random
import re

from assetlens.llm.periodic_runs import collapse_runs, runs_of


def plain(words, least):
    """Every stretch with a period that cannot grow, with its smallest period."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j - i >= q and j + q - i >= least:
                found.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def loops(rng, letters, size):
    out = []
    while len(out) < size:
        piece = [rng.randrange(letters) for _ in range(rng.randrange(1, 9))]
        out += (piece * rng.randrange(1, 7))[: rng.randrange(1, 40)]
    return out[:size]


def test_runs_of_all_small_words():
    for size in range(11):
        for code in range(2**size):
            words = [code >> i & 1 for i in range(size)]
            assert runs_of(words, 2) == plain(words, 2)


def test_runs_of_loops():
    rng = random.Random(5)
    for k in range(400):
        words = loops(rng, rng.choice([1, 2, 3, 50]), rng.randrange(200))
        least = rng.choice([2, 5, 12])
        assert runs_of(words, least) == plain(words, least)


def test_texts_are_collapsed(spark):
    rng = random.Random(7)
    texts = [" ".join(f"w{w}é" for w in loops(rng, rng.choice([2, 60]), rng.randrange(150))) for _ in range(150)]
    texts += [None, "", " \n", "a", "a " * 12, "a\tb\n" * 6, "x " * 3000, texts[0]]
    docs = spark.createDataFrame([(i, t, {"k": i}, "x") for i, t in enumerate(texts)], "id long, text string, m map<string,int>, runs string")
    rows = {r.id: r for r in collapse_runs(docs).collect()}
    assert len(rows) == len(texts)
    for i, t in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        runs = plain(words, 12)
        gone = {j for s, n, q in runs for j in range(s + q, s + n)}
        assert [tuple(r) for r in rows[i].runs] == runs
        assert rows[i].text == " ".join(w for j, w in enumerate(words) if j not in gone)
        assert rows[i].m == {"k": i}


def test_long_loop():
    assert runs_of([0, 1, 2] * 20_000) == [(0, 60_000, 3)]


def test_no_rows_and_no_other_columns(spark):
    docs = spark.createDataFrame([("a " * 20,)], "text string")
    assert [r.text for r in collapse_runs(docs).collect()] == ["a"]
    assert collapse_runs(docs.limit(0)).count() == 0
