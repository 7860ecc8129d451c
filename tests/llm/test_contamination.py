"""Hits against a plain search of all windows.  All texts are made up for the test."""

import random
import re

from assetlens.llm import contamination


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))


def plain(text, items):
    found, doc, hit = set(), words(text), set()
    for item, passage in items:
        w = words(passage)
        n = min(13, len(w))
        windows = {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if n else set()
        for i in range(len(doc) - n + 1):
            if n and tuple(doc[i : i + n]) in windows:
                found.add(str(item))
                hit |= set(range(i, i + n))
    return len(doc), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(doc)


def test_every_occurrence_is_found(spark, monkeypatch):
    rng = random.Random(6)
    text = lambda n: " ".join(rng.choice(["a", "B", "c", "Éa", "é", "d-e", "1"]) for _ in range(n))
    items = [(i, text(rng.choice([1, 2, 3, 5, 13, 14, 20]))) for i in range(3, 40)] + [(1, None), (2, " -- "), (5, "a b"), (40, "x " * 30)]
    docs = [text(rng.randrange(60)) for _ in range(300)] + [None, "", "x " * 40, "x " * 12, "y"]
    docs += [f"{text(5)}, {passage}. {text(rng.randrange(400))}" for _, passage in items if passage]
    table = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    for size in (contamination.BLOCK_WORDS, 30):
        monkeypatch.setattr(contamination, "BLOCK_WORDS", size)
        got = {r.doc_id: (r.n_words, r.n_hit, r.items, r.contaminated) for r in contamination.find_contamination(table, bench).collect()}
        for i, doc in enumerate(docs):
            assert got[i] == plain(doc, items), doc
    clean = {r.doc_id for r in contamination.keep_clean(table, bench).collect()}
    assert clean == {i for i, r in got.items() if not r[3]}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b", 7)], "doc_id long, text string, n_hit int")
    bench = spark.createDataFrame([(1, None)], "item_id long, text string")
    assert contamination.find_contamination(docs, bench).first().n_hit == 0
    assert contamination.find_contamination(docs.limit(0), bench.limit(0)).count() == 0


def test_items_without_an_id(spark):
    passage = "one two three four five"
    docs = spark.createDataFrame([(1, f"{passage} six seven"), (2, "six")], "doc_id long, text string")
    items = spark.createDataFrame([(None, passage), ("a", "two three"), (None, "six seven"), ("b", None)], "item_id string, text string")
    got = {r.doc_id: (r.n_hit, r["items"]) for r in contamination.find_contamination(docs, items).collect()}
    assert got == {1: (7, ["", "a"]), 2: (0, [])}
