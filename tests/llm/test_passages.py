"""What is left of each text, against a count of all windows.  All texts are made up for the test."""

import random
import re
from collections import Counter

from assetlens.llm.passages import remove_repeated


def plain(texts, n):
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    counts = Counter(tuple(w[i : i + n]) for w in split for i in range(len(w) - n + 1))
    out = []
    for w in split:
        gone = {j for i in range(len(w) - n + 1) if counts[tuple(w[i : i + n])] > 1 for j in range(i, i + n)}
        out.append((" ".join(x for j, x in enumerate(w) if j not in gone), len(w), len(gone)))
    return out


def corpus(n):
    rng = random.Random(n)
    word = lambda: rng.choice([f"w{rng.randrange(500)}", "é", "The"])
    text = lambda k: rng.choice([" ", "\n"]).join(word() for _ in range(k))
    shared = [text(n + rng.randrange(-1, 40)) for _ in range(12)]
    texts = [" ".join([text(rng.randrange(50)), rng.choice(shared), text(rng.randrange(30)), rng.choice(shared)]) for _ in range(120)]
    return texts + texts[:9] + [None, "", " ", "a " * 200, "a b " * 60, text(n), text(3 * n)]


def test_words_in_recurring_windows_go(spark):
    for n in (35, 5):
        texts = corpus(n)
        docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
        got = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in remove_repeated(docs, window_words=n).collect()}
        assert [got[i] for i in range(len(texts))] == plain(texts, n)


def test_null_and_repeated_rows(spark):
    text = " ".join(map(str, range(40)))
    docs = spark.createDataFrame([(None, text), (None, text), (1, text + " a")], "doc_id long, text string")
    assert sorted(r.text for r in remove_repeated(docs).collect()) == ["", "", "a"]
    assert remove_repeated(docs.limit(0)).count() == 0
    assert sorted(r.text for r in remove_repeated(docs.selectExpr("*", "map(1, text) m")).collect()) == ["", "", "a"]
