"""Base scores against a plain count; the model against independent tokens.  All texts are made up for the test."""

import math
import random
import re
from collections import Counter

from assetlens.llm import language_model as lm
from assetlens.llm.tables import corpus_table


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or "")) + [None]


def test_base_scores_follow_the_counts(spark, monkeypatch):
    rng = random.Random(9)
    made = lambda: rng.choice([" ", "\n"]).join(rng.choice(["The", "the", "é", f"w{rng.randrange(300)}", "x,"]) for _ in range(rng.randrange(80)))
    train, other = [made() for _ in range(150)] + [None, "", " "], [made() + " new new" for _ in range(40)] + [None]
    counts = Counter(t for text in train for t in split(text))
    n, v = sum(counts.values()), len(counts)
    table = lambda texts: spark.createDataFrame([(i, t, 1.5) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    for frequent in (lm.FREQUENT_TOKENS, 20):
        monkeypatch.setattr(lm, "FREQUENT_TOKENS", frequent)
        monkeypatch.setattr(lm, "COUNTED_TOKENS", 40 * frequent)
        model = lm.fit_language_model(table(train))
        for texts in (train, other):
            rows = {r.doc_id: r for r in lm.score_texts(table(texts), model).collect()}
            assert len(rows) == len(texts)
            for i, text in enumerate(texts):
                words = split(text)
                base = sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in words)
                assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(words), sum(w in counts for w in words), n)
                assert abs(rows[i].base_score - base) < 1e-6 * (1 + abs(base)) and rows[i].score < 0


def test_context_helps_on_held_out_documents(spark, small):
    rows = lm.language_model_scores(spark, small.replace("sf0.001", "sf0.1")).where("held_out").collect()
    base, score, n = (sum(getattr(r, c) for r in rows) for c in ("base_score", "score", "n_tokens"))
    print(base / n, score / n)
    assert score / n > base / n + 0.1


def test_empty_tables_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None)], "doc_id long, text string")
    rows = lm.score_texts(docs, lm.fit_language_model(docs)).collect()
    assert sorted(r.n_known for r in rows) == [1, 3, 3]
    assert lm.score_texts(docs, lm.fit_language_model(docs.limit(0))).where("n_known = 0 and score < 0").count() == 3
    assert lm.score_texts(docs.limit(0), lm.fit_language_model(docs)).count() == 0


def test_the_model_does_not_depend_on_how_documents_are_dealt_out(spark, small):
    docs = corpus_table(spark, small.replace("sf0.001", "sf0.01"), "documents").select("doc_id", "text")
    held = docs.where("crc32(cast(doc_id as string)) % 5 = 1")
    gains = []
    for parts in (1, 64):
        model = lm.fit_language_model(docs.where("crc32(cast(doc_id as string)) % 5 != 1").repartition(parts))
        gains.append(lm.score_texts(held, model).selectExpr("sum(score - base_score) / sum(n_tokens)").first()[0])
    assert min(gains) > 0.12 and abs(gains[0] - gains[1]) < 0.02
