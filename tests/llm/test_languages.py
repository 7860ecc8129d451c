"""Subwords and scores against plain versions, and held-out accuracy.  Texts in the tests of single rows are made up."""

import os

import numpy as np
from conftest import data_root
from pyspark.sql import functions as F

from assetlens.llm.languages import BUCKET_BITS, LanguageModel, document_languages, fit_languages, identify_languages, subwords
from assetlens.llm.words import text_bytes


def plain(text):
    """All pieces of two to four bytes with blanks at their ends only."""
    small = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in (text or "").encode())
    wide, found = b" " + small + b" ", []
    for size in (2, 3, 4):
        for i in range(len(wide) - size + 1):
            piece = wide[i : i + size]
            if piece.strip() and 32 not in piece[1:-1]:
                code = (int.from_bytes(piece, "little") + size) * 0x9E3779B1 % 2**32
                found.append((code ^ code >> 15) * 0x85EBCA77 % 2**32 >> 32 - BUCKET_BITS)
    return sorted(found)


def test_subwords():
    import pyarrow as pa

    texts = ["", "a", None, "The cat-é!", " ", "x  yz", "", "ABC abc 12", "ß"]
    data, offsets = text_bytes(pa.array(texts))
    found = [[] for _ in texts]
    for hashes, bounds in subwords(data, offsets):
        for i in range(len(texts)):
            found[i] += hashes[bounds[i] : bounds[i + 1]].tolist()
    assert [sorted(f) for f in found] == [plain(t) for t in texts]


def test_probabilities_are_those_of_each_text_alone():
    import pyarrow as pa

    model = LanguageModel(["a", "b"], np.random.default_rng(2).normal(size=(2, 1 << BUCKET_BITS)).astype(np.float32), np.array([0.1, 0.0]), 2.0)
    texts = ["one two", "", "Été", None, "two"]
    together = model.probabilities(*text_bytes(pa.array(texts)))
    for text, p in zip(texts, together):
        rows = plain(text)
        scores = 2.0 * ((model.table[:, rows].sum(axis=1) / max(1, len(rows))) + model.bias)
        assert np.allclose(p, np.exp(scores) / np.exp(scores).sum(), atol=1e-4)


def test_held_out_documents(spark):
    folder = os.path.join(data_root(), "sf0.01")
    found = document_languages(spark, folder)
    known = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    right, relied, n = found.where("held_out").join(known, "doc_id").agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.avg((~F.col("rejected")).cast("int")), F.count("*")).first()
    assert n > 200 and right > 0.98 and relied > 0.9
    assert found.where("score < 0 or score > 1 or score is null").count() == 0


def test_odd_rows(spark):
    rows = [(1, "the cat and the dog", "en", {"a": 1}), (2, "le chat et la souris", "fr", None), (2, "le chat et la souris", "fr", None),
            (3, None, "en", None), (4, "12 34 !", "fr", None), (5, "", None, None), (None, "the dog", None, None), (6, "é", None, None)]
    docs = spark.createDataFrame(rows, "id int, text string, lang string, score map<string,int>")
    model = fit_languages(docs)
    got = [(r.id, r.lang_pred, r.lang) for r in identify_languages(docs, model).collect()]
    assert [g[0] for g in got] == [r[0] for r in rows]
    assert [g[1] == "und" for g in got] == [False, False, False, True, True, True, False, False]
    assert got[0][1:] == ("en", "en") and got[1][1:] == ("fr", "fr")
    assert identify_languages(docs.limit(0), model).count() == 0
    nothing = fit_languages(docs.limit(0))
    assert {(r.lang_pred, r.score, r.rejected) for r in identify_languages(docs, nothing).collect()} == {("und", 0.0, True)}
