"""The encoder against the tokenizers library, on texts made up for the test."""

import os
import random

import pytest

from assetlens.llm import bpe

TEXTS = [
    "", " ", "\n\n  \n", "Hello world's end, they'll go  to   1234 places!", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa",
    "été naïve 日本語 текст 🙂🙂   x\u0085y\x1cz", "a<|endoftext|>b <|endoftext|><|endoftext|>", "abab" * 3000,
    "tab\tand\r\nline ​﻿", "x" * 50_000, "new letters ՘ ౜x \U000323b0\U000323b1 end", "'S 's 'll'LL ''' don't",
]


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_same_ids_and_texts_as_the_library(library):
    tables = bpe.BytePairEncoder(bpe.tokenizer_definition())
    rng = random.Random(5)
    texts = TEXTS + ["".join(rng.choice("ab eé\n.,1'🙂st") for _ in range(rng.randrange(300))) for _ in range(300)]
    for _ in range(2):  # the second time, pieces are known
        ids, counts = tables.encode(texts)
        at = 0
        for text, n in zip(texts, counts):
            assert ids[at : at + n].tolist() == library.encode(text, add_special_tokens=False).ids
            at += n
    assert tables.decode(ids, counts) == texts


def test_forgets_pieces_beyond_the_limit(monkeypatch, library):
    monkeypatch.setattr(bpe, "KNOWN_PIECES", 3)
    tables = bpe.BytePairEncoder(bpe.tokenizer_definition())
    for text in ("one two three four five", "six two", "<|endoftext|>seven"):
        assert tables.encode([text])[0].tolist() == library.encode(text, add_special_tokens=False).ids


def test_nulls_empty_tables_and_clashing_columns(spark):
    definition = bpe.tokenizer_definition()
    rows = [(1, None, "kept"), (1, None, "kept"), (None, "two words", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    out = bpe.decode(bpe.encode(docs, definition), definition).orderBy("doc_id").collect()
    assert [(r.doc_id, len(r.token_ids), r.decoded) for r in out] == [(None, 2, "two words"), (1, 0, ""), (1, 0, "")]
    assert bpe.encode(docs.limit(0), definition).count() == 0
