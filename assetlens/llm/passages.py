"""Removal of long passages that occur more than once in a corpus.

A window is a run of consecutive words, 35 by default.  A word goes if it lies
in a window whose words also begin anywhere else.

1. Every window is represented by one short phrase in it, the one with the
   smallest hash.  Equal windows have equal phrases, and neighbouring windows
   mostly share theirs, so a text has about a fourteenth as many phrases as
   words.  Phrases are counted over all documents, together with the block that
   the neighbouring windows of a phrase make up.
2. Where a recurring phrase always stands in the same block, all its windows
   are confirmed.  Of other recurring phrases, each window is hashed and
   counted, and those that recur are confirmed.
3. Each task takes its share of the documents, together with the windows
   confirmed in them, joins overlapping ones to passages and compiles these into
   an Aho-Corasick automaton over words.  All its documents run through the
   automaton, which marks every occurrence.

One automaton for a whole corpus would need every document to pass through every part of it; with
one for each task's documents, work grows with the corpus only.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlens.llm.tables import corpus_table, row_hash
from assetlens.llm.words import Words, find_words, per_group, ragged, run_hashes, sequence_hashes, sums, text_bytes, window_starts

WINDOW_WORDS = 35
#: Words of the phrase that represents a window.
PHRASE_WORDS = 8


def representatives(words: np.ndarray, n: int) -> np.ndarray:
    """For each window of ``n`` words, the smallest hash of a phrase in it."""
    phrases = sequence_hashes(words, min(PHRASE_WORDS, n))
    width, reach = n - min(PHRASE_WORDS, n) + 1, 1
    while 2 * reach <= width:
        phrases, reach = np.minimum(phrases[:-reach], phrases[reach:]), 2 * reach
    rest = width - reach
    return np.minimum(phrases[: len(phrases) - rest], phrases[rest:]) if rest else phrases


def close_repeats(words: np.ndarray, n: int) -> np.ndarray:
    """The hashes of phrases that come again so soon that neighbouring windows can be equal."""
    phrases = sequence_hashes(words, min(PHRASE_WORDS, n))
    again = np.zeros(len(phrases), bool)
    for distance in range(1, min(n - min(PHRASE_WORDS, n) + 2, len(phrases))):
        again[:-distance] |= phrases[distance:] == phrases[:-distance]
    return np.unique(phrases[again])


def _windows(group: pa.RecordBatch, text: str, n: int) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Words and their hashes, where windows begin, and the phrase of each window."""
    words = find_words(*text_bytes(group.column(text)))
    hashes = words.hashes()
    starts = np.flatnonzero(window_starts(words.bounds, n))
    return words, hashes, starts, representatives(hashes, n)[starts] if len(starts) else np.empty(0, np.uint64)


def _lists(column: pa.Array) -> np.ndarray:
    """The distinct values of all lists of a column."""
    return np.unique(column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)).view(np.uint64)


def _rows(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64) if c.dtype == np.uint64 else c) for c in columns.values()], list(columns))


def marked(words: Words, hashes: np.ndarray, begins: np.ndarray, n: int) -> np.ndarray:
    """The words of all occurrences of the passages that the windows at ``begins`` make up."""
    depth = np.zeros(len(hashes) + 1, np.int64)
    if not len(begins):
        return depth[:-1] > 0
    ids = (hashes >> np.uint64(33)).astype(np.int64).tolist()
    text = np.searchsorted(words.bounds, begins, side="right") - 1
    cuts = np.flatnonzero((np.diff(begins) > 1) | (np.diff(text) > 0)) + 1
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
    for first, last in zip(begins[np.concatenate([[0], cuts])].tolist(), begins[np.append(cuts, len(begins)) - 1].tolist()):
        automaton.add_word(tuple(ids[first : last + n]), last + n - first)
    automaton.make_automaton()
    for i in np.unique(text).tolist():
        start, end = int(words.bounds[i]), int(words.bounds[i + 1])
        for last, size in automaton.iter(tuple(ids[start:end])):
            depth[start + last + 1 - size] += 1
            depth[start + last + 1] -= 1
    return np.cumsum(depth)[:-1] > 0


def without(words: Words, gone: np.ndarray) -> list[str]:
    """The words of each text that are left, joined by one space."""
    kept = np.flatnonzero(~gone)
    size = words.end[kept] - words.start[kept] + 1
    data = np.append(words.data, np.uint8(32))[ragged(words.start[kept], size)]
    before = np.concatenate([[0], np.cumsum(size)])
    data[before[1:] - 1] = 32
    cut = before[np.concatenate([[0], np.cumsum(sums(~gone, words.bounds))])].tolist()
    joined = data.tobytes()
    return [joined[a : max(a, b - 1)].decode() for a, b in zip(cut, cut[1:])]


def remove_repeated(docs: DataFrame, text: str = "text", window_words: int = WINDOW_WORDS) -> DataFrame:
    """Take repeated passages out of each text and add ``n_words`` and ``n_removed``.

    The words that stay are joined by one space.  A null text has no words and
    becomes an empty one.  Columns named like a count are replaced.
    """
    n = window_words
    others = [c for c in docs.columns if c not in {text, "n_words", "n_removed"}]
    # Rows are told apart by all they hold, so null and repeated ids do no harm.
    keyed = docs.select(row_hash(docs, [*others, text]).alias("key"), F.struct(*others).alias("row"), F.col(text).alias("text"))

    def phrases(group: pa.RecordBatch) -> pa.RecordBatch:
        words, hashes, starts, phrase = _windows(group, "text", n)
        owner = words.text[starts]
        # Neighbouring windows with one phrase stand for one place of it.
        first = np.flatnonzero(np.concatenate([[True], (phrase[1:] != phrase[:-1]) | (owner[1:] != owner[:-1])])[: len(phrase)])
        last = np.append(first[1:], len(phrase))[: len(first)] - 1
        block = run_hashes(hashes, starts[first], starts[last] + n)
        # Where windows of one place can be equal, a second block makes sure that they are counted.
        again = np.flatnonzero(np.isin(phrase[first], close_repeats(hashes, n)))
        at = np.concatenate([first, first[again]])
        return _rows(key=group.column("key").to_numpy()[owner[at]], phrase=phrase[at], block=np.concatenate([block, ~block[again]]))

    def windows(group: pa.RecordBatch) -> pa.RecordBatch:
        words, hashes, starts, phrase = _windows(group, "text", n)
        at = starts[np.isin(phrase, _lists(group.column("mixed")))]
        return _rows(key=group.column("key").to_numpy()[words.text[at]], window=sequence_hashes(hashes, n)[at])

    def clean(group: pa.RecordBatch) -> pa.RecordBatch:
        words, hashes, starts, phrase = _windows(group, "text", n)
        confirmed = np.isin(phrase, _lists(group.column("fixed")))
        confirmed |= np.isin(sequence_hashes(hashes, n)[starts] if len(starts) else phrase, _lists(group.column("windows")))
        begins = starts[confirmed]
        gone = marked(words, hashes, begins, n)
        found = [pa.array(without(words, gone), pa.string()), pa.array(words.counts), pa.array(sums(gone, words.bounds))]
        return pa.RecordBatch.from_arrays([group.column("row"), *found], ["row", text, "n_words", "n_removed"])

    places = keyed.select("key", "text").mapInArrow(per_group(phrases), "key long, phrase long, block long")
    often = places.groupBy("phrase").agg(F.count("*").alias("n"), (F.min("block") != F.max("block")).alias("is_mixed")).where("n > 1")
    listed = places.select("key", "phrase").join(often.drop("n"), "phrase").groupBy("key").agg(
        F.collect_list(F.when(~F.col("is_mixed"), F.col("phrase"))).alias("fixed"),
        F.collect_list(F.when(F.col("is_mixed"), F.col("phrase"))).alias("mixed"),
    )
    # Both uses of the documents take the same columns, so their texts are shuffled once.
    found = keyed.join(listed, "key", "left")
    candidates = found.mapInArrow(per_group(windows), "key long, window long")
    recurring = candidates.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window")
    confirmed = candidates.join(recurring, "window").groupBy("key").agg(F.collect_set("window").alias("windows"))
    given = found.join(confirmed, "key", "left").select("row", "text", "fixed", "windows")
    schema = given.select("row", F.lit("").alias(text), F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed")).schema
    return given.mapInArrow(per_group(clean), schema).select("row.*", text, "n_words", "n_removed")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What the removal of repeated passages leaves of every document."""
    cleaned = remove_repeated(corpus_table(spark, folder, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
