"""Quality rules: document statistics, two fixed rules and boosted trees.

All statistics of a document come from one numpy pass over its whole text.
The trees are fitted to a bounded sample of labelled documents; more symbols,
repeated lines or repeated phrases can only lower a document's score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlens.llm.tables import corpus_table
from assetlens.llm.trees import BoostedTrees, fit_trees
from assetlens.llm.words import byte_set, covered, find_words, mix, per_group, repeats, sequence_hashes, sums
from assetlens.llm.words import text_bytes, window_starts

#: Characters that mark junk when frequent.
SYMBOLS = b"#*$%&|<>"
#: Labelled documents that the trees are fitted to, at most.
SAMPLE_ROWS = 20_000
#: Documents that the trees give a lower probability of being good are rejected.
LEAST_SCORE = 0.5
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Features of the trees, and the direction in which the score may change along each.
FEATURES = {
    "log_words": 0, "word_length": 0, "symbols_per_word": -1, "dup_line_share": -1, "repeat_share": -1,
    "capital_share": 0, "digit_share": 0, "shout_share": 0, "words_per_line": 0,
}

_LINE_BYTES = byte_set(b"\n")
_IS_SYMBOL = ~byte_set(SYMBOLS)
_IS_CAPITAL = ~byte_set(bytes(range(65, 91)))
_IS_DIGIT = ~byte_set(b"0123456789")
_IS_SHOUT = ~byte_set(b"!?")
_STARTS_CHARACTER = (np.arange(256) & 0xC0) != 0x80


def measure(data: np.ndarray, offsets: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Counts of each text, and its features in the order of ``FEATURES``.

    Dup lines are lines with a word that equal an earlier line of the text;
    repeat words lie in a window of three words that the text has twice.
    """
    words = find_words(data, offsets)
    salt = mix(np.arange(1, len(offsets), dtype=np.uint64))
    letters = np.concatenate([[0], np.cumsum(_STARTS_CHARACTER[data])])
    lines = find_words(data, offsets, _LINE_BYTES)
    with_word = np.searchsorted(words.start, lines.end) > np.searchsorted(words.start, lines.start)
    later = np.zeros(len(with_word), bool)
    later[with_word] = repeats(lines.hashes()[with_word] ^ salt[lines.text[with_word]])[1]
    starts = np.flatnonzero(window_starts(words.bounds, 3))
    windows = sequence_hashes(words.hashes(), 3)[starts] ^ salt[words.text[starts]]
    counts = {
        "n_words": words.counts,
        "word_chars": sums(letters[words.end] - letters[words.start], words.bounds),
        "n_symbols": sums(_IS_SYMBOL[data], offsets),
        "n_dup_lines": sums(later, lines.bounds),
        "n_repeat_words": sums(covered(starts[repeats(windows)[0]], 3, len(words.start)), words.bounds),
    }
    n_words, n_lines = np.maximum(counts["n_words"], 1), np.maximum(sums(with_word, lines.bounds), 1)
    size = np.maximum(counts["word_chars"], 1)
    features = [
        np.log1p(counts["n_words"]), counts["word_chars"] / n_words, counts["n_symbols"] / n_words,
        counts["n_dup_lines"] / n_lines, counts["n_repeat_words"] / n_words, sums(_IS_CAPITAL[data], offsets) / size,
        sums(_IS_DIGIT[data], offsets) / size, sums(_IS_SHOUT[data], offsets) / n_words, n_words / n_lines,
    ]
    return counts, np.stack(features, axis=1)


def _sampled_features(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of at most ``SAMPLE_ROWS`` documents, chosen by a hash of their ids."""
    known = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(SAMPLE_ROWS)
    joined = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", "text")

    def work(group: pa.RecordBatch) -> pa.RecordBatch:
        _, features = measure(*text_bytes(group.column("text")))
        width = pa.array(np.arange(len(features) + 1, dtype=np.int32) * len(FEATURES))
        lists = pa.ListArray.from_arrays(width, pa.array(features.ravel()))
        return pa.RecordBatch.from_arrays([group.column("doc_id"), group.column("quality"), lists], ["doc_id", "quality", "x"])

    kind = f"doc_id {joined.schema['doc_id'].dataType.simpleString()}, quality {joined.schema['quality'].dataType.simpleString()}, x array<double>"
    found = joined.mapInArrow(per_group(work), kind).groupBy("doc_id").agg(F.min(F.struct("quality", "x")).alias("r"))
    rows = sorted((r.doc_id, r.r.quality, r.r.x) for r in found.collect())
    return np.array([r[2] for r in rows]).reshape(-1, len(FEATURES)), np.array([r[1] for r in rows], float)


def fit_quality(docs: DataFrame, labels: DataFrame) -> BoostedTrees:
    """Fit the trees to labelled documents; without any, no document is rejected by its score."""
    x, y = _sampled_features(docs, labels)
    return fit_trees(x, y, np.array(list(FEATURES.values())))


def judge(docs: DataFrame, model: BoostedTrees, text: str = "text") -> DataFrame:
    """Replace the text of each document by its counts, its score and the verdict.

    ``base_failed`` marks texts of under 50 words and texts with more than half
    of their words in repeated phrases; ``kept`` also needs the trees' score.
    A null text has no words and fails.  Columns of ``docs`` named like a
    result are replaced.
    """
    others = [c for c in docs.columns if c not in {text, *COUNTS, "score", "base_failed", "kept"}]

    def work(group: pa.RecordBatch) -> pa.RecordBatch:
        counts, features = measure(*text_bytes(group.column(text)))
        score = model.score(features)
        failed = (counts["n_words"] < 50) | (100 * counts["n_repeat_words"] > 50 * counts["n_words"])
        found = [*(counts[c] for c in COUNTS), score, failed, ~failed & (score >= LEAST_SCORE)]
        columns = [group.column(c) for c in others] + [pa.array(c) for c in found]
        return pa.RecordBatch.from_arrays(columns, [*others, *COUNTS, "score", "base_failed", "kept"])

    given = docs.select(*others, text)
    results = [F.lit(0).cast("long").alias(c) for c in COUNTS]
    results += [F.lit(0.0).alias("score"), F.lit(False).alias("base_failed"), F.lit(False).alias("kept")]
    return given.mapInArrow(per_group(work, text), given.select(*others, *results).schema)


def keep_good(docs: DataFrame, model: BoostedTrees, text: str = "text") -> DataFrame:
    """The documents that ``judge`` keeps, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def work(group: pa.RecordBatch) -> pa.RecordBatch:
            counts, features = measure(*text_bytes(group.column(text)))
            failed = (counts["n_words"] < 50) | (100 * counts["n_repeat_words"] > 50 * counts["n_words"])
            return group.filter(pa.array(~failed & (model.score(features) >= LEAST_SCORE)))

        return per_group(work, text)(batches)

    return docs.mapInArrow(run, docs.schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, rule results and the verdict for every document."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text")
    return judge(docs, fit_quality(docs, corpus_table(spark, folder, "labels")))
