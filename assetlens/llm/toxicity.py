"""Toxic passages as maximum-scoring segments.

Every word has a score: its log-odds in toxic against other texts, shrunk by a
Dirichlet prior that follows the words' overall frequencies.  Words that are
clearly more frequent in toxic texts make up a lexicon; a word that is not
listed itself may be listed by its first letters.  All other words have the
same small negative score.

In one pass over a text, every segment whose score cannot be raised by making
it longer or shorter is found.  By extreme-value statistics, a text of ``n``
clean words has about ``K n exp(-lambda s)`` segments of score ``s`` or more;
segments for which this is small are toxic passages, and what they add up to
is turned into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlens.llm.tables import corpus_table
from assetlens.llm.words import byte_set, find_words, mix, per_group, span_hashes, text_bytes
from assetlens.session import work_root

#: Labelled documents that the lexicon and the calibration are fitted to, at most.
SAMPLE_ROWS = 60_000
#: Numbers of bytes at the beginning of a word by which it may be listed.
STEMS = (4, 6)
#: Weight of the prior, in words; the least log-odds and z-score of listed words.
PRIOR_WORDS, LEAST_ODDS, LEAST_Z = 5_000, 1.5, 3.5
#: Score of words that are not listed: a toxic passage has a listed word in ten.
OTHER_SCORE = float(np.log(0.9))
#: Expected number of equally good segments in clean text, up to which one is reported.
MOST_EXPECTED = 0.05
#: Documents with at least this score count as toxic.
LEAST_SCORE = 0.7

_LETTERS = ~byte_set(bytes([*range(65, 91), *range(97, 123), *range(128, 256)]))
_STARTS_CHARACTER = (np.arange(256) & 0xC0) != 0x80


@dataclass
class ToxicityModel:
    """Sorted hashes of listed words and stems, their scores, and the calibration."""

    keys: np.ndarray
    scores: np.ndarray
    decay: float = 1.0
    factor: float = 1.0
    slope: float = 1.0
    offset: float = -3.0

    def word_scores(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The score of each word; a word that only repeats the one before it tells nothing new."""
        best = np.full(len(start), OTHER_SCORE)
        if len(self.keys):
            found = token_keys(data, start, end)
            for keys in found:
                at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
                best = np.maximum(best, np.where(self.keys[at] == keys, self.scores[at], OTHER_SCORE))
            best[1:][found[0][1:] == found[0][:-1]] = OTHER_SCORE
        return best

    def expected(self, score: float, n_words: int) -> float:
        """How many segments of this score or more a clean text has, on average."""
        return self.factor * n_words * float(np.exp(-self.decay * score))


def token_keys(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> list[np.ndarray]:
    """Hashes of words and of their stems, without regard to ASCII case."""
    stems = [mix(span_hashes(data, start, np.minimum(end, start + n), fold_case=True) ^ np.uint64(n)) for n in STEMS]
    return [span_hashes(data, start, end, fold_case=True), *stems]


def maximal_segments(places: list[int], scores: list[float], other: float = OTHER_SCORE) -> list[tuple[int, int, float]]:
    """All maximal scoring segments, in one pass over the words with a positive score.

    ``places`` are their positions; every word between them has the score
    ``other``.  Returns first position, last position and score of each.
    """
    kept: list[tuple[int, int, float, float]] = []
    # For each kept segment, the nearest earlier one that begins lower.  Searches follow these links,
    # so no segment is passed twice and the time is linear.
    lower: list[int] = []
    total, before = 0.0, -1
    for place, score in zip(places, scores):
        left = total + other * (place - before - 1)
        total, before = left + score, place
        first, low, high = place, left, total
        while True:
            j = len(kept) - 1
            while j >= 0 and kept[j][2] >= low:
                j = lower[j]
            if j < 0 or kept[j][3] >= high:
                kept.append((first, place, low, high))
                lower.append(j)
                break
            first, low = kept[j][0], kept[j][2]
            del kept[j:], lower[j:]
    return [(a, b, high - low) for a, b, low, high in kept]


def passages(data: np.ndarray, offsets: np.ndarray, model: ToxicityModel) -> tuple[np.ndarray, list[list[tuple]]]:
    """Word counts, and the segments of each text as ``(start, end, score, expected)`` in bytes."""
    words = find_words(data, offsets, _LETTERS)
    scores = model.word_scores(data, words.start, words.end)
    listed = np.flatnonzero(scores > 0)
    cuts = np.searchsorted(listed, words.bounds)
    found: list[list[tuple]] = [[] for _ in range(len(offsets) - 1)]
    for i in np.flatnonzero(np.diff(cuts)).tolist():
        at = listed[cuts[i] : cuts[i + 1]]
        n = int(words.bounds[i + 1] - words.bounds[i])
        for a, b, s in maximal_segments((at - words.bounds[i]).tolist(), scores[at].tolist()):
            first, last = words.bounds[i] + a, words.bounds[i] + b
            found[i].append((int(words.start[first]), int(words.end[last]), s, model.expected(s, n)))
    return words.counts, found


def evidence(segments: list[tuple]) -> float:
    """What the segments of a text add up to; those that clean texts have as well add nothing."""
    return float(np.log1p(sum(max(0.0, -np.log(max(e, 1e-300))) for *_, e in segments)))


def probability(model: ToxicityModel, x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(model.slope * x + model.offset, -500, 500)))


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from at most ``SAMPLE_ROWS`` labelled documents, chosen by a hash of their ids.

    Of equal texts one is used.  Without toxic or without other documents the
    lexicon is empty and every document gets a low score.
    """
    work_root(docs.sparkSession)
    known = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("long").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(SAMPLE_ROWS)
    joined = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    sample = joined.groupBy(F.xxhash64("text").alias("same")).agg(F.max("toxic").alias("toxic"), F.first("text").alias("text"))
    sample = sample.repartition(F.col("same")).checkpoint()

    def count(group: pa.RecordBatch) -> pa.RecordBatch:
        words = find_words(*text_bytes(group.column("text")), _LETTERS)
        found = np.concatenate(token_keys(words.data, words.start, words.end))
        text = np.tile(words.text, 1 + len(STEMS))
        # A text counts once for each of its words, however often it repeats them.
        once = np.unique(found ^ mix(text.astype(np.uint64) + np.uint64(1)), return_index=True)[1]
        toxic = group.column("toxic").to_numpy()[text[once]] == 1
        keys, at = np.unique(found[once], return_inverse=True)
        totals = [np.bincount(at, side, len(keys)).astype(np.int64) for side in (toxic, ~toxic)]
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), *map(pa.array, totals)], ["key", "toxic", "other"])

    counted = sample.mapInArrow(per_group(count), "key long, toxic long, other long").groupBy("key")
    counts = counted.agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).checkpoint()
    toxic, other = (float(x or 0) for x in counts.agg(*(F.sum(c) / (1 + len(STEMS)) for c in ("toxic", "other"))).first())
    model = ToxicityModel(np.empty(0, np.uint64), np.empty(0))
    if not toxic or not other:
        return model
    prior = PRIOR_WORDS * (F.col("toxic") + F.col("other")) / (toxic + other)
    in_toxic, in_other = F.col("toxic") + prior, F.col("other") + prior
    odds = F.log(in_toxic / (toxic + PRIOR_WORDS - in_toxic)) - F.log(in_other / (other + PRIOR_WORDS - in_other))
    listed = counts.select("key", "toxic", "other", odds.alias("odds"), (odds / F.sqrt(1 / in_toxic + 1 / in_other)).alias("z"))
    rows = listed.where((F.col("odds") >= LEAST_ODDS) & (F.col("z") >= LEAST_Z)).collect()
    keys = np.array([r.key for r in rows], np.int64).view(np.uint64)
    order = np.argsort(keys)
    model.keys, model.scores = keys[order], np.array([r.odds for r in rows])[order]
    if not len(rows):
        return model
    share = np.array([(r.other + 0.5) / (other + 1) for r in rows])[order]
    model.decay = decay_rate(share, model.scores)
    return calibrate(model, sample)


def decay_rate(share: np.ndarray, scores: np.ndarray) -> float:
    """The rate at which high scores get rare in clean text: the mean of ``exp(rate * score)`` is 1."""
    low, high = 1e-3, 20.0
    for _ in range(60):
        rate = (low + high) / 2
        mean = (share * np.exp(rate * scores)).sum() + max(1 - share.sum(), 1e-9) * np.exp(rate * OTHER_SCORE)
        low, high = (rate, high) if mean < 1 else (low, rate)
    return low


def calibrate(model: ToxicityModel, sample: DataFrame) -> ToxicityModel:
    """Count the segments of clean texts, then fit the probability to the labels of the sample."""

    def measure(group: pa.RecordBatch) -> pa.RecordBatch:
        n_words, found = passages(*text_bytes(group.column("text")), model)
        best = [[s for *_, s, _ in segments] for segments in found]
        return pa.RecordBatch.from_arrays([group.column("toxic"), pa.array(n_words), pa.array(best, pa.list_(pa.float64()))], ["toxic", "n", "scores"])

    rows = sample.mapInArrow(per_group(measure), "toxic long, n long, scores array<double>").collect()
    least = float(model.scores.min())
    clean = [r for r in rows if r.toxic == 0]
    seen = sum(len(r.scores) for r in clean) + 1
    model.factor = seen / (max(1, sum(r.n for r in clean)) * float(np.exp(-model.decay * least)))
    x = np.array([evidence([(0, 0, s, model.expected(s, r.n)) for s in r.scores]) for r in rows])
    y = np.array([r.toxic for r in rows], float)
    beta, design = np.zeros(2), np.stack([x, np.ones_like(x)], axis=1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        step = design.T @ (y - p) - 0.1 * beta
        beta += np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2), step)
    model.slope, model.offset = float(max(beta[0], 0.0)), float(beta[1])
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Replace each text by its score, the verdict and its toxic passages.

    ``passages`` lists start and end in code points, the segment's score and
    how many such segments a clean text of this length has on average.  An
    empty or null text has no passages and the lowest score.  Columns of
    ``docs`` named like a result are replaced.
    """
    names = ["score", "predicted", "passages"]
    others = [c for c in docs.columns if c not in {text, *names}]
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64()), ("expected", pa.float64())]))

    def work(group: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = text_bytes(group.column(text))
        _, found = passages(data, offsets, model)
        score = probability(model, np.array([evidence(segments) for segments in found]))
        letters = np.concatenate([[0], np.cumsum(_STARTS_CHARACTER[data])])
        listed = [
            [{"start": letters[a] - letters[o], "end": letters[b] - letters[o], "score": s, "expected": e} for a, b, s, e in segments if e <= MOST_EXPECTED]
            for o, segments in zip(offsets.tolist(), found)
        ]
        found_columns = [pa.array(score), pa.array((score >= LEAST_SCORE).astype(np.int32)), pa.array(listed, kind)]
        return pa.RecordBatch.from_arrays([*(group.column(c) for c in others), *found_columns], [*others, *names])

    given = docs.select(*others, text)
    empty = F.lit(None).cast("array<struct<start:int,end:int,score:double,expected:double>>")
    schema = given.select(*others, F.lit(0.0).alias("score"), F.lit(0).alias("predicted"), empty.alias("passages")).schema
    return given.mapInArrow(per_group(work, text), schema)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document; a third of the labels is held out from learning."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text")
    third = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    model = fit_toxicity(docs, corpus_table(spark, folder, "labels").where(third != 1))
    return score_toxicity(docs, model).select("doc_id", F.coalesce(third == 1, F.lit(False)).alias("held_out"), "score", "predicted", "passages")
