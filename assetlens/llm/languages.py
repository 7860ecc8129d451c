"""Language identification with averaged subword embeddings.

A text is the average of the vectors of its subwords: pieces of two to four
bytes, with word borders, hashed into a fixed number of rows.  A linear softmax
over that average gives the language.  Both layers are trained together by
stochastic gradient descent on a bounded sample, with the same number of texts
for each language.  A part of the sample is kept back to calibrate the
probabilities and to find the score below which a prediction is not to be
relied on.

As everything after the hashing is linear, a trained model is one table with a
row of scores for each hash, and a text is scored in one pass over its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlens.llm.tables import corpus_table
from assetlens.llm.words import per_group, sums, text_bytes

#: Texts that a model is fitted to, at most, over all languages.
SAMPLE_ROWS = 6_000
#: Rows of the embedding table, as a power of two, and its width.
BUCKET_BITS, WIDTH = 16, 16
#: Bytes of a subword.
SIZES = (2, 3, 4)
#: Passes over the sample; a small sample is gone through until there are so many steps.
EPOCHS, LEAST_STEPS, RATE = 6, 2_000, 0.5
#: Every so many-th text of the sample calibrates the model instead of training it.
CALIBRATION = 5
#: Share of right predictions among those that are relied on.
LEAST_PRECISION = 0.99
#: The answer for texts without letters.
UNDETERMINED = "und"

#: Capitals become small; other ASCII characters than letters separate words.
_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[97:123] = _LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


@dataclass
class LanguageModel:
    """Score of each language for each subword hash, for none, and the calibration."""

    languages: list[str] = field(default_factory=list)
    table: np.ndarray = field(default_factory=lambda: np.zeros((0, 1 << BUCKET_BITS), np.float32))
    bias: np.ndarray = field(default_factory=lambda: np.zeros(0))
    sharpness: float = 1.0
    least_score: float = 0.0

    def probabilities(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The probability of each language for each text."""
        total, n = np.zeros((len(offsets) - 1, len(self.languages))), np.zeros(len(offsets) - 1)
        for found, bounds in subwords(data, offsets):
            total += np.stack([sums(row[found], bounds) for row in self.table], axis=1)
            n += np.diff(bounds)
        return softmax(self.sharpness * (total / np.maximum(n, 1)[:, None] + self.bias))


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def subwords(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size, the hashes of the subwords of all texts, and where those of each text begin.

    A subword may begin or end with a blank, but has none inside.
    """
    wide = np.insert(_LETTERS[data], offsets, 32)
    begin = offsets + np.arange(len(offsets))
    blank = wide == 32
    codes, broken = wide.astype(np.uint32), blank
    for size in range(2, max(SIZES) + 1):
        # Below two bytes nothing is inside; two blanks in a row are no subword.
        broken = blank[:-1] & blank[1:] if size == 2 else blank[1:-1] if size == 3 else broken[:-1] | blank[size - 2 : -1]
        codes = codes[:-1] | wide[size - 1 :].astype(np.uint32) << np.uint32(8 * (size - 1))
        if size in SIZES:
            at = np.flatnonzero(~broken)
            hashed = (codes[at] + np.uint32(size)) * np.uint32(0x9E3779B1)
            hashed = (hashed ^ hashed >> np.uint32(15)) * np.uint32(0x85EBCA77)
            yield hashed >> np.uint32(32 - BUCKET_BITS), np.searchsorted(at, begin)


def train(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, languages: list[str]) -> LanguageModel:
    """Fit embeddings and softmax to texts, given as subword hashes and their shares, by gradient descent."""
    rng = np.random.default_rng(1)
    vectors = rng.uniform(-1, 1, (1 << BUCKET_BITS, WIDTH)).astype(np.float32) / WIDTH
    weights, bias = np.zeros((WIDTH, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    kept_back = np.arange(len(texts)) % CALIBRATION == CALIBRATION - 1
    trained = np.flatnonzero(~kept_back)
    epochs = max(EPOCHS, LEAST_STEPS // max(1, len(trained)))
    steps = epochs * len(trained)
    for k in range(epochs):
        for a, i in enumerate(rng.permutation(trained)):
            rate = RATE * (1 - (k * len(trained) + a) / steps)
            rows, shares = texts[i]
            mean = shares @ vectors[rows]
            error = -softmax((mean @ weights + bias)[None])[0]
            error[labels[i]] += 1
            change = weights @ error
            weights += rate * np.outer(mean, error)
            bias += rate * error
            # Each subword moves by its share; frequent ones of short texts would leap otherwise.
            vectors[rows] += rate * shares[:, None] * len(rows) ** 0.5 * change
    model = LanguageModel(languages, np.ascontiguousarray((vectors @ weights).T), bias.astype(float))
    checked = np.flatnonzero(kept_back)
    if len(checked):
        scores = np.array([model.table[:, texts[i][0]] @ texts[i][1] for i in checked]) + model.bias
        calibrate(model, scores, labels[checked])
    return model


def calibrate(model: LanguageModel, scores: np.ndarray, labels: np.ndarray) -> None:
    """Choose the sharpness that makes the labels likeliest, and the least score to rely on."""
    loss = lambda s: -np.log(softmax(s * scores)[np.arange(len(labels)), labels] + 1e-12).mean()
    model.sharpness = float(min(2.0 ** np.arange(-4, 5, 0.25), key=loss))
    p = softmax(model.sharpness * scores)
    order = np.argsort(-p.max(axis=1), kind="stable")
    precision = np.cumsum(p.argmax(axis=1)[order] == labels[order]) / np.arange(1, len(order) + 1)
    good = np.flatnonzero(precision >= LEAST_PRECISION)
    model.least_score = float(p.max(axis=1)[order[good[-1]]]) if len(good) else 1.0


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn from at most ``SAMPLE_ROWS`` texts with a language, chosen by a hash of the text.

    Every language has the same quota.  Repeated texts count once, null and
    empty ones not at all.  Without any, the model knows no language.
    """
    known = docs.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}")).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel()
    quota = max(1, SAMPLE_ROWS // len(counts))
    # Half as many again as needed are let through by their hash alone; what is too much goes at the end.
    share = F.element_at(F.create_map(*(F.lit(x) for r in counts.items() for x in (r[0], min(1.0, 1.5 * quota / r[1] + 0.001)))), F.col("lang"))
    drawn = known.withColumn("key", F.xxhash64("text")).where(F.pmod("key", F.lit(1_000_000)) < share * 1_000_000)

    def count(group: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = text_bytes(group.column("text"))
        sizes = list(subwords(data, offsets))
        packed = []
        for i in range(group.num_rows):
            rows, n = np.unique(np.concatenate([found[b[i] : b[i + 1]] for found, b in sizes]), return_counts=True)
            packed.append(rows.astype("<u4").tobytes() + (n / n.sum()).astype("<f4").tobytes())
        return pa.RecordBatch.from_arrays([group.column("lang"), group.column("key"), pa.array(packed, pa.binary())], ["lang", "key", "x"])

    found = drawn.mapInArrow(per_group(count), "lang string, key long, x binary").dropDuplicates(["lang", "key"])
    rows = sorted(found.collect(), key=lambda r: (r.key & (1 << 64) - 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    languages, taken, texts, labels = sorted(counts), dict.fromkeys(counts, 0), [], []
    for r in rows:
        if taken[r.lang] < quota:
            taken[r.lang] += 1
            half = len(r.x) // 2
            texts.append((np.frombuffer(r.x[:half], "<u4"), np.frombuffer(r.x[half:], "<f4")))
            labels.append(languages.index(r.lang))
    return train(texts, np.array(labels), languages)


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, its probability ``score`` and whether that is too low to rely on, ``rejected``.

    The text itself is left out.  A null text, one without letters and every
    text under a model without languages gets ``und``, score 0 and is rejected.
    Columns named like a result are replaced.
    """
    names = ["lang_pred", "score", "rejected"]
    others = [c for c in docs.columns if c not in {text, *names}]
    given = docs.select(F.struct(F.lit(0).alias("_"), *others).alias("row"), F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("lettered"), F.col(text).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(group: pa.RecordBatch) -> pa.RecordBatch:
        known = shared.value
        lettered = group.column("lettered").to_numpy(zero_copy_only=False) & bool(known.languages)
        best, score = np.zeros(len(lettered), np.int64), np.zeros(len(lettered))
        if known.languages:
            p = known.probabilities(*text_bytes(group.column("text")))
            best, score = p.argmax(axis=1), np.where(lettered, p.max(axis=1), 0.0)
        named = np.where(lettered, np.array([*known.languages, ""], object)[best], UNDETERMINED)
        return pa.RecordBatch.from_arrays(
            [group.column("row"), pa.array(named, pa.string()), pa.array(score), pa.array(~lettered | (score < known.least_score))], ["row", *names])

    row = given.schema["row"].dataType.simpleString()
    return given.mapInArrow(per_group(work), f"row {row}, lang_pred string, score double, rejected boolean").select(*(f"row.{c}" for c in others), *names)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model that has not seen a quarter of them."""
    quarter = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4, F.lit(0))
    docs = corpus_table(spark, folder, "documents").select("doc_id", (quarter == 2).alias("held_out"), "text", "lang")
    return identify_languages(docs.drop("lang"), fit_languages(docs.where("not held_out")))
