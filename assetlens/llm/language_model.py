"""A hashed maximum-entropy language model, trained and applied on Spark.

The probability of a token is that of its class, given the tokens before it,
times its share of the class.  Classes follow from the last letters of a word,
so every word has one, and the end of a text has its own.  A softmax over the
classes uses hashed features: the word before, the one before that (a skip
feature) and the classes of both.  Shares come from counts over all training
texts, with 0.5 added for each known token and for the unknown ones.

*Training.*  The weights start from how often each feature precedes each class,
counted over all texts, so they hold what the whole corpus says however it is
dealt out.  In each round, every task then improves them by gradient steps over
its documents.  The changes are added up by slices of the weights, on the
executors, and a feature's are averaged over the tokens that had it.  Together
the rounds take every training text once.  The more distinct tokens there are,
the more rows of weights.

*Counts.*  The most frequent tokens, up to a fixed number, travel to every task.
Rare ones stay in a table and are joined with the rare tokens of each text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlens.llm.tables import corpus_table
from assetlens.llm.words import find_words, groups, mix, sums, text_bytes
from assetlens.session import work_root

#: Classes; the last one is the end of a text.
CLASSES = 32
#: Kinds of features, and the least and most rows of weights for each; between them, rows follow the distinct tokens.
KINDS, LEAST_BUCKETS, MOST_BUCKETS = 3, 1 << 11, 1 << 14
#: Tokens by which a feature's counts are drawn to those of all tokens, and the part of its log-odds that it starts with.
PRIOR_TOKENS, START_SHARE = 20, 0.5
ROUNDS = 2
#: Tokens in a gradient step, and the size of the first steps.
STEP_TOKENS, RATE = 4096, 0.3
#: Tokens whose counts travel to every task, at most.
FREQUENT_TOKENS = 1 << 19
#: Slices in which changes of the weights are added up.
SLICES = 32
#: Distinct tokens that a task counts before it passes them on.
COUNTED_TOKENS = 1_000_000

_BEGIN, _END = np.uint64(0x243F6A8885A308D3), np.uint64(0x13198A2E03707344)
_IS_LETTER = np.isin(np.arange(256), [*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)])
_FOLDED = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint64)


@dataclass
class Tokens:
    """Hashes and classes of all tokens of some texts, each text with its end; ``bounds`` cut them by text."""

    hashes: np.ndarray
    classes: np.ndarray
    bounds: np.ndarray

    def features(self, buckets: int) -> np.ndarray:
        """The rows of weights that apply to each token, one column for each kind of feature."""
        one, two = np.full(len(self.hashes), _BEGIN), np.full(len(self.hashes), _BEGIN)
        class_one, class_two = np.full(len(self.hashes), CLASSES - 1), np.full(len(self.hashes), CLASSES - 1)
        one[1:], two[2:], class_one[1:], class_two[2:] = self.hashes[:-1], self.hashes[:-2], self.classes[:-1], self.classes[:-2]
        first = self.bounds[:-1]
        second = first[np.diff(self.bounds) > 1] + 1
        one[first], two[first], two[second] = _BEGIN, _BEGIN, _BEGIN
        class_one[first], class_two[first], class_two[second] = CLASSES - 1, CLASSES - 1, CLASSES - 1
        pair = class_one * CLASSES + class_two
        rows = [mix(one) % np.uint64(buckets), mix(two ^ _END) % np.uint64(buckets), pair % buckets]
        return np.stack([r.astype(np.int64) + k * buckets for k, r in enumerate(rows)], axis=1)


def tokens(group: pa.RecordBatch, text: str) -> Tokens:
    """Words without regard to ASCII case, and the end of each text."""
    words = find_words(*text_bytes(group.column(text)))
    data, n = words.data, len(words.bounds) - 1
    letter = np.maximum.accumulate(np.where(_IS_LETTER[data], np.arange(len(data)), -1)) if len(data) else np.empty(0, np.int64)
    last = letter[words.end - 1]
    last = np.where(last >= words.start, last, words.end - 1)
    before = np.maximum(last - 1, words.start)
    suffix = _FOLDED[data[last]] << np.uint64(8) | _FOLDED[data[before]]
    at = np.arange(len(words.start)) + words.text
    hashes, classes = np.full(len(at) + n, _END), np.full(len(at) + n, CLASSES - 1)
    hashes[at] = words.hashes(fold_case=True)
    classes[at] = (mix(suffix + np.uint64(1)) % np.uint64(CLASSES - 1)).astype(np.int64)
    return Tokens(hashes, classes, words.bounds + np.arange(n + 1))


@dataclass
class LanguageModel:
    """Weights and class totals, the counts of frequent tokens, and the table ``counts`` of all (hash, class, n)."""

    weights: np.ndarray
    class_tokens: np.ndarray
    class_types: np.ndarray
    keys: np.ndarray
    key_counts: np.ndarray
    counts: DataFrame | None = None

    @property
    def train_tokens(self) -> int:
        return int(self.class_tokens.sum())

    @property
    def bias(self) -> np.ndarray:
        return np.log((self.class_tokens + 1) / (self.class_tokens.sum() + CLASSES)).astype(np.float32)

    def part(self) -> LanguageModel:
        """The model without its table, for tasks."""
        return LanguageModel(self.weights, self.class_tokens, self.class_types, self.keys, self.key_counts)


def class_probabilities(weights: np.ndarray, bias: np.ndarray, features: np.ndarray) -> np.ndarray:
    """A softmax over the classes for each row of features."""
    total = weights[features[:, 0]] + bias
    for k in range(1, KINDS):
        total += weights[features[:, k]]
    total -= total.max(axis=1, keepdims=True)
    np.exp(total, out=total)
    total /= total.sum(axis=1, keepdims=True)
    return total


def improve(weights: np.ndarray, bias: np.ndarray, seen: np.ndarray, found: Tokens) -> None:
    """Gradient steps over some tokens; ``seen`` sums up squared gradients, which makes steps smaller."""
    features = found.features(len(weights) // KINDS)
    for a in range(0, len(features), STEP_TOKENS):
        rows, classes = features[a : a + STEP_TOKENS], found.classes[a : a + STEP_TOKENS]
        gradient = class_probabilities(weights, bias, rows)
        gradient[np.arange(len(rows)), classes] -= 1
        for k in range(KINDS):
            order = np.argsort(rows[:, k], kind="stable")
            feature = rows[order, k]
            first = np.flatnonzero(np.diff(feature, prepend=-1))
            change = np.add.reduceat(gradient[order], first, axis=0)
            at = feature[first]
            seen[at] += change**2
            weights[at] -= RATE * change / np.sqrt(seen[at] + 1)


def count_tokens(docs: DataFrame, text: str) -> DataFrame:
    """How often each token occurs in all texts: ``(hash, class, n)``."""

    def merged(held: list[np.ndarray]) -> np.ndarray:
        rows = np.concatenate(held, axis=1)
        order = np.argsort(rows[0], kind="stable")
        rows = rows[:, order]
        first = np.flatnonzero(np.concatenate([[True], rows[0, 1:] != rows[0, :-1]]))
        return np.stack([rows[0, first], rows[1, first], np.add.reduceat(rows[2], first)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        out = lambda rows: pa.RecordBatch.from_arrays([pa.array(r) for r in rows], ["hash", "class", "n"])
        for batch in batches:
            for group in groups(batch, text):
                found = tokens(group, text)
                values, first, n = np.unique(found.hashes.view(np.int64), return_index=True, return_counts=True)
                held.append(np.stack([values, found.classes[first], n]))
                if sum(h.shape[1] for h in held) > COUNTED_TOKENS:
                    held = [merged(held)]
                    if held[0].shape[1] > COUNTED_TOKENS / 2:
                        yield out(held.pop())
        if held:
            yield out(merged(held))

    counted = docs.select(text).mapInArrow(run, "hash long, class long, n long")
    return counted.groupBy("hash", "class").agg(F.sum("n").alias("n"))


def add_up(docs: DataFrame, text: str, shape: tuple[int, int], work: Callable[[Iterator[Tokens]], np.ndarray]) -> np.ndarray:
    """The sum of the matrices that ``work`` makes of each task's tokens, added up in slices on the executors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (tokens(group, text) for batch in batches for group in groups(batch, text))
        first = next(found, None)
        if first is not None:
            parts = np.split(work(chain([first], found)).astype(np.float32), SLICES)
            for k, part in enumerate(parts):
                yield pa.RecordBatch.from_arrays([pa.array([k]), pa.array([part.tobytes()])], ["slice", "part"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, part in zip(batch.column(0).to_pylist(), batch.column(1)):
                total[k] = total.get(k, 0.0) + np.frombuffer(part.as_buffer(), np.float32).astype(np.float64)
        for k, part in total.items():
            yield pa.RecordBatch.from_arrays([pa.array([k]), pa.array([part.tobytes()])], ["slice", "part"])

    kind = "slice long, part binary"
    result = np.zeros((SLICES, shape[0] * shape[1] // SLICES))
    for r in docs.select(text).mapInArrow(run, kind).repartition("slice").mapInArrow(add, kind).collect():
        result[r.slice] = np.frombuffer(r.part)
    return result.reshape(shape)


def first_weights(docs: DataFrame, text: str, buckets: int, class_tokens: np.ndarray) -> np.ndarray:
    """For each feature, a part of the log-odds of the classes that follow it."""
    rows = buckets * KINDS

    def count(found: Iterator[Tokens]) -> np.ndarray:
        total = np.zeros(rows * CLASSES)
        for part in found:
            cells = part.features(buckets) * CLASSES + part.classes[:, None]
            total += np.bincount(cells.ravel(), minlength=len(total))
        return total.reshape(rows, CLASSES)

    follows = add_up(docs, text, (rows, CLASSES), count)
    share = (class_tokens + 1) / (class_tokens.sum() + CLASSES)
    smooth = (follows + PRIOR_TOKENS * share) / (follows.sum(axis=1, keepdims=True) + PRIOR_TOKENS)
    return (START_SHARE * np.log(smooth / share)).astype(np.float32)


def train_round(docs: DataFrame, text: str, model: LanguageModel) -> np.ndarray:
    """How the weights change when each task has learned from its documents.

    A feature's changes are averaged over the tokens that had it, so tasks that never saw it don't count.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model.part())

    def learn(found: Iterator[Tokens]) -> np.ndarray:
        start, bias = shared.value.weights, shared.value.bias
        weights, seen, times = start.copy(), np.zeros_like(start), np.zeros(len(start))
        for part in found:
            improve(weights, bias, seen, part)
            times += np.bincount(part.features(len(start) // KINDS).ravel(), minlength=len(start))
        return np.column_stack([(weights - start) * times[:, None], times])

    total = add_up(docs, text, (len(model.weights), CLASSES + 1), learn)
    return (total[:, :-1] / np.maximum(total[:, -1:], 1)).astype(np.float32)


def fit_language_model(docs: DataFrame, text: str = "text") -> LanguageModel:
    """Count the tokens of all texts and train the class weights on them.

    A null text is empty and has its end as the only token.
    """
    work_root(docs.sparkSession)
    counts = count_tokens(docs, text).checkpoint()
    totals, types = np.zeros(CLASSES), np.zeros(CLASSES)
    for r in counts.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():
        totals[r["class"]], types[r["class"]] = r.n, r.v
    # Frequent tokens: all from a power of two on, such that there are not too many.
    least, listed = 64, 0
    for r in counts.groupBy(F.floor(F.log2("n")).cast("int").alias("power")).count().orderBy(F.desc("power")).collect():
        listed += r["count"]
        if listed > FREQUENT_TOKENS:
            break
        least = r.power
    frequent = counts.where(F.floor(F.log2("n")) >= least).select("hash", "n").toPandas().sort_values("hash")
    buckets = min(max(1 << int(types.sum()).bit_length(), LEAST_BUCKETS), MOST_BUCKETS)
    model = LanguageModel(
        np.zeros((buckets * KINDS, CLASSES), np.float32), totals, types,
        frequent["hash"].to_numpy(np.int64), frequent["n"].to_numpy(np.int64), counts,
    )
    if totals.sum():
        model.weights = first_weights(docs, text, buckets, totals)
        for k in range(ROUNDS):
            model.weights = model.weights + train_round(docs.where(F.pmod(F.xxhash64(text), F.lit(ROUNDS)) == k), text, model)
    return model


def score_texts(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Replace each text by its token counts and its base-10 log probabilities.

    ``n_known`` tokens occur in the training texts.  ``base_score`` takes
    tokens as independent, ``score`` is the model's.  Columns of ``docs`` named
    like a result are replaced.
    """
    names = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    others = [c for c in docs.columns if c not in {text, *names}]
    shared = docs.sparkSession.sparkContext.broadcast(model.part())

    def work(group: pa.RecordBatch) -> pa.RecordBatch:
        known = shared.value
        found = tokens(group, text)
        features = found.features(len(known.weights) // KINDS)
        of_class = np.empty(len(features))
        for a in range(0, len(features), STEP_TOKENS):
            p = class_probabilities(known.weights, known.bias, features[a : a + STEP_TOKENS])
            of_class[a : a + STEP_TOKENS] = p[np.arange(len(p)), found.classes[a : a + STEP_TOKENS]]
        size = np.log10(known.class_tokens + 0.5 * (known.class_types + 1))
        context = np.log10(np.maximum(of_class, 1e-30)) - size[found.classes]
        hashes = found.hashes.view(np.int64)
        at = np.minimum(np.searchsorted(known.keys, hashes), max(len(known.keys) - 1, 0))
        listed = known.keys[at] == hashes if len(known.keys) else np.zeros(len(hashes), bool)
        share = np.zeros(len(hashes))
        share[listed] = np.log10(known.key_counts[at[listed]] + 0.5)
        rare = pa.array(np.concatenate([[0], np.cumsum(sums(~listed, found.bounds))]).astype(np.int32))
        return pa.RecordBatch.from_arrays(
            [group.column("row"), pa.array(np.diff(found.bounds)), pa.array(sums(listed, found.bounds)), pa.array(sums(share, found.bounds)),
             pa.array(sums(context, found.bounds)), pa.ListArray.from_arrays(rare, pa.array(hashes[~listed]))],
            ["row", "n_tokens", "listed", "share", "context", "rare"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in groups(batch, text):
                yield work(group)

    given = docs.select(F.struct(*others).alias("row"), text)
    row = given.schema["row"].dataType.simpleString()
    scored = given.mapInArrow(run, f"row {row}, n_tokens long, listed long, share double, context double, rare array<long>")
    scored = scored.checkpoint().withColumn("key", F.monotonically_increasing_id())
    seen = scored.select("key", F.explode("rare").alias("hash")).join(model.counts.select("hash", "n"), "hash")
    rare = seen.groupBy("key").agg(F.count("*").alias("found"), F.sum(F.log10(F.col("n") + 0.5)).alias("rare_share"))
    found = F.coalesce("found", F.lit(0))
    unknown = F.col("n_tokens") - F.col("listed") - found
    share = F.col("share") + F.coalesce("rare_share", F.lit(0.0)) + unknown * float(np.log10(0.5))
    types = float(model.class_types.sum())
    return scored.join(rare, "key", "left").select(
        "row.*", "n_tokens", (F.col("listed") + found).alias("n_known"), F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        (share - F.col("n_tokens") * float(np.log10(model.train_tokens + 0.5 * (types + 1)))).alias("base_score"),
        (share + F.col("context")).alias("score"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of every document under a model that has not seen a fifth of them."""
    fifth = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text", (F.coalesce(fifth, F.lit(0)) == 1).alias("held_out"))
    return score_texts(docs, fit_language_model(docs.where("not held_out")))
