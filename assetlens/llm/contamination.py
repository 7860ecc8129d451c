"""Benchmark passages in documents: a prefix-filtered join of word windows.

A window is 13 consecutive words of a benchmark item, or all words of a
shorter one.  Seen as a set of shingles (short word sequences), a window
occurs in a document only if all its shingles do, so its necessary prefix is
one shingle: the rarest.  Shingles are counted over all documents, each window
is indexed under its rarest one, and a document's shingles are joined with
that index.  A hit fixes where the window would begin; it must fit into the
document, and all its words are then compared.

The windows of one item block, which has a bounded size, travel to every
task.  A larger benchmark is taken in several blocks.  Documents are read once
to count shingles and once to be judged, and are never shuffled.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlens.llm.tables import corpus_table
from assetlens.llm.words import byte_set, find_words, per_group, ragged, sequence_hashes, sums
from assetlens.llm.words import text_bytes, window_starts

WINDOW_WORDS = 13
SHINGLE_WORDS = 3
#: Words of benchmark items that one block has, about.
BLOCK_WORDS = 2_000_000
#: Everything below U+0080 but digits and letters separates words.
LETTERS = byte_set(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the sequences of ``n`` words within texts, and where they start."""
    starts = np.flatnonzero(window_starts(bounds, n))
    return sequence_hashes(words, n)[starts], starts


class Windows:
    """The distinct windows of some items, indexed by one shingle each."""

    def __init__(self, items: list[str], texts: list[str]):
        data, offsets = text_bytes(pa.array(texts, pa.string()))
        words = find_words(data, offsets, LETTERS)
        self.words = words.hashes(fold_case=True)
        size = np.minimum(words.counts, WINDOW_WORDS)
        count = np.where(size > 0, words.counts - size + 1, 0)
        self.start = ragged(words.bounds[:-1], count)
        self.size = np.repeat(size, count)
        self.item = np.repeat(np.arange(len(items)), count)
        self.items = np.array(items, object)
        # Windows of fewer words than a shingle have are looked up as a whole.
        self.shingle_size = np.minimum(self.size, SHINGLE_WORDS)
        self.sizes = np.unique(self.shingle_size)
        self.every = {
            n: np.unique(sequence_hashes(self.words, n)[ragged(self.start[at], self.size[at] - n + 1)])
            for n in self.sizes.tolist() for at in [self.shingle_size == n]
        }

    def count(self, words: np.ndarray, bounds: np.ndarray) -> dict[int, np.ndarray]:
        """How often each shingle of the index occurs in some texts."""
        found = {}
        for n, known in self.every.items():
            hashes, _ = shingle_hashes(words, bounds, n)
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            found[n] = np.bincount(at[known[at] == hashes], minlength=len(known))
        return found

    def index(self, counts: dict[int, np.ndarray]) -> None:
        """Choose the rarest shingle of every window."""
        self.tables = {}
        for n, known in self.every.items():
            window = np.flatnonzero(self.shingle_size == n)
            places = self.size[window] - n + 1
            first = np.cumsum(places) - places
            hashes = sequence_hashes(self.words, n)[ragged(self.start[window], places)]
            rarity = counts[n][np.searchsorted(known, hashes)]
            order = np.lexsort((hashes, rarity, np.repeat(np.arange(len(window)), places)))[first]
            key, shift = hashes[order], order - first
            by_key = np.argsort(key, kind="stable")
            self.tables[n] = key[by_key], window[by_key], shift[by_key]

    def find(self, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences in some texts: the word each begins at, and its window."""
        places, windows = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        end = np.repeat(bounds[1:], np.diff(bounds))
        begin = np.repeat(bounds[:-1], np.diff(bounds))
        for n, (key, window, shift) in self.tables.items():
            hashes, starts = shingle_hashes(words, bounds, n)
            low = np.searchsorted(key, hashes)
            hit = np.flatnonzero(key[np.minimum(low, len(key) - 1)] == hashes)
            low = low[hit]
            many = np.searchsorted(key, hashes[hit], side="right") - low
            entry = ragged(low, many)
            anchor = np.repeat(starts[hit], many)
            place, found = anchor - shift[entry], window[entry]
            fits = (place >= begin[anchor]) & (place + self.size[found] <= end[anchor])
            place, found = place[fits], found[fits]
            for k in range(WINDOW_WORDS):
                inside = self.size[found] > k
                equal = ~inside
                equal[inside] = words[place[inside] + k] == self.words[self.start[found[inside]] + k]
                place, found = place[equal], found[equal]
            places.append(place)
            windows.append(found)
        return np.concatenate(places), np.concatenate(windows)


def _blocks(docs: DataFrame, benchmark: DataFrame, text: str) -> list[Windows]:
    """The indexed windows of all items, in blocks of bounded size."""
    items = benchmark.where("text is not null").select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = math.ceil(total / 6 / BLOCK_WORDS)
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        windows = Windows([r.item for r in rows], [r.text for r in rows])
        if len(windows.start):
            found.append(windows)

    def work(batches):
        totals = [{n: np.zeros(len(k), np.int64) for n, k in w.every.items()} for w in found]

        def add(group: pa.RecordBatch) -> None:
            words = find_words(*text_bytes(group.column(text)), LETTERS)
            hashes = words.hashes(fold_case=True)
            for total, windows in zip(totals, found):
                for n, counts in windows.count(hashes, words.bounds).items():
                    total[n] += counts

        for _ in per_group(add, text)(batches):
            pass
        for b, total in enumerate(totals):
            for n, counts in total.items():
                at = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), b)), pa.array(np.full(len(at), n)), pa.array(at), pa.array(counts[at])], ["b", "n", "at", "c"]
                )

    if found:
        counts = [{n: np.zeros(len(k), np.int64) for n, k in w.every.items()} for w in found]
        counted = docs.select(text).mapInArrow(work, "b long, n long, at long, c long")
        for r in counted.groupBy("b", "n", "at").agg(F.sum("c").alias("c")).toLocalIterator():
            counts[r.b][r.n][r.at] = r.c
        for windows, c in zip(found, counts):
            windows.index(c)
    return found


def _judged(group: pa.RecordBatch, blocks: list[Windows], text: str) -> tuple[np.ndarray, np.ndarray, list[list[str]]]:
    """Words, hit words and sorted ids of the items found, for each text."""
    words = find_words(*text_bytes(group.column(text)), LETTERS)
    hashes = words.hashes(fold_case=True)
    depth = np.zeros(len(hashes) + 1, np.int64)
    items: list[set] = [set() for _ in range(group.num_rows)]
    for block in blocks:
        place, window = block.find(hashes, words.bounds)
        np.add.at(depth, place, 1)
        np.add.at(depth, place + block.size[window], -1)
        owner = np.searchsorted(words.bounds, place, side="right") - 1
        for doc, item in np.unique(np.stack([owner, block.item[window]], axis=1), axis=0).tolist():
            items[doc].add(block.items[item])
    return words.counts, sums(np.cumsum(depth)[:-1] > 0, words.bounds), [sorted(i) for i in items]


def is_contaminated(n_words: np.ndarray, n_hit: np.ndarray) -> np.ndarray:
    """At least a twentieth of the words, and one at least, lies in benchmark windows."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def find_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """Replace each text by its word count, its words in benchmark windows and the items found.

    Case of ASCII letters is ignored.  A null text or item has no words.  Items
    without an id are listed together, under an empty one.
    Columns of ``docs`` named like a result are replaced.
    """
    names = ["n_words", "n_hit", "items", "contaminated"]
    others = [c for c in docs.columns if c not in {text, *names}]
    shared = docs.sparkSession.sparkContext.broadcast(_blocks(docs, benchmark, text))

    def work(group: pa.RecordBatch) -> pa.RecordBatch:
        n_words, n_hit, items = _judged(group, shared.value, text)
        found = [pa.array(n_words), pa.array(n_hit), pa.array(items, pa.list_(pa.string())), pa.array(is_contaminated(n_words, n_hit))]
        return pa.RecordBatch.from_arrays([*(group.column(c) for c in others), *found], [*others, *names])

    given = docs.select(*others, text)
    kinds = given.select(
        *others, F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"),
        F.lit(None).cast("array<string>").alias("items"), F.lit(False).alias("contaminated"),
    )
    return given.mapInArrow(per_group(work, text), kinds.schema)


def keep_clean(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents that are not contaminated, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(_blocks(docs, benchmark, text))

    def work(group: pa.RecordBatch) -> pa.RecordBatch:
        n_words, n_hit, _ = _judged(group, shared.value, text)
        return group.filter(pa.array(~is_contaminated(n_words, n_hit)))

    return docs.mapInArrow(per_group(work, text), docs.schema)


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text")
    return find_contamination(docs, corpus_table(spark, folder, "benchmark")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated",
    )
