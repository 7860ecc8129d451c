"""Periodic runs: stretches of a text that repeat the same words over and over.

A run has a period ``q``: words ``q`` apart are identical, and the stretch is
at least twice as long.  Generated text that got stuck in a loop looks so.

The words of a text are appended to a suffix automaton one by one.  Every state
knows where its word sequence last ended.  All suffixes of the text read so far
lie on one path to the root; appending a word recolours this path with the new
position, and a link-cut tree does that in few steps, one for each segment of
equal colour.  A segment says that the last ``length`` words also ended at an
earlier position.  If that is at most ``length`` words back, the two occurrences
touch or overlap: they are a square, and all squares with the same first word
and period make up one run.

Only words in phrases that a text has twice can belong to a run, so the
automaton reads those stretches alone.
"""

from __future__ import annotations

from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assetlens.llm.passages import without
from assetlens.llm.words import Words, covered, find_words, mix, per_group, repeats, sequence_hashes, text_bytes, window_starts

#: Shorter runs are figures of speech, not loops.
LEAST_WORDS = 12

_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


class OccurrenceTree:
    """The states of a suffix automaton below their suffix links, with the last end of each.

    Paths of equal last ends are kept as splay trees, ordered by depth.  A
    path's end position is stored at the root of its splay tree.
    """

    def __init__(self) -> None:
        self.up, self.left, self.right, self.ends = array("q", [-1]), array("q", [-1]), array("q", [-1]), array("q", [-1])

    def add(self, parent: int) -> int:
        """A new state below ``parent``, on a path of its own."""
        self.up.append(parent)
        for links in (self.left, self.right, self.ends):
            links.append(-1)
        return len(self.up) - 1

    def add_above(self, state: int) -> int:
        """A new state between ``state`` and the one above it; both last ended at the same place."""
        self.splay(state)
        new, above = self.add(state), self.left[state]
        self.left[new] = above
        if above >= 0:
            self.up[above] = new
        self.left[state] = new
        return new

    def splay(self, x: int) -> None:
        """Make ``x`` the root of its path's splay tree."""
        up, left, right, ends = self.up, self.left, self.right, self.ends
        while True:
            p = up[x]
            if p < 0 or (left[p] != x and right[p] != x):
                return
            g = up[p]
            if g >= 0 and (left[g] == p or right[g] == p):
                top = g
                turns = (p, x) if (left[g] == p) == (left[p] == x) else (x, x)
            else:
                top, turns = p, (x,)
            end = ends[top]
            for low in turns:
                high = up[low]
                above = up[high]
                if left[high] == low:
                    moved = right[low]
                    left[high], right[low] = moved, high
                else:
                    moved = left[low]
                    right[high], left[low] = moved, high
                if moved >= 0:
                    up[moved] = high
                up[high], up[low] = low, above
                if above >= 0:
                    if left[above] == high:
                        left[above] = low
                    elif right[above] == high:
                        right[above] = low
            ends[x] = end

    def recolour(self, state: int, end: int) -> list[tuple[int, int]]:
        """Let all states from ``state`` up end at ``end``; the deepest state and the former end of each segment above it."""
        up, right, ends = self.up, self.right, self.ends
        segments, below, x = [], -1, state
        while x >= 0:
            self.splay(x)
            former = ends[x]
            if right[x] >= 0:
                ends[right[x]] = former
            if x != state:
                segments.append((x, former))
            right[x], below, x = below, x, up[x]
        ends[below] = end
        return segments


def runs_of(words: list[int], least_words: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run among words given as numbers, by start and period."""
    tree = OccurrenceTree()
    length, link = array("q", [0]), array("q", [-1])
    # Most states lead on to one state only; further ones are in a dictionary.
    word, to, more = array("q", [-1]), array("q", [-1]), {}

    def step(state: int, w: int) -> int:
        return to[state] if word[state] == w else more[state].get(w, -1) if state in more else -1

    def lead(state: int, w: int, target: int) -> None:
        if word[state] in (-1, w):
            word[state], to[state] = w, target
        else:
            more.setdefault(state, {})[w] = target

    found: dict[tuple[int, int], int] = {}
    last = 0
    for i, w in enumerate(words):
        p, suffix, size = last, 0, length[last] + 1
        new = len(length)
        while p >= 0 and (q := step(p, w)) < 0:
            lead(p, w, new)
            p = link[p]
        for values, value in ((length, size), (link, 0), (word, -1), (to, -1)):
            values.append(value)
        if p >= 0:
            suffix = q
            if length[q] != length[p] + 1:
                # The state's shorter suffixes now end in more places than its longer ones.
                suffix = new + 1
        tree.add(suffix if suffix <= new else q)
        if suffix > new:
            tree.add_above(q)
            tree.up[new] = suffix
            for values, value in ((length, length[p] + 1), (link, link[q]), (word, word[q]), (to, to[q])):
                values.append(value)
            if q in more:
                more[suffix] = dict(more[q])
            link[q] = suffix
            while p >= 0 and step(p, w) == q:
                lead(p, w, suffix)
                p = link[p]
        link[new] = suffix
        for state, end in tree.recolour(new, i):
            if i - end <= length[state]:
                found[end - length[state] + 1, i - end] = i
        last = new
    return [(s, e - s + 1, q) for (s, q), e in sorted(found.items()) if e - s + 1 >= least_words]


def find_runs(words: Words, least_words: int = LEAST_WORDS) -> list[list[tuple[int, int, int]]]:
    """The runs of each text; starts count from the text's first word.

    A run of ``n`` words with period ``q`` has every phrase of ``n - q`` words
    twice, so half of the least length suffices to find all stretches with runs.
    """
    n = max(1, (least_words + 1) // 2)
    hashes, text = words.hashes(), words.text
    starts = np.flatnonzero(window_starts(words.bounds, n))
    keys = sequence_hashes(hashes, n)[starts] ^ mix(text[starts].astype(np.uint64) + np.uint64(1)) if len(starts) else hashes[:0]
    again = covered(starts[repeats(keys)[0]], n, len(hashes)) if len(keys) else np.zeros(len(hashes), bool)
    edges = np.flatnonzero(np.diff(np.concatenate([[False], again, [False]]).astype(np.int8)) | np.isin(np.arange(len(hashes) + 1), words.bounds))
    found: list[list[tuple[int, int, int]]] = [[] for _ in range(len(words.bounds) - 1)]
    for a, b in zip(edges.tolist(), edges[1:].tolist()):
        if b - a >= least_words and again[a]:
            numbers = np.unique(hashes[a:b], return_inverse=True)[1].tolist()
            first = a - int(words.bounds[text[a]])
            found[text[a]] += [(first + s, size, q) for s, size, q in runs_of(numbers, least_words)]
    return found


def collapse_runs(docs: DataFrame, text: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """Keep one period of each run in every text and add ``runs``, an array of (start, length, period).

    The words that stay are joined by one space.  A null text has no words: its
    ``runs`` are empty and it becomes an empty text.  Other columns stay as they
    are, but for one named ``runs``, which is replaced.
    """
    others = [c for c in docs.columns if c not in {text, "runs"}]
    given = docs.select(F.struct(*others).alias("row") if others else F.lit(0).alias("row"), F.col(text).alias("text"))

    def work(group: pa.RecordBatch) -> pa.RecordBatch:
        words = find_words(*text_bytes(group.column("text")))
        found = find_runs(words, least_words)
        depth = np.zeros(len(words.start) + 1, np.int64)
        for offset, runs in zip(words.bounds.tolist(), found):
            for start, size, period in runs:
                depth[offset + start + period] += 1
                depth[offset + start + size] -= 1
        listed = pa.array([[{"start": s, "length": n, "period": q} for s, n, q in runs] for runs in found], _RUNS)
        kept = pa.array(without(words, np.cumsum(depth)[:-1] > 0), pa.string())
        return pa.RecordBatch.from_arrays([group.column("row"), kept, listed], ["row", "text", "runs"])

    row = given.schema["row"].dataType.simpleString()
    done = given.mapInArrow(per_group(work), f"row {row}, text string, runs array<struct<start:bigint,length:bigint,period:bigint>>")
    return done.select(*(["row.*"] if others else []), F.col("text").alias(text), "runs")


def run_digests(docs: DataFrame) -> DataFrame:
    """For each document its number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of runs of equal length the first counts, then the one with the smaller
    period.  Documents without runs have nulls there.
    """
    found = collapse_runs(docs.select("doc_id", "text"))
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("n"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    runs = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return found.select("doc_id", "text", "runs", longest.alias("best")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("best.start").alias("start"), (-F.col("best.n")).alias("length"),
        F.col("best.period").alias("period"), F.floor(-1000 * F.col("best.n") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(runs.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"),
    )
