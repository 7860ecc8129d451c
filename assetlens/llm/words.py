"""Words of many texts at once, as flat numpy arrays.

The operators of this package look at every word of every text.  Inside a
task they take the texts of an Arrow batch as one byte array, find all word
borders in one pass and hash words and word sequences with running sums, so
no Python code runs per word.

Hashes have 64 bits.  A word's hash is a polynomial over its bytes, modulo
2^64, followed by a bit mixer; a sequence's hash is the same over its words'
hashes.  ASCII capitals can be folded to lower case on the way.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = b" \t\n\x0b\x0c\r"
#: Texts are taken in groups of about this many bytes, which bounds a task's memory.
GROUP_BYTES = 1 << 20

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C1B
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (one-to-one)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, modulo 2^64."""
    global _powers, _inverses
    while len(_powers) < n:
        k = len(_powers)
        _powers = np.concatenate([_powers, _powers * np.uint64(pow(_BASE, k, 1 << 64))])
        _inverses = np.concatenate([_inverses, _inverses * np.uint64(pow(_INVERSE, k, 1 << 64))])
    return _powers[:n], _inverses[:n]


def byte_set(separators: bytes) -> np.ndarray:
    """A table that is true for every byte that belongs to a word."""
    table = np.ones(256, bool)
    table[np.frombuffer(separators, np.uint8)] = False
    return table


WORD_BYTES = byte_set(BLANKS)


@dataclass
class Words:
    """All words of a group of texts, in order.

    ``start`` and ``end`` are byte positions in ``data``; the words of text
    ``i`` are those from ``bounds[i]`` up to ``bounds[i + 1]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def text(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def hashes(self, fold_case: bool = False) -> np.ndarray:
        return span_hashes(self.data, self.start, self.end, fold_case)


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A hash of each span of bytes."""
    values = (_FOLDED_VALUES if fold_case else _BYTE_VALUES)[data]
    powers, inverses = _power_tables(len(data) + 1)
    values *= powers[: len(data)]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values, out=sums[1:])
    return mix((sums[end] - sums[start]) * inverses[start])


def find_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray = WORD_BYTES) -> Words:
    """Split texts, given as bytes and ``len + 1`` offsets into them, into words."""
    offsets = np.asarray(offsets, np.int64)
    inside = word_bytes[data]
    before = np.zeros_like(inside)
    before[1:] = inside[:-1]
    before[offsets[offsets < len(data)]] = False
    after = np.zeros_like(inside)
    after[:-1] = inside[1:]
    if len(data):
        after[offsets[offsets > 0] - 1] = False
    start = np.flatnonzero(inside & ~before)
    end = np.flatnonzero(inside & ~after) + 1
    return Words(data, offsets, start, end, np.searchsorted(start, offsets))


def sequence_hashes(values: np.ndarray, n: int) -> np.ndarray:
    """The hash of each ``n`` consecutive values (``len(values) - n + 1`` of them)."""
    if len(values) < n:
        return np.empty(0, np.uint64)
    powers, inverses = _power_tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[: len(values)], out=sums[1:])
    return mix((sums[n:] - sums[:-n]) * inverses[: len(values) - n + 1])


def run_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """One hash for each run of values, from ``start`` up to ``end``."""
    powers, inverses = _power_tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[: len(values)], out=sums[1:])
    return mix((sums[end] - sums[start]) * inverses[start])


def window_starts(bounds: np.ndarray, n: int) -> np.ndarray:
    """For each word, whether ``n`` words of the same text start there."""
    inside = np.zeros(bounds[-1] + 1, np.int32)
    has = np.diff(bounds) >= n
    np.add.at(inside, bounds[:-1][has], 1)
    np.add.at(inside, bounds[1:][has] - n + 1, -1)
    return np.cumsum(inside[:-1]) > 0


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a column of texts; a null is an empty text."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2], np.uint8) if column.buffers()[2] else np.empty(0, np.uint8)
    if not len(offsets):
        return data[:0], np.zeros(1, np.int64)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def groups(batch: pa.RecordBatch, text: str = "text", size: int = GROUP_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``size`` bytes of text each, one row at least."""
    if not batch.num_rows:
        return
    _, offsets = text_bytes(batch.column(text))
    row = 0
    while row < batch.num_rows:
        upto = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1)
        yield batch.slice(row, upto - row)
        row = upto


def per_group(
    work: Callable[[pa.RecordBatch], pa.RecordBatch], text: str = "text", size: int = GROUP_BYTES
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow`` that applies ``work`` to groups of texts of bounded size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in groups(batch, text, size):
                yield work(group)

    return run


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of the values of each text; ``bounds`` cut them as ``Words.bounds`` do."""
    before = np.zeros(len(values) + 1, np.int64 if values.dtype.kind in "bui" else np.float64)
    np.cumsum(values, out=before[1:])
    return before[bounds[1:]] - before[bounds[:-1]]


def repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur at least twice, and which are equal to an earlier one."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    twice, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    twice[order[:-1][same]] = True
    return twice | later, later


def covered(starts: np.ndarray, n: int, size: int) -> np.ndarray:
    """Which of ``size`` words lie in one of the windows of ``n`` words that begin at ``starts``."""
    depth = np.zeros(size + n + 1, np.int32)
    np.add.at(depth, starts, 1)
    np.add.at(depth, starts + n, -1)
    return np.cumsum(depth)[:size] > 0


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``start, start + 1, ...`` of many spans, one after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)
