"""Byte-level BPE: texts to token ids and back.

Texts are split with the tokenizer's pattern.  Pieces that a task has not
seen yet are merged together in numpy: the symbols of all pieces lie in one
flat array, a round looks up every neighbouring pair by binary search in the
sorted pair keys, and each piece merges its lowest-ranked pair.  Known pieces
come from a table of bounded size.

Texts need no shuffle: every document is encoded where it is read.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlens.llm.tables import corpus_table
from assetlens.llm.words import groups, ragged

#: How byte-level BPE tokenizers split a text before merging.
PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: The letters, digits and blanks below U+0250, for the faster engine of the standard library.
LETTERS, DIGITS, SPACES = "A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼½¾", "\t-\r \x85\xa0"
LATIN_PIECES = re.compile(
    rf"""'s|'t|'re|'ve|'m|'ll|'d| ?[{LETTERS}]+| ?[{DIGITS}]+| ?[^{SPACES}{LETTERS}{DIGITS}]+"""
    rf"""|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+"""
)
#: Any character that is neither below U+0250 nor a common dash or quotation mark.
BEYOND_LATIN = re.compile("[^\x00-ɏ‐-‧]")
#: Pieces that a task remembers before it starts anew.
KNOWN_PIECES = 400_000
NO_RANK = np.iinfo(np.int64).max


@lru_cache(maxsize=1)
def young_characters() -> frozenset[str]:
    """Letters and digits younger than Python's own Unicode tables."""
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    return frozenset(c for c in regex.findall(r"[\p{L}\p{N}]", every) if unicodedata.category(c) == "Cn")


def split_pieces(text: str) -> list[str]:
    """The pieces that are merged each on its own.

    Where a text has characters younger than Python's own Unicode tables, the
    tokenizers library decides whether they are letters.
    """
    if text.isascii() or not BEYOND_LATIN.search(text):
        return LATIN_PIECES.findall(text)
    if not young_characters().isdisjoint(text):
        splitter = tokenizers.pre_tokenizers.ByteLevel(add_prefix_space=False)
        return [text[a:b] for _, (a, b) in splitter.pre_tokenize_str(text)]
    return PIECES.findall(text)


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in the vocabulary file, and that byte.

    Printable bytes stand for themselves; the others follow from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairEncoder:
    """A vocabulary file as sorted numpy tables."""

    def __init__(self, definition: str):
        tokenizer = json.loads(definition)
        characters = byte_characters()
        vocabulary = tokenizer["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
        self.splitter = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
        texts = {i: bytes(characters[c] for c in t) for t, i in vocabulary.items() if t not in self.special}
        texts |= {i: t.encode() for t, i in self.special.items()}
        self.token_bytes = np.frombuffer(b"".join(texts.get(i, b"") for i in range(max(texts) + 1)), np.uint8)
        self.token_length = np.array([len(texts.get(i, b"")) for i in range(max(texts) + 1)])
        self.token_start = np.cumsum(self.token_length) - self.token_length
        self.of_byte = np.zeros(256, np.int64)
        for c, b in characters.items():
            self.of_byte[b] = vocabulary[c]
        merges = [m.split(" ") if isinstance(m, str) else m for m in tokenizer["model"]["merges"]]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in merges], np.int64)
        order = np.argsort(keys, kind="stable")
        self.pair_keys, self.pair_ranks = keys[order], order
        self.pair_results = np.array([vocabulary[a + b] for a, b in merges], np.int64)[order]
        if len(np.unique(self.pair_results)) < len(merges):
            raise ValueError("two merges give the same token; merging all equal pairs at once needs them distinct")
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.used = np.empty(1 << 16, np.int32), 0
        self.starts, self.lengths = np.empty(1 << 14, np.int64), np.empty(1 << 14, np.int64)

    def look_up(self, symbols: np.ndarray, piece: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of the pairs that start at some positions."""
        after = np.minimum(at + 1, len(symbols) - 1)
        keys = symbols[at] << 32 | symbols[after]
        found = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        real = (self.pair_keys[found] == keys) & (piece[at] == piece[after]) & (after > at)
        return np.where(real, self.pair_ranks[found], NO_RANK), self.pair_results[found]

    def merge(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces, one after another, and how many each piece has."""
        encoded = [p.encode() for p in pieces]
        symbols = self.of_byte[np.frombuffer(b"".join(encoded), np.uint8)]
        piece = np.repeat(np.arange(len(pieces)), [len(e) for e in encoded])
        done: list[tuple[np.ndarray, np.ndarray]] = []
        rank, result = self.look_up(symbols, piece, np.arange(len(symbols)))
        while len(symbols):
            first = np.flatnonzero(np.diff(piece, prepend=-1))
            sizes = np.diff(first, append=len(piece))
            lowest = np.repeat(np.minimum.reduceat(rank, first), sizes)
            finished = lowest == NO_RANK
            done.append((piece[finished], symbols[finished]))
            merged = np.flatnonzero((rank == lowest) & ~finished)
            # In a run such as a a a, pairs overlap: take every other one from its start.
            run = np.flatnonzero(np.diff(merged, prepend=-2) != 1)
            place = np.arange(len(merged)) - np.repeat(run, np.diff(run, append=len(merged)))
            merged = merged[place % 2 == 0]
            symbols[merged] = result[merged]
            keep = ~finished
            keep[merged + 1] = False
            now = np.cumsum(keep)[merged] - 1
            symbols, piece, rank, result = symbols[keep], piece[keep], rank[keep], result[keep]
            changed = np.concatenate([now, now[now > 0] - 1])
            rank[changed], result[changed] = self.look_up(symbols, piece, changed)
        owner = np.concatenate([d[0] for d in done]) if done else np.empty(0, np.int64)
        order = np.argsort(owner, kind="stable")
        return np.concatenate([d[1] for d in done])[order] if done else owner, np.bincount(owner, minlength=len(pieces))

    def learn(self, pieces: list[str]) -> None:
        """Merge new pieces and remember their ids."""
        ids, lengths = self.merge(pieces)
        n, known = len(pieces), len(self.known)
        while self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.empty_like(self.ids)])
        while known + n > len(self.starts):
            self.starts = np.concatenate([self.starts, np.empty_like(self.starts)])
            self.lengths = np.concatenate([self.lengths, np.empty_like(self.lengths)])
        self.ids[self.used : self.used + len(ids)] = ids
        self.starts[known : known + n] = self.used + np.cumsum(lengths) - lengths
        self.lengths[known : known + n] = lengths
        self.used += len(ids)
        self.known.update(zip(pieces, range(known, known + n)))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, one after another, and how many each text has."""
        if len(self.known) > KNOWN_PIECES:
            self.forget()
        for token, i in self.special.items():
            if token not in self.known:
                self.learn([token])
                self.ids[self.starts[self.known[token]]], self.lengths[self.known[token]] = i, 1
        pieces: list[str] = []
        upto = []
        for text in texts:
            if any(token in text for token in self.special):
                for part in self.splitter.split(text):
                    pieces += [part] if part in self.special else split_pieces(part)
            else:
                pieces += split_pieces(text)
            upto.append(len(pieces))
        if new := list(set(pieces).difference(self.known)):
            self.learn(new)
        which = np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))
        lengths = self.lengths[which]
        before = np.concatenate([[0], np.cumsum(lengths)])
        return self.ids[ragged(self.starts[which], lengths)], np.diff(before[[0, *upto]])

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """The text of each run of ids; bytes that are no UTF-8 become replacement characters."""
        lengths = self.token_length[ids]
        data = self.token_bytes[ragged(self.token_start[ids], lengths)].tobytes()
        before = np.concatenate([[0], np.cumsum(lengths)])
        cut = before[np.concatenate([[0], np.cumsum(counts)])].tolist()
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(cut, cut[1:])]


@lru_cache(maxsize=2)
def encoder(definition: str) -> BytePairEncoder:
    """One encoder for each vocabulary and Python worker."""
    return BytePairEncoder(definition)


def replaced(batch: pa.RecordBatch, name: str, column: pa.Array) -> pa.RecordBatch:
    """The batch with one column put in the place of another, or at its end."""
    names = batch.schema.names
    columns = [column if n == name else batch.column(i) for i, n in enumerate(names)]
    return pa.RecordBatch.from_arrays(columns + [column] * (name not in names), names + [name] * (name not in names))


def encode(docs: DataFrame, definition: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the token ids of each text as an array of integers.

    ``definition`` is the JSON text of a byte-level BPE tokenizer file.  A
    null text is an empty one and has no tokens.  Special tokens that are
    spelled out in a text become their ids.  Other columns stay; one named
    like ``ids`` is replaced.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = encoder(definition)
        for batch in batches:
            for group in groups(batch, text):
                found, counts = tables.encode([t or "" for t in group.column(text).to_pylist()])
                offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                yield replaced(group, ids, pa.ListArray.from_arrays(pa.array(offsets), pa.array(found, pa.int32())))

    kept = docs.drop(ids)
    return kept.mapInArrow(run, kept.withColumn(ids, F.lit(None).cast("array<int>")).schema)


def decode(docs: DataFrame, definition: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the text that each array of token ids stands for; a null array gives an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = encoder(definition)
        for batch in batches:
            for row in range(0, batch.num_rows, 256):
                part = batch.slice(row, 256)
                lists = part.column(ids)
                counts = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                texts = tables.decode(lists.flatten().to_numpy(zero_copy_only=False), counts)
                yield replaced(part, text, pa.array(texts, pa.string()))

    kept = docs.drop(text)
    return kept.mapInArrow(run, kept.withColumn(text, F.lit("")).schema)


def tokenizer_definition(path: str | None = None) -> str:
    """The text of a tokenizer file, by default ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def token_round_trip(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode every document; return token counts and digests of ids and texts."""
    definition = tokenizer_definition(tokenizer)
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text")
    encoded = encode(docs, definition).select("doc_id", "token_ids")
    return decode(encoded, definition).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
