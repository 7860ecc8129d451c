"""Near-duplicate documents from bottom-k sketches.

1. A document's set of word shingles is hashed with one function.  The
   smallest ``SKETCH`` hashes are its sketch.  Documents with equal sets form
   a class, and one document stands for it from here on.
2. Inverted lists of the retained values bring documents together.  Values are
   ordered by how many classes have them, and each document is listed under
   its rarest ones only: as many as are needed so that two documents with
   enough common values must share a list.  Common passages end up in no list.
3. All documents that share lists with the smallest member of these lists form
   a pool.  Large pools are cut into blocks, and each task compares two blocks.
4. In a task, the sketch of two documents' union estimates their similarity;
   pairs that may be similar enough are compared on their full shingle sets.
   Documents that are connected already need no further comparison, so a
   task returns no more links than it has documents.
5. Connected components of the links give each document its group.

At a similarity of 0.8, two documents share 13 or more of 32 retained values
with a probability of over 0.999999, and the same holds for the estimate.  A
link is only made if the full sets are similar enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlens.llm.components import components
from assetlens.llm.tables import corpus_table
from assetlens.llm.words import find_words, groups, mix, per_group, sequence_hashes, text_bytes
from assetlens.session import work_root

#: Hashes that a document is listed by, and the share of them that similar documents have in common.
SKETCH, SKETCH_SHARE = 32, 0.4
#: Hashes for the estimate within a task, and the least share of the union's sketch that both must have.
UNION_SKETCH, UNION_SHARE = 64, 0.5
#: Documents in a block.
BLOCK = 400
PAD = np.uint64(2**64 - 1)


def shingle_sets(group: pa.RecordBatch, text: str, n: int) -> list[np.ndarray]:
    """The sorted hashes of each text's distinct shingles of ``n`` words.

    ASCII capitals count as lower case.  A text of fewer words is one shingle,
    a text without words has none.
    """
    words = find_words(*text_bytes(group.column(text)))
    hashes = words.hashes(fold_case=True)
    shingles = sequence_hashes(hashes, n)
    sets = []
    for a, b in zip(words.bounds.tolist(), words.bounds[1:].tolist()):
        sets.append(np.unique(shingles[a : b - n + 1] if b - a >= n else sequence_hashes(hashes[a:b], b - a) if b > a else hashes[:0]))
    return sets


def signatures(docs: DataFrame, text: str, n: int) -> DataFrame:
    """For each document its number of shingles, two sums that tell sets apart, and its sketch."""

    def work(group: pa.RecordBatch) -> pa.RecordBatch:
        sets = shingle_sets(group, text, n)
        counts = np.array([len(s) for s in sets], np.int64)
        sums = np.array([[s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64)] for s in sets], np.uint64).reshape(-1, 2).view(np.int64)
        ends = np.concatenate([[0], np.cumsum(np.minimum(counts, SKETCH))]).astype(np.int32)
        kept = np.concatenate([s[:SKETCH] for s in sets]).view(np.int64)
        sketch = pa.ListArray.from_arrays(pa.array(ends), pa.array(kept))
        return pa.RecordBatch.from_arrays(
            [group.column("id"), pa.array(counts), pa.array(sums[:, 0]), pa.array(sums[:, 1]), sketch], ["id", "n", "s1", "s2", "sketch"]
        )

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(per_group(work, text), f"id {kind}, n long, s1 long, s2 long, sketch array<long>")


def pools(classes: DataFrame) -> DataFrame:
    """Documents that may be similar, as ``(pool, id)``; ``classes`` has ``id`` and ``sketch``."""
    values = classes.select("id", F.size("sketch").alias("size"), F.explode("sketch").alias("value"))
    shared = values.groupBy("value").agg(F.count("*").alias("common")).where("common > 1")
    # Values of one document only come first in the order; they take places but make no list.
    listed = values.join(shared, "value").groupBy("id", "size").agg(F.sort_array(F.collect_list(F.struct("common", "value"))).alias("lists"))
    places = F.col("size") - F.ceil(F.col("size") * SKETCH_SHARE) + 1 - (F.col("size") - F.size("lists"))
    entries = listed.select("id", F.explode(F.slice("lists", F.lit(1), F.greatest(places, F.lit(0)).cast("int"))).alias("e")).select("id", "e.value")
    heads = entries.groupBy("value").agg(F.min("id").alias("pool"), F.count("*").alias("size")).where("size > 1")
    return entries.join(heads.drop("size"), "value").select("pool", "id").distinct()


def blocks(members: DataFrame) -> DataFrame:
    """Each member once for every pair of blocks of its pool that it belongs to."""
    sizes = members.groupBy("pool").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    others = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda b: F.struct(F.least(b, F.col("own")).alias("first"), F.greatest(b, F.col("own")).alias("second")),
    )
    return members.join(sizes, "pool").withColumn("own", own).select("pool", "id", "own", F.inline(others))


def linked(sets: list[np.ndarray], sides: np.ndarray, percent: int) -> np.ndarray:
    """For each set, the first set of its connected group.

    Sets ``a`` and ``b`` are linked if ``100 * |a and b| >= percent * |a or b|``.
    If both sides occur, sets of one side are not compared with each other.
    """
    size = np.array([len(s) for s in sets])
    flat, end = np.concatenate(sets), np.cumsum(size)
    sketch = np.full((len(sets), UNION_SKETCH), PAD)
    for row, s in zip(sketch, sets):
        row[: min(len(s), UNION_SKETCH)] = s[:UNION_SKETCH]
    group = np.arange(len(sets))
    crossing = sides.min() != sides.max()
    for i in range(len(sets) - 1):
        others = np.flatnonzero(group[i + 1 :] != group[i]) + i + 1
        least, most = np.minimum(size[others], size[i]), np.maximum(size[others], size[i])
        fits = 100 * least >= percent * most
        others = others[fits & (sides[others] != sides[i])] if crossing else others[fits]
        if not len(others):
            continue
        union = np.sort(np.concatenate([sketch[others], np.broadcast_to(sketch[i], (len(others), UNION_SKETCH))], axis=1), axis=1)
        real = union[:, 1:] != PAD
        both = (union[:, 1:] == union[:, :-1]) & real
        new = np.concatenate([np.ones((len(others), 1), bool), ~both & real], axis=1)
        place = np.cumsum(new, axis=1)
        seen = np.minimum(place[:, -1], UNION_SKETCH)
        others = others[(both & (place[:, 1:] <= UNION_SKETCH)).sum(axis=1) >= UNION_SHARE * seen]
        if not len(others):
            continue
        values = np.concatenate([flat[end[o] - size[o] : end[o]] for o in others])
        at = np.minimum(np.searchsorted(sets[i], values), size[i] - 1)
        first = np.cumsum(size[others]) - size[others]
        common = np.add.reduceat((sets[i][at] == values).astype(np.int64), first)
        joined = others[100 * common >= percent * (size[others] + size[i] - common)]
        if len(joined):
            merged = np.isin(group, np.append(group[joined], group[i]))
            group[merged] = group[merged].min()
    return group


def links(members: DataFrame, docs: DataFrame, text: str, n: int, percent: int) -> DataFrame:
    """Confirmed links ``(a, b)`` between the members of each pool."""
    kind = docs.schema["id"].dataType.simpleString()

    def compare(held: list[tuple]) -> pa.RecordBatch:
        ids, sides = pa.concat_arrays([h[0] for h in held]), np.concatenate([h[1] for h in held])
        group = linked([s for h in held for s in h[2]], sides, percent)
        child = np.flatnonzero(group != np.arange(len(group)))
        return pa.RecordBatch.from_arrays([ids.take(pa.array(child)), ids.take(pa.array(group[child]))], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, last = [], None
        for batch in batches:
            keys = np.stack([pa.array(batch.column(c)).to_numpy(zero_copy_only=False) for c in ("key", "first", "second")], axis=1)
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), batch.num_rows]
            for a, b in zip(cuts, cuts[1:]):
                if b == a:
                    continue
                if held and tuple(keys[a]) != last:
                    yield compare(held)
                    held = []
                # Texts become sets of shingles as they come, so none is held.
                part = batch.slice(a, b - a)
                sets = [s for g in groups(part, text) for s in shingle_sets(g, text, n)]
                held.append((part.column("id"), part.column("own").to_numpy(), sets))
                last = tuple(keys[a])
        if held:
            yield compare(held)

    paired = blocks(members).join(docs.select("id", text), "id").withColumn("key", F.xxhash64("pool"))
    order = ["key", "first", "second"]
    dealt = paired.select(*order, "own", "id", text).repartition(*order).sortWithinPartitions(*order)
    return dealt.mapInArrow(run, f"a {kind}, b {kind}")


def near_duplicates(
    docs: DataFrame, id: str = "doc_id", text: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """The group of every document: ``(id, n_shingles, component_id, kept)``.

    ``component_id`` is the smallest id that links lead to, and ``kept`` marks
    the document that has it.  Texts without words are linked with nothing.
    Rows with one id count as one document.  A row without an id is in no
    group and is kept.
    """
    work_root(docs.sparkSession)
    given = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    signed = signatures(given, "text", shingle_words).checkpoint()
    same = ["n", "s1", "s2"]
    classes = signed.where("n > 0 and id is not null").groupBy(*same).agg(F.min("id").alias("least"), F.first("sketch").alias("sketch"))
    candidates = pools(classes.select(F.col("least").alias("id"), "sketch"))
    confirmed = links(candidates, given, "text", shingle_words, percent)
    members = signed.select("id", *same).join(classes.drop("sketch"), same, "left")
    found = confirmed.union(members.where("id <> least").select("id", "least").distinct())
    groups_of = components(found)
    joined = members.select("id", "n").join(groups_of, "id", "left")
    component = F.coalesce("component", "id")
    return joined.select(
        F.col("id").alias(id), F.col("n").alias("n_shingles"), component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )


def keep_first(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The documents without those that ``near_duplicates`` does not keep; rows with one id stay or go together."""
    dropped = near_duplicates(docs, id, text, shingle_words, percent).where("not kept").select(id).distinct()
    return docs.join(dropped, id, "left_anti").select(*docs.columns)


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, on shingles of four words."""
    return near_duplicates(corpus_table(spark, folder, "documents"), shingle_words=4)
