"""Software labels: keyword dictionary, fingerprints and keyword matching.

A label applies to a scan when one of its keywords, lower-cased, occurs in
the scan's lower-cased fingerprint text.  The dictionary is a dimension
table: after a row-count check it is grouped to one entry per label id and
shipped with the tasks as a scalar subquery, so matching is a per-row
projection that never shuffles the scans.  Trying every keyword on every
text is too slow for a large dictionary; there, each distinct text is matched
once: texts and keywords meet at the keyword's rarest piece of three
characters, and scans are joined with what was found for their text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assetlens.operators.common import pin_columns
from assetlens.operators.sizing import is_small

MAX_BROADCAST_LABELS = 10_000
#: Characters in the pieces by which texts and the keywords of a large dictionary meet.
PIECE_LENGTH = 3


def label_dictionary(label_defs: DataFrame, label_keywords: DataFrame) -> DataFrame:
    """One row per exact keyword: ``(keyword, id, label_1, label_2)``.

    Keywords join their label definition by id; null keywords and keywords
    whose label is undefined drop out.  When a keyword maps to several
    labels the highest id wins.
    """
    joined = label_keywords.filter(F.col("keyword").isNotNull()).join(
        label_defs, label_keywords["label_id"] == label_defs["id"], "inner"
    )
    best = joined.groupBy("keyword").agg(
        F.max(F.struct("id", "label_1", "label_2")).alias("_best")
    )
    return best.select("keyword", "_best.id", "_best.label_1", "_best.label_2")


def _component_items(arr: Column) -> Column:
    return F.transform(
        arr,
        lambda c: F.concat(
            F.lit("("),
            F.coalesce(c["name"], F.lit("null")),
            F.lit(","),
            F.coalesce(c["version"], F.lit("null")),
            F.lit(")"),
        ),
    )


def fingerprint_expr() -> Column:
    """The searchable text of a scan.

    ``(name,version)`` for each middleware, database and open service in
    that order and in array order, then OS, system fingerprint, device type
    and running state, all comma-joined.  With no components the text
    starts with a comma; ports are not part of it.
    """
    items = F.concat(
        _component_items(F.col("middleware")),
        _component_items(F.col("databases")),
        _component_items(F.col("open_services")),
    )
    tail = [
        F.coalesce(F.col(c), F.lit("null"))
        for c in ("os_info", "system_fingerprint_info", "device_type", "running")
    ]
    parts = [F.array_join(items, ",")]
    for t in tail:
        parts += [F.lit(","), t]
    return F.concat(*parts)


def build_fingerprints(scans: DataFrame) -> DataFrame:
    """Scans plus their ``fingerprint`` text."""
    return scans.withColumn("fingerprint", fingerprint_expr())


def _labels_by_id(dictionary: DataFrame) -> DataFrame:
    return dictionary.groupBy("id").agg(
        F.collect_set(F.lower("keyword")).alias("_keywords"),
        F.first("label_1").alias("label_1"),
        F.first("label_2").alias("label_2"),
    )


def _with_matches(scans: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Scans plus ``_matches``: the labels (id, label_1, label_2) that apply.

    The dictionary, one entry per label with its lower-cased keywords, rides
    along as an uncorrelated scalar subquery: computed once per query and
    shipped with the tasks like a broadcast, so matching is a per-row
    projection with no join and no shuffle of the scans.  Each scan's text
    is lower-cased once, before the keyword loop.
    """
    entries = _labels_by_id(dictionary).agg(
        F.collect_list(F.struct("id", "label_1", "label_2", "_keywords")).alias("_entries")
    )
    pinned = pin_columns(scans, _text=F.lower(fingerprint_expr()), _dict=entries.scalar())
    matches = F.transform(
        F.filter(F.col("_dict"), lambda e: F.exists(e["_keywords"], lambda k: F.col("_text").contains(k))),
        lambda e: F.struct(e["id"].alias("id"), e["label_1"].alias("label_1"), e["label_2"].alias("label_2")),
    )
    return pinned.withColumn("_matches", matches).drop("_text", "_dict")


def _pieces(text: Column) -> Column:
    """The distinct stretches of ``PIECE_LENGTH`` characters in a text."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{PIECE_LENGTH}}}))"), 1))


def _beginnings(pieces: Column, n: int) -> Column:
    """The distinct first ``n`` characters of some pieces."""
    return F.array_distinct(F.transform(pieces, lambda piece: F.substring(piece, 1, n)))


def _rarest_pieces(texts: DataFrame, keywords: DataFrame) -> DataFrame:
    """Keywords plus ``_piece``, the piece of each that the fewest texts contain.

    A keyword with a piece that no text contains cannot match and drops out.
    Counts are combined map-side, so a piece in every text is no hot key here.
    """
    occurs = texts.select(F.explode("_pieces").alias("_piece")).groupBy("_piece").agg(F.count("*").alias("_n"))
    own = F.when(F.length("_keyword") < PIECE_LENGTH, F.array("_keyword")).otherwise(_pieces(F.col("_keyword")))
    counted = keywords.select("*", F.explode(own).alias("_piece")).join(occurs, "_piece", "left")
    rarest = counted.groupBy("id", "label_1", "label_2", "_keyword").agg(
        F.min(F.struct(F.coalesce("_n", F.lit(0)).alias("n"), "_piece")).alias("_rarest")
    )
    return rarest.where("_rarest.n > 0").select("id", "label_1", "label_2", "_keyword", F.col("_rarest._piece").alias("_piece"))


def match_texts(texts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``(_key, id, label_1, label_2)`` of all labels that apply to some distinct texts.

    ``texts`` has a unique ``_key`` and a lower-cased ``_text``.  A text that
    contains a keyword contains every piece of it, so texts and keywords meet
    at the rarest one; the whole keyword is then looked for in the text.  The
    keywords go to the texts, whose many pieces so never leave their task.
    Only for a dictionary too large for that both are shuffled, and adaptive
    execution can split a piece that many texts share.
    """
    # The end is padded, so that all shorter stretches are the beginnings of pieces.
    whole = pin_columns(texts.select("_key", "_text"), _whole=_pieces(F.concat("_text", F.lit("\0" * (PIECE_LENGTH - 1)))))
    shorter = [_beginnings(F.col("_whole"), n) for n in range(1, PIECE_LENGTH)]
    cut = whole.select("_key", "_text", F.concat(F.array(F.lit("")), "_whole", *shorter).alias("_pieces"))
    keywords = _labels_by_id(dictionary).select("id", "label_1", "label_2", F.explode("_keywords").alias("_keyword"))
    rarest = _rarest_pieces(cut, keywords)
    if _fits(dictionary):
        candidates = cut.select("_key", "_text", F.explode("_pieces").alias("_piece")).join(F.broadcast(rarest), "_piece")
    else:
        candidates = cut.select("_key", F.explode("_pieces").alias("_piece")).join(rarest, "_piece").join(texts.select("_key", "_text"), "_key")
    return candidates.where(F.col("_text").contains(F.col("_keyword"))).select("_key", "id", "label_1", "label_2").distinct()


def _keyed(scans: DataFrame) -> DataFrame:
    """Scans plus ``_text``, their lower-cased fingerprint, and ``_key``, its digest."""
    return pin_columns(scans, _text=F.lower(fingerprint_expr())).withColumn("_key", F.md5("_text"))


def _ids_of_texts(texts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``(_key, label_id)`` for the texts with a label: ids sorted as numbers, comma-joined."""
    return match_texts(texts, dictionary).groupBy("_key").agg(F.array_join(F.sort_array(F.collect_set("id")), ",").alias("label_id"))


def label_distinct_texts(scans: DataFrame, dictionary: DataFrame) -> DataFrame:
    """One row per distinct fingerprint text: how many scans report it, the first and last, and its labels.

    Each text is matched once, however many scans repeat it, and whatever the
    size of the dictionary.  Letter case makes no difference.  ``label_id`` is
    ``''`` for a text without labels.
    """
    texts = _keyed(scans).where("_key is not null").groupBy("_key").agg(
        F.first("_text").alias("_text"), F.count("*").alias("n_scans"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq")
    )
    return texts.join(_ids_of_texts(texts, dictionary), "_key", "left").select(
        F.col("_text").alias("fingerprint"), "n_scans", "first_seq", "last_seq", F.coalesce("label_id", F.lit("")).alias("label_id")
    )


def _distinct_texts(keyed: DataFrame) -> DataFrame:
    return keyed.groupBy("_key").agg(F.first("_text").alias("_text"))


def _join_texts(scans: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Scans joined with what was found for their text.

    The join is on the key and its hash, so ``found`` is shuffled for it and
    adaptive execution can split a text that many scans repeat.
    """
    right = found.withColumnRenamed("_key", "_found").withColumn("_hash", F.xxhash64("_found"))
    same = (F.xxhash64("_key") == F.col("_hash")) & (F.col("_key") == F.col("_found"))
    return scans.join(right, same, how)


def _fits(dictionary: DataFrame) -> bool:
    return is_small(dictionary, MAX_BROADCAST_LABELS)


def match_labels(scans: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``(seq, id, label_1, label_2)`` for every label that applies to a scan.

    One row per distinct (scan, label): keywords are grouped per label, so
    two keywords of one label cannot repeat it.
    """
    narrow = scans.select("seq", *_fingerprint_inputs())
    if _fits(dictionary):
        found = _with_matches(narrow, dictionary).select("seq", F.explode("_matches").alias("_m"))
        return found.select("seq", "_m.id", "_m.label_1", "_m.label_2")
    keyed = _keyed(narrow)
    found = match_texts(_distinct_texts(keyed), dictionary)
    return _join_texts(keyed.select("seq", "_key"), found, "inner").select("seq", "id", "label_1", "label_2")


def _fingerprint_inputs() -> list[str]:
    return [
        "os_info", "system_fingerprint_info", "device_type", "running",
        "open_services", "middleware", "databases",
    ]


def collect_label_ids(scans: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Scans plus ``label_id``: matching ids sorted as numbers, comma-joined.

    Every scan is kept; one with no match gets ``''``.  With a dictionary
    within the size limit this is a projection (see :func:`_with_matches`);
    beyond it, the ids of each distinct text are joined back to its scans.
    """
    if _fits(dictionary):
        ids = F.array_join(F.array_sort(F.transform(F.col("_matches"), lambda m: m["id"])), ",")
        return _with_matches(scans, dictionary).withColumn("label_id", ids).drop("_matches")
    keyed = _keyed(scans)
    joined = _join_texts(keyed.drop("_text"), _ids_of_texts(_distinct_texts(keyed), dictionary), "left")
    return joined.select(*scans.columns, F.coalesce("label_id", F.lit("")).alias("label_id"))
