"""Name lookups: parse ``name,int`` lines and check names against a user table.

Lines that do not parse go unchanged to a dead-letter output; parsed and
dead-letter rows partition the input.  The lookup is temporal: a line sees
the user table as the changes received up to its own arrival left it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assetlens.functions.text import field, split_fields, strict_int, strip_blanks
from assetlens.operators.changes import state_as_of
from assetlens.operators.common import pin_columns

# Suffix of a lookup hit ("information complete").
KNOWN_SUFFIX = ": 信息完全！"


def _parsed_fields(lines: DataFrame, value_col: str) -> DataFrame:
    parsed = pin_columns(lines, _fields=split_fields(strip_blanks(F.col(value_col))))
    parsed = pin_columns(parsed, _value=strict_int(strip_blanks(field(F.col("_fields"), 1))))
    return parsed.withColumn("_ok", (F.size("_fields") >= 2) & F.col("_value").isNotNull())


def parse_with_dead_letters(lines: DataFrame, value_col: str = "value", keep: list[str] | None = None):
    """``(records, dead_letters)`` from one pass over the lines.

    A record needs two or more fields and a 32-bit decimal second field;
    ``name`` is the first field trimmed.  Dead letters keep the raw line.
    """
    keep = keep or ["seq"]
    parsed = _parsed_fields(lines, value_col)
    ok = F.coalesce(F.col("_ok"), F.lit(False))
    records = parsed.filter(ok).select(
        *keep, strip_blanks(field(F.col("_fields"), 0)).alias("name"), F.col("_value").alias("value")
    )
    dead = parsed.filter(~ok).select(*keep, F.col(value_col).alias("line"))
    return records, dead


def filter_known_users(records: DataFrame, user_changes: DataFrame, edges=None) -> DataFrame:
    """Records whose name is live in the user table as of their arrival.

    ``records`` has ``seq``, ``received_at`` and ``name``; ``user_changes``
    are typed ``test.user`` changes with ``(id, name)`` images.  Duplicates
    are kept; each hit reports ``<name>: 信息完全！``.
    """
    seen = state_as_of(records, "name", user_changes, "name", ["id", "name"], edges=edges)
    hits = seen.filter(F.coalesce(F.col("_state.live"), F.lit(False)))
    return hits.select("seq", "name", F.concat(F.col("name"), F.lit(KNOWN_SUFFIX)).alias("message"))
