"""Column expressions for text fields: trimming, splitting and strict numbers.

Fields in the message formats are trimmed of every character up to U+0020
(control characters and space), and numbers are accepted only in plain
decimal form.  Spark's own ``trim`` leaves tabs and its casts tolerate
surrounding blanks, so these helpers spell the rules out explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of a field: U+0000 through U+0020.
_EDGE_BLANKS = r"^[\x00-\x20]+|[\x00-\x20]+\z"
# An optionally signed decimal integer.
_INTEGER = r"^[+-]?[0-9]+\z"
# An optionally signed decimal floating-point number, exponent allowed.
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def strip_blanks(col: Column) -> Column:
    """Remove characters up to U+0020 from both ends."""
    return F.regexp_replace(col, _EDGE_BLANKS, "")


def split_fields(col: Column, sep: str = ",") -> Column:
    """Split on a literal separator, dropping trailing empty fields."""
    quoted = "\\" + sep if sep in ".$^|?*+()[]{}\\" else sep
    return F.split(F.regexp_replace(col, f"({quoted})+$", ""), quoted)


def field(fields: Column, index: int) -> Column:
    """The field at ``index`` (0-based), null when absent."""
    return F.get(fields, index)


def strict_int(col: Column) -> Column:
    """A 32-bit integer from plain decimal text, else null."""
    return F.when(col.rlike(_INTEGER), col.try_cast("int"))


def strict_long(col: Column) -> Column:
    """A 64-bit integer from plain decimal text, else null."""
    return F.when(col.rlike(_INTEGER), col.try_cast("bigint"))


def strict_double(col: Column) -> Column:
    """A double from decimal text (exponent allowed), else null."""
    return F.when(col.rlike(_DECIMAL), col.try_cast("double"))
