"""Column expressions for staged JSON parsing.

Scanner messages nest JSON inside JSON: the payload and each component array
may arrive as a JSON value or as a string that holds JSON.  Reading every
nested field as text first and parsing it in a second step accepts both.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assetlens import schemas


#: Follows the text in an array, to show that the text was one whole JSON value.
_END = "end of value"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
#: Stands before numbers that are read as text; no message has this character.
_NUMBER_MARK = "\x03"


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def json_value(text: Column) -> Column:
    """The text of a single valid JSON value, else null.

    Spark's JSON functions stop after the first value and accept single
    quotes.  Read as the first of two array elements, a value with anything
    after it makes the array invalid or longer.
    """
    parts = F.from_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')), "array<string>", _STRICT)
    return once(parts, lambda p: F.when((F.size(p) == 2) & (F.get(p, F.lit(1)) == _END), F.get(p, F.lit(0))))


def _read_object(text: Column, schema: T.StructType, use: Callable[[Column], Column]) -> Column:
    """``use`` of the fields of a text that is one JSON object and nothing else, else null.

    The text is read once; fields outside ``schema`` are checked and passed over.
    """
    marked = T.ArrayType(T.StructType([*schema.fields, T.StructField(_END, T.StringType())]))
    parts = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{_END}":""}}]')), marked, _STRICT)

    def whole(p: Column) -> Column:
        return (F.size(p) == 2) & F.get(p, F.lit(0)).isNotNull() & F.get(p, F.lit(1))[_END].isNotNull()

    return once(parts, lambda p: F.when(whole(p), use(F.get(p, F.lit(0)))))


def json_object(text: Column, schema: T.StructType) -> Column:
    """The fields of ``schema`` of a text that is one JSON object and nothing else, else null."""
    return _read_object(text, schema, lambda found: F.struct(*[found[name].alias(name) for name in schema.fieldNames()]))


def is_json_object(text: Column) -> Column:
    """True when the text is one JSON object and nothing else."""
    return F.coalesce(_read_object(text, T.StructType(), lambda _: F.lit(True)), F.lit(False))


def is_empty_object(text: Column) -> Column:
    """Whether a JSON object has no keys; null when the text is anything but one JSON object."""
    return F.when(is_json_object(text), text.rlike(r"^[\t\n\r ]*\{[\t\n\r ]*\}"))


def is_json_array(text: Column) -> Column:
    """True when the text is one JSON array and nothing else."""
    return F.coalesce(text.rlike(r"^[\t\n\r ]*\["), F.lit(False)) & json_value(text).isNotNull()


def keep_numbers(text: Column) -> Column:
    """JSON text with its numbers turned into marked strings, for :func:`plain_numbers`.

    Reading a number as text would otherwise rewrite it, ``1.10`` as ``1.1``.
    Pieces between quotation marks are strings and stay; escaped marks are set
    aside first.
    """
    hidden = F.replace(F.replace(text, F.lit("\\\\"), F.lit("\x01")), F.lit('\\"'), F.lit("\x02"))
    pieces = F.transform(
        F.split(hidden, '"'),
        lambda piece, i: F.when(
            i % 2 == 0, F.regexp_replace(piece, "(-?[0-9][0-9.eE+-]*)", '"\\\\u0003$1"')
        ).otherwise(piece),
    )
    joined = F.array_join(pieces, '"')
    return F.replace(F.replace(joined, F.lit("\x02"), F.lit('\\"')), F.lit("\x01"), F.lit("\\\\"))


def plain_numbers(value: Column) -> Column:
    """A value read from :func:`keep_numbers`, with its numbers as they were written."""
    return F.regexp_replace(value, f'^{_NUMBER_MARK}|"\\\\u0003([^"]*)"', "$1")


def parse_components(text: Column) -> Column:
    """Parse a component array into ``array<struct<name, port, version>>``.

    Keys are matched exactly (``Name``, ``Port``, ``Version``); a numeric
    port keeps its digits as text.  Null when the text is not a JSON array.
    """
    raw = F.from_json(text, schemas.RAW_COMPONENTS)
    typed = F.transform(
        raw,
        lambda c: F.struct(
            c["Name"].alias("name"), c["Port"].alias("port"), c["Version"].alias("version")
        ),
    )
    return F.when(is_json_array(text), typed)
