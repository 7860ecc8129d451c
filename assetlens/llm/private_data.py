"""Personal data: anchors found by an Aho-Corasick automaton, grown by local parsers.

One automaton pass finds everything that personal data cannot do without: an
at-sign, a plus, a digit, a scheme or the name of an identifier.  A parser for
each kind then works out the borders around its anchor and validates what it
found.  Positions count code points; an end is exclusive.

* ``email``, ``ip`` (parts up to 255), ``card`` (12 to 19 digits that pass the
  Luhn test) and ``phone`` (9 to 15 digits after a plus): leftmost matches that
  do not overlap within their kind; a match that fails its test is dropped.
* ``login``: user and password in a URL.
* ``account``: a bank account number after ``IBAN``, with right check digits.
  Words in capitals or numbers that follow it do not belong to it.
* ``secret``: the value after words such as ``password=`` or ``token =``, and
  cloud access keys.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlens.llm.tables import corpus_table
from assetlens.llm.words import per_group

#: Kinds in the order in which spans with one start are listed.
KINDS = ["email", "ip", "card", "phone", "login", "account", "secret"]
BASE_KINDS = KINDS[:4]
#: Names after which a secret value stands.
SECRET_NAMES = ["password", "passwd", "secret", "token", "api_key", "apikey", "access_key"]

#: Characters of a bank account number, by the country it begins with.
ACCOUNT_SIZES = {
    country: size
    for size, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
        25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
        29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}

Span = tuple[int, int, int]

_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGITS = re.compile(r"[0-9]+")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOGIN = re.compile(r"([^\s/:@?#]+:[^\s/@?#]+)@")
_ACCOUNT = re.compile(r"[:\s]{0,3}([A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30})")
_BORDER = re.compile(r"(?<=[A-Z0-9])(?![A-Za-z0-9])")
_SECRET = re.compile(r"""["']?\s{0,3}[=:]\s{0,3}["']?([^\s"',;]{8,})""")
_CLOUD_KEY = re.compile(r"AKIA[A-Z0-9]{16}(?![A-Za-z0-9])")


@lru_cache(maxsize=1)
def anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for name in SECRET_NAMES:
        for spelled in {name, name.upper(), name.capitalize()}:
            automaton.add_word(spelled, "secret")
    for cue, kind in {"@": "email", "+": "phone", "://": "login", "IBAN": "account", "AKIA": "key"}.items():
        automaton.add_word(cue, kind)
    for digit in "0123456789":
        automaton.add_word(digit, "digits")
    automaton.make_automaton()
    return automaton


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def valid_account(number: str) -> bool:
    """Whether a bank account number leaves 1 modulo 97, letters counting from 10."""
    turned = number[4:] + number[:4]
    return int("".join(str(int(c, 36)) for c in turned)) % 97 == 1


def account_end(text: str, start: int, end: int) -> int | None:
    """Where the account number ends that begins at ``start``, ``end`` at most.

    The length that its country prescribes comes first, then longer before
    shorter ones; the first with right check digits counts.
    """
    numbers = {m.start(): text[start : m.start()].replace(" ", "") for m in _BORDER.finditer(text, start, end + 1) if m.start() <= end}
    size = ACCOUNT_SIZES.get(text[start : start + 2])
    ends = sorted(numbers, key=lambda e: (len(numbers[e]) != size, -e))
    return next((e for e in ends if len(numbers[e]) >= 15 and valid_account(numbers[e])), None)


def find_private(text: str) -> list[Span]:
    """All spans of a text as ``(start, place in KINDS, end)``, sorted."""
    found: list[Span] = []
    free = dict.fromkeys(KINDS, 0)
    digits_end = 0

    def add(kind: str, start: int, end: int, valid: bool) -> None:
        free[kind] = end
        if valid:
            found.append((start, KINDS.index(kind), end))

    for last, kind in anchors().iter(text):
        if kind == "digits":
            if last < digits_end:
                continue
            digits_end = _DIGITS.match(text, last).end()
            if last >= free["ip"] and (m := _IP.match(text, last)):
                add("ip", last, m.end(), all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m[0].split(".")))
            if last >= free["card"] and (m := _CARD.match(text, last)):
                digits = m[0].replace(" ", "").replace("-", "")
                add("card", last, m.end(), 12 <= len(digits) <= 19 and luhn(digits))
        elif kind == "email":
            start = last
            while start > free["email"] and _LOCAL_PART.match(text[start - 1]):
                start -= 1
            if start < last and (m := _DOMAIN.match(text, last + 1)):
                add("email", start, m.end(), True)
        elif kind == "phone":
            if last >= free["phone"] and (m := _PHONE.match(text, last)):
                add("phone", last, m.end(), 9 <= sum(map(str.isdigit, m[0])) <= 15)
        elif kind == "login":
            if m := _LOGIN.match(text, last + 1):
                add("login", m.start(1), m.end(1), True)
        elif kind == "account":
            if (m := _ACCOUNT.match(text, last + 1)) and (end := account_end(text, *m.span(1))):
                add("account", m.start(1), end, True)
        elif kind == "key":
            if m := _CLOUD_KEY.match(text, last - 3):
                add("secret", m.start(), m.end(), True)
        elif (m := _SECRET.match(text, last + 1)) and m.start(1) >= free["secret"]:
            add("secret", m.start(1), m.end(1), True)
    return sorted(found)


def redact(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind, as in ``<EMAIL>``; overlapping spans become one."""
    parts, at = [], 0
    for start, kind, end in spans:
        if start >= at:
            parts += [text[at:start], f"<{KINDS[kind].upper()}>"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def find_in_documents(docs: DataFrame, text: str = "text", spans: str = "spans") -> DataFrame:
    """Replace each text by the array of its spans ``(kind, start, end)``, sorted by start and kind.

    A null text has none.  A column named like ``spans`` is replaced.
    """
    others = [c for c in docs.columns if c not in (text, spans)]
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def work(group: pa.RecordBatch) -> pa.RecordBatch:
        found = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in find_private(t or "")] for t in group.column(text).to_pylist()]
        return pa.RecordBatch.from_arrays([*(group.column(c) for c in others), pa.array(found, kind)], [*others, spans])

    given = docs.select(*others, text)
    empty = F.lit(None).cast("array<struct<kind:string,start:int,end:int>>")
    return given.mapInArrow(per_group(work, text), given.select(*others, empty.alias(spans)).schema)


def redact_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """The same documents with personal data in their texts replaced by its kind; null stays null."""

    def work(group: pa.RecordBatch) -> pa.RecordBatch:
        texts = [t and redact(t, find_private(t)) for t in group.column(text).to_pylist()]
        at = group.schema.get_field_index(text)
        return group.set_column(at, group.schema.field(at), pa.array(texts, group.schema.field(at).type))

    return docs.mapInArrow(per_group(work, text), docs.schema)


def private_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, digest and list of the personal data in every document."""
    found = find_in_documents(corpus_table(spark, folder, "documents").select("doc_id", "text"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(*kinds: str):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *(F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(listed(of_kind(*BASE_KINDS)).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
