"""Chat logs to training text: events folded into messages, messages rendered.

A conversation arrives as a log of events.  The log is partitioned by
conversation and sorted by message and sequence, so one pass over a partition
folds it with a single open message in memory, however long the conversation
is.  Every message becomes one part of the conversation's text, with its
position; the parts of a conversation, in order, are its formatted text.

Events of a message (``turn``):

* ``message``: a whole message, or the beginning of one.
* ``delta``: a piece of text to append.
* ``edit``: a new text; later messages that were logged before it are dropped.
* ``regenerate``: an empty text, to be filled by later deltas; later messages
  that were logged before it are dropped.

Any other event is ignored.  A null text is empty, a null role is the role
``""``, and null positions sort first.

Control strings that occur inside a text get a backslash after their first
character, one more than they have already, so reading back restores them.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What stands before and after the text of each role; other roles are named in front.
TEMPLATE = {"system": ("<<SYS>> ", " <</SYS>>"), "user": ("<s>[INST] ", " [/INST]"), "assistant": (" ", " </s>")}
NAMED = ("[ROLE]", "[/ROLE] ", " [/TURN]")
#: Roles that a model is to learn.
LEARNED = {"assistant"}
PARTS = "conv_id {id}, part long, role string, formatted string, start long, loss_start long, loss_end long"

_CONTROL = r"/?s>|</?SYS>>|/?INST\]|/?ROLE\]|/?TURN\]"
_PLAIN = re.compile(rf"([<\[])(\\*)({_CONTROL})")
_ESCAPED = re.compile(rf"([<\[])\\(\\*)({_CONTROL})")
_PART = re.compile(
    r"<<SYS>> (?P<system>.*?) <</SYS>>|<s>\[INST\] (?P<user>.*?) \[/INST\]"
    r"|\[ROLE\](?P<role>.*?)\[/ROLE\] (?P<other>.*?) \[/TURN\]| (?P<assistant>.*?) </s>",
    re.S,
)


def escape(text: str) -> str:
    return _PLAIN.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def render(role: str, text: str) -> tuple[str, int, int]:
    """A message as formatted text, and where its own text lies in it."""
    before, after = TEMPLATE.get(role) or (NAMED[0] + escape(role) + NAMED[1], NAMED[2])
    inner = escape(text)
    return before + inner + after, len(before), len(before) + len(inner)


def read_back(formatted: str) -> Iterator[tuple[str, str]]:
    """Role and text of every message of a formatted text."""
    for m in _PART.finditer(formatted):
        if m["role"] is not None:
            yield unescape(m["role"]), unescape(m["other"])
        else:
            yield m.lastgroup, unescape(m[m.lastgroup])


def fold(events: Iterator[tuple]) -> Iterator[tuple]:
    """Final messages ``(conv_id, role, text)`` of events sorted by conversation, turn and sequence."""
    conversation, turn, cut, open_cut = object(), None, None, None
    role, text = None, None
    for conv_id, at, sequence, event, who, what in events:
        if (conv_id, at) != (conversation, turn):
            if text is not None:
                yield conversation, role, "".join(text)
            cut = None if conv_id != conversation else max((c for c in (cut, open_cut) if c is not None), default=None)
            conversation, turn, open_cut, role, text = conv_id, at, None, None, None
        if cut is not None and (sequence is None or sequence < cut):
            continue
        if event == "message":
            if text is not None:
                yield conversation, role, "".join(text)
            role, text = who or "", [what or ""]
        elif event in ("delta", "edit", "regenerate"):
            role = who or role or ""
            if event == "delta" and text is not None:
                text.append(what or "")
            else:
                text = ["" if event == "regenerate" else what or ""]
            if event != "delta" and sequence is not None:
                open_cut = sequence
    if text is not None:
        yield conversation, role, "".join(text)


def _rows(batches: Iterator[pa.RecordBatch], *columns: str) -> Iterator[tuple]:
    return chain.from_iterable(zip(*(b.column(c).to_pylist() for c in columns)) for b in batches)


def _batches(rows: Iterator[tuple], schema: pa.Schema, text: int, most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of about ``most`` characters; ``text`` is the place of the longest column."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 100 + len(row[text] or "")
        if size > most:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def format_events(events: DataFrame) -> DataFrame:
    """Fold a log ``(conv_id, turn, seq, event, role, text)`` and render its messages.

    Returns a row for each final message: its place ``part`` in the
    conversation, its ``formatted`` text, the position ``start`` of that in the
    conversation's text and the part of it under the loss mask (``loss_start``
    to ``loss_end``, equal where there is none).  Rows of a conversation stay
    together and in order within a partition.  Ties of ``seq`` are broken by
    event, role and text, so repeated rows give repeated messages or deltas.
    """
    order = ["conv_id", "turn", "seq", "event", "role", "text"]
    kind = events.schema["conv_id"].dataType.simpleString()
    id_type = {"int": pa.int32(), "string": pa.string()}.get(kind, pa.int64())
    names = [p.split()[0] for p in PARTS.split(", ")]
    schema = pa.schema(list(zip(names, [id_type, pa.int64(), pa.string(), pa.string(), *[pa.int64()] * 3])))

    def rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        conversation, part, start = object(), 0, 0
        for conv_id, role, text in fold(_rows(batches, *order)):
            if conv_id != conversation:
                conversation, part, start = conv_id, 0, 0
            formatted, a, b = render(role, text)
            a, b = (start + a, start + b) if role in LEARNED else (start, start)
            yield conv_id, part, role, formatted, start, a, b
            part, start = part + 1, start + len(formatted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(rendered(batches), schema, 3)

    log = events.select(*order).repartition("conv_id").sortWithinPartitions(*order)
    return log.mapInArrow(run, PARTS.format(id=kind))


def digest_conversations(parts: DataFrame) -> DataFrame:
    """Counts and digests of each conversation, read back from the output of ``format_events``.

    Needs that output as it is, with a conversation's parts together and in order.
    """
    kind = parts.schema["conv_id"].dataType.simpleString()
    id_type = {"int": pa.int32(), "string": pa.string()}.get(kind, pa.int64())
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    schema = pa.schema(list(zip(names, [id_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()])))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        conversation, open_row = object(), False
        for conv_id, formatted, start, a, b in _rows(batches, "conv_id", "formatted", "start", "loss_start", "loss_end"):
            if conv_id != conversation:
                if open_row:
                    yield conversation, n, turns.hexdigest(), chars, loss.hexdigest(), size
                conversation, open_row = conv_id, True
                n, chars, size, turns, loss = 0, 0, 0, hashlib.sha256(), hashlib.sha256()
            for role, text in read_back(formatted):
                n += 1
                turns.update(f"{role}\n{text}\n".encode())
            learned = unescape(formatted[a - start : b - start])
            loss.update(learned.encode())
            chars, size = chars + len(learned), size + len(formatted)
        if open_row:
            yield conversation, n, turns.hexdigest(), chars, loss.hexdigest(), size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(digests(batches), schema, 2)

    return parts.mapInArrow(
        run, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format whole conversations, one message ``(conv_id, turn, role, text)`` a row, and digest the result."""
    events = conversations.select(
        "conv_id", "turn", F.col("turn").alias("seq"), F.lit("message").alias("event"), "role", "text"
    )
    return digest_conversations(format_events(events))
