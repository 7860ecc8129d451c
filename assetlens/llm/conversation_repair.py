"""Repair of damaged conversations with the fewest and cheapest edits.

A sound conversation has an optional system message and then users and
assistants in turn, the assistant last.  Edits make it so:

* ``K`` keep a message (free), ``R`` give it the role user or assistant (1),
  ``D`` delete it (2), ``I`` insert an empty user or assistant message (5).
* Blank messages and repeats of an earlier message have to go.  A message that
  breaks off costs 5 more if it stays.

Of all cheapest repairs, the one whose edits come first in the alphabet is taken.

What a conversation needs next depends on its last message only, so there are
four states.  The repair is found by divide and conquer: costs from the front
and from the back meet in the middle, the best crossing state is fixed, and
both halves are solved by themselves, so no table of decisions is kept.

The messages themselves never enter that search: one small number stands for
each.  Long conversations are cut into pieces.  Each piece is first reduced to
its costs between all states, the states at the cuts are chosen from those, and
then all pieces are solved apart.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import batched, chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assetlens.session import work_root

REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
#: States: nothing yet, after a system, a user and an assistant message; and what may follow each.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
FOLLOWS = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
NAMES = {USER: "user", ASSISTANT: "assistant"}
FAULTS = ["", "truncated", "blank", "duplicate"]
#: Messages of a piece are at most two to the power of this.
PIECE_BITS = 16

_BLANKS = " \t\n\x0b\x0c\r"
_NEVER = 1 << 60


@cache
def inserts(before: int, after: int) -> int | None:
    """How many inserted messages lead from one state to another."""
    if before == after:
        return 0
    if after == USER:
        return 1
    return {START: 2, SYSTEM: 2, USER: 1}[before] if after == ASSISTANT else None


@cache
def step(code: int, before: int, after: int) -> tuple[int, str]:
    """Cost and edits of the best way over one message; ``code`` is its role's state plus four times its fault."""
    role, fault = code % 4, code // 4
    extra = TRUNCATED_COST if fault == 1 else 0
    best = (_NEVER, "")
    for middle in STATES:
        n = inserts(before, middle)
        if n is None:
            continue
        ways = [(DELETE_COST, "D")] if middle == after else []
        if fault < 2 and after in FOLLOWS[middle]:
            ways += [(extra, "K")] if role == after else []
            ways += [(REROLE_COST + extra, "R")] if after in NAMES else []
        best = min([best, *((INSERT_COST * n + cost, "I" * n + edit) for cost, edit in ways)])
    return best


#: Cost of reaching each state, and the alphabetical order of the edits that do.
Front = tuple[tuple[int, int], ...]


def ranked(ways: list[tuple[int, tuple]]) -> Front:
    order = sorted({edits for cost, edits in ways if cost < _NEVER})
    return tuple((cost, order.index(edits) if cost < _NEVER else 0) for cost, edits in ways)


@cache
def advance(front: Front, code: int) -> tuple[int, Front]:
    """The costs one message later, less what all states have in common, and that amount."""
    ways = []
    for after in STATES:
        best = (_NEVER, ())
        for before in STATES:
            cost, edits = step(code, before, after)
            if front[before][0] < _NEVER and cost < _NEVER:
                best = min(best, (front[before][0] + cost, (front[before][1], edits)))
        ways.append(best)
    least = min(cost for cost, _ in ways)
    return least, ranked([(cost - least if cost < _NEVER else cost, edits) for cost, edits in ways])


@cache
def retreat(back: tuple[int, ...], code: int) -> tuple[int, ...]:
    """The costs of the rest from each state, one message earlier, less what all have in common."""
    costs = [min(step(code, before, after)[0] + back[after] for after in STATES) for before in STATES]
    least = min(costs)
    return tuple(min(_NEVER, c - least) if c < _NEVER else _NEVER for c in costs)


def at(state: int) -> Front:
    return tuple((0 if s == state else _NEVER, 0) for s in STATES)


def forward(codes: bytes, start: int) -> tuple[int, Front]:
    """What leading from ``start`` to each state costs: a common amount and what comes on top."""
    total, front = 0, at(start)
    for code in codes:
        least, front = advance(front, code)
        total += least
    return total, front


def repair_piece(codes: bytes, start: int, end: int) -> list[str]:
    """The edits at each message of the best repair that leads from one state to the other."""
    if len(codes) < 2:
        return [step(code, start, end)[1] for code in codes]
    middle = len(codes) // 2
    _, front = forward(codes[:middle], start)
    back = tuple(cost for cost, _ in at(end))
    for code in reversed(codes[middle:]):
        back = retreat(back, code)
    cross = min(STATES, key=lambda s: (front[s][0] + back[s], front[s][1]))
    return repair_piece(codes[:middle], start, cross) + repair_piece(codes[middle:], cross, end)


def crossings(pieces: list[list[tuple[int, int]]]) -> list[int]:
    """The state before each piece and after the last; a piece has cost and order for each pair of states."""
    front, came = at(START), []
    for costs in pieces:
        ways = [
            min((front[a][0] + costs[4 * a + b][0], (front[a][1], costs[4 * a + b][1]), a) for a in STATES) for b in STATES
        ]
        came.append([a for *_, a in ways])
        front = ranked([(min(cost, _NEVER), order) for cost, order, _ in ways])
    ends = {START: 0, ASSISTANT: 0, USER: 1, SYSTEM: 2}
    state = min(STATES, key=lambda s: (front[s][0] + INSERT_COST * ends[s], front[s][1]))
    found = [state]
    for before in reversed(came):
        found.append(before[found[-1]])
    return found[::-1]


def edited(edits: str, state: int, role: int) -> Iterator[tuple[str, str | None, int]]:
    """Each edit at a message, the role it gives, if any, and the state after it."""
    for edit in edits:
        if edit == "K":
            state = role
        elif edit != "D":
            state = next(s for s in FOLLOWS[state] if s in NAMES)
        yield edit, NAMES[state] if edit in "RI" else None, state


def in_order(messages: DataFrame) -> DataFrame:
    """Number all messages by conversation and turn; ``place`` grows along each conversation.

    Messages are dealt out by ranges, so a long conversation is spread over tasks.
    """
    work_root(messages.sparkSession)
    given = messages.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ranges = given.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 50))
    sorted_rows = ranges.sortWithinPartitions("conv_id", "turn", "role", "text")
    return sorted_rows.withColumn("place", F.monotonically_increasing_id()).checkpoint()


def find_faults(messages: DataFrame) -> DataFrame:
    """Add the first fault of each message of ``in_order``: blank, duplicate, truncated or an empty string."""
    words = F.rtrim("text", F.lit(_BLANKS))
    same = F.sha2(F.concat("role", F.lit("\n"), "text").cast("binary"), 256)
    first = messages.groupBy("conv_id", same.alias("same")).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    fault = (
        F.when(words == "", "blank").when(F.col("first").isNull(), "duplicate")
        .when(~F.substring(words, -1, 1).isin(".", "!", "?"), "truncated").otherwise("")
    )
    return messages.join(first, "place", "left").withColumn("fault", fault).drop("first")


def repair_conversations(messages: DataFrame) -> DataFrame:
    """The cheapest edits that make each conversation ``(conv_id, turn, role, text)`` sound.

    Returns one row for each edit, in the order of ``place`` and ``step``:
    the ``edit``, the message's ``turn``, ``old_role`` and ``fault`` (null for
    inserted messages), and the ``role`` and ``text`` it has afterwards (null
    for deleted ones).  Null turns come first; ties go by role and text.  A null
    role or text is an empty one, and rows without a conversation id form one
    conversation.  Roles count by their first letter.
    """
    found = find_faults(in_order(messages)).checkpoint()
    role = F.coalesce(F.element_at(F.create_map(*(F.lit(x) for x in ("s", 1, "u", 2, "a", 3))), F.substring("role", 1, 1)), F.lit(0))
    code = role + 4 * (F.array_position(F.array(*map(F.lit, FAULTS)), F.col("fault")) - 1)
    coded = found.select("conv_id", "place", code.cast("int").alias("code"))
    listed = F.array_sort(F.collect_list(F.struct("place", "code")))
    pieces = coded.groupBy("conv_id", F.shiftright("place", PIECE_BITS)).agg(F.min("place").alias("first"), listed.alias("m"))
    pieces = pieces.select("conv_id", "first", F.transform("m", lambda m: m["code"]).alias("codes"))

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = []
            for codes in batch.column("codes").to_pylist():
                fronts = [forward(bytes(codes), start) for start in STATES]
                table.append([{"cost": min(total + cost, _NEVER), "rank": rank} for total, front in fronts for cost, rank in front])
            costs = pa.array(table, pa.list_(pa.struct([("cost", pa.int64()), ("rank", pa.int64())])))
            yield pa.RecordBatch.from_arrays([*batch.columns, costs], [*batch.schema.names, "costs"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for listed in batch.column("pieces").to_pylist():
                states = crossings([[(c["cost"], c["rank"]) for c in piece["costs"]] for piece in listed])
                rows += [(p["first"], a, b, k == len(listed)) for k, (p, a, b) in enumerate(zip(listed, states, states[1:]), 1)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["first", "start", "end", "last"])

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, codes, start, end, last in zip(*(batch.column(c).to_pylist() for c in ("first", "codes", "start", "end", "last"))):
                places, steps, edits, roles, state = [], [], [], [], start
                for k, (code, at_message) in enumerate(zip(codes, repair_piece(bytes(codes), start, end)), 1):
                    if last and k == len(codes):
                        at_message += "I" * inserts(end, ASSISTANT) if end != START else ""
                    for n, (edit, role, state) in enumerate(edited(at_message, state, code % 4)):
                        for values, value in ((places, first + k - 1), (steps, n), (edits, edit), (roles, role)):
                            values.append(value)
                kinds = (pa.int64(), pa.int32(), pa.string(), pa.string())
                yield pa.RecordBatch.from_arrays([pa.array(*c) for c in zip((places, steps, edits, roles), kinds)], ["place", "step", "edit", "new_role"])

    kind = messages.schema["conv_id"].dataType.simpleString()
    pieces = pieces.mapInArrow(summarise, f"conv_id {kind}, first long, codes array<int>, costs array<struct<cost:long,rank:long>>").checkpoint()
    whole = pieces.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("first", "costs"))).alias("pieces"))
    states = whole.select("pieces").mapInArrow(choose, "first long, start long, end long, last boolean")
    edits = pieces.select("first", "codes").join(states, "first").mapInArrow(solve, "place long, step int, edit string, new_role string")
    stays, own = F.col("edit") != "D", F.col("edit") != "I"
    return edits.join(found, "place").select(
        "conv_id", "place", "step", "edit", F.when(own, F.col("turn")).alias("turn"), F.when(own, F.col("role")).alias("old_role"),
        F.when(own, F.col("fault")).alias("fault"), F.when(stays, F.coalesce("new_role", "role")).alias("role"),
        F.when(stays, F.when(own, F.col("text")).otherwise("")).alias("text"),
    )


def repair_digests(edits: DataFrame) -> DataFrame:
    """For each conversation its faults, the cost and edits of the repair, and a digest of the repaired messages.

    ``gaps`` counts missing turns, ``illegal`` neighbouring messages whose roles
    may not follow each other.  A conversation passes as a sorted stream.
    """
    kind = edits.schema["conv_id"].dataType.simpleString()
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    columns = ["conv_id", "edit", "turn", "old_role", "fault", "role", "text"]
    price = {"K": 0, "R": REROLE_COST, "D": DELETE_COST, "I": INSERT_COST}

    def digest(conv_id, rows: Iterator[tuple]) -> tuple:
        n, audit, repaired = dict.fromkeys(names, 0), [], hashlib.sha256()
        before = low = high = None
        turns, first = 0, True
        for _, edit, turn, old_role, fault, role, text in rows:
            audit.append(edit)
            n["cost"] += price[edit] + (TRUNCATED_COST if fault == "truncated" and edit != "D" else 0)
            if edit != "D":
                repaired.update(("" if first else "\n").encode() + f"{role}:{text}".encode())
                first = False
            if edit == "I":
                continue
            if fault:
                n[fault] += 1
            if before is not None and before + old_role[:1] not in ("su", "ua", "au"):
                n["illegal"] += 1
            before = old_role[:1]
            if turn is not None:
                turns, low, high = turns + (turn != high), turn if low is None else low, turn
        n["gaps"] = high - low + 1 - turns if turns else 0
        return conv_id, *n.values(), "".join(audit), repaired.hexdigest()

    id_type = {"int": pa.int32(), "string": pa.string()}.get(kind, pa.int64())
    schema = pa.schema([("conv_id", id_type), *((c, pa.int64()) for c in names), ("audit", pa.string()), ("repaired_sha256", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(zip(*(b.column(c).to_pylist() for c in columns)) for b in batches)
        found = (digest(conv_id, own) for conv_id, own in groupby(rows, key=lambda r: r[0]))
        for some in batched(found, 1000):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), schema)], schema=schema)

    given = edits.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step").select(*columns)
    return given.mapInArrow(run, f"conv_id {kind}, {', '.join(f'{c} long' for c in names)}, audit string, repaired_sha256 string")
