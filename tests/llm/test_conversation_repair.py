"""Repairs against a search through all edits.  All conversations are made up for the test."""

import hashlib
import random
import re
from collections import defaultdict
from itertools import product

from assetlens.llm import conversation_repair
from assetlens.llm.conversation_repair import crossings, forward, inserts, repair_conversations, repair_digests, repair_piece

SOUND = re.compile(r"(s?(ua)+)?")
NAMES = {"u": "user", "a": "assistant"}


def plain(rows):
    """Cost, edits and repaired messages of the best repair among all, for messages (role, text, fault)."""
    ends = []

    def go(i, roles, cost, edits, out, inserted):
        if inserted < 3:
            for r in "ua":
                if re.fullmatch(r"s?(ua)*u?", roles + r):
                    go(i, roles + r, cost + 5, edits + "I", [*out, f"{NAMES[r]}:"], inserted + 1)
        if i == len(rows):
            if SOUND.fullmatch(roles):
                ends.append((cost, edits, out))
            return
        role, text, fault = rows[i]
        go(i + 1, roles, cost + 2, edits + "D", out, 0)
        if fault not in ("blank", "duplicate"):
            extra = 5 * (fault == "truncated")
            for r, name, price, edit in [(role[:1], role, 0, "K"), ("u", "user", 1, "R"), ("a", "assistant", 1, "R")]:
                if r and re.fullmatch(r"s?(ua)*u?", roles + r):
                    go(i + 1, roles + r, cost + extra + price, edits + edit, [*out, f"{name}:{text}"], 0)

    go(0, "", 0, "", [], 0)
    return min(ends)


def solve(codes, cut):
    pieces = [codes[i : i + cut] for i in range(0, len(codes), cut)]
    costs = []
    for piece in pieces:
        fronts = [forward(piece, s) for s in range(4)]
        costs.append([(min(total + cost, 1 << 60), rank) for total, front in fronts for cost, rank in front])
    states = crossings(costs)
    edits = "".join("".join(repair_piece(p, a, b)) for p, a, b in zip(pieces, states, states[1:]))
    return edits + "I" * (inserts(states[-1], 3) if states[-1] else 0)


def test_all_short_conversations():
    roles, faults = ["x", "s", "u", "a"], ["", "truncated", "blank"]
    for n in range(4):
        for codes in product(range(12), repeat=n):
            cost, edits, _ = plain([(roles[c % 4], "", faults[c // 4]) for c in codes])
            assert solve(bytes(codes), 50) == solve(bytes(codes), 1) == edits, codes


def test_cuts_do_not_matter():
    rng = random.Random(3)
    for _ in range(300):
        codes = bytes(rng.randrange(12) for _ in range(rng.randrange(1, 60)))
        assert len({solve(codes, cut) for cut in (1, 7, 100)}) == 1


def expected(rows):
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or ""))
    seen, found, n = set(), [], defaultdict(int)
    for turn, role, text in rows:
        role, text = role or "", text or ""
        bare = text.rstrip(" \t\n\x0b\x0c\r")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else ""
        seen.add((role, text))
        n[fault] += 1
        found.append((role, text, fault))
    turns = {t for t, *_ in rows if t is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(found, found[1:]))
    cost, edits, out = plain(found)
    return gaps, n["blank"], n["duplicate"], n["truncated"], illegal, cost, edits, hashlib.sha256("\n".join(out).encode()).hexdigest()


def test_tables_of_conversations(spark, monkeypatch):
    rng = random.Random(11)
    texts = ["Hi.", "Hi", "Why?\n", " ", "", None, "é!", "Go on. \t", "𝄞"]
    talks = {i: [(rng.choice([None, 0, 1, 2, 3, 7]), rng.choice(["user", "assistant", "system", "user", "tool", None]), rng.choice(texts))
                 for _ in range(rng.randrange(1, 6))] for i in range(150)}
    talks[None] = talks[3]
    rows = [(i, *r, {"k": 1}) for i, own in talks.items() for r in own]
    messages = spark.createDataFrame(rows, "conv_id int, turn long, role string, text string, place map<string,int>")
    for bits in (16, 1):
        monkeypatch.setattr(conversation_repair, "PIECE_BITS", bits)
        got = {r.conv_id: tuple(r)[1:] for r in repair_digests(repair_conversations(messages)).collect()}
        assert got == {i: expected(own) for i, own in talks.items()}


def test_no_messages(spark):
    messages = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair_digests(repair_conversations(messages)).count() == 0
