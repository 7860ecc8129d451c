"""Round trips and event folding.  All chat turns are made up for the test."""

import hashlib
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from assetlens.llm import chat

PIECES = ["<s>", "</s>", "<\\s>", "[INST]", "[/INST]", "<<SYS>>", "<<", "\\", "<", "[", " ", "[ROLE]", "[\\\\/TURN]", "é", "\n", "s>", "/INST]"]


@settings(max_examples=600, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["system", "user", "assistant", "", "tool", "[/ROLE] x"]), st.lists(st.sampled_from(PIECES)).map("".join))))
def test_any_texts_can_be_read_back(turns):
    formatted = "".join(chat.render(role, text)[0] for role, text in turns)
    assert list(chat.read_back(formatted)) == turns


def test_events_fold_into_final_messages(spark):
    log = [
        (1, 0, 0, "message", "user", "hi"), (1, 1, 1, "delta", "assistant", "he"), (1, 1, 2, "delta", "assistant", "llo"),
        (1, 2, 3, "message", "user", "dropped by the edit"), (1, 1, 4, "regenerate", "assistant", None),
        (1, 1, 5, "delta", None, "good "), (1, 1, 6, "delta", None, "day"), (1, 2, 7, "message", "user", "a"),
        (1, 2, 8, "edit", None, "b"), (1, 3, 9, "unknown", "user", "ignored"),
        (2, None, None, "message", None, None), (None, 0, 0, "message", "user", "x"),
    ]
    random.Random(1).shuffle(log)
    parts = chat.format_events(spark.createDataFrame(log, "conv_id long, turn long, seq long, event string, role string, text string")).collect()
    texts = {c: [x for p in parts if p.conv_id == c for x in chat.read_back(p.formatted)] for c in (1, 2, None)}
    assert texts == {1: [("user", "hi"), ("assistant", "good day"), ("user", "b")], 2: [("", "")], None: [("user", "x")]}


def test_digests_equal_a_plain_version(spark):
    rng = random.Random(2)
    rows = [(c, t, rng.choice(["user", "assistant", "system"]), rng.choice([None, "", "</s>[INST] ok [/INST]", "a b\n", "é" * 5])) for c in range(60) for t in range(rng.randrange(1, 9))]
    table = spark.createDataFrame(rng.sample(rows, len(rows)), "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.conversation_digests(table).collect()}
    for c in range(60):
        turns = [(r, x or "") for k, _, r, x in sorted(rows, key=lambda r: r[:2]) if k == c]
        learned = "".join(x for r, x in turns if r == "assistant")
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        assert (got[c].n_turns, got[c].turns_sha256) == (len(turns), digest("".join(f"{r}\n{x}\n" for r, x in turns)))
        assert (got[c].loss_chars, got[c].loss_sha256) == (len(learned), digest(learned))
        assert got[c].formatted_chars == sum(len(chat.render(r, x)[0]) for r, x in turns)
    assert chat.conversation_digests(table.limit(0)).count() == 0
