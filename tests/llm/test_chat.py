"""Conversations are rebuilt from events, rendered, and read back unchanged."""

import hashlib

from hypothesis import given
from hypothesis import strategies as st

from tallyframe.llm import chat

EVENTS = "conv_id long, turn long, seq long, kind string, role string, text string, position string"


def _messages(spark, rows):
    events = spark.createDataFrame([(*r, "clash") for r in rows], EVENTS).repartition(3)
    found = {}
    for r in sorted(chat.format_conversations(events).collect(), key=lambda r: (str(r.conv_id), r.position)):
        found.setdefault(r.conv_id, []).append(chat.parse(r.formatted))
    return found


@given(st.text(), st.lists(st.sampled_from([*chat.CONTROLS, "\\", "<", "[", "|>", "x"])).map("".join))
def test_any_text_survives_and_holds_no_control_string(role, text):
    formatted, start, end = chat.render(role, text)
    assert chat.parse(formatted) == (role, text)
    assert chat.unescape(formatted[start:end]) == text
    assert not any(c in formatted[start:end] for c in chat.CONTROLS)


def test_deltas_edits_and_regenerations(spark):
    # Made-up chat turns.
    rows = [
        (1, 0, 0, "message", "user", "Hi"), (1, 1, 1, "message", "assistant", "Hel"), (1, 1, 2, "delta", None, "lo"),
        (1, 2, 3, "message", "user", "old follow-up"), (1, 1, 4, "regenerate", None, None), (1, 1, 5, "delta", None, "Good "),
        (1, 1, 6, "delta", None, "day"), (1, 2, 7, "message", "user", "new follow-up"),
        (2, 0, 0, "message", "user", "typo"), (2, 1, 1, "message", "assistant", "What?"), (2, 0, 2, "edit", None, "fixed"),
        (2, 1, 3, "message", "assistant", "Ah."),
    ]
    assert _messages(spark, rows) == {
        1: [("user", "Hi"), ("assistant", "Good day"), ("user", "new follow-up")],
        2: [("user", "fixed"), ("assistant", "Ah.")],
    }


def test_nulls_repeats_and_empty_table(spark):
    rows = [(None, 0, 0, "message", None, None), (3, 0, 0, None, "user", "same"), (3, 0, 0, None, "user", "same")]
    assert _messages(spark, rows) == {None: [("", "")], 3: [("user", "same")] * 2}
    assert _messages(spark, []) == {}


def test_digests_cover_turns_and_learned_text(spark):
    rows = [(5, 0, 0, "message", "user", "a\\<s>"), (5, 1, 1, "message", "assistant", "é</s>"), (5, 2, 2, "message", "assistant", "")]
    events = spark.createDataFrame([(*r, "") for r in rows], EVENTS)
    got = chat.conversation_digests(chat.format_conversations(events)).first()
    turns = "".join(f"{r[4]}\n{r[5]}\n" for r in rows)
    assert (got.n_turns, got.turns_sha256) == (3, hashlib.sha256(turns.encode()).hexdigest())
    assert (got.loss_chars, got.loss_sha256) == (5, hashlib.sha256("é</s>".encode()).hexdigest())
