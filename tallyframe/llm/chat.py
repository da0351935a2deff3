"""Chat logs as training text: rebuild the final messages from events, then render them with a template.

A conversation is a log of events. Messages arrive whole or in streamed pieces, and may later be
edited or generated again, which discards what followed them.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# Control strings of this template and of other common ones; none survives inside a text.
CONTROLS = (TURN, TEXT, END, "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>",
            "<|startoftext|>", "<|endoftext|>")
_CONTROL = re.compile("|".join(map(re.escape, CONTROLS)))
_ESCAPED = re.compile(r"\\(\\?)")

_MESSAGES = "conv_id long, position long, formatted string, loss_start long, loss_end long"
_NAMES = ["conv_id", "position", "formatted", "loss_start", "loss_end"]


def escape(text: str) -> str:
    """Break up control strings: double each backslash, then put one after a control string's first character."""
    return _CONTROL.sub(lambda m: f"{m[0][0]}\\{m[0][1:]}", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def render(role: str, text: str) -> tuple[str, int, int]:
    """One message in the template, and where its text starts and ends."""
    head = f"{TURN}{escape(role)}{TEXT}"
    body = escape(text)
    return f"{head}{body}{END}", len(head), len(head) + len(body)


def parse(formatted: str) -> tuple[str, str]:
    """Role and text of a rendered message."""
    role, _, rest = formatted.removeprefix(TURN).partition(TEXT)
    return unescape(role), unescape(rest.removesuffix(END))


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Final messages of events sorted by conversation, turn and sequence; holds one message at a time."""
    conversation, turn, position = object(), object(), 0
    discarded = reset = None  # the latest rewrite of an earlier turn, and of this one
    role, parts = None, None
    done: list[tuple] = []

    def finish() -> None:
        nonlocal parts, position
        if parts is not None:
            formatted, start, end = render(role or "", "".join(parts))
            done.append((conversation, position, formatted, *((start, end) if role == "assistant" else (None, None))))
            position += 1
        parts = None

    def out() -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64())
        columns = list(zip(*done, strict=True)) or [()] * 5
        done.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(columns, kinds, strict=True)], names=_NAMES)

    for batch in batches:
        for conv_id, at, seq, kind, by, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if conv_id != conversation or at != turn:
                finish()
                if conv_id != conversation:
                    conversation, position, discarded, reset = conv_id, 0, None, None
                turn = at
                discarded = max((x for x in (discarded, reset) if x is not None), default=None)
                reset = None
            if discarded is not None and (seq is None or seq < discarded):
                continue
            if kind in ("edit", "regenerate"):
                parts, reset = [], seq
            elif kind != "delta" or parts is None:
                finish()
                parts = []
            role = by if by is not None or kind == "message" else role
            parts.append(text or "")
        yield out()
    finish()
    yield out()


def format_conversations(events: DataFrame) -> DataFrame:
    """Rebuild each conversation's final messages and render them, one row per message.

    ``events`` has ``conv_id``, ``turn``, ``seq`` (order of arrival), ``kind``, ``role`` and ``text``:

    * ``message``: a new message with the start of its text, or all of it;
    * ``delta``: more text for the turn's latest message;
    * ``edit``: a new text for it;
    * ``regenerate``: its text is dropped and the deltas after it bring another.

    An edit or a regeneration also discards what later turns held by then. Returns ``conv_id``,
    ``position``, ``formatted`` and, for assistant messages, ``loss_start`` and ``loss_end``: the
    characters that training learns from. The conversation is its messages one after the other.
    Null texts and roles are empty, a null kind is a message, rows with a null ``conv_id`` form one
    conversation, and events equal in ``turn`` and ``seq`` are taken in the order of role and text.
    Repeated messages are all kept. Other columns are ignored.
    """
    rank = F.when(F.col("kind").isin("delta", "edit", "regenerate"), F.col("kind")).otherwise("message")
    slim = events.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                         F.col("seq").cast("long").alias("seq"), rank.alias("kind"), F.col("role").cast("string").alias("role"),
                         F.col("text").cast("string").alias("text"))
    ordered = slim.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "seq", "role", "text")
    return ordered.mapInArrow(_fold, _MESSAGES)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    state: list | None = None
    done: list[tuple] = []

    def finish() -> None:
        if state is not None:
            conv_id, turns, whole, learned, loss, length = state
            done.append((conv_id, turns, whole.hexdigest(), learned, loss.hexdigest(), length))

    def out() -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
        columns = list(zip(*done, strict=True)) or [()] * 6
        done.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(columns, kinds, strict=True)], names=names)

    for batch in batches:
        for conv_id, _, formatted, start, end in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if state is None or state[0] != conv_id:
                finish()
                state = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            role, text = parse(formatted)
            state[1] += 1
            state[2].update(f"{role}\n{text}\n".encode())
            if start is not None:
                learned = unescape(formatted[start:end])
                state[3] += len(learned)
                state[4].update(learned.encode())
            state[5] += len(formatted)
        yield out()
    finish()
    yield out()


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read rendered conversations back and give the length and SHA-256 of their turns and of their learned text.

    ``turns_sha256`` covers role, line feed, text and line feed of every turn; ``loss_sha256`` covers
    the text under the loss mask. Both are over the texts as they were before escaping.
    """
    ordered = formatted.select(*_NAMES).repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return ordered.mapInArrow(_digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
