"""Chat transcripts rebuilt from event logs and rendered for training.

A log has one row for each event of a message: ``open`` names the role, ``delta`` appends streamed
text, ``edit`` replaces the text, ``regenerate`` drops it so that later deltas begin anew, and
``delete`` removes the message. The log is dealt out by conversation and sorted, so each task folds
one message at a time and never holds a conversation, however long.

Rendered text marks turns as ``<|im_start|>role``, the text and ``<|im_end|>``. Control strings inside
texts are escaped reversibly, so no text can open or close a turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

START, END = "<|im_start|>", "<|im_end|>"
BATCH = 2000


def escape(text: str) -> str:
    r"""Puts a backslash into every ``<|``, and one more where backslashes stand there already."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _read_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def render(role: str, text: str) -> tuple[str, int, int]:
    """One turn, and where in it the text under the loss mask starts and ends (assistant turns only)."""
    head, body = f"{START}{_role(role)}\n", escape(text)
    start = len(head) if role == "assistant" else 0
    return f"{head}{body}{END}\n", start, start + len(body) if start else 0


def read_turn(turn: str) -> tuple[str, str]:
    """Role and text of a rendered turn."""
    role, text = turn[len(START):-len(END) - 1].split("\n", 1)
    return _read_role(role), unescape(text)


def fold_events(events: Iterator[tuple]) -> Iterator[tuple]:
    """(conversation, role, text) of each message, from (conversation, turn, message, kind, role, text) in order."""
    key, role, parts, gone = None, "", [], True
    for conv, turn, message, kind, name, text in events:
        if key != (conv, turn, message):
            if key is not None and not gone:
                yield key[0], role, "".join(parts)
            key, role, parts, gone = (conv, turn, message), "", [], False
        if name is not None:
            role = name
        if kind in ("edit", "regenerate"):
            parts = []
        gone = gone or kind == "delete"
        if text and kind != "regenerate":
            parts.append(text)
    if key is not None and not gone:
        yield key[0], role, "".join(parts)


def _rows(batches, columns: int) -> Iterator[tuple]:
    for batch in batches:
        for k in range(0, batch.num_rows, BATCH):
            yield from zip(*(batch.column(c).slice(k, BATCH).to_pylist() for c in range(columns)))


def _batches(rows: Iterator[tuple], names: list[str], types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    size = 0
    for row in rows:
        held.append(row)
        size += sum(len(v) for v in row if isinstance(v, str))
        if len(held) >= BATCH or size >= 8 << 20:
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*held), types)], names=names)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*held), types)], names=names)


def render_conversations(log: DataFrame) -> DataFrame:
    """``conv_id``, ``part``, ``formatted``, ``loss_start`` and ``loss_end``, one row for each turn of each conversation.

    ``log`` has ``conv_id``, ``turn``, ``message`` (unique within a turn), ``seq``, ``kind``, ``role`` and
    ``text``. Parts count from 0 in the order of turns; joined in that order they are the rendered
    conversation. Null text adds nothing and a message without a role has an empty one. Rows without
    a conversation form one of their own. An empty log gives an empty result.
    """
    conv = log.schema["conv_id"].dataType

    def run(batches):
        def parts():
            last, part = object(), 0
            for conv_id, role, text in fold_events(_rows(batches, 6)):
                part = part + 1 if conv_id == last else 0
                last = conv_id
                yield (conv_id, part, *render(role, text))
        yield from _batches(parts(), ["conv_id", "part", "formatted", "loss_start", "loss_end"],
                            [to_arrow_type(conv), pa.int64(), pa.string(), pa.int64(), pa.int64()])

    ordered = log.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "message", "seq")
    return (ordered.select("conv_id", "turn", "message", "kind", "role", "text")
            .mapInArrow(run, f"conv_id {conv.simpleString()}, part long, formatted string, loss_start long, loss_end long"))


def read_conversations(rendered: DataFrame) -> DataFrame:
    """Counts and digests of each conversation, read back from its rendered text.

    ``turns_sha256`` covers role, line end, text and line end of each turn, ``loss_sha256`` the text under the loss mask.
    """
    conv = rendered.schema["conv_id"].dataType
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches):
        def read():
            last, open_ = None, False
            for conv_id, turn, start, end in _rows(batches, 4):
                if not open_ or conv_id != last:
                    if open_:
                        yield last, turns, whole.hexdigest(), loss, learned.hexdigest(), chars
                    last, open_, turns, loss, chars, whole, learned = conv_id, True, 0, 0, 0, hashlib.sha256(), hashlib.sha256()
                role, text = read_turn(turn)
                masked = unescape(turn[start:end])
                whole.update(f"{role}\n{text}\n".encode())
                learned.update(masked.encode())
                turns, loss, chars = turns + 1, loss + len(masked), chars + len(turn)
            if open_:
                yield last, turns, whole.hexdigest(), loss, learned.hexdigest(), chars
        yield from _batches(read(), names, [to_arrow_type(conv), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()])

    ordered = rendered.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return ordered.select("conv_id", "formatted", "loss_start", "loss_end").mapInArrow(
        run, f"conv_id {conv.simpleString()}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
