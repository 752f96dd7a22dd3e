"""Conversations formatted as training text, with a mask over what the assistant says.

The format marks turns with control strings. Where a text holds such a string, ``\\-`` breaks it, and
a backslash is doubled, so the original comes back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from folioflow.llm.chat_template import compile_template

TURN, SAYS, END = "<turn>", "<says>", "</turn>\n"
_CONTROL = re.compile(r"<(?=/?turn>|says>)")
TEMPLATE = (
    "{% for message in messages %}<turn>{{ message.role | escape }}<says>"
    "{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}"
    "{% else %}{{ message.text | escape }}{% endif %}</turn>\n{% endfor %}"
)
_PIECE_CHARS = 1 << 20


def escape(text: str | None) -> str:
    return _CONTROL.sub(r"<\\-", (text or "").replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "" if m[1] == "-" else m[1], text, flags=re.S)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema, max_rows: int = 1000) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == max_rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def format_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """Render each conversation of ``turns`` (conv_id, turn, role, text; other columns are ignored).

    Returns the formatted text in pieces: conv_id, piece (0, 1, ...), text and generated (whether the
    piece is what the assistant should learn to say). The pieces of a conversation in a row are its
    formatted text. Turns go by number, null first, equal numbers by role and text; null roles and
    texts are empty; rows without conv_id form one conversation. Conversations stream through, so a
    very long one needs no more memory than its longest turn.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("piece", pa.int64()), ("text", pa.string()), ("generated", pa.bool_())])

    def pieces(rows: Iterator[tuple]) -> Iterator[tuple]:
        render = compile_template(template, {"escape": escape})
        for conv_id, group in groupby(rows, key=lambda r: r[0]):
            messages = ({"role": role or "", "text": text or ""} for _, _, role, text in group)
            held, size, marked, n = [], 0, False, 0
            for text, generated in render(messages=messages):
                if held and (generated != marked or size > _PIECE_CHARS):
                    yield conv_id, n, "".join(held), marked
                    held, size, n = [], 0, n + 1
                if text:
                    held.append(text)
                    size, marked = size + len(text), generated
            if held:
                yield conv_id, n, "".join(held), marked

    columns = ["conv_id", "turn", "role", "text"]
    ordered = turns.selectExpr("cast(conv_id as long) conv_id", *columns[1:]).repartition("conv_id").sortWithinPartitions(*columns)
    return ordered.mapInArrow(
        lambda batches: _batches(pieces(_rows(batches)), schema), "conv_id long, piece long, text string, generated boolean"
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """Take formatted conversations apart again and digest what they hold.

    Per conversation: conv_id, n_turns, turns_sha256 (role, line feed, text, line feed of every
    turn), loss_chars and loss_sha256 (all generated text, unescaped) and formatted_chars.
    """
    schema = pa.schema([
        ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
    ])

    def digests(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, group in groupby(rows, key=lambda r: r[0]):
            turns, loss = hashlib.sha256(), hashlib.sha256()
            n_turns = loss_chars = size = 0
            parts: list[str] = []
            for _, _, text, generated in group:
                size += len(text)
                if generated:
                    said = unescape(text)
                    loss_chars += len(said)
                    loss.update(said.encode("utf-8", "surrogatepass"))
                parts.append(text)
                if END in text:
                    *whole, rest = "".join(parts).split(END)
                    parts = [rest]
                    for turn in whole:
                        role, _, said = turn.removeprefix(TURN).partition(SAYS)
                        turns.update(f"{unescape(role)}\n{unescape(said)}\n".encode("utf-8", "surrogatepass"))
                    n_turns += len(whole)
            yield conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), size

    ordered = formatted.select("conv_id", "piece", "text", "generated").repartition("conv_id").sortWithinPartitions("conv_id", "piece")
    return ordered.mapInArrow(
        lambda batches: _batches(digests(_rows(batches)), schema),
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and read them back: one row of digests for each."""
    return read_back(format_conversations(turns))
