"""Conversations as training text, with the mask and attachments a trainer needs.

A turn becomes ``<|turn|>role<|text|>content<|end|>`` and a line break; a
conversation's text is that of its turns, one after another. Content is a list
of typed parts. A visitor flattens them in order: text as it is, and an image,
audio clip or document as a placeholder, with its reference and the number of
tokens it expands to recorded beside the text.

Texts may contain what looks like a control string, of this template or of
others. It gets a backslash after its first character, and one that has
backslashes there gets one more, so reading takes exactly one away.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = "array<struct<type: string, text: string, ref: string, width: int, height: int, seconds: double, pages: int>>"
FORMATTED = (
    "struct<formatted: string, loss_start: int, loss_end: int, "
    "attachments: array<struct<type: string, ref: string, position: int, tokens: int>>>"
)
# Side of the image patch that is one token, tokens per second of audio and per document page.
PATCH, PER_SECOND, PER_PAGE = 28, 25, 1024
_CONTROL = r"(\||/?s>|/?INST\]|/?SYS>>)"
_PLAIN = re.compile(r"([<\[])(\\*)" + _CONTROL)
_ESCAPED = re.compile(r"([<\[])\\(\\*)" + _CONTROL)
_TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    """The text with a backslash more in everything that looks like a control string."""
    return _PLAIN.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    """What ``escape`` was given."""
    return _ESCAPED.sub(r"\1\2\3", text)


class Flattener:
    """Visits the parts of one turn and gathers its content and attachments."""

    def __init__(self) -> None:
        self.content: list[str | None] = []  # None where an attachment stands
        self.attachments: list[dict] = []

    def visit(self, part: Mapping) -> None:
        getattr(self, f"visit_{part['type']}", self.visit_other)(part)

    def visit_text(self, part: Mapping) -> None:
        self.content.append(part["text"] or "")

    def visit_image(self, part: Mapping) -> None:
        self._attach(part, math.ceil((part["width"] or 1) / PATCH) * math.ceil((part["height"] or 1) / PATCH))

    def visit_audio(self, part: Mapping) -> None:
        self._attach(part, math.ceil((part["seconds"] or 0) * PER_SECOND))

    def visit_document(self, part: Mapping) -> None:
        self._attach(part, (part["pages"] or 1) * PER_PAGE)

    def visit_other(self, part: Mapping) -> None:
        """A part of unknown type counts as its text, if it has any."""
        self.visit_text(part)

    def _attach(self, part: Mapping, tokens: int) -> None:
        self.attachments.append(
            {"type": part["type"], "ref": part["ref"], "position": len(self.content), "tokens": max(1, tokens)}
        )
        self.content.append(None)

    def result(self, role: str | None) -> dict:
        """The formatted turn, where its loss counts, and its attachments with their places in the text."""
        head, pieces, texts = f"<|turn|>{escape(role or '')}<|text|>", [], []
        places, at = {}, len(head)
        # Neighbouring texts are escaped as one: a control string may span them.
        for i, piece in enumerate([*self.content, None]):
            if piece is not None:
                texts.append(piece)
                continue
            pieces.append(escape("".join(texts)))
            at, texts = at + len(pieces[-1]), []
            if i < len(self.content):
                places[i] = at
                pieces.append(f"<|{self.attachments[len(places) - 1]['type']}|>")
                at += len(pieces[-1])
        learned = role == "assistant"
        return {
            "formatted": f"{head}{''.join(pieces)}<|end|>\n",
            "loss_start": len(head) if learned else None,
            "loss_end": at if learned else None,
            "attachments": [a | {"position": places[a["position"]]} for a in self.attachments],
        }


def format_turn(role: str | None, parts: Iterable[Mapping | None] | None) -> dict:
    """One turn's text, loss span and attachments."""
    flat = Flattener()
    for part in parts or ():
        if part:
            flat.visit(part)
    return flat.result(role)


def format_turns(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
    text_col: str = "text", parts_col: str | None = None,
) -> DataFrame:
    """One row per turn: conv_id, turn, formatted, loss_start, loss_end, attachments.

    The content is ``parts_col`` (of type ``PARTS``) or else the plain text of
    ``text_col``. Null roles, texts and parts are empty. The loss covers the
    content of assistant turns, from code point ``loss_start`` up to
    ``loss_end`` of ``formatted``; in other turns both are null.
    """
    kind = pa.struct([
        ("formatted", pa.string()), ("loss_start", pa.int32()), ("loss_end", pa.int32()),
        ("attachments", pa.list_(pa.struct([
            ("type", pa.string()), ("ref", pa.string()), ("position", pa.int32()), ("tokens", pa.int32()),
        ]))),
    ])

    def formatted(roles: pa.Array, parts: pa.Array) -> pa.Array:
        return pa.array([format_turn(r, p) for r, p in zip(roles.to_pylist(), parts.to_pylist())], kind)

    text = F.array(F.struct(F.lit("text").alias("type"), F.col(text_col).alias("text")))
    parts = F.col(parts_col) if parts_col else text
    return turns.select(
        F.col(id_col).alias("conv_id"),
        F.col(turn_col).alias("turn"),
        F.arrow_udf(formatted, FORMATTED)(F.col(role_col), parts).alias("turn_text"),
    ).select("conv_id", "turn", "turn_text.*")


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Read formatted turns back: one row of counts and digests per conversation.

    conv_id, n_turns, turns_sha256 (role and text of each turn, a line break
    after either), loss_chars and loss_sha256 (the text under the loss mask)
    and formatted_chars. Turns go by number, null last, and equal numbers by
    their formatted text. Each conversation streams through one task, which
    holds a batch of turns at a time, so a conversation of any length will do.
    """
    results = [
        pa.field("n_turns", pa.int64()), pa.field("turns_sha256", pa.string()),
        pa.field("loss_chars", pa.int64()), pa.field("loss_sha256", pa.string()), pa.field("formatted_chars", pa.int64()),
    ]
    id_type = formatted.schema["conv_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema, current, state = None, None, None

        def closed() -> dict:
            n, turns, loss_chars, loss, chars = state
            return {
                "conv_id": current[0], "n_turns": n, "turns_sha256": turns.hexdigest(),
                "loss_chars": loss_chars, "loss_sha256": loss.hexdigest(), "formatted_chars": chars,
            }

        for batch in batches:
            schema = pa.schema([batch.schema.field("conv_id"), *results])
            rows = []
            for conv_id, _, text, start, end in zip(*(column.to_pylist() for column in batch.columns)):
                if current != (conv_id,):
                    if current:
                        rows.append(closed())
                    current, state = (conv_id,), [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, content in _TURN.findall(text):
                    state[0] += 1
                    state[1].update(f"{unescape(role)}\n{unescape(content)}\n".encode())
                if start is not None:
                    learned = unescape(text[start:end])
                    state[2] += len(learned)
                    state[3].update(learned.encode())
                state[4] += len(text)
            yield pa.RecordBatch.from_pylist(rows, schema)
        if current:
            yield pa.RecordBatch.from_pylist([closed()], schema)

    return (
        formatted.select("conv_id", "turn", "formatted", "loss_start", "loss_end")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_last(), "formatted")
        .mapInArrow(
            read,
            f"conv_id {id_type}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
        )
    )
