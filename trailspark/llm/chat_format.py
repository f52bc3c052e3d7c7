"""Conversations as training text, with the spans that the loss is taken on.

A template marks the turns with control strings. The same strings inside a text are escaped: a backslash
goes between ``<`` and ``|`` (one more, if there are some already), so a text can't open or close a turn,
and :func:`read_turns` gets back exactly what was written.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from trailspark.llm.chat_template import Template

CHAT_TEMPLATE = """\
{% for message in messages %}
<|im_start|>{{ message.role | header }}
{% if message.role == 'assistant' %}
{% generation %}{{ message.text | escape }}{% endgeneration %}
{% else %}
{{ message.text | escape }}{% endif %}
<|im_end|>
{% endfor %}
"""

#: A conversation's text is cut into parts of about this size, between turns.
PART_CHARS = 1_000_000
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)
_FORMATTED = "conv_id long, part int, text string, loss_start array<int>, loss_end array<int>"
_DIGESTS = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
            "formatted_chars long")


def escape(text: str) -> str:
    """Take control strings their effect."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_header(role: str) -> str:
    """As :func:`escape`, for a role, which must stay on its line."""
    return escape(role.replace("%", "%25").replace("\n", "%0A"))


def unescape_header(role: str) -> str:
    return unescape(role).replace("%0A", "\n").replace("%25", "%")


FILTERS = {"escape": escape, "header": escape_header}


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            yield from batch.slice(start, 1000).to_pylist()


def _batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(dict(zip(schema.names, row)))
        size += sum(len(v) for v in row if isinstance(v, str))
        if len(held) == 1000 or size > PART_CHARS:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def _parts(template: Template, messages: Iterable[dict]) -> Iterator[tuple[int, str, list[int], list[int]]]:
    part, pieces, at, starts, ends = 0, [], 0, [], []
    for piece in template.render(messages=messages):
        if piece is None:
            if at >= PART_CHARS:
                yield part, "".join(pieces), starts, ends
                part, pieces, at, starts, ends = part + 1, [], 0, [], []
            continue
        text, generated = piece
        if generated:
            starts.append(at)
            ends.append(at + len(text))
        pieces.append(text)
        at += len(text)
    yield part, "".join(pieces), starts, ends


def format_conversations(turns: DataFrame, template: str = CHAT_TEMPLATE) -> DataFrame:
    """Render conversations (``conv_id``, ``turn``, ``role``, ``text``) with a template.

    Returns ``conv_id``, ``part``, ``text`` and the generated spans of ``text`` in characters,
    ``loss_start`` to ``loss_end``. Long conversations have several parts. The parts of a conversation
    follow each other in one partition. Turns are in the order of ``turn``; equal ones, and those without
    a number, which come first, are in the order of role and text. Null roles and texts are empty, and
    turns without ``conv_id`` are one conversation.

    A conversation is rendered turn by turn as its rows come in, so its size doesn't matter for memory.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("part", pa.int32()), ("text", pa.string()),
                        ("loss_start", pa.list_(pa.int32())), ("loss_end", pa.list_(pa.int32()))])

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = Template(template, FILTERS)
        conversations = groupby(_rows(batches), lambda row: row["conv_id"])
        return _batches(((conv, *part) for conv, rows in conversations for part in _parts(compiled, rows)), schema)

    ordered = turns.selectExpr("cast(conv_id as long) conv_id", "turn", "role", "text").repartition("conv_id")
    return ordered.sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(render, _FORMATTED)


def read_turns(text: str) -> list[tuple[str, str]]:
    """The roles and texts of a part that :data:`CHAT_TEMPLATE` has rendered."""
    return [(unescape_header(role), unescape(said)) for role, said in _TURN.findall(text)]


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back and sum each up, for comparison with its source.

    ``turns_sha256`` is over each turn's role and text, both followed by a line break; ``loss_chars`` and
    ``loss_sha256`` are over the unescaped text of all loss spans. Takes the partitions as
    :func:`format_conversations` returns them.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def digest(conv: int | None, parts: Iterable[dict]) -> tuple:
        turns, loss = hashlib.sha256(), hashlib.sha256()
        n_turns = loss_chars = chars = 0
        for part in parts:
            chars += len(part["text"])
            for role, said in read_turns(part["text"]):
                n_turns += 1
                turns.update(f"{role}\n{said}\n".encode())
            for start, end in zip(part["loss_start"], part["loss_end"]):
                said = unescape(part["text"][start:end])
                loss_chars += len(said)
                loss.update(said.encode())
        return conv, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(_rows(batches), lambda row: row["conv_id"])
        return _batches((digest(conv, parts) for conv, parts in conversations), schema)

    return formatted.mapInArrow(read, _DIGESTS)
