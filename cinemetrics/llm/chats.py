"""Conversations as training text, with the parts that a model should learn to write.

A template marks the turns with control strings such as ``<|im_end|>``. Where a
text itself holds ``<|``, a backslash is put between the two characters, so a
text can never end its turn or start another, and reading back removes it again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cinemetrics.llm.templates import compile_template

TURNS = ("{% for m in messages %}<|im_start|>{{ m.role }}<|im_sep|>"
         "{% if m.role == 'assistant' %}{% generation %}{{ m.text }}{% endgeneration %}{% else %}{{ m.text }}{% endif %}"
         "<|im_end|>\n{% endfor %}")

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"

FORMATTED = pa.schema([
    ("conv_id", pa.int64()), ("part", pa.int64()), ("formatted", pa.string()),
    ("learned", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])
DIGESTS = pa.schema([
    ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
    ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def escape(text: str) -> str:
    """``text`` without any ``<|``: one more backslash stands between the two characters."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """What :func:`escape` was given."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def by_conversation(rows: DataFrame, order: list[str], handle: Callable[[object, Iterator[dict]], Iterator[tuple]],
                    schema: pa.Schema) -> DataFrame:
    """What ``handle`` makes of each conversation's rows in order.

    Rows stream through, so no conversation is held in memory as a whole.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = (row for batch in batches for row in batch.to_pylist())
        made, size = [], 0
        for conv_id, turns in groupby(stream, itemgetter("conv_id")):
            for row in handle(conv_id, turns):
                made.append(dict(zip(schema.names, row)))
                size += 100 + len(row[2])
                if size > 4_000_000:
                    yield pa.RecordBatch.from_pylist(made, schema)
                    made, size = [], 0
        yield pa.RecordBatch.from_pylist(made, schema)

    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *order).mapInArrow(
        run, from_arrow_schema(schema))


def format_chats(turns: DataFrame, template: str = TURNS, part_chars: int = 1_000_000) -> DataFrame:
    """``conv_id, part, formatted, learned``: the conversations as the template renders them.

    Reads ``conv_id, turn, role, text``; other columns are ignored. Turns follow
    each other by ``turn``, nulls first, and equal ones by role and text;
    repeated rows are turns of their own. A null role or text is empty. The
    output is cut into parts after about ``part_chars`` characters, never
    within a value, and ``learned`` has the spans of a part to learn.
    """
    render = compile_template(template, escape)

    def write(conv_id: object, messages: Iterator[dict]) -> Iterator[tuple]:
        part, pieces, spans, size = 0, [], [], 0
        for text, learned in render({"messages": messages}):
            if size > part_chars:
                yield conv_id, part, "".join(pieces), spans
                part, pieces, spans, size = part + 1, [], [], 0
            if learned and text:
                spans.append({"start": size, "end": size + len(text)})
            pieces.append(text)
            size += len(text)
        yield conv_id, part, "".join(pieces), spans

    rows = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    return by_conversation(rows, ["turn", "role", "text"], write, FORMATTED)


def read_chats(formatted: DataFrame) -> DataFrame:
    """Counts and digests of what stands in the output of :func:`format_chats` with ``TURNS``.

    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars``: digests of role and text of every turn, a line each, and
    of all learned text.
    """

    def read(conv_id: object, parts: Iterator[dict]) -> Iterator[tuple]:
        turns, loss = hashlib.sha256(), hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        rest = ""
        for part in parts:
            formatted_chars += len(part["formatted"])
            for span in part["learned"]:
                text = unescape(part["formatted"][span["start"]:span["end"]])
                loss_chars += len(text)
                loss.update(text.encode())
            *whole, rest = (rest + part["formatted"]).split(END)
            for turn in whole:
                role, text = map(unescape, turn.removeprefix(START).split(SEPARATOR))
                turns.update(f"{role}\n{text}\n".encode())
                n_turns += 1
        yield conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), formatted_chars

    return by_conversation(formatted, ["part"], read, DIGESTS)
