"""Format chats as training text with a loss mask, and read them back."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.llm.chat_template import compile_template

#: Strings that mark turns; a model's tokenizer may give them ids of their own.
CONTROL = ("<s>", "</s>", "[INST]", "[/INST]")
#: One turn after the other; only what an assistant says is learned.
TEMPLATE = """{% for turn in turns %}<s>{{ turn.role | escape }}[INST]\
{% if turn.role == 'assistant' %}[/INST]{% generation %}{{ turn.text | escape }}{% endgeneration %}\
{% else %}{{ turn.text | escape }}[/INST]{% endif %}</s>{% endfor %}"""
#: A chat's text is handed on in parts of about this many characters, cut between turns.
PART_CHARS = 1_000_000
ROWS_OUT = 1000

_PLAIN = re.compile(r"([<\[])(\\*)(?=s>|/s>|INST\]|/INST\])")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(?=s>|/s>|INST\]|/INST\])")
_TURN = re.compile(r"<s>(.*?)\[INST\](.*?)\[/INST\](.*?)</s>", re.DOTALL)


def escape(text: str) -> str:
    """``text`` without control strings: a backslash goes behind their first character, one more if some are there."""
    return _PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    """What ``escape`` was given."""
    return _ESCAPED.sub(r"\1\2", text)


_PARTS = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("text", pa.string()),
                    ("learned", pa.list_(pa.list_(pa.int64())))])
_SUMMARY = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                      ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_OUT):
            yield from batch.slice(start, ROWS_OUT).to_pylist()


def _batches(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row.get("text", ""))
        if len(held) >= ROWS_OUT or size >= 8 * PART_CHARS:
            yield pa.RecordBatch.from_pylist(held, schema=schema)
            held, size = [], 0
    yield pa.RecordBatch.from_pylist(held, schema=schema)


def _noted(turns: Iterator[dict], asked: list) -> Iterator[dict]:
    """``turns``, with an entry in ``asked`` whenever the template goes on to another one."""
    for turn in turns:
        asked.append(True)
        yield turn
    asked.append(True)


def _formatted(template: str):
    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        render = compile_template(template, {"escape": escape})
        for chat, turns in groupby(_rows(batches), key=lambda row: row["conv_id"]):
            texts, learned, size, part, asked = [], [], 0, 0, []
            for text, own in render({"turns": _noted(turns, asked)}):
                if asked and size >= PART_CHARS:
                    yield {"conv_id": chat, "part": part, "text": "".join(texts), "learned": learned}
                    texts, learned, size, part = [], [], 0, part + 1
                asked.clear()
                if own and text:
                    learned.append([size, size + len(text)])
                texts.append(text)
                size += len(text)
            if texts or not part:
                yield {"conv_id": chat, "part": part, "text": "".join(texts), "learned": learned}

    return lambda batches: _batches(parts(batches), _PARTS)


def format_chats(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """Render each chat's turns in order with a template.

    ``turns`` needs ``conv_id``, ``turn`` (its place), ``role`` and ``text``.
    Returns ``conv_id``, ``part``, ``text`` and ``learned``, the spans of the
    text (start and end, in code points) that a model learns to write.  Nearly
    every chat has a single part; a very long one has several, in order and in
    one partition, so a chat of any length is formatted in little memory.
    The template renders the chat as a whole and may loop over ``turns`` once;
    text around the loop appears once.

    Null roles and texts are empty.  Turns of equal place are ordered by role
    and text, and repeated turns are kept.  Rows without ``conv_id`` make up one chat.
    """
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn",
                        *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(_formatted(template), "conv_id long, part long, text string, learned array<array<long>>"))


def read_turns(text: str) -> list[tuple[str, str]]:
    """Role and text of every turn in a text that ``TEMPLATE`` rendered."""
    return [(unescape(role), unescape(said + answer)) for role, said, answer in _TURN.findall(text)]


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def chats() -> Iterator[dict]:
        for chat, parts in groupby(_rows(batches), key=lambda row: row["conv_id"]):
            turns, loss, n, learned, size = sha256(), sha256(), 0, 0, 0
            for part in parts:
                for role, text in read_turns(part["text"]):
                    turns.update(f"{role}\n{text}\n".encode())
                    n += 1
                for start, end in part["learned"]:
                    text = unescape(part["text"][start:end])
                    loss.update(text.encode())
                    learned += len(text)
                size += len(part["text"])
            yield {"conv_id": chat, "n_turns": n, "turns_sha256": turns.hexdigest(), "loss_chars": learned,
                   "loss_sha256": loss.hexdigest(), "formatted_chars": size}

    yield from _batches(chats(), _SUMMARY)


def summarise_chats(formatted: DataFrame) -> DataFrame:
    """Read formatted chats back: turns, learned characters, digests of both and the text's length.

    Takes what ``format_chats`` returned, as it stands: the parts of a chat must follow each other.
    """
    return formatted.mapInArrow(_summed, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                         "loss_sha256 string, formatted_chars long")
