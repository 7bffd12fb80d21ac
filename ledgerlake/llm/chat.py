"""Conversations as training text: one string with marked turns, and the spans that the model is to learn."""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerlake.llm.templates import Output, compile_template
from ledgerlake.sources.tables import store

#: Strings with a meaning to models; none may occur in the text of a turn. The first three mark turns here.
CONTROL_STRINGS = ("<|turn|>", "<|text|>", "<|end|>", "<s>", "</s>", "[INST]", "[/INST]")

TURNS = """
{%- for message in messages -%}
  <|turn|>{{ message.role | escape }}<|text|>
  {%- if message.role == 'assistant' -%}
    {% generation %}{{ message.text | escape }}{% endgeneration %}
  {%- else -%}
    {{ message.text | escape }}
  {%- endif -%}
  <|end|>
{%- endfor -%}
"""

PART_CHARS = 1 << 20
_BATCH_CHARS = 1 << 23


class Escaping:
    """Breaks up control strings inside a text with a backslash, so that the text can be restored.

    A backslash goes behind the first sign of each control string, and one more
    where the text has some there already. That sign may occur nowhere else in a
    control string, or an escaped one could form another with its neighbours.
    """

    def __init__(self, control_strings: tuple[str, ...] = CONTROL_STRINGS):
        firsts = sorted({control[0] for control in control_strings})
        if any(sign in control[1:] for control in control_strings for sign in [*firsts, "\\"]):
            raise ValueError("the first sign of a control string may not occur within one")
        rests = {first: "|".join(re.escape(c[1:]) for c in control_strings if c[0] == first) for first in firsts}
        self._plain = re.compile("|".join(rf"{re.escape(first)}(?=\\*(?:{rest}))" for first, rest in rests.items()))
        self._escaped = re.compile("|".join(rf"{re.escape(first)}\\(?=\\*(?:{rest}))" for first, rest in rests.items()))

    def escape(self, text: str | None) -> str:
        return self._plain.sub(lambda match: match[0] + "\\", text or "")

    def restore(self, text: str) -> str:
        return self._escaped.sub(lambda match: match[0][:-1], text)


def format_conversations(turns: DataFrame, template: str = TURNS, part_chars: int = PART_CHARS) -> DataFrame:
    """``conv_id``, ``part``, ``last``, ``text`` and ``learned`` of every conversation.

    The template gets ``messages``, each with ``role`` and ``text``, in the order of
    ``turn``; equal or missing turns are ordered by role and text, nulls first. ``learned`` has the spans
    of ``text`` that the template marks as generated. A conversation is one row
    (``part`` 0, ``last`` true) unless it passes ``part_chars`` characters: then it goes on
    in further parts, cut between turns, so one of any length streams through
    its task. Null roles and texts count as empty, repeated rows are repeated
    turns, rows without a ``conv_id`` are one conversation, and other columns are not read.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns))

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, out, done, chars = compile_template(template, filters={"escape": Escaping().escape}), Output(), [], 0
        for conversation, group in groupby(rows(batches), itemgetter(0)):
            part = 0
            for _ in run({"messages": ({"role": role or "", "text": text or ""} for _, role, text in group)}, out):
                if out.length >= part_chars:
                    text, spans = out.take()
                    yield pa.RecordBatch.from_pylist([_part(conversation, part, False, text, spans)], schema=schema)
                    part += 1
            text, spans = out.take()
            done.append(_part(conversation, part, True, text, spans))
            chars += len(text)
            if chars > _BATCH_CHARS:
                yield pa.RecordBatch.from_pylist(done, schema=schema)
                done, chars = [], 0
        yield pa.RecordBatch.from_pylist(done, schema=schema)

    kind = turns.schema["conv_id"].dataType.simpleString()
    ordered = turns.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions(
        "conv_id", "turn", "role", "text").select("conv_id", "role", "text")
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    schema = pa.schema([("conv_id", _arrow_type(turns)), ("part", pa.int64()), ("last", pa.bool_()), ("text", pa.string()),
                        ("learned", pa.list_(span))])
    return ordered.mapInArrow(render, f"conv_id {kind}, part long, last boolean, text string, "
                                      "learned array<struct<start: long, end: long>>")


def _arrow_type(turns: DataFrame) -> pa.DataType:
    return pa.string() if isinstance(turns.schema["conv_id"].dataType, StringType) else pa.int64()


def _part(conversation: object, part: int, last: bool, text: str, spans: list[tuple[int, int]]) -> dict:
    return {"conv_id": conversation, "part": part, "last": last, "text": text,
            "learned": [{"start": start, "end": end} for start, end in spans]}


def read_turns(text: str) -> Iterator[tuple[str, str]]:
    """Role and text of each turn of a text that the template ``TURNS`` wrote."""
    restore = Escaping().restore
    for turn in text.split("<|turn|>")[1:]:
        role, _, rest = turn.partition("<|text|>")
        yield restore(role), restore(rest.removesuffix("<|end|>"))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What a reader finds in conversations of the template ``TURNS``: their turns and the text to be learned.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (over role, line end, text, line end of
    each turn), ``loss_chars``, ``loss_sha256`` (over all learned text, restored) and
    ``formatted_chars``. Only conversations of several parts are shuffled.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        escaping = Escaping()
        turns = None
        for batch in batches:
            found: list[list] = [[] for _ in schema.fields]
            for conversation, last, text, spans in zip(*(column.to_pylist() for column in batch.columns)):
                if turns is None:
                    turns, loss, counts = sha256(), sha256(), [0, 0, 0]
                for role, said in read_turns(text):
                    turns.update(f"{role}\n{said}\n".encode())
                    counts[0] += 1
                for span in spans:
                    learned = escaping.restore(text[span["start"]:span["end"]])
                    loss.update(learned.encode())
                    counts[1] += len(learned)
                counts[2] += len(text)
                if last:
                    row = (conversation, counts[0], turns.hexdigest(), counts[1], loss.hexdigest(), counts[2])
                    for column, value in zip(found, row):
                        column.append(value)
                    turns = None
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(found, kinds)], schema.names)

    number, text = LongType(), StringType()
    schema = StructType([StructField("conv_id", formatted.schema["conv_id"].dataType), StructField("n_turns", number),
                         StructField("turns_sha256", text), StructField("loss_chars", number),
                         StructField("loss_sha256", text), StructField("formatted_chars", number)])
    kinds = [_arrow_type(formatted), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    formatted = store(formatted, "conversations")
    columns = ["conv_id", "last", "text", "learned"]
    whole = (F.col("part") == 0) & F.col("last")
    in_parts = formatted.where(~whole).repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return formatted.where(whole).select(*columns).mapInArrow(digest, schema).union(
        in_parts.select(*columns).mapInArrow(digest, schema))
