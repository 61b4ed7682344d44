"""Conversations as training text that a parser reads back turn by turn.

A turn is written between the marks of its role. The written turn is parsed
again at once; if that doesn't give back the source, because the text holds
something that reads as a mark, the marks in it are escaped.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grist.session import cut_lineage

_MARKS = {"system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")}
_ROLES = {marks: role for role, marks in _MARKS.items()}
_MARK = re.compile(r"<</?SYS>>|\[/?INST\]|</?s>|\[ROLE [^\]\s]*\]|\[/ROLE\]")
#: What follows the first character of a mark, with the backslashes that escape it.
_REST = r"(?=</?SYS>>|/?INST\]|/?s>|ROLE [^\]\s]*\]|/ROLE\])"
_ESCAPABLE = re.compile(rf"([<\[])(\\*){_REST}")
_ESCAPED = re.compile(rf"([<\[])\\(\\*){_REST}")


def _write(role: str, text: str) -> tuple[str, int]:
    begin, end = _MARKS.get(role) or (f"[ROLE {quote(role, safe='')}]", "[/ROLE]")
    return f"{begin} {text} {end}\n", len(begin) + 1


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns (role, text) of formatted text; ValueError if it doesn't follow the grammar."""
    turns, at = [], 0
    while at < len(formatted):
        begin = _MARK.match(formatted, at)
        end = begin and _MARK.search(formatted, begin.end())
        if not end or formatted[end.end() : end.end() + 1] != "\n" or end.start() < begin.end() + 2:
            raise ValueError(f"no turn at character {at}")
        if begin[0].startswith("[ROLE ") and end[0] == "[/ROLE]":
            role = unquote(begin[0][6:-1])
        elif (begin[0], end[0]) in _ROLES:
            role = _ROLES[begin[0], end[0]]
        else:
            raise ValueError(f"{begin[0]} is followed by {end[0]}")
        turns.append((role, _ESCAPED.sub(r"\1\2", formatted[begin.end() + 1 : end.start() - 1])))
        at = end.end() + 1
    return turns


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """A turn's formatted text, and where its content begins and ends in it."""
    for content in (text, _ESCAPABLE.sub(r"\1\\\2", text)):
        formatted, begin = _write(role, content)
        try:
            if parse(formatted) == [(role, text)]:
                return formatted, begin, begin + len(content)
        except ValueError:
            continue
    raise ValueError(f"a turn of role {role!r} can't be written so that it reads back")


_FORMATTED = pa.schema(
    [("conv_id", pa.int64()), ("turn", pa.int64()), ("formatted", pa.string()), ("loss_begin", pa.int64()), ("loss_end", pa.int64())]
)
_READ = pa.schema(
    [("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("loss", pa.string()), ("chars", pa.int64())]
)
_DIGESTS = pa.schema(
    [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
     ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]
)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format all turns: ``conv_id``, ``turn``, ``formatted``, ``loss_begin``, ``loss_end``.

    Every turn is formatted by itself, where its row lies, so a conversation of
    any length is never gathered. Its text is its rows' ``formatted`` joined in
    order of ``turn``, null first. The loss span, in characters of the row,
    covers what an assistant says and is null for other roles. A null text or
    role is empty. Every row gives one turn, repeated rows too.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for conv_id, turn, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                formatted, begin, end = format_turn(role, text)
                out.append((conv_id, turn, formatted, *((begin, end) if role == "assistant" else (None, None))))
            yield _batch(out, _FORMATTED)

    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")],
    )
    return rows.mapInArrow(run, "conv_id long, turn long, formatted string, loss_begin long, loss_end long")


def read_turns(formatted: DataFrame) -> DataFrame:
    """Parse formatted conversations: ``conv_id``, ``turn``, ``role``, ``text``, ``loss``, ``chars``.

    ``loss`` is the text under the row's loss span, null without one, and
    ``chars`` the length of the formatted row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for conv_id, turn, text, begin, end in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                [(role, said)] = parse(text)
                loss = None if begin is None else _ESCAPED.sub(r"\1\2", text[begin:end])
                out.append((conv_id, turn, role, said, loss, len(text)))
            yield _batch(out, _READ)

    columns = formatted.select("conv_id", "turn", "formatted", "loss_begin", "loss_end")
    return columns.mapInArrow(run, "conv_id long, turn long, role string, text string, loss string, chars long")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Digest the turns of formatted conversations, and all text under their loss spans.

    Turns of equal number follow each other by role and text; a null
    conversation id is one conversation. Only the digests, which depend on the
    order, take a conversation's turns one after the other; they are streamed.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = (), None

        def row() -> tuple:
            n, turns, loss_chars, loss, chars = state
            return *current, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars

        for batch in batches:
            out = []
            columns = (batch.column(c).to_pylist() for c in ("conv_id", "role", "text", "loss", "chars"))
            for conv_id, role, text, loss, chars in zip(*columns, strict=True):
                if current != (conv_id,):
                    if current:
                        out.append(row())
                    current, state = (conv_id,), [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                if loss is not None:
                    state[2] += len(loss)
                    state[3].update(loss.encode())
                state[4] += chars
            yield _batch(out, _DIGESTS)
        if current:
            yield _batch([row()], _DIGESTS)

    in_order = read_turns(formatted).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return in_order.mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )


def formatted_conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, store the result, and digest what is read back from it."""
    return conversation_digests(cut_lineage(format_conversations(turns)))
