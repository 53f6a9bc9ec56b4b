"""Conversations as training text with marked turns, checked by a grammar round trip.

    <|im_start|>user
    How are you?<|im_end|>
    <|im_start|>assistant
    Fine.<|im_end|>

Turns are first written as they are. A deterministic parser reads the text back; where a recovered turn differs from its
source, because it holds control strings of its own, that turn is escaped, until all are identical. An escaped control string
has one more backslash after its ``<``, so escapes in the source survive as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasonscope.llm.digests import group_digests

#: Longer conversations are written in several parts of about this many characters.
PART = 1 << 20

_CONTROL = re.compile(r"<(\\*)\|(\w+)\|>")
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)
_IN_ROLE = re.compile(r"\\(.)", re.DOTALL)


class Turn(NamedTuple):
    role: str
    text: str


def escaped(text: str) -> str:
    """The text with one more backslash in each control string."""
    return _CONTROL.sub(r"<\\\1|\2|>", text)


def unescaped(text: str) -> str:
    """The text with one backslash less in each escaped control string."""
    return _CONTROL.sub(lambda m: f"<{m[1][1:]}|{m[2]}|>", text)


def rendered(turn: Turn, escape: bool) -> str:
    role, text = turn
    if escape:
        role, text = escaped(role.replace("\\", "\\\\").replace("\n", "\\n")), escaped(text)
    return f"<|im_start|>{role}\n{text}<|im_end|>\n"


def parsed(formatted: str) -> list[tuple[Turn, int, int]] | None:
    """The turns of a formatted text, each with the start and end of its text; None if the text breaks the grammar."""
    turns, at = [], 0
    while at < len(formatted):
        found = _TURN.match(formatted, at)
        if not found or any(not m[1] for part in found.groups() for m in _CONTROL.finditer(part)):
            return None
        role = _IN_ROLE.sub(lambda m: "\n" if m[1] == "n" else m[1], unescaped(found[1]))
        turns.append((Turn(role, unescaped(found[2])), *found.span(2)))
        at = found.end()
    return turns


def formatted_turns(turns: list[Turn]) -> tuple[str, list[tuple[int, int]]]:
    """The text that reads back as exactly these turns, and where in it the texts of the assistant stand."""
    pieces = [rendered(turn, escape=False) for turn in turns]
    while True:
        text = "".join(pieces)
        found = parsed(text)
        if found is not None and [turn for turn, _, _ in found] == turns:
            return text, [(start, end) for turn, start, end in found if turn.role == "assistant"]
        before = pieces
        pieces = [
            piece if [t for t, _, _ in parsed(piece) or []] == [turn] else rendered(turn, escape=True)
            for turn, piece in zip(turns, pieces)
        ]
        if pieces == before:
            raise ValueError("turns that can't be read back")


def format_conversations(turns: DataFrame, part_chars: int = PART) -> DataFrame:
    """``conv_id, part, formatted, loss, whole`` of all conversations in ``turns`` (``conv_id, turn, role, text``).

    ``formatted`` holds the turns by ``turn`` (null first; equals by role, then text), ``loss`` the ``start, end`` (code points)
    of the assistant's texts in it, which are the ones to learn. A null role or text is empty; repeated rows stay. Rows are dealt
    out by ranges, so one conversation may lie in several parts, in the order of ``part``; it never has to fit into one task.
    ``whole`` marks parts that are known to be whole conversations.
    Rows without ``conv_id`` belong to no conversation and are left out. Other columns are ignored; an empty table gives no rows.
    """

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, held, size, done = None, [], 0, []
        whole = False  # The first conversation of a task may have begun in another one, and the last may go on there.
        for batch in batches:
            for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                ended = conv_id != conversation
                if held and (ended or size > part_chars):
                    done.append((conversation, *formatted_turns(held), whole and ended))
                    whole = ended
                    if size > part_chars or len(done) >= 1000:
                        yield rows(done)
                        done = []
                    held, size = [], 0
                conversation = conv_id
                held.append(Turn(role or "", text or ""))
                size += len(held[-1].text)
        if held:
            done.append((conversation, *formatted_turns(held), False))
        yield rows(done)

    def rows(done: list[tuple]) -> pa.RecordBatch:
        spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        return pa.RecordBatch.from_arrays([
            pa.array([row[0] for row in done], pa.int64()), pa.array([row[1] for row in done], pa.string()),
            pa.array([[{"start": s, "end": e} for s, e in row[2]] for row in done], spans),
            pa.array([row[3] for row in done], pa.bool_()),
        ], names=["conv_id", "formatted", "loss", "whole"])

    return turns.where("conv_id is not null").select("conv_id", "turn", "role", "text").repartitionByRange("conv_id", "turn", "role").sortWithinPartitions(
        "conv_id", "turn", "role", "text"
    ).mapInArrow(render, "conv_id long, formatted string, loss array<struct<start:int,end:int>>, whole boolean").select(
        "conv_id", F.monotonically_increasing_id().alias("part"), "formatted", "loss", "whole"
    )


def read_conversations(parts: DataFrame) -> DataFrame:
    """``conv_id, part, turns, learned, formatted_chars``: the turns (``role, text``) of each formatted part, the texts under its
    loss mask, and its length."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("formatted").to_pylist()
            learned = [
                [unescaped(text[span["start"] : span["end"]]) for span in spans]
                for text, spans in zip(texts, batch.column("loss").to_pylist())
            ]
            turns = [[turn._asdict() for turn, _, _ in parsed(text)] for text in texts]
            yield pa.RecordBatch.from_arrays([
                batch.column("conv_id"), batch.column("part"),
                pa.array(turns, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
                pa.array(learned, pa.list_(pa.string())), pa.array(map(len, texts), pa.int64()),
            ], names=["conv_id", "part", "turns", "learned", "formatted_chars"])

    return parts.select("conv_id", "part", "formatted", "loss").mapInArrow(
        read, "conv_id long, part long, turns array<struct<role:string,text:string>>, learned array<string>, formatted_chars long"
    )


def conversation_digests(parts: DataFrame) -> DataFrame:
    """``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars`` of formatted conversations, as read back.

    The digests cover role, line feed, text and line feed of every turn, and all texts to learn; with them, two copies of a
    corpus can be compared without their texts. Only conversations that may lie in several parts are shuffled.
    """

    def read(chosen: DataFrame) -> DataFrame:
        return read_conversations(chosen).select(
            "conv_id", "part", F.size("turns").cast("long").alias("n_turns"), "formatted_chars",
            F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("said"),
            F.array_join("learned", "").alias("learned"),
        ).withColumn("loss_chars", F.length("learned").cast("long"))

    long = read(parts.where("not whole"))
    sums = long.groupBy("conv_id").agg(*[F.sum(c).alias(c) for c in ("n_turns", "loss_chars", "formatted_chars")])
    digests = group_digests(long, ["conv_id"], "part", ["said", "learned"])
    return read(parts.where("whole")).withColumns(
        {"said": F.sha2("said", 256), "learned": F.sha2("learned", 256)}
    ).unionByName(sums.join(digests, "conv_id"), allowMissingColumns=True).select(
        "conv_id", "n_turns", F.col("said").alias("turns_sha256"), "loss_chars", F.col("learned").alias("loss_sha256"),
        "formatted_chars",
    )
