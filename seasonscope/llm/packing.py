"""Cost-balanced packing of documents into training sequences.

Attention makes a document of n tokens cost about ``linear * n + quadratic * n * n``. Full-length stretches of a long
document fill sequences of their own. What is left of the documents is pooled; longest first, each goes to the
sequence of lowest cost so far that still has room for it. A pool gets as few sequences as can hold its tokens, so
in the end some documents fit nowhere whole: they are cut where room is left, and hardly any padding remains.

Every task packs the documents it reads: nothing is shuffled, and memory holds one pool.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from seasonscope.llm.tokens import encoder, tokenizer_path

POOLED_PIECES = 4096
END_ID = 0

_PIECES = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
])


@dataclass(frozen=True)
class Costs:
    """Relative cost of a token by itself, and of a pair of tokens that attend to each other."""

    linear: float = 1.0
    quadratic: float = 1.0 / 1024

    def of(self, tokens: int) -> float:
        return self.linear * tokens + self.quadratic * tokens * tokens


def balance(lengths: list[int], capacity: int, costs: Costs = Costs()) -> list[tuple[int, int, int, int, int]]:
    """Place pieces of the given lengths (at most ``capacity``) into sequences.

    Returns ``(piece, start in the piece, length, sequence, offset)``; offsets are gapless from 0.
    """
    n = -(-sum(lengths) // capacity)
    cost, room = np.zeros(n), np.full(n, capacity)
    placed = []
    for piece in sorted(range(len(lengths)), key=lambda k: -lengths[k]):
        start = 0
        while start < lengths[piece]:
            left = lengths[piece] - start
            fits = room >= left
            to = int(np.where(fits, cost, np.inf).argmin()) if fits.any() else int(room.argmax())
            taken = min(left, int(room[to]))
            placed.append((piece, start, taken, to, capacity - int(room[to])))
            cost[to] += costs.of(taken)
            room[to] -= taken
            start += taken
    return placed


def pack_documents(docs: DataFrame, path: str | None = None, capacity: int = 1024, end_id: int = END_ID,
                   costs: Costs = Costs()) -> DataFrame:
    """One row per piece: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit integers; a sequence is the ``ids`` of its pieces,
    joined by ``offset``. ``start`` counts the document's ids before the piece, ``doc_tokens`` all its ids with ``end_id``, which closes each
    document, so a null or empty text gives one piece of one token. Repeated rows are packed each; a null ``doc_id``
    stays null; an empty table gives no rows; other columns are ignored. Sequence ids are unique, not consecutive.
    """
    path = path or tokenizer_path()
    end = np.array([end_id], dtype="<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of, sequence = encoder(path), TaskContext.get().partitionId() << 33
        rows, pool = [], []

        def table(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), _PIECES.types, strict=True)],
                schema=_PIECES,
            )

        def packed(pool: list[tuple]) -> Iterator[tuple]:
            for k, start, length, to, offset in balance([len(p[2]) // 4 for p in pool], capacity, costs):
                doc_id, before, ids, total = pool[k]
                yield doc_id, before + start, length, ids[start * 4 : (start + length) * 4], total, sequence + to, offset

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = of.ids(text) + end
                total = len(ids) // 4
                full = total // capacity * capacity
                for start in range(0, full, capacity):
                    rows.append((doc_id, start, capacity, ids[start * 4 : (start + capacity) * 4], total, sequence, 0))
                    sequence += 1
                    if len(rows) >= POOLED_PIECES:
                        yield table(rows)
                        rows = []
                if full < total:
                    pool.append((doc_id, full, ids[full * 4 :], total))
                if len(pool) >= POOLED_PIECES:
                    rows.extend(packed(pool))
                    sequence, pool = max(r[5] for r in rows) + 1, []
                if len(rows) >= POOLED_PIECES:
                    yield table(rows)
                    rows = []
        rows.extend(packed(pool))
        if rows:
            yield table(rows)

    return docs.select("doc_id", "text").mapInArrow(
        pieces, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )
