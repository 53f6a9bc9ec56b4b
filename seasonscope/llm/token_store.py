"""A binary store of token ids: fixed-size blocks, transposed into bit or byte planes, each compressed.

The store is a folder of Parquet files, so Spark's commit protocol keeps it whole when executors are lost and
any storage that Spark reaches can hold it. A row is a segment: the ids of consecutive documents, cut into blocks
of a fixed number of ids. Transposing a block puts bytes (or bits) of equal weight side by side; high planes are
nearly constant and shrink to almost nothing. ``plane_ends`` is the chunk index: where each plane ends in ``data``.

Columns: ``shard`` (rises with doc_id), ``segment``, ``first`` (ids of the shard before the segment), ``n_ids``,
``doc_ids``, ``lengths`` (ids of each document), ``plane_ends``, ``data``.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seasonscope.llm.tokens import encoder, tokenizer_path

BLOCK_IDS = 65_536
#: A segment ends with the document that brings it to this many ids.
SEGMENT_IDS = 1 << 18
END_ID = 2

_SEGMENT = pa.schema([
    ("shard", pa.int32()), ("segment", pa.int32()), ("first", pa.int64()), ("n_ids", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
    ("plane_ends", pa.list_(pa.int64())), ("data", pa.binary()),
])
_SEGMENT_SQL = (
    "shard int, segment int, first long, n_ids long, doc_ids array<long>, lengths array<long>, "
    "plane_ends array<long>, data binary"
)


def planes(ids: np.ndarray, bits: bool) -> list[bytes]:
    """The 4 byte planes or 32 bit planes of a block of unsigned 32-bit ids, lowest weight first."""
    by_weight = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if not bits:
        return [plane.tobytes() for plane in by_weight.T]
    return [plane.tobytes() for plane in np.packbits(np.unpackbits(by_weight, axis=1, bitorder="little").T, axis=1)]


def ids_of(block: list[bytes], n: int) -> np.ndarray:
    """The ids whose planes are given; the inverse of ``planes``."""
    rows = np.frombuffer(b"".join(block), dtype=np.uint8).reshape(len(block), -1)
    if len(block) == 32:
        rows = np.packbits(np.unpackbits(rows, axis=1, count=n), axis=0, bitorder="little")
    return np.ascontiguousarray(rows.T).view("<u4").ravel()


def pack(ids: np.ndarray, bits: bool = False) -> tuple[list[int], bytes]:
    """Compressed planes of all blocks, one after the other, and where each plane ends."""
    compress = zstandard.ZstdCompressor(level=3).compress
    parts = [compress(p) for at in range(0, len(ids), BLOCK_IDS) for p in planes(ids[at : at + BLOCK_IDS], bits)]
    return np.cumsum([len(p) for p in parts], dtype=np.int64).tolist(), b"".join(parts)


def unpack(data: bytes, plane_ends: list[int], n: int, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids ``first`` to ``last`` (excluded) of a segment of ``n`` ids; decodes only the blocks they lie in."""
    last = n if last is None else min(last, n)
    if first >= last:
        return np.empty(0, dtype="<u4")
    blocks = -(-n // BLOCK_IDS)
    each, starts, found = len(plane_ends) // blocks, [0, *plane_ends], []
    decompress = zstandard.ZstdDecompressor().decompress
    for b in range(first // BLOCK_IDS, -(-last // BLOCK_IDS)):
        block = [decompress(data[starts[k] : starts[k + 1]]) for k in range(b * each, (b + 1) * each)]
        found.append(ids_of(block, min(BLOCK_IDS, n - b * BLOCK_IDS)))
    skip = first // BLOCK_IDS * BLOCK_IDS
    return np.concatenate(found)[first - skip : last - skip]


def write_token_store(docs: DataFrame, folder: str, path: str | None = None, end_id: int = END_ID,
                      bits: bool = False) -> None:
    """Encode the texts of ``docs`` (``doc_id, text``) and write them in ascending ``doc_id`` order.

    ``end_id`` closes each document, so a null or empty text takes one id. Null ids come first; rows that share a
    ``doc_id`` are ordered by text. An empty table gives a store without segments. Other columns are ignored.
    """
    path = path or tokenizer_path()
    end = np.array([end_id], dtype="<u4").tobytes()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of, shard, segment, first = encoder(path), TaskContext.get().partitionId(), 0, 0
        doc_ids, parts, size = [], [], 0

        def closed() -> pa.RecordBatch:
            ends, data = pack(np.frombuffer(b"".join(parts), dtype="<u4"), bits)
            row = (shard, segment, first, size, doc_ids, [len(p) // 4 for p in parts], ends, data)
            return pa.RecordBatch.from_pylist([dict(zip(_SEGMENT.names, row, strict=True))], schema=_SEGMENT)

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                doc_ids.append(doc_id)
                parts.append(of.ids(text) + end)
                size += len(parts[-1]) // 4
                if size >= SEGMENT_IDS:
                    yield closed()
                    segment, first = segment + 1, first + size
                    doc_ids, parts, size = [], [], 0
        if doc_ids:
            yield closed()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(segments, _SEGMENT_SQL).write.option("compression", "none").parquet(folder)


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored document ``doc_id, start, n_tokens, ids_crc32``, decoded from the files.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the CRC-32 of its little-endian ids.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                data = unpack(row["data"], row["plane_ends"], row["n_ids"]).tobytes()
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                crc = [zlib.crc32(data[a * 4 : b * 4]) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_pydict({
                    "shard": pa.array([row["shard"]] * len(crc), pa.int32()),
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "inside": pa.array(starts + row["first"], pa.int64()),
                    "n_tokens": pa.array(row["lengths"], pa.int64()),
                    "ids_crc32": pa.array(crc, pa.int64()),
                })

    stored = spark.read.schema(_SEGMENT_SQL).parquet(folder)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one small row per shard
    shards = stored.groupBy("shard").agg(F.sum("n_ids").alias("size")).select(
        "shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before")
    )
    return (
        stored.mapInArrow(documents, "shard int, doc_id long, inside long, n_tokens long, ids_crc32 long")
        .join(shards, "shard")
        .select("doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")
    )
