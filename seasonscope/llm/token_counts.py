"""Exact token counts of whole documents, however long, by overlap resynchronisation.

A huge document is encoded in overlapping chunks with character offsets. Two neighbours are spliced at a
boundary that both have and that is proven stable: a lone space between other characters, where a new token
begins whatever stands before it. A chunk goes on until there is one near its end, so text without lone spaces is encoded in
one piece, once. If tokens don't start at the space, the overlap is widened until they do, in the end over the whole earlier
chunk. Memory stays in proportion to a chunk; shorter documents are encoded in one piece.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from seasonscope.llm.tokens import LONE_SPACE, encoder, tokenizer_path

CHUNK = 32_768
OVERLAP = 512


def last_common_boundary(text: str, left: np.ndarray, right: np.ndarray, begin: int, end: int) -> int | None:
    """The last stable boundary strictly inside [begin, end) where a token starts in both encodings."""
    both = np.intersect1d(left, right)
    for at in both[(both > begin) & (both < end - 1)][::-1].tolist():
        if text[at] == " " and not text[at - 1].isspace() and not text[at + 1].isspace():
            return at
    return None


def chunk_end(text: str, end: int, overlap: int) -> int:
    """``end``, moved on if there is no lone space shortly before it, so that the chunk can be spliced to the next one."""
    space = LONE_SPACE.search(text, max(0, end - overlap))
    return min(len(text), max(end, space.start() + 2)) if space else len(text)


def count_spliced(text: str, starts: Callable[[str], np.ndarray], chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Number of tokens of ``text``, where ``starts`` gives the start offsets of the tokens of a string."""
    counted, begin, end = 0, 0, chunk_end(text, chunk, overlap)
    left = starts(text[:end])
    while end < len(text):
        stop, width, cut = chunk_end(text, end + chunk, overlap), overlap, None
        while cut is None:
            at = max(begin, end - width)
            right = starts(text[at:stop]) + at
            cut = last_common_boundary(text, left, right, at, end)
            if at == begin:
                break
            width *= 2
        if cut is None:  # the last widening encoded the whole earlier chunk together with the next
            left, end = right, stop
            continue
        counted += int(np.searchsorted(left, cut))
        begin, left, end = cut, right[np.searchsorted(right, cut):], stop
    return counted + len(left)


def token_counts(docs: DataFrame, path: str | None = None, limit: int = 1024, chunk: int = CHUNK,
                 overlap: int = OVERLAP) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every row of ``docs`` (``doc_id, text``).

    ``path`` names a file of the ``tokenizers`` library. A null or empty text has 0 bytes and 0 tokens; repeated
    rows give repeated results; a null ``doc_id`` stays null; other columns are ignored.
    """
    path = path or tokenizer_path()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = encoder(path)
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            tokens = [
                len(of.ids(t)) // 4 if len(t) <= chunk else count_spliced(t, of.starts, chunk, overlap) for t in texts
            ]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").cast(pa.int64()),
                    pa.array([len(t.encode()) for t in texts], pa.int64()),
                    pa.array(tokens, pa.int64()),
                    pa.array([n > limit for n in tokens], pa.bool_()),
                ],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean"
    )
