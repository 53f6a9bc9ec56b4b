"""Arrow batches of bounded size: Spark bounds their rows, but not the length of the texts in them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Characters in a batch, unless a single text is longer.
CHARACTERS = 2_000_000


def by_length(batches: Iterator[pa.RecordBatch], column: str = "text", characters: int = CHARACTERS) -> Iterator[pa.RecordBatch]:
    """The same rows in the same order, in batches with about so many bytes of text at most."""
    for batch in batches:
        total = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(total):
            before = total[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(total, before + characters, side="right")))
            yield batch.slice(start, end - start)
            start = end
