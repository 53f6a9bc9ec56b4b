"""SHA-256 of long ordered groups, one row after another, so that no group has to fit into memory."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def group_digests(rows: DataFrame, keys: list[str], order: str, texts: list[str], separator: str = "") -> DataFrame:
    """``keys`` (integers) and, for each column in ``texts``, the hex digest of its values in the group, joined in ``order``."""
    between = separator.encode()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, states, done = None, [], []
        for batch in batches:
            for key, *values in zip(
                zip(*(batch.column(k).to_pylist() for k in keys)), *(batch.column(t).to_pylist() for t in texts)
            ):
                if key != current:
                    if current is not None:
                        done.append((*current, *(s.hexdigest() for s in states)))
                    current, states = key, [hashlib.sha256() for _ in texts]
                elif between:
                    for state in states:
                        state.update(between)
                for state, value in zip(states, values):
                    state.update((value or "").encode("utf-8", "surrogatepass"))
            if len(done) >= 10_000:
                yield table(done)
                done = []
        if current is not None:
            done.append((*current, *(s.hexdigest() for s in states)))
        yield table(done)

    def table(done: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*done)) or [()] * (len(keys) + len(texts))
        kinds = [pa.int64()] * len(keys) + [pa.string()] * len(texts)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=[*keys, *texts])

    schema = ", ".join([f"{k} long" for k in keys] + [f"{t} string" for t in texts])
    return rows.select(*keys, order, *texts).repartition(*keys).sortWithinPartitions(*keys, order).mapInArrow(digest, schema)
