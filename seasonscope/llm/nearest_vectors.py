"""Approximate nearest neighbours by cosine: multi-index hashing of learned binary codes.

A rotation learned on a bounded sample turns vectors into binary codes whose Hamming distance follows the angle. Codes
are split into 8-bit substrings, each with an index of its own. If two codes differ in at most r bits, they differ in at
most r / 16 bits in one of 16 substrings, so probing the close values of every substring finds every code within the
radius; those are ranked by the cosine of the original vectors. The radius is taken from the sample so that it holds the
wanted share of true neighbours. A query with too few codes in reach is searched again without a radius.

Rows are indexed in blocks, queries travel in blocks too, and each pair of blocks returns only its best candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seasonscope.sources.workspace import scratch_folder

BITS = 128
SUBSTRINGS = BITS // 8
BLOCK_ROWS = 4096
#: Query blocks are copied to each group of index blocks; groups are searched independently. There are at least so many
#: groups, and in a large index one for so many blocks.
LEAST_GROUPS, BLOCKS_A_GROUP = 64, 16
SAMPLE_ROWS = 8192


@lru_cache(maxsize=16)
def close_values(radius: int) -> list[np.ndarray]:
    """For each 8-bit value, all values that differ in at most ``radius`` bits."""
    values = np.arange(256, dtype=np.uint8)
    return [np.flatnonzero(np.bitwise_count(values ^ v) <= radius) for v in values]


def learned_projection(sample: np.ndarray, bits: int = BITS, passes: int = 20) -> np.ndarray:
    """Directions whose signs are the code: principal directions, rotated to bring vectors close to their codes.

    Vectors with fewer dimensions than bits get several rotations, each learned from another start.
    """
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    principal = np.linalg.svd(unit.T @ unit)[0][:, :bits]
    reduced, random, parts = unit @ principal, np.random.default_rng(3), []
    while sum(p.shape[1] for p in parts) < bits:
        rotation = np.linalg.qr(random.normal(size=(principal.shape[1],) * 2))[0]
        for _ in range(passes):
            left, _, right = np.linalg.svd(np.where(reduced @ rotation >= 0, 1.0, -1.0).T @ reduced)
            rotation = (left @ right).T
        parts.append(principal @ rotation)
    return np.concatenate(parts, axis=1)[:, :bits]


def codes(vectors: np.ndarray, projection: np.ndarray) -> np.ndarray:
    return np.packbits(vectors @ projection >= 0, axis=1)


def distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count(left.view(np.uint64) ^ right.view(np.uint64)).sum(axis=-1, dtype=np.int64)


def cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    norm = lambda v: np.sqrt((v * v).sum(axis=1))
    return (left * right).sum(axis=1) / (norm(left) * norm(right))


def safe_radius(sample: np.ndarray, projection: np.ndarray, k: int, share: float) -> int:
    """The radius that holds ``share`` of the ``k`` true neighbours of sampled vectors among the sample."""
    if len(sample) <= 4 * k:
        return BITS
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    own = codes(sample, projection)
    queries = np.arange(0, len(sample), max(1, len(sample) // 256))
    near = unit[queries] @ unit.T
    near[np.arange(len(queries)), queries] = -2
    best = np.argpartition(-near, k, axis=1)[:, :k]
    return int(np.quantile(distances(own[queries][:, None], own[best]), share))


def within_radius(queries: np.ndarray, rows: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of query and row whose codes differ in at most ``radius`` bits, found through the substring indexes."""
    found = np.zeros((len(queries), len(rows)), dtype=bool)
    close = close_values(min(8, radius // SUBSTRINGS))
    for s in range(SUBSTRINGS):
        order = np.argsort(rows[:, s], kind="stable")
        ends = np.searchsorted(rows[order, s], np.arange(257))
        for value in np.unique(queries[:, s]):
            probed = np.concatenate([order[ends[c] : ends[c + 1]] for c in close[value]])
            found[np.ix_(queries[:, s] == value, probed)] = True
    q, r = np.nonzero(found)
    near = distances(queries[q], rows[r]) <= radius
    return q[near], r[near]


def usable(vector: Column) -> Column:
    """Not null, not all zero, and without null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def search_groups(blocks: int) -> int:
    """Groups of index blocks that are searched independently: in proportion to a large index."""
    return max(LEAST_GROUPS, blocks // BLOCKS_A_GROUP)


def in_blocks(vectors: DataFrame) -> DataFrame:
    """Rows ``id, dimensions, vector`` gathered, as they lie, into ``dimensions, number, ids, vectors``.

    Numbers are spread evenly over the remainders of any divisor, so that they can be dealt into groups.
    """

    def gather(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId()
        for frame in frames:
            for dimensions, alike in frame.groupby("dimensions"):
                for at in range(0, len(alike), BLOCK_ROWS):
                    part, number = alike.iloc[at : at + BLOCK_ROWS], number + 7919
                    yield pd.DataFrame({
                        "dimensions": [dimensions], "number": [number],
                        "ids": [part["id"].to_numpy(np.int64).tobytes()],
                        "vectors": [np.stack(part["vector"]).astype(np.float64).tobytes()],
                    })

    return vectors.mapInPandas(gather, "dimensions int, number long, ids binary, vectors binary")


def sampled_vectors(index: DataFrame, folder: str) -> pd.Series:
    """``SAMPLE_ROWS`` vectors by the hash of their id. They are chosen by tasks, so the driver gets no more than those."""
    index.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("vector").write.parquet(folder)
    return index.sparkSession.read.parquet(folder).toPandas()["vector"]


def block_pairs(blocks: DataFrame, asked: DataFrame, groups: int) -> DataFrame:
    """Every block of the index with every block of queries.

    Query blocks are copied to all groups. Size estimates ignore that, and compressed blocks look small, so neither side
    may be broadcast.
    """
    copies = asked.select(
        "dimensions", F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("group"),
    )
    return blocks.join(copies.hint("merge"), ["dimensions", "group"])


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, share: float = 0.97) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest rows of ``vectors`` for each of ``queries``.

    Both have ``vec_id, embedding``. ``score`` is the cosine in double precision; equal scores go to the smaller
    ``vec_id``. A query's own ``vec_id`` is no candidate. Rows without ``vec_id``, and vectors that are null, zero or hold
    null or non-finite components, take no part; vectors are compared only with those of as many dimensions.
    A repeated query counts once, with its smallest vector; repeated candidates count each. Fewer candidates than
    ``k`` are all returned; empty tables give no rows; other columns are ignored.
    """
    spark = vectors.sparkSession
    folder = scratch_folder(spark, "nearest-vectors")
    clean = lambda table: table.select(
        F.col("vec_id").alias("id"), F.size("embedding").alias("dimensions"),
        F.col("embedding").cast("array<double>").alias("vector"),
    ).where(F.col("id").isNotNull() & usable(F.col("vector")))
    index = clean(vectors)
    sample = sampled_vectors(index, f"{folder}/sample")
    learned = {}
    for dimensions in {len(v) for v in sample}:
        rows = np.stack([v for v in sample if len(v) == dimensions]).astype(np.float64)
        projection = learned_projection(rows)
        learned[dimensions] = projection, safe_radius(rows, projection, k, share)

    def search(radius_for_all: int | None):
        def best(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                for row in frame.itertuples():
                    asked, ids = np.frombuffer(row.query_ids, np.int64), np.frombuffer(row.ids, np.int64)
                    left = np.frombuffer(row.query_vectors).reshape(len(asked), -1)
                    right = np.frombuffer(row.vectors).reshape(len(ids), -1)
                    projection, radius = learned.get(row.dimensions, (np.ones((row.dimensions, BITS)), BITS))
                    q, r = within_radius(
                        codes(left, projection), codes(right, projection), radius_for_all or radius
                    )
                    other = asked[q] != ids[r]
                    q, r = q[other], r[other]
                    score = np.concatenate([
                        cosines(left[q[at : at + 65_536]], right[r[at : at + 65_536]])
                        for at in range(0, len(q) or 1, 65_536)
                    ])
                    order = np.lexsort((ids[r], -score, q))
                    q, r, score = q[order], r[order], score[order]
                    top = np.arange(len(q)) - np.searchsorted(q, q) < k
                    yield pd.DataFrame({"query_id": asked[q[top]], "vec_id": ids[r[top]], "score": score[top]})

        return best

    in_blocks(index).write.parquet(f"{folder}/index")
    blocks = spark.read.parquet(f"{folder}/index")
    groups = search_groups(blocks.count())
    blocks = blocks.withColumn("group", F.col("number") % groups)

    def ranked(asked: DataFrame, name: str, radius: int | None) -> DataFrame:
        found = block_pairs(blocks, in_blocks(asked), groups).mapInPandas(
            search(radius), "query_id long, vec_id long, score double"
        )
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
            "query_id", "rank", "vec_id", "score"
        ).write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    asked = clean(queries).groupBy("id").agg(F.min(F.struct("vector", "dimensions")).alias("v")).select(
        "id", "v.dimensions", "v.vector"
    )
    first = ranked(asked, "near", None)
    complete = first.where(F.col("rank") == k).select(F.col("query_id").alias("id"))
    rest = ranked(asked.join(complete, "id", "left_anti"), "rest", BITS)
    return first.join(complete.withColumnRenamed("id", "query_id"), "query_id", "left_semi").union(rest)
