"""Connected components of a large graph, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """``id, component`` of every node of ``links`` (``a, b``): the smallest node that it reaches.

    Each step ties a node's neighbours to the smallest of them, so paths shrink until every component is a star around its
    smallest node. Steps are written under ``folder``, which keeps plans short and survives lost executors.
    Links of a node to itself add nothing; without links the result is empty.
    """
    spark = links.sparkSession
    edges, last, step = links.where("a != b").select("a", "b"), None, 0
    while True:
        both = edges.union(edges.select("b", "a")).distinct()
        least = both.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        roots = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(roots, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        small.union(roots).distinct().write.parquet(f"{folder}/{step}")
        edges = spark.read.parquet(f"{folder}/{step}")
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == last or not state[0]:
            break
        last, step = state, step + 1
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)
