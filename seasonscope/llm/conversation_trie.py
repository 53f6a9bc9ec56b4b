"""What conversations have in common from their start: a trie of turns, built by collapsing whole sequences.

Identical conversations become one weighted sequence first, with a digest of who ends there. Sequences that are proper
prefixes of others are found with an anti-join; the rest are the leaves. Only then are prefixes listed, for each distinct sequence
once, and aggregated with their weights. Turns are compared by 128-bit hashes, so texts are read once and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seasonscope.llm.digests import group_digests
from seasonscope.sources.workspace import scratch_folder

#: SHA-256 of nothing.
_EMPTY = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """``conv_id, depth, a, b, up_a, up_b, bytes, is_last`` for every turn.

    ``a, b`` stand for all turns up to this one: the XOR of their hashes, each mixed with its position. ``up_a, up_b`` stand for
    the turns before it.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    slim = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", role.alias("role"), F.octet_length(text).cast("long").alias("bytes"),
        *[F.xxhash64(F.lit(seed), role, text).alias(name) for seed, name in enumerate("ab")],
    )
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "a", "b")
    placed = slim.withColumn("depth", F.row_number().over(in_order).cast("long")).withColumns(
        {name: F.xxhash64(name, "depth") for name in "ab"}
    )
    by_depth = Window.partitionBy("conv_id").orderBy("depth")
    prefix = {name: F.bit_xor(name).over(by_depth.rowsBetween(Window.unboundedPreceding, 0)) for name in "ab"}
    return placed.select(
        "conv_id", "depth", *[prefix[name].alias(name) for name in "ab"],
        *[prefix[name].bitwiseXOR(F.col(name)).alias(f"up_{name}") for name in "ab"],
        "bytes", F.lead("depth").over(by_depth).isNull().alias("is_last"),
    )


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns in ``turns`` (``conv_id, turn, role, text``), the empty one included.

    Columns: ``conv_id``, the smallest conversation that starts this way; ``depth`` in turns; ``parent_conv_id``, the same of the
    sequence without its last turn; ``n_convs`` that start this way; ``n_children``; ``n_leaves`` below, or the node itself;
    ``saved_tokens``: bytes of turns that need not be computed again below this node if each shared turn is computed once;
    ``ends_sha256``: digest of the conversations that end here, ascending, with commas between.

    Turns are ordered by ``turn``, null first; equals by role, then hash. A null role or text is empty. Rows that repeat are turns of
    their own. ``conversations`` (``conv_id``) may add conversations without turns. Rows without ``conv_id`` are left out. Without any
    conversation there are no rows.
    """
    spark = turns.sparkSession
    folder = scratch_folder(spark, "conversation-trie")

    def kept_at(name: str, table: DataFrame) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    prefixes = kept_at("prefixes", turn_prefixes(turns))
    ends = prefixes.where("is_last").select("conv_id", "depth", "a", "b")
    if conversations is not None:
        silent = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
        ends = ends.union(silent.join(ends, "conv_id", "left_anti").select("conv_id", F.lit(0), F.lit(0), F.lit(0)))
    ends = kept_at("ends", ends)

    sequences = kept_at("sequences", ends.groupBy("a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("weight"), F.max("depth").alias("length")
    ))
    root = sequences.select(
        "conv_id", "weight", *[F.lit(0).cast("long").alias(c) for c in ("depth", "a", "b")],
        *[F.lit(None).cast("long").alias(c) for c in ("up_a", "up_b")], F.lit(0).cast("long").alias("bytes"),
        (F.col("length") == 0).alias("is_last"),
    )
    paths = kept_at("paths", prefixes.join(sequences.select("conv_id", "weight"), "conv_id").unionByName(root))
    leaves = sequences.join(paths.where("not is_last").select("a", "b").distinct(), ["a", "b"], "left_anti").select(
        "conv_id", F.lit(1).alias("is_leaf")
    )
    nodes = kept_at("nodes", paths.join(leaves, "conv_id", "left").groupBy("a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.sum("weight").alias("n_convs"),
        F.count("is_leaf").alias("n_leaves"), *[F.max(c).alias(c) for c in ("up_a", "up_b", "bytes")],
    ))

    # Each node's saving is entered once, on the path of its smallest conversation, and added up from the end of that path.
    saving = nodes.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("bytes")).alias("saving"))
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    saved = paths.join(saving, ["conv_id", "depth"], "left").select(
        "a", "b", F.sum(F.coalesce("saving", F.lit(0))).over(below).alias("saved")
    ).groupBy("a", "b").agg(F.sum("saved").alias("saved_tokens"))
    children = nodes.where("depth > 0").groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    ended = group_digests(ends.withColumn("ends_sha256", F.col("conv_id").cast("string")), ["a", "b"], "conv_id", ["ends_sha256"], ",")
    return nodes.join(saved, ["a", "b"]).join(children, ["a", "b"], "left").join(ended, ["a", "b"], "left").join(
        parents, ["up_a", "up_b"], "left"
    ).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves",
        "saved_tokens", F.coalesce("ends_sha256", F.lit(_EMPTY)).alias("ends_sha256"),
    )
