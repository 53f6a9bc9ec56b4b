"""Geographic reference data: countries of geo codes, region hierarchies, unknown codes and name clashes.

Lookups against the reference tables are plain equi-joins. Spark broadcasts a reference table when its
estimated size is under the broadcast threshold (and adaptive execution does the same with measured sizes),
and falls back to a shuffle join otherwise, so no size assumption is hard-coded.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from seasonscope.sources.workspace import ensure_checkpoint_dir


def resolve_country(df: DataFrame, names: DataFrame, regions: DataFrame, geo: str = "geo") -> DataFrame:
    """Add ``country``: the code itself when it is a named country or aggregate, else the region's country,
    else the code's first two characters."""
    named = names.select(F.col("geo").alias("_named_geo"))
    regional = regions.select(F.col("geo").alias("_region_geo"), F.col("country").alias("_region_country"))
    joined = df.join(named, df[geo] == named["_named_geo"], "left").join(
        regional, df[geo] == regional["_region_geo"], "left"
    )
    country = (
        F.when(F.col("_named_geo").isNotNull(), F.col(geo))
        .when(F.col("_region_country").isNotNull(), F.col("_region_country"))
        .otherwise(F.substring(F.col(geo), 1, 2))
    )
    return joined.withColumn("country", country).drop("_named_geo", "_region_geo", "_region_country")


def geo_attributes(names: DataFrame, regions: DataFrame) -> DataFrame:
    """``(geo, country, level)`` for countries (level 0, kind ``country``) and regions (their own level)."""
    countries = names.where(F.col("kind") == F.lit("country")).select(
        "geo", F.col("geo").alias("country"), F.lit(0).alias("level")
    )
    subnational = regions.select("geo", "country", F.col("level").cast("int").alias("level"))
    # A code in both tables keeps its country row.
    return countries.unionByName(subnational.join(countries.select("geo"), "geo", "left_anti"))


def trim_white(col: Column) -> Column:
    """Remove leading and trailing white space (any Unicode white space)."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+\z", "")


def unknown_geo_codes(snapshot_geo: DataFrame, feed_geo: DataFrame, names: DataFrame, regions: DataFrame) -> DataFrame:
    """Trimmed geo codes of the snapshot or feed that neither reference table knows, with where and how often."""
    snap = snapshot_geo.select(trim_white(F.col("geo")).alias("geo")).groupBy("geo").agg(
        F.count(F.lit(1)).alias("_snap_rows")
    )
    fed = feed_geo.select(trim_white(F.col("geo")).alias("geo")).groupBy("geo").agg(
        F.count(F.lit(1)).alias("_feed_rows")
    )
    known = names.select("geo").unionByName(regions.select("geo"))
    codes = snap.join(fed, "geo", "full").join(known, "geo", "left_anti")
    return codes.select(
        "geo",
        F.col("_snap_rows").isNotNull().alias("in_snapshot"),
        F.col("_feed_rows").isNotNull().alias("in_feed"),
        (F.coalesce(F.col("_snap_rows"), F.lit(0)) + F.coalesce(F.col("_feed_rows"), F.lit(0))).alias("rows"),
    )


def region_ancestry(regions: DataFrame, checkpoint_every: int = 4) -> DataFrame:
    """Follow every region's parent links to the end: ``geo, root, depth, path, status``.

    A chain stops when the parent is NULL (root NULL), when the parent is not a region (root = that code), or
    when it reaches a region already visited (a cycle: root NULL). Each round advances every unfinished chain
    by one link with a join against the parent table, so the number of rounds is the longest chain, and the
    lineage is cut with a checkpoint every few rounds.
    """
    links = regions.select(F.col("geo").alias("_at"), F.col("parent").alias("_next"))
    state = regions.select(
        "geo",
        F.col("country").alias("_country"),
        F.col("parent").alias("_cur"),
        F.array("geo").alias("_seen"),
        F.array().cast("array<string>").alias("path"),
        F.lit(None).cast("string").alias("root"),
        F.lit(None).cast("string").alias("status"),
    )
    finished = None
    rounds = 0
    while True:
        # Resolve the current code of every open chain.
        step = state.join(links, state["_cur"] == links["_at"], "left")
        path = F.when(F.col("_cur").isNotNull(), F.concat("path", F.array("_cur"))).otherwise(F.col("path"))
        status = (
            F.when(F.col("_cur").isNull(), F.lit("end-null"))
            .when(F.array_contains("_seen", F.col("_cur")), F.lit("cycle"))
            .when(F.col("_at").isNull(), F.lit("end-code"))
        )
        step = step.select(
            "geo",
            "_country",
            F.col("_cur"),
            F.col("_next"),
            F.concat("_seen", F.array("_cur")).alias("_seen"),
            path.alias("path"),
            status.alias("_status"),
        )
        done = step.where(F.col("_status").isNotNull()).select(
            "geo",
            "_country",
            "path",
            F.when(F.col("_status") == F.lit("end-code"), F.col("_cur")).alias("root"),
            F.col("_status"),
        )
        finished = done if finished is None else finished.unionByName(done)
        state = step.where(F.col("_status").isNull()).select(
            "geo",
            "_country",
            F.col("_next").alias("_cur"),
            "_seen",
            "path",
            F.lit(None).cast("string").alias("root"),
            F.lit(None).cast("string").alias("status"),
        )
        rounds += 1
        if rounds % checkpoint_every == 0:
            ensure_checkpoint_dir(regions.sparkSession)
            state = state.checkpoint(eager=True)
            finished = finished.checkpoint(eager=True)
        if state.isEmpty():
            break
    return finished.select(
        "geo",
        "root",
        F.size("path").cast("int").alias("depth"),
        F.array_join("path", "/").alias("path"),
        F.when(F.col("_status") == F.lit("cycle"), F.lit("cycle"))
        .when(F.col("root").eqNullSafe(F.col("_country")) & F.col("root").isNotNull(), F.lit("ok"))
        .otherwise(F.lit("orphan"))
        .alias("status"),
    )


def normalized_name(name: Column) -> Column:
    """Unicode NFC, white space trimmed and collapsed to single spaces, lower case.

    Spark has no built-in Unicode normalization, so this one step runs as an Arrow-batched pandas UDF. The
    function is created here, so it travels to the Python workers by value and needs no installed package.
    """

    def normalize(names: pd.Series) -> pd.Series:
        return names.map(
            lambda text: None if text is None else " ".join(unicodedata.normalize("NFC", text).split()).lower()
        )

    return pandas_udf(normalize, "string")(name)


def region_name_duplicates(regions: DataFrame) -> DataFrame:
    """Regions of one country whose normalized names coincide, with their sorted codes."""
    keyed = regions.select("country", "geo", normalized_name(F.col("name")).alias("name_key"))
    return (
        keyed.groupBy("country", "name_key")
        .agg(F.count(F.lit(1)).alias("regions"), F.array_join(F.array_sort(F.collect_list("geo")), ",").alias("geos"))
        .where(F.col("regions") >= F.lit(2))
    )
