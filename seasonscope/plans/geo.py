"""Queries over the geographic reference tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seasonscope.operators import geo
from seasonscope.sources import tables


def region_ancestry(spark: SparkSession, root: str) -> DataFrame:
    return geo.region_ancestry(tables.geo_regions(spark, root))


def unknown_geo_codes(spark: SparkSession, root: str) -> DataFrame:
    return geo.unknown_geo_codes(
        tables.snapshot(spark, root).select("geo"),
        tables.feed(spark, root).select("geo"),
        tables.geo_names(spark, root),
        tables.geo_regions(spark, root),
    )


def region_name_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return geo.region_name_duplicates(tables.geo_regions(spark, root))
