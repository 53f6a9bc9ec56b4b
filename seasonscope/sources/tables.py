"""Access to a folder of Parquet tables named ``<table>.parquet``, and the small reference tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from seasonscope.sources.feed import read_feed, read_releases
from seasonscope.sources.wide import read_wide_parquet


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of the folder, as stored."""
    return spark.read.parquet(table_path(root, name))


def snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The wide weekly snapshot ``deaths_wide``."""
    return read_wide_parquet(spark, table_path(root, "deaths_wide"))


def feed(spark: SparkSession, root: str) -> DataFrame:
    """The observation feed ``death_observations``, with its explicit schema."""
    return read_feed(spark, table_path(root, "death_observations"))


def releases(spark: SparkSession, root: str) -> DataFrame:
    """The release catalogue ``data_releases``."""
    return read_releases(spark, table_path(root, "data_releases"))


def geo_names(spark: SparkSession, root: str) -> DataFrame:
    """Code-to-name lookup of countries and aggregates."""
    return table(spark, root, "geo_names")


def geo_regions(spark: SparkSession, root: str) -> DataFrame:
    """Sub-national units with their country, level and parent."""
    return table(spark, root, "geo_regions")


def geo_population(spark: SparkSession, root: str) -> DataFrame:
    """Annual population by geo, sex and year."""
    return table(spark, root, "geo_population")
