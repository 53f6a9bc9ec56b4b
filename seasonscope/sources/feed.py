"""The observation feed: one row per published value of a series-week, carrying its release and time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEED_SCHEMA = T.StructType(
    [
        T.StructField("release_id", T.LongType()),
        T.StructField("last_update", T.TimestampType()),
        T.StructField("freq", T.StringType()),
        T.StructField("sex", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("geo", T.StringType()),
        T.StructField("time_period", T.StringType()),
        T.StructField("obs_value", T.DoubleType()),
        T.StructField("obs_flag", T.StringType()),
    ]
)

FEED_COLUMNS = tuple(f.name for f in FEED_SCHEMA.fields)

RELEASES_SCHEMA = T.StructType(
    [
        T.StructField("release_id", T.LongType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("declared_rows", T.LongType()),
        T.StructField("notes", T.StringType()),
    ]
)


def conform(df: DataFrame, schema: T.StructType, what: str) -> DataFrame:
    """Select ``schema``'s columns in order with its types; raise when a column is missing."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required column(s): {', '.join(missing)}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read the feed with its explicit schema, failing when a column is missing."""
    return conform(spark.read.parquet(path), FEED_SCHEMA, "feed")


def read_releases(spark: SparkSession, path: str) -> DataFrame:
    """Read the release catalogue with its explicit schema."""
    return conform(spark.read.parquet(path), RELEASES_SCHEMA, "release catalogue")
