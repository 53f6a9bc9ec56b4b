"""Queries and jobs over the observation feed."""

from __future__ import annotations

import datetime as _dt
import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonscope.functions.weeks import label_iso_monday
from seasonscope.operators import feed as ops
from seasonscope.operators.history import nowcast
from seasonscope.operators.geo import resolve_country
from seasonscope.operators.seasonality import RANKING_COLUMNS, monthly_means, ranking_order, seasonality_table
from seasonscope.operators.wide import to_wide_snapshot
from seasonscope.sources import tables
from seasonscope.sources.feed import FEED_COLUMNS, read_feed
from seasonscope.sources.sinks import write_csv, write_parquet
from seasonscope.sources.workspace import scratch_folder

# Default moment of the vintage query: 2021-01-01 00:00:00 UTC, in epoch seconds.
DEFAULT_AS_OF = _dt.datetime(2021, 1, 1, tzinfo=_dt.timezone.utc)


def valid_feed(spark: SparkSession, root: str) -> DataFrame:
    return ops.valid_rows(tables.feed(spark, root))


def current_values(spark: SparkSession, root: str) -> DataFrame:
    return ops.latest_values(valid_feed(spark, root), with_versions=False)


def ingest_feed(spark: SparkSession, feed_path: str, clean_dir: str, quarantine_dir: str) -> DataFrame:
    """Validate the feed: write valid rows (sex upper-cased) partitioned by ISO year, and invalid rows with
    their reason to a quarantine; both outputs are replaced on a rerun. Returns the quarantine as written."""
    feed = read_feed(spark, feed_path)
    clean = ops.valid_rows(feed).withColumn("iso_year", F.substring("time_period", 1, 4).cast("int"))
    write_parquet(clean, clean_dir, partition_by=("iso_year",))
    write_parquet(ops.invalid_rows(feed), quarantine_dir)
    return spark.read.parquet(quarantine_dir).select(*FEED_COLUMNS, "reason")


def feed_ingest_validate(spark: SparkSession, root: str) -> DataFrame:
    out = scratch_folder(spark, "feed-ingest")
    return ingest_feed(
        spark, tables.table_path(root, "death_observations"), os.path.join(out, "clean"), os.path.join(out, "quarantine")
    )


def feed_exact_dedup(spark: SparkSession, root: str) -> DataFrame:
    return ops.exact_copies(tables.feed(spark, root))


def feed_latest_values(spark: SparkSession, root: str) -> DataFrame:
    return ops.latest_values(valid_feed(spark, root))


def feed_as_of_vintage(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Values as they were known at ``as_of``, to the microsecond; a datetime without time zone is UTC."""
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=_dt.timezone.utc)
    micros = (as_of - _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)) // _dt.timedelta(microseconds=1)
    return ops.values_as_of(valid_feed(spark, root), F.timestamp_micros(F.lit(micros)))


def release_row_check(spark: SparkSession, root: str) -> DataFrame:
    return ops.release_row_check(tables.feed(spark, root), tables.releases(spark, root))


def malformed_week_labels(spark: SparkSession, root: str) -> DataFrame:
    return ops.malformed_week_labels(tables.feed(spark, root))


def revision_history(spark: SparkSession, root: str) -> DataFrame:
    return ops.revision_history(valid_feed(spark, root))


def late_revisions(spark: SparkSession, root: str) -> DataFrame:
    return ops.late_revisions(valid_feed(spark, root))


def release_publication_delay(spark: SparkSession, root: str) -> DataFrame:
    """Weeks between a value's ISO week and its first publication, per release, to monitor reporting speed."""
    return ops.publication_delays(valid_feed(spark, root), tables.releases(spark, root))


def nowcast_recent_weeks(spark: SparkSession, root: str) -> DataFrame:
    """Expected final totals of weeks that are still incomplete, from how earlier weeks filled up."""
    return nowcast(valid_feed(spark, root))


def revision_by_lag(spark: SparkSession, root: str) -> DataFrame:
    return ops.revision_by_lag(valid_feed(spark, root))


def provisional_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of current values still provisional, estimated or missing, per country and year."""
    current = resolve_country(
        current_values(spark, root), tables.geo_names(spark, root), tables.geo_regions(spark, root)
    )
    agg = current.groupBy("country", F.substring("time_period", 1, 4).cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("total"),
        F.count(F.when(F.col("flag") == F.lit("p"), F.lit(1))).alias("provisional"),
        F.count(F.when(F.col("flag") == F.lit("e"), F.lit(1))).alias("estimated"),
        F.count(F.when(F.col("value").isNull(), F.lit(1))).alias("missing"),
    )
    return agg.withColumn("share_provisional", F.col("provisional") / F.col("total"))


def publish_wide_snapshot(current: DataFrame, path: str) -> None:
    """Write current values in the wide layout as delimited text with a header, overwriting.

    The current values feed both the list of week columns and the cells, so they are kept for the
    duration of the write instead of being computed twice.
    """
    current = current.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_csv(to_wide_snapshot(current), path)
    finally:
        current.unpersist()


def feed_to_wide_snapshot(spark: SparkSession, root: str) -> DataFrame:
    out = scratch_folder(spark, "wide-snapshot")
    publish_wide_snapshot(current_values(spark, root), out)
    return spark.read.option("header", True).option("inferSchema", False).csv(out)


def feed_seasonality_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Seasonality ranking of the feed's current total values, weeks dated by their ISO Monday."""
    totals = current_values(spark, root).where((F.col("sex") == F.lit("T")) & F.col("value").isNotNull())
    obs = totals.select(
        F.col("geo").alias("country"), F.month(label_iso_monday(F.col("time_period"))).alias("month"), "value"
    )
    table = seasonality_table(monthly_means(obs, value="value"))
    return table.orderBy(*ranking_order()).select("country", *RANKING_COLUMNS)


def approx_distinct_series(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct geo codes and series per country (HyperLogLog++, 1% relative standard error)."""
    series = valid_feed(spark, root).select("geo", "sex").distinct()
    located = resolve_country(series, tables.geo_names(spark, root), tables.geo_regions(spark, root))
    return located.groupBy("country").agg(
        F.approx_count_distinct("geo", 0.01).alias("approx_geos"),
        F.approx_count_distinct(F.struct("geo", "sex"), 0.01).alias("approx_series"),
    )


def approx_top_revised_series(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` series with the most valid feed rows.

    Counting per series is a partially aggregated group-by (one row per series and task is shuffled), and
    the top ``k`` is a take-ordered step, so the counts are exact at the cost of an approximate method.
    """
    counts = valid_feed(spark, root).groupBy("geo", "sex").agg(F.count(F.lit(1)).alias("approx_rows"))
    return counts.orderBy(F.col("approx_rows").desc(), "geo", "sex").limit(k)
