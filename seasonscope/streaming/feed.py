"""Structured Streaming jobs over the observation feed.

Four jobs share one pattern:

* the feed is read with the file stream source (a folder of Parquet files, or a glob), ``files_per_batch``
  files in each micro-batch;
* state is kept by Spark's streaming aggregation, with no watermark: a row is never dropped for being
  late, it is compared like any other (state grows with the number of keys, which is the size of the
  current-values table itself). It lies in RocksDB on the executors' disks, within a fixed share of their memory;
* each micro-batch's changed values are merged into a stored table with one row per series-week. A merge gives the same
  table when it is repeated, so a micro-batch that is replayed after a stop changes nothing;
* the daily counts are small and go to a *changelog*: a Parquet folder per micro-batch, which a replay writes again
  identically. Its reader takes the latest row per key.

The checkpoint folder holds source offsets and state; together with the idempotent sink this gives
exactly-once results. Use a shared folder (for example under ``spark.checkpoint.dir``) on a cluster.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seasonscope.functions.weeks import label_iso_monday, utc_day
from seasonscope.operators.feed import SERIES_WEEK, invalid_reason, revision_key, valid_rows
from seasonscope.operators.geo import trim_white
from seasonscope.operators.weekly import iso_week_number, iso_year
from seasonscope.sources.by_year import merge_years, read_stored, replace_keys
from seasonscope.sources.current_values import current_values, merge_values
from seasonscope.sources.feed import FEED_SCHEMA

#: State on disk: kept on the heap, as by default, it would outgrow the executors.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}
BATCH = "batch"
FILES_PER_BATCH = 100


def single_file_source(path: str) -> str:
    """A glob matching exactly ``path``: the file stream source reads folders or globs, not single files."""
    return path[:-1] + "[" + path[-1] + "]"


def read_feed_stream(spark: SparkSession, source: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    return spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source)


def _batch_folder(sink: str, batch_id: int) -> str:
    return os.path.join(sink, f"{BATCH}={batch_id}")


class ChangelogSink:
    """``foreachBatch`` target writing each micro-batch to its own folder, replacing it on replay."""

    def __init__(self, path: str):
        self.path = path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_folder(self.path, batch_id))


def start_with_state(
    updates: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str
) -> StreamingQuery:
    """Start a stateful job with an ``availableNow`` trigger (consume what exists, then stop).

    A query takes over the session's settings when it starts; those of the state store are put back afterwards.
    """
    conf = updates.sparkSession.conf
    before = {key: conf.get(key, None) for key in STATE_STORE}
    try:
        for key, value in STATE_STORE.items():
            conf.set(key, value)
        return (
            updates.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(sink)
            .trigger(availableNow=True)
            .start()
        )
    finally:
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to consume everything available, raising its error if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --- latest value per series-week -------------------------------------------------------------------


def latest_value_updates(stream: DataFrame) -> DataFrame:
    """Streaming aggregation: per series-week, the greatest revision seen so far (invalid rows skipped)."""
    return valid_rows(stream).groupBy(*SERIES_WEEK).agg(F.max(revision_key()).alias("win"))


def _current(updates: DataFrame) -> DataFrame:
    return updates.select(
        *SERIES_WEEK,
        F.col("win.obs_value").alias("value"),
        F.col("win.obs_flag").alias("flag"),
        F.col("win.last_update").alias("last_update"),
        F.col("win.release_id").alias("release_id"),
    )


class CurrentValuesSink:
    """``foreachBatch`` target merging each micro-batch into the table of current values."""

    def __init__(self, path: str):
        self.path = path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        merge_values(_current(batch), self.path)


def start_latest_values(
    spark: SparkSession, source: str, sink: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH
) -> StreamingQuery:
    """Start the latest-value job with an ``availableNow`` trigger (consume what exists, then stop)."""
    updates = latest_value_updates(read_feed_stream(spark, source, files_per_batch))
    return start_with_state(updates, CurrentValuesSink(sink), checkpoint)


def latest_values_job(
    spark: SparkSession, source: str, sink: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Run the latest-value job until the source is consumed and return its table."""
    run_to_completion(start_latest_values(spark, source, sink, checkpoint, files_per_batch))
    return current_values(spark, sink)


# --- rows per publication day and kind of geographic unit ---------------------------------------------


def daily_count_updates(stream: DataFrame, names: DataFrame) -> DataFrame:
    """Streaming aggregation of rows and valid rows per UTC day, kind of unit and release."""
    kinds = names.select(F.col("geo").alias("_name_geo"), F.col("kind").alias("_kind"))
    tagged = stream.join(kinds, trim_white(stream["geo"]) == kinds["_name_geo"], "left").select(
        utc_day(F.col("last_update")).alias("day"),
        F.coalesce(F.col("_kind"), F.lit("region")).alias("kind"),
        "release_id",
        invalid_reason().isNull().cast("long").alias("_valid"),
    )
    return tagged.groupBy("day", "kind", "release_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("_valid").alias("valid_rows")
    )


def start_daily_counts(
    spark: SparkSession,
    source: str,
    names: DataFrame,
    sink: str,
    checkpoint: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    updates = daily_count_updates(read_feed_stream(spark, source, files_per_batch), names)
    return start_with_state(updates, ChangelogSink(sink), checkpoint)


def read_daily_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Resolve the daily-count changelog: latest counts per (day, kind, release), summed per (day, kind)."""
    latest = spark.read.parquet(sink).groupBy("day", "kind", "release_id").agg(
        F.max(F.struct(BATCH, "rows", "valid_rows")).alias("_last")
    )
    return latest.groupBy("day", "kind").agg(
        F.sum("_last.rows").alias("rows"),
        F.sum("_last.valid_rows").alias("valid_rows"),
        F.count(F.lit(1)).alias("releases"),
    )


# --- monthly means restated from current values --------------------------------------------------------


MONTHS = "geo string, sex string, month int, sum_values double, n_values long"


class MonthlyMeansSink:
    """Keep the current values, and restate the monthly sums of every year that a micro-batch touches.

    Sums are kept per ISO year and taken from the current values, so a revised value never counts twice.
    """

    def __init__(self, path: str):
        self.path = path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        years = merge_values(_current(batch), self.path)
        year = F.substring("time_period", 1, 4).cast("int")
        restated = current_values(batch.sparkSession, self.path).where(year.isin(years)).groupBy(
            "geo", "sex", F.month(label_iso_monday(F.col("time_period"))).alias("month"), year.alias("year")
        ).agg(F.sum("value").alias("sum_values"), F.count("value").alias("n_values"))
        restated.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year").parquet(
            os.path.join(self.path, "months")
        )


def start_monthly_means(
    spark: SparkSession, source: str, sink: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH
) -> StreamingQuery:
    updates = latest_value_updates(read_feed_stream(spark, source, files_per_batch))
    return start_with_state(updates, MonthlyMeansSink(sink), checkpoint)


def read_monthly_means(spark: SparkSession, sink: str) -> DataFrame:
    """The means as of the last micro-batch; months without values are left out."""
    sums = read_stored(spark, os.path.join(sink, "months"), MONTHS).groupBy("geo", "sex", "month").agg(
        F.sum("n_values").alias("n_values"), F.sum("sum_values").alias("sum_values")
    )
    return sums.where("n_values > 0").select(
        "geo", "sex", "month", "n_values", (F.col("sum_values") / F.col("n_values")).alias("avg_deaths")
    )


# --- alerts on excess deaths ----------------------------------------------------------------------------

ALERTS = (
    "geo string, time_period string, alerted_at timestamp, release_id long, value double, baseline double, pscore double, "
    "active boolean"
)


def alert_updates(stream: DataFrame, baselines: DataFrame, threshold: float, years: tuple[int, int]) -> DataFrame:
    """Streaming aggregation: per geo and week, the first value above its usual level, and the current revision.

    ``baselines`` has ``geo, _n, baseline``, the usual level of each week number (week 53 uses week 52). Both are kept in one
    state, so whichever order rows arrive in, an earlier alert or a later correction takes its place.
    """
    week = F.col("time_period")
    rows = valid_rows(stream).where((F.col("sex") == "T") & iso_year(week).between(*years))
    compared = rows.withColumn("_n", F.least(iso_week_number(week), F.lit(52))).join(
        baselines.where("baseline > 0").select("geo", "_n", "baseline"), ["geo", "_n"]
    )
    exceeds = _pscore(F.col("obs_value")) > F.lit(threshold)
    return compared.groupBy("geo", "time_period", "baseline").agg(
        F.min(F.when(exceeds, F.struct("last_update", "release_id", (-F.col("obs_value")).alias("less")))).alias("first"),
        F.max(revision_key()).alias("win"),
    )


def _pscore(value: Column) -> Column:
    return F.lit(100.0) * (value - F.col("baseline")) / F.col("baseline")


class AlertSink:
    """``foreachBatch`` target that brings the stored alerts up to date with each micro-batch."""

    def __init__(self, path: str, threshold: float):
        self.path, self.threshold = path, threshold

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        value = -F.col("first.less")
        alerts = batch.where("first is not null").select(
            "geo", "time_period", F.col("first.last_update").alias("alerted_at"), F.col("first.release_id").alias("release_id"),
            value.alias("value"), "baseline", _pscore(value).alias("pscore"),
            F.coalesce(_pscore(F.col("win.obs_value")) > F.lit(self.threshold), F.lit(False)).alias("active"),
        )
        merge_years(self.path, ALERTS, alerts, replace_keys(("geo", "time_period")))


def start_alerts(
    spark: SparkSession, source: str, baselines: DataFrame, sink: str, checkpoint: str, threshold: float = 10.0,
    years: tuple[int, int] = (2020, 2024), files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Start the alert job: raised when a weekly total is first published over ``threshold`` percent above its usual level,
    cleared (``active`` false) when its current value is not."""
    updates = alert_updates(read_feed_stream(spark, source, files_per_batch), baselines, threshold, years)
    return start_with_state(updates, AlertSink(sink, threshold), checkpoint)


def read_alerts(spark: SparkSession, sink: str) -> DataFrame:
    """All alerts as of the last micro-batch, active or cleared."""
    return read_stored(spark, sink, ALERTS)
