"""Queries over the clean weekly series ``W`` of the snapshot, and its checks and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonscope.operators import checks, waves, weekly
from seasonscope.functions.weeks import label_iso_monday
from seasonscope.operators.detection import level_shifts, seasonal_forecast
from seasonscope.operators.geo import geo_attributes, resolve_country
from seasonscope.operators.models import approx_quantiles, seasonal_trend_baseline, stratified_sample
from seasonscope.operators.population import annual_points, interpolate_weekly
from seasonscope.operators.wide import refreshed, to_wide_snapshot
from seasonscope.plans.feed import current_values
from seasonscope.sources import tables
from seasonscope.sources.sinks import write_parquet
from seasonscope.sources.wide import select_years
from seasonscope.sources.workspace import scratch_folder


def clean_weekly_series(spark: SparkSession, root: str) -> DataFrame:
    return weekly.weekly_values(tables.snapshot(spark, root))


def _totals(spark: SparkSession, root: str) -> DataFrame:
    return weekly.total_series(clean_weekly_series(spark, root))


def _recent_totals(spark: SparkSession, root: str) -> DataFrame:
    """Total series of the years that baselines and excess are taken from; other week columns aren't read."""
    return weekly.total_series(weekly.weekly_values(select_years(tables.snapshot(spark, root), 2015, 2025)))


def rolling_4week_mean(spark: SparkSession, root: str) -> DataFrame:
    return weekly.rolling_mean(clean_weekly_series(spark, root), weeks=4)


def year_over_year_change(spark: SparkSession, root: str) -> DataFrame:
    return weekly.year_over_year(clean_weekly_series(spark, root))


def cumulative_deaths_ytd(spark: SparkSession, root: str) -> DataFrame:
    return weekly.cumulative_in_year(clean_weekly_series(spark, root))


def annual_peak_week(spark: SparkSession, root: str) -> DataFrame:
    return weekly.annual_peaks(clean_weekly_series(spark, root))


def series_gaps(spark: SparkSession, root: str) -> DataFrame:
    return weekly.series_gaps(clean_weekly_series(spark, root))


def gap_fill_linear(spark: SparkSession, root: str) -> DataFrame:
    return weekly.linear_fill(clean_weekly_series(spark, root))


def monthly_totals_apportioned(spark: SparkSession, root: str) -> DataFrame:
    return weekly.monthly_totals(clean_weekly_series(spark, root))


def flu_season_totals(spark: SparkSession, root: str) -> DataFrame:
    return weekly.flu_seasons(clean_weekly_series(spark, root))


def series_completeness(spark: SparkSession, root: str) -> DataFrame:
    return weekly.completeness(clean_weekly_series(spark, root))


def season_year_means(spark: SparkSession, root: str) -> DataFrame:
    return weekly.season_year_means(clean_weekly_series(spark, root))


def weekly_excess_deaths(spark: SparkSession, root: str) -> DataFrame:
    return weekly.weekly_excess(_recent_totals(spark, root))


def excess_mortality_episodes(spark: SparkSession, root: str, threshold: float = 10.0, min_weeks: int = 2) -> DataFrame:
    """Periods of sustained excess mortality per geo, with length, total excess and peak."""
    return waves.episodes(weekly_excess_deaths(spark, root), threshold, min_weeks)


def region_wave_timing(spark: SparkSession, root: str) -> DataFrame:
    """By how many weeks each region's excess mortality runs behind or ahead of its country's."""
    return waves.wave_timing(weekly_excess_deaths(spark, root), tables.geo_regions(spark, root))


def region_excess_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Regions ranked within their country by excess deaths of 2020-2024 per 100,000 inhabitants."""
    yearly = (
        tables.geo_population(spark, root)
        .where((F.col("sex") == F.lit("T")) & F.col("year").between(2020, 2024))
        .groupBy("geo", "year")
        .agg(F.avg("persons").alias("persons"))
    )
    population = yearly.groupBy("geo").agg(F.avg("persons").alias("population"))
    return weekly.rank_by_excess_rate(weekly_excess_deaths(spark, root), population, tables.geo_regions(spark, root))


def monthly_pscore(spark: SparkSession, root: str) -> DataFrame:
    return weekly.monthly_pscores(_recent_totals(spark, root))


def spike_weeks(spark: SparkSession, root: str) -> DataFrame:
    return weekly.spikes(_totals(spark, root))


def seasonal_decomposition(spark: SparkSession, root: str) -> DataFrame:
    filled = weekly.linear_fill(_totals(spark, root))
    return weekly.classical_decomposition(filled.drop("sex", "filled"))


def sex_total_consistency(spark: SparkSession, root: str) -> DataFrame:
    return checks.sex_total_consistency(clean_weekly_series(spark, root))


def eu_aggregate_check(spark: SparkSession, root: str) -> DataFrame:
    return checks.eu_aggregate_check(_totals(spark, root), tables.geo_names(spark, root))


def region_rollup_check(spark: SparkSession, root: str) -> DataFrame:
    return checks.region_rollup_check(_totals(spark, root), tables.geo_regions(spark, root))


def duplicate_series(spark: SparkSession, root: str) -> DataFrame:
    return checks.duplicate_series(tables.snapshot(spark, root))


def cell_token_audit(spark: SparkSession, root: str) -> DataFrame:
    return checks.cell_token_audit(tables.snapshot(spark, root))


def rollup_country_level_year(spark: SparkSession, root: str) -> DataFrame:
    attributes = geo_attributes(tables.geo_names(spark, root), tables.geo_regions(spark, root))
    return checks.rollup_country_level_year(_totals(spark, root), attributes)


def cube_country_sex_season(spark: SparkSession, root: str) -> DataFrame:
    attributes = geo_attributes(tables.geo_names(spark, root), tables.geo_regions(spark, root))
    return checks.cube_country_sex_season(clean_weekly_series(spark, root), attributes)


def weekly_death_rate(spark: SparkSession, root: str) -> DataFrame:
    """Weekly deaths per 100,000 inhabitants, using the mean population of the series' geo, sex and ISO year.

    The figures of all years are looked up by series, so the weekly values are neither moved nor sorted for the join.
    """
    yearly = (
        tables.geo_population(spark, root)
        .groupBy("geo", "sex", "year")
        .agg(F.avg("persons").alias("population"))
        .where(F.col("population") > F.lit(0))
    )
    by_series = yearly.groupBy("geo", "sex").agg(
        F.map_from_entries(F.collect_list(F.struct("year", "population"))).alias("_by_year")
    )
    joined = clean_weekly_series(spark, root).join(by_series.hint("shuffle_hash"), ["geo", "sex"]).withColumn(
        "population", F.try_element_at("_by_year", weekly.iso_year())
    ).where(F.col("population").isNotNull())
    return joined.select(
        "geo",
        "sex",
        "week",
        "value",
        "population",
        (F.col("value") / F.col("population") * F.lit(100000.0)).alias("rate_per_100k"),
    )


def population_weekly_interpolated(spark: SparkSession, root: str) -> DataFrame:
    """Weekly population per geo and sex for ISO weeks 2000-W01 to 2024-W52."""
    return interpolate_weekly(annual_points(tables.geo_population(spark, root)))


def approx_weekly_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of weekly total deaths per geo."""
    return approx_quantiles(_totals(spark, root), key="geo", value="value")


def expected_deaths_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Trend-plus-seasonal regression baseline fitted on 2015-2019, with the excess of 2020-2024."""
    return seasonal_trend_baseline(_recent_totals(spark, root))


def stratified_series_sample(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """All weekly values of about a tenth of the series of every country, chosen by seed."""
    values = clean_weekly_series(spark, root)
    series = resolve_country(
        values.select("geo", "sex").distinct(), tables.geo_names(spark, root), tables.geo_regions(spark, root)
    )
    chosen = stratified_sample(series.select("country", "geo", "sex"), strata="country", seed=seed)
    return values.join(chosen.select("geo", "sex"), ["geo", "sex"], "left_semi")


def changepoint_detection(spark: SparkSession, root: str) -> DataFrame:
    """Weeks where a series shifts to a new level (year-before against year-after means, Welch t > 5)."""
    return level_shifts(clean_weekly_series(spark, root))


def weekly_forecast(spark: SparkSession, root: str, horizon: int = 8) -> DataFrame:
    """Forecast the next ``horizon`` weeks of every series with prediction intervals.

    History is the snapshot's clean series, with the feed's current values taking precedence for the weeks
    they cover (they carry the latest revisions). It is written once, because the forecast reads it several times.
    """
    history = scratch_folder(spark, "forecast-history")
    snapshot_values = clean_weekly_series(spark, root).select(
        "geo", "sex", "week", "monday", "value", F.lit(0).alias("_source")
    )
    current = current_values(spark, root).where(F.col("value").isNotNull()).select(
        "geo", "sex", F.col("time_period").alias("week"), label_iso_monday(F.col("time_period")).alias("monday"),
        "value", F.lit(1).alias("_source"),
    )
    (
        snapshot_values.unionByName(current)
        .groupBy("geo", "sex", "week", "monday")
        .agg(F.max(F.struct("_source", "value")).alias("_w"))
        .select("geo", "sex", "week", "monday", F.col("_w.value").alias("value"))
        .write.parquet(history)
    )
    return seasonal_forecast(spark.read.parquet(history), horizon=horizon)


def refresh_snapshot(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Write the snapshot of ``root`` with the feed's current values in it, in the same wide layout, to ``target``.

    ``target`` is replaced; the seasonality job reads it like any snapshot. Returns the refreshed values, one row per series-week.
    """
    values = scratch_folder(spark, "refreshed-values")
    refreshed(clean_weekly_series(spark, root), current_values(spark, root)).write.parquet(values)
    rows = spark.read.parquet(values)
    write_parquet(to_wide_snapshot(rows.withColumnRenamed("week", "time_period")), target)
    return rows


def snapshot_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The snapshot brought up to date with the feed, with the origin and former value of each series-week."""
    return refresh_snapshot(spark, root, scratch_folder(spark, "refreshed-snapshot"))


def snapshot_feed_diff(spark: SparkSession, root: str, tolerance: float = 0.5) -> DataFrame:
    """Series-weeks where the snapshot and the feed's current values disagree.

    A full outer join on ``(geo, sex, week)`` of the clean snapshot series and the non-NULL current feed
    values; a key missing on one side is ``snapshot_only`` or ``feed_only``, values further apart than
    ``tolerance`` are ``different``; agreeing keys give no row.
    """
    snap = clean_weekly_series(spark, root).select("geo", "sex", "week", F.col("value").alias("snapshot_value"))
    fed = current_values(spark, root).where(F.col("value").isNotNull()).select(
        "geo", "sex", F.col("time_period").alias("week"), F.col("value").alias("feed_value")
    )
    joined = snap.join(fed, ["geo", "sex", "week"], "full")
    status = (
        F.when(F.col("feed_value").isNull(), F.lit("snapshot_only"))
        .when(F.col("snapshot_value").isNull(), F.lit("feed_only"))
        .when(F.abs(F.col("snapshot_value") - F.col("feed_value")) > F.lit(tolerance), F.lit("different"))
    )
    return joined.select("geo", "sex", "week", "snapshot_value", "feed_value", status.alias("status")).where(
        F.col("status").isNotNull()
    )
