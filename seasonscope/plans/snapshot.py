"""Queries over the wide snapshot that follow the seasonality job's own readings.

Each function takes a session and the folder holding the tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seasonscope.functions.cells import lenient_count
from seasonscope.functions.weeks import label_iso_monday
from seasonscope.operators.calendar import week_calendar
from seasonscope.operators.geo import resolve_country
from seasonscope.operators.panels import snapshot_points
from seasonscope.operators.profiles import cluster_profiles, monthly_profiles
from seasonscope.operators.report import display_names, report_lines
from seasonscope.operators.similarity import nearest_profiles
from seasonscope.operators.seasonality import (
    RANKING_COLUMNS,
    month_range,
    monthly_means,
    ranking_order,
    season_means,
    seasonality_by_period,
    seasonality_ranking,
    seasonality_table,
    seasonality_without_years,
    top_k,
    yearly_counts,
)
from seasonscope.plans.job import run_seasonality_job
from seasonscope.sources import tables
from seasonscope.sources.sinks import write_parquet, write_text_lines
from seasonscope.sources.wide import ID_COLUMNS, observations, parsed_observations, unpivot_weeks
from seasonscope.sources.workspace import scratch_folder


def _monthly(spark: SparkSession, root: str) -> DataFrame:
    return monthly_means(observations(tables.snapshot(spark, root)))


def monthly_avg(spark: SparkSession, root: str) -> DataFrame:
    """Mean weekly count per country and calendar month, all years and sexes pooled; sorted."""
    return _monthly(spark, root).orderBy("country", "month")


def season_means_table(spark: SparkSession, root: str) -> DataFrame:
    """Per country, the mean of its monthly means in each season, one column per season."""
    return season_means(_monthly(spark, root))


def seasonality(spark: SparkSession, root: str) -> DataFrame:
    """The ranked seasonality table, computed without writing any output."""
    return seasonality_ranking(_monthly(spark, root))


def seasonality_year_influence(spark: SparkSession, root: str) -> DataFrame:
    """How far each country's seasonality rests on single years: recomputed with every year left out in turn."""
    yearly = scratch_folder(spark, "yearly-counts")
    # Stored once, because the comparison reads it several times.
    yearly_counts(observations(tables.snapshot(spark, root))).write.parquet(yearly)
    return seasonality_without_years(spark.read.parquet(yearly))


def month_range_table(spark: SparkSession, root: str) -> DataFrame:
    """Highest and lowest monthly mean per country and their gap, largest gap first."""
    return month_range(_monthly(spark, root))


def seasonality_top20(spark: SparkSession, root: str) -> DataFrame:
    """The first 20 rows of the seasonality ranking, numbered."""
    table = seasonality_table(_monthly(spark, root))
    return top_k(table, ranking_order(), k=20)


def seasonality_report(spark: SparkSession, root: str) -> DataFrame:
    """Write the report as UTF-8 text; returns its numbered lines, with country names from the lookup table."""
    table, out = seasonality_table(_monthly(spark, root)), scratch_folder(spark, "report")
    write_parquet(report_lines(table, tables.geo_names(spark, root)), f"{out}/lines")
    lines = spark.read.parquet(f"{out}/lines")
    write_text_lines(lines, f"{out}/text")
    return lines.orderBy("line_no")


def panel_series(spark: SparkSession, root: str) -> DataFrame:
    """Write the chart points, one folder per panel that has any; returns them as written, ordered."""
    out = scratch_folder(spark, "panels")
    points = snapshot_points(tables.snapshot(spark, root))
    write_parquet(points.repartition("panel", "series").sortWithinPartitions("panel", "series", "date"), out, ("panel",))
    written = spark.read.schema(points.schema).parquet(out)
    return written.select(*points.columns).orderBy("panel", "series", "date")


def wide_to_long(spark: SparkSession, root: str) -> DataFrame:
    """One row per non-NULL cell with its raw text and the job's readings."""
    long = unpivot_weeks(tables.snapshot(spark, root), keep=ID_COLUMNS)
    parsed = parsed_observations(long)
    return parsed.select(
        "freq", "sex", "unit", F.col("geo").alias("country"), "week", "cell", "deaths", "year", "week_num",
        "date", "month",
    )


def week_label_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Reference date, ISO Monday, months and seasons of every week column of the snapshot."""
    return week_calendar(tables.snapshot(spark, root))


def country_display_names(spark: SparkSession, root: str) -> DataFrame:
    """Display name of every distinct geo code of the snapshot, falling back to the code."""
    codes = tables.snapshot(spark, root).select("geo").distinct()
    return display_names(codes, tables.geo_names(spark, root))


def seasonality_run(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole job into a fresh folder under the checkpoint root; return the ranked table."""
    out = scratch_folder(spark, "seasonality-job")
    ranking = run_seasonality_job(spark, tables.table_path(root, "deaths_wide"), tables.geo_names(spark, root), out)
    return ranking.select("country", *RANKING_COLUMNS)


def _monthly_by_sex(spark: SparkSession, root: str) -> DataFrame:
    return monthly_means(observations(tables.snapshot(spark, root)), keys=("country", "sex"))


def monthly_avg_by_sex(spark: SparkSession, root: str) -> DataFrame:
    """Monthly means per country, sex and calendar month, sexes kept apart."""
    return _monthly_by_sex(spark, root)


def monthly_avg_iso_weeks(spark: SparkSession, root: str) -> DataFrame:
    """Monthly means with each week dated by its ISO Monday; weeks that do not exist are dropped."""
    long = unpivot_weeks(tables.snapshot(spark, root), keep=("geo",))
    dated = long.select(
        F.col("geo").alias("country"),
        lenient_count(F.col("cell")).alias("deaths"),
        F.month(label_iso_monday(F.col("week"))).alias("month"),
    ).where(F.col("month").isNotNull())
    return monthly_means(dated)


def seasonality_by_sex(spark: SparkSession, root: str) -> DataFrame:
    """The seasonality table per country and sex."""
    return seasonality_table(_monthly_by_sex(spark, root), keys=("country", "sex"))


def seasonality_shift_by_decade(spark: SparkSession, root: str) -> DataFrame:
    """Seasonality of every country in 2000-2009, 2010-2019 and 2020-2024, to see whether winter peaks weaken."""
    cells = observations(tables.snapshot(spark, root))
    return seasonality_by_period(cells, periods=((2000, 2009), (2010, 2019), (2020, 2024)))


def region_rank_within_country(spark: SparkSession, root: str) -> DataFrame:
    """Regions ranked by seasonality index within their country (dense rank, 1 = largest)."""
    table = seasonality_table(_monthly(spark, root)).where(F.col("seasonality_index").isNotNull())
    regions = tables.geo_regions(spark, root).select(F.col("geo").alias("country_code"), "country")
    ranked = table.select(F.col("country").alias("geo"), "seasonality_index").join(
        regions, F.col("geo") == F.col("country_code")
    )
    w = Window.partitionBy("country").orderBy(F.col("seasonality_index").desc())
    return ranked.select("country", "geo", "seasonality_index", F.dense_rank().over(w).cast("int").alias("rank"))


def seasonality_per_capita(spark: SparkSession, root: str) -> DataFrame:
    """Seasonality index of total deaths per 100,000 inhabitants."""
    index = (
        seasonality_table(_monthly_by_sex(spark, root), keys=("country", "sex"))
        .where((F.col("sex") == F.lit("T")) & F.col("seasonality_index").isNotNull())
        .select(F.col("country").alias("geo"), "seasonality_index")
    )
    yearly = (
        tables.geo_population(spark, root)
        .where((F.col("sex") == F.lit("T")) & F.col("year").between(2000, 2024))
        .groupBy("geo", "year")
        .agg(F.max("persons").alias("_persons"))
    )
    population = yearly.groupBy("geo").agg(F.avg("_persons").alias("population"))
    joined = index.join(population, "geo").where(F.col("population") > F.lit(0))
    return joined.select(
        "geo",
        "seasonality_index",
        "population",
        (F.col("seasonality_index") / F.col("population") * F.lit(100000.0)).alias("index_per_100k"),
    )


def peak_season_counts(spark: SparkSession, root: str) -> DataFrame:
    """Number of (geo, sex) series of each country peaking in each season."""
    peaks = (
        seasonality_table(_monthly_by_sex(spark, root), keys=("country", "sex"))
        .where(F.col("max_season").isNotNull())
        .select(F.col("country").alias("geo"), "sex", "max_season")
    )
    located = resolve_country(peaks, tables.geo_names(spark, root), tables.geo_regions(spark, root))
    return located.groupBy("country", "max_season").agg(F.count(F.lit(1)).alias("series"))


def profile_clustering(spark: SparkSession, root: str, k: int = 4, seed: int = 42) -> DataFrame:
    """Series grouped into ``k`` clusters of similar seasonal profile (k-means on normalized monthly means)."""
    profiles = monthly_profiles(_monthly_by_sex(spark, root))
    clustered = cluster_profiles(profiles, k=k, seed=seed)
    return clustered.withColumnRenamed("country", "geo")


def _series_profiles(spark: SparkSession, root: str) -> DataFrame:
    return monthly_profiles(_monthly_by_sex(spark, root)).withColumnRenamed("country", "geo")


def profile_similarity_top5(spark: SparkSession, root: str) -> DataFrame:
    """For every series, the five series with the most similar seasonal profile (exact)."""
    return nearest_profiles(_series_profiles(spark, root), exact=True)


def approx_similar_profiles(spark: SparkSession, root: str) -> DataFrame:
    """For every series, its most similar profiles among the nearest cells: about 95% of the exact pairs, sooner."""
    return nearest_profiles(_series_profiles(spark, root), exact=False)
