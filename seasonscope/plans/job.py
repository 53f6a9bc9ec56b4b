"""The whole seasonality job: wide snapshot in; monthly means, seasonality table, report and chart series out.

Plan shape: the snapshot is scanned once for the monthly means (unpivot, parse, partial aggregation) and once
for the chart series. The monthly table - at most 12 rows per country - is persisted because three outputs
derive from it; the large observation frame is never cached.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonscope.operators.panels import series_points, snapshot_points
from seasonscope.operators.report import report_lines
from seasonscope.operators.seasonality import ANOMALY_THRESHOLD, monthly_means, seasonality_ranking
from seasonscope.sources.sinks import write_csv, write_parquet, write_text_lines
from seasonscope.sources.wide import observations, parsed_observations, read_csv_cells, read_wide_parquet
from seasonscope.sources.workspace import scratch_folder


@dataclass(frozen=True)
class JobOutputs:
    """Folders written by :func:`run_seasonality_job`, relative to its output folder."""

    monthly: str = "monthly_avg"
    seasonality: str = "seasonality_by_season"
    report: str = "report"
    panels: str = "panels"


def load_cells(spark: SparkSession, source: str, target: str, sep: str = ",") -> DataFrame:
    """Load delivered CSV files into one Parquet table of weekly cells, replacing an earlier load; returns what was written."""
    write_parquet(read_csv_cells(spark, source, sep), target)
    return spark.read.parquet(target)


def monthly_and_points(
    spark: SparkSession, source: str | DataFrame, source_format: str | None = None, sep: str = ","
) -> tuple[DataFrame, DataFrame]:
    """Monthly means and chart points of a DataFrame, or of the file or folder at a path.

    ``source_format`` is ``csv`` or ``parquet``, by default as the path's name says. CSV files are read once, into a stored table
    of cells, however many outputs are computed from them.
    """
    if not isinstance(source, DataFrame):
        if (source_format or ("csv" if ".csv" in os.path.basename(source.rstrip("/")) else "parquet")) == "csv":
            cells = load_cells(spark, source, scratch_folder(spark, "cells"), sep)
            obs = parsed_observations(cells.select("geo", "sex", "week", "cell")).withColumnRenamed("geo", "country")
            return monthly_means(obs), series_points(obs)
        source = read_wide_parquet(spark, source)
    return monthly_means(observations(source)), snapshot_points(source)


def run_seasonality_job(
    spark: SparkSession,
    source: str | DataFrame,
    names: DataFrame,
    output_dir: str,
    threshold: float = ANOMALY_THRESHOLD,
    outputs: JobOutputs = JobOutputs(),
    source_format: str | None = None,
    sep: str = ",",
) -> DataFrame:
    """Run the job and return the ranked seasonality table (read back from its written output).

    Writes, each overwriting its previous version:

    * ``monthly_avg/``: ``country, month, avg_deaths`` as CSV with a header, sorted by country, month;
    * ``seasonality_by_season/``: the seasonality table as CSV, index descending, NULLs last;
    * ``report/``: the text report, UTF-8, one line per row in order;
    * ``panels/``: chart points ``series, date, deaths`` as Parquet, one folder per non-empty panel.
    """
    monthly, points = monthly_and_points(spark, source, source_format, sep)
    monthly = monthly.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_csv(monthly.orderBy("country", "month"), os.path.join(output_dir, outputs.monthly))
        ranking = seasonality_ranking(monthly, threshold=threshold)
        seasonality_path = os.path.join(output_dir, outputs.seasonality)
        write_csv(ranking, seasonality_path)
    finally:
        monthly.unpersist()
    # The report and the returned table derive from the written table, not from a second computation.
    written = read_seasonality_csv(spark, seasonality_path)
    write_text_lines(report_lines(written, names), os.path.join(output_dir, outputs.report))
    points = points.repartition("panel", "series").sortWithinPartitions("panel", "series", "date")
    write_parquet(points, os.path.join(output_dir, outputs.panels), partition_by=("panel",))
    return written.orderBy(F.col("seasonality_index").desc_nulls_last(), F.col("country"))


def read_seasonality_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a seasonality table written by the job, with its types."""
    schema = (
        "country string, max_season string, max_value double, min_season string, min_value double, "
        "seasonality_index double, is_anomaly boolean"
    )
    return spark.read.schema(schema).option("header", True).csv(path)
