"""Calendar of a wide table's week columns: reference date, ISO Monday, months and seasons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seasonscope.functions.weeks import (
    column_week_label,
    label_iso_monday,
    label_week_number,
    label_year,
    reference_date,
    season_of_month,
)
from seasonscope.sources.wide import week_columns


def week_calendar(wide: DataFrame) -> DataFrame:
    """One row per week column: ``week, year, week_num, ref_date, ref_month, ref_season, iso_monday, iso_month, moved``.

    The rows come from the schema (one per column), so the frame is as small as the column list.
    """
    labels = [(column_week_label(c),) for c in week_columns(wide)]
    base = wide.sparkSession.createDataFrame(labels, T.StructType([T.StructField("week", T.StringType())]))
    week = F.col("week")
    dated = base.select(
        "week",
        label_year(week).try_cast("int").alias("year"),
        label_week_number(week).alias("week_num"),
        reference_date(week).alias("ref_date"),
        label_iso_monday(week).alias("iso_monday"),
    )
    return dated.select(
        "week",
        "year",
        "week_num",
        "ref_date",
        F.month("ref_date").alias("ref_month"),
        season_of_month(F.month("ref_date")).alias("ref_season"),
        "iso_monday",
        F.month("iso_monday").alias("iso_month"),
        (F.month("ref_date") != F.month("iso_monday")).alias("moved"),
    )
