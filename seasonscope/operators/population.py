"""Weekly population denominators interpolated from annual figures."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seasonscope.functions.weeks import iso_label_of_monday


def iso_week_calendar(spark: SparkSession, first_monday: _dt.date, last_monday: _dt.date) -> DataFrame:
    """One row per ISO week between two Mondays: ``week`` label, ``monday`` and ``thursday``.

    Generated with ``range``, so Spark knows its size (a few thousand rows) when choosing a join strategy.
    """
    weeks = (last_monday - first_monday).days // 7 + 1
    monday = F.date_add(F.lit(first_monday), (F.col("id") * F.lit(7)).cast("int"))
    return spark.range(weeks).select(
        iso_label_of_monday(monday).alias("week"), monday.alias("monday"), F.date_add(monday, 3).alias("thursday")
    )


def annual_points(population: DataFrame) -> DataFrame:
    """Population on 1 January per (geo, sex, year): the mean of the non-NULL figures of that key."""
    return (
        population.groupBy("geo", "sex", "year")
        .agg(F.avg("persons").alias("persons"))
        .where(F.col("persons").isNotNull())
    )


def interpolate_weekly(
    points: DataFrame, first_monday: _dt.date = _dt.date(2000, 1, 3), last_monday: _dt.date = _dt.date(2024, 12, 23)
) -> DataFrame:
    """Population on each calendar week's Thursday, linear between the surrounding 1 January points.

    Each annual point owns the calendar years up to the next point, so the calendar is joined on the
    Thursday's year: an equi-join instead of a range join. Weeks before the first point take its value,
    weeks after the last point take the last value. Series with fewer than two points are skipped.
    """
    w = Window.partitionBy("geo", "sex").orderBy("year")
    series = points.select(
        "geo",
        "sex",
        "year",
        "persons",
        F.lead("year").over(w).alias("_next_year"),
        F.lead("persons").over(w).alias("_next_persons"),
        F.count(F.lit(1)).over(Window.partitionBy("geo", "sex")).alias("_points"),
        (F.row_number().over(w) == F.lit(1)).alias("_first"),
    ).where(F.col("_points") >= F.lit(2))
    calendar = iso_week_calendar(points.sparkSession, first_monday, last_monday)
    lo = (first_monday + _dt.timedelta(days=3)).year
    hi = (last_monday + _dt.timedelta(days=3)).year
    # Calendar years owned by each point: from the point (or the calendar start, for the first point)
    # to the year before the next point (or the calendar end, for the last point).
    start = F.when(F.col("_first"), F.least(F.col("year"), F.lit(lo))).otherwise(F.col("year"))
    end = F.coalesce(F.col("_next_year") - F.lit(1), F.greatest(F.col("year"), F.lit(hi)))
    owned = series.select("*", F.explode(F.sequence(start, end)).alias("_y")).where(F.col("_y").between(lo, hi))
    joined = owned.join(calendar.withColumn("_y", F.year("thursday")), "_y")
    jan1 = F.make_date(F.col("year"), F.lit(1), F.lit(1))
    next_jan1 = F.make_date(F.col("_next_year"), F.lit(1), F.lit(1))
    elapsed = F.datediff(F.col("thursday"), jan1)
    span = F.datediff(next_jan1, jan1)
    linear = F.col("persons") + (F.col("_next_persons") - F.col("persons")) * elapsed / span
    value = (
        F.when(elapsed < F.lit(0), F.col("persons"))
        .when(F.col("_next_year").isNull(), F.col("persons"))
        .otherwise(linear)
    )
    return joined.select("geo", "sex", "week", value.alias("population"))
