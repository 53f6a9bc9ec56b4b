"""Chart-ready time series: routing of geo codes to panels and one point per series and day.

Panels: the EU aggregate (``EU`` or ``EU27_2020``, any case), Poland, France and Germany each get their own
panel; every other code is its own series in panel ``rest``. When several cells land on the same panel,
series and day, the one with the greatest (country, sex, count) wins - a deterministic choice that does not
depend on row order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasonscope.functions.cells import lenient_count
from seasonscope.functions.weeks import reference_date
from seasonscope.sources.wide import unpivot_series

# Codes routed to the EU panel, and codes that get a panel of their own (compared in upper case).
EU_CODES = ("EU", "EU27_2020")
OWN_PANEL_CODES = ("PL", "FR", "DE")
REST_PANEL = "rest"


def panel_of(country: Column) -> Column:
    upper = F.upper(country)
    return (
        F.when(upper.isin(*EU_CODES), F.lit("EU"))
        .when(upper.isin(*OWN_PANEL_CODES), upper)
        .otherwise(F.lit(REST_PANEL))
    )


def series_of(country: Column) -> Column:
    panel = panel_of(country)
    return F.when(panel == F.lit(REST_PANEL), country).otherwise(panel)


def complete_points(obs: DataFrame) -> DataFrame:
    """Observations with a parsed count and a date."""
    return obs.where(F.col("deaths").isNotNull() & F.col("date").isNotNull())


def series_points(obs: DataFrame) -> DataFrame:
    """One point per (panel, series, date): ``deaths`` of the greatest (country, sex, deaths) cell.

    The max-of-struct aggregate has a partial step, so duplicate cells collapse before the shuffle.
    """
    points = complete_points(obs).select(
        panel_of(F.col("country")).alias("panel"),
        series_of(F.col("country")).alias("series"),
        "date",
        F.struct("country", "sex", "deaths").alias("_cell"),
    )
    return points.groupBy("panel", "series", "date").agg(F.max("_cell").alias("_win")).select(
        "panel", "series", "date", F.col("_win.deaths").alias("deaths")
    )


def snapshot_points(wide: DataFrame) -> DataFrame:
    """The points of :func:`series_points`, straight from a wide snapshot.

    The rows of a chart series are merged whole, so a shuffle moves one compact row per series instead of one per cell.
    """
    def point(cell: Column, row: Column) -> Column:
        deaths = lenient_count(cell)
        return F.when(deaths.isNotNull(), F.struct(row["geo"].alias("country"), row["sex"].alias("sex"), deaths.alias("deaths")))

    keys = (panel_of(F.col("geo")).alias("panel"), series_of(F.col("geo")).alias("series"))
    return unpivot_series(wide, keys, lambda a, b: F.greatest(a, b), point, "struct<country: string, sex: string, deaths: int>").select(
        "panel", "series", reference_date(F.col("week")).alias("date"), F.col("cell.deaths").alias("deaths")
    ).where(F.col("date").isNotNull())
