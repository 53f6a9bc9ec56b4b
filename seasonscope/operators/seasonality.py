"""Monthly means, season means, peak and trough seasons, and the ranked seasonality table.

All operators take a key tuple (``("country",)`` by default, ``("country", "sex")`` to keep sexes apart),
so the same code ranks countries, regions or single series.

Scale: the only large input is the observation frame. ``monthly_means`` aggregates it with Spark's partial
(map-side) aggregation, so each task ships at most one row per key and month however skewed the keys are.
Everything after it works on a table of at most 12 rows per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasonscope.functions.weeks import SEASONS, season_of_month

ANOMALY_THRESHOLD = 1500.0

RANKING_COLUMNS = (
    "max_season",
    "max_value",
    "min_season",
    "min_value",
    "seasonality_index",
    "is_anomaly",
)


def monthly_means(obs: DataFrame, keys: tuple[str, ...] = ("country",), value: str = "deaths") -> DataFrame:
    """Mean of the non-NULL values per key and calendar month; NULL when none parse."""
    return obs.groupBy(*keys, "month").agg(F.avg(value).alias("avg_deaths"))


def season_means(monthly: DataFrame, keys: tuple[str, ...] = ("country",)) -> DataFrame:
    """One row per key, one column per season: the unweighted mean of that season's non-NULL monthly means.

    A conditional average per season replaces a group-by-season followed by a pivot, so the whole step is a
    single aggregation over the small monthly table.
    """
    season = season_of_month(F.col("month"))
    return monthly.groupBy(*keys).agg(
        *[F.avg(F.when(season == F.lit(s), F.col("avg_deaths"))).alias(s) for s in SEASONS]
    )


def _extreme_season(values: Column, extreme: Column, names: Column) -> Column:
    # array_position finds the first equal element, so ties go to the earliest season; NULLs never match
    return F.try_element_at(names, F.array_position(values, extreme).cast("int"))


def peak_and_trough(pivoted: DataFrame, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Add peak and trough seasons, their values, the seasonality index and the anomaly flag.

    The peak (trough) is the season with the highest (lowest) non-NULL value, ties going to the first of
    Winter, Spring, Summer, Autumn. The index is the absolute gap between them; the flag is
    ``index > threshold`` and NULL when the index is.
    """
    values = F.array(*[F.col(s) for s in SEASONS])
    names = F.array(*[F.lit(s) for s in SEASONS])
    top = F.array_max(values)
    bottom = F.array_min(values)
    index = top - bottom
    return pivoted.select(
        "*",
        _extreme_season(values, top, names).alias("max_season"),
        top.alias("max_value"),
        _extreme_season(values, bottom, names).alias("min_season"),
        bottom.alias("min_value"),
        index.alias("seasonality_index"),
        (index > F.lit(threshold)).alias("is_anomaly"),
    )


def ranking_order(keys: tuple[str, ...] = ("country",), index: str = "seasonality_index") -> list[Column]:
    """Largest index first, NULLs last, ties by the keys ascending."""
    return [F.col(index).desc_nulls_last(), *[F.col(k).asc() for k in keys]]


def seasonality_table(
    monthly: DataFrame, keys: tuple[str, ...] = ("country",), threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Unsorted seasonality table: keys plus :data:`RANKING_COLUMNS`, one row per key of ``monthly``."""
    return peak_and_trough(season_means(monthly, keys), threshold).select(*keys, *RANKING_COLUMNS)


def seasonality_ranking(
    monthly: DataFrame, keys: tuple[str, ...] = ("country",), threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """The seasonality table sorted by index descending, NULLs last, ties by key."""
    return seasonality_table(monthly, keys, threshold).orderBy(*ranking_order(keys))


def seasonality_by_period(obs: DataFrame, periods: tuple[tuple[int, int], ...]) -> DataFrame:
    """Peak and trough season of every country in each period of years, with its winter-to-summer ratio.

    ``obs`` has ``country, year, month, deaths``. Each period pools the Januaries, Februaries and Decembers of its own
    years as winter. Years outside all periods are left out; a country has a row for each period in which it has cells.
    """
    year = F.col("year").cast("int")
    period = F.coalesce(*[F.when(year.between(a, b), F.lit(f"{a}-{b}")) for a, b in periods])
    keys = ("country", "period")
    monthly = monthly_means(obs.withColumn("period", period).where(F.col("period").isNotNull()), keys)
    return peak_and_trough(season_means(monthly, keys)).select(
        *keys, "max_season", "max_value", "min_season", "min_value", "seasonality_index",
        F.try_divide("Winter", "Summer").alias("winter_ratio"),
    )


def yearly_counts(obs: DataFrame) -> DataFrame:
    """``country, left_out, month, s, n``: sum and number of the counts of every year and month, from ``country, year, month, deaths``."""
    return obs.where(F.col("deaths").isNotNull()).groupBy("country", F.col("year").cast("int").alias("left_out"), "month").agg(
        F.sum("deaths").alias("s"), F.count("*").alias("n")
    )


def seasonality_without_years(yearly: DataFrame) -> DataFrame:
    """Peak, trough and index of every country, recomputed with each of its years left out in turn.

    ``yearly`` is the result of :func:`yearly_counts`; a year is left out by taking its sums and counts from the totals. It has at
    most 12 rows per country and year, and is read several times, so store it before.
    """
    total = yearly.groupBy("country", "month").agg(F.sum("s").alias("all_s"), F.sum("n").alias("all_n"))
    years = yearly.select("country", "left_out").distinct()
    rest = years.join(total, "country").join(yearly, ["country", "left_out", "month"], "left").select(
        "country", "left_out", "month",
        F.try_divide(
            F.col("all_s") - F.coalesce("s", F.lit(0)), F.col("all_n") - F.coalesce("n", F.lit(0))
        ).alias("avg_deaths"),
    )
    whole = seasonality_table(total.select("country", "month", (F.col("all_s") / F.col("all_n")).alias("avg_deaths"))).select(
        "country", F.col("max_season").alias("_peak"), F.col("seasonality_index").alias("full_index")
    )
    return seasonality_table(rest, ("country", "left_out")).join(whole, "country").select(
        "country", "left_out", "max_season", "min_season", "seasonality_index", "full_index",
        (F.col("max_season") != F.col("_peak")).alias("peak_changed"),
    )


def month_range(monthly: DataFrame, keys: tuple[str, ...] = ("country",)) -> DataFrame:
    """Highest and lowest monthly mean per key and their gap, largest gap first."""
    ranged = monthly.groupBy(*keys).agg(
        F.max("avg_deaths").alias("max_avg"), F.min("avg_deaths").alias("min_avg")
    )
    return ranged.withColumn("seasonality_index", F.col("max_avg") - F.col("min_avg")).orderBy(
        *ranking_order(keys)
    )


def top_k(ranked: DataFrame, order: list[Column], k: int = 20, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based ``rank``.

    ``orderBy(...).limit(k)`` plans as a take-ordered operator: each task keeps its own k best rows, so only
    k rows per task are exchanged and the final numbering runs over k rows.
    """
    from pyspark.sql import Window

    head = ranked.orderBy(*order).limit(k)
    return head.select(F.row_number().over(Window.orderBy(*order)).alias(rank), *ranked.columns)
