"""Clean weekly series and the time-series operators built on them.

The clean series ``W`` has one value per ``(geo, sex, week)``: the number of a usable cell with its status
flag split off, repeated series merged (greatest value wins). It is produced by one shuffle of whole series, in
which exact copies collapse beforehand, so a series stored in thousands of copies costs no more than one stored
once. Every operator below works per series on ``W``, where a series holds at most one row per ISO week; windows
are therefore bounded by the length of the calendar, not by the data, and find each series in one task already.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seasonscope.functions.cells import usable_flag, usable_value
from seasonscope.functions.weeks import iso_label_of_monday, iso_weeks_in_year, label_iso_monday, season_of_month
from seasonscope.sources.wide import unpivot_series
from seasonscope.sources.workspace import ensure_checkpoint_dir

SERIES = ("geo", "sex")


def iso_year(week: Column | None = None) -> Column:
    return F.substring(week if week is not None else F.col("week"), 1, 4).cast("int")


def iso_week_number(week: Column | None = None) -> Column:
    return F.substring(week if week is not None else F.col("week"), 7, 2).cast("int")


def _better_cell(a: Column, b: Column) -> Column:
    """Of two cells of a series-week, the one with the greatest value, then without a flag, then with the smallest flag."""
    value, other = usable_value(a), usable_value(b)
    flag, other_flag = usable_flag(a), usable_flag(b)
    smaller_flag = flag.isNotNull() & (other_flag.isNull() | (other_flag < flag))
    return F.when(value.isNull() | (other > value) | ((other == value) & smaller_flag), b).otherwise(a)


def weekly_values(wide: DataFrame) -> DataFrame:
    """``W``: ``geo, sex, week, monday, value, flag`` - one usable value per series and ISO week."""
    cell = F.col("cell")
    return unpivot_series(wide, SERIES, _better_cell).select(
        *SERIES, "week", "monday", usable_value(cell).alias("value"), usable_flag(cell).alias("flag")
    ).where(F.col("value").isNotNull())


def total_series(weekly: DataFrame) -> DataFrame:
    """The sex ``T`` rows of ``W``."""
    return weekly.where(F.col("sex") == F.lit("T"))


def _day_number(date: Column) -> Column:
    return F.unix_date(date)


def rolling_mean(weekly: DataFrame, weeks: int = 4) -> DataFrame:
    """Mean of this week and the ``weeks - 1`` calendar weeks before it, over the values present."""
    w = (
        Window.partitionBy(*SERIES)
        .orderBy(_day_number(F.col("monday")))
        .rangeBetween(-7 * (weeks - 1), 0)
    )
    return weekly.select(
        *SERIES,
        "week",
        "value",
        F.avg("value").over(w).alias(f"avg_{weeks}w"),
        F.count("value").over(w).cast("int").alias("weeks_used"),
    )


def year_over_year(weekly: DataFrame) -> DataFrame:
    """Change against the same ISO week number of the previous ISO year."""
    w = Window.partitionBy(*SERIES, iso_week_number()).orderBy(iso_year())
    prev_year = F.lag(iso_year()).over(w)
    prev = F.when(prev_year == iso_year() - F.lit(1), F.lag("value").over(w))
    out = weekly.select(*SERIES, "week", "value", prev.alias("prev_value"))
    change = F.col("value") - F.col("prev_value")
    return out.select(
        "*",
        change.alias("change"),
        F.when(F.col("prev_value") != F.lit(0), F.lit(100.0) * change / F.col("prev_value")).alias("pct_change"),
    )


def cumulative_in_year(weekly: DataFrame) -> DataFrame:
    """Running total of each series within its ISO year."""
    w = Window.partitionBy(*SERIES, iso_year()).orderBy("week").rowsBetween(Window.unboundedPreceding, 0)
    return weekly.select(*SERIES, "week", "value", F.sum("value").over(w).alias("cum_value"))


def annual_peaks(weekly: DataFrame) -> DataFrame:
    """Peak week (earliest on ties), its value, the number of weeks and the total of each series-year."""
    agg = weekly.groupBy(*SERIES, iso_year().alias("iso_year")).agg(
        F.min(F.struct((-F.col("value")).alias("nv"), "week")).alias("_peak"),
        F.count(F.lit(1)).alias("weeks"),
        F.sum("value").alias("annual_total"),
    )
    return agg.select(
        *SERIES,
        "iso_year",
        F.col("_peak.week").alias("peak_week"),
        (-F.col("_peak.nv")).alias("peak_value"),
        "weeks",
        "annual_total",
    )


def _next_present(weekly: DataFrame) -> DataFrame:
    w = Window.partitionBy(*SERIES).orderBy("monday")
    return weekly.select(
        "*",
        F.lead("monday").over(w).alias("_next_monday"),
        F.lead("value").over(w).alias("_next_value"),
    )


def series_gaps(weekly: DataFrame) -> DataFrame:
    """Maximal runs of missing ISO weeks between a series' first and last value."""
    nxt = _next_present(weekly)
    missing = (F.datediff(F.col("_next_monday"), F.col("monday")) / F.lit(7)).cast("int") - F.lit(1)
    gaps = nxt.where(missing > F.lit(0))
    return gaps.select(
        *SERIES,
        iso_label_of_monday(F.date_add(F.col("monday"), 7)).alias("gap_start"),
        iso_label_of_monday(F.date_sub(F.col("_next_monday"), 7)).alias("gap_end"),
        missing.alias("weeks"),
    )


def linear_fill(weekly: DataFrame) -> DataFrame:
    """Every ISO week from a series' first to last value; missing weeks interpolated linearly.

    Each present week expands into itself plus the missing weeks up to the next present one, so the
    interpolation needs one window and a generator, not a join against a calendar.
    """
    nxt = _next_present(weekly)
    span = F.coalesce((F.datediff(F.col("_next_monday"), F.col("monday")) / F.lit(7)).cast("int"), F.lit(1))
    expanded = nxt.select(
        *SERIES,
        "monday",
        "value",
        "_next_value",
        span.alias("_d"),
        F.explode(F.sequence(F.lit(0), span - F.lit(1))).alias("_k"),
    )
    monday = F.date_add(F.col("monday"), F.col("_k") * F.lit(7))
    value = F.when(F.col("_k") == F.lit(0), F.col("value")).otherwise(
        F.col("value") + (F.col("_next_value") - F.col("value")) * F.col("_k") / F.col("_d")
    )
    return expanded.select(
        *SERIES,
        iso_label_of_monday(monday).alias("week"),
        value.alias("value"),
        (F.col("_k") > F.lit(0)).alias("filled"),
    )


def month_shares(weekly: DataFrame) -> DataFrame:
    """Split each week's value evenly over its 7 days and sum by calendar month of those days.

    A week touches at most two months, so it expands into at most two ``(year, month, days, share)`` rows.
    """
    monday = F.col("monday")
    first_days = F.least(F.datediff(F.last_day(monday), monday) + F.lit(1), F.lit(7))
    parts = F.array(
        F.struct(F.year(monday).alias("year"), F.month(monday).alias("month"), first_days.alias("days")),
        F.struct(
            F.year(F.date_add(monday, 6)).alias("year"),
            F.month(F.date_add(monday, 6)).alias("month"),
            (F.lit(7) - first_days).alias("days"),
        ),
    )
    exploded = weekly.select(*SERIES, "value", F.inline(parts)).where(F.col("days") > F.lit(0))
    return exploded.select(*SERIES, "year", "month", "days", (F.col("value") * F.col("days") / F.lit(7)).alias("share"))


def monthly_totals(weekly: DataFrame) -> DataFrame:
    """Calendar-month totals of apportioned weekly values, with the days covered and completeness."""
    shares = month_shares(weekly)
    agg = shares.groupBy(*SERIES, "year", "month").agg(
        F.sum("share").alias("total"), F.sum("days").cast("int").alias("days_covered")
    )
    days_in_month = F.dayofmonth(F.last_day(F.make_date(F.col("year"), F.col("month"), F.lit(1))))
    return agg.withColumn("complete", F.col("days_covered") == days_in_month)


def flu_seasons(weekly: DataFrame) -> DataFrame:
    """Totals per winter season (ISO week 40 to week 20 of the next year) with the peak week."""
    year = iso_year()
    n = iso_week_number()
    season = (
        F.when(n >= F.lit(40), F.format_string("%d/%d", year, year + F.lit(1)))
        .when(n <= F.lit(20), F.format_string("%d/%d", year - F.lit(1), year))
    )
    seasonal = weekly.select(*SERIES, "week", "value", season.alias("season")).where(F.col("season").isNotNull())
    agg = seasonal.groupBy(*SERIES, "season").agg(
        F.count(F.lit(1)).alias("weeks"),
        F.sum("value").alias("total"),
        F.min(F.struct((-F.col("value")).alias("nv"), "week")).alias("_peak"),
    )
    return agg.select(*SERIES, "season", "weeks", "total", F.col("_peak.week").alias("peak_week"))


def completeness(weekly: DataFrame) -> DataFrame:
    """Share of the ISO weeks of each year that have a value, per series."""
    agg = weekly.groupBy(*SERIES, iso_year().alias("iso_year")).agg(F.count(F.lit(1)).alias("weeks_present"))
    total = iso_weeks_in_year(F.col("iso_year")).cast("int")
    return agg.select(
        *SERIES,
        "iso_year",
        "weeks_present",
        total.alias("weeks_total"),
        (F.col("weeks_present") / total).alias("completeness"),
    )


def season_year_means(weekly: DataFrame) -> DataFrame:
    """Mean per series, season and season-year; a week is dated by its Thursday, December counts forward."""
    thursday = F.date_add(F.col("monday"), 3)
    season_year = F.year(thursday) + F.when(F.month(thursday) == F.lit(12), F.lit(1)).otherwise(F.lit(0))
    dated = weekly.select(
        *SERIES, "value", season_year.alias("season_year"), season_of_month(F.month(thursday)).alias("season")
    )
    return dated.groupBy(*SERIES, "season_year", "season").agg(
        F.count(F.lit(1)).alias("weeks"), F.avg("value").alias("avg_deaths")
    )


def week_baselines(totals: DataFrame, years: tuple[int, int] = (2015, 2019)) -> DataFrame:
    """``geo, _n, baseline, baseline_weeks``: mean of the values of each ISO week number in the given years."""
    return (
        totals.where(iso_year().between(*years))
        .groupBy("geo", iso_week_number().alias("_n"))
        .agg(F.avg("value").alias("baseline"), F.count(F.lit(1)).alias("baseline_weeks"))
    )


def weekly_excess(
    totals: DataFrame, base_years: tuple[int, int] = (2015, 2019), years: tuple[int, int] = (2020, 2024)
) -> DataFrame:
    """Excess over the mean of the same ISO week number in the base years (week 53 uses week 52)."""
    base = week_baselines(totals, base_years)
    target = totals.where(iso_year().between(*years)).select(
        "geo", "week", "value", F.least(iso_week_number(), F.lit(52)).alias("_n")
    )
    joined = target.join(base, ["geo", "_n"])
    excess = F.col("value") - F.col("baseline")
    return joined.select(
        "geo",
        "week",
        "value",
        "baseline",
        "baseline_weeks",
        excess.alias("excess"),
        F.when(F.col("baseline") != F.lit(0), F.lit(100.0) * excess / F.col("baseline")).alias("pscore"),
    )


def rank_by_excess_rate(excess: DataFrame, population: DataFrame, regions: DataFrame) -> DataFrame:
    """Regions ranked within their country by total excess per 100,000 inhabitants (dense rank, 1 = highest).

    ``excess`` has ``geo, excess`` per week, ``population`` has ``geo, population``. Regions without excess or without a
    positive population are neither returned nor ranked. A country's window holds one row per region.
    """
    sums = excess.groupBy("geo").agg(F.count(F.lit(1)).alias("weeks"), F.sum("excess").alias("excess"))
    rated = (
        sums.join(regions.select("geo", "country"), "geo")
        .join(population.where(F.col("population") > F.lit(0)), "geo")
        .withColumn("excess_per_100k", F.col("excess") / F.col("population") * F.lit(100000.0))
    )
    w = Window.partitionBy("country").orderBy(F.col("excess_per_100k").desc())
    return rated.select(
        "country", "geo", "weeks", "excess", "population", "excess_per_100k",
        F.dense_rank().over(w).cast("int").alias("rank"),
    )


def monthly_pscores(
    totals: DataFrame, base_years: tuple[int, int] = (2016, 2019), years: tuple[int, int] = (2020, 2024)
) -> DataFrame:
    """P-score of complete months against the mean complete total of the same month in the base years."""
    months = monthly_totals(totals).where(F.col("complete"))
    base = (
        months.where(F.col("year").between(*base_years))
        .groupBy("geo", "month")
        .agg(F.avg("total").alias("baseline"))
    )
    target = months.where(F.col("year").between(*years)).select("geo", "year", "month", "total")
    joined = target.join(base, ["geo", "month"]).where(F.col("baseline") > F.lit(0))
    return joined.select(
        "geo",
        "year",
        "month",
        "total",
        "baseline",
        (F.lit(100.0) * (F.col("total") - F.col("baseline")) / F.col("baseline")).alias("pscore"),
    )


def spikes(totals: DataFrame, years_back: int = 5, min_years: int = 3, z_limit: float = 3.0) -> DataFrame:
    """Weeks whose z-score against the same week number of the previous years exceeds ``z_limit``."""
    w = Window.partitionBy("geo", iso_week_number()).orderBy(iso_year()).rangeBetween(-years_back, -1)
    scored = totals.select(
        "geo",
        "week",
        "value",
        F.avg("value").over(w).alias("ref_mean"),
        F.stddev_samp("value").over(w).alias("ref_sd"),
        F.count("value").over(w).cast("int").alias("ref_years"),
    ).where(F.col("ref_years") >= F.lit(min_years))
    z = F.when(F.col("ref_sd") != F.lit(0), (F.col("value") - F.col("ref_mean")) / F.col("ref_sd"))
    return scored.select("geo", "week", "value", "ref_mean", "ref_sd", z.alias("z"), "ref_years").where(
        F.col("z") > F.lit(z_limit)
    )


def classical_decomposition(filled: DataFrame, period: int = 52) -> DataFrame:
    """Additive decomposition of consecutive weekly values: centred moving-average trend, week-of-year
    seasonal component (centred to mean zero), and residual.

    The trend needs all ``period + 1`` weeks around a week. Positions are strictly increasing week numbers,
    so the span is complete exactly when the rows ``period / 2`` before and after sit that many weeks away;
    one sliding sum then gives the trend. The trended frame feeds both the seasonal means and the output,
    so it is checkpointed once instead of being computed twice.
    """
    half = period // 2
    w = Window.partitionBy("geo").orderBy("_pos")
    positioned = filled.select(
        "geo",
        "week",
        "value",
        (_day_number(label_iso_monday(F.col("week"))) / F.lit(7)).cast("long").alias("_pos"),
    )
    window_sum = F.sum("value").over(w.rowsBetween(-half, half))
    ends = F.lag("value", half).over(w) + F.lead("value", half).over(w)
    complete = (F.lag("_pos", half).over(w) == F.col("_pos") - F.lit(half)) & (
        F.lead("_pos", half).over(w) == F.col("_pos") + F.lit(half)
    )
    trend = F.when(complete, (window_sum - F.lit(0.5) * ends) / F.lit(period))
    ensure_checkpoint_dir(filled.sparkSession)
    trended = positioned.select(
        "geo", "week", "value", trend.alias("trend"), iso_week_number().alias("_n")
    ).checkpoint(eager=True)
    raw = (
        trended.where(F.col("trend").isNotNull())
        .groupBy("geo", "_n")
        .agg(F.avg(F.col("value") - F.col("trend")).alias("_raw"))
    )
    centre = raw.where(F.col("_n") <= F.lit(period)).groupBy("geo").agg(F.avg("_raw").alias("_centre"))
    seasonal = raw.join(centre, "geo").select("geo", "_n", (F.col("_raw") - F.col("_centre")).alias("seasonal"))
    out = trended.join(seasonal, ["geo", "_n"], "left")
    return out.select(
        "geo",
        "week",
        "value",
        "trend",
        "seasonal",
        (F.col("value") - F.col("trend") - F.col("seasonal")).alias("residual"),
    )
