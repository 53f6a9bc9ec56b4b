"""Statistical summaries and models of weekly series: quantiles, regression baselines, stratified samples.

Model fitting follows one pattern: Spark aggregates the sufficient statistics of every group (sums of
products for least squares) with partial aggregation, and only the tiny per-group systems are solved in an
Arrow-batched pandas UDF. No group's rows ever leave the JVM.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from seasonscope.operators.weekly import iso_week_number, iso_year


def approx_quantiles(values: DataFrame, key: str, value: str, accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate 50th, 90th and 99th percentiles of ``value`` per ``key``.

    ``percentile_approx`` keeps a mergeable sketch per group whose rank error is at most ``n / accuracy``.
    """
    qs = F.percentile_approx(value, [0.5, 0.9, 0.99], accuracy)
    return values.groupBy(key).agg(F.count(value).alias("n"), qs.alias("_q")).select(
        key, "n", F.col("_q")[0].alias("q50"), F.col("_q")[1].alias("q90"), F.col("_q")[2].alias("q99")
    )


# Length of the mean year in weeks, the period of the seasonal terms of the baseline regression.
WEEKS_PER_YEAR = 52.1775


def _features(monday: Column, week_number: Column, origin: str) -> list[Column]:
    t = F.datediff(monday, F.lit(origin).cast("date")) / F.lit(365.25)
    angle = F.lit(2 * math.pi) * week_number / F.lit(WEEKS_PER_YEAR)
    return [F.lit(1.0), t, F.sin(angle), F.cos(angle)]


def _solve_normal_equations(n_features: int) -> Column:
    """A pandas UDF solving ``X'X b = X'y`` for a batch of groups at once (one row per group)."""

    def solve(xtx: pd.Series, xty: pd.Series) -> pd.Series:
        if len(xtx) == 0:
            return pd.Series([], dtype=object)
        a = np.stack([np.asarray(v, dtype=float).reshape(n_features, n_features) for v in xtx])
        b = np.stack([np.asarray(v, dtype=float) for v in xty])
        try:
            sol = np.linalg.solve(a, b[..., None])[..., 0]
        except np.linalg.LinAlgError:
            sol = np.stack([np.linalg.lstsq(m, v, rcond=None)[0] for m, v in zip(a, b)])
        return pd.Series(list(sol))

    return pandas_udf(solve, "array<double>")


def seasonal_trend_baseline(
    totals: DataFrame,
    fit_years: tuple[int, int] = (2015, 2019),
    predict_years: tuple[int, int] = (2020, 2024),
    min_weeks: int = 104,
    origin: str = "2015-01-05",
) -> DataFrame:
    """Expected weekly values from ``a + b t + c sin(2 pi n / 52.1775) + d cos(2 pi n / 52.1775)`` fitted
    per geo by least squares on the fit years, and the excess of the predict years over it."""
    x = _features(F.col("monday"), iso_week_number(), origin)
    k = len(x)
    fit = totals.where(iso_year().between(*fit_years)).select(
        "geo", F.array(*x).alias("_x"), F.col("value").alias("_y")
    )
    sums = fit.groupBy("geo").agg(
        F.count(F.lit(1)).alias("_n"),
        F.array(*[F.sum(F.col("_x")[i] * F.col("_x")[j]) for i in range(k) for j in range(k)]).alias("_xtx"),
        F.array(*[F.sum(F.col("_x")[i] * F.col("_y")) for i in range(k)]).alias("_xty"),
    ).where(F.col("_n") >= F.lit(min_weeks))
    coefficients = sums.select("geo", _solve_normal_equations(k)(F.col("_xtx"), F.col("_xty")).alias("_b"))
    target = totals.where(iso_year().between(*predict_years)).select(
        "geo", "week", "value", F.array(*x).alias("_x")
    )
    joined = target.join(coefficients, "geo")
    expected = sum((F.col("_b")[i] * F.col("_x")[i] for i in range(k)), F.lit(0.0))
    return joined.select(
        "geo", "week", "value", expected.alias("expected"), (F.col("value") - expected).alias("excess")
    )


def stratified_sample(series: DataFrame, strata: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Choose ``max(1, round(fraction x n))`` members of every stratum of ``n`` members, at random by seed.

    Members are ordered by a seeded hash of their identity, so the choice is repeatable and independent of
    partitioning; the ranking window runs over members (series), never over their rows.
    """
    members = [c for c in series.columns if c != strata]
    counted = series.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(strata)))
    take = F.greatest(F.lit(1), F.round(F.col("_n") * F.lit(fraction)).cast("long"))
    order = F.xxhash64(F.lit(seed), *[F.col(c) for c in members])
    ranked = counted.withColumn("_r", F.row_number().over(Window.partitionBy(strata).orderBy(order, *members)))
    return ranked.where(F.col("_r") <= take).select(strata, *members)
