"""Approximate, sampled and fitted results checked against brute-force computations on small tables."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from seasonscope.plans import feed, series
from tests.conftest import data_root


@pytest.fixture(scope="module")
def root():
    return os.path.join(data_root(), "sf0.001")


def test_approx_distinct_within_tolerance(spark, root):
    got = feed.approx_distinct_series(spark, root).toPandas().set_index("country")
    valid = feed.valid_feed(spark, root)
    from seasonscope.operators.geo import resolve_country
    from seasonscope.sources import tables

    exact = (
        resolve_country(valid, tables.geo_names(spark, root), tables.geo_regions(spark, root))
        .groupBy("country")
        .agg(F.count_distinct("geo").alias("g"), F.count_distinct("geo", "sex").alias("s"))
        .toPandas()
        .set_index("country")
    )
    assert set(got.index) == set(exact.index)
    for country, row in exact.iterrows():
        for est, true in ((got.at[country, "approx_geos"], row["g"]), (got.at[country, "approx_series"], row["s"])):
            allowed = 1 if true < 20 else 0.05 * true
            assert abs(est - true) <= allowed


def test_approx_quantiles_within_rank_error(spark, root):
    got = series.approx_weekly_quantiles(spark, root).toPandas().set_index("geo")
    values = series._totals(spark, root).select("geo", "value").toPandas()
    for geo, group in values.groupby("geo"):
        v = np.sort(group["value"].to_numpy())
        n = len(v)
        assert got.at[geo, "n"] == n
        for q, col in ((0.5, "q50"), (0.9, "q90"), (0.99, "q99")):
            exact_rank = math.ceil(q * n)
            slack = math.ceil(0.01 * n)
            ranks = [i + 1 for i in range(n) if v[i] == got.at[geo, col]]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= slack


def test_top_revised_series_within_tolerance(spark, root):
    got = feed.approx_top_revised_series(spark, root).toPandas()
    counts = feed.valid_feed(spark, root).groupBy("geo", "sex").count().toPandas()
    n = counts["count"].sum()
    ordered = counts.sort_values("count", ascending=False)["count"].to_list()
    c20 = ordered[19] if len(ordered) >= 20 else 0
    exact = {(r.geo, r.sex): r.count for r in counts.itertuples()}
    assert len(got) == min(20, len(counts))
    for r in got.itertuples():
        assert exact[(r.geo, r.sex)] >= c20 - 0.01 * n
        assert abs(r.approx_rows - exact[(r.geo, r.sex)]) <= 0.01 * n
    returned = {(r.geo, r.sex) for r in got.itertuples()}
    for key, c in exact.items():
        if c > c20 + 0.01 * n:
            assert key in returned


def test_stratified_sample_laws(spark, root):
    sample = series.stratified_series_sample(spark, root, seed=7)
    again = series.stratified_series_sample(spark, root, seed=7)
    assert sample.exceptAll(again).count() == 0
    values = series.clean_weekly_series(spark, root)
    from seasonscope.operators.geo import resolve_country
    from seasonscope.sources import tables

    located = resolve_country(values.select("geo", "sex").distinct(), tables.geo_names(spark, root),
                              tables.geo_regions(spark, root)).toPandas()
    chosen = sample.select("geo", "sex").distinct().toPandas().merge(located, on=["geo", "sex"])
    per_country = located.groupby("country").size()
    picked = chosen.groupby("country").size()
    for country, n in per_country.items():
        assert picked.get(country, 0) == max(1, int(math.floor(0.1 * n + 0.5)))
    # every chosen series comes whole, and nothing outside the clean series
    whole = values.join(sample.select("geo", "sex").distinct(), ["geo", "sex"], "left_semi")
    assert whole.exceptAll(sample).count() == 0 and sample.exceptAll(values).count() == 0


def test_regression_baseline_matches_least_squares(spark, root):
    got = series.expected_deaths_baseline(spark, root).toPandas()
    totals = series._totals(spark, root).toPandas()
    totals["year"] = totals["week"].str[:4].astype(int)
    totals["n"] = totals["week"].str[6:8].astype(int)
    totals["t"] = (pd.to_datetime(totals["monday"]) - pd.Timestamp("2015-01-05")).dt.days / 365.25
    checked = 0
    for geo, g in totals.groupby("geo"):
        fit = g[g["year"].between(2015, 2019)]
        if len(fit) < 104:
            assert geo not in set(got["geo"])
            continue
        x = np.column_stack([np.ones(len(fit)), fit["t"], np.sin(2 * np.pi * fit["n"] / 52.1775),
                             np.cos(2 * np.pi * fit["n"] / 52.1775)])
        b = np.linalg.lstsq(x, fit["value"].to_numpy(), rcond=None)[0]
        target = g[g["year"].between(2020, 2024)]
        xt = np.column_stack([np.ones(len(target)), target["t"], np.sin(2 * np.pi * target["n"] / 52.1775),
                              np.cos(2 * np.pi * target["n"] / 52.1775)])
        expected = dict(zip(target["week"], xt @ b))
        mine = got[got["geo"] == geo].set_index("week")["expected"]
        assert len(mine) == len(expected)
        for week, value in expected.items():
            assert math.isclose(mine[week], value, rel_tol=1e-6, abs_tol=1e-6)
        checked += 1
    assert checked > 0


def test_population_interpolation_brute_force(spark, root):
    got = series.population_weekly_interpolated(spark, root).toPandas()
    pop = spark.read.parquet(os.path.join(root, "geo_population.parquet")).toPandas()
    points = pop.groupby(["geo", "sex", "year"])["persons"].mean().dropna().reset_index()
    sample = points.groupby(["geo", "sex"]).filter(lambda g: len(g) >= 2)[["geo", "sex"]].drop_duplicates().head(5)
    mondays = pd.date_range("2000-01-03", "2024-12-23", freq="7D")
    for key in sample.itertuples(index=False):
        pts = points[(points.geo == key.geo) & (points.sex == key.sex)].sort_values("year")
        xs = [pd.Timestamp(int(y), 1, 1) for y in pts["year"]]
        ys = pts["persons"].to_list()
        mine = got[(got.geo == key.geo) & (got.sex == key.sex)].set_index("week")["population"]
        assert len(mine) == len(mondays)
        for monday in mondays[::37]:
            thursday = monday + pd.Timedelta(days=3)
            iso = monday.isocalendar()
            label = f"{iso.year:04d}-W{iso.week:02d}"
            if thursday <= xs[0]:
                expected = ys[0]
            elif thursday >= xs[-1]:
                expected = ys[-1]
            else:
                i = max(j for j in range(len(xs)) if xs[j] <= thursday)
                expected = ys[i] + (ys[i + 1] - ys[i]) * (thursday - xs[i]).days / (xs[i + 1] - xs[i]).days
            assert math.isclose(mine[label], expected, rel_tol=1e-9)


def test_decomposition_brute_force(spark, root):
    got = series.seasonal_decomposition(spark, root).toPandas()
    filled = series.gap_fill_linear(spark, root).where(F.col("sex") == "T").toPandas()
    geo = filled.groupby("geo").size().idxmax()
    g = filled[filled.geo == geo].sort_values("week").reset_index(drop=True)
    v = g["value"].to_numpy()
    trend = np.full(len(v), np.nan)
    for p in range(26, len(v) - 26):
        trend[p] = (0.5 * v[p - 26] + v[p - 25:p + 26].sum() + 0.5 * v[p + 26]) / 52
    g["trend"] = trend
    g["n"] = g["week"].str[6:8].astype(int)
    raw = (g["value"] - g["trend"]).groupby(g["n"]).mean()
    centre = raw[raw.index <= 52].mean()
    seasonal = raw - centre
    mine = got[got.geo == geo].set_index("week")
    for row in g.itertuples():
        m = mine.loc[row.week]
        if np.isnan(row.trend):
            assert m["trend"] is None or np.isnan(m["trend"])
        else:
            assert math.isclose(m["trend"], row.trend, rel_tol=1e-9, abs_tol=1e-9)
        s = seasonal.get(row.n, np.nan)
        if not np.isnan(s):
            assert math.isclose(m["seasonal"], s, rel_tol=1e-9, abs_tol=1e-9)


def _brute_force_top5(profiles: pd.DataFrame) -> dict:
    x = profiles[[f"m{m}" for m in range(1, 13)]].to_numpy()
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    sims = u @ u.T
    names = list(zip(profiles.geo, profiles.sex))
    out = {}
    for i, key in enumerate(names):
        order = sorted((j for j in range(len(names)) if j != i), key=lambda j: (-sims[i, j], names[j][0], names[j][1]))
        out[key] = [(names[j], sims[i, j]) for j in order[:5]]
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_exact_profile_neighbours_match_all_pairs(spark, folder):
    from seasonscope.plans import snapshot

    root = os.path.join(data_root(), folder)
    if not os.path.isdir(root):
        pytest.skip("folder absent")
    expected = _brute_force_top5(snapshot._series_profiles(spark, root).toPandas())
    got = snapshot.profile_similarity_top5(spark, root).toPandas()
    assert len(got) == sum(len(v) for v in expected.values())
    for r in got.itertuples():
        other, sim = expected[(r.geo, r.sex)][r.rank - 1]
        assert (r.other_geo, r.other_sex) == other
        assert math.isclose(r.similarity, sim, rel_tol=1e-9, abs_tol=1e-12)


def test_approximate_profile_neighbours_recall(spark, root):
    from seasonscope.plans import snapshot

    expected = _brute_force_top5(snapshot._series_profiles(spark, root).toPandas())
    got = snapshot.approx_similar_profiles(spark, root).toPandas()
    exact_pairs = {(k, o) for k, v in expected.items() for o, _ in v}
    got_pairs = {((r.geo, r.sex), (r.other_geo, r.other_sex)) for r in got.itertuples()}
    assert all(k != o for k, o in got_pairs)
    assert len(exact_pairs & got_pairs) >= 0.8 * len(exact_pairs)
    assert got.groupby(["geo", "sex"]).size().max() <= 5
