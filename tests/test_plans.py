"""Physical plans of core queries: no Python evaluation, filters pushed to the scan, partial aggregation."""

from __future__ import annotations

import os

import pytest
from seasonscope.plans import feed, series, snapshot
from tests.conftest import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root():
    return os.path.join(data_root(), "sf0.001")


@pytest.mark.parametrize(
    "query",
    [snapshot.monthly_avg, snapshot.seasonality, snapshot.panel_series, series.clean_weekly_series,
     feed.feed_latest_values, feed.revision_history],
)
def test_no_python_evaluation(spark, root, query):
    plan = _plan(query(spark, root))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_monthly_means_aggregate_partially_before_the_shuffle(spark, root):
    plan = _plan(snapshot.monthly_avg(spark, root))
    assert "partial_avg" in plan
    assert plan.index("partial_avg") > plan.index("Exchange hashpartitioning")


def test_total_series_filter_reaches_the_scan(spark, root):
    plan = _plan(series.spike_weeks(spark, root))
    assert "PushedFilters: [IsNotNull(sex), EqualTo(sex,T)]" in plan


def test_feed_scan_reads_only_needed_columns(spark, root):
    plan = _plan(feed.malformed_week_labels(spark, root))
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "ReadSchema: struct<release_id:bigint,time_period:string>" in scan


def test_revision_history_shuffles_once(spark, root):
    assert _plan(feed.revision_history(spark, root)).count("Exchange hashpartitioning") == 1


def test_revisions_by_lag_need_no_join(spark, root):
    assert "Join" not in _plan(feed.revision_by_lag(spark, root))


@pytest.mark.parametrize(
    "query",
    [series.rolling_4week_mean, series.gap_fill_linear, series.monthly_totals_apportioned, series.changepoint_detection],
)
def test_weekly_series_are_shuffled_once(spark, root, query):
    assert _plan(query(spark, root)).count("Exchange hashpartitioning") == 1


def test_death_rates_do_not_sort_weekly_values(spark, root):
    plan = _plan(series.weekly_death_rate(spark, root))
    assert "ShuffledHashJoin" in plan and "Sort " not in plan
