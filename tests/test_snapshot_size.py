"""Steps over the wide snapshot that must stay cheap for many series, on made-up rows."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from seasonscope.operators.panels import series_points, snapshot_points
from seasonscope.plans import snapshot
from seasonscope.sources.wide import observations

# made-up rows: two codes of one panel, a repeated series with other values, an exact copy, unreadable cells
ROWS = [
    ("W", "F", "NR", "EU", "1", "5", None), ("W", "T", "NR", "EU27_2020", "2", ":", "7"), ("W", "T", "NR", "pl", "3", "4", ":"),
    ("W", "T", "NR", "PL", "9", "1 p", ":"), ("W", "T", "NR", "AT", "6", "8", "1"), ("W", "T", "NR", "AT", " 7 ", "2", None),
    ("W", "T", "NR", "AT", "6", "8", "1"), ("W", "M", "NR", "AT", "99", "99", "3.5"),
]
SCHEMA = "freq string, sex string, unit string, geo string, w2019_02 string, w2020_02 string, w2020_30 string"


def test_chart_points_are_merged_by_series(spark):
    wide = spark.createDataFrame(ROWS, SCHEMA)
    points = snapshot_points(wide)
    assert sorted(points.collect()) == sorted(series_points(observations(wide)).collect())
    assert "SortAggregate" not in points._jdf.queryExecution().toString()


def test_year_influence_reads_the_snapshot_once(spark, tmp_path):
    spark.createDataFrame(ROWS, SCHEMA).write.parquet(str(tmp_path / "deaths_wide.parquet"))
    influence = snapshot.seasonality_year_influence(spark, str(tmp_path))
    assert not [file for file in influence.inputFiles() if "deaths_wide" in os.path.dirname(file)]
    found = {(r.country, r.left_out): r.seasonality_index for r in influence.collect()}
    assert abs(found["AT", 2019] - (117 / 4 - 5 / 3)) < 1e-9 and found["AT", 2020] == 0
