"""The whole seasonality job on a small edge-case table written as CSV by the test."""

from __future__ import annotations

import datetime as dt
import gzip
import os

import pytest
from pyspark.sql import functions as F

from seasonscope.operators.panels import series_points
from seasonscope.operators.seasonality import monthly_means, seasonality_ranking
from seasonscope.plans.job import run_seasonality_job
from seasonscope.sources.wide import observations, read_csv_cells, read_wide_csv, unpivot_weeks

# A made-up export in the office's CSV layout: pooled sexes (PL), threshold edges (EU27_2020, DE),
# a four-way tie (EL), padding, fractions and flags (FR), one season only (AD), only unparseable cells
# (UK) and only empty cells (LI).
EDGE_CSV = """freq,sex,unit,geo\\TIME_PERIOD,2020-W01,2020-W02,2020-W06,2020-W14,2020-W27,2020-W40,2020-W53
W,F,NR,PL,100,200,450,100,50,80,:
W,M,NR,PL,100,200,450,125,70,100,:
W,T,NR,PL,200,400,900,225,120,180,:
W,T,NR,DE,2500,2500,2500,2000,1000,1500,2500
W,T,NR,EU27_2020,2501,2501,2501,2000,1000,1500,2501
W,T,NR,EL,7,7,7,7,7,7,7
W,T,NR,FR,,,,12.7, 30 ,15 p,
W,T,NR,AD,2,3,,,,,
W,T,NR,UK,:,:,:,:,:,:,:
W,T,NR,LI,,,,,,,
"""

EXPECTED_RANKING = [
    ("EU27_2020", "Winter", 2501.0, "Summer", 1000.0, 1501.0, True),
    ("DE", "Winter", 2500.0, "Summer", 1000.0, 1500.0, False),
    ("PL", "Winter", 400.0, "Summer", 80.0, 320.0, False),
    ("FR", "Summer", 30.0, "Spring", 12.0, 18.0, False),
    ("AD", "Winter", 2.5, "Winter", 2.5, 0.0, False),
    ("EL", "Winter", 7.0, "Winter", 7.0, 0.0, False),
    ("UK", None, None, None, None, None, None),
]


@pytest.fixture()
def edge_csv(tmp_path):
    path = tmp_path / "edge.csv"
    path.write_text(EDGE_CSV, encoding="utf-8")
    return str(path)


@pytest.fixture()
def names(spark):
    # a made-up lookup; EL is deliberately left without a name
    return spark.createDataFrame(
        [("EU27_2020", "EU"), ("PL", "Polska"), ("FR", "France"), ("DE", "Deutschland"), ("AD", "Andorra")],
        "geo string, name string",
    )


def test_counts_of_the_stages(spark, edge_csv):
    wide = read_wide_csv(spark, edge_csv)
    assert "geo" in wide.columns
    assert unpivot_weeks(wide).count() == 54
    obs = observations(wide)
    assert obs.where(F.col("deaths").isNotNull() & F.col("date").isNotNull()).count() == 43
    assert series_points(obs).count() == 31
    assert monthly_means(obs).count() == 34


def test_ranking(spark, edge_csv):
    ranking = seasonality_ranking(monthly_means(observations(read_wide_csv(spark, edge_csv))))
    got = [tuple(r) for r in ranking.collect()]
    assert got == EXPECTED_RANKING


def test_pooled_monthly_means_of_pl(spark, edge_csv):
    monthly = monthly_means(observations(read_wide_csv(spark, edge_csv))).where(F.col("country") == "PL")
    got = {r["month"]: r["avg_deaths"] for r in monthly.collect()}
    assert got == {1: 200.0, 2: 600.0, 4: 150.0, 7: 80.0, 9: 120.0, 12: None}


def test_panels(spark, edge_csv):
    points = series_points(observations(read_wide_csv(spark, edge_csv)))
    panels = {(r["panel"], r["series"]) for r in points.select("panel", "series").distinct().collect()}
    assert panels == {("PL", "PL"), ("DE", "DE"), ("EU", "EU"), ("FR", "FR"), ("rest", "AD"), ("rest", "EL")}
    pl_first = points.where((F.col("series") == "PL") & (F.col("date") == dt.date(2020, 1, 1))).first()
    assert pl_first["deaths"] == 200


def test_parquet_and_csv_sources_agree(spark, edge_csv, tmp_path):
    wide = read_wide_csv(spark, edge_csv)
    parquet = str(tmp_path / "wide.parquet")
    wide.write.parquet(parquet)
    from seasonscope.sources.wide import read_wide_parquet

    a = seasonality_ranking(monthly_means(observations(wide)))
    b = seasonality_ranking(monthly_means(observations(read_wide_parquet(spark, parquet))))
    assert a.collect() == b.collect()


def test_unpivot_requires_week_columns(spark):
    df = spark.createDataFrame([("W", "T", "NR", "PL")], "freq string, sex string, unit string, geo string")
    with pytest.raises(ValueError):
        unpivot_weeks(df)


def scans(df):
    return df._jdf.queryExecution().executedPlan().toString().count("FileScan csv")


def test_text_is_scanned_once(spark, edge_csv):
    assert scans(monthly_means(observations(read_wide_csv(spark, edge_csv)))) == 1
    assert scans(read_csv_cells(spark, edge_csv)) == 1


def test_deliveries_with_differing_headers(spark, names, edge_csv, tmp_path):
    """Two files share a header, the third has other weeks and another order of columns, and is compressed."""
    lines = [line.split(",") for line in EDGE_CSV.strip().split("\n")]
    folder = tmp_path / "delivery"
    folder.mkdir()
    pick = lambda rows, order: "\n".join(",".join(row[k] for k in order) for row in rows)
    (folder / "a [1].csv").write_text(pick(lines[:4], range(7)))
    (folder / "b.csv").write_text(pick(lines[:1] + lines[4:], range(7)))
    with gzip.open(folder / "c.csv.gz", "wt") as file:
        file.write(pick(lines, [10, 3, 9, 2, 8, 1, 7, 0]))
    got, whole = read_csv_cells(spark, str(folder)), read_csv_cells(spark, edge_csv)
    assert scans(got) == 2 and got.exceptAll(whole).isEmpty() and whole.exceptAll(got).isEmpty()
    for name, source in (("one", edge_csv), ("many", str(folder))):
        run_seasonality_job(spark, source, names, str(tmp_path / name), source_format="csv")
    read = lambda name: (tmp_path / name / "seasonality_by_season").glob("part-*")
    assert [p.read_text() for p in read("one")] == [p.read_text() for p in read("many")]


def test_cells_come_back_as_they_stand(spark, tmp_path):
    file = tmp_path / "odd.txt"
    file.write_text('2020-W02;freq;sex;unit;geo\\TIME_PERIOD;2020-W01\n" 1;2 ";W;;NR;PL;"say ""p"" \\"\n;W;T;NR;PL;""\n')
    assert {tuple(r) for r in read_csv_cells(spark, str(file), sep=";").collect()} == {
        ("W", "", "NR", "PL", "2020-W02", " 1;2 "), ("W", "", "NR", "PL", "2020-W01", 'say "p" \\')}
    file.write_text("freq,sex,unit,geo,notes\nW,T,NR,PL,x\n")
    with pytest.raises(ValueError, match="no week columns"):
        read_csv_cells(spark, str(file))
