"""Column expressions: lenient counts, usable values, cell kinds, week labels and calendar arithmetic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from seasonscope.functions.cells import cell_kind, lenient_count, usable_flag, usable_value
from seasonscope.functions.weeks import (
    iso_label_of_monday,
    is_iso_week_label,
    label_iso_monday,
    monday_of_label,
    reference_date,
    season_of_month,
)
from seasonscope.operators.weekly import weekly_values

# Cell tokens made up for the test, including deliberately malformed ones.
LENIENT_CASES = [
    ("12", 12),
    (" 12 ", 12),
    ("\t12\n", 12),
    ("\x7f12", 12),
    ("+12", 12),
    ("0000000000000012", 12),
    ("12.7", 12),
    ("12.", 12),
    ("-12", -12),
    ("-12.7", -12),
    (".5", 0),
    (".", 0),
    ("-.", 0),
    ("2147483647", 2147483647),
    ("-2147483648", -2147483648),
    ("", None),
    ("+", None),
    (":", None),
    ("12 p", None),
    ("1e3", None),
    ("1,234", None),
    ("12.7.1", None),
    ("12.x", None),
    ("2147483648", None),
    ("12 ", None),
    (None, None),
]


def test_lenient_count(spark):
    df = spark.createDataFrame([(c,) for c, _ in LENIENT_CASES], "cell string")
    got = [r[0] for r in df.select(lenient_count(F.col("cell"))).collect()]
    assert got == [expected for _, expected in LENIENT_CASES]


def test_lenient_count_under_both_ansi_settings(spark):
    df = spark.createDataFrame([(c,) for c, _ in LENIENT_CASES], "cell string")
    previous = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for setting in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", setting)
            got = [r[0] for r in df.select(lenient_count(F.col("cell"))).collect()]
            assert got == [expected for _, expected in LENIENT_CASES]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)


def test_usable_value_and_flag(spark):
    # made-up cells, some deliberately malformed
    cases = [
        ("1234", 1234.0, None),
        (" 1234 ", 1234.0, None),
        ("1234 p", 1234.0, "p"),
        ("1234 e", 1234.0, "e"),
        ("1234.5", 1234.5, None),
        (":", None, None),
        (": c", None, None),
        ("-5", None, None),
        ("12  p", None, None),
        ("1234.", None, None),
        (None, None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _, _ in cases], "cell string")
    got = [(r[0], r[1]) for r in df.select(usable_value(F.col("cell")), usable_flag(F.col("cell"))).collect()]
    assert got == [(v, f) for _, v, f in cases]


def test_cell_kind(spark):
    cases = [
        (None, "empty"),
        (" 12 ", "padded"),
        ("12", "number"),
        ("12 p", "provisional"),
        ("12 e", "estimated"),
        ("12.5", "fraction"),
        (":", "unavailable"),
        (": c", "confidential"),
        ("abc", "other"),
        ("", "other"),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "cell string")
    assert [r[0] for r in df.select(cell_kind(F.col("cell"))).collect()] == [k for _, k in cases]


def test_reference_date_and_iso_monday(spark):
    cases = [
        ("2020-W01", dt.date(2020, 1, 1), dt.date(2019, 12, 30)),
        ("2021-W09", dt.date(2021, 2, 26), dt.date(2021, 3, 1)),
        ("2020-W53", dt.date(2020, 12, 30), dt.date(2020, 12, 28)),
        ("2020-W99", dt.date(2021, 11, 17), None),
        ("2020-W00", dt.date(2019, 12, 25), None),
        ("2020W12", dt.date(2020, 1, 8), None),
        ("abcd-W01", None, None),
        ("2021-W53", dt.date(2021, 12, 31), None),
    ]
    df = spark.createDataFrame([(c,) for c, _, _ in cases], "week string")
    rows = df.select(reference_date(F.col("week")), label_iso_monday(F.col("week"))).collect()
    assert [(r[0], r[1]) for r in rows] == [(a, b) for _, a, b in cases]


def test_iso_label_validity_and_round_trip(spark):
    df = spark.range(0, 3000).select(F.date_add(F.lit(dt.date(1999, 1, 4)), (F.col("id") * 7).cast("int")).alias("monday"))
    labelled = df.select("monday", iso_label_of_monday(F.col("monday")).alias("week"))
    back = labelled.select("monday", label_iso_monday(F.col("week")).alias("again"), is_iso_week_label(F.col("week")).alias("ok"))
    assert back.where((F.col("monday") != F.col("again")) | ~F.col("ok")).count() == 0
    bad = spark.createDataFrame([("2019W07",), ("2019-W7",), ("2021-W53",), ("2020-W53",)], "w string")
    assert [r[0] for r in bad.select(is_iso_week_label(F.col("w"))).collect()] == [False, False, False, True]


def test_season_of_month(spark):
    df = spark.createDataFrame([(m,) for m in range(0, 14)], "m int")
    got = [r[0] for r in df.select(season_of_month(F.col("m"))).collect()]
    assert got == [None, "Winter", "Winter", "Spring", "Spring", "Spring", "Summer", "Summer", "Summer",
                   "Autumn", "Autumn", "Autumn", "Winter", None]


def test_strict_labels_null_out_impossible_weeks(spark):
    from seasonscope.sources.wide import parsed_observations

    # made-up labels, two of them deliberately impossible
    long = spark.createDataFrame([("2020-W53", "5"), ("2020-W99", "5"), ("2020W12", "5"), ("2021-W01", "5")],
                                 "week string, cell string")
    lenient = [r["date"] for r in parsed_observations(long).collect()]
    strict = [r["date"] for r in parsed_observations(long, strict=True).collect()]
    assert lenient == [dt.date(2020, 12, 30), dt.date(2021, 11, 17), dt.date(2020, 1, 8), dt.date(2021, 1, 1)]
    assert strict == [dt.date(2020, 12, 30), None, None, dt.date(2021, 1, 1)]


def test_mondays_of_labels_from_a_schema(spark):
    labels = ["2020-W01", "2020-W53", "2021-W53", "2021-W00", "2020-W99", "2020W01", "0001-W01", "total"]
    by_column = spark.createDataFrame([(x,) for x in labels], "week string").select("week", label_iso_monday(F.col("week")))
    assert dict(by_column.collect()) == {x: monday_of_label(x) for x in labels}


def test_copies_of_a_series_are_merged_week_by_week(spark):
    rows = [
        ("W", "T", "NR", "XX", "5 p", "7 p", ":", None),
        ("W", "T", "NR", "XX", "5", "9 e", None, None),
        ("W", "T", "NR", "XX", "5 b", "9 b", "3", "8"),
    ]
    # The last column names the same week as the first one.
    wide = spark.createDataFrame(rows, "freq string, sex string, unit string, geo string, w2020_01 string, w2020_02 string, "
                                 "w2020_03 string, `2020-W01` string")
    found = {r["week"]: (r["value"], r["flag"], str(r["monday"])) for r in weekly_values(wide).collect()}
    assert found == {
        "2020-W01": (8.0, None, "2019-12-30"), "2020-W02": (9.0, "b", "2020-01-06"), "2020-W03": (3.0, None, "2020-01-13"),
    }
