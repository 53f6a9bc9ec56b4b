"""Laws of the feed jobs: counts that must add up, idempotent loading, resumable and restartable runs."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from seasonscope.operators import feed as ops
from seasonscope.functions.cells import usable_flag, usable_value
from seasonscope.operators.weekly import weekly_values
from seasonscope.plans.feed import feed_to_wide_snapshot, ingest_feed
from seasonscope.sources import tables
from seasonscope.sources.wide import unpivot_weeks
from seasonscope.streaming import feed as streams
from tests.conftest import data_root


@pytest.fixture(scope="module")
def root():
    return os.path.join(data_root(), "sf0.001")


def test_ingest_splits_every_row(spark, root, tmp_path):
    feed = tables.feed(spark, root)
    quarantine = ingest_feed(
        spark, tables.table_path(root, "death_observations"), str(tmp_path / "clean"), str(tmp_path / "bad")
    )
    clean = spark.read.parquet(str(tmp_path / "clean"))
    clean_rows = clean.count()
    assert clean_rows + quarantine.count() == feed.count()
    assert "iso_year" in clean.columns
    assert clean.where(F.col("sex") != F.upper("sex")).count() == 0
    # a rerun replaces both outputs
    ingest_feed(spark, tables.table_path(root, "death_observations"), str(tmp_path / "clean"), str(tmp_path / "bad"))
    assert spark.read.parquet(str(tmp_path / "clean")).count() == clean_rows


def test_feed_reader_rejects_a_missing_column(spark, tmp_path):
    path = str(tmp_path / "partial.parquet")
    spark.createDataFrame([(1, "PL")], "release_id long, geo string").write.parquet(path)
    from seasonscope.sources.feed import read_feed

    with pytest.raises(ValueError):
        read_feed(spark, path)


def test_copies_add_up(spark, root):
    feed = tables.feed(spark, root)
    assert ops.exact_copies(feed).agg(F.sum("copies")).first()[0] == feed.count()


def test_as_of_after_everything_equals_latest(spark, root):
    valid = ops.valid_rows(tables.feed(spark, root))
    late = valid.agg(F.max("last_update")).first()[0]
    vintage = ops.values_as_of(valid, F.lit(late)).drop("as_of")
    latest = ops.latest_values(valid, with_versions=False)
    assert vintage.exceptAll(latest).count() == 0 and latest.exceptAll(vintage).count() == 0


def test_history_of_a_series_week_sent_hundreds_of_times(spark):
    values = [None if k % 50 == 0 else float(k // 7) for k in range(400)]
    rows = [(k, 1_600_000_000 + 86_400 * k, v) for k, v in enumerate(values)] * 2
    feed = spark.createDataFrame(rows, "release_id long, seconds long, obs_value double").select(
        "release_id", F.timestamp_seconds("seconds").alias("last_update"), F.lit("W").alias("freq"), F.lit("T").alias("sex"),
        F.lit("NR").alias("unit"), F.lit("PL").alias("geo"), F.lit("2020-W01").alias("time_period"), "obs_value",
        F.when(F.col("obs_value").isNull(), ":").alias("obs_flag"),
    )
    row = ops.revision_history(ops.valid_rows(feed)).first()
    assert row.versions == 400
    assert row.changes == sum(a != b for a, b in zip(values, values[1:]))
    assert (row.first_value, row.last_value, row.revision) == (None, 57.0, None)
    assert {r.is_first for r in ops.late_revisions(ops.valid_rows(feed)).collect()} == {False}


def same(left, right):
    return left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty()


def _stage(spark, root, folder, chunks=4):
    """Lay the feed out as several files in row order, so a stream sees several micro-batches."""
    feed = tables.feed(spark, root).withColumn("_row", F.monotonically_increasing_id())
    numbered = feed.withColumn("_chunk", F.ntile(chunks).over(Window.orderBy("_row")))
    for i in range(1, chunks + 1):
        numbered.where(F.col("_chunk") == i).drop("_row", "_chunk").coalesce(1).write.mode("append").parquet(folder)
        time.sleep(0.05)
    return folder


def test_stream_matches_batch_over_several_micro_batches(spark, root, tmp_path):
    source = _stage(spark, root, str(tmp_path / "src"))
    result = streams.latest_values_job(spark, source, str(tmp_path / "sink"), str(tmp_path / "ck"), files_per_batch=1)
    latest = ops.latest_values(ops.valid_rows(tables.feed(spark, root)), with_versions=False)
    assert result.exceptAll(latest).count() == 0 and latest.exceptAll(result).count() == 0


def test_stream_restart_ends_like_one_run(spark, root, tmp_path):
    source = _stage(spark, root, str(tmp_path / "src"))
    sink, checkpoint = str(tmp_path / "sink"), str(tmp_path / "ck")
    query = streams.start_latest_values(spark, source, sink, checkpoint, files_per_batch=1)
    deadline = time.time() + 120
    while query.isActive and (query.lastProgress is None or query.lastProgress["batchId"] < 1) and time.time() < deadline:
        time.sleep(0.05)
    query.stop()
    # replaying the last batch must not change the sink
    result = streams.latest_values_job(spark, source, sink, checkpoint, files_per_batch=1)
    latest = ops.latest_values(ops.valid_rows(tables.feed(spark, root)), with_versions=False)
    assert result.exceptAll(latest).count() == 0 and latest.exceptAll(result).count() == 0


@pytest.mark.parametrize("start", [streams.start_latest_values, streams.start_monthly_means])
def test_streaming_state_lies_on_disk(spark, root, tmp_path, start):
    names = ("spark.sql.streaming.stateStore.providerClass", "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage")
    before = [spark.conf.get(name, None) for name in names]
    source = _stage(spark, root, str(tmp_path / "src"), chunks=1)
    streams.run_to_completion(start(spark, source, str(tmp_path / "sink"), str(tmp_path / "ck")))
    state = {path.suffix for path in (tmp_path / "ck" / "state").rglob("[0-9]*.*")}
    assert ".delta" not in state and state & {".zip", ".changelog"}
    assert [spark.conf.get(name, None) for name in names] == before


def test_streamed_monthly_means_retract_superseded_values(spark, root, tmp_path):
    source = _stage(spark, root, str(tmp_path / "src"), chunks=5)
    monthly = str(tmp_path / "monthly")
    query = streams.start_monthly_means(spark, source, monthly, str(tmp_path / "ck"), files_per_batch=1)
    streams.run_to_completion(query)
    got = streams.read_monthly_means(spark, monthly)
    from seasonscope.functions.weeks import label_iso_monday

    latest = ops.latest_values(ops.valid_rows(tables.feed(spark, root)), with_versions=False)
    expected = (
        latest.where(F.col("value").isNotNull())
        .groupBy("geo", "sex", F.month(label_iso_monday(F.col("time_period"))).alias("month"))
        .agg(F.count(F.lit(1)).alias("n_values"), F.avg("value").alias("avg_deaths"))
    )
    joined = got.join(expected, ["geo", "sex", "month"], "full")
    assert joined.count() == expected.count() == got.count()
    bad = joined.where(
        (got["n_values"] != expected["n_values"]) | (F.abs(got["avg_deaths"] - expected["avg_deaths"]) > 1e-6)
    )
    assert bad.count() == 0


def test_alerts_over_several_micro_batches_equal_one(spark, root, tmp_path):
    source = _stage(spark, root, str(tmp_path / "src"))
    levels = spark.read.parquet(os.path.join(root, "geo_population.parquet")).select("geo").distinct().join(
        spark.range(1, 53).select(F.col("id").cast("int").alias("_n"), F.lit(50.0).alias("baseline")))
    query = streams.start_alerts(spark, source, levels, str(tmp_path / "sink"), str(tmp_path / "ck"), files_per_batch=1)
    streams.run_to_completion(query)
    valid = ops.valid_rows(tables.feed(spark, root)).where("sex = 'T' and time_period between '2020' and '2025'")
    known = valid.join(levels.select("geo").distinct(), "geo", "left_semi")
    over = known.where("obs_value > 55").groupBy("geo", "time_period").agg(
        F.min(F.struct("last_update", "release_id")).alias("first"))
    now = ops.latest_values(known).select("geo", "time_period", F.coalesce(F.col("value") > 55, F.lit(False)).alias("active"))
    expected = over.join(now, ["geo", "time_period"]).select("geo", "time_period", "first.*", "active")
    got = streams.read_alerts(spark, str(tmp_path / "sink"))
    assert same(got.select("geo", "time_period", F.col("alerted_at").alias("last_update"), "release_id", "active"), expected)
    assert got.where("active").count() > 0


def test_alerts_move_back_and_clear(spark, tmp_path):
    def rows(*values):
        """``day, release, value`` of a week that usually has 100 deaths."""
        frame = spark.createDataFrame([(*v, None if v[2] is not None else ":") for v in values],
                                      "day int, release_id long, obs_value double, obs_flag string")
        return frame.withColumns({
            "freq": F.lit("W"), "unit": F.lit("NR"), "geo": F.lit("PL"), "sex": F.lit("t"), "time_period": F.lit("2020-W53"),
            "last_update": F.timestamp_seconds(F.col("day") * 86400)})

    levels, seen = spark.createDataFrame([("PL", 52, 100.0)], "geo string, _n int, baseline double"), []
    sink = streams.AlertSink(str(tmp_path), 10.0)
    for number, (row, expected) in enumerate([
        ((5, 5, 110.0), None), ((6, 6, 120.0), (6, 120.0, True)), ((4, 4, 130.0), (4, 130.0, True)),
        ((7, 7, 105.0), (4, 130.0, False)), ((8, 8, None), (4, 130.0, False)), ((9, 9, 111.0), (4, 130.0, True)),
    ]):
        seen.append(row)
        for _ in range(2):  # a replayed micro-batch changes nothing
            sink(streams.alert_updates(rows(*seen), levels, 10.0, (2020, 2024)), number)
        found = [(r.release_id, r.value, r.active) for r in streams.read_alerts(spark, str(tmp_path)).collect()]
        assert found == ([expected] if expected else [])


def cells(wide):
    return unpivot_weeks(wide).select("geo", "sex", "week", "cell")


def test_wide_snapshot_of_the_feed_cell_by_cell(spark, root):
    """Each cell holds the current value of its series-week, written as text and read back as a number and a flag."""
    current = ops.latest_values(ops.valid_rows(tables.feed(spark, root)), with_versions=False)
    long = cells(feed_to_wide_snapshot(spark, root))
    read = long.select("geo", "sex", F.col("week").alias("time_period"), usable_value(F.col("cell")).alias("value"),
                       F.when(F.col("cell") == ":", ":").otherwise(usable_flag(F.col("cell"))).alias("flag"))
    assert same(read, current.select("geo", "sex", "time_period", "value", "flag"))
