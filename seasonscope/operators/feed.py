"""Operators over the observation feed: validation, exact copies, current values, vintages and revisions.

A feed row is one published value of a series-week ``(geo, sex, time_period)``. Among the rows of a key,
the *winner* has the greatest ``last_update``, then ``release_id``, then ``obs_value`` with NULL lowest.
Winners are taken with ``max`` over a struct in that order: a commutative, associative aggregate with a
map-side partial step, so the result does not depend on row order, release order or partitioning, and a
key that appears very often still ships one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seasonscope.functions.weeks import is_iso_week_label, week_end_seconds
from seasonscope.sources.feed import FEED_COLUMNS

SERIES_WEEK = ("geo", "sex", "time_period")

def invalid_reason() -> Column:
    """The first failing validation rule of a feed row, NULL when the row is valid."""
    flag_missing = F.col("obs_flag").eqNullSafe(F.lit(":"))
    return (
        F.when(~F.coalesce(F.col("freq") == F.lit("W"), F.lit(False)), F.lit("freq"))
        .when(~F.coalesce(F.col("unit") == F.lit("NR"), F.lit(False)), F.lit("unit"))
        .when(~F.coalesce(F.upper(F.col("sex")).isin("F", "M", "T"), F.lit(False)), F.lit("sex"))
        .when(~F.coalesce(F.col("geo").rlike(r"(?U)^\S(.*\S)?\z"), F.lit(False)), F.lit("geo"))
        .when(~is_iso_week_label(F.col("time_period")), F.lit("time_period"))
        .when(F.col("obs_value") < F.lit(0), F.lit("value"))
        .when(F.col("obs_value").isNull() != flag_missing, F.lit("flag"))
    )


def with_reason(feed: DataFrame) -> DataFrame:
    return feed.withColumn("reason", invalid_reason())


def valid_rows(feed: DataFrame) -> DataFrame:
    """Rows passing every rule, with ``sex`` upper-cased; same columns as the feed."""
    return with_reason(feed).where(F.col("reason").isNull()).select(
        *[F.upper("sex").alias("sex") if c == "sex" else F.col(c) for c in FEED_COLUMNS]
    )


def invalid_rows(feed: DataFrame) -> DataFrame:
    """Rows failing a rule, unchanged, with the first failing rule as ``reason``."""
    return with_reason(feed).where(F.col("reason").isNotNull())


def exact_copies(feed: DataFrame) -> DataFrame:
    """One row per distinct full row (NULL equal to NULL) with ``copies`` = its number of occurrences."""
    return feed.groupBy(*FEED_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def revision_key() -> Column:
    """Order of revisions of a key: last_update, release_id, obs_value (NULL lowest), then obs_flag."""
    return F.struct("last_update", "release_id", "obs_value", "obs_flag")


def latest_values(valid: DataFrame, with_versions: bool = True) -> DataFrame:
    """Current value of every series-week: the winning revision's value, flag, time and release.

    ``versions`` counts the distinct releases that carried the key. Spark plans the distinct count as a
    first aggregation on (key, release) followed by one on the key, so a very frequent key is split by
    release before it meets a single task.
    """
    aggs = [F.max(revision_key()).alias("_win")]
    if with_versions:
        aggs.append(F.count_distinct("release_id").alias("versions"))
    out = valid.groupBy(*SERIES_WEEK).agg(*aggs).select(
        *SERIES_WEEK,
        F.col("_win.obs_value").alias("value"),
        F.col("_win.obs_flag").alias("flag"),
        F.col("_win.last_update").alias("last_update"),
        F.col("_win.release_id").alias("release_id"),
        *(["versions"] if with_versions else []),
    )
    return out


def values_as_of(valid: DataFrame, as_of: Column) -> DataFrame:
    """Per series-week, the winning revision among those published no later than ``as_of``."""
    known = valid.where(F.col("last_update") <= as_of)
    return latest_values(known, with_versions=False).select(as_of.alias("as_of"), "*")


def versions_in_order(valid: DataFrame) -> DataFrame:
    """``geo, sex, time_period, versions``: the distinct revisions of every series-week, first to last.

    Exact copies are removed before the shuffle and again after it, so a series-week that is sent over and over stays
    small; its list is bounded by the number of releases.
    """
    return valid.groupBy(*SERIES_WEEK).agg(F.sort_array(F.collect_set(revision_key())).alias("versions"))


def revision_history(valid: DataFrame) -> DataFrame:
    """Versions, changes, first and last value and the size of the revision of every series-week."""
    values = F.col("versions.obs_value")
    later, earlier = F.slice(values, 2, F.size(values)), F.slice(values, 1, F.size(values) - 1)
    changed = F.filter(F.zip_with(later, earlier, lambda x, y: ~x.eqNullSafe(y)), lambda differs: differs)
    ends = versions_in_order(valid).select(
        *SERIES_WEEK,
        F.size("versions").cast("long").alias("versions"),
        F.size(changed).cast("long").alias("changes"),
        F.get("versions", F.lit(0)).alias("_first"),
        F.element_at("versions", -1).alias("_last"),
    )
    revision = F.col("_last.obs_value") - F.col("_first.obs_value")
    return ends.select(
        *SERIES_WEEK,
        "versions",
        "changes",
        F.col("_first.obs_value").alias("first_value"),
        F.col("_first.last_update").alias("first_update"),
        F.col("_last.obs_value").alias("last_value"),
        F.col("_last.last_update").alias("last_update"),
        revision.alias("revision"),
        F.when(F.col("_first.obs_value") != F.lit(0), revision / F.col("_first.obs_value")).alias("rel_revision"),
    )


def publication_lag_seconds() -> Column:
    """Seconds from the end of the row's ISO week (00:00 UTC of the next Monday) to its ``last_update``."""
    return F.unix_seconds(F.col("last_update")) - week_end_seconds(F.col("time_period"))


def late_revisions(valid: DataFrame, min_days: int = 365) -> DataFrame:
    """Distinct valid rows published more than ``min_days`` whole days after their week ended."""
    lag_days = F.floor(publication_lag_seconds() / F.lit(86400)).cast("int")
    late = valid.where(lag_days > F.lit(min_days)).dropDuplicates()
    earliest = valid.groupBy(*SERIES_WEEK).agg(F.min("last_update").alias("_earliest"))
    return late.join(earliest, list(SERIES_WEEK)).select(
        *SERIES_WEEK,
        "release_id",
        "last_update",
        lag_days.alias("lag_days"),
        "obs_value",
        (F.col("last_update") <= F.col("_earliest")).alias("is_first"),
    )


def publication_delays(valid: DataFrame, releases: DataFrame) -> DataFrame:
    """Per release, how many values it published first, by whole weeks since their ISO week ended.

    A series-week counts once, in the release of its earliest value (of equal times, the smallest release id). The shares
    are of the release's own first values; releases that only revise have no rows.
    """
    first = valid.where(F.col("obs_value").isNotNull()).groupBy(*SERIES_WEEK).agg(
        F.min(F.struct("last_update", "release_id")).alias("_first")
    ).select("time_period", "_first.*")
    weeks = F.floor(publication_lag_seconds() / F.lit(7 * 86400)).cast("int")
    counts = first.groupBy("release_id", weeks.alias("delay_weeks")).agg(F.count(F.lit(1)).alias("first_values"))
    whole = Window.partitionBy("release_id")
    total = F.sum("first_values").over(whole)
    so_far = F.sum("first_values").over(whole.orderBy("delay_weeks"))
    return counts.join(releases.select("release_id", "published_at"), "release_id", "left").select(
        "release_id",
        "published_at",
        "delay_weeks",
        "first_values",
        (F.col("first_values") / total).alias("share"),
        (so_far / total).alias("cum_share"),
    )


def revision_by_lag(valid: DataFrame, max_weeks: int = 52) -> DataFrame:
    """How published values compare with current ones, by whole weeks elapsed since the week ended.

    The current value of a series-week is its last version, so versions are gathered once and need no join.
    """
    current = F.element_at("versions", -1)["obs_value"]
    versions = versions_in_order(valid).where(current > F.lit(0)).select(
        "time_period", current.alias("_current"), F.inline("versions")
    ).where(F.col("obs_value").isNotNull())
    lag = F.floor(publication_lag_seconds() / F.lit(7 * 86400))
    lag_weeks = F.least(F.greatest(lag, F.lit(0)), F.lit(max_weeks)).cast("int")
    rows = versions.select(lag_weeks.alias("lag_weeks"), (F.col("obs_value") / F.col("_current")).alias("_ratio"))
    return rows.groupBy("lag_weeks").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("_ratio").alias("mean_ratio"),
        F.avg((F.col("_ratio") < F.lit(1)).cast("double")).alias("share_below"),
    )


def malformed_week_labels(feed: DataFrame) -> DataFrame:
    """Distinct invalid week labels with their row and release counts and an obvious correction."""
    tp = F.col("time_period")
    compact = F.regexp_replace(tp, r"^([0-9]{4})W([0-9]{2})\z", "$1-W$2")
    short = F.regexp_replace(tp, r"^([0-9]{4})-W([0-9])\z", "$1-W0$2")
    candidate = (
        F.when(tp.rlike(r"^[0-9]{4}W[0-9]{2}\z"), compact).when(tp.rlike(r"^[0-9]{4}-W[0-9]\z"), short)
    )
    bad = feed.where(~is_iso_week_label(tp))
    return bad.groupBy("time_period").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("release_id").alias("releases")
    ).select(
        "time_period",
        "rows",
        "releases",
        F.when(is_iso_week_label(candidate), candidate).alias("suggested"),
    )


def release_row_check(feed: DataFrame, releases: DataFrame) -> DataFrame:
    """Declared versus delivered rows per release, found in the catalogue or in the feed."""
    per_row = exact_copies(feed)
    delivered = per_row.groupBy("release_id").agg(
        F.sum("copies").alias("actual_rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    catalogue = releases.select("release_id", "file_name", "declared_rows", F.lit(True).alias("_known"))
    joined = catalogue.join(delivered, "release_id", "full")
    actual = F.coalesce(F.col("actual_rows"), F.lit(0)).cast("long")
    status = (
        F.when(F.col("_known").isNull(), F.lit("unknown_release"))
        .when(actual == F.lit(0), F.lit("missing"))
        .when(F.col("declared_rows").isNull(), F.lit("undeclared"))
        .when(F.col("declared_rows") == actual, F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    return joined.select(
        "release_id",
        "file_name",
        "declared_rows",
        actual.alias("actual_rows"),
        F.coalesce(F.col("distinct_rows"), F.lit(0)).cast("long").alias("distinct_rows"),
        status.alias("status"),
    )
