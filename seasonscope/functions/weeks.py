"""Week labels, reference dates, ISO calendar arithmetic and seasons as Column expressions.

Week labels look like ``YYYY-Www``. Two dating rules coexist:

* the *reference date* of the seasonality job: 1 January of ``YYYY`` plus ``7 x (ww - 1)`` days, with no
  range check, so ``2020-W99`` lands in November 2021;
* the *ISO Monday*: the Monday of ISO week ``ww`` of ISO year ``YYYY``, NULL when that week does not exist.

Everything here is a pure Column expression, so it stays inside whole-stage code generation and never
throws under ANSI mode (malformed input yields NULL instead).
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Season names in the order that breaks ties between equal season values.
SEASONS = ("Winter", "Spring", "Summer", "Autumn")

# Calendar months belonging to each season.
SEASON_MONTHS = {
    "Winter": (12, 1, 2),
    "Spring": (3, 4, 5),
    "Summer": (6, 7, 8),
    "Autumn": (9, 10, 11),
}

ISO_LABEL_PATTERN = r"^[0-9]{4}-W[0-9]{2}\z"

_COLUMN_LABEL = re.compile(r"w([0-9]{4})_([0-9]{2})")


def column_week_label(column_name: str) -> str:
    """Week label of a wide-table column: ``w2020_07`` -> ``2020-W07``; other names are already labels."""
    match = _COLUMN_LABEL.fullmatch(column_name)
    if match:
        return f"{match.group(1)}-W{match.group(2)}"
    return column_name


def monday_of_label(label: str) -> dt.date | None:
    """The ISO Monday of a ``YYYY-Www`` label, like :func:`label_iso_monday`, for labels known from a schema."""
    try:
        return dt.date.fromisocalendar(int(label[:4]), int(label[6:]), 1) if is_week_label(label) else None
    except ValueError:
        return None


def reference_date_of_label(label: str) -> dt.date | None:
    """The seasonality job's date of a week, like :func:`reference_date`, for labels known from a schema."""
    year, week = label[:4], label[6:8].strip()
    if not re.fullmatch("[0-9]{4}", year) or not re.fullmatch("[+-]?[0-9]+", week):
        return None
    try:
        return dt.date(int(year), 1, 1) + dt.timedelta(weeks=int(week) - 1)
    except (ValueError, OverflowError):
        return None


def is_week_label(name: str) -> bool:
    """Whether a name is a week label such as ``2020-W07``."""
    return re.fullmatch("[0-9]{4}-W[0-9]{2}", name) is not None


def label_year(label: Column) -> Column:
    """Characters 1-4 of the label, as text (never validated)."""
    return F.substring(label, 1, 4)


def label_week_number(label: Column) -> Column:
    """Characters 7-8 of the label as an int; NULL when they are not digits."""
    return F.substring(label, 7, 2).try_cast("int")


def reference_date(label: Column) -> Column:
    """The seasonality job's date of a week: 1 January of the label's year plus 7 x (week - 1) days."""
    jan1 = F.concat(label_year(label), F.lit("-01-01")).try_cast("date")
    return F.date_add(jan1, (label_week_number(label) - F.lit(1)) * F.lit(7))


def iso_weeks_in_year(year: Column) -> Column:
    """Number of ISO weeks (52 or 53) of an ISO year given as an int column."""
    return F.weekofyear(F.make_date(year, F.lit(12), F.lit(28)))


def _iso_week_one_monday(year: Column) -> Column:
    jan4 = F.make_date(year, F.lit(1), F.lit(4))
    # dayofweek: 1 = Sunday ... 7 = Saturday; days since Monday = (dayofweek + 5) % 7
    return F.date_sub(jan4, (F.dayofweek(jan4) + F.lit(5)) % F.lit(7))


def iso_monday(year: Column, week: Column) -> Column:
    """Monday of ISO week ``week`` of ISO year ``year``; NULL when the week does not exist."""
    exists = (week >= F.lit(1)) & (week <= iso_weeks_in_year(year))
    return F.when(exists, F.date_add(_iso_week_one_monday(year), (week - F.lit(1)) * F.lit(7)))


def is_iso_week_label(label: Column) -> Column:
    """True when the text is exactly ``YYYY-Www`` and names a week that exists in that ISO year."""
    year = F.substring(label, 1, 4).try_cast("int")
    week = F.substring(label, 7, 2).try_cast("int")
    exists = (week >= F.lit(1)) & (week <= iso_weeks_in_year(year))
    return F.coalesce(label.rlike(ISO_LABEL_PATTERN) & exists, F.lit(False))


def label_iso_monday(label: Column) -> Column:
    """ISO Monday of a ``YYYY-Www`` label; NULL for malformed labels or weeks that do not exist."""
    year = F.substring(label, 1, 4).try_cast("int")
    week = F.substring(label, 7, 2).try_cast("int")
    return F.when(label.rlike(ISO_LABEL_PATTERN), iso_monday(year, week))


def iso_label_of_monday(monday: Column) -> Column:
    """ISO label ``YYYY-Www`` of the week starting on ``monday``."""
    thursday = F.date_add(monday, 3)
    return F.format_string("%04d-W%02d", F.year(thursday), F.weekofyear(monday))


def season_of_month(month: Column) -> Column:
    """Season name of a calendar month; NULL outside 1-12."""
    expr = None
    for season in SEASONS:
        cond = month.isin(*SEASON_MONTHS[season])
        expr = F.when(cond, F.lit(season)) if expr is None else expr.when(cond, F.lit(season))
    return expr


def utc_day(ts: Column) -> Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def week_end_seconds(label: Column) -> Column:
    """Epoch seconds of 00:00 UTC on the Monday after the ISO week of ``label``."""
    return (F.unix_date(F.date_add(label_iso_monday(label), 7)).cast("long")) * F.lit(86400)
