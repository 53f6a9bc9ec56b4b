"""Parsing of the text cells of a wide weekly table.

Statistical offices publish counts as text: ``1234``, `` 1234 `` (padded), ``1234 p`` (provisional),
``1234 e`` (estimated), ``1234.5``, ``:`` (not available) or ``: c`` (confidential). Three readings are
offered, all as built-in expressions:

* :func:`lenient_count` - the seasonality job's integer reading, which keeps the integer part of plain
  numbers and drops anything carrying a flag;
* :func:`usable_value` / :func:`usable_flag` - the cleaned reading that splits a status flag off a number;
* :func:`cell_kind` - a classification for data-quality audits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed around a count by the lenient reading: ASCII control characters, space and DEL.
_TRIM = r"[\x00-\x20\x7f]"
# Optional sign, then digits with an optional fraction, or a point with optional digits.
LENIENT_NUMBER = rf"^{_TRIM}*(?<sign>[+-]?)(?:(?<int>[0-9]+)\.?[0-9]*|\.[0-9]*){_TRIM}*\z"

# An unsigned decimal number, alone or followed by one space and flag letters.
USABLE_CELL = r"^([0-9]+(?:\.[0-9]+)?)(?: (\p{L}+))?\z"


def lenient_count(cell: Column) -> Column:
    """Integer count of a cell, truncated toward zero; NULL for flagged, textual or out-of-range cells.

    Plain integers (the vast majority of cells) are read by a direct integer cast, which accepts a subset of
    the lenient forms with the same value; only the remaining cells go through the regular expression.
    """
    digits = F.regexp_replace(cell, LENIENT_NUMBER, "${sign}0${int}")
    return F.coalesce(cell.try_cast("int"), F.when(cell.rlike(LENIENT_NUMBER), digits.try_cast("int")))


def is_usable(cell: Column) -> Column:
    """Whether a space-trimmed cell is a number, alone or with a flag; NULL for NULL.

    Most cells are digits only, which is seen without the regular expression.
    """
    text = F.trim(cell)
    return ((text != F.lit("")) & (F.btrim(text, F.lit("0123456789")) == F.lit(""))) | text.rlike(USABLE_CELL)


def usable_value(cell: Column) -> Column:
    """Numeric value of a space-trimmed cell such as ``1234``, ``1234.5`` or ``1234 p``; NULL otherwise."""
    return F.when(is_usable(cell), F.substring_index(F.trim(cell), " ", 1).try_cast("double"))


def usable_flag(cell: Column) -> Column:
    """Flag letters following the number of a usable cell (``p``, ``e``), NULL when there are none."""
    text = F.trim(cell)
    return F.when(text.contains(F.lit(" ")) & is_usable(cell), F.substring_index(text, " ", -1))


# Cell kinds of the audit, in the order in which they are tested.
CELL_KINDS = (
    "empty",
    "padded",
    "number",
    "provisional",
    "estimated",
    "fraction",
    "unavailable",
    "confidential",
    "other",
)


def cell_kind(cell: Column) -> Column:
    """Classify a cell; the first matching kind of :data:`CELL_KINDS` wins."""
    return (
        F.when(cell.isNull(), F.lit("empty"))
        .when(F.trim(cell) != cell, F.lit("padded"))
        .when(cell.rlike(r"^[0-9]+\z"), F.lit("number"))
        .when(cell.rlike(r"^[0-9]+ p\z"), F.lit("provisional"))
        .when(cell.rlike(r"^[0-9]+ e\z"), F.lit("estimated"))
        .when(cell.rlike(r"^[0-9]+\.[0-9]+\z"), F.lit("fraction"))
        .when(cell == F.lit(":"), F.lit("unavailable"))
        .when(cell == F.lit(": c"), F.lit("confidential"))
        .otherwise(F.lit("other"))
    )
