"""The wide weekly snapshot: one row per series, one text column per week.

Week columns are discovered from the schema (every column other than the series identifiers), so the
reader works for any span of weeks. Cells are always read as text: type inference would turn mixed columns
into different types and would silently change how non-numeric tokens are parsed.

The unpivot is a generator over an array of the week cells. It is a narrow transformation: each input row expands in place, no
shuffle is involved, and the labels and dates are looked up by position in lists taken from the schema, so nothing about the data
passes through the driver.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from seasonscope.functions.cells import lenient_count
from seasonscope.functions.weeks import (
    column_week_label,
    is_week_label,
    is_iso_week_label,
    label_week_number,
    label_year,
    monday_of_label,
    reference_date,
    reference_date_of_label,
)

# Series identifier columns of the wide layout.
ID_COLUMNS = ("freq", "sex", "unit", "geo")

# Name of the geo column in the statistics office's CSV export.
CSV_GEO_COLUMN = "geo\\TIME_PERIOD"


#: Groups of week columns that are read separately.
COLUMN_SCANS = 8
#: Column metadata that says in how many scans a source is best read.
SCANS = "scans"


def rename_geo(wide: DataFrame) -> DataFrame:
    """Rename the CSV export's ``geo\\TIME_PERIOD`` column to ``geo``; a no-op when it is absent."""
    if CSV_GEO_COLUMN in wide.columns:
        return wide.withColumnRenamed(CSV_GEO_COLUMN, "geo")
    return wide


def read_wide_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a wide snapshot stored as Parquet, with every week column as text."""
    wide = rename_geo(spark.read.parquet(path))
    # Parquet keeps the marks of columns that once came from text.
    return as_text_weeks(wide.withMetadata("geo", {}) if "geo" in wide.columns and wide.schema["geo"].metadata else wide)


def csv_reader(spark: SparkSession, sep: str = ",") -> DataFrameReader:
    """Delimited text with a header and doubled quotes: every column is text, exactly as it stands in the file."""
    return spark.read.options(header=True, sep=sep, inferSchema=False, enforceSchema=False, escape='"', multiLine=True)


def read_wide_csv(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Read a wide snapshot exported as delimited text with one header; NULL for empty fields.

    Text can't be read column by column, so its geo column is marked to be unpivoted in a single scan.
    """
    wide = rename_geo(csv_reader(spark, sep).csv(path))
    return wide.withMetadata("geo", {SCANS: 1}) if "geo" in wide.columns else wide


def read_csv_cells(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """``freq, sex, unit, geo, week, cell`` of every filled week cell in a delimited file, or in all files of a folder.

    Files may be compressed, and their columns may differ in number and order: they are matched by name. Files with equal headers are
    read together, each once. A file without week columns raises ``ValueError``. Empty series columns are empty text.
    """
    # The listing reads no contents; of each file only the first rows are looked at here.
    files = [row.path for row in spark.read.format("binaryFile").load(path).select("path").collect()]
    with ThreadPoolExecutor(16) as pool:
        first_line = csv_reader(spark, sep).option("multiLine", False)
        headers = list(pool.map(lambda file: tuple(first_line.csv(_literal_path(file)).columns), files))
    parts = []
    for header in sorted(set(headers)):
        own = [_literal_path(file) for file, found in zip(files, headers) if found == header]
        schema = StructType([StructField(name, StringType()) for name in header])
        wide = rename_geo(csv_reader(spark, sep).schema(schema).csv(own))
        if not [c for c in week_columns(wide) if is_week_label(column_week_label(c))]:
            raise ValueError(f"no week columns in {own[0]}, only {', '.join(header)}")
        missing = [c for c in ID_COLUMNS if c not in wide.columns]
        if missing:
            raise ValueError(f"no column {', '.join(missing)} in {own[0]}")
        parts.append(unpivot_weeks(wide, scans=1).where("cell != ''"))
    if not parts:
        raise ValueError(f"no files in {path}")
    return reduce(DataFrame.union, parts).fillna("", list(ID_COLUMNS))


def _literal_path(file: str) -> str:
    """A path whose special characters are not taken for patterns."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", file)


def week_columns(wide: DataFrame, id_columns: tuple[str, ...] = ID_COLUMNS) -> list[str]:
    """Names of the week columns: every column that is not a series identifier."""
    return [c for c in wide.columns if c not in id_columns]


def select_years(wide: DataFrame, first: int, last: int, id_columns: tuple[str, ...] = ID_COLUMNS) -> DataFrame:
    """The identifiers and the week columns of the years ``first`` to ``last``, so that a scan reads no others.

    A snapshot without such weeks keeps its first week column, since an unpivot needs one.
    """
    weeks = week_columns(wide, id_columns)
    wanted = [c for c in weeks if str(first) <= column_week_label(c)[:4] <= str(last)] or weeks[:1]
    return wide.select(*[quote_identifier(c) for c in wide.columns if c in id_columns or c in set(wanted)])


def quote_identifier(name: str) -> str:
    """A column name as a SQL identifier, whatever characters it holds."""
    return "`" + name.replace("`", "``") + "`"


def quote_literal(text: str) -> str:
    """A Python string as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def as_text_weeks(wide: DataFrame, id_columns: tuple[str, ...] = ID_COLUMNS) -> DataFrame:
    """Cast any non-string week column to text, so parsing rules are the same for every source."""
    types = dict(wide.dtypes)
    if all(types[c] == "string" for c in wide.columns if c not in id_columns):
        return wide
    return wide.selectExpr(
        *[
            quote_identifier(c)
            if c in id_columns or types[c] == "string"
            else f"CAST({quote_identifier(c)} AS STRING) AS {quote_identifier(c)}"
            for c in wide.columns
        ]
    )


def column_groups(weeks: list[str], count: int) -> list[list[str]]:
    """Split the week columns into ``count`` groups of neighbours (fewer if there are fewer columns)."""
    size = -(-len(weeks) // count)
    return [weeks[i : i + size] for i in range(0, len(weeks), size)]


def _scans(wide: DataFrame) -> int:
    """In how many scans the week columns are read, unless the source says otherwise."""
    return min([field.metadata[SCANS] for field in wide.schema if SCANS in field.metadata], default=COLUMN_SCANS)


def _constants(values: list[str | None], kind: str) -> Column:
    """An array of values known from the schema, worked out once per query."""
    entries = ", ".join("NULL" if v is None else quote_literal(v) for v in values)
    return F.expr(f"CAST(array({entries}) AS array<{kind}>)")


def unpivot_series(
    wide: DataFrame,
    keys: tuple[str | Column, ...],
    better: Callable[[Column, Column], Column],
    read: Callable[[Column, Column], Column] | None = None,
    kind: str = "string",
) -> DataFrame:
    """``keys, week, monday, cell``: one row per series and week, however often a series is stored.

    ``better(a, b)`` is the cell to keep of two. Whole series are gathered before they are taken apart, so a shuffle moves
    one compact row per series instead of one per cell, and steps that work series by series need no further one.
    Exact copies are dropped before the shuffle. The copies of a series that differ are merged in one task.

    With ``read``, cells are first turned into ``read(cell, row)`` of the SQL type ``kind``, where ``row`` has the fields ``geo``
    and ``sex`` of the row that the cell comes from. So rows of several series can be merged under one key.
    """
    columns: dict[str, list[str]] = {}
    for name in week_columns(wide):
        columns.setdefault(column_week_label(name), []).append(name)
    if not columns:
        raise ValueError("the wide table has no week columns besides " + ", ".join(ID_COLUMNS))
    labels = list(columns)
    blocks = column_groups(labels, _scans(wide))
    origin = "geo, sex, " if read else ""
    parts = []
    # A week that has a second column counts as a second copy of the series.
    for copy in range(max(map(len, columns.values()))):
        for number, block in enumerate(blocks):
            names = [columns[label][copy] if copy < len(columns[label]) else None for label in block]
            if any(names):
                cells = ", ".join(f"CAST({quote_identifier(n) if n else 'NULL'} AS STRING)" for n in names)
                parts.append(wide.select(*keys, F.expr(f"struct({number} AS block, {origin}array({cells}) AS cells)").alias("_block")))
    gathered = reduce(DataFrame.union, parts)
    names = gathered.columns[:-1]
    series = gathered.groupBy(*names).agg(F.collect_set("_block").alias("_blocks"))

    def merged(number: Column) -> Column:
        found = F.filter("_blocks", lambda block: block["block"] == number)
        if read:
            # Each cell is read once, when its row is added to those before it.
            return F.aggregate(found, F.expr(f"CAST(array() AS array<{kind}>)"), lambda merged, row: F.zip_with(
                merged, F.transform(row["cells"], lambda cell: read(cell, row)), better
            ))
        copies = found["cells"]
        first = F.get(copies, F.lit(0))
        others = F.slice(copies, 2, F.size(copies))
        return F.when(F.size(copies) == 1, first).otherwise(F.aggregate(others, first, lambda a, b: F.zip_with(a, b, better)))

    cells = F.flatten(F.transform(F.sequence(F.lit(0), F.lit(len(blocks) - 1)), merged))
    mondays = [monday and monday.isoformat() for monday in map(monday_of_label, labels)]
    return series.select(*names, F.posexplode(cells).alias("_week", "cell")).where(F.col("cell").isNotNull()).select(
        *names, F.get(_constants(labels, "string"), "_week").alias("week"), F.get(_constants(mondays, "date"), "_week").alias("monday"), "cell"
    )


def unpivot_weeks(
    wide: DataFrame,
    keep: tuple[str, ...] = ID_COLUMNS,
    include_null: bool = False,
    id_columns: tuple[str, ...] = ID_COLUMNS,
    scans: int | None = None,
    mondays: bool = False,
    dates: bool = False,
) -> DataFrame:
    """One row per week cell: the ``keep`` columns, ``week`` (the ``YYYY-Www`` label) and ``cell`` (raw text).

    With ``mondays``, also ``monday``, the ISO Monday of the week, and with ``dates``, ``date``, the seasonality job's date of it.
    Both are worked out once per column, not per cell.

    NULL cells are dropped unless ``include_null``; empty strings are kept. Raises ``ValueError`` when the
    frame has no week column.

    Each generator is written as one SQL expression over the columns, so the plan is built in one call however many week columns
    there are. It numbers the cells, and what is known of a week is looked up by number in lists derived from the schema. The
    unpivot is narrow (no shuffle). The columns are read in ``scans`` groups, each by a scan of its own that decodes
    only its columns, so tasks stay small however wide the table is. Text files are read in one scan. For a derived
    frame, where every scan would repeat the steps before it, pass 1.
    """
    scans = scans or _scans(wide)
    weeks = week_columns(wide, id_columns)
    if not weeks:
        raise ValueError("the wide table has no week columns besides " + ", ".join(id_columns))
    parts = []
    for group in column_groups(weeks, scans):
        labels = [column_week_label(name) for name in group]
        known = {"week": _constants(labels, "string")}
        for name, wanted, day_of in (("monday", mondays, monday_of_label), ("date", dates, reference_date_of_label)):
            if wanted:
                days = map(day_of, labels)
                known[name] = _constants([day and day.isoformat() for day in days], "date")
        cells = ", ".join(f"CAST({quote_identifier(name)} AS STRING)" for name in group)
        parts.append(
            wide.select(*keep, F.posexplode(F.expr(f"array({cells})")).alias("_week", "cell")).select(
                *keep, *[F.get(values, F.col("_week")).alias(name) for name, values in known.items()], "cell"
            )
        )
    long = parts[0]
    for part in parts[1:]:
        long = long.union(part)
    if include_null:
        return long
    return long.where(F.col("cell").isNotNull())


def parsed_observations(long: DataFrame, cell: str = "cell", strict: bool = False) -> DataFrame:
    """Add the seasonality job's readings of a long frame: ``deaths``, ``year``, ``week_num``, ``date``, ``month``.

    By default labels are read as the job reads them, without validation (``2020-W99`` lands in 2021). With
    ``strict``, a label that is not exactly ``YYYY-Www`` naming an existing ISO week gets NULL week number,
    date and month.
    """
    week = F.col("week")
    week_num = label_week_number(week)
    date = F.col("date") if "date" in long.columns else reference_date(week)
    if strict:
        valid = is_iso_week_label(week)
        week_num = F.when(valid, week_num)
        date = F.when(valid, date)
    return long.select(
        *[c for c in long.columns if c != "date"],
        lenient_count(F.col(cell)).alias("deaths"),
        label_year(week).alias("year"),
        week_num.alias("week_num"),
        date.alias("date"),
    ).withColumn("month", F.month("date"))


def observations(wide: DataFrame, keys: tuple[str, ...] = ("geo", "sex"), strict: bool = False) -> DataFrame:
    """Non-NULL cells of the snapshot with the job's readings; ``country`` is the geo code as written."""
    long = unpivot_weeks(wide, keep=keys, dates=True)
    parsed = parsed_observations(long, strict=strict)
    return parsed.withColumnRenamed("geo", "country") if "geo" in keys else parsed
