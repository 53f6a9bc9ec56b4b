"""Helpers comparing a Spark query with SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os
from pathlib import Path

import duckdb
import pandas as pd

SQL_DIR = Path(__file__).resolve().parents[1] / "seasonscope" / "plans" / "sql"


def sql_text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalize(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        col = out[c]
        if pd.api.types.is_datetime64_any_dtype(col):
            if getattr(col.dt, "tz", None) is not None:
                col = col.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = col.astype("datetime64[us]").astype(str).where(col.notna(), None)
        elif col.dtype == object:
            out[c] = col.map(lambda v: None if v is None or (isinstance(v, float) and math.isnan(v)) else (
                v.isoformat() if hasattr(v, "isoformat") else v))
        elif pd.api.types.is_bool_dtype(col):
            out[c] = col.astype(object)
    return out


def _close(a, b, rel: float, abs_: float) -> bool:
    a_missing = a is None or (isinstance(a, float) and math.isnan(a)) or a is pd.NA
    b_missing = b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NA
    if a_missing or b_missing:
        return a_missing and b_missing
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def compare(spark_df: pd.DataFrame, duck_df: pd.DataFrame, keys: list[str] | None = None,
            rel: float = 1e-9, abs_: float = 1e-6) -> list[str]:
    """Differences between two result sets (as multisets of rows), as readable messages."""
    problems: list[str] = []
    if list(spark_df.columns) != list(duck_df.columns):
        return [f"columns differ: {list(spark_df.columns)} vs {list(duck_df.columns)}"]
    if len(spark_df) != len(duck_df):
        problems.append(f"row count {len(spark_df)} vs {len(duck_df)}")
    s = _normalize(spark_df)
    d = _normalize(duck_df)
    order = keys or list(s.columns)
    key = lambda frame: frame.sort_values(by=order, key=lambda c: c.map(lambda v: (v is None, str(v) if not isinstance(v, (int, float)) else v)) if c.dtype == object else c, na_position="last").reset_index(drop=True)
    try:
        s, d = key(s), key(d)
    except TypeError:
        s = s.sort_values(by=order, key=lambda c: c.astype(str)).reset_index(drop=True)
        d = d.sort_values(by=order, key=lambda c: c.astype(str)).reset_index(drop=True)
    for i in range(min(len(s), len(d))):
        for c in s.columns:
            if not _close(s.at[i, c], d.at[i, c], rel, abs_):
                problems.append(f"row {i} column {c}: {s.at[i, c]!r} vs {d.at[i, c]!r}; spark row {s.iloc[i].to_dict()} duck row {d.iloc[i].to_dict()}")
                break
        if len(problems) > 5:
            break
    return problems
