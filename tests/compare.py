"""Comparing a Spark result with a DuckDB query of the expected result over the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple(_norm_value(x) for x in v.asDict().values())
    if isinstance(v, dict):
        return tuple(_norm_value(x) for x in v.values())
    if isinstance(v, (list, tuple)) or type(v).__name__ == "ndarray":
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat") and not isinstance(v, str):
        if getattr(v, "tzinfo", None) is not None:
            v = v.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
        return pd.Timestamp(v).isoformat()
    if isinstance(v, (bool,)):
        return bool(v)
    if hasattr(v, "item"):
        return _norm_value(v.item())
    if isinstance(v, int):
        return int(v)
    return v


def _nested(x) -> bool:
    return isinstance(x, (list, tuple, dict)) or hasattr(x, "asDict") or type(x).__name__ == "ndarray"


def normalize(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = []
    for rec in df[columns].itertuples(index=False, name=None):
        rows.append(tuple(_norm_value(x if _nested(x) or not pd.isna(x) else None) for x in rec))
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([r.asDict() for r in rows], columns=df.columns)


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str, ignore: tuple[str, ...] = ()) -> list[str]:
    """Return a list of differences (empty when the results are equal as bags)."""
    expected = con.execute(sql).df()
    actual = spark_rows(spark_df)
    cols = [c for c in actual.columns if c not in ignore]
    problems = []
    if sorted(cols) != sorted(c for c in expected.columns if c not in ignore):
        return [f"columns differ: spark={list(actual.columns)} expected={list(expected.columns)}"]
    a = normalize(actual, cols)
    e = normalize(expected, cols)
    if len(a) != len(e):
        problems.append(f"row count spark={len(a)} expected={len(e)}")
    sa, se = set(a), set(e)
    only_a = [r for r in a if r not in se][:5]
    only_e = [r for r in e if r not in sa][:5]
    if only_a or only_e:
        problems.append(f"only in spark: {only_a}")
        problems.append(f"only in expected: {only_e}")
    return problems
