"""Comparing a DataFrame with the result of reference SQL run in DuckDB."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["store_files_raw", "store_csv_lines", "check_catalog"]


def duck(sf_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf_dir}/{t}.parquet'")
    return con


def _cell(x):
    if x is None or x is pd.NaT or x is pd.NA:
        return "None"
    if isinstance(x, float) and math.isnan(x):
        return "None"
    if isinstance(x, (bool, np.bool_)):
        return str(bool(x))
    if isinstance(x, (int, float, np.integer, np.floating)):
        return repr(round(float(x), 6))
    if isinstance(x, pd.Timestamp):
        return (x.tz_convert(None) if x.tzinfo is not None else x).isoformat()
    if hasattr(x, "isoformat"):
        return pd.Timestamp(x).isoformat()
    if isinstance(x, (list, tuple, np.ndarray)):
        return repr([_cell(v) for v in x])
    return str(x)


def normalize(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame({c: [_cell(v) for v in df[c].astype(object).tolist()] for c in df.columns})
    return out.sort_values(list(out.columns)).reset_index(drop=True)


def assert_same(spark_df, sql: str, con) -> None:
    got = spark_df.toPandas()
    want = con.execute(sql).df()
    assert list(got.columns) == list(want.columns)
    a, b = normalize(got), normalize(want)
    assert len(a) == len(b)
    assert a.equals(b)
