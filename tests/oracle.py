"""Helpers comparing a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb
import numpy as np
import pandas as pd

DATE_COLUMNS = {"date", "bucket", "month", "first_date", "last_date", "spike_date", "first_seen", "snapshot_date",
                "change_date", "as_of", "usage_month", "export_month", "valid_from", "valid_to"}


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for f in glob.glob(f"{data_dir}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM read_parquet('{f}')")
    return con.execute(sql).df()


def _value(column, v):
    if not isinstance(v, (list, tuple, np.ndarray)) and pd.isna(v):
        return None
    if isinstance(v, (float, decimal.Decimal, np.floating)):
        return round(float(v), 6)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_value(column, x) for x in v)
    if isinstance(v, pd.Timestamp):
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
        return v.date() if column in DATE_COLUMNS else v.to_pydatetime()
    if isinstance(v, dt.datetime) and column in DATE_COLUMNS:
        return v.date()
    return v


def rows(df: pd.DataFrame) -> list[tuple]:
    out = [tuple(_value(c, v) for c, v in zip(df.columns, r)) for r in df.itertuples(index=False, name=None)]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same(spark_df, sql: str, data_dir: str) -> int:
    got = spark_df.toPandas()
    want = duck(data_dir, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    a, b = rows(got), rows(want)
    if a != b:
        sa, sb = set(a), set(b)
        raise AssertionError(f"{len(a)} vs {len(b)} rows; only spark: {list(sa - sb)[:3]}; only duckdb: {list(sb - sa)[:3]}")
    return len(a)
