"""Comparison helpers for the tests."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb
import numpy as np
import pandas as pd

VIEWS = ["aid_cases", "camp_sites", "status_updates", "deliveries"]


def canon(v):
    """A canonical text form of a value so that Spark and DuckDB results compare exactly."""
    if v is None or v is pd.NaT or v is pd.NA:
        return "NULL"
    if isinstance(v, float) and math.isnan(v):
        return "NULL"
    if isinstance(v, (bool, np.bool_)):
        return str(bool(v))
    if isinstance(v, (int, float, decimal.Decimal, np.integer, np.floating)):
        return repr(round(float(v), 9))
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        if v.tzinfo:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        if v.time() == datetime.time(0):
            return v.date().isoformat()
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    return str(v)


def canon_frame(df: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({c: [canon(v) for v in df[c].astype(object)] for c in df.columns})


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in VIEWS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def assert_same(spark_df, expected: pd.DataFrame, ordered: bool = False) -> None:
    """Same columns, same rows (as a multiset, or in order when ``ordered``)."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns)
    a, b = canon_frame(got), canon_frame(expected)
    if not ordered:
        a = a.sort_values(list(a.columns)).reset_index(drop=True)
        b = b.sort_values(list(b.columns)).reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b)
