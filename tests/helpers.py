"""Comparing Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
import numpy as np
import pandas as pd


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ["order_export", "product_catalog", "slicer_states", "export_lines"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def _cell(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(f"{float(v):.9g}")
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_cell(x) for x in v)
    if isinstance(v, pd.Timestamp):
        v = v.tz_convert("UTC") if v.tzinfo else v.tz_localize("UTC")
        if v == v.normalize():
            return v.date().isoformat()
        return v.isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, (int, bool, str)):
        return v
    if v is pd.NaT:
        return None
    return str(v)


def rows(df: pd.DataFrame) -> Counter:
    out = Counter()
    for rec in df.astype(object).itertuples(index=False, name=None):
        out[tuple("<null>" if (c := _cell(v)) is None else c for v in rec)] += 1
    return out


def assert_same_rows(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame) -> None:
    assert list(spark_pdf.columns) == list(duck_pdf.columns)
    a, b = rows(spark_pdf), rows(duck_pdf)
    only_spark, only_duck = a - b, b - a
    assert not only_spark and not only_duck, (list(only_spark.items())[:3], list(only_duck.items())[:3])
