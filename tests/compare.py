"""Compare a Spark DataFrame with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_frame(sql: str, table_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(table_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.12g}")
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, np.ndarray):
        return tuple(_norm_value(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm_value(x)) for k, x in v.items()))
    if isinstance(v, np.generic):
        return _norm_value(v.item())
    if v is pd.NaT:
        return None
    return v


def _nullish(x):
    if isinstance(x, (list, tuple, dict, np.ndarray)):
        return x
    try:
        return None if pd.isna(x) else x
    except (TypeError, ValueError):
        return x


def rows_of(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm_value(_nullish(x)) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> list[tuple]:
    pdf = pd.DataFrame([tuple(r) for r in df.collect()], columns=df.columns)
    return rows_of(pdf)


def assert_same(spark_df, sql: str, table_dir: str, max_show: int = 5) -> None:
    expected = duckdb_frame(sql, table_dir)
    assert list(expected.columns) == list(spark_df.columns), (list(expected.columns), spark_df.columns)
    got = spark_rows(spark_df)
    exp = rows_of(expected)
    if got != exp:
        gs, es = set(got), set(exp)
        only_g = [r for r in got if r not in es][:max_show]
        only_e = [r for r in exp if r not in gs][:max_show]
        raise AssertionError(
            f"{len(got)} rows vs {len(exp)} expected\nonly in spark: {only_g}\nonly in sql: {only_e}"
        )
