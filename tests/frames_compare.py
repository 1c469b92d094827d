"""Comparing a Spark result with an independently computed one."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

STAGED_TABLES = ("trades", "agg_trades", "candles", "tickers", "book_tickers", "depth_levels", "feed_frames")


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in STAGED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def spark_result(df) -> pd.DataFrame:
    return pd.DataFrame([r.asDict() for r in df.collect()], columns=df.columns)


def _normalise(df: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if out[c].dtype == object:
            out[c] = out[c].map(lambda v: None if v is None or (isinstance(v, float) and math.isnan(v)) else v)
    return out.sort_values(keys, na_position="first", kind="mergesort").reset_index(drop=True)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str] | None = None, rtol=1e-7, atol=1e-9):
    """Same columns, same number of rows and equal values row by row after sorting."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    keys = keys or list(actual.columns)
    a, e = _normalise(actual, keys), _normalise(expected, keys)
    for c in a.columns:
        av, ev = a[c].to_numpy(), e[c].to_numpy()
        numeric = pd.api.types.is_numeric_dtype(a[c]) or pd.api.types.is_numeric_dtype(e[c])
        if numeric and not pd.api.types.is_bool_dtype(a[c]):
            af = pd.to_numeric(pd.Series(av), errors="coerce").to_numpy(dtype=float)
            ef = pd.to_numeric(pd.Series(ev), errors="coerce").to_numpy(dtype=float)
            both_nan = np.isnan(af) & np.isnan(ef)
            close = np.isclose(af, ef, rtol=rtol, atol=atol) | both_nan
            bad = np.where(~close)[0]
            assert len(bad) == 0, f"column {c}: {len(bad)} rows differ, e.g. {a.iloc[bad[:3]].to_dict('records')} vs {e.iloc[bad[:3]].to_dict('records')}"
        else:
            bad = [i for i, (x, y) in enumerate(zip(av, ev)) if not (x == y or (x is None and y is None) or (pd.isna(x) and pd.isna(y)))]
            assert not bad, f"column {c}: {len(bad)} rows differ, e.g. {[ (av[i], ev[i]) for i in bad[:3]]}"
