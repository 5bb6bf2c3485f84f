"""Comparisons of Spark results with DuckDB's."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd

from podiumcast.sources.schemas import RAW_TABLES


def duck_for(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if out[c].dtype == object:
            out[c] = out[c].map(lambda v: None if v is None or (isinstance(v, float) and np.isnan(v)) else v)
    return out


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, keys=None, rtol=1e-9, atol=1e-12):
    """Same columns (in order) and the same multiset of rows, with doubles
    compared within a tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    sort_cols = list(keys) if keys else list(actual.columns)
    a = _norm(actual).sort_values(sort_cols, na_position="last", kind="mergesort").reset_index(drop=True)
    e = _norm(expected).sort_values(sort_cols, na_position="last", kind="mergesort").reset_index(drop=True)
    for c in actual.columns:
        av, ev = a[c], e[c]
        if pd.api.types.is_float_dtype(av) or pd.api.types.is_float_dtype(ev):
            x = pd.to_numeric(av, errors="coerce").to_numpy(dtype=float)
            y = pd.to_numeric(ev, errors="coerce").to_numpy(dtype=float)
            ok = np.isclose(x, y, rtol=rtol, atol=atol, equal_nan=True)
            assert ok.all(), f"column {c}: first mismatch at {np.argmin(ok)}: {x[~ok][:5]} vs {y[~ok][:5]}"
        else:
            left = [None if pd.isna(v) else v for v in av.tolist()]
            right = [None if pd.isna(v) else v for v in ev.tolist()]
            if pd.api.types.is_numeric_dtype(av) or pd.api.types.is_numeric_dtype(ev):
                left = [None if v is None else float(v) for v in left]
                right = [None if v is None else float(v) for v in right]
            bad = [i for i, (p, q) in enumerate(zip(left, right)) if p != q]
            assert not bad, f"column {c}: {len(bad)} mismatches, e.g. {left[bad[0]]!r} vs {right[bad[0]]!r}"


def spark_rows(df) -> pd.DataFrame:
    return df.toPandas()


def duck_rows(con, sql: str) -> pd.DataFrame:
    return con.execute(sql).df()
