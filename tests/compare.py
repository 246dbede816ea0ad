"""Helpers that compare a Spark result with an independent answer."""

from __future__ import annotations

import glob
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_for(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``data_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(pdf: pd.DataFrame, key: list[str]) -> pd.DataFrame:
    out = pdf.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = pd.to_datetime(out[c]).dt.tz_localize(None).astype("datetime64[us]")
        elif out[c].dtype == object:
            sample = out[c].dropna()
            if len(sample) and isinstance(sample.iloc[0], (list, tuple, np.ndarray)):
                out[c] = out[c].map(lambda a: None if a is None else tuple(a))
            elif len(sample) and not isinstance(sample.iloc[0], str):
                if hasattr(sample.iloc[0], "isoformat"):
                    out[c] = pd.to_datetime(out[c]).astype("datetime64[us]")
    return out.sort_values(key, kind="mergesort").reset_index(drop=True)


def assert_same_rows(spark_pdf: pd.DataFrame, expected: pd.DataFrame, key: list[str],
                     rel: float = 1e-9) -> None:
    """Assert equal row sets: same columns, same keys, equal values
    (doubles within ``rel``, NULL equal to NULL)."""
    assert list(spark_pdf.columns) == list(expected.columns), (
        list(spark_pdf.columns), list(expected.columns))
    assert len(spark_pdf) == len(expected), (len(spark_pdf), len(expected))
    a = _normalise(spark_pdf, key)
    b = _normalise(expected, key)
    for c in a.columns:
        x, y = a[c], b[c]
        x_null, y_null = x.isna().to_numpy(), y.isna().to_numpy()
        bad = x_null != y_null
        both = ~(x_null | y_null)
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            xv = x.to_numpy(np.float64, na_value=np.nan)[both]
            yv = y.to_numpy(np.float64, na_value=np.nan)[both]
            close = np.isclose(xv, yv, rtol=rel, atol=0.0) | (xv == yv)
            mism = np.zeros(len(a), dtype=bool)
            mism[np.nonzero(both)[0]] = ~close
            bad |= mism
        else:
            xs = x.astype(object).to_numpy()
            ys = y.astype(object).to_numpy()
            mism = np.array([both[i] and xs[i] != ys[i] for i in range(len(a))], dtype=bool)
            bad |= mism
        if bad.any():
            i = int(np.nonzero(bad)[0][0])
            raise AssertionError(
                f"column {c} differs in {int(bad.sum())} rows; first at key "
                f"{a.loc[i, key].to_dict()}: {x.iloc[i]!r} != {y.iloc[i]!r}")
