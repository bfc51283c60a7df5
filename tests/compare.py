"""Multiset comparison of a Spark result with a pandas frame, tolerant to float rounding."""

from __future__ import annotations

import numpy as np
import pandas as pd


def _normal(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object and len(s) and s.dropna().map(lambda v: hasattr(v, "year") and not isinstance(v, str)).all() and s.notna().any():
            out[c] = pd.to_datetime(s)
    return out


def _sort_key(df: pd.DataFrame) -> pd.DataFrame:
    keyed = pd.DataFrame(index=df.index)
    for c in df.columns:
        s = df[c]
        if pd.api.types.is_float_dtype(s):
            keyed[c] = s.round(6).fillna(-1e300)
        elif pd.api.types.is_bool_dtype(s) or pd.api.types.is_integer_dtype(s):
            keyed[c] = s.astype("float64").fillna(-1e300)
        else:
            keyed[c] = s.astype(str)
    return keyed


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-9, atol: float = 1e-9, name: str = "") -> None:
    assert list(actual.columns) == list(expected.columns), f"{name}: columns {list(actual.columns)} != {list(expected.columns)}"
    assert len(actual) == len(expected), f"{name}: {len(actual)} rows, expected {len(expected)}"
    a, e = _normal(actual), _normal(expected)
    a = a.iloc[np.lexsort([_sort_key(a)[c].to_numpy() for c in reversed(a.columns)])].reset_index(drop=True)
    e = e.iloc[np.lexsort([_sort_key(e)[c].to_numpy() for c in reversed(e.columns)])].reset_index(drop=True)
    for c in a.columns:
        x, y = a[c], e[c]
        if pd.api.types.is_numeric_dtype(x) and pd.api.types.is_numeric_dtype(y) and not pd.api.types.is_bool_dtype(x):
            xv, yv = x.to_numpy(dtype=float), y.to_numpy(dtype=float)
            both_nan = np.isnan(xv) & np.isnan(yv)
            close = np.isclose(xv, yv, rtol=rtol, atol=atol) | both_nan
            bad = np.where(~close)[0]
            assert not len(bad), f"{name}: column {c} differs at {len(bad)} rows, e.g. {xv[bad[:3]]} vs {yv[bad[:3]]}"
        else:
            xs = x.where(x.notna(), None).astype(object).map(lambda v: None if v is None else str(v))
            ys = y.where(y.notna(), None).astype(object).map(lambda v: None if v is None else str(v))
            bad = [i for i, (p, q) in enumerate(zip(xs, ys)) if p != q]
            assert not bad, f"{name}: column {c} differs at {len(bad)} rows, e.g. {[(xs[i], ys[i]) for i in bad[:3]]}"
