"""Comparison helpers for the tests."""

import datetime as dt
import math

import pandas as pd


def _normalise(df: pd.DataFrame) -> list:
    """Rows as tuples: times as naive UTC strings, numbers as floats, nulls as None, sorted."""
    out = df.copy()
    for c in out.columns:
        col = out[c]
        sample = col.dropna()
        is_temporal = pd.api.types.is_datetime64_any_dtype(col) or (
            len(sample) and isinstance(sample.iloc[0], (dt.date, dt.datetime)))
        if is_temporal:
            col = pd.to_datetime(col, utc=True).dt.tz_localize(None).astype(str)
        elif pd.api.types.is_bool_dtype(col):
            col = col.astype(object)
        elif pd.api.types.is_numeric_dtype(col):
            col = col.astype(float)
        out[c] = col.astype(object).where(col.notna(), None)
    rows = [tuple(r) for r in out.itertuples(index=False)]
    return sorted(rows, key=lambda r: tuple((v is None, round(v, 4) if isinstance(v, float) else str(v))
                                            for v in r))


def _same(x, y, digits: int) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=10 ** -digits, abs_tol=10 ** -digits)
    return x == y


def frames_equal(a: pd.DataFrame, b: pd.DataFrame, digits: int = 6) -> None:
    """Assert two result sets hold the same rows (order-free, floats to ``digits`` places, times in UTC)."""
    assert list(a.columns) == list(b.columns), (list(a.columns), list(b.columns))
    assert len(a) == len(b), (len(a), len(b))
    left, right = _normalise(a), _normalise(b)
    diff = [(x, y) for x, y in zip(left, right) if not all(_same(u, v, digits) for u, v in zip(x, y))]
    assert not diff, diff[:3]


def close(x, y, tol=1e-6) -> bool:
    if x is None or y is None:
        return x is None and y is None
    return math.isclose(x, y, rel_tol=tol, abs_tol=tol)
