"""Comparison of a Spark result with an expected pandas frame."""

import datetime
import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (pd.Timestamp, np.datetime64)):
        v = pd.Timestamp(v).to_pydatetime()
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        v = datetime.datetime(v.year, v.month, v.day)
    return v


def rows_of(df: pd.DataFrame, cols):
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, str(v) if not isinstance(v, (int, float)) else f"{v:+.6e}" if isinstance(v, float) else f"{v:020d}") for v in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel=1e-9, abs_tol=1e-9):
    """Same multiset of rows, column by column; floats compared with a tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    cols = list(actual.columns)
    assert len(actual) == len(expected), f"row counts differ: {len(actual)} vs {len(expected)}"
    exact = [c for c in cols if not pd.api.types.is_float_dtype(expected[c]) and not pd.api.types.is_float_dtype(actual[c])]
    a = rows_of(actual, cols)
    e = rows_of(expected, cols)
    idx = [cols.index(c) for c in exact]
    a.sort(key=lambda r: (_key([r[i] for i in idx]), _key(r)))
    e.sort(key=lambda r: (_key([r[i] for i in idx]), _key(r)))
    for ra, re_ in zip(a, e):
        for c, va, ve in zip(cols, ra, re_):
            if va is None or ve is None:
                assert va is None and ve is None, (c, ra, re_)
            elif isinstance(ve, float) or isinstance(va, float):
                assert math.isclose(float(va), float(ve), rel_tol=rel, abs_tol=abs_tol), (c, ra, re_)
            else:
                assert va == ve, (c, ra, re_)
