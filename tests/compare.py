"""Order-free comparison of a Spark result with an expected result."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    if isinstance(v, bool):
        return int(v)
    return v


def rows_of(records, columns, digits):
    out = []
    for r in records:
        out.append(tuple(_norm(r[c], digits) for c in columns))
    return out


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(spark_df, expected: pd.DataFrame, digits: int = 6, columns=None):
    """Spark rows equal the expected rows as multisets, doubles rounded."""
    columns = list(columns or spark_df.columns)
    got = rows_of([r.asDict() for r in spark_df.select(*columns).collect()], columns, digits)
    exp_records = expected[columns].astype(object).where(expected[columns].notna(), None)
    want = rows_of(exp_records.to_dict("records"), columns, digits)
    got.sort(key=_key)
    want.sort(key=_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"\n got {g}\nwant {w}"
