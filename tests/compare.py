"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime
import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return pd.Timestamp(v)
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "to_pydatetime"):
        a = a.to_pydatetime()
    if hasattr(b, "to_pydatetime"):
        b = b.to_pydatetime()
    return a == b


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(spark_df, duck_rel, keys, rel: float = 1e-9, abs_: float = 1e-9) -> int:
    """Assert that the two results hold the same rows (matched on ``keys``)."""
    columns = spark_df.columns
    left = spark_df.toPandas()
    right = duck_rel.df()
    missing = [c for c in columns if c not in right.columns]
    assert not missing, f"columns missing from the SQL result: {missing}"
    a = sorted(rows_of(left, columns), key=lambda r: _key([r[columns.index(k)] for k in keys] + list(r)))
    b = sorted(rows_of(right, columns), key=lambda r: _key([r[columns.index(k)] for k in keys] + list(r)))
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    bad = []
    for ra, rb in zip(a, b):
        if not all(_close(x, y, rel, abs_) for x, y in zip(ra, rb)):
            bad.append((ra, rb))
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]} columns {columns}"
    return len(a)
