"""Compare a Spark result with an expected pandas frame as multisets."""

from __future__ import annotations

import math

import pandas as pd


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if v is None or (not isinstance(v, (list, tuple, str)) and not hasattr(v, "tolist") and pd.isna(v)):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, list):
        return tuple(v)
    return v


def _sort_key(row):
    return repr(tuple(f"{x:.6g}" if isinstance(x, float) else x for x in row))


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in rec) for rec in df[list(columns)].itertuples(index=False)), key=_sort_key)


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
        return math.isclose(float(x), float(y), rel_tol=1e-9, abs_tol=1e-12)
    return x == y


def assert_same_rows(spark_df, expected: pd.DataFrame, columns=None):
    columns = list(columns or expected.columns)
    got = spark_df.toPandas() if hasattr(spark_df, "toPandas") else spark_df
    a, b = rows_of(got, columns), rows_of(expected, columns)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    diff = [(x, y) for x, y in zip(a, b) if not all(_close(p, q) for p, q in zip(x, y))]
    assert not diff, diff[:5]
