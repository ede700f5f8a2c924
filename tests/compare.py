"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if isinstance(value, decimal.Decimal):
        return round(float(value), digits)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if hasattr(value, "tolist"):
        return _norm(value.tolist(), digits)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def normalised_rows(rows, digits: int = 6):
    """Rows sorted by their rounded values, each paired with its unrounded form."""
    out = [(tuple(_norm(v, digits) for v in row), tuple(_norm(v, 15) for v in row)) for row in rows]
    return [raw for _, raw in sorted(out, key=lambda pair: _key(pair[0]))]


def assert_same_rows(spark_df, duck_rel_rows, columns, digits: int = 6, rel_tol: float = 1e-9):
    """Rows of ``spark_df`` equal ``duck_rel_rows`` as multisets, with float tolerance."""
    assert list(spark_df.columns) == list(columns), (spark_df.columns, columns)
    left = normalised_rows([tuple(r) for r in spark_df.collect()], digits)
    right = normalised_rows(duck_rel_rows, digits)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} duckdb {len(right)}"
    for a, b in zip(left, right):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=max(rel_tol, 1e-9), abs_tol=10 ** -digits), (a, b)
            else:
                assert x == y, (a, b)
