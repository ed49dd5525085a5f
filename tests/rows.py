"""Comparing result rows from Spark and DuckDB as multisets or sequences."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections.abc import Iterable, Sequence

REL_TOL = 1e-9
ABS_TOL = 1e-9


def normalise(value):
    """A plain comparable form: lists for arrays, floats for decimals."""
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalise(v)) for k, v in value.items()))
    if isinstance(value, decimal.Decimal):
        return float(value)
    if hasattr(value, "asDict"):
        return tuple(normalise(v) for v in value)
    return value


def sort_key(row: Sequence) -> tuple:
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6e}" if not math.isnan(v) else "nan"))
        elif isinstance(v, (int, bool)):
            out.append((1, f"{int(v):+025d}"))
        elif isinstance(v, (dt.date, dt.datetime)):
            out.append((1, v.isoformat()))
        else:
            out.append((1, repr(v)))
    return tuple(out)


def same_value(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=REL_TOL, abs_tol=ABS_TOL)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_value(x, y) for x, y in zip(a, b))
    return a == b


def assert_rows_equal(actual: Iterable, expected: Iterable, ordered: bool = False) -> None:
    """Assert two row collections are equal, floats within a tight tolerance."""
    got = [normalise(r) for r in actual]
    want = [normalise(r) for r in expected]
    assert len(got) == len(want), f"row counts differ: {len(got)} != {len(want)}"
    if not ordered:
        got = sorted(got, key=sort_key)
        want = sorted(want, key=sort_key)
    for i, (g, w) in enumerate(zip(got, want)):
        assert same_value(g, w), f"row {i} differs:\n  got  {g}\n  want {w}"
