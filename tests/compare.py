"""Row-set comparison with a floating-point tolerance (NaN equals NaN, null equals null)."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        if v == 0.0:
            return 0.0
        return v
    if isinstance(v, dt.datetime) and v.time() == dt.time(0):
        return v.date()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        else:
            out.append((2, str(v)))
    return out


def same_value(a, b, rel=1e-7, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) or isinstance(b, tuple):
        return a == b
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(actual, expected, rel=1e-7, abs_=1e-9, context=""):
    """Compare two lists of tuples as multisets, values matched with a tolerance."""
    assert len(actual) == len(expected), f"{context}: {len(actual)} rows vs {len(expected)} expected"
    a = sorted(([_norm(v) for v in r] for r in actual), key=_key)
    e = sorted(([_norm(v) for v in r] for r in expected), key=_key)
    bad = []
    for i, (ra, re_) in enumerate(zip(a, e)):
        if len(ra) != len(re_) or not all(same_value(x, y, rel, abs_) for x, y in zip(ra, re_)):
            bad.append((i, ra, re_))
            if len(bad) >= 5:
                break
    assert not bad, f"{context}: first mismatches:\n" + "\n".join(
        f"  row {i}: got {ra}\n         want {re_}" for i, ra, re_ in bad)
