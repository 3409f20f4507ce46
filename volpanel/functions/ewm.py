"""Exponential moving mean, the one recursive indicator.

``y[0] = x[0]`` and ``y[t] = (1 - a) * y[t-1] + a * x[t]`` with
``a = 2 / (span + 1)``.  The recursion is not a window aggregate, so it runs
over a symbol's whole series (see ``volpanel.functions.series``), which is
processed in blocks with a closed form (a cumulative sum of rescaled inputs),
so the Python loop runs once per block rather than once per row, and the
rescaling factor never exceeds about 1e12.

Null inputs are skipped: they produce a null output and leave the state
unchanged, so a series with leading nulls starts at its first non-null value.
A NaN input makes that row and every later row NaN, as the recursion would.
"""

from __future__ import annotations

import sys

import math

import numpy as np
from pyspark import cloudpickle


# Code of this module runs inside Python workers; ship it by value so the
# workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def ewm_alpha(span: float) -> float:
    return 2.0 / (span + 1.0)


def _ewm_dense(v: np.ndarray, alpha: float) -> np.ndarray:
    """Exponential mean of a series without nulls."""
    m = len(v)
    y = np.empty(m, dtype=np.float64)
    if m == 0:
        return y
    beta = 1.0 - alpha
    if beta <= 0.0:
        y[:] = v
        return y
    block = max(1, min(256, int(12 * math.log(10) / -math.log(beta))))
    j = np.arange(block, dtype=np.float64)
    grow = np.power(beta, -j)
    shrink = np.power(beta, j)
    y[0] = v[0]
    carry = v[0]
    start = 1
    while start < m:
        chunk = v[start:start + block]
        k = len(chunk)
        acc = np.cumsum(chunk * grow[:k]) * alpha + beta * carry
        out = acc * shrink[:k]
        y[start:start + k] = out
        carry = out[-1]
        start += k
    return y


def ewm_mean(values: np.ndarray, valid: np.ndarray, alpha: float) -> np.ndarray:
    """Exponential mean over ``values[valid]``; rows not valid get NaN (mapped to null)."""
    out = np.full(len(values), np.nan)
    if valid.any():
        out[valid] = _ewm_dense(values[valid], alpha)
    return out
