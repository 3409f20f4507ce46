"""Statistics over each symbol's last rows, all of them in one Arrow pass.

A rolling statistic needs every row's last ``n`` values.  A sliding window
frame aggregates them anew for every row and function; here a symbol's whole
series is one NumPy array, and a statistic is built up for all rows at once by
``n`` shifted additions.  Values are added in date order with the same update
rules as Spark's ``sum``, ``avg``, ``var_samp`` and ``stddev_samp``, so a
constant series has a variance of exactly 0.

Every rolling statistic counts the last ``n`` rows of a symbol (not days) and
is null until the frame holds ``n`` non-null inputs.  A NaN anywhere in the
frame makes the statistic NaN.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from volpanel.functions.ewm import ewm_alpha, ewm_mean

# Code of this module runs inside Python workers; ship it by value so the
# workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _fold(step, v: np.ndarray, n: int) -> np.ndarray:
    """``step`` applied over the values of every full frame of ``n`` rows, oldest first."""
    m = len(v) - n + 1
    out = v[:m].copy()
    for i in range(1, n):
        step(out, v[i:i + m], out=out)
    return out


def _variance(v: np.ndarray, n: int) -> np.ndarray:
    """Sample variance of every full frame of ``n`` rows."""
    m = len(v) - n + 1
    mean, squares = np.zeros(m), np.zeros(m)
    for i in range(n):
        delta = v[i:i + m] - mean
        share = delta / (i + 1.0)
        mean += share
        squares += delta * (delta - share)
    return squares / (n - 1.0)


def _quantile(v: np.ndarray, n: int, q: float) -> np.ndarray:
    """Linear quantile of every full frame of ``n`` rows; NaN where the frame holds a NaN."""
    ordered = np.sort(np.lib.stride_tricks.sliding_window_view(v, n), axis=1)
    position = (n - 1) * q
    low = int(position)
    part = position - low
    value = ordered[:, low]
    if part and low + 1 < n:
        value = value + (ordered[:, low + 1] - value) * part
    return np.where(np.isnan(ordered[:, -1]), np.nan, value)


ROLLING = {
    "sum": lambda v, n: _fold(np.add, v, n),
    "avg": lambda v, n: _fold(np.add, v, n) / n,
    "max": lambda v, n: _fold(np.maximum, v, n),
    "min": lambda v, n: _fold(np.minimum, v, n),
    "var": _variance,
    "std": lambda v, n: np.sqrt(_variance(v, n)),
    "quantile": _quantile,
}
BY_ROW = {
    "minus": np.subtract,
    "above": lambda a, b: (a > b).astype(np.float64),
    "size": np.abs,
    "power": np.power,
}


def _rolling(rule: str, values: np.ndarray, valid: np.ndarray, n: int, *more) -> tuple[np.ndarray, np.ndarray]:
    out, full = np.zeros(len(values)), np.zeros(len(values), dtype=bool)
    if len(values) >= n:
        known = np.concatenate([[0], np.cumsum(valid)])
        full[n - 1:] = known[n:] - known[:-n] == n
        out[n - 1:] = ROLLING[rule](values, n, *more)
    return out, full


def _later(values: np.ndarray, valid: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """The series as it stands ``rows`` rows later (earlier, if negative)."""
    at = np.arange(len(values)) + rows
    inside = (at >= 0) & (at < len(values))
    at = np.where(inside, at, 0)
    return values[at], valid[at] & inside


def _numbers(table: pa.Table, name: str) -> tuple[np.ndarray, np.ndarray]:
    """A column's values as doubles and which of them aren't null."""
    col = pc.cast(table.column(name), pa.float64(), safe=False)
    return pc.fill_null(col, 0.0).to_numpy(), pc.is_valid(col).to_numpy()


class SeriesStats:
    """Statistics of each symbol's series, registered once each and added by ``apply``.

    ``add`` registers a statistic and returns its name, which may be the source
    of another one; ``get`` also returns it as a column.  The rules are those of
    ``ROLLING`` (source, n; the quantile's share last), those of ``BY_ROW``,
    ``ewm`` (source, span) and ``later`` (source, rows).
    """

    def __init__(self, key: str = "act_symbol", order: str = "date"):
        self.key, self.order = key, order
        self.steps: dict[str, tuple] = {}
        self.returned: dict[str, None] = {}

    def add(self, rule: str, *args) -> str:
        name = "_".join(["_s", rule, *map(str, args)]).replace(".", "p")
        self.steps.setdefault(name, (rule, args))
        return name

    def get(self, rule: str, *args) -> Column:
        name = self.add(rule, *args)
        self.returned[name] = None
        return F.col(name)

    def apply(self, df: DataFrame, drop: tuple[str, ...] = ()) -> DataFrame:
        """``df`` without the columns ``drop`` and with every statistic that ``get`` returned.

        The work is grouped by symbol; one group is one symbol's history, whose
        length is bounded by the trading calendar.  When ``df`` is already
        partitioned by symbol, no exchange is planned.
        """
        if not self.returned:
            return df.drop(*drop)
        used = {a for _, args in self.steps.values() for a in args}
        df = df.drop(*[c for c in drop if c not in used])
        kept = [f for f in df.schema.fields if f.name not in drop]
        schema = T.StructType(kept + [T.StructField(name, T.DoubleType()) for name in self.returned])
        keep, steps, returned, order = [f.name for f in kept], self.steps, list(self.returned), self.order

        def per_symbol(table: pa.Table) -> pa.Table:
            table = table.combine_chunks().sort_by(order)
            series: dict[str, tuple[np.ndarray, np.ndarray]] = {}

            def of(name: str) -> tuple[np.ndarray, np.ndarray]:
                if name not in series:
                    series[name] = _numbers(table, name)
                return series[name]

            with np.errstate(all="ignore"):
                for name, (rule, args) in steps.items():
                    values, valid = of(args[0])
                    if rule in ROLLING:
                        series[name] = _rolling(rule, values, valid, *args[1:])
                    elif rule == "later":
                        series[name] = _later(values, valid, args[1])
                    elif rule == "ewm":
                        series[name] = ewm_mean(values, valid, ewm_alpha(args[1])), valid
                    else:
                        others = [of(a) if isinstance(a, str) else (a, True) for a in args[1:]]
                        series[name] = (BY_ROW[rule](values, *[v for v, _ in others]),
                                        np.logical_and.reduce([valid, *[ok & valid for _, ok in others]]))
            return pa.table([table.column(name) for name in keep]
                            + [pa.array(series[name][0], mask=~series[name][1]) for name in returned], keep + returned)

        return df.groupBy(self.key).applyInArrow(per_symbol, schema)
