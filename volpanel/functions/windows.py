"""Running totals and neighbouring rows over a per-symbol, date-ordered window.

All windows share one partitioning (the symbol) and ordering (the date), so
Spark evaluates them after a single exchange and sort, at a fixed cost per
row.  Statistics over the last ``n`` rows are in ``volpanel.functions.series``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOL = "act_symbol"
DATE = "date"


class FrameStats:
    """Window aggregates of one dependency level, each computed exactly once.

    Spark evaluates every occurrence of a window expression separately, so
    an expression that repeats a rolling mean (a guard, an IEEE division)
    would repeat the frame scan.  Here each aggregate of (function, input
    column, frame) is registered once under a stable name; ``apply`` adds
    them all in one window step, and the formulas that use them are plain
    projections over those columns.  Expressions are written as SQL text,
    one parse per aggregate, which keeps plan construction cheap.
    """

    def __init__(self, key: str = SYMBOL, order: str = DATE):
        self.over = f"PARTITION BY `{key}` ORDER BY `{order}`"
        self.exprs: dict[str, str] = {}

    def _register(self, name: str, sql: Callable[[], str]) -> Column:
        """Reference to aggregate ``name``, writing its expression on first use only."""
        if name not in self.exprs:
            self.exprs[name] = sql()
        return F.col(name)

    def _frame(self, lower: str, upper: str) -> str:
        return f"{self.over} ROWS BETWEEN {lower} AND {upper}"

    def run(self, fn: str, x: str) -> Column:
        """``fn`` from the symbol's first row to the current row."""
        return self._register(
            f"_w_{fn}_{x}_run",
            lambda: f"{fn}(`{x}`) OVER ({self._frame('UNBOUNDED PRECEDING', 'CURRENT ROW')})")

    def lag(self, x: str, k: int = 1) -> Column:
        return self._register(f"_w_lag_{x}_{k}", lambda: f"lag(`{x}`, {k}) OVER ({self.over})")

    def lead(self, x: str, k: int = 1) -> Column:
        return self._register(f"_w_lead_{x}_{k}", lambda: f"lead(`{x}`, {k}) OVER ({self.over})")

    def apply(self, df: DataFrame) -> DataFrame:
        """``df`` with every registered aggregate as a column (one window step)."""
        if not self.exprs:
            return df
        return df.select("*", *[F.expr(sql).alias(name) for name, sql in self.exprs.items()])
