"""Returns with dividends, and how the returns of symbols move together."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from volpanel.functions.numeric import ieee_div, is_finite
from volpanel.functions.quantiles import with_positions
from volpanel.operators.splits import multiplier_by_lookup, split_factors
from volpanel.session import checkpoint

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Symbols in a block of the correlation matrix.
BLOCK_SYMBOLS = 256
#: A variance below this share of the mean square may be nothing but rounding.
ROUNDING = 1e-9


def total_returns(bars: DataFrame, dividends: DataFrame, splits: DataFrame) -> DataFrame:
    """Daily returns with dividends reinvested, from split-adjusted ``bars``.

    A dividend counts on the symbol's first bar on or after its ex-date, unless
    that is its first bar of all, and is divided by all later splits, which puts it
    on the scale of the adjusted prices.  Repeated bars and dividend records
    count once; bars without a close and records without an amount not at all.
    Dividends after a symbol's last bar are left out.

    Dividends are stacked under the bars, so one exchange by symbol serves all steps.
    Columns: act_symbol, date, close, dividend, total_return, total_return_index.
    """
    events = dividends.where("amount is not null").select("act_symbol", F.col("ex_date").alias("date"), "amount").distinct()
    scaled = multiplier_by_lookup(events, split_factors(splits))
    paid = F.col("amount") / F.coalesce("multiplier", F.lit(1.0))
    nothing = F.lit(None).cast("double")
    rows = bars.where("close is not null").select("act_symbol", "date", "close", nothing.alias("paid")).unionByName(
        scaled.select("act_symbol", "date", nothing.alias("close"), paid.alias("paid")))
    # From the last row back: the nearest bar from each row on, bars before the dividends of their own date.
    back = (Window.partitionBy("act_symbol").orderBy(F.col("date").desc(), F.col("close").isNull())
            .rowsBetween(Window.unboundedPreceding, 0))
    bar_date = F.last(F.when(F.col("close").isNotNull(), F.col("date")), ignorenulls=True).over(back)
    by_bar = (rows.repartition("act_symbol").withColumn("bar_date", bar_date).where("bar_date is not null")
              .groupBy("act_symbol", F.col("bar_date").alias("date"))
              .agg(F.max("close").alias("close"), F.coalesce(F.sum("paid"), F.lit(0.0)).alias("paid")))
    by_date = Window.partitionBy("act_symbol").orderBy("date")
    so_far = by_date.rowsBetween(Window.unboundedPreceding, 0)
    before = F.lag("close").over(by_date)
    dividend = F.when(before.isNull(), 0.0).otherwise(F.col("paid"))
    returns = by_bar.select("act_symbol", "date", "close", dividend.alias("dividend"), before.alias("before")).select(
        "act_symbol", "date", "close", "dividend",
        (ieee_div(F.col("close") + F.col("dividend"), F.col("before")) - 1).alias("total_return"))
    return returns.withColumn("total_return_index", F.product(F.coalesce(1 + F.col("total_return"), F.lit(1.0))).over(so_far))


# -- correlations ---------------------------------------------------------------------

def pair_moments(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(days, covariance, correlation) of every row of ``x`` with every row of ``y``; NaN marks missing days.

    Sums over the days that both have come from matrix products with masks of
    the days present.  Pairs whose variance is small enough to be rounding are
    computed again from their own days, which also tells constants exactly.
    """
    def prepared(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        there = ~np.isnan(a)
        mean = np.where(there, a, 0).sum(axis=1) / np.maximum(there.sum(axis=1), 1)
        return np.where(there, a - mean[:, None], 0), there.astype(float)

    (a, in_a), (b, in_b) = prepared(x), prepared(y)
    days = np.rint(in_a @ in_b.T)
    n = np.maximum(days, 1)
    sum_a, sum_b = a @ in_b.T, in_a @ b.T
    square_a, square_b = (a * a) @ in_b.T, in_a @ (b * b).T
    together = a @ b.T - sum_a * sum_b / n
    spread_a, spread_b = square_a - sum_a ** 2 / n, square_b - sum_b ** 2 / n
    whole_a, whole_b = (x.shape[1] * np.nanmax(np.abs(z), axis=1, initial=0) ** 2 for z in (x, y))
    doubtful = (days > 1) & ((spread_a <= ROUNDING * whole_a[:, None]) | (spread_b <= ROUNDING * whole_b[None, :]))
    for i, j in zip(*np.nonzero(doubtful)):
        both = ~np.isnan(x[i]) & ~np.isnan(y[j])
        u, v = x[i, both], y[j, both]
        du, dv = (np.zeros(len(z)) if z.min() == z.max() else z - z.mean() for z in (u, v))
        together[i, j], spread_a[i, j], spread_b[i, j] = du @ dv, du @ du, dv @ dv
    with np.errstate(divide="ignore", invalid="ignore"):
        covariance = np.where(days > 1, together / (days - 1), np.nan)
        product = np.sqrt(spread_a) * np.sqrt(spread_b)
        correlation = np.where((days > 1) & (product > 0), np.clip(together / product, -1, 1), np.nan)
    return days.astype(np.int64), covariance, correlation


def correlations(returns: DataFrame, value: str = "log_returns", block: int = BLOCK_SYMBOLS) -> DataFrame:
    """Covariance and correlation for every pair of the symbols of ``returns`` (act_symbol, date, value).

    Columns: act_symbol_1 (before act_symbol_2 in byte order), act_symbol_2,
    days, covariance, correlation.  Only dates on which both symbols have a finite
    value count.  Both figures are null under two such days, and the correlation
    also where either side is constant.

    Symbols are cut into blocks, and each task multiplies two of them.  A task
    holds two blocks of series, each as long as the trading calendar.
    """
    day = F.when(is_finite(value), F.struct(F.datediff("date", F.lit("1970-01-01").cast("date")).alias("day"), F.col(value).alias("value")))
    series = returns.groupBy("act_symbol").agg(F.collect_list(day).alias("days"))
    placed = checkpoint(with_positions(series, [F.col("act_symbol")]).withColumn("block", F.floor(F.col("pos") / block).cast("int")))
    blocks = (placed.agg(F.max("block")).first()[0] or 0) + 1
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    sent = placed.select("*", other.alias("other")).select(
        "act_symbol", "pos", "days", "block", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"))

    def multiplied(group: pa.Table) -> pa.Table:
        group = group.sort_by("pos")
        a, b = group["a"][0].as_py(), group["b"][0].as_py()
        own = group["block"].to_numpy()
        lists = group["days"].combine_chunks()
        values = lists.flatten()
        calendar, column = np.unique(values.field("day").to_numpy(), return_inverse=True)
        matrix = np.full((len(own), len(calendar)), np.nan)
        matrix[np.repeat(np.arange(len(own)), np.diff(lists.offsets.to_numpy())), column] = values.field("value").to_numpy()
        names = group["act_symbol"].combine_chunks()
        first, second = np.flatnonzero(own == a), np.flatnonzero(own == b)
        found = pair_moments(matrix[first], matrix[second])
        i, j = np.nonzero(first[:, None] < second[None, :])
        days, covariance, correlation = (x[i, j] for x in found)
        return pa.table({
            "act_symbol_1": names.take(pa.array(first[i])), "act_symbol_2": names.take(pa.array(second[j])), "days": days,
            "covariance": pa.array(covariance, from_pandas=True), "correlation": pa.array(correlation, from_pandas=True)})

    return sent.groupBy("a", "b").applyInArrow(
        multiplied, "act_symbol_1 string, act_symbol_2 string, days bigint, covariance double, correlation double")
