"""Stock-split adjustment.

A split record (to_factor new shares for for_factor old ones) divides every
earlier price by ``to/for`` and multiplies every earlier volume by it.  A
bar's multiplier is the product of the factors of all its symbol's splits
whose ex-date is strictly after the bar's date.

Bars that per-symbol steps follow are adjusted without a join: split rows are
stacked under the bar rows and a running product over each symbol's rows in
descending date order picks up exactly the later splits.  On equal dates bars
sort before splits, so a split never applies to its own ex-date.  This is one
exchange by symbol, which the later steps share, and a linear scan.

Bars that are only adjusted aren't moved: each looks its multiplier up in its
symbol's short list of splits, which is broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from volpanel.functions.numeric import ieee_div, round_half_away
from volpanel.operators.joins import broadcast_if_bounded

PRICE_COLS = ["open", "high", "low", "close"]
BAR_COLS = ["date", "act_symbol", "open", "high", "low", "close", "volume"]


def split_factors(splits: DataFrame) -> DataFrame:
    """Effective price factor per distinct split record; no-op records removed.

    factor = to_factor / for_factor, or 1.0 when either is 0.  Records whose
    factor is null (a null input) or exactly 1 are dropped.
    Columns: act_symbol, ex_date, factor.
    """
    to_f, for_f = F.col("to_factor"), F.col("for_factor")
    factor = F.when((to_f == 0) | (for_f == 0), F.lit(1.0)).otherwise(to_f / for_f)
    return (splits.select("act_symbol", "ex_date", "to_factor", "for_factor").distinct()
            .select("act_symbol", "ex_date", factor.alias("factor"))
            .where(F.col("factor").isNotNull() & (F.col("factor") != 1.0)))


def cumulative_split_factor(factors: DataFrame) -> DataFrame:
    """Product of each split's factor and those of all later splits of its symbol.

    Splits on the same ex-date all count (a RANGE frame includes peers).
    This is the multiplier for bars dated before that ex-date and on or after
    the previous split's.  Columns: act_symbol, ex_date, factor, cumulative_factor.
    """
    later_first = (Window.partitionBy("act_symbol").orderBy(F.col("ex_date").desc())
                   .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return factors.withColumn("cumulative_factor", F.product("factor").over(later_first))


def _multiplier_by_stacking(rows: DataFrame, factors: DataFrame, keep: list[str],
                            partitions: int | None = None,
                            collapse_copies: bool = False) -> DataFrame:
    """Attach ``multiplier`` to ``rows`` using stacked split rows.

    With ``collapse_copies`` exact repeated rows are removed after the
    exchange by symbol, so copy removal, the split scan and any later
    per-symbol window share one shuffle.  Split rows carry a unique tag so
    two equal factors of one day both count.
    """
    bar_rows = rows.select(*keep, F.lit(0).alias("_kind"), F.lit(1.0).alias("_factor"),
                           F.lit(None).cast("long").alias("_tag"))
    split_rows = factors.select(
        *[F.col("ex_date").alias("date") if c == "date"
          else F.col(c) if c == "act_symbol" else F.lit(None).alias(c) for c in keep],
        F.lit(1).alias("_kind"), F.col("factor").alias("_factor"),
        F.monotonically_increasing_id().alias("_tag"))
    split_rows = split_rows.select(*[F.col(c).cast(rows.schema[c].dataType) for c in keep],
                                   "_kind", "_factor", "_tag")
    later_first = (Window.partitionBy("act_symbol")
                   .orderBy(F.col("date").desc(), F.col("_kind").asc())
                   .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    stacked = bar_rows.unionByName(split_rows)
    if partitions:
        stacked = stacked.repartition(partitions, "act_symbol")
    if collapse_copies:
        stacked = stacked.dropDuplicates()
    return (stacked.withColumn("multiplier", F.product("_factor").over(later_first))
            .where(F.col("_kind") == 0).drop("_kind", "_factor", "_tag"))


def multiplier_by_lookup(bars: DataFrame, factors: DataFrame) -> DataFrame:
    """Attach ``multiplier``: the cumulative factor of the symbol's first split after the bar's date."""
    steps = cumulative_split_factor(factors).groupBy("act_symbol").agg(
        F.sort_array(F.collect_list(F.struct("ex_date", "cumulative_factor"))).alias("_steps"))
    later = F.filter("_steps", lambda step: step["ex_date"] > F.col("date"))
    return bars.join(broadcast_if_bounded(steps), "act_symbol", "left").select(
        *bars.columns, F.get(later, F.lit(0))["cumulative_factor"].alias("multiplier"))


def _apply_multiplier(df: DataFrame) -> DataFrame:
    m = F.coalesce(F.col("multiplier"), F.lit(1.0))
    cols = []
    for c in BAR_COLS:
        if c in PRICE_COLS:
            cols.append(round_half_away(ieee_div(F.col(c), m), 2).alias(c))
        elif c == "volume":
            cols.append(F.round(F.col("volume") * m).cast("long").alias("volume"))
        else:
            cols.append(F.col(c))
    extra = [c for c in df.columns if c not in BAR_COLS and c != "multiplier"]
    return df.select(*cols, *extra)


def adjust_splits(bars: DataFrame, splits: DataFrame, unique_keys: bool = False,
                  partitions: int | None = None, collapse_copies: bool = False) -> DataFrame:
    """Split-adjust every bar: prices / m rounded to cents, volume * m rounded.

    ``splits`` are raw split records (factors are derived here).  One row per
    input bar; repeated bars are kept.

    With ``unique_keys=True`` the caller promises one row per (symbol, date)
    (for example after removing copies), and the bars themselves go through
    the per-symbol scan, leaving the result partitioned by symbol for the
    windows that usually follow.  Otherwise the bars stay where they are and look
    their multiplier up by symbol.  ``partitions`` fixes the number of
    symbol partitions of the scan (otherwise adaptive execution sizes them).
    ``collapse_copies=True`` removes exact repeated bars first (after the
    exchange by symbol, which then serves every later per-symbol step) and
    implies one row per (symbol, date) under the table's promise that rows
    equal in symbol and date are copies.
    """
    factors = split_factors(splits)
    if unique_keys or collapse_copies:
        with_m = _multiplier_by_stacking(bars, factors, bars.columns, partitions, collapse_copies)
        return _apply_multiplier(with_m)
    return _apply_multiplier(multiplier_by_lookup(bars, factors))
