"""Panel cleaning: copies, incomplete symbols, null rows and unusable targets."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from volpanel.functions.numeric import INF

VALUE_COLS = ["open", "high", "low", "close", "volume"]


def drop_copies(df: DataFrame) -> DataFrame:
    """Collapse exact repeated rows (partial aggregation removes copies before the shuffle)."""
    return df.dropDuplicates()


def date_bounds(df: DataFrame, date_col: str = "date") -> DataFrame:
    """One row: the earliest (d0) and latest (d1) date of ``df``."""
    return df.agg(F.min(date_col).alias("_d0"), F.max(date_col).alias("_d1"))


def remove_incomplete_symbols(bars: DataFrame, value_cols: Iterable[str] = VALUE_COLS,
                              bounds: DataFrame | None = None) -> DataFrame:
    """Keep symbols present on the panel's first and last date with no null value.

    A symbol survives when it has a row on the earliest date of the whole
    panel, a row on the latest, and no null in any value column in any row.
    Missing days in between are not checked.  NaN is not null.

    Per-symbol facts are window aggregates over the symbol partition the
    bars already have, and the panel bounds are one aggregated row matched by
    a broadcast equi-join on (first date, last date); the bars are not
    shuffled again.  ``bounds`` (columns _d0, _d1, from ``date_bounds``) may
    come from a cheaper source with the same dates, such as the raw scan.
    """
    by_symbol = Window.partitionBy("act_symbol")
    any_null = F.lit(False)
    for c in value_cols:
        any_null = any_null | F.col(c).isNull()
    flagged = bars.select(
        "*",
        F.min("date").over(by_symbol).alias("_first"),
        F.max("date").over(by_symbol).alias("_last"),
        F.max(any_null.cast("int")).over(by_symbol).alias("_has_null"))
    # One aggregated row: a broadcast with a fixed size.
    bounds = F.broadcast(date_bounds(bars) if bounds is None else bounds)
    kept = flagged.join(bounds, (F.col("_first") == F.col("_d0")) & (F.col("_last") == F.col("_d1")),
                        "inner")
    return kept.where(F.col("_has_null") == 0).select(*bars.columns)


def symbol_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Distinct symbols before and after a filter: rows ('before', n) and ('after', n)."""
    b = before.agg(F.lit("before").alias("stage"), F.countDistinct("act_symbol").alias("symbols"))
    a = after.agg(F.lit("after").alias("stage"), F.countDistinct("act_symbol").alias("symbols"))
    return b.unionByName(a)


def report_symbol_counts(before: DataFrame, after: DataFrame) -> tuple[int, int]:
    """Compute and print how many symbols a filter kept."""
    counts = {r.stage: r.symbols for r in symbol_counts(before, after).collect()}
    print(f"symbols before the filter: {counts['before']}, after: {counts['after']}")
    return counts["before"], counts["after"]


def drop_null_rows(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Drop rows with a null in any column; NaN and ±inf are kept (unlike ``dropna``)."""
    cond = F.lit(True)
    for c in (cols or df.columns):
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def usable_target(target: str, cap: float | None = 100.0):
    """Predicate: target is non-null, not NaN, finite and (optionally) below ``cap``."""
    t = F.col(target)
    cond = t.isNotNull() & ~F.isnan(t) & (F.abs(t) != F.lit(INF))
    if cap is not None:
        cond = cond & (t < F.lit(cap))
    return cond


def clean_target(df: DataFrame, target: str = "YZVol_30_future", cap: float | None = 100.0) -> DataFrame:
    """Rows whose forecast target can be trained on (evaluation uses ``cap=None``)."""
    return df.where(usable_target(target, cap))
