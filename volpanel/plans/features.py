"""The bar panel and its feature table.

``complete_bars``: daily bars without copies, split-adjusted, restricted to
symbols that cover the whole panel with no null value.

``market_features``: the complete bars with every core indicator and one
column per market volatility index, keeping only rows without nulls.  It is
the input of the clustering and forecasting jobs.  Because the indicators
need warm-up rows and the label looks ahead, each symbol loses its first
179 and its last 90 rows, and dates missing from any index drop out too.

Physical shape: one exchange by symbol feeds copy removal, the split scan,
the completeness check, every indicator window and the Arrow pass; the
index table is broadcast after a size check.  The date bounds come from a separate scan of
the date column alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from volpanel.operators.cleaning import date_bounds, drop_null_rows, remove_incomplete_symbols
from volpanel.operators.indicators import (
    CORE_GROUPS, WINDOWS, add_indicators, feature_columns,
)
from volpanel.operators.joins import join_market_indices
from volpanel.operators.splits import adjust_splits
from volpanel.sources.indices import index_series_long
from volpanel.sources.market import read_daily_bars, read_index_history, read_stock_splits


#: Bars that a task of per-symbol work has on average at most, so that its memory doesn't grow with the panel.
BARS_PER_TASK = 100_000


def symbol_partitions(bars: DataFrame) -> int:
    """Partition count for per-symbol work: the session's shuffle partition setting, or more for many bars."""
    setting = int(bars.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(setting, math.ceil(bars.count() / BARS_PER_TASK))


def complete_bars(bars: DataFrame, splits: DataFrame) -> DataFrame:
    """Copies removed, split-adjusted, complete symbols only; one row per (symbol, date).

    The split scan hash-partitions the bars by symbol into as many partitions
    as ``symbol_partitions`` says.  The indicator windows are heavy per row
    but light per byte, so the explicit count keeps adaptive execution from
    folding a small panel into one task; every later per-symbol step reuses
    this partitioning.
    """
    adjusted = adjust_splits(bars, splits, collapse_copies=True,
                             partitions=symbol_partitions(bars))
    return remove_incomplete_symbols(adjusted, bounds=date_bounds(bars))


def indicator_panel(bars: DataFrame, splits: DataFrame, groups: Iterable[str],
                    windows: Iterable[int] = WINDOWS) -> DataFrame:
    """Complete bars with the indicator columns of ``groups`` appended."""
    return add_indicators(complete_bars(bars, splits), groups, windows)


def feature_rows(bars: DataFrame, splits: DataFrame, index_history: DataFrame,
                 windows: Iterable[int] = WINDOWS) -> DataFrame:
    """Bars, indicators and index columns of every complete bar, with nulls where a value isn't known."""
    windows = tuple(windows)
    indicators = add_indicators(complete_bars(bars, splits), CORE_GROUPS, windows).select(
        *feature_columns(windows))
    return join_market_indices(indicators, index_series_long(index_history))


def market_features(bars: DataFrame, splits: DataFrame, index_history: DataFrame,
                    windows: Iterable[int] = WINDOWS) -> DataFrame:
    """The model-ready feature table: bars, indicators and index columns, no nulls."""
    return drop_null_rows(feature_rows(bars, splits, index_history, windows))


def load_complete_bars(spark: SparkSession, folder: str) -> DataFrame:
    return complete_bars(read_daily_bars(spark, folder), read_stock_splits(spark, folder))


def load_market_features(spark: SparkSession, folder: str) -> DataFrame:
    """The feature table of the market tables in ``folder``."""
    return market_features(read_daily_bars(spark, folder), read_stock_splits(spark, folder),
                           read_index_history(spark, folder))


def load_feature_rows(spark: SparkSession, folder: str) -> DataFrame:
    """``feature_rows`` of the market tables in ``folder``."""
    return feature_rows(read_daily_bars(spark, folder), read_stock_splits(spark, folder),
                        read_index_history(spark, folder))
