"""Jobs over the raw market tables: ingestion, split adjustment, panel utilities.

Each job takes a session and the folder holding the market tables and
returns its result as a lazy DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volpanel.operators.cleaning import drop_copies, report_symbol_counts
from volpanel.operators.joins import asof_join
from volpanel.operators.options import chain_summary, nth_contract, volatility_surface
from volpanel.operators.panel import head_tail, panel_stats, sample_symbols, slice_panel, slice_rows
from volpanel.operators.resample import gapfree_weeks, weekly_resample
from volpanel.operators.returns import total_returns
from volpanel.operators.splits import adjust_splits
from volpanel.operators import splits as split_ops
from volpanel.plans.features import complete_bars
from volpanel.sources import market as src
from volpanel.sources.indices import index_series_long


# -- ingestion ---------------------------------------------------------------

def ingest_daily_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Raw daily bars with the declared schema; a missing or mistyped column fails the load."""
    return src.read_daily_bars(spark, folder)


def ingest_option_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Raw option quotes with every date typed and the declared schema enforced."""
    return src.read_option_chain(spark, folder)


def ingest_volatility_history(spark: SparkSession, folder: str) -> DataFrame:
    """Raw historical and implied volatility observations with the declared schema."""
    return src.read_volatility_history(spark, folder)


def ingest_corporate_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Split and dividend records as one event list (event, act_symbol, ex_date, ...)."""
    return src.corporate_actions(src.read_stock_splits(spark, folder),
                                 src.read_dividends(spark, folder))


def index_series(spark: SparkSession, folder: str) -> DataFrame:
    """Market index history as a long series of date, lower-case index name and value."""
    return index_series_long(src.read_index_history(spark, folder))


# -- splits and the bar panel -------------------------------------------------

def split_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Effective price factor per distinct split record, no-op records removed."""
    return split_ops.split_factors(src.read_stock_splits(spark, folder))


def cumulative_split_factor(spark: SparkSession, folder: str) -> DataFrame:
    """Per split, the product of its factor and those of all later splits of its symbol."""
    return split_ops.cumulative_split_factor(
        split_ops.split_factors(src.read_stock_splits(spark, folder)))


def split_adjusted_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Every daily bar (repeats kept) adjusted for all later splits of its symbol."""
    return adjust_splits(src.read_daily_bars(spark, folder), src.read_stock_splits(spark, folder))


def complete_symbol_bars(spark: SparkSession, folder: str, report: bool = True) -> DataFrame:
    """Split-adjusted bars without copies, of symbols covering the whole panel with no null.

    With ``report`` the symbol counts before and after the filter are printed.
    """
    bars = src.read_daily_bars(spark, folder)
    kept = complete_bars(bars, src.read_stock_splits(spark, folder))
    if report:
        report_symbol_counts(bars, kept)
    return kept


def panel_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Date span, trading days, symbols and rows before ('raw') and after ('complete') cleaning.

    The split adjustment changes values only, so the 'raw' row is computed on
    the raw bars, which lets the scan read just the key columns.
    """
    bars = src.read_daily_bars(spark, folder)
    complete = complete_bars(bars, src.read_stock_splits(spark, folder))
    return panel_stats(bars, "raw").unionByName(panel_stats(complete, "complete"))


def panel_slice(spark: SparkSession, folder: str, symbols: Sequence[str] | None = None,
                start: str = "2012-01-01", end: str = "2024-08-01",
                closed: str = "both") -> DataFrame:
    """Daily bars of the chosen symbols (all when empty) inside a date range."""
    return slice_panel(src.read_daily_bars(spark, folder), symbols, start, end, closed)


def sampled_symbol_bars(spark: SparkSession, folder: str, n: int = 5, seed: int = 42) -> DataFrame:
    """All daily bars of a seeded sample of ``n`` distinct symbols."""
    return sample_symbols(src.read_daily_bars(spark, folder), n, seed)


def panel_head_tail(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first and last ``n`` bars of each symbol by date (copies removed)."""
    return head_tail(drop_copies(src.read_daily_bars(spark, folder)), n).select(
        "end", "position", "date", "act_symbol", "open", "high", "low", "close", "volume")


def panel_offset_slice(spark: SparkSession, folder: str, offset: int = 150, n: int = 10) -> DataFrame:
    """``n`` bars of each symbol from position ``offset`` (from 0) by date, copies removed."""
    bars = src.read_daily_bars(spark, folder).repartition("act_symbol").dropDuplicates()
    return slice_rows(bars, offset, n, position="position")


def total_return_series(spark: SparkSession, folder: str) -> DataFrame:
    """Daily return of each symbol with dividends reinvested, and its running index."""
    return total_returns(split_adjusted_bars(spark, folder), src.read_dividends(spark, folder), src.read_stock_splits(spark, folder))


# -- irregular series ---------------------------------------------------------

def asof_volatility_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Each volatility observation with the latest bar of its symbol on or before its date."""
    vol = src.read_volatility_history(spark, folder).select(
        "date", "act_symbol", "hv_current", "iv_current")
    bars = drop_copies(src.read_daily_bars(spark, folder).select(
        "act_symbol", F.col("date").alias("bar_date"), "close", "volume"))
    joined = asof_join(vol, bars, left_on="date", right_on="bar_date", by="act_symbol",
                       payload=["close", "volume"], direction="backward")
    return joined.select("date", "act_symbol", "hv_current", "iv_current",
                         "bar_date", "close", "volume")


def weekly_volatility_resample(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly (Sunday-started) historical volatility per symbol with the largest gap."""
    obs = drop_copies(src.read_volatility_history(spark, folder).select(
        "date", "act_symbol", "hv_current"))
    return weekly_resample(obs).select("act_symbol", "week_start", "weekly_hv",
                                       "max_gap", "observations")


def gapfree_weekly_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly adjusted close, volume, historical and implied volatility per symbol without missing weeks."""
    return gapfree_weeks(src.read_volatility_history(spark, folder), split_adjusted_bars(spark, folder))


def implied_volatility_surface(spark: SparkSession, folder: str) -> DataFrame:
    """Implied volatility by expiration and strike, relative to the price and to the at-the-money level."""
    return volatility_surface(src.read_option_chain(spark, folder), src.read_daily_bars(spark, folder))


def option_chain_nth_contract(spark: SparkSession, folder: str, index: int = 10) -> DataFrame:
    """The eleventh listed contract of each underlying's chain on each quote date."""
    return nth_contract(src.read_option_chain(spark, folder), index)


def option_chain_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per underlying and quote date: contract counts, expirations, strike range, mean IV."""
    return chain_summary(src.read_option_chain(spark, folder))
