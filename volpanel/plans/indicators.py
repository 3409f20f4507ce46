"""Indicator jobs: one column family of the complete bar panel each.

Every job reads the daily bars and splits, builds the complete panel
(copies removed, split-adjusted, complete symbols) and returns act_symbol,
date and its indicator columns for every row.  Each job requests only its
own indicator group, so Spark computes only the windows it needs.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volpanel.operators.indicators import WINDOWS
from volpanel.operators.cleaning import drop_copies
from volpanel.operators.joins import asof_join, join_market_indices
from volpanel.operators.returns import correlations
from volpanel.plans.features import indicator_panel, load_complete_bars, load_market_features
from volpanel.sources.indices import index_series_long
from volpanel.sources.market import (read_daily_bars, read_index_history, read_stock_splits,
                                     read_volatility_history)


def _per_window(patterns: Iterable[str], windows: Iterable[int] = WINDOWS) -> list[str]:
    return [p.format(n=n) for n in windows for p in patterns]


def indicator_job(spark: SparkSession, folder: str, groups: Iterable[str],
                  columns: list[str], windows: Iterable[int] = WINDOWS) -> DataFrame:
    """act_symbol, date and ``columns`` of the complete panel with ``groups`` computed."""
    panel = indicator_panel(read_daily_bars(spark, folder), read_stock_splits(spark, folder),
                            groups, windows)
    return panel.select("act_symbol", "date", *columns)


def log_returns(spark, folder):
    """Daily log return of the close; null on each symbol's first row."""
    return indicator_job(spark, folder, ["log_returns"], ["close", "log_returns"])


def return_correlations(spark, folder):
    """Covariance and correlation of the daily log returns of every pair of complete symbols."""
    return correlations(log_returns(spark, folder))


def yang_zhang_volatility(spark, folder):
    """Rolling Yang-Zhang style volatility and its value n rows ahead (the forecast target)."""
    return indicator_job(spark, folder, ["yz"], _per_window(["YZVol_{n}", "YZVol_{n}_future"]))


def moving_averages(spark, folder):
    """Simple and exponential moving averages of the close and their ratio."""
    return indicator_job(spark, folder, ["trend"],
                         _per_window(["SMA_{n}", "EMA_{n}", "SMA_EMA_ratio_{n}"]))


def rolling_price_std(spark, folder):
    """Rolling sample standard deviation of the close."""
    return indicator_job(spark, folder, ["std"], _per_window(["STD_{n}"]))


def rsi_simple(spark, folder):
    """Relative strength index from simple rolling means of gains and losses."""
    return indicator_job(spark, folder, ["rsi"], _per_window(["RSI_{n}"]))


def volatility_macd(spark, folder):
    """Realized return volatility over 12 and 26 rows and the MACD of their difference."""
    return indicator_job(spark, folder, ["vol_macd"],
                         ["vol_12", "vol_26", "vol_macd_line", "vol_signal_line", "vol_macd_hist"])


def chaikin_money_flow(spark, folder):
    """Volume-weighted position of the close within the day's range."""
    return indicator_job(spark, folder, ["cmf"], _per_window(["CMF_{n}"]))


def commodity_channel_index(spark, folder):
    """Commodity channel index with each row's own window mean."""
    return indicator_job(spark, folder, ["cci"], _per_window(["CCI_{n}"]))


def average_true_range(spark, folder):
    """Simple mean of the true range."""
    return indicator_job(spark, folder, ["atr"], _per_window(["ATR_{n}"]))


def parkinson_volatility(spark, folder):
    """Range-based Parkinson volatility scaled to n days."""
    return indicator_job(spark, folder, ["parkinson"], _per_window(["ParkinsonVol_{n}"]))


def rolling_return_moments(spark, folder):
    """Rolling skewness and excess kurtosis of log returns (per-row window mean)."""
    return indicator_job(spark, folder, ["moments"],
                         _per_window(["Skewness_{n}", "Kurtosis_{n}"]))


def return_quantile_spreads(spark, folder):
    """95-5 and 75-25 spreads of rolling linear quantiles of log returns."""
    return indicator_job(spark, folder, ["quantiles"],
                         _per_window(["QuantileSpread_{n}_Extreme", "QuantileSpread_{n}_IQR"]))


def donchian_range(spark, folder):
    """Width of the rolling high-low channel."""
    return indicator_job(spark, folder, ["donchian"], _per_window(["DonchianRange_{n}"]))


def on_balance_volume(spark, folder):
    """Running on-balance volume and its change over n rows."""
    return indicator_job(spark, folder, ["obv"], ["OBV"] + _per_window(["OBV_change_{n}"]))


def rolling_vwap(spark, folder):
    """Rolling volume-weighted typical price and the close's deviation from it."""
    return indicator_job(spark, folder, ["vwap"],
                         _per_window(["VWAP_{n}", "VWAP_deviation_{n}"]))


def volume_percentile(spark, folder):
    """Share of the last n days whose volume exceeded that day's rolling median volume."""
    return indicator_job(spark, folder, ["volume_percentile"],
                         _per_window(["VolumePercentile_{n}"]))


def cumulative_vwap_deviation(spark, folder):
    """Close minus the volume-weighted typical price since the symbol's first row."""
    return indicator_job(spark, folder, ["cum_vwap"], ["CumVWAP", "CumVWAP_deviation"])


def parkinson_daily_volatility(spark, folder):
    """Parkinson volatility as a daily figure, without scaling to the window length."""
    return indicator_job(spark, folder, ["parkinson_daily"],
                         _per_window(["ParkinsonDailyVol_{n}"]))


def lagged_yang_zhang(spark, folder):
    """Yang-Zhang style volatility as it stood n rows earlier."""
    return indicator_job(spark, folder, ["yz_lag"], _per_window(["YZVol_{n}_lag"]))


def bollinger_bands(spark, folder):
    """Twenty-row Bollinger bands of the close at two standard deviations."""
    return indicator_job(spark, folder, ["bollinger"],
                         ["BB_Upper_20", "BB_Middle_20", "BB_Lower_20"])


def price_macd(spark, folder):
    """Price MACD: EMA_12 - EMA_26 of the close, its span-9 signal and the histogram."""
    return indicator_job(spark, folder, ["price_macd"],
                         ["macd_line", "signal_line", "macd_histogram"])


def ichimoku_lines(spark, folder):
    """Ichimoku lines from rolling midpoints over 9, 26 and 52 rows."""
    return indicator_job(spark, folder, ["ichimoku"],
                         ["Tenkan_Sen", "Kijun_Sen", "Senkou_Span_A", "Senkou_Span_B",
                          "Chikou_Span"])


def join_indices(spark, folder):
    """The complete bar panel with one column per market index on the bar's date."""
    panel = load_complete_bars(spark, folder)
    return join_market_indices(panel, index_series_long(read_index_history(spark, folder)))


def market_feature_table(spark, folder):
    """The model-ready feature table (bars, all core indicators, indices; no nulls)."""
    return load_market_features(spark, folder)


# Trading days per year, to annualise a daily volatility.
TRADING_DAYS = 252


def vendor_volatility_comparison(spark, folder, n: int = 30):
    """The vendor's historical volatility beside our annualised Yang-Zhang volatility.

    Each distinct volatility snapshot (date, act_symbol, hv_current,
    iv_current) takes the latest complete-panel bar of its symbol on or
    before its date, and that bar's ``YZVol_n`` times sqrt(252) as
    ``yz_annualised``; ``hv_difference`` is yz_annualised - hv_current.  Bar
    columns are null for snapshots before a symbol's first bar or of symbols
    outside the complete panel.
    """
    vol = drop_copies(read_volatility_history(spark, folder)
                      .select("date", "act_symbol", "hv_current", "iv_current"))
    yz = indicator_job(spark, folder, ["yz"], [f"YZVol_{n}"], windows=[n]).select(
        "act_symbol", F.col("date").alias("bar_date"), F.col(f"YZVol_{n}").alias("_yz"))
    joined = asof_join(vol, yz, left_on="date", right_on="bar_date", by="act_symbol",
                       payload=["_yz"], direction="backward")
    annual = F.col("_yz") * F.lit(float(TRADING_DAYS) ** 0.5)
    return joined.select("date", "act_symbol", "hv_current", "iv_current", "bar_date",
                         annual.alias("yz_annualised"),
                         (annual - F.col("hv_current")).alias("hv_difference"))
