"""Technical indicators over daily bars, per symbol in date order.

Every rolling statistic counts the last ``n`` rows of a symbol, is null until
``n`` non-null inputs exist, lets NaN propagate, and uses IEEE division and
logarithms (see ``volpanel.functions``).  Standard deviations and variances
divide by ``n - 1``.

The indicators are built in dependency levels:

1. row values that need at most the previous row (log return, typical price,
   true range, gains and losses, ...),
2. running totals over those values, such as the on-balance volume,
3. one Arrow pass over each symbol's series for everything that looks at its
   last rows (see ``volpanel.functions.series``), then the formulas as a plain
   projection.

All levels share the partitioning by ``act_symbol`` and the ordering by
``date``, so the whole computation costs one exchange (none if the input is
already partitioned by symbol) and one sort.  Callers choose indicator
groups so that a query only pays for what it returns.

Several formulas follow the original study rather than the textbook: RSI
uses simple means, CMF lies in [0, 1], CCI and the rolling moments use each
row's own window mean, Parkinson volatility is scaled to ``n`` days, and the
Yang-Zhang estimator uses the previous open and no Rogers-Satchell term.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from volpanel.functions.numeric import NAN, ieee_div, ieee_log, ieee_sqrt
from volpanel.functions.series import SeriesStats
from volpanel.functions.windows import FrameStats

WINDOWS = (10, 30, 90)

# Indicator groups of the feature table, in the order their columns appear.
CORE_GROUPS = ("log_returns", "obv", "vol_macd", "trend", "rsi", "atr", "cmf", "cci",
               "donchian", "vwap", "moments", "quantiles", "yz", "parkinson")

# Further indicators that are documented or used in exploration.
EXTRA_GROUPS = ("std", "volume_percentile", "cum_vwap", "parkinson_daily", "yz_lag",
                "bollinger", "price_macd", "ichimoku")

BAR_COLS = ["act_symbol", "date", "open", "high", "low", "close", "volume"]

# Column order of the feature table: keys and bars, then the indicators.
def feature_columns(windows: Iterable[int] = WINDOWS) -> list[str]:
    cols = BAR_COLS + ["log_returns", "OBV", "vol_macd_line", "vol_signal_line",
                       "vol_macd_hist", "vol_12", "vol_26"]
    for n in windows:
        cols += [f"SMA_{n}", f"EMA_{n}", f"STD_{n}", f"SMA_EMA_ratio_{n}", f"RSI_{n}",
                 f"ATR_{n}", f"CMF_{n}", f"CCI_{n}", f"DonchianRange_{n}", f"OBV_change_{n}",
                 f"VWAP_{n}", f"VWAP_deviation_{n}", f"Skewness_{n}", f"Kurtosis_{n}",
                 f"QuantileSpread_{n}_Extreme", f"QuantileSpread_{n}_IQR", f"YZVol_{n}",
                 f"YZVol_{n}_future", f"ParkinsonVol_{n}"]
    return cols


def yang_zhang_k(n: int) -> float:
    """Weight of the open-to-close variance in the Yang-Zhang style estimator."""
    return 0.34 / (1 + (n + 1) / (n - 1))


PARKINSON_CONSTANT = 1.0 / (4.0 * math.log(2.0))


def _with(df: DataFrame, cols: dict[str, Column]) -> DataFrame:
    return df.select("*", *[c.alias(name) for name, c in cols.items()]) if cols else df


def add_indicators(bars: DataFrame, groups: Iterable[str] = CORE_GROUPS,
                   windows: Iterable[int] = WINDOWS) -> DataFrame:
    """Append the indicator columns of ``groups`` to ``bars``.

    ``bars`` needs act_symbol, date, open, high, low, close, volume and at
    most one row per (act_symbol, date).  Row count is unchanged.

    Each level first adds its statistics as columns, every distinct one once,
    and then computes the formulas as a plain projection over them.
    """
    g = set(groups)
    unknown = g - set(CORE_GROUPS) - set(EXTRA_GROUPS)
    if unknown:
        raise ValueError(f"unknown indicator groups: {sorted(unknown)}")
    windows = tuple(windows)
    o, h, lo, c, v = (F.col(x) for x in ("open", "high", "low", "close", "volume"))

    need_r = bool(g & {"log_returns", "vol_macd", "moments", "quantiles", "yz", "yz_lag"})
    need_tp = bool(g & {"cci", "vwap", "cum_vwap"})
    need_pk = bool(g & {"parkinson", "parkinson_daily"})
    need_yz = bool(g & {"yz", "yz_lag"})
    need_pc = need_r or bool(g & {"rsi", "atr", "obv"}) or need_yz

    # Level 1: values of a row and its predecessor.
    s1 = FrameStats()
    pc = s1.lag("close") if need_pc else None
    po = s1.lag("open") if need_yz else None
    df = s1.apply(bars)
    lvl1: dict[str, Column] = {}
    if need_r:
        lvl1["log_returns"] = ieee_log(ieee_div(c, pc))
    if need_tp:
        lvl1["_tp"] = (h + lo + c) / 3
        lvl1["_tpv"] = (h + lo + c) / 3 * v
    if "cmf" in g:
        lvl1["_mfv"] = ieee_div(c - lo, h - lo) * v
    if need_pk:
        lvl1["_pk"] = F.pow(ieee_log(ieee_div(h, lo)), 2) * F.lit(PARKINSON_CONSTANT)
    if "rsi" in g:
        delta = c - pc
        lvl1["_gain"] = (F.when(F.isnan(delta), F.lit(NAN)).when(delta > 0, delta)
                         .otherwise(F.lit(0.0)))
        lvl1["_loss"] = (F.when(F.isnan(delta), F.lit(NAN)).when(delta < 0, -delta)
                         .otherwise(F.lit(0.0)))
    if "atr" in g:
        lvl1["_tr"] = F.greatest(h - lo, F.abs(h - pc), F.abs(lo - pc))
    if "obv" in g:
        lvl1["_vdir"] = (F.when(c > pc, v).when(c < pc, -v).otherwise(F.lit(0).cast("long")))
    if need_yz:
        lvl1["_oc"] = ieee_log(ieee_div(c, po))
        lvl1["_co"] = ieee_log(ieee_div(o, pc))
    df = _with(df, lvl1)

    # Level 2: running totals of level-1 values and their neighbouring rows.
    s2 = FrameStats()
    lvl2: dict[str, Column] = {}
    if "obv" in g:
        lvl2["OBV"] = s2.run("sum", "_vdir")
    if "cum_vwap" in g:
        lvl2["CumVWAP"] = ieee_div(s2.run("sum", "_tpv"), s2.run("sum", "volume"))
    if "ichimoku" in g:
        lvl2["Chikou_Span"] = s2.lead("close", 26)
    df = _with(s2.apply(df), lvl2)
    if "obv" in g:
        s3 = FrameStats()
        changes = {f"OBV_change_{n}": F.col("OBV") - s3.lag("OBV", n) for n in windows}
        df = _with(s3.apply(df), changes)

    # Level 3: everything over a symbol's last rows, in one pass per symbol.
    s = SeriesStats()
    out: dict[str, Column] = {}
    if "cum_vwap" in g:
        out["CumVWAP_deviation"] = c - F.col("CumVWAP")
    if "vol_macd" in g:
        line = ("minus", s.add("std", "log_returns", 12), s.add("std", "log_returns", 26))
        out["vol_12"] = s.get("std", "log_returns", 12)
        out["vol_26"] = s.get("std", "log_returns", 26)
        out["vol_macd_line"] = s.get(*line)
        out["vol_signal_line"] = s.get("ewm", s.add(*line), 9)
        out["vol_macd_hist"] = out["vol_macd_line"] - out["vol_signal_line"]
    if "bollinger" in g:
        middle, sd = s.get("avg", "close", 20), s.get("std", "close", 20)
        out["BB_Middle_20"] = middle
        out["BB_Upper_20"] = middle + 2 * sd
        out["BB_Lower_20"] = middle - 2 * sd
    if "price_macd" in g:
        line = ("minus", s.add("ewm", "close", 12), s.add("ewm", "close", 26))
        out["macd_line"] = s.get(*line)
        out["signal_line"] = s.get("ewm", s.add(*line), 9)
        out["macd_histogram"] = out["macd_line"] - out["signal_line"]
    if "ichimoku" in g:
        def middle_of(k: int, rows: int = 0) -> Column:
            """Middle of the last ``k`` rows' range, as it stood ``rows`` rows earlier."""
            return (s.get("later", s.add("max", "high", k), -rows) + s.get("later", s.add("min", "low", k), -rows)) / 2

        out["Tenkan_Sen"] = middle_of(9)
        out["Kijun_Sen"] = middle_of(26)
        out["Senkou_Span_A"] = (middle_of(9, 26) + middle_of(26, 26)) / 2
        out["Senkou_Span_B"] = middle_of(52, 26)
    for n in windows:
        if "trend" in g:
            out[f"SMA_{n}"] = s.get("avg", "close", n)
            out[f"EMA_{n}"] = s.get("ewm", "close", n)
            out[f"SMA_EMA_ratio_{n}"] = ieee_div(out[f"SMA_{n}"], out[f"EMA_{n}"])
        if "trend" in g or "std" in g:
            out[f"STD_{n}"] = s.get("std", "close", n)
        if "rsi" in g:
            ratio = ieee_div(s.get("avg", "_gain", n), s.get("avg", "_loss", n))
            out[f"RSI_{n}"] = F.lit(100.0) - ieee_div(F.lit(100.0), F.lit(1.0) + ratio)
        if "atr" in g:
            out[f"ATR_{n}"] = s.get("avg", "_tr", n)
        if "cmf" in g:
            out[f"CMF_{n}"] = ieee_div(s.get("sum", "_mfv", n), s.get("sum", "volume", n))
        if "cci" in g:
            gap = ("minus", "_tp", s.add("avg", "_tp", n))
            out[f"CCI_{n}"] = ieee_div(s.get(*gap), F.lit(0.015) * s.get("avg", s.add("size", s.add(*gap)), n))
        if "donchian" in g:
            out[f"DonchianRange_{n}"] = s.get("max", "high", n) - s.get("min", "low", n)
        if "vwap" in g:
            out[f"VWAP_{n}"] = ieee_div(s.get("sum", "_tpv", n), s.get("sum", "volume", n))
            out[f"VWAP_deviation_{n}"] = c - out[f"VWAP_{n}"]
        if "moments" in g:
            gap = s.add("minus", "log_returns", s.add("avg", "log_returns", n))
            sd = s.get("std", "log_returns", n)
            out[f"Skewness_{n}"] = ieee_div(s.get("avg", s.add("power", gap, 3), n), F.pow(sd, 3))
            out[f"Kurtosis_{n}"] = ieee_div(s.get("avg", s.add("power", gap, 4), n), F.pow(sd, 4)) - F.lit(3.0)
        if "quantiles" in g:
            for name, low, high in (("Extreme", 0.05, 0.95), ("IQR", 0.25, 0.75)):
                out[f"QuantileSpread_{n}_{name}"] = (s.get("quantile", "log_returns", n, high)
                                                     - s.get("quantile", "log_returns", n, low))
        if need_yz:
            def yang_zhang(rows: int) -> Column:
                """The volatility as it stands ``rows`` rows later."""
                k = yang_zhang_k(n)
                oc, co, r = (s.get("later", s.add("var", x, n), rows) for x in ("_oc", "_co", "log_returns"))
                return ieee_sqrt(F.lit(k) * oc + F.lit(1 - k) * co + r)

            out[f"YZVol_{n}"] = yang_zhang(0)
            if "yz" in g:
                out[f"YZVol_{n}_future"] = yang_zhang(n)
            if "yz_lag" in g:
                out[f"YZVol_{n}_lag"] = yang_zhang(-n)
        if "parkinson" in g:
            out[f"ParkinsonVol_{n}"] = ieee_sqrt(F.lit(float(n)) * s.get("avg", "_pk", n))
        if "parkinson_daily" in g:
            out[f"ParkinsonDailyVol_{n}"] = ieee_sqrt(s.get("avg", "_pk", n))
        if "volume_percentile" in g:
            above = s.add("above", "volume", s.add("quantile", "volume", n, 0.5))
            out[f"VolumePercentile_{n}"] = F.lit(100.0) * s.get("avg", above, n)
    df = s.apply(df, drop=tuple(x for x in df.columns if x.startswith("_")))
    df = _with(df, out)
    return df.drop(*[x for x in df.columns if x.startswith("_")])


def technical_indicators(bars: DataFrame, windows: Iterable[int] = WINDOWS) -> DataFrame:
    """The full indicator table: bar columns plus every core indicator, in a fixed order.

    Extra input columns are dropped; the row count is unchanged.
    """
    windows = tuple(windows)
    return add_indicators(bars.select(*BAR_COLS), CORE_GROUPS, windows).select(
        *feature_columns(windows))
