"""Indicators against straightforward per-symbol NumPy/pandas computations.

The bars are made up for the test: two symbols of random walks, one with a
halted day (open = high = low = close, zero volume) that makes the money-flow
multiplier NaN.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from volpanel.operators.indicators import CORE_GROUPS, EXTRA_GROUPS, add_indicators, yang_zhang_k

N_ROWS = 260


def _series(seed: int, halted: int | None = None):
    rng = np.random.default_rng(seed)
    close = 50 * np.exp(np.cumsum(rng.normal(0, 0.02, N_ROWS)))
    open_ = close * np.exp(rng.normal(0, 0.01, N_ROWS))
    high = np.maximum(open_, close) * (1 + rng.uniform(0, 0.02, N_ROWS))
    low = np.minimum(open_, close) * (1 - rng.uniform(0, 0.02, N_ROWS))
    vol = rng.integers(1_000, 50_000, N_ROWS)
    if halted is not None:
        open_[halted] = high[halted] = low[halted] = close[halted] = close[halted - 1]
        vol[halted] = 0
    r = lambda a: np.round(a, 2)
    return pd.DataFrame({"open": r(open_), "high": r(high), "low": r(low), "close": r(close),
                         "volume": vol.astype("int64")})


@pytest.fixture(scope="module")
def frames():
    out = {}
    for sym, seed, halted in (("AAA", 1, 120), ("BBB", 2, None)):
        df = _series(seed, halted)
        df["date"] = [dt.date(2020, 1, 1) + dt.timedelta(days=i) for i in range(N_ROWS)]
        df["act_symbol"] = sym
        out[sym] = df
    return out


@pytest.fixture(scope="module")
def computed(spark, frames):
    pdf = pd.concat(frames.values())[["date", "act_symbol", "open", "high", "low", "close", "volume"]]
    # Input rows in scrambled order: the result must not depend on it.
    pdf = pdf.sample(frac=1.0, random_state=0)
    bars = spark.createDataFrame(pdf)
    res = add_indicators(bars, CORE_GROUPS + EXTRA_GROUPS).toPandas()
    return {s: g.sort_values("date").reset_index(drop=True) for s, g in res.groupby("act_symbol")}


def _close(a, b, rel=1e-9):
    a, b = np.asarray(a, float), np.asarray(b, float)
    both_nan = np.isnan(a) & np.isnan(b)
    ok = both_nan | np.isclose(a, b, rtol=rel, atol=1e-12, equal_nan=False) | (a == b)
    assert ok.all(), f"first mismatch at {np.argmax(~ok)}: {a[~ok][:3]} vs {b[~ok][:3]}"


def _roll(s: pd.Series, n, fn):
    return s.rolling(n, min_periods=n).apply(fn, raw=True)


def test_yang_zhang_and_future(frames, computed):
    for sym, df in frames.items():
        got = computed[sym]
        r = np.log(df.close / df.close.shift(1))
        a = np.log(df.close / df.open.shift(1))
        b = np.log(df.open / df.close.shift(1))
        for n in (10, 30, 90):
            k = yang_zhang_k(n)
            want = np.sqrt(k * a.rolling(n).var() + (1 - k) * b.rolling(n).var() + r.rolling(n).var())
            _close(got[f"YZVol_{n}"], want)
            _close(got[f"YZVol_{n}_future"], want.shift(-n))
            assert got[f"YZVol_{n}"].isna().sum() == n
            _close(got[f"YZVol_{n}_lag"], want.shift(n))


def test_ema_and_macd(frames, computed):
    for sym, df in frames.items():
        got = computed[sym]
        for n in (10, 30, 90):
            _close(got[f"EMA_{n}"], df.close.ewm(span=n, adjust=False).mean())
        line = df.close.ewm(span=12, adjust=False).mean() - df.close.ewm(span=26, adjust=False).mean()
        _close(got["macd_line"], line)
        _close(got["signal_line"], line.ewm(span=9, adjust=False).mean())
        r = np.log(df.close / df.close.shift(1))
        vline = r.rolling(12).std() - r.rolling(26).std()
        first = vline.first_valid_index()
        signal = vline.copy()
        signal[first:] = vline[first:].ewm(span=9, adjust=False).mean()
        _close(got["vol_signal_line"], signal)


def test_rsi_cmf_atr_obv(frames, computed):
    for sym, df in frames.items():
        got = computed[sym]
        delta = df.close.diff().fillna(0.0)
        gain, loss = delta.clip(lower=0), (-delta).clip(lower=0)
        with np.errstate(divide="ignore", invalid="ignore"):
            m = (df.close - df.low) / (df.high - df.low)
        tr = pd.concat([df.high - df.low, (df.high - df.close.shift(1)).abs(),
                        (df.low - df.close.shift(1)).abs()], axis=1).max(axis=1)
        direction = np.sign(df.close.diff().fillna(0.0))
        obv = (direction * df.volume).cumsum()
        _close(got["OBV"], obv)
        for n in (10, 30, 90):
            with np.errstate(divide="ignore", invalid="ignore"):
                rs = gain.rolling(n).mean() / loss.rolling(n).mean()
                _close(got[f"RSI_{n}"], 100 - 100 / (1 + rs))
                _close(got[f"CMF_{n}"], (m * df.volume).rolling(n).sum() / df.volume.rolling(n).sum())
            _close(got[f"ATR_{n}"], tr.rolling(n).mean())
            _close(got[f"OBV_change_{n}"], obv - obv.shift(n))


def test_cci_moments_quantiles(frames, computed):
    for sym, df in frames.items():
        got = computed[sym]
        tp = (df.high + df.low + df.close) / 3
        r = np.log(df.close / df.close.shift(1))
        for n in (10, 30):
            d = tp - tp.rolling(n).mean()
            _close(got[f"CCI_{n}"], d / (0.015 * d.abs().rolling(n).mean()))
            assert got[f"CCI_{n}"].isna().sum() == 2 * n - 2
            e = r - r.rolling(n).mean()
            sd = r.rolling(n).std()
            _close(got[f"Skewness_{n}"], (e ** 3).rolling(n).mean() / sd ** 3)
            _close(got[f"Kurtosis_{n}"], (e ** 4).rolling(n).mean() / sd ** 4 - 3)
            q = lambda p: _roll(r, n, lambda x: np.quantile(x, p))
            _close(got[f"QuantileSpread_{n}_Extreme"], q(0.95) - q(0.05))
            _close(got[f"QuantileSpread_{n}_IQR"], q(0.75) - q(0.25))
            med = _roll(df.volume.astype(float), n, np.median)
            above = (df.volume > med).astype(float).where(med.notna())
            _close(got[f"VolumePercentile_{n}"], 100 * above.rolling(n).mean())


def test_ranges_vwap_parkinson_bands_ichimoku(frames, computed):
    for sym, df in frames.items():
        got = computed[sym]
        tp = (df.high + df.low + df.close) / 3
        pk = np.log(df.high / df.low) ** 2 / (4 * math.log(2))
        for n in (10, 90):
            _close(got[f"DonchianRange_{n}"], df.high.rolling(n).max() - df.low.rolling(n).min())
            vwap = (tp * df.volume).rolling(n).sum() / df.volume.rolling(n).sum()
            _close(got[f"VWAP_{n}"], vwap)
            _close(got[f"VWAP_deviation_{n}"], df.close - vwap)
            _close(got[f"ParkinsonVol_{n}"], np.sqrt(n * pk.rolling(n).mean()))
            _close(got[f"ParkinsonDailyVol_{n}"], np.sqrt(pk.rolling(n).mean()))
            _close(got[f"STD_{n}"], df.close.rolling(n).std())
            _close(got[f"SMA_EMA_ratio_{n}"], df.close.rolling(n).mean()
                   / df.close.ewm(span=n, adjust=False).mean())
        _close(got["CumVWAP"], (tp * df.volume).cumsum() / df.volume.cumsum())
        mid = df.close.rolling(20).mean()
        sd = df.close.rolling(20).std()
        _close(got["BB_Upper_20"], mid + 2 * sd)
        _close(got["BB_Lower_20"], mid - 2 * sd)
        mids = {k: (df.high.rolling(k).max() + df.low.rolling(k).min()) / 2 for k in (9, 26, 52)}
        _close(got["Tenkan_Sen"], mids[9])
        _close(got["Senkou_Span_A"], ((mids[9] + mids[26]) / 2).shift(26))
        _close(got["Senkou_Span_B"], mids[52].shift(26))
        _close(got["Chikou_Span"], df.close.shift(-26))


def test_halted_day_gives_nan_not_null(spark, frames):
    from pyspark.sql import functions as F
    pdf = frames["AAA"][["date", "act_symbol", "open", "high", "low", "close", "volume"]]
    out = add_indicators(spark.createDataFrame(pdf), ["cmf"]).select("date", "CMF_10")
    halted = pdf["date"].iloc[120]
    frames_with_halt = out.where((F.col("date") >= F.lit(halted))
                                 & (F.col("date") < F.lit(halted + dt.timedelta(days=10))))
    assert frames_with_halt.where(F.isnan("CMF_10")).count() == 10
    assert out.where(F.col("CMF_10").isNull()).count() == 9


def _as_dict(pdf):
    return {(r["act_symbol"], r["date"]): r for r in pdf.to_dict("records")}


def _same(a, b):
    if a is None or b is None or (isinstance(a, float) and math.isnan(a)):
        return (a is None and b is None) or (isinstance(a, float) and isinstance(b, float)
                                             and math.isnan(a) and math.isnan(b))
    return a == b


def test_symbols_do_not_affect_each_other(spark, frames, computed):
    alone = add_indicators(spark.createDataFrame(
        frames["BBB"][["date", "act_symbol", "open", "high", "low", "close", "volume"]]),
        CORE_GROUPS + EXTRA_GROUPS).toPandas()
    together = computed["BBB"]
    a, t = _as_dict(alone), _as_dict(together)
    assert a.keys() == t.keys()
    for k, row in a.items():
        for col, v in row.items():
            assert _same(v, t[k][col]) or np.isclose(v, t[k][col], rtol=1e-12), (k, col)


def test_a_later_bar_changes_only_look_ahead_columns(spark, frames):
    pdf = frames["AAA"][["date", "act_symbol", "open", "high", "low", "close", "volume"]]
    short = add_indicators(spark.createDataFrame(pdf.iloc[:-1]), CORE_GROUPS + EXTRA_GROUPS).toPandas()
    full = add_indicators(spark.createDataFrame(pdf), CORE_GROUPS + EXTRA_GROUPS).toPandas()
    s, f = _as_dict(short), _as_dict(full)
    look_ahead = {c for c in full.columns if c.endswith("_future") or c == "Chikou_Span"}
    changed = set()
    for k, row in s.items():
        for col, v in row.items():
            if not (_same(v, f[k][col]) or np.isclose(v, f[k][col], rtol=1e-12)):
                changed.add(col)
    assert changed <= look_ahead
