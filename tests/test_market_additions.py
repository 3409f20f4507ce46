"""Offset slices, dividends in returns, weeks without gaps, option values and correlations, against plain Python.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F

from volpanel.functions.numeric import normal_cdf
from volpanel.operators.options import fair_values, volatility_surface
from volpanel.operators.overview import security_overview
from volpanel.operators.panel import slice_rows
from volpanel.operators.resample import gapfree_weeks
from volpanel.operators.returns import correlations, pair_moments, total_returns

D = dt.date
BARS = "date date, act_symbol string, open double, high double, low double, close double, volume bigint"


def bar(day, symbol, close, volume=100, high=None, low=None):
    return (day, symbol, close, high or close, low or close, close, volume)


def test_slice_numbers_its_rows(spark):
    bars = spark.createDataFrame([bar(D(2024, 1, d), "A", float(d)) for d in range(1, 7)] + [bar(D(2024, 1, 1), "B", 1.0)], BARS)

    def places(*span):
        return sorted((r.act_symbol, r.position, r.close) for r in slice_rows(bars, *span, position="position").collect())

    assert places(2, 2) == [("A", 2, 3.0), ("A", 3, 4.0)]
    assert places(5, 9) == [("A", 5, 6.0)]
    assert places(-2, 2) == [("A", -2, 5.0), ("A", -1, 6.0), ("B", -1, 1.0)]


def test_total_returns_place_dividends_on_the_next_bar(spark):
    days = [D(2024, 3, d) for d in (1, 4, 5, 8)]
    bars = spark.createDataFrame(
        [bar(days[0], "A", 10.0), bar(days[1], "A", 11.0), bar(days[1], "A", 11.0), bar(days[2], "A", None), bar(days[3], "A", 0.0),
         bar(D(2024, 3, 11), "A", 5.0), bar(days[0], "a", 1.0)], BARS)
    dividends = spark.createDataFrame(
        [("A", D(2024, 2, 1), 9.0),                              # before the first bar
         ("A", D(2024, 3, 2), 1.0), ("A", D(2024, 3, 2), 1.0),   # a copy, on a day without a bar
         ("A", D(2024, 3, 4), 0.5), ("A", D(2024, 3, 5), 2.0),   # the second on a bar without a close
         ("A", D(2024, 3, 8), None), ("A", D(2024, 5, 1), 7.0),  # no amount; after the last bar
         ("a", D(2024, 3, 1), 3.0)], "act_symbol string, ex_date date, amount double")
    splits = spark.createDataFrame([("A", D(2024, 3, 5), 2.0, 1.0)], "act_symbol string, ex_date date, to_factor double, for_factor double")
    got = {(r.act_symbol, r.date): r for r in total_returns(bars, dividends, splits).collect()}
    assert len(got) == 5
    first, second, zero, last = (got["A", d] for d in (days[0], days[1], days[3], D(2024, 3, 11)))
    assert (first.dividend, first.total_return, first.total_return_index) == (0.0, None, 1.0)
    # Both amounts are from before the split, so they are halved.
    assert second.dividend == 0.75 and math.isclose(second.total_return, 11.75 / 10 - 1)
    assert zero.dividend == 2.0 and math.isclose(zero.total_return_index, 1.175 * (2 / 11))
    assert last.total_return == math.inf and last.total_return_index == math.inf
    assert got["a", days[0]].dividend == 0.0


def test_weeks_without_gaps(spark):
    obs = spark.createDataFrame(
        [(D(2024, 1, 3), "A", None, 0.5), (D(2024, 1, 3), "A", None, 0.5), (D(2024, 1, 27), "A", 0.3, None), (D(2024, 1, 6), "B", 0.1, 0.1)],
        "date date, act_symbol string, hv_current double, iv_current double")
    bars = spark.createDataFrame(
        [bar(D(2023, 12, 1), "A", 7.0, 5), bar(D(2024, 1, 10), "A", None, 6), bar(D(2024, 1, 11), "A", 8.0, 6), bar(D(2024, 1, 11), "A", 8.0, 6),
         bar(D(2024, 2, 20), "A", 9.0, 6), bar(D(2024, 1, 11), "C", 1.0)], BARS)
    got = sorted(tuple(r) for r in gapfree_weeks(obs, bars).collect())
    assert got == [
        ("A", D(2023, 12, 31), 7.0, 0, None, 0.5, 1), ("A", D(2024, 1, 7), 8.0, 12, None, 0.5, 0),
        ("A", D(2024, 1, 14), 8.0, 0, None, 0.5, 0), ("A", D(2024, 1, 21), 8.0, 0, 0.3, 0.5, 1),
        ("B", D(2023, 12, 31), None, 0, 0.1, 0.1, 1)]


QUOTES = "date date, act_symbol string, expiration date, strike double, call_put string, bid double, ask double, vol double"


def test_surface_is_relative_to_the_nearest_strike(spark):
    day, end = D(2024, 3, 9), D(2024, 4, 19)
    rows = [(day, "A", end, k, side, 1.0, 1.2, v) for k, side, v in
            [(90.0, "call", 0.5), (90.0, "PUT", 0.3), (90.0, "PUT", 0.3), (110.0, "put", 0.2), (120.0, "put", None), (130.0, "put", math.nan)]]
    rows += [(day, "A", D(2024, 3, 1), 90.0, "call", 1.0, 1.2, 0.9), (day, "B", end, 5.0, "call", 1.0, 1.2, 0.6)]
    bars = spark.createDataFrame([bar(D(2024, 3, 1), "A", 100.0), bar(D(2024, 3, 8), "A", 0.0), bar(D(2024, 3, 10), "B", 5.0)], BARS)
    got = {(r.act_symbol, r.strike): r for r in volatility_surface(spark.createDataFrame(rows, QUOTES), bars).collect()}
    assert set(got) == {("A", 90.0), ("A", 110.0), ("B", 5.0)}
    low, high, alone = got["A", 90.0], got["A", 110.0], got["B", 5.0]
    assert low.implied_vol == high.atm_vol == low.atm_vol == 0.4      # 90 and 110 are as near: the lower strike counts
    assert (low.spot, low.days_to_expiry, high.moneyness) == (100.0, 41, 1.1)
    assert (alone.spot, alone.moneyness, alone.atm_vol) == (None, None, None)


def test_normal_distribution_function(spark):
    xs = [x / 50 for x in range(-2000, 2001)] + [math.inf, -math.inf]
    got = spark.createDataFrame([(x,) for x in xs], "x double").select("x", normal_cdf("x").alias("p")).collect()
    assert max(abs(r.p - math.erfc(-r.x / math.sqrt(2)) / 2) for r in got) < 1e-14
    odd = spark.createDataFrame([(None,), (math.nan,)], "x double").select(normal_cdf("x")).collect()
    assert odd[0][0] is None and math.isnan(odd[1][0])


def test_fair_values_follow_the_formula(spark):
    day, end = D(2024, 3, 1), D(2025, 3, 1)
    rows = [(day, s, end, k, side, 1.0, ask, 0.3) for s in "AB" for k in (80.0, 100.0, 130.0) for side, ask in (("call", 3.0), ("Put", None))]
    rows += [rows[0], (day, "A", day, 80.0, "call", 1.0, 1.0, 0.3), (day, "A", end, 0.0, "call", 1.0, 1.0, 0.3),
             (day, "A", end, 80.0, "straddle", 1.0, 1.0, 0.3), (day, "C", end, 80.0, "call", 1.0, 1.0, 0.3)]
    spots = spark.createDataFrame([("A", day, 100.0, 0.25), ("B", day, 100.0, 0.0)], "act_symbol string, date date, spot double, forecast_vol double")
    got = fair_values(spark.createDataFrame(rows, QUOTES), spots).collect()
    assert len(got) == 12
    for r in got:
        n, v = (lambda x: math.erfc(-x / math.sqrt(2)) / 2), r.forecast_vol
        call = max(0.0, 100 - r.strike)
        if v:
            d = math.log(100 / r.strike) / v + v / 2
            call = 100 * n(d) - r.strike * n(d - v)
        value = call if r.call_put == "call" else call - 100 + r.strike
        assert math.isclose(r.fair_value, value, abs_tol=1e-9)
        assert (r.mid, r.edge) == ((2.0, r.fair_value - 2.0) if r.call_put == "call" else (None, None))


def test_correlations_with_gaps_and_constants(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(0, 0.02, (9, 60))
    x[rng.random(x.shape) < 0.2] = np.nan
    x[3] = np.where(np.isnan(x[3]), np.nan, 0.1)     # constant, though 0.1 has no exact binary form
    x[4] = 5.0 + 1e-9 * x[4]                          # hardly moves
    x[5, 1:] = np.nan
    x[6] = -x[0]
    x[7] = np.nan
    days = [D(2024, 1, 1) + dt.timedelta(days=k) for k in range(60)]
    rows = [(f"S{i}", day, None if math.isnan(v) and k % 2 else float(v)) for i, series in enumerate(x) for k, (day, v) in enumerate(zip(days, series))]
    got = {(r.act_symbol_1, r.act_symbol_2): r for r in correlations(
        spark.createDataFrame(rows, "act_symbol string, date date, log_returns double"), block=4).collect()}
    assert len(got) == 36
    for i in range(9):
        for j in range(i + 1, 9):
            r, both = got[f"S{i}", f"S{j}"], ~np.isnan(x[i]) & ~np.isnan(x[j])
            assert r.days == both.sum()
            if r.days < 2:
                assert r.covariance is None and r.correlation is None
                continue
            u, v = x[i, both], x[j, both]
            assert math.isclose(r.covariance, np.cov(u, v)[0, 1], rel_tol=1e-6, abs_tol=1e-15)
            if 3 in (i, j):
                assert r.correlation is None
            else:
                assert math.isclose(r.correlation, np.corrcoef(u, v)[0, 1], rel_tol=1e-6, abs_tol=1e-9) and abs(r.correlation) <= 1


def test_pair_moments_of_empty_blocks():
    days, covariance, correlation = pair_moments(np.zeros((2, 0)), np.zeros((3, 0)))
    assert days.shape == (2, 3) and not days.any() and np.isnan(covariance).all() and np.isnan(correlation).all()


def test_overview_keeps_securities_without_bars(spark):
    securities = spark.createDataFrame(
        [("A", "\t Æther plc  ", "NYSE", 0), ("B", None, "BATS", 0), ("T", "Test", "NYSE", 1)],
        "act_symbol string, security_name string, listing_exchange string, is_test_issue int")
    bars = spark.createDataFrame(
        [bar(D(2023, 6, 2), "A", 5.0, high=99.0), bar(D(2023, 6, 3), "A", 6.0, high=50.0, low=2.0), bar(D(2024, 6, 1), "A", 7.0),
         bar(D(2024, 6, 2), "A", None, high=70.0)], BARS)
    history = spark.createDataFrame(
        [(D(2024, 5, 1), "A", None, 0.3, 0.5, 0.1), (D(2024, 5, 8), "A", 0.2, None, 0.5, 0.1), (D(2024, 5, 1), "B", 0.2, 0.4, 0.4, 0.4)],
        "date date, act_symbol string, hv_current double, iv_current double, iv_year_high double, iv_year_low double")
    clusters = spark.createDataFrame([("A", 2)], "act_symbol string, cluster int")
    forecasts = spark.createDataFrame([("A", D(2024, 5, 1), 0.1), ("A", D(2024, 5, 2), 0.05)], "act_symbol string, date date, volatility_pred double")
    a, b = sorted(security_overview(securities, bars, history, clusters, forecasts).collect(), key=lambda r: r.act_symbol)
    assert (a.security_name, a.last_date, a.close, a.year_high, a.year_low) == ("Æther plc", D(2024, 6, 1), 7.0, 50.0, 2.0)
    assert a.hv is None and a.iv == 0.3 and math.isclose(a.iv_rank, 50) and (a.cluster, a.forecast) == (2, 0.05)
    assert (b.last_date, b.close, b.iv, b.iv_rank, b.cluster, b.forecast) == (None, None, 0.4, None, None, None)
