"""Option-chain summaries against a brute-force count over hand-built chains.

The quotes are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import random

from volpanel.operators.options import chain_summary

D = dt.date
COLS = ("date date, act_symbol string, expiration date, strike double, call_put string, "
        "bid double, ask double, vol double, delta double, gamma double, theta double, "
        "vega double, rho double")


def _contract(day, sym, exp, strike, side, bid, ask, vol):
    return (day, sym, exp, strike, side, bid, ask, vol, 0.5, 0.01, -0.1, 0.2, 0.05)


def test_chain_summary_odd_rows(spark):
    d1, e1, e2 = D(2024, 3, 1), D(2024, 3, 15), D(2024, 4, 19)
    rows = [
        _contract(d1, "A", e1, 10.0, "call", 1.0, 1.1, 0.3),
        _contract(d1, "A", e1, 10.0, "call", 1.0, 1.1, 0.3),   # exact copy counts once
        _contract(d1, "A", e1, 10.0, "PUT", 0.5, 0.4, None),   # crossed, no IV, upper case
        _contract(d1, "A", e2, 12.0, "Call", 2.0, 2.2, 0.5),
        _contract(d1, "A", e2, 8.0, "other", 0.1, 0.2, 0.4),   # neither call nor put
        _contract(d1, "B", e1, 5.0, "put", 0.2, 0.3, 0.2),
    ]
    got = {(r.date, r.act_symbol): r for r in
           chain_summary(spark.createDataFrame(rows, COLS)).collect()}
    a = got[(d1, "A")]
    assert (a.contracts, a.calls, a.puts, a.expirations) == (4, 2, 1, 2)
    assert (a.first_expiration, a.last_expiration) == (e1, e2)
    assert (a.min_strike, a.max_strike, a.crossed_quotes) == (8.0, 12.0, 1)
    assert abs(a.mean_iv - 0.4) < 1e-12
    b = got[(d1, "B")]
    assert (b.contracts, b.calls, b.puts, b.crossed_quotes) == (1, 0, 1, 0)


def test_chain_summary_brute_force(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(400):
        day = D(2024, 1, 1) + dt.timedelta(days=rng.randrange(3))
        exp = day + dt.timedelta(days=7 * rng.randrange(1, 6))
        bid = round(rng.uniform(0, 5), 2)
        rows.append(_contract(day, rng.choice("XYZ"), exp, float(rng.randrange(5, 15)),
                              rng.choice(["call", "put", "CALL", "Put"]), bid,
                              round(bid + rng.uniform(-0.2, 1), 2),
                              rng.choice([None, 0.2, 0.35, 0.5])))
    rows += rows[:30]
    got = {(r.date, r.act_symbol): r for r in
           chain_summary(spark.createDataFrame(rows, COLS)).collect()}
    groups: dict = {}
    for r in set(rows):
        groups.setdefault((r[0], r[1]), []).append(r)
    assert set(got) == set(groups)
    for key, rs in groups.items():
        g = got[key]
        ivs = [r[7] for r in rs if r[7] is not None]
        assert g.contracts == len(rs)
        assert g.calls == sum(r[4].lower() == "call" for r in rs)
        assert g.puts == sum(r[4].lower() == "put" for r in rs)
        assert g.expirations == len({r[2] for r in rs})
        assert g.min_strike == min(r[3] for r in rs) and g.max_strike == max(r[3] for r in rs)
        assert g.crossed_quotes == sum(r[5] > r[6] for r in rs)
        assert (g.mean_iv is None) if not ivs else abs(g.mean_iv - sum(ivs) / len(ivs)) < 1e-12
