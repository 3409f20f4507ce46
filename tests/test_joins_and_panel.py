"""As-of joins, weekly resampling, head/tail and the salted top-k.

All rows are made up for the test, drawn from seeded random generators.
"""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from volpanel.operators.joins import asof_join, join_market_indices
from volpanel.operators.panel import head_tail, sample_symbol_keys, slice_panel, slice_rows
from volpanel.operators.ranking import top_k_per_group
from volpanel.operators.resample import weekly_resample

D = dt.date


def test_asof_backward_and_forward_brute_force(spark):
    rng = random.Random(7)
    right = [(s, D(2020, 1, 1) + dt.timedelta(days=d), float(d))
             for s in ("A", "B") for d in sorted(rng.sample(range(60), 15))]
    left = [(s, D(2020, 1, 1) + dt.timedelta(days=rng.randrange(-5, 70))) for s in ("A", "B", "C")
            for _ in range(25)]
    ldf = spark.createDataFrame(left, "sym string, d date")
    rdf = spark.createDataFrame(right, "sym string, rd date, v double")
    for direction in ("backward", "forward"):
        got = sorted((r.sym, r.d, r.rd, r.v) for r in asof_join(
            ldf, rdf, "d", "rd", "sym", ["v"], direction).collect())
        want = []
        for s, d in left:
            cands = [(rd, v) for rs, rd, v in right if rs == s and
                     (rd <= d if direction == "backward" else rd >= d)]
            pick = (max(cands) if direction == "backward" else min(cands)) if cands else (None, None)
            want.append((s, d, pick[0], pick[1]))
        assert got == sorted(want, key=lambda t: (t[0], t[1], t[2] or D(1, 1, 1)))


def test_asof_keyed_across_empty_months_brute_force(spark):
    # Sparse right rows leave whole months empty, so matches come from other month buckets.
    rng = random.Random(3)
    right = [(s, D(2020, 1, 1) + dt.timedelta(days=d), float(d))
             for s in ("A", "B") for d in sorted(rng.sample(range(400), 8))]
    left = [(s, D(2019, 12, 1) + dt.timedelta(days=rng.randrange(0, 480)))
            for s in ("A", "B", "C") for _ in range(40)]
    left += left[:5]  # repeated left rows are all kept
    ldf = spark.createDataFrame(left, "sym string, d date")
    rdf = spark.createDataFrame(right, "sym string, rd date, v double")
    for direction in ("backward", "forward"):
        for inclusive in (True, False):
            got = sorted(((r.sym, r.d, r.rd, r.v) for r in asof_join(
                ldf, rdf, "d", "rd", "sym", ["v"], direction, inclusive).collect()),
                key=lambda t: (t[0], t[1], t[2] or D(1, 1, 1)))
            want = []
            for s, d in left:
                if direction == "backward":
                    cands = [(rd, v) for rs, rd, v in right
                             if rs == s and (rd <= d if inclusive else rd < d)]
                    pick = max(cands) if cands else (None, None)
                else:
                    cands = [(rd, v) for rs, rd, v in right
                             if rs == s and (rd >= d if inclusive else rd > d)]
                    pick = min(cands) if cands else (None, None)
                want.append((s, d, pick[0], pick[1]))
            assert got == sorted(want, key=lambda t: (t[0], t[1], t[2] or D(1, 1, 1))), (
                direction, inclusive)


def test_weekly_resample_sunday_weeks(spark):
    obs = spark.createDataFrame([
        ("A", D(2024, 1, 6), 0.1),   # Saturday
        ("A", D(2024, 1, 7), 0.2),   # Sunday: new week
        ("A", D(2024, 1, 12), None),  # latest of its week, null value
        ("A", D(2024, 1, 20), 0.4),
    ], "act_symbol string, date date, hv_current double")
    got = {r.week_start: r for r in weekly_resample(obs).collect()}
    assert sorted(got) == [D(2023, 12, 31), D(2024, 1, 7), D(2024, 1, 14)]
    assert got[D(2024, 1, 7)].weekly_hv is None and got[D(2024, 1, 7)].max_gap == 5
    assert got[D(2024, 1, 7)].observations == 2
    assert got[D(2023, 12, 31)].max_gap is None
    assert got[D(2024, 1, 14)].max_gap == 8


def test_slice_rows_counts_within_each_symbol(spark):
    df = spark.createDataFrame([("A", k) for k in (5, 3, 1, 2, 4)] + [("B", 1), ("B", 2)], "act_symbol string, date int")
    rows = lambda *at: sorted(tuple(r) for r in slice_rows(df, *at).collect())
    assert rows(1, 2) == [("A", 2), ("A", 3), ("B", 2)]
    assert rows(-3, 2) == [("A", 3), ("A", 4), ("B", 1)]
    assert rows(-2, 9) == [("A", 4), ("A", 5), ("B", 1), ("B", 2)]
    assert rows(0, 0) == rows(7, 2) == []


def test_head_tail_short_history_appears_whole(spark):
    rows = [("A", D(2020, 1, d), float(d)) for d in range(1, 10)] + [("B", D(2020, 1, 1), 1.0)]
    df = spark.createDataFrame(rows, "act_symbol string, date date, close double")
    out = head_tail(df, 3).collect()
    assert sorted((r.end, r.position, r.date.day) for r in out if r.act_symbol == "A") == [
        ("head", 1, 1), ("head", 2, 2), ("head", 3, 3), ("tail", 1, 9), ("tail", 2, 8), ("tail", 3, 7)]
    assert sorted(r.end for r in out if r.act_symbol == "B") == ["head", "tail"]


def test_slice_endpoints(spark):
    df = spark.createDataFrame([("A", D(2020, 1, d)) for d in range(1, 6)], "act_symbol string, date date")
    days = lambda closed: sorted(r.date.day for r in slice_panel(
        df, ["A"], "2020-01-02", "2020-01-04", closed).collect())
    assert days("both") == [2, 3, 4]
    assert days("left") == [2, 3]
    assert days("neither") == [3]
    assert slice_panel(df, ["a"], None, None).count() == 0


def test_seeded_sample_is_stable_and_distinct(spark):
    df = spark.createDataFrame([(f"S{i}", 1) for i in range(50)] * 2, "act_symbol string, x int")
    a = [r.act_symbol for r in sample_symbol_keys(df, 7, 42).collect()]
    b = [r.act_symbol for r in sample_symbol_keys(df, 7, 42).collect()]
    assert a == b and len(set(a)) == 7
    assert sample_symbol_keys(df, 500, 1).count() == 50


def test_salted_top_k_equals_plain_ranking(spark):
    rng = random.Random(3)
    rows = [("HOT" if rng.random() < 0.6 else f"G{rng.randrange(5)}", rng.random(), i)
            for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, v double, i int")
    got = sorted((r.g, r.rank, r.i) for r in top_k_per_group(
        df, ["g"], [F.col("v").asc(), F.col("i").asc()], 11).collect())
    want = []
    for g in {r[0] for r in rows}:
        members = sorted((v, i) for gg, v, i in rows if gg == g)[:11]
        want += [(g, k + 1, i) for k, (_, i) in enumerate(members)]
    assert got == sorted(want)


def test_index_join_multiplies_repeated_dates_and_keeps_bars(spark):
    panel = spark.createDataFrame([("A", D(2020, 1, 1)), ("A", D(2020, 1, 2))],
                                  "act_symbol string, date date")
    idx = spark.createDataFrame([(D(2020, 1, 1), "vix", 20.0), (D(2020, 1, 1), "vix", 21.0),
                                 (D(2020, 1, 1), "gvz", 1.0)],
                                "date date, index_name string, value double")
    out = join_market_indices(panel, idx)
    assert out.columns == ["act_symbol", "date", "gvz", "vix"]
    rows = sorted((r.date.day, r.gvz, r.vix) for r in out.collect())
    assert rows == [(1, 1.0, 20.0), (1, 1.0, 21.0), (2, None, None)]


def test_asof_without_key_brute_force(spark):
    rng = random.Random(11)
    right = [(D(2020, 1, 1) + dt.timedelta(days=d), float(d)) for d in sorted(rng.sample(range(400), 40))]
    left = [(D(2019, 12, 1) + dt.timedelta(days=rng.randrange(0, 500)),) for _ in range(120)]
    ldf = spark.createDataFrame(left, "d date")
    rdf = spark.createDataFrame(right, "rd date, v double")
    for direction in ("backward", "forward"):
        for inclusive in (True, False):
            got = sorted(((r.d, r.rd, r.v) for r in asof_join(
                ldf, rdf, "d", "rd", None, ["v"], direction, inclusive).collect()),
                key=lambda t: (t[0], t[1] or D(1, 1, 1)))
            want = []
            for (d,) in left:
                if direction == "backward":
                    cands = [x for x in right if (x[0] <= d if inclusive else x[0] < d)]
                    pick = max(cands) if cands else (None, None)
                else:
                    cands = [x for x in right if (x[0] >= d if inclusive else x[0] > d)]
                    pick = min(cands) if cands else (None, None)
                want.append((d, pick[0], pick[1]))
            assert got == sorted(want, key=lambda t: (t[0], t[1] or D(1, 1, 1))), (direction, inclusive)
