"""Split factors, split adjustment and the completeness filter.

The bars and split records are made up for the test (symbols, prices and
dates are invented), including odd rows: repeats, nulls, zero and 1:1 factors.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

import pytest

from volpanel.operators.cleaning import drop_null_rows, remove_incomplete_symbols
from volpanel.operators.splits import adjust_splits, cumulative_split_factor, split_factors
from volpanel.sources.schemas import DAILY_BARS, STOCK_SPLITS

D = dt.date


def _splits(spark, rows):
    return spark.createDataFrame(rows, STOCK_SPLITS)


def _bars(spark, rows):
    return spark.createDataFrame(rows, DAILY_BARS)


def test_split_factors_drop_no_ops_and_repeats(spark):
    rows = [
        ("AAA", D(2020, 1, 10), 2.0, 1.0),   # 2:1
        ("AAA", D(2020, 1, 10), 2.0, 1.0),   # exact repeat counts once
        ("AAA", D(2020, 6, 1), 1.0, 1.0),    # 1:1 is a no-op
        ("AAA", D(2020, 7, 1), 0.0, 5.0),    # a zero factor means 1, dropped
        ("BBB", D(2021, 3, 1), 1.0, None),   # null for_factor: factor null, dropped
        ("BBB", D(2021, 4, 1), 1.0, 10.0),   # reverse split 1:10
    ]
    got = sorted((r.act_symbol, r.ex_date, r.factor)
                 for r in split_factors(_splits(spark, rows)).collect())
    assert got == [("AAA", D(2020, 1, 10), 2.0), ("BBB", D(2021, 4, 1), 0.1)]


def test_cumulative_factor_counts_same_day_splits(spark):
    rows = [("AAA", D(2020, 1, 10), 2.0, 1.0), ("AAA", D(2020, 1, 10), 3.0, 1.0),
            ("AAA", D(2021, 1, 10), 3.0, 2.0)]
    got = {(r.ex_date, r.factor): r.cumulative_factor for r in
           cumulative_split_factor(split_factors(_splits(spark, rows))).collect()}
    assert math.isclose(got[(D(2021, 1, 10), 1.5)], 1.5)
    assert math.isclose(got[(D(2020, 1, 10), 2.0)], 9.0)
    assert math.isclose(got[(D(2020, 1, 10), 3.0)], 9.0)


def test_adjustment_applies_only_strictly_later_splits(spark):
    bars = _bars(spark, [
        (D(2020, 1, 9), "AAA", 100.0, 102.0, 99.0, 101.0, 1000),
        (D(2020, 1, 9), "AAA", 100.0, 102.0, 99.0, 101.0, 1000),   # repeated bar kept
        (D(2020, 1, 10), "AAA", 50.0, 51.0, 49.0, 50.5, 2000),    # ex-date itself: not adjusted
        (D(2020, 1, 9), "aaa", 100.0, 102.0, 99.0, 101.0, 1000),   # other symbol (case matters)
        (D(2020, 1, 8), "AAA", 3.335, None, 3.0, 3.0, None),       # nulls stay null; half rounds away
    ])
    splits = _splits(spark, [("AAA", D(2020, 1, 10), 2.0, 1.0),
                             ("AAA", D(2030, 1, 1), 1.0, 1.0)])
    out = adjust_splits(bars, splits).orderBy("act_symbol", "date").collect()
    assert len(out) == 5
    by = {}
    for r in out:
        by.setdefault((r.act_symbol, r.date), []).append(r)
    first = by[("AAA", D(2020, 1, 9))]
    assert len(first) == 2 and first[0].close == 50.5 and first[0].volume == 2000
    assert by[("AAA", D(2020, 1, 10))][0].close == 50.5
    assert by[("AAA", D(2020, 1, 10))][0].volume == 2000
    assert by[("aaa", D(2020, 1, 9))][0].close == 101.0
    odd = by[("AAA", D(2020, 1, 8))][0]
    assert odd.high is None and odd.volume is None
    assert odd.open == 1.67  # 3.335 / 2 = 1.6675 -> 1.67


def test_completeness_needs_both_end_dates_and_no_nulls(spark):
    rows = []
    for d in (D(2020, 1, 1), D(2020, 1, 2), D(2020, 1, 3)):
        rows.append((d, "FULL", 1.0, 1.0, 1.0, 1.0, 10))
    rows += [(D(2020, 1, 2), "LATE", 1.0, 1.0, 1.0, 1.0, 10),
             (D(2020, 1, 3), "LATE", 1.0, 1.0, 1.0, 1.0, 10)]
    rows += [(D(2020, 1, 1), "GAPPY", 1.0, 1.0, 1.0, 1.0, 10),
             (D(2020, 1, 3), "GAPPY", 1.0, 1.0, 1.0, 1.0, 10)]
    rows += [(D(2020, 1, 1), "NULLY", 1.0, 1.0, 1.0, 1.0, 10),
             (D(2020, 1, 3), "NULLY", 1.0, 1.0, 1.0, None, 10)]
    rows += [(D(2020, 1, 1), "NANNY", float("nan"), 1.0, 1.0, 1.0, 10),
             (D(2020, 1, 3), "NANNY", 1.0, 1.0, 1.0, 1.0, 10)]
    kept = remove_incomplete_symbols(_bars(spark, rows))
    assert sorted({r.act_symbol for r in kept.collect()}) == ["FULL", "GAPPY", "NANNY"]


def test_drop_null_rows_keeps_nan_and_inf(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (float("inf"),), (None,)], "x double")
    assert drop_null_rows(df).count() == 3
    assert drop_null_rows(df).where(F.isnan("x")).count() == 1


def test_csv_with_reordered_header_fails(spark, tmp_path):
    from volpanel.sources.market import read_table
    (tmp_path / "stock_splits.csv").write_text("act_symbol,ex_date,for_factor,to_factor\nA,2020-01-02,1.0,2.0\n")
    with pytest.raises(Exception, match="(?i)header|field"):
        read_table(spark, str(tmp_path), "stock_splits", fmt="csv").collect()
