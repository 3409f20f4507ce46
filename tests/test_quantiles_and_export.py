"""Distributed exact quantiles and the market-table export."""

from __future__ import annotations

import os

import numpy as np
import pytest

from volpanel.functions.quantiles import exact_quantiles
from volpanel.sources.export import export_tables


@pytest.mark.parametrize("n", [1, 2, 7, 1000])
def test_exact_quantiles_match_numpy(spark, n):
    rng = np.random.default_rng(n)
    values = rng.normal(size=n).round(3)  # rounding makes ties
    rows = [(float(v),) for v in values] + [(None,), (float("nan"),)]
    df = spark.createDataFrame(rows, "x double").repartition(5)
    qs = [0.0, 0.25, 0.5, 0.75, 1.0]
    got = exact_quantiles(df, "x", qs)
    want = np.quantile(values, qs)
    assert np.allclose(got, want, rtol=0, atol=1e-12)


def test_exact_quantiles_of_empty_column(spark):
    df = spark.createDataFrame([(None,)], "x double")
    assert exact_quantiles(df, "x", [0.5]) == [None]


def test_export_writes_overwrites_and_continues(spark, sf0001, scratch_dir):
    dest = os.path.join(scratch_dir, "export")
    first = {r.table_name: r for r in export_tables(spark, sf0001, dest).collect()}
    again = {r.table_name: r for r in export_tables(spark, sf0001, dest).collect()}
    assert set(first) == {"daily_bars", "stock_splits", "dividends", "securities",
                          "option_chain", "volatility_history"}
    for name, r in first.items():
        assert r.status == "ok"
        assert r.row_count == spark.read.parquet(os.path.join(sf0001, f"{name}.parquet")).count()
        assert again[name].row_count == r.row_count
    broken = export_tables(spark, sf0001, dest, tables=("daily_bars", "no_such_table"))
    status = {r.table_name: (r.status, r.row_count) for r in broken.collect()}
    assert status["daily_bars"][0] == "ok"
    assert status["no_such_table"] == ("failed", None)


def test_positions_follow_the_order(spark):
    from pyspark.sql import functions as F
    from volpanel.functions.quantiles import with_positions
    rng = np.random.default_rng(4)
    rows = [(f"k{i}", float(v)) for i, v in enumerate(rng.normal(size=500).round(1))]
    df = spark.createDataFrame(rows, "k string, v double").repartition(7)
    got = {r.k: r.pos for r in with_positions(df, [F.col("v"), F.col("k")]).collect()}
    want = {k: i for i, (k, _) in enumerate(sorted(rows, key=lambda t: (t[1], t[0])))}
    assert got == want
