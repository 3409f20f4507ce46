"""Physical-plan checks: shuffles, pushdown and join strategies of the main jobs."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from volpanel.operators import clustering, profiles
from volpanel.operators import forecast as operators_forecast
from volpanel.plans import clusters, forecast
from volpanel.plans import features as fp
from volpanel.plans import market
from volpanel.sources.market import read_daily_bars, read_index_history, read_stock_splits


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_table_shuffles_bars_once(spark, sf001):
    df = fp.market_features(read_daily_bars(spark, sf001), read_stock_splits(spark, sf001),
                            read_index_history(spark, sf001))
    plan = _plan(df)
    bar_exchanges = [line for line in plan.splitlines()
                     if "Exchange hashpartitioning(act_symbol" in line]
    # One exchange by symbol for the bars (the split records have their own, tiny one).
    assert len([x for x in bar_exchanges if "REPARTITION" in x]) == 1
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "SortMergeJoin" not in plan
    # All indicator windows share one sort by (symbol, date).
    assert len(re.findall(r"Sort \[act_symbol#\d+ ASC NULLS FIRST, date#\d+ ASC", plan)) == 1


def test_many_bars_get_more_tasks(spark, sf001, monkeypatch):
    """A task's share of the bars stays bounded, however many there are."""
    bars, splits = read_daily_bars(spark, sf001), read_stock_splits(spark, sf001)
    setting = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert fp.complete_bars(bars, splits).rdd.getNumPartitions() == setting
    monkeypatch.setattr(fp, "BARS_PER_TASK", bars.count() // (3 * setting))
    assert fp.complete_bars(bars, splits).rdd.getNumPartitions() >= 3 * setting


def test_slice_filters_reach_the_scan(spark, sf001):
    df = market.panel_slice(spark, sf001, ["AAA", "BBB"], "2015-01-01", "2016-01-01", "left")
    plan = _plan(df)
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "PushedFilters: [" in scan and "act_symbol" in scan and "date" in scan


def test_ingest_prunes_columns(spark, sf001):
    df = market.ingest_daily_bars(spark, sf001).select("act_symbol")
    scan = next(line for line in _plan(df).splitlines() if "FileScan parquet" in line)
    assert "ReadSchema: struct<act_symbol:string>" in scan


def test_option_chain_summary_shuffles_once(spark, sf001):
    plan = _plan(market.option_chain_summary(spark, sf001))
    exchanges = [line for line in plan.splitlines() if "Exchange " in line]
    assert len(exchanges) == 1 and "hashpartitioning(date" in exchanges[0]


def test_plain_split_adjustment_leaves_the_bars_in_place(spark, sf001):
    bars_side = _plan(market.split_adjusted_bars(spark, sf001)).split("BroadcastExchange")[0]
    assert "BroadcastHashJoin" in bars_side and "Exchange hashpartitioning" not in bars_side


def test_study_options_choose_the_symbols(spark, monkeypatch):
    days = [dt.date(2020, 1, d) for d in range(1, 21)]
    rows = [(s, d) for s, n in (("AAA", 20), ("BBB", 15), ("CCC", 5)) for d in days[:n]]
    monkeypatch.setattr(clusters, "load_market_features",
                        lambda *_: spark.createDataFrame(rows, "act_symbol string, date date").withColumn("YZVol_10", F.lit(1.0)))

    def kept(**options):
        return sorted(r.act_symbol for r in clusters.symbols_with_coverage(spark, "unused", **options).collect())

    assert kept() == ["AAA", "BBB"]
    assert kept(min_data_pct=90) == ["AAA"]
    assert kept(end="2020-01-05") == ["AAA", "BBB", "CCC"]
    assert kept(start="2020-01-16") == ["AAA"]
    assert len(kept(max_stocks=1)) == 1


def test_changed_inputs_change_their_state(spark, scratch_dir):
    folder = f"{scratch_dir}/inputs"
    for name in ("daily_bars", "stock_splits", "index_history"):
        spark.range(3).write.parquet(f"{folder}/{name}.parquet")
    before = forecast._input_state(spark, folder)
    assert forecast._input_state(spark, folder) == before
    spark.range(1).write.mode("append").parquet(f"{folder}/stock_splits.parquet")
    assert forecast._input_state(spark, folder) != before


def test_rolling_statistics_need_no_sliding_frames(spark, sf001):
    """A sliding frame is aggregated anew for every row, so its cost grows with its length."""
    plan = _plan(fp.load_market_features(spark, sf001))
    assert "Window" in plan and "FlatMapGroupsInArrow" in plan
    assert not re.search(r"RowFrame, -\d+, currentrow", plan)


def test_profiles_sort_no_long_rows(spark):
    features = spark.createDataFrame([("AAA", dt.date(2020, 1, 1), 1.0)], "act_symbol string, date date, RSI_10 double")
    plan = _plan(profiles.symbol_profile(features, features, "2020-01-01", "2020-12-31"))
    assert "Window" not in plan and "Expand" not in plan


def test_silhouette_sums_its_distances_once(spark):
    points = spark.createDataFrame([(s, float(i), 0.0, 0.0) for i, s in enumerate("ABCD")],
                                   "act_symbol string, PC1 double, PC2 double, PC3 double")
    labels = points.select("act_symbol", F.floor(F.col("PC1") / 2).cast("int").alias("cluster"))
    score = clustering.silhouette(points, labels)
    assert "FlatMapGroupsInPandas" not in _plan(score)
    assert abs(score.first()[0] - (1.5 / 2.5 + 0.5 / 1.5) / 2) < 1e-12


def test_many_labellings_need_no_more_blocks_than_the_largest(spark):
    rows = spark.range(300).select((F.col("id") % 30).alias("step"), F.col("id").alias("pid"))
    assert clustering.silhouette_blocks(rows, ["step"], 10) == 1
    assert clustering.silhouette_blocks(rows, [], 10) == 30
    assert clustering.silhouette_blocks(rows.limit(0), [], 10) == 1


def test_training_rows_lie_in_few_partitions(spark):
    rows = spark.range(1000).repartition(100)
    cores = spark.sparkContext.defaultParallelism
    assert operators_forecast.packed(rows, 1000).rdd.getNumPartitions() == min(100, cores)
    assert operators_forecast.packed(rows, 50 * operators_forecast.ROWS_PER_TASK).rdd.getNumPartitions() == max(50, cores)


def test_a_given_feature_table_is_not_built_again(spark, monkeypatch):
    features = spark.createDataFrame([("AAA", dt.date(2020, 1, 1), 1.0)], "act_symbol string, date date, RSI_10 double")
    monkeypatch.setattr(clusters, "load_market_features", None)
    assert clusters.study(spark, "unused", features=features).covered.count() == 1
