"""Folds, paired training, cross-fold prediction, metrics, importances and the model store.

The feature rows are made up for the test: the target is a noisy linear
function of two features, one feature has null, NaN and infinite values,
and two symbols have no usable target.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from volpanel.operators import forecast as fc

FAST = {"maxIter": 5}  # a few rounds are enough to check the mechanics


@pytest.fixture(scope="module")
def features(spark):
    rng = np.random.default_rng(5)
    rows = []
    for s in range(12):
        sym = f"SYM{s:02d}"
        for d in range(40):
            x1, x2 = float(rng.normal()), float(rng.normal())
            odd = [None, float("nan"), float("inf"), x2][d % 4]
            target = 0.3 + 0.05 * x1 - 0.02 * x2 + float(rng.normal(0, 0.001))
            if s >= 10:
                target = [None, float("nan"), float("inf"), 150.0][d % 4]
            rows.append((sym, dt.date(2020, 1, 1) + dt.timedelta(days=d), x1, odd,
                         target, target))
    return spark.createDataFrame(
        rows, "act_symbol string, date date, x1 double, x2 double, "
              "YZVol_30_future double, YZVol_90_future double")


def test_feature_columns_exclude_keys_target_and_future():
    cols = ["act_symbol", "date", "open", "YZVol_30", "YZVol_30_future", "YZVol_90_future", "vix"]
    assert fc.model_feature_columns(cols) == ["open", "YZVol_30", "vix"]


def test_folds_split_usable_symbols_in_halves(features):
    folds = fc.assign_folds(features).collect()
    syms = sorted(r.act_symbol for r in folds)
    assert syms == [f"SYM{s:02d}" for s in range(10)]  # no usable target: no fold
    assert sum(r.fold == "A" for r in folds) == 5
    again = {r.act_symbol: r.fold for r in fc.assign_folds(features).collect()}
    assert again == {r.act_symbol: r.fold for r in folds}


@pytest.fixture(scope="module")
def trained(spark, features):
    folds = fc.assign_folds(features).cache()
    cols = fc.model_feature_columns(features.columns)
    table = fc.training_table(features, folds, cols).cache()
    return fc.fit_paired(table, folds, cols, params=FAST), table


def test_each_model_trains_on_one_fold_only(trained, features):
    models, table = trained
    folds = {r.act_symbol: r.fold for r in models.folds.collect()}
    n_a = table.where(F.col("fold") == "A").count()
    assert models.train_rows == {"model_1": n_a, "model_2": table.count() - n_a}
    scored = fc.predict_paired(models, features)
    rows = scored.collect()
    assert all(folds[r.act_symbol] == r.fold for r in rows)
    assert {r.act_symbol for r in rows} == set(folds)
    assert all(math.isfinite(r.volatility_pred) for r in rows)
    # Fold A rows carry model 2's forecasts, fold B rows model 1's.
    prepared = fc.with_folds(features, models.folds).select(
        "act_symbol", "date", *[fc.sanitized(c).alias(c) for c in models.feature_cols])
    direct = {(r.act_symbol, r.date): r.volatility_pred for r in
              models.model_2.transform(prepared).collect()}
    for r in rows:
        if r.fold == "A":
            assert math.isclose(r.volatility_pred, direct[(r.act_symbol, r.date)])


def test_repeated_dates_are_scored_once_each(trained):
    models, table = trained
    doubled = table.drop("fold").unionByName(table.drop("fold"))
    scored = fc.predict_paired(models, doubled, carry=True)
    assert scored.count() == doubled.count()
    assert scored.select("row.label").exceptAll(doubled.select("label")).count() == 0


def test_missing_feature_is_an_error(trained, features):
    models, _ = trained
    with pytest.raises(ValueError, match="missing"):
        fc.predict_paired(models, features.drop("x2"))


def test_regression_metrics_match_numpy(spark):
    rng = np.random.default_rng(1)
    rows = [("model_1" if i % 3 else "model_2", float(p), float(t))
            for i, (p, t) in enumerate(zip(rng.normal(size=50), rng.normal(size=50)))]
    df = spark.createDataFrame(rows, "model string, volatility_pred double, target double")
    got = {r.model: r for r in fc.regression_metrics(df).collect()}
    for name, sel in (("model_1", [r for r in rows if r[0] == "model_1"]),
                      ("model_2", [r for r in rows if r[0] == "model_2"]), ("pooled", rows)):
        p = np.array([r[1] for r in sel])
        t = np.array([r[2] for r in sel])
        assert got[name].n == len(sel)
        assert math.isclose(got[name].rmse, float(np.sqrt(np.mean((p - t) ** 2))), rel_tol=1e-9)
        assert math.isclose(got[name].mae, float(np.mean(np.abs(p - t))), rel_tol=1e-9)
        r2 = 1 - np.sum((p - t) ** 2) / np.sum((t - t.mean()) ** 2)
        assert math.isclose(got[name].r2, float(r2), rel_tol=1e-9)


def test_importance_lists_and_sets_agree(spark):
    imp = spark.createDataFrame(
        [("model_1", f"f{i}", float(w)) for i, w in enumerate([5, 4, 3, 3, 1, 0, 0])]
        + [("model_2", f"f{i}", float(w)) for i, w in enumerate([0, 1, 3, 4, 5, 2, 0])],
        "model string, feature string, importance double")
    top = fc.top_features(imp, 3).collect()
    assert [(r.model, r.rank, r.feature) for r in top if r.model == "model_1"] == [
        ("model_1", 1, "f0"), ("model_1", 2, "f1"), ("model_1", 3, "f2")]
    cmp_rows = fc.compare_top_features(imp, 3).collect()
    membership = {r.feature: r.membership for r in cmp_rows}
    assert membership == {"f0": "model_1_only", "f1": "model_1_only", "f2": "both",
                          "f3": "model_2_only", "f4": "model_2_only"}
    means = [r.mean_importance for r in cmp_rows]
    assert means == sorted(means, reverse=True)
    sets = {}
    for r in fc.top_feature_sets(imp, 3).collect():
        sets.setdefault(r.set_name, set()).add(r.feature)
    assert sets["both"] == {"f2"} and sets["only_1"] == {"f0", "f1"}
    assert sets["only_2"] == {"f3", "f4"}
    assert sets["either"] == sets["both"] | sets["only_1"] | sets["only_2"]


# -- forecasts ahead, walk-forward training and a model per cluster --------------------

def test_only_rows_with_an_open_outcome_are_left(spark):
    rows = [("A", 1.0, None, None), ("B", 1.0, 0.5, None), ("C", None, None, None), ("D", math.nan, None, 2.0)]
    df = spark.createDataFrame(rows, "act_symbol string, x double, YZVol_30_future double, YZVol_10_future double")
    assert sorted(r.act_symbol for r in fc.unknown_outcomes(df).collect()) == ["A", "D"]


def test_walk_forward_trains_on_known_outcomes_only(spark, monkeypatch):
    rng = np.random.default_rng(2)
    days = [dt.date(2019, 6, 1) + dt.timedelta(days=7 * k) for k in range(150)]
    bars = spark.createDataFrame([(s, d) for s in "ABC" for d in days], "act_symbol string, date date")
    outcomes = fc.outcome_dates(bars, 5)
    known = {(r.act_symbol, r.date): r.known_on for r in outcomes.collect()}
    assert known["A", days[0]] == days[5] and known["B", days[-5]] is None
    rows = [(s, d, float(rng.normal()), float(d.year), float(d.year) + 0.1 * k) for k, s in enumerate("ABC") for d in days[10:]]
    features = spark.createDataFrame(rows + rows[:1], "act_symbol string, date date, x double, YZVol_10 double, YZVol_30_future double")
    features = features.withColumn("YZVol_30_future", F.col("YZVol_30_future") / 100)
    trained = []
    fit = fc.Pipeline.fit
    monkeypatch.setattr(fc.Pipeline, "fit", lambda self, df: trained.append(df.agg(F.max("known_on"), F.count(F.lit(1))).first()) or fit(self, df))
    table = fc.walk_forward_table(features, outcomes).cache()
    got = sorted(fc.walk_forward(table, FAST).collect())
    used = [*rows, rows[0]]
    years = sorted({r[1].year for r in used})
    expected = [(y, sum(known[r[0], r[1]] is not None and known[r[0], r[1]] < dt.date(y, 1, 1) for r in used), sum(r[1].year == y for r in used)) for y in years]
    assert [(r.test_year, r.train_rows, r.test_rows) for r in got] == [e for e in expected if e[1]]
    assert len(got) < len(years)                                 # nothing was known before the first year
    last_known = {n: day for day, n in trained}
    assert all(last_known[r.train_rows] < dt.date(r.test_year, 1, 1) for r in got)
    for r in got:
        errors = [x[3] - x[4] / 100 for x in used if x[1].year == r.test_year]
        assert math.isclose(r.baseline_rmse, math.sqrt(sum(e * e for e in errors) / len(errors)))
