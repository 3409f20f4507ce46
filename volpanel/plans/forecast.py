"""Forecasting and evaluation jobs over the feature table.

Training: the feature table's symbols are split into two seeded folds and
two boosted-tree models are fitted, each on one fold, so that every symbol
is scored by the model that never saw it.  The fitted pair is kept for the
rest of the Spark application (keyed by input folder and settings), so the
jobs that read the models - predictions, metrics, importances, the store
round trip and the evaluation summary - train once per application.

Evaluation: every symbol's forecast is compared with simple predictors
rescaled to its target.  The standalone evaluation jobs score the fallback
forecast (the trailing 10-row Yang-Zhang volatility), which needs no model;
``forecast_vs_predictors_summary`` scores the trained pair.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volpanel.functions.quantiles import exact_quantiles
from volpanel.operators import evaluation as ev
from volpanel.operators import forecast as fc
from volpanel.operators.cleaning import usable_target
from volpanel.operators.overview import security_overview
from volpanel.operators.panel import sample_symbols
from volpanel.operators.options import fair_values
from volpanel.plans.clusters import volatility_clusters
from volpanel.plans.features import load_complete_bars, load_feature_rows, load_market_features
from volpanel.session import checkpoint
from volpanel.sources import model_store
from volpanel.sources.export import export_tables
from volpanel.plans.market import split_adjusted_bars
from volpanel.sources.market import (read_daily_bars, read_option_chain, read_securities,
                                     read_volatility_history)

log = logging.getLogger(__name__)

TARGET = fc.TARGET
#: Trading days in a year, to turn daily volatility into annual.
YEAR_DAYS = 252


@dataclass
class Trained:
    """A fitted pair with the checkpointed inputs it came from."""
    features: DataFrame
    table: DataFrame
    models: fc.PairedModels


_TRAINED: dict[tuple, Trained] = {}


def features_of(spark: SparkSession, folder: str) -> DataFrame:
    """The feature table of ``folder``, checkpointed for reuse by several steps."""
    return checkpoint(load_market_features(spark, folder))


def _input_state(spark: SparkSession, folder: str) -> int:
    """A number that changes with the files of the feature table's inputs; only their listing is read."""
    files = spark.read.format("binaryFile").load(
        [f"{folder}/{name}.parquet" for name in ("daily_bars", "stock_splits", "index_history")])
    return files.agg(F.bit_xor(F.xxhash64("path", "modificationTime", "length"))).first()[0]


def train(spark: SparkSession, folder: str, target: str = TARGET, ratio: float = 0.5,
          seed: int = 42, params: dict | None = None) -> Trained:
    """Fit (or reuse, within this application) the paired models of ``folder``."""
    key = (spark.sparkContext.applicationId, folder, _input_state(spark, folder), target, ratio, seed,
           tuple(sorted((params or {}).items())))
    if key in _TRAINED:
        return _TRAINED[key]
    features = features_of(spark, folder)
    folds = checkpoint(fc.assign_folds(features, target, fc.TARGET_CAP, ratio, seed))
    feature_cols = fc.model_feature_columns(features.columns, target)
    table = checkpoint(fc.training_table(features, folds, feature_cols, target))
    settings = dict(params or {})
    settings.setdefault("seed", seed)
    models = fc.fit_paired(table, folds, feature_cols, target, settings)
    trained = Trained(features, table, models)
    _TRAINED[key] = trained
    if models.model_1 is None or models.model_2 is None:
        log.warning("a fold of %s has no usable rows; its model is missing", folder)
    return trained


def _test_scores(trained: Trained) -> DataFrame:
    """Test-fold predictions of the usable rows: model, prediction and target."""
    scored = fc.predict_paired(trained.models, trained.table.drop("fold"), carry=True)
    return scored.select("act_symbol", "date", "fold", "volatility_pred", F.col("row.label").alias("target"),
                         fc.model_of_fold(F.col("fold")).alias("model"))


# -- training and its products -------------------------------------------------------

def assign_symbol_folds(spark, folder):
    """Seeded halves of the symbols with a usable target: act_symbol, fold ('A' or 'B')."""
    return fc.assign_folds(features_of(spark, folder))


def clean_target(spark, folder):
    """Feature rows whose target is finite and below the cap: act_symbol, date, target."""
    features = load_market_features(spark, folder)
    return features.where(usable_target(TARGET, fc.TARGET_CAP)).select(
        "act_symbol", "date", F.col(TARGET).alias("target"))


def _describe(rows: DataFrame, stage: str) -> DataFrame:
    t = F.col(TARGET)
    ok = t.isNotNull() & ~F.isnan(t)
    stats = rows.agg(
        F.count(t).alias("count"),
        F.count_if(t.isNull()).alias("null_count"),
        F.avg(F.when(ok, t)).alias("mean"),
        F.stddev_samp(F.when(ok, t)).alias("std"),
        F.min(F.when(ok, t)).alias("min"),
        F.max(F.when(ok, t)).alias("max"))
    q25, q50, q75 = exact_quantiles(rows, TARGET, [0.25, 0.5, 0.75])
    return stats.select(F.lit(stage).alias("stage"), "count", "null_count", "mean", "std", "min",
                        F.lit(q25).cast("double").alias("q25"),
                        F.lit(q50).cast("double").alias("median"),
                        F.lit(q75).cast("double").alias("q75"), "max")


def describe_target(spark, folder):
    """Summary statistics of the target over all feature rows ('raw') and usable ones ('clean')."""
    features = features_of(spark, folder).select("act_symbol", "date", TARGET)
    clean = features.where(usable_target(TARGET, fc.TARGET_CAP))
    return _describe(features, "raw").unionByName(_describe(clean, "clean"))


def train_paired_forecasters(spark, folder, store: str | None = None):
    """Train both models, store the bundle, and report train/test sizes and test metrics.

    Each model's ten most important features are printed.
    """
    trained = train(spark, folder)
    for r in fc.top_features(fc.importances(spark, trained.models), 10).orderBy("model", "rank").collect():
        print(f"{r['model']} feature {r['rank']}: {r['feature']} ({r['importance']:.4f})")
    metrics = fc.regression_metrics(_test_scores(trained))
    rows = trained.models.train_rows
    train_rows = (F.when(F.col("model") == "model_1", F.lit(rows["model_1"]))
                  .when(F.col("model") == "model_2", F.lit(rows["model_2"]))
                  .otherwise(F.lit(rows["model_1"] + rows["model_2"])))
    result = metrics.select("model", train_rows.cast("long").alias("train_rows"),
                            F.col("n").alias("test_rows"), "rmse", "mae", "r2")
    model_store.save_bundle(spark, trained.models, store or model_store.default_store(spark),
                            metrics=result)
    return result


def paired_forecast_predictions(spark, folder):
    """Every feature row of a fold scored by the model that did not train on its symbol."""
    trained = train(spark, folder)
    return fc.predict_paired(trained.models, trained.features)


def future_volatility_forecasts(spark, folder):
    """Forecasts for each symbol's newest bars, whose outcome isn't known yet: act_symbol, date, fold, YZVol_30, volatility_pred.

    The models are those of ``train``; each symbol is scored by the one that
    never saw it, and symbols in neither fold are left out.
    """
    newest = fc.unknown_outcomes(load_feature_rows(spark, folder))
    return fc.predict_paired(train(spark, folder).models, newest, carry=True).select(
        "act_symbol", "date", "fold", "row.YZVol_30", "volatility_pred")


def walk_forward_evaluation(spark, folder, params: dict | None = None):
    """Errors of each calendar year's forecasts by a model trained on what was known before it."""
    outcomes = fc.outcome_dates(load_complete_bars(spark, folder))
    return fc.walk_forward(checkpoint(fc.walk_forward_table(load_market_features(spark, folder), outcomes)), params)


def cluster_forecasters(spark, folder, store: str | None = None, params: dict | None = None):
    """A pair of models for each cluster of symbols, beside the pair trained on all symbols.

    Each cluster's bundle, with the folds of its symbols, is saved in a model store of its
    own, ``cluster_<number>`` under ``store``.  Noise (-1) is a cluster too.  A cluster
    with one symbol can't be split, so its own error is null.
    """
    trained = train(spark, folder)
    clusters = checkpoint(volatility_clusters(spark, folder, features=trained.features).select("act_symbol", "cluster"))
    rows = checkpoint(trained.features.where(usable_target(TARGET, fc.TARGET_CAP)).join(clusters, "act_symbol"))
    return compare_by_cluster(rows, trained.models, store or f"{model_store.default_store(spark)}_clusters", params)


def compare_by_cluster(rows: DataFrame, pooled: fc.PairedModels, store: str, params: dict | None = None,
                       at_once: int = 4) -> DataFrame:
    """Train, save and test a pair of models for each ``cluster`` of the feature ``rows``; see ``cluster_forecasters``.

    The clusters are independent, so ``at_once`` of them are trained at the same time.
    """
    def squared_error(scored: DataFrame, name: str) -> DataFrame:
        error = F.col("volatility_pred") - F.col(f"row.{TARGET}")
        return scored.groupBy("row.cluster").agg(F.sqrt(F.avg(error * error)).alias(name))

    def forecasts(cluster: int) -> DataFrame:
        members = rows.where(F.col("cluster") == cluster)
        folds = checkpoint(fc.assign_folds(members))
        table = checkpoint(fc.training_table(members, folds, pooled.feature_cols))
        models = fc.fit_paired(table, folds, pooled.feature_cols, params=params)
        model_store.save_bundle(rows.sparkSession, models, f"{store}/cluster_{cluster}")
        return fc.predict_paired(models, members, carry=True)

    clusters = [r["cluster"] for r in rows.select("cluster").distinct().orderBy("cluster").collect()]
    with ThreadPoolExecutor(max_workers=at_once) as pool:
        scored = list(pool.map(forecasts, clusters))
    own = reduce(DataFrame.unionByName, scored) if scored else None
    sizes = rows.groupBy("cluster").agg(F.countDistinct("act_symbol").alias("symbols"), F.count(F.lit(1)).alias("test_rows"))
    against = squared_error(fc.predict_paired(pooled, rows, carry=True), "pooled_rmse")
    result = sizes.join(against, "cluster", "left")
    result = (result.withColumn("cluster_rmse", F.lit(None).cast("double")) if own is None
              else result.join(squared_error(own, "cluster_rmse"), "cluster", "left"))
    return result.select("cluster", "symbols", "test_rows", "cluster_rmse", "pooled_rmse",
                         (F.col("cluster_rmse") < F.col("pooled_rmse")).alias("cluster_wins"))


def option_fair_values(spark, folder):
    """Each option quote beside its Black-Scholes value at the forecast volatility of its underlying."""
    closes = read_daily_bars(spark, folder).where("close > 0").groupBy("act_symbol", "date").agg(F.max("close").alias("spot"))
    yearly = F.greatest(F.lit(0.0), F.avg("volatility_pred")) * (YEAR_DAYS ** 0.5)
    forecasts = paired_forecast_predictions(spark, folder).groupBy("act_symbol", "date").agg(yearly.alias("forecast_vol"))
    return fair_values(read_option_chain(spark, folder), closes.join(forecasts, ["act_symbol", "date"]))


def symbol_overview(spark, folder):
    """Dashboard profile of each listed security: price, year range, volatility, IV rank, cluster and newest forecast."""
    clusters = volatility_clusters(spark, folder, features=train(spark, folder).features)
    return security_overview(read_securities(spark, folder), split_adjusted_bars(spark, folder),
                             read_volatility_history(spark, folder), clusters,
                             future_volatility_forecasts(spark, folder))


def regression_metrics(spark, folder):
    """n, RMSE, MAE and R² of the cross-fold forecasts per model and pooled."""
    return fc.regression_metrics(_test_scores(train(spark, folder)))


def feature_importance_top(spark, folder, n: int = 10):
    """The ``n`` most important features of each model."""
    return fc.top_features(fc.importances(spark, train(spark, folder).models), n)


def compare_feature_importance(spark, folder, n: int = 15):
    """Both models' top-15 features with their importances and membership."""
    return fc.compare_top_features(fc.importances(spark, train(spark, folder).models), n)


def shared_top_features(spark, folder, n: int = 15):
    """Intersection, differences and union of the two top-15 feature lists."""
    return fc.top_feature_sets(fc.importances(spark, train(spark, folder).models), n)


def model_store_roundtrip(spark, folder, store: str | None = None):
    """Save the bundle under a timestamped name, load the newest back, and predict with it."""
    trained = train(spark, folder)
    root = store or model_store.default_store(spark)
    model_store.save_bundle(spark, trained.models, root)
    loaded = model_store.load_bundle(spark, root)
    return fc.predict_paired(loaded, trained.features)


def export_market_tables(spark, folder, destination: str | None = None):
    """Copy the six source market tables under ``destination`` and report each table's status."""
    if destination is None:
        from volpanel.session import ensure_checkpoint_dir
        destination = ensure_checkpoint_dir(spark).rstrip("/") + "/market_export"
    return export_tables(spark, folder, destination)


# -- evaluation against simple predictors ----------------------------------------------

def _baseline_scored(spark, folder) -> DataFrame:
    return ev.with_model(ev.evaluation_rows(features_of(spark, folder)))


def baseline_forecast(spark, folder):
    """The fallback forecast per evaluation row and where it came from."""
    return ev.baseline_forecast(ev.evaluation_rows(load_market_features(spark, folder)))


def scaled_predictors(spark, folder):
    """Simple predictors rescaled to each symbol's target, one row per valid day."""
    return ev.scaled_predictors(_baseline_scored(spark, folder)).drop("close", "ordinal")


def _scorecard(scored: DataFrame) -> DataFrame:
    return ev.predictor_scorecard(scored, ev.scaled_predictors(scored))


def predictor_scorecard(spark, folder):
    """Per symbol and predictor (and the model): errors, correlation and win rate."""
    return _scorecard(_baseline_scored(spark, folder)).drop("ordinal")


def model_win_rate(spark, folder):
    """Per symbol: how often the forecast beats the predictors, averaged over them."""
    scored = _baseline_scored(spark, folder)
    return ev.model_win_rate(scored, ev.scaled_predictors(scored))


def rank_predictors(spark, folder):
    """Each symbol's predictors and the model ordered by win rate."""
    return ev.rank_predictors(_scorecard(_baseline_scored(spark, folder))).drop("ordinal")


def top_predictors(spark, folder):
    """Per symbol: vix when scored plus the two best other predictors."""
    ranked = ev.rank_predictors(_scorecard(_baseline_scored(spark, folder)))
    return ev.top_predictors(ranked)


def forecast_error_series(spark, folder):
    """Per date: target, close, the forecast and the top predictors with their errors."""
    scored = checkpoint(_baseline_scored(spark, folder))
    scaled = ev.scaled_predictors(scored)
    chosen = ev.top_predictors(ev.rank_predictors(ev.predictor_scorecard(scored, scaled)))
    return ev.error_series(scored, scaled, chosen)


def _model_summary(spark, folder, tickers=None, sample: int | None = None, seed: int = 42,
                   start: str = ev.EVAL_START, end: str = ev.EVAL_END) -> DataFrame:
    trained = train(spark, folder)
    rows = ev.evaluation_rows(trained.features, start=start, end=end)
    if tickers:
        rows = rows.where(F.col("act_symbol").isin(list(tickers)))
    if sample is not None:
        rows = sample_symbols(rows, sample, seed)
    forecast = fc.predict_any(trained.models, rows, carry=True).select("row.*", "volatility_pred")
    scored = checkpoint(ev.with_model(forecast))
    return ev.best_rival_summary(_scorecard(scored), trained.models.folds)


def forecast_vs_predictors_summary(spark, folder, tickers=None, **chosen):
    """Per symbol: the trained forecast against its best rival predictor.

    ``chosen`` may set ``sample`` and ``seed`` for a random choice of symbols,
    and the period from ``start`` up to ``end``.
    """
    return _model_summary(spark, folder, tickers, **chosen)


def forecast_win_summary(spark, folder, tickers=None):
    """How many symbols the trained forecast wins on RMSE, overall and per fold."""
    return ev.win_summary(_model_summary(spark, folder, tickers))
