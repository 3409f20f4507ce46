"""Cross-symbol volatility forecasts with paired boosted-tree models.

The distinct symbols of the feature table are split into two seeded halves,
A and B.  Model 1 trains on the rows of A and is tested on B, model 2 the
reverse, so every symbol can be scored by a model that never saw it.  The
folds separate symbols but share dates, so test scores are cross-symbol,
not out-of-time.

Training runs on distributed gradient-boosted trees (see
``volpanel.operators.boosting``).  Only sums over bins and the fitted trees
reach the driver; the rows stay on the executors, and the prepared
training table is checkpointed to the shared checkpoint folder so a lost
executor recomputes from there rather than from the raw bars.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from volpanel.functions.numeric import INF, ieee_div
from volpanel.functions.quantiles import with_positions
from volpanel.operators.boosting import BoostedTrees
from volpanel.operators.cleaning import usable_target
from volpanel.operators.joins import broadcast_if_bounded
from volpanel.operators.profiles import one_row_join
from volpanel.session import checkpoint

TARGET = "YZVol_30_future"
TARGET_CAP = 100.0
FEATURE_EXCLUDE = ("act_symbol", "date")
FOLD_A, FOLD_B = "A", "B"

# Boosted-tree settings of the study: squared error, learning rate 0.05,
# depth 6, at least 5 rows per leaf, 80% row and feature sampling, seed 42,
# 100 rounds.
GBT_PARAMS = {
    "maxIter": 100,
    "stepSize": 0.05,
    "maxDepth": 6,
    "minInstancesPerNode": 5,
    "subsamplingRate": 0.8,
    "featureSubsetStrategy": "0.8",
    "seed": 42,
    "lossType": "squared",
}


def model_feature_columns(columns: Sequence[str], target: str = TARGET,
                          exclude: Sequence[str] = FEATURE_EXCLUDE) -> list[str]:
    """Every column except the keys, the target and any look-ahead ``_future`` column."""
    return [c for c in columns if c not in exclude and c != target and "_future" not in c]


def sanitized(c: str) -> Column:
    """A feature value for the trees: null, NaN and ±inf become 0.

    Null and infinite values count as 0 in the study; NaN would be a missing
    value there, and MLlib's trees reject it, so it becomes 0 as well.
    """
    x = F.col(c).cast("double")
    return F.when(x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(INF)), F.lit(0.0)).otherwise(x)


def assign_folds(features: DataFrame, target: str = TARGET, cap: float | None = TARGET_CAP,
                 ratio: float = 0.5, seed: int = 42) -> DataFrame:
    """Seeded split of the symbols with a usable target into folds 'A' and 'B'.

    Symbols are ordered by a seeded hash (ties by symbol), so every ordering
    is equally likely and the same seed gives the same folds; the first
    floor(N * ratio) form fold A.  Positions come from a distributed sort,
    so no single task orders all symbols.
    Columns: act_symbol, fold.
    """
    symbols = features.where(usable_target(target, cap)).select("act_symbol").distinct()
    ranked = with_positions(
        symbols, [F.xxhash64(F.lit(int(seed)), F.col("act_symbol")), F.col("act_symbol")], "_pos")
    total = ranked.agg(F.count(F.lit(1)).alias("_n"))
    in_a = F.col("_pos") < F.floor(F.col("_n") * F.lit(float(ratio)))
    return one_row_join(ranked, total).select(
        "act_symbol", F.when(in_a, F.lit(FOLD_A)).otherwise(F.lit(FOLD_B)).alias("fold"))


def with_folds(features: DataFrame, folds: DataFrame) -> DataFrame:
    """Attach each row's fold; rows of symbols in neither fold are dropped.

    The fold table has one row per symbol; it is broadcast after a bounded
    size check, so the feature rows are not shuffled.
    """
    return features.join(broadcast_if_bounded(folds.select("act_symbol", "fold")),
                         "act_symbol", "inner")


def training_table(features: DataFrame, folds: DataFrame, feature_cols: Sequence[str],
                   target: str = TARGET, cap: float | None = TARGET_CAP) -> DataFrame:
    """act_symbol, date, fold, label and the sanitized features of the usable rows."""
    usable = features.where(usable_target(target, cap))
    return with_folds(usable, folds).select(
        "act_symbol", "date", "fold", F.col(target).cast("double").alias("label"),
        *[sanitized(c).alias(c) for c in feature_cols])


def gbt_pipeline(feature_cols: Sequence[str], params: dict | None = None) -> Pipeline:
    """Boosted trees over an array of ``feature_cols``, predicting ``label``.

    An array costs a fraction of what MLlib's assembler needs for a vector.
    """
    settings = dict(GBT_PARAMS)
    settings.update(params or {})
    values = ", ".join(f"CAST(`{c.replace('`', '``')}` AS DOUBLE)" for c in feature_cols)
    assembler = SQLTransformer(statement=f"SELECT *, array({values}) AS features FROM __THIS__")
    gbt = BoostedTrees(featuresCol="features", labelCol="label",
                       predictionCol="volatility_pred", **settings)
    return Pipeline(stages=[assembler, gbt])


#: Training rows that one task holds, where there are more of them than the cores share.
ROWS_PER_TASK = 200_000


def packed(rows: DataFrame, n_rows: int) -> DataFrame:
    """``rows`` in no more partitions than boosting needs: one per core, or one per ``ROWS_PER_TASK``.

    Boosting runs a small job for every level of every tree, so each further
    task costs its start hundreds of times.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.coalesce(max(cores, math.ceil(n_rows / ROWS_PER_TASK)))


@dataclass
class PairedModels:
    """Two fitted models, the folds they were fitted on, and their inputs.

    A model whose training fold had no rows is None.
    """
    model_1: PipelineModel | None
    model_2: PipelineModel | None
    folds: DataFrame
    feature_cols: list[str]
    target: str = TARGET
    params: dict = field(default_factory=dict)
    train_rows: dict = field(default_factory=dict)


def fit_paired(table: DataFrame, folds: DataFrame, feature_cols: Sequence[str],
               target: str = TARGET, params: dict | None = None) -> PairedModels:
    """Fit model 1 on fold A rows and model 2 on fold B rows of a prepared table.

    A fold without rows leaves its model as None.
    """
    pipeline = gbt_pipeline(feature_cols, params)
    counts = {r["fold"]: r["n"] for r in
              table.groupBy("fold").agg(F.count(F.lit(1)).alias("n")).collect()}

    def fit(fold: str) -> PipelineModel:
        return pipeline.fit(packed(table.where(F.col("fold") == fold), counts[fold]))

    # The two fits are independent; boosting runs many small jobs, so
    # submitting both at once keeps the executors busy between them.
    with ThreadPoolExecutor(max_workers=2) as pool:
        fit_1 = pool.submit(fit, FOLD_A) if counts.get(FOLD_A, 0) else None
        fit_2 = pool.submit(fit, FOLD_B) if counts.get(FOLD_B, 0) else None
        model_1 = fit_1.result() if fit_1 else None
        model_2 = fit_2.result() if fit_2 else None
    return PairedModels(model_1, model_2, folds, list(feature_cols), target,
                        dict(params or {}),
                        {"model_1": counts.get(FOLD_A, 0), "model_2": counts.get(FOLD_B, 0)})


def predict_paired(models: PairedModels, features: DataFrame, carry: bool = False) -> DataFrame:
    """Score every row with the model that never trained on its symbol.

    Fold A rows get model 2, fold B rows model 1; rows of symbols in neither
    fold are dropped.  A feature column missing from ``features`` is an
    error.  Columns: act_symbol, date, fold, volatility_pred; with ``carry``
    also the row itself as the struct ``row``, so nothing has to be joined
    back on a date that may be repeated.
    """
    missing = [c for c in models.feature_cols if c not in features.columns]
    if missing:
        raise ValueError(f"feature columns missing for prediction: {missing}")
    whole = features.select(F.struct("*").alias("row"), *features.columns)
    rows = with_folds(whole, models.folds).select(
        "act_symbol", "date", "fold", *(["row"] if carry else []), *[sanitized(c).alias(c) for c in models.feature_cols])
    parts = [(models.model_2, rows.where(F.col("fold") == FOLD_A)),
             (models.model_1, rows.where(F.col("fold") == FOLD_B))]
    return _score(parts, rows)


_SCORED = ["act_symbol", "date", "fold", "volatility_pred", "row"]


def _score(parts, rows: DataFrame) -> DataFrame:
    """Union of each (model, rows) part's forecasts; parts without a model give no rows."""
    columns = [c for c in _SCORED if c != "row" or c in rows.columns]
    scored = [model.transform(part).select(*columns) for model, part in parts if model is not None]
    if not scored:
        return rows.withColumn("volatility_pred", F.lit(None).cast("double")).select(*columns).limit(0)
    out = scored[0]
    for more in scored[1:]:
        out = out.unionByName(more)
    return out


def predict_any(models: PairedModels, rows: DataFrame, carry: bool = False) -> DataFrame:
    """Score every row, including symbols in neither fold.

    Fold A symbols get model 2; all others, fold B or unknown, get model 1.
    When one model is missing the other scores everything.  Columns:
    act_symbol, date, fold (null when unknown), volatility_pred and, with
    ``carry``, the row itself as the struct ``row``.
    """
    missing = [c for c in models.feature_cols if c not in rows.columns]
    if missing:
        raise ValueError(f"feature columns missing for prediction: {missing}")
    folds = broadcast_if_bounded(models.folds.select("act_symbol", "fold"))
    whole = rows.select(F.struct("*").alias("row"), *rows.columns)
    prepared = whole.join(folds, "act_symbol", "left").select(
        "act_symbol", "date", "fold", *(["row"] if carry else []), *[sanitized(c).alias(c) for c in models.feature_cols])
    in_a = F.coalesce(F.col("fold") == F.lit(FOLD_A), F.lit(False))
    for_a = models.model_2 or models.model_1
    for_rest = models.model_1 or models.model_2
    return _score([(for_a, prepared.where(in_a)), (for_rest, prepared.where(~in_a))], prepared)


def model_of_fold(fold: Column) -> Column:
    """Name of the model that scores a fold's rows: model_2 for A, model_1 otherwise."""
    return F.when(fold == FOLD_A, F.lit("model_2")).otherwise(F.lit("model_1"))


def regression_metrics(scored: DataFrame, pred: str = "volatility_pred",
                       target: str = "target", group: str = "model") -> DataFrame:
    """n, RMSE, MAE and R² per ``group`` value and over all rows ('pooled').

    R² = 1 - SSE/SST with SST taken around each group's own target mean
    (NaN or ±inf when SST is 0).  One rollup aggregation; no row leaves the
    executors.  Columns: model, n, rmse, mae, r2.
    """
    err = F.col(pred) - F.col(target)
    agg = scored.rollup(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(err * err).alias("_sse"),
        F.avg(F.abs(err)).alias("mae"),
        F.var_pop(target).alias("_var"))
    return agg.select(
        F.coalesce(F.col(group), F.lit("pooled")).alias("model"),
        "n",
        F.sqrt(F.col("_sse") / F.col("n")).alias("rmse"),
        "mae",
        (F.lit(1.0) - ieee_div(F.col("_sse"), F.col("_var") * F.col("n"))).alias("r2"))


def importances(spark, models: PairedModels) -> DataFrame:
    """(model, feature, importance) for every input feature of both models.

    Importances are gain-style shares, summing to 1 per model.  The
    table has one row per feature and model, read from the fitted trees.
    """
    rows = []
    for name, model in (("model_1", models.model_1), ("model_2", models.model_2)):
        if model is None:
            continue
        vec = model.stages[-1].featureImportances.toArray()
        rows += [(name, f, float(v)) for f, v in zip(models.feature_cols, vec)]
    return spark.createDataFrame(rows, "model string, feature string, importance double")


def top_features(imp: DataFrame, n: int) -> DataFrame:
    """The ``n`` most important features per model: model, rank, feature, importance.

    Ties are broken by feature name.  Each model has one row per feature, so
    the ranking window holds a feature list, not data rows.
    """
    w = Window.partitionBy("model").orderBy(F.col("importance").desc(), F.col("feature"))
    return (imp.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("model", F.col("rank").cast("int"), "feature", "importance"))


def compare_top_features(imp: DataFrame, n: int = 15) -> DataFrame:
    """Features in either model's top ``n`` with both importances and their membership.

    Columns: feature, importance_1, importance_2 (the model's importance, 0
    when it gives none), membership ('both', 'model_1_only', 'model_2_only'),
    mean_importance; sorted by descending mean importance.
    """
    top = top_features(imp, n)
    in_1 = top.where(F.col("model") == "model_1").select("feature", F.lit(True).alias("_in_1"))
    in_2 = top.where(F.col("model") == "model_2").select("feature", F.lit(True).alias("_in_2"))
    listed = in_1.join(in_2, "feature", "full_outer")
    full = imp.groupBy("feature").pivot("model", ["model_1", "model_2"]).agg(F.first("importance"))
    joined = listed.join(full, "feature", "left")
    i1 = F.coalesce(F.col("model_1"), F.lit(0.0))
    i2 = F.coalesce(F.col("model_2"), F.lit(0.0))
    membership = (F.when(F.col("_in_1") & F.col("_in_2"), F.lit("both"))
                  .when(F.col("_in_1"), F.lit("model_1_only")).otherwise(F.lit("model_2_only")))
    return (joined.select("feature", i1.alias("importance_1"), i2.alias("importance_2"),
                          F.coalesce(membership, F.lit("model_2_only")).alias("membership"))
            .withColumn("mean_importance", (F.col("importance_1") + F.col("importance_2")) / 2)
            .orderBy(F.col("mean_importance").desc(), F.col("feature")))


def top_feature_sets(imp: DataFrame, n: int = 15) -> DataFrame:
    """Set operations on the two top-``n`` lists: 'both', 'only_1', 'only_2', 'either'."""
    top = top_features(imp, n)
    list_1 = top.where(F.col("model") == "model_1").select("feature")
    list_2 = top.where(F.col("model") == "model_2").select("feature")
    both = list_1.intersect(list_2)
    only_1 = list_1.subtract(list_2)
    only_2 = list_2.subtract(list_1)
    either = list_1.union(list_2).distinct()
    return (both.select(F.lit("both").alias("set_name"), "feature")
            .unionByName(only_1.select(F.lit("only_1").alias("set_name"), "feature"))
            .unionByName(only_2.select(F.lit("only_2").alias("set_name"), "feature"))
            .unionByName(either.select(F.lit("either").alias("set_name"), "feature")))


# -- rows that lie ahead, and training on the past only -------------------------------

def unknown_outcomes(rows: DataFrame, target: str = TARGET) -> DataFrame:
    """Rows whose target isn't known yet while all that isn't about the future is."""
    filled = F.lit(True)
    for c in rows.columns:
        if "_future" not in c:
            filled = filled & F.col(c).isNotNull()
    return rows.where(F.col(target).isNull() & filled)


def outcome_dates(bars: DataFrame, bars_ahead: int = 30) -> DataFrame:
    """(act_symbol, date, known_on): the date of the symbol's ``bars_ahead``-th later bar, null if there is none."""
    by_date = Window.partitionBy("act_symbol").orderBy("date")
    return bars.select("act_symbol", "date", F.lead("date", bars_ahead).over(by_date).alias("known_on"))


def walk_forward_table(features: DataFrame, outcomes: DataFrame, target: str = TARGET, cap: float | None = TARGET_CAP,
                       baseline: str = "YZVol_10") -> DataFrame:
    """Usable rows as ``walk_forward`` takes them: test_year, known_on, label, baseline and the sanitized features."""
    inputs = model_feature_columns(features.columns, target)
    return features.where(usable_target(target, cap)).join(outcomes, ["act_symbol", "date"]).select(
        F.year("date").alias("test_year"), "known_on", F.col(target).cast("double").alias("label"),
        F.col(baseline).alias("baseline"), *[sanitized(c).alias(c) for c in inputs])


def walk_forward(table: DataFrame, params: dict | None = None, at_once: int = 8) -> DataFrame:
    """Forecast errors of each calendar year by a model trained on what was known before it.

    A row trains the model of a year if its outcome was known before the year
    began.  Years without such rows are left out.  The models are independent, so
    ``at_once`` of them are fitted at the same time; only their trees and one
    row per year reach the driver.
    """
    inputs = [c for c in table.columns if c not in ("test_year", "known_on", "label", "baseline")]
    assembler, trees = gbt_pipeline(inputs, params).getStages()
    pipeline = Pipeline(stages=[trees])
    table = checkpoint(assembler.transform(table).select("test_year", "known_on", "label", "baseline", "features"))
    years = [r["test_year"] for r in table.select("test_year").distinct().orderBy("test_year").collect()]
    past = [F.col("known_on") < F.make_date(F.lit(y), F.lit(1), F.lit(1)) for y in years]
    sizes = table.agg(*[F.count_if(known) for known in past]).first() if years else []

    def scored(year: int, known: Column, size: int) -> DataFrame:
        model = pipeline.fit(packed(table.where(known), size))
        return model.transform(table.where(F.col("test_year") == year)).select(
            "test_year", F.lit(size).cast("long").alias("train_rows"), "label", "baseline", "volatility_pred")

    with ThreadPoolExecutor(max_workers=at_once) as pool:
        tested = list(pool.map(lambda x: scored(*x), [x for x in zip(years, past, sizes) if x[2]]))
    rows = table.select("test_year", F.lit(0).cast("long").alias("train_rows"), "label", "baseline",
                        F.lit(0.0).alias("volatility_pred")).limit(0)
    for more in tested:
        rows = rows.unionByName(more)
    error, plain = F.col("volatility_pred") - F.col("label"), F.col("baseline") - F.col("label")
    sums = rows.groupBy("test_year", "train_rows").agg(
        F.count(F.lit(1)).alias("test_rows"), F.avg(error * error).alias("mse"), F.avg(F.abs(error)).alias("mae"),
        F.var_pop("label").alias("variance"), F.avg(plain * plain).alias("baseline_mse"))
    return sums.select("test_year", "train_rows", "test_rows", F.sqrt("mse").alias("rmse"), "mae",
                       (1 - ieee_div("mse", "variance")).alias("r2"), F.sqrt("baseline_mse").alias("baseline_rmse"))
