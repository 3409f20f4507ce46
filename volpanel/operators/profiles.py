"""Per-symbol indicator profiles for clustering.

A symbol's profile summarises the distribution of each indicator over a
study period (mean, sample std, skew, median and two quartiles).  A symbol's rows
meet in one task, which sorts each of its series once; their length is
bounded by the trading calendar.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.ml.functions import array_to_vector

from volpanel.functions.numeric import zero_if_not_finite
from volpanel.operators.indicators import BAR_COLS, feature_columns
from volpanel.operators.panel import slice_panel

# Code of this module runs inside Python workers; ship it by value so the
# workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STATISTICS = ["mean", "std", "skew", "median", "q25", "q75"]


def profile_features(columns: Sequence[str]) -> list[str]:
    """The indicators among ``columns``: no keys, bar fields or market indices, whatever their names."""
    indicators = set(feature_columns()) - set(BAR_COLS)
    return [c for c in columns if c in indicators]


def one_row_join(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df``.

    The single row is broadcast (its size is fixed) and matched on a
    constant key, so the plan is a broadcast hash join, not a nested loop.
    """
    return (df.withColumn("_one", F.lit(1))
            .join(F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one").drop("_one"))


def coverage(features: DataFrame, start: str, end: str, min_data_pct: float = 70) -> DataFrame:
    """Symbols with at least floor(D * pct / 100) rows in [start, end].

    D is the number of distinct dates in the period over all symbols.
    Columns: act_symbol, rows_in_period, required_rows.
    """
    period = slice_panel(features.select("act_symbol", "date"), None, start, end, "both")
    required = period.agg(
        F.floor(F.countDistinct("date") * F.lit(float(min_data_pct)) / F.lit(100.0))
        .cast("long").alias("required_rows"))
    counts = period.groupBy("act_symbol").agg(F.count(F.lit(1)).alias("rows_in_period"))
    return (one_row_join(counts, required)
            .where(F.col("rows_in_period") >= F.col("required_rows"))
            .select("act_symbol", "rows_in_period", "required_rows"))


def _series_profile(values: np.ndarray) -> list[float | None]:
    """``STATISTICS`` of a series without nulls and NaN; see ``symbol_profile``."""
    n, ordered = len(values), np.sort(values)
    last = n - 1
    mean = values.mean()
    if ordered[0] == ordered[-1] and np.isfinite(mean):
        std, skew, mean = 0.0, None, ordered[0]
    else:
        away = values - mean
        spread = np.sqrt(np.mean(away * away))
        std = spread * np.sqrt(n / last) if last else None
        skew = np.mean(away ** 3) / spread ** 3
    middle = (ordered[last // 2] + ordered[(last + 1) // 2]) / 2
    return [mean, std if last else None, skew, middle, ordered[round(last * 0.25)], ordered[round(last * 0.75)]]


def symbol_profile(features: DataFrame, symbols: DataFrame, start: str, end: str,
                   feature_cols: Sequence[str] | None = None) -> DataFrame:
    """Distribution statistics per (act_symbol, feature) over the period.

    Over the non-null, non-NaN values: mean; sample std; skew (population
    third moment over population std cubed, null for constant values);
    median (mean of the middle two for an even count); q25 and q75 (the
    sorted value at 0-based position round((N-1)*q), halves to even).
    """
    if feature_cols is None:
        feature_cols = profile_features(features.columns)
    period = slice_panel(features, None, start, end, "both").join(
        symbols.select("act_symbol"), "act_symbol", "left_semi")
    names = list(feature_cols)
    series = period.select("act_symbol", *[F.col(c).cast("double").alias(c) for c in names])

    def per_symbol(table: pa.Table) -> pa.Table:
        symbol, rows = table.column("act_symbol")[0].as_py(), []
        with np.errstate(all="ignore"):
            for name in names:
                values = table.column(name).drop_null().to_numpy()
                values = values[~np.isnan(values)]
                if len(values):
                    rows.append([symbol, name, *_series_profile(values)])
        columns = list(zip(*rows)) or [[] for _ in range(2 + len(STATISTICS))]
        return pa.table([pa.array(c, pa.string() if i < 2 else pa.float64()) for i, c in enumerate(columns)],
                        ["act_symbol", "feature", *STATISTICS])

    return series.groupBy("act_symbol").applyInArrow(
        per_symbol, "act_symbol string, feature string, " + ", ".join(f"{c} double" for c in STATISTICS))


def profile_long(profile: DataFrame) -> DataFrame:
    """(act_symbol, feature, statistic, value) with null, NaN and inf set to 0."""
    return profile.unpivot(["act_symbol", "feature"], STATISTICS, "statistic", "value") \
        .select("act_symbol", "feature", "statistic", zero_if_not_finite("value").alias("value"))


def robust_scale(profile: DataFrame) -> DataFrame:
    """Centre each (feature, statistic) by its median across symbols and divide by its IQR.

    Quantiles interpolate linearly at (N-1)*q; an IQR of 0 divides by 1.
    Spark's exact ``percentile`` aggregates with map-side partial results.
    Columns: act_symbol, feature, statistic, scaled.
    """
    long = profile_long(profile)
    q = long.groupBy("feature", "statistic").agg(
        F.percentile("value", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"))
    q = q.select("feature", "statistic",
                 F.col("_q")[1].alias("_med"),
                 (F.col("_q")[2] - F.col("_q")[0]).alias("_iqr"))
    # One row per (feature, statistic): bounded by the feature list, so broadcast.
    scaled = long.join(F.broadcast(q), ["feature", "statistic"])
    iqr = F.when(F.col("_iqr") == 0, F.lit(1.0)).otherwise(F.col("_iqr"))
    return scaled.select("act_symbol", "feature", "statistic",
                         ((F.col("value") - F.col("_med")) / iqr).alias("scaled"))


def profile_vectors(scaled: DataFrame, keys: Sequence[tuple[str, str]] | None = None) -> DataFrame:
    """One dense vector per symbol, coordinates ordered by (feature, statistic).

    ``keys`` lists the coordinates; by default the distinct pairs present
    (collected: their number is bounded by the feature list).  A missing
    coordinate is 0.  Columns: act_symbol, features (vector).
    """
    if keys is None:
        keys = sorted((r.feature, r.statistic)
                      for r in scaled.select("feature", "statistic").distinct().collect())
    per_symbol = scaled.groupBy("act_symbol").agg(
        F.map_from_entries(F.collect_list(F.struct(
            F.concat_ws("\u0001", "feature", "statistic"), "scaled"))).alias("_m"))
    # One literal list of coordinate names and one higher-order lookup keep the
    # generated code small for hundreds of coordinates.
    names = F.split(F.lit("\u0002".join(f"{f}\u0001{s}" for f, s in keys)), "\u0002")
    coords = F.transform(names, lambda k: F.coalesce(F.element_at(F.col("_m"), k), F.lit(0.0)))
    return per_symbol.select("act_symbol", array_to_vector(coords).alias("features"))
