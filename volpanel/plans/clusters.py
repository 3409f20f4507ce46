"""Clustering jobs: group symbols by how their indicators behave over a study period.

The chain is: feature table -> symbols with enough coverage -> per-symbol
profile -> robust scaling across symbols -> PCA to three components ->
k-means or DBSCAN (with an estimated or searched radius).  Intermediate
tables that several steps reuse are checkpointed to the shared checkpoint
folder, which also keeps the lineage of the iterative steps short.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volpanel.operators import clustering as cl
from volpanel.operators import profiles as pr
from volpanel.operators.panel import sample_symbols
from volpanel.operators.ranking import top_k_per_group
from volpanel.plans.features import load_market_features
from volpanel.session import checkpoint

STUDY_START = "2012-01-01"
STUDY_END = "2024-08-01"
MIN_DATA_PCT = 70
N_COMPONENTS = 3
MIN_SAMPLES = 10


@dataclass
class Study:
    """The clustering inputs of one study period."""
    features: DataFrame
    covered: DataFrame
    profile: DataFrame


def study(spark: SparkSession, folder: str, start: str = STUDY_START, end: str = STUDY_END,
          min_data_pct: float = MIN_DATA_PCT, max_stocks: int | None = None, seed: int = 42,
          features: DataFrame | None = None) -> Study:
    """The feature table and the profiles of its covered symbols, or of a seeded sample of ``max_stocks``.

    A caller that has the feature table already may give it as ``features``.
    """
    if features is None:
        features = checkpoint(load_market_features(spark, folder))
    covered = pr.coverage(features, start, end, min_data_pct)
    if max_stocks is not None:
        covered = sample_symbols(covered, max_stocks, seed)
    profile = pr.symbol_profile(features, covered, start, end)
    return Study(features, covered, profile)


def projected(spark: SparkSession, folder: str, k: int = N_COMPONENTS, **kw):
    """(points, pca model): PC coordinates per profiled symbol, checkpointed."""
    points, model, _ = projection_axes(spark, folder, k, **kw)
    return points, model


def projection_axes(spark: SparkSession, folder: str, k: int = N_COMPONENTS, **kw):
    """(points, pca model, coordinate keys): the projection and the (feature, statistic) order of its axes."""
    scaled = pr.robust_scale(checkpoint(study(spark, folder, **kw).profile))
    keys = sorted((r.feature, r.statistic)
                  for r in scaled.select("feature", "statistic").distinct().collect())
    vectors = checkpoint(pr.profile_vectors(scaled, keys))
    if vectors.limit(2).count() < 2:
        # A lone symbol has no variance to project, so it lies at the origin.
        points = vectors.select("act_symbol", *[F.lit(0.0).alias(c) for c in cl.PC_COLS[:k]])
        return checkpoint(points), None, keys
    model = cl.pca_fit(vectors, k)
    points = checkpoint(cl.pca_project(vectors, model, k))
    return points, model, keys


def _eps_estimate(points: DataFrame, min_samples: int) -> DataFrame:
    return cl.estimate_eps(cl.knn_distance(points, min_samples))


def _dbscan_labels(points: DataFrame, eps: float | None, min_samples: int) -> DataFrame:
    if eps is None:
        eps = _eps_estimate(points, min_samples).first()["eps"]
    if eps is None:
        # Too few points for any neighbourhood: everything is noise.
        return points.select("act_symbol", F.lit(-1).alias("cluster"), F.lit(False).alias("is_core"))
    return cl.dbscan_clusters(points, max(0.001, float(eps)), min_samples)


# -- jobs ---------------------------------------------------------------------------

def symbols_with_coverage(spark, folder, **period):
    """Symbols with at least 70% of the period's trading days in the feature table.

    ``period`` may set start, end, min_data_pct, max_stocks and seed, as for ``study``.
    """
    return study(spark, folder, **period).covered


def symbol_profile(spark, folder):
    """Per symbol and indicator: mean, std, skew, median, q25, q75 over the study period."""
    return study(spark, folder).profile


def robust_scaled_profile(spark, folder):
    """Each profile statistic centred by its cross-symbol median and divided by its IQR."""
    return pr.robust_scale(checkpoint(study(spark, folder).profile))


def pca_projection(spark, folder):
    """Each symbol's scaled profile projected onto its first three principal axes."""
    points, _ = projected(spark, folder)
    return points


def explained_variance(spark, folder):
    """Variance share of each of the first three components and the running total."""
    _, model = projected(spark, folder)
    return cl.explained_variance(spark, model)


def cluster_pca_loadings(spark, folder):
    """Weight of each profile coordinate on each of the first three principal axes."""
    _, model, keys = projection_axes(spark, folder)
    return cl.pca_loadings(spark, model, keys, N_COMPONENTS)


def kmeans_clusters(spark, folder, k: int = 8):
    """Eight k-means clusters of the projected points, best of ten starts."""
    points, _ = projected(spark, folder)
    return cl.kmeans_clusters(points, k)


def knn_distance(spark, folder, k: int = MIN_SAMPLES):
    """Distance from each symbol's point to its k-th nearest neighbour (itself is rank 0)."""
    points, _ = projected(spark, folder)
    return cl.knn_distance(points, k)


def dbscan_eps_estimate(spark, folder, min_samples: int = MIN_SAMPLES):
    """The density radius at the knee of the sorted k-distance curve."""
    points, _ = projected(spark, folder)
    return _eps_estimate(points, min_samples)


def dbscan_clusters(spark, folder, eps: float | None = None, min_samples: int = MIN_SAMPLES):
    """DBSCAN labels of the projected points; eps defaults to the knee estimate."""
    points, _ = projected(spark, folder)
    return _dbscan_labels(points, eps, min_samples)


def silhouette_score(spark, folder, eps: float | None = None, min_samples: int = MIN_SAMPLES):
    """Mean silhouette of the DBSCAN labelling, noise excluded (-1 when undefined)."""
    points, _ = projected(spark, folder)
    labels = checkpoint(_dbscan_labels(points, eps, min_samples))
    return cl.silhouette(points, labels)


def cluster_balance(spark, folder, eps: float | None = None, min_samples: int = MIN_SAMPLES):
    """How even the DBSCAN cluster sizes are, from 0 to 1."""
    points, _ = projected(spark, folder)
    return cl.cluster_balance(_dbscan_labels(points, eps, min_samples))


def cluster_sizes(spark, folder, eps: float | None = None, min_samples: int = MIN_SAMPLES):
    """Members and share per DBSCAN label, the cluster count and the noise share."""
    points, _ = projected(spark, folder)
    return cl.cluster_sizes(_dbscan_labels(points, eps, min_samples))


def cluster_examples(spark, folder, n: int = 15, eps: float | None = None,
                     min_samples: int = MIN_SAMPLES):
    """Per DBSCAN label: member count and the first 15 symbols, comma-separated."""
    points, _ = projected(spark, folder)
    labels = checkpoint(_dbscan_labels(points, eps, min_samples))
    members = labels.groupBy("cluster").agg(F.count(F.lit(1)).alias("members"))
    first = top_k_per_group(labels.select("cluster", "act_symbol"), ["cluster"],
                            [F.col("act_symbol").asc()], n)
    examples = first.groupBy("cluster").agg(
        F.array_join(F.sort_array(F.collect_list("act_symbol")), ", ").alias("examples"))
    return members.join(examples, "cluster").select(
        F.col("cluster").cast("int"), "members", "examples")


def eps_grid(spark, folder):
    """The 15 x 7 radius and minimum-size pairs of the density search."""
    points, _ = projected(spark, folder)
    return cl.eps_grid(points)


def cluster_parameter_search(spark, folder, min_samples=tuple(cl.MIN_SAMPLES_GRID),
                             max_noise_pct: float = 20.0, min_clusters: int = 3, **period):
    """DBSCAN scores over the radius grid; ``best`` marks the chosen pair.

    Pairs with more noise or fewer clusters than given are never chosen.
    """
    points, _ = projected(spark, folder, **period)
    grid = cl.eps_grid(points, min_samples=min_samples)
    return cl.search_scores(points, grid, max_noise_pct=max_noise_pct, min_clusters=min_clusters)


def search_grid_pivot(spark, folder):
    """The parameter search as metric tables by minimum size and radius step."""
    return cl.search_grid_pivot(checkpoint(cluster_parameter_search(spark, folder)))


def volatility_clusters(spark, folder, algorithm: str = "dbscan", eps: float | None = None,
                        min_samples: int = MIN_SAMPLES, k: int = 8, **period):
    """Symbols grouped by indicator behaviour: PC coordinates and cluster (-1 is noise).

    ``period`` may set start, end, min_data_pct, max_stocks and seed, as for ``study``.
    """
    points, _ = projected(spark, folder, **period)
    if algorithm == "kmeans":
        labels = cl.kmeans_clusters(points, k)
    else:
        labels = _dbscan_labels(points, None if eps is None else max(0.001, eps), min_samples)
    return points.join(labels.select("act_symbol", "cluster"), "act_symbol").select(
        "act_symbol", *cl.PC_COLS, F.col("cluster").cast("int"))
