"""Clustering of symbols by their indicator profiles.

Points are one row per symbol with coordinates (PC1..PCk).  Every distance
is Euclidean.

Neighbour searches never form all pairs of points.  Points are put on a
grid; a point only meets points in its own and the adjacent cells.  For the
k-nearest-neighbour distance the cell width starts small and doubles for
the points whose neighbourhood is still too thin, and a result is accepted
only when it is provably exact (the k-th distance is within one cell width,
or the neighbourhood already holds every point).  DBSCAN uses cells of width
eps.  Identical points are collapsed first and carried as weights, so a
crowd of copies costs one row.

Connected components of core points come from iterated minimum-label
propagation with pointer jumping; each round is checkpointed to the shared
checkpoint folder, so lineage stays short and a lost executor costs one
round.
"""

from __future__ import annotations

import sys

import itertools
import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from volpanel.functions.quantiles import exact_quantiles, with_positions
from volpanel.operators.profiles import one_row_join
from volpanel.session import checkpoint

# Code of this module runs inside Python workers; ship it by value so the
# workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


PC_COLS = ["PC1", "PC2", "PC3"]


# -- projection -----------------------------------------------------------------

def pca_fit(vectors: DataFrame, k: int = 3):
    """Fit a PCA on the ``features`` vectors; returns the MLlib model.

    MLlib computes the covariance matrix (d x d, d = profile coordinates)
    with a distributed aggregate; only that matrix reaches the driver.
    """
    return PCA(k=k, inputCol="features", outputCol="_proj").fit(vectors)


def pca_project(vectors: DataFrame, model, k: int = 3) -> DataFrame:
    """Centred projection onto the first ``k`` axes, each signed so its largest loading is positive.

    MLlib's transform does not centre, so the projected mean (= mean · axes)
    is subtracted.  Columns: act_symbol, PC1..PCk.
    """
    signs = axis_signs(model, k)
    proj = model.transform(vectors).select(
        "act_symbol", vector_to_array("_proj").alias("_p"))
    proj = proj.select("act_symbol", *[(F.col("_p")[j] * F.lit(signs[j])).alias(f"_r{j}")
                                       for j in range(k)])
    means = proj.agg(*[F.avg(f"_r{j}").alias(f"_m{j}") for j in range(k)])
    return one_row_join(proj, means).select(
        "act_symbol", *[(F.col(f"_r{j}") - F.col(f"_m{j}")).alias(f"PC{j + 1}") for j in range(k)])


def axis_signs(model, k: int) -> list[float]:
    """+1 or -1 per axis, chosen so that the axis's largest loading (by magnitude) is positive."""
    pc = model.pc.toArray()
    return [1.0 if pc[int(np.argmax(np.abs(pc[:, j]))), j] >= 0 else -1.0 for j in range(k)]


def pca_loadings(spark: SparkSession, model, keys: Sequence[tuple[str, str]],
                 k: int = 3) -> DataFrame:
    """The weight of each profile coordinate (feature, statistic) on each principal axis.

    ``keys`` are the coordinates in vector order.  Axes carry the signs of
    ``pca_project``, so a symbol's PCj is the sum over coordinates of
    loading times its centred scaled value.  The table has one row per
    (component, coordinate), a size fixed by the feature list; no rows
    without a model.  Columns: component, feature, statistic, loading.
    """
    rows = []
    if model is not None:
        pc = model.pc.toArray()
        for j, sign in enumerate(axis_signs(model, k)):
            rows += [(j + 1, f, s, float(sign * pc[i, j])) for i, (f, s) in enumerate(keys)]
    return spark.createDataFrame(
        rows, "component int, feature string, statistic string, loading double")


def explained_variance(spark: SparkSession, model) -> DataFrame:
    """Share of total variance per component and the running total (no rows without a model)."""
    ratios = [] if model is None else [float(x) for x in model.explainedVariance.toArray()]
    rows, total = [], 0.0
    for i, r in enumerate(ratios, start=1):
        total += r
        rows.append((i, r, total))
    return spark.createDataFrame(rows, "component int, ratio double, cumulative double")


# -- k-means --------------------------------------------------------------------

def kmeans_clusters(points: DataFrame, k: int = 8, starts: int = 10, seed: int = 42,
                    coords: Sequence[str] = PC_COLS) -> DataFrame:
    """k-means with the lowest within-cluster sum of squares over ``starts`` seeds.

    k is reduced to the number of distinct points when there are fewer.
    Labels are renumbered 0..k-1 over the non-empty clusters.
    Columns: act_symbol, cluster.
    """
    distinct = points.select(*coords).distinct().count()
    if distinct == 0:
        return points.select("act_symbol", F.lit(0).alias("cluster")).limit(0)
    k = max(1, min(k, distinct))
    data = VectorAssembler(inputCols=list(coords), outputCol="features").transform(points)
    data = data.select("act_symbol", "features").cache()
    best, best_cost = None, math.inf
    for i in range(starts):
        model = KMeans(k=k, seed=seed + i, maxIter=300, tol=1e-12,
                       featuresCol="features", predictionCol="_c").fit(data)
        cost = model.summary.trainingCost
        if cost < best_cost:
            best, best_cost = model, cost
    labelled = best.transform(data).select("act_symbol", "_c")
    renumber = Window.orderBy("_c")
    ids = labelled.select("_c").distinct().withColumn(
        "cluster", (F.dense_rank().over(renumber) - 1).cast("int"))
    out = labelled.join(F.broadcast(ids), "_c").select("act_symbol", "cluster")
    data.unpersist()
    return out


# -- grid helpers -----------------------------------------------------------------

def distinct_points(points: DataFrame, coords: Sequence[str] = PC_COLS) -> DataFrame:
    """Identical coordinates collapsed: pid (smallest symbol), coordinates, weight."""
    return points.groupBy(*coords).agg(F.min("act_symbol").alias("pid"),
                                       F.count(F.lit(1)).alias("w"))


def _cells(coords: Sequence[str], width) -> list:
    width = F.lit(float(width)) if isinstance(width, (int, float)) else width
    return [F.floor(F.col(c) / width).cast("long") for c in coords]


def _offsets(d: int) -> list[tuple[int, ...]]:
    return list(itertools.product((-1, 0, 1), repeat=d))


def _distance(coords: Sequence[str], left: str = "", right: str = "q_") -> F.Column:
    return F.sqrt(sum((F.col(f"{left}{c}") - F.col(f"{right}{c}")) ** 2 for c in coords))


def _neighbour_cells(df: DataFrame, coords: Sequence[str], width, keep: Sequence[str]) -> DataFrame:
    """Each row of ``df`` once per adjacent cell (3^d rows), as columns n0..n{d-1}."""
    d = len(coords)
    cells = _cells(coords, width)
    offsets = F.array(*[F.struct(*[F.lit(o[i]).alias(f"o{i}") for i in range(d)])
                        for o in _offsets(d)])
    exploded = df.select(*keep, *[cells[i].alias(f"_c{i}") for i in range(d)],
                         F.explode(offsets).alias("_o"))
    return exploded.select(*keep, *[(F.col(f"_c{i}") + F.col("_o").getField(f"o{i}")).alias(f"n{i}")
                                    for i in range(d)])


def neighbour_pairs(pts: DataFrame, radius: float, coords: Sequence[str] = PC_COLS,
                    keys: Sequence[str] = ()) -> DataFrame:
    """Pairs of distinct points (self included) within ``radius``: keys, pid, qid, dist, q_w.

    A grid of cell width ``radius`` restricts candidates to adjacent cells.
    ``keys`` partitions the points into independent sets (e.g. parameter
    cells); ``radius`` may then be a column of ``pts``.
    """
    d = len(coords)
    width = F.col("_radius")
    base = pts.withColumn("_radius", F.lit(float(radius)) if not isinstance(radius, str)
                          else F.col(radius))
    left = _neighbour_cells(base, coords, width, [*keys, "pid", *coords, "_radius"])
    right = base.select(*keys, F.col("pid").alias("qid"),
                        *[F.col(c).alias(f"q_{c}") for c in coords],
                        F.col("w").alias("q_w"),
                        *[cell.alias(f"n{i}") for i, cell in enumerate(_cells(coords, width))])
    joined = left.join(right, [*keys, *[f"n{i}" for i in range(d)]])
    return (joined.select(*keys, "pid", "qid", "q_w", "_radius",
                          _distance(coords).alias("dist"))
            .where(F.col("dist") <= F.col("_radius")).drop("_radius"))


# -- k nearest neighbours -----------------------------------------------------------

def knn_distance(points: DataFrame, k: int = 10, coords: Sequence[str] = PC_COLS) -> DataFrame:
    """Distance from each point to its k-th nearest neighbour, the point itself being rank 0.

    Null when there are at most ``k`` points.  Columns: act_symbol, kth_distance.
    """
    return knn_distances(points, [k], coords).select(
        "act_symbol", F.col(f"d{k}").alias("kth_distance"))


def knn_distances(points: DataFrame, ks: Sequence[int], coords: Sequence[str] = PC_COLS,
                  start_fraction: float = 0.5) -> DataFrame:
    """Distances to the k-th nearest neighbour for several k in one search (columns d<k>).

    Exact: a point is resolved at the first grid level whose adjacent cells
    hold at least kmax + 1 points and give a kmax-th distance no larger than
    the cell width (or hold every point); every smaller k is then exact too.
    Unresolved points move to a level with twice the cell width.  A distance
    is null when there are at most k points.  Columns: act_symbol, d<k>...
    """
    ks = sorted(set(int(k) for k in ks))
    kmax = ks[-1]
    out_cols = [f"d{k}" for k in ks]
    pts = distinct_points(points, coords).cache()
    stats = pts.agg(F.sum("w").alias("n"),
                    *[F.min(c).alias(f"lo_{c}") for c in coords],
                    *[F.max(c).alias(f"hi_{c}") for c in coords]).first()
    n_total = int(stats["n"] or 0)
    mapping = points.select("act_symbol", *coords).join(pts.select("pid", *coords), list(coords))
    if n_total == 0:
        pts.unpersist()
        return mapping.select("act_symbol", *[F.lit(None).cast("double").alias(c) for c in out_cols])
    extent = max(float(stats[f"hi_{c}"]) - float(stats[f"lo_{c}"]) for c in coords)
    if extent == 0.0:
        pts.unpersist()
        return mapping.select("act_symbol", *[
            (F.lit(0.0) if n_total > k else F.lit(None).cast("double")).alias(f"d{k}") for k in ks])
    # Ranks beyond the point count have no neighbour: search only the defined ones.
    defined = [k for k in ks if k < n_total]
    if not defined:
        pts.unpersist()
        return mapping.select("act_symbol", *[F.lit(None).cast("double").alias(c) for c in out_cols])
    kmax = defined[-1]
    d = len(coords)
    width = extent * ((kmax + 1) / n_total) ** (1.0 / d) * start_fraction
    unresolved = pts.select("pid", *coords)
    resolved_parts = []
    while True:
        counts = pts.groupBy(*[cell.alias(f"n{i}") for i, cell in enumerate(_cells(coords, width))]) \
            .agg(F.sum("w").alias("_cnt"))
        around = _neighbour_cells(unresolved, coords, width, ["pid", *coords])
        population = (around.join(counts, [f"n{i}" for i in range(d)])
                      .groupBy("pid").agg(F.sum("_cnt").alias("_pop")))
        ready = unresolved.join(population.where(F.col("_pop") >= kmax + 1), "pid")
        everything = width >= extent
        left = _neighbour_cells(ready, coords, width, ["pid", "_pop", *coords])
        right = pts.select(F.col("pid").alias("qid"), *[F.col(c).alias(f"q_{c}") for c in coords],
                           F.col("w").alias("q_w"),
                           *[cell.alias(f"n{i}") for i, cell in enumerate(_cells(coords, width))])
        cands = left.join(right, [f"n{i}" for i in range(d)]).select(
            "pid", "_pop", "q_w", _distance(coords).alias("dist"))
        order = Window.partitionBy("pid").orderBy("dist").rowsBetween(Window.unboundedPreceding, 0)
        # Candidates hold weights (identical points collapsed): the k-th
        # neighbour is the first distance whose running weight exceeds k.
        kth = (cands.withColumn("_cum", F.sum("q_w").over(order))
               .groupBy("pid", "_pop")
               .agg(*[F.min(F.when(F.col("_cum") >= k + 1, F.col("dist"))).alias(f"d{k}")
                      for k in defined]))
        done = kth.where((F.col(f"d{kmax}") <= F.lit(width))
                         | (F.col("_pop") >= n_total) | F.lit(everything))
        done = checkpoint(done.select("pid", *[f"d{k}" for k in defined]))
        resolved_parts.append(done)
        unresolved = checkpoint(unresolved.join(done, "pid", "left_anti"))
        if unresolved.limit(1).count() == 0:
            break
        width *= 2.0
    result = resolved_parts[0]
    for part in resolved_parts[1:]:
        result = result.unionByName(part)
    pts.unpersist()
    return mapping.join(result, "pid").select(
        "act_symbol", *[(F.col(f"d{k}") if k in defined else F.lit(None).cast("double")).alias(f"d{k}")
                        for k in ks])


# -- DBSCAN -------------------------------------------------------------------------

def _components(core_edges: DataFrame, cores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Smallest core pid of each core's connected component: keys, pid, label."""
    keys = list(keys)
    labels = checkpoint(cores.select(*keys, "pid", F.col("pid").alias("label")))
    edges = core_edges.select(*keys, "pid", "qid")
    while True:
        via = (edges.join(labels.select(*keys, F.col("pid").alias("qid"), F.col("label").alias("_ql")),
                          [*keys, "qid"])
               .groupBy(*keys, "pid").agg(F.min("_ql").alias("_m")))
        step = labels.join(via, [*keys, "pid"], "left").select(
            *keys, "pid", F.least("label", F.coalesce("_m", "label")).alias("label"))
        jumped = (step.alias("a").join(
            step.select(*keys, F.col("pid").alias("_lp"), F.col("label").alias("_ll")).alias("b"),
            [F.col(f"a.{k}") == F.col(f"b.{k}") for k in keys] + [F.col("a.label") == F.col("b._lp")],
            "left")
            .select(*[F.col(f"a.{k}") for k in keys], F.col("a.pid").alias("pid"),
                    F.least(F.col("a.label"), F.coalesce(F.col("b._ll"), F.col("a.label"))).alias("label")))
        jumped = checkpoint(jumped)
        changed = (jumped.join(labels.select(*keys, "pid", F.col("label").alias("_old")), [*keys, "pid"])
                   .where(F.col("label") != F.col("_old")).limit(1).count())
        labels = jumped
        if changed == 0:
            return labels


def dbscan_grid(points: DataFrame, params: DataFrame, coords: Sequence[str] = PC_COLS) -> DataFrame:
    """DBSCAN for every parameter row of ``params`` (eps_step, eps, min_samples) in one pass.

    A core point has at least min_samples points (itself included) within
    distance <= eps.  Cores within eps of each other are connected; a
    cluster is a connected set of cores plus the non-core points within eps
    of them.  Clusters are numbered 0, 1, ... by their smallest core
    act_symbol; a non-core point near several clusters joins the lowest
    number; the rest are -1.  Neighbour pairs are found once at the largest
    eps and filtered per parameter row.
    Columns: eps_step, min_samples, act_symbol, cluster, is_core.
    """
    keys = ["eps_step", "min_samples"]
    pts = distinct_points(points, coords).cache()
    max_eps = params.agg(F.max("eps")).first()[0]
    # A grid without any radius (too few points to measure one) links nothing:
    # every point is noise in every cell.
    pairs = neighbour_pairs(pts, float(max_eps) if max_eps is not None else 0.0, coords)
    # Parameter rows are few (a search grid); broadcasting them is bounded.
    grid = F.broadcast(params.select(*keys, "eps"))
    cell_pairs = pairs.join(grid, F.col("dist") <= F.col("eps")).select(
        *keys, "pid", "qid", "q_w")
    cell_pairs = checkpoint(cell_pairs)
    degree = cell_pairs.groupBy(*keys, "pid").agg(F.sum("q_w").alias("_deg"))
    cores = degree.where(F.col("_deg") >= F.col("min_samples")).select(*keys, "pid")
    core_q = cores.select(*keys, F.col("pid").alias("qid"))
    core_edges = cell_pairs.join(cores, [*keys, "pid"], "left_semi").join(
        core_q, [*keys, "qid"], "left_semi")
    comp = _components(core_edges, cores, keys)
    numbering = Window.partitionBy(*keys).orderBy("label")
    numbers = comp.select(*keys, "label").distinct().withColumn(
        "cluster", (F.dense_rank().over(numbering) - 1).cast("int"))
    core_cluster = comp.join(numbers, [*keys, "label"]).select(*keys, "pid", "cluster")
    border = (cell_pairs.join(cores, [*keys, "pid"], "left_anti")
              .join(core_cluster.select(*keys, F.col("pid").alias("qid"), "cluster"), [*keys, "qid"])
              .groupBy(*keys, "pid").agg(F.min("cluster").alias("cluster")))
    every = one_row_join_grid(pts.select("pid", *coords), params.select(*keys))
    labelled = (every.join(core_cluster.withColumn("is_core", F.lit(True)), [*keys, "pid"], "left")
                .join(border.withColumnRenamed("cluster", "_bc"), [*keys, "pid"], "left")
                .select(*keys, "pid", *coords,
                        F.coalesce("cluster", "_bc", F.lit(-1)).cast("int").alias("cluster"),
                        F.coalesce("is_core", F.lit(False)).alias("is_core")))
    mapping = points.select("act_symbol", *coords).join(pts.select("pid", *coords), list(coords))
    out = labelled.join(mapping, ["pid", *coords]).select(*keys, "act_symbol", "cluster", "is_core")
    return out


def one_row_join_grid(pts: DataFrame, params: DataFrame) -> DataFrame:
    """Every point once per parameter row (the parameter table is a small, bounded grid)."""
    return (pts.withColumn("_one", F.lit(1))
            .join(F.broadcast(params.withColumn("_one", F.lit(1))), "_one").drop("_one"))


def dbscan_clusters(points: DataFrame, eps: float, min_samples: int = 10,
                    coords: Sequence[str] = PC_COLS) -> DataFrame:
    """DBSCAN labels for one (eps, min_samples): act_symbol, cluster, is_core."""
    spark = points.sparkSession
    params = spark.createDataFrame([(0, float(eps), int(min_samples))],
                                   "eps_step int, eps double, min_samples int")
    return dbscan_grid(points, params, coords).select("act_symbol", "cluster", "is_core")


# -- cluster quality ------------------------------------------------------------------

def cluster_sizes(labelled: DataFrame) -> DataFrame:
    """Members and share per label (noise -1 included), cluster count and noise share."""
    per = labelled.groupBy("cluster").agg(F.count(F.lit(1)).alias("members"))
    totals = labelled.agg(
        F.count(F.lit(1)).alias("_total"),
        F.countDistinct(F.when(F.col("cluster") != -1, F.col("cluster"))).alias("n_clusters"),
        F.count(F.when(F.col("cluster") == -1, 1)).alias("_noise"))
    return one_row_join(per, totals).select(
        F.col("cluster").cast("int"), "members",
        (F.lit(100.0) * F.col("members") / F.col("_total")).alias("pct"),
        F.col("n_clusters").cast("long"),
        (F.lit(100.0) * F.col("_noise") / F.col("_total")).alias("noise_pct"))


def cluster_balance(labelled: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """1 - min(1, population std of cluster sizes / their mean), noise excluded; 0 below 2 clusters."""
    keys = list(keys)
    sizes = labelled.where(F.col("cluster") != -1).groupBy(*keys, "cluster").agg(
        F.count(F.lit(1)).alias("_size"))
    stats = sizes.groupBy(*keys).agg(F.count(F.lit(1)).alias("_k"), F.stddev_pop("_size").alias("_sd"),
                                     F.avg("_size").alias("_mean"))
    balance = F.when(F.col("_k") >= 2, F.lit(1.0) - F.least(F.lit(1.0), F.col("_sd") / F.col("_mean"))) \
        .otherwise(F.lit(0.0))
    return stats.select(*keys, balance.alias("balance"))


SILHOUETTE_BLOCK = 2048


def silhouette_blocks(clustered: DataFrame, keys: Sequence[str], block_size: int) -> int:
    """Blocks that the largest labelling needs; labellings never meet, so their number doesn't count."""
    sizes = clustered.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return max(1, math.ceil((sizes.agg(F.max("n")).first()[0] or 0) / block_size))


def silhouette(points: DataFrame, labelled: DataFrame, coords: Sequence[str] = PC_COLS,
               keys: Sequence[str] = (), block_size: int = SILHOUETTE_BLOCK) -> DataFrame:
    """Mean silhouette per labelling (noise excluded); -1 when undefined.

    s = (b - a) / max(a, b) with a the mean distance to the other members of
    the point's cluster and b the lowest mean distance to another cluster;
    s = 0 in a one-point cluster.  The mean is -1 unless there are at least
    2 clusters and more non-noise points than clusters.

    The silhouette needs every distance between clustered points.  They are
    computed block against block: points go to ``B`` blocks by hash, each
    (block, block) pair is one Arrow-batched task that sums distances per
    target cluster with NumPy, and only per-point sums leave the task.  No
    pair rows are materialised and no task holds more than two blocks.
    """
    keys = list(keys)
    spark = points.sparkSession
    clustered = (labelled.where(F.col("cluster") != -1)
                 .join(points.select("act_symbol", *coords), "act_symbol")
                 .groupBy(*keys, "cluster", *coords)
                 .agg(F.min("act_symbol").alias("pid"), F.count(F.lit(1)).alias("w")))
    blocks = silhouette_blocks(clustered, keys, block_size)
    tagged = clustered.withColumn("_b", F.pmod(F.xxhash64("pid"), F.lit(blocks)))
    src = tagged.select(*keys, F.col("_b").alias("_sb"),
                        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("_tb"),
                        F.lit(0).alias("_side"), "pid", "cluster", "w", *coords)
    dst = tagged.select(*keys, F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("_sb"),
                        F.col("_b").alias("_tb"),
                        F.lit(1).alias("_side"), "pid", "cluster", "w", *coords)
    both = src.unionByName(dst)
    out_schema = T.StructType(
        [both.schema[k] for k in keys]
        + [T.StructField("pid", T.StringType()), T.StructField("cluster", T.IntegerType()),
           T.StructField("w", T.LongType()), T.StructField("target", T.IntegerType()),
           T.StructField("sum_d", T.DoubleType()), T.StructField("cnt", T.DoubleType())])
    coord_list = list(coords)
    key_list = list(keys)

    def block_sums(pdf: pd.DataFrame) -> pd.DataFrame:
        s = pdf[pdf["_side"] == 0]
        t = pdf[pdf["_side"] == 1]
        if s.empty or t.empty:
            return pd.DataFrame(columns=[f.name for f in out_schema.fields])
        xs = s[coord_list].to_numpy(dtype=np.float64)
        xt = t[coord_list].to_numpy(dtype=np.float64)
        dist = np.sqrt(((xs[:, None, :] - xt[None, :, :]) ** 2).sum(axis=2))
        wt = t["w"].to_numpy(dtype=np.float64)
        found, place = np.unique(t["cluster"].to_numpy(), return_inverse=True)
        weights = np.zeros((len(t), len(found)))
        weights[np.arange(len(t)), place] = wt
        each = {c: np.repeat(s[c].to_numpy(), len(found)) for c in [*key_list, "pid", "cluster", "w"]}
        return pd.DataFrame(each | {
            "target": np.tile(found, len(s)), "sum_d": (dist @ weights).ravel(),
            "cnt": np.tile(weights.sum(axis=0), len(s))})[[f.name for f in out_schema.fields]]

    # The rows are few and their pairs many: an explicit number of partitions
    # keeps the blocks apart, and the sums are read twice.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sums = checkpoint(both.repartition(parts, *keys, "_sb", "_tb")
                      .groupBy(*keys, "_sb", "_tb").applyInPandas(block_sums, out_schema)
                      .groupBy(*keys, "pid", "cluster", "w", "target")
                      .agg(F.sum("sum_d").alias("sum_d"), F.sum("cnt").alias("cnt")))
    own = sums.where(F.col("target") == F.col("cluster")).select(
        *keys, "pid", "w", F.when(F.col("cnt") > 1, F.col("sum_d") / (F.col("cnt") - 1)).alias("_a"),
        (F.col("cnt") > 1).alias("_multi"))
    other = (sums.where(F.col("target") != F.col("cluster"))
             .groupBy(*keys, "pid").agg(F.min(F.col("sum_d") / F.col("cnt")).alias("_b")))
    per_point = own.join(other, [*keys, "pid"], "left").select(
        *keys, "w",
        F.when(~F.col("_multi") | F.col("_b").isNull(), F.lit(0.0))
        .otherwise((F.col("_b") - F.col("_a")) / F.greatest("_a", "_b")).alias("_s"))
    per_point = per_point.select(*keys, "w", F.coalesce("_s", F.lit(0.0)).alias("_s"))
    counts = clustered.groupBy(*keys).agg(F.sum("w").alias("_pts"),
                                          F.countDistinct("cluster").alias("_k"))
    means = per_point.groupBy(*keys).agg((F.sum(F.col("_s") * F.col("w")) / F.sum("w")).alias("_mean"))
    if keys:
        joined = counts.join(means, keys, "left")
    else:
        # Both sides are single global aggregates (one row each, or none when nothing is clustered).
        joined = (counts.withColumn("_one", F.lit(1))
                  .join(means.withColumn("_one", F.lit(1)), "_one", "left").drop("_one"))
    return joined.select(*keys, F.when((F.col("_k") >= 2) & (F.col("_pts") > F.col("_k")),
                                       F.col("_mean")).otherwise(F.lit(-1.0)).alias("silhouette"))


# -- density radius -----------------------------------------------------------------

#: Positions of the sorted curve that one window task scans.
KNEE_CHUNK = 100_000
#: A peak's least height over its surroundings, as a share of the steps' range.
KNEE_PROMINENCE = 0.1


def _with_extreme(steps: DataFrame, extreme) -> DataFrame:
    """``steps`` with ``so_far``: the running minimum or maximum of ``g`` by ``pos``.

    Each chunk of positions is scanned on its own; what earlier chunks reached
    comes from a table with one row per chunk.
    """
    chunked = steps.withColumn("chunk", F.floor(F.col("pos") / KNEE_CHUNK))
    per_chunk = chunked.groupBy("chunk").agg(extreme("g").alias("reached"))
    before = Window.orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_chunk.select("chunk", extreme("reached").over(before).alias("carried"))
    inside = Window.partitionBy("chunk").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    pick = F.least if extreme is F.min else F.greatest
    return chunked.withColumn("inside", extreme("g").over(inside)).join(carried, "chunk").withColumn(
        "so_far", pick("inside", "carried"))


def _first_prominent_peak(steps: DataFrame) -> int | None:
    """Position of the first peak of ``g`` that stands out on both sides, or None.

    The curve first climbs by the needed height above its lowest point so far,
    then falls by it below its highest point since; the peak is that highest
    point (the middle of a flat top).
    """
    low, high = steps.agg(F.min("g"), F.max("g")).first()
    if low is None or high == low:
        return None
    height = KNEE_PROMINENCE * (high - low)
    climbed = _with_extreme(steps, F.min).where(F.col("g") - F.col("so_far") >= height).agg(F.min("pos")).first()[0]
    if climbed is None:
        return None
    after = steps.where(F.col("pos") >= climbed)
    fallen = _with_extreme(after, F.max).where(F.col("so_far") - F.col("g") >= height).agg(F.min("pos")).first()[0]
    if fallen is None:
        return None
    between = after.where(F.col("pos") <= fallen)
    top, first = between.agg(F.max("g"), F.min(F.struct(-F.col("g"), "pos"))["pos"]).first()
    end = between.where((F.col("pos") > first) & (F.col("g") < top)).agg(F.min("pos")).first()[0]
    return (first + end - 1) // 2


def estimate_eps(kdist: DataFrame) -> DataFrame:
    """One row (eps, method) from the k-distances (column ``kth_distance``, nulls ignored).

    The radius is the distance at the knee of the sorted curve: the first peak
    of its negated steps that stands out by a tenth of their range.  Without
    one it is the 25th percentile, and null when there is no distance at all.
    The curve stays distributed: positions come from a distributed sort, and
    running extremes from chunks.
    """
    values = kdist.where(F.col("kth_distance").isNotNull()).select(F.col("kth_distance").cast("double").alias("s"))
    curve = checkpoint(with_positions(values, [F.col("s")]))
    following = curve.select((F.col("pos") - 1).alias("pos"), F.col("s").alias("next"))
    steps = checkpoint(curve.join(following, "pos").select("pos", (F.col("s") - F.col("next")).alias("g")))
    peak = _first_prominent_peak(steps)
    if peak is None:
        found = (exact_quantiles(curve, "s", [0.25])[0], "percentile")
    else:
        found = (curve.where(F.col("pos") == peak).first()["s"], "peak")
    return kdist.sparkSession.createDataFrame([found], "eps double, method string")


MIN_SAMPLES_GRID = [3, 5, 8, 10, 15, 20, 25]
EPS_STEPS = 15


def eps_grid(points: DataFrame, coords: Sequence[str] = PC_COLS, steps: int = EPS_STEPS,
             min_samples: Sequence[int] = MIN_SAMPLES_GRID) -> DataFrame:
    """The (eps_step, eps, min_samples) pairs of the density search; no rows without points.

    lo = max(0.001, linear q10 of the 5th-neighbour distance), hi = linear
    q90 of the 15th-neighbour distance, lo at least; eps takes ``steps``
    evenly spaced values from lo to hi inclusive.  Fewer points than that use
    their farthest neighbour.
    """
    n = points.count()
    ranks = [min(5, n - 1), min(15, n - 1)]
    bounds = [0.0, 0.0]
    if n > 1:
        near = checkpoint(knn_distances(points, sorted(set(ranks)), coords))
        bounds = [exact_quantiles(near, f"d{k}", [q])[0] for k, q in zip(ranks, (0.1, 0.9))]
    lo = max(0.001, bounds[0])
    hi, last = max(lo, bounds[1]), steps - 1
    rows = [(step, hi if step == last else lo + step * ((hi - lo) / last), int(m))
            for step in range(steps if n else 0) for m in min_samples]
    return points.sparkSession.createDataFrame(rows, "eps_step int, eps double, min_samples int")


def search_scores(points: DataFrame, grid: DataFrame, coords: Sequence[str] = PC_COLS,
                  max_noise_pct: float = 20.0, min_clusters: int = 3) -> DataFrame:
    """Cluster count, noise, silhouette, balance and score of DBSCAN at each grid cell.

    score = -0.1*noise_pct + 5*balance + 0.5*min(3, n_clusters - min_clusters)
    + 2*max(0, silhouette) when noise_pct <= max_noise_pct and n_clusters >=
    min_clusters, else -inf.  ``best`` marks the first cell in (eps,
    min_samples) order with the highest finite score.
    """
    keys = ["eps_step", "min_samples"]
    grid = checkpoint(grid)
    labelled = checkpoint(dbscan_grid(points, grid, coords))
    counts = labelled.groupBy(*keys).agg(
        F.countDistinct(F.when(F.col("cluster") != -1, F.col("cluster"))).alias("n_clusters"),
        (F.lit(100.0) * F.count(F.when(F.col("cluster") == -1, 1)) / F.count(F.lit(1))).alias("noise_pct"))
    sil = silhouette(points, labelled, coords, keys)
    bal = cluster_balance(labelled, keys)
    table = (grid.join(counts, keys, "left").join(sil, keys, "left").join(bal, keys, "left")
             .select("eps_step", "eps", "min_samples",
                     F.coalesce("n_clusters", F.lit(0)).cast("long").alias("n_clusters"),
                     F.coalesce("noise_pct", F.lit(100.0)).alias("noise_pct"),
                     F.coalesce("silhouette", F.lit(-1.0)).alias("silhouette"),
                     F.coalesce("balance", F.lit(0.0)).alias("cluster_balance")))
    ok = (F.col("noise_pct") <= F.lit(max_noise_pct)) & (F.col("n_clusters") >= F.lit(min_clusters))
    score = (F.lit(-0.1) * F.col("noise_pct") + F.lit(5.0) * F.col("cluster_balance")
             + F.lit(0.5) * F.least(F.lit(3), F.col("n_clusters") - F.lit(min_clusters))
             + F.lit(2.0) * F.greatest(F.lit(0.0), F.col("silhouette")))
    scored = table.withColumn("score", F.when(ok, score).otherwise(F.lit(float("-inf"))))
    # The grid has a fixed, small number of cells: one ordered window over it is cheap.
    order = Window.orderBy(F.col("score").desc(), F.col("eps").asc(), F.col("min_samples").asc())
    ranked = scored.withColumn("_r", F.row_number().over(order))
    best = (F.col("_r") == 1) & (F.col("score") != F.lit(float("-inf")))
    return ranked.select("eps_step", "eps", "min_samples", "n_clusters", "noise_pct", "silhouette",
                         "cluster_balance", "score", best.alias("best"))


PIVOT_METRICS = ["n_clusters", "noise_pct", "cluster_balance", "score"]


def search_grid_pivot(search: DataFrame, steps: int = EPS_STEPS) -> DataFrame:
    """Per (metric, min_samples), one column per eps step; balance and score hidden where score <= -10."""
    masked = F.col("score") <= F.lit(-10.0)
    values = search.select(
        "min_samples", "eps_step",
        F.col("n_clusters").cast("double").alias("n_clusters"),
        F.col("noise_pct").cast("double").alias("noise_pct"),
        F.when(~masked, F.col("cluster_balance")).alias("cluster_balance"),
        F.when(~masked, F.col("score")).alias("score"))
    long = values.unpivot(["min_samples", "eps_step"], PIVOT_METRICS, "metric", "value")
    wide = long.groupBy("metric", "min_samples").pivot("eps_step", list(range(steps))).agg(
        F.first("value"))
    return wide.select("metric", F.col("min_samples").cast("int"),
                       *[F.col(str(j)).cast("double").alias(f"eps_{j}") for j in range(steps)])
