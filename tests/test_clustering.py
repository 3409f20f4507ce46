"""Neighbour distances, DBSCAN, silhouette and cluster summaries against brute force.

The points are made up for the test: three Gaussian blobs, a few far
outliers and a group of exact copies of one point.
"""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from volpanel.operators import clustering as cl
from volpanel.plans import clusters


def _points():
    rng = np.random.default_rng(11)
    blobs = [rng.normal(c, 0.3, size=(40, 3)) for c in ((0, 0, 0), (4, 4, 0), (0, 5, 5))]
    pts = np.vstack(blobs + [rng.uniform(-10, 10, size=(6, 3)), np.tile([[4.0, 4.0, 0.0]], (5, 1))])
    return pts


@pytest.fixture(scope="module")
def points(spark):
    pts = _points()
    rows = [(f"S{i:03d}", float(x), float(y), float(z)) for i, (x, y, z) in enumerate(pts)]
    return pts, spark.createDataFrame(rows, "act_symbol string, PC1 double, PC2 double, PC3 double")


def _dist(pts):
    return np.sqrt(((pts[:, None, :] - pts[None, :, :]) ** 2).sum(-1))


def _dbscan_brute(pts, names, eps, min_samples):
    d = _dist(pts)
    nbr = d <= eps
    core = nbr.sum(1) >= min_samples
    n = len(pts)
    comp = [-1] * n
    for i in range(n):
        if core[i] and comp[i] == -1:
            stack, comp[i] = [i], i
            while stack:
                j = stack.pop()
                for q in np.nonzero(nbr[j] & core)[0]:
                    if comp[q] == -1:
                        comp[q] = i
                        stack.append(q)
    # Number clusters by their smallest core symbol.
    first = {}
    for i in sorted(range(n), key=lambda i: names[i]):
        if core[i] and comp[i] not in first:
            first[comp[i]] = len(first)
    label = [first[comp[i]] if core[i] else -1 for i in range(n)]
    for i in range(n):
        if not core[i]:
            near = [label[q] for q in np.nonzero(nbr[i] & core)[0]]
            label[i] = min(near) if near else -1
    return label, core


@pytest.mark.parametrize("k", [1, 5, 15])
def test_knn_distance_is_exact(points, k):
    pts, df = points
    got = {r.act_symbol: r.kth_distance for r in cl.knn_distance(df, k).collect()}
    d = np.sort(_dist(pts), axis=1)
    for i in range(len(pts)):
        assert math.isclose(got[f"S{i:03d}"], d[i, k], rel_tol=1e-9, abs_tol=1e-12)


def test_knn_distance_null_with_too_few_points(spark):
    df = spark.createDataFrame([("A", 0.0, 0.0, 0.0), ("B", 1.0, 0.0, 0.0)],
                               "act_symbol string, PC1 double, PC2 double, PC3 double")
    assert [r.kth_distance for r in cl.knn_distance(df, 2).collect()] == [None, None]


@pytest.mark.parametrize("eps,min_samples", [(0.5, 5), (0.8, 10), (2.0, 3)])
def test_dbscan_matches_brute_force(points, eps, min_samples):
    pts, df = points
    names = [f"S{i:03d}" for i in range(len(pts))]
    want, core = _dbscan_brute(pts, names, eps, min_samples)
    got = {r.act_symbol: (r.cluster, r.is_core) for r in
           cl.dbscan_clusters(df, eps, min_samples).collect()}
    assert {n: got[n][0] for n in names} == dict(zip(names, want))
    assert {n: got[n][1] for n in names} == {n: bool(c) for n, c in zip(names, core)}


def test_silhouette_balance_and_sizes(points):
    pts, df = points
    names = [f"S{i:03d}" for i in range(len(pts))]
    labels, _ = _dbscan_brute(pts, names, 0.8, 10)
    labelled = cl.dbscan_clusters(df, 0.8, 10)
    d = _dist(pts)
    lab = np.array(labels)
    keep = lab != -1
    scores = []
    for i in np.nonzero(keep)[0]:
        own = (lab == lab[i])
        if own.sum() == 1:
            scores.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == c].mean() for c in set(lab[keep]) if c != lab[i])
        scores.append((b - a) / max(a, b))
    got = cl.silhouette(df, labelled).first()["silhouette"]
    assert math.isclose(got, float(np.mean(scores)), rel_tol=1e-9)
    sizes = np.array([np.sum(lab == c) for c in sorted(set(lab[keep]))])
    balance = 1 - min(1.0, sizes.std() / sizes.mean())
    assert math.isclose(cl.cluster_balance(labelled).first()["balance"], balance, rel_tol=1e-9)
    rows = {r.cluster: r for r in cl.cluster_sizes(labelled).collect()}
    assert sum(r.members for r in rows.values()) == len(pts)
    assert all(r.n_clusters == len(sizes) for r in rows.values())
    assert math.isclose(rows[-1].noise_pct, 100.0 * np.sum(lab == -1) / len(pts))


def test_silhouette_undefined_is_minus_one(spark):
    pts = spark.createDataFrame([("A", 0.0, 0.0, 0.0), ("B", 1.0, 0.0, 0.0)],
                                "act_symbol string, PC1 double, PC2 double, PC3 double")
    labelled = spark.createDataFrame([("A", 0, True), ("B", -1, False)],
                                     "act_symbol string, cluster int, is_core boolean")
    assert cl.silhouette(pts, labelled).first()["silhouette"] == -1.0


def plain_knee(s: np.ndarray) -> tuple[float | None, str]:
    """eps from a sorted k-distance curve: the first prominent peak of its negated steps.

    g[i] = -(s[i+1] - s[i]).  A peak is an interior local maximum (a flat top
    counts at its middle); its prominence is its height above the higher of
    the lowest points on each side before a higher value.  The first peak
    with prominence >= 10% of max(g) - min(g) gives eps = s[i]; with none,
    the linear 25th percentile of s.
    """
    if len(s) == 0:
        return None, "percentile"
    g = -np.diff(s)
    peaks = []
    i, last = 1, len(g) - 1
    while i < last:
        if g[i - 1] < g[i]:
            ahead = i + 1
            while ahead < last and g[ahead] == g[i]:
                ahead += 1
            if g[ahead] < g[i]:
                peaks.append((i + ahead - 1) // 2)
                i = ahead
        i += 1
    if peaks:
        threshold = 0.1 * (g.max() - g.min())
        for p in peaks:
            j, left_min = p, g[p]
            while j >= 0 and g[j] <= g[p]:
                left_min = min(left_min, g[j])
                j -= 1
            j, right_min = p, g[p]
            while j <= len(g) - 1 and g[j] <= g[p]:
                right_min = min(right_min, g[j])
                j += 1
            if g[p] - max(left_min, right_min) >= threshold:
                return float(s[p]), "peak"
    return float(np.percentile(s, 25)), "percentile"


def curves():
    rng = np.random.default_rng(4)
    yield np.array([0.0, 1.0, 2.0, 2.1, 3.1, 4.1])
    yield np.arange(20) * 0.25  # evenly spaced: no peak
    yield np.array([3.0])
    for size in (9, 40, 90):
        yield np.sort(rng.integers(0, 60, size) / 8.0)  # ties and flat tops
        yield np.cumsum(rng.exponential(size=size))


@pytest.mark.parametrize("curve", list(curves()), ids=len)
def test_knee_over_many_chunks_matches_the_plain_search(spark, monkeypatch, curve):
    monkeypatch.setattr(cl, "KNEE_CHUNK", 7)
    rows = spark.createDataFrame([(float(v),) for v in curve] + [(None,)], "kth_distance double").repartition(4)
    got, expected = cl.estimate_eps(rows).first(), plain_knee(curve)
    assert got.method == expected[1] and math.isclose(got.eps, expected[0])


@pytest.mark.parametrize("count", [0, 1, 4, 30])
def test_eps_grid_spans_neighbour_distances(points, spark, count):
    pts, df = points
    few = pts[:count]
    rows = cl.eps_grid(df.where(F.col("act_symbol") < f"S{count:03d}")).orderBy("eps_step", "min_samples").collect()
    assert len(rows) == (105 if count else 0)
    if count:
        far = np.sort(np.linalg.norm(few[:, None] - few[None], axis=2), axis=1)
        lo = max(0.001, np.percentile(far[:, min(5, count - 1)], 10))
        hi = max(lo, np.percentile(far[:, min(15, count - 1)], 90))
        assert np.allclose([r.eps for r in rows[::7]], np.linspace(lo, hi, 15))


def test_a_lone_symbol_lies_at_the_origin(spark, monkeypatch):
    profile = spark.createDataFrame(
        [("A", "x", 2.0, 1.0, 0.0, 2.0, 1.0, 3.0)], "act_symbol string, feature string, mean double, "
        "std double, skew double, median double, q25 double, q75 double")
    monkeypatch.setattr(clusters, "study", lambda *a, **k: clusters.Study(None, None, profile))
    points, _ = clusters.projected(spark, "")
    assert [tuple(r) for r in points.collect()] == [("A", 0.0, 0.0, 0.0)]


def test_kmeans_partitions_into_nearest_means(points):
    pts, df = points
    labels = {r.act_symbol: r.cluster for r in cl.kmeans_clusters(df, 3).collect()}
    lab = np.array([labels[f"S{i:03d}"] for i in range(len(pts))])
    means = {c: pts[lab == c].mean(0) for c in set(lab)}
    assert len(means) == 3
    for i, p in enumerate(pts):
        own = np.linalg.norm(p - means[lab[i]])
        assert all(own <= np.linalg.norm(p - m) + 1e-9 for m in means.values())


def test_pca_loadings_reproduce_the_projection(spark):
    # Made-up scaled profiles: 30 symbols, 5 correlated coordinates, one coordinate
    # missing for one symbol (a missing coordinate counts as 0).
    from volpanel.operators import profiles as pr
    rng = np.random.default_rng(4)
    base = rng.normal(size=(30, 2))
    x = np.column_stack([base[:, 0], 2 * base[:, 0] + 0.1 * rng.normal(size=30), base[:, 1],
                         -base[:, 1] + 0.3 * rng.normal(size=30), rng.normal(size=30)])
    keys = [("f1", "mean"), ("f1", "std"), ("f2", "mean"), ("f2", "q25"), ("f3", "skew")]
    rows = [(f"S{i:02d}", f, s, float(x[i, j])) for i in range(30) for j, (f, s) in enumerate(keys)
            if not (i == 7 and j == 4)]
    x[7, 4] = 0.0
    scaled = spark.createDataFrame(rows, "act_symbol string, feature string, statistic string, scaled double")
    vectors = pr.profile_vectors(scaled, keys)
    model = cl.pca_fit(vectors, 3)
    points = {r.act_symbol: (r.PC1, r.PC2, r.PC3) for r in cl.pca_project(vectors, model, 3).collect()}
    load = cl.pca_loadings(spark, model, keys, 3).collect()
    assert len(load) == 15
    w = np.zeros((5, 3))
    for r in load:
        w[keys.index((r.feature, r.statistic)), r.component - 1] = r.loading
    assert np.allclose(w.T @ w, np.eye(3), atol=1e-9)
    for j in range(3):
        assert w[np.argmax(np.abs(w[:, j])), j] > 0
    centred = x - x.mean(0)
    got = np.array([points[f"S{i:02d}"] for i in range(30)])
    assert np.allclose(centred @ w, got, atol=1e-9)
    # The axes are the leading eigenvectors of the sample covariance.
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False))
    top = vecs[:, np.argsort(vals)[::-1][:3]]
    assert np.allclose(np.abs(top), np.abs(w), atol=1e-6)
