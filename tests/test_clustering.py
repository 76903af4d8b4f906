import random

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector

from larder.operators import clustering
from larder.operators.clustering import centres_frame, evaluate_silhouette


def _points(spark, pts, labels=None):
    rows = [(i, [float(v) for v in p], None if labels is None else int(labels[i])) for i, p in enumerate(pts)]
    return spark.createDataFrame(rows, "code bigint, scaled_features array<double>, label int")


def _brute_silhouette(pts, labels):
    pts = np.asarray(pts, dtype=float)
    labels = np.asarray(labels)
    d = ((pts[:, None, :] - pts[None, :, :]) ** 2).sum(-1)
    s = []
    for i in range(len(pts)):
        own = labels == labels[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels) if c != labels[i])
        s.append(0.0 if a == b == 0 else (b - a) / max(a, b))
    return np.array(s)


def test_silhouette_small_cases(spark):
    df = _points(spark, [[0], [1], [10], [11]], [0, 0, 1, 1])
    got = clustering.silhouette_score(df, "scaled_features", "label", 1).first().silhouette
    assert got == pytest.approx(0.9899502512437189, abs=1e-12)
    df = _points(spark, [[0], [1], [10]], [0, 0, 1])
    got = clustering.silhouette_score(df, "scaled_features", "label", 1).first().silhouette
    assert got == pytest.approx(0.6592181069958848, abs=1e-12)
    with pytest.raises(ValueError):
        clustering.silhouette_score(_points(spark, [[0], [1]], [0, 0]), "scaled_features", "label", 1)


def test_silhouette_matches_brute_force_and_spark_ml(spark):
    rng = np.random.default_rng(11)
    pts = np.concatenate([rng.normal(c, 1.0, size=(60, 3)) for c in (0, 4, 9)])
    pts = np.concatenate([pts, pts[:5]])
    labels = np.array([0] * 60 + [1] * 60 + [2] * 60 + [0] * 5)
    df = _points(spark, pts, labels)
    expect = _brute_silhouette(pts, labels)
    got = clustering.silhouette_score(df, "scaled_features", "label", 3).first().silhouette
    assert got == pytest.approx(expect.mean(), rel=1e-9)
    per = {r.cluster: (r.size, r.mean_silhouette) for r in clustering.silhouette_by_cluster(df, "scaled_features", "label", 3).collect()}
    for c in (0, 1, 2):
        assert per[c][0] == (labels == c).sum()
        assert per[c][1] == pytest.approx(expect[labels == c].mean(), rel=1e-9)
    ml = df.select(array_to_vector("scaled_features").alias("scaled_features"), df.label.cast("double").alias("prediction"))
    assert evaluate_silhouette(ml) == pytest.approx(got, rel=1e-9)


def test_nearest_centre_and_cost_match_numpy_with_ties(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(4, 2)).tolist()
    centres.append(list(centres[1]))
    pts = rng.normal(size=(200, 2)).tolist() + [list(centres[1]), [0.0, 0.0]]
    df = _points(spark, pts)
    got = {r.code: r.prediction for r in clustering.assign_nearest_centre(df, centres).collect()}
    c = np.array(centres)
    d = ((np.array(pts)[:, None, :] - c[None, :, :]) ** 2).sum(-1)
    assert got == {i: int(np.argmin(row)) for i, row in enumerate(d)}
    assert got[len(pts) - 2] == 1
    cost = clustering.kmeans_cost(df, centres).first()
    assert cost.points == len(pts) and cost.cost == pytest.approx(d.min(axis=1).sum(), rel=1e-12)
    _, sizes, _ = clustering.lloyd_kmeans(df, centres, max_iter=0)
    assert sizes == [list(got.values()).count(k) for k in range(len(centres))]


def _numpy_lloyd(pts, centres, max_iter=20, tol=1e-4):
    pts, centres = np.asarray(pts), np.asarray(centres, dtype=float)
    for _ in range(max_iter):
        lab = ((pts[:, None, :] - centres[None]) ** 2).sum(-1).argmin(1)
        new = centres.copy()
        for k in range(len(centres)):
            if (lab == k).any():
                new[k] = pts[lab == k].mean(0)
        shift = np.sqrt(((new - centres) ** 2).sum(1)).max()
        centres = new
        if shift <= tol:
            break
    lab = ((pts[:, None, :] - centres[None]) ** 2).sum(-1).argmin(1)
    return centres, np.bincount(lab, minlength=len(centres))


def test_lloyd_kmeans_matches_numpy_including_empty_centre(spark):
    rng = np.random.default_rng(2)
    pts = np.concatenate([rng.normal(c, 0.5, size=(80, 2)) for c in (0, 5, 10)])
    init = [pts[0].tolist(), pts[100].tolist(), pts[200].tolist(), [100.0, 100.0]]
    centres, sizes, iters = clustering.lloyd_kmeans(_points(spark, pts), init)
    exp_centres, exp_sizes = _numpy_lloyd(pts, init)
    assert np.allclose(centres, exp_centres, atol=1e-9)
    assert sizes == exp_sizes.tolist() and sizes[3] == 0 and sum(sizes) == len(pts)
    assert 1 <= iters <= 20
    frame = centres_frame(spark, centres, sizes).orderBy("centre_id").collect()
    assert [r.size for r in frame] == sizes


def test_pipeline_labels_rows_with_nearest_fitted_centre(spark, scratch):
    rng = np.random.default_rng(9)
    pts = np.concatenate([rng.normal(c, 0.3, size=(40, 2)) for c in (0, 6, 12)])
    rows = [(i, float(x), float(y)) for i, (x, y) in enumerate(pts)]
    df = spark.createDataFrame(rows, "code bigint, a double, b double")
    model = clustering.fit_clustering(df, ["a", "b"], k=3, max_iter=20, seed=42)
    out = model.transform(df)
    labels = {r.code: r.prediction for r in out.collect()}
    assert set(labels.values()) == {0, 1, 2}
    groups = {}
    for i, lab in labels.items():
        groups.setdefault(i // 40, set()).add(lab)
    assert all(len(v) == 1 for v in groups.values())
    path = f"{scratch}/model"
    clustering.save_model(model, path)
    clustering.save_model(model, path)
    again = clustering.load_model(path).transform(df)
    assert {r.code: r.prediction for r in again.collect()} == labels


def test_fewer_distinct_points_than_k_give_fewer_labels(spark):
    rows = [(i, float(i % 3), 0.0) for i in range(30)]
    df = spark.createDataFrame(rows, "code bigint, a double, b double")
    model = clustering.fit_clustering(df, ["a", "b"], k=10)
    assert model.transform(df).select("prediction").distinct().count() == 3


def test_cluster_profile_means_raw_features(spark):
    df = spark.createDataFrame([(0, 1.0), (0, 3.0), (1, 10.0)], "prediction bigint, x double")
    got = {r.prediction: (r.rows, r.mean_features) for r in clustering.cluster_profile(df, "prediction", ["x"]).collect()}
    assert got == {0: (2, [2.0]), 1: (1, [10.0])}


def test_fit_recovers_planted_groups(spark, data_dir):
    """Ten tight, distant groups (group = key % 10) built from the customer
    table; the fitted centres are the group means."""
    from pyspark.sql import functions as F

    customers = spark.read.parquet(f"{data_dir}/sf0.01/customer.parquet")
    planted = customers.select(
        F.col("c_custkey").alias("code"),
        ((F.col("c_custkey") % 10) * 1000 + F.col("c_acctbal") / 10000).alias("x"),
        (((F.col("c_custkey") * 3) % 10) * 1000 + F.col("c_nationkey") / 25).alias("y"),
        (F.col("c_custkey") % 10).alias("group"),
    )
    model = clustering.fit_clustering(planted, ["x", "y"], k=10, max_iter=20, seed=42)
    labelled = model.transform(planted).select("group", "prediction").distinct().collect()
    assert len(labelled) == 10
    assert len({r.group for r in labelled}) == 10 and len({r.prediction for r in labelled}) == 10
    from pyspark.ml.functions import vector_to_array

    scaled = model.transform(planted).select("prediction", vector_to_array("scaled_features").alias("v"))
    means = {
        r.prediction: (r.mx, r.my)
        for r in scaled.groupBy("prediction").agg(F.avg(F.col("v")[0]).alias("mx"), F.avg(F.col("v")[1]).alias("my")).collect()
    }
    centres = model.stages[-1].clusterCenters()
    for label, (mx, my) in means.items():
        assert centres[label][0] == pytest.approx(mx, rel=1e-9) and centres[label][1] == pytest.approx(my, rel=1e-9)


def test_silhouette_of_clusters_of_one_point_is_zero(spark):
    for seed in range(4):
        point = [random.Random(seed + j / 100).uniform(0, 50) for j in range(12)]
        df = spark.createDataFrame([(point, k % 3 == 0) for k in range(10 + seed)], "x array<double>, label boolean")
        assert {r.s for r in clustering.silhouette_points(df, "x", "label", 12).collect()} == {0.0}


def test_clusters_do_not_depend_on_how_rows_are_split(spark):
    """Overlapping groups, so that another start gives other clusters."""
    rng = np.random.default_rng(4)
    rows = [(i, *map(float, p)) for i, p in enumerate(rng.gamma(1.0, 3.0, size=(3000, 4)))]
    rows += [(i, *rows[7][1:]) for i in range(3000, 4500)]
    df = spark.createDataFrame(rows, "code bigint, a double, b double, c double, d double")
    found = []
    for n, order in ((1, "code"), (3, "a"), (10, "d")):
        split = df.repartitionByRange(n, order)
        labels = clustering.fit_clustering(split, ["a", "b", "c", "d"], k=8).transform(split).select("code", "prediction")
        found.append(dict(labels.collect()))
    assert found[0] == found[1] == found[2]


def test_silhouette_of_thousands_of_clusters(spark):
    rng = np.random.default_rng(12)
    pts, labels = rng.normal(size=(6000, 3)) * 50, np.arange(6000) % 5000
    got = {r.code: r.s for r in clustering.silhouette_points(_points(spark, pts, labels), "scaled_features", "label", 3, keep=["code"]).collect()}
    assert len(got) == 6000 and all(got[i] == 0 for i in range(1000, 5000))
    means = np.stack([pts[labels == c].mean(0) for c in range(5000)])
    for i in (0, 17, 5500):
        own = labels[i]
        pair = pts[labels == own]
        spread = np.array([((pts[labels == c] - means[c]) ** 2).sum(1).mean() for c in range(5000)])
        b = np.delete(((means - pts[i]) ** 2).sum(1) + spread, own).min()
        a = ((pair[0] - pair[1]) ** 2).sum()
        assert got[i] == pytest.approx((b - a) / max(a, b), rel=1e-9)


def test_categories_of_clusters(spark):
    labelled = spark.createDataFrame([(1, 0), (1, 0), (1, 1), (2, 0), (3, 1), (4, 1)], "code bigint, prediction bigint")
    categories = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (2, "a"), (4, "b"), (9, "c")], "code bigint, category string")
    got = {(r.prediction, r.category): (r.product_rows, r.cluster_share, r.lift) for r in clustering.cluster_categories(labelled, categories).collect()}
    assert got == {
        (0, "a"): (3, 1.0, pytest.approx(1.0 / (4 / 6))), (0, "b"): (2, 2 / 3, pytest.approx(2 / 3 / (4 / 6))),
        (1, "a"): (1, 1 / 3, pytest.approx(1 / 3 / (4 / 6))), (1, "b"): (2, 2 / 3, pytest.approx(2 / 3 / (4 / 6))),
        (1, None): (1, 1 / 3, pytest.approx(1 / 3 / (1 / 6))),
    }


def test_attributes_of_clusters(spark):
    rows = [(0, 5.0, 1.0, 0.5, 4.0), (0, 7.0, 3.0, 1.0, 1.0), (2, 1.0, 0.0, 0.0, 3.0)]
    df = spark.createDataFrame(rows, "prediction bigint, nutriscore_score double, additives_n double, completeness double, nova_group double")
    assert sorted(map(tuple, clustering.cluster_attributes(df).collect())) == [(0, 2, 6.0, 2.0, 0.75, 0.5, 0.0, 0.0, 0.5), (2, 1, 1.0, 0.0, 0.0, 0.0, 0.0, 1.0, 0.0)]
