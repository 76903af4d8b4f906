"""k-means and silhouette on feature arrays.

Centres and per-cluster statistics are small (k rows of d numbers).  Assigning
points and measuring cost are code-generated projections with the centres as
literals; iterations and silhouettes compare whole blocks of rows with them in
NumPy.  No pairwise distances are formed: the mean squared distance from x to the
points of a cluster is that to the cluster's mean plus the cluster's own scatter.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions.arrays import matrix_of, squared_distances
from larder.operators.features import feature_pipeline
from larder.schema import KMEANS_K, KMEANS_MAX_ITER, KMEANS_SEED, KMEANS_TOL


def spread_for_iterations(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """``df`` over a set number of partitions, by default the session's
    ``spark.sql.shuffle.partitions``.

    Iterative fits pass over the same cached rows many times and are CPU-bound;
    a small file read as a few splits would keep most cores idle.
    """
    return df.repartition(partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def distinct_points(df: DataFrame, features: list[str]) -> DataFrame:
    """Each distinct feature row once, with ``copies``, its number of rows.

    Rows are dealt and sorted by their content, so partitions hold the same points in
    the same order however the input is split.  A point that holds much of the table
    is one row.
    """
    columns = [F.col(f"`{c}`") for c in features]
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counted = df.groupBy(*columns).agg(F.count(F.lit(1)).cast("double").alias("copies"))
    return counted.repartition(partitions, *columns).sortWithinPartitions(*columns)


def _elements(features_col: str, dims: int) -> list[Column]:
    return [F.col(f"`{features_col}`")[j] for j in range(dims)]


def _unpacked(df: DataFrame, features_col: str, dims: int, keep: list[str]) -> tuple[DataFrame, list[Column]]:
    """``keep`` columns plus the array's elements as columns ``_x0 ...``.

    Distance and silhouette formulas use every element many times.  Reading
    them from columns of their own keeps the optimizer from inlining the
    expression that built the array at each use, which would grow the
    generated code past the JVM's method size limit.
    """
    unpacked = df.select(
        *[F.col(f"`{k}`") for k in keep],
        *[x.alias(f"_x{j}") for j, x in enumerate(_elements(features_col, dims))],
    )
    return unpacked, [F.col(f"_x{j}") for j in range(dims)]


def squared_distance(xs: list[Column], centre: list[float]) -> Column:
    """Squared Euclidean distance from the point ``xs`` to a fixed centre."""
    terms = [(x - F.lit(float(c))) * (x - F.lit(float(c))) for x, c in zip(xs, centre)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def _distance_columns(xs: list[Column], centres: list[list[float]]) -> list[Column]:
    return [squared_distance(xs, c).alias(f"_d{i}") for i, c in enumerate(centres)]


def nearest_centre_from_distances(k: int) -> tuple[Column, Column]:
    """Nearest index (lowest on ties) and distance from columns ``_d0 ...``."""
    dists = [F.col(f"_d{i}") for i in range(k)]
    if k == 1:
        return F.lit(0), dists[0]
    best = F.least(*dists)
    return F.coalesce(*[F.when(d == best, F.lit(i)) for i, d in enumerate(dists)]), best


def assign_nearest_centre(
    df: DataFrame,
    centres: list[list[float]],
    features_col: str = "scaled_features",
    keep: list[str] = ("code",),
    out: str = "prediction",
) -> DataFrame:
    """``keep`` columns plus ``out`` (bigint), the nearest centre's index."""
    points, xs = _unpacked(df, features_col, len(centres[0]), list(keep))
    dists = points.select(*[F.col(f"`{k}`") for k in keep], *_distance_columns(xs, centres))
    index, _ = nearest_centre_from_distances(len(centres))
    return dists.select(*[F.col(f"`{k}`") for k in keep], index.cast("bigint").alias(out))


def kmeans_cost(df: DataFrame, centres: list[list[float]], features_col: str = "scaled_features") -> DataFrame:
    """One row: ``cost``, the summed squared distance to the nearest centre,
    and ``points``, the number of rows."""
    points, xs = _unpacked(df, features_col, len(centres[0]), [])
    dists = points.select(*_distance_columns(xs, centres))
    _, best = nearest_centre_from_distances(len(centres))
    return dists.agg(F.sum(best).alias("cost"), F.count(F.lit(1)).alias("points"))


def _sums_by_nearest_centre(points: DataFrame, centres: list[list[float]]) -> list:
    """Per centre: ``c``, the number of points nearest to it and ``sums``, their sum."""
    table = np.array(centres, float)
    k, dims = table.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(k, np.int64), np.zeros((k, dims))
        for batch in batches:
            x = matrix_of(batch.column("x"))
            nearest = squared_distances(x, table).argmin(1)
            counts += np.bincount(nearest, minlength=k)
            for j in range(dims if len(x) else 0):
                sums[:, j] += np.bincount(nearest, x[:, j], k)
        yield pa.RecordBatch.from_arrays([pa.array(range(k), pa.int32()), pa.array(counts), pa.array(list(sums))], ["c", "n", "sums"])

    partial = points.mapInArrow(add_up, "c int, n long, sums array<double>")
    return partial.groupBy("c").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[j]) for j in range(dims)]).alias("sums")).collect()


def lloyd_kmeans(
    df: DataFrame,
    init_centres: list[list[float]],
    features_col: str = "scaled_features",
    max_iter: int = KMEANS_MAX_ITER,
    tol: float = KMEANS_TOL,
) -> tuple[list[list[float]], list[int], int]:
    """k-means from fixed starting centres (Lloyd's iterations).

    Each iteration assigns every point to its nearest centre (exact ties to
    the lowest index) and moves each centre to the mean of its points in one
    aggregation, with partial sums combined per task; only k rows of means
    reach the driver.  A centre without points stays put.  Stops after the
    iteration in which no centre moved more than ``tol`` (Euclidean), or
    after ``max_iter`` iterations.  Returns the final centres, the number of
    points nearest to each, and the number of iterations run.  The points
    are persisted for the iterations.
    """
    points = spread_for_iterations(df.select(F.col(f"`{features_col}`").alias("x")))
    points = points.persist(StorageLevel.MEMORY_AND_DISK)
    centres = [list(map(float, c)) for c in init_centres]
    iterations = 0
    try:
        for _ in range(max_iter):
            iterations += 1
            moved = list(centres)
            for row in _sums_by_nearest_centre(points, centres):
                if row["n"]:
                    moved[row["c"]] = [s / row["n"] for s in row["sums"]]
            shift = max(math.dist(a, b) for a, b in zip(centres, moved))
            centres = moved
            if shift <= tol:
                break
        counts = {row["c"]: row["n"] for row in _sums_by_nearest_centre(points, centres)}
    finally:
        points.unpersist()
    return centres, [int(counts.get(i, 0)) for i in range(len(centres))], iterations


def _cluster_stats(points: DataFrame, xs: list[Column]) -> list:
    norm = xs[0] * xs[0]
    for x in xs[1:]:
        norm = norm + x * x
    return (
        points.groupBy(F.col("label"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(norm).alias("norm_sum"),
            *[F.sum(x).alias(f"s{j}") for j, x in enumerate(xs)],
            *[F.min(x).alias(f"lo{j}") for j, x in enumerate(xs)],
            *[F.max(x).alias(f"hi{j}") for j, x in enumerate(xs)],
        )
        .collect()
    )


def silhouette_points(df: DataFrame, features_col: str, label_col: str, dims: int, keep: list[str] = ()) -> DataFrame:
    """Per point: ``keep`` columns, ``label`` and its silhouette ``s``.

    Squared Euclidean distances.  ``a`` is the mean distance to the other
    points of the point's cluster, ``b`` the smallest mean distance to
    another cluster; ``s = (b - a) / max(a, b)``, 0 for a point alone in its
    cluster or when a = b = 0.  One aggregation gathers per-cluster counts,
    sums, squared-norm sums and ranges, one small row per cluster, which every
    task holds as a matrix.  A cluster of one repeated point has no scatter, free of
    rounding; fewer than two clusters fail.
    """
    labelled = df.withColumn("label", F.col(f"`{label_col}`"))
    points, xs = _unpacked(labelled, features_col, dims, ["label"])
    stats = _cluster_stats(points, xs)
    if len(stats) < 2:
        raise ValueError(f"silhouette needs at least two clusters, found {len(stats)}")
    sizes = np.array([row["n"] for row in stats], float)
    low, high = (np.array([[row[f"{side}{j}"] for j in range(dims)] for row in stats], float) for side in ("lo", "hi"))
    means = np.array([[row[f"s{j}"] for j in range(dims)] for row in stats], float) / sizes[:, None]
    scatter = np.maximum(0.0, np.array([row["norm_sum"] for row in stats]) / sizes - (means * means).sum(1))
    single = (low == high).all(1)
    means[single], scatter[single] = low[single], 0.0

    numbered = df.sparkSession.createDataFrame([(row["label"], i) for i, row in enumerate(stats)], T.StructType([T.StructField("_label", labelled.schema["label"].dataType), T.StructField("_own", T.IntegerType())]))
    carried = [*keep, "label"]
    own = labelled.join(F.broadcast(numbered), F.col("label").eqNullSafe(F.col("_label"))).select(*[F.col(f"`{c}`") for c in carried], "_own", F.col(f"`{features_col}`").alias("_x"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, (1 << 20) // len(stats))
        for batch in batches:
            for part in (batch.slice(k, step) for k in range(0, len(batch), step)):
                label, rows = part.column("_own").to_numpy(), np.arange(len(part))
                distance = squared_distances(matrix_of(part.column("_x")), means) + scatter
                others = np.maximum(sizes[label] - 1, 1)
                a = distance[rows, label] * sizes[label] / others
                distance[rows, label] = np.inf
                b = distance.min(1)
                largest = np.maximum(a, b)
                s = np.where((sizes[label] > 1) & (largest > 0), (b - a) / np.where(largest > 0, largest, 1), 0.0)
                yield pa.RecordBatch.from_arrays([*[part.column(k) for k in range(len(carried))], pa.array(s)], [*carried, "s"])

    schema = T.StructType([*[own.schema[c] for c in carried], T.StructField("s", T.DoubleType())])
    return own.mapInArrow(score, schema)


def silhouette_score(df: DataFrame, features_col: str, label_col: str, dims: int) -> DataFrame:
    """One row: ``silhouette``, the mean silhouette over all points."""
    return silhouette_points(df, features_col, label_col, dims).agg(F.avg("s").alias("silhouette"))


def silhouette_by_cluster(df: DataFrame, features_col: str, label_col: str, dims: int) -> DataFrame:
    """Per cluster: ``cluster`` (bigint), ``size`` and ``mean_silhouette``."""
    points = silhouette_points(df, features_col, label_col, dims)
    return points.groupBy("label").agg(
        F.count(F.lit(1)).alias("size"), F.avg("s").alias("mean_silhouette")
    ).select(F.col("label").cast("bigint").alias("cluster"), "size", "mean_silhouette")


def cluster_profile(df: DataFrame, label_col: str, features: list[str]) -> DataFrame:
    """Per label: its row count and the mean of each raw feature, as an array."""
    return df.groupBy(F.col(f"`{label_col}`").alias(label_col)).agg(
        F.count(F.lit(1)).alias("rows"),
        F.array(*[F.avg(F.col(f"`{c}`")) for c in features]).alias("mean_features"),
    )


def cluster_attributes(df: DataFrame, label_col: str = "prediction") -> DataFrame:
    """Per label: its rows, the means of the grade score, the additives and the
    completeness of its products, and the share of each processing group."""
    means = [F.avg(c).alias(f"mean_{c}") for c in ("nutriscore_score", "additives_n", "completeness")]
    shares = [F.avg((F.col("nova_group") == group).cast("double")).alias(f"nova_{group}_share") for group in (1, 2, 3, 4)]
    return df.groupBy(F.col(f"`{label_col}`").alias("prediction")).agg(F.count(F.lit(1)).alias("rows"), *means, *shares)


def cluster_categories(labelled: DataFrame, categories: DataFrame) -> DataFrame:
    """Which categories fill each cluster, and how over-represented they are there.

    ``labelled`` has code and prediction, one row per product row; ``categories`` has code
    and category, in any number of rows.  Returns, for each label and category that
    occur together: product_rows (product rows of the label in the category),
    cluster_share (of the label's rows) and lift (that share divided by the category's
    share of all rows).  Products without a category count under null.

    Both sides are reduced to counts and distinct pairs before they meet, so neither a
    code nor a category with very many rows gathers in one task.
    """
    products = labelled.groupBy("code", "prediction").agg(F.count(F.lit(1)).alias("rows"))
    together = products.join(categories.select("code", "category").distinct(), "code", "left")
    counts = together.groupBy("prediction", "category").agg(F.sum("rows").alias("product_rows"))
    labels = labelled.groupBy("prediction").agg(F.count(F.lit(1)).alias("_label_rows"))
    everywhere = F.sum("product_rows").over(Window.partitionBy("category"))
    share = F.col("product_rows") / F.col("_label_rows")
    total = labels.agg(F.sum("_label_rows").alias("_all_rows"))
    joined = counts.withColumn("_category_rows", everywhere).join(F.broadcast(labels), "prediction").crossJoin(F.broadcast(total))
    return joined.select("prediction", "category", "product_rows", share.alias("cluster_share"), (share / (F.col("_category_rows") / F.col("_all_rows"))).alias("lift"))


def kmeans_estimator(
    k: int = KMEANS_K, max_iter: int = KMEANS_MAX_ITER, seed: int = KMEANS_SEED, features_col: str = "scaled_features"
) -> KMeans:
    """Euclidean k-means with k-means|| initialisation (Spark ML defaults)."""
    return KMeans(featuresCol=features_col, predictionCol="prediction", k=k, maxIter=max_iter, seed=seed)


def fit_clustering(
    df: DataFrame, features: list[str], k: int = KMEANS_K, max_iter: int = KMEANS_MAX_ITER, seed: int = KMEANS_SEED
) -> PipelineModel:
    """Assemble, scale and cluster raw feature columns; the fitted model scores raw rows.

    Where k-means starts depends on the points and the seed alone, not on how the
    input is cut into files and splits: it is fitted on ``distinct_points``, weighted by
    their copies.
    """
    assembler, scaler = feature_pipeline(features)
    scaling = PipelineModel([assembler, scaler.fit(assembler.transform(df))])
    points = scaling.transform(distinct_points(df, features)).select("scaled_features", "copies")
    return PipelineModel([*scaling.stages, kmeans_estimator(k, max_iter, seed).setWeightCol("copies").fit(points)])


def evaluate_silhouette(predictions: DataFrame, features_col: str = "scaled_features", copies_col: str | None = None) -> float:
    """Mean squared-Euclidean silhouette of ML predictions, each row counted as often
    as ``copies_col`` says."""
    evaluator = ClusteringEvaluator(
        featuresCol=features_col,
        predictionCol="prediction",
        metricName="silhouette",
        distanceMeasure="squaredEuclidean",
    )
    if copies_col:
        evaluator = evaluator.setWeightCol(copies_col)
    return float(evaluator.evaluate(predictions))


def save_model(model: PipelineModel, path: str) -> None:
    """Persist a fitted pipeline, replacing any model already at ``path``."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def centres_frame(spark, centres: list[list[float]], sizes: list[int]) -> DataFrame:
    """``centre_id``, ``centre`` and ``size`` for k fitted centres."""
    schema = T.StructType(
        [
            T.StructField("centre_id", T.IntegerType()),
            T.StructField("centre", T.ArrayType(T.DoubleType())),
            T.StructField("size", T.LongType()),
        ]
    )
    return spark.createDataFrame([(i, c, s) for i, (c, s) in enumerate(zip(centres, sizes))], schema)
