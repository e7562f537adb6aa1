"""Plane points: k-means clustering, nearest-neighbour classification and class profiles.

A point is one ``point_id`` (copies are identical) with exactly two finite
coordinates; other rows are left out of every job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import density, kmeans, knn
from ..session import materialise, work_dir
from ..sources.tables import read_table

INF = float("inf")


def valid_points(points: DataFrame) -> DataFrame:
    """(point_id, x, y, label), one row per point_id with two finite coordinates."""
    finite = F.forall("coords", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(INF)))
    ok = points.filter(F.col("coords").isNotNull() & (F.size("coords") == 2) & finite)
    return (ok.select("point_id", F.col("coords")[0].alias("x"), F.col("coords")[1].alias("y"), "label")
            .dropDuplicates(["point_id"]))


def _points(spark: SparkSession, base_dir: str) -> DataFrame:
    return valid_points(read_table(spark, base_dir, "cluster_points"))


def run_kmeans(points: DataFrame, k: int = 8, rounds: int = 10) -> kmeans.KMeansResult:
    """k-means seeded with the k points of smallest point_id (cluster 0 = smallest)."""
    seeds = points.orderBy("point_id").limit(k).collect()
    initial = [[r["x"], r["y"]] for r in seeds]
    vectors = points.select(F.col("point_id").alias("id"), F.array("x", "y").alias("vec"))
    return kmeans.lloyd(vectors, initial, rounds)


def points_kmeans(spark: SparkSession, base_dir: str, k: int = 8, rounds: int = 10,
                  out_dir: str | None = None) -> DataFrame:
    """Cluster of every point after the last of ``rounds`` rounds, with its distance.

    The final centres with their sizes and the within-cluster sum of squares of
    every round are written under ``out_dir``.
    """
    result = run_kmeans(_points(spark, base_dir), k, rounds)
    target = out_dir or work_dir(spark, "points_kmeans")
    spark.createDataFrame([(i, c[0], c[1], result.sizes[i]) for i, c in enumerate(result.centres)],
                          "cluster INT, x DOUBLE, y DOUBLE, size BIGINT").coalesce(1) \
        .write.mode("overwrite").parquet(f"{target}/centres")
    spark.createDataFrame([(i + 1, v) for i, v in enumerate(result.sse)], "round INT, sse DOUBLE").coalesce(1) \
        .write.mode("overwrite").parquet(f"{target}/sse_per_round")
    return result.assignments.select(F.col("id").alias("point_id"), F.col("cluster").cast("int"),
                                     F.sqrt("dist2").alias("distance"))


def points_kmeans_centres(spark: SparkSession, base_dir: str, k: int = 8, rounds: int = 10) -> DataFrame:
    """Final centres, sizes and squared-error of the k-means run."""
    result = run_kmeans(_points(spark, base_dir), k, rounds)
    rows = [(i, float(c[0]), float(c[1]), int(result.sizes[i]), float(result.last_sse_per_cluster[i]))
            for i, c in enumerate(result.centres)]
    return spark.createDataFrame(rows, "cluster INT, x DOUBLE, y DOUBLE, size BIGINT, sse DOUBLE")


def classify(train: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(point_id, label, votes) for every query point by majority of its k nearest training points."""
    near = knn.nearest(train.select(F.col("point_id").alias("tid"), "x", "y", "label"),
                       queries.select(F.col("point_id").alias("qid"), "x", "y"), k)
    return knn.majority_label(near).select(F.col("qid").alias("point_id"), "label", "votes")


def points_knn_classify(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Label every unlabelled point by the majority of its k nearest labelled points."""
    pts = _points(spark, base_dir)
    return classify(pts.filter(F.col("label").isNotNull()), pts.filter(F.col("label").isNull()), k)


def points_knn_holdout_accuracy(spark: SparkSession, base_dir: str, k: int = 5, holdout_mod: int = 10) -> DataFrame:
    """Accuracy of k-nearest-neighbour labels on labelled points with point_id % holdout_mod == 0."""
    labelled = _points(spark, base_dir).filter(F.col("label").isNotNull())
    test = labelled.filter(F.col("point_id") % holdout_mod == 0)
    train = labelled.filter(F.col("point_id") % holdout_mod != 0)
    predicted = classify(train, test, k).withColumnRenamed("label", "predicted")
    checked = test.select("point_id", "label").join(predicted, "point_id", "left")
    return checked.agg(F.count(F.lit(1)).alias("tested"),
                       F.sum((F.col("predicted") == F.col("label")).cast("long")).alias("correct")) \
        .select("tested", F.coalesce("correct", F.lit(0).cast("long")).alias("correct"),
                (F.coalesce("correct", F.lit(0)) / F.col("tested")).alias("accuracy"))


def points_class_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Points, centroid and root-mean-square distance to the centroid per labelled class."""
    pts = _points(spark, base_dir).filter(F.col("label").isNotNull())
    return pts.groupBy("label").agg(
        F.count(F.lit(1)).alias("points"), F.avg("x").alias("mean_x"), F.avg("y").alias("mean_y"),
        F.sqrt(F.var_pop("x") + F.var_pop("y")).alias("rms"))


def points_density_clusters(spark: SparkSession, base_dir: str, scale: float = 180.0, fewest: int = 20) -> DataFrame:
    """Density clusters of the points; the radius ``scale`` / sqrt(number of points) keeps their shape as points are added."""
    points = materialise(_points(spark, base_dir).select("point_id", "x", "y"))
    return density.density_clusters(points, scale / max(points.count(), 1) ** 0.5, fewest)


# Reference SQL (DuckDB) for the per-class point profile.
CLASS_PROFILE_SQL = r"""
WITH p AS (SELECT point_id, any_value(coords) AS coords, any_value(label) AS label FROM cluster_points
           GROUP BY point_id),
v AS (SELECT label, coords[1] AS x, coords[2] AS y FROM p
      WHERE label IS NOT NULL AND coords IS NOT NULL AND len(coords) = 2
        AND coords[1] IS NOT NULL AND coords[2] IS NOT NULL AND isfinite(coords[1]) AND isfinite(coords[2]))
SELECT label, count(*) AS points, avg(x) AS mean_x, avg(y) AS mean_y, sqrt(var_pop(x) + var_pop(y)) AS rms
FROM v GROUP BY label
"""
