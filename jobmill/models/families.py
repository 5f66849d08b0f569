"""Cluster similar jobs with k-means on their text embeddings."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmill.functions.identifiers import hash_vector
from jobmill.models.learners import SEED, TrainingSet, require_converged
from jobmill.operators.relational import aggregate, lookup_join, with_columns

_MAX_ITERATIONS = 1000


def with_clusters(
    jobs: DataFrame, point: str = "embedding", num_clusters: int = 16
) -> DataFrame:
    """Add each job's `cluster_no` and its `sq_distance` to the cluster centroid. All jobs are weighted equally."""
    training = TrainingSet(jobs, point)
    assignments = (
        _cluster_with_kmeans(training.points, num_clusters)
        if training.size > num_clusters
        else _assign_singleton_clusters(training.points)
    )
    return lookup_join(
        with_columns(jobs, key=hash_vector(point)), assignments, ["key"]
    ).drop("key")


def _cluster_with_kmeans(points: DataFrame, num_clusters: int) -> DataFrame:
    kmeans = KMeans(
        k=num_clusters,
        weightCol="weight",
        predictionCol="cluster_no",
        maxIter=_MAX_ITERATIONS,
        seed=SEED,
    )
    model = kmeans.fit(points)
    require_converged("K-means", model.summary.numIter, _MAX_ITERATIONS)
    assignments = model.transform(points)

    # Recompute the centroids, because the model's centers predate the final assignment step.
    mean = vector_to_array(Summarizer.mean(F.col("features"), F.col("weight")))
    centroids = assignments.groupBy("cluster_no").agg(mean.alias("mean"))
    joined = assignments.join(F.broadcast(centroids), "cluster_no")
    joined = joined.withColumn("point", vector_to_array(F.col("features")))
    distance_expr = "aggregate(zip_with(point, mean, (a, b) -> a - b), 0D, (total, gap) -> total + gap * gap)"
    return joined.selectExpr("key", "cluster_no", f"{distance_expr} AS sq_distance")


def _assign_singleton_clusters(points: DataFrame) -> DataFrame:
    """Assign each point to its own cluster. MLlib fails when there are no more points than clusters."""
    keys = aggregate(points, [], keys="sort_array(collect_list(key))")
    return keys.selectExpr("posexplode(keys) AS (cluster_no, key)", "0D AS sq_distance")
