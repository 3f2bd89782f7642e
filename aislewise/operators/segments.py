"""User segmentation by k-means clustering of factor vectors."""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.functions.vectors import euclidean_distance
from aislewise.runtime.scratch import materialize


@dataclass(frozen=True)
class Segments:
    """Clustering result: ``members (user_id, segment, distance)`` and ``centres (segment, centre, n_users)``."""

    members: DataFrame
    centres: DataFrame


def segment_users(
    users: DataFrame, n_segments: int, n_iterations: int = 20, seed: int = 42
) -> Segments:
    """Cluster ``(user_id, features)`` rows. Each centroid is the exact mean of its segment's final members."""
    size_row = users.select(F.size("features")).first()
    points = users.select(
        "user_id", "features", array_to_vector("features").alias("point")
    )
    if size_row is None:
        assignments, n_features = points.withColumn("segment", F.lit(0)), 1
    else:
        kmeans = KMeans(
            featuresCol="point",
            predictionCol="segment",
            k=n_segments,
            maxIter=n_iterations,
            seed=seed,
        )
        assignments, n_features = kmeans.fit(points).transform(points), size_row[0]
    assignments = materialize(assignments.drop("point"))
    mean = F.array(*(F.avg(F.col("features")[i]) for i in range(n_features)))
    centroids = materialize(
        assignments.groupBy("segment").agg(
            mean.alias("centre"), F.count("*").alias("n_users")
        )
    )
    members = assignments.join(centroids, "segment").select(
        "user_id", "segment", euclidean_distance("features", "centre").alias("distance")
    )
    return Segments(members, centroids)
