"""Segment users by clustering their latent factor vectors."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.vectors import dot, build_vector
from starcast.operators.factors import FactorModel


def cluster_users(
    model: FactorModel, k: int = 8, max_iter: int = 30, seed: int = 42
) -> DataFrame:
    """Return each user's k-means ``cluster_no``, the ``cluster_size``, and the ``distance`` to the centroid."""
    points = model.users.select(
        "user_id", "features", array_to_vector(F.col("features")).alias("point")
    )
    if points.isEmpty():
        assigned = points.withColumn("cluster_no", F.lit(0))
    else:
        k_means = KMeans(
            k=k,
            maxIter=max_iter,
            seed=seed,
            featuresCol="point",
            predictionCol="cluster_no",
        )
        assigned = k_means.fit(points).transform(points)
    # At most k rows, so this is safe to broadcast.
    clusters = assigned.groupBy("cluster_no").agg(
        F.expr("count(*) AS cluster_size"),
        build_vector("avg(features[{i}])", model.rank).alias("mean"),
    )
    return (
        assigned.join(F.broadcast(clusters), "cluster_no")
        .withColumn("offset", build_vector("features[{i}] - mean[{i}]", model.rank))
        .select(
            "user_id",
            "cluster_no",
            "cluster_size",
            F.sqrt(dot("offset", "offset", model.rank)).alias("distance"),
        )
    )
