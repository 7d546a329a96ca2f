"""Cluster curves by shape with Spark ML k-means."""

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, broadcast, col, lit, sqrt, zip_with

from tallyframe.parallel import run_concurrently
from tallyframe.workspace import materialize

# Shapes are normalized to sum to 1. A run has converged once its centroids move less than this.
_CONVERGENCE_TOLERANCE = 0.003
_SHAPES_PER_TASK = 50_000


def cluster_shapes(
    df: DataFrame, keys: Sequence[str], clusters: int, restarts: int = 8
) -> DataFrame:
    """Cluster rows by their `shape` array, adding `cluster` and the Euclidean `distance` to its centroid.

    `keys` must uniquely identify a row. The lowest-cost model of `restarts` seeded runs is used.
    """
    shapes = materialize(df)
    n_partitions = math.ceil(shapes.count() / _SHAPES_PER_TASK)
    if not n_partitions:
        return shapes.withColumns({"cluster": lit(0), "distance": lit(0.0)})
    features = shapes.withColumn("features", array_to_vector(col("shape")))
    # Seeded initialization depends on partitioning and row order, so make both deterministic.
    training_df = (
        features.repartition(n_partitions, *keys)
        .sortWithinPartitions(*keys)
        .select("features")
        .persist()
    )
    estimators = [
        KMeans(
            k=clusters, seed=seed, tol=_CONVERGENCE_TOLERANCE, predictionCol="cluster"
        )
        for seed in range(restarts)
    ]
    try:
        models = run_concurrently(
            df.sparkSession, lambda estimator: estimator.fit(training_df), estimators
        )
    finally:
        training_df.unpersist()
    # Models with the same clusters under different labels differ in cost only by rounding error, so take the first.
    min_cost = min(model.summary.trainingCost for model in models)
    assigned = next(
        model for model in models if math.isclose(model.summary.trainingCost, min_cost)
    ).transform(features)
    centroids = assigned.groupBy("cluster").agg(
        vector_to_array(Summarizer.mean(col("features"))).alias("mean")
    )
    squared_diffs = zip_with(
        "shape", "mean", lambda share, mean: (share - mean) * (share - mean)
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    # Safe to broadcast: there is one centroid per cluster regardless of input size.
    return assigned.join(broadcast(centroids), "cluster").select(
        *df.columns, "cluster", distance.alias("distance")
    )
