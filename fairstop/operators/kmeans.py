"""k-means clustering with multiple initializations, built on Spark MLlib."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fairstop.session import run_concurrently
from fairstop.sources.scratch import materialize, materialize_with_metrics

_UNLIMITED = 2**31 - 1
_ROUNDING_TOLERANCE = 1e-9


def with_kmeans_cluster(
    df: DataFrame, features_col: str, k: int, n_init: int = 8
) -> DataFrame:
    """Add `cluster_id`, from 0 to `k` - 1, by clustering the array column `features_col`.

    Identical arrays are aggregated into weighted points first, so they share a cluster. The `n_init` fits run
    concurrently to convergence. The model with the fewest empty clusters is used, with ties broken by lowest cost.
    """
    df = materialize(df)
    points, metrics = materialize_with_metrics(
        df.groupBy(features_col).count(), distinct=F.count("*")
    )
    if metrics["distinct"] <= k:
        assignments = points.select(
            features_col,
            (F.row_number().over(Window.orderBy(features_col)) - 1).alias("cluster_id"),
        )
        return df.join(F.broadcast(assignments), features_col).select(
            *df.columns, "cluster_id"
        )
    if k == 1:
        return df.withColumn("cluster_id", F.lit(0))

    vector = array_to_vector(F.col(features_col))

    def fit(seed: int):
        estimator = KMeans(
            featuresCol="_vector",
            weightCol="count",
            predictionCol="cluster_id",
            k=k,
            seed=seed,
        )
        model = (
            estimator.setMaxIter(_UNLIMITED)
            .setTol(_ROUNDING_TOLERANCE)
            .fit(points.withColumn("_vector", vector))
        )
        return (
            model.summary.clusterSizes.count(0) + k - len(model.clusterCenters()),
            model.summary.trainingCost,
            model,
        )

    runs = run_concurrently(
        df.sparkSession, *(partial(fit, seed) for seed in range(n_init))
    )
    *_, best_model = min(runs, key=lambda run: run[:2])
    return best_model.transform(df.withColumn("_vector", vector)).drop("_vector")
