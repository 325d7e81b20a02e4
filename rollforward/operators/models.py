"""Lightweight MLlib model wrappers that handle degenerate inputs such as empty or single-class data."""

from __future__ import annotations

import warnings
from collections.abc import Callable, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    count,
    exp,
    lit,
    sqrt,
    struct,
    when,
)

from rollforward.sources.scratch import cached

MAX_ITERATIONS = 100


def fit_probability(
    train_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a logistic regression to a boolean ``label`` and return the predicted probability as a column expression.

    Duplicate examples are collapsed into weighted rows, so each optimizer iteration reads only distinct examples.
    With fewer than two classes, training is skipped and a smoothed base rate is returned.
    """
    weighted_df = (
        train_df.groupBy(
            array(*features).cast("array<double>").alias("inputs"),
            label.cast("double").alias("label"),
        )
        .agg(count("*").alias("weight"))
        .withColumn("features", array_to_vector(col("inputs")))
    )
    with cached(weighted_df):
        total, positives = weighted_df.agg(
            F.sum("weight"), F.sum(col("weight") * col("label"))
        ).first()
        if not positives or positives == total:
            return lit(((positives or 0) + 1) / ((total or 0) + 2))
        model = LogisticRegression(
            weightCol="weight", regParam=0.01, tol=1e-4, maxIter=MAX_ITERATIONS
        ).fit(weighted_df)
    warn_if_cut_short("the logistic regression", model.summary.totalIterations)
    logit = sum(
        (
            feature * float(weight)
            for feature, weight in zip(features, model.coefficients)
        ),
        model.intercept,
    )
    return 1 / (1 + exp(-logit))


def warn_if_cut_short(model_name: str, iterations: int) -> None:
    """Warn if training stopped at ``MAX_ITERATIONS`` instead of converging."""
    if iterations >= MAX_ITERATIONS:
        warnings.warn(
            f"{model_name} has not converged in {iterations} iterations", stacklevel=3
        )


def area_under_roc(df: DataFrame, score: Column, label: Column) -> float:
    """Compute ROC AUC: the probability that a positive row scores above a negative one, counting ties as half."""
    counts_df = df.groupBy(
        score.cast("double").alias("rawPrediction"), label.cast("double").alias("label")
    ).count()
    return BinaryClassificationEvaluator(weightCol="count", numBins=0).evaluate(
        counts_df
    )


def cluster_points(
    df: DataFrame, features_col: str, k: int, seed: int = 0
) -> DataFrame:
    """Run k-means on an array column and add ``cluster_id``, the cluster ``mean`` and the ``distance`` to that mean.

    Identical points share a cluster, and all ``k`` clusters are used if there are at least ``k`` distinct points.
    The input is read several times, so it should be materialized or cached.
    """
    vector = col(features_col)
    if df.isEmpty():
        return df.withColumns(
            {"cluster_id": lit(0), "mean": vector, "distance": lit(0.0)}
        )
    features_df = df.select(array_to_vector(vector).alias("features"))
    model = KMeans(k=k, seed=seed, maxIter=MAX_ITERATIONS, tol=1e-3).fit(features_df)
    warn_if_cut_short("k-means", model.summary.numIter)
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    while True:
        assigned_df, clusters = _assign(df, vector, centroids)
        outlier = max(cluster.outlier for cluster in clusters)
        if len(clusters) == k or outlier.away == 0:
            break
        # MLlib may leave a cluster empty. Reseed it with the point furthest from its assigned centroid.
        centroids = [
            *(centroids[cluster.cluster_id] for cluster in clusters),
            outlier.point,
        ]

    def map_cluster_mean(expr_fn: Callable[[list[float]], Column]) -> Column:
        return coalesce(
            *[
                when(col("cluster_id") == row.cluster_id, expr_fn(row.mean))
                for row in clusters
            ]
        )

    distance = map_cluster_mean(lambda mean: sqrt(_squared_distance(vector, mean)))
    return assigned_df.withColumns(
        {"mean": map_cluster_mean(lit), "distance": distance}
    )


def _assign(
    df: DataFrame, vector: Column, centroids: Sequence[Sequence[float]]
) -> tuple[DataFrame, list[Row]]:
    """Return the points with their nearest centroid's ``cluster_id``, and each cluster's mean and furthest point."""
    candidates = [
        struct(
            _squared_distance(vector, centroid).alias("away"),
            lit(cluster_id).alias("number"),
        )
        for cluster_id, centroid in enumerate(centroids)
    ]
    nearest = array_min(array(*candidates))
    assigned_df = df.withColumn("cluster_id", nearest["number"])
    summary_df = assigned_df.groupBy("cluster_id").agg(
        array(*[avg(vector[dim]) for dim in range(len(centroids[0]))]).alias("mean"),
        F.max(struct(nearest["away"].alias("away"), vector.alias("point"))).alias(
            "outlier"
        ),
    )
    return assigned_df, summary_df.collect()


def _squared_distance(point: Column, centroid: Sequence[float]) -> Column:
    return sum(
        ((point[dim] - value) ** 2 for dim, value in enumerate(centroid)), lit(0.0)
    )
