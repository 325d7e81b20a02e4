"""Ratings adjusted for opponent strength.

Every node satisfies ``rating = (margin + sum of opponent ratings) / (meetings + 1)``.
This sparse, symmetric, positive definite system is solved with a distributed preconditioned conjugate gradient
method. Each iteration materializes one table and uses an ``Observation`` on that write to collect the aggregates
needed for the next iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from rollforward.operators.joins import skew_join
from rollforward.sources.scratch import materialize

# Each rating's error is at most the maximum absolute residual, so this tolerance also bounds the error.
TOLERANCE = 1e-10

_NODE_KEY = ["system", "node"]


def compute_adjusted_ratings(results_df: DataFrame) -> DataFrame:
    """Return ``meetings``, total ``margin`` and ``rating`` per ``system`` and ``node``. Ratings sum to 0 per system.

    ``results_df`` must contain each match twice, once from each side, in the integer columns ``system``, ``node``,
    ``opponent`` and ``margin``.
    """
    edges_df = materialize(
        results_df.groupBy(*_NODE_KEY, "opponent").agg(
            count("*").alias("meetings"), F.sum("margin").alias("margin")
        )
    )
    diagonal = col("meetings") + 1
    residual = col("residual")
    direction = col("direction")
    matvec = col("image")
    state_df = (
        edges_df.groupBy(*_NODE_KEY)
        .agg(F.sum("meetings").alias("meetings"), F.sum("margin").alias("margin"))
        .withColumns({"rating": lit(0.0), "residual": col("margin").cast("double")})
        .withColumn("direction", residual / diagonal)
    )
    if edges_df.isEmpty():
        return state_df.select(*_NODE_KEY, "meetings", "margin", "rating")
    metrics = {
        "worst": F.max(F.abs(residual)),
        "energy": F.sum(residual * residual / diagonal),
        "curvature": F.sum(direction * matvec),
        "overlap": F.sum(residual * matvec / diagonal),
        "spread": F.sum(matvec * matvec / diagonal),
    }
    metric_exprs = [expr.alias(name) for name, expr in metrics.items()]
    state_aggs = [
        F.sum(name).alias(name)
        for name in (*state_df.drop(*_NODE_KEY).columns, "image")
    ]
    while True:
        opponents_df = state_df.select(
            "system", col("node").alias("opponent"), "direction"
        )
        joined_df = skew_join(edges_df, opponents_df, ["system", "opponent"])
        off_diag_df = joined_df.selectExpr(*_NODE_KEY, "-meetings * direction AS image")
        terms_df = state_df.withColumn("image", diagonal * direction).unionByName(
            off_diag_df, allowMissingColumns=True
        )
        observation = Observation()
        state_df = materialize(
            terms_df.groupBy(*_NODE_KEY)
            .agg(*state_aggs)
            .observe(observation, *metric_exprs)
        )
        max_residual, rho, curvature, cross_term, quadratic_term = map(
            observation.get.get, metrics
        )
        if max_residual <= TOLERANCE:
            return state_df.select(*_NODE_KEY, "meetings", "margin", "rating")
        step_size = rho / curvature
        next_rho = (
            rho - 2 * step_size * cross_term + step_size * step_size * quadratic_term
        )
        state_df = state_df.withColumns(
            {
                "rating": col("rating") + step_size * direction,
                "residual": residual - step_size * matvec,
            }
        ).withColumn("direction", residual / diagonal + next_rho / rho * direction)
