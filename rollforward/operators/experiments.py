"""A/B test analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
)


def compare_to_control(
    df: DataFrame, variant_col: str, metric_col: str, control: str
) -> DataFrame:
    """Compute ``subjects``, ``mean``, sample ``variance``, ``lift`` and Welch's ``t_statistic`` for each variant.

    ``lift`` and ``t_statistic`` are relative to ``control``. Both are null for the control group and when undefined.
    """
    stats_df = df.groupBy(variant_col).agg(
        count(metric_col).alias("subjects"),
        avg(metric_col).alias("mean"),
        var_samp(metric_col).alias("variance"),
    )
    is_control = col(variant_col) == control
    squared_error = try_divide("variance", "subjects")
    baseline = stats_df.agg(
        F.max(when(is_control, struct("mean", squared_error.alias("squared_error"))))
    ).scalar()
    mean_diff = col("mean") - col("baseline.mean")
    t_statistic = try_divide(
        mean_diff, sqrt(squared_error + col("baseline.squared_error"))
    )
    return (
        stats_df.withColumn("baseline", when(~is_control, baseline))
        .withColumns(
            {
                "lift": try_divide("mean", "baseline.mean") - 1,
                "t_statistic": t_statistic,
            }
        )
        .drop("baseline")
    )
