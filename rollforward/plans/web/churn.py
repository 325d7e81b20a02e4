"""Predict next-week user churn from activity history."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, explode, lit, log1p, when

from rollforward.operators.models import area_under_roc, fit_probability
from rollforward.plans.scorecards import Scorecard
from rollforward.plans.web.events import active_days
from rollforward.sources.scratch import materialize

WEEK = timedelta(days=7)


def build_churn_examples(events: DataFrame, cutoffs: list[date]) -> DataFrame:
    """Build activity features as of each cutoff for every user seen by that date.

    The ``churned`` label is true if the user has no activity in the following week.
    """
    days_before_cutoff = datediff("cutoff", "day")
    return (
        active_days(events, "user_id", last=max(cutoffs) + WEEK)
        .withColumn("cutoff", explode(lit(cutoffs)))
        .groupBy("user_id", "cutoff")
        .agg(
            F.min(when(days_before_cutoff >= 0, days_before_cutoff)).alias("idle_days"),
            count_if(days_before_cutoff.between(0, 6)).alias("days_in_week"),
            count_if(days_before_cutoff.between(0, 27)).alias("days_in_four_weeks"),
            (count_if(days_before_cutoff.between(-WEEK.days, -1)) == 0).alias(
                "churned"
            ),
        )
        .filter(col("idle_days").isNotNull())
    )


def predict_churn(events: DataFrame, cutoff: date) -> tuple[DataFrame, Scorecard]:
    """Return each user's ``churn_probability`` as of ``cutoff``, and a ROC AUC scorecard for the following week.

    The model is trained as of one week earlier, the latest date whose labels are known by the cutoff.
    """
    examples = materialize(build_churn_examples(events, [cutoff - WEEK, cutoff]))
    churned = col("churned")
    features = [
        log1p(name) for name in ("idle_days", "days_in_week", "days_in_four_weeks")
    ]
    probability = fit_probability(
        examples.filter(col("cutoff") < cutoff), features, churned
    )

    holdout = examples.filter(col("cutoff") == cutoff)
    model_auc, baseline_auc = (
        area_under_roc(holdout, score, churned)
        for score in (probability, col("idle_days"))
    )
    predictions = holdout.select(
        "user_id", "idle_days", churned, probability.alias("churn_probability")
    )
    return predictions, Scorecard(
        "user_churn", "area under the ROC curve", model_auc, "idle days", baseline_auc
    )
