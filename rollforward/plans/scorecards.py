"""Holdout evaluation scores for each model, stored alongside those of the baseline it must beat."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql.functions import lit

from rollforward.sources.tables import Table
from rollforward.sources.warehouse import Warehouse

MODEL_SCORES = Table(
    "model_scores",
    "model string, metric string, score double, baseline string, baseline_score double",
    key=["model"],
    partition_by="model",
)

log = logging.getLogger(__name__)


class Scorecard(NamedTuple):
    model: str
    metric: str
    score: float | None
    baseline: str
    baseline_score: float | None


def record_scorecard(warehouse: Warehouse, scorecard: Scorecard) -> None:
    """Log a model's scores and overwrite its partition in ``model_scores``."""
    log.info("%s: %s %s; %s scores %s", *scorecard)
    scores = warehouse.spark.range(1, numPartitions=1).withColumns(
        {k: lit(v) for k, v in scorecard._asdict().items()}
    )
    warehouse.replace_partitions(MODEL_SCORES, scores, [scorecard.model])
