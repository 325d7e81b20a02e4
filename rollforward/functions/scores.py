"""Bucket numeric scores into labeled bands."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when


def classify_score(
    score: Column, thresholds: Mapping[str, float], default: str
) -> Column:
    """Return the label of the highest threshold the score exceeds, or ``default`` if it exceeds none or is null."""
    sorted_labels = sorted(thresholds, key=thresholds.get, reverse=True)
    return coalesce(
        *[when(score > thresholds[label], label) for label in sorted_labels],
        lit(default),
    )
