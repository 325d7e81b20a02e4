"""Deduplicate rows by key.

These operators use aggregates rather than windows, so partial aggregation collapses duplicates before the shuffle.
Null keys are treated as equal.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct


def dedupe(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    keep: Callable[[Column], Column] = F.max,
) -> DataFrame:
    """Return the key and ``order_by`` columns of the row that sorts highest for each key. Nulls sort lowest.

    Pass ``keep=F.min`` to keep the lowest row instead. Tied rows are identical in every returned column, so the
    result is deterministic.
    """
    return (
        df.groupBy(*keys)
        .agg(keep(struct(*order_by)).alias("_kept"))
        .select(*keys, "_kept.*")
    )


def merge_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge rows by key, taking each other column's minimum non-null value and counting the rows in ``copies``."""
    min_exprs = [F.min(name).alias(name) for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(*min_exprs, count("*").alias("copies"))
