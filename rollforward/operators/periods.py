"""Build per-key timelines from active periods.

A period is an integer, such as a year, or a date. Inputs have one row per key and active period, so each window
partition is bounded by the number of periods, regardless of how many raw rows the key has.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    when,
)

from rollforward.functions.times import periods_between


class StateLabels(NamedTuple):
    """Labels for a key's state transition, based on its activity in the current and previous periods."""

    new: str
    continued: str
    left: str
    returned: str
    stayed_away: str


def with_idle_until(
    df: DataFrame, keys: Sequence[str], period_col: str, as_of: int | date | None = None
) -> DataFrame:
    """Add ``idle_until``: the period before the key's next active period, or ``as_of`` if there is none.

    Periods after ``as_of`` are filtered out. ``as_of`` defaults to the latest period across all keys.
    """
    if as_of is None:
        end_period = df.agg(F.max(period_col)).scalar()
    else:
        df = df.filter(col(period_col) <= as_of)
        end_period = lit(as_of)
    next_period = lead(period_col).over(Window.partitionBy(*keys).orderBy(period_col))
    return df.withColumn("idle_until", next_period - 1).withColumn(
        "idle_until", coalesce("idle_until", end_period)
    )


def build_period_spine(
    df: DataFrame, keys: Sequence[str], period_col: str, as_of: int | date | None = None
) -> DataFrame:
    """Return one row per key and period, from the key's first active period through ``as_of``.

    Other columns are forward-filled from the latest active period. ``idle_periods`` counts the periods since then,
    and ``is_active`` is true when that count is 0.
    """
    last_active = col("_active_period")
    return (
        with_idle_until(df, keys, period_col, as_of)
        .withColumnRenamed(period_col, "_active_period")
        .withColumn(period_col, explode(sequence(last_active, "idle_until")))
        .withColumns(
            {
                "idle_periods": periods_between(last_active, col(period_col)),
                "is_active": last_active == col(period_col),
            }
        )
        .drop("_active_period", "idle_until")
    )


def find_idle_gaps(
    df: DataFrame, keys: Sequence[str], period_col: str, as_of: int | date | None = None
) -> DataFrame:
    """Return the gaps after each key's first active period: ``gap_start``, ``gap_end``, ``gap_length``, ``is_open``."""
    is_open = (
        lead(period_col).over(Window.partitionBy(*keys).orderBy(period_col)).isNull()
    )
    return (
        with_idle_until(df, keys, period_col, as_of)
        .select(
            *keys,
            (col(period_col) + 1).alias("gap_start"),
            col("idle_until").alias("gap_end"),
            periods_between(col(period_col), col("idle_until")).alias("gap_length"),
            is_open.alias("is_open"),
        )
        .filter(col("gap_length") > 0)
    )


def find_active_runs(df: DataFrame, keys: Sequence[str], period_col: str) -> DataFrame:
    """Return each maximal run of consecutive active periods: ``run_start``, ``run_end`` and ``run_length``."""
    run_id = col(period_col) - row_number().over(
        Window.partitionBy(*keys).orderBy(period_col)
    )
    return (
        df.withColumn("_anchor", run_id)
        .groupBy(*keys, "_anchor")
        .agg(
            F.min(period_col).alias("run_start"),
            F.max(period_col).alias("run_end"),
            count("*").cast("int").alias("run_length"),
        )
        .drop("_anchor")
    )


def with_state_transitions(
    timeline_df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    is_active: Column,
    labels: StateLabels,
) -> DataFrame:
    """Add ``prev_is_active`` from the key's previous row, and the transition label as ``state_change``."""
    prev_is_active = col("prev_is_active")
    state_change = (
        when(prev_is_active.isNull(), labels.new)
        .when(prev_is_active & is_active, labels.continued)
        .when(prev_is_active & ~is_active, labels.left)
        .when(~prev_is_active & is_active, labels.returned)
        .when(~prev_is_active & ~is_active, labels.stayed_away)
        .otherwise("Unknown")
    )
    lagged_is_active = lag(is_active).over(
        Window.partitionBy(*keys).orderBy(period_col)
    )
    return timeline_df.withColumn("prev_is_active", lagged_is_active).withColumn(
        "state_change", state_change
    )
