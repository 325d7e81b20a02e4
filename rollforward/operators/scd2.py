"""Type 2 slowly changing dimensions (SCD2).

A version is a maximal run of a key's periods with the same tracked values, using null-safe equality. Its start
and end are both inclusive. A version is open if it ends at the history's as-of period.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from rollforward.operators.changes import join_old_and_new


@dataclass(frozen=True)
class Dimension:
    """Column names for an SCD2 dimension: business keys, tracked attributes, snapshot period and validity range."""

    keys: Sequence[str]
    tracked: Sequence[str]
    period: str
    start: str
    end: str


def scd2_backfill(
    snapshots_df: DataFrame, dimension: Dimension, as_of: int | date
) -> DataFrame:
    """Build the full SCD2 history through ``as_of`` from one snapshot row per key and period.

    Only rows that start a version are kept. Each version ends at the last snapshot before the next version starts,
    or at the key's final snapshot.
    """
    keys = dimension.keys
    period_col = dimension.period
    window = Window.partitionBy(*keys).orderBy(period_col)
    state = struct(*dimension.tracked)
    version_starts_df = (
        snapshots_df.filter(col(period_col) <= as_of)
        .select(
            *keys,
            *dimension.tracked,
            period_col,
            lag(state).over(window).alias("_state_before"),
            lag(period_col).over(window).alias("_period_before"),
            F.max(period_col)
            .over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            )
            .alias("_final_period"),
        )
        .filter(~state.eqNullSafe(col("_state_before")))
    )
    return version_starts_df.select(
        *keys,
        *dimension.tracked,
        col(period_col).alias(dimension.start),
        coalesce(lead("_period_before").over(window), "_final_period").alias(
            dimension.end
        ),
    ).withColumn(period_col, lit(as_of))


def scd2_step(
    history_df: DataFrame,
    snapshot_df: DataFrame,
    dimension: Dimension,
    period: int | date,
) -> DataFrame:
    """Merge the snapshot for ``period`` into the SCD2 history as of the previous period.

    Only open versions are shuffled. ``outcome`` records each version's change type: ``historical``,
    ``extended``, ``closed``, ``changed`` (supersedes a version closed by this merge) or ``new``.
    """
    keys = dimension.keys
    start_col = dimension.start
    end_col = dimension.end
    as_of = lit(period)
    state = struct(*dimension.tracked).alias("state")
    old, new = col("old"), col("new")

    def build_version(
        values: Column, start: Column, end: Column, outcome: str
    ) -> Column:
        return struct(
            values.alias("state"),
            start.alias(start_col),
            end.alias(end_col),
            lit(outcome).alias("outcome"),
        )

    closed_version = build_version(old["state"], old[start_col], old[end_col], "closed")
    versions = (
        when(old.isNull(), array(build_version(new["state"], as_of, as_of, "new")))
        .when(new.isNull(), array(closed_version))
        .when(
            old["state"] == new["state"],
            array(build_version(old["state"], old[start_col], as_of, "extended")),
        )
        .otherwise(
            array(closed_version, build_version(new["state"], as_of, as_of, "changed"))
        )
    )
    history_df = history_df.select(*keys, state, start_col, end_col)
    is_open = col(end_col) == as_of - 1
    merged_df = join_old_and_new(
        history_df.filter(is_open), snapshot_df.select(*keys, state), keys
    ).select(*keys, inline(versions))
    return merged_df.unionByName(
        history_df.filter(~is_open).withColumn("outcome", lit("historical"))
    ).select(
        *keys, "state.*", start_col, end_col, as_of.alias(dimension.period), "outcome"
    )


def history_as_of(
    history_df: DataFrame, dimension: Dimension, period: int | date
) -> DataFrame:
    """Return the history as of ``period``, dropping later versions and capping version ends at ``period``."""
    as_of_exprs = {
        dimension.end: least(dimension.end, lit(period)),
        dimension.period: lit(period),
    }
    return history_df.filter(col(dimension.start) <= period).withColumns(as_of_exprs)


def point_in_time_join(
    facts_df: DataFrame, history_df: DataFrame, dimension: Dimension, as_of: Column
) -> DataFrame:
    """Left join each fact to the dimension version valid in its ``as_of`` period.

    Versions are exploded to one row per period, which allows an equi-join and spreads hot keys across periods.
    """
    valid_period = explode(sequence(dimension.start, dimension.end)).alias("_valid_in")
    versions_df = history_df.select(
        *dimension.keys,
        valid_period,
        *dimension.tracked,
        dimension.start,
        dimension.end,
    )
    return (
        facts_df.withColumn("_valid_in", as_of)
        .join(versions_df, [*dimension.keys, "_valid_in"], "left")
        .drop("_valid_in")
    )
