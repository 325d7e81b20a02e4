"""Engagement metrics. ``activity_df`` has one row per member and active ``day``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    element_at,
    explode,
    expr,
    greatest,
    lag,
    least,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    struct,
    trunc,
    try_element_at,
    when,
)

from rollforward.operators.joins import skew_join, union_all
from rollforward.operators.periods import with_idle_until


def growth_accounting(
    activity_df: DataFrame, member_col: str, start_date: date, end_date: date
) -> DataFrame:
    """Count new, retained, resurrected, churned and stale members for each ``day`` in the range.

    Churned and stale counts are derived from the other three, so no rows are generated for inactive members.
    """
    previous_active_day = lag("day").over(Window.partitionBy(member_col).orderBy("day"))
    daily_counts_df = (
        activity_df.filter(col("day") <= end_date)
        .select(
            col("day").alias("active_day"),
            datediff("day", previous_active_day).alias("days_away"),
        )
        .groupBy("active_day")
        .agg(
            count("*").alias("active"),
            count_if(col("days_away").isNull()).alias("new"),
            count_if(col("days_away") == 1).alias("retained"),
        )
    )
    report_days = explode(
        sequence(greatest("active_day", lit(start_date)), lit(end_date))
    )
    calendar_df = activity_df.sparkSession.range(1).select(
        lit(start_date).alias("active_day")
    )

    def sum_counts(count_col: str, days_ago: int | None = None) -> Column:
        condition = (
            lit(True) if days_ago is None else datediff("day", "active_day") == days_ago
        )
        return coalesce(F.sum(when(condition, col(count_col))), lit(0))

    churned = sum_counts("active", 1) - sum_counts("retained", 0)
    return (
        daily_counts_df.unionByName(calendar_df, allowMissingColumns=True)
        .withColumn("day", report_days)
        .groupBy("day")
        .agg(
            sum_counts("new", 0).alias("new"),
            sum_counts("retained", 0).alias("retained"),
            (
                sum_counts("active", 0)
                - sum_counts("new", 0)
                - sum_counts("retained", 0)
            ).alias("resurrected"),
            churned.alias("churned"),
            (sum_counts("new") - sum_counts("active", 0) - churned).alias("stale"),
        )
    )


def cohort_retention(activity_df: DataFrame, member_col: str) -> DataFrame:
    """Compute each weekly cohort's size, active members and retention rate by week, through the latest active week.

    Weeks start on Monday.
    """
    weekly_counts_df = (
        activity_df.select(member_col, trunc("day", "week").alias("week"))
        .repartition(member_col)
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy(member_col)))
        .groupBy("cohort_week", "week")
        .count()
    )
    weeks = sequence(
        "cohort_week",
        weekly_counts_df.agg(F.max("week")).scalar(),
        expr("INTERVAL 7 DAYS"),
    )
    cohort_size = element_at("by_week", col("cohort_week"))
    active_members = coalesce(try_element_at("by_week", "week"), lit(0))
    return (
        weekly_counts_df.groupBy("cohort_week")
        .agg(map_from_entries(collect_list(struct("week", "count"))).alias("by_week"))
        .withColumn("weeks", weeks)
        .select("*", posexplode("weeks").alias("weeks_since", "week"))
        .select(
            "cohort_week",
            "weeks_since",
            cohort_size.alias("cohort_size"),
            active_members.alias("active_members"),
            (active_members / cohort_size).alias("retention"),
        )
    )


def rolling_distinct_count(
    activity_df: DataFrame,
    keys: Sequence[str],
    member_col: str,
    windows: Mapping[str, int],
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Compute exact distinct member counts over trailing windows, per key and ``day`` in the range.

    ``windows`` maps output column names to window lengths in days. On each report day, a member is counted only
    under their latest active day, which makes the counts additive. Days with no activity in any window are omitted.
    """
    span_end = least("idle_until", col("day") + (max(windows.values()) - 1))
    spans_df = (
        with_idle_until(activity_df, [*keys, member_col], "day", end_date)
        .groupBy(*keys, col("day").alias("active_day"), span_end.alias("reach"))
        .count()
        .filter(col("reach") >= start_date)
    )
    age = datediff("day", "active_day")
    return (
        spans_df.withColumn(
            "day", explode(sequence(greatest("active_day", lit(start_date)), "reach"))
        )
        .groupBy(*keys, "day")
        .agg(
            *[
                F.sum(when(age < days, col("count")).otherwise(0)).alias(name)
                for name, days in windows.items()
            ]
        )
    )


def funnel(
    events_df: DataFrame, keys: Sequence[str], time_col: str, steps: Sequence[Column]
) -> DataFrame:
    """Compute ``steps_reached`` for each key that enters the funnel. Steps must occur at strictly increasing times.

    Greedily matching the earliest eligible event for each step is optimal. One aggregation finds the earliest
    first step and the latest last step; each intermediate step requires one join.
    """
    if len(steps) < 2:
        raise ValueError("a funnel needs at least two steps")
    first_step, *middle_steps, last_step = steps
    progress_df = (
        events_df.filter(first_step | last_step)
        .groupBy(*keys)
        .agg(
            F.min(when(first_step, col(time_col))).alias("_at"),
            F.max(when(last_step, col(time_col))).alias("_closes"),
        )
        .filter(col("_at").isNotNull())
    )
    step_dfs = []
    for step_number, step in enumerate(middle_steps, start=1):
        step_dfs.append(
            progress_df.select(*keys, lit(step_number).alias("steps_reached"))
        )
        progress_df = (
            skew_join(events_df.filter(step).select(*keys, time_col), progress_df, keys)
            .filter(col(time_col) > col("_at"))
            .groupBy(*keys, "_closes")
            .agg(F.min(time_col).alias("_at"))
        )
    steps_reached = when(col("_closes") > col("_at"), len(steps)).otherwise(
        len(steps) - 1
    )
    step_dfs.append(progress_df.select(*keys, steps_reached.alias("steps_reached")))
    return (
        union_all(step_dfs)
        .groupBy(*keys)
        .agg(F.max("steps_reached").alias("steps_reached"))
    )
