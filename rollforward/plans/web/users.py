"""Reports on signed-in users: growth, retention, streaks, funnels, experiments and shared-device groups."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    struct,
    when,
)

from rollforward.operators.engagement import (
    cohort_retention,
    funnel,
    growth_accounting,
    rolling_distinct_count,
)
from rollforward.operators.experiments import compare_to_control
from rollforward.operators.graphs import connected_components
from rollforward.operators.joins import skew_join
from rollforward.operators.periods import find_active_runs
from rollforward.plans.web.events import active_days, filter_events, with_day
from rollforward.sources.scratch import materialize

ACTIVE_WINDOWS = {"users_1d": 1, "users_7d": 7, "users_32d": 32}
SIGNUP_STEPS = {"pricing": "/pricing", "signup": "/signup", "checkout": "/checkout"}


def compute_growth_accounting(
    events: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count new, retained, resurrected, churned and stale users per day."""
    state_counts = growth_accounting(
        active_days(events, "user_id", last=end_date), "user_id", start_date, end_date
    )
    return state_counts.toDF(
        "activity_date", *(f"{state}_users" for state in state_counts.columns[1:])
    )


def compute_weekly_retention(events: DataFrame) -> DataFrame:
    """Compute the week-by-week retention rate of each weekly cohort."""
    cohorts = cohort_retention(active_days(events, "user_id"), "user_id")
    return cohorts.withColumnRenamed("active_members", "active_users")


def count_rolling_active_users(
    events: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return exact 1-day, 7-day and 32-day active user counts per host for each date in the range."""
    lookback_start = start_date - timedelta(days=max(ACTIVE_WINDOWS.values()) - 1)
    daily_activity = active_days(
        events, "host", "user_id", first=lookback_start, last=end_date
    )
    counts = rolling_distinct_count(
        daily_activity, ["host"], "user_id", ACTIVE_WINDOWS, start_date, end_date
    )
    return counts.withColumnRenamed("day", "activity_date")


def compute_activity_streaks(events: DataFrame, as_of: date) -> DataFrame:
    """Compute each user's longest streak of consecutive active days (earliest on ties) and current streak."""
    run_length = col("run_length")
    return (
        find_active_runs(active_days(events, "user_id", last=as_of), ["user_id"], "day")
        .groupBy("user_id")
        .agg(
            F.sum(run_length).cast("int").alias("active_days"),
            F.max(run_length).alias("longest_streak"),
            min_by("run_start", struct(-run_length, "run_start")).alias(
                "longest_start"
            ),
            F.max(when(col("run_end") == as_of, run_length).otherwise(0)).alias(
                "current_streak"
            ),
        )
    )


def compute_page_funnel(events: DataFrame, steps: Mapping[str, str]) -> DataFrame:
    """Count users per host who visit each funnel page in order, and compute the overall conversion rate."""
    visits = with_day(filter_events(events, "host", "user_id"))
    progress = funnel(
        visits,
        ["host", "user_id"],
        "event_time",
        [col("url") == url for url in steps.values()],
    )
    step_counts = {
        f"{name}_users": count_if(col("steps_reached") > index)
        for index, name in enumerate(steps)
    }
    entered_count, *_, converted_count = step_counts.values()
    return progress.groupBy("host").agg(
        *[expr.alias(name) for name, expr in step_counts.items()],
        (converted_count / entered_count).alias("conversion"),
    )


def experiment_readout(
    web_events: DataFrame, assignments: DataFrame, control: str
) -> DataFrame:
    """Compare mean active days per active user in each experiment cell against the control cell.

    ``assignments`` maps each ``user_id`` to one ``cell``.
    """
    active_day_counts = (
        active_days(web_events, "user_id")
        .groupBy("user_id")
        .agg(count("*").alias("days"))
    )
    cell_stats = compare_to_control(
        active_day_counts.join(assignments, "user_id"), "cell", "days", control
    )
    return cell_stats.withColumnsRenamed(
        {"subjects": "user_count", "mean": "mean_days", "variance": "variance_days"}
    )


def group_users_by_shared_devices(events: DataFrame) -> DataFrame:
    """Group users into connected components by shared devices, using the minimum user ID as the group ID.

    Each device's owner is its user with the lowest ID. The owner is linked to the device's other users, and the
    device is counted only under its owner.
    """
    logins = materialize(
        events.filter(col("user_id").isNotNull())
        .select("user_id", "device_id")
        .distinct()
    )
    owners = (
        logins.filter(col("device_id").isNotNull())
        .groupBy("device_id")
        .agg(F.min("user_id").alias("owner"))
    )
    components = connected_components(
        skew_join(logins, owners, ["device_id"]).select("user_id", "owner")
    )

    device_counts = (
        logins.select(col("user_id").alias("node"), lit(0).alias("devices"))
        .union(owners.select("owner", lit(1)))
        .groupBy("node")
        .agg(F.sum("devices").alias("devices"))
    )
    members = materialize(
        device_counts.join(components, "node", "left").withColumn(
            "component", coalesce("component", "node")
        )
    )
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"),
        count("*").alias("group_users"),
        F.sum("devices").alias("group_devices"),
    )
    return skew_join(members, groups, ["component"]).select(
        col("node").alias("user_id"), "group_id", "group_users", "group_devices"
    )
