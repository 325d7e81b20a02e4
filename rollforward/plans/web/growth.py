"""Monthly close: growth and retention metrics per host, finalized after the late-arrival cutoff.

A hit is on time if its earliest arrival is before 00:00 UTC on the 4th of the following month.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    last_day,
    lit,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from rollforward.functions.times import utc_date
from rollforward.plans.web.events import HIT_KEY, filter_events, with_day
from rollforward.plans.web.hosts import month_end
from rollforward.sources.ledger import (
    MissingSnapshotError,
    get_finished_periods,
    mark_finished,
)
from rollforward.sources.tables import Table
from rollforward.sources.warehouse import Warehouse

# A month closes at 00:00 UTC on this day of the following month.
CLOSING_DAY = 4

# Anonymous hits are stored with a null user_id.
MONTH_USERS = Table(
    "host_month_users",
    "host string, user_id bigint, hits bigint, month_start date",
    partition_by="month_start",
)
MONTHLY_GROWTH = Table(
    "host_monthly_growth",
    "host string, month_start date, hits bigint, active_users bigint, retained_users bigint, user_growth double",
    key=["host", "month_start"],
    partition_by="month_start",
)


def close_month(
    warehouse: Warehouse, web_event_arrivals: DataFrame, month: date
) -> None:
    """Compute and write a month's metrics from its on-time hits. No-op if the month is already closed.

    Months must be closed in order. The first month has no baseline, so its retention and growth are null.
    """
    month = month.replace(day=1)
    previous_month = (month - timedelta(days=1)).replace(day=1)
    cutoff = datetime.combine(
        month_end(month) + timedelta(days=CLOSING_DAY), time.min, UTC
    )
    closed_months = _get_closed_months(warehouse)
    if month in closed_months:
        return
    if closed_months and previous_month not in closed_months:
        raise MissingSnapshotError(
            f"{MONTHLY_GROWTH.name} ends with {max(closed_months):%Y-%m}; months are closed in order"
        )
    if datetime.now(UTC) < cutoff:
        raise ValueError(
            f"hits of {month:%Y-%m} may still arrive until {cutoff:%Y-%m-%d}"
        )

    on_time_events = web_event_arrivals.filter(col("arrived_at") < cutoff)
    hits = with_day(
        filter_events(on_time_events, "host", first=month, last=month_end(month))
        .select(*HIT_KEY)
        .distinct()
    )
    user_hits = hits.groupBy("host", "user_id").agg(count("*").alias("hits"))
    warehouse.replace_partitions(
        MONTH_USERS, user_hits.withColumn("month_start", lit(month)), [month]
    )

    is_current_month = col("month_start") == month
    is_signed_in = col("user_id").isNotNull()
    is_active = is_signed_in & col("hits").isNotNull()
    was_active = is_signed_in & col("seen_before")
    metrics = (
        warehouse.read(
            MONTH_USERS, [month, previous_month] if closed_months else [month]
        )
        .groupBy("host", "user_id")
        .agg(
            F.sum(when(is_current_month, col("hits"))).alias("hits"),
            bool_or(~is_current_month).alias("seen_before"),
        )
        .groupBy("host")
        .agg(
            lit(month).alias("month_start"),
            F.sum("hits").alias("hits"),
            count_if(is_active).alias("active_users"),
            when(lit(bool(closed_months)), count_if(is_active & was_active)).alias(
                "retained_users"
            ),
            _growth_rate(count_if(is_active), count_if(was_active)).alias(
                "user_growth"
            ),
        )
    )
    warehouse.replace_partitions(
        MONTHLY_GROWTH, metrics.filter(col("hits").isNotNull()), [month]
    )
    mark_finished(warehouse, MONTHLY_GROWTH.name, month)


def closed_figures(warehouse: Warehouse, web_event_arrivals: DataFrame) -> DataFrame:
    """Return the stored metrics and ``late_hits`` for each closed month. Hosts with only late hits are zero-filled."""
    closed_months = _get_closed_months(warehouse)
    metrics = warehouse.read(MONTHLY_GROWTH)
    if not closed_months:
        return metrics.limit(0).withColumn("late_hits", lit(0).cast("bigint"))
    events = filter_events(
        web_event_arrivals,
        "host",
        first=min(closed_months),
        last=month_end(max(closed_months)),
    )
    late_hit_counts = (
        with_day(events.groupBy(*HIT_KEY).agg(F.min("arrived_at").alias("arrived_at")))
        .filter(utc_date(col("arrived_at")) >= last_day("day") + CLOSING_DAY)
        .groupBy("host", trunc("day", "month").alias("month_start"))
        .agg(count("*").alias("late_hits"))
    )
    join_keys = list(MONTHLY_GROWTH.key)
    previous_users = metrics.select(
        "host", add_months("month_start", 1), "active_users"
    ).toDF(*join_keys, "users_before")
    return (
        metrics.filter(col("month_start").isin(closed_months))
        .join(late_hit_counts, join_keys, "full")
        .join(previous_users, join_keys, "left")
        .select(
            *join_keys,
            *[
                zeroifnull(col_name).alias(col_name)
                for col_name in ("hits", "active_users")
            ],
            when(
                col("month_start") > min(closed_months), zeroifnull("retained_users")
            ).alias("retained_users"),
            coalesce("user_growth", _growth_rate(lit(0), col("users_before"))).alias(
                "user_growth"
            ),
            zeroifnull("late_hits").alias("late_hits"),
        )
    )


def _get_closed_months(warehouse: Warehouse) -> list[date]:
    return sorted(
        map(date.fromisoformat, get_finished_periods(warehouse, MONTHLY_GROWTH.name))
    )


def _growth_rate(current_users: Column, previous_users: Column) -> Column:
    return try_divide(current_users - previous_users, previous_users)
