"""Sketch-based audience estimates: weekly and monthly visitors, audience overlap and frequent pages."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    inline,
    left,
    length,
    lit,
    split,
    struct,
    substr,
    trunc,
)

from rollforward.operators.sketches import (
    distinct_sketch,
    estimate_distinct,
    estimate_frequent_values,
    estimate_top_group_overlap,
)
from rollforward.plans.web.events import filter_events, with_day
from rollforward.sources.tables import Table
from rollforward.sources.warehouse import Warehouse

VISITOR_SKETCHES = Table(
    "host_visitor_sketches",
    "host string, day date, visitors binary",
    key=["host", "day"],
    partition_by="day",
)


def load_visitor_sketches(
    warehouse: Warehouse,
    web_events: DataFrame,
    first: date | None = None,
    last: date | None = None,
) -> None:
    """Write a mergeable visitor sketch per host and day for a date range, defaulting to the entire log."""
    visits = with_day(
        filter_events(web_events, "host", "user_id", first=first, last=last)
    )
    sketches = visits.groupBy("host", "day").agg(
        distinct_sketch("user_id").alias("visitors")
    )
    warehouse.replace_partitions(
        VISITOR_SKETCHES, sketches, warehouse.partitions(VISITOR_SKETCHES, first, last)
    )


def visitors_per_period(sketches: DataFrame) -> DataFrame:
    """Estimate each host's distinct visitors per week (starting Monday) and per month."""
    periods = [
        struct(lit(grain).alias("grain"), trunc("day", grain).alias("period_start"))
        for grain in ("week", "month")
    ]
    return (
        sketches.select("host", "visitors", inline(array(*periods)))
        .groupBy("host", "grain", "period_start")
        .agg(estimate_distinct("visitors").alias("visitors"))
    )


def find_frequent_pages(
    events: DataFrame, min_share: float, max_error: float
) -> DataFrame:
    """Return pages whose estimated share of all raw events with a host and URL is at least ``min_share``."""
    page_views = events.filter("host IS NOT NULL AND url IS NOT NULL")
    # The sketch takes a single string key. Prefix it with the host length so distinct (host, url) pairs cannot collide.
    frequent_pages = estimate_frequent_values(
        page_views,
        concat(length("host"), lit(":"), "host", "url"),
        min_share,
        max_error,
    )
    key_parts = split("value", ":", 2)
    host_length = key_parts[0].cast("int")
    host_and_url = key_parts[1]
    return frequent_pages.select(
        left(host_and_url, host_length).alias("host"),
        substr(host_and_url, host_length + 1).alias("url"),
        "estimated_rows",
    )


def estimate_audience_overlap(events: DataFrame, num_hosts: int) -> DataFrame:
    """Estimate the user intersection and union sizes for each pair of the top ``num_hosts`` hosts."""
    visits = events.filter("host IS NOT NULL AND user_id IS NOT NULL")
    return estimate_top_group_overlap(
        visits, "host", "user_id", num_hosts, ["host_a", "host_b"]
    ).select(
        "host_a",
        "host_b",
        col("shared").cast("bigint").alias("shared_users"),
        col("combined").cast("bigint").alias("combined_users"),
    )
