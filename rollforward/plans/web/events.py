"""Date parsing, filtering, deduplication and daily aggregation of raw web events."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    substring,
    when,
)

from rollforward.functions.evaluation import evaluate_once
from rollforward.functions.times import leading_date
from rollforward.operators.dedupe import merge_duplicates
from rollforward.operators.joins import skew_join

# Deduplication key: rows that match on these columns are the same hit, regardless of device.
HIT_KEY = ["url", "referrer", "user_id", "host", "event_time"]


def filter_events(
    events: DataFrame,
    *required_cols: str,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Filter events to an inclusive date range and drop rows with a null in any of ``required_cols``.

    ``event_time`` strings sort in date order, so the range predicate can be pushed down to the file scan.
    """
    for col_name in required_cols:
        events = events.filter(col(col_name).isNotNull())
    if first:
        events = events.filter(col("event_time") >= first.isoformat())
    if last:
        events = events.filter(
            col("event_time") < (last + timedelta(days=1)).isoformat()
        )
    return events


def with_day(events: DataFrame) -> DataFrame:
    """Parse the date prefix of ``event_time`` into ``day``, dropping rows without a valid date."""
    return events.withColumn(
        "day", evaluate_once(leading_date(col("event_time")))
    ).filter(col("day").isNotNull())


def active_days(
    events: DataFrame, *keys: str, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Return the distinct active days per key, skipping keys with nulls. Dates are parsed after deduplication."""
    distinct_days = (
        filter_events(events, *keys, first=first, last=last)
        .select(*keys, _date_text())
        .distinct()
    )
    return with_day(distinct_days).drop("event_time")


def host_days(
    events: DataFrame, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Count deduplicated ``hits`` and distinct signed-in ``visitors`` per host and day."""
    hits = (
        filter_events(events, "host", first=first, last=last)
        .select(*HIT_KEY)
        .distinct()
    )
    daily_counts = hits.groupBy("host", _date_text()).agg(
        count("*").alias("hits"), count_distinct("user_id").alias("visitors")
    )
    return with_day(daily_counts).drop("event_time")


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate events, including malformed ones, keeping the minimum device ID and the row count as ``copies``."""
    return merge_duplicates(events, HIT_KEY)


def compute_daily_quality_metrics(events: DataFrame, devices: DataFrame) -> DataFrame:
    """Count raw, duplicate, anonymous and unknown-device rows per host and day, including null hosts and days.

    Events are pre-aggregated before the device join, so the wide raw rows are shuffled only for deduplication.
    """
    device_counts = events.groupBy("host", _date_text(), "device_id").agg(
        count("*").alias("rows"), count_if(col("user_id").isNull()).alias("anonymous")
    )
    known_devices = (
        devices.select("device_id").distinct().withColumn("known", lit(True))
    )
    hits = (
        events.select(*HIT_KEY)
        .distinct()
        .select("host", _date_text(), lit(1).alias("hits"))
    )
    return (
        skew_join(device_counts, known_devices, ["device_id"], "left")
        .unionByName(hits, allowMissingColumns=True)
        .groupBy("host", leading_date(col("event_time")).alias("activity_date"))
        .agg(
            F.sum("rows").alias("raw_rows"),
            (F.sum("rows") - F.sum("hits")).alias("duplicate_rows"),
            F.sum("anonymous").alias("anonymous_rows"),
            F.sum(when(col("known"), 0).otherwise(col("rows"))).alias(
                "unknown_device_rows"
            ),
        )
    )


def _date_text() -> Column:
    return substring("event_time", 1, 10).alias("event_time")
