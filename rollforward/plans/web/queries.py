"""End-to-end web event jobs. Jobs that write tables use a new scratch warehouse."""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, zeroifnull

from rollforward.functions.nested import sorted_map_entries
from rollforward.plans.scorecards import record_scorecard
from rollforward.plans.web import audience, churn, devices, events, growth, hosts, users
from rollforward.plans.web.devices import DEVICE_BITMAPS, USER_DEVICES
from rollforward.plans.web.hosts import HIT_MAP, HOST_MONTHS, HOSTS_CUMULATED
from rollforward.sources.raw import DEVICES, WEB_EVENT_ARRIVALS, WEB_EVENTS, read_raw
from rollforward.sources.scratch import materialize
from rollforward.sources.warehouse import Warehouse

FIRST_DAY = date(2023, 1, 1)
LAST_DAY = date(2023, 1, 31)
ONE_DAY = timedelta(days=1)


def web_events_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw web events."""
    return events.deduplicate_events(read_raw(spark, data_dir, WEB_EVENTS))


def host_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicates, anonymous traffic, unknown devices and unparseable timestamps per host and day."""
    return events.compute_daily_quality_metrics(
        *_read_events_and_devices(spark, data_dir)
    )


def device_datelist_step(
    spark: SparkSession, data_dir: str, day: date = date(2023, 1, 8)
) -> DataFrame:
    """Incrementally load the active dates per user and device on top of the previous day's snapshot."""
    inputs = _read_events_and_devices(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    devices.backfill_datelists(warehouse, *inputs, day - ONE_DAY, day - ONE_DAY)
    devices.load_datelists_day(warehouse, *inputs, day)
    return warehouse.read(USER_DEVICES, [day])


def device_datelist_backfill(
    spark: SparkSession, data_dir: str, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Backfill the daily date list snapshots for a date range in a single pass."""
    warehouse = Warehouse.scratch(spark)
    devices.backfill_datelists(
        warehouse, *_read_events_and_devices(spark, data_dir), first, last
    )
    return warehouse.read(USER_DEVICES)


def device_datelist_bitmap(
    spark: SparkSession, data_dir: str, as_of: date = LAST_DAY
) -> DataFrame:
    """Encode the stored date lists as one 32-day activity bitmap per device."""
    warehouse = Warehouse.scratch(spark)
    devices.backfill_datelists(
        warehouse, *_read_events_and_devices(spark, data_dir), as_of, as_of
    )
    devices.load_bitmaps(warehouse, as_of)
    return warehouse.read(DEVICE_BITMAPS, [as_of]).drop("snapshot_date")


def device_bitmap_step(
    spark: SparkSession, data_dir: str, day: date = LAST_DAY
) -> DataFrame:
    """Incrementally load the device bitmaps by bit-shifting the previous day's values."""
    inputs = _read_events_and_devices(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    devices.backfill_datelists(warehouse, *inputs, day - ONE_DAY, day - ONE_DAY)
    devices.load_bitmaps(warehouse, day - ONE_DAY)
    devices.load_bitmaps_day(warehouse, *inputs, day)
    return warehouse.read(DEVICE_BITMAPS, [day]).drop("snapshot_date")


def browser_engagement_from_bitmaps(
    spark: SparkSession, data_dir: str, as_of: date = LAST_DAY
) -> DataFrame:
    """Count daily, weekly and 32-day active devices per browser from the stored bitmaps."""
    bitmaps = device_datelist_bitmap(spark, data_dir, as_of)
    return devices.compute_browser_engagement(
        bitmaps, read_raw(spark, data_dir, DEVICES)
    )


def hosts_cumulated_step(
    spark: SparkSession, data_dir: str, day: date = date(2023, 1, 3)
) -> DataFrame:
    """Incrementally load each host's date-to-hits map on top of the previous day's snapshot."""
    web_events = read_raw(spark, data_dir, WEB_EVENTS)
    warehouse = Warehouse.scratch(spark)
    hosts.backfill_hit_maps(warehouse, web_events, day - ONE_DAY, day - ONE_DAY)
    hosts.load_hit_maps_day(warehouse, web_events, day)
    return _with_sorted_hit_entries(warehouse.read(HOSTS_CUMULATED, [day]))


def hosts_cumulated_backfill(
    spark: SparkSession, data_dir: str, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Backfill the daily snapshots of each host's date-to-hits map for a date range in a single pass."""
    warehouse = Warehouse.scratch(spark)
    hosts.backfill_hit_maps(
        warehouse, read_raw(spark, data_dir, WEB_EVENTS), first, last
    )
    return _with_sorted_hit_entries(warehouse.read(HOSTS_CUMULATED))


def host_monthly_arrays_step(
    spark: SparkSession, data_dir: str, day: date = date(2023, 1, 2)
) -> DataFrame:
    """Incrementally load one day into each host's month-to-date arrays."""
    web_events = read_raw(spark, data_dir, WEB_EVENTS)
    warehouse = Warehouse.scratch(spark)
    hosts.backfill_monthly_arrays(
        warehouse, web_events, day.replace(day=1), day - ONE_DAY
    )
    hosts.load_monthly_arrays_day(warehouse, web_events, day)
    return warehouse.read(HOST_MONTHS)


def host_monthly_arrays_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the arrays of daily hits and visitors per host and month from the full event history."""
    return _load_monthly_arrays(spark, data_dir)


def hosts_daily_catch_up(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2023, 1, 30),
    last: date = date(2023, 2, 2),
) -> DataFrame:
    """Load a range of missed days into both host tables in order, then reconcile the tables."""
    web_events = read_raw(spark, data_dir, WEB_EVENTS)
    warehouse = Warehouse.scratch(spark)
    hosts.seed_hosts(warehouse, web_events, first - ONE_DAY)
    months = sorted(
        {
            day.replace(day=1)
            for day in hosts.catch_up_hosts(warehouse, web_events, first, last)
        }
    )
    return hosts.reconcile_host_tables(
        warehouse.read(HOSTS_CUMULATED, [last]), warehouse.read(HOST_MONTHS, months)
    )


def hosts_late_event_repair(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2022, 12, 26),
    last: date = date(2023, 2, 1),
) -> DataFrame:
    """Load both host tables as of the end of ``last``, apply late-arriving events and report the added hits."""
    arrivals = read_raw(spark, data_dir, WEB_EVENT_ARRIVALS)
    warehouse = Warehouse.scratch(spark)
    cutoff = datetime.combine(last + ONE_DAY, time.min, UTC)
    hosts.seed_hosts(
        warehouse, arrivals.filter(col("arrived_at") < cutoff), last, first
    )
    join_keys = list(HOSTS_CUMULATED.key)
    before_repair = materialize(
        hosts.snapshot_figures(warehouse).select(
            *join_keys, col("hits").alias("hits_before")
        )
    )
    hosts.repair_hosts(warehouse, arrivals, cutoff, first, last)
    added_hits = (col("hits") - zeroifnull("hits_before")).alias("added_hits")
    after_repair = hosts.snapshot_figures(warehouse).join(
        before_repair, join_keys, "left"
    )
    return after_repair.select(
        *join_keys, "hits", "unique_visitors", added_hits, "map_days", "map_hits"
    )


def monthly_growth_close(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2022, 12, 1),
    last: date = date(2023, 1, 1),
) -> DataFrame:
    """Close a range of months and return each host's final growth and retention metrics with late hit counts."""
    arrivals = read_raw(spark, data_dir, WEB_EVENT_ARRIVALS)
    warehouse = Warehouse.scratch(spark)
    while first <= last:
        growth.close_month(warehouse, arrivals, first)
        first = hosts.month_end(first) + ONE_DAY
    return growth.closed_figures(warehouse, arrivals)


def host_arrays_rollup(
    spark: SparkSession, data_dir: str, month: date = FIRST_DAY
) -> DataFrame:
    """Roll up one month of host arrays to one row per site and day."""
    return hosts.site_days(
        _load_monthly_arrays(spark, data_dir, month, hosts.month_end(month))
    )


def host_traffic_forecast(
    spark: SparkSession, data_dir: str, month: date = FIRST_DAY, horizon: int = 5
) -> DataFrame:
    """Forecast each host's daily hits after ``month`` from that month's trend and weekend effect."""
    arrays = _load_monthly_arrays(
        spark, data_dir, month, hosts.month_end(month) + horizon * ONE_DAY
    )
    return hosts.forecast_hits(arrays, month, horizon)


def host_silent_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges in which a previously active host sent no events."""
    return hosts.find_inactivity_gaps(read_raw(spark, data_dir, WEB_EVENTS))


def user_growth_accounting(
    spark: SparkSession, data_dir: str, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Count new, retained, resurrected, churned and stale users per day."""
    return users.compute_growth_accounting(
        read_raw(spark, data_dir, WEB_EVENTS), first, last
    )


def weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each weekly cohort's retention rate in subsequent weeks."""
    return users.compute_weekly_retention(read_raw(spark, data_dir, WEB_EVENTS))


def rolling_active_users(
    spark: SparkSession, data_dir: str, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Compute exact rolling 1-, 7- and 32-day active user counts per host and day."""
    return users.count_rolling_active_users(
        read_raw(spark, data_dir, WEB_EVENTS), first, last
    )


def user_activity_streaks(
    spark: SparkSession, data_dir: str, as_of: date = LAST_DAY
) -> DataFrame:
    """Compute each user's longest and current streak of consecutive active days."""
    return users.compute_activity_streaks(read_raw(spark, data_dir, WEB_EVENTS), as_of)


def signup_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per host at each step of the pricing, sign-up and checkout funnel."""
    return users.compute_page_funnel(
        read_raw(spark, data_dir, WEB_EVENTS), users.SIGNUP_STEPS
    )


def user_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into households by shared devices."""
    return users.group_users_by_shared_devices(read_raw(spark, data_dir, WEB_EVENTS))


def user_churn_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2023, 1, 29)
) -> DataFrame:
    """Return each user's predicted churn probability and actual outcome for the week after ``cutoff``."""
    predictions, scorecard = churn.predict_churn(
        read_raw(spark, data_dir, WEB_EVENTS), cutoff
    )
    record_scorecard(Warehouse.scratch(spark), scorecard)
    return predictions


def approx_monthly_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly and monthly unique visitors per host by merging stored daily sketches."""
    warehouse = Warehouse.scratch(spark)
    audience.load_visitor_sketches(warehouse, read_raw(spark, data_dir, WEB_EVENTS))
    return audience.visitors_per_period(warehouse.read(audience.VISITOR_SKETCHES))


def approx_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate counts for frequent pages: all with at least 0.2% of raw events and none below 0.1%."""
    return audience.find_frequent_pages(
        read_raw(spark, data_dir, WEB_EVENTS), min_share=0.0015, max_error=0.0004
    )


def approx_host_audience_overlap(
    spark: SparkSession, data_dir: str, busiest: int = 20
) -> DataFrame:
    """Estimate the number of shared users for each pair of the busiest hosts."""
    return audience.estimate_audience_overlap(
        read_raw(spark, data_dir, WEB_EVENTS), busiest
    )


def _read_events_and_devices(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_raw(spark, data_dir, WEB_EVENTS), read_raw(spark, data_dir, DEVICES)


def _load_monthly_arrays(
    spark: SparkSession,
    data_dir: str,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    hosts.backfill_monthly_arrays(
        warehouse, read_raw(spark, data_dir, WEB_EVENTS), first, last
    )
    return warehouse.read(HOST_MONTHS)


def _with_sorted_hit_entries(snapshots: DataFrame) -> DataFrame:
    return snapshots.withColumn(
        HIT_MAP, sorted_map_entries(col(HIT_MAP), "day", "hits")
    )
