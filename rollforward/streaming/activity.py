"""Streaming jobs that maintain activity tables. Results match a batch job even with late or duplicate rows."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    count,
    count_if,
    date_from_unix_date,
    element_at,
    flatten,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    unix_date,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from rollforward.functions.bitmaps import dates_to_bitmap
from rollforward.functions.times import floor_timestamp, utc_date
from rollforward.operators.joins import skew_join
from rollforward.plans.traffic.locations import current_locations
from rollforward.plans.traffic.messages import hits, places
from rollforward.plans.web.devices import (
    DATELIST,
    USER_DEVICE_KEY,
    build_device_datelists,
)
from rollforward.plans.web.events import HIT_KEY, filter_events, with_day
from rollforward.sources.scratch import cached
from rollforward.sources.tables import LAST_BATCH, KeyedStore, Table, sum_aggregations
from rollforward.sources.warehouse import Warehouse
from rollforward.streaming.runtime import StreamOptions, start_foreach_batch
from rollforward.streaming.totals import (
    fingerprint,
    first_sightings,
    define_dedup_state_table,
)

HOST_DAYS = Table(
    "host_daily_activity",
    f"host string, activity_date date, hits bigint, unique_visitors bigint, {LAST_BATCH} string",
    key=["host", "activity_date"],
    sort_by=["activity_date", "host"],
    in_batches=True,
    fold=lambda: sum_aggregations("hits", "unique_visitors"),
)
COUNTRY_HOURS = Table(
    "country_hourly_hits",
    f"hour_start timestamp, host string, country string, messages bigint, hits bigint, {LAST_BATCH} string",
    key=["hour_start", "host", "country"],
    sort_by=["hour_start", "host"],
    in_batches=True,
    fold=lambda: sum_aggregations("messages", "hits"),
)
CURRENT_DATELISTS = Table(
    "user_devices_current",
    f"user_id bigint, device_id bigint, {DATELIST} array<date>, last_active date, datelist_int bigint",
    key=USER_DEVICE_KEY,
    in_batches=True,
    fold=lambda: _build_activity_columns(
        sort_array(array_distinct(flatten(collect_set(DATELIST))))
    ),
)

HOST_ACTIVITY_DEDUP_STATE = define_dedup_state_table("host_daily_activity_seen")
PAYLOAD_DEDUP_STATE = define_dedup_state_table("country_hourly_hits_seen")


def start_host_activity(
    web_events: DataFrame, options: StreamOptions, store: KeyedStore
) -> StreamingQuery:
    """Maintain deduplicated hit counts and exact unique visitors per host and day in ``host_daily_activity``."""

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        def build_dedup_entry(is_visitor: bool, identity: Column) -> Column:
            return struct(
                lit(is_visitor).alias("is_visitor"), identity.alias("identity")
            )

        visitor_hash = when(col("user_id").isNotNull(), fingerprint("host", "user_id"))
        entries = inline(
            array(
                build_dedup_entry(False, fingerprint(*HIT_KEY)),
                build_dedup_entry(True, visitor_hash),
            )
        )
        events = with_day(filter_events(batch_df, "host"))
        dedup_keys = (
            events.select("host", unix_date("day").alias("day"), entries)
            .dropna()
            .distinct()
        )
        with cached(dedup_keys), first_sightings(
            store, HOST_ACTIVITY_DEDUP_STATE, dedup_keys, batch_name
        ) as new_rows:
            increments = new_rows.groupBy(
                "host", date_from_unix_date("day").alias("activity_date")
            ).agg(
                count_if(~col("is_visitor")).alias("hits"),
                count_if("is_visitor").alias("unique_visitors"),
            )
            store.add_batch(HOST_DAYS, increments, batch_name)

    store.create(HOST_DAYS)
    return start_foreach_batch(web_events.select(*HIT_KEY), write_batch, options)


def start_country_hits(
    messages: DataFrame,
    options: StreamOptions,
    ip_locations: DataFrame,
    store: KeyedStore,
) -> StreamingQuery:
    """Maintain message and distinct payload counts per hour, host and country in ``country_hourly_hits``."""
    group_key = ["hour_start", "host", "ip"]
    event_time = col("event_timestamp")
    payloads = hits(messages).select(
        floor_timestamp(event_time, timedelta(hours=1)).alias("hour_start"),
        "host",
        "ip",
        unix_date(utc_date(event_time)).alias("day"),
        fingerprint("payload").alias("identity"),
    )
    aggregations = [
        F.sum(zeroifnull(name)).alias(name) for name in ("messages", "hits")
    ]

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        payload_counts = batch_df.groupBy(*batch_df.columns).agg(
            count("*").alias("messages")
        )
        with cached(payload_counts), first_sightings(
            store, PAYLOAD_DEDUP_STATE, payload_counts, batch_name
        ) as new_rows:
            counts = payload_counts.unionByName(
                new_rows.select(*group_key, lit(1).alias("hits")),
                allowMissingColumns=True,
            )
            counts_by_ip = counts.groupBy(*group_key).agg(*aggregations)
            increments = (
                skew_join(
                    counts_by_ip,
                    places(current_locations(store, ip_locations)),
                    ["ip"],
                    "left",
                )
                .fillna({"country": ""})
                .groupBy(*COUNTRY_HOURS.key)
                .agg(*aggregations)
            )
            store.add_batch(COUNTRY_HOURS, increments, batch_name)

    store.create(COUNTRY_HOURS)
    return start_foreach_batch(payloads, write_batch, options)


def start_device_datelists(
    web_events: DataFrame,
    options: StreamOptions,
    devices: DataFrame,
    warehouse: Warehouse,
) -> StreamingQuery:
    """Maintain the activity date list and bitmap per user and device in ``user_devices_current``."""

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        updates = build_device_datelists(batch_df, devices).withColumns(
            _build_activity_columns(col(DATELIST))
        )
        warehouse.add_batch(CURRENT_DATELISTS, updates, batch_name)

    return start_foreach_batch(
        web_events.select(*USER_DEVICE_KEY, "event_time"), write_batch, options
    )


def _build_activity_columns(dates: Column) -> dict[str, Column]:
    # Bind the dates to a lambda variable, since the lambda in dates_to_bitmap can't contain an aggregate.
    bitmap = transform(
        array(dates),
        lambda datelist: dates_to_bitmap(datelist, element_at(datelist, -1)),
    )[0]
    return {
        DATELIST: dates,
        "last_active": element_at(dates, -1),
        "datelist_int": bitmap,
    }
