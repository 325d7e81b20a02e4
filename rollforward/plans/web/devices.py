"""Device activity: daily cumulative snapshots of active dates per user and device, and derived activity bitmaps."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bit_count, coalesce, col, count, count_if, lit

from rollforward.functions.bitmaps import BITMAP_WIDTH, active_within, bitmap_digits
from rollforward.operators.activity import (
    bitmap_step,
    datelist_backfill,
    datelist_bitmap,
    datelist_step,
    build_datelists,
)
from rollforward.operators.joins import skew_join
from rollforward.plans.web.events import active_days, filter_events
from rollforward.sources.ledger import days, read_snapshot
from rollforward.sources.tables import Table
from rollforward.sources.warehouse import Warehouse

USER_DEVICE_KEY = ["user_id", "device_id"]
DATELIST = "device_activity_datelist"

USER_DEVICES = Table(
    "user_devices_cumulated",
    f"user_id bigint, device_id bigint, browser_type string, snapshot_date date, {DATELIST} array<date>",
    key=[*USER_DEVICE_KEY, "snapshot_date"],
    partition_by="snapshot_date",
)
DEVICE_BITMAPS = Table(
    "datelist_int",
    "device_id bigint, datelist_int bigint, datelist_bits string, snapshot_date date",
    key=["device_id", "snapshot_date"],
    partition_by="snapshot_date",
)


def with_browser(df: DataFrame, devices: DataFrame) -> DataFrame:
    """Add ``browser_type`` and drop unknown devices. If a device has conflicting browsers, use the minimum value."""
    browsers = devices.groupBy("device_id").agg(
        F.min("browser_type").alias("browser_type")
    )
    return skew_join(df, browsers, ["device_id"])


def build_device_datelists(
    events: DataFrame, devices: DataFrame, last: date | None = None
) -> DataFrame:
    """Collect the active dates through ``last`` for each user and known device."""
    return with_browser(
        build_datelists(
            active_days(events, *USER_DEVICE_KEY, last=last), USER_DEVICE_KEY, DATELIST
        ),
        devices,
    )


def backfill_datelists(
    warehouse: Warehouse,
    web_events: DataFrame,
    devices: DataFrame,
    first: date,
    last: date,
) -> None:
    """Backfill the ``user_devices_cumulated`` snapshots for a date range from the full event history."""
    snapshots = datelist_backfill(
        build_device_datelists(web_events, devices, last), DATELIST, first, last
    )
    warehouse.replace_partitions(USER_DEVICES, snapshots, days(first, last))


def load_datelists_day(
    warehouse: Warehouse, web_events: DataFrame, devices: DataFrame, day: date
) -> None:
    """Incrementally load ``user_devices_cumulated`` from the previous snapshot and the events for ``day``."""
    previous_snapshot = read_snapshot(warehouse, USER_DEVICES, day - timedelta(days=1))
    daily_activity = with_browser(
        active_days(web_events, *USER_DEVICE_KEY, first=day, last=day), devices
    )
    snapshot = datelist_step(
        previous_snapshot,
        daily_activity,
        USER_DEVICE_KEY,
        DATELIST,
        day,
        carried=["browser_type"],
    )
    warehouse.replace_partitions(USER_DEVICES, snapshot, [day])


def load_bitmaps(warehouse: Warehouse, as_of: date) -> None:
    """Write one ``datelist_int`` row per device from the date list snapshot for ``as_of``."""
    bitmaps = datelist_bitmap(
        read_snapshot(warehouse, USER_DEVICES, as_of), ["device_id"], DATELIST, as_of
    )
    _write_bitmaps(warehouse, bitmaps, as_of)


def load_bitmaps_day(
    warehouse: Warehouse, web_events: DataFrame, devices: DataFrame, day: date
) -> None:
    """Incrementally load ``datelist_int`` from the previous snapshot and the events for ``day``.

    Produces the same rows as ``load_bitmaps``, but reads one integer per device instead of every date list.
    """
    previous_snapshot = read_snapshot(
        warehouse, DEVICE_BITMAPS, day - timedelta(days=1)
    )
    signed_in_events = filter_events(web_events, "user_id")
    daily_activity = active_days(signed_in_events, "device_id", first=day, last=day)
    _write_bitmaps(
        warehouse,
        bitmap_step(
            previous_snapshot, with_browser(daily_activity, devices), ["device_id"]
        ),
        day,
    )


def compute_browser_engagement(bitmaps: DataFrame, devices: DataFrame) -> DataFrame:
    """Compute engagement per browser, including 1-, 7- and 32-day active devices and those that lapsed this week."""
    bitmap = col("datelist_int")
    active_this_week = active_within(bitmap, 7)
    active_last_week = active_within(bitmap, 7, skip=7)
    return (
        with_browser(bitmaps, devices)
        .groupBy(coalesce("browser_type", lit("(unknown)")).alias("browser_type"))
        .agg(
            count("*").alias("device_count"),
            count_if(active_within(bitmap, 1)).alias("active_1d"),
            count_if(active_this_week).alias("active_7d"),
            count_if(active_within(bitmap, BITMAP_WIDTH)).alias("active_32d"),
            count_if(active_last_week & ~active_this_week).alias("lapsed_7d"),
            avg(bit_count(bitmap)).alias("avg_active_days"),
        )
    )


def _write_bitmaps(warehouse: Warehouse, bitmaps: DataFrame, day: date) -> None:
    snapshot = bitmaps.withColumns(
        {"datelist_bits": bitmap_digits(col("datelist_int")), "snapshot_date": lit(day)}
    )
    warehouse.replace_partitions(DEVICE_BITMAPS, snapshot, [day])
