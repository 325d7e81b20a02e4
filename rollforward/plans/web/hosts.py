"""Host activity: daily cumulative snapshots of hits by date, and arrays of daily metrics per host and month."""

from __future__ import annotations

import calendar
from datetime import date, datetime, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count_if,
    date_add,
    date_format,
    get,
    lit,
    map_filter,
    map_values,
    posexplode,
    size,
    substring,
    when,
    zeroifnull,
    zip_with,
)

from rollforward.functions.nested import array_sum
from rollforward.functions.text import site_of
from rollforward.operators.activity import (
    count_map_backfill,
    count_map_repair,
    count_map_step,
    monthly_arrays_backfill,
    monthly_arrays_step,
    explode_monthly_arrays,
)
from rollforward.operators.changes import upsert
from rollforward.operators.periods import find_idle_gaps
from rollforward.plans.web.events import active_days, host_days
from rollforward.sources.ledger import (
    MissingSnapshotError,
    catch_up,
    days,
    get_finished_periods,
    mark_finished,
    read_snapshot,
)
from rollforward.sources.scratch import cached
from rollforward.sources.tables import Table
from rollforward.sources.warehouse import Warehouse

HIT_MAP = "host_activity_datelist"
ARRAY_NAMES = {"hits": "hit_array", "visitors": "unique_visitors"}
ARRAYS = list(ARRAY_NAMES.values())

# Forecasts below this threshold are reported as zero hits.
SMALLEST_FORECAST = 0.001

HOSTS_CUMULATED = Table(
    "hosts_cumulated",
    f"host string, snapshot_date date, {HIT_MAP} map<string, bigint>",
    key=["host", "snapshot_date"],
    partition_by="snapshot_date",
)
HOST_MONTHS = Table(
    "host_activity_reduced",
    "host string, month_start date, hit_array array<bigint>, unique_visitors array<bigint>",
    key=["host", "month_start"],
    partition_by="month_start",
)


def backfill_hit_maps(
    warehouse: Warehouse, web_events: DataFrame, first: date, last: date
) -> None:
    """Backfill the ``hosts_cumulated`` snapshots for a date range from the full event history."""
    _write_hit_maps(warehouse, host_days(web_events, last=last), first, last)


def load_hit_maps_day(warehouse: Warehouse, web_events: DataFrame, day: date) -> None:
    """Incrementally load ``hosts_cumulated`` from the previous snapshot and the events for ``day``."""
    _update_hit_maps(warehouse, host_days(web_events, day, day), day)


def backfill_monthly_arrays(
    warehouse: Warehouse,
    web_events: DataFrame,
    first: date | None = None,
    last: date | None = None,
) -> None:
    """Backfill ``host_activity_reduced`` from the month of ``first`` through ``last`` (default: all dates)."""
    first = first and first.replace(day=1)
    _write_monthly_arrays(warehouse, host_days(web_events, first, last), first, last)


def load_monthly_arrays_day(
    warehouse: Warehouse, web_events: DataFrame, day: date
) -> None:
    """Upsert one day's metrics into that month's ``host_activity_reduced`` arrays."""
    _upsert_monthly_arrays(warehouse, host_days(web_events, day, day), day)


def seed_hosts(
    warehouse: Warehouse, web_events: DataFrame, day: date, first: date | None = None
) -> None:
    """Initialize both host tables from all events through ``day``. Snapshots start at ``first`` if given."""
    with cached(host_days(web_events, last=day)) as daily_counts:
        _write_hit_maps(warehouse, daily_counts, first or day, day)
        _write_monthly_arrays(warehouse, daily_counts, None, day)


def catch_up_hosts(
    warehouse: Warehouse, web_events: DataFrame, first: date, last: date
) -> list[date]:
    """Load each pending day in a date range into both host tables, in order, and return the days loaded."""

    def load_day(day: date) -> None:
        with cached(host_days(web_events, day, day)) as daily_counts:
            _update_hit_maps(warehouse, daily_counts, day)
            _upsert_monthly_arrays(warehouse, daily_counts, day)

    return catch_up(warehouse, "hosts", days(first, last), load_day)


def repair_hosts(
    warehouse: Warehouse,
    web_event_arrivals: DataFrame,
    cutoff: datetime,
    first: date,
    last: date,
) -> None:
    """Apply events that arrived at or after ``cutoff`` to both host tables, so that they match a full rebuild.

    Expects stored snapshots for ``first`` through ``last``. Only days with late events are recomputed, using all
    their events so that late duplicates are not double-counted. Earlier snapshots and other months are unchanged.
    """
    late_activity = active_days(
        web_event_arrivals.filter(col("arrived_at") >= cutoff).dropna(subset="host"),
        last=last,
    )
    affected_days = sorted(day for (day,) in late_activity.collect())
    if not affected_days:
        return
    affected_events = web_event_arrivals.filter(
        substring("event_time", 1, 10).isin([*map(str, affected_days)])
    )
    with cached(
        host_days(affected_events, affected_days[0], affected_days[-1])
    ) as updated_counts:
        stale_days = days(max(first, affected_days[0]), last)
        stale_snapshots = warehouse.read(HOSTS_CUMULATED, stale_days)
        snapshots = count_map_repair(
            stale_snapshots,
            updated_counts,
            ["host"],
            "hits",
            HIT_MAP,
            stale_days[0],
            last,
        )
        warehouse.replace_partitions(HOSTS_CUMULATED, snapshots)

        affected_months = list({day.replace(day=1) for day in affected_days})
        daily_counts = explode_monthly_arrays(
            warehouse.read(HOST_MONTHS, affected_months), ["host"], ARRAYS
        )
        daily_counts = upsert(
            daily_counts,
            updated_counts.withColumnsRenamed(ARRAY_NAMES),
            ["host", "day"],
        )
        warehouse.replace_partitions(
            HOST_MONTHS, monthly_arrays_backfill(daily_counts, ["host"], ARRAYS, last)
        )


def snapshot_figures(warehouse: Warehouse) -> DataFrame:
    """Return each host snapshot's hit map size and total, with that day's metrics from the monthly arrays."""
    daily_counts = explode_monthly_arrays(
        warehouse.read(HOST_MONTHS), ["host"], ARRAYS
    ).withColumnRenamed("day", "snapshot_date")
    return (
        warehouse.read(HOSTS_CUMULATED)
        .join(daily_counts, list(HOSTS_CUMULATED.key), "left")
        .select(
            *HOSTS_CUMULATED.key,
            zeroifnull("hit_array").alias("hits"),
            zeroifnull("unique_visitors").alias("unique_visitors"),
            size(HIT_MAP).alias("map_days"),
            array_sum(map_values(HIT_MAP)).alias("map_hits"),
        )
    )


def reconcile_host_tables(hit_maps: DataFrame, arrays: DataFrame) -> DataFrame:
    """Add each month's entry count and total hits from a single hit map snapshot to the monthly rows."""
    month_prefix = date_format("month_start", "yyyy-MM")
    hit_counts = map_values(
        map_filter(HIT_MAP, lambda day, _: day.startswith(month_prefix))
    )
    return arrays.join(hit_maps, "host", "left").select(
        *arrays.columns,
        array_size(hit_counts).alias("map_days"),
        array_sum(hit_counts).alias("map_hits"),
    )


def site_days(arrays: DataFrame) -> DataFrame:
    """Explode the monthly host arrays and aggregate them to one row per site and day."""
    daily_counts = explode_monthly_arrays(
        arrays.withColumn("site", site_of(col("host"))), ["site"], ARRAYS
    )
    return daily_counts.groupBy("site", col("day").alias("activity_date")).agg(
        F.sum("hit_array").alias("hits"),
        count_if(col("hit_array") > 0).alias("active_hosts"),
        F.sum("unique_visitors").alias("host_visitors"),
    )


def find_inactivity_gaps(events: DataFrame) -> DataFrame:
    """Find runs of consecutive inactive days between each host's first event and the end of the log."""
    return find_idle_gaps(
        active_days(events, "host"), ["host"], "day"
    ).withColumnRenamed("gap_length", "gap_days")


def forecast_hits(arrays: DataFrame, month: date, horizon: int) -> DataFrame:
    """Return predicted and actual hits per host for the ``horizon`` days (at most 28) after a complete ``month``.

    The model is a least-squares linear trend with a weekend indicator. All hosts share the same design matrix, so
    the weights are computed once and applied to each host's array instead of fitting a model per host.
    """
    days_in_month = month_end(month).day
    dates = [
        month + timedelta(days=offset) for offset in range(days_in_month + horizon)
    ]
    design_matrix = np.array(
        [
            [1, offset, day.weekday() >= calendar.SATURDAY]
            for offset, day in enumerate(dates)
        ],
        float,
    )
    weights = design_matrix[days_in_month:] @ np.linalg.pinv(
        design_matrix[:days_in_month]
    )

    def get_hit_array(month_start: date) -> Column:
        return F.first(
            when(col("month_start") == month_start, col("hit_array")), ignorenulls=True
        )

    predicted_hits = array_sum(
        zip_with("history", "weights", lambda hits, weight: hits * weight), "double"
    )
    return (
        arrays.groupBy("host")
        .agg(
            get_hit_array(month).alias("history"),
            get_hit_array(dates[days_in_month]).alias("outcome"),
        )
        .filter(col("history").isNotNull())
        .select("*", posexplode(array(*map(lit, weights))).alias("offset", "weights"))
        .withColumn("predicted", predicted_hits)
        .select(
            "host",
            date_add(lit(dates[days_in_month]), "offset").alias("forecast_date"),
            when(col("predicted") >= SMALLEST_FORECAST, col("predicted"))
            .otherwise(0.0)
            .alias("predicted_hits"),
            coalesce(get("outcome", "offset"), lit(0)).alias("actual_hits"),
        )
    )


def month_end(day: date) -> date:
    return day.replace(day=calendar.monthrange(day.year, day.month)[1])


def _write_hit_maps(
    warehouse: Warehouse, daily_counts: DataFrame, first: date, last: date
) -> None:
    snapshots = count_map_backfill(daily_counts, ["host"], "hits", HIT_MAP, first, last)
    warehouse.replace_partitions(HOSTS_CUMULATED, snapshots, days(first, last))


def _update_hit_maps(warehouse: Warehouse, daily_counts: DataFrame, day: date) -> None:
    previous_snapshot = read_snapshot(
        warehouse, HOSTS_CUMULATED, day - timedelta(days=1)
    )
    snapshot = count_map_step(
        previous_snapshot, daily_counts, ["host"], "hits", HIT_MAP, day
    )
    warehouse.replace_partitions(HOSTS_CUMULATED, snapshot, [day])


def _write_monthly_arrays(
    warehouse: Warehouse, daily_counts: DataFrame, first: date | None, last: date | None
) -> None:
    arrays = monthly_arrays_backfill(
        daily_counts.withColumnsRenamed(ARRAY_NAMES), ["host"], ARRAYS, last
    )
    warehouse.replace_partitions(
        HOST_MONTHS, arrays, warehouse.partitions(HOST_MONTHS, first, last)
    )
    if last:
        _record_progress_if_empty(warehouse, last)


def _upsert_monthly_arrays(
    warehouse: Warehouse, daily_counts: DataFrame, day: date
) -> None:
    """Merge in one day's counts. All existing hosts are retained, so overwriting the partition acts as an upsert."""
    month = day.replace(day=1)
    previous_day = day - timedelta(days=1)
    num_loaded_days = _count_loaded_days(warehouse, month)
    if num_loaded_days < day.day - 1:
        loaded_empty_days = get_finished_periods(warehouse, HOST_MONTHS.name)
        has_prior_loads = loaded_empty_days or warehouse.partitions(
            HOST_MONTHS, last=month
        )
        if (
            num_loaded_days
            or has_prior_loads
            and str(previous_day) not in loaded_empty_days
        ):
            raise MissingSnapshotError(
                f"{HOST_MONTHS.name} has earlier days but not {previous_day}; load that one first"
            )
    existing_arrays = warehouse.read(HOST_MONTHS, [month])
    arrays = monthly_arrays_step(
        existing_arrays,
        daily_counts.withColumnsRenamed(ARRAY_NAMES),
        ["host"],
        ARRAYS,
        day,
    )
    warehouse.replace_partitions(HOST_MONTHS, arrays)
    if not num_loaded_days:
        _record_progress_if_empty(warehouse, day)


def _count_loaded_days(warehouse: Warehouse, month: date) -> int:
    """Return the number of days loaded for a month. Its arrays all have the same length, so one row is enough."""
    row = warehouse.read(HOST_MONTHS, [month]).select(size("hit_array")).first()
    return row[0] if row else 0


def _record_progress_if_empty(warehouse: Warehouse, day: date) -> None:
    """Record ``day`` in the ledger if its month has no hits, since there are no arrays to infer progress from."""
    if not _count_loaded_days(warehouse, day.replace(day=1)):
        mark_finished(warehouse, HOST_MONTHS.name, day)
