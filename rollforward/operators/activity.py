"""Compact activity histories: date lists, bitmaps, date-to-count maps and monthly arrays.

Each format has an incremental step that adds one day to the stored history, and a backfill equivalent to running
that step for every day in a range. ``daily_df`` and ``today_df`` have one row per key and active day; ``daily_df``
stores the date in a column named ``day``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_or,
    coalesce,
    col,
    collect_list,
    create_map,
    date_add,
    last_day,
    least,
    lit,
    map_entries,
    map_from_arrays,
    map_from_entries,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    trunc,
    try_element_at,
    zeroifnull,
)

from rollforward.functions.bitmaps import BITMAP_WIDTH, dates_to_bitmap
from rollforward.functions.nested import (
    merge_maps,
    newest,
    set_array_element,
    union_sorted,
)
from rollforward.operators.cumulative import cumulate_backfill, cumulate_step


def build_datelists(
    daily_df: DataFrame, keys: Sequence[str], dates_col: str
) -> DataFrame:
    """Collect each key's active days into the array ``dates_col``, in ascending order."""
    return daily_df.groupBy(*keys).agg(sort_array(collect_list("day")).alias(dates_col))


def datelist_step(
    previous_df: DataFrame,
    today_df: DataFrame,
    keys: Sequence[str],
    dates_col: str,
    day: date,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Build the date list snapshot for ``day``.

    Keys in ``today_df`` get ``day`` added and their ``carried`` columns updated. Other keys are carried forward.
    """
    merge_fns = {**dict.fromkeys(carried, newest), dates_col: union_sorted}
    active_df = today_df.withColumn(dates_col, F.array(lit(day)))
    return cumulate_step(previous_df, active_df, keys, merge_fns).withColumn(
        "snapshot_date", lit(day)
    )


def datelist_backfill(
    df: DataFrame, dates_col: str, start_date: date, end_date: date
) -> DataFrame:
    """Backfill snapshots from ``start_date`` through ``end_date`` using each key's full date list."""
    return cumulate_backfill(
        df, dates_col, lambda day: day, "snapshot_date", start_date, end_date
    )


def datelist_bitmap(
    df: DataFrame,
    keys: Sequence[str],
    dates_col: str,
    as_of: date,
    width: int = BITMAP_WIDTH,
) -> DataFrame:
    """Merge each key's date lists into a single ``datelist_int`` bitmap."""
    bitmaps_df = df.select(
        *keys, dates_to_bitmap(col(dates_col), lit(as_of), width).alias("datelist_int")
    )
    return bitmaps_df.groupBy(*keys).agg(bit_or("datelist_int").alias("datelist_int"))


def bitmap_step(
    previous_df: DataFrame,
    today_df: DataFrame,
    keys: Sequence[str],
    width: int = BITMAP_WIDTH,
) -> DataFrame:
    """Advance ``datelist_int`` by one day: shift it right and set the highest bit for keys in ``today_df``."""

    def shift_and_merge(old: Column, new: Column) -> Column:
        return shiftright(zeroifnull(old), 1).bitwiseOR(zeroifnull(new))

    active_df = today_df.withColumn(
        "datelist_int", lit(1 << (width - 1)).cast("bigint")
    )
    return cumulate_step(
        previous_df, active_df, keys, {"datelist_int": shift_and_merge}
    )


def count_map_step(
    previous_df: DataFrame,
    today_df: DataFrame,
    keys: Sequence[str],
    count_col: str,
    map_col: str,
    day: date,
) -> DataFrame:
    """Build the snapshot for ``day`` by adding ``count_col`` from ``today_df`` to ``map_col``, keyed by ISO date."""
    entries_df = today_df.withColumn(
        map_col, create_map(lit(day.isoformat()), count_col)
    )
    return cumulate_step(
        previous_df, entries_df, keys, {map_col: merge_maps}
    ).withColumn("snapshot_date", lit(day))


def count_map_backfill(
    daily_df: DataFrame,
    keys: Sequence[str],
    count_col: str,
    map_col: str,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Backfill count map snapshots from ``start_date`` through ``end_date``."""
    history_df = daily_df.groupBy(*keys).agg(
        sort_array(collect_list(struct("day", count_col))).alias(map_col)
    )
    snapshots_df = cumulate_backfill(
        history_df,
        map_col,
        lambda entry: entry["day"],
        "snapshot_date",
        start_date,
        end_date,
    )
    entries = col(map_col)
    return snapshots_df.withColumn(
        map_col,
        map_from_arrays(entries["day"].cast("array<string>"), entries[count_col]),
    )


def count_map_repair(
    stored_df: DataFrame,
    daily_df: DataFrame,
    keys: Sequence[str],
    count_col: str,
    map_col: str,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Upsert the counts in ``daily_df`` into every affected snapshot from ``start_date`` through ``end_date``."""

    def merge_and_sort(old: Column, new: Column) -> Column:
        return map_from_entries(sort_array(map_entries(merge_maps(old, new))))

    corrections_df = count_map_backfill(
        daily_df, keys, count_col, map_col, start_date, end_date
    )
    return cumulate_step(
        stored_df, corrections_df, [*keys, "snapshot_date"], {map_col: merge_and_sort}
    )


def explode_monthly_arrays(
    df: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Explode monthly arrays into one row per key and ``day``, including inactive days."""
    exploded_df = df.select(
        *keys, "month_start", posexplode(arrays_zip(*metrics)).alias("_offset", "_slot")
    )
    return exploded_df.select(
        *keys, date_add("month_start", "_offset").alias("day"), "_slot.*"
    )


def monthly_arrays_step(
    previous_df: DataFrame,
    today_df: DataFrame,
    keys: Sequence[str],
    metrics: Sequence[str],
    day: date,
) -> DataFrame:
    """Set the element for ``day`` in each monthly array, using 0 for keys missing from ``today_df``.

    ``previous_df`` holds that month's arrays; ``today_df`` holds the day's values under the same column names.
    """
    merge_fns = dict.fromkeys(
        metrics, lambda array, value: set_array_element(array, day.day, value)
    )
    return cumulate_step(previous_df, today_df, keys, merge_fns).withColumn(
        "month_start", lit(day.replace(day=1))
    )


def monthly_arrays_backfill(
    daily_df: DataFrame,
    keys: Sequence[str],
    metrics: Sequence[str],
    end_date: date | None = None,
) -> DataFrame:
    """Build an array of daily values for each metric, per key and active month, with 0 for inactive days.

    The arrays stop at ``end_date``, which defaults to the latest day across all keys.
    """
    if end_date is None:
        cutoff = daily_df.agg(F.max("day")).scalar()
    else:
        daily_df = daily_df.filter(col("day") <= end_date)
        cutoff = lit(end_date)

    def build_metric_array(metric: str) -> Column:
        return transform(
            "_days",
            lambda day: coalesce(try_element_at("_by_day", day)[metric], lit(0)),
        )

    return (
        daily_df.groupBy(*keys, trunc("day", "month").alias("month_start"))
        .agg(
            map_from_entries(collect_list(struct("day", struct(*metrics)))).alias(
                "_by_day"
            )
        )
        .withColumn(
            "_days", sequence("month_start", least(last_day("month_start"), cutoff))
        )
        .select(
            *keys,
            "month_start",
            *[build_metric_array(metric).alias(metric) for metric in metrics],
        )
    )
