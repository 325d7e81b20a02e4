"""Cumulative tables, where each period's snapshot holds every key's full history to date.

An incremental step joins the previous snapshot to one period's rows. A backfill collects each key's history once
and slices it into snapshots after the last shuffle, so the repeated history is written without being shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from rollforward.functions.times import periods_between

MergeFunction = Callable[[Column, Column], Column]

# Number of consecutive snapshots of one history built in the same task when backfilling with spread=True.
BAND_PERIODS = 8


def collect_ordered_list(item: Column, *order_by: str) -> Column:
    """Return an aggregate expression that collects ``item`` into an array sorted by ``order_by``."""
    return sort_array(collect_list(struct(*order_by, item.alias("_item"))))["_item"]


def cumulate_step(
    previous_df: DataFrame,
    current_df: DataFrame,
    keys: Sequence[str],
    merge_fns: Mapping[str, MergeFunction],
) -> DataFrame:
    """Full outer join on ``keys`` and set each column in ``merge_fns`` to ``merge_fn(previous, current)``.

    Both inputs must have one row per key. If a key is missing from one side, that side's value is null.
    """
    incoming_df = current_df.select(
        *keys, *[col(name).alias(f"_new_{name}") for name in merge_fns]
    )
    merged_cols = [
        merge_fn(col(name), col(f"_new_{name}")).alias(name)
        for name, merge_fn in merge_fns.items()
    ]
    return previous_df.join(incoming_df, list(keys), "full").select(*keys, *merged_cols)


def cumulate_backfill(
    history_df: DataFrame,
    history_col: str,
    get_period: Callable[[Column], Column],
    period_col: str,
    start_period: int | date | None,
    end_period: int | date | None,
    spread: bool = False,
) -> DataFrame:
    """Expand each history into one snapshot row per period from ``start_period`` through ``end_period``.

    ``history_col`` must be a non-empty array sorted by period. Each snapshot holds the items up to its period.
    A key has no snapshots before its first item, which is also the default start when ``start_period`` is None.
    Use ``spread`` when history lengths are skewed: each history is sent to one task per band of periods, which
    also limits the number of periods each task writes.
    """
    start = greatest(get_period(col(history_col)[0]), lit(start_period))
    end = lit(end_period)
    df = history_df.filter(start <= end)
    if spread and end_period is not None:
        band_offsets = explode(
            sequence(lit(0), periods_between(start, end), lit(BAND_PERIODS))
        )
        df = df.withColumn("_back", band_offsets).hint("rebalance", "_back")
        end = end - col("_back")
        start = greatest(start, end - (BAND_PERIODS - 1))

    # Slice the history once per period that adds items, and reuse that slice until the next such period.
    next_period = get("_growing", col("_index") + 1)
    prefix_length = coalesce(
        array_position("_periods", next_period).cast("int") - 1, size(history_col)
    )
    valid_from = greatest("_grown", start)
    valid_to = least(next_period - 1, end)
    return (
        df.withColumn("_periods", transform(history_col, get_period))
        .withColumn("_growing", array_distinct("_periods"))
        .select("*", posexplode("_growing").alias("_index", "_grown"))
        .filter(valid_from <= valid_to)
        .withColumns(
            {
                "_span": sequence(valid_from, valid_to),
                history_col: F.slice(history_col, 1, prefix_length),
            }
        )
        .select(*history_df.columns, explode("_span").alias(period_col))
    )
