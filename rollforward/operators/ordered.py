"""Ordered window calculations for keys with too many rows for a single task.

A standard window sends all rows for a key to one task. These operators range-partition on both the key and the
sort columns, which splits even a single hot key into evenly sized blocks. Each block is scanned independently,
and state is carried to later blocks through one summary row per key and block.

``order_by`` must define a total order within each key. With no keys, the whole table is treated as one sequence.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    first,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from rollforward.sources.scratch import materialize

Order = Sequence[Column | str]

# Maps each column to the aggregate function that merges its partial results, such as F.sum, F.min or F.max.
Measures = Mapping[str, Callable[[Column], Column]]

BLOCK_COLUMN = "_block"
ROLLING_CHUNK_ROWS = 16_384


def assign_range_blocks(
    df: DataFrame, keys: Sequence[str], order_by: Order
) -> DataFrame:
    """Range-partition rows into evenly sized blocks and store the partition ID in ``BLOCK_COLUMN``.

    Spark picks the boundaries by sampling, so a plan that reads the result twice must materialize it first.
    """
    return df.repartitionByRange(*keys, *order_by).withColumn(
        BLOCK_COLUMN, spark_partition_id()
    )


def block_window(keys: Sequence[str], order_by: Order) -> WindowSpec:
    """Return an ordered window partitioned by block and key."""
    return Window.partitionBy(BLOCK_COLUMN, *keys).orderBy(*order_by)


def running_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def combined(measures: Measures) -> list[Column]:
    """Build an aggregate expression for each measure, aliased to its original column name."""
    return [agg_fn(col(name)).alias(name) for name, agg_fn in measures.items()]


def with_running_sum(
    df: DataFrame, keys: Sequence[str], order_by: Order, value: Column, output_col: str
) -> DataFrame:
    """Add the running sum of ``value`` per key, including the current row. Nulls count as 0."""
    window = block_window(keys, order_by)
    local_sum = coalesce(F.sum(value).over(running_frame(window)), lit(0))
    blocks_df, summary_df = _summarize_blocks(
        assign_range_blocks(df, keys, order_by).withColumn(output_col, local_sum),
        window,
    )
    carry_df = summary_df.withColumn(
        "_carry", F.sum(output_col).over(before(_block_summary_window(keys)))
    )
    total = col(output_col) + coalesce("_carry", lit(0))
    return _join_carry(blocks_df, carry_df, keys).select(
        *df.columns, total.alias(output_col)
    )


def with_position(
    df: DataFrame, keys: Sequence[str], order_by: Order, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each key, as a bigint."""
    return with_running_sum(df, keys, order_by, lit(1), output_col)


def with_running_max(
    df: DataFrame, keys: Sequence[str], order_by: Order, value: Column, output_col: str
) -> DataFrame:
    """Add the running maximum of ``value`` per key, including the current row."""
    window = block_window(keys, order_by)
    local_max = F.max(value).over(running_frame(window))
    blocks_df, summary_df = _summarize_blocks(
        assign_range_blocks(df, keys, order_by).withColumn(output_col, local_max),
        window,
    )
    carry_df = summary_df.withColumn(
        "_carry", F.max(output_col).over(before(_block_summary_window(keys)))
    )
    return _join_carry(blocks_df, carry_df, keys).select(
        *df.columns, greatest(output_col, "_carry").alias(output_col)
    )


def aggregate_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    tracked_cols: Sequence[str],
    measures: Measures,
) -> DataFrame:
    """Aggregate ``measures`` over each run of consecutive rows with equal ``tracked_cols``, using null-safe equality.

    ``run_number`` is the 0-based run index within each key, and ``is_last_run`` marks the key's final run.
    """
    window = block_window(keys, order_by)
    summary_window = _block_summary_window(keys)
    run_window = block_window(keys, ["_run"])
    state = struct(*tracked_cols)
    partial_runs_df = (
        assign_range_blocks(df, keys, order_by)
        .withColumn("_before", lag(state).over(window))
        .withColumn(
            "_run", count_if(col("_before") != state).over(running_frame(window))
        )
        .groupBy(BLOCK_COLUMN, *keys, "_run", *tracked_cols)
        .agg(*combined(measures))
        .withColumn("_opening", first(state).over(unbounded_frame(run_window)))
        .withColumn("_last_run", F.max("_run").over(unbounded_frame(run_window)))
    )
    blocks_df, summary_df = _summarize_blocks(partial_runs_df, run_window)

    boundary_changes = count_if(col("_before") != col("_opening")).over(
        running_frame(summary_window)
    )
    carry_df = (
        summary_df.withColumn("_before", lag(state).over(summary_window))
        .withColumn(
            "offset",
            zeroifnull(F.sum("_run").over(before(summary_window))) + boundary_changes,
        )
        .withColumn(
            "last_run",
            F.max(col("offset") + col("_run")).over(unbounded_frame(summary_window)),
        )
        .withColumn(
            "_carry",
            when(
                count("*").over(unbounded_frame(summary_window)) > 1,
                struct("offset", "last_run"),
            ),
        )
    )
    run_number = col("_run") + zeroifnull("_carry.offset")
    is_last_run = run_number == coalesce("_carry.last_run", "_last_run")
    return (
        _join_carry(blocks_df, carry_df, keys)
        .groupBy(
            *keys,
            run_number.alias("run_number"),
            *tracked_cols,
            is_last_run.alias("is_last_run"),
        )
        .agg(*combined(measures))
    )


def with_rolling_sum(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    value: Column,
    window_size: int,
    output_col: str,
    chunk_rows: int = ROLLING_CHUNK_ROWS,
) -> DataFrame:
    """Add the rolling sum of an integer ``value`` over the current row and up to ``window_size - 1`` preceding rows.

    Nulls count as 0. ``position_col`` comes from ``with_position``. Rows are summed in overlapping chunks, each
    including a copy of the preceding rows it needs.
    """
    chunk_rows = max(chunk_rows, window_size)
    primary_chunk = expr(f"({position_col} - 1) DIV {chunk_rows}")
    last_chunk = expr(f"({position_col} + {window_size} - 2) DIV {chunk_rows}")
    chunk_window = Window.partitionBy(*keys, "_chunk").orderBy(position_col)
    return (
        df.withColumn("_chunk", explode(sequence(primary_chunk, last_chunk)))
        .withColumn(
            "_total", coalesce(F.sum(value).over(running_frame(chunk_window)), lit(0))
        )
        .withColumn(
            output_col, col("_total") - lag("_total", window_size, 0).over(chunk_window)
        )
        .filter(col("_chunk") == primary_chunk)
        .drop("_chunk", "_total")
    )


def longest_streak(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    condition: Column,
    sums: Sequence[str] = (),
    block: Column | None = None,
) -> DataFrame:
    """Compute each key's ``longest_streak`` of consecutive rows matching ``condition``.

    Also returns ``row_count``, ``qualifying_rows`` and the totals of any ``sums`` columns. A null condition breaks
    a streak. Each block reports its longest, leading and trailing runs, which is enough to merge runs across
    blocks. To skip sampling and range partitioning, pass a ``block`` number that is non-decreasing in sort order,
    such as the month of the sort date.
    """
    is_match = coalesce(condition, lit(False))
    sum_exprs = [
        F.sum(name).alias(name) for name in ("row_count", "qualifying_rows", *sums)
    ]
    runs_df = (
        (
            assign_range_blocks(df, keys, order_by)
            if block is None
            else df.withColumn(BLOCK_COLUMN, block)
        )
        .withColumns({"row_count": lit(1), "qualifying_rows": is_match.cast("int")})
        .withColumn(
            "_misses",
            count_if(~is_match).over(running_frame(block_window(keys, order_by))),
        )
        .groupBy(BLOCK_COLUMN, *keys, "_misses")
        .agg(*sum_exprs)
    )
    summary_df = runs_df.groupBy(BLOCK_COLUMN, *keys).agg(
        *sum_exprs,
        struct(
            BLOCK_COLUMN,
            F.max(when(col("_misses") == 0, col("qualifying_rows")).otherwise(0)).alias(
                "head"
            ),
            max_by("qualifying_rows", "_misses").alias("tail"),
            F.max("qualifying_rows").alias("longest"),
            (F.max("_misses") == 0).alias("unbroken"),
        ).alias("_ends"),
    )

    def merge_block(acc: Column, block: Column) -> Column:
        merged_length = acc["open"] + block["head"]
        return struct(
            when(block["unbroken"], merged_length)
            .otherwise(block["tail"])
            .alias("open"),
            greatest(acc["longest"], merged_length, block["longest"]).alias("longest"),
        )

    zero = lit(0).cast("bigint")
    streak = aggregate(
        sort_array(collect_list("_ends")),
        struct(zero.alias("open"), zero.alias("longest")),
        merge_block,
    )
    return summary_df.groupBy(*keys).agg(
        *sum_exprs, streak["longest"].alias("longest_streak")
    )


def _block_summary_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window over each key's block summaries. They go to one task, but there is at most one per block.

    ``_is_last`` is true for every summary. Including it avoids Spark's unpartitioned window warning with no keys.
    """
    return Window.partitionBy("_is_last", *keys).orderBy(BLOCK_COLUMN)


def _summarize_blocks(
    blocks_df: DataFrame, window: WindowSpec
) -> tuple[DataFrame, DataFrame]:
    """Materialize the blocks and return them with their summaries: the last row for each key in each block."""
    blocks_df = materialize(
        blocks_df.withColumn("_is_last", lead(BLOCK_COLUMN).over(window).isNull())
    )
    return blocks_df, blocks_df.filter("_is_last")


def _join_carry(
    blocks_df: DataFrame, carry_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Broadcast join ``_carry`` onto the rows with the same block and key.

    Only a block's first and last keys can span other blocks, so at most two rows per block are broadcast.
    """
    join_keys = [BLOCK_COLUMN, *keys]
    carry_df = carry_df.filter(col("_carry").isNotNull()).select(
        struct(*join_keys).alias("_owner"), "_carry"
    )
    return blocks_df.join(
        broadcast(carry_df),
        [col(name).eqNullSafe(col("_owner")[name]) for name in join_keys],
        "left",
    )
