"""Approximate aggregations using Spark's mergeable sketches, which shuffle bounded summaries instead of raw values."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
)

# 2^14 registers or samples give a standard error of about 0.8%.
PRECISION_BITS = 14

_MERGE_FAN_IN = 256


def distinct_sketch(value_col: str) -> Column:
    """Aggregate a column's distinct values into a HyperLogLog sketch of at most 16 KiB."""
    return hll_sketch_agg(value_col, PRECISION_BITS)


def estimate_distinct(sketch_col: str) -> Column:
    """Aggregate ``distinct_sketch`` results into an estimated distinct count of their union."""
    return hll_sketch_estimate(hll_union_agg(sketch_col))


def estimate_frequent_values(
    df: DataFrame, value: Column, min_share: float, max_error: float
) -> DataFrame:
    """Return string values whose ``estimated_rows`` is at least ``min_share`` of all rows. Values must be non-null.

    The estimation error is at most ``max_error`` times the row count. Per-task sketches are merged in two stages
    to cap the number of sketches that the final task receives.
    """
    max_results = math.ceil(1 / (min_share - max_error))
    max_items_tracked = max(math.ceil(3.5 / max_error), max_results)
    top_items = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {max_results})"
    )
    return (
        df.select(
            value.alias("value"), (spark_partition_id() % _MERGE_FAN_IN).alias("merger")
        )
        .groupBy("merger")
        .agg(
            expr(f"approx_top_k_accumulate(value, {max_items_tracked})").alias(
                "sketch"
            ),
            count("*").alias("rows"),
        )
        # Spark can't combine zero sketches. Group by a constant so that empty input produces no groups.
        .groupBy(lit(True))
        .agg(top_items.alias("top"), F.sum("rows").alias("rows"))
        .select("rows", inline("top").alias("value", "estimated_rows"))
        .filter(col("estimated_rows") >= col("rows") * min_share)
        .drop("rows")
    )


def estimate_top_group_overlap(
    df: DataFrame, group_col: str, member_col: str, top_n: int, pair_cols: Sequence[str]
) -> DataFrame:
    """Estimate distinct members in the intersection (``shared``) and union (``combined``) of each pair of top groups.

    The ``top_n`` groups are chosen by row count, with ties going to the lower group key. ``pair_cols`` names the
    output columns for each pair's lower and higher key. The input is scanned once; pairs are built from the
    selected groups' sketches.
    """
    top_groups_df = (
        df.groupBy(group_col)
        .agg(
            count("*").alias("size"),
            theta_sketch_agg(member_col, PRECISION_BITS).alias("sketch"),
        )
        .orderBy(desc("size"), group_col)
        .limit(top_n)
        .agg(sort_array(collect_list(struct(group_col, "sketch"))).alias("all"))
    )
    a, b = col("a"), col("b")
    union_size = theta_sketch_estimate(
        theta_union(a["sketch"], b["sketch"], PRECISION_BITS)
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection(a["sketch"], b["sketch"])
    )
    return (
        top_groups_df.select("all", posexplode("all").alias("index", "a"))
        .select(a, explode(F.slice("all", col("index") + 2, top_n)).alias("b"))
        .select(
            a[group_col].alias(pair_cols[0]),
            b[group_col].alias(pair_cols[1]),
            intersection_size.alias("shared"),
            union_size.alias("combined"),
        )
        .withColumn("shared", least("shared", "combined"))
    )
