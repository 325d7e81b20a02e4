"""Aggregate at multiple grains in a single pass over the input."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, grouping_id, when
from pyspark.sql.types import StringType

from rollforward.session import session_settings
from rollforward.sources.scratch import materialize

OVERALL_LABEL = "(overall)"

# A sort or distinct count (one entry per row and level) needs about 10x its compressed input size in memory.
TASK_BYTES = 8 << 20
_TASK_SIZE_CONFIGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)


def aggregate_grouping_sets(
    df: DataFrame,
    levels: Mapping[str, Sequence[str]],
    measures: Mapping[str, Column],
    task_bytes: int = TASK_BYTES,
) -> DataFrame:
    """Aggregate ``measures`` for each grouping set in ``levels``, with the set's name in ``aggregation_level``.

    Rolled-up string columns are set to ``(overall)`` and other rolled-up columns are null. Nulls in the input form
    their own group and stay null.

    The result is eagerly materialized to shared storage. During that job, input splits and coalesced shuffle
    partitions target ``task_bytes`` per task. A larger row group or partition runs as a single task.
    """
    group_cols = list(
        dict.fromkeys(name for grain in levels.values() for name in grain)
    )

    def is_level(grain: Sequence[str]) -> Column:
        return col("_rolled_up") == sum(
            1 << bit
            for bit, name in enumerate(reversed(group_cols))
            if name not in grain
        )

    def apply_overall_label(name: str) -> Column:
        if not isinstance(df.schema[name].dataType, StringType):
            return col(name)
        levels_with_col = [level for level, grain in levels.items() if name in grain]
        return (
            when(col("aggregation_level").isin(levels_with_col), col(name))
            .otherwise(OVERALL_LABEL)
            .alias(name)
        )

    aggregated_df = (
        df.groupingSets([list(grain) for grain in levels.values()], *group_cols)
        .agg(
            grouping_id().alias("_rolled_up"),
            *[measure.alias(name) for name, measure in measures.items()],
        )
        .withColumn(
            "aggregation_level",
            coalesce(*[when(is_level(grain), name) for name, grain in levels.items()]),
        )
        .select("aggregation_level", *map(apply_overall_label, group_cols), *measures)
    )
    with session_settings(
        df.sparkSession, dict.fromkeys(_TASK_SIZE_CONFIGS, str(task_bytes))
    ):
        return materialize(aggregated_df)
