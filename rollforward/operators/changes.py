"""Upserts and change sets. Keys must be unique and non-null on both sides."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct, when

OPERATION_COLUMN = "operation"
INSERT = "insert"
UPDATE = "update"
DELETE = "delete"


def join_old_and_new(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join on ``keys``, packing non-key columns into ``old`` and ``new`` structs (null if unmatched)."""

    def pack_values(df: DataFrame, struct_col: str) -> DataFrame:
        return df.select(
            *keys,
            struct(*[column for column in df.columns if column not in keys]).alias(
                struct_col
            ),
        )

    return pack_values(old_df, "old").join(
        pack_values(new_df, "new"), list(keys), "full"
    )


def upsert(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all source rows, plus the target rows whose keys are not in the source."""
    joined_df = join_old_and_new(target_df, source_df.select(*target_df.columns), keys)
    return (
        joined_df.withColumn("_values", coalesce("new", "old"))
        .select(*keys, "_values.*")
        .select(*target_df.columns)
    )


def compute_change_set(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the changes from ``old_df`` to ``new_df``. Deletes hold old values; inserts and updates hold new ones."""
    before, after = col("old"), col("new")
    operation = (
        when(before.isNull(), INSERT).when(after.isNull(), DELETE).otherwise(UPDATE)
    )
    return (
        join_old_and_new(old_df, new_df.select(*old_df.columns), keys)
        .filter(~before.eqNullSafe(after))
        .select(
            *keys,
            operation.alias(OPERATION_COLUMN),
            coalesce(after, before).alias("_values"),
        )
        .select(*keys, OPERATION_COLUMN, "_values.*")
    )


def apply_changes(
    target_df: DataFrame,
    changes_df: DataFrame,
    keys: Sequence[str],
    matched_df: DataFrame | None = None,
) -> DataFrame:
    """Apply a change set to ``target_df``. This operation is idempotent.

    If known, pass the changed keys that already exist in the target as ``matched_df``. As long as that set is small,
    the target is not shuffled, regardless of the number of inserts.
    """
    upserts_df = changes_df.filter(col(OPERATION_COLUMN) != DELETE).select(
        *target_df.columns
    )
    return target_df.join(
        changes_df if matched_df is None else matched_df, list(keys), "left_anti"
    ).unionByName(upserts_df)
