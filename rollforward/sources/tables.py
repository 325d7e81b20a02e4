"""Table definitions shared by all storage backends."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, max_by, pmod
from pyspark.sql.types import StructType

from rollforward.sources.scratch import cached

# Sequence column that orders rows with the same key during a merge.
BATCH_NUMBER = "_batch"
# Column in running-total tables that lets a store with in-place updates detect an already applied batch.
LAST_BATCH = "last_batch"


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema, constraints and file layout.

    Attributes:
        columns: the schema as a Spark DDL string.
        key: the primary key columns, used for upsert matching and data quality checks.
        domains: the allowed values per column.
        partition_by: the partition column.
        partition_value: derives the partition column when it isn't in ``columns``. For upserted tables, it must
            depend only on the key.
        partition_follows_key: whether a key always maps to the same partition.
        bucket_by: the column that files are hash-bucketed on.
        sort_by: the sort columns within each file.
        in_batches: whether the table is written with ``add_batch``.
        fold: returns the aggregations that merge rows with the same key across batches. Other columns come from
            the latest batch. If unset, keys must be unique across batches.
    """

    name: str
    columns: str
    key: Sequence[str] = ()
    domains: Mapping[str, Sequence[object]] = field(default_factory=dict)
    partition_by: str | None = None
    partition_value: Callable[[], Column] | None = None
    partition_follows_key: bool = True
    bucket_by: str | None = None
    sort_by: Sequence[str] = ()
    in_batches: bool = False
    fold: Callable[[], Mapping[str, Column]] | None = None

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    @property
    def names(self) -> list[str]:
        return self.schema.fieldNames()

    def no_rows(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return self.conformed(
            spark.range(0).selectExpr(*[f"NULL AS `{name}`" for name in self.names])
        )

    def conformed(self, df: DataFrame) -> DataFrame:
        """Select and cast the columns of ``df`` to match the table's schema."""
        column_types = {
            column.name: column.dataType.simpleString() for column in self.schema
        }
        return df.selectExpr(
            *[
                f"CAST(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in column_types.items()
            ]
        )

    def folded(self, df: DataFrame) -> DataFrame:
        """Merge rows by key across batches if ``fold`` is set. ``df`` must include the ``BATCH_NUMBER`` column."""
        if self.fold is None:
            return df
        aggs = {
            name: max_by(name, BATCH_NUMBER)
            for name in self.names
            if name not in self.key
        } | {**self.fold()}
        return df.groupBy(*self.key).agg(
            *[expr.alias(name) for name, expr in aggs.items()]
        )


class KeyedStore(Protocol):
    """Storage interface for keyed tables, implemented by ``Warehouse`` and ``Database``."""

    def create(self, table: Table) -> None: ...

    def read(self, table: Table) -> DataFrame: ...

    def upsert(self, table: Table, df: DataFrame) -> None: ...

    def add_batch(self, table: Table, df: DataFrame, batch_name: str) -> None: ...


def latest_wins() -> dict[str, Column]:
    """Return no merge aggregations, so every column takes its latest value (upsert semantics)."""
    return {}


def sum_aggregations(*columns: str) -> dict[str, Column]:
    """Return merge aggregations that sum per-batch increments into running totals."""
    return {name: F.sum(name) for name in columns}


def upsert_batch(
    store: KeyedStore, table: Table, df: DataFrame, batch_name: str
) -> None:
    """Implement ``add_batch`` for a store with atomic, in-place upserts."""
    df = table.conformed(df.withColumn(LAST_BATCH, lit(batch_name)))
    if table.fold in (None, latest_wins):
        store.upsert(table, df)
        return
    with cached(df):
        stored_df = store.read(table).join(df, list(table.key), "left_semi")
        if (
            LAST_BATCH not in table.names
            or not stored_df.agg(bool_or(col(LAST_BATCH) == batch_name)).first()[0]
        ):
            union_df = df.withColumn(BATCH_NUMBER, lit(1)).unionByName(
                stored_df.withColumn(BATCH_NUMBER, lit(0))
            )
            store.upsert(table, table.conformed(table.folded(union_df)))


def hash_bucket(buckets: int, *columns: str) -> Column:
    """Return the row's zero-based bucket ID, matching the hashing used by Spark's bucketed file tables."""
    return pmod(F.hash(*columns), lit(buckets))
