"""Catalog tables and their write operations. All writes except ``append`` are idempotent."""

from __future__ import annotations

import dataclasses
import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_and, col, expr, lit

from rollforward.operators.changes import (
    DELETE,
    OPERATION_COLUMN,
    apply_changes,
    upsert,
)
from rollforward.session import session_settings
from rollforward.sources.batches import BatchLog
from rollforward.sources.files import Folder
from rollforward.sources.scratch import materialize, make_scratch_path
from rollforward.sources.tables import LAST_BATCH, Table, hash_bucket, upsert_batch

FILE_FORMATS = ("parquet", "orc", "json")

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Writing costs far more per byte than shuffling, and opening each file adds overhead, so even small writes are split
# across tasks. Without clustering, each extra task produces extra files, so the minimum task size is larger.
_MIN_CLUSTERED_TASK_SIZE = "4KB"
_MIN_TASK_SIZE = "256KB"


@dataclasses.dataclass(frozen=True)
class Warehouse:
    """A database of declared tables, created on first use.

    With a file format, tables written in batches are managed by a ``BatchLog`` instead of the catalog.

    Attributes:
        location: the root directory, with one subdirectory per table. A session with an in-memory catalog
            recovers existing tables from it.
        table_format: a file format, or a table format such as ``iceberg`` whose catalog is configured in the
            session. File formats commit a write one partition at a time; table formats commit it atomically.
        buckets: the number of buckets for bucketed tables.
    """

    spark: SparkSession
    database: str
    location: str
    table_format: str = "parquet"
    buckets: int = 16

    @classmethod
    def scratch(cls, spark: SparkSession, table_format: str = "parquet") -> Warehouse:
        """Return a new, empty warehouse in the shared scratch directory."""
        return cls(
            spark,
            f"scratch_{uuid.uuid4().hex}",
            make_scratch_path(spark, "warehouse"),
            table_format,
        )

    def name_of(self, table: Table) -> str:
        return f"{self.database}.{table.name}"

    def path_of(self, table: Table) -> str:
        """Return the table's path. Bucketed files don't record the bucket count, so the path includes it."""
        table_dir = f"{self.location}/{table.name}"
        return f"{table_dir}/{self.buckets}-buckets" if table.bucket_by else table_dir

    def batches(self, table: Table) -> BatchLog | None:
        """Return the table's ``BatchLog``, or ``None`` if it doesn't use one."""
        uses_batch_log = table.in_batches and self.table_format in FILE_FORMATS
        return (
            BatchLog(self.spark, self.path_of(table), table) if uses_batch_log else None
        )

    def definition(self, table: Table) -> str:
        """Return the ``CREATE TABLE IF NOT EXISTS`` statement for ``table``."""
        columns = table.columns
        partitions = [table.partition_by] if table.partition_by else []
        clauses = []
        if table.partition_value:
            columns = (
                self._stored_columns(table, table.no_rows(self.spark))
                .schema.toNullable()
                .toDDL()
            )
        if table.bucket_by and self.table_format in FILE_FORMATS:
            sort_columns = ", ".join(table.sort_by or [table.bucket_by])
            clauses.append(
                f"CLUSTERED BY ({table.bucket_by}) SORTED BY ({sort_columns}) INTO {self.buckets} BUCKETS"
            )
        elif table.bucket_by:
            partitions.append(f"bucket({self.buckets}, {table.bucket_by})")
        if partitions:
            clauses.append(f"PARTITIONED BY ({', '.join(partitions)})")
        header = f"CREATE TABLE IF NOT EXISTS {self.name_of(table)} ({columns}) USING {self.table_format}"
        return " ".join(
            [header, *clauses, f"LOCATION {_quote_sql_string(self.path_of(table))}"]
        )

    def create(self, table: Table) -> None:
        """Create the database and the table if they don't exist."""
        if self.batches(table) or self.spark.catalog.tableExists(self.name_of(table)):
            return
        if table.bucket_by:
            layouts = Folder(self.spark, f"{self.location}/{table.name}").names()
            if not all(
                self.path_of(table).endswith(f"/{layout}") for layout in layouts
            ):
                raise ValueError(
                    f"{table.name} is stored in {', '.join(layouts)}, not in {self.buckets}"
                )
        folder = Folder(self.spark, self.path_of(table))
        folder.create()
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {_quote_sql_string(self.location)}"
        )
        self.spark.sql(self.definition(table))
        if self.table_format in FILE_FORMATS and table.partition_by and folder.names():
            self.spark.catalog.recoverPartitions(self.name_of(table))

    def read(
        self, table: Table, partitions: Sequence[object] | None = None
    ) -> DataFrame:
        """Read the table, optionally filtered to the given partitions."""
        predicate = (
            None
            if partitions is None
            else _null_safe_isin(col(table.partition_by), partitions)
        )
        if batch_log := self.batches(table):
            return batch_log.read(predicate)
        self.create(table)
        self.spark.catalog.refreshTable(self.name_of(table))
        df = self.spark.table(self.name_of(table))
        return (df if predicate is None else df.filter(predicate)).selectExpr(
            *table.names
        )

    def partitions(
        self, table: Table, first: object = None, last: object = None
    ) -> list:
        """List the non-empty partitions in arbitrary order, optionally from ``first`` to ``last`` inclusive."""
        if (
            self.table_format in FILE_FORMATS
            and not Folder(self.spark, self.path_of(table)).names()
        ):
            return []
        df = self.read(table)
        if first is not None:
            df = df.filter(_partition(table) >= first)
        return list(
            _collect_partition_values(
                table, df if last is None else df.filter(_partition(table) <= last)
            )
        )

    def add_batch(self, table: Table, df: DataFrame, batch_name: str) -> None:
        """Write a micro-batch idempotently. Keys must be unique within the batch."""
        if batch_log := self.batches(table):
            batch_log.add(df.withColumn(LAST_BATCH, lit(batch_name)), batch_name)
        else:
            upsert_batch(self, table, df, batch_name)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to the table."""
        self.create(table)
        self._arranged(table, df, cluster=False).write.insertInto(self.name_of(table))

    def replace(self, table: Table, df: DataFrame, cluster: bool = True) -> None:
        """Overwrite the entire table with ``df``.

        ``cluster`` shuffles the rows into a few evenly sized files per partition and bucket. Disable it when
        every task already writes a large amount of data to each partition.
        """
        if batch_log := self.batches(table):
            batch_log.replace(df)
        else:
            self._overwrite(table, df, "static", cluster)

    def replace_partitions(
        self, table: Table, df: DataFrame, partitions: Sequence[object] = ()
    ) -> None:
        """Overwrite only the partitions present in ``df``, which may read from the same table.

        Any of the listed ``partitions`` that receive no rows are truncated.
        """
        existing = self._filled_partitions(table, partitions)
        to_truncate = (
            existing - _collect_partition_values(table, df) if existing else set()
        )
        self._overwrite(table, df, "dynamic")
        self._empty(table, to_truncate)

    def upsert(self, table: Table, df: DataFrame) -> None:
        """Insert rows with new keys and replace rows with existing keys. Keys must be unique in ``df``.

        With a file format, only the partitions present in ``df`` are rewritten.
        """
        self.create(table)
        if self.table_format not in FILE_FORMATS:
            self._merge_into(table, df)
        elif self.batches(table) or not table.partition_by:
            self.replace(table, materialize(upsert(self.read(table), df, table.key)))
        elif affected_partitions := list(_collect_partition_values(table, df)):
            self._overwrite(
                table,
                upsert(self.read(table, affected_partitions), df, table.key),
                "dynamic",
            )

    def apply_changes(self, table: Table, changes: DataFrame) -> None:
        """Apply a materialized change set of inserts, updates and deletes to the affected partitions.

        A row may move to another partition. Unless ``table.partition_follows_key``, the stored keys are scanned
        to find each changed row's current partition.
        """
        partition_changes = changes.select(
            _partition(table).alias("partition"),
            (col(OPERATION_COLUMN) == DELETE).alias("leaves"),
        )
        matched_keys = None
        if not table.partition_follows_key:
            stored_keys = self.read(table).select(
                *table.key, _partition(table).alias("_partition")
            )
            matched_keys = materialize(
                stored_keys.join(changes.hint("merge"), list(table.key), "left_semi")
            )
            partition_changes = partition_changes.union(
                matched_keys.select("_partition", lit(True))
            )
        affected_partitions = dict(
            partition_changes.groupBy("partition").agg(bool_and("leaves")).collect()
        )
        if not affected_partitions:
            return
        merged = apply_changes(
            self.read(table, list(affected_partitions)),
            changes,
            table.key,
            matched_keys,
        )
        delete_only_partitions = {
            value for value, only_deletes in affected_partitions.items() if only_deletes
        }
        to_truncate = (
            delete_only_partitions - _collect_partition_values(table, merged)
            if delete_only_partitions
            else set()
        )
        self._overwrite(table, merged, "dynamic")
        self._empty(table, to_truncate)

    def _merge_into(self, table: Table, df: DataFrame) -> None:
        merge_condition = expr(
            " AND ".join(f"{table.name}.{name} = incoming.{name}" for name in table.key)
        )
        writer = (
            self._stored_columns(table, df)
            .alias("incoming")
            .mergeInto(self.name_of(table), merge_condition)
        )
        writer.whenMatched().updateAll().whenNotMatched().insertAll().merge()

    def _overwrite(
        self, table: Table, df: DataFrame, mode: str, cluster: bool = False
    ) -> None:
        self.create(table)
        writer = self._arranged(table, df, cluster).write
        if not table.partition_by:
            writer.insertInto(self.name_of(table), overwrite=True)
            return
        settings = {
            "spark.sql.sources.partitionOverwriteMode": mode,
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": (
                _MIN_CLUSTERED_TASK_SIZE if cluster else _MIN_TASK_SIZE
            ),
        }
        with session_settings(df.sparkSession, settings):
            writer.insertInto(self.name_of(table), overwrite=True)

    def _filled_partitions(
        self, table: Table, partitions: Sequence[object]
    ) -> set[object]:
        """Return the ``partitions`` that may contain rows. File formats use directory names to avoid a scan."""
        if self.table_format not in FILE_FORMATS:
            return _collect_partition_values(table, self.read(table, partitions))
        stored_values = {
            unquote(name).partition("=")[2]
            for name in Folder(self.spark, self.path_of(table)).names()
        }
        return {
            value
            for value in partitions
            if (_NULL_PARTITION if value is None else str(value)) in stored_values
        }

    def _empty(self, table: Table, partitions: set[object]) -> None:
        """Truncate each partition explicitly, since dynamic overwrite skips partitions with no incoming rows."""
        nulls = ", ".join("NULL" for name in table.names if name != table.partition_by)
        for value in partitions - {None}:
            target = f"{self.name_of(table)} PARTITION ({table.partition_by} = {_quote_sql_string(str(value))})"
            with session_settings(
                self.spark, {"spark.sql.sources.partitionOverwriteMode": "static"}
            ):
                self.spark.sql(f"INSERT OVERWRITE {target} SELECT {nulls} LIMIT 0")
        if None in partitions:
            # Spark can't address the null partition of a numeric column, so this rare case rewrites the table.
            self.replace(
                table,
                materialize(self.read(table).filter(_partition(table).isNotNull())),
            )

    def _stored_columns(self, table: Table, df: DataFrame) -> DataFrame:
        """Select columns in storage order. Inserts are positional, and file tables store the partition column last."""
        columns = table.names
        if table.partition_value:
            return df.select(
                *columns, table.partition_value().alias(table.partition_by)
            )
        if table.partition_by and self.table_format in FILE_FORMATS:
            columns = [
                *(name for name in columns if name != table.partition_by),
                table.partition_by,
            ]
        return df.selectExpr(*columns)

    def _arranged(self, table: Table, df: DataFrame, cluster: bool) -> DataFrame:
        """Distribute and sort rows for writing. Rebalancing splits a large partition or bucket across tasks."""
        df = self._stored_columns(table, df)
        partition_columns = [table.partition_by] if table.partition_by else []
        if table.bucket_by:
            df = df.withColumn("_bucket", hash_bucket(self.buckets, table.bucket_by))
            return (
                df.hint("rebalance", *partition_columns, "_bucket") if cluster else df
            ).drop("_bucket")
        if cluster and partition_columns:
            df = df.hint("rebalance", *partition_columns)
        return (
            df.sortWithinPartitions(*partition_columns, *table.sort_by)
            if table.sort_by
            else df
        )


def _partition(table: Table) -> Column:
    return table.partition_value() if table.partition_value else col(table.partition_by)


def _collect_partition_values(table: Table, df: DataFrame) -> set[object]:
    return {value for (value,) in df.select(_partition(table)).distinct().collect()}


def _null_safe_isin(column: Column, values: Sequence[object]) -> Column:
    in_values = column.isin([value for value in values if value is not None])
    return in_values | column.isNull() if None in values else in_values


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
