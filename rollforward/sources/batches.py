"""Append-only tables that store each batch in a new Parquet directory, leaving existing data untouched.

A segment's data files are written first, then committed atomically by an empty marker whose name records the batch
range. A compacted segment supersedes the segments it covers. Files are never modified or deleted, so a failure at
any point cannot lose or duplicate data, and concurrent readers are unaffected.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct, to_json, xxhash64

from rollforward.operators.joins import union_all
from rollforward.session import session_settings
from rollforward.sources.files import Folder
from rollforward.sources.tables import BATCH_NUMBER, Table

TARGET_FILE_BYTES = 128 << 20

# Number of same-tier segments compacted into one. Tiered compaction keeps both write amplification and the segment
# count logarithmic in the number of batches.
FAN_IN = 16


class CompactionMismatchError(RuntimeError):
    """Raised when compacted output does not match its source rows."""


class BatchSegment(NamedTuple):
    """A segment containing batches ``first`` through ``last``, stored in ``folder``. ``name`` is the last batch's name.

    If two segments cover the same batch range, the higher ``generation`` takes precedence.
    """

    first: int
    last: int
    generation: int
    name: str
    folder: str


@dataclass(frozen=True)
class BatchLog:
    """A table's segment log under ``path``. Supports a single writer, with concurrent readers and compaction."""

    spark: SparkSession
    path: str
    table: Table

    def parts(self) -> list[BatchSegment]:
        """Return the minimal list of segments that covers every batch exactly once, in batch order."""
        longest_by_start = {part.first: part for part in sorted(self._all_parts())}
        parts, next_batch = [], 1
        while next_batch in longest_by_start:
            parts.append(longest_by_start[next_batch])
            next_batch = parts[-1].last + 1
        return parts

    def superseded(self) -> list[str]:
        """Return the paths of superseded segments. They can be deleted once no running query reads them."""
        return [
            self._folder_of(part)
            for part in sorted({*self._all_parts()} - {*self.parts()})
        ]

    def read(self, partition_filter: Column | None = None) -> DataFrame:
        """Read the table, merging rows by key. ``partition_filter`` is a predicate on the partition column."""
        return self._folded(self.parts(), partition_filter)

    def files(self) -> DataFrame:
        """Return the stored rows unmerged, with their partition column, ``file_path`` and ``file_size``."""
        return self._scan(self.parts(), "_metadata.file_path", "_metadata.file_size")

    def add(self, df: DataFrame, name: str) -> None:
        """Append a batch idempotently, skipping it if a batch with the same name is already committed."""
        if any(part.name == name for part in self._all_parts()):
            # Evaluate the batch anyway: a streaming query only saves its state when the batch is computed.
            df.write.mode("append").format("noop").save()
            return
        folder = self._write(df)
        batch_number = self._next_number()
        self._commit(batch_number, batch_number, name, folder)

        compaction_span = 1
        while batch_number % (compaction_span * FAN_IN) == 0:
            compaction_span *= FAN_IN
        if (
            len(
                recent_parts := [
                    part
                    for part in self.parts()
                    if part.first > batch_number - compaction_span
                ]
            )
            > 1
        ):
            self._commit(
                recent_parts[0].first,
                batch_number,
                name,
                self._rewrite(recent_parts, TARGET_FILE_BYTES),
            )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may itself read from the table."""
        folder = self._write(df)
        self._commit(1, self._next_number(), "", folder)

    def compact(self, target_file_bytes: int = TARGET_FILE_BYTES) -> None:
        """Compact the table into one segment, with files of roughly the target size in each partition."""
        if parts := self.parts():
            self._commit(
                1,
                parts[-1].last,
                parts[-1].name,
                self._rewrite(parts, target_file_bytes),
            )

    def _rewrite(self, parts: list[BatchSegment], target_file_bytes: int) -> str:
        """Rewrite the segments to a new directory and verify the row count and checksum against the source."""
        df = self._folded(parts)
        settings = {
            "spark.sql.adaptive.enabled": "true",
            "spark.sql.adaptive.coalescePartitions.enabled": "true",
            "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_file_bytes),
        }
        with session_settings(self.spark, settings):
            folder = self._write(df, rebalance=True)
        checksum = [
            count("*"),
            F.sum(xxhash64(to_json(struct(*self.table.names))).cast("decimal(38, 0)")),
        ]
        if (
            df.agg(*checksum).first()
            != self._folded([BatchSegment(0, 0, 0, "", folder)]).agg(*checksum).first()
        ):
            raise CompactionMismatchError(
                f"the compacted copy of {self.table.name} differs from it, and is not used"
            )
        return folder

    def _write(self, df: DataFrame, rebalance: bool = False) -> str:
        table = self.table
        df = self._with_partition(df)
        folder = uuid.uuid4().hex
        partition_cols = [table.partition_by] if table.partition_by else []
        if rebalance:
            df = df.hint("rebalance", *partition_cols)
        if table.sort_by:
            df = df.sortWithinPartitions(*partition_cols, *table.sort_by)
        df.write.partitionBy(*partition_cols).parquet(f"{self.path}/parts/{folder}")
        return folder

    def _with_partition(self, df: DataFrame) -> DataFrame:
        table, df = self.table, self.table.conformed(df)
        return (
            df.withColumn(table.partition_by, table.partition_value())
            if table.partition_value
            else df
        )

    def _folded(
        self, parts: list[BatchSegment], partition_filter: Column | None = None
    ) -> DataFrame:
        df = (
            self._scan(parts)
            if partition_filter is None
            else self._scan(parts).filter(partition_filter)
        )
        return self.table.conformed(self.table.folded(df) if len(parts) > 1 else df)

    def _scan(self, parts: list[BatchSegment], *metadata: str) -> DataFrame:
        schema = self._with_partition(self.table.no_rows(self.spark)).schema

        def read(paths: list[str], batch_number: int) -> DataFrame:
            df = self.spark.read.schema(schema).parquet(*paths)
            return df.selectExpr(
                *schema.names, f"{batch_number} AS {BATCH_NUMBER}", *metadata
            )

        return union_all(
            [read([self._folder_of(part)], part.last) for part in parts]
            or [read([], 0).limit(0)]
        )

    def _folder_of(self, part: BatchSegment) -> str:
        return f"{self.path}/parts/{part.folder}"

    def _next_number(self) -> int:
        return 1 + max((part.last for part in self._all_parts()), default=0)

    def _all_parts(self) -> list[BatchSegment]:
        markers = (
            marker.split("+")
            for marker in Folder(self.spark, f"{self.path}/markers").names()
        )
        return [
            BatchSegment(*map(int, numbers), name, folder)
            for *numbers, name, folder in markers
        ]

    def _commit(self, first: int, last: int, name: str, folder: str) -> None:
        part = BatchSegment(first, last, len(self._all_parts()), name, folder)
        (Folder(self.spark, f"{self.path}/markers") / "+".join(map(str, part))).create()
