"""Tests for batch-appended tables: idempotent replays, merging, compaction and mid-operation failures."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pytest

from rollforward.sources import batches
from rollforward.sources.batches import BatchLog, CompactionMismatchError
from rollforward.sources.tables import Table, latest_wins, sum_aggregations
from tests.comparing import assert_same_rows

EVENTS = Table(
    "events", "day int, name string, amount bigint", partition_by="day", in_batches=True
)
TOTALS = replace(EVENTS, key=["day", "name"], fold=lambda: sum_aggregations("amount"))
STATES = replace(TOTALS, fold=latest_wins)


def add(warehouse, table, batch_name, *rows):
    warehouse.add_batch(
        table,
        warehouse.spark.createDataFrame(list(rows), table.columns).coalesce(1),
        batch_name,
    )


def snapshot_parquet_files(warehouse) -> set[tuple]:
    return {
        (path, path.stat().st_mtime_ns)
        for path in Path(warehouse.location).rglob("*.parquet")
    }


@pytest.mark.parametrize(
    ("table", "amounts"), [(EVENTS, [5, 2]), (TOTALS, [7]), (STATES, [2])]
)
def test_add_batch_is_idempotent_and_preserves_existing_files(
    warehouse, table, amounts
):
    assert warehouse.read(table).collect() == []
    add(warehouse, table, "z", (1, "a", 5), (None, "b", 1))
    files_before = snapshot_parquet_files(warehouse)
    for batch_name in ("a", "a", "z"):
        add(warehouse, table, batch_name, (1, "a", 2))
    add(warehouse, table, "empty")
    assert len(
        snapshot_parquet_files(warehouse) - files_before
    ) == 1 and files_before < snapshot_parquet_files(warehouse)
    assert_same_rows(
        warehouse.read(table),
        [(None, "b", 1), *((1, "a", amount) for amount in amounts)],
    )
    assert_same_rows(warehouse.read(table, [None, 2]), [(None, "b", 1)])


def test_parts_merge_incrementally_after_table_overwrite(spark, warehouse, monkeypatch):
    monkeypatch.setattr(batches, "FAN_IN", 2)
    add(warehouse, TOTALS, "replaced", (1, "a", 1000))
    warehouse.replace(TOTALS, spark.createDataFrame([(1, "a", 100)], TOTALS.columns))
    for batch_number in range(3, 8):
        add(warehouse, TOTALS, f"batch-{batch_number}", (1, "a", 1))
    add(warehouse, TOTALS, "batch-3", (1, "a", 1))
    assert [part[:2] for part in warehouse.batches(TOTALS).parts()] == [
        (1, 4),
        (5, 6),
        (7, 7),
    ]
    assert_same_rows(warehouse.read(TOTALS), [(1, "a", 105)])


def test_compaction_commits_only_after_validation_and_allows_concurrent_appends(
    warehouse, monkeypatch
):
    rows = [(1, "a", 1), (None, None, None)]
    batch_log = warehouse.batches(EVENTS)
    original_write = BatchLog._write
    for batch_name in ("first", "second"):
        add(warehouse, EVENTS, batch_name, *rows)

    monkeypatch.setattr(
        BatchLog,
        "_write",
        lambda self, df, **options: original_write(self, df.fillna("x"), **options),
    )
    with pytest.raises(CompactionMismatchError):
        batch_log.compact()
    assert_same_rows(batch_log.read(), rows * 2)
    assert batch_log.superseded() == []

    def write_with_concurrent_append(self, df, **options):
        monkeypatch.undo()
        add(warehouse, EVENTS, "third", (2, "b", 1))
        return original_write(self, df, **options)

    monkeypatch.setattr(BatchLog, "_write", write_with_concurrent_append)
    batch_log.compact()
    assert_same_rows(batch_log.read(), [*rows * 2, (2, "b", 1)])
    assert len(batch_log.superseded()) == 2 and len(batch_log.read().inputFiles()) == 3
