"""Incremental updates to an SCD Type 2 history table.

The table is partitioned by each version's end period, so all open versions are in one partition and an update
neither reads nor rewrites previously closed versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rollforward.operators.scd2 import Dimension, history_as_of, scd2_step
from rollforward.sources.ledger import MissingSnapshotError
from rollforward.sources.scratch import cached
from rollforward.sources.tables import Table
from rollforward.sources.warehouse import Warehouse


def apply_snapshot_to_history(
    warehouse: Warehouse,
    table: Table,
    dimension: Dimension,
    snapshot: DataFrame,
    period: int,
) -> None:
    """Apply the snapshot for ``period`` to the history, whose latest period must be ``period`` or ``period - 1``."""
    latest_period = max(warehouse.partitions(table), default=period - 1)
    if latest_period < period - 1:
        raise MissingSnapshotError(
            f"{table.name} ends with {latest_period}; load {latest_period + 1} first"
        )
    if latest_period > period:
        raise ValueError(
            f"{table.name} has reached {latest_period}; rebuild it to go back to {period}"
        )
    prev_open_df = history_as_of(
        warehouse.read(table).filter(col(dimension.end) >= period - 1),
        dimension,
        period - 1,
    )
    with cached(scd2_step(prev_open_df, snapshot, dimension, period)) as versions:
        warehouse.replace_partitions(table, versions, [period - 1, period])
