"""Incremental loads by period, with a ledger that tracks completed periods."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from itertools import dropwhile
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, lit

from rollforward.sources.tables import Table
from rollforward.sources.warehouse import Warehouse

Period = TypeVar("Period", int, date)

LOAD_LEDGER = Table("load_ledger", "job string, period string, finished_at timestamp")

log = logging.getLogger(__name__)


class MissingSnapshotError(RuntimeError):
    """Raised when a load depends on a period that was skipped."""


def days(start_date: date, end_date: date) -> list[date]:
    """Return all dates from ``start_date`` to ``end_date``, inclusive."""
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def read_snapshot(warehouse: Warehouse, table: Table, period: Period) -> DataFrame:
    """Read one period of a cumulative table. Raise if it is empty but an earlier period has data."""
    df = warehouse.read(table)
    period_col = col(table.partition_by)
    snapshot = df.filter(period_col == period)
    if snapshot.isEmpty() and not df.filter(period_col < period).isEmpty():
        raise MissingSnapshotError(
            f"{table.name} has earlier snapshots but none for {period}; load that one first"
        )
    return snapshot


def get_finished_periods(warehouse: Warehouse, job: str) -> set[str]:
    """Return the periods recorded in the ledger for ``job``, as strings."""
    return {
        entry.period
        for entry in warehouse.read(LOAD_LEDGER).filter(col("job") == job).collect()
    }


def mark_finished(warehouse: Warehouse, job: str, period: object) -> None:
    """Record that ``job`` has completed all writes for ``period``."""
    entry = {
        "job": lit(job),
        "period": lit(str(period)),
        "finished_at": current_timestamp(),
    }
    warehouse.append(
        LOAD_LEDGER, warehouse.spark.range(1, numPartitions=1).withColumns(entry)
    )


def catch_up(
    warehouse: Warehouse,
    job: str,
    periods: Sequence[Period],
    load_period: Callable[[Period], None],
) -> list[Period]:
    """Run ``load_period`` for every period from the first unfinished one onward, and return the periods loaded.

    A period is marked finished only after ``load_period`` returns, so an interrupted load is retried on the next run.
    """
    finished_periods = get_finished_periods(warehouse, job)
    pending_periods = list(
        dropwhile(lambda period: str(period) in finished_periods, periods)
    )
    for period in pending_periods:
        load_period(period)
        mark_finished(warehouse, job, period)
        log.info("%s: finished %s", job, period)
    return pending_periods
