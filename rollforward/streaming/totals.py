"""Exact distinct counts over a stream, regardless of arrival order.

Deduplication state is stored in a table partitioned by day instead of the streaming state store. Each batch reads only
the days it has rows for. Late rows are never dropped, and a query with a new checkpoint reuses the same state table.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import base64, col, sha2, struct, substring, to_json, unhex

from rollforward.sources.scratch import cached
from rollforward.sources.tables import KeyedStore, Table

DEDUP_KEY = ["day", "identity"]


def define_dedup_state_table(name: str) -> Table:
    """Define a deduplication state table for ``first_sightings``. ``day`` is in days since the Unix epoch."""
    return Table(
        name,
        "day int, identity string",
        key=DEDUP_KEY,
        partition_by="day",
        in_batches=True,
    )


def fingerprint(*columns: Column | str) -> Column:
    """Return a base64-encoded 128-bit hash of the columns' values."""
    return base64(unhex(substring(sha2(to_json(struct(*columns)), 256), 1, 32)))


@contextmanager
def first_sightings(
    store: KeyedStore, seen: Table, rows: DataFrame, batch_name: str
) -> Iterator[DataFrame]:
    """Yield the ``rows`` whose ``(day, identity)`` key is not in any earlier batch. Keys must be unique in ``rows``.

    Keys are added to ``seen`` only after the ``with`` block has written its counts, so a replay before that point
    yields the same rows.
    """
    days = [day for (day,) in rows.select("day").distinct().collect()]
    with cached(
        rows.join(
            store.read(seen).filter(col("day").isin(days)), DEDUP_KEY, "left_anti"
        )
    ) as new_rows:
        yield new_rows
        store.add_batch(seen, new_rows.select(*DEDUP_KEY), batch_name)
