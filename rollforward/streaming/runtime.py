"""Helpers for starting streaming queries and reading their metrics."""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rollforward.functions.times import to_interval_string
from rollforward.session import session_settings

# Name of the observed input metrics in each batch's progress report.
INPUT_OBSERVATION_NAME = "input"

STREAM_SETTINGS = {
    # Store state on disk rather than on the heap, and upload only each batch's changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Pre-aggregate a hot key's hits into a few sessions before the shuffle.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class StreamOptions:
    """Runtime options for a streaming query.

    Attributes:
        checkpoint: a directory on shared storage. A query restarted with the same checkpoint resumes from it.
        interval: the trigger interval. With ``None``, the query processes all available data and then stops.
        state_partitions: the number of state store partitions, fixed when the query first starts. Each costs one
            commit per batch regardless of its size. Defaults to one per core.
    """

    checkpoint: str
    interval: timedelta | None = timedelta(seconds=10)
    state_partitions: int | None = None

    @property
    def name(self) -> str:
        """The query name, stable across restarts and unique per checkpoint."""
        return f"stream_{hashlib.sha256(self.checkpoint.rstrip('/').encode()).hexdigest()[:12]}"

    def batch_name(self, batch_id: int | str) -> str:
        """Return a batch name that is stable across replays."""
        return f"{self.name}-{batch_id}"


def start_foreach_batch(
    stream_df: DataFrame,
    write_fn: Callable[[DataFrame, str], None],
    options: StreamOptions,
) -> StreamingQuery:
    """Start a streaming query that calls ``write_fn`` with each micro-batch and its ``batch_name``."""
    spark = stream_df.sparkSession
    # The query pins these settings for its stateful operators; downstream batch plans need the session's values.
    batch_settings = {
        "spark.sql.adaptive.enabled": "true",
        _SHUFFLE_PARTITIONS_KEY: spark.conf.get(_SHUFFLE_PARTITIONS_KEY),
    }

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with session_settings(batch_df.sparkSession, batch_settings):
            write_fn(batch_df, options.batch_name(batch_id))

    trigger = (
        {"processingTime": to_interval_string(options.interval)}
        if options.interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.queryName(options.name).option(
        "checkpointLocation", options.checkpoint
    )
    state_partitions = options.state_partitions or spark.sparkContext.defaultParallelism
    # The query keeps its own copy of the settings.
    with session_settings(
        spark, {**STREAM_SETTINGS, _SHUFFLE_PARTITIONS_KEY: str(state_partitions)}
    ):
        return writer.trigger(**trigger).foreachBatch(write_batch).start()


def get_observed_counts(query: StreamingQuery) -> Counter[str]:
    """Return the query's observed input counts, summed over its recent batches."""
    totals: Counter[str] = Counter()
    for progress in query.recentProgress:
        if INPUT_OBSERVATION_NAME in progress.observedMetrics:
            totals.update(progress.observedMetrics[INPUT_OBSERVATION_NAME].asDict())
    return totals
