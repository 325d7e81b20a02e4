"""Streaming sessionization. Writes closed sessions to one table and per-host running averages to another."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, session_window, when
from pyspark.sql.streaming import StreamingQuery

from rollforward.functions.times import to_interval_string, shift_timestamp
from rollforward.plans.traffic.messages import decode, is_valid_hit
from rollforward.plans.traffic.sessions import (
    WATERMARK_DELAY,
    SESSION_EVENTS,
    SESSION_GAP,
    SESSION_GROUP_KEY,
    rounded_mean,
)
from rollforward.sources.files import Folder
from rollforward.sources.scratch import cached
from rollforward.sources.tables import LAST_BATCH, KeyedStore, Table
from rollforward.streaming.runtime import (
    INPUT_OBSERVATION_NAME,
    StreamOptions,
    start_foreach_batch,
)

SESSION_METRICS = Table(
    "session_metrics_sink",
    f"host string, avg_events_per_session decimal(10, 2), hits bigint, sessions bigint, {LAST_BATCH} string",
    key=["host"],
    in_batches=True,
    fold=lambda: _build_metric_columns(F.sum("hits"), F.sum("sessions")),
)

# Spark's watermark starts in 1970 and would drop earlier hits, so the stream shifts event times forward 2,000 years.
_EVENT_TIME_OFFSET = timedelta(days=730_485)


def start_sessions(
    messages: DataFrame,
    options: StreamOptions,
    store: KeyedStore,
    gap: timedelta = SESSION_GAP,
    delay: timedelta = WATERMARK_DELAY,
    metrics: bool = True,
) -> StreamingQuery:
    """Upsert closed sessions and, if ``metrics`` is set, each host's average events per session.

    A session closes when the watermark (the latest event time minus ``delay``) reaches its end. A hit is dropped as
    late if a session containing only that hit would already have closed. Each task then merges its hits into sessions
    before the shuffle by IP address, so a crawler can't overload one task. Messages that aren't valid hits are counted
    in the progress reports.
    """
    store.create(SESSION_EVENTS)
    if metrics:
        store.create(SESSION_METRICS)
    input_counts = [
        count("*").alias("messages"),
        count(when(~is_valid_hit(), 1)).alias("not_hits"),
    ]
    hits = (
        decode(messages)
        .observe(INPUT_OBSERVATION_NAME, *input_counts)
        .filter(is_valid_hit())
    )
    hits = hits.select(
        "message_id",
        *SESSION_GROUP_KEY,
        shift_timestamp(col("event_timestamp"), _EVENT_TIME_OFFSET).alias("time"),
    )
    closed_sessions = (
        _drop_late_hits(hits, gap, delay)
        .groupBy(*SESSION_GROUP_KEY, session_window("time", to_interval_string(gap)))
        .count()
    )
    return start_foreach_batch(
        closed_sessions,
        lambda batch_df, batch_name: _write(store, batch_df, batch_name, metrics),
        options,
    )


def close_open_sessions(
    spark: SparkSession, options: StreamOptions, store: KeyedStore, metrics: bool = True
) -> None:
    """Permanently finalize a stopped stream by flushing the sessions still open in its checkpoint."""
    # In a new SparkSession, listing active queries also starts the coordinator needed to read the state store.
    if any(query.name == options.name for query in spark.streams.active):
        raise RuntimeError("stop the session stream before closing its open sessions")
    started_batches, committed_batches = (
        (Folder(spark, options.checkpoint) / log).names()
        for log in ("offsets", "commits")
    )
    if started_batches and max(started_batches, key=int) not in committed_batches:
        raise RuntimeError(
            "the session stream was stopped inside a batch; run it once more to finish that batch"
        )
    if committed_batches:
        open_sessions = (
            spark.read.format("statestore").load(options.checkpoint).select("value.*")
        )
        _write(store, open_sessions, options.batch_name("end"), metrics)


def _drop_late_hits(hits: DataFrame, gap: timedelta, delay: timedelta) -> DataFrame:
    """Keep hits whose single-hit session would end after the watermark, and propagate the watermark to ``time``.

    Only stateful operators drop late rows. Deduplicating by message ID spreads crawler traffic evenly across tasks.
    """
    watermarked = hits.withColumn(
        "end", shift_timestamp(col("time"), gap)
    ).withWatermark("end", to_interval_string(gap + delay))
    on_time_hits = watermarked.dropDuplicates(["message_id", *SESSION_GROUP_KEY, "end"])
    return on_time_hits.select(
        *SESSION_GROUP_KEY,
        col("time").alias("time", metadata=on_time_hits.schema["end"].metadata),
    )


def _write(
    store: KeyedStore, session_windows: DataFrame, batch_name: str, metrics: bool
) -> None:
    sessions = session_windows.select(
        shift_timestamp(col("session_window.start"), -_EVENT_TIME_OFFSET).alias(
            "session_start"
        ),
        shift_timestamp(col("session_window.end"), -_EVENT_TIME_OFFSET).alias(
            "session_end"
        ),
        *SESSION_GROUP_KEY,
        col("count").alias("event_count"),
    )
    if not metrics:
        store.add_batch(SESSION_EVENTS, sessions, batch_name)
        return
    with cached(sessions):
        store.add_batch(SESSION_EVENTS, sessions, batch_name)
        aggregations = [
            expr.alias(name)
            for name, expr in _build_metric_columns(
                F.sum("event_count"), count("*")
            ).items()
        ]
        store.add_batch(
            SESSION_METRICS, sessions.groupBy("host").agg(*aggregations), batch_name
        )


def _build_metric_columns(
    hit_count: Column, session_count: Column
) -> dict[str, Column]:
    return {
        "avg_events_per_session": rounded_mean(hit_count, session_count),
        "hits": hit_count,
        "sessions": session_count,
    }
