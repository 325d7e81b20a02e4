"""Sessionize hits by IP address and host, and build session reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    min_by,
    percentile_approx,
    posexplode,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from rollforward.functions.text import link_host
from rollforward.functions.times import to_micros, micros_between, utc_date
from rollforward.operators.joins import skew_join
from rollforward.operators.ordered import with_running_max, with_running_sum
from rollforward.operators.rollups import aggregate_grouping_sets
from rollforward.operators.sessions import (
    label_sessions,
    merge_sessions,
    sessionize,
    sessionize_distinct,
)
from rollforward.plans.traffic.messages import LOCATION_FIELDS, hits, places
from rollforward.sources.scratch import materialize
from rollforward.sources.tables import Table, latest_wins

SESSION_GROUP_KEY = ["ip", "host"]
SESSION_COLUMNS = "session_start timestamp, session_end timestamp, ip string, host string, event_count bigint"

# The inactivity gap that ends a session, and the allowed lateness for hits in the session stream.
SESSION_GAP = timedelta(minutes=5)
WATERMARK_DELAY = timedelta(seconds=15)

SESSION_EVENTS = Table(
    "session_events_sink",
    SESSION_COLUMNS,
    key=["session_start", *SESSION_GROUP_KEY],
    partition_by="start_date",
    partition_value=lambda: utc_date(col("session_start")),
    sort_by=["host"],
    in_batches=True,
    fold=latest_wins,
)

LOCATION_LEVELS = {
    "country": ["country"],
    "state": ["country", "state"],
    "city": ["country", "state", "city"],
}
DURATION_QUANTILES = {"p50_micros": 0.5, "p90_micros": 0.9, "p99_micros": 0.99}

# The relative rank error of each quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def build_sessions(messages: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Sessionize the valid hits in ``messages``, returning one row per session."""
    return sessionize(hits(messages), SESSION_GROUP_KEY, "event_timestamp", gap)


def assign_hits_to_sessions(
    messages: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Label each hit with its session's start, end and event count, and its ``hit_number`` within the session."""
    valid_hits = materialize(
        hits(messages).select("message_id", *SESSION_GROUP_KEY, "event_timestamp")
    )
    labelled = label_sessions(
        valid_hits, SESSION_GROUP_KEY, "event_timestamp", gap, "message_id"
    )
    return labelled.drop("event_timestamp").withColumnRenamed(
        "event_number", "hit_number"
    )


def mean_events_per_host(sessions: DataFrame, host_pattern: str) -> DataFrame:
    """Compute mean events per session for each host matching a case-sensitive ``LIKE`` pattern."""
    return (
        sessions.filter(col("host").like(host_pattern))
        .groupBy("host")
        .agg(_avg_events_per_session())
    )


def rounded_mean(hit_count: Column, session_count: Column) -> Column:
    """Compute hits per session, rounded half up to two places using exact decimal arithmetic."""
    return (hit_count.cast("decimal(19, 0)") / session_count).cast("decimal(10, 2)")


def session_metrics(sessions: DataFrame) -> DataFrame:
    """Compute each host's mean events per session in the same format as the streaming session metrics."""
    mean = rounded_mean(F.sum("event_count"), count("*"))
    return sessions.groupBy("host").agg(mean.alias("avg_events_per_session"))


def peak_concurrency(sessions: DataFrame) -> DataFrame:
    """Return each host's peak concurrent session count and when it was first reached."""

    def build_boundary_event(timestamp_col: str, delta: int) -> Column:
        return struct(col(timestamp_col).alias("instant"), lit(delta).alias("change"))

    deltas = (
        sessions.select(
            "host",
            inline(
                array(
                    build_boundary_event("session_start", 1),
                    build_boundary_event("session_end", -1),
                )
            ),
        )
        .groupBy("host", "instant")
        .agg(F.sum("change").alias("change"))
    )
    return (
        with_running_sum(deltas, ["host"], ["instant"], col("change"), "open_sessions")
        .groupBy("host")
        .agg(
            F.max("open_sessions").alias("peak_sessions"),
            min_by("instant", struct(-col("open_sessions"), "instant")).alias(
                "peak_at"
            ),
        )
    )


def host_comparison(sessions: DataFrame, hosts: Sequence[str]) -> DataFrame:
    """Rank ``hosts`` by mean events per session, including each one's session count and longest session duration."""
    host_metrics = (
        sessions.filter(col("host").isin(list(hosts)))
        .groupBy("host")
        .agg(
            _avg_events_per_session(),
            count("*").alias("total_sessions"),
            F.max(_session_duration_micros()).alias("longest_session_micros"),
        )
    )
    # There is at most one row per requested host, so it is safe to rank them in a single array.
    sort_entry = struct(
        -col("avg_events_per_session"), struct(*host_metrics.columns).alias("figures")
    )
    return (
        host_metrics.agg(
            sort_array(collect_list(sort_entry))["figures"].alias("ranking")
        )
        .select(posexplode("ranking").alias("index", "figures"))
        .select("figures.*", (col("index") + 1).alias("place"))
    )


def build_host_profiles(messages: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Count each host's sessions, visitors and single-hit sessions; average duration and distinct pages per session."""
    sessions = sessionize_distinct(
        hits(messages, "url"), SESSION_GROUP_KEY, "event_timestamp", gap, "url", "pages"
    )
    return sessions.groupBy("host").agg(
        count("*").alias("total_sessions"),
        count_distinct("ip").alias("visitors"),
        count_if(col("event_count") == 1).alias("single_hit_sessions"),
        (avg(_session_duration_micros()) / 1e6).alias("avg_duration_seconds"),
        avg("pages").alias("avg_unique_urls"),
    )


def duration_quantiles(sessions: DataFrame) -> DataFrame:
    """Estimate each host's p50, p90 and p99 session durations using bounded-size quantile sketches."""
    quantiles = percentile_approx(
        _session_duration_micros(), list(DURATION_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return sessions.groupBy("host").agg(
        count("*").alias("total_sessions"),
        *[
            quantiles[index].alias(name)
            for index, name in enumerate(DURATION_QUANTILES)
        ],
    )


def totals_by_place(sessions: DataFrame, ip_locations: DataFrame) -> DataFrame:
    """Count sessions, hits and visitors by country, state and city.

    Each IP address has a single location, so visitor counts are additive.
    """
    ip_totals = sessions.groupBy("ip").agg(
        count("*").alias("sessions"), F.sum("event_count").alias("events")
    )
    geolocated = skew_join(ip_totals, places(ip_locations), ["ip"], "left").fillna(
        "", list(LOCATION_FIELDS)
    )
    measures = {
        "total_sessions": F.sum("sessions"),
        "hits": F.sum("events"),
        "visitors": count("*"),
    }
    totals = aggregate_grouping_sets(geolocated, LOCATION_LEVELS, measures)
    return totals.withColumn(
        "avg_events_per_session", col("hits") / col("total_sessions")
    )


def compare_session_gaps(messages: DataFrame, gap_minutes: Sequence[int]) -> DataFrame:
    """Compute session metrics per host for each gap duration.

    A larger gap can only merge the sessions of a smaller one, so hits are sessionized once, using the smallest gap.
    """
    min_gap_minutes = min(gap_minutes)
    extended_sessions = (
        build_sessions(messages, timedelta(minutes=min_gap_minutes))
        .withColumn("gap_minutes", explode(lit(list(gap_minutes))))
        .withColumn(
            "session_end",
            timestamp_micros(
                unix_micros("session_end")
                + (col("gap_minutes") - min_gap_minutes).cast("bigint")
                * to_micros(timedelta(minutes=1))
            ),
        )
    )
    return (
        merge_sessions(extended_sessions, [*SESSION_GROUP_KEY, "gap_minutes"])
        .groupBy("gap_minutes", "host")
        .agg(
            count("*").alias("total_sessions"),
            _avg_events_per_session(),
            F.max("event_count").alias("max_events"),
            F.max(_session_duration_micros()).alias("longest_session_micros"),
        )
    )


def aggregate_landing_sources(
    messages: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Count each host's sessions and hits by the site that referred the session's first hit."""
    referrer = col("referrer")
    source = when(
        referrer != "", coalesce(link_host(referrer), lit("(other)"))
    ).otherwise("(direct)")
    valid_hits = hits(messages, "referrer").withColumn(
        "landing", struct("event_timestamp", "message_id", "referrer")
    )
    return (
        sessionize(
            valid_hits, SESSION_GROUP_KEY, "event_timestamp", gap, {"landing": F.min}
        )
        .withColumn("referrer", col("landing.referrer"))
        .groupBy("host", source.alias("source"))
        .agg(count("*").alias("total_sessions"), F.sum("event_count").alias("hits"))
    )


def compute_lateness_metrics(
    messages: DataFrame,
    delay: timedelta = WATERMARK_DELAY,
    gap: timedelta = SESSION_GAP,
) -> DataFrame:
    """Measure how far each host's hits lag behind the maximum event time seen across all hosts when they arrive."""
    arrival_order = ["arrived_at", "message_id"]
    valid_hits = materialize(
        hits(messages).select(*arrival_order, "host", "event_timestamp")
    )
    lag = micros_between(col("event_timestamp"), col("latest_seen"))
    return (
        with_running_max(
            valid_hits, [], arrival_order, col("event_timestamp"), "latest_seen"
        )
        .groupBy("host")
        .agg(
            count("*").alias("hits"),
            count_if(lag > 0).alias("out_of_order"),
            count_if(lag > to_micros(delay)).alias("behind_watermark"),
            count_if(lag >= to_micros(delay + gap)).alias("past_session_gap"),
            F.max(lag).alias("max_lag_micros"),
        )
    )


def _session_duration_micros() -> Column:
    return micros_between(col("session_start"), col("session_end"))


def _avg_events_per_session() -> Column:
    return avg("event_count").alias("avg_events_per_session")
