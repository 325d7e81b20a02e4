"""End-to-end batch jobs on the stored traffic topic. Jobs that write tables use a new scratch warehouse."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from rollforward.plans.traffic import sessions
from rollforward.plans.traffic.messages import PROCESSED_EVENTS
from rollforward.plans.views import run_sql
from rollforward.sources.raw import IP_LOCATIONS, TRAFFIC_MESSAGES, read_raw
from rollforward.sources.scratch import materialize
from rollforward.sources.warehouse import Warehouse

PLATFORM_HOSTS = "%brindlecast.example%"
COMPARED_HOSTS = (
    "oriel.brindlecast.example",
    "orielvane.test",
    "pomo.brindlecast.example",
)

# Pre-aggregate by host and IP to avoid a lookup per message and task skew from high-volume crawlers.
TRAFFIC_BY_PLACE = """
WITH addresses AS (
    SELECT host, ip, count(*) AS messages, max(event_timestamp) AS last_seen FROM decoded_messages GROUP BY host, ip
)
SELECT host, geodata, sum(messages) AS messages, count(ip) AS visitors, max(last_seen) AS last_seen
FROM (SELECT *, get_location(ip) AS geodata FROM addresses)
GROUP BY host, geodata"""


def traffic_sessionize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every hit in the topic to a session."""
    return sessions.assign_hits_to_sessions(_read_messages(spark, data_dir))


def sql_location_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by host and location in Spark SQL, using the temporary views and location lookup."""
    return run_sql(spark, data_dir, TRAFFIC_BY_PLACE)


def host_session_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each host's mean events per session in batch, for validating the streaming session metrics."""
    return sessions.session_metrics(
        sessions.build_sessions(_read_messages(spark, data_dir))
    )


def host_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's peak concurrent session count and when it was first reached."""
    return sessions.peak_concurrency(
        sessions.build_sessions(_read_messages(spark, data_dir))
    )


def host_session_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each host's sessions, visitors, single-hit sessions, mean duration and mean distinct pages."""
    return sessions.build_host_profiles(_read_messages(spark, data_dir))


def sessions_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions, hits and visitors by country, state and city."""
    all_sessions = sessions.build_sessions(_read_messages(spark, data_dir))
    return sessions.totals_by_place(
        all_sessions, read_raw(spark, data_dir, IP_LOCATIONS)
    )


def session_gap_sweep(
    spark: SparkSession, data_dir: str, gap_minutes: Sequence[int] = (1, 5, 15, 30)
) -> DataFrame:
    """Compare each host's session metrics across session gap durations."""
    return sessions.compare_session_gaps(_read_messages(spark, data_dir), gap_minutes)


def session_landing_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each host's sessions to the site that referred their first hit."""
    return sessions.aggregate_landing_sources(_read_messages(spark, data_dir))


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each host's p50, p90 and p99 session durations."""
    return sessions.duration_quantiles(
        sessions.build_sessions(_read_messages(spark, data_dir))
    )


def traffic_lateness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late each host's hits arrive relative to the session stream's watermark delay."""
    return sessions.compute_lateness_metrics(_read_messages(spark, data_dir))


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, TRAFFIC_MESSAGES)
