"""Micro-batch tests for streaming jobs: session closing, late events, restarts and replays."""

from __future__ import annotations

import json
from datetime import UTC, date, datetime, timedelta
from itertools import count

import pytest
from rollforward.plans.traffic.sessions import SESSION_EVENTS
from rollforward.sources import raw
from rollforward.sources.topics import FolderTopic
from rollforward.streaming import sessions
from rollforward.streaming.runtime import StreamOptions
from tests.comparing import assert_same_rows


def at(seconds: int) -> datetime:
    return datetime(2023, 2, 6, tzinfo=UTC) + timedelta(seconds=seconds)


def make_hit_json(ip: str, seconds: int) -> str:
    return json.dumps(
        {"ip": ip, "host": "h", "event_time": f"{at(seconds):%Y-%m-%dT%H:%M:%S}.000Z"}
    )


def test_stream_writes_closed_sessions_and_drops_late_events(
    spark, warehouse, tmp_path
):
    topic = FolderTopic(str(tmp_path / "topic"))
    (tmp_path / "topic").mkdir()
    options = StreamOptions(
        str(tmp_path / "checkpoint"), interval=timedelta(milliseconds=100)
    )
    query = sessions.start_sessions(
        topic.stream(spark), options, warehouse, metrics=False
    )

    def publish_and_process(*payloads):
        messages_df = spark.createDataFrame(
            [(0, None, payload) for payload in payloads], raw.TRAFFIC_MESSAGES.columns
        )
        messages_df.coalesce(1).write.mode("append").parquet(topic.path)
        # Call twice: the first call may return after a poll that started before the file was written.
        query.processAllAvailable()
        query.processAllAvailable()

    try:
        publish_and_process(
            make_hit_json("a", 0), make_hit_json("a", 300), make_hit_json("a", 1000)
        )
        closed_sessions = [(at(0), at(600), "a", "h", 2)]
        assert_same_rows(warehouse.read(SESSION_EVENTS), closed_sessions)
        publish_and_process(make_hit_json("b", 685), make_hit_json("b", 686))
        with pytest.raises(RuntimeError, match="stop the session stream"):
            sessions.close_open_sessions(spark, options, warehouse)
    finally:
        query.stop()
    sessions.close_open_sessions(spark, options, warehouse, metrics=False)
    open_sessions = [(at(1000), at(1300), "a", "h", 1), (at(686), at(986), "b", "h", 1)]
    assert_same_rows(warehouse.read(SESSION_EVENTS), closed_sessions + open_sessions)


def make_event_row(day: int, user_id: int | None = 1, url: str = "/") -> tuple:
    return url, None, user_id, 7, "h", f"2023-01-{day:02} 10:00:00"
