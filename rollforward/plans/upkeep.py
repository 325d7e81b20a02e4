"""Small-file compaction for streaming sink tables."""

from __future__ import annotations

import logging

from rollforward.plans.traffic.messages import PROCESSED_EVENTS
from rollforward.plans.traffic.sessions import SESSION_EVENTS
from rollforward.sources.batches import TARGET_FILE_BYTES
from rollforward.sources.warehouse import Warehouse
from rollforward.streaming import activity, leaderboards, sessions

STREAM_TABLES = (
    PROCESSED_EVENTS,
    SESSION_EVENTS,
    sessions.SESSION_METRICS,
    activity.HOST_DAYS,
    activity.HOST_ACTIVITY_DEDUP_STATE,
    activity.COUNTRY_HOURS,
    activity.PAYLOAD_DEDUP_STATE,
    activity.CURRENT_DATELISTS,
    leaderboards.PLAYLIST_TOTALS,
    leaderboards.PLAYLIST_LEADERS,
)

log = logging.getLogger(__name__)


def compact_table(
    warehouse: Warehouse, table: str, target_file_bytes: int = TARGET_FILE_BYTES
) -> list[str]:
    """Compact a streaming sink table into fewer, larger files and return the superseded directories.

    The new files are committed only after their rows are validated against the originals. The stream may keep running.
    """
    batch_logs = {
        stream_table.name: batch_log
        for stream_table in STREAM_TABLES
        if (batch_log := warehouse.batches(stream_table))
    }
    if table not in batch_logs:
        raise ValueError(
            f"{table} is not stored in batches; these are: {', '.join(batch_logs) or 'none'}"
        )
    batch_logs[table].compact(target_file_bytes)
    superseded = batch_logs[table].superseded()
    log.info("%s no longer needs: %s", table, " ".join(superseded))
    return superseded
