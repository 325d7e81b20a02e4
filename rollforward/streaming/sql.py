"""DuckDB reference queries for the expected output of each streaming job after a full replay."""

from rollforward.plans.traffic.sql import (
    ENRICHED_CTE,
    HITS_CTE,
    HOST_SESSION_METRICS,
    SESSIONS_REBUILD,
    TRAFFIC_ENRICH_BACKFILL,
)
from rollforward.plans.web.sql import EVENT_LOG_CTE

STREAM_ENRICH_TRAFFIC = TRAFFIC_ENRICH_BACKFILL

STREAM_BROKER_TO_DATABASE = STREAM_ENRICH_TRAFFIC

STREAM_PUBLISH_ENRICHED_JSON = f"""
WITH {HITS_CTE}, {ENRICHED_CTE}
SELECT message_id,
       json_merge_patch('{{}}', json_object(
           'ip', ip, 'event_timestamp', if(event_timestamp IS NULL, NULL, event_time), 'referrer', referrer,
           'host', host, 'url', url, 'geodata', geodata))::VARCHAR AS message
FROM enriched"""

STREAM_SESSIONS_UPSERT = SESSIONS_REBUILD

STREAM_HOST_SESSION_METRICS = HOST_SESSION_METRICS

STREAM_LATE_HITS = f"""
WITH {HITS_CTE}, batches AS (
    SELECT arrival_date,
           max(max(event_timestamp)) OVER (ORDER BY arrival_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL 15 SECOND AS watermark
    FROM hits GROUP BY arrival_date
)
SELECT host, received_hits, received_hits - dropped_hits AS kept_hits, dropped_hits
FROM (SELECT host, count(*) AS received_hits,
             count(*) FILTER (event_timestamp + INTERVAL 5 MINUTE <= watermark) AS dropped_hits
      FROM hits JOIN batches USING (arrival_date) GROUP BY host)"""

STREAM_COUNTRY_HOURLY_HITS = f"""
WITH {HITS_CTE}
SELECT date_trunc('hour', event_timestamp) AS hour_start, host, coalesce(places.country, '') AS country,
       count(*) AS messages, count(DISTINCT payload) AS hits
FROM hits JOIN traffic_messages USING (message_id) LEFT JOIN places USING (ip) GROUP BY 1, 2, 3"""

STREAM_HOST_DAILY_ACTIVITY = f"""
WITH {EVENT_LOG_CTE} SELECT host, day AS activity_date, hits, visitors AS unique_visitors FROM host_days"""

STREAM_DEVICE_DATELISTS = f"""
WITH {EVENT_LOG_CTE}
SELECT user_id, device_id, list(day ORDER BY day) AS device_activity_datelist, last_active,
       sum(if(last_active - day < 32, 2147483648 >> (last_active - day), 0))::BIGINT AS datelist_int
FROM (SELECT *, max(day) OVER (PARTITION BY user_id, device_id) AS last_active FROM device_days)
GROUP BY user_id, device_id, last_active"""

STREAM_PLAYLIST_LEADERBOARD = """
SELECT playlist_id,
       (row_number() OVER (PARTITION BY playlist_id ORDER BY sum(player_total_kills) DESC, player_gamertag))::INT
       AS place,
       player_gamertag, count(*) AS games_played, sum(player_total_kills)::BIGINT AS total_kills
FROM match_details JOIN arena_matches USING (match_id)
WHERE playlist_id IS NOT NULL AND player_gamertag IS NOT NULL AND player_total_kills IS NOT NULL
GROUP BY playlist_id, player_gamertag QUALIFY place <= 10"""
