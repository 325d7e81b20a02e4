"""DuckDB reference queries defining the expected results of the traffic batch jobs."""

HITS_CTE = r"""
objects AS MATERIALIZED (
    SELECT message_id, arrived_at,
           CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*[{]') THEN payload END AS body
    FROM traffic_messages
), decoded AS MATERIALIZED (
    SELECT message_id, arrived_at, timezone('UTC', arrived_at)::DATE AS arrival_date, body IS NOT NULL AS is_object,
           (body->>'ip') AS ip, (body->>'host') AS host, (body->>'url') AS url, (body->>'referrer') AS referrer,
           (body->>'user_agent') AS user_agent, (body->>'headers') AS headers, (body->>'event_time') AS event_time,
           CASE WHEN regexp_full_match(event_time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}Z')
                THEN try_cast(event_time AS TIMESTAMPTZ) END AS event_timestamp
    FROM objects
), hits AS (
    SELECT * FROM decoded WHERE ip IS NOT NULL AND host IS NOT NULL AND event_timestamp IS NOT NULL
), places AS (
    SELECT ip, coalesce(country_code, '') AS country, coalesce(region_name, '') AS state,
           coalesce(city_name, '') AS city
    FROM ip_locations WHERE status_code = 200
)"""

SESSIONS_TEMPLATE = """
SELECT min(event_timestamp) AS session_start, max(event_timestamp) + INTERVAL {minutes} MINUTE AS session_end, ip, host,
       count(*) AS event_count, epoch_us(session_end) - epoch_us(session_start) AS micros,
       count(DISTINCT url) AS pages, min(arrival_date) AS first_load, max(arrival_date) AS last_load,
       first(referrer ORDER BY event_timestamp, message_id) AS landing,
       list(message_id ORDER BY event_timestamp, message_id) AS message_ids
FROM (SELECT *, count(*) FILTER (pause > {minutes} * 60000000::BIGINT)
                    OVER (PARTITION BY ip, host ORDER BY event_timestamp, message_id) AS session_number
      FROM (SELECT *, epoch_us(event_timestamp) - lag(epoch_us(event_timestamp))
                          OVER (PARTITION BY ip, host ORDER BY event_timestamp, message_id) AS pause
            FROM hits WHERE {arrived}))
GROUP BY ip, host, session_number"""

SESSIONS_CTE = (
    f"{HITS_CTE}, sessions AS ({SESSIONS_TEMPLATE.format(minutes=5, arrived='true')})"
)

TRAFFIC_PARSE_QUARANTINE = f"""
WITH {HITS_CTE}
SELECT message_id,
       CASE WHEN NOT is_object THEN 'malformed' WHEN event_timestamp IS NULL THEN 'bad_time'
            WHEN ip IS NULL OR host IS NULL THEN 'no_key' ELSE 'ok' END AS status,
       event_timestamp, ip, host, user_agent,
       (CASE WHEN json_valid(headers) THEN headers END->>'accept-language') AS accept_language
FROM decoded"""

TRAFFIC_SESSIONIZE = f"""
WITH {SESSIONS_CTE}
SELECT unnest(message_ids) AS message_id, ip, host, session_start, session_end, event_count,
       unnest(generate_series(1, event_count)) AS hit_number
FROM sessions"""

PLATFORM_AVG_SESSION_EVENTS = f"""
WITH {SESSIONS_CTE}
SELECT host, avg(event_count) AS avg_events_per_session
FROM sessions WHERE contains(host, 'brindlecast.example') GROUP BY host"""

COMPARE_HOSTS = f"""
WITH {SESSIONS_CTE}
SELECT host, sum(event_count) / count(*) AS avg_events_per_session, count(*) AS total_sessions,
       max(micros) AS longest_session_micros,
       (row_number() OVER (ORDER BY avg_events_per_session DESC, host))::INT AS place
FROM sessions WHERE host IN ('oriel.brindlecast.example', 'orielvane.test', 'pomo.brindlecast.example') GROUP BY host"""

HOST_SESSION_PROFILE = f"""
WITH {SESSIONS_CTE}
SELECT host, count(*) AS total_sessions, count(DISTINCT ip) AS visitors,
       count(*) FILTER (event_count = 1) AS single_hit_sessions, avg(micros / 1e6) AS avg_duration_seconds,
       avg(pages) AS avg_unique_urls
FROM sessions GROUP BY host"""

SESSIONS_BY_LOCATION = f"""
WITH {SESSIONS_CTE}
SELECT aggregation_level, coalesce(p.country, '') AS country,
       if(aggregation_level = 'country', '(overall)', coalesce(p.state, '')) AS state,
       if(aggregation_level = 'city', coalesce(p.city, ''), '(overall)') AS city,
       count(*) AS total_sessions, sum(event_count)::BIGINT AS hits, count(DISTINCT ip) AS visitors,
       avg(event_count) AS avg_events_per_session
FROM (SELECT *, unnest(['country', 'state', 'city']) AS aggregation_level FROM sessions) LEFT JOIN places p USING (ip)
GROUP BY 1, 2, 3, 4"""

_SESSIONS_BY_GAP = " UNION ALL ".join(
    f"SELECT {minutes} AS gap_minutes, * FROM ({SESSIONS_TEMPLATE.format(minutes=minutes, arrived='true')})"
    for minutes in (1, 5, 15, 30)
)

SESSION_GAP_SWEEP = f"""
WITH {HITS_CTE}
SELECT gap_minutes, host, count(*) AS total_sessions, avg(event_count) AS avg_events_per_session,
       max(event_count) AS max_events, max(micros) AS longest_session_micros
FROM ({_SESSIONS_BY_GAP}) GROUP BY gap_minutes, host"""

SESSION_LANDING_SOURCES = f"""
WITH {SESSIONS_CTE}
SELECT host,
       CASE WHEN coalesce(landing, '') = '' THEN '(direct)'
            WHEN NOT contains(landing, '://') OR site = '' THEN '(other)'
            ELSE translate(site, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') END AS source,
       count(*) AS total_sessions, sum(event_count)::BIGINT AS hits
FROM (SELECT *, regexp_split_to_array(substr(landing, instr(landing, '://') + 3), '[/:?#]')[1] AS site FROM sessions)
GROUP BY 1, 2"""

TRAFFIC_LATENESS_AUDIT = f"""
WITH {HITS_CTE}
SELECT host, count(*) AS hits, count(*) FILTER (behind > 0) AS out_of_order,
       count(*) FILTER (behind > 15000000) AS behind_watermark,
       count(*) FILTER (behind >= 315000000) AS past_session_gap, max(behind) AS max_lag_micros
FROM (SELECT host, max(epoch_us(event_timestamp)) OVER (ORDER BY arrived_at, message_id)
                   - epoch_us(event_timestamp) AS behind
      FROM hits)
GROUP BY host"""

SESSIONS_DAILY_MERGE = f"""
WITH {SESSIONS_CTE} SELECT session_start, session_end, ip, host, event_count, first_load, last_load FROM sessions"""

_INTERIM_SESSIONS = SESSIONS_TEMPLATE.format(
    minutes=5, arrived="arrival_date < DATE '2023-02-08'"
)

SESSIONS_DATABASE_UPSERT = f"""
WITH {SESSIONS_CTE}
SELECT session_start, session_end, ip, host, event_count, delivery
FROM (SELECT *, 1 AS delivery FROM ({_INTERIM_SESSIONS}) UNION ALL SELECT *, 2 FROM sessions)
QUALIFY delivery = max(delivery) OVER (PARTITION BY session_start, ip, host)"""

ENRICHED_CTE = """
enriched AS (
    SELECT *,
           if(country IS NULL, '{}', json_object('country', country, 'state', state, 'city', city)::VARCHAR) AS geodata
    FROM decoded LEFT JOIN places USING (ip) WHERE is_object
)"""

TRAFFIC_ENRICH_BACKFILL = f"""
WITH {HITS_CTE}, {ENRICHED_CTE} SELECT message_id, ip, event_timestamp, referrer, host, url, geodata FROM enriched"""

SESSIONS_REBUILD = f"WITH {SESSIONS_CTE} SELECT session_start, session_end, ip, host, event_count FROM sessions"

HOST_SESSION_METRICS = f"""
WITH {SESSIONS_CTE}
SELECT host,
       ((200 * sum(event_count)::BIGINT + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(10, 2) AS avg_events_per_session
FROM sessions GROUP BY host"""

HOST_PEAK_CONCURRENCY = f"""
WITH {SESSIONS_CTE}, moments AS (
    SELECT m.host, instant, count(*) AS open_sessions
    FROM (SELECT DISTINCT host, session_start AS instant FROM sessions) m
    JOIN sessions s ON s.host = m.host AND session_start <= instant AND instant < session_end
    GROUP BY m.host, instant
)
SELECT host, max(open_sessions) AS peak_sessions, first(instant ORDER BY open_sessions DESC, instant) AS peak_at
FROM moments GROUP BY host"""

SQL_LOCATION_REPORT = f"""
SELECT host, geodata, count(*) AS messages, count(DISTINCT ip) AS visitors, max(event_timestamp) AS last_seen
FROM ({TRAFFIC_ENRICH_BACKFILL}) GROUP BY host, geodata"""
