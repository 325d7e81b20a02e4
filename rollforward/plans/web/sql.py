"""DuckDB reference queries that define the expected results of the web event jobs."""

EVENT_LOG_CTE = """
raw_log AS (
    SELECT *, CASE WHEN regexp_matches(event_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   THEN try_cast(left(event_time, 10) AS DATE) END AS day
    FROM web_events
), log AS (
    SELECT * FROM raw_log WHERE day IS NOT NULL
), host_days AS (
    SELECT host, day, count(DISTINCT (url, referrer, user_id, event_time)) AS hits, count(DISTINCT user_id) AS visitors
    FROM log WHERE host IS NOT NULL GROUP BY host, day
), user_days AS (
    SELECT DISTINCT user_id, day FROM log WHERE user_id IS NOT NULL
), device_days AS (
    SELECT user_id, device_id, day, min(browser_type) AS browser_type
    FROM log JOIN devices USING (device_id) WHERE user_id IS NOT NULL GROUP BY user_id, device_id, day
), january AS (
    SELECT DATE '2023-01-01' + n::INT AS today FROM range(31) t(n)
)"""

WEB_EVENTS_DEDUPE = """
SELECT url, referrer, user_id, host, event_time, min(device_id) AS device_id, count(*) AS copies
FROM web_events GROUP BY url, referrer, user_id, host, event_time"""

HOST_DAILY_QUALITY = f"""
WITH {EVENT_LOG_CTE}
SELECT host, day AS activity_date, count(*) AS raw_rows,
       count(*) - count(DISTINCT (url, referrer, user_id, event_time)) AS duplicate_rows,
       count(*) - count(user_id) AS anonymous_rows,
       count(*) FILTER (device_id IS NULL OR device_id NOT IN (SELECT device_id FROM devices)) AS unknown_device_rows
FROM raw_log GROUP BY host, day"""

DEVICE_DATELIST_BACKFILL = f"""
WITH {EVENT_LOG_CTE}
SELECT user_id, device_id, browser_type, today AS snapshot_date, list(day ORDER BY day) AS device_activity_datelist
FROM device_days JOIN january ON day <= today GROUP BY user_id, device_id, browser_type, today"""

DEVICE_DATELIST_STEP = f"SELECT * FROM ({DEVICE_DATELIST_BACKFILL}) WHERE snapshot_date = DATE '2023-01-08'"

DEVICE_ACTIVITY_AGES_CTE = """
device_ages AS (
    SELECT device_id, browser_type, list(DISTINCT DATE '2023-01-31' - day) AS ages
    FROM device_days WHERE day <= DATE '2023-01-31' GROUP BY device_id, browser_type
)"""

DEVICE_DATELIST_BITMAP = f"""
WITH {EVENT_LOG_CTE}, {DEVICE_ACTIVITY_AGES_CTE}
SELECT device_id, list_sum([if(n IN ages, 2147483648 >> n, 0) FOR n IN range(32)])::BIGINT AS datelist_int,
       array_to_string([if(n IN ages, '1', '0') FOR n IN range(32)], '') AS datelist_bits
FROM device_ages"""

DEVICE_BITMAP_STEP = DEVICE_DATELIST_BITMAP

BROWSER_ENGAGEMENT_FROM_BITMAPS = f"""
WITH {EVENT_LOG_CTE}, {DEVICE_ACTIVITY_AGES_CTE}
SELECT coalesce(browser_type, '(unknown)') AS browser_type, count(*) AS device_count,
       count(*) FILTER (list_min(ages) < 1) AS active_1d, count(*) FILTER (list_min(ages) < 7) AS active_7d,
       count(*) FILTER (list_min(ages) < 32) AS active_32d,
       count(*) FILTER (list_min(ages) BETWEEN 7 AND 13) AS lapsed_7d,
       avg(len([n FOR n IN ages IF n < 32])) AS avg_active_days
FROM device_ages GROUP BY 1"""

HOSTS_CUMULATED_BACKFILL = f"""
WITH {EVENT_LOG_CTE}
SELECT host, today AS snapshot_date, list({{day: day::VARCHAR, hits: hits}} ORDER BY day) AS host_activity_datelist
FROM host_days JOIN january ON day <= today GROUP BY host, today"""

HOSTS_CUMULATED_STEP = f"SELECT * FROM ({HOSTS_CUMULATED_BACKFILL}) WHERE snapshot_date = DATE '2023-01-03'"

DAILY_SLOTS_CTE = """
slots AS (
    SELECT host, month_start, day, coalesce(hits, 0) AS hits, coalesce(visitors, 0) AS visitors
    FROM (SELECT *, month_start + unnest(range(day(last_day(month_start))))::INT AS day
          FROM (SELECT DISTINCT host, date_trunc('month', day)::DATE AS month_start FROM host_days))
    LEFT JOIN host_days USING (host, day)
)"""

_MONTHLY_ARRAY_COLUMNS = "host, month_start, list(hits ORDER BY day) AS hit_array, list(visitors ORDER BY day) AS unique_visitors"

HOST_MONTHLY_ARRAYS_BACKFILL = f"""
WITH {EVENT_LOG_CTE}, {DAILY_SLOTS_CTE}
SELECT {_MONTHLY_ARRAY_COLUMNS} FROM slots WHERE day <= (SELECT max(day) FROM host_days) GROUP BY host, month_start"""

HOST_MONTHLY_ARRAYS_STEP = f"""
WITH {EVENT_LOG_CTE}, {DAILY_SLOTS_CTE}
SELECT {_MONTHLY_ARRAY_COLUMNS} FROM slots WHERE day BETWEEN DATE '2023-01-01' AND DATE '2023-01-02'
GROUP BY host, month_start HAVING sum(hits) > 0"""

HOSTS_DAILY_CATCH_UP = f"""
WITH {EVENT_LOG_CTE}, {DAILY_SLOTS_CTE}
SELECT {_MONTHLY_ARRAY_COLUMNS}, count(nullif(hits, 0))::INT AS map_days, sum(hits)::BIGINT AS map_hits
FROM slots WHERE day BETWEEN DATE '2023-01-01' AND DATE '2023-02-02'
GROUP BY host, month_start HAVING sum(hits) > 0"""

HOST_ARRAYS_ROLLUP = f"""
WITH {EVENT_LOG_CTE}, {DAILY_SLOTS_CTE}
SELECT translate(regexp_extract(host, '([^.]*[.])?[^.]*$'),
                 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS site,
       day AS activity_date, sum(slots.hits)::BIGINT AS hits, count(nullif(slots.hits, 0)) AS active_hosts,
       sum(visitors)::BIGINT AS host_visitors
FROM slots WHERE month_start = DATE '2023-01-01' GROUP BY site, day"""

HOST_SILENT_GAPS = f"""
WITH {EVENT_LOG_CTE}, silent AS (
    SELECT host, first_day + unnest(range((SELECT max(day) FROM host_days) - first_day + 1))::INT AS day
    FROM (SELECT host, min(day) AS first_day FROM host_days GROUP BY host)
    EXCEPT SELECT host, day FROM host_days
)
SELECT host, min(day) AS gap_start, max(day) AS gap_end, count(*)::INT AS gap_days,
       max(day) = (SELECT max(day) FROM host_days) AS is_open
FROM (SELECT *, day - (row_number() OVER (PARTITION BY host ORDER BY day))::INT AS island FROM silent)
GROUP BY host, island"""

USER_GROWTH_ACCOUNTING = f"""
WITH {EVENT_LOG_CTE}, states AS (
    SELECT today, first_day = today AS is_new, today IN days AS is_active, (today - 1) IN days AS was_active
    FROM january LEFT JOIN (SELECT min(day) AS first_day, list(day) AS days FROM user_days GROUP BY user_id)
    ON first_day <= today
)
SELECT today AS activity_date, count(*) FILTER (is_new) AS new_users,
       count(*) FILTER (is_active AND was_active) AS retained_users,
       count(*) FILTER (is_active AND NOT was_active AND NOT is_new) AS resurrected_users,
       count(*) FILTER (NOT is_active AND was_active) AS churned_users,
       count(*) FILTER (NOT is_active AND NOT was_active) AS stale_users
FROM states GROUP BY today"""

WEEKLY_COHORT_RETENTION = f"""
WITH {EVENT_LOG_CTE}, members AS (
    SELECT list(DISTINCT date_trunc('week', day)::DATE) AS weeks, list_min(weeks) AS cohort_week
    FROM user_days GROUP BY user_id
)
SELECT cohort_week, weeks_since, count(*) AS cohort_size,
       count(*) FILTER ((cohort_week + 7 * weeks_since) IN weeks) AS active_users,
       active_users / cohort_size AS retention
FROM (SELECT *, unnest(range(((SELECT max(day) FROM user_days) - cohort_week) // 7 + 1))::INT AS weeks_since
      FROM members)
GROUP BY cohort_week, weeks_since"""

ROLLING_ACTIVE_USERS = f"""
WITH {EVENT_LOG_CTE}
SELECT host, today AS activity_date, count(DISTINCT user_id) FILTER (today - day < 1) AS users_1d,
       count(DISTINCT user_id) FILTER (today - day < 7) AS users_7d, count(DISTINCT user_id) AS users_32d
FROM (SELECT DISTINCT host, user_id, day FROM log WHERE host IS NOT NULL AND user_id IS NOT NULL)
JOIN january ON day BETWEEN today - 31 AND today
GROUP BY host, today"""

USER_ACTIVITY_STREAKS = f"""
WITH {EVENT_LOG_CTE}, users AS (
    SELECT user_id, min(day) AS first_day, list(day) AS days
    FROM user_days WHERE day <= DATE '2023-01-31' GROUP BY user_id
), marks AS (
    SELECT *, array_to_string(
        [if((first_day + n::INT) IN days, 'x', ' ') FOR n IN range(DATE '2023-02-01' - first_day)], '') AS m
    FROM users
)
SELECT user_id, len(days)::INT AS active_days, length(list_max(string_split(m, ' ')))::INT AS longest_streak,
       first_day + instr(m, list_max(string_split(m, ' ')))::INT - 1 AS longest_start,
       length(string_split(m, ' ')[-1])::INT AS current_streak
FROM marks"""

SIGNUP_FUNNEL = f"""
WITH {EVENT_LOG_CTE}, pages AS (
    SELECT DISTINCT host, user_id, url, event_time FROM log WHERE host IS NOT NULL AND user_id IS NOT NULL
), signups AS (
    SELECT * FROM pages s WHERE url = '/signup' AND EXISTS (
        FROM pages p
        WHERE p.url = '/pricing' AND p.host = s.host AND p.user_id = s.user_id AND p.event_time < s.event_time)
), checkouts AS (
    SELECT * FROM pages c WHERE url = '/checkout' AND EXISTS (
        FROM signups s WHERE s.host = c.host AND s.user_id = c.user_id AND s.event_time < c.event_time)
)
SELECT host, count(DISTINCT user_id) AS pricing_users,
       count(DISTINCT user_id) FILTER (url = '/signup') AS signup_users,
       count(DISTINCT user_id) FILTER (url = '/checkout') AS checkout_users,
       checkout_users / pricing_users AS conversion
FROM (FROM pages WHERE url = '/pricing' UNION ALL FROM signups UNION ALL FROM checkouts) GROUP BY host"""

ARRIVED_HITS_CTE = """
hits AS (
    SELECT host, user_id, min(arrived_at) AS arrived_at, try_cast(left(event_time, 10) AS DATE) AS day
    FROM web_event_arrivals
    WHERE host IS NOT NULL AND regexp_matches(event_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND day IS NOT NULL
    GROUP BY url, referrer, user_id, host, event_time
)"""

HOSTS_LATE_EVENT_REPAIR = f"""
WITH {ARRIVED_HITS_CTE}
SELECT host, snapshot_date, count(*) FILTER (day = snapshot_date) AS hits,
       count(DISTINCT user_id) FILTER (day = snapshot_date) AS unique_visitors,
       count(*) FILTER (day = snapshot_date AND arrived_at >= TIMESTAMPTZ '2023-02-02 00:00:00Z') AS added_hits,
       count(DISTINCT day)::INT AS map_days, count(*) AS map_hits
FROM hits JOIN (SELECT DATE '2022-12-26' + n::INT AS snapshot_date FROM range(38) t(n)) ON day <= snapshot_date
GROUP BY host, snapshot_date"""

MONTHLY_GROWTH_CLOSE = f"""
WITH {ARRIVED_HITS_CTE}, judged AS (
    SELECT host, user_id, date_trunc('month', day)::DATE AS month_start,
           timezone('UTC', arrived_at) < month_start + INTERVAL '1 month 3 days' AS on_time
    FROM hits WHERE day BETWEEN DATE '2022-12-01' AND DATE '2023-01-31'
), months AS (
    SELECT host, month_start, count(*) FILTER (on_time) AS hits, count(*) FILTER (NOT on_time) AS late_hits,
           list_distinct(list(if(on_time, user_id, NULL))) AS users
    FROM judged GROUP BY host, month_start
)
SELECT m.host, m.month_start, m.hits, len(m.users) AS active_users,
       if(month(m.month_start) = 1, len(list_intersect(m.users, coalesce(d.users, []))), NULL) AS retained_users,
       (len(m.users) - len(d.users)) / nullif(len(d.users), 0) AS user_growth, m.late_hits
FROM months m LEFT JOIN months d ON d.host = m.host AND d.month_start < m.month_start"""
