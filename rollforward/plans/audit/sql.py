"""DuckDB reference queries for the audit jobs."""

CONSTRAINT_VIOLATIONS = """
WITH keyed AS (
    SELECT 'actor_films' AS table_name, [actorid, filmid] AS key, NULL AS listed FROM actor_films
    UNION ALL SELECT 'game_details', [game_id, team_id, player_id]::VARCHAR[], start_position IN ('F', 'C', 'G')
              FROM game_details
    UNION ALL SELECT 'devices', [device_id]::VARCHAR[], NULL FROM devices
    UNION ALL SELECT 'match_details', [match_id, player_gamertag], did_win IN (0, 1) FROM match_details
    UNION ALL SELECT 'medals_matches_players', [match_id, player_gamertag, medal_id], NULL FROM medals_matches_players
    UNION ALL SELECT 'games', [game_id]::VARCHAR[], home_team_wins IN (0, 1) FROM games
), marked AS (
    SELECT *, list_count(key) = len(key) AS complete, count(*) OVER (PARTITION BY table_name, key) AS copies FROM keyed
), checks AS (
    SELECT table_name, unnest(['null_key', 'duplicate_key']) AS check_name
    FROM unnest(['actor_films', 'devices', 'medals_matches_players']) t(table_name)
    UNION ALL
    SELECT table_name, unnest(['null_key', 'duplicate_key', 'domain'])
    FROM unnest(['game_details', 'match_details', 'games']) t(table_name)
)
SELECT table_name, check_name, count(key) AS checked_rows,
       count(*) FILTER (CASE check_name WHEN 'null_key' THEN NOT complete
                                        WHEN 'duplicate_key' THEN complete AND copies > 1
                                        ELSE NOT listed END) AS violating_rows
FROM checks LEFT JOIN marked USING (table_name) GROUP BY table_name, check_name"""
