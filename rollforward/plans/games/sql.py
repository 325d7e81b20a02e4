"""DuckDB reference queries for the game jobs."""

DEDUP_ORDER_COLUMNS = """pts team_abbreviation player_name start_position comment_text min_played
    fgm fga fg3m fg3a ftm fta oreb dreb reb ast stl blk turnovers pf plus_minus""".split()

BOX_SCORES_CTE = f"""
lines AS (
    SELECT *,
           (team_id = home_team_id AND home_team_wins = 1) OR (team_id = visitor_team_id AND home_team_wins = 0) AS won,
           CASE WHEN regexp_full_match(min_played, '[0-9]+(:[0-9]+)?') THEN round(
               regexp_extract(min_played, '^[0-9]+')::DOUBLE
               + ('0' || regexp_extract(min_played, ':([0-9]+)', 1))::DOUBLE / 60, 2) END AS minutes
    FROM game_details JOIN games USING (game_id)
    QUALIFY row_number() OVER (
        PARTITION BY game_id, team_id, player_id
        ORDER BY {", ".join(f"{name} DESC NULLS LAST" for name in DEDUP_ORDER_COLUMNS)}) = 1
)"""

TEAM_GAMES_CTE = """
sides AS (
    SELECT game_id, game_date_est, season, is_home,
           if(is_home, team_id_home, team_id_away) AS team_id, if(is_home, team_id_away, team_id_home) AS opponent_id,
           if(is_home, pts_home, pts_away) AS points_scored, if(is_home, pts_away, pts_home) AS points_allowed,
           CASE WHEN home_team_wins IN (0, 1) THEN (is_home = (home_team_wins = 1))::INT END AS win_flag
    FROM (SELECT *, unnest([true, false]) AS is_home FROM games)
    WHERE team_id IS NOT NULL
)"""

GAME_FACTS_LOAD = f"""
WITH {BOX_SCORES_CTE}
SELECT game_id, game_date_est AS dim_game_date, season AS dim_season, team_id AS dim_team_id,
       player_id AS dim_player_id, player_name AS dim_player_name, start_position AS dim_start_position,
       team_id = home_team_id AS dim_is_playing_at_home,
       (comment_text LIKE '%DNP%') IS TRUE AS dim_did_not_play,
       (comment_text LIKE '%DND%') IS TRUE AS dim_did_not_dress,
       (comment_text LIKE '%NWT%') IS TRUE AS dim_not_with_team,
       minutes AS m_minutes,
       COLUMNS('^(f[gt]3?[ma]|[od]?reb|ast|stl|blk|turnovers|pf|pts|plus_minus)$') AS 'm_\\1'
FROM lines"""

PLAYER_STATE_CHANGES = """
WITH careers AS (
    SELECT player_id, list(DISTINCT season) AS seasons
    FROM game_details JOIN games USING (game_id) WHERE season IS NOT NULL GROUP BY player_id
), years AS (
    SELECT *, unnest(generate_series(list_min(seasons), (SELECT max(list_max(seasons)) FROM careers)))::INT AS y
    FROM careers
)
SELECT player_id, y AS current_season, y IN seasons AS is_active,
       CASE WHEN y > list_min(seasons) THEN (y - 1) IN seasons END AS prev_is_active,
       y - list_max([s FOR s IN seasons IF s <= y]) AS years_since_last_active,
       coalesce(['Stayed Retired', 'Returned from Retirement', 'Retired', 'Continued Playing']
                [1 + 2 * prev_is_active::INT + is_active::INT], 'New') AS state_change
FROM years"""

_TOTALS = "sum(coalesce(pts, 0))::BIGINT AS total_points, count(DISTINCT game_id) FILTER (won) AS total_wins"

GAME_MULTI_LEVEL_TOTALS = f"""
WITH {BOX_SCORES_CTE}
SELECT 'player_team' AS aggregation_level, player_name, team_abbreviation AS team_name, NULL::INT AS season, {_TOTALS}
FROM lines GROUP BY player_name, team_abbreviation
UNION ALL
SELECT 'player_season', player_name, '(overall)', season, {_TOTALS} FROM lines GROUP BY player_name, season
UNION ALL
SELECT 'team', '(overall)', team_abbreviation, NULL, {_TOTALS} FROM lines GROUP BY team_abbreviation"""

TOP_PLAYER_SEASON = f"""
WITH {BOX_SCORES_CTE}
SELECT player_name, season, sum(coalesce(pts, 0))::BIGINT AS total_points
FROM lines WHERE player_name IS NOT NULL AND season IS NOT NULL
GROUP BY ALL ORDER BY total_points DESC, player_name, season LIMIT 1"""

TOP_PLAYER_TEAM = f"""
WITH {BOX_SCORES_CTE}
SELECT player_name, team_abbreviation, sum(coalesce(pts, 0))::BIGINT AS total_points
FROM lines WHERE player_name IS NOT NULL AND team_abbreviation IS NOT NULL
GROUP BY ALL ORDER BY total_points DESC, player_name, team_abbreviation LIMIT 1"""

TOP_TEAM_WINS = f"""
WITH {BOX_SCORES_CTE}
SELECT team_abbreviation, count(DISTINCT game_id) FILTER (won) AS total_wins
FROM lines WHERE team_abbreviation IS NOT NULL
GROUP BY ALL ORDER BY total_wins DESC, team_abbreviation LIMIT 1"""

PLAYER_SCORING_STREAKS = f"""
WITH {BOX_SCORES_CTE}, marks AS (
    SELECT player_id, string_agg(if(pts > 10, 'x', ' '), '' ORDER BY game_date_est NULLS LAST, game_id, team_id) AS m
    FROM lines WHERE pts IS NOT NULL GROUP BY player_id
)
SELECT player_id, length(m) AS games_played, length(replace(m, ' ', '')) AS qualifying_games,
       list_max([length(run) FOR run IN string_split(m, ' ')]) AS longest_streak
FROM marks"""

PLAYER_TEAM_HISTORY = """
WITH appearances AS (
    SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY game_date_est, game_id, team_id) AS n,
           row_number() OVER (PARTITION BY player_id, team_id ORDER BY game_date_est, game_id) AS n_for_team
    FROM (SELECT DISTINCT game_id, team_id, player_id FROM game_details) JOIN games USING (game_id)
    WHERE game_date_est IS NOT NULL
)
SELECT player_id, (row_number() OVER (PARTITION BY player_id ORDER BY min(n)) - 1)::INT AS stint_number, team_id,
       min(game_date_est) AS start_date, max(game_date_est) AS end_date, count(*) AS appearances,
       max(n) = max(max(n)) OVER (PARTITION BY player_id) AS is_latest
FROM appearances GROUP BY player_id, team_id, n - n_for_team"""

PLAYER_SEASON_AVAILABILITY = f"""
WITH {BOX_SCORES_CTE}
SELECT player_id, season, count(*) AS games_listed,
       count(*) FILTER (comment_text LIKE '%DNP%') AS did_not_play,
       count(*) FILTER (comment_text LIKE '%DND%') AS did_not_dress,
       count(*) FILTER (comment_text LIKE '%NWT%') AS not_with_team,
       coalesce(sum(minutes), 0) AS total_minutes, coalesce(sum(pts), 0)::BIGINT AS total_points,
       coalesce(sum(pts) FILTER (team_id = home_team_id), 0)::BIGINT AS home_points,
       total_points / nullif(total_minutes, 0) AS points_per_minute
FROM lines WHERE season IS NOT NULL GROUP BY player_id, season"""

TEAM_GAME_RESULTS = f"""
WITH {TEAM_GAMES_CTE}
SELECT game_id, is_home, team_id, opponent_id, points_scored, points_allowed, win_flag,
       row_number() OVER schedule AS game_number,
       count(nullif(win_flag, 0)) OVER (schedule ROWS 89 PRECEDING) AS wins_last_90
FROM sides WINDOW schedule AS (PARTITION BY team_id ORDER BY game_date_est NULLS LAST, game_id, is_home DESC)"""

TEAM_BEST_90_GAME_STRETCH = f"""
SELECT team_id, count(*) AS games_listed, max(wins_last_90) AS most_wins_in_90_games
FROM ({TEAM_GAME_RESULTS}) GROUP BY team_id"""

TEAM_SEASON_STANDINGS = f"""
WITH {TEAM_GAMES_CTE}, records AS (
    SELECT season, team_id, count(*) FILTER (win_flag = 1) AS wins, count(*) FILTER (win_flag = 0) AS losses,
           coalesce(sum(points_scored::BIGINT - points_allowed), 0)::BIGINT AS point_difference,
           string_agg(win_flag::VARCHAR, '' ORDER BY game_date_est NULLS LAST, game_id, is_home DESC) AS marks
    FROM sides WHERE season IS NOT NULL AND win_flag IS NOT NULL GROUP BY season, team_id
)
SELECT * EXCLUDE (marks), list_max([length(run) FOR run IN string_split(marks, '0')]) AS longest_win_streak,
       row_number() OVER (PARTITION BY season ORDER BY wins DESC, point_difference DESC, team_id) AS place
FROM records"""

BOX_SCORE_RECONCILIATION = """
WITH official AS (
    SELECT game_id, home_team_id AS team_id, pts_home AS official_points, true AS listed
    FROM games WHERE home_team_id IS NOT NULL
    UNION ALL
    SELECT game_id, visitor_team_id, pts_away, true
    FROM games WHERE visitor_team_id IS NOT NULL AND visitor_team_id IS DISTINCT FROM home_team_id
), box AS (
    SELECT game_id, team_id, coalesce(sum(pts), 0)::BIGINT AS box_points
    FROM (SELECT game_id, team_id, player_id, max(pts) AS pts FROM game_details GROUP BY ALL) GROUP BY ALL
)
SELECT game_id, team_id, official_points, box_points,
       CASE WHEN listed IS NULL THEN 'no_game' WHEN official_points IS NULL THEN 'no_score'
            WHEN box_points IS NULL THEN 'no_lines' ELSE 'mismatch' END AS problem
FROM official FULL JOIN box USING (game_id, team_id)
WHERE (official_points = box_points) IS NOT TRUE"""

GAME_FACT_KEY_ISSUES = f"""
WITH {BOX_SCORES_CTE}
SELECT if(game_date_est IS NULL, 'null_key', 'duplicate_key') AS check_name,
       game_id, game_date_est AS dim_game_date, team_id AS dim_team_id, player_id AS dim_player_id,
       count(*) OVER (PARTITION BY game_date_est, team_id, player_id) AS key_rows
FROM lines QUALIFY game_date_est IS NULL OR key_rows > 1"""

PLAYER_GAME_STATS = f"""
WITH {BOX_SCORES_CTE}
SELECT game_id, team_id, player_id, player_name, team_abbreviation, season, coalesce(pts, 0) AS points,
       won IS TRUE AS team_won
FROM lines"""

PLAYER_SNAPSHOTS = f"""
WITH {BOX_SCORES_CTE}, played AS (
    SELECT player_id, season, count(pts) AS games, coalesce(sum(pts), 0)::BIGINT AS points, max(player_name) AS name
    FROM lines WHERE season IS NOT NULL GROUP BY player_id, season
), careers AS (
    SELECT player_id, max(name) AS player_name,
           list({{season: season, games: games, points: points}} ORDER BY season) AS seasons, current_season
    FROM (SELECT *, unnest(generate_series(season, $last_season))::INT AS current_season FROM played)
    GROUP BY player_id, current_season
)
SELECT player_id, player_name, seasons,
       ['bad', 'average', 'good', 'star']
       [1 + len([f FOR f IN [10, 15, 20] IF seasons[-1].points > f * seasons[-1].games])] AS scoring_class,
       current_season - seasons[-1].season AS years_since_last_active,
       current_season = seasons[-1].season AS is_active, current_season
FROM careers"""

PLAYERS_CUMULATIVE_BACKFILL = PLAYER_SNAPSHOTS.replace(
    "$last_season", "(SELECT max(season) FROM games)"
)
PLAYERS_THROUGH_2022 = PLAYER_SNAPSHOTS.replace("$last_season", "2022")

PLAYERS_CUMULATIVE_STEP = (
    f"SELECT * FROM ({PLAYERS_THROUGH_2022}) WHERE current_season = 2022"
)

PLAYERS_SCD2_BACKFILL = f"""
SELECT player_id, scoring_class, is_active, min(s) AS start_season, max(s) AS end_season, 2022 AS current_season
FROM (SELECT player_id, scoring_class, is_active, current_season AS s,
             s - row_number() OVER (PARTITION BY player_id, scoring_class, is_active ORDER BY current_season) AS island
      FROM ({PLAYERS_CUMULATIVE_BACKFILL}) WHERE current_season <= 2022)
GROUP BY player_id, scoring_class, is_active, island"""

PLAYERS_SEASON_CLOSE = f"""
WITH versions AS (
    SELECT player_id,
           list(struct_pack(start_season, end_season, scoring_class, is_active) ORDER BY start_season) AS versions
    FROM ({PLAYERS_SCD2_BACKFILL.replace(PLAYERS_CUMULATIVE_BACKFILL, PLAYERS_THROUGH_2022)}) GROUP BY player_id
)
SELECT player_id, player_name,
       CASE WHEN seasons[1].season = 2022 THEN 'New'
            WHEN 2021 IN [s.season FOR s IN seasons] THEN if(is_active, 'Continued Playing', 'Retired')
            ELSE if(is_active, 'Returned from Retirement', 'Stayed Retired') END AS state_change,
       versions
FROM ({PLAYERS_CUMULATIVE_STEP}) JOIN versions USING (player_id)"""
