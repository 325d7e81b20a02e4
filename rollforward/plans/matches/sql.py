"""DuckDB reference queries defining the expected results of the match jobs."""

MATCH_STAR_BUILD = """
SELECT match_id, player_gamertag, player_total_kills, player_total_deaths, did_win <> 0 AS did_win, playlist_id,
       medal_id, mapid AS map_id, completion_date
FROM match_details
JOIN arena_matches USING (match_id)
JOIN medals_matches_players USING (match_id, player_gamertag)
JOIN maps USING (mapid)
JOIN medals USING (medal_id)"""

MATCH_STAR_LOSS_AUDIT = f"""
WITH outcomes AS (
    SELECT CASE
        WHEN NOT EXISTS (FROM arena_matches m WHERE m.match_id = d.match_id) THEN 'no_match'
        WHEN NOT EXISTS (FROM arena_matches m JOIN maps USING (mapid) WHERE m.match_id = d.match_id) THEN 'no_map'
        WHEN NOT EXISTS (FROM medals_matches_players a
                         WHERE a.match_id = d.match_id AND a.player_gamertag = d.player_gamertag) THEN 'no_award'
        WHEN NOT EXISTS (FROM medals_matches_players a JOIN medals USING (medal_id)
                         WHERE a.match_id = d.match_id AND a.player_gamertag = d.player_gamertag) THEN 'no_medal'
        ELSE 'joined' END AS found
    FROM match_details d
)
SELECT outcome, (SELECT count(*) FROM outcomes WHERE found = outcome) AS detail_rows,
       if(outcome = 'joined', (SELECT count(*) FROM ({MATCH_STAR_BUILD})), 0) AS star_rows
FROM unnest(['no_match', 'no_map', 'no_award', 'no_medal', 'joined']) t(outcome)"""

GAMER_KILL_LEADERBOARD = """
SELECT player_gamertag, count(*) AS games_played, sum(player_total_kills)::DOUBLE / count(*) AS avg_kills_per_game,
       row_number() OVER (ORDER BY avg_kills_per_game DESC, player_gamertag) AS place
FROM match_details WHERE player_gamertag IS NOT NULL AND player_total_kills IS NOT NULL GROUP BY player_gamertag"""

PLAYLIST_LEADERBOARD = """
SELECT playlist_id, count(DISTINCT match_id) AS match_count, count(DISTINCT player_gamertag) AS gamers,
       row_number() OVER (ORDER BY match_count DESC, playlist_id) AS place
FROM arena_matches LEFT JOIN match_details USING (match_id) WHERE playlist_id IS NOT NULL GROUP BY playlist_id"""

MAP_LEADERBOARD = """
SELECT map_id, (SELECT map_name FROM maps WHERE mapid = map_id) AS map_name,
       map_id IN (SELECT mapid FROM maps) AS in_catalog,
       (SELECT count(*) FROM arena_matches WHERE mapid = map_id) AS match_count,
       row_number() OVER (ORDER BY (SELECT count(*) FROM arena_matches WHERE mapid = map_id) DESC, map_id) AS place
FROM (SELECT mapid AS map_id FROM maps UNION SELECT mapid FROM arena_matches) WHERE map_id IS NOT NULL"""

MEDAL_MAP_LEADERBOARD = """
SELECT mapid AS map_id, coalesce(sum(medal_count), 0)::BIGINT AS medals_earned, count(*) AS award_rows,
       row_number() OVER (ORDER BY medals_earned DESC, mapid) AS place
FROM medals_matches_players JOIN medals USING (medal_id) JOIN arena_matches USING (match_id)
WHERE medal_name = 'Killing Spree' AND mapid IS NOT NULL GROUP BY mapid"""

MAP_TOP_MEDALS = """
SELECT mapid AS map_id, (row_number() OVER (PARTITION BY mapid ORDER BY sum(medal_count) DESC, medal_id))::INT AS place,
       map_name, medal_id, medal_name, sum(medal_count)::BIGINT AS medals_earned,
       sum(medal_count) / sum(sum(medal_count)) OVER (PARTITION BY mapid) AS share
FROM medals_matches_players JOIN medals USING (medal_id) JOIN arena_matches USING (match_id) JOIN maps USING (mapid)
WHERE medal_count > 0 GROUP BY mapid, map_name, medal_id, medal_name QUALIFY place <= 3"""

GAMER_CAREER_PROFILE = """
WITH careers AS (
    SELECT player_gamertag, count(DISTINCT match_id) AS match_count,
           count(DISTINCT match_id) FILTER (did_win <> 0) AS wins,
           coalesce(sum(player_total_kills), 0)::BIGINT AS kills,
           coalesce(sum(player_total_deaths), 0)::BIGINT AS deaths, kills / nullif(deaths, 0) AS kill_death_ratio
    FROM match_details WHERE player_gamertag IS NOT NULL GROUP BY player_gamertag
), earned AS (
    SELECT player_gamertag, sum(medal_count) AS total FROM medals_matches_players GROUP BY player_gamertag
), favourites AS (
    SELECT player_gamertag, mapid FROM match_details JOIN arena_matches USING (match_id) WHERE mapid IS NOT NULL
    GROUP BY player_gamertag, mapid
    QUALIFY row_number() OVER (PARTITION BY player_gamertag ORDER BY count(DISTINCT match_id) DESC, mapid) = 1
)
SELECT careers.*, coalesce(total, 0)::BIGINT AS medals_earned, mapid AS favourite_map_id
FROM careers LEFT JOIN earned USING (player_gamertag) LEFT JOIN favourites USING (player_gamertag)"""

FINAL_RESULT_LEADERBOARDS = f"""
WITH star AS ({MATCH_STAR_BUILD})
SELECT *, row_number() OVER (PARTITION BY board ORDER BY score DESC NULLS LAST, entry) AS place
FROM (
    SELECT 'avg_kills_per_game' AS board, player_gamertag AS entry, avg(player_total_kills) AS score,
           count(DISTINCT match_id) AS match_count
    FROM star GROUP BY entry
    UNION ALL SELECT 'playlist_count', playlist_id, count(*), count(DISTINCT match_id) FROM star GROUP BY playlist_id
    UNION ALL SELECT 'map_count', map_id, count(*), count(DISTINCT match_id) FROM star GROUP BY map_id
    UNION ALL SELECT 'killing_spree_count', map_id, count(*), count(DISTINCT match_id)
    FROM star JOIN medals USING (medal_id) WHERE medal_name = 'Killing Spree' GROUP BY map_id
)
WHERE entry IS NOT NULL"""
