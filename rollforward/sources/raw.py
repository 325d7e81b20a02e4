"""Definitions of the thirteen raw tables. The raw data often violates the declared keys and allowed values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollforward.sources.tables import Table

WEB_EVENTS = Table(
    "web_events",
    "url string, referrer string, user_id bigint, device_id bigint, host string, event_time string",
)
WEB_EVENT_ARRIVALS = Table(
    "web_event_arrivals",
    f"arrival_id bigint, arrived_at timestamp, {WEB_EVENTS.columns}",
    key=["arrival_id"],
)
DEVICES = Table("devices", "device_id bigint, browser_type string", key=["device_id"])
TRAFFIC_MESSAGES = Table(
    "traffic_messages",
    "message_id bigint, arrived_at timestamp, payload string",
    key=["message_id"],
)
IP_LOCATIONS = Table(
    "ip_locations",
    "ip string, status_code int, country_code string, region_name string, city_name string",
    key=["ip"],
)
ACTOR_FILMS = Table(
    "actor_films",
    "actorid string, actor string, filmid string, film string, film_year int, votes int, rating double",
    key=["actorid", "filmid"],
)
GAMES = Table(
    "games",
    """game_id bigint, game_date_est date, season int, home_team_id bigint, visitor_team_id bigint,
    team_id_home bigint, team_id_away bigint, pts_home int, pts_away int, home_team_wins int""",
    key=["game_id"],
    domains={"home_team_wins": [0, 1]},
)
GAME_DETAILS = Table(
    "game_details",
    """game_id bigint, team_id bigint, team_abbreviation string, player_id bigint, player_name string,
    start_position string, comment_text string, min_played string, fgm int, fga int, fg3m int, fg3a int, ftm int,
    fta int, oreb int, dreb int, reb int, ast int, stl int, blk int, turnovers int, pf int, pts int, plus_minus int""",
    key=["game_id", "team_id", "player_id"],
    domains={"start_position": ["F", "C", "G"]},
)
ARENA_MATCHES = Table(
    "arena_matches",
    "match_id string, mapid string, playlist_id string, game_variant_id string, completion_date timestamp",
    key=["match_id"],
)
MATCH_DETAILS = Table(
    "match_details",
    """match_id string, player_gamertag string, player_total_kills int, player_total_deaths int, did_win int,
    team_id string""",
    key=["match_id", "player_gamertag"],
    domains={"did_win": [0, 1]},
)
MEDALS_MATCHES_PLAYERS = Table(
    "medals_matches_players",
    "match_id string, player_gamertag string, medal_id string, medal_count int",
    key=["match_id", "player_gamertag", "medal_id"],
)
MEDALS = Table(
    "medals",
    """medal_id string, sprite_uri string, sprite_left int, sprite_top int, sprite_sheet_width int,
    sprite_sheet_height int, sprite_width int, sprite_height int, classification string, description string,
    medal_name string, difficulty string""",
    key=["medal_id"],
)
MAPS = Table("maps", "mapid string, map_name string, description string", key=["mapid"])

RAW_TABLES = (
    WEB_EVENTS,
    WEB_EVENT_ARRIVALS,
    DEVICES,
    TRAFFIC_MESSAGES,
    IP_LOCATIONS,
    ACTOR_FILMS,
    GAMES,
    GAME_DETAILS,
    ARENA_MATCHES,
    MATCH_DETAILS,
    MEDALS_MATCHES_PLAYERS,
    MEDALS,
    MAPS,
)


def read_raw(spark: SparkSession, raw_dir: str, table: Table) -> DataFrame:
    """Read ``<raw_dir>/<table>.parquet`` (a file or directory) with the declared schema."""
    return spark.read.schema(table.columns).parquet(f"{raw_dir}/{table.name}.parquet")
