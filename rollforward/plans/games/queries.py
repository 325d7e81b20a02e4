"""End-to-end game jobs. Jobs that write tables use a new scratch warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollforward.operators.scd2 import history_as_of
from rollforward.plans.games import careers, loads, players, prediction, teams
from rollforward.plans.games.model import (
    GAME_FACT_ISSUES,
    GAME_FACTS,
    BOX_SCORE_KEY,
    build_player_game_stats,
)
from rollforward.plans.scorecards import record_scorecard
from rollforward.sources.raw import GAME_DETAILS, GAMES, read_raw
from rollforward.sources.warehouse import Warehouse


def game_facts_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the player-game fact table: deduplicated box scores with game attributes, absence flags and minutes."""
    warehouse = Warehouse.scratch(spark)
    loads.load_game_facts(warehouse, *_read_details_and_games(spark, data_dir))
    return warehouse.read(GAME_FACTS)


def game_fact_key_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table and report rows whose (date, team, player) key contains a null or is duplicated."""
    warehouse = Warehouse.scratch(spark)
    loads.load_game_facts(warehouse, *_read_details_and_games(spark, data_dir))
    return warehouse.read(GAME_FACT_ISSUES)


def player_game_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return points and the team's win flag per player and game, the base grain for all point and win totals."""
    name_columns = ["player_name", "team_abbreviation"]
    stats = build_player_game_stats(
        *_read_details_and_games(spark, data_dir), name_columns
    )
    return stats.select(*BOX_SCORE_KEY, *name_columns, "season", "points", "team_won")


def players_cumulative_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all season snapshots of the cumulative players table, each with the player's seasons to date."""
    warehouse = Warehouse.scratch(spark)
    careers.rebuild_players(warehouse, *_read_details_and_games(spark, data_dir))
    return warehouse.read(careers.PLAYERS)


def players_cumulative_step(
    spark: SparkSession, data_dir: str, season: int = 2022
) -> DataFrame:
    """Incrementally load one season of the cumulative players table on top of the previous season's snapshot."""
    inputs = _read_details_and_games(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    careers.rebuild_players(warehouse, *inputs, season - 1)
    careers.load_players_season(warehouse, *inputs, season)
    return warehouse.read(careers.PLAYERS, [season])


def players_scd2_backfill(
    spark: SparkSession, data_dir: str, as_of: int = 2022
) -> DataFrame:
    """Backfill the SCD2 history of each player's scoring class and active status from the stored season snapshots."""
    warehouse = Warehouse.scratch(spark)
    careers.rebuild_players(warehouse, *_read_details_and_games(spark, data_dir))
    careers.rebuild_player_history(warehouse, as_of)
    return history_as_of(
        warehouse.read(careers.PLAYERS_HISTORY), careers.STATUS_DIMENSION, as_of
    )


def players_season_close(
    spark: SparkSession, data_dir: str, season: int = 2022
) -> DataFrame:
    """Load a season into the players and history tables and return each player's state transition and SCD2 versions."""
    inputs = _read_details_and_games(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    careers.rebuild_players(warehouse, *inputs, season - 1)
    careers.rebuild_player_history(warehouse, season - 1)
    return careers.close_season(warehouse, *inputs, season)


def player_state_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each player's seasons as new, continued, retired, returned or stayed retired."""
    return players.compute_state_changes(*_read_details_and_games(spark, data_dir))


def game_multi_level_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate points and wins over the (player, team), (player, season) and (team) grouping sets."""
    return players.aggregate_points_and_wins(*_read_details_and_games(spark, data_dir))


def top_player_season(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """Return the top ``k`` (player, season) pairs by total points."""
    return players.get_top_scorers(
        *_read_details_and_games(spark, data_dir), "season", k
    )


def top_player_team(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """Return the top ``k`` (player, team) pairs by total points."""
    return players.get_top_scorers(
        *_read_details_and_games(spark, data_dir), "team_abbreviation", k
    )


def top_team_wins(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """Return the top ``k`` teams by total wins."""
    return players.get_top_teams_by_wins(*_read_details_and_games(spark, data_dir), k)


def player_scoring_streaks(
    spark: SparkSession, data_dir: str, above: int = 10
) -> DataFrame:
    """Return each player's longest streak of games with more than ``above`` points."""
    return players.compute_scoring_streaks(
        *_read_details_and_games(spark, data_dir), above
    )


def player_team_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's team history, with one row per stint."""
    return players.build_team_history(*_read_details_and_games(spark, data_dir))


def player_season_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return absences by type, playing time and scoring rate per player and season."""
    return players.compute_season_availability(
        *_read_details_and_games(spark, data_dir)
    )


def team_best_90_game_stretch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's maximum win count over a rolling 90-game window."""
    max_wins = teams.compute_max_rolling_wins(read_raw(spark, data_dir, GAMES), 90)
    return max_wins.withColumnRenamed("most_wins", "most_wins_in_90_games")


def team_game_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per team and game, numbered chronologically, with a rolling 90-game win count."""
    results = teams.compute_rolling_results(read_raw(spark, data_dir, GAMES), 90)
    return results.withColumnRenamed("recent_wins", "wins_last_90")


def team_season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return season standings with wins, losses, point difference and longest win streak."""
    return teams.compute_season_standings(read_raw(spark, data_dir, GAMES))


def team_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute team ratings per season from scoring margins, adjusted for opponent strength."""
    return teams.compute_strength_ratings(read_raw(spark, data_dir, GAMES))


def box_score_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return games where the sum of deduplicated player points does not match the official score."""
    return teams.find_box_score_mismatches(*_read_details_and_games(spark, data_dir))


def home_win_model(
    spark: SparkSession, data_dir: str, first_held_out_season: int = 2021
) -> DataFrame:
    """Predict the home win probability for each holdout game using a model trained on earlier seasons."""
    predictions, scorecard = prediction.predict_home_wins(
        read_raw(spark, data_dir, GAMES), first_held_out_season
    )
    record_scorecard(Warehouse.scratch(spark), scorecard)
    return predictions


def _read_details_and_games(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_raw(spark, data_dir, GAME_DETAILS), read_raw(spark, data_dir, GAMES)
