"""Player reports built from box scores and games."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    try_divide,
    when,
)

from rollforward.functions.text import contains_code, parse_minutes
from rollforward.operators.ordered import aggregate_runs, longest_streak
from rollforward.operators.periods import (
    StateLabels,
    build_period_spine,
    with_state_transitions,
)
from rollforward.operators.ranking import top_k
from rollforward.operators.rollups import aggregate_grouping_sets
from rollforward.plans.games.model import (
    ABSENCE_CODES_BY_FLAG,
    BOX_SCORE_KEY,
    build_player_game_stats,
    game_month_bucket,
    chronological_order,
)

# Labels for a player's season-over-season state transitions.
CAREER_STATES = StateLabels(
    new="New",
    continued="Continued Playing",
    left="Retired",
    returned="Returned from Retirement",
    stayed_away="Stayed Retired",
)

AGGREGATION_LEVELS = {
    "player_team": ["player_name", "team_name"],
    "player_season": ["player_name", "season"],
    "team": ["team_name"],
}


def compute_state_changes(game_details: DataFrame, games: DataFrame) -> DataFrame:
    """Compute each player's state for every season from their first through the league's latest."""
    seasons = games.filter(col("season").isNotNull()).select(
        "game_id", col("season").alias("current_season")
    )
    player_games = game_details.select("game_id", "player_id").distinct()
    active_seasons = (
        player_games.join(seasons, "game_id")
        .select("player_id", "current_season")
        .distinct()
    )
    spine = build_period_spine(active_seasons, ["player_id"], "current_season")
    return with_state_transitions(
        spine, ["player_id"], "current_season", col("is_active"), CAREER_STATES
    ).select(
        "player_id",
        "current_season",
        "is_active",
        "prev_is_active",
        col("idle_periods").alias("years_since_last_active"),
        "state_change",
    )


def aggregate_points_and_wins(game_details: DataFrame, games: DataFrame) -> DataFrame:
    """Aggregate points and wins over the (player, team), (player, season) and (team) grouping sets."""
    stats = build_player_game_stats(
        game_details, games, ["player_name", "team_abbreviation"]
    )
    measures = {"total_points": F.sum("points"), "total_wins": _count_distinct_wins()}
    return aggregate_grouping_sets(
        stats.withColumnRenamed("team_abbreviation", "team_name"),
        AGGREGATION_LEVELS,
        measures,
    )


def get_top_scorers(
    game_details: DataFrame, games: DataFrame, group_col: str, k: int
) -> DataFrame:
    """Sum points by player and ``group_col`` (season or team abbreviation) and return the top ``k`` totals."""
    keys = ["player_name", group_col]
    stats = build_player_game_stats(
        game_details, games, ["player_name", "team_abbreviation"]
    ).dropna(subset=keys)
    return top_k(
        stats.groupBy(*keys).agg(F.sum("points").alias("total_points")),
        [desc("total_points"), *keys],
        k,
    )


def get_top_teams_by_wins(
    game_details: DataFrame, games: DataFrame, k: int
) -> DataFrame:
    """Return the ``k`` team abbreviations with the most wins."""
    stats = build_player_game_stats(game_details, games, ["team_abbreviation"]).dropna(
        subset="team_abbreviation"
    )
    wins = stats.groupBy("team_abbreviation").agg(
        _count_distinct_wins().alias("total_wins")
    )
    return top_k(wins, [desc("total_wins"), "team_abbreviation"], k)


def compute_scoring_streaks(
    game_details: DataFrame, games: DataFrame, above: int
) -> DataFrame:
    """Compute each player's longest streak of games with more than ``above`` points, ignoring missed games."""
    stats = build_player_game_stats(
        game_details.filter(col("pts").isNotNull()), games, []
    )
    is_qualifying = col("pts") > above
    streaks = longest_streak(
        stats,
        ["player_id"],
        chronological_order("team_id"),
        is_qualifying,
        block=game_month_bucket(),
    )
    return streaks.withColumnsRenamed(
        {"row_count": "games_played", "qualifying_rows": "qualifying_games"}
    )


def build_team_history(game_details: DataFrame, games: DataFrame) -> DataFrame:
    """Group each player's consecutive appearances for the same team into stints, excluding games with no date."""
    game_dates = games.filter(col("game_date_est").isNotNull()).select(
        "game_id", "game_date_est"
    )
    game_date = col("game_date_est")
    appearances = (
        game_details.select(*BOX_SCORE_KEY)
        .distinct()
        .join(game_dates, "game_id")
        .withColumns(
            {"start_date": game_date, "end_date": game_date, "appearances": lit(1)}
        )
    )
    measures = {"start_date": F.min, "end_date": F.max, "appearances": F.sum}
    return aggregate_runs(
        appearances,
        ["player_id"],
        chronological_order("team_id"),
        ["team_id"],
        measures,
    ).select(
        "player_id",
        col("run_number").cast("int").alias("stint_number"),
        "team_id",
        *measures,
        col("is_last_run").alias("is_latest"),
    )


def compute_season_availability(game_details: DataFrame, games: DataFrame) -> DataFrame:
    """Compute absences by type, minutes, points and points per minute for each player and season."""
    stats = build_player_game_stats(
        game_details,
        games.filter(col("season").isNotNull()),
        ["comment_text", "min_played"],
    )
    return (
        stats.groupBy("player_id", "season")
        .agg(
            count("*").alias("games_listed"),
            *[
                count_if(contains_code(col("comment_text"), code)).alias(flag)
                for flag, code in ABSENCE_CODES_BY_FLAG.items()
            ],
            coalesce(F.sum(parse_minutes(col("min_played"))), lit(0.0)).alias(
                "total_minutes"
            ),
            F.sum("points").alias("total_points"),
            F.sum(when(col("at_home"), col("points")).otherwise(0)).alias(
                "home_points"
            ),
        )
        .withColumn("total_minutes", F.round("total_minutes", 2))
        .withColumn("points_per_minute", try_divide("total_points", "total_minutes"))
    )


def _count_distinct_wins() -> Column:
    """Count distinct games won, so that a win is not counted again for each player in the group."""
    return count_distinct(when(col("team_won"), col("game_id")))
