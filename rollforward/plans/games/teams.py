"""Team-level reports computed from game results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, when, zeroifnull

from rollforward.operators.ordered import (
    longest_streak,
    with_position,
    with_rolling_sum,
)
from rollforward.operators.ranking import leaderboard
from rollforward.operators.ratings import compute_adjusted_ratings
from rollforward.plans.games.model import (
    deduplicate_box_scores,
    chronological_order,
    unpivot_games_by_team,
)

AVERAGE_RATING = 100


def compute_rolling_results(games: DataFrame, window_size: int) -> DataFrame:
    """Return each team's games with ``game_number`` and ``recent_wins`` over the last ``window_size`` games."""
    team_games = unpivot_games_by_team(games).drop("season", "margin")
    return _with_rolling_wins(team_games, window_size).drop("game_date_est")


def compute_max_rolling_wins(games: DataFrame, window_size: int) -> DataFrame:
    """Return each team's maximum wins in any ``window_size`` consecutive games as ``most_wins``."""
    team_games = unpivot_games_by_team(games).select(
        "team_id", "game_date_est", "game_id", "is_home", "win_flag"
    )
    return (
        _with_rolling_wins(team_games, window_size)
        .groupBy("team_id")
        .agg(count("*").alias("games_listed"), F.max("recent_wins").alias("most_wins"))
    )


def compute_season_standings(games: DataFrame) -> DataFrame:
    """Compute each team's wins, losses, point difference, longest win streak and rank per season."""
    team_results = unpivot_games_by_team(
        games.filter(col("season").isNotNull() & col("home_team_wins").isin(0, 1))
    )
    season_records = longest_streak(
        team_results,
        ["season", "team_id"],
        chronological_order(desc("is_home")),
        col("win_flag") == 1,
        sums=["margin"],
    ).select(
        "season",
        "team_id",
        col("qualifying_rows").alias("wins"),
        (col("row_count") - col("qualifying_rows")).alias("losses"),
        coalesce("margin", lit(0)).alias("point_difference"),
        col("longest_streak").alias("longest_win_streak"),
    )
    return leaderboard(
        season_records,
        [desc("wins"), desc("point_difference"), "team_id"],
        within=["season"],
    )


def compute_strength_ratings(games: DataFrame) -> DataFrame:
    """Rate each team per season by scoring margin, adjusted for opponent strength and centered on 100."""
    results = (
        unpivot_games_by_team(games)
        .filter("season IS NOT NULL AND margin IS NOT NULL AND team_id <> opponent_id")
        .selectExpr(
            "season AS system", "team_id AS node", "opponent_id AS opponent", "margin"
        )
    )
    return compute_adjusted_ratings(results).select(
        col("system").cast("int").alias("season"),
        col("node").alias("team_id"),
        col("meetings").alias("games_played"),
        col("margin").alias("total_margin"),
        (col("rating") + AVERAGE_RATING).alias("rating"),
    )


def find_box_score_mismatches(details: DataFrame, games: DataFrame) -> DataFrame:
    """Reconcile box score totals with official scores per game and team, returning each mismatch and its reason."""
    official_scores = (
        unpivot_games_by_team(games, "home_team_id", "visitor_team_id")
        .filter(col("is_home") | ~col("team_id").eqNullSafe(col("opponent_id")))
        .select(
            "game_id",
            "team_id",
            "is_home",
            col("points_scored").alias("official_points"),
        )
    )
    box_totals = (
        deduplicate_box_scores(details, [])
        .groupBy("game_id", "team_id")
        .agg(F.sum(zeroifnull("pts")).alias("box_points"))
    )
    mismatch_reason = (
        when(col("is_home").isNull(), "no_game")
        .when(col("official_points").isNull(), "no_score")
        .when(col("box_points").isNull(), "no_lines")
        .when(col("official_points") != col("box_points"), "mismatch")
    )
    return (
        official_scores.join(box_totals, ["game_id", "team_id"], "full")
        .select(
            "game_id",
            "team_id",
            "official_points",
            "box_points",
            mismatch_reason.alias("problem"),
        )
        .filter(col("problem").isNotNull())
    )


def _with_rolling_wins(team_games: DataFrame, window_size: int) -> DataFrame:
    numbered_games = with_position(
        team_games, ["team_id"], chronological_order(desc("is_home")), "game_number"
    )
    return with_rolling_sum(
        numbered_games,
        ["team_id"],
        "game_number",
        col("win_flag"),
        window_size,
        "recent_wins",
    )
