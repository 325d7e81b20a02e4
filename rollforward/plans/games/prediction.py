"""Home win probability model trained on both teams' past performance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, count, lit

from rollforward.operators.joins import skew_join
from rollforward.operators.models import fit_probability
from rollforward.plans.games.model import unpivot_games_by_team
from rollforward.plans.scorecards import Scorecard
from rollforward.sources.scratch import materialize

RECENT_GAME_DAYS = 30

# Smoothing pseudo-count that shrinks averages toward zero, avoiding extreme values for teams with few games.
PRIOR_GAMES = 10

FEATURES = ["career_margin", "career_wins", "recent_margin"]


def build_form_features(games: DataFrame) -> DataFrame:
    """Build home-minus-away features for each game with a result, using only earlier dates to avoid leakage."""
    labeled_games = games.dropna(
        subset=["season", "game_date_est", "team_id_home", "team_id_away"]
    ).filter(col("home_team_wins").isin(0, 1))
    window = Window.partitionBy("team_id").orderBy("game_date_est")
    career_window = window.rowsBetween(Window.unboundedPreceding, -1)
    recent_window = window.rowsBetween(-RECENT_GAME_DAYS, -1)

    def smoothed_avg(value_col: str, frame: WindowSpec) -> Column:
        return coalesce(
            F.sum(value_col).over(frame) / (F.sum("games").over(frame) + PRIOR_GAMES),
            lit(0.0),
        )

    features = array(
        smoothed_avg("margin", career_window),
        smoothed_avg("net_wins", career_window),
        smoothed_avg("margin", recent_window),
    )
    team_features = (
        unpivot_games_by_team(labeled_games)
        .groupBy("team_id", "game_date_est")
        .agg(
            count("*").alias("games"),
            F.sum("margin").alias("margin"),
            F.sum(2 * col("win_flag") - 1).alias("net_wins"),
        )
        .select("team_id", "game_date_est", features)
    )
    for side in ("home", "away"):
        join_keys = [f"team_id_{side}", "game_date_est"]
        # Force a sort-merge join: team_features grows with the number of games, but Spark estimates its size
        # from the compressed input and would broadcast millions of rows.
        labeled_games = skew_join(
            labeled_games.hint("merge"), team_features.toDF(*join_keys, side), join_keys
        )
    feature_diffs = [
        (col("home")[index] - col("away")[index]).alias(name)
        for index, name in enumerate(FEATURES)
    ]
    return labeled_games.select("game_id", "season", "home_team_wins", *feature_diffs)


def predict_home_wins(
    games: DataFrame, first_held_out_season: int
) -> tuple[DataFrame, Scorecard]:
    """Train on earlier seasons and return each holdout game's ``win_probability`` and a holdout MSE scorecard."""
    dataset = materialize(build_form_features(games))
    is_holdout = col("season") >= first_held_out_season
    label = col("home_team_wins")
    probability = fit_probability(
        dataset.filter(~is_holdout), [col(name) for name in FEATURES], label == 1
    )
    predictions = dataset.filter(is_holdout).select(
        "game_id", label, probability.alias("win_probability")
    )

    baseline = dataset.filter(~is_holdout).agg(avg(label)).scalar()
    squared_errors = predictions.select(
        (col("win_probability") - label) ** 2, (baseline - label) ** 2
    )
    mse, baseline_mse = (
        squared_errors.toDF("model", "constant")
        .agg(avg("model"), avg("constant"))
        .first()
    )
    return predictions, Scorecard(
        "home_win", "mean squared error", mse, "share of home wins", baseline_mse
    )
