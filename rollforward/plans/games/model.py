"""Game table definitions and the base datasets for reports: box scores, player-game facts and team-game rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    greatest,
    inline,
    lit,
    struct,
    trunc,
    unix_date,
    when,
)

from rollforward.functions.text import contains_code, parse_minutes
from rollforward.operators.dedupe import dedupe
from rollforward.operators.joins import skew_join
from rollforward.operators.quality import DUPLICATE_KEY, NULL_KEY
from rollforward.sources.raw import GAME_DETAILS
from rollforward.sources.tables import Table

BOX_SCORE_KEY = GAME_DETAILS.key

# Box score counting statistics, and the absence codes that appear in comment_text.
MEASURES = "fgm fga fg3m fg3a ftm fta oreb dreb reb ast stl blk turnovers pf pts plus_minus".split()
ABSENCE_CODES_BY_FLAG = {
    "did_not_play": "DNP",
    "did_not_dress": "DND",
    "not_with_team": "NWT",
}

GAME_FACTS = Table(
    "fct_game_details",
    """game_id bigint, dim_game_date date, dim_season int, dim_team_id bigint, dim_player_id bigint,
    dim_player_name string, dim_start_position string, dim_is_playing_at_home boolean, dim_did_not_play boolean,
    dim_did_not_dress boolean, dim_not_with_team boolean, m_minutes double, """
    + ", ".join(f"m_{measure} int" for measure in MEASURES),
    key=["game_id", "dim_team_id", "dim_player_id"],
    partition_by="dim_season",
)

# Analysts query facts by this key. It is ambiguous if a player has two games on one day or the date is null.
FACT_LOOKUP_KEY = ["dim_game_date", "dim_team_id", "dim_player_id"]
GAME_FACT_ISSUES = Table(
    "fct_game_details_issues",
    """check_name string, game_id bigint, dim_game_date date, dim_team_id bigint, dim_player_id bigint,
    key_rows bigint""",
    key=GAME_FACTS.key,
)

# The outcome column records the operation applied by the last merge that changed the row.
BOX_SCORES = Table(
    "game_lines",
    f"{GAME_DETAILS.columns}, season int, outcome string",
    key=BOX_SCORE_KEY,
    partition_by="season",
    partition_follows_key=False,
)


def get_dedup_order_columns(game_details: DataFrame) -> list[str]:
    """Return the columns used to rank duplicates: ``pts``, then the other non-key columns in schema order."""
    return [
        "pts",
        *(name for name in game_details.columns if name not in (*BOX_SCORE_KEY, "pts")),
    ]


def join_box_scores_to_games(game_details: DataFrame, games: DataFrame) -> DataFrame:
    """Semi-join box scores to games. Downstream steps keyed by box score or game reuse the ``game_id`` shuffle.

    Unlike a repartition, a join lets adaptive query execution split a skewed game across tasks.
    """
    return game_details.join(
        games.select("game_id").hint("shuffle_hash"), "game_id", "left_semi"
    ).select(*game_details.columns)


def deduplicate_box_scores(
    game_details: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Keep the top-ranked row per box score key, with at least the key, ``pts`` and ``columns`` (default: all).

    Ordering columns after the last requested column cannot affect the result, so they are pruned.
    """
    order_columns = get_dedup_order_columns(game_details)
    if columns is not None:
        order_columns = order_columns[
            : max(map(order_columns.index, ["pts", *columns])) + 1
        ]
    return dedupe(game_details, BOX_SCORE_KEY, order_columns)


def build_player_game_stats(
    game_details: DataFrame, games: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Inner-join deduplicated box scores to games and add ``points`` (0 if null), ``at_home`` and ``team_won``."""
    is_home = col("team_id") == col("home_team_id")
    is_away = col("team_id") == col("visitor_team_id")
    team_won = (is_home & (col("home_team_wins") == 1)) | (
        is_away & (col("home_team_wins") == 0)
    )
    return (
        deduplicate_box_scores(game_details, columns)
        .join(games, "game_id")
        .withColumns(
            {
                "points": coalesce("pts", lit(0)),
                "at_home": is_home,
                "team_won": team_won.eqNullSafe(True),
            }
        )
    )


def build_game_facts(game_details: DataFrame, games: DataFrame) -> DataFrame:
    """Build the rows of the ``fct_game_details`` fact table."""
    dimensions = ["season", "team_id", "player_id", "player_name", "start_position"]
    return build_player_game_stats(game_details, games).select(
        "game_id",
        col("game_date_est").alias("dim_game_date"),
        *[col(name).alias(f"dim_{name}") for name in dimensions],
        col("at_home").alias("dim_is_playing_at_home"),
        *[
            contains_code(col("comment_text"), code).alias(f"dim_{flag}")
            for flag, code in ABSENCE_CODES_BY_FLAG.items()
        ],
        parse_minutes(col("min_played")).alias("m_minutes"),
        *[col(name).alias(f"m_{name}") for name in MEASURES],
    )


def find_fact_key_issues(facts: DataFrame) -> DataFrame:
    """Return facts whose lookup key contains a null or is duplicated, with the key's row count in ``key_rows``."""
    lookup_key = struct(*FACT_LOOKUP_KEY).alias("lookup")
    has_null_key = greatest(*[col("lookup")[name].isNull() for name in FACT_LOOKUP_KEY])
    key_counts = (
        facts.groupBy(*FACT_LOOKUP_KEY)
        .agg(count("*").alias("key_rows"))
        .select(lookup_key, "key_rows")
    )
    invalid_keys = key_counts.filter(has_null_key | (col("key_rows") > 1))
    check_name = (
        when(has_null_key, NULL_KEY).otherwise(DUPLICATE_KEY).alias("check_name")
    )
    violations = skew_join(
        facts.select("game_id", lookup_key), invalid_keys, ["lookup"]
    )
    return violations.select(check_name, "game_id", "lookup.*", "key_rows")


def unpivot_games_by_team(
    games: DataFrame, home_col: str = "team_id_home", away_col: str = "team_id_away"
) -> DataFrame:
    """Unpivot games to one row per game and non-null team. ``win_flag`` is null if the game has no valid result."""
    home_win = when(col("home_team_wins").isin(0, 1), col("home_team_wins"))

    def build_team_struct(
        is_home: bool,
        team_col: str,
        opponent_col: str,
        scored_col: str,
        allowed_col: str,
        win_flag: Column,
    ) -> Column:
        return struct(
            lit(is_home).alias("is_home"),
            col(team_col).alias("team_id"),
            col(opponent_col).alias("opponent_id"),
            col(scored_col).alias("points_scored"),
            col(allowed_col).alias("points_allowed"),
            (col(scored_col).cast("bigint") - col(allowed_col)).alias("margin"),
            win_flag.alias("win_flag"),
        )

    teams = array(
        build_team_struct(True, home_col, away_col, "pts_home", "pts_away", home_win),
        build_team_struct(
            False, away_col, home_col, "pts_away", "pts_home", 1 - home_win
        ),
    )
    return games.select("game_id", "game_date_est", "season", inline(teams)).filter(
        col("team_id").isNotNull()
    )


def chronological_order(tie_breaker: Column | str) -> list[Column | str]:
    """Return sort keys that order games chronologically, with null dates last."""
    return [asc_nulls_last("game_date_est"), "game_id", tie_breaker]


def game_month_bucket() -> Column:
    """Return a month bucket for splitting skewed keys. It is non-decreasing in ``chronological_order``."""
    return coalesce(unix_date(trunc("game_date_est", "month")), lit(2**31 - 1))
