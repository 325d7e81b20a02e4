"""Idempotent loads for the game tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from rollforward.operators.changes import (
    DELETE,
    INSERT,
    OPERATION_COLUMN,
    compute_change_set,
)
from rollforward.plans.games import model
from rollforward.plans.games.model import (
    GAME_FACT_ISSUES,
    GAME_FACTS,
    BOX_SCORES,
    BOX_SCORE_KEY,
)
from rollforward.session import session_settings
from rollforward.sources.scratch import materialize
from rollforward.sources.warehouse import Warehouse

# Let joins on the full box score key reuse the game_id partitioning without a shuffle, unless a game is skewed.
_BY_GAME = {
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def load_game_facts(
    warehouse: Warehouse, game_details: DataFrame, games: DataFrame
) -> None:
    """Overwrite ``fct_game_details`` and record its null or duplicate lookup keys in ``fct_game_details_issues``."""
    warehouse.replace(
        GAME_FACTS, model.build_game_facts(game_details, games), cluster=False
    )
    warehouse.replace(
        GAME_FACT_ISSUES, model.find_fact_key_issues(warehouse.read(GAME_FACTS))
    )


def load_game_lines(
    warehouse: Warehouse, game_details: DataFrame, games: DataFrame
) -> None:
    """Overwrite ``game_lines`` with the deduplicated box scores that have a matching game."""
    stats = model.build_player_game_stats(
        model.join_box_scores_to_games(game_details, games), games
    )
    with session_settings(warehouse.spark, _BY_GAME):
        warehouse.replace(
            BOX_SCORES, stats.withColumn("outcome", lit("unchanged")), cluster=False
        )


def merge_game_lines(
    warehouse: Warehouse, game_details: DataFrame, games: DataFrame
) -> None:
    """Upsert new and corrected box scores into ``game_lines``, rewriting only the affected season partitions."""
    source = model.build_player_game_stats(
        model.join_box_scores_to_games(game_details, games), games
    )
    # Scan the game IDs first to find the season partitions that need a full row comparison.
    target_ids = warehouse.read(BOX_SCORES).select("game_id", "season").distinct()
    matched = target_ids.join(
        game_details.select("game_id").distinct().hint("shuffle_hash"),
        "game_id",
        "left_semi",
    )
    seasons = [season for (season,) in matched.select("season").distinct().collect()]
    target = warehouse.read(BOX_SCORES, seasons).drop("outcome")
    upserts = compute_change_set(target, source, BOX_SCORE_KEY).filter(
        col(OPERATION_COLUMN) != DELETE
    )
    outcome = when(col(OPERATION_COLUMN) == INSERT, "inserted").otherwise("updated")
    with session_settings(warehouse.spark, _BY_GAME):
        changes = materialize(upserts.withColumn("outcome", outcome))
    warehouse.apply_changes(BOX_SCORES, changes)
