"""The players dimension: cumulative season snapshots and the SCD Type 2 history of each player's status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    count,
    element_at,
    greatest,
    lit,
    sort_array,
    struct,
    transform,
    try_divide,
)

from rollforward.functions.nested import append_items
from rollforward.functions.scores import classify_score
from rollforward.operators.cumulative import cumulate_backfill, cumulate_step
from rollforward.operators.periods import with_state_transitions
from rollforward.operators.scd2 import Dimension, history_as_of, scd2_backfill
from rollforward.plans.games.model import build_player_game_stats
from rollforward.plans.games.players import CAREER_STATES
from rollforward.sources.history import apply_snapshot_to_history
from rollforward.sources.ledger import read_snapshot
from rollforward.sources.tables import Table
from rollforward.sources.warehouse import Warehouse

# Points per game that a player must exceed in their latest season to qualify for each scoring class.
SCORING_THRESHOLDS = {"star": 20, "good": 15, "average": 10}

STATUS_DIMENSION = Dimension(
    keys=["player_id"],
    tracked=["scoring_class", "is_active"],
    period="current_season",
    start="start_season",
    end="end_season",
)

PLAYERS = Table(
    "players",
    """player_id bigint, player_name string, seasons array<struct<season: int, games: bigint, points: bigint>>,
    scoring_class string, years_since_last_active int, is_active boolean, current_season int""",
    key=["player_id", "current_season"],
    partition_by="current_season",
)
PLAYERS_HISTORY = Table(
    "players_scd",
    "player_id bigint, scoring_class string, is_active boolean, start_season int, end_season int",
    key=["player_id", "start_season"],
    partition_by="end_season",
    partition_follows_key=False,
)


def rebuild_players(
    warehouse: Warehouse,
    game_details: DataFrame,
    games: DataFrame,
    last_season: int | None = None,
) -> None:
    """Overwrite ``players`` with a snapshot per season through ``last_season`` (default: the latest in ``games``)."""
    if last_season is None:
        (last_season,) = games.agg(F.max("season")).first()
    careers = _aggregate_careers(game_details, games.filter(col("season").isNotNull()))
    snapshots = cumulate_backfill(
        careers,
        "seasons",
        lambda item: item["season"],
        "current_season",
        None,
        last_season,
    )
    warehouse.replace(
        PLAYERS, _with_status(_with_player_name(snapshots)), cluster=False
    )


def load_players_season(
    warehouse: Warehouse, game_details: DataFrame, games: DataFrame, season: int
) -> None:
    """Incrementally load one season's ``players`` snapshot from the previous snapshot and the season's games."""
    previous = read_snapshot(warehouse, PLAYERS, season - 1)
    current = _with_player_name(
        _aggregate_careers(game_details, games.filter(col("season") == season))
    )
    careers = cumulate_step(
        previous,
        current,
        ["player_id"],
        {"player_name": greatest, "seasons": append_items},
    )
    warehouse.replace_partitions(
        PLAYERS,
        _with_status(careers.withColumn("current_season", lit(season))),
        [season],
    )


def rebuild_player_history(warehouse: Warehouse, as_of: int) -> None:
    """Rebuild ``players_scd`` from the stored snapshots through season ``as_of``."""
    warehouse.replace(
        PLAYERS_HISTORY, scd2_backfill(warehouse.read(PLAYERS), STATUS_DIMENSION, as_of)
    )


def close_season(
    warehouse: Warehouse, game_details: DataFrame, games: DataFrame, season: int
) -> DataFrame:
    """Load a season into ``players`` and ``players_scd``, and return each player's state transition."""
    load_players_season(warehouse, game_details, games, season)
    apply_snapshot_to_history(
        warehouse,
        PLAYERS_HISTORY,
        STATUS_DIMENSION,
        warehouse.read(PLAYERS, [season]),
        season,
    )
    return season_changes(warehouse, season)


def season_changes(warehouse: Warehouse, season: int) -> DataFrame:
    """Return each player's name, state transition and SCD2 versions as of ``season`` from the stored tables."""
    snapshots = warehouse.read(PLAYERS, [season - 1, season])
    states = with_state_transitions(
        snapshots, ["player_id"], "current_season", col("is_active"), CAREER_STATES
    )
    version = struct(
        STATUS_DIMENSION.start, STATUS_DIMENSION.end, *STATUS_DIMENSION.tracked
    )
    history = history_as_of(warehouse.read(PLAYERS_HISTORY), STATUS_DIMENSION, season)
    versions = history.groupBy("player_id").agg(
        sort_array(collect_list(version)).alias("versions")
    )
    changes = states.filter(col("current_season") == season).select(
        "player_id", "player_name", "state_change"
    )
    return changes.join(versions, "player_id", "left")


def _aggregate_careers(game_details: DataFrame, games: DataFrame) -> DataFrame:
    """Collect each player's seasons into a sorted array of games played, total points and max player name."""
    return (
        build_player_game_stats(game_details, games, ["player_name"])
        .groupBy("player_id", "season")
        .agg(
            count("pts").alias("games"),
            F.sum("points").alias("points"),
            F.max("player_name").alias("name"),
        )
        .groupBy("player_id")
        .agg(
            sort_array(collect_list(struct("season", "games", "points", "name"))).alias(
                "seasons"
            )
        )
    )


def _with_player_name(careers: DataFrame) -> DataFrame:
    """Set ``player_name`` to the max name across ``seasons`` and drop the nested ``name`` field."""
    season_stats = transform("seasons", lambda season: season.dropFields("name"))
    return careers.withColumns(
        {"player_name": array_max("seasons.name"), "seasons": season_stats}
    )


def _with_status(snapshots: DataFrame) -> DataFrame:
    latest = element_at("seasons", -1)
    years_inactive = col("current_season") - latest["season"]
    return snapshots.withColumns(
        {
            "scoring_class": classify_score(
                try_divide(latest["points"], latest["games"]), SCORING_THRESHOLDS, "bad"
            ),
            "years_since_last_active": years_inactive,
            "is_active": years_inactive == 0,
        }
    )
