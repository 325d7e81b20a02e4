"""A leaderboard updated incrementally from a stream of match results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc
from pyspark.sql.streaming import StreamingQuery

from rollforward.operators.joins import skew_join
from rollforward.operators.ranking import top_k_per_group
from rollforward.sources.scratch import cached
from rollforward.sources.tables import LAST_BATCH, Table, latest_wins, sum_aggregations
from rollforward.sources.warehouse import Warehouse
from rollforward.streaming.runtime import StreamOptions, start_foreach_batch

PLAYLIST_GAMER_KEY = ["playlist_id", "player_gamertag"]

PLAYLIST_TOTALS = Table(
    "playlist_gamer_totals",
    f"playlist_id string, player_gamertag string, games_played bigint, total_kills bigint, {LAST_BATCH} string",
    key=PLAYLIST_GAMER_KEY,
    in_batches=True,
    fold=lambda: sum_aggregations("games_played", "total_kills"),
)
PLAYLIST_LEADERS = Table(
    "playlist_leaders",
    "playlist_id string, place int, player_gamertag string, games_played bigint, total_kills bigint",
    key=["playlist_id", "place"],
    in_batches=True,
    fold=latest_wins,
)


def start_playlist_leaders(
    match_details: DataFrame,
    options: StreamOptions,
    arena_matches: DataFrame,
    warehouse: Warehouse,
    k: int = 10,
) -> StreamingQuery:
    """Maintain each playlist's top ``k`` gamers by total kills in ``playlist_leaders``.

    Running totals are also stored for every gamer. Each batch ranks only its own gamers and the current leaders. If a
    kill total decreases, the whole playlist is re-ranked, since anyone may move up. ``k`` must stay fixed for a table.
    """
    playlists = arena_matches.filter(col("playlist_id").isNotNull()).select(
        "match_id", "playlist_id"
    )

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        aggregations = [
            count("*").alias("games_played"),
            F.sum("player_total_kills").alias("total_kills"),
        ]
        with cached(
            batch_df.join(playlists, "match_id")
            .groupBy(*PLAYLIST_GAMER_KEY)
            .agg(*aggregations)
        ) as increments:
            warehouse.add_batch(PLAYLIST_TOTALS, increments, batch_name)
            totals = warehouse.read(PLAYLIST_TOTALS)
            playlists_to_rerank = increments.filter("total_kills < 0").select(
                "playlist_id"
            )
            candidates = increments.select(*PLAYLIST_GAMER_KEY).union(
                warehouse.read(PLAYLIST_LEADERS).select(*PLAYLIST_GAMER_KEY)
            )
            if not playlists_to_rerank.isEmpty():
                candidates = candidates.union(
                    skew_join(
                        totals.select(*PLAYLIST_GAMER_KEY),
                        playlists_to_rerank.distinct(),
                        ["playlist_id"],
                    )
                )
            order_by = [desc("total_kills"), "player_gamertag"]
            leaders = top_k_per_group(
                totals.join(candidates, PLAYLIST_GAMER_KEY, "left_semi"),
                ["playlist_id"],
                order_by,
                k,
            )
            warehouse.add_batch(PLAYLIST_LEADERS, leaders, batch_name)

    match_results = match_details.select(
        "match_id", "player_gamertag", "player_total_kills"
    ).dropna()
    return start_foreach_batch(match_results, write_batch, options)
