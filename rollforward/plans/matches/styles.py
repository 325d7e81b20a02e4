"""Cluster players into play styles by the classifications of the medals they earn."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    first,
    lit,
    map_from_arrays,
    when,
)

from rollforward.operators.models import cluster_points
from rollforward.sources.scratch import materialize
from rollforward.sources.tables import Table
from rollforward.sources.warehouse import Warehouse

PLAY_STYLES = Table(
    "play_styles",
    "cluster_id int, gamers bigint, mean_profile map<string, double>",
    key=["cluster_id"],
)


def build_medal_profiles(
    awards: DataFrame, medals: DataFrame, categories: list[str]
) -> DataFrame:
    """Return each player's count of classified medals and a ``profile`` array of their share in each category."""
    medal_count = col("medal_count")
    shares = [
        F.sum(when(col("classification") == category, medal_count).otherwise(0))
        / F.sum(medal_count)
        for category in categories
    ]
    return (
        awards.filter(col("player_gamertag").isNotNull() & (medal_count > 0))
        .join(medals.filter(col("classification").isNotNull()), "medal_id")
        .groupBy("player_gamertag")
        .agg(
            F.sum(medal_count).alias("medals_earned"),
            array(*shares).cast("array<double>").alias("profile"),
        )
    )


def cluster_play_styles(
    warehouse: Warehouse,
    medals_matches_players: DataFrame,
    medals: DataFrame,
    styles: int = 4,
) -> DataFrame:
    """Write cluster sizes and centroids to ``play_styles``; return each player's cluster and distance from it."""
    categories = sorted(medals.agg(collect_set("classification")).first()[0])
    clustered_players = cluster_points(
        materialize(build_medal_profiles(medals_matches_players, medals, categories)),
        "profile",
        styles,
    )
    mean_profile = map_from_arrays(lit(categories).cast("array<string>"), first("mean"))
    warehouse.replace(
        PLAY_STYLES,
        clustered_players.groupBy("cluster_id").agg(
            count("*").alias("gamers"), mean_profile.alias("mean_profile")
        ),
    )
    return clustered_players.select(
        "player_gamertag", "medals_earned", "cluster_id", "distance"
    )
