"""Graph algorithms for members of overlapping groups, such as users on devices or actors in films.

Groups are never expanded into member pairs, so cost is linear in group size rather than quadratic. Each iteration
is materialized to shared storage, which keeps query plans short and tolerates executor loss.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    when,
    xxhash64,
)

from rollforward.operators.joins import skew_join, union_all
from rollforward.sources.scratch import materialize

# Passes between edge deduplications. Parallel edges do not affect correctness, and removing them costs a shuffle.
_PASSES_PER_MERGE = 4


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` linked to another node. ``edges_df`` must have two bigint columns.

    Each component is identified by one of its nodes. The first pass contracts every node into its smallest
    neighbour, which resolves the star subgraphs that make up most record linkage graphs. Later passes pick a
    pseudo-random neighbour, shrinking any graph by a constant factor until no edges remain (Bögeholz, Brand and
    Todor, "In-database connected component analysis", 2020).
    """
    edges_df = _drop_self_loops(edges_df.toDF("node", "neighbour"))
    contractions = []
    while not edges_df.isEmpty():
        leaders_df = materialize(_select_leaders(edges_df, seed=len(contractions)))
        contractions.append(leaders_df)
        for _ in range(2):
            edges_df = skew_join(edges_df, leaders_df, ["node"]).selectExpr(
                "neighbour AS node", "component AS neighbour"
            )
        edges_df = _drop_self_loops(
            edges_df if len(contractions) % _PASSES_PER_MERGE else edges_df.distinct()
        )

    components_df = (
        contractions.pop() if contractions else edges_df.toDF("node", "component")
    )
    for leaders_df in reversed(contractions):
        mapping_df = components_df.selectExpr(
            "node AS component", "component AS merged_into"
        )
        components_df = skew_join(leaders_df, mapping_df, ["component"], "left").select(
            "node", coalesce("merged_into", "component").alias("component")
        )
    return components_df


def compute_hop_distances(
    memberships_df: DataFrame, origins_df: DataFrame
) -> DataFrame:
    """Compute each ``member``'s ``distance`` from the nearest origin in shared-group hops, or null if unreachable.

    ``memberships_df`` has two columns (member, group) and ``origins_df`` has one (member). ``via`` is the smallest
    member that shares a group and is one hop closer to an origin. The breadth-first search runs one job per level
    and drops visited memberships at each step.
    """
    unvisited_df = memberships_df.toDF("member", "group")
    level_dfs = []
    reached_df = origins_df.toDF("member").withColumn(
        "via", lit(None).cast(unvisited_df.schema["member"].dataType)
    )
    for distance in count():
        marked_df = materialize(
            skew_join(
                unvisited_df,
                reached_df.withColumn("distance", lit(distance)),
                ["member"],
                "left",
            )
        )
        frontier_df = marked_df.filter(col("distance").isNotNull())
        if frontier_df.isEmpty():
            return (
                union_all([*level_dfs, marked_df])
                .select("member", "distance", "via")
                .distinct()
            )
        level_dfs.append(frontier_df)
        unvisited_df = marked_df.filter(col("distance").isNull()).select(
            "member", "group"
        )
        groups_df = frontier_df.groupBy("group").agg(F.min("member").alias("via"))
        reached_df = (
            skew_join(unvisited_df, groups_df, ["group"])
            .groupBy("member")
            .agg(F.min("via").alias("via"))
        )


def _drop_self_loops(edges_df: DataFrame) -> DataFrame:
    return materialize(edges_df.filter(col("node") != col("neighbour")))


def _select_leaders(edges_df: DataFrame, seed: int) -> DataFrame:
    """Pick each node's leader among itself and its neighbours by lowest hash, or by lowest ID when ``seed`` is 0."""

    def rank(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col) if seed else col(node_col)

    candidate = when(rank("node") < rank("neighbour"), col("node")).otherwise(
        col("neighbour")
    )
    candidates_df = edges_df.select(
        candidate.alias("offer"), explode(array("node", "neighbour")).alias("end")
    )
    return candidates_df.groupBy(col("end").alias("node")).agg(
        min_by("offer", rank("offer")).alias("component")
    )
