"""Reports on actors' careers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    col,
    count,
    count_if,
    desc,
    get,
    greatest,
    lag,
    lit,
    size,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from rollforward.functions.nested import array_sum
from rollforward.operators.graphs import compute_hop_distances
from rollforward.operators.periods import build_period_spine
from rollforward.operators.ranking import top_k
from rollforward.operators.scd2 import point_in_time_join
from rollforward.plans.actors.model import STATUS_DIMENSION
from rollforward.sources.scratch import materialize


def count_class_transitions(active_years_df: DataFrame, last_year: int) -> DataFrame:
    """Count total and active actors per year and quality class transition."""
    prev_class = lag("quality_class", default="none").over(
        Window.partitionBy("actorid").orderBy("current_year")
    )
    lagged_df = active_years_df.withColumn("earlier_class", prev_class)
    spine_df = build_period_spine(lagged_df, ["actorid"], "current_year", last_year)
    from_class = when(col("is_active"), col("earlier_class")).otherwise(
        col("quality_class")
    )
    return spine_df.groupBy(
        "current_year",
        from_class.alias("from_class"),
        col("quality_class").alias("to_class"),
    ).agg(count("*").alias("actors"), count_if("is_active").alias("active_actors"))


def join_prior_year_status(credits_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Join each credit to the actor's SCD2 version valid in the year before release."""
    joined_df = point_in_time_join(
        credits_df, history_df, STATUS_DIMENSION, col("film_year") - 1
    )
    return joined_df.withColumnsRenamed(
        {"quality_class": "prior_class", "is_active": "prior_active"}
    )


def compute_career_stats(snapshot_df: DataFrame) -> DataFrame:
    """Compute career span, longest gap, vote-weighted rating and best film from ``films``, without a shuffle."""
    years = col("films.year_released")
    gaps = zip_with(
        years,
        F.slice(years, 2, size(years)),
        lambda year, next_year: next_year - year - 1,
    )
    rated_films = F.filter(
        "films", lambda film: film["rating"].isNotNull() & (film["votes"] > 0)
    )
    weighted_sum = array_sum(
        transform(rated_films, lambda film: film["rating"] * film["votes"]), "double"
    )

    def select_best_film(best: Column, film: Column) -> Column:
        """Compare by rating, then votes. The film IDs are swapped so that the lower ID wins a tie."""
        candidate_key = struct(film["rating"], film["votes"], best["filmid"])
        best_key = struct(best["rating"], best["votes"], film["filmid"])
        return when(candidate_key > best_key, film).otherwise(best)

    return snapshot_df.select(
        "actorid",
        size("films").cast("bigint").alias("film_count"),
        array_min(years).alias("first_year"),
        array_max(years).alias("last_year"),
        greatest(array_max(gaps), lit(0)).alias("longest_break"),
        try_divide(weighted_sum, array_sum(rated_films["votes"])).alias(
            "weighted_rating"
        ),
        aggregate("films", get("films", 0), select_best_film)["filmid"].alias(
            "best_filmid"
        ),
    )


def compute_costar_distances(actor_films: DataFrame) -> DataFrame:
    """Return the length and next hop of each actor's shortest co-star path to the actor with the most films."""
    roles_df = materialize(
        actor_films.filter("actorid IS NOT NULL AND filmid IS NOT NULL")
        .select("actorid", "filmid")
        .distinct()
    )
    source_actor_df = top_k(
        roles_df.groupBy("actorid").count(), [desc("count"), "actorid"], 1
    )
    return compute_hop_distances(roles_df, source_actor_df.select("actorid")).toDF(
        "actorid", "distance", "via_actorid"
    )
