"""End-to-end actor jobs. Each job that writes tables uses a new scratch warehouse."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, row_number, size, when

from rollforward.operators.scd2 import history_as_of, point_in_time_join
from rollforward.plans.actors import loads, model, reports
from rollforward.plans.actors.model import ACTORS, ACTORS_HISTORY, STATUS_DIMENSION
from rollforward.sources.raw import ACTOR_FILMS, read_raw
from rollforward.sources.warehouse import Warehouse

AS_OF_YEAR = 2021


def actors_cumulative_step(
    spark: SparkSession, data_dir: str, year: int = 1970
) -> DataFrame:
    """Run one incremental load of the cumulative actors table on top of the previous year's stored snapshot."""
    actor_films = read_raw(spark, data_dir, ACTOR_FILMS)
    warehouse = Warehouse.scratch(spark)
    loads.seed_actors(warehouse, actor_films, year - 1)
    loads.load_actors_year(warehouse, actor_films, year)
    return warehouse.read(ACTORS, [year])


def actors_cumulative_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all yearly snapshots of the cumulative actors table, with each actor's films to date."""
    warehouse = Warehouse.scratch(spark)
    loads.rebuild_actors(warehouse, read_raw(spark, data_dir, ACTOR_FILMS))
    return warehouse.read(ACTORS)


def actors_scd2_backfill(
    spark: SparkSession, data_dir: str, as_of: int = AS_OF_YEAR
) -> DataFrame:
    """Backfill the SCD2 history of each actor's quality class and activity from stored yearly snapshots."""
    warehouse = Warehouse.scratch(spark)
    loads.rebuild_actors(warehouse, read_raw(spark, data_dir, ACTOR_FILMS), as_of)
    loads.rebuild_history(warehouse, as_of)
    return loads.stored_history(warehouse, as_of)


def actors_scd2_step(
    spark: SparkSession, data_dir: str, year: int = AS_OF_YEAR
) -> DataFrame:
    """Incrementally load one year into the SCD2 history and return each version with its change type."""
    actor_films = read_raw(spark, data_dir, ACTOR_FILMS)
    warehouse = Warehouse.scratch(spark)
    loads.seed_history(warehouse, actor_films, year - 1)
    loads.seed_actors(warehouse, actor_films, year)
    loads.load_history_year(warehouse, year)
    versions_df = history_as_of(warehouse.read(ACTORS_HISTORY), STATUS_DIMENSION, year)
    outcome = when(col("end_year") < year - 1, "historical").otherwise(col("outcome"))
    return versions_df.select(
        *versions_df.drop("outcome").columns, outcome.alias("outcome")
    )


def actors_yearly_catch_up(
    spark: SparkSession,
    data_dir: str,
    first_year: int = 2017,
    last_year: int = AS_OF_YEAR,
) -> DataFrame:
    """Load missed years in order and return each actor's snapshot and open SCD2 version as of each year."""
    actor_films = read_raw(spark, data_dir, ACTOR_FILMS)
    warehouse = Warehouse.scratch(spark)
    loads.seed_actors(warehouse, actor_films, first_year - 1)
    loads.seed_history(warehouse, actor_films, first_year - 1)
    loaded_years = loads.catch_up_actors(warehouse, actor_films, first_year, last_year)
    snapshots_df = warehouse.read(ACTORS, loaded_years).select(
        "actorid",
        "current_year",
        size("films.year_released").cast("bigint").alias("film_count"),
        "quality_class",
        "is_active",
    )
    version_number = (
        row_number()
        .over(Window.partitionBy("actorid").orderBy("start_year"))
        .cast("bigint")
    )
    versions_df = warehouse.read(ACTORS_HISTORY).withColumn(
        "version_count", version_number
    )
    version_dimension = replace(STATUS_DIMENSION, tracked=["version_count"])
    joined_df = point_in_time_join(
        snapshots_df, versions_df, version_dimension, col("current_year")
    )
    return joined_df.select(
        *snapshots_df.columns, col("start_year").alias("version_start"), "version_count"
    )


def actor_class_transitions(
    spark: SparkSession, data_dir: str, last_year: int = AS_OF_YEAR
) -> DataFrame:
    """Count actors by year-over-year quality class transition."""
    return reports.count_class_transitions(
        model.get_active_years(read_raw(spark, data_dir, ACTOR_FILMS)), last_year
    )


def credits_point_in_time_class(
    spark: SparkSession, data_dir: str, as_of: int = AS_OF_YEAR
) -> DataFrame:
    """Return each credit with the actor's status as of the year before release."""
    actor_films = read_raw(spark, data_dir, ACTOR_FILMS)
    history_df = model.history(
        model.build_yearly_status(model.get_active_years(actor_films), as_of), as_of
    )
    return reports.join_prior_year_status(
        model.dedupe_credit_ratings(actor_films), history_df
    )


def actor_career_from_snapshot(
    spark: SparkSession, data_dir: str, year: int = AS_OF_YEAR
) -> DataFrame:
    """Compute career statistics for each actor from a single stored snapshot."""
    warehouse = Warehouse.scratch(spark)
    loads.seed_actors(warehouse, read_raw(spark, data_dir, ACTOR_FILMS), year)
    return reports.compute_career_stats(warehouse.read(ACTORS, [year]))


def costar_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each actor's hop distance in the co-star graph from the actor with the most films."""
    return reports.compute_costar_distances(read_raw(spark, data_dir, ACTOR_FILMS))
