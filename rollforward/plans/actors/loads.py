"""Idempotent loads for the actor tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from rollforward.operators.changes import compute_change_set
from rollforward.operators.quality import validate_constraints
from rollforward.operators.scd2 import history_as_of
from rollforward.plans.actors import model
from rollforward.plans.actors.model import ACTORS, ACTORS_HISTORY, STATUS_DIMENSION
from rollforward.sources.history import apply_snapshot_to_history
from rollforward.sources.ledger import catch_up, read_snapshot
from rollforward.sources.scratch import materialize
from rollforward.sources.warehouse import Warehouse


def rebuild_actors(
    warehouse: Warehouse, actor_films: DataFrame, last_year: int | None = None
) -> None:
    """Rebuild and validate all yearly ``actors`` snapshots through ``last_year`` (default: the latest credit year)."""
    credits_df = model.dedupe_credits(actor_films)
    if last_year is None:
        (last_year,) = credits_df.agg(F.max("film_year")).first()
    warehouse.replace(
        ACTORS, model.build_snapshots(credits_df, None, last_year), cluster=False
    )
    validate_constraints({ACTORS: warehouse.read(ACTORS)})


def seed_actors(warehouse: Warehouse, actor_films: DataFrame, year: int) -> None:
    """Write the ``actors`` snapshot for ``year`` from all credits through that year, to seed incremental loads."""
    credits_df = model.dedupe_credits(actor_films.filter(col("film_year") <= year))
    warehouse.replace_partitions(
        ACTORS, model.build_snapshots(credits_df, year, year), [year]
    )


def load_actors_year(warehouse: Warehouse, actor_films: DataFrame, year: int) -> None:
    """Incrementally load the ``actors`` snapshot for ``year`` from its credits and the previous year's snapshot."""
    previous_df = read_snapshot(warehouse, ACTORS, year - 1)
    warehouse.replace_partitions(
        ACTORS,
        model.build_next_snapshot(previous_df, model.dedupe_credits(actor_films), year),
        [year],
    )


def rebuild_history(warehouse: Warehouse, as_of: int) -> None:
    """Rebuild ``actors_history_scd`` through ``as_of`` from the stored yearly snapshots, then validate it."""
    warehouse.replace(ACTORS_HISTORY, model.history(warehouse.read(ACTORS), as_of))
    validate_constraints({ACTORS_HISTORY: warehouse.read(ACTORS_HISTORY)})


def seed_history(warehouse: Warehouse, actor_films: DataFrame, year: int) -> None:
    """Rebuild the SCD2 history as of ``year`` directly from the credits, to seed incremental loads."""
    warehouse.replace(
        ACTORS_HISTORY,
        model.history(
            model.build_yearly_status(model.get_active_years(actor_films), year), year
        ),
    )


def load_history_year(warehouse: Warehouse, year: int) -> None:
    """Merge the stored snapshot for ``year`` into the SCD2 history. Only open and new versions are written."""
    apply_snapshot_to_history(
        warehouse,
        ACTORS_HISTORY,
        STATUS_DIMENSION,
        read_snapshot(warehouse, ACTORS, year),
        year,
    )


def stored_history(warehouse: Warehouse, as_of: int) -> DataFrame:
    """Read the stored actor history as of the given year."""
    return history_as_of(
        warehouse.read(ACTORS_HISTORY).drop("outcome"), STATUS_DIMENSION, as_of
    )


def restate_history(
    warehouse: Warehouse,
    actor_films: DataFrame,
    as_of: int,
    corrections: DataFrame | None = None,
) -> DataFrame:
    """Restate the stored history and snapshots from corrected credits, and return the history's change set.

    ``as_of`` must be the latest year loaded into the history. If ``corrections`` is provided, only the actors it
    contains are recomputed.
    """
    if max(warehouse.partitions(ACTORS_HISTORY), default=as_of) != as_of:
        raise ValueError(f"{ACTORS_HISTORY.name} does not stand at {as_of}")

    def filter_affected(df: DataFrame) -> DataFrame:
        return (
            df
            if corrections is None
            else df.join(corrections.select("actorid").distinct(), "actorid", "semi")
        )

    # Restate the snapshots too, or the next incremental load would reintroduce their stale quality classes.
    if years := warehouse.partitions(ACTORS):
        snapshots_df = model.build_snapshots(
            model.dedupe_credits(filter_affected(actor_films)), min(years), max(years)
        )
        snapshot_changes_df = compute_change_set(
            filter_affected(warehouse.read(ACTORS)),
            snapshots_df.filter(col("current_year").isin(years)),
            ACTORS.key,
        )
        warehouse.apply_changes(ACTORS, materialize(snapshot_changes_df))

    stored_df = filter_affected(stored_history(warehouse, as_of)).drop("current_year")
    corrected_df = model.history(
        model.build_yearly_status(
            filter_affected(model.get_active_years(actor_films)), as_of
        ),
        as_of,
    )
    history_changes_df = materialize(
        compute_change_set(stored_df, corrected_df, ACTORS_HISTORY.key)
    )
    warehouse.apply_changes(
        ACTORS_HISTORY, history_changes_df.withColumn("outcome", lit("restated"))
    )
    return history_changes_df


def catch_up_actors(
    warehouse: Warehouse, actor_films: DataFrame, first_year: int, last_year: int
) -> list[int]:
    """Load the snapshot and history for each pending year in the range, in order, and return the years loaded."""

    def load_year(year: int) -> None:
        load_actors_year(warehouse, actor_films, year)
        load_history_year(warehouse, year)
        validate_constraints(
            {
                ACTORS: warehouse.read(ACTORS, [year]),
                ACTORS_HISTORY: warehouse.read(ACTORS_HISTORY),
            }
        )

    return catch_up(warehouse, "actors", range(first_year, last_year + 1), load_year)
