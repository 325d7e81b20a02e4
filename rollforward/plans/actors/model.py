"""Actor table definitions and the transformations that build them from film credits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, element_at, lit, struct, when

from rollforward.functions.nested import append_items
from rollforward.functions.scores import classify_score
from rollforward.operators.cumulative import (
    cumulate_backfill,
    cumulate_step,
    collect_ordered_list,
)
from rollforward.operators.dedupe import dedupe
from rollforward.operators.periods import build_period_spine
from rollforward.operators.scd2 import Dimension, scd2_backfill
from rollforward.sources.tables import Table

# The rating that an actor's latest film must exceed for each quality class.
CLASS_THRESHOLDS = {"star": 8, "good": 7, "average": 6}
LOWEST_CLASS = "bad"
CLASS_DOMAIN = {"quality_class": [*CLASS_THRESHOLDS, LOWEST_CLASS]}

CREDIT_KEY = ["actorid", "film_year", "filmid"]

STATUS_DIMENSION = Dimension(
    keys=["actorid"],
    tracked=["quality_class", "is_active"],
    period="current_year",
    start="start_year",
    end="end_year",
)

ACTORS = Table(
    "actors",
    """actorid string, actor string,
    films array<struct<filmid: string, film: string, year_released: int, votes: int, rating: double>>,
    quality_class string, years_since_last_film int, is_active boolean, current_year int""",
    key=["actorid", "current_year"],
    domains=CLASS_DOMAIN,
    partition_by="current_year",
)

# ``outcome`` is the change type from the last load that wrote the version; a full rebuild leaves it null.
ACTORS_HISTORY = Table(
    "actors_history_scd",
    "actorid string, quality_class string, is_active boolean, start_year int, end_year int, outcome string",
    key=["actorid", "start_year"],
    domains=CLASS_DOMAIN,
    partition_by="end_year",
    partition_follows_key=False,
)


def quality_class(rating: Column) -> Column:
    """Map a film rating to its quality class."""
    return classify_score(rating, CLASS_THRESHOLDS, LOWEST_CLASS)


def dedupe_credits(actor_films: DataFrame) -> DataFrame:
    """Deduplicate credits by actor, year and film, treating the row with the most votes as the latest."""
    return dedupe(
        _drop_null_keys(actor_films), CREDIT_KEY, ["votes", "rating", "film", "actor"]
    )


def dedupe_credit_ratings(actor_films: DataFrame) -> DataFrame:
    """Like ``dedupe_credits``, but keep only the key and rating to avoid reading and shuffling names and titles."""
    return dedupe(_drop_null_keys(actor_films), CREDIT_KEY, ["votes", "rating"]).drop(
        "votes"
    )


def build_snapshots(
    credits_df: DataFrame, first_year: int | None, last_year: int | None
) -> DataFrame:
    """Build ``actors`` snapshots for a range of years. If ``first_year`` is None, start at each actor's first film."""
    year = col("current_year")
    careers_df = _aggregate_careers(credits_df)
    is_multi_year = first_year != last_year
    snapshots_df = cumulate_backfill(
        careers_df,
        "films",
        _release_year,
        "current_year",
        first_year,
        last_year,
        is_multi_year,
    )
    return _with_status(
        snapshots_df.withColumn("actor", when(col("named_in") <= year, col("actor")))
    )


def build_next_snapshot(
    previous_df: DataFrame, credits_df: DataFrame, year: int
) -> DataFrame:
    """Build the ``actors`` snapshot for ``year`` from its credits and the previous year's snapshot."""
    incoming_df = _aggregate_careers(credits_df.filter(col("film_year") == year))
    snapshot_df = cumulate_step(
        previous_df,
        incoming_df,
        ["actorid"],
        {"actor": coalesce, "films": append_items},
    )
    return _with_status(snapshot_df.withColumn("current_year", lit(year)))


def get_active_years(actor_films: DataFrame) -> DataFrame:
    """Return one row per actor and year with a credit, with the quality class of that year's last film.

    A single aggregation selects both the year's last film and that film's latest record.
    """
    last_films_df = dedupe(
        _drop_null_keys(actor_films),
        ["actorid", "film_year"],
        ["filmid", "votes", "rating"],
    )
    return last_films_df.select(
        "actorid",
        col("film_year").alias("current_year"),
        quality_class(col("rating")).alias("quality_class"),
    )


def build_yearly_status(active_years_df: DataFrame, last_year: int) -> DataFrame:
    """Return each actor's yearly quality class and activity, from their first active year through ``last_year``."""
    return build_period_spine(active_years_df, ["actorid"], "current_year", last_year)


def history(yearly_df: DataFrame, as_of: int) -> DataFrame:
    """Build the ``actors_history_scd`` rows through ``as_of`` from yearly snapshots or status rows."""
    return scd2_backfill(yearly_df, STATUS_DIMENSION, as_of).withColumn(
        "outcome", lit(None).cast("string")
    )


def _release_year(film: Column) -> Column:
    return film["year_released"]


def _drop_null_keys(actor_films: DataFrame) -> DataFrame:
    return actor_films.filter(
        "actorid IS NOT NULL AND film_year IS NOT NULL AND filmid IS NOT NULL"
    )


def _aggregate_careers(credits_df: DataFrame) -> DataFrame:
    """Return each actor's ordered film array, first non-null name and the year that name first appears."""
    film = struct(
        "filmid", "film", col("film_year").alias("year_released"), "votes", "rating"
    )
    first_named_credit = F.min(
        when(col("actor").isNotNull(), struct("film_year", "filmid", "actor"))
    )
    return credits_df.groupBy("actorid").agg(
        collect_ordered_list(film, "film_year", "filmid").alias("films"),
        first_named_credit["actor"].alias("actor"),
        first_named_credit["film_year"].alias("named_in"),
    )


def _with_status(df: DataFrame) -> DataFrame:
    latest_film = element_at("films", -1)
    idle_years = col("current_year") - latest_film["year_released"]
    return df.withColumns(
        {
            "quality_class": quality_class(latest_film["rating"]),
            "years_since_last_film": idle_years,
            "is_active": idle_years == 0,
        }
    ).select(*ACTORS.names)
