"""Tests for period spines, SCD Type 2 dimensions, activity histories and change sets."""

from __future__ import annotations

import random
from datetime import date

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rollforward.operators import activity, changes, periods
from rollforward.operators.cumulative import cumulate_backfill
from rollforward.operators.dedupe import dedupe
from rollforward.operators.scd2 import (
    Dimension,
    point_in_time_join,
    scd2_backfill,
    scd2_step,
)
from rollforward.plans.games.players import CAREER_STATES
from rollforward.sources.ledger import days
from rollforward.sources.scratch import materialize
from tests.comparing import assert_same_rows

GRADE_DIMENSION = Dimension(
    keys=["name"], tracked=["grade"], period="year", start="first", end="last"
)


def create_snapshots_df(spark, **grades):
    rows = [
        (name, grade, year)
        for name, by_year in grades.items()
        for year, grade in by_year.items()
    ]
    return spark.createDataFrame(rows, "name string, grade string, year int")


def test_dedupe_ranks_nulls_lowest_and_groups_null_keys(spark):
    df = spark.createDataFrame(
        [(None, 1, None), (None, 1, "a"), (None, None, "z")], "key int, a int, b string"
    )
    assert_same_rows(dedupe(df, ["key"], ["a", "b"]), [(None, 1, "a")])
    assert_same_rows(dedupe(df, ["key"], ["a", "b"], keep=F.min), [(None, None, "z")])


def test_state_transitions_gaps_and_runs_for_reactivated_key(spark):
    active_df = spark.createDataFrame(
        [("a", 1), ("a", 2), ("a", 5), ("b", 6)], "name string, year int"
    )
    spine = periods.build_period_spine(active_df, ["name"], "year")
    states = periods.with_state_transitions(
        spine, ["name"], "year", col("is_active"), CAREER_STATES
    )
    assert [
        tuple(row)
        for row in states.orderBy("name", "year")
        .select("idle_periods", "state_change")
        .collect()
    ] == [
        (0, "New"),
        (0, "Continued Playing"),
        (1, "Retired"),
        (2, "Stayed Retired"),
        (0, "Returned from Retirement"),
        (1, "Retired"),
        (0, "New"),
    ]
    assert_same_rows(
        periods.find_idle_gaps(active_df, ["name"], "year"),
        [("a", 3, 4, 2, False), ("a", 6, 6, 1, True)],
    )
    assert_same_rows(
        periods.find_active_runs(active_df, ["name"], "year"),
        [("a", 1, 2, 2), ("a", 5, 5, 1), ("b", 6, 6, 1)],
    )


def test_scd2_backfill_creates_new_version_when_value_reverts(spark):
    snapshots = create_snapshots_df(
        spark,
        back={1: "A", 2: "A", 3: "B", 4: "A"},
        blank={1: "A", 2: None, 3: None, 4: "A"},
        sparse={1: "A", 3: "A", 7: "B", 30: "C"},
    )
    assert_same_rows(
        scd2_backfill(snapshots, GRADE_DIMENSION, as_of=9).drop("year"),
        [("back", "A", 1, 2), ("back", "B", 3, 3), ("back", "A", 4, 4)]
        + [("blank", "A", 1, 1), ("blank", None, 2, 3), ("blank", "A", 4, 4)]
        + [("sparse", "A", 1, 3), ("sparse", "B", 7, 7)],
    )


def test_scd2_step_outcomes(spark):
    snapshots = create_snapshots_df(
        spark,
        same={1: "A", 2: None, 3: None},
        moved={2: "A", 3: "B"},
        gone={2: "A"},
        fresh={3: "A"},
    )
    history = scd2_step(
        scd2_backfill(snapshots, GRADE_DIMENSION, 2),
        snapshots.filter("year = 3"),
        GRADE_DIMENSION,
        3,
    )
    assert_same_rows(
        history.drop("year"),
        [
            ("same", "A", 1, 1, "historical"),
            ("same", None, 2, 3, "extended"),
            ("moved", "A", 2, 2, "closed"),
            ("moved", "B", 3, 3, "changed"),
            ("gone", "A", 2, 2, "closed"),
            ("fresh", "A", 3, 3, "new"),
        ],
    )


def test_incremental_scd2_matches_backfill(spark):
    rng = random.Random(5)
    grades = {
        f"n{n}": {year: rng.choice(["A", "B", None]) for year in range(1 + n % 4, 5)}
        for n in range(40)
    }
    snapshots = materialize(create_snapshots_df(spark, **grades))
    history = scd2_backfill(snapshots, GRADE_DIMENSION, 0)
    for year in range(1, 5):
        history = materialize(
            scd2_step(
                history, snapshots.filter(col("year") == year), GRADE_DIMENSION, year
            )
        )
    assert_same_rows(
        history.drop("outcome"), scd2_backfill(snapshots, GRADE_DIMENSION, 4)
    )

    facts = snapshots.select("name", "year")
    assert_same_rows(
        point_in_time_join(facts, history, GRADE_DIMENSION, col("year") - 1).select(
            "name", "year", "grade"
        ),
        [
            (name, year, by_year.get(year - 1))
            for name, by_year in grades.items()
            for year in by_year
        ],
    )


def test_incremental_activity_loads_match_backfills(spark):
    rng = random.Random(6)
    dates = days(date(2023, 2, 1), date(2023, 2, 4))
    rows = [
        (key, day, rng.randint(1, 9))
        for key in range(20)
        for day in dates
        if rng.random() < 0.4
    ]
    daily_hits = materialize(
        spark.createDataFrame(rows, "key int, day date, hits bigint")
    )
    datelists, count_maps, monthly_arrays = (
        spark.createDataFrame([], f"key int, {column}")
        for column in (
            "dates array<date>",
            "counts map<string, bigint>",
            "hits array<bigint>",
        )
    )
    # Load the last day twice to verify idempotency.
    for day in [*dates, dates[-1]]:
        batch_df = daily_hits.filter(col("day") == day)
        datelists = activity.datelist_step(datelists, batch_df, ["key"], "dates", day)
        count_maps = activity.count_map_step(
            count_maps, batch_df, ["key"], "hits", "counts", day
        )
        monthly_arrays = activity.monthly_arrays_step(
            monthly_arrays, batch_df, ["key"], ["hits"], day
        )

    last_day = dates[-1]
    full_datelists = activity.build_datelists(daily_hits, ["key"], "dates")
    assert_same_rows(
        datelists,
        activity.datelist_backfill(full_datelists, "dates", last_day, last_day),
    )
    assert_same_rows(
        count_maps,
        activity.count_map_backfill(
            daily_hits, ["key"], "hits", "counts", last_day, last_day
        ),
    )
    assert_same_rows(
        monthly_arrays,
        activity.monthly_arrays_backfill(daily_hits, ["key"], ["hits"]).select(
            *monthly_arrays.columns
        ),
    )


def test_cumulative_backfill_preserves_snapshots_when_split_across_tasks(spark):
    long_history = sorted(year for year in (2, 3, 5, 12, 13, 21) for _ in range(1000))
    histories = spark.createDataFrame(
        [("a", long_history), ("b", [1, 4]), ("c", [21])],
        "key string, items array<int>",
    )
    assert_same_rows(
        cumulate_backfill(
            histories, "items", lambda item: item, "year", None, 20, spread=True
        ),
        [
            (key, [item for item in items if item <= year], year)
            for key, items in histories.collect()
            for year in range(items[0], 21)
        ],
    )


def test_applying_change_set_is_idempotent(spark):
    old_df = spark.createDataFrame(
        [(1, None), (2, "b"), (3, "c")], "key int, value string"
    )
    new_df = spark.createDataFrame(
        [(1, None), (2, None), (4, None)], "key int, value string"
    )
    change_set = changes.compute_change_set(old_df, new_df, ["key"])
    assert_same_rows(
        change_set, [(2, "update", None), (3, "delete", "c"), (4, "insert", None)]
    )
    updated_df = changes.apply_changes(old_df, change_set, ["key"])
    assert_same_rows(updated_df, new_df)
    assert_same_rows(changes.apply_changes(updated_df, change_set, ["key"]), new_df)
    assert_same_rows(
        changes.upsert(old_df, new_df, ["key"]),
        [(1, None), (2, None), (3, "c"), (4, None)],
    )
