"""Tests for table contents after loads are rerun, restated or interrupted."""

from __future__ import annotations

import io
import re
import urllib.request
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from rollforward.plans.actors import loads as actors
from rollforward.plans.actors.model import ACTORS, ACTORS_HISTORY
from rollforward.plans.actors.sql import (
    ACTORS_CUMULATIVE_BACKFILL,
    ACTORS_SCD2_BACKFILL,
)
from rollforward.plans.games import careers
from rollforward.plans.games import loads as games
from rollforward.plans.games.model import GAME_FACTS, BOX_SCORES
from rollforward.plans.games.sql import GAME_FACTS_LOAD, PLAYERS_SEASON_CLOSE
from rollforward.plans.web import audience, devices, growth, hosts
from rollforward.plans.web.sql import DEVICE_DATELIST_BACKFILL, HOSTS_DAILY_CATCH_UP
from rollforward.sources import ledger, raw
from rollforward.sources.scratch import materialize
from tests.comparing import assert_matches_sql, assert_same_rows


class SimulatedFailure(Exception):
    pass


@contextmanager
def stopping(owner: object, function: str, on_call: int) -> Iterator[None]:
    """Patch a function to raise SimulatedFailure on call number `on_call`, and assert that the block raises it."""
    original, calls = getattr(owner, function), []

    def fail_on_nth_call(*args):
        calls.append(args)
        if len(calls) == on_call:
            raise SimulatedFailure
        return original(*args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(owner, function, fail_on_nth_call)
        yield


@pytest.fixture
def read(spark, odd_dir):
    return lambda table: raw.read_raw(spark, odd_dir, table)


def test_yearly_catch_up_resumes_after_failure_between_writes(warehouse, read, odd_dir):
    films_df = read(raw.ACTOR_FILMS)
    actors.seed_actors(warehouse, films_df, 2019)
    actors.seed_history(warehouse, films_df, 2019)
    recent_films_df = films_df.filter("film_year > 2019")
    with stopping(actors, "load_history_year", on_call=2):
        actors.catch_up_actors(warehouse, recent_films_df, 2020, 2021)
    assert actors.catch_up_actors(warehouse, recent_films_df, 2020, 2021) == [2021]
    assert actors.catch_up_actors(warehouse, recent_films_df, 2020, 2021) == []

    expected_sql = (
        f"FROM ({ACTORS_CUMULATIVE_BACKFILL}) WHERE current_year BETWEEN 2019 AND 2021"
    )
    assert_matches_sql(warehouse.read(ACTORS), odd_dir, expected_sql)
    assert_matches_sql(
        actors.stored_history(warehouse, 2021), odd_dir, ACTORS_SCD2_BACKFILL
    )


def test_history_is_rebuilt_from_cumulative_table(warehouse, read, odd_dir):
    actors.rebuild_actors(warehouse, read(raw.ACTOR_FILMS))
    for as_of in (1990, 2021):
        actors.rebuild_history(warehouse, as_of)
    assert_matches_sql(
        actors.stored_history(warehouse, 2021), odd_dir, ACTORS_SCD2_BACKFILL
    )


def test_restated_history_matches_full_rebuild(warehouse, read, odd_dir):
    films_df = read(raw.ACTOR_FILMS)
    actors.seed_history(
        warehouse, films_df.withColumn("rating", col("rating") - 0.4), 2021
    )
    partial_changes_df = actors.restate_history(
        warehouse, films_df, 2021, corrections=films_df.filter("actorid LIKE 'ac%'")
    )
    assert {row.actorid[:2] for row in partial_changes_df.collect()} == {"ac"}
    all_changes_df = partial_changes_df.union(
        actors.restate_history(warehouse, films_df, 2021)
    )
    assert {row.operation for row in all_changes_df.collect()} == {
        "insert",
        "update",
        "delete",
    }
    assert_matches_sql(
        actors.stored_history(warehouse, 2021), odd_dir, ACTORS_SCD2_BACKFILL
    )
    assert actors.restate_history(warehouse, films_df, 2021).isEmpty()


def credits(spark, *rows):
    records = [
        {"actorid": actor, "filmid": "f", "film_year": year, "rating": rating}
        for actor, year, rating in rows
    ]
    return materialize(
        spark.createDataFrame(records, raw.ACTOR_FILMS.columns).coalesce(1)
    )


def test_incremental_history_loads_do_not_rewrite_closed_versions(spark, warehouse):
    films_df = credits(
        spark, ("a", 2010, 9.0), ("a", 2019, 5.0), ("b", 2020, 9.0), ("b", 2021, 9.0)
    )
    actors.rebuild_actors(warehouse, films_df)
    actors.rebuild_history(warehouse, 2016)
    closed_version_files = {
        path
        for path in warehouse.read(ACTORS_HISTORY).inputFiles()
        if "end_year=2010" in path
    }
    with pytest.raises(ledger.MissingSnapshotError):
        actors.load_history_year(warehouse, 2018)
    for year in (2017, 2018, 2019, 2019, 2020, 2021, 2021):
        actors.load_history_year(warehouse, year)
    with pytest.raises(ValueError, match="has reached 2021"):
        actors.load_history_year(warehouse, 2020)

    history_df = warehouse.read(ACTORS_HISTORY)
    assert closed_version_files and closed_version_files < set(history_df.inputFiles())
    assert_same_rows(
        history_df.drop("outcome"),
        [
            ("a", "star", True, 2010, 2010),
            ("a", "star", False, 2011, 2018),
            ("a", "bad", True, 2019, 2019),
            ("a", "bad", False, 2020, 2021),
            ("b", "star", True, 2020, 2021),
        ],
    )


def test_next_yearly_load_preserves_restatement(spark, warehouse):
    for seed in (actors.seed_actors, actors.seed_history):
        seed(warehouse, credits(spark, ("a", 2020, 5.0)), 2021)
    corrected_df = credits(spark, ("a", 2020, 9.0))
    actors.restate_history(warehouse, corrected_df, 2021, corrected_df)
    actors.catch_up_actors(warehouse, corrected_df, 2022, 2022)
    expected_versions = [
        ("a", "star", True, 2020, 2020),
        ("a", "star", False, 2021, 2022),
    ]
    assert_same_rows(warehouse.read(ACTORS_HISTORY).drop("outcome"), expected_versions)


def test_close_season_is_incremental_and_idempotent(warehouse, read, odd_dir):
    box_scores_df = read(raw.GAME_DETAILS)
    games_df = read(raw.GAMES)
    careers.rebuild_players(warehouse, box_scores_df, games_df, 2021)
    careers.rebuild_player_history(warehouse, 2021)
    for _ in range(2):
        report_df = careers.close_season(
            warehouse, box_scores_df, games_df.filter("season = 2022"), 2022
        )
    assert_matches_sql(report_df, odd_dir, PLAYERS_SEASON_CLOSE)


def test_game_facts_load_is_idempotent(warehouse, read, odd_dir):
    for _ in range(2):
        games.load_game_facts(warehouse, read(raw.GAME_DETAILS), read(raw.GAMES))
    assert_matches_sql(warehouse.read(GAME_FACTS), odd_dir, GAME_FACTS_LOAD)


def test_box_score_merge_is_idempotent(spark, warehouse):
    def create_box_scores_df(*rows):
        records = [
            {"game_id": game, "team_id": 1, "player_id": player, "ast": ast}
            for game, player, ast in rows
        ]
        return spark.createDataFrame(records, raw.GAME_DETAILS.columns)

    games_df = spark.createDataFrame(
        [{"game_id": 1, "season": 2021}, {"game_id": 2}], raw.GAMES.columns
    )
    games.load_game_lines(
        warehouse, create_box_scores_df((1, 1, None), (1, 2, 5), (1, 3, 5)), games_df
    )
    for _ in range(2):
        games.merge_game_lines(
            warehouse,
            create_box_scores_df(
                (1, 1, None), (1, 2, None), (2, 4, 1), (2, 4, 2), (9, 5, 1)
            ),
            games_df,
        )
        assert_same_rows(
            warehouse.read(BOX_SCORES).select("player_id", "ast", "outcome"),
            [
                (1, None, "unchanged"),
                (2, None, "updated"),
                (3, 5, "unchanged"),
                (4, 2, "inserted"),
            ],
        )
    games.merge_game_lines(
        warehouse, create_box_scores_df((2, 4, 2)), games_df.fillna({"season": 2022})
    )
    assert_same_rows(
        warehouse.read(BOX_SCORES).select("game_id", "season"),
        [(1, 2021)] * 3 + [(2, 2022)],
    )


def test_datelist_loads_preserve_other_snapshot_dates(warehouse, read, odd_dir):
    inputs = read(raw.WEB_EVENTS), read(raw.DEVICES)
    devices.backfill_datelists(warehouse, *inputs, date(2023, 1, 1), date(2023, 1, 2))
    for _ in range(2):
        devices.load_datelists_day(warehouse, *inputs, date(2023, 1, 3))
    devices.backfill_datelists(warehouse, *inputs, date(2023, 1, 2), date(2023, 1, 2))
    expected_sql = (
        f"FROM ({DEVICE_DATELIST_BACKFILL}) WHERE snapshot_date <= DATE '2023-01-03'"
    )
    assert_matches_sql(warehouse.read(devices.USER_DEVICES), odd_dir, expected_sql)


def test_daily_reload_overwrites_counts(spark, warehouse):
    def create_duplicated_events_df(*days):
        rows = [
            (f"/{index}", None, 1, None, "shop.example", f"2023-01-0{day}")
            for index, day in enumerate(days)
        ]
        return spark.createDataFrame(rows * 2, raw.WEB_EVENTS.columns)

    load_date = date(2023, 1, 3)
    hosts.seed_hosts(warehouse, create_duplicated_events_df(2, 3), date(2023, 1, 2))
    for events_df in (
        create_duplicated_events_df(2, 3),
        create_duplicated_events_df(2, 3, 3),
    ):
        hosts.load_hit_maps_day(warehouse, events_df, load_date)
        hosts.load_monthly_arrays_day(warehouse, events_df, load_date)
    assert_same_rows(
        warehouse.read(hosts.HOSTS_CUMULATED).drop("host"),
        [
            (date(2023, 1, 2), {"2023-01-02": 1}),
            (load_date, {"2023-01-02": 1, "2023-01-03": 2}),
        ],
    )
    assert_same_rows(
        warehouse.read(hosts.HOST_MONTHS).drop("host"),
        [(date(2023, 1, 1), [0, 1, 2], [0, 1, 1])],
    )


def create_web_events_df(spark, *days):
    rows = [("/", None, 1, None, "shop.example", day) for day in days]
    return materialize(spark.createDataFrame(rows, raw.WEB_EVENTS.columns).coalesce(1))


def test_daily_load_distinguishes_skipped_days_from_days_without_events(
    spark, warehouse
):
    events_df = create_web_events_df(
        spark, "2023-01-29", "2023-01-30", "2023-01-31", "2023-02-03"
    )
    hosts.seed_hosts(warehouse, events_df, date(2023, 1, 29))
    for day in ledger.days(date(2023, 1, 30), date(2023, 2, 3)):
        if day.day != 31:
            with pytest.raises(ledger.MissingSnapshotError):
                hosts.load_monthly_arrays_day(
                    warehouse, events_df, day.replace(day=day.day + 1)
                )
        hosts.load_monthly_arrays_day(warehouse, events_df, day)
    assert_same_rows(
        warehouse.read(hosts.HOST_MONTHS).select("hit_array"),
        [([0] * 28 + [1] * 3,), ([0, 0, 1],)],
    )


def test_backfill_drops_stale_partitions_in_range(spark, warehouse):
    loaders = (hosts.backfill_monthly_arrays, audience.load_visitor_sketches)
    for load, table in zip(loaders, (hosts.HOST_MONTHS, audience.VISITOR_SKETCHES)):
        load(
            warehouse,
            create_web_events_df(spark, "2022-12-01", "2023-01-01", "2023-02-01"),
        )
        load(warehouse, create_web_events_df(spark, "2023-02-01"), date(2023, 1, 1))
        assert sorted(warehouse.partitions(table)) == [
            date(2022, 12, 1),
            date(2023, 2, 1),
        ]


def create_arrivals_df(spark, *rows):
    """Create a web event arrivals DataFrame from (arrival date, user ID, event date) tuples."""
    records = [
        {
            "arrived_at": datetime.fromisoformat(f"{arrival_date}T00:00Z"),
            "user_id": user_id,
            "host": "h",
            "event_time": event_date,
        }
        for arrival_date, user_id, event_date in rows
    ]
    return materialize(
        spark.createDataFrame(records, raw.WEB_EVENT_ARRIVALS.columns).coalesce(1)
    )


def test_late_event_repair_is_idempotent_and_preserves_earlier_partitions(
    spark, warehouse
):
    def list_december_files():
        tables = (hosts.HOSTS_CUMULATED, hosts.HOST_MONTHS)
        return {
            path
            for table in tables
            for path in warehouse.read(table).inputFiles()
            if "=2022-12" in path
        }

    start_date = date(2022, 12, 31)
    end_date = date(2023, 1, 2)
    early_arrivals = [("2023-01-02", 1, "2022-12-31")]
    hosts.seed_hosts(
        warehouse,
        create_arrivals_df(spark, *early_arrivals, ("2023-01-02", 1, "2023-01-02")),
        end_date,
        start_date,
    )
    files_before = list_december_files()
    arrivals_df = create_arrivals_df(
        spark,
        *early_arrivals,
        ("2023-01-05", 1, "2023-01-01"),
        ("2023-01-05", 1, "2023-01-04"),
    )
    for _ in range(2):
        hosts.repair_hosts(
            warehouse,
            arrivals_df,
            datetime(2023, 1, 3, tzinfo=UTC),
            start_date,
            end_date,
        )
    assert list_december_files() == files_before
    expected_hits = dict.fromkeys(["2022-12-31", "2023-01-01", "2023-01-02"], 1)
    assert_same_rows(
        warehouse.read(hosts.HOSTS_CUMULATED, [end_date]),
        [("h", end_date, expected_hits)],
    )
    assert_same_rows(
        warehouse.read(hosts.HOST_MONTHS, [date(2023, 1, 1)]).select("hit_array"),
        [([1, 1],)],
    )


def test_closed_month_is_immutable(spark, warehouse):
    december = date(2022, 12, 1)
    on_time_arrival = ("2023-01-01", 1, "2022-12-31")
    growth.close_month(warehouse, create_arrivals_df(spark, on_time_arrival), december)
    arrivals_df = create_arrivals_df(
        spark,
        on_time_arrival,
        ("2023-01-02", 2, "2022-12-31"),
        ("2023-01-04", 3, "2022-12-31"),
    )
    growth.close_month(warehouse, arrivals_df, december)
    assert_same_rows(
        growth.closed_figures(warehouse, arrivals_df),
        [("h", december, 1, 1, None, None, 1)],
    )
    with pytest.raises(ledger.MissingSnapshotError):
        growth.close_month(warehouse, arrivals_df, date(2023, 2, 1))


def test_daily_catch_up_resumes_after_failure_between_writes(warehouse, read, odd_dir):
    events_df = read(raw.WEB_EVENTS)
    start_date = date(2023, 2, 1)
    end_date = date(2023, 2, 2)
    hosts.seed_hosts(warehouse, events_df, date(2023, 1, 31))
    with stopping(hosts, "monthly_arrays_step", on_call=2):
        hosts.catch_up_hosts(warehouse, events_df, start_date, end_date)
    assert hosts.catch_up_hosts(warehouse, events_df, start_date, end_date) == [
        end_date
    ]
    monthly_arrays_df = warehouse.read(
        hosts.HOST_MONTHS, [date(2023, 1, 1), start_date]
    )
    reconciled_df = hosts.reconcile_host_tables(
        warehouse.read(hosts.HOSTS_CUMULATED, [end_date]), monthly_arrays_df
    )
    assert_matches_sql(reconciled_df, odd_dir, HOSTS_DAILY_CATCH_UP)
