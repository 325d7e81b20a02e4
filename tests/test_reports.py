"""Small report tests with hand-computed results, each covering a bug that a naive implementation would have."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest

from rollforward.plans.actors import model as actors
from rollforward.plans.games import players, teams
from rollforward.plans.traffic import sessions
from rollforward.plans.web import devices, users
from rollforward.sources import raw
from tests.comparing import assert_same_rows


@pytest.fixture
def rows(spark):
    """Return a factory that creates a DataFrame with a table's schema, leaving unspecified columns null."""

    def create_df(table, columns, values, **constant_columns):
        records = [
            dict(zip(columns.split(), row), **constant_columns) for row in values
        ]
        return spark.createDataFrame(records, table.columns)

    return create_df


def test_quality_class_uses_last_film_of_year_and_carries_forward_when_inactive(rows):
    films_df = rows(
        raw.ACTOR_FILMS,
        "filmid rating",
        [("1", 9.0), ("2", 6.5)],
        actorid="a",
        film_year=2000,
    )
    snapshots_df = actors.build_snapshots(actors.dedupe_credits(films_df), None, 2001)
    assert_same_rows(
        snapshots_df.select(
            "current_year", "films.filmid", "quality_class", "is_active"
        ),
        [(2000, ["1", "2"], "average", True), (2001, ["1", "2"], "average", False)],
    )


def test_quality_class_or_activity_change_starts_new_scd2_version(rows):
    snapshots = [
        ("a", "good", True, 2001),
        ("a", "good", False, 2002),
        ("a", "bad", False, 2003),
    ]
    snapshots += [
        ("a", "good", True, 2020),
        ("b", "bad", True, 2005),
        ("b", "bad", False, 2006),
    ]
    history_df = actors.history(
        rows(actors.ACTORS, "actorid quality_class is_active current_year", snapshots),
        2021,
    )
    assert_same_rows(
        history_df.drop("outcome"),
        [(*state, year, year, 2021) for *state, year in snapshots],
    )


def test_win_is_counted_once_regardless_of_roster_size(rows):
    box_scores_df = rows(
        raw.GAME_DETAILS,
        "player_id",
        [(n,) for n in range(5)],
        game_id=1,
        team_id=1,
        team_abbreviation="ONE",
    )
    games_df = rows(raw.GAMES, "game_id home_team_id home_team_wins", [(1, 1, 1)])
    assert_same_rows(
        players.get_top_teams_by_wins(box_scores_df, games_df, k=1), [("ONE", 1)]
    )


def test_rolling_wins_include_home_and_away_games_in_date_order(rows):
    game_rows = [
        (3, date(2020, 1, 1), 1, 2, 1),
        (2, date(2020, 1, 2), 1, 2, 0),
        (1, date(2020, 1, 3), 2, 1, 0),
    ]
    games_df = rows(
        raw.GAMES,
        "game_id game_date_est team_id_home team_id_away home_team_wins",
        game_rows,
    )
    assert_same_rows(
        teams.compute_max_rolling_wins(games_df, 2), [(1, 3, 1), (2, 3, 1)]
    )


def test_scoring_streak_ignores_missed_games_and_breaks_at_exact_threshold(rows):
    game_points = list(enumerate([11, 12, 10, 15, None, 20, 30]))
    box_scores_df = rows(
        raw.GAME_DETAILS, "game_id pts", game_points, team_id=1, player_id=1
    )
    assert_same_rows(
        players.compute_scoring_streaks(
            box_scores_df, rows(raw.GAMES, "game_id", game_points), above=10
        ),
        [(1, 6, 5, 3)],
    )


def test_users_sharing_device_have_separate_datelists(rows):
    events_df = rows(
        raw.WEB_EVENTS,
        "user_id",
        [(1,), (1,), (2,), (2,)],
        device_id=7,
        event_time="2023-01-08",
    )
    devices_df = rows(
        raw.DEVICES, "browser_type", [("b",), ("a",), (None,)], device_id=7
    )
    datelists_df = devices.build_device_datelists(events_df, devices_df).select(
        "user_id", "browser_type", devices.DATELIST
    )
    assert_same_rows(
        datelists_df, [(user_id, "a", [date(2023, 1, 8)]) for user_id in (1, 2)]
    )


def test_funnel_steps_require_strictly_increasing_event_times(rows):
    journeys = {1: "a b c d", 2: "b a c d", 3: "a c b d c", 4: "a b cd", 5: "b c d"}
    page_views = [
        (user_id, page, f"2023-01-01 0{hour}")
        for user_id, journey in journeys.items()
        for hour, pages in enumerate(journey.split())
        for page in pages
    ]
    events_df = rows(raw.WEB_EVENTS, "user_id url event_time", page_views, host="h")
    assert_same_rows(
        users.compute_page_funnel(events_df, {page: page for page in "abcd"}),
        [("h", 4, 3, 3, 1, 0.25)],
    )
    assert_same_rows(
        users.compute_page_funnel(events_df, {page: page for page in "ab"}),
        [("h", 4, 3, 0.75)],
    )


def test_mean_event_count_uses_exact_half_up_rounding(rows):
    sessions_df = rows(
        sessions.SESSION_EVENTS, "event_count", [(1,)] * 199 + [(2,)], host="h"
    )
    assert_same_rows(sessions.session_metrics(sessions_df), [("h", Decimal("1.01"))])


def test_peak_concurrency_treats_session_end_as_exclusive(rows):
    def make_timestamp(minute):
        return datetime(2023, 2, 6, tzinfo=UTC) + timedelta(minutes=minute)

    intervals = [
        (make_timestamp(start), make_timestamp(start + 5))
        for start in (0, 5, 9, 20, 21)
    ]
    sessions_df = rows(
        sessions.SESSION_EVENTS, "session_start session_end", intervals, host="h"
    )
    assert_same_rows(
        sessions.peak_concurrency(sessions_df), [("h", 2, make_timestamp(9))]
    )
