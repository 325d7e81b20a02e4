"""Test sketch estimates against exact results and models against held-out outcomes."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from datetime import date
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, least, lit, when

from rollforward.operators.experiments import compare_to_control
from rollforward.operators.models import cluster_points, fit_probability
from rollforward.operators.sketches import (
    estimate_frequent_values,
    estimate_top_group_overlap,
)
from rollforward.plans.games.prediction import predict_home_wins
from rollforward.plans.matches.styles import PLAY_STYLES, cluster_play_styles
from rollforward.plans.scorecards import MODEL_SCORES, Scorecard, record_scorecard
from rollforward.plans.traffic.queries import approx_session_quantiles
from rollforward.plans.traffic.sql import SESSIONS_CTE
from rollforward.plans.web import queries as web
from rollforward.plans.web.churn import predict_churn
from rollforward.plans.web.sql import EVENT_LOG_CTE
from rollforward.sources import raw
from tests.comparing import assert_same_rows, run_sql


def test_visitors_per_week_and_month(spark, odd_dir):
    exact = run_sql(
        odd_dir,
        f"""WITH {EVENT_LOG_CTE} SELECT host, grain, date_trunc(grain, day)::DATE, count(DISTINCT user_id)
        FROM (SELECT *, unnest(['week', 'month']) AS grain FROM log)
        WHERE host IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL""",
    )
    actual = {
        tuple(row[:3]): row.visitors
        for row in web.approx_monthly_visitors(spark, odd_dir).collect()
    }
    assert actual == pytest.approx({row[:3]: row[3] for row in exact}, rel=0.05, abs=1)


def test_top_pages(spark, odd_dir):
    page_counts_sql = "SELECT (host, url), count(*) FROM web_events WHERE host IS NOT NULL AND url IS NOT NULL GROUP BY 1"
    exact = dict(run_sql(odd_dir, page_counts_sql))
    total = sum(exact.values())
    actual = {
        (row.host, row.url): row.estimated_rows
        for row in web.approx_top_pages(spark, odd_dir).collect()
    }
    assert {
        page for page, count in exact.items() if count >= 0.002 * total
    } <= actual.keys()
    assert all(exact[page] >= 0.001 * total for page in actual)
    assert all(
        abs(count - exact[page]) <= 0.0005 * total for page, count in actual.items()
    )


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    value = (
        when(col("id") % 500 < 3, col("id") % 500).otherwise(col("id")).cast("string")
    )
    actual = dict(
        estimate_frequent_values(
            spark.range(500_000), value, min_share=0.0015, max_error=0.0004
        ).collect()
    )
    assert actual == pytest.approx(dict.fromkeys("012", 1000), abs=200)
    assert estimate_frequent_values(
        spark.range(9).where("id > 9"), value, min_share=0.1, max_error=0.01
    ).isEmpty()


def test_audience_overlap(spark, odd_dir):
    top_hosts_sql = """SELECT host, list(user_id) FROM web_events WHERE host IS NOT NULL AND user_id IS NOT NULL
        GROUP BY host ORDER BY count(*) DESC, host LIMIT 20"""
    users_by_host = {
        host: set(user_ids) for host, user_ids in run_sql(odd_dir, top_hosts_sql)
    }
    actual = web.approx_host_audience_overlap(spark, odd_dir).collect()
    assert sorted(row[:2] for row in actual) == list(
        combinations(sorted(users_by_host), 2)
    )
    for a, b, *estimates in actual:
        exact = [
            len(users_by_host[a] & users_by_host[b]),
            len(users_by_host[a] | users_by_host[b]),
        ]
        assert estimates == pytest.approx(exact, abs=max(2, 0.05 * exact[1]))


def test_overlap_when_groups_exceed_sketch_capacity(spark):
    df = spark.range(400_000).selectExpr(
        "id DIV 200000 AS site", "id - (id DIV 200000) * 50000 AS member"
    )
    (row,) = estimate_top_group_overlap(df, "site", "member", 2, ["a", "b"]).collect()
    assert (row.shared, row.combined) == pytest.approx(
        (50_000, 350_000), abs=0.05 * 350_000
    )


def test_session_quantiles(spark, sample_dir):
    durations_sql = f"WITH {SESSIONS_CTE} SELECT host, list_sort(list(micros)) FROM sessions GROUP BY host"
    durations = dict(run_sql(sample_dir, durations_sql))
    actual = approx_session_quantiles(spark, sample_dir).collect()
    assert {row.host: row.total_sessions for row in actual} == {
        host: len(values) for host, values in durations.items()
    }
    for host, count, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(durations[host], estimate) + 1
            max_rank = bisect_right(durations[host], estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - (0.005 * count + 1)
                <= quantile * count
                <= max_rank + (0.005 * count + 1)
            )


def test_forecast_matches_per_host_least_squares_fit(spark, odd_dir):
    hits = dict(
        run_sql(
            odd_dir,
            f"WITH {EVENT_LOG_CTE} SELECT (host, day - DATE '2023-01-01'), hits FROM host_days",
        )
    )
    design_matrix = np.array([[1, day, day % 7 in (0, 6)] for day in range(36)], float)
    expected = []
    for host in {host for host, day in hits if 0 <= day < 31}:
        fit = (
            design_matrix
            @ np.linalg.lstsq(
                design_matrix[:31], [hits.get((host, day), 0) for day in range(31)]
            )[0]
        )
        expected += [
            (
                host,
                date(2023, 2, day - 30),
                float(fit[day]) if fit[day] >= 0.001 else 0.0,
                hits.get((host, day), 0),
            )
            for day in range(31, 36)
        ]
    assert_same_rows(web.host_traffic_forecast(spark, odd_dir), expected)


def test_home_win_model_beats_constant_baseline_without_data_leakage(spark, sample_dir):
    games = raw.read_raw(spark, sample_dir, raw.GAMES)
    predictions, scorecard = predict_home_wins(games, 2021)
    holdout = predictions.toPandas()
    assert len(holdout) >= 250
    assert scorecard.score == pytest.approx(
        ((holdout.win_probability - holdout.home_team_wins) ** 2).mean()
    )
    assert scorecard.score < scorecard.baseline_score

    (cutoff,) = games.where("season = 2022").agg(F.min("game_date_est")).first()
    flipped_label = when(
        col("game_date_est") >= cutoff, 1 - col("home_team_wins")
    ).otherwise(col("home_team_wins"))
    perturbed_predictions, _ = predict_home_wins(
        games.withColumn("home_team_wins", flipped_label), 2021
    )
    ids_through_cutoff = games.where(col("game_date_est") <= cutoff).select("game_id")
    assert_same_rows(
        *(
            df.join(ids_through_cutoff, "game_id").drop("home_team_wins")
            for df in (perturbed_predictions, predictions)
        )
    )


def test_churn_model_matches_recency_baseline_auc_without_data_leakage(
    spark, sample_dir
):
    events = raw.read_raw(spark, sample_dir, raw.WEB_EVENTS)
    cutoff = date(2023, 1, 29)
    predictions, scorecard = predict_churn(events, cutoff)
    outcomes_sql = f"""WITH {EVENT_LOG_CTE} SELECT user_id, min(age) FILTER (age >= 0), count(*) FILTER (age BETWEEN -7 AND -1) = 0
        FROM (SELECT user_id, DATE '{cutoff}' - day AS age FROM user_days) GROUP BY user_id HAVING max(age) >= 0"""
    assert_same_rows(
        predictions.drop("churn_probability"), run_sql(sample_dir, outcomes_sql)
    )

    users = predictions.toPandas()
    pairwise_diffs = np.subtract.outer(
        *(
            users.churn_probability[users.churned == label].to_numpy()
            for label in (True, False)
        )
    )
    assert scorecard.score == pytest.approx((np.sign(pairwise_diffs).mean() + 1) / 2)
    assert scorecard.score >= scorecard.baseline_score - 0.02

    history_only_predictions, _ = predict_churn(
        events.where("event_time < '2023-01-30'"), cutoff
    )
    assert_same_rows(
        history_only_predictions.drop("churned"), predictions.drop("churned")
    )


@pytest.mark.parametrize(("examples", "probability"), [(0, 0.5), (8, 0.9)])
def test_single_class_falls_back_to_smoothed_base_rate(spark, examples, probability):
    predicted = fit_probability(spark.range(examples), [col("id")], col("id") >= 0)
    assert spark.range(1).select(predicted).first()[0] == probability


def test_each_model_keeps_its_latest_scorecard(warehouse):
    scorecards = [
        Scorecard(model, "error", score, "guess", None)
        for model, score in [("a", 0.3), ("b", 0.2), ("a", 0.1)]
    ]
    for scorecard in scorecards:
        record_scorecard(warehouse, scorecard)
    assert_same_rows(warehouse.read(MODEL_SCORES), scorecards[1:])


def test_play_style_clusters_are_compact_and_converged(spark, warehouse, odd_dir):
    awards, medals = (
        raw.read_raw(spark, odd_dir, table)
        for table in (raw.MEDALS_MATCHES_PLAYERS, raw.MEDALS)
    )
    players = (
        cluster_play_styles(warehouse, awards, medals)
        .toPandas()
        .set_index("player_gamertag")
        .sort_index()
    )
    earned_medals = awards.toPandas().query("medal_count > 0").merge(medals.toPandas())
    counts = earned_medals.pivot_table(
        "medal_count", "player_gamertag", "classification", "sum", fill_value=0
    )
    assert players.medals_earned.to_dict() == counts.sum(axis=1).to_dict()

    profiles = counts.div(counts.sum(axis=1), axis=0)
    centroids = profiles.groupby(players.cluster_id).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert players.distance.to_numpy() == pytest.approx(
        distances[range(len(players)), players.cluster_id]
    )
    assert (players.distance <= distances.min(axis=1) + 1e-9).mean() >= 0.97
    assert (players.distance**2).sum() <= 0.7 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()
    sizes = players.cluster_id.value_counts()
    assert_same_rows(
        warehouse.read(PLAY_STYLES),
        [(n, int(sizes[n]), centroids.loc[n].to_dict()) for n in range(4)],
    )


@pytest.mark.parametrize("distinct", [1, 3, 4])
def test_rare_points_get_separate_clusters_in_skewed_data(spark, distinct):
    points = spark.range(3000).select(
        array(least("id", lit(distinct - 1)) / 10, lit(0.3)).alias("point")
    )
    actual = (
        cluster_points(points, "point", 4)
        .select("point", "cluster_id")
        .distinct()
        .collect()
    )
    assert len(actual) == len({row.cluster_id for row in actual}) == distinct


def test_compare_to_control_computes_metrics_only_where_defined(spark):
    observations = [("A", 1), ("A", 3), ("B", 2), ("B", 6), ("C", 5)]
    df = spark.createDataFrame(observations, "cell string, days int")
    assert_same_rows(
        compare_to_control(df, "cell", "days", control="A"),
        [
            ("A", 2, 2.0, 2.0, None, None),
            ("B", 2, 4.0, 8.0, 1.0, 2 / 5**0.5),
            ("C", 1, 5.0, None, 1.5, None),
        ],
    )
    assert {
        row.lift
        for row in compare_to_control(df, "cell", "days", control="absent").collect()
    } == {None}
