"""Tests for the physical plan properties that determine whether a job scales to large data."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, spark_partition_id

from rollforward.operators.joins import broadcast_if_small, skew_join
from rollforward.operators.rollups import aggregate_grouping_sets
from rollforward.plans.games import loads as game_loads
from rollforward.plans.games.model import (
    BOX_SCORES,
    deduplicate_box_scores,
    join_box_scores_to_games,
)
from rollforward.plans.games.prediction import build_form_features
from rollforward.plans.games.queries import player_scoring_streaks, top_team_wins
from rollforward.plans.traffic.sessions import build_sessions
from rollforward.plans.web.audience import load_visitor_sketches
from rollforward.plans.web.events import host_days
from rollforward.session import session_settings
from rollforward.sources import raw
from rollforward.sources.warehouse import Warehouse

pytestmark = pytest.mark.usefixtures("spread_out")


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df: DataFrame) -> str:
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


def test_daily_load_pushes_down_date_filters(spark, sample_dir, plan_of):
    events_df = raw.read_raw(spark, sample_dir, raw.WEB_EVENTS)
    day = date(2023, 1, 3)
    pushed_filters = re.search(
        r"PushedFilters: .*", plan_of(host_days(events_df, day, day))
    )
    assert (
        "GreaterThanOrEqual(event_time,2023-01-03), LessThan(event_time,2023-01-04)"
        in pushed_filters[0]
    )
    assert "device_id" not in pushed_filters[0]


def test_reports_prune_unused_columns(spark, sample_dir, plan_of):
    plan = plan_of(top_team_wins(spark, sample_dir))
    assert (
        "struct<game_id:bigint,team_id:bigint,team_abbreviation:string,player_id:bigint,pts:int>"
        in plan
    )
    assert "TakeOrderedAndProject" in plan


def test_payloads_are_parsed_once_and_pre_aggregated_before_windowing(
    spark, sample_dir, plan_of
):
    plan = plan_of(
        build_sessions(raw.read_raw(spark, sample_dir, raw.TRAFFIC_MESSAGES))
    )
    assert plan.count("from_json") == 1
    assert plan.count("Exchange") == 2
    assert plan.rindex("Window") < plan.rindex("Exchange") < plan.rindex("partial_min")


def test_lookup_table_is_broadcast_only_within_row_limit(spark, plan_of):
    facts_df = spark.range(100)
    assert "BroadcastHashJoin" in plan_of(
        facts_df.join(broadcast_if_small(spark.range(10), max_rows=10), "id")
    )
    assert "BroadcastHashJoin" not in plan_of(
        facts_df.join(broadcast_if_small(spark.range(11), max_rows=10), "id")
    )


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark, plan_of):
    settings = {
        "spark.sql.shuffle.partitions": "20",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
    }
    facts_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    lookup_df = facts_df.groupBy("key").agg(F.min("value").alias("least"))
    with session_settings(spark, settings):
        result_df = (
            skew_join(facts_df, lookup_df, ["key"])
            .groupBy("key")
            .agg(count_if(col("value") > col("least")))
        )
        assert dict(result_df.collect())[0] == 9_999
    assert "skew=true" in plan_of(result_df)


def test_streaks_are_partitioned_by_block_without_range_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(player_scoring_streaks(spark, sample_dir))
    assert (
        "rangepartitioning" not in plan
        and plan.count("Exchange hashpartitioning(_block") == 1
    )


def test_visitor_sketch_load_shuffles_only_partial_sketches(
    spark, warehouse, sample_dir, plan_of, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        Warehouse,
        "replace_partitions",
        lambda self, table, df, _: plans.append(plan_of(df)),
    )
    load_visitor_sketches(warehouse, raw.read_raw(spark, sample_dir, raw.WEB_EVENTS))
    assert plans[0].count("Exchange") == 1 and plans[0].index("Exchange") < plans[
        0
    ].index("partial_hll_sketch_agg")


def test_box_scores_are_shuffled_once_per_load_or_merge(
    spark, warehouse, plan_of, monkeypatch
):
    def capture_plan(df):
        plans.append(plan_of(df))
        return df

    def create_box_scores_df(*player_points):
        records = [
            {"game_id": 1, "team_id": 1, "player_id": player, "pts": pts}
            for player, pts in player_points
        ]
        return spark.createDataFrame(records, raw.GAME_DETAILS.columns)

    plans = []
    original_replace = Warehouse.replace
    original_materialize = game_loads.materialize
    monkeypatch.setattr(
        Warehouse,
        "replace",
        lambda self, table, df, **_: original_replace(self, table, capture_plan(df)),
    )
    monkeypatch.setattr(
        game_loads, "materialize", lambda df: original_materialize(capture_plan(df))
    )
    games_df = spark.createDataFrame(
        [{"game_id": 1, "season": 2021}], raw.GAMES.columns
    )
    game_loads.load_game_lines(
        warehouse, create_box_scores_df((1, 5), (2, 5)), games_df
    )
    game_loads.merge_game_lines(
        warehouse, create_box_scores_df((2, 6), (2, 7), (3, None)), games_df
    )
    merged_df = warehouse.read(BOX_SCORES).select("player_id", "pts", "outcome")
    assert sorted(merged_df.collect()) == [
        (1, 5, "unchanged"),
        (2, 7, "updated"),
        (3, None, "inserted"),
    ]
    # Each plan shuffles the source box scores once and the games twice; the merge also shuffles the target table.
    shuffle_keys = [
        re.findall(
            r"Exchange hashpartitioning\((.*?), \d+\)", re.sub(r"#\w+", "", plan)
        )
        for plan in plans
    ]
    assert shuffle_keys == [["game_id"] * 3, ["game_id"] * 4]


def test_skewed_game_is_split_across_tasks(spark, plan_of):
    settings = {
        "spark.sql.shuffle.partitions": "20",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
    }
    box_scores_df = spark.range(30_000).selectExpr(
        "id % 2 * id AS game_id", "1 AS team_id", "1 AS player_id", "id AS pts"
    )
    with session_settings(spark, settings):
        deduplicated_df = deduplicate_box_scores(
            join_box_scores_to_games(box_scores_df, spark.range(3).toDF("game_id"))
        )
        assert sorted(deduplicated_df.collect()) == [(0, 1, 1, 29_998), (1, 1, 1, 1)]
    assert "skew=true" in plan_of(deduplicated_df)


def test_team_form_features_avoid_broadcast_joins(spark, sample_dir, plan_of):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10MB"}):
        features_df = build_form_features(raw.read_raw(spark, sample_dir, raw.GAMES))
        assert features_df.collect()
        assert "Broadcast" not in plan_of(features_df)


def test_grouping_sets_use_small_shuffle_partitions(spark):
    settings = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64MB",
    }
    games_df = (
        spark.range(300_000)
        .selectExpr("'only' AS team", "sha2(string(id), 512) AS game")
        .distinct()
    )
    input_df = games_df.withColumn("task", spark_partition_id())
    with session_settings(spark, settings):
        totals_df = aggregate_grouping_sets(
            input_df,
            {"task": ["task"], "team": ["team"]},
            {"games": count_distinct("game")},
        )
        games_per_task = dict(totals_df.select("task", "games").collect())
        assert (
            spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "64MB"
        )
    assert games_per_task.pop(None) == sum(games_per_task.values()) == 300_000
    assert max(games_per_task.values()) < 75_000


def test_grouping_sets_read_large_file_in_small_splits(spark, tmp_path):
    path = str(tmp_path / "games")
    games_df = spark.range(50_000, numPartitions=1).selectExpr(
        "'only' AS team", "md5(string(id)) AS game"
    )
    games_df.write.option("parquet.block.size", 64 << 10).parquet(path)
    input_df = spark.read.parquet(path).withColumn("task", spark_partition_id())
    grouping_sets = {"task": ["task"], "team": ["team"]}
    measures = {"games": count_distinct("game")}
    games_per_task = dict(
        aggregate_grouping_sets(input_df, grouping_sets, measures, task_bytes=128 << 10)
        .select("task", "games")
        .collect()
    )
    assert games_per_task.pop(None) == sum(games_per_task.values()) == 50_000
    assert max(games_per_task.values()) < 12_500
