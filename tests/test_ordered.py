"""Compare block-wise window calculations with pure Python references, using a hot key that spans many blocks."""

from __future__ import annotations

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from rollforward.operators import ordered
from rollforward.session import session_settings
from tests.comparing import assert_same_rows

pytestmark = pytest.mark.usefixtures("spread_out")

RNG = random.Random(3)
SERIES = {
    None: [RNG.choice([None, 0, 1]) for _ in range(90)],
    "hot": [RNG.choice([None, -2, 0, 1, 1, 1, 5]) for _ in range(200)]
    + [1] * 150
    + [0, 1],
    "never": [0, None],
    "single": [7],
    "unknown": [None] * 120,
}


@pytest.fixture
def rows(spark):
    records = [
        (key, step, value)
        for key, values in SERIES.items()
        for step, value in enumerate(values)
    ]
    with session_settings(spark, {"spark.sql.shuffle.partitions": "13"}):
        yield spark.createDataFrame(
            RNG.sample(records, len(records)), "key string, step int, value int"
        )


def build_expected_rows(reference_fn):
    return [
        (key, step, value, result)
        for key, values in SERIES.items()
        for step, (value, result) in enumerate(zip(values, reference_fn(values)))
    ]


def test_hot_key_is_split_into_balanced_blocks(rows):
    block_sizes = [
        row[1]
        for row in ordered.assign_range_blocks(rows, ["key"], ["step"])
        .groupBy(ordered.BLOCK_COLUMN)
        .count()
        .collect()
    ]
    assert len(block_sizes) == 13
    assert max(block_sizes) < len(SERIES["hot"]) / 4


def test_running_sum(rows):
    actual_df = ordered.with_running_sum(rows, ["key"], ["step"], col("value"), "total")
    assert_same_rows(
        actual_df,
        build_expected_rows(lambda values: accumulate(value or 0 for value in values)),
    )


def test_running_max(rows):
    def compute_running_max(values):
        return [
            max((v for v in values[: end + 1] if v is not None), default=None)
            for end in range(len(values))
        ]

    assert_same_rows(
        ordered.with_running_max(rows, ["key"], ["step"], col("value"), "peak"),
        build_expected_rows(compute_running_max),
    )


def test_aggregate_runs_detects_changes_to_and_from_null(rows):
    expected = []
    for key, values in SERIES.items():
        runs = [
            (value, [step for step, _ in run])
            for value, run in groupby(enumerate(values), lambda pair: pair[1])
        ]
        expected += [
            (key, n, value, n == len(runs) - 1, sum(steps))
            for n, (value, steps) in enumerate(runs)
        ]
    assert_same_rows(
        ordered.aggregate_runs(rows, ["key"], ["step"], ["value"], {"step": F.sum}),
        expected,
    )


@pytest.mark.parametrize(("size", "chunk_rows"), [(1, 5), (9, 1), (9, 20)])
def test_rolling_sum(rows, size, chunk_rows):
    def compute_rolling_sum(values):
        return [
            sum(v or 0 for v in values[max(0, end + 1 - size) : end + 1])
            for end in range(len(values))
        ]

    numbered_df = ordered.with_position(rows, ["key"], ["step"], "position")
    actual_df = ordered.with_rolling_sum(
        numbered_df, ["key"], "position", col("value"), size, "recent", chunk_rows
    )
    assert_same_rows(
        actual_df.drop("position"), build_expected_rows(compute_rolling_sum)
    )


def test_longest_streak_can_span_entire_blocks(rows):
    def compute_streak_stats(values):
        run_lengths = [
            len(list(run))
            for is_one, run in groupby(value == 1 for value in values)
            if is_one
        ]
        return len(values), sum(run_lengths), max(run_lengths, default=0)

    for block in (None, floor(col("step") / 3)):
        actual_df = ordered.longest_streak(
            rows, ["key"], ["step"], col("value") == 1, block=block
        )
        assert_same_rows(
            actual_df,
            [(key, *compute_streak_stats(values)) for key, values in SERIES.items()],
        )
