"""Test salted joins against their unsalted equivalents."""

from __future__ import annotations

import pytest

from rollforward.operators.joins import (
    MAX_HOT_KEYS,
    HotKeys,
    find_hot_keys,
    salted_join,
)
from rollforward.session import session_settings
from rollforward.sources.scratch import materialize
from rollforward.sources.tables import Table
from tests.comparing import assert_same_rows

pytestmark = pytest.mark.usefixtures("spread_out")


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "30"}):
        yield


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, how):
    """Key 0 is hot on both sides, key 1 and null on the left, and key 2 on the right. Key 1 is unmatched."""
    left = spark.range(300).selectExpr(
        "array(0, 1, NULL, id)[id % 4] AS key", "id % 7 AS a"
    )
    right = spark.range(2, 200).selectExpr(
        "array(0, 2, id, id)[id % 4] AS key", "id % 5 AS b"
    )
    left = left.union(spark.range(2, 3).selectExpr("id", "id"))
    hot_left = find_hot_keys(left, ["key"], "a")
    hot_right = find_hot_keys(right, ["key"], "b")
    assert (len(hot_left.salts), len(hot_right.salts)) == (3, 2)
    joined_df = salted_join(
        left, right, ["key"], hot_left, hot_right if how == "inner" else None, how
    )
    assert joined_df.columns == ["key", "a", "b"]
    assert_same_rows(joined_df, left.join(right, "key", how).collect())


def test_hot_keys_are_empty_without_skew_and_capped_at_max(spark):
    assert (
        find_hot_keys(spark.range(1000), ["id"], "id").salts
        == find_hot_keys(spark.range(0), ["id"], "id").salts
        == {}
    )
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": str(MAX_HOT_KEYS + 10)}
    ):
        assert (
            len(find_hot_keys(spark.range(MAX_HOT_KEYS + 5), ["id"], "id").salts)
            == MAX_HOT_KEYS
        )


@pytest.mark.parametrize(("side", "how"), [("hot_right", "left"), ("hot_left", "full")])
def test_rejects_replicating_preserved_side_of_outer_join(spark, side, how):
    with pytest.raises(ValueError, match="more than once"):
        salted_join(
            spark.range(1),
            spark.range(1),
            ["id"],
            how=how,
            **{side: HotKeys({0: 2}, "id")},
        )
