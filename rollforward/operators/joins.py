"""Join helpers for broadcasting small tables and handling skewed join keys."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    coalesce,
    create_map,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    try_element_at,
    xxhash64,
)

MAX_BROADCAST_ROWS = 100_000
MAX_HOT_KEYS = 64
KEY_SAMPLE_FRACTION = 0.01


@dataclass(frozen=True)
class HotKeys:
    """Salting configuration for the hot keys on one side of a join.

    Attributes:
        salts: Number of salt buckets for each hot key, indexed by key hash.
        row_id: Column hashed to assign salts. It must distinguish rows with the same key, including duplicates,
            and be stable across task retries.
    """

    salts: Mapping[int, int]
    row_id: str


def broadcast_if_small(
    lookup_df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint to a narrow lookup table with at most ``max_rows`` rows; otherwise return it unchanged."""
    return (
        broadcast(lookup_df)
        if lookup_df.select().offset(max_rows).isEmpty()
        else lookup_df
    )


def skew_join(
    facts_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an equi-join whose skewed partitions adaptive query execution (AQE) can split across tasks.

    Spark splits a skewed partition only if both sides come directly from the join's own shuffle and no downstream
    operator relies on its partitioning. An aggregation on the same keys, before or after the join, would share that
    shuffle and force a hot key into one task. Adding the key hash to the join keys keeps the shuffles separate.
    """
    key_hash = F.hash(*keys)
    hashed_df = facts_df.withColumn("_key_hash", key_hash)
    return hashed_df.join(
        lookup_df.withColumn("_key_hash", key_hash), ["_key_hash", *keys], how
    ).drop("_key_hash")


def sample_join_keys(df: DataFrame) -> DataFrame:
    """Sample rows for ``find_hot_keys``. The sample affects only partitioning, never the join result."""
    return df.sample(KEY_SAMPLE_FRACTION, seed=0)


def find_hot_keys(
    sample_df: DataFrame, keys: Sequence[str], row_id_col: str
) -> HotKeys:
    """Find up to ``MAX_HOT_KEYS`` keys larger than an average shuffle partition, and the salt count each needs.

    Skew is measured by row count. AQE uses compressed size, so it can miss skew caused by many identical rows.
    """
    num_partitions = int(
        sample_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    counts_df = sample_df.select(xxhash64(*keys).alias("key")).rollup("key").count()
    top_counts = dict(
        counts_df.orderBy(desc("count"), asc_nulls_first("key")).take(MAX_HOT_KEYS + 1)
    )
    total = top_counts.pop(None, 0)
    salts = {
        key: -(-count * num_partitions // total)
        for key, count in top_counts.items()
        if count * num_partitions > total
    }
    return HotKeys(salts, row_id_col)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_hot_keys: HotKeys | None = None,
    right_hot_keys: HotKeys | None = None,
    how: str = "inner",
) -> DataFrame:
    """Run a ``skew_join`` that salts each side's hot keys and replicates the other side's matching rows per salt.

    Join keys must have the same types on both sides. Replicating left rows requires an inner join; replicating
    right rows requires an inner or left join.
    """
    if (right_hot_keys and how != "inner") or (
        left_hot_keys and how not in ("inner", "left")
    ):
        raise ValueError(f"a {how} join would return the copied rows more than once")
    salt_cols = []
    if left_hot_keys and left_hot_keys.salts:
        left, right = _add_salt(left, right, keys, left_hot_keys, "_left_salt")
        salt_cols.append("_left_salt")
    if right_hot_keys and right_hot_keys.salts:
        right, left = _add_salt(right, left, keys, right_hot_keys, "_right_salt")
        salt_cols.append("_right_salt")
    return skew_join(left, right, [*keys, *salt_cols], how).drop(*salt_cols)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def _add_salt(
    skewed_df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    hot_keys: HotKeys,
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Assign one salt to each row of ``skewed_df`` and replicate each row of ``other_df`` for all its key's salts."""
    salt_map = create_map(
        *(
            lit(value).cast("bigint")
            for entry in hot_keys.salts.items()
            for value in entry
        )
    )
    num_salts = coalesce(try_element_at(salt_map, xxhash64(*keys)).cast("int"), lit(1))
    all_salts = explode(sequence(lit(0), num_salts - 1))
    return skewed_df.withColumn(
        salt_col, pmod(F.hash(hot_keys.row_id), num_salts)
    ), other_df.withColumn(salt_col, all_salts)
