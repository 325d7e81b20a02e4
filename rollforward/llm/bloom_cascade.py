"""Exact set membership as a column expression, using a Bloom filter cascade (Larisch et al., "CRLite", 2017).

The first filter stores the member keys. The second stores the first filter's false positives from the key universe,
the third stores the members that are false positives of the second, and so on until none remain. The number of
consecutive filters a key passes determines its membership, exactly for every key in the universe. Size grows
linearly with the number of members and only logarithmically with the size of the universe.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    forall,
    from_json,
    get,
    getbit,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from rollforward.llm.rows import stored

MAX_CASCADE_BYTES = 64 << 20


class CascadeTooLargeError(ValueError):
    """Raised when the filters would exceed the size limit for embedding them in a query plan."""


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter with its bits packed into 64-bit ``words``. ``probes`` is the number of hashes per key."""

    seed: int
    probes: int
    words: list[int]

    def passes(self, key: Column) -> Column:
        # The optimizer constant-folds this into one array literal; a Python list would need a Py4J call per element.
        words = from_json(lit(json.dumps(self.words)), "array<bigint>")

        def is_set(probe: Column) -> Column:
            bit = _bit_index(key, self.seed, probe, len(self.words))
            return (
                getbit(
                    get(words, shiftright(bit, 6).cast("int")), (bit % 64).cast("int")
                )
                == 1
            )

        return forall(sequence(lit(1), lit(self.probes)), is_set)


@dataclass(frozen=True)
class BloomCascade:
    """A sequence of Bloom filters whose levels alternate between member and non-member keys."""

    levels: list[BloomFilter]

    def contains(self, key: Column) -> Column:
        """Check whether ``key`` is a member. Exact only for keys in the universe the cascade was built on."""
        is_member = lit(False)
        for level in reversed(self.levels):
            is_member = level.passes(key) & ~is_member
        return is_member


def build_cascade(
    members: DataFrame, universe: DataFrame, max_bytes: int = MAX_CASCADE_BYTES
) -> BloomCascade:
    """Build a cascade that separates ``members`` from the rest of ``universe``. Each has one column of string keys.

    The universe is counted and filtered but never shuffled, and no joins are needed. Duplicate keys are allowed and
    null keys are ignored. The filters are embedded in the query plan, so ``CascadeTooLargeError`` is raised if they
    need more than ``max_bytes`` (about three bytes per member). Use ``build_cascades`` for sets of any size.
    """
    members = members.toDF("key").dropna()
    universe = universe.toDF("key").dropna()
    keys_df = members.withColumn("listed", lit(True)).unionByName(
        universe.withColumn("listed", lit(False))
    )
    levels: list[BloomFilter] = []
    while True:
        is_member_level = len(levels) % 2 == 0
        counts = dict(keys_df.groupBy("listed").count().collect())
        if is_member_level not in counts:
            return BloomCascade(levels)
        # Each hash halves the false positive rate. Target about half as many false positives as keys in the filter.
        n_hashes = max(
            1,
            math.ceil(
                math.log2(
                    2
                    * max(counts.get(not is_member_level, 0), 1)
                    / counts[is_member_level]
                )
            ),
        )
        n_words = math.ceil(counts[is_member_level] * n_hashes / math.log(2) / 64)
        if 8 * (n_words + sum(len(level.words) for level in levels)) > max_bytes:
            raise CascadeTooLargeError(f"the cascade needs more than {max_bytes} bytes")
        levels.append(
            _build_bloom_filter(
                keys_df.filter(col("listed") == is_member_level),
                len(levels),
                n_hashes,
                n_words,
            )
        )
        matched_df = keys_df.filter(levels[-1].passes(col("key")))
        keys_df = stored(matched_df.groupBy("key").agg(F.max("listed").alias("listed")))


def build_cascades(
    members: DataFrame, universe: DataFrame, max_bytes: int = MAX_CASCADE_BYTES
) -> Iterator[BloomCascade]:
    """Yield cascades of at most ``max_bytes`` each. A key in the universe is a member if any cascade contains it.

    Oversized shards are split in two by key hash. ``CascadeTooLargeError`` is raised only if a single key does not fit.
    """
    members = members.toDF("key").dropna()
    shards = [(0, 1)]
    while shards:
        remainder, modulus = shards.pop()
        shard_df = members.filter(pmod(xxhash64("key"), lit(modulus)) == remainder)
        try:
            cascade = build_cascade(shard_df, universe, max_bytes)
        except CascadeTooLargeError:
            if shard_df.distinct().count() < 2:
                raise
            shards += [(remainder, 2 * modulus), (remainder + modulus, 2 * modulus)]
        else:
            yield cascade


def _build_bloom_filter(
    keys_df: DataFrame, seed: int, n_hashes: int, n_words: int
) -> BloomFilter:
    probes_df = keys_df.withColumn("probe", explode(sequence(lit(1), lit(n_hashes))))
    bits_df = probes_df.select(
        _bit_index(col("key"), seed, col("probe"), n_words).alias("bit")
    )
    nonzero_words = dict(
        bits_df.groupBy(shiftright("bit", 6))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))"))
        .collect()
    )
    return BloomFilter(
        seed, n_hashes, [nonzero_words.get(index, 0) for index in range(n_words)]
    )


def _bit_index(key: Column, seed: int, probe: Column, n_words: int) -> Column:
    return pmod(xxhash64(lit(seed), probe, key), lit(64 * n_words))
