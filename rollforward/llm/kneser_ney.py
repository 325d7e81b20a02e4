"""Sharded word n-gram model with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

The model grows with the corpus, so it is never collected or broadcast. Shards form a square grid: an n-gram's
second-to-last word determines its row, and its last word determines its column. Each n-gram is therefore co-located
with all its suffixes, contexts are partitioned by row and words by column, and the n-grams of a frequent word are
spread across a whole row and column. Each model table is a sorted array of 64-bit hashes with a parallel value array.

Texts are shuffled to the shards as packed arrays of 32-bit word hashes, one part of the grid per pass. Using
``passes`` passes takes that many scans and ``1 / passes`` of the scratch space, and does not change the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    element_at,
    exp,
    explode,
    expr,
    inline,
    least,
    lit,
    map_from_arrays,
    octet_length,
    sequence,
    try_element_at,
    zeroifnull,
)

from rollforward.llm.rows import stored
from rollforward.llm.words import (
    TokenizedTexts,
    combine,
    find,
    find_run_starts,
    mix64,
    split_batches,
    iter_text_slices,
    get_utf8_buffers,
    enumerate_windows,
)
from rollforward.operators.joins import union_all

NGRAM_ORDER = 2
MIN_COUNT = 2
NUM_PASSES = 4
SHARD_TEXT_BYTES = 16 << 20

# Word hashes are never 0, so a bigram key cannot collide with a unigram key.
_BEGIN, _END = 1, 2
_MIN_GRID_SIDE = 8
_MAX_LISTED_SHARDS = 4096
_SLICE_BYTES = 2 << 20
# Fallback discounts for counts of 1, 2 and 3+, used when the corpus is too small or atypical to estimate them.
_DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)
# Surprisals are summed as fixed-point integers so that results do not depend on partitioning.
_UNITS_PER_NAT = 1 << 16

_SURPRISAL_SCHEMA = "key bigint, tokens bigint, in_context bigint, alone bigint"
_TABLE_COLUMNS = ["shard", "kind", "keys", "values"]
_CONTEXT_SUM_COLUMNS = ["total", "pruned", "n1", "n2", "n3"]
_SHARD_SCHEMA = """shard bigint, tokens bigint, keys binary, values binary, spectra array<array<bigint>>,
    contexts array<struct<key: bigint, size: bigint, total: bigint, pruned: bigint, n1: bigint, n2: bigint,
    n3: bigint>>, words array<struct<key: bigint, count: bigint>>"""


@dataclass(frozen=True)
class ShardGrid:
    """Partitioning of n-grams of ``order`` words into a ``side`` by ``side`` grid, processed in ``passes`` passes."""

    order: int
    side: int
    passes: int


@dataclass(frozen=True)
class SmoothingParams:
    """The ``discounts`` for counts of 0, 1, 2 and 3+ at each order from 1, and the unigram constants.

    ``floor`` is the probability every word gets from the uniform distribution. Out-of-vocabulary words get only this.
    """

    discounts: np.ndarray
    word_total: float
    floor: float


@dataclass(frozen=True)
class KneserNeyModel:
    """Tables of sorted ``keys`` and ``values``: ``ngrams`` per shard, ``contexts`` per row, ``words`` per column."""

    grid: ShardGrid
    smoothing: SmoothingParams
    ngrams: DataFrame
    contexts: DataFrame
    words: DataFrame


def train_kneser_ney(
    docs: DataFrame,
    order: int = NGRAM_ORDER,
    min_count: int = MIN_COUNT,
    passes: int = NUM_PASSES,
) -> KneserNeyModel:
    """Train a model on the n-grams of each full ``text`` plus an end token. A null text has only the end token.

    Discounts and totals are computed before pruning. N-grams and words with a count below ``min_count`` are then
    pruned, and their probability mass backs off to lower orders. With ``min_count=2``, a training text gains no
    advantage from its own presence in the corpus.
    """
    if order < 2 or min_count < 1 or passes < 1:
        raise ValueError(
            "the order must be at least 2, and min_count and passes positive"
        )
    texts = docs.select("text")
    grid = ShardGrid(
        order,
        max(
            _MIN_GRID_SIDE,
            math.ceil(math.sqrt(_count_text_bytes(texts) / SHARD_TEXT_BYTES)),
        ),
        passes,
    )

    def count_ngrams(part: int) -> DataFrame:
        packed = texts.mapInArrow(
            partial(_pack_ngram_counts, grid=grid, part=part),
            "shard bigint, grams binary, n binary",
        )
        return stored(
            packed.groupBy("shard").applyInArrow(
                lambda group: _build_shard(group, order, min_count), _SHARD_SCHEMA
            )
        )

    shards = union_all(map(count_ngrams, range(passes)))
    grid_row = expr(f"shard DIV {grid.side}").alias("line")
    grid_column = (col("shard") % grid.side).alias("line")
    word_counts = (
        shards.select(grid_column, inline("words"))
        .groupBy("line", "key")
        .agg(F.sum("count").alias("count"))
    )
    word_counts = stored(word_counts)
    smoothing = _estimate_smoothing(shards, word_counts, order, min_count)

    sums = [F.sum(name).alias(name) for name in _CONTEXT_SUM_COLUMNS]
    contexts = (
        shards.select(grid_row, inline("contexts"))
        .groupBy("line", "key", "size")
        .agg(*sums)
    )
    discounts = element_at(lit(smoothing.discounts.tolist()), col("size").cast("int"))
    backoff_mass = col("pruned") + sum(
        discounts[count] * col(f"n{count}") for count in (1, 2, 3)
    )
    # A fully pruned context backs off all of its mass, so it is equivalent to an unseen context.
    contexts = contexts.filter("pruned < total").select(
        "line", "key", "total", backoff_mass.alias("left_over")
    )
    words = word_counts.filter(col("count") >= min_count)
    ngrams = shards.select("shard", "tokens", "keys", "values")
    return KneserNeyModel(
        grid,
        smoothing,
        ngrams,
        _collect_sorted_arrays(contexts),
        _collect_sorted_arrays(words),
    )


def compute_perplexities(
    texts: DataFrame, model: KneserNeyModel, lane_bytes: int = 2 * SHARD_TEXT_BYTES
) -> DataFrame:
    """Compute the per-word ``perplexity`` of ``text``, including the end token, for each bigint ``key``.

    ``word_perplexity`` uses only the unigram distribution. Rows that share a key are scored together.
    A shard expected to receive the n-grams of more than ``lane_bytes`` of text is replicated across as many tasks
    (lanes) as needed, which also handles skew from a single frequent n-gram.
    """
    grid, smoothing = model.grid, model.smoothing
    lanes = _plan_shard_parallelism(model, _count_text_bytes(texts) / lane_bytes)
    grid_index = explode(sequence(lit(0), lit(grid.side - 1))).alias("along")
    tables_by_kind = {
        "ngrams": model.ngrams,
        "contexts": model.contexts.select("*", grid_index).withColumn(
            "shard", col("line") * grid.side + col("along")
        ),
        "words": model.words.select("*", grid_index).withColumn(
            "shard", col("along") * grid.side + col("line")
        ),
    }
    tables = union_all(
        df.withColumn("kind", lit(kind))[_TABLE_COLUMNS]
        for kind, df in tables_by_kind.items()
    )
    tables = tables.withColumn(
        "lane", explode(sequence(lit(0).cast("bigint"), lanes.of(col("shard")) - 1))
    )
    packed_schema = "shard bigint, lane bigint, grams binary, keys binary, n binary"

    def score_ngrams(part: int) -> DataFrame:
        packed = texts.select("key", "text").mapInArrow(
            partial(_pack_text_ngrams, grid, part, lanes), packed_schema
        )
        part_tables = tables.filter(
            expr(
                f"(shard DIV {grid.side} + shard % {grid.side}) % {grid.passes} = {part}"
            )
        )
        cogrouped = packed.groupBy("shard", "lane").cogroup(
            part_tables.groupBy("shard", "lane")
        )
        sums = cogrouped.applyInArrow(
            lambda left, right: _compute_surprisals(left, right, smoothing),
            _SURPRISAL_SCHEMA,
        )
        return stored(
            sums.groupBy("key").agg(
                *(F.sum(name).alias(name) for name in sums.columns[1:])
            )
        )

    def perplexity(surprisal_col: str) -> Column:
        return exp(F.sum(surprisal_col) / _UNITS_PER_NAT / F.sum("tokens"))

    by_key = union_all(map(score_ngrams, range(grid.passes))).groupBy("key")
    return by_key.agg(
        perplexity("in_context").alias("perplexity"),
        perplexity("alone").alias("word_perplexity"),
    )


@dataclass(frozen=True)
class _ShardParallelism:
    """Task counts per shard: overrides in ``busiest`` and the default in ``usual``."""

    busiest: dict[int, int]
    usual: int

    def of(self, shard: Column) -> Column:
        shards, lanes = (
            lit([*values]).cast("array<bigint>")
            for values in (self.busiest, self.busiest.values())
        )
        return coalesce(
            try_element_at(map_from_arrays(shards, lanes), shard), lit(self.usual)
        )

    def of_each(self, shards: np.ndarray) -> np.ndarray:
        hot_shards, lane_counts = (
            np.array(sorted(self.busiest.items()), np.int64).reshape(-1, 2).T
        )
        lanes, (found, positions) = np.full(len(shards), self.usual), find(
            hot_shards, shards
        )
        lanes[found] = lane_counts[positions]
        return lanes


def _plan_shard_parallelism(
    model: KneserNeyModel, total_lanes: float
) -> _ShardParallelism:
    total_tokens = model.ngrams.agg(F.sum("tokens")).first()[0]
    top_shards = (
        model.ngrams.select("shard", "tokens")
        .orderBy(desc("tokens"), "shard")
        .take(_MAX_LISTED_SHARDS)
    )
    lanes = {
        shard: max(1, math.ceil(total_lanes * tokens / total_tokens))
        for shard, tokens in top_shards
    }
    default_lanes = max(
        min(lanes.values(), default=1), math.ceil(total_lanes / model.grid.side**2)
    )
    return _ShardParallelism(
        {shard: count for shard, count in lanes.items() if count > default_lanes},
        default_lanes,
    )


def _count_text_bytes(texts: DataFrame) -> int:
    return texts.agg(F.sum(zeroifnull(octet_length("text")) + 1)).first()[0] or 0


def _estimate_smoothing(
    shards: DataFrame, word_counts: DataFrame, order: int, min_count: int
) -> SmoothingParams:
    """Estimate the discounts from each order's frequency spectrum: the number of n-grams with counts 1, 2, 3 and 4."""
    count = col("count")
    histogram = (
        word_counts.groupBy(least(count, lit(max(5, min_count))))
        .agg(F.count("*"), F.sum(count))
        .collect()
    )
    spectra = [
        [
            sum(num_words for freq, num_words, _ in histogram if freq == target_freq)
            for target_freq in (1, 2, 3, 4)
        ]
    ]
    sums = [
        array(*(zeroifnull(F.sum(col("spectra")[n][i])) for i in range(4)))
        for n in range(order - 1)
    ]
    discounts = np.array(
        [
            (0, *_discounts(spectrum))
            for spectrum in [*spectra, *shards.agg(*sums).first()]
        ]
    )

    total = sum(mass for _, _, mass in histogram)
    vocab_size = sum(num_words for _, num_words, _ in histogram)
    backoff_mass = sum(
        mass if freq < min_count else num_words * discounts[0, min(freq, 3)]
        for freq, num_words, mass in histogram
    )
    return SmoothingParams(
        discounts, total or 1, (backoff_mass / total if total else 1) / (vocab_size + 1)
    )


def _discounts(spectrum: Sequence[int]) -> Sequence[float]:
    if not all(spectrum):
        return _DEFAULT_DISCOUNTS
    scale = spectrum[0] / (spectrum[0] + 2 * spectrum[1])
    estimates = [
        count - (count + 1) * scale * spectrum[count] / spectrum[count - 1]
        for count in (1, 2, 3)
    ]
    return estimates if min(estimates) > 0 else _DEFAULT_DISCOUNTS


def _collect_sorted_arrays(entries: DataFrame) -> DataFrame:
    """Pack each grid ``line`` into one row holding its sorted keys and a parallel array of the remaining columns."""

    def pack(group: pa.Table) -> pa.Table:
        group = group.sort_by("key")
        values = np.stack(
            [
                column.to_numpy()
                for column in group.drop_columns(["line", "key"]).columns
            ],
            axis=1,
        )
        arrays = {
            "keys": [group["key"].to_numpy().tobytes()],
            "values": [values.astype(np.float32).tobytes()],
        }
        return pa.table({"line": group["line"][:1], **arrays})

    return stored(
        entries.groupBy("line").applyInArrow(
            pack, "line bigint, keys binary, values binary"
        )
    )


def _extract_ngrams(
    texts: pa.Array, grid: ShardGrid, part: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and word ids of each n-gram in the given part of the grid."""
    tokenized = TokenizedTexts(texts)
    boundary_tokens = np.tile([_END] + [_BEGIN] * (grid.order - 1), len(texts) + 1)[
        1 : 1 - grid.order
    ]
    ids = np.maximum(tokenized.hashes().astype(np.uint32), _END + 1)
    ids = np.insert(
        ids,
        np.repeat(tokenized.offsets, grid.order)[1 : 1 - grid.order],
        boundary_tokens,
    )
    grid_indices = ids % np.uint32(grid.side)
    text_indices, starts = enumerate_windows(tokenized.counts + grid.order, grid.order)
    grid_row = grid_indices[grid.order - 2 :].take(starts)
    grid_column = grid_indices[grid.order - 1 :].take(starts)
    selected = np.flatnonzero((grid_row + grid_column) % np.uint32(grid.passes) == part)
    return text_indices[selected], ids[starts[selected, None] + np.arange(grid.order)]


def _assign_shards(ngrams: np.ndarray, grid: ShardGrid) -> np.ndarray:
    grid_row, grid_column = (ngrams[:, -2:] % np.uint32(grid.side)).astype(np.int64).T
    return grid_row * grid.side + grid_column


def _argsort_by_group(groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort indices and each group's start offset. Small ids are downcast to enable radix sort."""
    sort_indices = np.argsort(
        groups.astype(np.min_scalar_type(groups.max(initial=0))), kind="stable"
    )
    return sort_indices, find_run_starts(groups[sort_indices])


def _encode_ngram_keys(ngrams: np.ndarray) -> np.ndarray:
    """Bit-pack up to two trailing word hashes into a key that compresses well once sorted. Hash in any earlier words."""
    keys = ngrams[:, -1].astype(np.uint64)
    if ngrams.shape[1] > 1:
        keys |= ngrams[:, -2].astype(np.uint64) << 32
    for ids in ngrams.T[-3::-1]:
        keys = combine(mix64(keys), mix64(ids.astype(np.uint64)))
    return keys.view(np.int64)


def _sum_by_ngram(
    ngrams: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted keys, word ids and summed values of the distinct n-grams."""
    keys = _encode_ngram_keys(ngrams)
    sort_indices = np.argsort(keys)
    starts = find_run_starts(keys := keys[sort_indices])
    return (
        keys[starts],
        ngrams[sort_indices[starts]],
        np.add.reduceat(values[sort_indices], starts, dtype=np.int64),
    )


def _pack_binary(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split the rows of ``values`` at ``starts`` and pack each segment into one binary value."""
    offsets = np.append(starts, len(values)).astype(np.int32) * values[:1].nbytes
    return pa.Array.from_buffers(
        pa.binary(),
        len(starts),
        [None, pa.py_buffer(offsets), pa.py_buffer(values.ravel())],
    )


def _unpack_binary(packed: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(
        b"".join(get_utf8_buffers(chunk)[1] for chunk in packed.chunks if len(chunk)),
        dtype,
    )


def _pack_ngram_counts(
    batches: Iterable[pa.RecordBatch], grid: ShardGrid, part: int
) -> Iterator[pa.RecordBatch]:
    """Pack each batch's distinct n-grams and their counts into one row per shard."""
    for batch in split_batches(batches, _SLICE_BYTES):
        _, ngrams = _extract_ngrams(batch["text"], grid, part)
        _, ngrams, counts = _sum_by_ngram(ngrams, np.ones(len(ngrams), np.int32))
        sort_indices, starts = _argsort_by_group(shards := _assign_shards(ngrams, grid))
        packed = {
            "grams": _pack_binary(ngrams[sort_indices], starts),
            "n": _pack_binary(counts[sort_indices].astype(np.int32), starts),
        }
        yield pa.record_batch({"shard": shards[sort_indices[starts]], **packed})


def _build_shard(packed: pa.Table, order: int, min_count: int) -> pa.Table:
    """Build a shard's n-gram table and its partial sums per context and per word.

    Lower-order n-grams use continuation counts (the number of distinct preceding words), unless they start a text.
    """
    ngrams, counts = _unpack_binary(packed["grams"], np.uint32).reshape(
        -1, order
    ), _unpack_binary(packed["n"], np.int32)
    num_tokens = counts.sum()
    retained_keys = []
    retained_counts = []
    spectra = []
    contexts = []
    for size in range(order, 1, -1):
        keys, ngrams, counts = _sum_by_ngram(ngrams[:, -size:], counts)
        keep_mask = counts >= min_count
        retained_keys.append(keys[keep_mask])
        retained_counts.append(counts[keep_mask].astype(np.float32))
        spectra.insert(0, np.bincount(np.minimum(counts, 5), minlength=5)[1:5])

        context_keys, context_indices = np.unique(
            _encode_ngram_keys(ngrams[:, :-1]), return_inverse=True
        )
        contributions = [
            counts,
            counts * ~keep_mask,
            *(keep_mask & (np.minimum(counts, 3) == count) for count in (1, 2, 3)),
        ]
        sums = [
            np.bincount(context_indices, weights).astype(np.int64)
            for weights in contributions
        ]
        columns = [context_keys, np.full(len(context_keys), size), *sums]
        contexts.append(
            pa.StructArray.from_arrays(columns, ["key", "size", *_CONTEXT_SUM_COLUMNS])
        )
        counts = np.where(ngrams[:, 1] == _BEGIN, counts, 1)

    word_keys, _, word_counts = _sum_by_ngram(ngrams[:, -1:], counts)
    words = pa.StructArray.from_arrays([word_keys, word_counts], ["key", "count"])
    keys = np.concatenate(retained_keys)
    contexts = pa.concat_arrays(contexts)
    sort_indices = np.argsort(keys, kind="stable")
    return pa.table(
        {
            "shard": packed["shard"][:1],
            "tokens": [num_tokens],
            "keys": [keys[sort_indices].tobytes()],
            "values": [np.concatenate(retained_counts)[sort_indices].tobytes()],
            "spectra": [spectra],
            "contexts": pa.ListArray.from_arrays([0, len(contexts)], contexts),
            "words": pa.ListArray.from_arrays([0, len(words)], words),
        }
    )


def _pack_text_ngrams(
    grid: ShardGrid,
    part: int,
    lanes: _ShardParallelism,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pack each batch's n-grams into one row per shard and lane, with each text's key and n-gram count."""
    for batch in split_batches(batches, _SLICE_BYTES):
        text_indices, ngrams = _extract_ngrams(batch["text"], grid, part)
        keys = batch["key"].to_numpy()[text_indices]
        shards = _assign_shards(ngrams, grid)
        lane_ids = keys % lanes.of_each(shards)
        sort_indices, starts = _argsort_by_group(lane_ids * grid.side**2 + shards)
        key_starts = np.sort(
            np.concatenate([starts, find_run_starts(keys[sort_indices])]), kind="stable"
        )
        key_starts = key_starts[find_run_starts(key_starts)]
        yield pa.record_batch(
            {
                "shard": shards[sort_indices[starts]],
                "lane": lane_ids[sort_indices[starts]],
                "grams": _pack_binary(ngrams[sort_indices], starts),
                "keys": _pack_binary(
                    keys[sort_indices[key_starts]], np.searchsorted(key_starts, starts)
                ),
                "n": _pack_binary(
                    np.diff(key_starts, append=len(sort_indices)),
                    np.searchsorted(key_starts, starts),
                ),
            }
        )


def _compute_surprisals(
    packed: pa.Table, tables: pa.Table, smoothing: SmoothingParams
) -> pa.Table:
    """Sum the negative log probabilities of each text's words in this shard, under the full and unigram models."""
    arrays = {
        table["kind"]: (table["keys"], table["values"]) for table in tables.to_pylist()
    }

    def lookup_values(kind: str, ngrams: np.ndarray, width: int = 1) -> np.ndarray:
        key_bytes, value_bytes = arrays.get(kind, (b"", b""))
        found, positions = find(
            np.frombuffer(key_bytes, np.int64), _encode_ngram_keys(ngrams)
        )
        values = np.zeros((len(ngrams), width))
        values[found] = np.frombuffer(value_bytes, np.float32).reshape(-1, width)[
            positions
        ]
        return values.T

    def get_discounted_counts(kind: str, ngrams: np.ndarray) -> np.ndarray:
        (counts,) = lookup_values(kind, ngrams)
        return (
            counts
            - smoothing.discounts[
                ngrams.shape[1] - 1, np.minimum(counts, 3).astype(np.int64)
            ]
        )

    def compute_ngram_surprisals(ngrams: np.ndarray) -> np.ndarray:
        unigram_probability = (
            get_discounted_counts("words", ngrams[:, -1:]) / smoothing.word_total
            + smoothing.floor
        )
        probability = unigram_probability.copy()
        for size in range(2, ngrams.shape[1] + 1):
            total, backoff_mass = lookup_values("contexts", ngrams[:, -size:-1], 2)
            mass = (
                get_discounted_counts("ngrams", ngrams[:, -size:])
                + backoff_mass * probability
            )
            np.divide(mass, total, out=probability, where=total > 0)
        return np.rint(
            -_UNITS_PER_NAT * np.log([probability, unigram_probability])
        ).astype(np.int32)

    def sum_by_text(chunk: pa.Table) -> pa.Table:
        ngrams = _unpack_binary(chunk["grams"], np.uint32).reshape(
            -1, len(smoothing.discounts)
        )
        counts = _unpack_binary(chunk["n"], np.int64)
        sums = np.add.reduceat(
            compute_ngram_surprisals(ngrams),
            np.cumsum(counts) - counts,
            axis=1,
            dtype=np.int64,
        )
        return pa.table(
            [_unpack_binary(chunk["keys"], np.int64), counts, *sums],
            ["key", "tokens", "in_context", "alone"],
        )

    return pa.concat_tables(
        sum_by_text(packed[row_slice])
        for row_slice in [slice(0, 0), *iter_text_slices(packed["grams"])]
    )
