"""Word shingle sets sorted in a corpus-wide order, with frequent shingles last.

A shingle is an ASCII-lowercased word n-gram, stored as a 60-bit hash. A text shorter than the shingle size produces
a single shingle containing all its words, and a text with no words produces none.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rollforward.llm.rows import collect_and_cleanup
from rollforward.llm.words import (
    TokenizedTexts,
    find_run_starts,
    mix64,
    sliding_reduce,
    split_batches,
    enumerate_windows,
)

_HASH_BITS = 60
_COUNTER_BLOCKS, _BLOCK_COUNTERS = 256, 1 << 13
_NUM_COUNTERS = _COUNTER_BLOCKS * _BLOCK_COUNTERS


def compute_frequency_levels(docs: DataFrame, shingle_words: int) -> np.ndarray:
    """Assign each of two million hash buckets a level from 0 to 7, based on how far its count exceeds the median.

    The similarity join returns the same result for any fixed order. This one keeps common phrases and boilerplate out
    of the set prefixes, where they would generate candidate pairs of unrelated documents.
    """

    def count_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(_NUM_COUNTERS, np.float32)
        for batch in split_batches(batches):
            np.add.at(
                counters,
                _hash_shingles(batch["text"], shingle_words)[0] % _NUM_COUNTERS,
                np.float32(1),
            )
        if counters.any():
            blocks = [block.tobytes() for block in np.split(counters, _COUNTER_BLOCKS)]
            yield pa.record_batch(
                {"block": np.arange(_COUNTER_BLOCKS), "counters": blocks}
            )

    def merge_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            np.frombuffer(part, np.float32)
            for batch in batches
            for part in batch["counters"].to_pylist()
        )
        yield pa.record_batch(
            {"block": [key[0].as_py()], "counters": [total.tobytes()]}
        )

    schema = "block bigint, counters binary"
    blocks = (
        docs.select("text")
        .mapInArrow(count_shingles, schema)
        .groupBy("block")
        .applyInArrow(merge_counts, schema)
    )
    counts = np.zeros((_COUNTER_BLOCKS, _BLOCK_COUNTERS), np.float32)
    for block, counters in collect_and_cleanup(blocks):
        counts[block] = np.frombuffer(counters, np.float32)
    median, p90 = np.percentile(counts, [50, 90])
    scaled_counts = (counts.ravel() - median) / max(p90 - median, 2)
    return np.searchsorted(4.0 ** np.arange(7), scaled_counts).astype(np.int8)


def build_sorted_shingle_sets(
    texts: pa.Array, shingle_words: int, levels: np.ndarray
) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted integers, with the frequency level packed above the hash bits."""
    hashes, text_idx = _hash_shingles(texts, shingle_words)
    tokens = levels.take(hashes % _NUM_COUNTERS).astype(np.int64) << _HASH_BITS | hashes
    sorted_by_text = map(
        np.sort, np.split(tokens, np.searchsorted(text_idx, np.arange(1, len(texts))))
    )
    return [shingles[find_run_starts(shingles)] for shingles in sorted_by_text]


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of every shingle. Short non-empty texts are zero-padded to the shingle size."""
    words = TokenizedTexts(pc.ascii_lower(texts))
    padding = np.where(words.counts > 0, np.maximum(shingle_words - words.counts, 0), 0)
    hashes = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
    text_idx, window_starts = enumerate_windows(words.counts + padding, shingle_words)
    return (
        mix64(sliding_reduce(hashes, shingle_words)[window_starts]) >> (64 - _HASH_BITS)
    ).view(np.int64), text_idx
