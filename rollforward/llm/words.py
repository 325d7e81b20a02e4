"""Vectorized word tokenization and 64-bit word and n-gram hashing for batches of texts, using NumPy.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


class TokenizedTexts:
    """A batch of texts split into words, indexed consecutively across the batch. Null texts have no words.

    Attributes:
        data: UTF-8 bytes of the texts, with a space appended to each text.
        bounds: Start offset of each text in ``data``, followed by the end offset of the last text.
        starts, ends: Start and end offsets of each word in ``data``.
        offsets: Index of each text's first word, followed by the total word count.
        counts: Number of words in each text.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.bounds, self.data = get_utf8_buffers(wrap_texts(texts, "", " "))
        is_word_byte = (self.data != 32) & (self.data - np.uint8(9) > 4)
        word_bounds = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        self.starts = word_bounds[0::2].copy()
        self.ends = word_bounds[1::2]
        self.offsets = np.searchsorted(self.starts, self.bounds)
        self.counts = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        first_chunks = (
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        hashes = combine(first_chunks * _GOLDEN_RATIO_64, lengths.view(np.uint64))

        long_ids = np.flatnonzero(lengths > 8)
        num_extra = (lengths[long_ids] - 1) // 8
        word_ids = np.repeat(long_ids, num_extra)
        offsets = 8 * ragged_range(np.ones_like(num_extra), num_extra)
        chunks = (
            uint64_view[self.starts[word_ids] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_ids] - offsets, 8)]
        )
        np.add.at(hashes, word_ids, mix64(mix64(chunks) + offsets.view(np.uint64)))
        return mix64(hashes)


def iter_text_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield slices of whole texts, about ``target_bytes`` each, to limit memory regardless of Spark's batch size."""
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy()
    return runs(np.cumsum(lengths, dtype=np.int64) // target_bytes)


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``target_bytes`` in its ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"], target_bytes)
    )


def wrap_texts(texts: pa.Array, prefix: str, suffix: str) -> pa.Array:
    """Add a prefix and suffix to each text, treating null as an empty string."""
    left, right, separator = (
        pa.scalar(value, texts.type) for value in (prefix, suffix, "")
    )
    return pc.binary_join_element_wise(
        left, texts, right, separator, null_handling="replace"
    )


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based text offsets and the UTF-8 byte buffer they index."""
    _, offsets, data = (texts := texts.cast(pa.large_binary())).buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return bounds - bounds[0], np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    return (first ^ (first >> 32)) * _GOLDEN_RATIO_64 + second


def sliding_reduce(values: np.ndarray, width: int, merge_fn=combine) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeated doubling. The final two halves may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = merge_fn(values[:-step], values[step:])
        current_width = current_width + step
    return values


def enumerate_windows(
    word_counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and first word index of each ``width``-word window that fits within a single text."""
    window_counts = np.maximum(word_counts - width + 1, 0)
    return repeat_group_ids(window_counts), ragged_range(
        np.cumsum(word_counts) - word_counts, window_counts
    )


def repeat_group_ids(counts: np.ndarray) -> np.ndarray:
    """Return the group index of each item, given consecutive groups of sizes ``counts``."""
    return np.repeat(np.arange(len(counts)), counts)


def ragged_range(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(starts[i], starts[i] + counts[i])`` for all ``i``."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(
        counts.sum()
    )


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def runs(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of equal values."""
    return (
        slice(*bounds)
        for bounds in pairwise([*find_run_starts(values).tolist(), len(values)])
    )


def find(sorted_keys: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``queries`` found in ``sorted_keys``, and the index of each match in ``sorted_keys``."""
    indices = np.searchsorted(sorted_keys, queries)
    found = (
        sorted_keys.take(indices, mode="clip") == queries
        if len(sorted_keys)
        else np.zeros(len(queries), bool)
    )
    return found, indices[found]
