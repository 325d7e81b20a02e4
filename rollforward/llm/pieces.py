"""SentencePiece encoding and decoding for BPE models with byte fallback.

The encoder ranks adjacent symbol pairs by the score of the piece each would form, and merges the best pair until no
candidates remain. Each text is first split at every position that no vocabulary piece can span. This does not change
the result, but segments repeat like words, so each distinct segment is merged only once per batch. Short segments are
merged in a vectorized pass as the rows of an array; long segments use a priority queue.

The sentencepiece library supplies the vocabulary and normalizer, and is used to validate the result for every text.
"""

from __future__ import annotations

import heapq
import re
import sys
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, arrow_udf, coalesce, col, struct
from sentencepiece import SentencePieceProcessor

from rollforward.llm.rows import unpack_docs
from rollforward.llm.words import runs, iter_text_slices, get_utf8_buffers

_SPACE_MARK = "▁"
_SHORT_SEGMENT = 48
_NOTHING = -1
_SLICE_IDS = 1 << 19


class TokenizerMismatchError(RuntimeError):
    """Raised when encoding or decoding differs from the sentencepiece library, e.g. for a non-BPE model."""


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    add_end: bool = True,
    round_trip: bool = False,
    check_every: int = 1,
) -> DataFrame:
    """Add the piece ``ids`` of each full text and, if ``round_trip`` is set, their ``decoded`` text.

    A null text is treated as empty, so it gets only the EOS id. Every row is encoded, including duplicates, without
    a shuffle. Every text is validated against the sentencepiece library, and a mismatch fails the job. For speed, set
    ``check_every`` to validate only every n-th text of a batch. The model file is read on the driver.
    """
    model_bc = _broadcast_model(docs, model_path)

    @arrow_udf("ids array<int>, decoded string")
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = PieceCodec(model_bc.value)
        for texts in (
            pc.fill_null(batch[rows], "")
            for batch in batches
            for rows in iter_text_slices(batch)
        ):
            ids = codec.encode(texts, add_end)
            decoded = codec.check(texts[::check_every], ids[::check_every], add_end)
            if not round_trip:
                decoded = pa.nulls(len(ids), pa.string())
            elif check_every != 1:
                decoded = codec.decode(ids)
            yield pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    encoded = docs.select(
        struct("*").alias("doc"), encode_batches("text").alias("result")
    )
    return unpack_docs(
        encoded,
        {
            name: col("result")[name]
            for name in (["ids", "decoded"] if round_trip else ["ids"])
        },
    )


def decode_pieces(df: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` text column.

    Null and control ids are skipped, a null array decodes to an empty string, and each invalid UTF-8 byte becomes
    U+FFFD. An id outside the vocabulary is an error.
    """
    model_bc = _broadcast_model(df, model_path)

    @arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = PieceCodec(model_bc.value)
        for ids in batches:
            yield from (
                codec.decode(ids[rows])
                for rows in runs(ids.offsets.to_numpy()[1:] // _SLICE_IDS)
            )

    return df.withColumn(
        "decoded", decode_batches(array_compact(coalesce("ids", array())))
    )


class PieceCodec:
    """Encoder and decoder for Arrow arrays, backed by lookup tables built from a SentencePiece model."""

    def __init__(self, model: bytes) -> None:
        self.library = processor = SentencePieceProcessor(model_proto=model)
        self.byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        if not all(map(processor.is_byte, self.byte_ids)):
            raise ValueError("the model has no byte fallback")
        ids = range(processor.vocab_size())
        self.is_control = np.array([processor.is_control(piece_id) for piece_id in ids])
        special_ids = {
            *self.byte_ids,
            processor.unk_id(),
            *np.flatnonzero(self.is_control),
        }
        self.ids = {
            processor.id_to_piece(i).replace(_SPACE_MARK, " "): i
            for i in ids
            if i not in special_ids
        }
        self.costs = {
            piece: -processor.get_score(piece_id)
            for piece, piece_id in self.ids.items()
        }

        # A symbol is a piece id or, for an out-of-vocabulary character, the vocabulary size plus its code point.
        self.size = len(ids)
        char_symbols = {
            char: self.ids.get(char, self.size + ord(char))
            for char in set("".join(self.ids))
        }
        self.letters = self.size + np.arange(sys.maxunicode + 1, dtype=np.int32)
        self.letters[list(map(ord, char_symbols))] = list(char_symbols.values())

        # Index every symbol pair that forms a piece. The last piece and cost are sentinels for unmergeable pairs.
        symbols = char_symbols | self.ids
        merges = {
            (symbols[piece[:split]] << 32) + symbols[piece[split:]]: piece
            for piece in self.ids
            for split in range(1, len(piece))
            if piece[:split] in symbols and piece[split:] in symbols
        }
        self.pairs = pd.Index(np.fromiter(merges, np.int64))
        self.pair_pieces = np.array(
            [*map(self.ids.get, merges.values()), _NOTHING], np.int32
        )
        self.pair_costs = np.array(
            [*map(self.costs.get, merges.values()), np.inf], np.float32
        )

        # Splitting between two bytes is safe unless they belong to one character or are adjacent in some piece.
        self.may_cut = np.ones((256, 256), bool)
        vocab_bytes = np.frombuffer(
            b"\xff".join(piece.encode() for piece in self.ids), np.uint8
        )
        self.may_cut[vocab_bytes[:-1], vocab_bytes[1:]] = self.may_cut[:, 0x80:0xC0] = (
            False
        )

        # Surface forms by id: first the mid-text forms, then the start-of-text forms without the normalizer's space.
        raw_bytes = {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(self.byte_ids)
        }
        inner_forms = {piece_id: piece.encode() for piece, piece_id in self.ids.items()}
        decoded_pieces = processor.decode(
            [[piece_id] for piece_id in ids], num_threads=1
        )
        initial_forms = [
            raw_bytes.get(piece_id, text.encode())
            for piece_id, text in enumerate(decoded_pieces)
        ]
        self.surfaces = pa.array(
            [inner_forms.get(i, initial_forms[i]) for i in ids] + initial_forms,
            pa.binary(),
        )

    def merge(self, segment: str) -> list[int]:
        """Apply BPE merges to a normalized segment and return its symbols. Ties go to the leftmost pair."""
        size, heap = len(segment), []
        # ends[pos] is the end of the symbol starting at pos, or 0 if it was merged into its predecessor.
        ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))

        def push_candidate(start: int, middle: int) -> None:
            if (
                start >= 0
                and middle < size
                and (cost := self.costs.get(segment[start : ends[middle]])) is not None
            ):
                heapq.heappush(heap, (cost, start, middle, ends[middle]))

        for pos in range(1, size):
            push_candidate(pos - 1, pos)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if ends[start] == middle and ends[middle] == end:
                ends[start], ends[middle], prev_starts[end] = end, 0, start
                push_candidate(prev_starts[start], start)
                push_candidate(start, end)

        merged = (segment[start:end] for start, end in enumerate(ends) if end)
        return [
            self.ids[symbol] if symbol in self.ids else self.size + ord(symbol)
            for symbol in merged
        ]

    def merge_all(self, segments: pa.Array) -> pa.ListArray:
        """Return the piece ids of each normalized segment."""
        bounds = np.append(0, np.cumsum(pc.utf8_length(segments).to_numpy()))
        starts, sizes = bounds[:-1], np.diff(bounds)
        joined = get_utf8_buffers(segments)[1].tobytes().decode()
        symbols = self._merge_short(
            self.letters[np.frombuffer(joined.encode("utf-32-le"), "<u4")],
            starts,
            sizes,
        )
        for segment_idx in np.flatnonzero(sizes > _SHORT_SEGMENT):
            merged = self.merge(joined[bounds[segment_idx] : bounds[segment_idx + 1]])
            symbols[starts[segment_idx] : starts[segment_idx] + len(merged)] = merged

        # Byte fallback: encode out-of-vocabulary characters as their UTF-8 bytes.
        counts = (symbols != _NOTHING).astype(np.int32)
        is_unknown = symbols >= self.size
        code_points = (symbols[is_unknown] - self.size).astype("<u4")
        counts[is_unknown] = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], code_points, "right"
        )
        fallback_bytes = np.frombuffer(
            code_points.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids = np.repeat(symbols, counts)
        ids[ids >= self.size] = np.take(self.byte_ids, fallback_bytes)
        return pa.ListArray.from_arrays(np.append(0, np.cumsum(counts))[bounds], ids)

    def _merge_short(
        self, char_symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Apply vectorized BPE merges to the short segments, placing each result at its segment's start offset.

        Each row holds a segment's symbols padded with ``_NOTHING``; ``candidates`` holds the pair starting at each
        position. Each iteration adds the segments of the current width, then merges every row's best pair. Ties go
        to the leftmost pair.
        """
        symbols = np.full(len(char_symbols), _NOTHING, np.int32)
        offsets = starts[:0]
        max_width = min(sizes.max(initial=0), _SHORT_SEGMENT)
        rows = candidates = np.empty((0, max_width + 1), np.int32)
        for width in range(max_width, 0, -1):
            new_offsets = starts[sizes == width]
            new_rows = np.full((len(new_offsets), width + 2), _NOTHING, np.int32)
            new_rows[:, :width] = char_symbols[new_offsets[:, None] + np.arange(width)]
            offsets = np.append(offsets, new_offsets)
            rows = np.vstack([rows, new_rows[:, :-1]])
            candidates = np.vstack(
                [candidates, self._pair_of(new_rows[:, :-1], new_rows[:, 1:])]
            )

            best_pos = self.pair_costs.take(candidates).argmin(axis=1)
            pieces = self.pair_pieces[candidates[np.arange(len(rows)), best_pos]]
            done = pieces == _NOTHING
            symbols[offsets[done, None] + np.arange(width)] = rows[done, :width]

            keep_mask = np.ones(rows.shape, bool)
            keep_mask[np.arange(len(rows)), best_pos + 1] = keep_mask[done] = False
            rows = rows[keep_mask].reshape(-1, width)
            candidates = candidates[keep_mask].reshape(-1, width)
            offsets = offsets[~done]
            best_pos = best_pos[~done]
            pieces = pieces[~done]
            row_idx = np.arange(len(rows))
            rows[row_idx, best_pos] = pieces
            candidates[row_idx, best_pos - 1] = self._pair_of(
                rows[row_idx, best_pos - 1], pieces
            )
            candidates[row_idx, best_pos] = self._pair_of(
                pieces, rows[row_idx, best_pos + 1]
            )
        return symbols

    def _pair_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each symbol pair's index in the merge table, or -1 if it forms no piece."""
        keys = (left.astype(np.int64) << 32) + right
        return self.pairs.get_indexer(keys.ravel()).astype(np.int32).reshape(keys.shape)

    def encode(self, texts: pa.Array, add_end: bool) -> pa.ListArray:
        normalized = [
            self.library.normalize(text).replace(_SPACE_MARK, " ")
            for text in texts.to_pylist()
        ]
        bounds, data = get_utf8_buffers(pa.array(normalized, pa.large_string()))
        is_split = np.ones(len(data) + 1, bool)
        is_split[1:-1] = self.may_cut.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        is_split[bounds] = True
        splits = np.flatnonzero(is_split)
        segments = pa.LargeStringArray.from_buffers(
            len(splits) - 1, pa.py_buffer(splits), pa.py_buffer(data)
        )

        dict_encoded = segments.dictionary_encode()
        by_segment = self.merge_all(dict_encoded.dictionary).take(dict_encoded.indices)
        offsets = by_segment.offsets.to_numpy()[np.searchsorted(splits, bounds)]
        ids = by_segment.values.to_numpy()
        if add_end:
            ids = np.insert(ids, offsets[1:], self.library.eos_id())
            offsets += np.arange(len(offsets), dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, ids)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids, offsets = ids.flatten().to_numpy(), ids.offsets.to_numpy()
        control_positions = np.flatnonzero(self.is_control[flat_ids])
        offsets = offsets - offsets[0]
        flat_ids, offsets = np.delete(
            flat_ids, control_positions
        ), offsets - np.searchsorted(control_positions, offsets)
        # A control id terminates a byte sequence, so a UTF-8 continuation byte right after it is invalid.
        after_control = np.setdiff1d(
            control_positions - np.arange(len(control_positions)), len(flat_ids)
        )
        flat_ids[
            after_control[np.isin(flat_ids[after_control], self.byte_ids[0x80:0xC0])]
        ] = self.byte_ids[0xFF]
        flat_ids[offsets[:-1][np.diff(offsets) > 0]] += len(self.is_control)
        bounds, data = get_utf8_buffers(self.surfaces.take(flat_ids))
        byte_strings = (
            chunk.tobytes() for chunk in np.split(data, bounds[offsets[1:]])[:-1]
        )
        return pa.array(map(_decode_utf8_lossy, byte_strings), pa.string())

    def check(self, texts: pa.Array, ids: pa.ListArray, add_end: bool) -> pa.Array:
        """Return the decoded ``ids``, raising if the library encodes ``texts`` or decodes ``ids`` differently."""
        expected = self.library.encode(
            texts.to_pylist(), add_eos=add_end, num_threads=1, return_type="numpy"
        )
        if not ids.equals(pa.array(expected, ids.type)):
            raise TokenizerMismatchError("the sentencepiece library gives other ids")
        decoded = self.decode(ids)
        if decoded.to_pylist() != [
            self.library.decode(piece_ids) if len(piece_ids) else ""
            for piece_ids in expected
        ]:
            raise TokenizerMismatchError(
                "the sentencepiece library decodes to another text"
            )
        return decoded


def _decode_utf8_lossy(spelled: bytes) -> str:
    try:
        return spelled.decode()
    except UnicodeDecodeError:
        return re.sub("[\udc80-\udcff]", "�", spelled.decode(errors="surrogateescape"))


def _broadcast_model(df: DataFrame, model_path: str) -> Broadcast[bytes]:
    return df.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())
