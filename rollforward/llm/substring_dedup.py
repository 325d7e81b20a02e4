"""Substring deduplication: remove long passages found in an earlier document, using a compacted De Bruijn graph.

Each sliding window of ``window`` words is an edge from its prefix to its suffix of ``window - 1`` words. Edges shared
by multiple documents are compacted into nonbranching paths using joins, and each path records its first occurrence.
Later documents' walks along those paths become candidate spans, which are verified against that first occurrence.

Most windows occur only once, so the input is prefiltered by minimizer: the smallest hash among a window's half-length
n-grams. The graph is built only from passages whose minimizers also occur in another document. Identical windows
have the same minimizer, so the filter has no false negatives.

Word offsets are zero-based, and a null text has no words. Rows with a null id cannot be ordered, so they are neither
deduplicated nor used as a source. Rows that share an id are each compared against documents with smaller ids.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count_if,
    floor,
    inline,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    sha2,
    split,
    struct,
    unhex,
)

from rollforward.llm.rows import (
    ROW_KEY,
    join_doc_results,
    select_keyed_text,
    stored,
    unpack_docs,
)
from rollforward.llm.words import (
    TokenizedTexts,
    find_run_starts,
    mix64,
    sliding_reduce,
    split_batches,
    iter_text_slices,
    enumerate_windows,
)
from rollforward.operators.joins import skew_join

WINDOW = 50

_EDGE = ["tail", "head"]
# Maximum start offsets per group when computing digests, regardless of how many documents reference them.
_STARTS_PER_GROUP = 256


def find_repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Return verified spans of at least ``window`` words that also occur in a document with a smaller id.

    Each row has the row key, the ``start`` and ``n_words`` of the span, and the ``source_id`` and ``source_start``
    of its first occurrence. Together the spans cover exactly the repeated windows; they may overlap.
    """
    if window < 2:
        raise ValueError("a window must have at least two words")
    passages = stored(
        _find_candidate_passages(
            select_keyed_text(docs).filter(col("doc_id").isNotNull()), window
        )
    )
    schema = "tail bigint, head bigint, doc_id bigint, stretch bigint, at int, before int, after int"
    occurrences = passages.select("doc_id", "stretch", "text").mapInArrow(
        partial(_extract_kmers, window=window), schema
    )
    paths = stored(_compact_paths(stored(_find_repeated_edges(occurrences))))
    spans = stored(
        _walks(occurrences, paths).withColumn("n_words", col("n_edges") + window - 1)
    )
    return _verify_spans(spans, passages)


def remove_repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove repeated spans from each row's ``text``, adding ``n_words`` (the original count) and ``n_removed``.

    Duplicates are detected on the original input, not on the text left after removal. Each word is removed along with
    its trailing whitespace, and everything else is preserved. A null text becomes an empty string.
    """
    span = struct("start", (col("start") + col("n_words")).alias("stop"))
    doc_spans = stored(
        find_repeated_spans(docs, window)
        .groupBy(*ROW_KEY)
        .agg(collect_set(span).alias("spans"))
    )
    remove_spans_udf = arrow_udf(
        _remove_spans, "text string, n_words bigint, n_removed bigint"
    )
    cleaned = join_doc_results(docs, doc_spans).withColumn(
        "result", remove_spans_udf("doc.text", "spans")
    )
    return unpack_docs(
        cleaned,
        {name: col("result")[name] for name in ("text", "n_words", "n_removed")},
    )


def _find_candidate_passages(docs: DataFrame, window: int) -> DataFrame:
    """Return ``text`` and ``first_word`` for each maximal run of windows whose minimizers occur in other documents."""
    schema = "minimizer bigint, doc_id bigint, start int, stop int"
    runs = stored(
        docs.select("doc_id", "text").mapInArrow(
            partial(_find_minimizer_runs, window=window), schema
        )
    )
    minimizers = runs.groupBy("minimizer").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("shared")
    )
    shared_runs = skew_join(
        runs, minimizers.filter("shared"), ["minimizer"], "left_semi"
    )
    doc_runs = stored(
        shared_runs.groupBy("doc_id").agg(
            collect_set(struct("start", "stop")).alias("runs")
        )
    )

    schema = "doc_id bigint, text_hash bigint, first_word int, text string"
    passages = docs.join(doc_runs, "doc_id").mapInArrow(
        partial(_extract_passages, window=window), schema
    )
    return passages.withColumn("stretch", monotonically_increasing_id())


def _find_repeated_edges(occurrences: DataFrame) -> DataFrame:
    """Return edges shared across documents, with their ``source`` and whether walks merge before or fork after them."""
    edges = occurrences.groupBy(*_EDGE).agg(
        F.min(struct("doc_id", "stretch", "at")).alias("source"),
        F.max("doc_id").alias("last_id"),
        (F.min("before") != F.max("before")).alias("merges"),
        (F.min("after") != F.max("after")).alias("forks"),
    )
    return edges.filter(col("source.doc_id") < col("last_id")).drop("last_id")


def _compact_paths(edges: DataFrame) -> DataFrame:
    """Compact edges into nonbranching paths, returning each path's first edge, ``source`` and ``n_edges``.

    Adjacent edges are joined on their shared node. A path continues through nodes where no walk enters or leaves, so
    any walk that takes its first edge traverses the whole path. A path's edges are consecutive in the source passage,
    so each path ends at the next junction in that passage and no iteration is needed.
    """
    passage_id = col("source.stretch")
    offset = col("source.at")
    incoming = edges.select(passage_id, (offset + 1).alias("node"), "forks")
    outgoing = edges.select(
        passage_id, offset.alias("node"), "merges", *_EDGE, "source"
    )
    is_internal = coalesce(~col("forks") & ~col("merges"), lit(False))
    junctions = incoming.join(outgoing, ["stretch", "node"], "full").filter(
        ~is_internal
    )
    length = lead("node").over(Window.partitionBy("stretch").orderBy("node")) - col(
        "node"
    )
    return junctions.select(*_EDGE, "source", length.alias("n_edges")).filter(
        col("source").isNotNull()
    )


def _walks(occurrences: DataFrame, paths: DataFrame) -> DataFrame:
    """Merge path matches that are contiguous in both a later document and their source into maximal walks."""
    matches = skew_join(occurrences.drop("before", "after"), paths, _EDGE).filter(
        "doc_id > source.doc_id"
    )
    window_spec = Window.partitionBy("stretch").orderBy("at")
    start_pos = array("at", "source.stretch", "source.at")
    end_pos = array(
        col("at") + col("n_edges"),
        col("source.stretch"),
        col("source.at") + col("n_edges"),
    )
    return (
        matches.withColumn(
            "jumps", ~start_pos.eqNullSafe(lag(end_pos).over(window_spec))
        )
        .withColumn("walk", count_if("jumps").over(window_spec))
        .groupBy("stretch", "walk", col("source.stretch").alias("source_stretch"))
        .agg(
            F.min("at").alias("at"),
            F.min("source.at").alias("source_at"),
            F.sum("n_edges").alias("n_edges"),
        )
    )


def _verify_spans(spans: DataFrame, passages: DataFrame) -> DataFrame:
    """Return the spans whose SHA-256 digest matches their source's, with document-relative word offsets."""
    span_key = ["stretch", "at", "n_words"]
    source_key = ["source_stretch", "source_at", "n_words"]
    ranges = spans.select(*span_key).union(spans.select(*source_key))
    groups = ranges.groupBy("stretch", floor(col("at") / _STARTS_PER_GROUP))
    ranges_to_hash = groups.agg(
        collect_set(struct("at", "n_words")).alias("places")
    ).join(passages, "stretch")
    span_text = array_join(
        F.slice("words", col("at") + 1, col("n_words").cast("int")), " "
    )
    start = (col("first_word") + col("at")).cast("bigint")
    digests = stored(
        ranges_to_hash.select(
            "stretch",
            *ROW_KEY,
            "first_word",
            split("text", " ").alias("words"),
            "places",
        )
        .select("*", inline("places"))
        .select(
            *span_key,
            *ROW_KEY,
            start.alias("start"),
            unhex(sha2(span_text, 256)).alias("digest"),
        )
    )
    sources = digests.select(*span_key, "digest", "doc_id", "start").toDF(
        *source_key, "digest", "source_id", "source_start"
    )
    verified = skew_join(
        spans.join(digests, span_key), sources, [*source_key, "digest"]
    )
    return verified.select(*ROW_KEY, "start", "n_words", "source_id", "source_start")


def _find_minimizer_runs(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the ``[start, stop)`` range of each run of consecutive windows in a document that share a minimizer."""
    ngram_size = window // 2
    for batch in split_batches(batches):
        words = TokenizedTexts(batch["text"])
        text_idx, window_starts = enumerate_windows(words.counts, window)
        minimizers = sliding_reduce(
            mix64(sliding_reduce(words.hashes(), ngram_size)),
            window - ngram_size + 1,
            np.minimum,
        )[window_starts]
        run_starts = np.union1d(find_run_starts(minimizers), find_run_starts(text_idx))
        start = window_starts[run_starts] - words.offsets[text_idx[run_starts]]
        yield pa.record_batch(
            {
                "minimizer": minimizers[run_starts].view(np.int64),
                "doc_id": batch["doc_id"].take(text_idx[run_starts]),
                "start": start.astype(np.int32),
                "stop": (start + np.diff(run_starts, append=len(text_idx))).astype(
                    np.int32
                ),
            }
        )


def _extract_passages(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        row_indices, start_offsets, passages = [], [], []
        for row_idx, (text, runs) in enumerate(
            zip(batch["text"].cast(pa.large_binary()).to_pylist(), batch["runs"])
        ):
            words = (text or b"").split()
            for start, stop in _merge_ranges(runs):
                row_indices.append(row_idx)
                start_offsets.append(start)
                passages.append(b" ".join(words[start : stop + window - 1]))
        keys = batch.select(ROW_KEY).take(row_indices)
        columns = [
            *keys.columns,
            pa.array(start_offsets, pa.int32()),
            pa.array(passages, pa.string()),
        ]
        yield pa.record_batch(columns, [*ROW_KEY, "first_word", "text"])


def _extract_kmers(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield each window as an edge, with its offset and the hashes of its adjacent words (0 at passage boundaries)."""
    for batch in split_batches(batches):
        words = TokenizedTexts(batch["text"])
        hashes, (text_idx, window_starts) = words.hashes(), enumerate_windows(
            words.counts, window
        )
        nodes = sliding_reduce(hashes, window - 1).view(np.int64)
        fingerprints = hashes.astype(np.int32) | 1
        offsets = window_starts - words.offsets[text_idx]
        yield pa.record_batch(
            {
                "tail": nodes[window_starts],
                "head": nodes[window_starts + 1],
                "doc_id": batch["doc_id"].take(text_idx),
                "stretch": batch["stretch"].take(text_idx),
                "at": offsets.astype(np.int32),
                "before": fingerprints[window_starts - 1] * (offsets > 0),
                "after": fingerprints.take(window_starts + window, mode="clip")
                * (offsets + window < words.counts[text_idx]),
            }
        )


def _remove_spans(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for texts, spans in (
        (texts[rows], spans[rows])
        for texts, spans in batches
        for rows in iter_text_slices(texts)
    ):
        words, cleaned_texts, removed_counts = TokenizedTexts(texts), [], []
        for row_idx, row_spans in enumerate(spans):
            merged_spans = (
                _merge_ranges(row_spans)
                if row_spans.is_valid
                else np.empty((0, 2), np.int64)
            )
            text_start = words.bounds[row_idx]
            text_end = words.bounds[row_idx + 1] - 1
            word_starts = np.append(
                words.starts[words.offsets[row_idx] : words.offsets[row_idx + 1]],
                text_end,
            )
            bounds = [text_start, *word_starts[merged_spans.ravel()], text_end]
            cleaned_texts.append(
                b"".join(
                    words.data[start:stop]
                    for start, stop in zip(bounds[0::2], bounds[1::2])
                )
            )
            removed_counts.append(int(np.diff(merged_spans).sum()))
        columns = [
            pa.array(cleaned_texts, pa.string()),
            words.counts,
            pa.array(removed_counts, pa.int64()),
        ]
        yield pa.StructArray.from_arrays(columns, ["text", "n_words", "n_removed"])


def _merge_ranges(ranges: pa.ListScalar) -> np.ndarray:
    """Merge overlapping or adjacent half-open ranges into sorted, disjoint ``(start, stop)`` rows."""
    starts, stops = (
        np.sort(endpoints.to_numpy()) for endpoints in ranges.values.flatten()
    )
    gaps = starts[1:] > stops[:-1]
    return np.stack(
        [starts[np.append(True, gaps)], stops[np.append(gaps, True)]], axis=1
    )
