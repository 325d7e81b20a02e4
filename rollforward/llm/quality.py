"""Quality filtering using per-document count heuristics and per-language perplexity bands.

Under a model of the corpus, text with far higher perplexity than is typical for its language is treated as garbled,
and text with far lower perplexity as boilerplate. The bands are not percentiles, so a clean corpus loses no documents.

Good text also has low perplexity if it is duplicated in the corpus. Duplicates barely affect the model's lowest
order, which counts the distinct contexts of each word, so text is rejected as too predictable only if its unigram
perplexity is also too low.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exp,
    log,
    posexplode,
    sqrt,
    struct,
    when,
    xxhash64,
)

from rollforward.llm.kneser_ney import (
    KneserNeyModel,
    compute_perplexities,
    train_kneser_ney,
)
from rollforward.llm.rows import ROW_KEY, join_doc_results, select_keyed_text, stored
from rollforward.llm.words import (
    TokenizedTexts,
    combine,
    find,
    repeat_group_ids,
    sliding_reduce,
    split_batches,
    enumerate_windows,
)
from rollforward.operators.joins import broadcast_if_small

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# A text counts as memorized if its in-context surprisal is below this fraction of its unigram surprisal.
_MEMORIZATION_THRESHOLD = 0.6


@dataclass(frozen=True)
class PerplexityBands:
    """Allowed deviation of a document's perplexity from the median for its language.

    For a very long text, the band runs from ``median / below`` to ``median * above``. Perplexity is noisier for
    shorter texts, so the band for ``n`` words is widened by a factor of ``exp(noise / sqrt(n))`` on each side.
    """

    below: float = 4.0
    above: float = 3.0
    noise: float = 15.0


def evaluate_quality(
    docs: DataFrame,
    model: KneserNeyModel | None = None,
    bands: PerplexityBands = PerplexityBands(),
) -> DataFrame:
    """Return the row key, quality metrics and filter result for each row of ``docs`` (``doc_id``, ``text``, ``lang``).

    - ``n_words`` and ``word_chars``: the number of words and of code points in those words.
    - ``n_symbols``: characters that are in ``SYMBOLS``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by an 8-gram that occurs more than once in the text.
    - ``base_failed``: fewer than 20 words, or more than 30% of words in repeated 8-grams.
    - ``perplexity`` and ``word_perplexity``: scores under ``model``, which by default is trained on all of ``docs``.
    - ``lower``, ``upper`` and ``word_lower``: per-language bounds, computed from documents that pass the base rules.
    - ``kept``: passes the base rules, is not above ``upper``, and is not below both lower bounds.

    A null text has no words and fails. Rows with a null language form their own group. Rows with a null or duplicate
    id are counted and evaluated like any other.
    """
    texts = select_keyed_text(docs, struct("lang").alias("language")).withColumn(
        "key", xxhash64(*ROW_KEY)
    )
    schema = texts.drop("text").schema.toDDL() + "".join(
        f", {name} bigint" for name in COUNT_COLUMNS
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    base_failed = (col("n_words") < MIN_WORDS) | is_repetitive
    scores = stored(compute_perplexities(texts, model or train_kneser_ney(docs)))
    metrics = stored(
        texts.mapInArrow(_add_quality_counts, schema)
        .withColumn("base_failed", base_failed)
        .join(scores, "key")
    )

    medians = broadcast_if_small(
        stored(_compute_median_perplexities(metrics.filter(~col("base_failed"))))
    )
    noise_factor = exp(bands.noise / sqrt(col("n_words") + 1))
    thresholds = {
        "lower": col("median") / bands.below / noise_factor,
        "upper": col("median") * bands.above * noise_factor,
        "word_lower": col("word_median") / bands.below / noise_factor,
    }
    is_low_perplexity = (col("perplexity") < col("lower")) & (
        col("word_perplexity") < col("word_lower")
    )
    is_rejected = (
        col("base_failed") | (col("perplexity") > col("upper")) | is_low_perplexity
    )
    evaluated = (
        metrics.join(medians, "language", "left")
        .withColumns(thresholds)
        .withColumn("kept", ~is_rejected)
    )
    return evaluated.select(
        *ROW_KEY,
        *COUNT_COLUMNS,
        "base_failed",
        "perplexity",
        "word_perplexity",
        *thresholds,
        "kept",
    )


def drop_low_quality(
    docs: DataFrame,
    model: KneserNeyModel | None = None,
    bands: PerplexityBands = PerplexityBands(),
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, unchanged."""
    rejected = stored(
        evaluate_quality(docs, model, bands)
        .filter(~col("kept"))
        .select(*ROW_KEY, "kept")
        .distinct()
    )
    return join_doc_results(docs, rejected).filter(col("kept").isNull()).select("doc.*")


def _compute_median_perplexities(metrics: DataFrame) -> DataFrame:
    """Estimate each language's ``median`` and ``word_median`` from histograms with 1% bins.

    Memorized texts are excluded from ``median`` so that heavy duplication does not bias it downward.
    """
    log_ppl = log("perplexity")
    log_word_ppl = log("word_perplexity")
    measures = posexplode(
        array(
            when(log_ppl >= _MEMORIZATION_THRESHOLD * log_word_ppl, log_ppl),
            log_word_ppl,
        )
    )
    log_scores = metrics.select("language", measures.alias("measure", "level")).dropna(
        subset="level"
    )
    histogram = log_scores.groupBy(
        "language", "measure", F.round("level", 2).alias("level")
    ).count()
    window = Window.partitionBy("language", "measure")
    in_upper_half = 2 * F.sum("count").over(window.orderBy("level")) >= F.sum(
        "count"
    ).over(window)
    median, word_median = (
        exp(F.min(when(col("measure") == measure, col("level")))) for measure in (0, 1)
    )
    by_language = (
        histogram.withColumn("in_upper_half", in_upper_half)
        .filter("in_upper_half")
        .groupBy("language")
    )
    return by_language.agg(
        coalesce(median, word_median).alias("median"), word_median.alias("word_median")
    )


def _add_quality_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    for batch in split_batches(batches):
        words = TokenizedTexts(batch["text"])
        word_bytes = np.bincount(
            repeat_group_ids(words.counts), words.ends - words.starts, len(batch)
        ).astype(np.int64)
        counts = [
            words.counts,
            word_bytes - _count_per_text(words.data >> 6 == 0b10, words.bounds),
            _count_per_text(is_symbol.take(words.data), words.bounds),
            np.array(
                [
                    _count_duplicate_lines(text or b"")
                    for text in batch["text"].cast(pa.large_binary()).to_pylist()
                ]
            ),
            _count_per_text(_repeated_window_mask(words), words.offsets),
        ]
        keys = batch.drop_columns("text")
        yield pa.record_batch(
            [*keys.columns, *counts], [*keys.schema.names, *COUNT_COLUMNS]
        )


def _count_per_text(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), bounds))


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _repeated_window_mask(words: TokenizedTexts) -> np.ndarray:
    text_idx, window_starts = enumerate_windows(words.counts, REPEAT_WINDOW)
    keys = combine(
        sliding_reduce(words.hashes(), REPEAT_WINDOW)[window_starts],
        text_idx.view(np.uint64),
    )
    sorted_keys = np.sort(keys)
    repeated_starts = window_starts[
        find(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]], keys)[0]
    ]
    mask = np.zeros(len(words.starts), bool)
    for offset in range(REPEAT_WINDOW):
        mask[repeated_starts + offset] = True
    return mask
