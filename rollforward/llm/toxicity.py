"""Toxicity scoring with a linear classifier on character n-grams, scaled by naive Bayes log-count ratios.

This follows Wang and Manning, "Baselines and Bigrams" (2012). N-grams are extracted from each space-padded word.
Features are ``log2(1 + occurrences)`` with no length normalization, so an insult counts equally in long and short
texts, and an n-gram repeated across insults outweighs a chance match in a harmless word. Scaling by the log-count
ratio lets discriminative n-grams reach large weights at a low regularization cost, while the rest stay near zero.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, log, sqrt
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from rollforward.llm.rows import MAX_LABELLED, sample_labels, get_labelled_texts, stored
from rollforward.llm.words import (
    repeat_group_ids,
    find_run_starts,
    split_batches,
    wrap_texts,
    iter_text_slices,
    get_utf8_buffers,
)
from rollforward.operators.models import MAX_ITERATIONS, warn_if_cut_short

NGRAM_SIZES = (3, 4, 5, 6)
BUCKET_BITS = 22

_NUM_BUCKETS = 1 << BUCKET_BITS
_SLICE_BYTES = 1 << 17
_GOLDEN_RATIO_32 = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over the selected n-gram ``buckets``, with ``weights`` premultiplied by their log-count ratios."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = MAX_LABELLED,
    max_features: int = 2_000,
    l2_penalty: float = 1.0,
) -> ToxicityModel:
    """Fit the classifier on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Training uses up to ``max_labelled`` documents and the ``max_features`` n-grams with the most significant ratios.
    ``l2_penalty`` weights half the sum of squared coefficients against the summed log loss. Other label values are
    ignored. If either class has no examples, the model predicts the smoothed fraction of toxic labels for every
    text, or 1/3 if there are no labels.
    """
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).where(
        col("toxic").isin(0, 1)
    )
    examples = get_labelled_texts(
        docs, sample_labels(valid_labels, "toxic", max_labelled)
    )
    class_counts = {0: 0, 1: 0} | dict(examples.groupBy("label").count().collect())
    buckets, ratios = _select_top_ngrams(examples, max_features)
    if not (class_counts[0] and class_counts[1] and len(buckets)):
        return ToxicityModel(
            buckets[:0],
            ratios[:0],
            float(np.log((class_counts[1] + 1) / (class_counts[0] + 2))),
        )

    vectorize = partial(
        _build_scaled_vectors,
        buckets=buckets,
        ratios=ratios,
        vector=to_arrow_type(VectorUDT()),
    )
    features = stored(
        examples.mapInArrow(
            vectorize, StructType().add("label", "integer").add("features", VectorUDT())
        )
    )
    # Standardization would undo the log-count ratio scaling.
    estimator = LogisticRegression(
        regParam=l2_penalty / sum(class_counts.values()),
        standardization=False,
        tol=1e-4,
    )
    lr_model = estimator.setMaxIter(MAX_ITERATIONS).fit(features)
    warn_if_cut_short("the toxicity classifier", lr_model.summary.totalIterations)
    return ToxicityModel(
        buckets, lr_model.coefficients.toArray() * ratios, lr_model.intercept
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column with the document-level toxicity probability, without a shuffle.

    Only ``text`` is read. A null or empty text has no features and is scored from the intercept alone.
    """

    @arrow_udf("double")
    def predict_proba(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bucket_mask = _build_bucket_mask(model.buckets)
        for texts in (
            batch[rows]
            for batch in batches
            for rows in iter_text_slices(batch, _SLICE_BYTES)
        ):
            text_idx, bucket, value = _extract_features(texts, bucket_mask)
            weights = model.weights[np.searchsorted(model.buckets, bucket)]
            margins = model.intercept + np.bincount(
                text_idx, weights * value, len(texts)
            )
            yield pa.array((1 + np.tanh(margins / 2)) / 2)

    return docs.withColumn("score", predict_proba("text"))


def _select_top_ngrams(
    examples: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets with the highest absolute z-scores and their log-count ratios, sorted by bucket."""
    partial_counts = examples.mapInArrow(
        _count_ngrams, "bucket int, clean int, toxic int"
    )
    counts = stored(
        partial_counts.groupBy("bucket").agg(
            F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
        )
    )
    total_clean, total_toxic = (
        total or 1 for total in counts.agg(F.sum("clean"), F.sum("toxic")).first()
    )

    # Smooth in proportion to class size so that rare n-grams are not biased toward the minority class.
    toxic_prior = total_toxic / (total_clean + total_toxic)
    toxic = col("toxic") + 2 * toxic_prior
    clean = col("clean") + 2 * (1 - toxic_prior)
    ratio = log((toxic / total_toxic) / (clean / total_clean))
    z_score = F.abs(toxic - toxic_prior * (toxic + clean)) / sqrt(toxic + clean)
    top_ngrams = (
        counts.orderBy(z_score.desc(), "bucket")
        .limit(max_features)
        .select("bucket", ratio.alias("ratio"))
    )
    table = top_ngrams.toArrow().sort_by("bucket")
    return table["bucket"].to_numpy(), table["ratio"].to_numpy()


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each bucket's document frequency in the clean and toxic texts of one partition."""
    counts = np.zeros(2 * _NUM_BUCKETS, np.int32)
    for batch in split_batches(batches, _SLICE_BYTES):
        text_idx, bucket, _ = _extract_features(batch["text"])
        np.add.at(counts, 2 * bucket + batch["label"].to_numpy()[text_idx], np.int32(1))
    clean, toxic = counts[0::2], counts[1::2]
    seen = np.flatnonzero(clean | toxic).astype(np.int32)
    yield pa.record_batch({"bucket": seen, "clean": clean[seen], "toxic": toxic[seen]})


def _build_scaled_vectors(
    batches: Iterable[pa.RecordBatch],
    buckets: np.ndarray,
    ratios: np.ndarray,
    vector: pa.StructType,
) -> Iterator[pa.RecordBatch]:
    """Convert each example to a sparse vector of the selected features, scaled by their log-count ratios."""
    bucket_mask = _build_bucket_mask(buckets)
    for batch in split_batches(batches, _SLICE_BYTES):
        text_idx, bucket, value = _extract_features(batch["text"], bucket_mask)
        feature_idx = np.searchsorted(buckets, bucket)
        splits = np.searchsorted(text_idx, np.arange(1, len(batch)))
        per_text = zip(
            np.split(feature_idx, splits), np.split(ratios[feature_idx] * value, splits)
        )
        rows = [
            {"type": 0, "size": len(buckets), "indices": idx.tolist(), "values": vals}
            for idx, vals in per_text
        ]
        yield pa.record_batch(
            {"label": batch["label"], "features": pa.array(rows, vector)}
        )


def _extract_features(
    texts: pa.Array, bucket_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, bucket and value of each nonzero feature, sorted by text and bucket. Case is ignored."""
    padded = wrap_texts(pc.utf8_lower(texts), " ", " ")
    code_points = np.frombuffer(
        get_utf8_buffers(padded)[1].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    code_points = np.maximum(code_points, ord(" "))
    text_idx = repeat_group_ids(pc.utf8_length(padded).to_numpy())
    # Texts are space-padded, so an n-gram with no interior space never crosses a word or text boundary.
    hashes = code_points * _GOLDEN_RATIO_32
    in_word = np.ones(len(code_points), bool)
    pairs = []
    for size in range(2, max(NGRAM_SIZES) + 1):
        last_chars = code_points[size - 1 :]
        hashes = ((hashes ^ (hashes >> 15))[:-1] + last_chars) * _GOLDEN_RATIO_32
        in_word = in_word[:-1]
        if size in NGRAM_SIZES:
            bucket = hashes >> (32 - BUCKET_BITS)
            positions = np.flatnonzero(
                in_word if bucket_mask is None else in_word & bucket_mask.take(bucket)
            )
            pairs.append(text_idx[positions] << BUCKET_BITS | bucket[positions])
        in_word &= last_chars != ord(" ")
    pairs = np.concatenate(pairs)
    pairs.sort()
    run_starts = find_run_starts(pairs)
    unique_pairs = pairs[run_starts]
    occurrences = np.diff(run_starts, append=len(pairs))
    return (
        unique_pairs >> BUCKET_BITS,
        unique_pairs & (_NUM_BUCKETS - 1),
        np.log2(1 + occurrences),
    )


def _build_bucket_mask(buckets: np.ndarray) -> np.ndarray:
    mask = np.zeros(_NUM_BUCKETS, bool)
    mask[buckets] = True
    return mask
