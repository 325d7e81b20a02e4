"""Corpus resampling to target domain weights, with soft domain assignments.

A naive Bayes classifier, trained on a labelled table, gives each document a posterior ``p[d]`` for every domain.
A document of ``n`` tokens sampled at rate ``r`` is expected to contribute ``r * n * p[d]`` tokens to domain ``d``.
Projected gradient descent then fits one nonnegative sampling rate per document, so that these totals match the
targets in the least-squares sense. Tokens are words.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    col,
    explode,
    floor,
    lit,
    map_from_arrays,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from rollforward.llm.rows import (
    MAX_LABELLED,
    sample_labels,
    get_labelled_texts,
    stored,
    unpack_docs,
)
from rollforward.llm.words import (
    TokenizedTexts,
    repeat_group_ids,
    ragged_range,
    split_batches,
    iter_text_slices,
)

MAX_DOMAINS = 64
PASSAGE_WORDS = 64

_WORD_BUCKETS = 1 << 17


@dataclass(frozen=True)
class DomainClassifier:
    """Naive Bayes model holding the log-likelihood of each hashed word per domain (at most 32 MB)."""

    domains: list[str]
    log_likelihoods: np.ndarray


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, in a representation that does not grow with the corpus.

    A document's gradient is the dot product of its posteriors and the scaled per-domain residuals. Storing one
    residual vector per step is therefore enough to replay gradient descent for any document from ``first_rate``.

    Attributes:
        wanted, expected: the target token counts per domain, and the expected counts under the fitted rates.
        converged: whether the two agree within the tolerance.
    """

    classifier: DomainClassifier
    first_rate: float
    max_rate: float
    steps: Sequence[np.ndarray]
    wanted: dict[str, float]
    expected: dict[str, float]
    converged: bool


def train_domain_classifier(
    docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED
) -> DomainClassifier:
    """Train a classifier on at most ``max_labelled`` documents listed in ``labels`` (``doc_id``, ``domain``).

    A domain is any category to weight by, such as a source, language or genre. Null labels are skipped. Raises
    ``ValueError`` if there are more than ``MAX_DOMAINS`` distinct labels.
    """
    sample = sample_labels(
        labels.select("doc_id", col("domain").cast("string")), "domain", max_labelled
    )
    examples = get_labelled_texts(docs, sample)
    domains = sorted(
        row.label for row in examples.select("label").distinct().take(MAX_DOMAINS + 1)
    )
    if len(domains) > MAX_DOMAINS:
        raise ValueError(f"the labels name more than {MAX_DOMAINS} domains")

    partial_counts = examples.mapInArrow(
        partial(_count_words, domains=domains), "cell bigint, n bigint"
    )
    totals = stored(partial_counts.groupBy("cell").agg(F.sum("n").alias("n"))).toArrow()
    counts = np.zeros((len(domains), _WORD_BUCKETS))
    counts.ravel()[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    # Smooth each domain with the pooled word distribution so that unseen words favour no domain.
    pooled_probs = (counts.sum(axis=0) + 1) / (counts.sum() + _WORD_BUCKETS)
    domain_probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return DomainClassifier(
        domains, np.log(0.9 * domain_probs + 0.1 * pooled_probs).astype(np.float32)
    )


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    targets: Mapping[str, float],
    epochs: float = 1.0,
    max_rate: float = math.inf,
    tolerance: float = 0.002,
    max_steps: float = math.inf,
) -> Mixture:
    """Fit sampling rates that give each domain its weighted share of ``epochs`` times the total tokens in ``docs``.

    Domains missing from ``targets`` have a target of zero. Weights are renormalized over the classifier's domains;
    if they are all zero, the existing proportions are kept. Rates and steps are unbounded unless the caller sets
    ``max_rate`` or ``max_steps``. Gradient descent runs until the targets are met or the rates stop changing, and
    warns if it misses the targets, e.g. when a domain only occurs mixed with an unwanted one. Each step is one
    distributed sum over a narrow table; the descent is accelerated as in FISTA (Beck and Teboulle, 2009).
    """
    if min(targets.values(), default=0) < 0 or epochs <= 0 or max_rate <= 0:
        raise ValueError(
            "weights must not be negative, and epochs and max_rate must be positive"
        )
    log_likelihoods_bc = docs.sparkSession.sparkContext.broadcast(
        classifier.log_likelihoods
    )

    def compute_memberships(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            n_tokens, posteriors = _compute_posteriors(
                batch["text"], log_likelihoods_bc.value
            )
            yield pa.record_batch(
                {"n_tokens": n_tokens, "posteriors": _to_list_array(posteriors)}
            )

    memberships = stored(
        docs.select("text").mapInArrow(
            compute_memberships, "n_tokens bigint, posteriors array<double>"
        )
    )
    n_domains = len(classifier.domains)
    first_rate = min(epochs, max_rate)
    corpus_tokens, _ = _compute_expected_tokens(
        memberships, n_domains, 1.0, max_rate, []
    )
    weights = np.array([targets.get(domain, 0.0) for domain in classifier.domains])
    target_tokens = epochs * (
        corpus_tokens.sum() * weights / weights.sum()
        if weights.any()
        else corpus_tokens
    )
    abs_tolerance = tolerance * target_tokens.sum()

    steps, prev_expected, expected = (
        [],
        first_rate * corpus_tokens,
        first_rate * corpus_tokens,
    )
    while (
        not np.allclose(expected, target_tokens, rtol=0, atol=abs_tolerance)
        and len(steps) < max_steps
    ):
        # Weighting each domain's squared error by the inverse of its corpus token count makes 1 a safe step size.
        lookahead = expected + _momentum(len(steps)) * (expected - prev_expected)
        steps.append((lookahead - target_tokens) / np.maximum(corpus_tokens, 1))
        prev_expected = expected
        expected, update_norm = _compute_expected_tokens(
            memberships, n_domains, first_rate, max_rate, steps
        )
        # Domain totals are a poor stopping criterion: they barely change while tokens shift between similar documents.
        if update_norm <= abs_tolerance / 100:
            break

    converged = bool(np.allclose(expected, target_tokens, rtol=0, atol=abs_tolerance))
    target_tokens, expected = (
        dict(zip(classifier.domains, totals.tolist()))
        for totals in (target_tokens, expected)
    )
    if not converged:
        warnings.warn(
            f"the mixture gives {expected} tokens for the targets {target_tokens}",
            stacklevel=2,
        )
    return Mixture(
        classifier, first_rate, max_rate, steps, target_tokens, expected, converged
    )


def with_sampling_rates(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Add ``n_tokens``, per-domain ``posteriors``, ``rate`` and ``n_copies`` to every row, without a shuffle.

    ``n_copies`` is the rate stochastically rounded using a hash of the row, so it is unbiased and deterministic
    across retries. Duplicate rows get the same result. A text that is null or has no words gets uniform posteriors
    and a rate of 0.
    """
    log_likelihoods_bc = docs.sparkSession.sparkContext.broadcast(
        mixture.classifier.log_likelihoods
    )
    compute_rates = partial(
        _compute_rates,
        first_rate=mixture.first_rate,
        max_rate=mixture.max_rate,
        steps=mixture.steps,
    )

    @arrow_udf("n_tokens bigint, posteriors array<double>, rate double")
    def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in (
            batch[rows] for batch in batches for rows in iter_text_slices(batch)
        ):
            n_tokens, posteriors = _compute_posteriors(texts, log_likelihoods_bc.value)
            columns = [
                n_tokens,
                _to_list_array(posteriors),
                compute_rates(posteriors)[-1] * (n_tokens > 0),
            ]
            yield pa.StructArray.from_arrays(
                columns, ["n_tokens", "posteriors", "rate"]
            )

    uniform_draw = shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 11) / 2**53
    scored = docs.select(
        struct("*").alias("doc"),
        score_texts("text").alias("fit"),
        uniform_draw.alias("draw"),
    )
    output_columns = {
        "n_tokens": col("fit.n_tokens"),
        "posteriors": map_from_arrays(
            lit(mixture.classifier.domains).cast("array<string>"), "fit.posteriors"
        ),
        "rate": col("fit.rate"),
        "n_copies": floor(col("fit.rate") + col("draw")).cast("int"),
    }
    return unpack_docs(scored, output_columns)


def sample_mixture(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Resample the corpus by emitting each row, unchanged, ``n_copies`` times."""
    with_rates = with_sampling_rates(
        docs.select("doc_id", "text", struct("*").alias("row")), mixture, seed
    )
    return with_rates.select("row", explode(array_repeat(lit(0), "n_copies"))).select(
        "row.*"
    )


def _count_words(
    batches: Iterable[pa.RecordBatch], domains: list[str]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(len(domains) * _WORD_BUCKETS, np.int64)
    for batch in split_batches(batches):
        words = TokenizedTexts(batch["text"])
        domain_ids = pc.index_in(batch["label"], pa.array(domains)).to_numpy()
        np.add.at(
            counts,
            np.repeat(domain_ids, words.counts) * _WORD_BUCKETS + _buckets(words),
            1,
        )
    nonzero_cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": nonzero_cells, "n": counts[nonzero_cells]})


def _compute_posteriors(
    texts: pa.Array, log_likelihoods: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's token count and the mean posterior of its passages.

    Scoring a long text as a whole would assign it to one domain with certainty, even if half of it came from another.
    """
    words = TokenizedTexts(texts)
    posteriors = np.full(
        (len(texts), len(log_likelihoods)), 1 / max(len(log_likelihoods), 1)
    )
    if posteriors.size and words.counts.any():
        n_passages = -(-words.counts // PASSAGE_WORDS)
        text_idx = repeat_group_ids(n_passages)
        passage_idx = ragged_range(np.zeros_like(n_passages), n_passages)
        starts = (
            words.offsets[text_idx]
            + passage_idx * words.counts[text_idx] // n_passages[text_idx]
        )
        scores = np.add.reduceat(
            log_likelihoods.take(_buckets(words), axis=1), starts, axis=1
        ).astype(np.float64)
        exp_scores = np.exp(scores - scores.max(axis=0))
        weighted_probs = exp_scores / exp_scores.sum(axis=0) / n_passages[text_idx]
        posteriors[words.counts > 0] = np.add.reduceat(
            weighted_probs, np.flatnonzero(passage_idx == 0), axis=1
        ).T
    return words.counts, posteriors


def _compute_expected_tokens(
    memberships: DataFrame,
    n_domains: int,
    first_rate: float,
    max_rate: float,
    steps: Sequence[np.ndarray],
) -> tuple[np.ndarray, float]:
    """Return the expected tokens per domain after ``steps``, and the token-weighted L1 norm of the last rate update.

    Each task sends one row of partial sums to the driver.
    """

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1, n_domains + 1))
        for batch in batches:
            posteriors = (
                batch["posteriors"].flatten().to_numpy().reshape(len(batch), n_domains)
            )
            n_tokens = batch["n_tokens"].to_numpy()
            prev_rates, rates = _compute_rates(posteriors, first_rate, max_rate, steps)
            total += np.append(
                (n_tokens * rates) @ posteriors, n_tokens @ np.abs(rates - prev_rates)
            )
        yield pa.record_batch({"total": _to_list_array(total)})

    partial_sums = memberships.mapInArrow(
        sum_partition, "total array<double>"
    ).collect()
    total = sum((np.array(row.total) for row in partial_sums), np.zeros(n_domains + 1))
    return total[:-1], total[-1]


def _compute_rates(
    posteriors: np.ndarray,
    first_rate: float,
    max_rate: float,
    steps: Sequence[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Replay gradient descent and return the sampling rates before and after the last step.

    Each iteration applies momentum, takes a gradient step and projects onto ``[0, max_rate]``.
    """
    prev_rates = rates = np.full(len(posteriors), float(first_rate))
    for step, residuals in enumerate(steps):
        lookahead = rates + _momentum(step) * (rates - prev_rates)
        prev_rates = rates
        rates = np.clip(lookahead - posteriors @ residuals, 0, max_rate)
    return prev_rates, rates


def _momentum(step: int) -> float:
    return max(step - 1, 0) / (step + 2)


def _buckets(words: TokenizedTexts) -> np.ndarray:
    return words.hashes().view(np.int64) & (_WORD_BUCKETS - 1)


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )
