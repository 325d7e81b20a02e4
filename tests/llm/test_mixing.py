"""Tests for soft-membership domain mixing on texts with known domain proportions."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from rollforward.llm.mixing import (
    sample_mixture,
    fit_mixture,
    train_domain_classifier,
    with_sampling_rates,
)
from tests.llm.by_loop import split_words
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    generate_text,
    with_conflicting_columns,
)

LABEL_COLUMNS = "doc_id bigint, domain string"


@pytest.fixture(scope="module")
def docs():
    """Generate documents where each word's first letter is its domain. A quarter are an even mix of two domains."""
    rng = random.Random(1)
    single_domain_texts = [
        generate_text(rng, rng.randrange(20, 200), 300, stem)
        for stem in "aaaaaabbbc" * 90
    ]
    mixed_domain_texts = [
        f"{generate_text(rng, 128, 300, 'a')} {generate_text(rng, 128, 300, stem)}"
        for stem in "bbc" * 100
    ]
    return list(enumerate(single_domain_texts + mixed_domain_texts))


@pytest.fixture(scope="module")
def classifier(spark, docs):
    labels = [(doc_id, text[0]) for doc_id, text in docs[:300]] + [
        (0, "a"),
        (400, None),
        (None, "d"),
        (9999, "e"),
    ]
    return train_domain_classifier(
        with_conflicting_columns(create_docs_df(spark, docs)),
        spark.createDataFrame(labels, LABEL_COLUMNS),
    )


def compute_token_shares(texts_and_rates) -> dict[str, float]:
    token_counts = Counter()
    for text, rate in texts_and_rates:
        for word in split_words(text):
            token_counts[word[0]] += rate
    return {
        domain: count / token_counts.total() for domain, count in token_counts.items()
    }


def test_sampling_rates_and_sampled_rows_match_target_shares(spark, docs, classifier):
    docs_df = create_docs_df(spark, docs)
    target_shares = {"a": 0.4, "b": 0.3, "c": 0.3}
    mixture = fit_mixture(docs_df, classifier, {"a": 4, "b": 3, "c": 3, "absent": 5})
    rate_rows = with_sampling_rates(docs_df, mixture).orderBy("doc_id").collect()
    assert mixture.converged and all(
        0 <= row.rate <= 4 and abs(row.n_copies - row.rate) < 1 for row in rate_rows
    )
    assert all(row.posteriors[row.text[0]] > 0.99 for row in rate_rows[300:900])
    assert rate_rows[-1].posteriors == pytest.approx(
        {"a": 0.5, "b": 0, "c": 0.5}, abs=0.01
    )
    assert compute_token_shares(
        (row.text, row.rate) for row in rate_rows
    ) == pytest.approx(target_shares, abs=0.004)
    assert sum(row.rate * row.n_tokens for row in rate_rows) == pytest.approx(
        sum(row.n_tokens for row in rate_rows), 0.006
    )

    sampled_rows = sample_mixture(docs_df.repartition(7), mixture).collect()
    assert Counter(row.doc_id for row in sampled_rows) == Counter(
        {row.doc_id: row.n_copies for row in rate_rows}
    )
    assert compute_token_shares((row.text, 1) for row in sampled_rows) == pytest.approx(
        target_shares, abs=0.03
    )


def test_domain_without_weight_gets_zero_sampling_rate(spark, docs, classifier):
    docs_df = create_docs_df(spark, docs)
    mixture = fit_mixture(docs_df, classifier, {"a": 1, "b": 1}, epochs=0.5)
    rate_rows = with_sampling_rates(docs_df, mixture).collect()
    assert mixture.converged and min(row.rate for row in rate_rows) == 0
    assert compute_token_shares(
        (row.text, row.rate) for row in rate_rows
    ) == pytest.approx({"a": 0.5, "b": 0.5, "c": 0}, abs=0.004)


def test_upsamples_rare_domain_to_target_share(spark, classifier):
    rng = random.Random(2)
    docs_df = create_docs_df(
        spark,
        list(
            enumerate(
                generate_text(rng, 100, 300, stem) for stem in "a" * 70 + "b" * 29 + "c"
            )
        ),
    )
    target_shares = {"a": 0.4, "b": 0.4, "c": 0.2}
    mixture = fit_mixture(docs_df, classifier, target_shares)
    rate_rows = with_sampling_rates(docs_df, mixture).collect()
    assert compute_token_shares(
        (row.text, row.rate) for row in rate_rows
    ) == pytest.approx(target_shares, abs=0.004)
    assert mixture.converged


def test_slowly_converging_fit_does_not_stop_early(spark, classifier):
    rng = random.Random(3)
    mixed_domain_texts = [
        f"{generate_text(rng, 64 * n, 300, 'a')} {generate_text(rng, 64 * (40 - n), 300, 'b')}"
        for n in (20, 21)
    ]
    mixture = fit_mixture(
        create_docs_df(spark, list(enumerate(mixed_domain_texts))).coalesce(1),
        classifier,
        {"a": 21, "b": 19},
    )
    assert mixture.converged and len(mixture.steps) > 40


def test_unbounded_fit_terminates_on_infeasible_targets(spark, docs, classifier):
    with pytest.warns(UserWarning, match="for the targets"):
        mixture = fit_mixture(create_docs_df(spark, docs[-1:]), classifier, {"c": 1})
    assert not mixture.converged and mixture.expected == pytest.approx(
        {"a": 128, "b": 0, "c": 128}, abs=1
    )


def test_warns_on_infeasible_targets(spark, docs, classifier):
    with pytest.warns(UserWarning, match="for the targets"):
        mixture = fit_mixture(
            create_docs_df(spark, docs), classifier, {"c": 1}, max_rate=2, max_steps=5
        )
    assert not mixture.converged and mixture.expected["c"] < mixture.wanted["c"]
    assert (
        max(
            row.rate
            for row in with_sampling_rates(
                create_docs_df(spark, docs), mixture
            ).collect()
        )
        == 2
    )


def test_handles_edge_case_texts_duplicate_rows_null_ids_and_extra_columns(
    spark, classifier
):
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "a1 a2"),
        (20, "a1 a2"),
        (None, "b1 " * 50_000),
    ]
    docs_df = with_conflicting_columns(create_docs_df(spark, docs))
    sampled_df = sample_mixture(docs_df, fit_mixture(docs_df, classifier, {}))
    assert sampled_df.columns == docs_df.columns
    assert Counter(row[:3] for row in sampled_df.collect()) == Counter(
        (*doc, "extra") for doc in docs if split_words(doc[1])
    )


def test_handles_empty_table_and_no_labels(spark):
    empty_df = create_docs_df(spark, [])
    docs_df = create_docs_df(spark, [(1, "a b")])
    classifier = train_domain_classifier(
        empty_df, spark.createDataFrame([], LABEL_COLUMNS)
    )
    assert (
        sample_mixture(empty_df, fit_mixture(empty_df, classifier, {"a": 1})).collect()
        == []
    )
    assert with_sampling_rates(
        docs_df, fit_mixture(docs_df, classifier, {"a": 1})
    ).collect() == [(1, "a b", 2, {}, 1.0, 1)]
