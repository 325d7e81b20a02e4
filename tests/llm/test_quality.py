"""Tests for the sharded language model, checked against an in-memory reference, and the quality rules that use it."""

from __future__ import annotations

import random

import pytest

from rollforward.llm.kneser_ney import compute_perplexities, train_kneser_ney
from rollforward.llm.quality import COUNT_COLUMNS, drop_low_quality, evaluate_quality
from tests.comparing import assert_same_rows
from tests.llm.by_loop import KneserNey, compute_quality_counts
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)

COLUMNS = "doc_id bigint, text string, lang string"


@pytest.mark.parametrize(
    ("order", "min_count", "passes", "lane_bytes"),
    [(2, 2, 3, 500), (3, 1, 1, 10**6), (4, 2, 1, 10**6)],
)
def test_perplexities_match_reference_on_seen_and_unseen_texts(
    spark, order, min_count, passes, lane_bytes
):
    rng = random.Random(order)
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, rng.randrange(200), 900) for _ in range(100)),
        "w1 " * 3000,
    ]
    eval_texts = [
        *train_texts,
        *(generate_text(rng, 50, 5000) for _ in range(20)),
        "never seen at all",
    ]
    model = train_kneser_ney(
        create_docs_df(spark, list(enumerate(train_texts))), order, min_count, passes
    )
    perplexities_df = compute_perplexities(
        create_docs_df(spark, list(enumerate(eval_texts))).toDF("key", "text"),
        model,
        lane_bytes,
    )
    reference_model = KneserNey(train_texts, order, min_count)
    assert [
        row.perplexity for row in sorted(perplexities_df.collect())
    ] == pytest.approx([*map(reference_model.perplexity, eval_texts)], 1e-4)

    for context in ([0] * (order - 1), ["w1"] * (order - 1), ["unknown"] * (order - 1)):
        unigrams = [*reference_model.counts[1], ("unknown",)]
        assert sum(
            reference_model.probability((*context, *unigram)) for unigram in unigrams
        ) == pytest.approx(1)


def test_quality_counts_and_per_language_perplexity_bounds(spark, spread_out):
    rng = random.Random(1)
    duplicated_text = generate_text(rng, 300, 20_000)
    clean_rows = [
        (generate_text(rng, rng.randrange(20, 900), 20_000), "rich") for _ in range(300)
    ]
    clean_rows += [(generate_text(rng, 400, 200, "p"), "plain") for _ in range(60)] + [
        (generate_text(rng, 99, 20_000), None)
    ]
    clean_rows += [
        (apply_random_edits(rng, duplicated_text, n % 3), "rich") for n in range(400)
    ]
    gibberish_row = (" ".join(f"{rng.getrandbits(40):x}" for _ in range(400)), "rich")
    outlier_rows = [
        gibberish_row,
        (generate_text(rng, 900, 25), "rich"),
        (generate_text(rng, 900, 20_000), "plain"),
    ]

    def make_repetitive_text(n_repeated: int, n_unique: int) -> str:
        return " ".join(
            f"w{n}"
            for n in [
                *range(1, n_repeated + 1),
                *range(20, 20 + n_unique),
                *range(1, n_repeated + 1),
            ]
        )

    boundary_texts = [
        make_repetitive_text(9, 42),
        make_repetitive_text(9, 41),
        make_repetitive_text(7, 6),
        make_repetitive_text(7, 5),
        "a|b <c>\n#\n \na|b <c>\n \n# \n#",
    ]
    rows = [
        *clean_rows,
        *outlier_rows,
        *((text, "edge") for text in [*EDGE_CASE_TEXTS, *boundary_texts, "la " * 500]),
    ]
    docs_df = spark.createDataFrame(
        [(doc_id, *row) for doc_id, row in enumerate(rows)], COLUMNS
    )
    results = sorted(
        evaluate_quality(docs_df, train_kneser_ney(docs_df, passes=1)).collect()
    )

    counts = [
        tuple(row[name] for name in [*COUNT_COLUMNS, "base_failed"]) for row in results
    ]
    assert counts == [compute_quality_counts(text) for text, _ in rows]
    assert [row.base_failed for row in results[-6:-2]] == [False, True, False, True]
    assert [row.kept for row in results[: len(clean_rows) + 3]] == [True] * len(
        clean_rows
    ) + [False] * 3
    assert not any(row.base_failed for row in results[: len(clean_rows) + 3])
    assert all(row.kept is False for row in results if row.base_failed)


def test_handles_duplicate_rows_null_ids_and_extra_columns(spark):
    valid_text = generate_text(random.Random(2), 60)
    valid_rows = [
        (1, valid_text, "en"),
        (1, valid_text, "en"),
        (None, valid_text, None),
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(
            [*valid_rows, (1, "short", "en"), (2, None, "de")], COLUMNS
        )
    )
    filtered_df = drop_low_quality(docs_df, train_kneser_ney(docs_df, passes=1))
    assert_same_rows(
        filtered_df,
        with_conflicting_columns(spark.createDataFrame(valid_rows, COLUMNS)),
    )


def test_handles_empty_table_and_empty_model(spark):
    empty_df = spark.createDataFrame([], COLUMNS)
    model = train_kneser_ney(empty_df, passes=1)
    assert evaluate_quality(empty_df, model).collect() == []
    assert (
        compute_perplexities(
            create_docs_df(spark, [(1, "a")]).toDF("key", "text"), model
        )
        .first()
        .perplexity
        == 1
    )
