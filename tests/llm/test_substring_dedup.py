"""Tests that check substring deduplication by De Bruijn graph compaction against a dictionary of all windows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import lit

from rollforward.llm import substring_dedup
from rollforward.llm.substring_dedup import remove_repeated_spans, find_repeated_spans
from tests.comparing import assert_same_rows
from tests.llm.by_loop import without_repeated_windows, split_words
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    apply_random_edits,
    assign_random_ids,
    generate_text,
    with_conflicting_columns,
)


def assert_matches_reference(spark, docs, window):
    rows = remove_repeated_spans(create_docs_df(spark, docs), window).collect()
    actual = [
        (doc_id, " ".join(split_words(text)), *counts) for doc_id, text, *counts in rows
    ]
    assert_same_rows(actual, without_repeated_windows(docs, window))


def test_handles_shared_passages_duplicates_and_near_duplicates(spark, spread_out):
    rng = random.Random(1)
    duplicated_text = generate_text(rng, 300)
    long_text = generate_text(rng, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        apply_random_edits(rng, long_text, 200),
        *[duplicated_text] * 10,
        "la " * 200,
        "la " * 60,
        "la " * 49,
    ]
    texts += [apply_random_edits(rng, duplicated_text, 4) for _ in range(40)]
    for length in (49, 50, 51, 120):
        passage = generate_text(rng, length)
        texts += [
            f"{generate_text(rng, 30)} a{n} {passage}\n\nb{n} {passage}"
            for n in range(3)
        ]
    texts.append(" ".join([generate_text(rng, 80)] * 3))
    assert_matches_reference(spark, assign_random_ids(texts), 50)


@pytest.mark.parametrize(
    ("window", "alphabet"), [(2, "abcdefghijklmnopqrstuvwxyz"), (9, "ab")]
)
def test_handles_graph_with_many_branches_and_cycles(spark, window, alphabet):
    rng = random.Random(window)
    texts = [" ".join(rng.choices(alphabet, k=rng.randrange(40))) for _ in range(60)]
    assert_matches_reference(spark, assign_random_ids(texts), window)


def test_span_references_its_first_occurrence(spark):
    docs = [(5, "x y a b c d e z"), (9, "a b c d e q"), (7, "p p p b c d e")]
    spans_df = find_repeated_spans(create_docs_df(spark, docs), 3).drop("text_hash")
    assert_same_rows(spans_df, [(9, 0, 5, 5, 2), (7, 3, 4, 5, 3)])


def test_ignores_span_that_does_not_match_its_source(spark, monkeypatch):
    original_walks = substring_dedup._walks
    monkeypatch.setattr(
        substring_dedup,
        "_walks",
        lambda *args: original_walks(*args).withColumn("source_at", lit(0)),
    )
    spans_df = find_repeated_spans(
        create_docs_df(spark, [(1, "a b c d"), (2, "a b c"), (3, "b c d")]), 3
    )
    assert [span.doc_id for span in spans_df.collect()] == [2]


def test_handles_duplicate_rows_null_ids_whitespace_and_extra_columns(spark):
    docs = [
        (1, "a b c"),
        (1, "a b c"),
        (2, " x\ta\nb  c\n\ny "),
        (2, "p q r"),
        (None, "a b c"),
        (None, "k l m"),
    ]
    cleaned_df = remove_repeated_spans(
        with_conflicting_columns(create_docs_df(spark, [*docs, (3, "k l m p q r")])), 3
    )
    expected = [
        *((*doc, 0) for doc in docs if "x" not in doc[1]),
        (2, " x\ty ", 3),
        (3, "k l m ", 3),
    ]
    assert_same_rows(cleaned_df.select("doc_id", "text", "n_removed"), expected)
    assert cleaned_df.select("spans", "result").distinct().collect() == [
        ("extra", "extra")
    ]


def test_handles_empty_table(spark):
    assert remove_repeated_spans(create_docs_df(spark, [])).collect() == []
