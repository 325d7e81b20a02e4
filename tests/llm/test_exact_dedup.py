"""Tests that compare block-based exact deduplication with grouping by the full text."""

from __future__ import annotations

import random

from pyspark.sql.functions import lit, pmod, xxhash64

from rollforward.llm import exact_dedup
from rollforward.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.comparing import assert_same_rows
from tests.llm import by_loop
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    assign_random_ids,
    generate_text,
    with_conflicting_columns,
)

REPORT_COLUMNS = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]


def test_duplicate_groups_match_full_text_comparison(spark, spread_out):
    long_text = generate_text(random.Random(1), 9000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        long_text.replace(" ", " \t\n"),
        long_text + " ",
        long_text[:-1],
        "x" * 69_999 + "y",
    ]
    docs = assign_random_ids(
        [
            *texts,
            *["x" * 16_384] * 80,
            "x" * 8192,
            "x" * 24_576,
            "A b",
            "a b",
            "a  b",
            "a\nb",
            " a b",
        ]
    )
    assert_same_rows(
        find_exact_duplicates(create_docs_df(spark, docs), 8192).select(
            *REPORT_COLUMNS
        ),
        by_loop.find_exact_duplicate_groups(docs),
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "_bucket", lambda *columns: pmod(xxhash64(*columns), lit(1))
    )
    rng = random.Random(2)
    docs = assign_random_ids(
        ["".join(rng.choices("aé", k=rng.randrange(7))) for _ in range(200)]
    )
    assert_same_rows(
        find_exact_duplicates(create_docs_df(spark, docs), 3).select(*REPORT_COLUMNS),
        by_loop.find_exact_duplicate_groups(docs),
    )


def test_handles_duplicate_rows_null_ids_and_extra_columns(spark):
    docs = [
        (2, "a"),
        (2, "a"),
        (None, "a"),
        (3, "a"),
        (2, "b"),
        (None, "c"),
        (None, "c"),
    ]
    deduped_df = drop_exact_duplicates(
        with_conflicting_columns(create_docs_df(spark, docs))
    )
    expected_df = with_conflicting_columns(
        create_docs_df(spark, [(2, "a"), (2, "b"), (None, "c")])
    )
    assert deduped_df.columns == expected_df.columns
    assert_same_rows(deduped_df, expected_df)


def test_handles_empty_table(spark):
    assert find_exact_duplicates(create_docs_df(spark, [])).collect() == []
