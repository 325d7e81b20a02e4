"""Tests for the corpus pipeline, running each stage on the previous stage's output."""

from __future__ import annotations

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from corpus_pipeline import STAGES, run
from rollforward.llm.queries import DOCUMENTS, LABELS, get_piece_model_path
from rollforward.llm.rows import stored
from tests.comparing import assert_same_rows
from tests.llm import by_loop
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def labels_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame([(n, 1, 0) for n in range(60)], LABELS.columns).write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)


def test_each_stage_produces_expected_output(spark, labels_dir):
    rng = random.Random(1)
    languages = ["en", "en", "en", "de", "fr", "es"] * 20
    texts = [
        generate_text(rng, 20_000 if n == 30 else 400, stem=lang)
        for n, lang in enumerate(languages)
    ]
    clean_rows = [
        (n, text + "\nAll rights reserved" * (n < 12), languages[n])
        for n, text in enumerate(texts)
    ]
    clean_rows.append((None, generate_text(rng, 300, stem="en"), None))
    duplicate_rows = [
        (200 + n, apply_random_edits(rng, texts[n], n % 3), languages[n])
        for n in range(15)
    ] + [clean_rows[20]]
    low_quality_rows = [
        (300 + n, text, "en")
        for n, text in enumerate([*EDGE_CASE_TEXTS, "buy now " * 100])
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(
            [
                (*row, None, None)
                for row in clean_rows + duplicate_rows + low_quality_rows
            ],
            DOCUMENTS.columns,
        )
    )

    results = [docs_df]
    for _, stage in STAGES:
        results.append(stored(stage(spark, results[-1], labels_dir)))
    assert all(df.dtypes == docs_df.dtypes for df in results[:-1])
    filtered, line_deduped, doc_deduped, mixed, encoded = (
        df.collect() for df in results[1:]
    )

    assert_same_rows([row[:3] for row in filtered], clean_rows + duplicate_rows)
    without_footers = by_loop.without_frequent_lines([row[:2] for row in filtered], 10)
    assert_same_rows(
        [row[:2] for row in line_deduped], [row[:2] for row in without_footers]
    )
    assert all(row.n_chars == len(row.text) for row in line_deduped)
    assert_same_rows(
        [row[:2] for row in doc_deduped], [*enumerate(texts), clean_rows[-1][:2]]
    )
    assert {row[:2] for row in mixed} < {row[:2] for row in doc_deduped}
    assert (
        sum(row.lang == "de" for row in mixed) > 25
        and sum(row.lang == "en" for row in mixed) < 50
    )
    assert {row[5:] for row in mixed} == {docs_df.first()[5:]}
    tokenizer = SentencePieceProcessor(model_file=get_piece_model_path())
    expected = [(row.doc_id, tokenizer.encode(row.text, add_eos=True)) for row in mixed]
    assert_same_rows([(row.doc_id, row.ids) for row in encoded], expected)


def test_each_stage_handles_empty_table(spark, labels_dir):
    empty_df = stored(spark.createDataFrame([], DOCUMENTS.columns))
    assert all(
        stage(spark, empty_df, labels_dir).collect() == [] for _, stage in STAGES
    )


def test_pipeline_runs_end_to_end_on_sample_tables(spark):
    rows = run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")).collect()
    assert len(rows) > 100 and all(row.n_tokens == len(row.ids) > 1 for row in rows)
