"""Tests for the toxicity classifier on held-out texts."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql.functions import avg, col, lit

from rollforward.llm.queries import LABELS, toxicity_scores
from rollforward.llm.rows import sample_labels
from rollforward.llm.toxicity import score_toxicity, train_toxicity
from rollforward.sources.raw import read_raw
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    generate_text,
    with_conflicting_columns,
)

# These insults and the texts that contain them are synthetic.
INSULTS = ["grobnik", "snarflüg", "zzyxbat"]
LABEL_COLUMNS = "doc_id bigint, toxic int"


def test_detects_single_insult_regardless_of_position_and_text_length(spark):
    rng = random.Random(1)
    insults = [INSULTS[n % 3] if n % 5 == 0 else "" for n in range(900)]
    docs = list(
        enumerate(
            f"{generate_text(rng, rng.randrange(300))} {insult} {generate_text(rng, 9)}"
            for insult in insults
        )
    )
    labels = [(n, int(n % 5 == 0)) for n in range(900)] + [
        (1, 0),
        (2, None),
        (3, 7),
        (None, 1),
        (5000, 1),
        (901, 0),
    ]
    train_df = with_conflicting_columns(
        create_docs_df(spark, [*docs, docs[0], (None, "grobnik"), (901, None)])
    )
    model = train_toxicity(train_df, spark.createDataFrame(labels, LABEL_COLUMNS))

    long_text = generate_text(rng, 60_000)
    toxic_texts = ["GROBNIK", "w1\nSnarflÜg w2", f"{long_text} zzyxbat"]
    clean_texts = [*EDGE_CASE_TEXTS, long_text, "w1 w2"]
    scored_df = score_toxicity(
        with_conflicting_columns(
            create_docs_df(spark, list(enumerate(toxic_texts + clean_texts)))
        ),
        model,
    )
    scores = [row.score for row in scored_df.orderBy("doc_id").collect()]
    assert [score >= 0.5 for score in scores] == [True] * len(toxic_texts) + [
        False
    ] * len(clean_texts)
    assert all(0 <= score <= 1 for score in scores)


def test_detects_word_that_is_toxic_only_when_repeated(spark):
    rng = random.Random(2)
    docs = [
        (n, generate_text(rng, 50) + " grobnik" * (8 if n % 4 == 0 else n % 2))
        for n in range(600)
    ]
    labels_df = spark.createDataFrame(
        [(n, int(n % 4 == 0)) for n in range(400)], LABEL_COLUMNS
    )
    model = train_toxicity(create_docs_df(spark, docs), labels_df)
    scored_rows = score_toxicity(create_docs_df(spark, docs[400:]), model).collect()
    assert all((row.score >= 0.5) == (row.doc_id % 4 == 0) for row in scored_rows)

    # N-grams never cross word or document boundaries, so reordering words or documents does not change the scores.
    reversed_docs = [
        (n, "\n".join(reversed(text.split()))) for n, text in reversed(docs[400:])
    ]
    rescored_rows = score_toxicity(
        create_docs_df(spark, reversed_docs), model
    ).collect()
    assert {row.doc_id: row.score for row in rescored_rows} == pytest.approx(
        {row.doc_id: row.score for row in scored_rows}
    )


@pytest.mark.parametrize(
    ("labels", "share"),
    [([], 1 / 3), ([(1, 0), (2, 0)], 1 / 5), ([(1, 1), (2, 1)], 3 / 5)],
)
def test_falls_back_to_prior_when_a_class_is_missing(spark, labels, share):
    docs_df = create_docs_df(spark, [(1, "some text"), (2, None)])
    model = train_toxicity(docs_df, spark.createDataFrame(labels, LABEL_COLUMNS))
    assert [
        row.score for row in score_toxicity(docs_df, model).collect()
    ] == pytest.approx([share] * 2)
    assert score_toxicity(create_docs_df(spark, []), model).collect() == []


def test_label_sampling_is_bounded_and_deterministic(spark):
    labels_df = spark.range(500).select(
        col("id").alias("doc_id"), lit(1).alias("toxic")
    )
    sample = sorted(sample_labels(labels_df, "toxic", 40).collect())
    assert len(sample) == 40 and sample == sorted(
        sample_labels(labels_df.repartition(7), "toxic", 40).collect()
    )


def test_held_out_accuracy_on_sample_tables(spark):
    """Check held-out accuracy. In three of the sample languages, insults use syllables that also occur in clean texts."""
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored_df = (
        toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(read_raw(spark, data_dir, LABELS), "doc_id")
    )
    positive_rate_by_label = dict(
        scored_df.groupBy("toxic").agg(avg("predicted")).collect()
    )
    assert positive_rate_by_label[1] >= 0.9 and positive_rate_by_label[0] <= 0.005
