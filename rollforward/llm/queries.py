"""Queries that apply each text operator to a full table, using the production corpus settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    crc32,
    inline,
    lit,
    sha2,
    size,
    struct,
    trim,
    when,
)

from rollforward.llm.chat import build_speaker_examples
from rollforward.llm.exact_dedup import find_exact_duplicates
from rollforward.llm.jaccard_join import JaccardJoin
from rollforward.llm.line_dedup import dedupe_lines
from rollforward.llm.mixing import (
    Mixture,
    fit_mixture,
    train_domain_classifier,
    with_sampling_rates,
)
from rollforward.llm.pieces import encode_pieces
from rollforward.llm.quality import COUNT_COLUMNS, evaluate_quality
from rollforward.llm.rows import normalize_whitespace
from rollforward.llm.substring_dedup import remove_repeated_spans
from rollforward.llm.toxicity import score_toxicity, train_toxicity
from rollforward.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from rollforward.sources.raw import read_raw
from rollforward.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = Table("labels", "doc_id bigint, quality int, toxic int")
PAGES = Table("pages", "page_id bigint, url string, html string")
CONVERSATIONS = Table(
    "conversations", "conv_id bigint, turn bigint, role string, text string"
)

PIECE_MODEL = "piece_bpe_32k.model"

# Target share of the mixed corpus per domain. Unlisted domains, such as low-quality text, have a target of zero.
TARGET_WEIGHTS = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}
LOW_QUALITY = "low_quality"

# Each rule is (action, host, path).
URL_RULES = [
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
]


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, holding out 20% of documents from training to measure accuracy."""
    docs = read_raw(spark, data_dir, DOCUMENTS)
    labels = read_raw(spark, data_dir, LABELS)
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    scored = score_toxicity(docs, train_toxicity(docs, labels.filter(~held_out)))
    predicted = (col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posteriors and the sampling rate needed to reach the target domain weights."""
    docs = read_raw(spark, data_dir, DOCUMENTS)
    with_rates = with_sampling_rates(
        docs, fit_corpus_mixture(docs, read_raw(spark, data_dir, LABELS))
    )
    return with_rates.select(
        "doc_id", "source", "n_tokens", "posteriors", "rate", "n_copies"
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its exact duplicate group, after normalizing whitespace."""
    groups = find_exact_duplicates(read_raw(spark, data_dir, DOCUMENTS))
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one training example, with its loss mask, for each speaker in each conversation."""
    return build_speaker_examples(read_raw(spark, data_dir, CONVERSATIONS))


def piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the token ids and the decoded text."""
    encoded = encode_pieces(
        read_raw(spark, data_dir, DOCUMENTS), get_piece_model_path(), round_trip=True
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        _sha256(concat_ws(" ", col("ids").cast("array<string>"))).alias("ids_sha256"),
        _sha256(col("decoded")).alias("decoded_sha256"),
    )


def frequent_line_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing every occurrence of lines found in ten or more documents."""
    cleaned = dedupe_lines(
        read_raw(spark, data_dir, DOCUMENTS).select("doc_id", "text"), min_docs=10
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", _sha256(col("text")).alias("kept_sha256")
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates into connected components, linked by at least 85% Jaccard similarity on 4-word shingles."""
    components = JaccardJoin(
        read_raw(spark, data_dir, DOCUMENTS), shingle_words=4, percent=85
    ).components()
    return components.select("doc_id", "n_shingles", "component_id", "class_id")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow or block verdict for each page's URL, along with the matching rule."""
    rules_array = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    rules = (
        spark.range(1, numPartitions=1)
        .select(inline(rules_array))
        .toDF("action", "host", "path")
    )
    evaluated = apply_url_rules(
        read_raw(spark, data_dir, PAGES).select("page_id", "url"), rules
    )
    return evaluated.select("page_id", "host", "path", "rule", "verdict")


def repeated_passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing passages of 50 or more words found in an earlier document."""
    cleaned = remove_repeated_spans(
        read_raw(spark, data_dir, DOCUMENTS).select("doc_id", "text"), window=50
    )
    normalized_text = trim(normalize_whitespace(col("text")))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", _sha256(normalized_text).alias("kept_sha256")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and perplexity, and whether it passes the quality filter."""
    evaluated = evaluate_quality(read_raw(spark, data_dir, DOCUMENTS))
    return evaluated.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "perplexity", "lower", "upper"
    )


def fit_corpus_mixture(docs: DataFrame, labels: DataFrame) -> Mixture:
    """Fit a mixture to ``TARGET_WEIGHTS``, using the language as the domain of documents labelled high quality."""
    domain = when(col("quality") == 1, col("lang")).when(
        col("quality") == 0, LOW_QUALITY
    )
    labelled = docs.select("doc_id", "lang").join(
        labels.select("doc_id", "quality"), "doc_id"
    )
    return fit_mixture(
        docs,
        train_domain_classifier(docs, labelled.withColumn("domain", domain)),
        TARGET_WEIGHTS,
    )


def get_piece_model_path(tokenizer_dir: str | None = None) -> str:
    """Return the tokenizer model path under ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def _sha256(text: Column) -> Column:
    return sha2(text, 256)
