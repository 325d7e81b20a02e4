"""Corpus preprocessing pipeline: quality filtering, line and near-duplicate removal, domain mixing and tokenization.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages except the last
preserve their input columns. See the underlying operators for how each stage handles null, empty and duplicate
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, struct

from rollforward.llm.jaccard_join import drop_near_duplicates
from rollforward.llm.line_dedup import dedupe_lines
from rollforward.llm.mixing import sample_mixture
from rollforward.llm.pieces import encode_pieces
from rollforward.llm.quality import drop_low_quality
from rollforward.llm.queries import (
    DOCUMENTS,
    LABELS,
    fit_corpus_mixture,
    get_piece_model_path,
)
from rollforward.llm.rows import stored, unpack_docs
from rollforward.sources.raw import read_raw


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outside the perplexity range for their language."""
    return drop_low_quality(docs)


def remove_frequent_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that appear in ten or more documents and recompute ``n_chars``. No documents are dropped."""
    metadata = struct("*").withField("text", lit("")).alias("doc")
    cleaned_df = dedupe_lines(docs.select("doc_id", "text", metadata))
    return unpack_docs(
        cleaned_df, {"text": col("text"), "n_chars": length("text").cast("bigint")}
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard similarity >= 80% on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample or upsample documents so that each domain reaches its target share of tokens."""
    return sample_mixture(
        docs, fit_corpus_mixture(docs, read_raw(spark, sf_dir, LABELS))
    )


def encode_as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece token ``ids``, ending with the EOS id."""
    encoded_df = encode_pieces(
        docs.select("doc_id", "lang", "source", "text"), get_piece_model_path()
    )
    return encoded_df.select(
        "doc_id", "lang", "source", size("ids").cast("bigint").alias("n_tokens"), "ids"
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_frequent_lines),
    ("jaccard_join", keep_one_of_near_copies),
    ("source_mixing", mix_to_target_weights),
    ("sentencepiece", encode_as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = read_raw(spark, sf_dir, DOCUMENTS)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
