"""Spark helpers shared by the text operators: row keys, materialization and bounded label sampling.

A document table has a bigint ``doc_id`` and a string ``text``. Operators work on a narrow projection of it, so other
columns can have any name. An output column replaces any input column with the same name.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    regexp_replace,
    struct,
    xxhash64,
)

from rollforward.session import session_settings
from rollforward.sources.scratch import materialize

# Composite key that distinguishes rows even when ids are null or duplicated.
ROW_KEY = ["doc_id", "text_hash"]

MAX_LABELLED = 200_000

# Matches any whitespace run except a single space. Skipping single spaces avoids nearly all regex matches.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"

# Shuffle files are safe to clean up because they are never read again once a step is materialized.
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage, clean up its shuffle files, and read it back."""
    with session_settings(df.sparkSession, _STEP_SETTINGS):
        return materialize(df)


def collect_and_cleanup(df: DataFrame) -> list[Row]:
    """Collect ``df`` to the driver and clean up its shuffle files. The result must be bounded in size."""
    with session_settings(df.sparkSession, _STEP_SETTINGS):
        return df.select("*").collect()


def select_keyed_text(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select each document's row key and text, plus any ``extra_cols``."""
    return docs.select(
        col("doc_id").cast("bigint"),
        xxhash64("text").alias("text_hash"),
        "text",
        *extra_cols,
    )


def join_doc_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Pack each document into a ``doc`` struct and left join ``results`` on the row key.

    Results grow with the corpus, so they are never broadcast. A shuffle hash join avoids sorting the texts.
    """
    # Cast both join keys to the same type so that later steps on ``row_key`` can reuse the join's partitioning.
    key_type = "struct<doc_id: bigint, text_hash: bigint>"
    join_key = struct("doc_id", xxhash64("text")).cast(key_type)
    left = docs.select(join_key.alias("row_key"), struct("*").alias("doc"))
    right = results.withColumn("row_key", struct(*ROW_KEY).cast(key_type)).drop(
        *ROW_KEY
    )
    return left.join(right.hint("shuffle_hash"), "row_key", "left")


def unpack_docs(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Flatten the ``doc`` struct produced by ``join_doc_results``, adding or replacing ``columns``."""
    doc_columns = {
        name.lower(): col("doc")[name].alias(name)
        for name in df.schema["doc"].dataType.names
    }
    return df.select(
        *(
            doc_columns | {name: value.alias(name) for name, value in columns.items()}
        ).values()
    )


def normalize_whitespace(text: Column) -> Column:
    """Collapse each whitespace run to a single space, treating null as an empty string."""
    return regexp_replace(coalesce(text, lit("")), _IRREGULAR_WHITESPACE_PATTERN, " ")


def sample_labels(labels: DataFrame, label_col: str, max_labelled: int) -> DataFrame:
    """Sample up to ``max_labelled`` (``doc_id``, ``label``) pairs deterministically by hashing the id.

    Rows with a null id or label are dropped, and an id with several labels takes the maximum. The limit keeps the
    sample small enough to broadcast, so training never shuffles document text.
    """
    non_null = labels.select("doc_id", col(label_col).alias("label")).dropna()
    deduplicated = non_null.groupBy("doc_id").agg(F.max("label").alias("label"))
    return stored(deduplicated.orderBy(xxhash64("doc_id")).limit(max_labelled))


def get_labelled_texts(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """Return the ``text`` and ``label`` of the documents in a sample from ``sample_labels``."""
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sample), "doc_id")
        .select("text", "label")
    )
