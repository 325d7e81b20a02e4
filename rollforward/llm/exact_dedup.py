"""Exact deduplication by hierarchical dictionary encoding, based on Karp, Miller and Rosenberg (1972).

Texts are split into fixed-size blocks, and each distinct block is assigned a unique integer code by sorting. Adjacent
pairs of codes are then encoded the same way, level by level, until a single code identifies the whole text. Hashes
are used only to partition values for sorting, so a hash collision cannot cause a false match.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    dense_rank,
    desc,
    explode,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
    sha2,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from rollforward.llm.rows import (
    ROW_KEY,
    join_doc_results,
    select_keyed_text,
    normalize_whitespace,
    stored,
)
from rollforward.operators.joins import skew_join, union_all

BLOCK_BYTES = 1024

# Up to _FREQUENT_VALUES values occurring more than _FREQUENT_COUNT times are encoded by broadcast join to avoid a shuffle.
_FREQUENT_VALUES, _FREQUENT_COUNT = 4096, 32


def find_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return each row's row key, ``identity``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are compared after collapsing each run of whitespace to one space; null is treated as empty. Exactly one row
    per duplicate group is marked ``kept``: the one with the smallest id, or a single copy if that row is repeated.
    Null ids sort last. ``text_sha256`` is the digest of the normalized text and is not used for comparison.
    """
    normalized = select_keyed_text(docs).select(
        *ROW_KEY, normalize_whitespace(col("text")).cast("binary").alias("bytes")
    )
    texts = stored(
        normalized.withColumns(
            {"row": monotonically_increasing_id(), "text_sha256": sha2("bytes", 256)}
        )
    )
    rows = stored(
        texts.drop("bytes").join(_compute_text_identities(texts, block_bytes), "row")
    )

    representative = F.min(struct(col("doc_id").isNull(), "doc_id", "text_hash", "row"))
    groups = rows.groupBy("identity").agg(
        representative.alias("first"), F.count("*").alias("group_size")
    )
    return skew_join(rows, groups, ["identity"]).select(
        *ROW_KEY,
        "identity",
        col("first.doc_id").alias("keep_id"),
        "group_size",
        (col("row") == col("first.row")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return the input rows that ``find_exact_duplicates`` marks as ``kept``, unchanged."""
    kept_keys = (
        find_exact_duplicates(docs, block_bytes).filter("kept").select(*ROW_KEY, "kept")
    )
    return (
        join_doc_results(docs, kept_keys)
        .filter("kept")
        .dropDuplicates(["row_key"])
        .select("doc.*")
    )


def _compute_text_identities(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Compute each ``row``'s ``identity``: the level at which its text reduces to a single code, and that code."""
    num_blocks = greatest(ceil(length("bytes") / block_bytes), lit(1)).cast("int")
    blocks = texts.select(
        "row",
        "bytes",
        num_blocks.alias("width"),
        explode(sequence(lit(0), num_blocks - 1)).alias("at"),
    )
    blocks = blocks.withColumn(
        "value", substring("bytes", col("at") * block_bytes + 1, block_bytes)
    ).drop("bytes")
    identity_dfs = []
    for level in count():
        pairs = stored(_pair_adjacent_codes(_dictionary_encode(blocks)))
        identity = struct(lit(level).alias("level"), col("value.left").alias("name"))
        identity_dfs.append(
            pairs.filter("width = 1").select("row", identity.alias("identity"))
        )
        blocks = pairs.filter("width > 1").withColumn(
            "width", shiftright(col("width") + 1, 1)
        )
        if blocks.isEmpty():
            return union_all(identity_dfs)


def _dictionary_encode(blocks: DataFrame) -> DataFrame:
    """Replace each distinct ``value`` with a unique nonzero code in the ``name`` column.

    The code combines the value's hash bucket with its rank in that bucket. The most frequent values get negative
    codes from a broadcast lookup table, and their rows are spread evenly across buckets to avoid skew.
    """
    frequent_code = col("listed_name")
    bucketed = blocks.join(
        broadcast(_find_frequent_values(blocks)), "value", "left"
    ).withColumns(
        {
            "bucket": when(frequent_code.isNull(), _bucket("value")).otherwise(
                _bucket("row", "at")
            ),
            "value": when(frequent_code.isNull(), col("value")),
        }
    )
    rank = dense_rank().over(
        Window.partitionBy("bucket").orderBy(col("value").asc_nulls_last())
    )
    return bucketed.select(
        "row",
        "width",
        "at",
        coalesce(frequent_code, shiftleft("bucket", 23) + rank).alias("name"),
    )


def _find_frequent_values(blocks: DataFrame) -> DataFrame:
    """Return one value from each of the largest buckets, with a negative code derived from the bucket."""
    values = blocks.select(_bucket("value").alias("bucket"), "value")
    bucket_sizes = (
        values.groupBy("bucket").count().filter(col("count") > _FREQUENT_COUNT)
    )
    top_buckets = bucket_sizes.orderBy(desc("count"), "bucket").limit(_FREQUENT_VALUES)
    frequent_values = (
        values.join(broadcast(top_buckets), "bucket", "left_semi")
        .groupBy("bucket")
        .agg(F.min("value"))
    )
    return frequent_values.toDF("bucket", "value").select(
        "value", (-1 - col("bucket")).alias("listed_name")
    )


def _pair_adjacent_codes(encoded: DataFrame) -> DataFrame:
    """Combine each pair of adjacent codes into one ``value``, padding an unpaired final code with 0."""

    def get_code(parity: int) -> Column:
        return zeroifnull(F.max(when(col("at") % 2 == parity, col("name"))))

    pair = struct(get_code(0).alias("left"), get_code(1).alias("right"))
    return encoded.groupBy("row", "width", shiftright("at", 1).alias("at")).agg(
        pair.alias("value")
    )


def _bucket(*columns: str) -> Column:
    """Hash the columns into one of 2**40 buckets, leaving 23 bits of each code for the rank."""
    return shiftrightunsigned(xxhash64(*columns), 24)
