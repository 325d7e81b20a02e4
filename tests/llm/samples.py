"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.llm.by_loop import Docs

# Column names that the operators use internally or in their output, plus one that needs quoting.
CONFLICTING_COLUMNS = """row doc row_key text_hash key value count kept score rate ids result lines dropped spans node component
label features host rule verdict segment part said speaker n_words n_lines fit draw language a.b""".split()

# Null, empty and blank texts, uncommon ASCII whitespace, Unicode-only whitespace, and non-ASCII characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\n\n",
    "a",
    "one\x0btwo\x0cthree\r\nfour ",
    "no\u00a0break\u2003em\x85next\x1cfile\x00nul",
    "ÉCOLE İstanbul Straße 😀 梦 e\u0301",
    "école İstanbul STRAßE 😀 梦 e\u0301",
    "x" * 70_000,
]


def generate_text(
    rng: random.Random, n_words: int, vocab_size: int = 2000, stem: str = "w"
) -> str:
    """Generate random text whose word frequencies approximately follow Zipf's law."""
    return " ".join(f"{stem}{int(vocab_size ** rng.random())}" for _ in range(n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with words randomly replaced, inserted or deleted."""
    words = text.split(" ")
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [
            f"edit{rng.randrange(50)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def assign_random_ids(texts: list[str | None], seed: int = 0) -> Docs:
    """Assign each text a unique random ID, which may be negative."""
    ids = random.Random(seed).sample(range(-len(texts), 2 * len(texts)), len(texts))
    return [(doc_id * 2**40, text) for doc_id, text in zip(ids, texts)]


def create_docs_df(spark: SparkSession, docs: Docs) -> DataFrame:
    return spark.createDataFrame(docs, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))
