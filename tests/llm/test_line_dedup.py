"""Test the incremental line index against a full recount after every change."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rollforward.llm.cuckoo import CuckooFilter, may_contain
from rollforward.llm.line_dedup import LineIndex, dedupe_lines
from tests.comparing import assert_same_rows
from tests.llm.by_loop import without_frequent_lines
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    assign_random_ids,
    with_conflicting_columns,
)


def pages(rng: random.Random, count: int, num_distinct_lines: int) -> list[str]:
    def generate_line() -> str:
        key = rng.choice(["line", "LINE", "líne", "LÍNE"]) + str(
            rng.randrange(num_distinct_lines)
        )
        return rng.choice([key, f" {key}\r", f"\t{key} ", " "])

    return [
        "\n".join(generate_line() for _ in range(rng.randrange(12)))
        for _ in range(count)
    ]


def test_removes_frequent_lines_from_all_documents(spark, spread_out):
    long_text = "\n".join(f"line{number}" for number in range(50_000))
    docs = assign_random_ids(
        [
            *pages(random.Random(1), 80, 40),
            *EDGE_CASE_TEXTS * 3,
            "thrice\nthrice\nthrice",
            long_text,
        ]
    )
    assert_same_rows(
        dedupe_lines(create_docs_df(spark, docs), 3, shards=5),
        without_frequent_lines(docs, 3),
    )


def test_insertions_replacements_and_deletions_are_reversible(spark, tmp_path):
    rng = random.Random(2)
    docs = assign_random_ids(["menu"] * 3 + pages(rng, 120, 60))
    docs_df = create_docs_df(spark, docs)
    updated_docs = [(doc_id, "line1\nnew") for doc_id, _ in docs[:20]]

    def assert_holds(index: LineIndex, indexed_docs: list, **options: int) -> None:
        assert_same_rows(
            index.drop_frequent_lines(docs_df, **options),
            without_frequent_lines(docs, 3, indexed_docs),
        )

    small_index = LineIndex.empty(spark, min_docs=3, shards=1).insert(
        create_docs_df(spark, docs[:3])
    )
    full_index = small_index.insert(docs_df)
    assert len(full_index.filters.first().slots) > len(
        small_index.filters.first().slots
    )
    assert_holds(full_index, docs, broadcast_bytes=0)

    updated_index = full_index.save(str(tmp_path / "index")).insert(
        create_docs_df(spark, updated_docs + docs[20:30])
    )
    assert_holds(updated_index, updated_docs + docs[20:])

    deletes_df = create_docs_df(spark, [*docs[3:], (7, "unknown"), (None, None)])
    reverted_index = full_index.delete(deletes_df).delete(deletes_df)
    assert_holds(reverted_index, docs[:3])
    assert sum(map(bool, reverted_index.filters.first().slots)) == 1


def test_duplicate_rows_null_ids_and_extra_columns(spark):
    docs = [
        (1, "a\nb"),
        (1, "a\nb"),
        (1, "c\nb"),
        (2, "c\nd"),
        (None, "d\nC\na"),
        (None, "d"),
    ]
    cleaned_df = dedupe_lines(with_conflicting_columns(create_docs_df(spark, docs)), 2)
    assert_same_rows(
        cleaned_df.select("doc_id", "text", "n_lines", "n_dropped"),
        without_frequent_lines(docs, 2),
    )
    assert cleaned_df.select(
        "lines", "dropped", "doc", "`a.b`"
    ).distinct().collect() == [("extra",) * 4]


def test_empty_table(spark):
    assert dedupe_lines(create_docs_df(spark, [])).collect() == []


def test_nearly_full_cuckoo_filter_removes_only_deleted_keys(spark):
    rng = random.Random(3)
    keys = [rng.randrange(-(2**63), 2**63) for _ in range(3800)]
    cuckoo = CuckooFilter([0] * 4096)
    assert all(map(cuckoo.insert, keys))
    for key in keys[:1900]:
        cuckoo.delete(key)
    filter_df = spark.createDataFrame(
        [(cuckoo.slots, keys)], "slots array<smallint>, keys array<bigint>"
    )
    (matched_keys,) = filter_df.select(
        F.filter("keys", lambda key: may_contain(col("slots"), key))
    ).first()
    assert set(keys[1900:]) <= set(matched_keys) and len(matched_keys) < 1905
    with pytest.raises(KeyError):
        CuckooFilter.holding([]).delete(1)
