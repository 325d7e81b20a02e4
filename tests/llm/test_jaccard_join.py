"""Tests that check the trie-based Jaccard join against a brute-force pairwise comparison."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollforward.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from rollforward.llm.set_trie import SetTrie
from tests.comparing import assert_same_rows
from tests.llm import by_loop
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    apply_random_edits,
    assign_random_ids,
    generate_text,
    with_conflicting_columns,
)

SETS = st.lists(st.frozensets(st.integers(0, 11), min_size=1), min_size=1, max_size=12)


@settings(database=None, deadline=None, max_examples=300)
@given(SETS, SETS, st.integers(1, 100))
def test_trie_search_matches_brute_force(indexed_sets, probe_sets, percent):
    trie = SetTrie([np.array(sorted(tokens)) for tokens in indexed_sets])
    matches = trie.matches([np.array(sorted(tokens)) for tokens in probe_sets], percent)
    actual = [
        (set_id, *match)
        for set_id, probe_ids, overlaps in matches
        for match in zip(probe_ids, overlaps)
    ]
    assert sorted(actual) == [
        (set_id, probe_id, len(indexed_set & probe_set))
        for set_id, indexed_set in enumerate(indexed_sets)
        for probe_id, probe_set in enumerate(probe_sets)
        if 100 * len(indexed_set & probe_set) >= percent * len(indexed_set | probe_set)
    ]


def corpus(seed: int) -> list[str | None]:
    """Generate pairs on both sides of the threshold, an edit chain, a large near-duplicate cluster and a shared passage."""
    rng = random.Random(seed)
    passage = generate_text(rng, 60)
    duplicated_text = generate_text(rng, 150)
    edit_chain = [generate_text(rng, 200)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 3))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A B",
        "a b",
        "a b c",
        *edit_chain,
        *[duplicated_text] * 20,
    ]
    texts += [
        apply_random_edits(rng, duplicated_text, rng.randrange(8)) for _ in range(90)
    ]
    for length in [*range(5, 200, 5), 6000]:
        text = generate_text(rng, length)
        texts += [
            text,
            apply_random_edits(rng, text, 1 + length // 40).upper(),
            f"{passage} {generate_text(rng, length // 10)}",
        ]
    return texts


@pytest.mark.parametrize(
    ("words", "percent", "block_shingles"),
    [(4, 85, 2048), (5, 80, 1 << 17), (2, 50, 4096)],
)
def test_components_and_pairs_match_brute_force(spark, words, percent, block_shingles):
    docs = assign_random_ids(corpus(percent))
    join = JaccardJoin(create_docs_df(spark, docs), words, percent, block_shingles)
    components_df = join.components().select("doc_id", "n_shingles", "component_id")
    assert_same_rows(components_df, by_loop.components(docs, words, percent))

    shingle_sets = by_loop.build_shingle_sets(docs, words)
    min_id_by_shingles = {
        shingles: doc_id
        for doc_id, shingles in sorted(shingle_sets.items(), reverse=True)
        if shingles
    }
    assert_same_rows(
        join.classes(),
        [
            (
                doc_id,
                len(shingle_sets[doc_id]),
                min_id_by_shingles.get(shingle_sets[doc_id], doc_id),
            )
            for doc_id in shingle_sets
        ],
    )
    assert_same_rows(
        join.pairs(),
        by_loop.find_similar_pairs(
            {doc_id: shingle_sets[doc_id] for doc_id in min_id_by_shingles.values()},
            percent,
        ),
    )


def test_threshold_is_inclusive_and_edge_case_rows_are_handled(spark, spread_out):
    def make_range_text(start: int, stop: int) -> str:
        return " ".join(map(str, range(start, stop)))

    retained_rows = [
        (1, make_range_text(0, 24)),
        (3, make_range_text(100, 124)),
        (4, make_range_text(100, 119)),
        (5, ""),
        (6, None),
        (1, "x"),
    ]
    duplicate_rows = [
        (2, make_range_text(0, 20)),
        (1, make_range_text(0, 24)),
        (None, make_range_text(100, 124)),
    ]
    deduped_df = drop_near_duplicates(
        with_conflicting_columns(
            create_docs_df(spark, [*duplicate_rows, *retained_rows, (None, "y")])
        )
    )
    assert_same_rows(
        deduped_df,
        with_conflicting_columns(create_docs_df(spark, [*retained_rows, (None, "y")])),
    )


def test_handles_empty_table(spark):
    join = JaccardJoin(create_docs_df(spark, []))
    assert join.components().collect() == join.pairs().collect() == []
