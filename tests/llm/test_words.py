"""Test word tokenization and hashing against a pure-Python reference on arbitrary texts."""

from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rollforward.llm.words import (
    TokenizedTexts,
    sliding_reduce,
    iter_text_slices,
    enumerate_windows,
)
from tests.llm.by_loop import build_ngrams, split_words

TEXTS = st.lists(
    st.none() | st.text("ab \t\n\x0b\x0c\r\x00\x08\x0e\u00a0é😀", max_size=60),
    min_size=1,
    max_size=6,
)


def is_one_to_one(values: list, hashes: list) -> bool:
    return (
        len(set(values))
        == len(set(hashes))
        == len(set(zip(values, hashes, strict=True)))
    )


@settings(database=None, deadline=None)
@given(TEXTS, st.integers(1, 7))
def test_tokens_match_reference_and_ngram_hashes_are_one_to_one(texts, ngram_size):
    tokenized = TokenizedTexts(pa.array(["skipped", *texts], pa.string())[1:])
    tokens = [
        tokenized.data[start:end].tobytes().decode()
        for start, end in zip(tokenized.starts, tokenized.ends)
    ]
    assert tokens == [word for text in texts for word in split_words(text)]
    assert tokenized.counts.tolist() == [len(split_words(text)) for text in texts]

    expected = [
        ngram for text in texts for ngram in build_ngrams(split_words(text), ngram_size)
    ]
    assert is_one_to_one(
        expected,
        sliding_reduce(tokenized.hashes(), ngram_size)[
            enumerate_windows(tokenized.counts, ngram_size)[1]
        ].tolist(),
    )


def test_long_token_hashes_depend_on_every_byte_and_its_position():
    tokens = ["a" * position + "b" + "a" * (40 - position) for position in range(41)]
    tokens += ["a" * length for length in range(1, 41)] + [
        "a" + "\x00" * length for length in range(1, 20)
    ]
    assert is_one_to_one(
        tokens, TokenizedTexts(pa.array([" ".join(tokens)])).hashes().tolist()
    )


def test_slices_cover_every_text_once():
    texts = pa.array(["a" * 5, None, "b" * 100, "", "c" * 7, "d"])
    assert [
        text
        for row_slice in iter_text_slices(texts, 8)
        for text in texts[row_slice].to_pylist()
    ] == texts.to_pylist()
    assert list(iter_text_slices(pa.array([], pa.string()))) == []
