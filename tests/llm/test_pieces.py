"""Tests that compare the piece encoder and decoder with the sentencepiece library."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from rollforward.llm import pieces
from rollforward.llm.pieces import (
    PieceCodec,
    TokenizerMismatchError,
    decode_pieces,
    encode_pieces,
)
from rollforward.llm.queries import get_piece_model_path
from tests.comparing import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    generate_text,
    with_conflicting_columns,
)

FRAGMENTS = [
    " ",
    "   ",
    "▁",
    "\n",
    "\r",
    "\t",
    *"the ing aa === ); <s> </s> <0x41> é 梦 😀 12".split(),
]
TEXTS = st.text(max_size=40) | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map(
    "".join
)
IDS = st.lists(
    st.integers(0, 300) | st.integers(0, 31_999) | st.sampled_from([0, 1, 2, 28_705]),
    max_size=12,
)


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(Path(get_piece_model_path()).read_bytes())


@settings(database=None, deadline=None, max_examples=400)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4), add_end=st.booleans())
def test_encode_matches_sentencepiece(codec, texts, add_end):
    assert codec.encode(pa.array(texts), add_end).to_pylist() == codec.library.encode(
        texts, add_eos=add_end
    )


@settings(database=None, deadline=None, max_examples=400)
@given(ids=st.lists(IDS, min_size=1, max_size=4))
def test_decode_matches_sentencepiece(codec, ids):
    decoded = codec.decode(pa.array([[5], *ids], pa.list_(pa.int32()))[1:])
    assert decoded.to_pylist() == [
        codec.library.decode(token_ids) if token_ids else "" for token_ids in ids
    ]


def test_full_vocabulary_and_space_runs_match_sentencepiece(codec):
    texts = [*codec.ids, *(f"a{' ' * length}b" for length in range(70))]
    codec.check(pa.array(texts), codec.encode(pa.array(texts), True), True)
    split_char_ids = [[229, 153, 2, 132]]
    assert codec.decode(pa.array(split_char_ids)).to_pylist() == codec.library.decode(
        split_char_ids
    )


def test_only_long_segments_are_merged_individually(monkeypatch):
    merged_segments = []
    original_merge = PieceCodec.merge
    monkeypatch.setattr(
        PieceCodec,
        "merge",
        lambda self, segment: merged_segments.append(segment)
        or original_merge(self, segment),
    )
    codec = PieceCodec(Path(get_piece_model_path()).read_bytes())
    texts = [generate_text(random.Random(2), 5_000), "an" * 200]
    assert codec.encode(pa.array(texts), True).to_pylist() == codec.library.encode(
        texts, add_eos=True
    )
    assert merged_segments == [" " + "an" * 200]


def test_tie_breaking_matches_sentencepiece_across_segment_lengths(codec):
    texts = [
        (pattern * length)[:length]
        for pattern in ("a", "=", " ", "the", "é", "\ufeff", "𐍈")
        for length in range(100)
    ]
    assert (
        codec.check(
            pa.array(texts), codec.encode(pa.array(texts), False), False
        ).to_pylist()
        == texts
    )


def test_check_raises_on_token_id_mismatch(codec):
    with pytest.raises(TokenizerMismatchError):
        codec.check(pa.array(["one"]), codec.encode(pa.array(["two"]), True), True)


def test_mismatch_in_any_text_fails_the_job(spark, monkeypatch):
    def make_faulty_codec(model):
        # Inject an artificial encoding fault to trigger a mismatch.
        codec = PieceCodec(model)
        original_encode = codec.encode
        codec.encode = lambda texts, add_end: original_encode(
            pc.replace_substring(texts, "odd", "even"), add_end
        )
        return codec

    monkeypatch.setattr(pieces, "PieceCodec", make_faulty_codec)
    docs_df = spark.createDataFrame(
        [(0, "plain"), (1, "odd"), (2, "plain")], "doc_id bigint, text string"
    ).coalesce(1)
    with pytest.raises(PythonException, match="gives other ids"):
        encode_pieces(docs_df, get_piece_model_path()).collect()


def test_encodes_and_decodes_edge_case_rows(spark, codec):
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "twice"),
        (20, "twice"),
        (None, generate_text(random.Random(1), 300_000)),
    ]
    encoded_df = encode_pieces(
        with_conflicting_columns(create_docs_df(spark, docs)),
        get_piece_model_path(),
        round_trip=True,
        check_every=1,
    )
    expected = [
        (doc_id, codec.library.encode(text or "", add_eos=True), text or "", "extra")
        for doc_id, text in docs
    ]
    assert_same_rows(encoded_df.select("doc_id", "ids", "decoded", "result"), expected)

    ids_df = spark.createDataFrame(
        [(None,), ([],), ([None, 264, 2],), (expected[7][1],)], "ids array<int>"
    )
    assert [
        row.decoded for row in decode_pieces(ids_df, get_piece_model_path()).collect()
    ] == ["", "", "a", EDGE_CASE_TEXTS[7]]
    assert (
        encode_pieces(create_docs_df(spark, []), get_piece_model_path()).collect() == []
    )
