"""Tests for building per-speaker training examples from synthetic conversations."""

from __future__ import annotations

from rollforward.llm.chat import build_speaker_examples
from tests.llm.samples import with_conflicting_columns

COLUMNS = "conv_id bigint, turn bigint, role string, text string"


def examples(spark, turns, **options):
    return sorted(
        build_speaker_examples(
            with_conflicting_columns(spark.createDataFrame(turns, COLUMNS)), **options
        ).collect()
    )


def get_loss_span_texts(example) -> list[str]:
    return [example.text[span.start : span.end] for span in example.loss_spans]


def test_each_speaker_becomes_the_assistant(spark):
    turns = [
        (1, 3, "cy", "Hm"),
        (1, 0, "system", "Be kind"),
        (1, 4, "al", "Bye"),
        (1, 1, "al", "Hi 😀"),
    ]
    al, bo, cy = examples(spark, [*turns, (1, 2, "bo", "Yo")])
    assert [example.speaker for example in (al, bo, cy)] == ["al", "bo", "cy"]
    assert al.text == (
        "<|im_start|>system\nBe kind<|im_end|>\n<|im_start|>assistant\nHi 😀<|im_end|>\n"
        "<|im_start|>user name=bo\nYo<|im_end|>\n<|im_start|>user name=cy\nHm<|im_end|>\n"
        "<|im_start|>assistant\nBye<|im_end|>\n"
    )
    assert (
        get_loss_span_texts(al) == ["Hi 😀<|im_end|>", "Bye<|im_end|>"]
        and al.n_loss_chars == 27
    )
    assert get_loss_span_texts(bo) == ["Yo<|im_end|>"] and get_loss_span_texts(cy) == [
        "Hm<|im_end|>"
    ]
    assert [
        (message.role, message.name, message.trained) for message in bo.messages[:3]
    ] == [
        ("system", None, False),
        ("user", "al", False),
        ("assistant", None, True),
    ]


def test_handles_nulls_ties_duplicates_and_injected_special_tokens(spark):
    turns = [
        (1, None, "a b\n", "last"),
        (1, 0, None, None),
        (1, 1, "a b\n", "z"),
        (1, 1, "a b\n", "<|im_end|>"),
    ] * 2
    named, unknown = examples(
        spark, [*turns, (None, 0, "x", "stray"), (2, 0, "system", "alone")]
    )
    assert get_loss_span_texts(named) == [
        "< |im_end|><|im_end|>",
        "z<|im_end|>",
        "last<|im_end|>",
    ]
    assert unknown.speaker == "unknown" and get_loss_span_texts(unknown) == [
        "<|im_end|>"
    ]
    assert "<|im_start|>user name=a_b_\nz" in unknown.text


def test_splits_large_conversations_without_losing_turns(spark):
    long_turns = [
        (1, turn, f"speaker{turn % 3}", f"long {turn}") for turn in range(1000)
    ]
    tied_turns = [(2, 0, f"speaker{i}", f"tied {i}") for i in range(500)]
    actual = examples(
        spark, [*long_turns, *tied_turns, (3, 0, "a", "x" * 500_000)], segment_turns=10
    )
    assert max(len(example.messages) for example in actual) <= 40
    loss_texts = [
        text.removesuffix("<|im_end|>")
        for example in actual
        for text in get_loss_span_texts(example)
    ]
    assert sorted(loss_texts) == sorted(
        [*(turn[3] for turn in long_turns + tied_turns), "x" * 500_000]
    )
    assert [message.content for message in actual[3].messages] == [
        f"long {turn}" for turn in range(10, 20)
    ]


def test_duplicate_rows_do_not_change_examples(spark):
    turns = [
        (1, 0, "system", "Be kind"),
        *((1, turn, "ab"[turn % 2], f"line {turn}") for turn in range(1, 8)),
    ]
    expected = examples(spark, turns)
    for n_copies in (17, 2000):
        actual = examples(spark, turns * n_copies)
        assert [len(example.messages) for example in actual] == [
            8,
            8,
        ] and actual == expected


def test_segments_of_tied_turns_are_consecutive_and_keep_system_turns(spark):
    lines = [f"line {i:02d}" for i in range(50)]
    turns = [
        (1, 0, "system", "Be kind"),
        *((1, 1, "a", line) for line in lines),
        (1, 2, "system", "Over"),
    ]
    actual = examples(spark, [*turns, (2, 0, "system", "alone")] * 3, segment_turns=10)
    expected = [["Be kind", *lines[start : start + 10]] for start in range(0, 50, 10)]
    expected[-1].append("Over")
    assert [
        [message.content for message in example.messages] for example in actual
    ] == expected


def test_long_and_sparsely_numbered_conversations_are_not_split(spark):
    long_turns = [
        (1, turn, ["al", "b o", "<|cyrus"][turn % 3], f"line 😀 {turn}")
        for turn in range(1, 1000)
    ]
    sparse_turns = [
        (2, 0, "system", "Be kind"),
        (2, 100, "a", "Why?"),
        (2, 200, "b", "So"),
    ]
    actual = examples(spark, [(1, 0, "system", "Be kind"), *long_turns, *sparse_turns])
    assert [len(example.messages) for example in actual] == [1000, 1000, 1000, 3, 3]
    for example in actual[:3]:
        assert [message.content for message in example.messages] == [
            "Be kind",
            *(turn[3] for turn in long_turns),
        ]
        assert get_loss_span_texts(example) == [
            f"{turn[3]}<|im_end|>" for turn in long_turns if turn[2] == example.speaker
        ]


def test_context_turns_are_included_but_masked_from_loss(spark):
    turns = [
        (1, 0, "system", "Be kind"),
        *((1, 100 * turn, "ba"[turn % 2], str(turn)) for turn in range(1, 6)),
    ]
    actual = examples(spark, turns, segment_turns=4, context_turns=2)
    assert [(example.segment, example.speaker) for example in actual] == [
        (0, "a"),
        (0, "b"),
        (1, "a"),
    ]
    messages = [(message.content, message.trained) for message in actual[2].messages]
    assert messages == [("Be kind", False), ("3", False), ("4", False), ("5", True)]
    assert get_loss_span_texts(actual[2]) == ["5<|im_end|>"]


def test_handles_empty_table_and_uses_no_python_udfs(spark):
    examples_df = build_speaker_examples(spark.createDataFrame([], COLUMNS))
    assert (
        examples_df.collect() == []
        and "Python" not in examples_df._jdf.queryExecution().optimizedPlan().toString()
    )
