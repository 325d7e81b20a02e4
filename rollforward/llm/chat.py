"""Chat training examples from multi-party dialogues, by giving the assistant's part to each participant in turn.

Examples are rendered in ChatML with built-in functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count_if,
    explode,
    floor,
    least,
    length,
    lit,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

START, END = "<|im_start|>", "<|im_end|>"
SYSTEM, UNKNOWN = "system", "unknown"


def build_speaker_examples(
    turns: DataFrame, segment_turns: int | None = None, context_turns: int = 0
) -> DataFrame:
    """One example for each participant of each dialogue in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``role`` names the speaker. In an example, its ``speaker`` is the assistant, the other participants are users
    with their names, and ``system`` turns stay as they are. The result has:

    - ``conv_id``, ``segment`` and ``speaker``: the example's key.
    - ``messages``: the ``role``, ``name`` and ``content`` of each turn, and whether it is ``trained`` on.
    - ``text``: the rendered dialogue.
    - ``loss_spans``: the mask, as half-open ranges of code points from 0 that cover what the assistant says and
      its end marker. ``n_loss_chars`` is their total length.

    Every example holds its whole dialogue, however long, and ``segment`` is 0. A caller who needs shorter examples
    can ask for consecutive segments of ``segment_turns`` spoken turns, each rendered for those who speak in it. A
    segment repeats all earlier system turns and the ``context_turns`` spoken turns before it, outside the mask.

    A row that is repeated whole is one turn, and turns with one number are ordered by speaker and text. Turns
    without a number come last. A null role is the speaker ``unknown``, and a null text is empty. Rows without
    a ``conv_id`` belong to no dialogue, and a dialogue with only system turns has no one to train: neither gives an
    example. ``<|`` in a name or text becomes ``< |``, so that no input can forge a marker.
    """
    if (segment_turns is not None and segment_turns < 1) or context_turns < 0:
        raise ValueError(
            "segment_turns must be positive, and context_turns must not be negative"
        )
    said = struct(
        col("turn").isNull().alias("unnumbered"),
        "turn",
        coalesce("role", lit(UNKNOWN)).alias("speaker"),
        coalesce("text", lit("")).alias("content"),
    )
    gathered = (
        turns.filter(col("conv_id").isNotNull())
        .groupBy("conv_id")
        .agg(collect_set(said).alias("turns"))
    )
    # All later steps stay within a dialogue, so the texts are shuffled only once.
    rows = _split_into_segments(
        gathered.select("conv_id", explode("turns").alias("said")),
        segment_turns,
        context_turns,
    )
    key = ["conv_id", "segment"]
    earlier = (
        Window.partitionBy(*key)
        .orderBy("said")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = F.sum(
        length(_render_message(_build_message(col("said"), lit(False))))
    ).over(earlier)
    placed = rows.select(
        *key, col("said").withField("offset", coalesce(offset, lit(0))).alias("said")
    )
    dialogues = placed.groupBy(*key).agg(
        sort_array(collect_list("said")).alias("turns")
    )

    participants = array_remove(
        array_distinct(F.filter("turns", lambda turn: ~turn.is_context).speaker), SYSTEM
    )
    messages = transform("turns", lambda turn: _build_message(turn, _is_own_turn(turn)))
    return (
        dialogues.withColumn("speaker", explode(participants))
        .select(
            *key,
            "speaker",
            messages.alias("messages"),
            _loss_spans(col("turns")).alias("loss_spans"),
        )
        .withColumn("text", array_join(transform("messages", _render_message), ""))
        .select(*key, "speaker", "messages", "text", "loss_spans")
        .withColumn(
            "n_loss_chars",
            aggregate("loss_spans", lit(0), lambda n, span: n + span.end - span.start),
        )
    )


def _split_into_segments(
    rows: DataFrame, segment_turns: int | None, context_turns: int
) -> DataFrame:
    """Each distinct turn once for every ``segment`` that shows it. In all but the first, it ``is_context``."""
    if segment_turns is None:
        placed = rows.withColumns(
            dict.fromkeys(["home", "segment"], lit(0).cast("bigint"))
        )
    else:
        dialogue = Window.partitionBy("conv_id")
        is_system = col("said.speaker") == SYSTEM
        spoken = count_if(~is_system)
        rank = spoken.over(
            dialogue.orderBy("said").rowsBetween(Window.unboundedPreceding, -1)
        )
        last = floor((spoken.over(dialogue) - 1) / segment_turns)
        home, reach = (
            least(floor((rank + ahead) / segment_turns), last)
            for ahead in (0, context_turns)
        )
        ranked = rows.withColumns(
            {"home": home, "reach": when(is_system, last).otherwise(reach)}
        )
        placed = ranked.withColumn("segment", explode(sequence("home", "reach")))
    return placed.withColumn(
        "said", col("said").withField("is_context", col("segment") > col("home"))
    )


def _is_own_turn(turn: Column) -> Column:
    return turn.speaker == col("speaker")


def _build_message(turn: Column, is_own: Column) -> Column:
    """A turn as its own speaker sees it, or as any other does."""
    is_system = turn.speaker == SYSTEM
    return struct(
        when(is_own, "assistant")
        .when(is_system, SYSTEM)
        .otherwise("user")
        .alias("role"),
        when(
            ~is_own & ~is_system,
            regexp_replace(_escape_special_tokens(turn.speaker), r"\s+", "_"),
        ).alias("name"),
        _escape_special_tokens(turn.content).alias("content"),
        (is_own & ~turn.is_context).alias("trained"),
    )


def _render_header(message: Column) -> Column:
    return concat(
        lit(START), concat_ws(" name=", message["role"], message["name"]), lit("\n")
    )


def _render_message(message: Column) -> Column:
    return concat(_render_header(message), message.content, lit(f"{END}\n"))


def _loss_spans(turns: Column) -> Column:
    """The mask of the example's ``speaker``, in time linear in the dialogue's length.

    A turn's ``offset`` is where it would start if no one were the assistant. Each of the speaker's own turns has
    another header than that, which moves all that follows by the same amount.
    """

    def span(turn: Column, number: Column) -> Column:
        own = _build_message(turn, lit(True))
        other = _build_message(turn, lit(False))
        header = length(_render_header(own))
        start = (
            turn.offset + number * (header - length(_render_header(other))) + header
        ).cast("int")
        end = start + length(own.content) + len(END)
        return when(own.trained, struct(start.alias("start"), end.alias("end")))

    return array_compact(transform(F.filter(turns, _is_own_turn), span))


def _escape_special_tokens(text: Column) -> Column:
    return replace(text, lit("<|"), lit("< |"))
