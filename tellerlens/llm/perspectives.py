"""Convert multi-party conversations into chat transcripts, one per participant perspective."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    floor,
    isnull,
    length,
    lit,
    regexp_replace,
    replace,
    sort_array,
    struct,
    transform,
    when,
)

from tellerlens.llm.common import broadcast_if_small
from tellerlens.operators.ranking import POSITION, with_position

SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"

# ChatML special tokens that delimit a message.
START, END = "<|im_start|>", "<|im_end|>"


def rotate_perspectives(
    turns: DataFrame, speaker_col: str = "role", max_turns: int = 512
) -> DataFrame:
    """Render each conversation once per participant, with that participant as the assistant.

    `turns` must have `conv_id`, `turn`, `text` and the column named by `speaker_col`. The result
    has `conv_id`, `part`, `speaker` and:
    - `messages`: an ordered array of `role`, `name` and `content`. Other participants become users
      named after their speaker; turns from the speaker `system` remain system messages.
    - `text`: the messages in ChatML. `<|` is escaped as `< |` to prevent special token injection.
    - `mask`: loss mask spans covering the content and end token of each assistant message, as
      `start` and `end` offsets (zero-based code points, end exclusive).

    Conversations are split into parts of `max_turns` turns, numbered from 0, to bound the size of
    each aggregation group. Participants are determined per part.

    Null text is treated as empty. A null speaker becomes the user `unknown` and is never the
    assistant, so a part with only null and system speakers produces no rows. Null turn numbers sort
    last, ties are broken by speaker and text, and duplicate rows produce duplicate messages. A null
    `conv_id` is a regular grouping key. Other columns are ignored; empty input gives empty output.
    """
    normalized = turns.select(
        "conv_id",
        isnull("turn").alias("unnumbered"),
        "turn",
        col(speaker_col).alias("speaker"),
        coalesce("text", lit("")).alias("text"),
    )
    order_cols = ["unnumbered", "turn", "speaker", "text"]
    conversations = (
        _with_part_number(normalized, order_cols, max_turns)
        .groupBy("conv_id", "part")
        .agg(sort_array(collect_list(struct(*order_cols))).alias("turns"))
    )
    participants = array_distinct(
        F.filter("turns.speaker", lambda name: name != SYSTEM)
    )
    messages = transform("turns", lambda turn: _build_message(turn, col("speaker")))
    return (
        conversations.withColumn("speaker", explode(participants))
        .select("conv_id", "part", "speaker", messages.alias("messages"))
        .withColumn("text", concat_ws("", transform("messages", _render_message)))
        .withColumn("mask", _build_loss_mask(col("messages")))
    )


def _with_part_number(
    turns: DataFrame, order_cols: list[str], max_turns: int
) -> DataFrame:
    """Add `part`. Only oversized conversations are ranked, using a range-partitioned sort."""
    turn_counts = turns.groupBy(col("conv_id").alias("long_id")).count()
    oversized_ids = broadcast_if_small(
        turn_counts.filter(col("count") > max_turns).select("long_id")
    )
    join_condition = col("conv_id").eqNullSafe(col("long_id"))
    single_part = turns.join(oversized_ids, join_condition, "left_anti").withColumn(
        "part", lit(0).cast("long")
    )
    if oversized_ids.isEmpty():
        return single_part
    ranked = with_position(
        turns.join(oversized_ids, join_condition, "left_semi"),
        order_cols,
        ["conv_id"],
        "long",
    )
    multi_part = ranked.withColumn("part", floor((col(POSITION) - 1) / max_turns)).drop(
        POSITION
    )
    return single_part.unionByName(multi_part)


def _build_message(turn: Column, assistant: Column) -> Column:
    speaker = turn["speaker"]
    role = when(speaker == SYSTEM, SYSTEM).when(speaker == assistant, "assistant")
    name = regexp_replace(coalesce(speaker, lit(UNKNOWN_SPEAKER)), r"[\s<|>]", "_")
    return struct(
        coalesce(role, lit("user")).alias("role"),
        when(role.isNull(), name).alias("name"),
        replace(turn["text"], lit("<|"), lit("< |")).alias("content"),
    )


def _render_header(message: Column) -> Column:
    return concat(
        lit(START), concat_ws(" name=", message["role"], message["name"]), lit("\n")
    )


def _render_message(message: Column) -> Column:
    return concat(_render_header(message), message["content"], lit(f"{END}\n"))


def _build_loss_mask(messages: Column) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["length"] + length(_render_header(message))
        end = start + length(message["content"]) + len(END)
        appended_spans = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(message["role"] == "assistant", appended_spans).otherwise(
            acc["spans"]
        )
        return struct((end + 1).alias("length"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start: int, end: int>>")
    initial_state = struct(lit(0).alias("length"), empty_spans.alias("spans"))
    return aggregate(messages, initial_state, accumulate_spans)["spans"]
