"""Chat formatting with perspective rotation, using only built-in Spark functions.

A multi-party conversation produces one training text per participant. That participant takes the assistant role,
the others become named users, and the loss mask covers only the assistant's turns.
"""

import re
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    expr,
    flatten,
    floor,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
)
from pyspark.sql.window import Window

from cardmart.llm.columns import let, null_to_empty
from cardmart.llm.corpus import read_table
from cardmart.llm.spans import prefix_scan
from cardmart.operators.skew import SkewedKeys, find_skewed_keys, salted_join
from cardmart.operators.timeline import Timeline, running_sum

SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"

# Estimated markup overhead per turn, used when sizing parts.
_MARKUP_CHARS = 40

# Without `part_chars`, conversations are rendered in parts of this size and then merged.
_RENDERED_CHARS = 1 << 17


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: `opening`, role, newline, text, `closing`, newline. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    assistant: str = "assistant"
    named_user: str = "user name="

    def defuse(self, text: Column) -> Column:
        """Escape literal turn markers in `text` by inserting a space, so they cannot open or close a turn."""
        marker_pattern = f"{re.escape(self.opening)}|{re.escape(self.closing)}"
        return regexp_replace(text, f"(?s)(?={marker_pattern}).", "$0 ")


def conversation_perspectives(spark: SparkSession, location: str) -> DataFrame:
    """Render every conversation with each participant in turn as the assistant, including loss masks."""
    rendered_df = rotate_perspectives(read_table(spark, location, "conversations"))
    return rendered_df.withColumn(
        "mask",
        expr("array_join(transform(mask, m -> concat(m.start, ':', m.end)), ',')"),
    )


def rotate_perspectives(
    df: DataFrame,
    conversation_column: str = "conv_id",
    order_column: str = "turn",
    speaker_column: str = "role",
    text_column: str = "text",
    template: ChatTemplate = ChatTemplate(),
    part_chars: int | None = None,
) -> DataFrame:
    """Render one row per conversation, `perspective` and `part`, with `text`, `mask`, `n_turns` and `n_masked`.

    The mask lists the code point ranges to train on: each assistant message and its closing marker. `n_masked` counts
    the characters in those ranges. By default, a conversation of any length produces one row per participant, as
    part 0. If it may be too large for one row, set `part_chars` to split it at turn boundaries after about that many
    characters. Concatenating the parts in ascending order gives the full text. Turns are shuffled once, except in
    skewed conversations with too many turns for one task.

    The `system` speaker keeps its role and has no perspective, so a system-only conversation produces no rows. Null
    or blank speakers become `unknown`, null text is treated as empty, and turns with a null conversation id are
    dropped. Identical turns are deduplicated. Null turn numbers sort first, and ties are broken by speaker, then
    text. All other columns are dropped.
    """
    speaker = trim(regexp_replace(null_to_empty(speaker_column), r"\s+", " "))
    turns_df = df.where(col(conversation_column).isNotNull()).select(
        col(conversation_column).alias("conversation"),
        col(order_column).alias("turn"),
        template.defuse(when(speaker != "", speaker).otherwise(UNKNOWN_SPEAKER)).alias(
            "speaker"
        ),
        template.defuse(null_to_empty(text_column)).alias("text"),
    )
    skewed_keys = find_skewed_keys(turns_df, "conversation")
    expanded_df = _expand_perspectives(
        turns_df.where(~skewed_keys.selects()), part_chars or _RENDERED_CHARS
    )
    if skewed_keys.values:
        skewed_df = _expand_skewed_perspectives(
            turns_df.where(skewed_keys.selects()),
            skewed_keys,
            part_chars or _RENDERED_CHARS,
        )
        expanded_df = expanded_df.unionByName(skewed_df)

    expanded_df = expanded_df.withColumn(
        "pieces",
        transform(
            "turns", lambda turn: _render_turn(turn, col("perspective"), template)
        ),
    )
    parts_df = expanded_df.withColumn("mask", _build_loss_mask(col("pieces"))).select(
        "conversation",
        "perspective",
        "part",
        array_join(
            transform("pieces", lambda p: concat(p["header"], p["body"], lit("\n"))), ""
        ).alias("text"),
        "mask",
        size("pieces").alias("n_turns"),
        expr(
            "aggregate(mask, 0, (total, span) -> total + span.end - span.start)"
        ).alias("n_masked"),
    )
    return (parts_df if part_chars else _merge_parts(parts_df)).withColumnRenamed(
        "conversation", conversation_column
    )


def _merge_parts(parts_df: DataFrame) -> DataFrame:
    """Merge parts into one row per conversation and perspective, shifting each mask by its part's text offset."""

    def shift_mask(mask: Column, offset: Column) -> Column:
        return transform(
            mask,
            lambda span: struct(
                *((span[field] + offset).alias(field) for field in ("start", "end"))
            ),
        )

    part_offsets = prefix_scan(transform("parts.text", lambda text: length(text)), add)
    mask = let(
        part_offsets,
        lambda offsets: flatten(
            transform("parts.mask", lambda spans, i: shift_mask(spans, offsets[i]))
        ),
    )
    counts = (F.sum(name).cast("int").alias(name) for name in ("n_turns", "n_masked"))
    sorted_parts = sort_array(collect_list(struct("part", "text", "mask"))).alias(
        "parts"
    )
    merged_df = parts_df.groupBy("conversation", "perspective").agg(
        F.min("part").alias("part"), sorted_parts, *counts
    )
    return merged_df.withColumns(
        {"text": array_join("parts.text", ""), "mask": mask}
    ).select(parts_df.columns)


def _expand_perspectives(turns_df: DataFrame, part_chars: int) -> DataFrame:
    """Explode each part into one row per `perspective`. All steps reuse the same partitioning by conversation."""
    parts_df = _split_into_parts(
        turns_df.repartition("conversation"), SkewedKeys("conversation"), part_chars
    )
    speakers = collect_set(array_distinct("turns.speaker")).over(
        Window.partitionBy("conversation")
    )
    parts_df = parts_df.withColumn(
        "perspective", array_except(flatten(speakers), lit([SYSTEM]))
    )
    return parts_df.withColumn("perspective", explode("perspective"))


def _expand_skewed_perspectives(
    turns_df: DataFrame, skewed_keys: SkewedKeys, part_chars: int
) -> DataFrame:
    """Return one row per part and `perspective`, using a salted join to spread skewed conversations across tasks."""
    participants_df = turns_df.where(col("speaker") != SYSTEM).selectExpr(
        "conversation", "speaker AS perspective"
    )
    return salted_join(
        _split_into_parts(turns_df, skewed_keys, part_chars),
        participants_df.distinct(),
        skewed_keys,
        spread_by=["part"],
    )


def _split_into_parts(
    turns_df: DataFrame, skewed_keys: SkewedKeys, part_chars: int
) -> DataFrame:
    """Deduplicate turns and group them into a sorted `turns` array per `conversation` and `part`."""
    turn_chars = length("speaker") + length("text") + _MARKUP_CHARS
    timeline = Timeline.of(
        turns_df.distinct(), "conversation", ["turn", "speaker", "text"], skewed_keys
    )
    cumulative_df = timeline.with_running(reach=running_sum(turn_chars)).rows()
    return cumulative_df.groupBy(
        "conversation", floor((col("reach") - turn_chars) / part_chars).alias("part")
    ).agg(sort_array(collect_list(struct("turn", "speaker", "text"))).alias("turns"))


def _render_turn(turn: Column, perspective: Column, template: ChatTemplate) -> Column:
    is_assistant = turn["speaker"] == perspective
    role = when(is_assistant, template.assistant).when(
        turn["speaker"] == SYSTEM, SYSTEM
    )
    role = role.otherwise(concat(lit(template.named_user), turn["speaker"]))
    return struct(
        concat(lit(template.opening), role, lit("\n")).alias("header"),
        concat(turn["text"], lit(template.closing)).alias("body"),
        is_assistant.alias("is_own"),
    )


def _build_loss_mask(rendered_turns: Column) -> Column:
    def add_turn(acc: Column, turn: Column) -> Column:
        start = acc["length"] + length(turn["header"])
        end = start + length(turn["body"])
        extended_mask = array_append(
            acc["mask"], struct(start.alias("start"), end.alias("end"))
        )
        mask = when(turn["is_own"], extended_mask).otherwise(acc["mask"])
        return struct((end + 1).alias("length"), mask.alias("mask"))

    empty_mask = array().cast("array<struct<start: int, end: int>>")
    return aggregate(
        rendered_turns,
        struct(lit(0).alias("length"), empty_mask.alias("mask")),
        add_turn,
    )["mask"]
