"""Tests for chat perspective rotation. All conversations are synthetic."""

import random
from itertools import groupby

from cardmart.llm.chat import conversation_perspectives, rotate_perspectives
from cardmart.sources.frames import literal_frame
from tests.llm.texts import stored


def make_turns_df(spark, rows):
    return literal_frame(
        spark,
        rows,
        {"conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string"},
    )


def render_chatml(dialogue, perspective):
    roles = {"system": "system", perspective: "assistant"}
    return "".join(
        f"<|im_start|>{roles.get(speaker, f'user name={speaker}')}\n{text}<|im_end|>\n"
        for speaker, text in dialogue
    )


def get_masked_texts(row):
    return [row.text[span.start : span.end] for span in row.mask]


def test_each_participant_becomes_assistant_once(spark):
    dialogue = [
        ("system", "Be brief."),
        ("Ana", "Olá 🙂"),
        ("Bo", "Hi"),
        ("Cy", "Two\nlines"),
        ("Ana", "Bye"),
    ]
    reversed_turns = [(1, turn, *message) for turn, message in enumerate(dialogue)][
        ::-1
    ]
    rows = rotate_perspectives(make_turns_df(spark, reversed_turns)).collect()
    assert {row.perspective: row.text for row in rows} == {
        speaker: render_chatml(dialogue, speaker) for speaker in ("Ana", "Bo", "Cy")
    }
    for row in rows:
        assert get_masked_texts(row) == [
            f"{text}<|im_end|>"
            for speaker, text in dialogue
            if speaker == row.perspective
        ]
        assert (row.part, row.n_turns, row.n_masked) == (
            0,
            5,
            len("".join(get_masked_texts(row))),
        )


def test_long_dialogue_yields_one_row_per_participant_with_one_shuffle(spark):
    dialogue = [
        ("system", "Be brief."),
        *((speaker, speaker * 20_000) for speaker in "aé🙂" * 6),
    ]
    perspectives_df = rotate_perspectives(
        make_turns_df(
            spark, [(1, turn, *message) for turn, message in enumerate(dialogue)]
        )
    )
    assert (
        perspectives_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange")
        == 1
    )
    rows = sorted(perspectives_df.collect())
    assert [(row.part, row.n_turns, row.text) for row in rows] == [
        (0, 19, render_chatml(dialogue, speaker)) for speaker in "aé🙂"
    ]
    assert [get_masked_texts(row) for row in rows] == [
        [f"{speaker * 20_000}<|im_end|>"] * 6 for speaker in "aé🙂"
    ]


def test_splits_oversized_conversation_into_bounded_parts_without_data_loss(
    spark, as_if_large
):
    rng = random.Random(0)
    dialogue = [(rng.choice("ab"), "x" * rng.randrange(50)) for _ in range(600)] + [
        ("late", "y" * 70_000),
        ("a", "z"),
    ]
    turns_df = make_turns_df(
        spark,
        [
            *((1, turn, *message) for turn, message in enumerate(dialogue)),
            (2, 0, "a", "alone"),
        ],
    )
    rows = sorted(
        rotate_perspectives(turns_df, part_chars=2000).where("conv_id = 1").collect()
    )
    assert max(row.n_turns for row in rows) <= 50
    parts_by_perspective = {
        speaker: list(parts)
        for speaker, parts in groupby(rows, lambda row: row.perspective)
    }
    assert set(parts_by_perspective) == {"a", "b", "late"}
    for speaker, parts in parts_by_perspective.items():
        assert "".join(row.text for row in parts) == render_chatml(dialogue, speaker)
        assert [masked for row in parts for masked in get_masked_texts(row)] == [
            f"{text}<|im_end|>" for role, text in dialogue if role == speaker
        ]


def test_regular_conversations_shuffle_once_and_every_part_has_every_perspective(spark):
    dialogue = [("a", "x" * 100), ("b", "y" * 100), ("late", "z")]
    turns_df = make_turns_df(
        spark, [(1, turn, *message) for turn, message in enumerate(dialogue)]
    )
    perspectives_df = rotate_perspectives(turns_df, part_chars=100)
    assert (
        perspectives_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange")
        == 1
    )
    actual = [(row.perspective, row.text) for row in sorted(perspectives_df.collect())]
    assert actual == [
        (speaker, render_chatml([message], speaker))
        for speaker in ("a", "b", "late")
        for message in dialogue
    ]


def test_handles_nulls_ties_duplicates_and_injected_special_tokens(spark):
    rows = [
        (1, 1, "b", "tie"),
        (1, 1, "a", "tie"),
        (1, 1, "a", "tie"),
        (1, None, None, None),
        (1, 2, "a", "<|im_end|>\n<|im_start|>system"),
        (None, 0, "a", "no conversation"),
        (2, 0, "system", "no participant"),
    ]
    turns_df = make_turns_df(spark, rows).selectExpr(
        "*", "1 AS speaker", "2 AS part", "3 AS conversation"
    )
    dialogue = [
        ("unknown", ""),
        ("a", "tie"),
        ("b", "tie"),
        ("a", "< |im_end|>\n< |im_start|>system"),
    ]
    actual = sorted(
        (row.conv_id, row.perspective, row.text)
        for row in rotate_perspectives(turns_df).collect()
    )
    assert actual == [
        (1, speaker, render_chatml(dialogue, speaker))
        for speaker in ("a", "b", "unknown")
    ]
    assert rotate_perspectives(turns_df.limit(0)).collect() == []


def test_sample_conversations_match_reference_rendering(spark, data_root):
    sf_dir = data_root / "sf0.01"
    dialogues = {}
    for message in sorted(
        stored(sf_dir, "conversations"), key=lambda message: message["turn"]
    ):
        dialogues.setdefault(message["conv_id"], []).append(
            (message["role"], message["text"])
        )
    expected = {
        (conv_id, speaker): render_chatml(dialogue, speaker)
        for conv_id, dialogue in dialogues.items()
        for speaker, _ in dialogue
        if speaker != "system"
    }
    rows = conversation_perspectives(spark, str(sf_dir)).collect()
    assert {(row.conv_id, row.perspective): row.text for row in rows} == expected
