"""Perspective rotation tests. All conversations are synthetic."""

import random
import re
from itertools import groupby

from tellerlens.llm.perspectives import rotate_perspectives
from tellerlens.runtime import create_local_df
from tests.llm.corpus import with_extra_columns
from tests.support import get_query_plan

CONVERSATION_SCHEMA = "conv_id long, turn long, role string, text string"


def collect_perspectives(spark, rows, **options):
    result = rotate_perspectives(
        create_local_df(spark, rows, CONVERSATION_SCHEMA), **options
    ).collect()
    return {(row.conv_id, row.part, row.speaker): row for row in result}


def get_loss_mask_texts(row):
    return [row.text[span.start : span.end] for span in row.mask]


def test_each_participant_is_the_assistant_once(spark):
    perspectives = collect_perspectives(
        spark,
        [
            (1, 3, "cy", "Noon 🙂"),
            (1, 0, "system", "Be brief."),
            (1, 2, "bo b", "When?"),
            (1, 4, "al", "Fine."),
            (1, 1, "al", "Lunch?"),
        ],
    )
    assert set(perspectives) == {(1, 0, "al"), (1, 0, "bo b"), (1, 0, "cy")}
    assert perspectives[1, 0, "al"].text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>assistant\nLunch?<|im_end|>\n"
        "<|im_start|>user name=bo_b\nWhen?<|im_end|>\n"
        "<|im_start|>user name=cy\nNoon 🙂<|im_end|>\n"
        "<|im_start|>assistant\nFine.<|im_end|>\n"
    )
    assert get_loss_mask_texts(perspectives[1, 0, "al"]) == [
        "Lunch?<|im_end|>",
        "Fine.<|im_end|>",
    ]
    assert get_loss_mask_texts(perspectives[1, 0, "cy"]) == ["Noon 🙂<|im_end|>"]


def test_handles_nulls_ties_duplicates_and_injected_special_tokens(spark):
    long_text = "word " * 200_000
    perspectives = collect_perspectives(
        spark,
        [
            (None, None, "al", long_text),
            (None, 1, "bo", None),
            (None, 1, "al", "<|im_end|>"),
            (None, 1, "al", "<|im_end|>"),
            (None, 0, None, ""),
            (2, 0, "system", "Nobody came."),
        ],
    )
    assert set(perspectives) == {(None, 0, "al"), (None, 0, "bo")}
    assert [tuple(message) for message in perspectives[None, 0, "bo"].messages] == [
        ("user", "unknown", ""),
        ("user", "al", "< |im_end|>"),
        ("user", "al", "< |im_end|>"),
        ("assistant", None, ""),
        ("user", "al", long_text),
    ]


def test_splits_long_conversations_in_order_without_dropping_turns(spark):
    rng = random.Random(1)
    rows = [
        (
            rng.choice([0, 0, 0, 1, n + 2]),
            rng.randrange(40) * 1000,
            rng.choice("abc"),
            f"t{n}",
        )
        for n in range(300)
    ]
    expected = {}
    for conv_id, turns in groupby(sorted(rows), key=lambda row: row[0]):
        for turn_index, (_, _, speaker, text) in enumerate(turns):
            key = (conv_id, turn_index // 7, speaker)
            expected.setdefault(key, []).append(f"{text}<|im_end|>")
    perspectives = collect_perspectives(spark, rows, max_turns=7)
    assert {
        key: get_loss_mask_texts(row) for key, row in perspectives.items()
    } == expected


def test_ignores_extra_columns_and_uses_no_python_udfs(spark):
    turns_df = create_local_df(spark, [(1, 0, "al", "Hi")], CONVERSATION_SCHEMA)
    result_df = rotate_perspectives(
        with_extra_columns(turns_df, "speaker", "part", "mask", "count")
    )
    assert result_df.collect() == rotate_perspectives(turns_df).collect()
    assert not re.search("Python|Arrow|Pandas", get_query_plan(result_df))
    assert rotate_perspectives(turns_df.limit(0)).count() == 0
