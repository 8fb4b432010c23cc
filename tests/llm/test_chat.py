"""Tests for prefix-target examples and marker escaping. All conversations are synthetic."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from hectoscope.functions.frames import literal_frame
from hectoscope.llm.chat import (
    ChatTemplate,
    prefix_target_examples,
    extract_trainable_text,
)
from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows, assert_same_table, get_physical_plan


def make_turns_df(spark, rows):
    columns = {"conv_id": "long", "turn": "long", "role": "string", "text": "string"}
    return with_conflicting_columns(literal_frame(spark, rows, **columns))


def test_builds_one_example_per_reply_with_preceding_turns(spark):
    rows = [
        (1, 3, "assistant", "\U0001f37a!"),
        (1, 0, "user", "a"),
        (1, 1, "assistant", "b</s>"),
    ]
    rows += [
        (1, 2, "user", None),
        (1, 4, "user", "unanswered"),
        (2, 0, "user", "alone"),
    ]
    first = r"<s>user<|text|>a</s><s>assistant<|text|>b<\/s></s>"
    second = first + "<s>user<|text|></s><s>assistant<|text|>\U0001f37a!</s>"
    expected = [(1, 2, first, 40, 46, False), (1, 4, second, 89, 91, True)]
    assert_rows(prefix_target_examples(make_turns_df(spark, rows)), expected)


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[INST]", "^.$", "[/INST]", ())]
)
def test_text_with_marker_fragments_round_trips(spark, template):
    fragments = [
        *template.controls,
        "\\",
        "<",
        "[",
        "/s>",
        "s>",
        "INST]",
        "\n",
        "$1",
        "^",
        ".$",
    ]
    rng = random.Random(3)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(400)]
    rows = [
        (i, n, role, x)
        for i, x in enumerate(texts)
        for n, role in enumerate([x, "assistant"])
    ]
    examples = prefix_target_examples(make_turns_df(spark, rows), template)
    parsed = examples.select(
        "conv_id", template.parse(F.col("text")), extract_trainable_text(template)
    )
    expected = [(i, [(x, x), ("assistant", x)], x) for i, x in enumerate(texts)]
    assert sorted(parsed.collect()) == expected


def test_handles_nulls_ties_and_unanswered_turns(spark):
    rows = [
        (None, None, None, None),
        (None, 1, "user", "b"),
        *[(None, 1, "user", "a")] * 2,
    ]
    examples = prefix_target_examples(make_turns_df(spark, rows), keep_unanswered=True)
    parsed = examples.select(
        "conv_id", ChatTemplate().parse(F.col("text")), extract_trainable_text()
    )
    assert parsed.collect() == [
        (None, [("user", "a"), ("user", "a"), ("user", "b"), ("", "")], "")
    ]


def test_long_conversation_is_split_across_partitions(spark):
    turns = make_turns_df(
        spark, [(1, n, ["user", "assistant"][n % 2], f"turn {n}") for n in range(80)]
    )
    partitioned = prefix_target_examples(turns, chars_per_task=2000)
    assert_same_table(partitioned, prefix_target_examples(turns))
    assert partitioned.select(F.spark_partition_id()).distinct().count() > 3


def test_long_text_is_not_truncated(spark):
    text = "<" + "\\" * 300_000 + "s>"
    examples = prefix_target_examples(make_turns_df(spark, [(1, 0, "assistant", text)]))
    assert examples.select(extract_trainable_text()).first()[0] == text


def test_handles_empty_input_and_uses_no_python_udfs(spark):
    assert prefix_target_examples(make_turns_df(spark, [])).isEmpty()
    plan = get_physical_plan(
        prefix_target_examples(make_turns_df(spark, [(1, 0, "assistant", "a")]))
    )
    assert not re.search("Python|Pandas|Arrow", plan)


def test_rejects_markers_that_could_overlap():
    with pytest.raises(ValueError, match="cannot be escaped"):
        ChatTemplate(turn_start="<<SYS>>")
