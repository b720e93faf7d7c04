"""Tests for prefix-target expansion. All conversations are synthetic."""

import random

import pytest

from matchyard.llm.chat import (
    ChatTemplate,
    build_prefix_examples,
    reconstruct_conversations,
)
from matchyard.runtime import PARTITIONS_SETTING, create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support.compare import get_physical_plan

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def make_conversation(conv_id, *messages):
    return [(conv_id, turn, role, text) for turn, (role, text) in enumerate(messages)]


def test_builds_one_example_per_reply_with_full_prefix(spark):
    messages = [("system", "S"), ("user", "Q1"), ("assistant", "Ä1")]
    messages += [("user", "Q2"), ("assistant", "A2"), ("user", "bye")]
    turns_df = create_local_df(
        spark, make_conversation(1, *messages)[::-1], TURNS_SCHEMA
    )
    first, second = build_prefix_examples(turns_df).orderBy("n_turns").collect()
    assert first.text == "".join(
        f"<turn>{role}<text>{text}</turn>" for role, text in messages[:3]
    )
    assert second.text.startswith(first.text)
    assert [row.text[row.loss_start : row.loss_end] for row in (first, second)] == [
        "Ä1",
        "A2",
    ]
    assert [(row.n_turns, row.is_last) for row in (first, second)] == [
        (3, False),
        (5, True),
    ]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|start|>", "<|sep|>", "<|end|>")]
)
def test_escaping_prevents_turn_injection_and_round_trips(spark, template):
    rng = random.Random(1)
    markers = [template.opening, template.divider, template.closing]
    fragments = [*markers, *"< > & &lt; &amp; lt; amp; \\ $1 turn> / é".split(), "\n"]
    texts = ["".join(rng.choices(fragments, k=8)) for _ in range(200)] + EDGE_CASE_TEXTS
    rows = [
        row
        for n, t in enumerate(texts)
        for row in make_conversation(n, (t, t), ("assistant", t))
    ]
    examples_df = build_prefix_examples(
        create_local_df(spark, rows, TURNS_SCHEMA), template
    )
    assert all(
        row.text.count(marker) == 2
        for row in examples_df.collect()
        for marker in markers
    )
    conversations = reconstruct_conversations(examples_df, template).collect()
    actual = {row.conv_id: (row.turns, row.loss_text) for row in conversations}
    expected_texts = [text or "" for text in texts]
    assert actual == {
        n: ([(t, t), ("assistant", t)], t) for n, t in enumerate(expected_texts)
    }


def test_handles_nulls_ties_duplicates_and_unanswered_turns(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, None, None),
        (1, 1, "assistant", "b"),
        (1, 1, "assistant", "a"),
        (1, 1, "assistant", "a"),
        (None, 0, "user", "nobody answers"),
    ]
    turns_df = with_conflicting_columns(create_local_df(spark, rows, TURNS_SCHEMA))
    assert build_prefix_examples(turns_df).count() == 3
    examples_df = build_prefix_examples(turns_df, keep_unanswered=True)
    null_id_conv, answered_conv = (
        reconstruct_conversations(examples_df).sort("conv_id").collect()
    )
    assert (null_id_conv.turns, null_id_conv.loss_text) == (
        [("user", "nobody answers")],
        "",
    )
    assert [turn.text for turn in answered_conv.turns] == ["", "a", "a", "b", "last"]
    assert (answered_conv.loss_text, answered_conv.n_examples) == ("aab", 4)


def test_splitting_long_conversation_preserves_examples(spark, configure):
    configure(PARTITIONS_SETTING, "5")
    messages = [("assistant" if turn % 2 else "user", f"t{turn}") for turn in range(41)]
    turns_df = create_local_df(
        spark,
        make_conversation(1, *messages) + make_conversation(2, *messages[:2]),
        TURNS_SCHEMA,
    )
    unsplit_df, split_df = (
        build_prefix_examples(turns_df, keep_unanswered=True, examples_per_task=size)
        for size in (100, 4)
    )
    assert sorted(split_df.drop("split").collect()) == sorted(
        unsplit_df.drop("split").collect()
    )
    assert (
        split_df.filter("split").selectExpr("spark_partition_id()").distinct().count()
        > 1
    )
    assert sorted(reconstruct_conversations(split_df).collect()) == sorted(
        reconstruct_conversations(unsplit_df).collect()
    )
    assert "Python" not in get_physical_plan(reconstruct_conversations(split_df))


def test_empty_input_produces_no_examples(spark):
    assert (
        reconstruct_conversations(
            build_prefix_examples(create_local_df(spark, [], TURNS_SCHEMA))
        ).collect()
        == []
    )


def test_template_rejects_ambiguous_markers():
    with pytest.raises(ValueError, match="different tags"):
        ChatTemplate("<a>", "<a>", "###")
