"""Test preference formatting against a pure-Python reference. All chat turns here are synthetic."""

from __future__ import annotations

import random

from pyspark.sql.functions import lit

from saverscope.llm.preferences import (
    ChatTemplate,
    format_preferences,
    pair_conversations,
)
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    assert_native_plan,
    add_extra_columns,
)
from tests.support import create_df, collect_sorted_rows

MESSAGES_TYPE = "array<struct<role: string, text: string>>"
PAIR_SCHEMA = f"pair_id bigint, chosen {MESSAGES_TYPE}, rejected {MESSAGES_TYPE}"
TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def render_turns_reference(turns: list[tuple]) -> tuple[str, list[tuple]]:
    text, mask = "", []
    for role, content in turns:
        text += f"<|im_start|>{role}\n"
        if role == "assistant":
            mask.append((len(text), len(text) + len(f"{content}<|im_end|>")))
        text += f"{content}<|im_end|>\n"
    return text, mask


def format_pair_reference(*conversations: list[tuple] | None) -> tuple:
    chosen, rejected = (
        [(role or "", text or "") for role, text in turns or []]
        for turns in conversations
    )
    prefix_len = 0
    while (
        prefix_len < min(len(chosen), len(rejected))
        and chosen[prefix_len] == rejected[prefix_len]
    ):
        prefix_len += 1
    prompt, _ = render_turns_reference(chosen[:prefix_len])
    return (
        prefix_len,
        prompt,
        *render_turns_reference(chosen[prefix_len:]),
        *render_turns_reference(rejected[prefix_len:]),
    )


def test_formatting_matches_python_reference(spark):
    rng = random.Random(1)

    def generate_turns(count: int) -> list[tuple]:
        roles = ["user", "assistant", "assistant", None]
        texts = ["yes", "🙂 é", "<|im_end|>", "", None]
        return [(rng.choice(roles), rng.choice(texts)) for _ in range(count)]

    prefixes = [generate_turns(rng.randrange(4)) for _ in range(300)]
    pairs = [
        tuple(prefix + generate_turns(rng.randrange(4)) for _ in range(2))
        for prefix in prefixes
    ]
    pairs += [
        (None, None),
        (None, generate_turns(2)),
        (generate_turns(5000), [("assistant", "long " * 100_000)]),
    ]
    rows = [(pair_id, *pair) for pair_id, pair in enumerate(pairs)]
    result_df = format_preferences(spark.createDataFrame(rows, PAIR_SCHEMA))
    assert_native_plan(result_df, shuffles=False)
    columns = (
        "n_prompt_turns",
        "prompt",
        "chosen",
        "chosen_mask",
        "rejected",
        "rejected_mask",
    )
    actual = [tuple(row) for row in result_df.select(*columns).collect()]
    assert actual == [format_pair_reference(*pair) for pair in pairs]


def test_assigns_statuses_with_custom_template_and_column_collisions(spark):
    question = ("human", "2+2?")
    correct = ("bot", "4")
    incorrect = ("bot", "5")
    pairs = [
        (None, [question, correct], [question, incorrect]),
        (1, [question, correct], [question, correct]),
        (1, [correct], [incorrect]),
        (2, [question, correct], [question]),
    ]
    pairs_df = add_extra_columns(
        spark.createDataFrame(pairs, PAIR_SCHEMA), "prompt", "status"
    )
    result_df = format_preferences(
        pairs_df, ChatTemplate("[", "] ", "</s>", "", trained_roles=("bot",))
    )
    assert_extra_columns_preserved(result_df)
    valid_row, *invalid_rows = result_df.collect()
    assert (valid_row.status, valid_row.prompt, valid_row.chosen) == (
        "ok",
        "[human] 2+2?</s>",
        "[bot] 4</s>",
    )
    assert [
        valid_row.rejected[start:end] for start, end in valid_row.rejected_mask
    ] == ["5</s>"]
    assert [row.status for row in invalid_rows] == [
        "identical",
        "no_prompt",
        "nothing_trained",
    ]


def test_pairs_conversations_with_deterministic_turn_order(spark):
    chosen_rows = [
        (1, None, "user", "z"),
        (1, 2, "user", "c"),
        (1, 2, "user", "b"),
        (1, 0, None, None),
    ]
    chosen_rows += [(1, 2, "user", "b"), (None, 0, "user", "n"), (None, 1, "user", "m")]
    rejected_df = create_df(spark, [(2, 0, "user", "r")], TURN_SCHEMA).withColumn(
        "is_chosen", lit("extra")
    )
    pairs_df = pair_conversations(
        create_df(spark, chosen_rows, TURN_SCHEMA), rejected_df
    )
    assert collect_sorted_rows(pairs_df) == [
        (None, [("user", "m")], []),
        (None, [("user", "n")], []),
        (1, [(None, None), ("user", "b"), ("user", "c"), ("user", "z")], []),
        (2, [], [("user", "r")]),
    ]
    empty_df = create_df(spark, [], TURN_SCHEMA)
    assert format_preferences(pair_conversations(empty_df, empty_df)).count() == 0
