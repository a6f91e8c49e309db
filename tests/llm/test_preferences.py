"""Tests for splitting preference pairs at the first differing turn. All chats are synthetic."""

import random

from listingflow.llm.preferences import SIDES, ChatTemplate, format_preferences
from tests.llm.support import get_query_plan, table, with_conflicting_columns

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
SHORT_TEMPLATE = ChatTemplate(
    before_role="[", after_role="]", end_of_turn="$", after_turn=" "
)


def render(turns):
    return "".join(f"[{role}]{text}$ " for role, text in turns)


def get_masked_spans(row, side):
    return [row[side][start:stop] for start, stop in row[f"{side}_mask"]]


def test_renders_pair_with_default_template_without_python_udf(spark, capsys):
    question = (1, 0, "user", "ไม้ 🙂?")
    chosen_df = table(spark, TURN_SCHEMA, [question, (1, 1, "assistant", "Yes 🙂")])
    rejected_df = table(spark, TURN_SCHEMA, [question, (1, 1, "assistant", "No")])
    pairs_df = format_preferences(chosen_df, rejected_df)
    assert pairs_df.first().asDict() == {
        "conv_id": 1,
        "part": 0,
        "shared_turns": 1,
        "prompt": "<|im_start|>user\nไม้ 🙂?<|im_end|>\n",
        "chosen": "<|im_start|>assistant\nYes 🙂<|im_end|>\n",
        "rejected": "<|im_start|>assistant\nNo<|im_end|>\n",
        "chosen_mask": [(22, 37)],
        "rejected_mask": [(22, 34)],
    }
    assert "Python" not in get_query_plan(pairs_df, capsys)


def test_concatenated_parts_match_reference_for_random_pairs(spark):
    rng = random.Random(0)

    def generate_turns():
        roles = rng.choices(["user", "assistant"], k=rng.randrange(9))
        return [(role, rng.choice(["", "a", "🙂b"])) for role in roles]

    prefixes = (generate_turns() for _ in range(300))
    pairs = [
        (prefix + generate_turns(), prefix + generate_turns()) for prefix in prefixes
    ]
    rows_by_side = (
        [
            (n, turn, *message)
            for n, pair in enumerate(pairs)
            for turn, message in enumerate(pair[side])
        ]
        for side in (0, 1)
    )
    input_dfs = (
        table(spark, TURN_SCHEMA, rng.sample(rows, len(rows))) for rows in rows_by_side
    )
    result = sorted(
        format_preferences(*input_dfs, SHORT_TEMPLATE, turns_per_row=4).collect()
    )

    for conv_id, pair in enumerate(pairs):
        parts = [row for row in result if row.conv_id == conv_id]
        prefix_length = [
            *(chosen == rejected for chosen, rejected in zip(*pair)),
            False,
        ].index(False)
        assert sum(row.shared_turns for row in parts) == prefix_length
        assert "".join(row.prompt for row in parts) == render(pair[0][:prefix_length])
        for side, turns in zip(SIDES, pair):
            assert "".join(row[side] for row in parts) == render(turns[prefix_length:])
            responses = [
                f"{text}$"
                for role, text in turns[prefix_length:]
                if role == "assistant"
            ]
            assert [
                text for row in parts for text in get_masked_spans(row, side)
            ] == responses


def test_handles_nulls_duplicates_ties_and_long_texts(spark):
    long_text = "x" * 1_000_000
    prefix = [(1, None, None, "first"), (1, 0, "user", None), (1, 0, "system", "tie")]
    chosen = [
        *prefix,
        *prefix,
        (1, 1, "assistant", long_text),
        (None, 0, "user", "lost"),
    ]
    chosen = with_conflicting_columns(
        table(spark, TURN_SCHEMA, chosen), "side", "part", "chosen"
    )
    [row] = format_preferences(
        chosen, table(spark, TURN_SCHEMA, prefix), SHORT_TEMPLATE
    ).collect()
    assert (row.prompt, row.rejected) == ("[unknown]first$ [system]tie$ [user]$ ", "")
    assert (get_masked_spans(row, "chosen"), row.rejected_mask) == (
        [f"{long_text}$"],
        [],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        format_preferences(
            table(spark, TURN_SCHEMA, []), table(spark, TURN_SCHEMA, [])
        ).collect()
        == []
    )
