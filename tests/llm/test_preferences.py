"""Tests for preference pair formatting. All chat turns are synthetic."""

import random
import re
from os.path import commonprefix

import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_by_key
from txrisk.frames import create_small_df
from txrisk.llm.preferences import ChatTemplate, format_preferences

SIMPLE_TEMPLATE = ChatTemplate("<", ">", ";", trained_roles=["bot"], missing_role="?")


def make_turns_df(spark, rows):
    return create_small_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )


def make_conversations_df(spark, conversations):
    rows = [
        (conv_id, index, *turn)
        for conv_id, turns in enumerate(conversations)
        for index, turn in enumerate(turns)
    ]
    return make_turns_df(spark, random.Random(0).sample(rows, len(rows)))


def render_turns(turns):
    return "".join(f"<{role}>{text};" for role, text in turns)


def test_common_prefix_becomes_prompt_and_loss_mask_covers_only_later_responses(
    spark, capsys
):
    prompt_turns = [("user", "Hi"), ("assistant", "Hello"), ("user", "2+2?")]
    side_dfs = (
        make_conversations_df(spark, [[*prompt_turns, ("assistant", answer)]])
        for answer in ("4", "Five")
    )
    pairs_df = format_preferences(*side_dfs)
    assert pairs_df.first().asDict() == {
        "pair_id": 0,
        "part": 0,
        "n_prompt_turns": 3,
        "prompt": "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
        "<|im_start|>user\n2+2?<|im_end|>\n",
        "chosen": "<|im_start|>assistant\n4<|im_end|>\n",
        "chosen_mask": [(22, 34)],
        "rejected": "<|im_start|>assistant\nFive<|im_end|>\n",
        "rejected_mask": [(22, 37)],
        "status": "ok",
    }
    pairs_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("hashpartitioning") == 1 and not re.search(
        "Python|Arrow|Pandas", plan
    )


@pytest.mark.parametrize("turns_per_row", [1024, 3])
def test_random_pairs_match_reference_formatting_with_and_without_splitting(
    spark, turns_per_row
):
    rng = random.Random(3)

    def generate_turns():
        texts = ["a", "", "\N{GRINNING FACE}"]
        return [
            (rng.choice(["bot", "user"]), rng.choice(texts))
            for _ in range(rng.randrange(5))
        ]

    affixes = [
        (generate_turns() + generate_turns(), generate_turns() + [("bot", "end")])
        for _ in range(150)
    ]
    pairs = [
        [prefix + generate_turns()[:1] + suffix for _ in range(2)]
        for prefix, suffix in affixes
    ]
    side_dfs = (make_conversations_df(spark, side) for side in zip(*pairs))
    rows = sorted(
        format_preferences(*side_dfs, SIMPLE_TEMPLATE, turns_per_row).collect()
    )
    for pair_id, pair in enumerate(pairs):
        parts, prompt = [row for row in rows if row.pair_id == pair_id], commonprefix(
            pair
        )
        assert "".join(row.prompt for row in parts) == render_turns(prompt)
        for side, turns in zip(("chosen", "rejected"), pair):
            assert "".join(row[side] for row in parts) == render_turns(
                turns[len(prompt) :]
            )
            target_texts = [
                row[side][start:end]
                for row in parts
                for start, end in row[f"{side}_mask"]
            ]
            assert target_texts == [
                f"{text};" for role, text in turns[len(prompt) :] if role == "bot"
            ]


@pytest.mark.parametrize("turns_per_row", [1024, 3, 2, 1])
def test_every_part_has_pair_level_status(spark, turns_per_row):
    question = ("user", "q")
    other_question = ("user", "r")
    yes = ("bot", "yes")
    no = ("bot", "no")
    prefix = [question, yes, question, yes]
    cases = [
        (
            "ok",
            [*prefix, question, yes, question, yes],
            [*prefix, question, no, question, yes],
        ),
        ("ok", [*prefix, yes], [*prefix, no]),
        (
            "ok",
            [*prefix, question, question, yes],
            [*prefix, other_question, question, yes],
        ),
        ("identical", prefix, prefix),
        ("no_prompt", [question, *prefix], [other_question, *prefix]),
        ("no_prompt", prefix, []),
        ("no_answer", [*prefix, question, yes], [*prefix, question]),
        (
            "no_answer",
            [question, question, question, question],
            [question, other_question, question, yes],
        ),
    ]
    statuses, *sides = zip(*cases)
    parts_df = format_preferences(
        *(make_conversations_df(spark, side) for side in sides),
        SIMPLE_TEMPLATE,
        turns_per_row,
    )
    assert {(row.pair_id, row.status) for row in parts_df.collect()} == set(
        enumerate(statuses)
    )


def test_handles_nulls_ties_duplicates_long_texts_column_conflicts_and_empty_input(
    spark,
):
    long_text = "word " * 400_000
    shared_rows = [
        (1, 5, "user", "b"),
        (1, 5, "user", "a"),
        (1, 5, "user", "a"),
        (1, None, None, None),
        (None, 0, "bot", "x"),
    ]
    chosen_df = make_turns_df(
        spark,
        [
            *shared_rows,
            (2, 0, "bot", long_text),
            (3, 0, "user", "q"),
            (3, 1, "bot", "a"),
        ],
    )
    rejected_df = with_conflicting_columns(
        make_turns_df(spark, [*shared_rows, (3, 10, "user", "q")]),
        "side",
        "part",
        "pair_id",
    )
    rows = collect_by_key(
        format_preferences(chosen_df, rejected_df, SIMPLE_TEMPLATE), "pair_id"
    )
    assert {pair_id: row.status for pair_id, row in rows.items()} == {
        1: "identical",
        2: "no_prompt",
        3: "no_answer",
    }
    assert rows[1].prompt == "<?>;<user>a;<user>b;"
    assert (rows[2].chosen_mask, rows[2].rejected, rows[2].rejected_mask) == (
        [(5, len(long_text) + 6)],
        "",
        [],
    )
    assert format_preferences(chosen_df.limit(0), rejected_df.limit(0)).count() == 0
