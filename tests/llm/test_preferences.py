"""Tests for preference formatting against a pure-Python reference. All chat turns are synthetic."""

import random
from itertools import takewhile

import pytest

from shufflescope.llm.preferences import CHATML, SIDES, ChatTemplate, format_preferences
from shufflescope.sources.literals import create_dataframe
from tests.llm.corpora import with_conflicting_columns
from tests.support.results import physical_plan

SCHEMA = "pair_id BIGINT, side STRING, turn BIGINT, role STRING, text STRING"


def make_turn_rows(pair_id, chosen, rejected):
    sides = zip(SIDES, (chosen, rejected))
    return [
        (pair_id, side, 2 * index, *turn)
        for side, turns in sides
        for index, turn in enumerate(turns)
    ]


def make_edge_case_turns():
    question = ("user", "Sure? 🙂")
    yes = ("assistant", "Yes 🙂")
    no = ("assistant", "No")
    rng = random.Random(5)
    choices = [question, yes, no, ("system", ""), (None, "who"), ("assistant", None)]
    rows = [
        *make_turn_rows(1, [question, yes], [question, yes]),
        *make_turn_rows(2, [question], [question, no]),
        *make_turn_rows(3, [], [question, no]),
        *make_turn_rows(
            4, [yes, question, yes, question, yes], [no, question, yes, question, yes]
        ),
        *make_turn_rows(
            5,
            [question, ("assistant", "long " * 200_000)],
            [question, ("user", "long " * 200_000)],
        )
        * 2,
        *(
            (6, side, turn, *message)
            for side in SIDES
            for turn in (None, 1)
            for message in (question, yes)
        ),
        (6, "chosen", 1, *no),
        (None, "chosen", 0, *question),
        (7, None, 0, *question),
        (7, "neither", 0, *question),
    ]
    for pair_id in range(10, 60):
        prefix, chosen, rejected = (
            rng.choices(choices, k=rng.randint(0, 5)) for _ in range(3)
        )
        rows += make_turn_rows(pair_id, prefix + chosen, prefix + rejected)
    rng.shuffle(rows)
    return rows


def render_messages(messages, template):
    text, training_targets = "", []
    for role, content in messages:
        text += (
            f"{template.opening}{role}{template.separator}{content}{template.closing}"
        )
        training_targets += [content + template.closing] * (
            role == template.trained_role
        )
    return text, training_targets


def format_in_python(rows, template):
    expected = {}
    for pair_id in {row[0] for row in rows if row[0] is not None and row[1] in SIDES}:
        sides = []
        for side in SIDES:
            side_rows = (row[2:] for row in rows if row[:2] == (pair_id, side))
            turns = {
                (turn is None, turn or 0, role or "unknown", text or "")
                for turn, role, text in side_rows
            }
            sides.append([turn[2:] for turn in sorted(turns)])
        prefix_length = len(
            list(takewhile(lambda turns: turns[0] == turns[1], zip(*sides)))
        )
        completions = [
            render_messages(side[prefix_length:], template) for side in sides
        ]
        expected[pair_id] = (
            prefix_length,
            render_messages(sides[0][:prefix_length], template)[0],
            completions,
        )
    return expected


def merge_parts(parts):
    completions = [
        (
            "".join(part[side] for part in parts),
            [
                part[side][span.start : span.end]
                for part in parts
                for span in part[f"{side}_mask"]
            ],
        )
        for side in SIDES
    ]
    return (
        sum(part.prompt_turns for part in parts),
        "".join(part.prompt for part in parts),
        completions,
    )


def test_formats_single_pair(spark):
    rows = make_turn_rows(
        1,
        [("user", "Hi"), ("assistant", "Hello")],
        [("user", "Hi"), ("assistant", "Go")],
    )
    assert format_preferences(
        create_dataframe(spark, rows, SCHEMA)
    ).toArrow().to_pylist() == [
        {
            "pair_id": 1,
            "part": 0,
            "prompt_turns": 1,
            "prompt": "<|im_start|>user\nHi<|im_end|>\n",
            "chosen": "<|im_start|>assistant\nHello<|im_end|>\n",
            "rejected": "<|im_start|>assistant\nGo<|im_end|>\n",
            "chosen_mask": [{"start": 22, "end": 38}],
            "rejected_mask": [{"start": 22, "end": 35}],
            "trainable": True,
        }
    ]


@pytest.mark.parametrize(
    ("template", "turns_per_row"),
    [(CHATML, 1024), (ChatTemplate("### ", ": ", "\n", "user"), 3)],
)
def test_pairs_match_python_reference_regardless_of_row_splitting(
    spark, tiny_groups, template, turns_per_row
):
    rows = make_edge_case_turns()
    result = format_preferences(
        with_conflicting_columns(create_dataframe(spark, rows, SCHEMA)),
        template,
        turns_per_row,
    )
    parts_by_pair = {}
    for row in sorted(result.collect(), key=lambda row: row.part):
        assert (
            row.trainable == bool(row.chosen_mask and row.rejected_mask)
            and row.prompt_turns <= turns_per_row
        )
        parts_by_pair.setdefault(row.pair_id, []).append(row)
    assert {
        pair_id: merge_parts(parts) for pair_id, parts in parts_by_pair.items()
    } == format_in_python(rows, template)
    assert any(len(parts) > 1 for parts in parts_by_pair.values()) == (
        turns_per_row == 3
    )


def test_typical_pairs_use_one_shuffle_and_no_python_udfs(spark):
    plan = physical_plan(
        format_preferences(create_dataframe(spark, make_edge_case_turns(), SCHEMA))
    )
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan


def test_empty_input_returns_no_pairs(spark):
    assert format_preferences(create_dataframe(spark, [], SCHEMA)).isEmpty()
