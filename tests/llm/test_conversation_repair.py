"""Tests for the parser against a brute-force edit search, and for DataFrame repair. All chat turns are synthetic."""

from __future__ import annotations

import heapq
import random
import re
from collections.abc import Callable

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.llm.conversations.glr import Grammar, Turn
from rollbook.llm.conversations.repair import (
    BYTES_PER_TURN,
    repair_conversations,
    compute_transcript_digests,
)
from rollbook.scaling.lookups import create_local_df
from tests.llm.conversations_by_hand import (
    sort_turns,
    compute_min_cost_repair,
    summarize_conversation,
)
from tests.support import assert_same_rows, collect_sorted_rows

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
AMBIGUOUS_RULES = (("C", "CC"), ("C", "ua"), ("C", "uaa"), ("C", "Cs"))
NESTED_RULES = (("C", ""), ("C", "uCa"))
GRAMMARS = {
    "turns": (Grammar(), re.compile("(s?(ua)+)?").fullmatch),
    "ambiguous": (
        Grammar(AMBIGUOUS_RULES, max_depth=5),
        re.compile("(uaa?s*)+").fullmatch,
    ),
    "nested": (
        Grammar(NESTED_RULES),
        lambda roles: roles == "u" * (len(roles) // 2) + "a" * (len(roles) // 2),
    ),
}


def brute_force_repair(
    turns: list[Turn], is_allowed: Callable[[str], object]
) -> tuple[int, str]:
    heap = [(0, "", "", 0)]
    while True:
        cost, audit, roles, position = heapq.heappop(heap)
        if position == len(turns) and is_allowed(roles):
            return cost, audit
        edits = [(5, "I", role, 0) for role in "ua"]
        if position < len(turns):
            initial, penalty = turns[position]
            edits.append((2, "D", "", 1))
            if penalty is not None:
                edits += [
                    (penalty, "K", initial, 1),
                    *((penalty + 1, "R", role, 1) for role in "ua"),
                ]
        for edit_cost, edit, role, consumed in edits:
            heapq.heappush(
                heap,
                (cost + edit_cost, audit + edit, roles + role, position + consumed),
            )


@pytest.mark.parametrize("name", GRAMMARS)
@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.builds(Turn, st.sampled_from("suuaaC"), st.sampled_from([0, 0, 0, 5, None])),
        max_size=6,
    )
)
def test_repair_matches_brute_force_minimum(name, turns):
    grammar, is_allowed = GRAMMARS[name]
    repair = grammar.repair(turns)
    assert repair[:2] == brute_force_repair(turns, is_allowed) and is_allowed(
        repair.initials
    )


def test_repair_matches_hand_computed_example(spark):
    turns = [
        ("system", "Be brief."),
        ("user", "Hi?"),
        ("user", "Hello."),
        ("user", "Hi?"),
        ("user", " \n"),
    ]
    turns += [("user", "And"), ("user", "Why? "), ("assistant", "Because!")]
    repairs = repair_conversations(
        create_local_df(
            spark, [(1, 2 * index, *turn) for index, turn in enumerate(turns)], SCHEMA
        )
    )
    assert collect_sorted_rows(repairs.summary()) == [(1, 7, 1, 1, 1, 5, 7, "KKRDDDKK")]
    assert collect_sorted_rows(repairs.turns().orderBy("position").drop("conv_id")) == [
        (0, "system", "Be brief.", "K", 0),
        (1, "user", "Hi?", "K", 2),
        (2, "assistant", "Hello.", "R", 4),
        (3, "user", "Why? ", "K", 12),
        (4, "assistant", "Because!", "K", 14),
    ]


def test_low_cost_insertions_apply_at_segment_boundaries(spark):
    rows = [
        ("a", 0, "assistant", "One."),
        ("a", 1, "assistant", "Two."),
        ("a", 2, "user", "Three?"),
    ]
    turns = create_local_df(spark, rows, SCHEMA.replace("bigint", "string", 1))
    repairs = repair_conversations(
        turns, Grammar(insert_cost=1, rerole_cost=3), segment_turns=1
    )
    assert collect_sorted_rows(repairs.summary().select("cost", "audit")) == [
        (3, "IKIKKI")
    ]
    assert [
        row[2:4] for row in collect_sorted_rows(repairs.turns().orderBy("position"))
    ] == list(zip(["user", "assistant"] * 3, ["", "One.", "", "Two.", "Three?", ""]))


@pytest.mark.parametrize("segment_turns", [1000, 3])
def test_repair_matches_reference_for_edge_cases_and_long_conversation(
    spark, many_tasks, segment_turns
):
    rng = random.Random(11)
    roles = [*["user", "assistant"] * 5, "system", "tool", "admin", "User", "", None]
    edge_case_texts = [
        None,
        "",
        " \t\x0b",
        "Same.",
        "Same.",
        "cut",
        "Done!\r\n",
        "é. ",
        "long " * 50_000 + "?",
    ]
    rows = [
        (
            rng.choice([None, 1, 1, 1, *rng.choices(range(60), k=5)]),
            rng.choice([None, *rng.choices(range(90), k=20)]),
            rng.choice(roles),
            rng.choice([*edge_case_texts, *[f"Text {number}."] * 20]),
        )
        for number in range(600)
    ]
    rows += rows[:20]
    rows_by_conv_id = {
        conv_id: sort_turns(
            [
                (turn, role or "", text or "")
                for row_conv_id, turn, role, text in rows
                if row_conv_id == conv_id
            ]
        )
        for conv_id in {row[0] for row in rows}
    }
    df = create_local_df(
        spark,
        [(*row, 1, "mine") for row in rows],
        f"{SCHEMA}, position int, key string",
    )
    repairs = repair_conversations(df, segment_turns=segment_turns)

    assert_same_rows(
        repairs.summary(),
        [
            (conv_id, *summarize_conversation(conv_rows)[:-1])
            for conv_id, conv_rows in rows_by_conv_id.items()
        ],
    )
    expected_turns = [
        (conv_id, position, *turn)
        for conv_id, conv_rows in rows_by_conv_id.items()
        for position, turn in enumerate(compute_min_cost_repair(conv_rows)[2])
    ]
    assert_same_rows(repairs.turns(), expected_turns)
    expected_digests = {
        (conv_id, summarize_conversation(rows_by_conv_id[conv_id])[-1])
        for conv_id in {turn[0] for turn in expected_turns}
    }
    assert_same_rows(compute_transcript_digests(repairs.turns()), expected_digests)
    assert_same_rows(repairs.digests(), expected_digests)
    assert (
        max(
            len(input_turns)
            for (input_turns,) in collect_sorted_rows(repairs.segments.select("given"))
        )
        <= segment_turns
    )


def test_conversation_with_few_long_turns_is_segmented_by_byte_size(spark):
    rows = [
        (3 * turn, "user", f"{turn % 9} {'x' * 4 * BYTES_PER_TURN}.")
        for turn in range(10)
    ]
    repairs = repair_conversations(
        create_local_df(spark, [(1, *row) for row in rows], SCHEMA), segment_turns=10
    )
    assert [
        len(input_turns)
        for (input_turns,) in collect_sorted_rows(repairs.segments.select("given"))
    ] == [2] * 5
    assert collect_sorted_rows(
        repairs.summary().join(repairs.digests(), "conv_id")
    ) == [(1, *summarize_conversation(rows))]


def test_short_conversations_need_no_shuffle_after_parsing(spark):
    repairs = repair_conversations(
        create_local_df(
            spark, [(1, 0, "user", "Hi?"), (1, 1, "user", "Hello.")], SCHEMA
        )
    )
    for result in (repairs.turns(), repairs.digests()):
        assert "Exchange" not in result._jdf.queryExecution().executedPlan().toString()
