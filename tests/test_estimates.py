"""Tests for approximate and solver-based jobs against exact brute-force results."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations

import pytest

from rollbook.analytics.activity import active_learners_approx
from rollbook.analytics.answers import frequent_answers_approx
from rollbook.analytics.links import count_shared_members
from rollbook.analytics.modules import module_pace_quantiles, module_path_outlook
from rollbook.audits.emails import find_nearest_emails
from rollbook.rules import DEFAULT_RULES
from rollbook.scaling.lookups import create_local_df
from tests.support import assert_same_rows, run_sql, collect_sorted_rows


@pytest.fixture(params=["handmade", "sample"])
def folder(request):
    return request.getfixturevalue(request.param)


def get_first_submissions(folder) -> dict[tuple, list[tuple]]:
    """Return each learner's first submission per module as chronological ``(time, module)`` pairs."""
    sql = "SELECT course, email, min(submitted_ts), module_name FROM survey_submissions GROUP BY ALL ORDER BY ALL"
    by_learner = defaultdict(list)
    for course, email, time, module in collect_sorted_rows(
        run_sql(folder, sql, "survey_submissions")
    ):
        if time is not None:
            by_learner[course, email].append((time, module))
    return by_learner


def test_active_learners_are_estimated_within_three_percent(spark, folder):
    emails = defaultdict(list)
    sql = "SELECT course, strftime(date_trunc('week', active_at), '%Y-%m-%d'), email FROM activities"
    for course, week, email in collect_sorted_rows(run_sql(folder, sql, "activities")):
        for cube_key in [
            (course, week),
            (course, "(all)"),
            ("(all)", week),
            ("(all)", "(all)"),
        ]:
            emails[cube_key].append(email)
    actual = collect_sorted_rows(active_learners_approx(spark, folder))
    assert sorted(row[:3] for row in actual) == sorted(
        (*cube_key, len(active)) for cube_key, active in emails.items()
    )
    for course, week, _, learner_count in actual:
        assert learner_count == pytest.approx(
            len(set(emails[course, week])), rel=0.03, abs=1
        )


def test_pace_quantiles_have_rank_error_within_one_percent(spark, folder):
    delays = defaultdict(list)
    for (course, _), path in get_first_submissions(folder).items():
        for time, module in path:
            delays[course, module].append(
                round((time - path[0][0]).total_seconds() / 3600, 8)
            )
    actual = collect_sorted_rows(module_pace_quantiles(spark, folder))
    assert sorted(row[:3] for row in actual) == sorted(
        (*key, len(hours)) for key, hours in delays.items()
    )
    for course, module, count, *estimates in actual:
        hours = sorted(delays[course, module])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert (
                estimate
                in hours[
                    math.floor((quantile - 0.01) * count) : math.ceil(
                        (quantile + 0.01) * count
                    )
                ]
            )


def test_frequent_answers_match_exact_counts(spark, folder):
    sql = """
        SELECT module_name, cell.question, lower(trim(cell.answer, ' ')) AS answer,
               (sum(count(*)) OVER (PARTITION BY module_name, cell.question))::BIGINT AS total, count(*) AS estimate
        FROM (SELECT module_name, unnest(cells) AS cell FROM module_submissions)
        WHERE answer <> '' GROUP BY 1, 2, 3 QUALIFY estimate * 50 >= total"""
    assert_same_rows(
        frequent_answers_approx(spark, folder),
        run_sql(folder, sql, "module_submissions"),
    )


def test_request_probabilities_match_fixed_point_iteration(spark, folder):
    target_module = DEFAULT_RULES.request_module
    transitions = defaultdict(Counter)
    for (course, _), submissions in get_first_submissions(folder).items():
        path = [module for _, module in submissions]
        path = path[: path.index(target_module) + 1] if target_module in path else path
        for module, next_module in zip(path, [*path[1:], None]):
            transitions[course, module][next_module] += 1
    probs = defaultdict(float)
    for _ in range(300):
        for (course, module), counts in transitions.items():
            prob = (
                sum(
                    probs[course, next_module] * count
                    for next_module, count in counts.items()
                )
                / counts.total()
            )
            probs[course, module] = 1.0 if module == target_module else prob
    expected = [
        (*key, counts.total(), counts[None], round(probs[key], 8))
        for key, counts in transitions.items()
    ]
    assert_same_rows(module_path_outlook(spark, folder), expected)


def test_shared_member_counts_are_exact_with_tiling(spark):
    rng = random.Random(6)
    groups = {
        f"group {n:02d}": {"kiosk", *rng.sample("abcdefghijklmnopqrstuvwxyz", 3)}
        for n in range(25)
    }
    for shared_member in ("first twin", "second twin"):
        groups["group 00"].add(shared_member)
        groups["group 01"].add(shared_member)
    members = [
        ("Art", group, email) for group, emails in groups.items() for email in emails
    ]
    actual_df = count_shared_members(
        create_local_df(
            spark, members, "course string, group_name string, email string"
        ),
        tile_size=4,
    )
    assert_same_rows(
        actual_df,
        [("Art", a, b, len(groups[a] & groups[b])) for a, b in combinations(groups, 2)],
    )


@cache
def edit_distance(a: str, b: str) -> int:
    if not a or not b:
        return len(a + b)
    return min(
        edit_distance(a[1:], b[1:]) + (a[0] != b[0]),
        edit_distance(a[1:], b) + 1,
        edit_distance(a, b[1:]) + 1,
    )


@pytest.mark.parametrize(
    ("letters", "lengths", "count"), [("aAé1?=🙂 ", (1, 6), 200), ("ab", (8, 11), 100)]
)
def test_nearest_emails_match_brute_force_search(spark, letters, lengths, count):
    rng = random.Random(4)

    def generate_emails(count: int) -> set[tuple]:
        return {
            (rng.choice("AB"), "".join(rng.choices(letters, k=rng.randint(*lengths))))
            for _ in range(count)
        }

    known = generate_emails(count)
    unknown = generate_emails(2 * count)
    expected = []
    for course, email in unknown:
        normalized = email.strip().lower()
        distance, nearest = min(
            (edit_distance(normalized, other.strip().lower()), other)
            for other_course, other in known
            if other_course == course
        )
        if distance <= 1:
            expected.append((course, email, nearest, distance))
    dfs = (
        create_local_df(spark, rows, "course string, email string")
        for rows in (unknown, known)
    )
    assert_same_rows(find_nearest_emails(*dfs), expected)
