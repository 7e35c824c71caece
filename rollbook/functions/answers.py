"""Column expressions for survey tab headers and submission answers.

Answers are looked up by zero-based position. Positions are computed once per tab, which avoids
searching the headers for every submission.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.text import contains_any
from rollbook.rules import DEFAULT_RULES, Rules

HeadingPredicate = Callable[[Column], Column]


def extract_questions(headings: Column | str) -> Column:
    """Return a tab's questions, which are the headers before ``email``."""
    return F.slice(
        headings,
        1,
        F.greatest(F.array_position(headings, "email").cast("int") - 1, F.lit(0)),
    )


def align_answers_to_questions(
    answers: Column | str, question_count: Column | str
) -> Column:
    """Pad or truncate the answers to ``question_count``, filling null and missing answers with ``''``."""
    defaults = F.array_repeat(F.lit(""), question_count)
    return F.transform(
        defaults,
        lambda default, position: F.coalesce(F.get(answers, position), default),
    )


def find_question_positions(
    questions: Column | str, predicate: HeadingPredicate
) -> Column:
    """Return the positions of the questions that satisfy the predicate."""
    return F.array_compact(
        F.transform(
            questions, lambda heading, position: F.when(predicate(heading), position)
        )
    )


def get_reflective_positions(
    module: Column | str, questions: Column | str, rules: Rules = DEFAULT_RULES
) -> Column:
    """Return the positions of a module's reflective questions, or null if no rule matches the module."""

    def make_contains_predicate(phrases: tuple[str, ...]) -> HeadingPredicate:
        return lambda text: contains_any(F.lower(text), phrases)

    positions_by_rule = [
        F.when(
            make_contains_predicate(phrases)(module),
            find_question_positions(questions, make_contains_predicate(keywords)),
        )
        for phrases, keywords in rules.combine_rules
    ]
    return F.coalesce(*positions_by_rule, F.lit(None).cast("array<int>"))


def concat_answers(answers: Column | str, positions: Column | str) -> Column:
    """Concatenate the answers at the given positions, separated by a space. Empty answers still get a separator."""
    return F.array_join(
        F.transform(positions, lambda position: F.get(answers, position)), " "
    )


def eligibility_flag(
    course: Column, eligible: Column, rules: Rules = DEFAULT_RULES
) -> Column:
    """Format eligibility for a report as ``Yes`` or ``''``, or null for courses without the extended survey."""
    return F.when(
        ~course.contains(rules.exempt_term), F.when(eligible, "Yes").otherwise("")
    )
