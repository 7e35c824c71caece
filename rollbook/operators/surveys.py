"""Transformations for survey workbooks, which have one tab of submissions per module.

Each tab has its own questions, so a submission stores its answers in an array. Answers are mapped to
questions only where needed, by joining the small module tabs table.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.answers import (
    HeadingPredicate,
    get_reflective_positions,
    concat_answers,
    align_answers_to_questions,
    find_question_positions,
    extract_questions,
)
from rollbook.functions.names import module_name
from rollbook.functions.text import contains_any, folded
from rollbook.functions.times import format_submitted_at, parse_submitted_at
from rollbook.operators.courses import course_tabs
from rollbook.rules import DEFAULT_RULES, Rules
from rollbook.scaling.joins import splittable_join

TAB_KEY = ["course", "tab_id"]
LEARNER_MODULE_KEY = ["course", "module_name", "email"]

# Replace unparseable timestamps with a sentinel that sorts before any valid form timestamp.
_SORTABLE_TIME = "coalesce(submitted_ts, TIMESTAMP_NTZ '0000-01-01 00:00:00')"


def survey_tabs(courses: DataFrame, workbook_tabs: DataFrame) -> DataFrame:
    """Return the tabs of each course's answers workbook, with a ``rejection`` reason for invalid module tabs."""
    return (
        course_tabs(courses, workbook_tabs, "answers_url")
        .withColumns(
            {
                "module_name": module_name("title"),
                "questions": extract_questions("headings"),
            }
        )
        .selectExpr(
            "*",
            """CASE WHEN module_name IS NULL THEN 'bad_title'
                    WHEN array_position(headings, 'email') = 0 THEN 'no_email' END AS rejection""",
        )
    )


def filter_module_tabs(tabs: DataFrame) -> DataFrame:
    """Filter the output of ``survey_tabs`` to valid module tabs."""
    return tabs.where("rejection IS NULL").drop("rejection")


def label_submissions(survey_rows: DataFrame, modules: DataFrame) -> DataFrame:
    """Enrich submissions that have an email with their course, module, timestamp and one answer per question.

    Missing cells default to ``''``. Supports both batch and streaming DataFrames.
    """
    tabs = modules.selectExpr(
        *TAB_KEY, "module_name", "size(questions) AS question_count"
    )
    filled_cols = [
        F.expr(f"coalesce({name}, '') AS {name}")
        for name in ("first_name", "last_name", "token", "submitted_at")
    ]
    return (
        survey_rows.where("email <> ''")
        .join(tabs, "tab_id")
        .select(
            "course",
            "row_id",
            "tab_id",
            "module_name",
            "email",
            *filled_cols,
            parse_submitted_at("submitted_at").alias("submitted_ts"),
            "loaded_at",
            align_answers_to_questions("answers", "question_count").alias("answers"),
        )
    )


def latest_timestamp(submissions: DataFrame) -> DataFrame:
    """Return the submission count and latest submission timestamp per learner and module."""
    return (
        submissions.groupBy(LEARNER_MODULE_KEY)
        .agg(
            F.expr("count(*) AS submissions"),
            F.expr("count_if(submitted_ts IS NULL) AS unreadable"),
            F.expr("max(submitted_ts) AS latest_ts"),
        )
        .withColumn("latest_text", format_submitted_at("latest_ts"))
    )


def recency_key(rules: Rules = DEFAULT_RULES) -> Column:
    """Return a non-null sort key that is greatest for a learner's latest submissions."""
    return F.expr(
        _SORTABLE_TIME if rules.keep_ties else f"struct({_SORTABLE_TIME}, row_id)"
    )


def latest_submission(
    submissions: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the latest submissions per learner and module, including ties if ``rules.keep_ties`` is set.

    Unparseable timestamps sort first and tie with each other. A ranking window would send all rows of a
    shared email address to one task. To avoid that skew, the latest timestamps are aggregated from a narrow
    scan and included in the join key, which distributes those rows across all tasks.
    """
    with_recency = submissions.withColumn("_time", recency_key(rules))
    latest_times = with_recency.groupBy(LEARNER_MODULE_KEY).agg(
        F.max("_time").alias("_time")
    )
    return splittable_join(
        with_recency, latest_times, [*LEARNER_MODULE_KEY, "_time"]
    ).select(submissions.columns)


def current_submission(submissions: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate to the latest row per learner and module, breaking ties by highest ``row_id``."""
    latest_row = F.max(F.struct("submitted_ts", "row_id", *columns)).alias("newest")
    return (
        submissions.groupBy(LEARNER_MODULE_KEY)
        .agg(latest_row)
        .select(*LEARNER_MODULE_KEY, "newest.*")
    )


def extract_answers(
    submissions: DataFrame, modules: DataFrame, **predicates: HeadingPredicate
) -> DataFrame:
    """Add one column per predicate with the answer to the tab's first matching question, or null if none matches."""
    positions = [
        F.get(find_question_positions("questions", predicate), 0).alias(name)
        for name, predicate in predicates.items()
    ]
    return submissions.join(modules.select(*TAB_KEY, *positions), TAB_KEY).withColumns(
        {name: F.get("answers", name) for name in predicates}
    )


def with_combined_positions(
    modules: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add ``combined_positions``, the positions of a tab's reflective questions; null for modules without a rule."""
    return modules.withColumn(
        "combined_positions",
        get_reflective_positions("module_name", "questions", rules),
    )


def filter_reflective_modules(
    submissions: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Filter submissions to the modules that match one of ``rules.combine_rules``."""
    phrases = [phrase for rule in rules.combine_rules for phrase in rule.module_phrases]
    return submissions.where(contains_any(F.lower("module_name"), phrases))


def with_combined_answers(
    submissions: DataFrame, modules: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add ``concat_answers``, the concatenated reflective answers; null for modules without a rule."""
    return (
        submissions.join(
            with_combined_positions(modules, rules).select(
                *TAB_KEY, "combined_positions"
            ),
            TAB_KEY,
        )
        .withColumn("concat_answers", concat_answers("answers", "combined_positions"))
        .drop("combined_positions")
    )


def with_rating(
    submissions: DataFrame, modules: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add ``rating``, the answer to the overall course rating question."""
    return extract_answers(submissions, modules, rating=rating_heading_predicate(rules))


def rating_heading_predicate(rules: Rules = DEFAULT_RULES) -> HeadingPredicate:
    """Return a predicate that matches the overall course rating question."""
    return lambda heading: heading.startswith(rules.rating_heading_prefix)


def with_consent(
    submissions: DataFrame, modules: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add ``consent``, true if the respondent agreed to be quoted; null if the tab has no consent question."""
    consent_df = extract_answers(
        submissions,
        modules,
        consent=lambda heading: heading.startswith(rules.consent_heading_prefix),
    )
    return consent_df.withColumn("consent", folded("consent") == "yes")


def with_eligibility(
    submissions: DataFrame,
    modules: DataFrame,
    rules: Rules = DEFAULT_RULES,
    **more: HeadingPredicate,
) -> DataFrame:
    """Add ``study_level``, ``residency``, ``placement`` and ``eligible``, true if all three answers qualify.

    Answers for any additional predicates in ``more`` are extracted in the same join.
    """
    criteria = {
        "study_level": rules.study_level,
        "residency": rules.residency,
        "placement": rules.placement,
    }

    def ends_with(suffix: str) -> HeadingPredicate:
        return lambda heading: heading.endswith(suffix)

    predicates = {
        name: ends_with(criterion.heading_suffix)
        for name, criterion in criteria.items()
    }
    is_eligible = reduce(
        and_,
        (
            F.col(name).isin(*criterion.allowed_answers)
            for name, criterion in criteria.items()
        ),
    )
    return extract_answers(submissions, modules, **predicates, **more).withColumn(
        "eligible", is_eligible.eqNullSafe(True)
    )


def tab_questions(modules: DataFrame) -> DataFrame:
    """Return one row per tab and question, with the question's column name in wide-format reports."""
    return modules.selectExpr(
        *TAB_KEY, "module_name", "posexplode(questions) AS (position, question)"
    ).selectExpr(
        *TAB_KEY,
        "module_name",
        "position + 1 AS question_no",
        "question",
        "module_name || '_' || question AS column_name",
    )


def answers_by_question(submissions: DataFrame, modules: DataFrame) -> DataFrame:
    """Explode submissions to one row per question, with ``question_no``, ``question``, ``column_name`` and ``answer``."""
    return (
        submissions.selectExpr(
            "* EXCEPT (answers)", "posexplode(answers) AS (position, answer)"
        )
        .selectExpr("* EXCEPT (position)", "position + 1 AS question_no")
        .join(tab_questions(modules).drop("module_name"), [*TAB_KEY, "question_no"])
    )
