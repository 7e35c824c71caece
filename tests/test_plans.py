"""Tests for physical plan properties that determine how jobs perform at scale."""

from __future__ import annotations

import re

import pytest

from rollbook import Records, Rules, Tables
from rollbook.jobs import JOBS
from rollbook.operators import LEARNER_KEY
from rollbook.operators.report import heavy_learners, join_modules, build_report_rows
from rollbook.session import session_settings
from rollbook.storage import materialize
from tests.programme import ADA, DEMO_COURSE, make_submission_row
from tests.support import (
    assert_same_rows,
    get_final_plan,
    collect_sorted_rows,
    run_reference_sql,
    load_tables_with_overrides,
)


@pytest.fixture(autouse=True)
def whole_plans(spark, many_tasks):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield


def test_join_modules_shuffles_answers_once(spark, handmade):
    records = Records.open(spark, handmade)
    plan = get_final_plan(
        join_modules(
            records.submissions, materialize(records.grouped_learners), records.modules
        ).rows()
    )
    assert plan.rindex("Sort [") < plan.index("LeftSemi")
    # One exchange shuffles the answers and the other shuffles the learners.
    assert plan.count("Exchange hashpartitioning") == 2


@pytest.mark.parametrize("keep_ties", [True, False])
@pytest.mark.parametrize(("tables", "max_task_rows"), [("handmade", 2), ("sample", 10)])
def test_skew_handling_preserves_submission_combinations(
    spark, request, tables, max_task_rows, keep_ties
):
    records = Records(
        Tables(spark, str(request.getfixturevalue(tables))), Rules(keep_ties=keep_ties)
    )
    inputs = (
        records.submissions,
        materialize(records.grouped_learners),
        records.modules,
        records.rules,
    )
    skewed_learners_df = heavy_learners(
        records.submissions, records.rules, max_task_rows
    )
    skew_join = join_modules(*inputs, skewed_learners_df)
    plain_join = join_modules(*inputs)
    assert skew_join.heavy is not None and plain_join.heavy is None
    select_exprs = [
        "* EXCEPT (submissions)",
        "to_json(array_sort(map_entries(submissions)))",
    ]
    assert_same_rows(
        skew_join.rows().selectExpr(select_exprs),
        collect_sorted_rows(plain_join.rows().selectExpr(select_exprs)),
    )

    exploded_df = plain_join.rows().selectExpr(
        *LEARNER_KEY, "explode(map_values(submissions)) AS cells"
    )
    latest_df = records.latest_submissions.join(inputs[1], LEARNER_KEY)
    expected_df = latest_df.selectExpr(
        *LEARNER_KEY, "to_json(array('', submitted_at) || answers)"
    ).distinct()
    assert_same_rows(
        exploded_df.selectExpr(*LEARNER_KEY, "to_json(cells)").distinct(),
        collect_sorted_rows(expected_df),
    )


def test_cartesian_product_of_tied_submissions_is_spread_across_tasks(spark, handmade):
    tied_rows = [
        make_submission_row(n, 11 + n % 3, ADA, "9/1/2023 9:00:00", [str(n)])
        for n in range(150)
    ]
    records = Records(
        load_tables_with_overrides(spark, handmade, survey_rows=tied_rows),
        course=DEMO_COURSE,
    )
    progress_df = materialize(records.grouped_progress)
    report_df = build_report_rows(
        progress_df,
        records.attendees,
        records.submissions,
        records.modules,
        records.credentials,
    )
    choice_expr = "concat_ws('/', submissions[11][2], submissions[12][2], submissions[13][2]) AS choice"
    report_pdf = report_df.selectExpr(
        "email", choice_expr, "spark_partition_id() AS task"
    ).toPandas()
    assert (
        len(report_pdf) == 125_003
        and report_pdf.choice[report_pdf.email == ADA].nunique() == 125_000
    )
    assert report_pdf.task.value_counts().max() < 20_000


@pytest.mark.parametrize(
    ("job", "unread"),
    [
        ("learner_engagement", "answers"),
        ("latest_submissions", "answers"),
        ("new_downloads", "csv_text"),
    ],
)
def test_unused_text_columns_are_pruned(spark, handmade, job, unread):
    schemas = re.findall(
        r"ReadSchema: (\S+)", get_final_plan(JOBS[job](spark, handmade))
    )
    assert schemas and not [schema for schema in schemas if f"{unread}:" in schema]


def test_course_and_unread_filters_are_pushed_down(spark, handmade):
    notices_df = JOBS["export_notices"](
        spark, Records(Tables(spark, str(handmade)), course=DEMO_COURSE)
    )
    (pushed_filters,) = re.findall(
        r"PushedFilters: \[(.*?)\]", get_final_plan(notices_df)
    )
    assert (
        f"EqualTo(course,{DEMO_COURSE})" in pushed_filters
        and "IsNull(seen)" in pushed_filters
    )


@pytest.mark.parametrize(
    "job",
    ["group_scorecard", "credential_backlog", "learner_identities", "group_families"],
)
def test_ranks_medians_and_components_match_reference_sql_on_many_partitions(
    spark, sample, job
):
    assert_same_rows(JOBS[job](spark, sample), run_reference_sql(sample, job))
