"""Jobs that process the survey workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.answers import eligibility_flag
from rollbook.operators import LEARNER_KEY, surveys
from rollbook.operators.rejects import rejected_modules
from rollbook.plans.outputs import OutputDir, Outputs
from rollbook.plans.records import Records, Source
from rollbook.session import run_concurrently
from rollbook.sinks.snapshots import write_run_log


def survey_submissions(
    spark: SparkSession, source: Source, output_dir: OutputDir = None
) -> DataFrame:
    """Return the submissions from all module tabs of all survey workbooks, and log the rejected tabs."""
    records = Records.open(spark, source)
    rejected_df = rejected_modules(records.survey_tabs, records.table("survey_rows"))
    submissions_df, _ = run_concurrently(
        spark,
        lambda: records.submissions,
        lambda: write_run_log(
            rejected_df, Outputs.under(spark, output_dir).rejected_tabs, records.course
        ),
    )
    return submissions_df.selectExpr(
        "* EXCEPT (first_name, last_name, answers)",
        "size(array_remove(answers, '')) AS answered",
    )


def latest_submissions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest submission per learner and module. Ties within the same second can yield several rows."""
    latest_df = Records.open(spark, source).latest_submissions
    return latest_df.select(
        "course",
        "row_id",
        "module_name",
        "email",
        "token",
        "submitted_at",
        "submitted_ts",
    )


def submission_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the submission count and latest submission time per learner and module."""
    return surveys.latest_timestamp(Records.open(spark, source).submissions)


def latest_answers(spark: SparkSession, source: Source) -> DataFrame:
    """Return each learner's latest answer to each question, in long format."""
    records = Records.open(spark, source)
    answers_df = surveys.answers_by_question(
        records.latest_submissions, records.modules
    )
    return answers_df.select(
        "course", "row_id", "question_no", "email", "column_name", "answer"
    )


def combined_answers(spark: SparkSession, source: Source) -> DataFrame:
    """Concatenate the reflective answers of each latest submission into one string."""
    records = Records.open(spark, source)
    reflective_df = surveys.filter_reflective_modules(
        records.submissions, records.rules
    )
    latest_df = surveys.latest_submission(reflective_df, records.rules)
    combined_df = surveys.with_combined_answers(
        latest_df, records.modules, records.rules
    )
    return combined_df.select(
        "course", "row_id", "module_name", "email", "concat_answers"
    )


def survey_eligibility(spark: SparkSession, source: Source) -> DataFrame:
    """Return each group member's eligibility for the extended survey, based on their welcome survey answers."""
    records = Records.open(spark, source).prepared("current_exports", "modules")
    rules = records.rules
    welcome_df = surveys.with_eligibility(
        records.submissions_to(rules.welcome_module), records.modules, rules
    )
    eligibility_df = (
        surveys.latest_submission(welcome_df, rules)
        .select(*LEARNER_KEY, "eligible")
        .distinct()
    )
    return (
        records.grouped_learners.join(eligibility_df, LEARNER_KEY, "left")
        .select(
            *LEARNER_KEY,
            eligibility_flag(F.col("course"), F.col("eligible"), rules).alias(
                "eligibility"
            ),
        )
        .distinct()
    )
