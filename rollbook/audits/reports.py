"""Audits that explain duplicated and changed rows in the wide reports without building the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators import LEARNER_KEY
from rollbook.operators.credentials import credential_states
from rollbook.operators.report import deduplicate_progress, get_report_submissions
from rollbook.operators.rosters import count_groups
from rollbook.operators.surveys import LEARNER_MODULE_KEY
from rollbook.plans.export_store import after_the_mail
from rollbook.plans.records import Records, Source

_GROUP_KEYS = ["course", "group_name"]


def report_row_inflation(spark: SparkSession, source: Source) -> DataFrame:
    """Find learners with multiple report rows per group, with the fan-out factor of each join."""
    records = Records.open(spark, source).prepared(
        "current_exports", "modules", "credentials", "listing"
    )
    progress_variants_df = (
        records.progress.join(records.listed_courses, "course", "left_semi")
        .where("email <> ''")
        .distinct()
        .groupBy(LEARNER_KEY)
        .agg(F.count("*").alias("progress_variants"))
    )
    answer_variants_df = (
        get_report_submissions(
            records.submissions.withColumn("answers", F.xxhash64("answers")),
            records.rules,
        )
        .groupBy(LEARNER_MODULE_KEY)
        .count()
        .where("count > 1")
        .groupBy(LEARNER_KEY)
        .agg(F.product("count").alias("answer_variants"))
    )
    return (
        progress_variants_df.join(count_groups(records.rosters), LEARNER_KEY)
        .join(answer_variants_df, LEARNER_KEY, "left")
        .join(credential_states(records.credentials), LEARNER_KEY, "left")
        .selectExpr(
            *LEARNER_KEY,
            "group_count",
            "progress_variants",
            "coalesce(bigint(answer_variants), 1) AS answer_variants",
            "coalesce(credentials, 1) AS credential_variants",
        )
        .selectExpr(
            "*",
            "group_count * progress_variants * answer_variants * credential_variants AS master_rows",
        )
        .where("master_rows > group_count")
    )


def master_report_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize how the emailed exports would change each group's report, and flag the reports to republish.

    Emailed exports affect only progress and rosters. Joins to attendance, answers and credentials fan out a
    learner's progress rows identically before and after, so diffing the progress rows is sufficient.
    """
    before = Records.open(spark, source).prepared(
        "current_exports", "listing", "stopped_courses"
    )
    after = after_the_mail(before)
    signed_progress_df = (
        deduplicate_progress(before.grouped_progress)
        .withColumn("sign", F.lit(-1))
        .union(
            deduplicate_progress(after.grouped_progress).withColumn("sign", F.lit(1))
        )
    )
    return (
        signed_progress_df.groupBy(
            *_GROUP_KEYS,
            "email",
            "first_name",
            "last_name",
            "company",
            "pct_completed",
            "last_sign_in",
        )
        .agg(
            F.expr("sum(sign) <> 0 AS differs"),
            F.expr("min(sign) < 0 AS was_in"),
            F.expr("max(sign) > 0 AS is_in"),
        )
        .groupBy(*_GROUP_KEYS, "email")
        .agg(*(F.bool_or(name).alias(name) for name in ("differs", "was_in", "is_in")))
        .groupBy(_GROUP_KEYS)
        .agg(
            F.expr("count_if(NOT was_in) AS added"),
            F.expr("count_if(NOT is_in) AS removed"),
            F.expr("count_if(was_in AND is_in AND differs) AS changed"),
            F.expr("count_if(NOT differs) AS unchanged"),
            F.expr("bool_or(differs) AS republish"),
        )
        .join(before.listed_courses, "course", "left_semi")
        .join(before.stopped_courses, "course", "left_anti")
    )
