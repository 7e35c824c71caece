"""Audits for errors in manually maintained sheets and workbooks, and for missing exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.names import is_download_complete
from rollbook.functions.text import title_case
from rollbook.operators.columns import union_by_name
from rollbook.operators.notices import parse_notices
from rollbook.operators.routing import ROSTER_KEY, exportable_groups, participant_groups
from rollbook.operators.surveys import tab_questions
from rollbook.plans.records import Records, Source
from rollbook.scaling.joins import splittable_join
from rollbook.scaling.lookups import broadcast_if_small

_QUESTION_KEYS = ["module_name", "question"]


def routing_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find routing errors that leave a partner without its report or a group without its export."""
    records = Records.open(spark, source)
    roles_df = records.roles
    roster_groups_df = records.rosters.selectExpr(
        "course", "group_name AS roster_name"
    ).distinct()
    catalog_df = exportable_groups(records.table("group_catalog"))
    findings = {
        "no_folder": records.partners.where("folder_id IS NULL"),
        "no_roster": roles_df.join(roster_groups_df, ROSTER_KEY, "left_anti"),
        "not_in_catalog": participant_groups(roles_df).join(
            catalog_df, "group_name", "left_anti"
        ),
        "not_routed": roster_groups_df.join(
            roles_df, ROSTER_KEY, "left_anti"
        ).withColumnRenamed("roster_name", "group_name"),
    }
    return union_by_name(
        groups_df.select("course", "group_name", F.lit(finding).alias("finding"))
        for finding, groups_df in findings.items()
    ).distinct()


def delivery_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find routes whose report is overwritten by a later course, or whose folder also receives other groups' data."""
    records = Records.open(spark, source)
    file_keys = ["folder_id", "report_name"]
    listed_courses_df = broadcast_if_small(
        records.settings.where("listed").select("course", "row_no")
    )
    routes_df = records.partners.where("folder_id IS NOT NULL").join(
        listed_courses_df, "course"
    )
    last_courses_df = routes_df.groupBy(file_keys).agg(
        F.max_by("course", "row_no").alias("last_course")
    )
    other_group_counts_df = routes_df.groupBy("folder_id").agg(
        (F.count_distinct("roster_name") - 1).alias("other_groups")
    )
    return (
        splittable_join(
            routes_df.join(last_courses_df, file_keys),
            other_group_counts_df,
            ["folder_id"],
        )
        .where("last_course <> course OR other_groups > 0")
        .selectExpr(
            "course",
            "group_name",
            "folder_id",
            "nullif(last_course, course) AS replaced_by",
            "other_groups",
        )
    )


def export_fulfilment(spark: SparkSession, source: Source) -> DataFrame:
    """Return the status of each requested export: whether it has a notice, a link and a completed download."""
    records = Records.open(spark, source)
    request_keys = ["course", "kind", "roster_name"]
    requests_df = (
        records.requests.selectExpr(
            "course", "kind", "coalesce(group_name, '') AS group_name"
        )
        .distinct()
        .withColumn("roster_name", title_case("group_name"))
    )
    notices_df = (
        parse_notices(records.table("mailbox"), records.rules)
        .where(
            F.col("kind").isin("course", "group")
            & (F.col("report_type") == records.rules.progress_file_prefix)
        )
        .selectExpr(
            "course",
            "if(kind = 'course', 'progress', kind) AS kind",
            "if(kind = 'course', '', report_name) AS roster_name",
            "if(link IS NULL, NULL, struct(received_at, message_id, link)) AS offer",
        )
        .groupBy(request_keys)
        .agg(F.count("*").alias("notices"), F.max("offer").alias("offer"))
        .select(*request_keys, "notices", "offer.message_id", "offer.link")
    )
    downloads_df = (
        records.table("downloads")
        .groupBy(F.col("source_url").alias("link"))
        .agg(
            F.bool_or(is_download_complete(F.col("file_name"), records.rules)).alias(
                "finished"
            )
        )
    )
    return requests_df.join(
        splittable_join(notices_df, downloads_df, ["link"], "left"),
        request_keys,
        "left",
    ).selectExpr(
        "course",
        "kind",
        "group_name",
        "coalesce(notices, 0) AS notices",
        "message_id",
        """CASE WHEN notices IS NULL THEN 'no_notice' WHEN link IS NULL THEN 'no_link'
                WHEN finished THEN 'downloaded' WHEN NOT finished THEN 'unfinished'
                ELSE 'not_downloaded' END AS status""",
    )


def question_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Find questions that are missing from a course's module or differ from their most common position."""
    modules_df = Records.open(spark, source).survey_tabs.where("rejection IS NULL")
    questions_df = (
        tab_questions(modules_df)
        .where("question IS NOT NULL")
        .groupBy("course", *_QUESTION_KEYS)
        .agg(F.min("question_no").alias("question_no"))
    )
    baseline_df = questions_df.groupBy(_QUESTION_KEYS).agg(
        F.mode("question_no", deterministic=True).alias("usual_no"),
        F.count("*").alias("courses_with"),
    )
    return (
        modules_df.select("course", "module_name")
        .distinct()
        .join(baseline_df, "module_name")
        .join(questions_df, ["course", *_QUESTION_KEYS], "left")
        .where("NOT question_no <=> usual_no")
        .selectExpr(
            "course",
            *_QUESTION_KEYS,
            "if(question_no IS NULL, 'missing', 'moved') AS finding",
            "question_no",
            "usual_no",
            "courses_with",
        )
    )
