"""Report routing for partner groups, and export requests for participant groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.names import folder_id
from rollbook.functions.text import first_line, title_case
from rollbook.rules import DEFAULT_RULES, Rules
from rollbook.scaling.joins import splittable_join

ROSTER_KEY = ["course", "roster_name"]


def group_roles(group_routing: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Unpivot the group-by-course matrix into ``(course, group_name, group_role, folder_id, roster_name)``.

    A marked cell indicates a participant, and a folder link indicates a partner. ``group_name`` keeps the sheet's
    spelling, and ``roster_name`` is the title-cased form used in export file names.
    """
    cell = F.col("cell")
    is_partner = cell.startswith(rules.partner_url_prefix)
    return (
        group_routing.where("group_name <> ''")
        .withColumn("roster_name", title_case("group_name"))
        .select("group_name", "roster_name", F.inline("cells"))
        .where(
            (F.col("course") != "") & (is_partner | (cell == rules.participant_mark))
        )
        .select(
            "course",
            "group_name",
            F.when(is_partner, "partner").otherwise("participant").alias("group_role"),
            F.when(is_partner, folder_id(cell)).alias("folder_id"),
            "roster_name",
        )
        .distinct()
    )


def partner_groups(roles: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row per partner, course and destination folder, with the partner's report name."""
    report_name = F.concat("group_name", F.lit(rules.partner_report_suffix)).alias(
        "report_name"
    )
    return roles.where("group_role = 'partner'").select(
        "course", "group_name", "roster_name", report_name, "folder_id"
    )


def route_to_partners(df: DataFrame, partners: DataFrame) -> DataFrame:
    """Join rows to partners on course, matching each row's ``group_name`` to the partner's ``roster_name``."""
    return splittable_join(
        df.withColumnRenamed("group_name", "roster_name"), partners, ROSTER_KEY
    )


def participant_groups(roles: DataFrame) -> DataFrame:
    """Return one row per course and group whose roster is requested from the platform."""
    return roles.where("group_role = 'participant'").select(
        "course", "group_name", "roster_name"
    )


def exportable_groups(group_catalog: DataFrame) -> DataFrame:
    """Return the distinct ``(group_name, url)`` pairs for which the platform offers a roster export."""
    return (
        group_catalog.where("row_text <> '' AND href <> ''")
        .select(
            first_line("row_text").alias("group_name"),
            F.concat("href", F.lit(".csv")).alias("url"),
        )
        .distinct()
    )


def plan_export_requests(
    courses: DataFrame, groups: DataFrame, group_catalog: DataFrame
) -> DataFrame:
    """List the exports to request: each course's progress, and the roster for each of its ``groups``."""
    roster_requests = (
        groups.join(courses, "course", "left_semi")
        .join(exportable_groups(group_catalog), "group_name")
        .selectExpr("course", "'group' AS kind", "group_name", "url")
    )
    return roster_requests.unionByName(
        courses.selectExpr("course", "'progress' AS kind"), allowMissingColumns=True
    )
