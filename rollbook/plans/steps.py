"""Intermediate pipeline steps, exposed for debugging reports.

Each function returns the output of one operator over the full input. Steps that already have their own
job, such as the latest submissions, are not repeated here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions import names
from rollbook.functions.notices import extract_link, subject_course
from rollbook.functions.text import title_case
from rollbook.functions.times import parse_submitted_at
from rollbook.operators import (
    LEARNER_KEY,
    attendance,
    notices,
    progress,
    report,
    routing,
)
from rollbook.plans.export_store import folder_rows
from rollbook.plans.mail import mail_parts
from rollbook.plans.records import Records, Source
from rollbook.scaling.lookups import collect_bounded
from rollbook.sources.mail import scan_messages


def partner_destinations(spark: SparkSession, source: Source) -> DataFrame:
    """Return the groups that receive a report, with the report name and each destination folder."""
    return Records.open(spark, source).partners


def participants(spark: SparkSession, source: Source) -> DataFrame:
    """Return the groups whose rosters are requested from the platform."""
    return routing.participant_groups(Records.open(spark, source).roles)


def routed_learners(spark: SparkSession, source: Source) -> DataFrame:
    """Return the partner reports and folders that each learner's data is routed to."""
    records = Records.open(spark, source).prepared("listing", "current_exports")
    routed_df = routing.route_to_partners(
        records.members.join(records.listed_courses, "course"), records.partners
    )
    return routed_df.select(*LEARNER_KEY, "group_name", "report_name", "folder_id")


def stored_records(spark: SparkSession, source: Source) -> DataFrame:
    """Return the records of all files in the course folders, unioned by column name."""
    return folder_rows(Records.open(spark, source)).drop(
        "headings", "delivery", "is_record", "further_cells"
    )


def distinct_progress(spark: SparkSession, source: Source) -> DataFrame:
    """Return the deduplicated per-group progress rows that reports are built from."""
    return report.deduplicate_progress(
        Records.open(spark, source).grouped_progress
    ).drop("further_cells")


def sorted_progress(spark: SparkSession, source: Source) -> DataFrame:
    """Return the per-group progress rows in snapshot sort order."""
    return progress.sort_within_groups(Records.open(spark, source).grouped_progress)


def session_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the distinct sessions attended per email, regardless of enrolment."""
    return Records.open(spark, source).attendees.select(
        *LEARNER_KEY, "attendance_count"
    )


def presence_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Pivot attendance to one row per attendee, enrolled or not, and one column per session label."""
    checkins_df = Records.open(spark, source).attendance_log
    label_rows = collect_bounded(
        checkins_df.where("email <> ''").select("session_label").distinct(),
        "session labels",
    )
    attendees_df = attendance.count_sessions(checkins_df).select(
        *LEARNER_KEY, "sessions"
    )
    return attendance.pivot_attendance(
        attendees_df, sorted(row.session_label for row in label_rows)
    )


def combined_modules(spark: SparkSession, source: Source) -> DataFrame:
    """Return each combination of latest submissions that appears in a group member's report rows."""
    records = Records.open(spark, source).prepared("current_exports", "modules")
    combined = report.join_modules(
        records.submissions, records.grouped_learners, records.modules, records.rules
    )
    return combined.rows().selectExpr(
        *LEARNER_KEY,
        "size(submissions) AS modules",
        "requested_at",
        "rating",
        "eligible",
    )


def platform_messages(spark: SparkSession, source: Source) -> DataFrame:
    """Return the messages classified as unread export notices, with their plain-text part counts."""
    records = Records.open(spark, source)
    messages_df = notices.filter_export_messages(
        scan_messages(records.table("mailbox")), records.rules
    )
    return messages_df.selectExpr(
        "message_id", "course", "sender", "subject", "size(bodies) AS text_parts"
    )


def offered_links(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the download link from each message part that has one, for both read and unread messages."""
    parts_df = mail_parts(spark, source).select(
        "message_id", "part_index", extract_link("body").alias("link")
    )
    return parts_df.where("link IS NOT NULL")


def subject_readings(spark: SparkSession, source: Source) -> DataFrame:
    """The course that each distinct subject names as that of a survey export."""
    messages_df = scan_messages(Records.open(spark, source).table("mailbox"))
    return _profile_parsed_values(
        messages_df, "subject", named_course=subject_course("subject")
    )


def group_name_readings(spark: SparkSession, source: Source) -> DataFrame:
    """Return the roster name derived from each group name in the routing sheet."""
    routing_df = Records.open(spark, source).table("group_routing")
    return _profile_parsed_values(
        routing_df, "group_name", roster_name=title_case("group_name")
    )


def folder_link_readings(spark: SparkSession, source: Source) -> DataFrame:
    """Return the folder ID parsed from each distinct cell of the routing sheet."""
    cells_df = (
        Records.open(spark, source).table("group_routing").select(F.inline("cells"))
    )
    return _profile_parsed_values(cells_df, "cell", folder_id=names.folder_id("cell"))


def file_name_readings(spark: SparkSession, source: Source) -> DataFrame:
    """Return the course or group name parsed from each file name in the course folders."""
    files_df = folder_rows(Records.open(spark, source))
    return _profile_parsed_values(
        files_df, "file_name", report_name=names.name_from_file("file_name")
    )


def session_title_readings(spark: SparkSession, source: Source) -> DataFrame:
    """Return the session label parsed from each distinct title of the tabs with check-ins."""
    records = Records.open(spark, source)
    checkins_df = records.table("checkins").join(
        records.table("workbook_tabs"), "tab_id"
    )
    return _profile_parsed_values(
        checkins_df,
        "title",
        session_label=names.session_label(F.col("title"), records.rules),
    )


def module_title_readings(spark: SparkSession, source: Source) -> DataFrame:
    """Return the module name parsed from each distinct title of the tabs with submissions."""
    records = Records.open(spark, source)
    submissions_df = records.table("survey_rows").join(
        records.table("workbook_tabs"), "tab_id"
    )
    return _profile_parsed_values(
        submissions_df, "title", module_name=names.module_name("title")
    )


def time_readings(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each distinct check-in or submission time string to a timestamp, or null if it is invalid."""
    records = Records.open(spark, source)
    times_df = (
        records.table("checkins")
        .select("submitted_at")
        .union(records.table("survey_rows").select("submitted_at"))
    )
    return _profile_parsed_values(
        times_df, "submitted_at", submitted_ts=parse_submitted_at("submitted_at")
    )


def _profile_parsed_values(
    df: DataFrame, raw_column: str, **parsed_columns: Column
) -> DataFrame:
    return (
        df.groupBy(raw_column)
        .agg(F.count("*").alias("occurrences"))
        .withColumns(parsed_columns)
    )
