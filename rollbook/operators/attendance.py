"""Session attendance, derived from workbooks with one tab of check-ins per session."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rollbook.functions.names import session_label
from rollbook.functions.times import parse_submitted_at
from rollbook.operators import LEARNER_KEY
from rollbook.operators.columns import array_to_columns, to_column_names
from rollbook.operators.courses import course_tabs
from rollbook.rules import DEFAULT_RULES, Rules
from rollbook.scaling.joins import splittable_join

ATTENDANCE_PREFIX = "Attendance - "
ATTENDED_MARKER = "ATTENDED"


def session_tabs(
    courses: DataFrame, workbook_tabs: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the tabs of each course's attendance workbook. Tabs that share a ``session_label`` are one session."""
    tabs = course_tabs(courses, workbook_tabs, "attendance_url")
    return tabs.drop("headings").withColumn(
        "session_label", session_label(F.col("title"), rules)
    )


def label_checkins(checkins: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add the course, session label and parsed timestamp to each check-in. Supports batch and streaming input."""
    return checkins.join(sessions, "tab_id").select(
        "course",
        "tab_id",
        "session_label",
        "email",
        "first_name",
        "last_name",
        "submitted_at",
        parse_submitted_at("submitted_at").alias("checked_in_at"),
        "loaded_at",
    )


def count_sessions(attendance_log: DataFrame) -> DataFrame:
    """Return each attendee's sorted ``sessions``, session count and latest check-in time.

    The set is bounded by the workbook's tab count, and partial aggregation deduplicates before the shuffle,
    so a widely shared email address doesn't cause skew. Supports batch and streaming input.
    """
    return (
        attendance_log.where("email <> ''")
        .groupBy(LEARNER_KEY)
        .agg(
            F.sort_array(F.collect_set("session_label")).alias("sessions"),
            F.max("checked_in_at").alias("last_checked_in_at"),
        )
        .withColumn("attendance_count", F.size("sessions").cast("bigint"))
    )


def attach_attendance(report: DataFrame, attendees: DataFrame) -> DataFrame:
    """Left-join ``sessions`` and ``attendance_count`` onto the report. Attendees not in the report are ignored."""
    attendance = attendees.select(*LEARNER_KEY, "sessions", "attendance_count")
    return splittable_join(report, attendance, LEARNER_KEY, "left").withColumns(
        {
            "sessions": F.expr("coalesce(sessions, array())"),
            "attendance_count": F.expr("coalesce(attendance_count, 0)"),
        }
    )


def attended_sessions(learners: DataFrame, attendees: DataFrame) -> DataFrame:
    """Return, per course, the sorted ``sessions`` attended by any of the given distinct learners."""
    return sessions_by_course(learners.join(attendees, LEARNER_KEY, "left"))


def sessions_by_course(report: DataFrame) -> DataFrame:
    """Collect the report's distinct ``sessions`` into one sorted array per course."""
    return (
        report.select("course", F.explode_outer("sessions").alias("session_label"))
        .groupBy("course")
        .agg(F.sort_array(F.collect_set("session_label")).alias("sessions"))
    )


def pivot_attendance(report: DataFrame, labels: list[str]) -> DataFrame:
    """Replace ``sessions`` with one column per session. Unlike ``pivot``, this needs no shuffle."""
    if not labels:
        return report.drop("sessions")
    markers = F.transform(
        F.lit(labels),
        lambda label: F.when(F.array_contains("sessions", label), ATTENDED_MARKER),
    )
    column_types = dict.fromkeys(
        to_column_names(ATTENDANCE_PREFIX + label for label in labels), StringType()
    )
    return (
        report.withColumn("sessions", markers)
        .select("*", array_to_columns("sessions", column_types))
        .drop("sessions")
    )
