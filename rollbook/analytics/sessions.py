"""Session turnout and attendance streaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.operators import LEARNER_KEY
from rollbook.plans.records import Records, Source
from rollbook.scaling.lookups import broadcast_if_small


def session_turnout(spark: SparkSession, source: Source) -> DataFrame:
    """Count each session's attendees: total, enrolled, first-time, and returning from the previous session."""
    records = Records.open(spark, source).prepared("current_exports", "sessions")
    held_sessions = get_held_sessions(records)
    turnout = (
        _collect_attended_sessions(records.attendance_log, held_sessions)
        .join(
            records.enrolled.selectExpr(*LEARNER_KEY, "true AS is_enrolled"),
            LEARNER_KEY,
            "left",
        )
        .selectExpr(
            "course",
            "is_enrolled",
            "numbers",
            "posexplode(numbers) AS (visit, session_no)",
        )
        .groupBy("course", "session_no")
        .agg(
            F.expr("count(*) AS attendees"),
            F.expr("count(is_enrolled) AS enrolled"),
            F.expr("count_if(visit = 0) AS first_timers"),
            F.expr("count_if(get(numbers, visit - 1) = session_no - 1) AS returners"),
        )
    )
    return (
        held_sessions.join(turnout, ["course", "session_no"], "left")
        .fillna(0)
        .select(
            "course",
            "session_label",
            "session_no",
            "check_ins",
            "attendees",
            "enrolled",
            "first_timers",
            "returners",
        )
    )


def attendance_streaks(spark: SparkSession, source: Source) -> DataFrame:
    """Return each attendee's longest streak of consecutive sessions and the number missed since they last attended."""
    records = Records.open(spark, source)
    held_sessions = get_held_sessions(records)
    starts_expr = "filter(numbers, (n, i) -> NOT get(numbers, i - 1) <=> n - 1)"
    ends_expr = "filter(numbers, (n, i) -> NOT get(numbers, i + 1) <=> n + 1)"
    streaks = f"zip_with({starts_expr}, {ends_expr}, (start, end) -> struct(start - end - 1 AS negated_length, start))"
    return (
        _collect_attended_sessions(records.attendance_log, held_sessions)
        .selectExpr("*", f"array_min({streaks}) AS best")
        .selectExpr("*", "best.start AS session_no")
        .join(held_sessions, ["course", "session_no"])
        .selectExpr(
            *LEARNER_KEY,
            "size(numbers) AS sessions",
            "-best.negated_length AS longest_streak",
            "session_label AS streak_start",
            "sessions_held - array_max(numbers) AS missed_since",
        )
    )


def get_held_sessions(records: Records) -> DataFrame:
    """Return the sessions that have check-ins, numbered in workbook order. Labels are never parsed as dates."""
    course_window = Window.partitionBy("course")
    held_sessions = (
        records.table("checkins")
        .groupBy("tab_id")
        .count()
        .join(records.sessions, "tab_id")
        .groupBy("course", "session_label")
        .agg(F.min("tab_no").alias("tab_no"), F.sum("count").alias("check_ins"))
        .withColumns(
            {
                "session_no": F.row_number().over(
                    course_window.orderBy("tab_no", "session_label")
                ),
                "sessions_held": F.count("*").over(course_window).cast("int"),
            }
        )
    )
    return broadcast_if_small(held_sessions)


def _collect_attended_sessions(
    attendance_log: DataFrame, held_sessions: DataFrame
) -> DataFrame:
    return (
        attendance_log.where("email <> ''")
        .join(held_sessions, ["course", "session_label"])
        .groupBy(LEARNER_KEY)
        .agg(F.sort_array(F.collect_set("session_no")).alias("numbers"))
    )
