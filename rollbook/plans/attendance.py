"""Jobs that process attendance workbooks."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.attendance import (
    attach_attendance,
    pivot_attendance,
    sessions_by_course,
)
from rollbook.plans.outputs import OutputDir, Outputs
from rollbook.plans.records import Records, Source
from rollbook.scaling.lookups import collect_bounded
from rollbook.session import run_concurrently
from rollbook.sinks.snapshots import course_folder, overwrite_table
from rollbook.storage import materialize


def attendance_log(spark: SparkSession, source: Source) -> DataFrame:
    """Return the session tabs of all attendance workbooks as a single check-in log."""
    return Records.open(spark, source).attendance_log


def attendance_report(
    spark: SparkSession, source: Source, output_dir: OutputDir = None
) -> DataFrame:
    """Return the sessions attended per group and learner, and write them pivoted to one column per session."""
    records = Records.open(spark, source).prepared("current_exports", "sessions")
    output_root = Outputs.under(spark, output_dir).attendance_tables
    columns = ["course", "group_name", "email", "attendance_count", "sessions"]
    report = materialize(
        attach_attendance(records.members, records.attendees).select(columns), "course"
    )

    def write_course_report(course: str, labels: list[str]) -> None:
        pivoted = pivot_attendance(
            report.where(F.col("course") == course).drop("course"), labels
        )
        overwrite_table(pivoted, course_folder(output_root, course))

    course_sessions = collect_bounded(sessions_by_course(report), "courses")
    run_concurrently(
        spark,
        *(
            partial(write_course_report, course, labels)
            for course, labels in course_sessions
        ),
    )
    return report.select(columns).withColumn("sessions", F.array_join("sessions", "|"))
