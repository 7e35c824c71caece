"""Jobs that process the mailbox receiving the platform's export notices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators.courses import raise_course_error
from rollbook.operators.notices import parse_notices
from rollbook.operators.rejects import rejected_notices
from rollbook.plans.outputs import OutputDir, Outputs
from rollbook.plans.records import Records, Source
from rollbook.session import run_concurrently
from rollbook.sinks.snapshots import write_run_log
from rollbook.sources.mail import scan_messages


def mail_parts(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per decoded plain-text part of each stored message, with its sender and subject."""
    return (
        scan_messages(Records.open(spark, source).table("mailbox"))
        .selectExpr("*", "posexplode(bodies) AS (part_index, body)")
        .select(
            "message_id", "part_index", "course", "seen", "sender", "subject", "body"
        )
    )


def export_notices(spark: SparkSession, source: Source) -> DataFrame:
    """Return the platform's unread export notices with their download links."""
    return _load_notices(spark, source).select(
        "message_id", "course", "received_at", "subject", "link", "linked_parts"
    )


def classified_exports(spark: SparkSession, source: Source) -> DataFrame:
    """Return the export type and target file name for each notice."""
    return _load_notices(spark, source).select(
        "message_id", "course", "kind", "report_type", "report_name", "file_name"
    )


def wrong_course_notices(spark: SparkSession, source: Source) -> DataFrame:
    """The survey export notices that name another course, and so stop their course's run."""
    return (
        _load_notices(spark, source)
        .where("wrong_course")
        .select("message_id", "course", "subject", "named_course")
    )


def export_manifest(
    spark: SparkSession, source: Source, output_dir: OutputDir = None
) -> DataFrame:
    """Write the manifest of exports to download, and log rejected notices, unreadable mail and stopped courses."""
    records = Records.open(spark, source)
    outputs = Outputs.under(spark, output_dir)
    if records.course is not None and not records.stopped_courses.isEmpty():
        raise_course_error(records.course, "wrong_course")
    mismatched_notices = records.notices.where("wrong_course").select(
        "course", "message_id", "subject"
    )
    manifest, *_ = run_concurrently(
        spark,
        lambda: write_run_log(
            records.manifest, outputs.export_manifest, records.course
        ),
        lambda: write_run_log(
            rejected_notices(records.notices), outputs.rejected_notices, records.course
        ),
        lambda: write_run_log(
            records.unreadable_mail, outputs.unreadable_mail, records.course
        ),
        lambda: write_run_log(
            mismatched_notices, outputs.stopped_courses, records.course
        ),
    )
    return manifest


def _load_notices(spark: SparkSession, source: Source) -> DataFrame:
    records = Records.open(spark, source)
    return parse_notices(records.table("mailbox"), records.rules)
