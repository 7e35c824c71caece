"""Tests for the mail pipeline, from raw messages to the export manifest and stored outputs."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest

from rollbook import Records, Tables
from rollbook.errors import CourseNotReportableError
from rollbook.plans import mail, steps
from tests.mail_by_hand import extract_course, link_in, parse_message
from tests.programme import (
    DEMO_COURSE,
    STOPPED_COURSE,
    TABLES,
    make_export_url,
    make_message_row,
    make_mime_message,
)
from tests.support import assert_same_rows, run_sql, load_tables_with_overrides


@pytest.mark.parametrize("tables", ["handmade", "sample"])
def test_mail_jobs_match_reference_parser(spark, request, tables):
    folder = request.getfixturevalue(tables)
    messages = map(parse_message, pq.read_table(folder / "mailbox.parquet").to_pylist())
    assert_same_rows(
        mail.mail_parts(spark, folder),
        [
            (
                parsed["message_id"],
                index,
                parsed["course"],
                parsed["seen"],
                parsed["sender"],
                parsed["subject"],
                body,
            )
            for parsed in messages
            for index, body in enumerate(parsed["bodies"])
        ],
    )
    conditions = {
        mail.export_notices: True,
        mail.classified_exports: True,
        mail.wrong_course_notices: "wrong_course",
    }
    for job, condition in conditions.items():
        actual_df = job(spark, folder)
        assert_same_rows(
            actual_df,
            run_sql(
                folder,
                f"SELECT {', '.join(actual_df.columns)} FROM parsed_notices WHERE {condition}",
            ),
        )


def test_individual_mail_steps_match_reference_parser(spark, handmade):
    messages = [
        parse_message(row)
        for row in pq.read_table(handmade / "mailbox.parquet").to_pylist()
    ]
    links = [
        (parsed["message_id"], index, link_in(body))
        for parsed in messages
        for index, body in enumerate(parsed["bodies"])
    ]
    assert_same_rows(
        steps.offered_links(spark, handmade), [row for row in links if row[2]]
    )
    subject_counts = Counter(parsed["subject"] for parsed in messages)
    parsed_subjects = [
        (subject, count, extract_course(subject or ""))
        for subject, count in subject_counts.items()
    ]
    assert_same_rows(steps.subject_readings(spark, handmade), parsed_subjects)
    notices = run_sql(
        handmade, "SELECT message_id, course, subject FROM parsed_notices"
    )
    assert_same_rows(
        steps.platform_messages(spark, handmade).select(notices.column_names), notices
    )


def test_malformed_messages_do_not_fail_job(spark, handmade):
    # These messages are intentionally malformed.
    malformed = [
        make_mime_message(
            "a", "café", "Content-Type: text/plain; charset=no-such-charset\r\n"
        ),
        make_mime_message(
            "=?utf-8?B?/w==?= é",
            "=FF!",
            "Content-Type: text/plain; charset=utf-8\r\nContent-Transfer-Encoding: quoted-printable\r\n",
        ),
        make_mime_message("c", "no boundary", "Content-Type: multipart/mixed\r\n"),
        make_mime_message("d", "+2AA-", "Content-Type: text/plain; charset=utf-7\r\n"),
        "Content-Type: message/rfc822\n\n" * 5_000,
    ]
    tables = load_tables_with_overrides(
        spark,
        handmade,
        mailbox=[
            make_message_row(index, DEMO_COURSE, raw)
            for index, raw in enumerate(malformed)
        ],
    )
    replacement_char = "\N{REPLACEMENT CHARACTER}"
    assert_same_rows(
        mail.mail_parts(spark, tables).select("subject", "body"),
        [
            ("a", "café"),
            (f"{replacement_char} é", f"{replacement_char}!"),
            ("d", replacement_char),
        ],
    )


def test_manifest_keeps_latest_notice_per_file_and_reports_rejects(
    spark, handmade, tmp_path
):
    manifest_df = mail.export_manifest(spark, handmade, tmp_path).where(
        f"course = '{DEMO_COURSE}'"
    )
    assert_same_rows(
        manifest_df.select("file_name", "link", "superseded"),
        [
            ("Group_Progress Report_Centre For Ethics.csv", make_export_url(3), 0),
            ("User Report.csv", make_export_url(4), 0),
            ("Survey Results_Demo Course 2023 - Feedback.csv", make_export_url(5), 0),
            ("Progress Report_Demo Course 2023.csv", make_export_url(6), 1),
            ("Group_Progress Report_O'Neil-Lab.csv", make_export_url(9), 0),
        ],
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected_notices/all").select(
        "item", "reason"
    )
    assert_same_rows(
        rejected_df, [("2", "no_link"), ("8", "bad_subject"), ("11", "no_link")]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/stopped_courses/all").select(
            "course", "message_id"
        ),
        [(STOPPED_COURSE, 14)],
    )


def test_manifest_for_stopped_course_fails_before_writing(spark, handmade, tmp_path):
    with pytest.raises(CourseNotReportableError, match="survey export"):
        mail.export_manifest(
            spark,
            Records(Tables(spark, str(handmade)), course=STOPPED_COURSE),
            tmp_path,
        )
    assert not list(tmp_path.iterdir())
