"""End-to-end tests that verify the output files of reporting runs."""

from __future__ import annotations
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rollbook import Records
from rollbook.audits.reports import master_report_changes
from rollbook.operators.credentials import attach_credentials
from rollbook.plans.attendance import attendance_report
from rollbook.plans.steps import presence_matrix
from rollbook.sinks.snapshots import course_folder
from tests.programme import ADA, BO, CY, DEMO_COURSE, TABLES
from tests.support import assert_same_rows, run_sql, read_csv, collect_sorted_rows


def read_snapshot(root: str, course: str) -> list[list[str]]:
    return read_csv(Path(course_folder(root, course)))


def columns(records: list[list[str]], *column_names: str) -> list[tuple]:
    return [
        tuple(record[records[0].index(name)] for name in column_names)
        for record in records[1:]
    ]


def read_csv_outputs(root: Path) -> dict[Path, list[list[str]]]:
    paths = [*root.glob("*_snapshots/course=*"), *root.glob("partner_*/*/*.csv")]
    return {path.relative_to(root): read_csv(path) for path in paths}


def test_credential_column_is_suffixed_on_name_collision(spark, handmade):
    records = Records.open(spark, handmade)
    report_df = attach_credentials(
        records.members.withColumn("Notes", F.lit("mine")), records.credentials
    )
    assert_same_rows(
        report_df.where("notes_y = 'ok'").select("email", "Notes"), [(ADA, "mine")]
    )


def test_attendance_report_has_one_column_per_attended_session(
    spark, handmade, tmp_path
):
    attendance_report(spark, handmade, tmp_path)
    wide_df = (
        spark.read.parquet(f"{tmp_path}/attendance_tables/course={DEMO_COURSE}")
        .drop("group_name")
        .distinct()
    )
    assert wide_df.columns == [
        "email",
        "attendance_count",
        "Attendance - Jan 10",
        "Attendance - Sept 12",
    ]
    assert_same_rows(
        wide_df,
        [
            (ADA, 2, "ATTENDED", "ATTENDED"),
            (BO, 1, "ATTENDED", None),
            (CY, 0, None, None),
        ],
    )


def test_presence_matrix_matches_attendance_log(spark, sample):
    rows = presence_matrix(spark, sample).toArrow().to_pylist()
    attended = [
        (row["course"], row["email"], name)
        for row in rows
        for name in row
        if row[name] == "ATTENDED"
    ]
    sql = "SELECT DISTINCT course, email, 'Attendance - ' || session_label FROM attendance_log WHERE email <> ''"
    assert sorted(attended) == sorted(
        collect_sorted_rows(run_sql(sample, sql, "attendance_log"))
    )
