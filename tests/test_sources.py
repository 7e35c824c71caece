"""Tests for the sheet and folder readers. All test data is synthetic."""

from __future__ import annotations

import csv
import io
import random

import pytest
from rollbook.errors import (
    CourseNotReportableError,
    MalformedInputError,
    MissingColumnError,
    MissingInputError,
)
from rollbook.operators.courses import configured_courses, lookup_config
from rollbook.operators.routing import group_roles
from rollbook.plans.downloads import download_folder_records, new_downloads
from rollbook.plans.imports import import_downloads, import_mail, import_sheets
from rollbook.plans.mail import export_notices
from rollbook.sources.csv_files import scan_csv_folder
from rollbook.sources.sheets import (
    CONFIG_HEADINGS,
    read_course_config,
    read_credential_sheet,
    read_routing_matrix,
)
from tests.programme import (
    ADA,
    SPECIAL_CHARS_TEXT,
    BO,
    DRIVE_URL,
    LONG_TEXT,
    make_export_url,
    make_mime_message,
    make_notice_body,
)
from tests.support import assert_same_rows, collect_sorted_rows, save


@pytest.mark.parametrize("split_bytes", [1_000, 10**6])
def test_csv_scan_returns_same_records_with_and_without_splitting(
    spark, tmp_path, many_tasks, split_bytes
):
    rng = random.Random(3)
    cell_values = [
        "plain",
        "",
        SPECIAL_CHARS_TEXT,
        '"',
        "\n\n",
        'two\r\n"lines"',
        LONG_TEXT[:9_000],
    ]
    records_by_file = {
        name: [
            ["first\nheading", name, ""],
            *(
                rng.choices(cell_values, [30, 9, 9, 9, 9, 9, 1], k=3)
                for _ in range(count)
            ),
        ]
        for name, count in {
            "large: a+b 100%.csv": 300,
            "é.csv": 200,
            "header only.csv": 0,
        }.items()
    }
    for name, records in records_by_file.items():
        save(
            tmp_path / "folder" / name,
            [],
            *records[:50],
            [],
            *records[50:],
            encoding="utf-8-sig",
        )

    actual_df = scan_csv_folder(spark, str(tmp_path), split_bytes)
    assert sorted(
        collect_sorted_rows(
            actual_df.select(
                "folder_name", "file_name", "record_no", "headings", "cells"
            )
        )
    ) == sorted(
        ("folder", name, record_no, records[0], record)
        for name, records in records_by_file.items()
        for record_no, record in enumerate(records)
    )


@pytest.mark.parametrize("split_bytes", [1, 7, 10**6])
def test_csv_scan_matches_python_csv_reader_at_any_split_size(
    spark, tmp_path, split_bytes
):
    rng, expected = random.Random(8), []
    for file_no in range(300):
        text = "".join(
            rng.choices(
                ['"', '"', ",", "\n", "\r\n", "é", 'Acme 5" Disks'], k=file_no % 25
            )
        )
        (tmp_path / f"{file_no}.csv").write_bytes(
            text.encode("utf-8-sig" if file_no % 2 else "utf-8")
        )
        *records, last_record = filter(
            None, csv.reader(io.StringIO(f"{text}\nend", newline=""))
        )
        parse_error = None if last_record == ["end"] else "unclosed_quote"
        numbered_records = enumerate([None] if parse_error or not records else records)
        expected += [
            (f"{file_no}.csv", record_no, cells, parse_error)
            for record_no, cells in numbered_records
        ]
    actual_df = scan_csv_folder(spark, str(tmp_path), split_bytes).select(
        "file_name", "record_no", "cells", "fault"
    )
    assert sorted(collect_sorted_rows(actual_df)) == sorted(expected)


def test_unescaped_quote_does_not_drop_records_across_splits(spark, tmp_path):
    lines = [f"learner{i}@example.org,{'Acme Inc. ' * 8}\n" for i in range(200_000)]
    lines[10] = 'stray@example.org,Acme 5" Disks\n'
    (tmp_path / "large.csv").write_text("".join(["Email,Company\n", *lines]))
    actual_df = scan_csv_folder(spark, str(tmp_path)).where("size(cells) = 2")
    stats = actual_df.selectExpr(
        "count(*)", "count(DISTINCT record_no)", "max(record_no)"
    ).first()
    assert stats == (200_001, 200_001, 200_000)


def test_sheet_with_unclosed_quote_raises(spark, tmp_path):
    (tmp_path / "routing.csv").write_text('Group,Art\n"Lab,x\nClub,x\n')
    with pytest.raises(MalformedInputError, match="routing.csv"):
        read_routing_matrix(spark, f"{tmp_path}/routing.csv")


def test_each_download_import_increments_listing_number(spark, tmp_path):
    (tmp_path / "mail").mkdir()
    import_mail(spark, f"{tmp_path}/mail", tmp_path)
    for name in ("first.csv", "second.csv"):
        save(tmp_path / "downloads/7" / name, ["Email"])
        import_downloads(spark, f"{tmp_path}/downloads", str(tmp_path))
    assert_same_rows(
        new_downloads(spark, tmp_path), [(1, "first.csv"), (2, "second.csv")]
    )


def test_reads_download_folder_and_quarantines_invalid_files(spark, tmp_path):
    folder = tmp_path / "my downloads"
    save(folder / "good.csv", ["Company", "Email"], ["Acme", ADA])
    save(folder / "partial.csv.crdownload", ["Email"], [BO])
    save(folder / "error.csv", ["<html>Expired</html>"])
    save(folder / "nothing.csv")
    save(folder / "_export.csv", ["Email"], [BO])
    (folder / ".cut.csv").write_text(f'Email\n"{BO}')

    records_df = download_folder_records(spark, str(folder), tmp_path)
    expected = [("good.csv", 1, ADA, "Acme"), ("_export.csv", 1, BO, None)]
    assert_same_rows(
        records_df.select("file_name", "record_no", "email", "company"), expected
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected_downloads/all").select(
        "file_name", "reason"
    )
    assert_same_rows(
        rejected_df,
        [
            ("error.csv", "no_email"),
            ("nothing.csv", "empty"),
            (".cut.csv", "unclosed_quote"),
        ],
    )


def test_import_mail_loads_eml_files_into_mailbox(spark, tmp_path):
    raw_message = make_mime_message(
        "Export ready: Users",
        make_notice_body(make_export_url(1) + "é"),
        "Content-Type: text/plain; charset=iso-8859-1\r\n",
    )
    (tmp_path / "mail" / "Art 2023").mkdir(parents=True)
    (tmp_path / "mail" / "Art 2023" / "1.eml").write_bytes(
        raw_message.encode("latin-1")
    )
    assert_same_rows(
        import_mail(spark, f"{tmp_path}/mail", tmp_path), [("Art 2023", 1)]
    )
    assert_same_rows(
        export_notices(spark, tmp_path).select("course", "link"),
        [("Art 2023", make_export_url(1) + "é")],
    )


def test_config_lookup_uses_first_matching_row_and_defaults_to_only_course(
    spark, tmp_path
):
    path = save(
        tmp_path / "config.csv",
        list(CONFIG_HEADINGS),
        ["", "blank"],
        ["Art", "first"],
        ["Art", "second"],
    )
    courses_df = configured_courses(read_course_config(spark, path))
    assert (
        lookup_config(courses_df)
        == lookup_config(courses_df, "Art")
        == ("Art", 2, "first", None, None, None, None)
    )
    with pytest.raises(CourseNotReportableError, match="not in the course config"):
        lookup_config(courses_df, "art")


def test_config_lookup_requires_name_with_multiple_courses(spark, handmade):
    with pytest.raises(CourseNotReportableError, match="Name a course"):
        lookup_config(
            configured_courses(
                read_course_config(spark, f"{handmade}/course_config.parquet")
            )
        )


def test_missing_config_column_error_includes_column_name(spark, tmp_path):
    with pytest.raises(MissingColumnError, match="'Credential Status URL'"):
        read_course_config(
            spark, save(tmp_path / "config.csv", list(CONFIG_HEADINGS)[:-1])
        )


def test_routing_sheet_is_read_with_one_column_per_course(spark, tmp_path):
    path = save(
        tmp_path / "routing.csv",
        ["Art 1.0", "Group", "art 1.0"],
        ["x", "LAB", f"{DRIVE_URL}/folders/f"],
        ["X", "B"],
    )
    assert_same_rows(
        group_roles(read_routing_matrix(spark, path)),
        [
            ("Art 1.0", "LAB", "participant", None, "Lab"),
            ("art 1.0", "LAB", "partner", "f", "Lab"),
        ],
    )


def test_credential_sheet_columns_are_resolved_by_header(spark, tmp_path):
    path = save(
        tmp_path / "sheet.csv",
        ["Notes", "Other", "Credential Status", "Email"],
        ["ok", "x", "Issued", ADA],
    )
    assert_same_rows(
        read_credential_sheet(spark, path, "sheet"), [("sheet", ADA, "Issued", "ok")]
    )


def test_import_sheets_writes_no_tables_unless_all_sheets_are_readable(spark, tmp_path):
    sheets_dir = tmp_path / "sheets"
    tables_dir = tmp_path / "tables"
    with pytest.raises(MissingInputError, match="config.csv"):
        import_sheets(spark, str(sheets_dir), tables_dir)
    save(sheets_dir / "groups.csv", ["href", "row_text"], ["groups/1", "Lab"])
    save(sheets_dir / "credentials" / "art.csv", ["Email", "Notes"], [ADA, "ok"])
    with pytest.raises(
        MissingColumnError, match="art.csv lacks the column 'Credential Status'"
    ):
        import_sheets(spark, str(sheets_dir), tables_dir)
    assert not tables_dir.exists()
