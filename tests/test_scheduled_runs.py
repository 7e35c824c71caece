"""Tests for incremental jobs that resume from stored state, with manually computed expected rows."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest
from rollbook.incremental.download_stays import download_folder_sync, sync_folder
from rollbook.plans.checked_import import checked_import
from rollbook.sinks import keyed_table
from tests.programme import ADA, BO, DEMO_COURSE, MESSY_COURSE, TABLES
from tests.support import (
    assert_same_rows,
    fail,
    collect_sorted_rows,
    save,
    run_reference_sql,
    load_tables_with_overrides,
)

JANUARY = date(2024, 1, 1)
APRIL = date(2024, 4, 1)


def test_rejected_input_leaves_imported_course_rows_unchanged(
    spark, handmade, tmp_path
):
    checked_import(
        spark, load_tables_with_overrides(spark, handmade, mailbox=[]), tmp_path
    )
    validation_df = checked_import(
        spark,
        load_tables_with_overrides(spark, handmade, checkins=TABLES["checkins"][6:8]),
        tmp_path,
    )
    assert_same_rows(
        validation_df.where("verdict = 'refused'").drop("verdict"),
        [
            (DEMO_COURSE, "progress", 1, "First Name|Last Name|Last Sign In", 2),
            (
                DEMO_COURSE,
                "progress",
                2,
                "First Name|Last Name|Last Sign In|Company",
                2,
            ),
        ],
    )
    checkin_counts = dict(
        collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/imported/checkins.parquet")
            .groupBy("course")
            .count()
        )
    )
    assert (checkin_counts[DEMO_COURSE], checkin_counts[MESSY_COURSE]) == (7, 1)


def test_download_sync_is_idempotent_across_batch_sizes_and_failures(
    spark, handmade, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(keyed_table, "create_marker", fail)
        download_folder_sync(spark, handmade, tmp_path)
    expected = run_reference_sql(handmade, "download_folder_sync")
    for _ in range(2):
        assert_same_rows(
            download_folder_sync(spark, handmade, tmp_path, listings_per_run=3),
            expected,
        )
    assert spark.read.parquet(f"{tmp_path}/download_records").count() == sum(
        expected["records"].to_pylist()
    )


def test_sync_folder_tracks_files_by_name(spark, tmp_path):
    listings = [
        {"a.csv": [ADA], "b.csv": [BO]},
        {"a.csv": [ADA, BO], "c.crdownload": []},
        {"b.csv": [ADA, ADA]},
    ]
    for index, files in enumerate(listings):
        for name, emails in files.items():
            save(tmp_path / str(index) / name, ["Email"], *zip(emails))
        save(tmp_path / str(index) / "empty.csv")
        file_intervals_df = sync_folder(spark, f"{tmp_path}/{index}", tmp_path)
    expected = [
        ("a.csv", 1, 2, 1, 1),
        ("b.csv", 1, 1, 1, 1),
        ("b.csv", 3, 3, 2, 1),
        ("empty.csv", 1, 3, 0, 0),
    ]
    assert_same_rows(file_intervals_df, expected)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/rejected_arrivals"),
        [("empty.csv", 1, "empty", 1)],
    )
