"""Tests for sink overwrite semantics, file naming and recovery from interrupted writes."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyarrow import fs
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook import storage
from rollbook.errors import SharedFolderError
from rollbook.scaling.lookups import create_local_df
from rollbook.sinks import keyed_table
from rollbook.sinks.keyed_table import KeyedTable
from rollbook.sinks.named_files import (
    copy_named_files,
    escape_file_name,
    write_named_files,
)
from rollbook.sinks.snapshots import (
    append_rows,
    course_folder,
    overwrite_course_partitions,
)
from rollbook.storage import get_shared_folder
from tests.programme import MESSY_COURSE
from tests.support import assert_same_rows, fail, read_csv, collect_sorted_rows


def test_append_ignores_uncommitted_files_from_killed_job(spark, tmp_path):
    spark.range(3).write.parquet(
        f"{tmp_path}/_temporary/0/task_202301010000000000000000000000000_0001_m_000000"
    )
    append_rows(spark.range(3), str(tmp_path))
    assert spark.read.parquet(str(tmp_path)).count() == 3


def test_overwrite_clears_courses_without_rows_and_preserves_other_partitions(
    spark, tmp_path
):
    def overwrite(rows, courses):
        overwrite_course_partitions(
            create_local_df(spark, rows, "course string, n int"),
            str(tmp_path),
            courses,
            "csv",
        )

    overwrite([("A", 1), (MESSY_COURSE, 2), ("C", 3)], ["A", MESSY_COURSE, "C"])
    overwrite([("A", 4)], ["A", MESSY_COURSE, "New"])
    actual = {
        course: read_csv(Path(course_folder(str(tmp_path), course)))
        for course in ("A", MESSY_COURSE, "C", "New")
    }
    assert actual == {
        "A": [["n"], ["4"]],
        MESSY_COURSE: [["n"]],
        "C": [["n"], ["3"]],
        "New": [["n"]],
    }
    overwrite([], ["A"])
    assert read_csv(tmp_path / "course=A") == [["n"]]


def test_escaped_file_names_are_safe_and_unique(spark):
    safe_names = [
        "O'Neil 100% R&D + Co, École.csv",
        "A: B 5%ab.csv",
        "_lab.csv",
        ".net group.csv",
    ]
    unsafe_names = [
        "..",
        "../x",
        "a/b",
        "a%2Fb",
        ".",
        "_staging",
        "a\\b\x00",
        "🙂" * 300,
        "🙂" * 301,
    ]
    escaped_names = [
        name
        for (name,) in collect_sorted_rows(
            create_local_df(
                spark, zip(safe_names + unsafe_names), "name string"
            ).select(escape_file_name("name"))
        )
    ]
    assert escaped_names[:8] == [*safe_names, "%2E.", "..%2Fx", "a%2Fb", "a%252Fb"]
    assert len(set(escaped_names)) == len(escaped_names)
    assert all(
        len(name.encode()) <= 255 and not set(name) & set("/\\\x00")
        for name in escaped_names
    )
    assert not {".", "..", "_staging"} & set(escaped_names)


def write_numbered_files(spark, root: Path, record_counts: dict[str, int]):
    files_df = create_local_df(
        spark,
        [(path, "n", n) for path, n in record_counts.items()],
        "path string, header string, records int",
    )
    lines = [
        (path, n, str(n))
        for path, count in record_counts.items()
        for n in reversed(range(count))
    ]
    return write_named_files(
        files_df,
        create_local_df(spark, lines, "path string, n int, line string"),
        str(root),
        ["n"],
    )


def test_large_file_is_merged_from_sorted_parts_and_overwrite_leaves_no_stale_data(
    spark, tmp_path
):
    output_dir = tmp_path / "written 100%"
    copy_dir = tmp_path / "copied"

    def write_and_copy(record_counts):
        manifest_df = write_numbered_files(spark, output_dir, record_counts)
        copy_named_files(
            manifest_df.withColumn("target_path", F.col("path")),
            str(output_dir),
            str(copy_dir),
        )
        listings = [
            [file for file in root.rglob("*") if file.is_file()]
            for root in (output_dir, copy_dir)
        ]
        contents = [
            {file.name: file.read_text().split() for file in listing}
            for listing in listings
        ]
        assert contents[0] == contents[1]
        return manifest_df, contents[0]

    record_counts = {"f/A: big.csv": 150_000, "f/small.csv": 3, "f/none.csv": 0}
    manifest_df, lines_by_file = write_and_copy(record_counts)
    assert_same_rows(
        manifest_df,
        [("f/A: big.csv", 150_000, 8), ("f/small.csv", 3, 0), ("f/none.csv", 0, 0)],
    )
    assert lines_by_file == {
        path[2:]: ["n", *map(str, range(count))]
        for path, count in record_counts.items()
    }
    assert write_and_copy({"f/A: big.csv": 2})[1] == {
        **lines_by_file,
        "A: big.csv": ["n", "0", "1"],
    }


def test_parts_are_merged_with_native_concat_when_supported(
    spark, tmp_path, monkeypatch
):
    # Without its checksum wrapper, the local file system supports concat like HDFS.
    original_locate = storage._locate
    concat_targets = []

    def locate_without_checksums(session, location: str):
        file_system, path = original_locate(session, location)
        concat_targets.extend([location] * location.endswith("big.csv"))
        return file_system.getRawFileSystem(), path

    write_numbered_files(spark, tmp_path, {"f/big.csv": 2})
    monkeypatch.setattr(storage, "_locate", locate_without_checksums)
    manifest_df = write_numbered_files(
        spark, tmp_path, {"f/big.csv": 120_000, "f/small.csv": 1}
    )
    assert_same_rows(manifest_df, [("f/big.csv", 120_000, 8), ("f/small.csv", 1, 0)])
    assert len(concat_targets) == 1 and (
        tmp_path / "f/big.csv"
    ).read_text().split() == ["n", *map(str, range(120_000))]
    assert sorted(file.name for file in tmp_path.rglob("*") if file.is_file()) == [
        "big.csv",
        "small.csv",
    ]


class TestKeyedTable:
    @pytest.fixture
    def table(self, spark, tmp_path) -> KeyedTable:
        return KeyedTable(
            spark,
            str(tmp_path),
            StructType.fromDDL("key string, n bigint"),
            ["key"],
            max_revisions=3,
        )

    @staticmethod
    def add(table: KeyedTable, rows: list[tuple], batch_id: str) -> None:
        updates_df = create_local_df(table.spark, rows, table.schema)
        table.merge(
            updates_df,
            lambda combined_df: combined_df.groupBy("key").agg(F.sum("n").alias("n")),
            batch_id,
        )

    def test_replace_overwrites_all_rows_for_matching_keys_only(self, spark, table):
        assert table.read().isEmpty()
        table.replace(
            create_local_df(
                spark, [("a", 1), ("a", 2), ("b", 3), ("b", 3)], table.schema
            )
        )
        table.replace(create_local_df(spark, [("a", 4)], table.schema))
        table.replace(create_local_df(spark, [], table.schema))
        assert_same_rows(table.read(), [("a", 4), ("b", 3), ("b", 3)])

    def test_merge_is_idempotent_per_batch_even_after_compaction(self, table):
        for batch_no in [0, 1, 1, 2, 3, 4, 0]:
            self.add(
                table, [("all", 1), (f"only {batch_no}", batch_no)], f"batch_{batch_no}"
            )
        assert_same_rows(
            table.read(),
            [("all", 5), *((f"only {batch_no}", batch_no) for batch_no in range(5))],
        )

    def test_failure_before_commit_leaves_table_unchanged(self, table, monkeypatch):
        self.add(table, [("a", 1)], "first")
        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(keyed_table, "create_marker", fail)
            self.add(table, [("a", 10), ("lost", 1)], "second")
        assert_same_rows(table.read(), [("a", 1)])
        self.add(table, [("a", 10)], "second")
        assert_same_rows(table.read(), [("a", 11)])


def test_shared_folder_must_be_configured_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_shared_folder(
            SimpleNamespace(
                sparkContext=spark_context, conf={"spark.checkpoint.dir": "/shared/"}
            )
        )
        == "/shared"
    )
    with pytest.raises(SharedFolderError):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
