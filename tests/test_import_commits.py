"""Tests for incremental imports and commit atomicity. All input files are synthetic."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook import Tables, commits
from rollbook.commits import ImportTransaction, Snapshot
from rollbook.errors import ConcurrentImportError, MissingInputError
from rollbook.plans import imports
from rollbook.plans.downloads import new_downloads
from rollbook.plans.imports import import_downloads
from tests.programme import TABLES, make_export_url
from tests.support import assert_same_rows, collect_sorted_rows, save, write_tables


def with_failing_task(df: DataFrame) -> DataFrame:
    """Return ``df`` with an extra final partition whose task raises an error."""
    failing_df = df.sparkSession.range(1, numPartitions=1).where(
        F.isnull(F.raise_error("stopped for the test"))
    )
    return df.unionByName(failing_df.drop("id"), allowMissingColumns=True)


def get_file_mtimes(df: DataFrame) -> dict[str, int]:
    return {
        uri: os.stat(uri.removeprefix("file://")).st_mtime_ns for uri in df.inputFiles()
    }


def corrupt_file_preserving_metadata(path: Path) -> None:
    """Overwrite a file with unparseable content, preserving its size and timestamps."""
    file_stat = path.stat()
    path.write_bytes(b'"'.ljust(file_stat.st_size, b"x"))
    os.utime(path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))


@pytest.fixture
def stored(spark, tmp_path) -> Callable[..., list[tuple]]:
    return lambda table, *columns: sorted(
        collect_sorted_rows(
            Tables(spark, f"{tmp_path}/t").or_empty(table).select(*columns)
        )
    )


class TestDownloads:

    def test_import_appends_to_plain_table_and_stream_reads_all_rows(
        self, spark, tmp_path, stored
    ):
        tables = Tables(spark, str(write_tables(tmp_path / "t", TABLES)))
        save(tmp_path / "in/6/late.csv", ["Email"])
        import_downloads(spark, f"{tmp_path}/in", tables.folder)
        assert (
            sorted(
                collect_sorted_rows(
                    tables["downloads"].where("file_name <> 'late.csv'")
                )
            )
            == TABLES["downloads"]
        )
        late_df = tables["downloads"].where("file_name = 'late.csv'")
        assert collect_sorted_rows(late_df.select("source_url", "listings")) == [
            (make_export_url(6), [13])
        ]

        writer = tables.stream("downloads").writeStream.trigger(availableNow=True)
        writer.start(
            f"{tmp_path}/seen", checkpointLocation=f"{tmp_path}/state"
        ).awaitTermination()
        assert (
            spark.read.parquet(f"{tmp_path}/seen").count()
            == len(TABLES["downloads"]) + 1
        )


def test_concurrent_imports_conflict_only_on_same_partition(spark, tmp_path):
    art_txn, law_txn, conflicting_txn = (
        ImportTransaction(Snapshot.of(spark, str(tmp_path))) for _ in range(3)
    )
    for index, (txn, partition) in enumerate(
        [(art_txn, "Art"), (law_txn, "Law"), (conflicting_txn, "Art")]
    ):
        txn.write("numbers", spark.range(index, index + 1), partition)
    assert (art_txn.commit().number, law_txn.commit().number) == (1, 2)
    with pytest.raises(ConcurrentImportError):
        conflicting_txn.commit()
    assert not commits.create_text_file(
        spark, f"{tmp_path}/_commits/00000002.json", "{}"
    )
    assert_same_rows(
        Snapshot.of(spark, str(tmp_path)).read("numbers", "id bigint"), [(0,), (1,)]
    )
    with pytest.raises(MissingInputError, match="no version 3"):
        Snapshot.of(spark, str(tmp_path), 3)
