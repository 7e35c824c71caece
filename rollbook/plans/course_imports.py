"""Incrementally import progress exports and rosters from course folders, handling each course independently."""

from __future__ import annotations

import hashlib
from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.commits import ImportTransaction, TablePartition, Snapshot
from rollbook.functions.names import classify_export_file, name_from_file
from rollbook.operators.columns import union_by_name
from rollbook.operators.further import EXTRA_CELLS_COLUMN, extract_extra_cells
from rollbook.operators.headings import with_verdicts
from rollbook.operators.progress import suffix_group_heading
from rollbook.operators.rejects import as_rejects
from rollbook.plans.outputs import OutputDir, Outputs, resolve_output_root
from rollbook.rules import DEFAULT_RULES, Rules
from rollbook.scaling.lookups import collect_bounded
from rollbook.session import run_concurrently
from rollbook.sinks.snapshots import write_run_log
from rollbook.sources.csv_files import cell_columns, scan_csv_files
from rollbook.sources.files import list_files
from rollbook.sources.tables import PROGRESS_HEADINGS, Tables
from rollbook.storage import materialize

# Maps each roster column name to its CSV heading.
ROSTER_HEADINGS = {
    "email": "Email",
    "first_name": "First Name",
    "last_name": "Last Name",
}
MANIFEST_TABLE = "course_files"
MANIFEST_SCHEMA = (
    "course string, path string, file_name string, file_size bigint, saved_at timestamp_ntz, input_kind string, "
    "headings array<string>, fault string, missing string, verdict string, records bigint"
)

_STANDARD_HEADINGS = {"progress": PROGRESS_HEADINGS, "roster": ROSTER_HEADINGS}
_FILE_KEY = ["course", "input_kind", "path", "file_size", "saved_at"]


class _FileSet(NamedTuple):
    """Import state of a course's files of one kind.

    ``mark`` is the fingerprint of all current files, ``listed_mark`` is the fingerprint of those already in the
    manifest, and ``stored`` is the partition holding the previously imported rows.
    """

    course: str
    kind: str
    mark: str
    listed_mark: str | None
    stored: TablePartition

    @property
    def has_changed(self) -> bool:
        return self.stored.made_from != self.mark

    @property
    def is_intact(self) -> bool:
        """Whether all source files of the stored partition still exist unmodified."""
        return self.stored.made_from == self.listed_mark

    @property
    def kept(self) -> TablePartition:
        """The base partition to append new rows to: the stored data if intact, otherwise empty."""
        return TablePartition(self.stored.folders if self.is_intact else [], self.mark)


def import_course_folders(
    spark: SparkSession,
    folder: str,
    tables_dir: OutputDir = None,
    rules: Rules = DEFAULT_RULES,
    course: str | None = None,
) -> DataFrame:
    """Update ``progress_rows`` and ``roster_rows`` from ``{folder}/{course}/{file name}``, for one course or all.

    A course's exports subfolder is also scanned, while its reports subfolder is ignored. Each file is parsed using
    its own header, and all columns are preserved. If the folder has progress exports for a course, they replace the
    previously imported ones; the same applies to rosters. Courses absent from the folder are neither read nor written.

    The import is incremental: files with the same path, size and modification time as in the last import are not
    reread, so adding an export only costs reading that file. If a file was deleted or modified, all of the course's
    files of that kind are reloaded.

    Files missing a required heading are quarantined. An invalid roster is skipped, while an invalid progress export is
    refused and leaves its course unchanged. If the import aborts, all courses are left unchanged. Returns one row per
    stored record of the folder's non-refused courses, with its file's ``kind`` and ``report_name``.
    """
    snapshot = Snapshot.of(spark, resolve_output_root(spark, tables_dir))
    manifest = snapshot.read(MANIFEST_TABLE, MANIFEST_SCHEMA)
    manifest_keys = manifest.select(*_FILE_KEY, F.lit(True).alias("listed"))
    files = materialize(
        _list_course_files(spark, folder, rules, course).join(
            manifest_keys, _FILE_KEY, "left"
        )
    )
    file_sets = _build_file_sets(files, snapshot)
    is_stale = _in_file_sets(
        file_set for file_set in file_sets if not file_set.is_intact
    )

    current_entries = manifest.where(_in_file_sets(file_sets) & ~is_stale)
    refused_courses: set[str] = set()
    if changed_sets := [file_set for file_set in file_sets if file_set.has_changed]:
        files_to_read = files.where(
            _in_file_sets(changed_sets) & (F.isnull("listed") | is_stale)
        ).drop("listed")
        parsed = materialize(scan_csv_files(files_to_read, folder))
        row_counts = parsed.groupBy("path").agg(F.max("record_no").alias("records"))
        new_entries = materialize(
            with_verdicts(parsed.where("record_no = 0"))
            .join(row_counts, "path")
            .select(manifest.columns)
        )
        snapshot, refused_courses = _commit_courses(
            ImportTransaction(snapshot),
            changed_sets,
            parsed,
            new_entries,
            manifest.where(~is_stale),
        )
        current_entries = current_entries.union(new_entries)
    _quarantine(current_entries, Outputs.under(spark, snapshot.root), course)

    tables = Tables(spark, snapshot.root, version=snapshot.number)
    records = union_by_name(
        tables.or_empty(f"{kind}_rows").withColumn("kind", F.lit(kind))
        for kind in _STANDARD_HEADINGS
    )
    return records.where(
        F.col("course").isin(
            {file_set.course for file_set in file_sets} - refused_courses
        )
    ).select(
        "course",
        "file_name",
        "kind",
        name_from_file("file_name").alias("report_name"),
        *ROSTER_HEADINGS,
    )


def _list_course_files(
    spark: SparkSession, folder: str, rules: Rules, course_filter: str | None
) -> DataFrame:
    folder_name = F.col("folder_name")
    course = F.when(
        folder_name == rules.exports_subfolder, F.col("parent_name")
    ).otherwise(folder_name)
    return (
        list_files(spark, folder)
        .where(
            (folder_name != rules.reports_subfolder)
            & (F.lit(course_filter is None) | (course == course_filter))
        )
        .select(course.alias("course"), "path", "file_name", "file_size", "saved_at")
        .withColumn(
            "input_kind",
            classify_export_file(F.col("file_name"), F.col("course"), rules),
        )
        .where("input_kind IS NOT NULL")
    )


def _build_file_sets(files: DataFrame, snapshot: Snapshot) -> list[_FileSet]:
    """Group files by course and kind, with fingerprints that change when a file is added, deleted or modified."""
    file_hash = F.xxhash64(*_FILE_KEY).cast("decimal(38)")
    fingerprints = (
        F.sum(hash_col).cast("string")
        for hash_col in (file_hash, F.when(F.col("listed"), file_hash))
    )
    return [
        _FileSet(
            *row,
            snapshot.parts(f"{row.input_kind}_rows").get(
                row.course, TablePartition([])
            ),
        )
        for row in collect_bounded(
            files.groupBy("course", "input_kind").agg(*fingerprints), "courses"
        )
    ]


def _in_file_sets(file_sets: Iterable[_FileSet]) -> Column:
    return F.concat_ws("/", "input_kind", "course").isin(
        [f"{file_set.kind}/{file_set.course}" for file_set in file_sets]
    )


def _commit_courses(
    transaction: ImportTransaction,
    changed_sets: Sequence[_FileSet],
    parsed: DataFrame,
    new_entries: DataFrame,
    retained_entries: DataFrame,
) -> tuple[Snapshot, set[str]]:
    """Commit the new rows and manifest entries of all non-refused courses, using one Spark job per table."""
    outcomes = new_entries.groupBy("course", "input_kind").agg(
        F.expr("bool_or(verdict = 'refused') AS refused"),
        F.expr("bool_or(verdict = 'accepted' AND records > 0) AS filled"),
    )
    outcomes = collect_bounded(outcomes, "courses")
    refused_courses = {outcome.course for outcome in outcomes if outcome.refused}
    accepted_sets = [
        file_set for file_set in changed_sets if file_set.course not in refused_courses
    ]

    def stage_table(
        table: str,
        df: DataFrame,
        base_partitions: Mapping[str, TablePartition],
        courses_with_rows: Collection[str],
    ) -> None:
        if not base_partitions:
            return
        # Hash the course name so that the partition directory name is always path-safe.
        folder = transaction.stage(
            table,
            df.where(F.col("course").isin(*base_partitions)).withColumn(
                "of", F.md5("course")
            ),
            "of",
        )
        for course, partition in base_partitions.items():
            new_folders = (
                [f"{folder}/of={hashlib.md5(course.encode()).hexdigest()}"]
                if course in courses_with_rows
                else []
            )
            transaction.put(
                table,
                course,
                partition._replace(folders=partition.folders + new_folders),
            )

    def stage_records(kind: str) -> None:
        base_partitions = {
            file_set.course: file_set.kept
            for file_set in accepted_sets
            if file_set.kind == kind
        }
        courses_with_rows = {
            outcome.course
            for outcome in outcomes
            if outcome.input_kind == kind and outcome.filled
        }
        stage_table(
            f"{kind}_rows",
            _select_records(parsed, kind),
            base_partitions,
            courses_with_rows,
        )

    def stage_manifest() -> None:
        empty_partitions = {
            file_set.course: TablePartition([]) for file_set in accepted_sets
        }
        stage_table(
            MANIFEST_TABLE,
            retained_entries.union(new_entries),
            empty_partitions,
            courses_with_rows=empty_partitions,
        )

    run_concurrently(
        parsed.sparkSession,
        *(partial(stage_records, kind) for kind in _STANDARD_HEADINGS),
        stage_manifest,
    )
    return transaction.commit(), refused_courses


def _select_records(parsed: DataFrame, kind: str) -> DataFrame:
    standard_headings = _STANDARD_HEADINGS[kind]
    header_cols = ["headings"] if kind == "roster" else []
    return (
        parsed.where(
            (F.col("input_kind") == kind)
            & (F.col("record_no") > 0)
            & F.array_contains("headings", "Email")
        )
        .select(
            "course",
            "file_name",
            "saved_at",
            *header_cols,
            *cell_columns(standard_headings),
            extract_extra_cells(standard_headings.values()),
        )
        .withColumn(EXTRA_CELLS_COLUMN, suffix_group_heading(F.col(EXTRA_CELLS_COLUMN)))
    )


def _quarantine(files: DataFrame, outputs: Outputs, course: str | None) -> None:
    rejected_files = files.where("verdict <> 'accepted'").drop("headings")
    rejected_rosters = rejected_files.where("input_kind = 'roster' AND records > 0")
    rejected_rosters = as_rejects(
        rejected_rosters,
        "roster",
        item="file_name",
        reason="'no_email'",
        skipped_rows="records",
    )
    run_concurrently(
        files.sparkSession,
        lambda: write_run_log(rejected_files, outputs.rejected_files, course),
        lambda: write_run_log(rejected_rosters, outputs.rejected_rosters, course),
    )
