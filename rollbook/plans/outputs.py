"""Output paths for the reporting jobs."""

from __future__ import annotations

import os
from dataclasses import dataclass, fields

from pyspark.sql import SparkSession

from rollbook.storage import new_folder_path

OutputDir = str | os.PathLike | None


def resolve_output_root(spark: SparkSession, output_dir: OutputDir) -> str:
    """Return ``output_dir`` if given, otherwise a new directory path on shared storage."""
    return (
        new_folder_path(spark, "output")
        if output_dir is None
        else os.fspath(output_dir)
    )


@dataclass(frozen=True)
class Outputs:
    """Output directories of a reporting run. Each is named after its field, and most are partitioned by course."""

    export_requests: str
    export_manifest: str
    stopped_courses: str
    export_store: str
    missing_exports: str
    rejected_inputs: str
    rejected_rosters: str
    rejected_tabs: str
    rejected_notices: str
    rejected_downloads: str
    rejected_files: str
    dropped_headings: str
    unreadable_mail: str
    handled_mail: str
    imported: str
    progress_snapshots: str
    progress_tables: str
    attendance_tables: str
    master_snapshots: str
    master_tables: str
    all_courses_master: str
    partner_reports: str
    partner_folders: str
    undeliverable_reports: str
    renamed_reports: str
    renamed_deliveries: str
    published: str
    unpublished_reports: str
    exports_used: str
    outcomes: str
    run_log: str

    @classmethod
    def under(cls, spark: SparkSession, output_dir: OutputDir) -> Outputs:
        """Build all output paths under a single root directory."""
        root = resolve_output_root(spark, output_dir)
        return cls(*(f"{root}/{field.name}" for field in fields(cls)))
