"""Jobs that process the download folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators import downloads
from rollbook.plans.outputs import OutputDir, Outputs
from rollbook.plans.records import Records, Source
from rollbook.rules import DEFAULT_RULES, Rules
from rollbook.scaling.joins import repartition_small_scan
from rollbook.sinks.snapshots import write_run_log
from rollbook.sources.csv_files import parse_csv_texts, scan_csv_files
from rollbook.sources.files import list_files
from rollbook.storage import materialize


def new_downloads(spark: SparkSession, source: Source) -> DataFrame:
    """Return the completed files in each download folder listing that were absent from the previous listing."""
    records = Records.open(spark, source)
    return downloads.new_files(records.table("downloads"), records.rules)


def downloaded_records(
    spark: SparkSession, source: Source, output_dir: OutputDir = None
) -> DataFrame:
    """Return the records of all completed downloads, parsing each file using its own header.

    Files that are empty or have no ``Email`` heading are quarantined.
    """
    files = _completed_downloads(Records.open(spark, source))
    rejected_files = downloads.unreadable_files(downloads.file_headings(files))
    write_run_log(
        rejected_files, Outputs.under(spark, output_dir).rejected_downloads, None
    )
    return downloads.export_records(
        parse_csv_texts(repartition_small_scan(files, "file_id"))
    ).drop("file_name")


def download_folder_records(
    spark: SparkSession,
    folder: str,
    output_dir: OutputDir = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Like ``downloaded_records``, but read files directly from a folder and identify them by ``path``."""
    parsed = materialize(
        scan_csv_files(
            downloads.finished_downloads(list_files(spark, folder), rules), folder
        )
    )
    files = parsed.where("record_no = 0").select(
        "path", "file_name", "headings", "fault"
    )
    write_run_log(
        downloads.unreadable_files(files),
        Outputs.under(spark, output_dir).rejected_downloads,
        None,
    )
    return downloads.export_records(
        parsed.select("path", "file_name", "record_no", "headings", "cells")
    )


def download_layouts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct headers of the downloaded exports, with file and record counts for each."""
    files = _completed_downloads(Records.open(spark, source))
    return downloads.layouts_in_use(
        parse_csv_texts(repartition_small_scan(files, "file_id"))
    )


def _completed_downloads(records: Records) -> DataFrame:
    completed = downloads.finished_downloads(records.table("downloads"), records.rules)
    return completed.select("file_id", "file_name", "csv_text")
