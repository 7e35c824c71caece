"""Import downloaded exports and workbook tabs that pass header validation."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.names import classify_export_file
from rollbook.operators.columns import union_by_name
from rollbook.operators.downloads import finished_downloads
from rollbook.operators.further import extract_extra_cells
from rollbook.operators.headings import with_verdicts, workbook_kinds
from rollbook.plans.configuration import course_names
from rollbook.plans.outputs import OutputDir, Outputs
from rollbook.plans.records import Records, Source
from rollbook.scaling.joins import splittable_join, repartition_small_scan
from rollbook.scaling.lookups import broadcast_if_small
from rollbook.session import run_concurrently
from rollbook.sinks.snapshots import overwrite_course_partitions, write_run_log
from rollbook.sources.csv_files import cell_columns, parse_csv_texts
from rollbook.sources.tables import PROGRESS_HEADINGS
from rollbook.storage import materialize

_INPUT_KEY = ["course", "input_kind", "input_id"]
_TAB_TABLES = {"attendance": "checkins", "survey": "survey_rows"}


def checked_import(
    spark: SparkSession, source: Source, output_dir: OutputDir = None
) -> DataFrame:
    """Validate the headers of downloaded exports and non-empty tabs, import the valid ones, and return the verdicts.

    Records are written to tables under ``imported``, partitioned by course. Skipped and refused inputs are listed
    by name in the quarantine log. A refused input leaves all tables of its course unchanged, without affecting
    other courses. Folder imports apply the same validation.
    """
    records = Records.open(spark, source)
    outputs = Outputs.under(spark, output_dir)
    exports = materialize(_export_records(records))
    files = exports.groupBy(*_INPUT_KEY, F.col("file_name").alias("name")).agg(
        F.expr("max(headings) FILTER (WHERE record_no = 0) AS headings"),
        F.expr("count_if(record_no > 0) AS records"),
    )
    verdicts = materialize(
        with_verdicts(files.unionByName(_tabs_with_row_counts(records))).drop(
            "headings"
        )
    )

    valid_courses = set(course_names(verdicts.select("course").distinct()))
    valid_courses -= set(
        course_names(verdicts.where("verdict = 'refused'").select("course").distinct())
    )
    accepted = broadcast_if_small(
        verdicts.where(
            (F.col("verdict") == "accepted") & F.col("course").isin(valid_courses)
        ).select(_INPUT_KEY)
    )
    cell_cols = [
        *cell_columns(PROGRESS_HEADINGS),
        extract_extra_cells(PROGRESS_HEADINGS.values()),
    ]
    rows = exports.where("record_no > 0").select(
        *_INPUT_KEY, "file_name", "saved_at", "headings", *cell_cols
    )
    tables = {
        "progress_rows": rows.where("input_kind = 'progress'")
        .join(accepted, _INPUT_KEY)
        .drop("headings"),
        "roster_rows": rows.where("input_kind = 'roster'").join(accepted, _INPUT_KEY),
        **{
            name: _tab_rows(records, kind).join(accepted, _INPUT_KEY[1:])
            for kind, name in _TAB_TABLES.items()
        },
    }

    def write_table(name: str) -> None:
        overwrite_course_partitions(
            tables[name].drop(*_INPUT_KEY[1:]),
            f"{outputs.imported}/{name}.parquet",
            valid_courses,
        )

    write_quarantine = partial(
        write_run_log,
        verdicts.where("verdict <> 'accepted'"),
        outputs.rejected_files,
        records.course,
    )
    run_concurrently(
        spark, write_quarantine, *(partial(write_table, name) for name in tables)
    )
    return verdicts.select(*_INPUT_KEY, "missing", "verdict", "records")


def _export_records(records: Records) -> DataFrame:
    """Parse the downloaded progress exports and rosters in the manifest, deduplicated by course, kind and link."""
    kind = classify_export_file(F.col("file_name"), F.col("course"), records.rules)
    manifest_links = (
        records.manifest.groupBy("course", kind.alias("input_kind"), "link")
        .agg(
            F.min("file_name").alias("file_name"),
            F.max("received_at").alias("saved_at"),
        )
        .where("input_kind IS NOT NULL")
    )
    downloads = finished_downloads(records.table("downloads"), records.rules)
    csv_texts = repartition_small_scan(
        downloads.selectExpr("source_url AS link", "file_id AS input_id", "csv_text"),
        "input_id",
    )
    return parse_csv_texts(
        splittable_join(csv_texts, manifest_links, ["link"]).drop("link")
    )


def _tab_rows(records: Records, kind: str) -> DataFrame:
    return records.table(_TAB_TABLES[kind]).withColumns(
        {"input_kind": F.lit(kind), "input_id": F.col("tab_id")}
    )


def _tabs_with_row_counts(records: Records) -> DataFrame:
    row_counts = union_by_name(
        _tab_rows(records, kind).groupBy(_INPUT_KEY[1:]).count() for kind in _TAB_TABLES
    )
    return (
        records.table("workbook_tabs")
        .withColumnRenamed("tab_id", "input_id")
        .join(workbook_kinds(records.courses), "workbook_url")
        .join(row_counts, _INPUT_KEY[1:])
        .selectExpr(*_INPUT_KEY, "title AS name", "headings", "count AS records")
    )
