"""Readers that load manually maintained sheets, saved as CSV with a header or as Parquet, as input tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.errors import MissingColumnError
from rollbook.functions.text import percent_decoded
from rollbook.operators.columns import to_column_names
from rollbook.sources.csv_files import (
    cell_columns,
    distinct_headings,
    scan_csv_folder_strict,
)
from rollbook.sources.tables import require_columns

# Heading-to-column mappings for the course config and credential sheets.
CONFIG_HEADINGS = {
    "Course Name": "course_name",
    "Answers URL": "answers_url",
    "Attendance URL": "attendance_url",
    "Progress URL": "progress_url",
    "Master File URL": "master_url",
    "Credential Status URL": "credential_url",
}
CREDENTIAL_HEADINGS = {
    "Email": "email",
    "Credential Status": "credential_status",
    "Notes": "notes",
}


def scan_table(
    spark: SparkSession, path: str, required_columns: Iterable[str] = ()
) -> DataFrame:
    """Read a ``.csv`` sheet or Parquet table and validate its columns. CSV rows are numbered in ``row_no``."""
    if not path.endswith(".csv"):
        return require_columns(spark.read.parquet(path), required_columns, path)
    records_df = scan_csv_folder_strict(spark, path)
    headings = distinct_headings(records_df)
    cell_exprs = cell_columns(
        dict(zip(to_column_names(["row_no", *headings])[1:], headings))
    )
    sheet_df = records_df.where("record_no > 0").select(
        F.col("record_no").alias("row_no"), *cell_exprs
    )
    return require_columns(sheet_df, required_columns, path)


def read_course_config(spark: SparkSession, path: str) -> DataFrame:
    """Read ``course_config`` from a source that uses either the sheet headings or the table's column names."""
    sheet_df = scan_table(spark, path, ["row_no"])
    columns = [
        name if name in sheet_df.columns else heading
        for heading, name in CONFIG_HEADINGS.items()
    ]
    return (
        require_columns(sheet_df, columns, path)
        .select("row_no", *columns)
        .toDF("row_no", *CONFIG_HEADINGS.values())
    )


def read_routing_matrix(spark: SparkSession, path: str) -> DataFrame:
    """Read ``group_routing`` from a CSV sheet with a ``Group`` column and one column per course."""
    records_df = scan_csv_folder_strict(spark, path)
    if "Group" not in distinct_headings(records_df):
        raise MissingColumnError(f"{path} lacks the column 'Group'.")
    cells_sql = "filter(zip_with(headings, cells, (course, cell) -> struct(course, cell)), pair -> pair.course <> 'Group')"
    return records_df.where("record_no > 0").select(
        F.col("record_no").alias("row_no"),
        *cell_columns({"group_name": "Group"}),
        F.expr(cells_sql).alias("cells"),
    )


def read_credential_sheet(spark: SparkSession, path: str, sheet_url: str) -> DataFrame:
    """Read ``credential_rows`` for a single sheet from the saved copy of ``sheet_url``."""
    sheet_df = scan_table(spark, path, CREDENTIAL_HEADINGS)
    return sheet_df.select(F.lit(sheet_url), *CREDENTIAL_HEADINGS).toDF(
        "sheet_url", *CREDENTIAL_HEADINGS.values()
    )


def read_credential_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``credential_rows`` from files named ``{folder}/{percent-encoded sheet URL}.csv``.

    Each sheet is parsed using its own header. Sheets with data rows must have all three headings.
    """
    records_df = scan_csv_folder_strict(spark, folder).where("record_no > 0")
    missing_heading = F.explode(
        F.array_except(F.lit(list(CREDENTIAL_HEADINGS)), "headings")
    )
    for file_name, heading in (
        records_df.where("record_no = 1").select("file_name", missing_heading).take(1)
    ):
        raise MissingColumnError(f"{folder}/{file_name} lacks the column {heading!r}.")
    sheet_url = percent_decoded(F.regexp_replace("file_name", r"\.csv\z", ""))
    cell_exprs = cell_columns(
        {name: heading for heading, name in CREDENTIAL_HEADINGS.items()}
    )
    return records_df.select(sheet_url.alias("sheet_url"), *cell_exprs)
