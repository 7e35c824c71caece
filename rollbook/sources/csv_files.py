"""CSV readers that parse each file using its own header.

Spark's CSV reader maps all files in a folder to one header by position, which silently swaps columns when
a file orders them differently. Here each record includes its file's ``headings`` and its own ``cells``.
``record_no`` is 0 for the header, and data records are numbered from 1.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.errors import MalformedInputError
from rollbook.functions.csv_text import (
    get_cell_by_heading,
    extract_header_record,
    split_cells,
    split_records,
)
from rollbook.scaling.lookups import collect_bounded
from rollbook.sources.csv_pieces import cut_into_pieces
from rollbook.sources.files import list_files, read_ranges
from rollbook.storage import materialize

SPLIT_BYTES = 16 * 2**20


def parse_csv_texts(files_df: DataFrame) -> DataFrame:
    """Explode ``csv_text`` into one row per record. Text with no records produces one row of nulls."""
    return (
        files_df.withColumn("headings", split_cells(extract_header_record("csv_text")))
        .select(
            "*",
            F.posexplode_outer(split_records("csv_text")).alias("record_no", "record"),
        )
        .withColumns(
            {
                "record_no": F.expr("bigint(coalesce(record_no, 0))"),
                "cells": split_cells("record"),
            }
        )
        .drop("csv_text", "record")
    )


def scan_csv_folder(
    spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the records of all files under a folder, including the metadata columns from ``list_files``.

    Files are split at record boundaries into chunks of about ``split_bytes``, which does not affect the result.
    A file with no records produces one row of nulls. So does a file with an unterminated quoted cell, with the
    error reported in ``fault``.
    """
    return scan_csv_files(list_files(spark, folder), folder, split_bytes)


def scan_csv_files(
    files_df: DataFrame, folder: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Like ``scan_csv_folder``, but read only the files listed in ``files_df``."""
    chunks_df = read_ranges(cut_into_pieces(files_df, folder, split_bytes), folder)
    return (
        parse_csv_texts(
            chunks_df.selectExpr("* EXCEPT (content)", "string(content) AS csv_text")
        )
        .where("record_no > 0 OR skipped = 0")
        .withColumn("record_no", F.col("record_no") + F.col("skipped"))
        .drop("skipped")
    )


def scan_csv_folder_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Like ``scan_csv_folder``, but raise ``MalformedInputError`` on a malformed file so that none is skipped."""
    records_df = materialize(scan_csv_folder(spark, folder))
    for (path,) in records_df.where("fault IS NOT NULL").select("path").take(1):
        raise MalformedInputError(f"{path} ends inside a quoted cell.")
    return records_df


def distinct_headings(records_df: DataFrame) -> list[str]:
    """Return the distinct non-empty headings across all files, ordered by their lowest column position."""
    positions_df = (
        records_df.where("record_no = 0")
        .selectExpr("posexplode(headings) AS (position, heading)")
        .where("heading <> ''")
        .groupBy("heading")
        .agg(F.min("position").alias("position"))
    )
    return [
        heading
        for _, heading in sorted(
            collect_bounded(positions_df.select("position", "heading"), "headings")
        )
    ]


def cell_columns(headings_by_column: Mapping[str, str]) -> list[Column]:
    """Return expressions that look up each heading's cell and alias it to the corresponding column name."""
    return [
        get_cell_by_heading(heading).alias(name)
        for name, heading in headings_by_column.items()
    ]
