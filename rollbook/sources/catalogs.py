"""Readers that load the learning platform's saved course and group catalogs as input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.sources.sheets import scan_table

_PAGE_SCHEMA = "items array<struct<name: string, slug: string>>"


def read_course_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read ``course_catalog`` from JSON files that each contain one page, such as ``{"items": [{"name": ...}]}``.

    A malformed page fails the read, because skipping it would make its courses appear unlisted.
    """
    pages_df = spark.read.json(path, _PAGE_SCHEMA, multiLine=True, mode="FAILFAST")
    return pages_df.selectExpr(
        "monotonically_increasing_id() AS page_no", "items AS courses"
    )


def read_group_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read ``group_catalog`` from a sheet containing each group's export URL and row text."""
    return scan_table(spark, path, ["href", "row_text"]).select("href", "row_text")
