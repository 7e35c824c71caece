"""Extra export columns that are not part of the standard schema.

Extra columns vary by file, but all courses share one table and one query plan. Each record therefore stores them in
a single array of (heading, cell) structs, in the file's column order. They are pivoted back into columns only in
the outputs for the record's course.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.csv_text import get_cell_by_heading
from rollbook.operators.columns import to_column_names

EXTRA_CELLS_COLUMN = "further_cells"
EXTRA_CELLS_TYPE = "array<struct<headings: string, cells: string>>"


def extract_extra_cells(standard_headings: Iterable[str]) -> Column:
    """Extract a parsed record's extra cells. Duplicate headings use the first occurrence, and empty cells are null."""
    headings = F.array_except("headings", F.lit(list(standard_headings)))
    return F.transform(
        headings, lambda heading: make_extra_cell(heading, get_cell_by_heading(heading))
    ).alias(EXTRA_CELLS_COLUMN)


def make_extra_cell(heading: Column, cell: Column) -> Column:
    """Build one (heading, cell) struct for the extra cells array."""
    return F.struct(heading.alias("headings"), cell.alias("cells"))


def further_cell(heading: Column | str) -> Column:
    """Look up an extra cell by heading, returning null if it is empty or the source file lacks the heading."""
    return get_cell_by_heading(
        heading, f"{EXTRA_CELLS_COLUMN}.headings", f"{EXTRA_CELLS_COLUMN}.cells"
    )


def normalize_extra_cells() -> Column:
    """Sort the extra cells and drop empty ones so that records can be compared."""
    return F.sort_array(
        F.filter(
            F.coalesce(EXTRA_CELLS_COLUMN, F.array()),
            lambda entry: entry["cells"] != "",
        )
    ).alias(EXTRA_CELLS_COLUMN)


def get_extra_headings(df: DataFrame) -> DataFrame:
    """Return each course's extra headings as ``(course, position, heading)``, using each heading's lowest position."""
    return (
        df.select(
            "course",
            F.posexplode(f"{EXTRA_CELLS_COLUMN}.headings").alias("position", "heading"),
        )
        .where("heading <> ''")
        .groupBy("course", "heading")
        .agg(F.min("position").alias("position"))
        .select("course", "position", "heading")
    )


def pivot_extra_cells(df: DataFrame, headings: Sequence[str]) -> DataFrame:
    """Replace the extra cells array with one column per heading. Colliding names get the suffix ``_y``."""
    column_names = to_column_names([*df.drop(EXTRA_CELLS_COLUMN).columns, *headings])
    return (
        df.select("*", *map(further_cell, headings))
        .drop(EXTRA_CELLS_COLUMN)
        .toDF(*column_names)
    )
