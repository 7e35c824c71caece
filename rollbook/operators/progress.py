"""Transformations for the progress exports in the course folders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.names import is_progress_file
from rollbook.functions.text import parse_percentage
from rollbook.operators import LEARNER_KEY
from rollbook.operators.columns import COLLISION_SUFFIX, quoted
from rollbook.operators.further import (
    EXTRA_CELLS_COLUMN,
    EXTRA_CELLS_TYPE,
    make_extra_cell,
)
from rollbook.rules import DEFAULT_RULES, Rules
from rollbook.scaling.joins import splittable_join
from rollbook.sources.tables import PROGRESS_HEADINGS

EXPORT_KEY = ["course", "file_name", "saved_at"]


def progress_exports(
    progress_rows: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List each course's exports as ``(course, file_name, saved_at)``, excluding copies and unrelated files."""
    is_course_export = is_progress_file(F.col("file_name"), F.col("course"), rules)
    candidates = progress_rows.where(
        F.col("file_name").startswith(rules.progress_file_prefix)
    )
    # Referencing the count prevents predicate pushdown below the aggregation, so the filter runs per file, not per row.
    return (
        candidates.groupBy(EXPORT_KEY)
        .count()
        .where(F.when(F.col("count") > 0, is_course_export))
        .drop("count")
    )


def get_latest_exports(exports: DataFrame, count: int = 1) -> DataFrame:
    """Return each course's latest ``count`` exports, ranked by ``recency`` (1 is the most recent)."""
    recency_window = Window.partitionBy("course").orderBy(
        F.desc("saved_at"), F.desc("file_name")
    )
    return exports.withColumn("recency", F.row_number().over(recency_window)).where(
        F.col("recency") <= count
    )


def scan_progress(progress_rows: DataFrame, exports: DataFrame) -> DataFrame:
    """Return the rows of the given exports, with a numeric ``pct_completed`` and any extra cells from the input."""
    df = (
        pack_extra_cells(progress_rows)
        if _extra_column_names(progress_rows)
        else progress_rows
    )
    return (
        df.join(exports, EXPORT_KEY, "left_semi")
        .select(
            *EXPORT_KEY,
            *PROGRESS_HEADINGS,
            *{EXTRA_CELLS_COLUMN}.intersection(df.columns),
        )
        .withColumn("pct_completed", parse_percentage("pct_completed"))
    )


def pack_extra_cells(progress: DataFrame) -> DataFrame:
    """Populate the extra cells array for every row, packing any non-standard table columns into it as strings.

    Rows that already have extra cells keep them: they came from a file, so the table's columns don't apply to them.
    """
    extra_names = _extra_column_names(progress)
    table_cells = F.array(
        *(
            make_extra_cell(F.lit(name), F.col(quoted(name)).cast("string"))
            for name in extra_names
        )
    ).cast(EXTRA_CELLS_TYPE)
    extra_cells = F.coalesce(
        *{EXTRA_CELLS_COLUMN}.intersection(progress.columns),
        suffix_group_heading(table_cells) if extra_names else table_cells,
    )
    return progress.withColumn(EXTRA_CELLS_COLUMN, extra_cells).drop(*extra_names)


def suffix_group_heading(extra_cells: Column) -> Column:
    """Rename the extra heading ``Group`` to ``Group_y``, since ``Group`` is reserved for the roster name."""
    return F.transform(
        extra_cells,
        lambda entry: make_extra_cell(
            F.regexp_replace(entry["headings"], r"\AGroup\z", f"$0{COLLISION_SUFFIX}"),
            entry["cells"],
        ),
    )


def _extra_column_names(progress: DataFrame) -> list[str]:
    return [
        name
        for name in progress.columns
        if name
        not in {*EXPORT_KEY, *PROGRESS_HEADINGS, "group_name", EXTRA_CELLS_COLUMN}
    ]


def enrolled_learners(progress: DataFrame) -> DataFrame:
    """Return one row per learner in an export, with their maximum ``pct_completed``."""
    return (
        progress.where("email <> ''")
        .groupBy(LEARNER_KEY)
        .agg(F.max("pct_completed").alias("pct_completed"))
    )


def enrolled_members(rosters: DataFrame, enrolled: DataFrame) -> DataFrame:
    """Return the group memberships of enrolled learners. ``enrolled`` is already deduplicated before this join."""
    return splittable_join(rosters, enrolled, LEARNER_KEY).select(
        "course", "group_name", "email", "pct_completed"
    )


def progress_by_group(progress: DataFrame, rosters: DataFrame) -> DataFrame:
    """Join progress to rosters, producing one row per progress row and group. Learners with no group are dropped."""
    extra_columns = {EXTRA_CELLS_COLUMN}.intersection(progress.columns)
    return splittable_join(progress, rosters, LEARNER_KEY).select(
        "course", "group_name", *PROGRESS_HEADINGS, *extra_columns
    )


def sort_within_groups(grouped_progress: DataFrame) -> DataFrame:
    """Sort by course, group and last name, breaking ties on the remaining progress columns."""
    tiebreakers = [
        *PROGRESS_HEADINGS,
        *{EXTRA_CELLS_COLUMN}.intersection(grouped_progress.columns),
    ]
    return grouped_progress.orderBy(
        "course", "group_name", F.asc_nulls_last("last_name"), *tiebreakers
    )
