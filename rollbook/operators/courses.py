"""Course configuration, data source locations and validation against the platform catalog."""

from __future__ import annotations

from typing import NoReturn

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from rollbook.errors import CourseNotReportableError

_URL_COLUMNS = (
    "answers_url",
    "attendance_url",
    "progress_url",
    "master_url",
    "credential_url",
)

_REJECTION_REASONS = {
    "unconfigured": "it is not in the course config",
    "unlisted": "the platform's catalog has no configured course of exactly that name",
    "wrong_course": "its mailbox holds a survey export that doesn't name it",
    "no_progress": "its folder holds no progress export with any rows",
}


def raise_course_error(course: str, status: str) -> NoReturn:
    """Fail a single-course job with a ``CourseNotReportableError`` that explains why the course was rejected."""
    raise CourseNotReportableError(
        f"The course {course!r} is refused: {_REJECTION_REASONS[status]}."
    )


def configured_courses(course_config: DataFrame) -> DataFrame:
    """Return the first config row for each named course, as the manually maintained sheet may contain duplicates."""
    return (
        course_config.where("course_name <> ''")
        .groupBy(F.col("course_name").alias("course"))
        .agg(F.min(F.struct("row_no", *_URL_COLUMNS)).alias("first"))
        .select("course", "first.*")
    )


def validate_courses(courses: DataFrame, course_catalog: DataFrame) -> DataFrame:
    """Add a ``listed`` flag that is true if the exact course name appears on any page of the platform catalog."""
    catalog = course_catalog.selectExpr(
        "explode(courses.name) AS course", "true AS listed"
    ).distinct()
    return courses.join(catalog, "course", "left").fillna({"listed": False})


def lookup_config(settings: DataFrame, course: str | None = None) -> Row:
    """Return the settings row for a course. ``course`` may be omitted when exactly one course is configured."""
    matching_df = (
        settings if course is None else settings.where(F.col("course") == course)
    )
    rows = matching_df.take(2)
    if len(rows) == 1:
        return rows[0]
    if course is None:
        raise CourseNotReportableError(
            "Name a course: the config doesn't hold exactly one."
        )
    raise_course_error(course, "unconfigured")


def course_tabs(
    courses: DataFrame, workbook_tabs: DataFrame, url_col: str
) -> DataFrame:
    """Return the tabs of the workbook that each course references in ``url_col``."""
    workbooks = courses.select("course", F.col(url_col).alias("workbook_url"))
    return workbook_tabs.join(workbooks, "workbook_url").select(
        "course", "tab_id", "tab_no", "title", "headings"
    )
