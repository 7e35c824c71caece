"""Jobs that process the manually maintained sheets defining report scope, recipients and data sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators.courses import raise_course_error
from rollbook.plans.outputs import OutputDir, Outputs
from rollbook.plans.records import Records, Source
from rollbook.scaling.lookups import collect_bounded
from rollbook.sinks.snapshots import write_run_log


def course_settings(spark: SparkSession, source: Source) -> DataFrame:
    """Return each configured course's data locations and whether it is in the platform catalog."""
    return (
        Records.open(spark, source).checked("course_config", "course_catalog").settings
    )


def reporting_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Return each course's partners (report recipients) and participants (groups whose rosters are requested)."""
    return Records.open(spark, source).roles


def export_requests(
    spark: SparkSession, source: Source, output_dir: OutputDir = None
) -> DataFrame:
    """Write the list of exports to request from the platform. This job does not send the requests."""
    records = Records.open(spark, source)
    if records.course is not None and records.listed_courses.isEmpty():
        raise_course_error(records.course, "unlisted")
    return write_requests(records, Outputs.under(spark, output_dir))


def write_requests(records: Records, outputs: Outputs) -> DataFrame:
    """Overwrite the export request list and return it."""
    return write_run_log(records.requests, outputs.export_requests, records.course)


def course_names(df: DataFrame) -> list[str]:
    """Collect the sorted course names from a DataFrame with one row per course."""
    return sorted(row.course for row in collect_bounded(df.select("course"), "courses"))
