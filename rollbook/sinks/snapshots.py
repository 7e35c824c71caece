"""CSV snapshots and Parquet tables partitioned by course, where each run overwrites whole partitions."""

from __future__ import annotations

import re
import secrets
from collections.abc import Iterable

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Spreadsheet-compatible CSV. Spark's defaults escape quotes with a backslash and trim whitespace from cells.
CSV_DIALECT = {
    "header": "true",
    "lineSep": "\n",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Characters that Spark escapes in partition folder names.
_PARTITION_ESCAPE_REGEX = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


def course_folder(root: str, course: str) -> str:
    """Return a course's partition path under ``root``, matching the naming of ``partitionBy('course')``."""
    encoded = _PARTITION_ESCAPE_REGEX.sub(lambda match: f"%{ord(match[0]):02X}", course)
    return f"{root}/course={encoded or '__HIVE_DEFAULT_PARTITION__'}"


def read_csv_snapshot(
    spark: SparkSession, folder: str, columns: Iterable[str]
) -> DataFrame:
    """Read a CSV snapshot with the given columns as strings, one part file per task. Empty cells become null."""
    schema = StructType([StructField(name, StringType()) for name in columns])
    return spark.read.options(**CSV_DIALECT).csv(folder, schema, multiLine=True)


def overwrite_table(frame: DataFrame, folder: str) -> None:
    """Overwrite the data and schema of a published table."""
    _writer(frame, "parquet").save(folder)


def append_rows(frame: DataFrame, folder: str) -> None:
    """Append rows to a Parquet table.

    A killed job leaves behind the output of its finished tasks, which the next job would commit along with its
    own. A random application attempt ID isolates each job from those orphaned files.
    """
    attempt_id = secrets.randbelow(2**31 - 1) + 1
    frame.write.mode("append").option(
        "mapreduce.job.application.attempt.id", attempt_id
    ).parquet(folder)


def log_folder(root: str, course: str | None) -> str:
    """Return the run log path: ``all`` for all-course runs, otherwise a per-course folder to preserve other logs."""
    return f"{root}/all" if course is None else course_folder(root, course)


def write_run_log(frame: DataFrame, root: str, course: str | None) -> DataFrame:
    """Overwrite a log table for the latest run, such as its skipped inputs, and return the written rows."""
    folder = log_folder(root, course)
    overwrite_table(frame, folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def overwrite_course_partitions(
    frame: DataFrame, root: str, courses: Iterable[str], file_format: str = "parquet"
) -> None:
    """Overwrite the partitions of the given courses in one job, leaving other partitions unchanged.

    Dynamic partition overwrite only replaces partitions that receive rows, so empty courses are cleared separately.
    """
    observation = Observation()
    observed_df = frame.observe(observation, F.collect_set("course").alias("courses"))
    _writer(observed_df, file_format).option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("course").save(root)
    for course in set(courses).difference(observation.get["courses"]):
        _writer(frame.drop("course").limit(0), file_format).save(
            course_folder(root, course)
        )


def overwrite_course_partition(
    frame: DataFrame, root: str, course: str, file_format: str, is_empty: bool
) -> None:
    """Overwrite one course's partition with a DataFrame of any schema.

    Dynamic partition overwrite replaces the data only after all tasks succeed, but it needs at least one row and
    no existing ``course`` column. Otherwise, the folder is overwritten directly.
    """
    if is_empty or "course" in map(str.lower, frame.columns):
        _writer(frame, file_format).save(course_folder(root, course))
    else:
        writer = _writer(frame.select("*", F.lit(course).alias("course")), file_format)
        writer.option("partitionOverwriteMode", "dynamic").partitionBy("course").save(
            root
        )


def _writer(frame: DataFrame, file_format: str) -> DataFrameWriter:
    return (
        frame.write.format(file_format)
        .mode("overwrite")
        .options(**(CSV_DIALECT if file_format == "csv" else {}))
    )
