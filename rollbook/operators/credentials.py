"""Credential status from each course's manually maintained sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.text import folded
from rollbook.operators import LEARNER_KEY
from rollbook.operators.columns import make_unique_name
from rollbook.scaling.joins import fan_out_join


def course_credentials(credential_rows: DataFrame, courses: DataFrame) -> DataFrame:
    """Return the rows of each course's credential sheet that have a non-empty email."""
    sheets = courses.selectExpr("course", "credential_url AS sheet_url")
    return (
        credential_rows.where("email <> ''")
        .join(sheets, "sheet_url")
        .select(*LEARNER_KEY, "credential_status", "notes")
    )


def attach_credentials(report: DataFrame, credentials: DataFrame) -> DataFrame:
    """Left join credentials onto the report, producing one row per report row and credential.

    Status and notes are null for learners without a credential. A credential column whose name collides with a
    report column gets the suffix ``_y``.
    """
    renamed_credentials = credentials.withColumnsRenamed(
        {
            name: make_unique_name(name, report.columns)
            for name in credentials.columns
            if name not in LEARNER_KEY
        }
    )
    return fan_out_join(report, renamed_credentials, LEARNER_KEY)


def credential_states(credentials: DataFrame) -> DataFrame:
    """Return each learner's ``credentials`` count and whether any credential is ``issued`` or ``declined``."""
    status = F.coalesce(folded("credential_status"), F.lit(""))
    return credentials.groupBy(LEARNER_KEY).agg(
        F.count("*").alias("credentials"),
        F.bool_or(status == "issued").alias("issued"),
        F.bool_or(status == "declined").alias("declined"),
    )
