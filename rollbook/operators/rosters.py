"""Group memberships from the roster files in the course folders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.names import is_roster_file, name_from_file
from rollbook.rules import DEFAULT_RULES, Rules


def roster_entries(roster_rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return member records as ``(course, group_name, email, saved_at)``, taking the group name from the file name."""
    return (
        roster_rows.where(is_roster_file(F.col("file_name"), rules))
        .where("array_contains(headings, 'Email') AND email <> ''")
        .select(
            "course",
            name_from_file("file_name").alias("group_name"),
            "email",
            "saved_at",
        )
    )


def scan_rosters(roster_rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the distinct ``(course, group_name, email)`` memberships across all rosters."""
    return roster_entries(roster_rows, rules).drop("saved_at").distinct()


def count_groups(rosters: DataFrame) -> DataFrame:
    """Count the groups that each rostered learner belongs to."""
    return rosters.groupBy("course", "email").agg(F.count("*").alias("group_count"))
