"""Freshness audit for rosters, relative to the progress export they are joined with."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators import LEARNER_KEY
from rollbook.operators.rosters import roster_entries
from rollbook.plans.export_store import after_the_mail
from rollbook.plans.records import Records, Source
from rollbook.scaling.joins import splittable_join

_GROUP_KEYS = ["course", "group_name"]


def stale_rosters(spark: SparkSession, source: Source) -> DataFrame:
    """Compute how many days each group's roster lags the progress export, after applying the emailed exports.

    Only participants' rosters are re-requested, and a group's membership is the union of all its roster files, so
    a partner may receive rows for learners who left long ago. ``carried_over`` counts the group's enrolled
    ``learners`` who appear only in files older than its latest one.
    """
    records = after_the_mail(Records.open(spark, source))
    entries_df = roster_entries(records.table("roster_rows"), records.rules)
    members_df = entries_df.groupBy(*_GROUP_KEYS, "email").agg(
        F.max("saved_at").alias("listed_at")
    )
    exports_df = records.current_exports.selectExpr("course", "saved_at AS progress_at")
    partners_df = records.partners.selectExpr(
        "course", "roster_name AS group_name", "true AS partner"
    ).distinct()
    return (
        splittable_join(
            members_df,
            records.enrolled.selectExpr(*LEARNER_KEY, "true AS enrolled"),
            LEARNER_KEY,
            "left",
        )
        .groupBy(*_GROUP_KEYS, "listed_at")
        .agg(F.count("enrolled").alias("learners"))
        .groupBy(_GROUP_KEYS)
        .agg(
            F.expr("max(listed_at) AS roster_at"),
            F.expr("sum(learners) AS learners"),
            F.expr("sum(learners) - max_by(learners, listed_at) AS carried_over"),
        )
        .join(exports_df, "course")
        .join(partners_df, _GROUP_KEYS, "left")
        .selectExpr(
            *_GROUP_KEYS,
            "partner IS NOT NULL AS partner",
            "roster_at",
            "progress_at",
            "datediff(date(progress_at), date(roster_at)) AS days_behind",
            "learners",
            "carried_over",
        )
    )
