"""Activity metrics over time. An activity event is any check-in or submission with a parseable timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.times import week_start
from rollbook.operators import LEARNER_KEY
from rollbook.plans.records import Records, Source

TOTAL_LABEL = "(all)"

# An HLL sketch with 2 ** 14 registers has a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def get_activity_events(records: Records) -> DataFrame:
    """Return one ``(course, email, active_at)`` row per check-in or submission that has an email.

    Unparseable timestamps are kept as nulls, which aggregates ignore. A filter would parse every timestamp twice.
    """
    checkins = records.attendance_log.selectExpr(
        *LEARNER_KEY, "checked_in_at AS active_at"
    ).where("email <> ''")
    return checkins.union(records.submissions.select(*LEARNER_KEY, "submitted_ts"))


def weekly_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute weekly retention of enrolled learners, in cohorts defined by their first active week."""
    records = Records.open(spark, source).prepared(
        "current_exports", "sessions", "modules"
    )
    cohort_window = Window.partitionBy("course", "cohort_week")
    return (
        get_activity_events(records)
        .groupBy(LEARNER_KEY)
        .agg(F.collect_set(week_start("active_at")).alias("weeks"))
        .join(records.enrolled, LEARNER_KEY)
        .selectExpr(
            "course", "array_min(weeks) AS cohort_week", "explode(weeks) AS week"
        )
        .groupBy(
            "course",
            "cohort_week",
            F.expr("int(datediff(week, cohort_week) div 7) AS weeks_since"),
        )
        .agg(F.count("*").alias("active"))
        # Every learner is active in their first week, so the maximum weekly count is the cohort size.
        .withColumn("cohort_size", F.max("active").over(cohort_window))
        .selectExpr("*", "active / cohort_size AS retention")
    )


def active_learners_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Count activity events and estimate distinct learners per course and week, per course, per week and overall.

    Totals merge the HLL sketches of the course-week rows, so only sketches are shuffled, not emails.
    """
    records = Records.open(spark, source).prepared("sessions", "modules")
    return (
        get_activity_events(records)
        .groupBy("course", week_start("active_at").alias("week"))
        .agg(
            F.count("active_at").alias("activities"),
            F.hll_sketch_agg("email", _HLL_LG_CONFIG_K).alias("sketch"),
        )
        .where("activities > 0")
        .cube("course", "week")
        .agg(
            F.sum("activities").alias("activities"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("learners"),
        )
        .selectExpr("course", "string(week) AS week_start", "activities", "learners")
        .fillna(TOTAL_LABEL)
    )
