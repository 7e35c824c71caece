"""Trends over time, computed from each course's successive progress exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.analytics.engagement import COMPLETE_PCT
from rollbook.operators import LEARNER_KEY
from rollbook.operators.progress import EXPORT_KEY, get_latest_exports, scan_progress
from rollbook.plans.records import Records, Source
from rollbook.scaling.joins import splittable_join
from rollbook.scaling.lookups import broadcast_if_small


def progress_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Return learners who joined, left or whose progress changed between each course's two latest exports."""
    records = Records.open(spark, source)
    latest_exports = broadcast_if_small(get_latest_exports(records.exports, 2))
    return (
        scan_progress(records.table("progress_rows"), latest_exports)
        .where("email <> ''")
        .join(latest_exports, EXPORT_KEY)
        .groupBy(LEARNER_KEY)
        .agg(
            F.expr("bool_or(recency = 2) AS was_there"),
            F.expr("bool_or(recency = 1) AS is_there"),
            F.expr("max(if(recency = 2, pct_completed, NULL)) AS old_pct"),
            F.expr("max(if(recency = 1, pct_completed, NULL)) AS new_pct"),
        )
        .where("NOT (was_there AND is_there AND old_pct <=> new_pct)")
        .selectExpr(
            *LEARNER_KEY,
            "CASE WHEN NOT was_there THEN 'joined' WHEN NOT is_there THEN 'left' ELSE 'changed' END AS change_kind",
            "old_pct",
            "new_pct",
        )
    )


def returning_learners(spark: SparkSession, source: Source) -> DataFrame:
    """Count learners per course-to-course transition, and how many of them completed each of the two courses."""
    learner_window = Window.partitionBy("email").orderBy("started_at", "course")
    return (
        Records.open(spark, source)
        .progress.where("email <> ''")
        .groupBy(LEARNER_KEY)
        .agg(
            F.expr("min(started_at) AS started_at"),
            F.expr(f"max(pct_completed) >= {COMPLETE_PCT} AS completed"),
        )
        .where("started_at IS NOT NULL")
        .withColumn(
            "next", F.lead(F.struct("course", "completed")).over(learner_window)
        )
        .where("next IS NOT NULL")
        .groupBy(
            F.col("course").alias("from_course"),
            F.col("next.course").alias("to_course"),
        )
        .agg(
            F.expr("count(*) AS learners"),
            F.expr("count_if(completed) AS completed_before"),
            F.expr("count_if(next.completed) AS completed_after"),
        )
    )


def group_trend_backfill(spark: SparkSession, source: Source) -> DataFrame:
    """Backfill point-in-time group metrics for every stored export, using only the rows loaded by that time.

    Each learner's history is reduced to the first load time of each session and module, so cost scales with
    learners * exports rather than rows * exports.
    """
    records = Records.open(spark, source).prepared("sessions", "modules")
    learner_snapshots = (
        scan_progress(
            records.table("progress_rows"), broadcast_if_small(records.exports)
        )
        .where("email <> ''")
        .groupBy(*EXPORT_KEY, "email")
        .agg(F.max("pct_completed").alias("pct_completed"))
        .join(
            _collect_first_load_times(
                records.attendance_log, "session_label", "session_times"
            ),
            LEARNER_KEY,
            "left",
        )
        .join(
            _collect_first_load_times(
                records.submissions, "module_name", "module_times"
            ),
            LEARNER_KEY,
            "left",
        )
        .selectExpr(
            "* EXCEPT (session_times, module_times)",
            "array_size(filter(session_times, time -> time <= saved_at)) AS sessions",
            "array_size(filter(module_times, time -> time <= saved_at)) AS modules",
        )
    )
    return (
        splittable_join(records.rosters, learner_snapshots, LEARNER_KEY)
        .groupBy("course", "saved_at", "file_name", "group_name")
        .agg(
            F.expr("count(*) AS learners"),
            F.expr("avg(pct_completed) AS mean_pct"),
            F.expr("coalesce(sum(sessions), 0) AS attendances"),
            F.expr("coalesce(sum(modules), 0) AS modules_answered"),
        )
    )


def _collect_first_load_times(
    df: DataFrame, key_col: str, output_col: str
) -> DataFrame:
    return (
        df.where("email <> ''")
        .groupBy(*LEARNER_KEY, key_col)
        .agg(F.min("loaded_at").alias("loaded_at"))
        .groupBy(LEARNER_KEY)
        .agg(F.collect_list("loaded_at").alias(output_col))
    )
