"""Engagement and completion metrics per learner and per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.analytics.activity import get_activity_events
from rollbook.functions.times import seconds_between
from rollbook.operators import LEARNER_KEY
from rollbook.operators.credentials import credential_states
from rollbook.operators.rosters import count_groups
from rollbook.plans.records import Records, Source
from rollbook.scaling.joins import splittable_join
from rollbook.scaling.lookups import create_local_df
from rollbook.scaling.ordering import number_rows, assign_range_slices, running_total
from rollbook.storage import materialize

COMPLETE_PCT = 100
SECONDS_PER_DAY = 86_400

_SCORECARD_KEYS = ["grain", "course", "group_name"]


def learner_engagement(spark: SparkSession, source: Source) -> DataFrame:
    """Return progress, group, session, module and credential metrics per enrolled learner, in a group or not.

    Each input is first aggregated to one row per learner, so the joins reuse that partitioning and avoid skew.
    """
    records = Records.open(spark, source).prepared(
        "current_exports", "sessions", "modules", "credentials"
    )
    submission_stats = records.submissions.groupBy(LEARNER_KEY).agg(
        F.size(F.collect_set("module_name")).alias("modules"),
        F.max("submitted_ts").alias("last_submitted_at"),
        F.bool_or(F.col("module_name") == records.rules.request_module).alias(
            "requested"
        ),
    )
    return (
        records.enrolled.join(count_groups(records.rosters), LEARNER_KEY, "left")
        .join(records.attendees, LEARNER_KEY, "left")
        .join(submission_stats, LEARNER_KEY, "left")
        .join(credential_states(records.credentials), LEARNER_KEY, "left")
        .selectExpr(
            *LEARNER_KEY,
            "pct_completed",
            "coalesce(group_count, 0) AS group_count",
            "coalesce(attendance_count, 0) AS sessions",
            "coalesce(modules, 0L) AS modules",
            "greatest(last_checked_in_at, last_submitted_at) AS last_active_at",
            "coalesce(requested, false) AS requested",
            "coalesce(issued, false) AS issued",
        )
    )


def group_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate completion, attendance and credentials per group, per course and overall.

    A learner counts in each of their groups, but only once in the totals. The exact median is computed from
    a cumulative histogram, so no task has to hold all the values for an output row.
    """
    records = Records.open(spark, source)
    grouped_learners = learner_engagement(spark, records).where("group_count > 0")
    learners = materialize(
        grouped_learners.select(*LEARNER_KEY, "pct_completed", "sessions", "issued")
    )
    measures = [
        "pct_completed AS pct",
        "1L AS learners",
        "sessions",
        "bigint(issued) AS issued",
    ]
    group_rows = splittable_join(records.rosters, learners, LEARNER_KEY).selectExpr(
        "'group' AS grain", "course", "group_name", *measures
    )
    total_rows = learners.selectExpr(
        "stack(2, 'course', course, 'all', '') AS (grain, course)",
        "'' AS group_name",
        *measures,
    )
    default_total_row = create_local_df(
        spark, [("all", "", "", None, 0, 0, 0)], group_rows.schema.toNullable()
    )
    histogram = (
        group_rows.union(total_rows)
        .union(default_total_row)
        .groupBy(*_SCORECARD_KEYS, "pct")
        .agg(*(F.sum(name).alias(name) for name in ("learners", "sessions", "issued")))
        .selectExpr("*", "if(pct IS NULL, 0, learners) AS known")
    )
    histogram = assign_range_slices(histogram, _SCORECARD_KEYS, ["pct"])
    summary = histogram.groupBy(_SCORECARD_KEYS).agg(
        F.expr("sum(learners) AS learners"),
        F.expr(f"sum(if(pct >= {COMPLETE_PCT}, learners, 0)) AS completed"),
        F.expr("sum(issued) AS issued"),
        F.expr("try_divide(sum(pct * known), sum(known)) AS mean_pct"),
        F.expr("try_divide(sum(sessions), sum(learners)) AS mean_sessions"),
        F.expr("sum(known) AS all_known"),
    )
    medians = (
        running_total(
            histogram.where("known > 0"),
            _SCORECARD_KEYS,
            ["pct"],
            F.col("known"),
            "up_to",
        )
        .join(summary.select(*_SCORECARD_KEYS, "all_known"), _SCORECARD_KEYS)
        .where("all_known BETWEEN 2 * (up_to - known) AND 2 * up_to")
        .groupBy(_SCORECARD_KEYS)
        .agg(F.avg("pct").alias("median_pct"))
    )
    return summary.join(medians, _SCORECARD_KEYS, "left").select(
        *_SCORECARD_KEYS,
        "learners",
        "completed",
        "issued",
        "mean_pct",
        "median_pct",
        "mean_sessions",
    )


def attendance_and_completion(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate completion and credentials by sessions attended, with each course's attendance-completion correlation.

    The Pearson correlation is derived from the moments in the aggregated rows, so learners are scanned only once.
    """
    stats_by_attendance = (
        learner_engagement(spark, source)
        .groupBy("course", "sessions")
        .agg(
            F.expr("count(*) AS learners"),
            F.expr("avg(pct_completed) AS mean_pct"),
            F.expr("avg(double(issued)) AS issued_share"),
            F.expr("count(pct_completed) AS known"),
            F.expr("var_pop(pct_completed) AS variance"),
            F.expr("min(pct_completed) AS lowest"),
            F.expr("max(pct_completed) AS highest"),
        )
    )
    course_window = Window.partitionBy("course")

    def weighted_mean(value):
        return F.try_divide(
            F.sum(F.col("known") * value).over(course_window),
            F.sum("known").over(course_window),
        )

    x, y = F.col("x"), F.col("y")
    has_variance = F.min("lowest").over(course_window) < F.max("highest").over(
        course_window
    )
    stddev_product = F.sqrt(
        weighted_mean(x * x) * weighted_mean(y * y + F.col("variance"))
    )
    return stats_by_attendance.withColumns(
        {
            "x": F.col("sessions") - weighted_mean(F.col("sessions")),
            "y": F.col("mean_pct") - weighted_mean(F.col("mean_pct")),
        }
    ).select(
        "course",
        "sessions",
        "learners",
        "mean_pct",
        "issued_share",
        F.when(has_variance, F.try_divide(weighted_mean(x * y), stddev_product)).alias(
            "course_correlation"
        ),
    )


def inactive_learners(
    spark: SparkSession, source: Source, silent_days: int = 21
) -> DataFrame:
    """List each group's unfinished learners with no activity in the ``silent_days`` days before the current export."""
    records = Records.open(spark, source).prepared(
        "current_exports", "sessions", "modules"
    )
    export_times = records.current_exports.select("course", "saved_at")
    last_activity = (
        get_activity_events(records)
        .join(export_times, "course")
        .groupBy(LEARNER_KEY)
        .agg(
            F.expr("max(if(active_at <= saved_at, active_at, NULL)) AS last_active_at")
        )
    )
    idle_seconds = seconds_between(F.col("last_active_at"), F.col("saved_at"))
    inactive = (
        records.enrolled.where(f"coalesce(pct_completed, 0) < {COMPLETE_PCT}")
        .join(last_activity, LEARNER_KEY, "left")
        .join(export_times, "course")
        .where(
            f"last_active_at IS NULL OR saved_at - last_active_at > INTERVAL {silent_days:d} DAYS"
        )
        .withColumn("idle_days", F.floor(idle_seconds / SECONDS_PER_DAY).cast("int"))
    )
    return splittable_join(records.rosters, inactive, LEARNER_KEY).select(
        "course", "group_name", "email", "pct_completed", "last_active_at", "idle_days"
    )


def credential_backlog(spark: SparkSession, source: Source) -> DataFrame:
    """Return the queue of enrolled learners whose requested credential has been neither issued nor declined."""
    records = Records.open(spark, source).prepared(
        "current_exports", "modules", "credentials"
    )
    requests = (
        records.submissions_to(records.rules.request_module)
        .groupBy(LEARNER_KEY)
        .agg(F.min("submitted_ts").alias("first_requested_at"))
    )
    pending = (
        requests.join(records.enrolled, LEARNER_KEY)
        .join(credential_states(records.credentials), LEARNER_KEY, "left")
        .where("(issued OR declined) IS NOT true")
        .selectExpr(
            *LEARNER_KEY,
            "first_requested_at",
            "pct_completed",
            "credentials IS NOT NULL AS on_sheet",
        )
    )
    return number_rows(
        pending,
        ["course"],
        [F.asc_nulls_last("first_requested_at"), "email"],
        "queue_no",
    )
