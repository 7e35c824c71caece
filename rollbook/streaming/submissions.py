"""Streaming jobs for survey submissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.functions.times import floor_to_interval
from rollbook.operators import LEARNER_KEY
from rollbook.operators.surveys import (
    LEARNER_MODULE_KEY,
    label_submissions,
    latest_submission,
    with_combined_answers,
)
from rollbook.plans.outputs import OutputDir
from rollbook.plans.records import Source
from rollbook.scaling.joins import splittable_join
from rollbook.storage import materialize
from rollbook.streaming.job import StreamJob

SESSION_GAP_MINUTES = 30
MAX_SESSION_DELAY = "INTERVAL 30 DAYS"

_PARTNER_DAY_KEY = ["course", "group_name", "activity_date"]
_PARTNER_DAY_SCHEMA = "course string, group_name string, activity_date date, submissions bigint, learners bigint"


def latest_submission_stream(
    spark: SparkSession,
    source: Source,
    output_dir: OutputDir = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each learner's latest submissions per module, with their combined answers.

    A newer submission replaces the stored ones, a tie is kept alongside them, and an older one is ignored.
    The output table is the only state.
    """
    job = StreamJob.open(
        spark, source, output_dir, "latest_submissions", files_per_batch
    )
    submissions = with_combined_answers(
        _submission_stream(job), job.records.modules, job.records.rules
    ).select(
        "course", "row_id", "module_name", "email", "submitted_ts", "concat_answers"
    )
    return job.merge(
        submissions,
        LEARNER_MODULE_KEY,
        combine=lambda df: latest_submission(df, job.records.rules),
    )


def study_sittings_stream(
    spark: SparkSession,
    source: Source,
    output_dir: OutputDir = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Sessionize each learner's submissions, starting a new session ("sitting") after a gap of over 30 minutes.

    A session window would not emit a session until the watermark passed it, a month later. Here sessions
    are written immediately, and a late row extends or merges existing ones.
    """
    job = StreamJob.open(spark, source, output_dir, "study_sittings", files_per_batch)
    submissions = _submission_stream(job).select(
        *LEARNER_MODULE_KEY, "submitted_ts", "loaded_at"
    )
    is_on_time = (
        f"loaded_at BETWEEN submitted_ts AND submitted_ts + {MAX_SESSION_DELAY}"
    )
    sessions = job.merge(
        submissions,
        LEARNER_KEY,
        unite_stints,
        prepare=lambda batch: aggregate_half_hour_windows(batch.where(is_on_time)),
    )
    return sessions.withColumn("modules", F.size("modules").cast("bigint"))


def aggregate_half_hour_windows(submissions: DataFrame) -> DataFrame:
    """Pre-aggregate each learner's submissions into 30-minute tumbling windows, which never span two sessions.

    This limits skew: even an email address shared by all learners yields at most one row per window.
    """
    return (
        submissions.groupBy(
            *LEARNER_KEY,
            floor_to_interval(F.col("submitted_ts"), SESSION_GAP_MINUTES).alias(
                "half_hour"
            ),
        )
        .agg(
            F.expr("min(submitted_ts) AS started_at"),
            F.expr("max(submitted_ts) AS ended_at"),
            F.expr("count(*) AS submissions"),
            F.expr("collect_set(module_name) AS modules"),
        )
        .drop("half_hour")
    )


def unite_stints(stints: DataFrame) -> DataFrame:
    """Merge each learner's activity intervals and sessions that overlap or lie within the session gap."""
    learner_window = Window.partitionBy(LEARNER_KEY).orderBy("started_at")
    previous_max_end = F.max("ended_at").over(
        learner_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = F.expr(f"INTERVAL {SESSION_GAP_MINUTES} MINUTES")
    return (
        stints.withColumn("after_gap", F.col("started_at") - previous_max_end > gap)
        .withColumn("sitting", F.count_if("after_gap").over(learner_window))
        .groupBy(*LEARNER_KEY, "sitting")
        .agg(
            F.expr("min(started_at) AS started_at"),
            F.expr("max(ended_at) AS ended_at"),
            F.expr("sum(submissions) AS submissions"),
            F.expr("array_distinct(flatten(collect_set(modules))) AS modules"),
        )
        .drop("sitting")
    )


def partner_activity_stream(
    spark: SparkSession,
    source: Source,
    output_dir: OutputDir = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each partner's daily counts of distinct submissions and distinct learners who submitted.

    Structured Streaming doesn't support distinct counts. Instead, each row emits one marker for the submission
    and one for the learner and day. Markers are deduplicated across batches and summed into the stored counts.
    """
    job = StreamJob.open(spark, source, output_dir, "partner_activity", files_per_batch)
    records = job.records
    partners = records.partners.select("course", "group_name", "roster_name").distinct()
    rosters = records.rosters.withColumnRenamed("group_name", "roster_name")
    members = materialize(
        splittable_join(rosters, partners, ["course", "roster_name"]).drop(
            "roster_name"
        )
    )
    counts = job.table(StructType.fromDDL(_PARTNER_DAY_SCHEMA), _PARTNER_DAY_KEY)

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        markers = _build_count_markers(
            splittable_join(batch, members.select(LEARNER_KEY).distinct(), LEARNER_KEY)
        )
        learner_counts = (
            job.unseen(markers, "activity_date", batch_id)
            .groupBy(*LEARNER_KEY, "activity_date")
            .agg(
                F.expr("count(submission) AS submissions"),
                F.expr("count_if(submission IS NULL) AS learners"),
            )
        )
        counts.merge(
            splittable_join(learner_counts, members, LEARNER_KEY).drop("email"),
            _sum_daily_counts,
            f"batch-{batch_id}",
        )

    job.for_each_batch(
        _submission_stream(job).select(*LEARNER_MODULE_KEY, "token", "submitted_ts"),
        count_batch,
    )
    return counts.read()


def _build_count_markers(submissions: DataFrame) -> DataFrame:
    """Emit two rows per timestamped submission: one with ``submission`` set, and one with it null to mark the day."""
    return submissions.where("submitted_ts IS NOT NULL").selectExpr(
        *LEARNER_KEY,
        "date(submitted_ts) AS activity_date",
        "explode(array(struct(module_name, token, submitted_ts), NULL)) AS submission",
    )


def _sum_daily_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(_PARTNER_DAY_KEY).agg(
        *(F.sum(name).alias(name) for name in ("submissions", "learners"))
    )


def _submission_stream(job: StreamJob) -> DataFrame:
    return label_submissions(job.arrivals("survey_rows"), job.records.modules)
