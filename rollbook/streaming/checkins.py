"""Streaming jobs for check-ins. Rows may arrive weeks late and must all be counted, so neither uses a watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.times import floor_to_interval
from rollbook.operators import LEARNER_KEY
from rollbook.operators.attendance import count_sessions, label_checkins
from rollbook.plans.outputs import OutputDir
from rollbook.plans.records import Source
from rollbook.streaming.job import StreamJob

INTERVAL_MINUTES = 10
WATERMARK_DELAY = "INTERVAL 24 HOURS"


def attendance_count_stream(
    spark: SparkSession,
    source: Source,
    output_dir: OutputDir = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each attendee's distinct session count. The state is a set of session labels per attendee."""
    job = StreamJob.open(
        spark, source, output_dir, "attendance_counts", files_per_batch
    )
    counts = count_sessions(
        label_checkins(job.arrivals("checkins"), job.records.sessions)
    )
    return job.upsert(
        counts.select(*LEARNER_KEY, "attendance_count", "last_checked_in_at"),
        LEARNER_KEY,
    )


def checkin_rate_stream(
    spark: SparkSession,
    source: Source,
    output_dir: OutputDir = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count each session's check-ins in ten-minute tumbling windows. Those over a day late are counted separately."""
    job = StreamJob.open(spark, source, output_dir, "checkin_rates", files_per_batch)
    keys = ["course", "session_label", "window_start"]
    is_late = F.expr(f"loaded_at - checked_in_at > {WATERMARK_DELAY}")
    rates = (
        label_checkins(job.arrivals("checkins"), job.records.sessions)
        .where("checked_in_at IS NOT NULL")
        .withColumn(
            "window_start", floor_to_interval(F.col("checked_in_at"), INTERVAL_MINUTES)
        )
        .groupBy(keys)
        .agg(F.count_if(~is_late).alias("on_time"), F.count_if(is_late).alias("late"))
    )
    return job.upsert(rates, keys)
