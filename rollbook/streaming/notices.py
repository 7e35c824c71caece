"""Streaming jobs for export notices and their downloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.functions.times import seconds_between
from rollbook.operators.columns import union_by_name
from rollbook.operators.downloads import finished_downloads
from rollbook.operators.notices import latest_export, parse_notices, stopped_courses
from rollbook.plans.outputs import OutputDir, resolve_output_root
from rollbook.plans.records import Source
from rollbook.scaling.joins import splittable_join
from rollbook.scaling.lookups import broadcast_if_small
from rollbook.sinks.snapshots import write_run_log
from rollbook.sources.tables import read_parquet_stream
from rollbook.storage import materialize
from rollbook.streaming.job import StreamJob

FETCH_DEADLINE = "INTERVAL 24 HOURS"

_NOTICE_KEY = ["message_id", "course", "received_at"]
_MATCH_SCHEMA = "message_id bigint, course string, received_at timestamp_ntz, file_id bigint, wait_seconds bigint"


def export_notice_stream(
    spark: SparkSession,
    source: Source,
    output_dir: OutputDir = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Log each new notice exactly once, refresh the manifest, and return the log.

    The stream is stateless and drops no rows. The manifest is rebuilt from the full log, so a late-arriving
    notice never replaces a newer one. A wrong-course notice is flagged and doesn't fail the stream.
    """
    job = StreamJob.open(spark, source, output_dir, "notice_log", files_per_batch)
    notices = _classified_notices(job)
    log = spark.read.schema(notices.schema).parquet(job.append(notices))
    manifest = write_run_log(
        latest_export(log, broadcast_if_small(stopped_courses(log))),
        f"{job.folder}/manifest",
        None,
    )
    return log.join(
        manifest.selectExpr("message_id", "true AS in_manifest"), "message_id", "left"
    ).fillna({"in_manifest": False})


def notice_download_stream(
    spark: SparkSession,
    source: Source,
    output_dir: OutputDir = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Left join notices that have a link to the downloads of that link within the next 24 hours.

    Both streams are logged by date, and each batch is joined to the other side's log for the relevant dates.
    There is no watermark, so rows may arrive in any order. A notice is stored as unmatched on arrival, and
    that row is replaced once it has matches.
    """
    root = resolve_output_root(spark, output_dir)
    log_job = StreamJob.open(spark, source, root, "notice_log", files_per_batch)
    classified = _classified_notices(log_job)
    notices = read_parquet_stream(
        spark, log_job.append(classified), classified.schema
    ).where("link IS NOT NULL")

    job = StreamJob.open(spark, source, root, "notice_downloads", files_per_batch)
    downloads = finished_downloads(job.arrivals("downloads"), job.records.rules)
    events = union_by_name(
        [
            notices.select(*_NOTICE_KEY, "link"),
            downloads.selectExpr("file_id", "saved_at", "source_url AS link"),
        ]
    ).withColumn("day", F.expr("date(coalesce(received_at, saved_at))"))
    table = job.table(StructType.fromDDL(_MATCH_SCHEMA), ["message_id"])

    def join_batch(batch: DataFrame, batch_id: int) -> None:
        days = batch.selectExpr("explode(array(day - 1, day, day + 1))")
        history = job.logged("events", events.schema, "day", days, batch_id)
        matches = _match_downloads_within_deadline(batch, batch.union(history)).union(
            _match_downloads_within_deadline(history, batch)
        )
        new_notices = batch.where("message_id IS NOT NULL").select(_NOTICE_KEY)
        table.merge(
            materialize(union_by_name([matches, new_notices])),
            _drop_superseded_misses,
            f"batch-{batch_id}",
        )
        job.log("events", batch, "day", batch_id)

    job.for_each_batch(events, join_batch)
    return table.read()


def _classified_notices(job: StreamJob) -> DataFrame:
    return parse_notices(job.arrivals("mailbox"), job.records.rules).select(
        "message_id",
        "course",
        "received_at",
        "link",
        "kind",
        "file_name",
        "wrong_course",
    )


def _match_downloads_within_deadline(
    notice_events: DataFrame, download_events: DataFrame
) -> DataFrame:
    # Include the day in the join key to spread a heavily used link across tasks and avoid skew.
    candidate_days = "explode(array(day, day + 1)) AS day"
    notices = notice_events.where("message_id IS NOT NULL").selectExpr(
        *_NOTICE_KEY, "link", candidate_days
    )
    downloads = download_events.where("file_id IS NOT NULL").select(
        "file_id", "saved_at", "link", "day"
    )
    return (
        splittable_join(notices, downloads, ["link", "day"])
        .where(f"saved_at BETWEEN received_at AND received_at + {FETCH_DEADLINE}")
        .select(
            *_NOTICE_KEY,
            "file_id",
            seconds_between(F.col("received_at"), F.col("saved_at")).alias(
                "wait_seconds"
            ),
        )
    )


def _drop_superseded_misses(rows: DataFrame) -> DataFrame:
    matched = rows.where("file_id IS NOT NULL")
    unmatched = rows.where("file_id IS NULL").join(
        matched.select("message_id").distinct(), "message_id", "left_anti"
    )
    return matched.unionByName(unmatched)
