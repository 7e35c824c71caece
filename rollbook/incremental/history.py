"""Each learner's progress history as a type 2 slowly changing dimension, with a validity period for each state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.operators import LEARNER_KEY
from rollbook.operators.progress import EXPORT_KEY, scan_progress
from rollbook.plans.outputs import OutputDir, resolve_output_root
from rollbook.plans.records import Records, Source
from rollbook.scaling.lookups import broadcast_if_small
from rollbook.sinks.keyed_table import KeyedTable
from rollbook.storage import materialize

_SCHEMA = (
    "course string, email string, valid_from timestamp_ntz, valid_to timestamp_ntz, "
    "pct_completed double, company string"
)
_APPLIED_SCHEMA = (
    "course string, saved_at timestamp_ntz, file_name string, digest decimal(38)"
)
_SNAPSHOT_KEYS = ["course", "saved_at"]
_PERIOD_KEYS = [*LEARNER_KEY, "valid_from"]
_TRACKED_COLUMNS = ["pct_completed", "company"]


def progress_history(
    spark: SparkSession, source: Source, output_dir: OutputDir = None
) -> DataFrame:
    """Merge pending exports into the stored history and return the full history.

    The history is retained even after later exports overwrite earlier ones. All pending exports are applied
    oldest first in a single pass and a single commit. Late-arriving or modified exports are merged in timestamp
    order with those already applied, so the result doesn't depend on the order of arrival.
    """
    records = Records.open(spark, source)
    root = resolve_output_root(spark, output_dir)
    table = KeyedTable(
        spark, f"{root}/progress_history", StructType.fromDDL(_SCHEMA), _PERIOD_KEYS
    )
    applied = KeyedTable(
        spark,
        f"{root}/applied_exports",
        StructType.fromDDL(_APPLIED_SCHEMA),
        _SNAPSHOT_KEYS,
    )

    def read_history() -> DataFrame:
        # Deleted periods are stored as zero-length tombstones.
        return table.read().where("NOT valid_to <=> valid_from")

    pending = broadcast_if_small(
        materialize(_get_pending_exports(records, applied.read()))
    )
    if not pending.isEmpty():
        progress = scan_progress(records.table("progress_rows"), pending)
        table.replace(
            _compute_period_changes(
                read_history(),
                progress,
                broadcast_if_small(_build_export_timeline(pending, applied.read())),
            )
        )
        # If the job fails between these two commits, the next run reapplies the exports, which is idempotent.
        applied.replace(pending)
    return read_history()


def _get_pending_exports(records: Records, applied: DataFrame) -> DataFrame:
    """Return the last export by file name for each course and timestamp, unless already applied as is or superseded."""
    latest_files = records.exports.groupBy(_SNAPSHOT_KEYS).agg(
        F.max("file_name").alias("file_name")
    )
    return (
        records.table("progress_rows")
        .groupBy(EXPORT_KEY)
        .agg(
            F.expr(
                "sum(CAST(xxhash64(to_json(struct(email, pct_completed, company))) AS decimal(38))) AS digest"
            )
        )
        .join(latest_files, EXPORT_KEY)
        .join(
            applied.toDF(*_SNAPSHOT_KEYS, "old_name", "old_digest"),
            _SNAPSHOT_KEYS,
            "left",
        )
        .where(
            "old_name IS NULL OR file_name > old_name OR file_name = old_name AND digest <> old_digest"
        )
        .select(*EXPORT_KEY, "digest")
    )


def _build_export_timeline(pending: DataFrame, applied: DataFrame) -> DataFrame:
    """Return each course's exports from its earliest pending one (``since``), each with the next export's timestamp."""
    course_window = Window.partitionBy("course")
    return (
        pending.selectExpr(*_SNAPSHOT_KEYS, "true AS waits")
        .join(applied.select(_SNAPSHOT_KEYS), _SNAPSHOT_KEYS, "full")
        .withColumn(
            "next_at", F.lead("saved_at").over(course_window.orderBy("saved_at"))
        )
        .withColumn(
            "since",
            F.min(F.when(F.col("waits"), F.col("saved_at"))).over(course_window),
        )
        .where("saved_at >= since")
    )


def _compute_period_changes(
    history: DataFrame, progress: DataFrame, timeline: DataFrame
) -> DataFrame:
    """Return the periods that the pending exports open, close, update or delete.

    A state is valid from its export until the next one. The states of previously applied exports are reconstructed
    from the stored periods. Adjacent periods with the same state are then merged.
    """
    period_exprs = [
        *LEARNER_KEY,
        "saved_at AS valid_from",
        "next_at AS valid_to",
        *_TRACKED_COLUMNS,
    ]
    incoming = (
        progress.where("email <> ''")
        .groupBy(*_SNAPSHOT_KEYS, "email")
        .agg(*(F.max(name).alias(name) for name in _TRACKED_COLUMNS))
        .join(timeline, _SNAPSHOT_KEYS)
        .selectExpr(period_exprs)
    )
    affected = history.join(
        timeline.where("saved_at = since").select("course", "since"), "course"
    ).where("valid_to IS NULL OR valid_to >= since")
    truncated = affected.where("valid_from < since").selectExpr(
        *_PERIOD_KEYS, "since AS valid_to", *_TRACKED_COLUMNS
    )
    reconstructed = (
        affected.join(timeline.where("waits IS NULL").drop("since"), "course")
        .where("saved_at >= valid_from AND (valid_to IS NULL OR saved_at < valid_to)")
        .selectExpr(period_exprs)
    )
    periods = _merge_adjacent_periods(incoming.union(truncated).union(reconstructed))
    existing = affected.select(
        *_PERIOD_KEYS, F.struct("valid_to", *_TRACKED_COLUMNS).alias("old")
    )
    return (
        periods.select(
            *_PERIOD_KEYS, F.struct("valid_to", *_TRACKED_COLUMNS).alias("new")
        )
        .join(existing, _PERIOD_KEYS, "full")
        .where("NOT new <=> old")
        .selectExpr(
            *_PERIOD_KEYS,
            "nvl2(new, new.valid_to, valid_from) AS valid_to",
            "new.pct_completed",
            "new.company",
        )
    )


def _merge_adjacent_periods(periods: DataFrame) -> DataFrame:
    learner_window = Window.partitionBy(LEARNER_KEY).orderBy("valid_from")
    end_state = F.expr("struct(valid_to AS time, pct_completed, company)")
    start_state = F.expr("struct(valid_from AS time, pct_completed, company)")
    return (
        periods.withColumn(
            "continues", F.lag(end_state).over(learner_window).eqNullSafe(start_state)
        )
        .withColumn("period", F.count_if(~F.col("continues")).over(learner_window))
        .groupBy(*LEARNER_KEY, "period", *_TRACKED_COLUMNS)
        .agg(
            F.expr("min(valid_from) AS valid_from"),
            F.expr("max_by(valid_to, valid_from) AS valid_to"),
        )
    )
