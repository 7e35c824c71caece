"""An incrementally updated table with the latest submission per learner and module."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.operators.surveys import LEARNER_MODULE_KEY
from rollbook.plans.outputs import OutputDir, resolve_output_root
from rollbook.plans.records import Records, Source
from rollbook.scaling.lookups import collect_bounded, broadcast_if_small
from rollbook.sinks.keyed_table import KeyedTable
from rollbook.storage import materialize

_SCHEMA = (
    "course string, module_name string, email string, row_id bigint, token string, submitted_ts timestamp_ntz, "
    "submissions bigint, first_loaded_at timestamp_ntz, tab_id bigint, answers array<string>"
)
_ROW_KEYS = ["course", "tab_id", "row_id"]


def latest_submissions_upsert(
    spark: SparkSession, source: Source, output_dir: OutputDir = None
) -> DataFrame:
    """Upsert unapplied submissions, one batch per calendar quarter of ``loaded_at``, and return the table.

    Row ids go to a write-ahead log, whose entries only take effect once their batch is committed. Every row is
    therefore applied exactly once, regardless of its timestamps, how rows are split across runs, or where a run fails.
    """
    records = Records.open(spark, source)
    root = resolve_output_root(spark, output_dir)
    table = get_submissions_table(spark, f"{root}/current_submissions")
    log_path = f"{root}/applied_submissions"
    batch_col = F.concat_ws(
        "-", F.trunc(F.to_date("loaded_at"), "quarter"), F.lit(uuid.uuid4().hex)
    )
    pending = materialize(
        _get_unapplied_submissions(records.submissions, table, log_path).withColumn(
            "batch", batch_col
        ),
        "batch",
    )
    pending.select(*_ROW_KEYS, "batch").write.mode("append").partitionBy(
        "batch"
    ).parquet(log_path)
    entries = pending.selectExpr(
        "*", "1L AS submissions", "loaded_at AS first_loaded_at"
    )
    for (batch_id,) in sorted(
        collect_bounded(pending.select("batch").distinct(), "quarters")
    ):
        table.merge(
            entries.where(F.col("batch") == batch_id).select(table.schema.names),
            _get_latest_entries,
            batch_id,
        )
    return table.read().drop("tab_id", "answers")


def get_submissions_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of latest submissions, including their tab ids and answers."""
    return KeyedTable(spark, path, StructType.fromDDL(_SCHEMA), LEARNER_MODULE_KEY)


def _get_unapplied_submissions(
    submissions: DataFrame, table: KeyedTable, log_path: str
) -> DataFrame:
    """Return unapplied submissions. Only ids are anti-joined with the log, so a small delta shuffles no answers."""
    if not (committed_batches := table.batches()):
        return submissions
    logged_keys = table.spark.read.schema(
        "course string, tab_id bigint, row_id bigint, batch string"
    ).parquet(log_path)
    new_keys = submissions.select(_ROW_KEYS).join(
        logged_keys.where(F.col("batch").isin(committed_batches)),
        _ROW_KEYS,
        "left_anti",
    )
    return submissions.join(
        broadcast_if_small(materialize(new_keys)), _ROW_KEYS, "left_semi"
    )


def _get_latest_entries(entries: DataFrame) -> DataFrame:
    """Reduce entries to the latest per key. The reduction is associative and commutative, so batching is safe."""
    return (
        entries.groupBy(LEARNER_MODULE_KEY)
        .agg(
            F.expr(
                "max(struct(submitted_ts, row_id, token, tab_id, answers)) AS newest"
            ),
            F.expr("sum(submissions) AS submissions"),
            F.expr("min(first_loaded_at) AS first_loaded_at"),
        )
        .select("*", "newest.*")
        .drop("newest")
    )
