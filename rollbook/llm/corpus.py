"""Read corpus tables and sample labelled documents for classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.scaling.joins import repartition_small_scan
from rollbook.sources.tables import require_columns

REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text"),
    "pages": ("page_id", "url", "html"),
    "labels": ("doc_id",),
    "benchmark": ("item_id", "text"),
    "conversations": ("conv_id", "turn", "role", "text"),
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read all columns of ``{folder}/{name}.parquet``, repartitioning small document and page scans across cores."""
    df = require_columns(
        spark.read.parquet(f"{folder}/{name}.parquet"), REQUIRED_COLUMNS[name], name
    )
    return (
        repartition_small_scan(df, REQUIRED_COLUMNS[name][0], splits_per_core=1)
        if name in ("documents", "pages")
        else df
    )


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_column: str, max_rows: int
) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` labelled documents as ``(doc_id, label, text)``.

    Labels other than 0 and 1, null ids, and ids with conflicting labels are dropped. Documents are deduplicated
    by id, keeping the text that sorts first in code point order.
    """
    sampled_labels = (
        labels.select("doc_id", F.col(label_column).cast("int").alias("given"))
        .where("doc_id IS NOT NULL AND given IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("given").alias("label"), F.max("given").alias("highest"))
        .where("label = highest")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    labelled_documents = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return labelled_documents.groupBy("doc_id", "label").agg(
        F.min("text").alias("text")
    )
