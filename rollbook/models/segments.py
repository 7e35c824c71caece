"""Cluster learners into segments with similar engagement."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.analytics.engagement import learner_engagement
from rollbook.models import SEED
from rollbook.operators import LEARNER_KEY
from rollbook.plans.records import Records, Source
from rollbook.scaling.lookups import collect_bounded, broadcast_if_small
from rollbook.storage import materialize

ENGAGEMENT_METRICS = ["completion", "attendance", "participation"]

_GRID_STEPS = 40


def engagement_segments(
    spark: SparkSession, source: Source, segments: int = 4
) -> DataFrame:
    """Cluster all enrolled learners with k-means, numbering the segments by ascending mean completion.

    Learners are first binned into the cells of a fine grid. K-means then runs on a table of bounded size
    whose content and row order don't depend on the input partitioning, so the segments are deterministic
    for a given input.
    """
    metrics_df = materialize(compute_engagement_metrics(Records.open(spark, source)))
    learners = metrics_df.withColumn(
        "cell", F.array(*map(_snap_to_grid, ENGAGEMENT_METRICS))
    )
    cells = learners.groupBy("cell").agg(
        F.count("*").alias("learners"), F.sum("completion").alias("completions")
    )
    features = array_to_vector("cell")
    cells = materialize(cells.repartition(1).sortWithinPartitions("cell")).withColumn(
        "features", features
    )
    if cells.isEmpty():
        return metrics_df.withColumn("segment", F.lit(0))

    model = KMeans(k=segments, weightCol="learners", seed=SEED, tol=1e-3).fit(cells)
    cluster_means = (
        model.transform(cells)
        .groupBy("prediction")
        .agg(F.expr("sum(completions) / sum(learners) AS mean"))
    )
    ranked_clusters = sorted(
        collect_bounded(cluster_means, "segments"),
        key=lambda row: (row.mean, row.prediction),
    )
    segment = (
        F.array_position(
            F.lit([row.prediction for row in ranked_clusters]), F.col("prediction")
        )
        - 1
    )
    return model.transform(learners.withColumn("features", features)).select(
        *LEARNER_KEY, *ENGAGEMENT_METRICS, segment.cast("int").alias("segment")
    )


def compute_engagement_metrics(records: Records) -> DataFrame:
    """Return each learner's fraction of the course completed, sessions attended and modules answered."""
    engagement = learner_engagement(records.spark, records)
    session_counts = records.attendance_log.groupBy("course").agg(
        F.expr("size(collect_set(session_label)) AS all_sessions")
    )
    module_counts = records.submissions.groupBy("course").agg(
        F.expr("size(collect_set(module_name)) AS all_modules")
    )
    course_totals = session_counts.join(module_counts, "course", "full")
    return engagement.join(
        broadcast_if_small(course_totals), "course", "left"
    ).selectExpr(
        *LEARNER_KEY,
        "coalesce(pct_completed / 100, 0) AS completion",
        "coalesce(sessions / all_sessions, 0) AS attendance",
        "coalesce(modules / all_modules, 0) AS participation",
    )


def _snap_to_grid(measure: str) -> Column:
    """Round to the nearest grid point. Values above 1, which only come from faulty exports, use a log scale."""
    value = F.least(measure, F.lit(1e9))
    return F.when(value <= 1, F.round(value * _GRID_STEPS) / _GRID_STEPS).otherwise(
        F.exp(F.round(F.ln(value), 1))
    )
