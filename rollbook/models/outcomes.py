"""Early-warning models that predict a learner's outcome from the first five weeks of a course."""

from __future__ import annotations

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.models import LATEST_TERM
from rollbook.models.saved import train_or_load_model
from rollbook.operators import LEARNER_KEY
from rollbook.operators.credentials import credential_states
from rollbook.operators.progress import enrolled_learners, scan_progress
from rollbook.plans.outputs import OutputDir
from rollbook.plans.records import Records, Source
from rollbook.scaling.lookups import create_local_df, broadcast_if_small
from rollbook.storage import materialize

EARLY_CUTOFF_DAYS = 35
FEATURE_COLUMNS = [
    "early_pct",
    "attendance",
    "modules",
    "no_pct",
    "attendance_without_pct",
    "modules_without_pct",
]

# Round scores so that they don't depend on the order of floating-point summation.
_DECIMALS = 6
_L2_PENALTY = 1e-3


def credential_prediction(
    spark: SparkSession,
    source: Source,
    output_dir: OutputDir = None,
    term: str = LATEST_TERM,
    train: bool = True,
) -> DataFrame:
    """Predict the probability that each learner in a term is issued a credential, using logistic regression.

    Courses with an empty credential sheet provide no labels and are excluded from training.
    """
    records = Records.open(spark, source)
    features_df = build_early_features(records)
    in_term = F.col("course").contains(term)

    def fit() -> PipelineModel:
        nonempty_sheets = (
            records.table("credential_rows")
            .selectExpr("sheet_url AS credential_url")
            .distinct()
        )
        train_df = (
            features_df.where(~in_term)
            .join(
                broadcast_if_small(
                    records.courses.join(nonempty_sheets, "credential_url").select(
                        "course"
                    )
                ),
                "course",
            )
            .join(credential_states(records.credentials), LEARNER_KEY, "left")
            .withColumn("label", F.expr("double(issued IS true)"))
        )
        return _fit(
            GeneralizedLinearRegression(family="binomial", regParam=_L2_PENALTY),
            train_df,
        )

    model = train_or_load_model(spark, output_dir, "credentials", train, fit)
    return model.transform(features_df.where(in_term)).select(
        *LEARNER_KEY, F.round("prediction", _DECIMALS).alias("probability")
    )


def completion_forecast(
    spark: SparkSession,
    source: Source,
    output_dir: OutputDir = None,
    term: str = LATEST_TERM,
    train: bool = True,
) -> DataFrame:
    """Forecast the final completion percentage of each learner in a term, using linear regression."""
    features_df = build_early_features(Records.open(spark, source))
    in_term = F.col("course").contains(term)

    def fit() -> PipelineModel:
        train_df = features_df.where(~in_term).where("pct_completed IS NOT NULL")
        labelled_df = train_df.withColumn(
            "label", F.expr("least(pct_completed, 100) / 100")
        )
        return _fit(
            GeneralizedLinearRegression(family="gaussian", regParam=_L2_PENALTY),
            labelled_df,
        )

    model = train_or_load_model(spark, output_dir, "completion", train, fit)
    return model.transform(features_df.where(in_term)).selectExpr(
        *LEARNER_KEY,
        f"round(100 * least(greatest(prediction, 0), 1), {_DECIMALS}) AS forecast_pct",
    )


def build_early_features(records: Records) -> DataFrame:
    """Return each enrolled learner's ``FEATURE_COLUMNS`` as of the cutoff, plus their current ``pct_completed``.

    A course's cutoff is five weeks after its first check-in; courses with no check-ins are excluded. No data
    from after the cutoff leaks into the features. For learners missing from the early exports, interaction
    terms give attendance and modules separate coefficients.
    """
    records.prepared("current_exports", "sessions", "modules")
    cutoffs = broadcast_if_small(
        records.attendance_log.groupBy("course", "session_label")
        .agg(F.min("checked_in_at").alias("opened_at"))
        .groupBy("course")
        .agg(
            F.expr(f"min(opened_at) + INTERVAL {EARLY_CUTOFF_DAYS} DAYS AS cutoff"),
            F.collect_list("opened_at").alias("openings"),
        )
        .where("cutoff IS NOT NULL")
        .selectExpr(
            "course",
            "cutoff",
            "size(filter(openings, time -> time < cutoff)) AS sessions_held",
        )
    )

    def count_distinct_before_cutoff(
        df: DataFrame, time_col: str, value_col: str, output_col: str
    ) -> DataFrame:
        early_df = df.join(cutoffs, "course").where(F.col(time_col) < F.col("cutoff"))
        return early_df.groupBy(LEARNER_KEY).agg(
            F.size(F.collect_set(value_col)).alias(output_col)
        )

    early_exports = broadcast_if_small(
        records.exports.join(cutoffs, "course").where("saved_at < cutoff")
    )
    early_progress = enrolled_learners(
        scan_progress(records.table("progress_rows"), early_exports)
    )
    return materialize(
        records.enrolled.join(cutoffs, "course")
        .join(
            early_progress.withColumnRenamed("pct_completed", "pct"),
            LEARNER_KEY,
            "left",
        )
        .join(
            count_distinct_before_cutoff(
                records.attendance_log, "checked_in_at", "session_label", "came"
            ),
            LEARNER_KEY,
            "left",
        )
        .join(
            count_distinct_before_cutoff(
                records.submissions, "submitted_ts", "module_name", "answered"
            ),
            LEARNER_KEY,
            "left",
        )
        .selectExpr(
            *LEARNER_KEY,
            "pct_completed",
            "least(coalesce(pct, 0), 100) / 100 AS early_pct",
            "coalesce(came, 0) / sessions_held AS attendance",
            "double(coalesce(answered, 0)) AS modules",
            "double(pct IS NULL) AS no_pct",
        )
        .selectExpr(
            "*",
            "no_pct * attendance AS attendance_without_pct",
            "no_pct * modules AS modules_without_pct",
        )
    )


def _fit(estimator: Estimator, train_df: DataFrame) -> PipelineModel:
    """Fit the pipeline, adding all-zero rows labelled 0 and 1 as a prior so that the fit is always well defined."""
    train_df = materialize(train_df.select(*FEATURE_COLUMNS, "label"))
    zero_features = [0.0] * len(FEATURE_COLUMNS)
    prior_df = create_local_df(
        train_df.sparkSession,
        [(*zero_features, 0.0), (*zero_features, 1.0)],
        train_df.schema,
    )
    stages = [
        VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features"),
        estimator,
    ]
    return Pipeline(stages=stages).fit(train_df.union(prior_df))
