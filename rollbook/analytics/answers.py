"""Per-question analysis of survey answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.text import folded
from rollbook.functions.times import seconds_between
from rollbook.operators.surveys import TAB_KEY, answers_by_question, tab_questions
from rollbook.plans.records import Records, Source
from rollbook.scaling.lookups import broadcast_if_small
from rollbook.scaling.ordering import with_previous_row

_ANSWER_GROUP_KEYS = ["module_name", "question"]
_BUCKET_BITS = 9


def question_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize answers per course and question: response count, distinct count, mode and mean length."""
    records = Records.open(spark, source)
    return (
        answers_by_question(records.latest_submissions, records.modules)
        .groupBy("course", "column_name", F.expr("nullif(trim(answer), '') AS answer"))
        .agg(F.count("*").alias("times"))
        .selectExpr("*", "if(answer IS NULL, 0, times) AS given")
        .groupBy("course", "column_name")
        .agg(
            F.expr("sum(times) AS submissions"),
            F.expr("sum(given) AS answered"),
            F.expr("count(answer) AS distinct_answers"),
            F.expr("min(struct(-given, answer)).answer AS top_answer"),
            F.expr("max(given) AS top_count"),
            F.expr(
                "try_divide(sum(given * length(answer)), sum(given)) AS mean_length"
            ),
        )
    )


def frequent_answers_approx(
    spark: SparkSession, source: Source, min_percent: float = 2
) -> DataFrame:
    """Return answers that make up at least ``min_percent`` percent of a question's answers, across all courses.

    Most answers are unique free text, so counting them directly would shuffle every text. The first pass counts
    only a few hundred hash buckets per question. An answer can be frequent only if its bucket is, so the second
    pass counts just the answers in frequent buckets. There are no false negatives, and ``estimate`` is exact.
    """
    records = Records.open(spark, source)
    answers = (
        answers_by_question(records.submissions, records.modules)
        .where("trim(answer) <> ''")
        .select(*_ANSWER_GROUP_KEYS, folded("answer").alias("answer"))
        .withColumn("bucket", F.shiftright(F.xxhash64("answer"), 64 - _BUCKET_BITS))
    )
    is_frequent = F.col("count") * 100 >= F.col("total") * min_percent
    frequent_buckets = broadcast_if_small(
        answers.groupBy(*_ANSWER_GROUP_KEYS, "bucket")
        .count()
        .withColumn(
            "total", F.sum("count").over(Window.partitionBy(_ANSWER_GROUP_KEYS))
        )
        .where(is_frequent)
        .drop("count")
    )
    return (
        answers.join(frequent_buckets, [*_ANSWER_GROUP_KEYS, "bucket"])
        .groupBy(*_ANSWER_GROUP_KEYS, "answer", "total")
        .count()
        .where(is_frequent)
        .withColumnRenamed("count", "estimate")
    )


def answer_revisions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the answers that learners changed when resubmitting a module."""
    records = Records.open(spark, source)
    partition_cols = [*TAB_KEY, "email"]
    order_cols = ["submitted_ts", "row_id"]
    submissions = records.submissions.where("submitted_ts IS NOT NULL").select(
        *partition_cols, *order_cols, "answers"
    )
    return (
        with_previous_row(submissions, partition_cols, order_cols, ["answers"])
        .where("previous.answers <> answers")
        .selectExpr("*", "posexplode(answers) AS (position, new_answer)")
        .selectExpr(
            "*",
            "position + 1 AS question_no",
            "previous.answers[position] AS old_answer",
        )
        .where("old_answer <> new_answer")
        .join(tab_questions(records.modules), [*TAB_KEY, "question_no"])
        .select(
            "course",
            "row_id",
            "question_no",
            F.col("previous.row_id").alias("previous_row_id"),
            "module_name",
            "email",
            "question",
            "old_answer",
            "new_answer",
            seconds_between(
                F.col("previous.submitted_ts"), F.col("submitted_ts")
            ).alias("seconds_between"),
        )
    )
