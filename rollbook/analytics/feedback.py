"""Partner reports on the course ratings, profiles and reflections of learners who belong to a group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.analytics.activity import TOTAL_LABEL
from rollbook.functions.answers import eligibility_flag
from rollbook.operators import LEARNER_KEY, surveys
from rollbook.plans.records import Records, Source
from rollbook.scaling.joins import splittable_join

NO_ANSWER_LABEL = "(none)"


def feedback_ratings(spark: SparkSession, source: Source) -> DataFrame:
    """Return each group's mean course rating alongside the course-wide mean, which counts each learner once."""
    records = Records.open(spark, source).prepared("current_exports", "modules")
    rules = records.rules
    feedback = surveys.with_rating(
        records.submissions_to(rules.feedback_module), records.modules, rules
    )
    ratings = (
        surveys.current_submission(feedback, "rating")
        .where("rating IN ('1', '2', '3', '4', '5')")
        .selectExpr(*LEARNER_KEY, "int(rating) AS rating")
    )
    course_means = (
        records.grouped_learners.join(ratings, LEARNER_KEY)
        .groupBy("course")
        .agg(F.avg("rating").alias("course_mean"))
    )
    group_means = (
        splittable_join(records.members, ratings, LEARNER_KEY, "left")
        .groupBy("course", "group_name")
        .agg(
            F.expr("count(*) AS learners"),
            F.expr("count(rating) AS ratings"),
            F.expr("count_if(rating >= 4) AS high_ratings"),
            F.expr("avg(rating) AS mean_rating"),
        )
    )
    return splittable_join(group_means, course_means, ["course"], "left")


def cohort_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Count grouped learners, and those eligible for the extended survey, by course, study level and residency.

    All subtotals are included. ``totalled`` is the grouping ID bitmask of the rolled-up columns (4, 2 and 1 in order).
    """
    records = Records.open(spark, source).prepared("current_exports", "modules")
    rules = records.rules
    welcome = surveys.with_eligibility(
        records.submissions_to(rules.welcome_module), records.modules, rules
    )
    profiles = surveys.current_submission(
        welcome, "study_level", "residency", "eligible"
    )
    answer_cols = ("study_level", "residency")
    return (
        records.grouped_learners.join(profiles, LEARNER_KEY, "left")
        .withColumns(
            {
                name: F.when(F.col(name) != "", F.col(name)).otherwise(NO_ANSWER_LABEL)
                for name in answer_cols
            }
        )
        .withColumn("flag", eligibility_flag(F.col("course"), F.col("eligible"), rules))
        .cube("course", *answer_cols)
        .agg(
            F.expr("int(grouping_id()) AS totalled"),
            F.expr("count(*) AS learners"),
            F.expr("count_if(flag = 'Yes') AS eligible"),
        )
        .select("totalled", "course", *answer_cols, "learners", "eligible")
        .fillna(TOTAL_LABEL)
    )


def quotable_reflections(
    spark: SparkSession, source: Source, places: int = 3
) -> DataFrame:
    """Return each group's longest reflections whose authors consented to being quoted in the same submission."""
    records = Records.open(spark, source).prepared("current_exports", "modules")
    rules = records.rules
    reflections = (
        surveys.filter_reflective_modules(records.submissions, rules)
        .transform(surveys.with_combined_answers, records.modules, rules)
        .transform(surveys.with_consent, records.modules, rules)
        .withColumn("reflection", F.when(F.col("consent"), F.trim("concat_answers")))
    )
    quotable = surveys.current_submission(reflections, "reflection").where(
        "reflection <> ''"
    )
    # Spark keeps only the top N rows per group in each task before shuffling for this window.
    rank_window = Window.partitionBy("course", "group_name").orderBy(
        F.length("reflection").desc(), "row_id"
    )
    return (
        splittable_join(records.members, quotable, LEARNER_KEY)
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= places)
        .select(
            "course",
            "group_name",
            "place",
            "email",
            "module_name",
            "row_id",
            "reflection",
        )
    )
