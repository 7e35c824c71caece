"""Funnel, pace and path analysis for a course's survey modules."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.times import seconds_between
from rollbook.operators import LEARNER_KEY
from rollbook.operators.surveys import LEARNER_MODULE_KEY
from rollbook.plans.records import Records, Source
from rollbook.scaling.lookups import broadcast_if_small

SECONDS_PER_HOUR = 3_600

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def module_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Count, per module, the enrolled learners who answered it, answered every module up to it, and stopped at it."""
    records = Records.open(spark, source).prepared("current_exports", "modules")
    course_window = Window.partitionBy("course")
    steps = broadcast_if_small(
        records.modules.groupBy("course", "module_name")
        .agg(F.min("tab_no").alias("tab_no"))
        .withColumn(
            "step_no",
            F.row_number().over(course_window.orderBy("tab_no", "module_name")),
        )
    )
    answered_steps = (
        records.submissions.join(steps, ["course", "module_name"])
        .groupBy(LEARNER_KEY)
        .agg(F.sort_array(F.collect_set("step_no")).alias("steps"))
    )
    # Enrolment is step 0. A learner has skipped no earlier step if a step's number equals its array index.
    step_counts = (
        records.enrolled.join(answered_steps, LEARNER_KEY, "left")
        .selectExpr(
            "course",
            "posexplode(concat(array(0), coalesce(steps, array()))) AS (place, step_no)",
            "steps",
        )
        .groupBy("course", "step_no")
        .agg(
            F.expr("count(*) AS answered"),
            F.expr("count_if(place = step_no) AS answered_all"),
            F.expr("count_if(place = size(steps)) AS stopped_here"),
        )
    )
    return (
        step_counts.join(steps, ["course", "step_no"], "full")
        .withColumn("enrolled", F.max("answered").over(course_window))
        .where("step_no > 0")
        .fillna(0)
        .select(
            "course",
            "module_name",
            "step_no",
            "enrolled",
            "answered",
            "answered_all",
            "stopped_here",
        )
    )


def module_pace_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate quantiles of the hours from a learner's first submission in a course to their first in each module."""
    first_submitted_at = F.min("reached_at").over(Window.partitionBy(LEARNER_KEY))
    return (
        _get_first_submissions(Records.open(spark, source).submissions)
        .withColumn(
            "hours",
            seconds_between(first_submitted_at, F.col("reached_at")) / SECONDS_PER_HOUR,
        )
        .groupBy("course", "module_name")
        .agg(
            F.count("*").alias("learners"),
            F.percentile_approx("hours", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY).alias(
                "hours"
            ),
        )
        .selectExpr(
            "* EXCEPT (hours)",
            "hours[0] AS p50_hours",
            "hours[1] AS p90_hours",
            "hours[2] AS p99_hours",
        )
    )


def module_path_outlook(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the probability of reaching a credential request from each module, based on observed transitions.

    Learner paths are aggregated into transition counts between modules. These define an absorbing Markov
    chain per course, whose size depends on the number of modules and not on the number of learners.
    """
    records = Records.open(spark, source)
    goal_module = records.rules.request_module
    path_window = Window.partitionBy(LEARNER_KEY).orderBy("reached_at", "module_name")
    at_goal = F.col("module_name") == goal_module
    transitions = (
        _get_first_submissions(records.submissions)
        .withColumns(
            {
                "next_module": F.when(
                    ~at_goal, F.lead("module_name").over(path_window)
                ),
                "goals_before": F.count_if(at_goal).over(
                    path_window.rowsBetween(Window.unboundedPreceding, -1)
                ),
            }
        )
        .where("goals_before = 0")
        .groupBy("course", "module_name", "next_module")
        .agg(F.count("*").alias("paths"))
    )

    def solve_markov_chain(course_transitions: pd.DataFrame) -> pd.DataFrame:
        source_indices, modules = pd.factorize(
            course_transitions["module_name"], sort=True
        )
        # A null next_module (end of path) maps to index -1, which is the extra last column.
        counts = np.zeros((len(modules), len(modules) + 1), np.int64)
        counts[
            source_indices, modules.get_indexer(course_transitions["next_module"])
        ] = course_transitions["paths"]
        visits = counts.sum(axis=1)
        transition_matrix = counts[:, :-1] / visits[:, None]
        is_goal = np.asarray(modules == goal_module)
        can_reach_goal = is_goal
        for _ in modules:
            can_reach_goal = is_goal | (transition_matrix @ can_reach_goal > 0)
        absorption_probs = np.linalg.solve(
            np.eye(len(modules)) - transition_matrix, is_goal
        ).clip(0, 1)
        return pd.DataFrame(
            {
                "course": course_transitions["course"].iloc[0],
                "module_name": modules,
                "visits": visits,
                "exits": counts[:, -1],
                "request_chance": np.select(
                    [is_goal, can_reach_goal], [1.0, absorption_probs], 0.0
                ),
            }
        )

    return transitions.groupBy("course").applyInPandas(
        solve_markov_chain,
        "course string, module_name string, visits bigint, exits bigint, request_chance double",
    )


def _get_first_submissions(submissions: DataFrame) -> DataFrame:
    first_submissions = submissions.groupBy(LEARNER_MODULE_KEY).agg(
        F.min("submitted_ts").alias("reached_at")
    )
    return first_submissions.where("reached_at IS NOT NULL")
