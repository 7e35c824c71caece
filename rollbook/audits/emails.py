"""Audits for learners who are missing from reports because emails are joined on exact match."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.text import folded
from rollbook.operators import LEARNER_KEY
from rollbook.operators.columns import union_by_name
from rollbook.operators.rosters import count_groups
from rollbook.plans.records import Records, Source
from rollbook.scaling.joins import splittable_join
from rollbook.storage import materialize

_NUM_SEGMENTS = 4


def roster_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Find learners who are enrolled but in no group, or on a roster but not enrolled.

    ``near_match`` is an email from the other side that differs only in case or surrounding spaces, if one exists.
    """
    records = Records.open(spark, source)
    learners_df = (
        records.enrolled.selectExpr(*LEARNER_KEY, "true AS enrolled")
        .join(count_groups(records.rosters), LEARNER_KEY, "full")
        .fillna({"enrolled": False, "group_count": 0})
        .withColumn("address", folded("email"))
    )
    variants_df = learners_df.groupBy("course", "address").agg(
        F.expr("min(if(enrolled, email, NULL)) AS as_enrolled"),
        F.expr("min(if(group_count > 0, email, NULL)) AS as_rostered"),
    )
    return splittable_join(
        learners_df.where("NOT enrolled OR group_count = 0"),
        variants_df,
        ["course", "address"],
    ).selectExpr(
        *LEARNER_KEY,
        "if(enrolled, 'no_group', 'not_enrolled') AS finding",
        "group_count",
        "if(enrolled, as_rostered, as_enrolled) AS near_match",
    )


def unmatched_emails(spark: SparkSession, source: Source) -> DataFrame:
    """Find check-in, submission and credential emails that match no enrolled learner, and suggest matches."""
    records = Records.open(spark, source).prepared(
        "current_exports", "sessions", "modules", "credentials"
    )
    source_dfs = {
        "enrolments": records.progress,
        "check_ins": records.attendance_log,
        "submissions": records.submissions,
        "credentials": records.credentials,
    }
    email_counts_df = materialize(
        union_by_name(
            df.selectExpr(*LEARNER_KEY, f"true AS {name}")
            for name, df in source_dfs.items()
        )
        .where("email <> ''")
        .groupBy(LEARNER_KEY)
        .agg(*(F.count(name).alias(name) for name in source_dfs))
    )
    unmatched_df = email_counts_df.where("enrolments = 0").drop("enrolments")
    return unmatched_df.join(
        find_nearest_emails(unmatched_df, email_counts_df.where("enrolments > 0")),
        LEARNER_KEY,
        "left",
    )


def find_nearest_emails(unknown_df: DataFrame, known_df: DataFrame) -> DataFrame:
    """Match each unknown ``(course, email)`` to the course's nearest known email within edit distance 1, ignoring case.

    Uses an equi-join on patterns instead of pairwise comparison. Each known email is indexed by its exact value
    and by every single-character wildcard substitution, keeping only the smallest email per pattern. Each unknown
    email is looked up by its exact value, every single-character deletion, and every wildcard insertion or
    substitution. This finds every match at a cost proportional to email length, however similar the emails are.

    A single edit affects only one segment of an email, so the remainder serves as a blocking key. Patterns are
    generated only for the few segments whose blocking key occurs on both sides.
    """
    known_keys_df = _build_segment_blocking_keys(known_df, "array(0)")
    unknown_keys_df = _build_segment_blocking_keys(unknown_df, "array(-1, 0, 1)")
    index_df = (
        _split_at_edit_positions(known_keys_df, unknown_keys_df)
        .selectExpr(
            "course",
            "email",
            "if(cut = 0, '=' || address, cut || '?' || before || after) AS pattern",
        )
        .groupBy(*_hash_pattern("course", "pattern"))
        .agg(F.min("email").alias("suggested_email"))
    )
    probe_df = _split_at_edit_positions(unknown_keys_df, known_keys_df).selectExpr(
        *LEARNER_KEY,
        """CASE WHEN growth = 1 THEN (cut + 1) || '?' || address
                WHEN growth = -1 OR cut = 0 THEN '=' || before || after
                ELSE cut || '?' || before || after END AS pattern""",
        "int(growth = 1 OR cut > 0) AS edits",
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it would broadcast the patterns.
    return (
        probe_df.select(*_hash_pattern("course", "pattern"), *LEARNER_KEY, "edits")
        .join(index_df.hint("merge"), ["digest_0", "digest_1"])
        .groupBy(LEARNER_KEY)
        .agg(F.min(F.struct("edits", "suggested_email")).alias("best"))
        .select(*LEARNER_KEY, "best.suggested_email", "best.edits")
    )


def _build_segment_blocking_keys(
    emails_df: DataFrame, length_deltas_expr: str
) -> DataFrame:
    """Build a blocking key (``rest``) per length delta (``growth``) and segment by hashing the text outside the segment.

    Segment boundaries are those of a known email whose length differs by that delta.
    """
    return (
        emails_df.select(
            *LEARNER_KEY,
            folded("email").alias("address"),
            F.explode(F.expr(length_deltas_expr)).alias("growth"),
        )
        .selectExpr(
            "*",
            "length(address) + growth AS size",
            f"explode(sequence(1, {_NUM_SEGMENTS})) AS segment",
        )
        .selectExpr(
            "*",
            f"int((segment - 1) * size div {_NUM_SEGMENTS}) AS start",
            f"int(segment * size div {_NUM_SEGMENTS}) AS stop",
        )
        .selectExpr(
            "*",
            "xxhash64(course, size, segment, left(address, start), right(address, size - stop)) AS rest",
        )
    )


def _split_at_edit_positions(keys_df: DataFrame, other_keys_df: DataFrame) -> DataFrame:
    """Split each email around every character in or adjacent to a segment whose blocking key occurs on both sides.

    ``cut`` is the 1-based position of the removed character, or 0 if none is removed.
    """
    positions_expr = (
        "sequence(least(start, length(address)), least(stop + 1, length(address)))"
    )
    return (
        splittable_join(
            keys_df, other_keys_df.select("rest").distinct().hint("merge"), ["rest"]
        )
        .selectExpr("*", f"explode(array_prepend({positions_expr}, 0)) AS cut")
        .selectExpr(
            "*", "left(address, cut - 1) AS before", "substr(address, cut + 1) AS after"
        )
    )


def _hash_pattern(*columns: str) -> list[Column]:
    """Hash a pattern into two 64-bit columns, so the shuffle key has a fixed size regardless of email length."""
    return [
        F.xxhash64(F.lit(seed), *columns).alias(f"digest_{seed}") for seed in range(2)
    ]
