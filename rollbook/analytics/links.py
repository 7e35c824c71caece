"""Membership overlap between groups, and identity resolution across email addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.text import folded
from rollbook.operators import LEARNER_KEY
from rollbook.plans.records import Records, Source
from rollbook.scaling.components import connected_components
from rollbook.scaling.joins import get_shuffle_partitions, splittable_join
from rollbook.storage import materialize


def group_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Return the pairs of groups in a course whose reports share learners, with their Jaccard index."""
    members = materialize(
        Records.open(spark, source).members.select("course", "group_name", "email")
    )
    group_sizes = members.groupBy("course", "group_name").count()
    pairs = count_shared_members(members)
    for side in ("a", "b"):
        join_keys = ["course", f"group_{side}"]
        pairs = splittable_join(
            pairs, group_sizes.toDF(*join_keys, f"size_{side}"), join_keys
        )
    return pairs.selectExpr(
        "course",
        "group_a",
        "group_b",
        "shared",
        "size_a",
        "size_b",
        "shared / (size_a + size_b - shared) AS jaccard",
    )


def count_shared_members(members: DataFrame, tile_size: int = 500) -> DataFrame:
    """Count the learners shared by each pair of groups in a course.

    Learners are never paired, so cost is linear in group size. Learners with the same set of groups are
    collapsed into one weighted representative, so every generated pair appears in the result. Sets of more
    than ``tile_size`` groups are split into square tiles to spread the self-join across tasks.
    """
    digests = [
        F.bit_xor(F.xxhash64(F.lit(seed), "group_name")).alias(f"digest_{seed}")
        for seed in range(2)
    ]
    representatives = (
        members.groupBy(LEARNER_KEY)
        .agg(F.count("*").alias("groups"), *digests)
        .where("groups > 1")
        .groupBy("course", "groups", "digest_0", "digest_1")
        .agg(F.min("email").alias("email"), F.count("*").alias("learners"))
        .select(
            *LEARNER_KEY, "learners", F.ceil(F.col("groups") / tile_size).alias("bands")
        )
    )
    banded = splittable_join(members, representatives, LEARNER_KEY).selectExpr(
        "*",
        "pmod(xxhash64(group_name), bands) AS band",
        "explode(sequence(0, bands - 1)) AS other_band",
    )
    tile_keys = [*LEARNER_KEY, "band_a", "band_b"]
    left = banded.selectExpr(
        *LEARNER_KEY,
        "band AS band_a",
        "other_band AS band_b",
        "group_name AS group_a",
        "learners",
    )
    right = banded.selectExpr(
        *LEARNER_KEY, "other_band AS band_a", "band AS band_b", "group_name AS group_b"
    )
    return (
        left.repartition(get_shuffle_partitions(members), *tile_keys)
        .join(right.hint("merge"), tile_keys)
        .where("group_a < group_b")
        .groupBy("course", "group_a", "group_b")
        .agg(F.sum("learners").alias("shared"))
    )


def group_families(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster groups into families: connected components of groups linked by shared members, across all courses."""
    rosters = Records.open(spark, source).rosters
    # Rows with an invalid email become self-loops, so a group with no valid emails still gets a vertex.
    edges = rosters.selectExpr(
        "'g' || group_name AS source",
        "if(contains(email, '@'), 'e' || email, 'g' || group_name) AS target",
    )
    vertices = connected_components(edges).selectExpr(
        "component",
        "if(startswith(vertex, 'g'), substr(vertex, 2), NULL) AS group_name",
    )
    families = vertices.groupBy("component").agg(
        F.expr("min(group_name) AS family"),
        F.expr("count(group_name) AS family_groups"),
        F.expr("count_if(group_name IS NULL) AS family_learners"),
    )
    return splittable_join(
        vertices.where("group_name IS NOT NULL"), families, ["component"]
    ).drop("component")


def learner_identities(
    spark: SparkSession, source: Source, max_names: int = 5
) -> DataFrame:
    """Resolve identities by transitively linking email addresses used under the same name in the same course.

    An address with more than ``max_names`` names is treated as shared (e.g. a kiosk) and excluded from linking.
    Addresses connect to a name vertex instead of to each other, which avoids a pair explosion on common names.
    """
    records = Records.open(spark, source).prepared("current_exports", "sessions")
    columns = ["course", "email", "first_name", "last_name"]
    first_name = folded("first_name")
    last_name = folded("last_name")
    email_names = materialize(
        records.progress.select(columns)
        .union(records.attendance_log.select(columns))
        .where("contains(email, '@')")
        .select(
            folded("email").alias("address"),
            "course",
            F.when(
                (first_name != "") & (last_name != ""),
                F.to_json(F.array(first_name, last_name)),
            ).alias("name"),
        )
        .distinct()
    )
    addresses = email_names.groupBy("address").agg(
        (F.count_distinct("name") > max_names).alias("shared")
    )
    edges = splittable_join(
        email_names.where("name IS NOT NULL"),
        addresses.where("shared"),
        ["address"],
        "left_anti",
    )
    components = (
        connected_components(
            edges.selectExpr(
                "'a' || address AS source", "'n' || name || course AS target"
            )
        )
        .where("startswith(vertex, 'a')")
        .selectExpr("substr(vertex, 2) AS address", "component")
    )
    identities = components.groupBy("component").agg(
        F.expr("min(address) AS person"), F.expr("count(*) AS addresses")
    )
    return addresses.join(
        splittable_join(components, identities, ["component"]), "address", "left"
    ).selectExpr(
        "address",
        "coalesce(person, address) AS person",
        "coalesce(addresses, 1) AS addresses",
        "shared",
    )


def credited_attendance(spark: SparkSession, source: Source) -> DataFrame:
    """Count each enrolled learner's sessions under their own email and across all their linked addresses.

    No sessions are credited through a shared address, or when multiple learners in a course resolve to one person.
    """
    records = Records.open(spark, source)
    identities = materialize(
        learner_identities(spark, records)
        .where("NOT shared")
        .select("address", "person")
    )
    attendees = records.attendees

    def group_by_person(learners: DataFrame) -> GroupedData:
        with_address = learners.withColumn("address", folded("email"))
        return splittable_join(with_address, identities, ["address"]).groupBy(
            "course", "person"
        )

    enrolments = group_by_person(records.enrolled).agg(
        F.min("email").alias("email"), F.count("*").alias("claims")
    )
    attended_sessions = attendees.select(
        *LEARNER_KEY, F.explode("sessions").alias("session_label")
    )
    session_counts = group_by_person(attended_sessions).agg(
        F.count_distinct("session_label").alias("credited")
    )
    return (
        records.enrolled.join(attendees, LEARNER_KEY, "left")
        .join(
            enrolments.where("claims = 1").join(session_counts, ["course", "person"]),
            LEARNER_KEY,
            "left",
        )
        .selectExpr(
            *LEARNER_KEY,
            "coalesce(attendance_count, 0) AS own_sessions",
            "coalesce(credited, attendance_count, 0) AS credited_sessions",
        )
    )
