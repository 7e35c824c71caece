"""Parsing of the platform's email notices that an export is ready."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.notices import extract_link, subject_course
from rollbook.functions.text import text_after, title_case
from rollbook.rules import DEFAULT_RULES, Rules
from rollbook.sources.mail import scan_messages


def parse_notices(mailbox: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row per unread notice, with its link, export name and course validation result.

    Every step is stateless and per-message, so this works on both batch and streaming DataFrames.
    """
    return _read(filter_export_messages(_scan_unread_messages(mailbox), rules), rules)


def parse_unread_messages(
    mailbox: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Like ``parse_notices``, but keep every unread message and add the flags ``is_notice`` and ``unreadable``.

    A message is unreadable if parsing fails or finds neither a sender nor a subject.
    """
    flags = {
        "is_notice": _is_notice(rules).eqNullSafe(True),
        "unreadable": F.isnull(F.coalesce("sender", "subject")),
    }
    return _read(_scan_unread_messages(mailbox).withColumns(flags), rules)


def filter_export_messages(
    messages: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Keep the unread messages from the platform whose subject mentions an export."""
    return messages.where(_is_notice(rules))


def _is_notice(rules: Rules) -> Column:
    is_from_platform = F.lower("sender").contains(rules.notice_sender)
    return (
        ~F.col("seen")
        & is_from_platform
        & F.lower("subject").contains(rules.notice_subject_word)
    )


def _scan_unread_messages(mailbox: DataFrame) -> DataFrame:
    return scan_messages(mailbox.where("seen IS NULL OR NOT seen"))


def _read(messages: DataFrame, rules: Rules) -> DataFrame:
    return check_export_course(classify_exports(with_links(messages), rules))


def with_links(messages: DataFrame) -> DataFrame:
    """Replace ``bodies`` with the first ``link`` found and ``linked_parts``, the number of bodies with a link."""
    links = F.array_compact(F.transform("bodies", extract_link))
    return messages.withColumn("links", links).selectExpr(
        "* EXCEPT (seen, sender, bodies, links)",
        "get(links, 0) AS link",
        "size(links) AS linked_parts",
    )


def classify_exports(notices: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Read a subject like ``Export ready: {type} for {name}``.

    Adds ``kind`` (users, survey, course, group or unknown), ``report_type``, ``report_name`` and the
    ``file_name`` under which the export is stored.
    """
    subject = F.lower("subject")
    description = text_after(subject, ": ")
    export_name = text_after(description, " for ")
    report_type = F.col("report_type")
    kind = F.col("kind")
    base_file_name = F.concat(report_type, F.lit("_"), "report_name", F.lit(".csv"))
    return (
        notices.withColumns(
            {
                "report_type": title_case(F.substring_index(description, " for ", 1)),
                "report_name": title_case(export_name),
            }
        )
        .withColumn(
            "kind",
            F.when(report_type == "Users", "users")
            .when(export_name.isNull(), "unknown")
            .when(subject.contains("survey results"), "survey")
            .when(export_name == F.lower("course"), "course")
            .otherwise("group"),
        )
        .withColumns(
            {
                "report_type": F.when(kind != "unknown", report_type),
                "file_name": F.when(kind == "users", "User Report.csv")
                .when(
                    kind == "group",
                    F.concat(F.lit(f"{rules.roster_file_prefix}_"), base_file_name),
                )
                .otherwise(base_file_name),
            }
        )
    )


def check_export_course(notices: DataFrame) -> DataFrame:
    """Add ``named_course`` and ``wrong_course``, true for a survey export that doesn't name its course.

    Such a notice shows that the mailbox holds another course's exports, whose rosters would otherwise
    replace this course's.
    """
    return notices.withColumn("named_course", subject_course("subject")).selectExpr(
        "*",
        "contains(subject, 'Survey Results') AND NOT named_course <=> course AS wrong_course",
    )


def stopped_courses(notices: DataFrame) -> DataFrame:
    """Return the courses with a ``wrong_course`` notice, whose mail cannot be trusted."""
    return notices.where("wrong_course").select("course").distinct()


def latest_export(notices: DataFrame, excluded_courses: DataFrame) -> DataFrame:
    """Build the manifest: the latest valid notice per course and file name, with a count of those it supersedes."""
    return (
        notices.where("link IS NOT NULL AND kind <> 'unknown'")
        .join(excluded_courses, "course", "left_anti")
        .groupBy("course", "file_name")
        .agg(
            F.expr("max(struct(received_at, message_id, kind, link)) AS newest"),
            F.expr("count(*) - 1 AS superseded"),
        )
        .select(
            "course",
            "file_name",
            "newest.kind",
            "newest.message_id",
            "newest.received_at",
            "newest.link",
            "superseded",
        )
    )
