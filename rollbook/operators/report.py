"""The master report, which joins progress, groups, attendance, answers and credentials.

Each course's report has its own schema of a hundred or more columns. Rows for all courses are still
built in one query plan, using a nested schema with an array of sessions and a map of submissions. ``layout``
flattens these into an array of cells, which is expanded into columns only at write time.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.answers import eligibility_flag
from rollbook.operators import LEARNER_KEY
from rollbook.operators.attendance import attach_attendance
from rollbook.operators.credentials import attach_credentials
from rollbook.operators.further import normalize_extra_cells
from rollbook.operators.progress import pack_extra_cells
from rollbook.operators.surveys import (
    LEARNER_MODULE_KEY,
    latest_submission,
    rating_heading_predicate,
    recency_key,
    with_eligibility,
)
from rollbook.rules import DEFAULT_RULES, Rules
from rollbook.scaling.joins import (
    get_shuffle_partitions,
    apply_bloom_filter,
    splittable_join,
)
from rollbook.scaling.lookups import broadcast_if_small
from rollbook.scaling.ordering import number_rows
from rollbook.sources.tables import PROGRESS_HEADINGS
from rollbook.storage import materialize

MAX_TASK_ROWS = 20_000
MAX_UNSKEWED_ROWS = 1_000

# Columns common to every course's report, which jobs return.
SUMMARY_COLUMNS = [
    "course",
    "email",
    "group_name",
    "first_name",
    "last_name",
    "credential_status",
    "notes",
    "last_sign_in",
    "requested_at",
    "company",
    "attendance_count",
    "pct_completed",
    "rating",
    "eligibility",
]

# Sorting by hash first clusters a learner's rows without comparing long, similar strings.
_HASHED_LEARNER_KEY = ["learner_hash", *LEARNER_KEY]
_FORM_COLUMNS = ["token", "first_name", "last_name", "submitted_at"]


def build_report_rows(
    grouped_progress: DataFrame,
    attendees: DataFrame,
    submissions: DataFrame,
    modules: DataFrame,
    credentials: DataFrame,
    rules: Rules = DEFAULT_RULES,
    skewed_learners: DataFrame | None = None,
    unskewed: bool = False,
) -> DataFrame:
    """Build the nested report, with one row per distinct progress row, group, answer combination and credential."""
    learners = grouped_progress.select(LEARNER_KEY).distinct()
    report = attach_attendance(
        attach_credentials(deduplicate_progress(grouped_progress), credentials),
        attendees,
    )
    return attach_answers(
        report,
        join_modules(submissions, learners, modules, rules, skewed_learners),
        rules,
        unskewed,
    )


def deduplicate_progress(grouped_progress: DataFrame) -> DataFrame:
    """Drop duplicate progress rows. Extra cells are compared too, with empty and missing cells treated as equal."""
    return (
        pack_extra_cells(grouped_progress)
        .select("course", "group_name", *PROGRESS_HEADINGS, normalize_extra_cells())
        .distinct()
    )


def get_report_submissions(
    submissions: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the latest submissions without exact duplicates. No step concentrates an email's rows in one task."""
    return (
        latest_submission(submissions, rules)
        .groupBy(*LEARNER_MODULE_KEY, *_FORM_COLUMNS, "answers")
        .agg(F.min("tab_id").alias("tab_id"), F.min("row_id").alias("row_id"))
    )


class AnswerCombinations(NamedTuple):
    """Answer combinations, split by skew.

    Each ``light`` (unskewed) learner is processed in one task, and any ``heavy`` (skewed) learners across many.
    """

    light: DataFrame
    heavy: DataFrame | None = None
    heavy_learners: DataFrame | None = None

    def rows(self) -> DataFrame:
        """Return the union of the light and heavy combinations."""
        return (
            self.light if self.heavy is None else self.light.unionByName(self.heavy)
        ).drop("learner_hash")


def join_modules(
    submissions: DataFrame,
    learners: DataFrame,
    modules: DataFrame,
    rules: Rules = DEFAULT_RULES,
    skewed_learners: DataFrame | None = None,
) -> AnswerCombinations:
    """Build the Cartesian product of each learner's latest submissions across modules, one row per combination.

    ``learners`` must be distinct. Exact duplicate submissions are dropped. The ``submissions`` column maps each tab
    to its cells: a blank, the submission time and the answers. A single aggregation replaces one join per module.

    Answers make up most of a report's size, so they are shuffled only once, by learner. For ``skewed_learners``,
    which are computed if not provided, every step is distributed across all tasks instead.
    """

    def build_unskewed_combinations(df: DataFrame) -> DataFrame:
        return _group_by_combination(
            _explode_combinations(
                _enrich_submissions(
                    _latest_by_learner(df, learners, rules), modules, rules
                )
            )
        )

    skewed_learners = (
        heavy_learners(submissions, rules)
        if skewed_learners is None
        else skewed_learners
    )
    if skewed_learners.isEmpty():
        return AnswerCombinations(build_unskewed_combinations(submissions))
    unskewed_combinations = build_unskewed_combinations(
        submissions.join(skewed_learners, LEARNER_KEY, "left_anti")
    )
    if (
        skewed_learners := broadcast_if_small(
            learners.join(skewed_learners, LEARNER_KEY)
        )
    ).isEmpty():
        return AnswerCombinations(unskewed_combinations)

    latest_df = get_report_submissions(
        submissions.join(skewed_learners, LEARNER_KEY), rules
    )
    latest_df = latest_df.withColumn("learner_hash", F.xxhash64(*LEARNER_KEY))
    skewed_entries = _explode_skewed_combinations(
        _enrich_submissions(latest_df, modules, rules, "row_id"), MAX_TASK_ROWS
    )
    return AnswerCombinations(
        unskewed_combinations, _group_by_combination(skewed_entries), skewed_learners
    )


def is_unskewed(
    grouped_progress: DataFrame,
    credentials: DataFrame,
    max_task_rows: int = MAX_UNSKEWED_ROWS,
) -> bool:
    """Return whether every learner's fan-out of progress rows, groups and credentials is within ``max_task_rows``."""
    learner_hash = F.xxhash64(*LEARNER_KEY).alias("learner")
    return (
        grouped_progress.select(learner_hash, F.lit(True).alias("grouped"))
        .union(credentials.select(learner_hash, F.lit(False)))
        .groupBy("learner")
        .agg(
            F.expr(
                "double(count_if(grouped)) * greatest(count_if(NOT grouped), 1) AS rows"
            )
        )
        .where(F.col("rows") > max_task_rows)
        .isEmpty()
    )


def attach_answers(
    report: DataFrame,
    answers: AnswerCombinations,
    rules: Rules = DEFAULT_RULES,
    unskewed: bool = False,
) -> DataFrame:
    """Left join each learner's answer combinations onto the report, and add the eligibility flag.

    If the report is ``unskewed`` (see ``is_unskewed``), the join reuses the answers' existing partitioning. Otherwise
    the answers are shuffled again so that a learner's rows can be split across tasks.
    """

    def join_light_answers(df: DataFrame) -> DataFrame:
        if unskewed:
            return df.join(answers.light, _HASHED_LEARNER_KEY, "left")
        return splittable_join(
            df, answers.light.drop("learner_hash"), LEARNER_KEY, "left"
        )

    report = report.withColumn("learner_hash", F.xxhash64(*LEARNER_KEY))
    if answers.heavy is None:
        joined = join_light_answers(report)
    else:
        # Skewed learners always have answers, and only an inner join keeps those answers distributed across tasks.
        light_rows, heavy_rows = (
            report.join(answers.heavy_learners, LEARNER_KEY, how)
            for how in ("anti", "semi")
        )
        joined = join_light_answers(light_rows).unionByName(
            splittable_join(
                answers.heavy.drop("learner_hash"),
                broadcast_if_small(heavy_rows),
                LEARNER_KEY,
            )
        )
    eligibility = eligibility_flag(F.col("course"), F.col("eligible"), rules)
    return joined.withColumn("eligibility", eligibility).drop(
        "eligible", "learner_hash"
    )


def report_order() -> list[Column]:
    """Return the sort keys for a course's rows: email, group, and a hash of ``cells`` as a deterministic tiebreaker."""
    return [F.col("email"), F.col("group_name"), F.xxhash64("cells")]


def heavy_learners(
    submissions: DataFrame, rules: Rules, max_task_rows: int = MAX_TASK_ROWS
) -> DataFrame:
    """Find skewed learners, whose submission count or fan-out from tied submissions exceeds ``max_task_rows``.

    Answers are not read, so exact duplicates count as ties here.
    """
    return broadcast_if_small(
        submissions.groupBy(*LEARNER_MODULE_KEY, recency_key(rules).alias("recency"))
        .count()
        .groupBy(LEARNER_MODULE_KEY)
        .agg(F.sum("count").alias("rows"), F.max_by("count", "recency").alias("ties"))
        .groupBy(LEARNER_KEY)
        .agg(F.greatest(F.sum("rows"), F.product("ties") * F.count("*")).alias("load"))
        .where(F.col("load") > max_task_rows)
        .drop("load")
    )


def filter_skew_candidates(
    submissions: DataFrame, max_task_rows: int = MAX_TASK_ROWS
) -> DataFrame:
    """Keep all submissions of ``heavy_learners``, plus a few false positives, shuffling only three numbers per learner.

    Each additional submission to a module at most doubles a learner's combinations. Hash collisions between learners
    or modules can only raise this upper bound.
    """
    hashed_df = submissions.withColumn("learner_hash", F.xxhash64(*LEARNER_KEY))
    candidates = (
        hashed_df.groupBy("learner_hash")
        .agg(
            F.count("*").alias("rows"),
            F.expr(
                "bit_count(bit_or(shiftleft(1L, hash(module_name) & 63))) AS modules"
            ),
        )
        .where(F.expr("rows * pow(2, rows - modules)") > max_task_rows)
    )
    return apply_bloom_filter(hashed_df, candidates, ["learner_hash"]).drop(
        "learner_hash"
    )


def _latest_by_learner(
    submissions: DataFrame, learners: DataFrame, rules: Rules
) -> DataFrame:
    """Return the given learners' latest submissions per module, deduplicated by content hash.

    A shuffle hash join filters out other emails before anything is sorted.
    """
    learner_hash = F.xxhash64(*LEARNER_KEY)
    content_hash = F.xxhash64(*_FORM_COLUMNS, "answers")
    recency_window = Window.partitionBy(*_HASHED_LEARNER_KEY, "module_name").orderBy(
        F.desc("recency"), "content", "tab_id"
    )
    return (
        submissions.withColumns(
            {
                "learner_hash": learner_hash,
                "recency": recency_key(rules),
                "content": content_hash,
            }
        )
        .join(
            learners.withColumn("learner_hash", learner_hash).hint("shuffle_hash"),
            _HASHED_LEARNER_KEY,
            "left_semi",
        )
        .withColumns(
            {
                "newest": F.first("recency").over(recency_window),
                "before": F.lag("content").over(recency_window),
            }
        )
        .where("recency = newest AND NOT content <=> before")
    )


def _enrich_submissions(
    submissions: DataFrame, modules: DataFrame, rules: Rules, *passthrough_columns: str
) -> DataFrame:
    module = F.col("module_name")
    return (
        submissions.select(
            *_HASHED_LEARNER_KEY,
            "module_name",
            "tab_id",
            "submitted_at",
            "answers",
            *passthrough_columns,
        )
        .transform(
            with_eligibility, modules, rules, rating=rating_heading_predicate(rules)
        )
        .select(
            *_HASHED_LEARNER_KEY,
            "module_name",
            *passthrough_columns,
            F.expr("struct(tab_id, concat(array('', submitted_at), answers)) AS entry"),
            F.when(module == rules.request_module, F.col("submitted_at")).alias(
                "requested_at"
            ),
            F.when(module == rules.feedback_module, F.col("rating")).alias("rating"),
            ((module == rules.welcome_module) & F.col("eligible")).alias("eligible"),
        )
    )


def _group_by_combination(entries: DataFrame) -> DataFrame:
    return (
        entries.groupBy(*_HASHED_LEARNER_KEY, "combination")
        .agg(
            F.expr("map_from_entries(collect_list(entry)) AS submissions"),
            F.expr("max(requested_at) AS requested_at"),
            F.expr("max(rating) AS rating"),
            F.expr("bool_or(eligible) AS eligible"),
        )
        .drop("combination")
    )


def _explode_skewed_combinations(submissions: DataFrame, block_size: int) -> DataFrame:
    """Like ``_explode_combinations``, but distribute combination IDs in blocks and then join them to submissions."""
    numbered_df = materialize(
        number_rows(submissions, LEARNER_MODULE_KEY, ["row_id"], "digit")
    )
    learner_window = Window.partitionBy(LEARNER_KEY)
    num_partitions = get_shuffle_partitions(numbered_df)
    combination_keys = (
        numbered_df.groupBy(LEARNER_MODULE_KEY)
        .agg(F.count("*").alias("base"))
        .withColumn(
            "place",
            (
                F.product("base").over(learner_window.orderBy("module_name"))
                / F.col("base")
            ).cast("bigint"),
        )
        .withColumn("last", F.product("base").over(learner_window).cast("bigint") - 1)
        .selectExpr("*", f"explode(sequence(0, last, {block_size:d})) AS block")
        .repartition(num_partitions, *LEARNER_MODULE_KEY, "block")
        .selectExpr(
            "*",
            f"explode(sequence(block, least(block + {block_size - 1:d}, last))) AS combination",
        )
        .selectExpr(
            *LEARNER_MODULE_KEY,
            "combination",
            "combination div place % base + 1 AS digit",
        )
    )
    entries = splittable_join(
        combination_keys,
        broadcast_if_small(numbered_df),
        [*LEARNER_MODULE_KEY, "digit"],
    )
    return entries.repartition(num_partitions, *_HASHED_LEARNER_KEY, "combination")


def _explode_combinations(submissions: DataFrame) -> DataFrame:
    """Explode each submission into one row per ``combination`` that includes it.

    A learner's combination IDs are mixed-radix numbers with one digit per module, whose base is that module's number
    of tied submissions. A submission belongs to every combination that has its digit in its module's position.
    Without ties, which is the usual case, there is only combination 0.
    """
    module_window = Window.partitionBy(_HASHED_LEARNER_KEY).orderBy("module_name")
    learner_window = module_window.rangeBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    base_product = F.product(F.expr("if(digit = 0, base, 1)"))
    return (
        submissions.withColumns(
            {
                "digit": F.row_number().over(module_window)
                - F.rank().over(module_window),
                "base": F.count("*").over(module_window.rangeBetween(0, 0)),
            }
        )
        .withColumns(
            {
                "place": (base_product.over(module_window) / F.col("base")).cast(
                    "bigint"
                ),
                "others": (base_product.over(learner_window) / F.col("base")).cast(
                    "bigint"
                ),
            }
        )
        .selectExpr("*", "explode(sequence(0, others - 1)) AS other")
        .selectExpr(
            "*",
            "((other div place) * base + digit) * place + other % place AS combination",
        )
    )
