"""What each of several filters removes, in every order in which they could be applied.

A document's fate under any order follows from the set of filters that it fails. So every text is read once and
reduced to that set, as the bits of a number, and documents are counted by part and set. All orders are then played
through on these counts, at a cost that doesn't depend on the size of the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.byte_counts import ByteCountTransducer
from rollbook.llm.columns import text_or_empty
from rollbook.scaling.joins import splittable_join
from rollbook.storage import materialize

# When a document fails each filter, as SQL over the columns of ``document_traits``.
STANDARD_FILTERS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct_words < 50 * n_words",
    "C": "100 * n_capitals > 2 * n_code_points",
    "D": "n_symbols > 0",
    "E": "is_copy",
}
MAX_FILTERS = 7


def compute_document_stats(
    documents: DataFrame,
    part: str = "source",
    transducer: ByteCountTransducer = ByteCountTransducer(),
) -> DataFrame:
    """Per row: ``doc_id``, ``part``, the transducer's counts, and ``is_copy``.

    A text is a copy if a row with a smaller id has the same one, by its SHA-256 digest. Rows with one id are no
    copies of each other, and a row without one neither is nor has a copy. A null text or part is empty.
    """
    counted = materialize(
        documents.select(
            "doc_id",
            text_or_empty(F.col(part).cast("string")).alias("part"),
            F.unhex(F.sha2(text_or_empty(), 256)).alias("digest"),
            transducer.counts().alias("counts"),
        )
    )
    copied = counted.groupBy("digest").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("rows")
    )
    is_copy = (F.col("original") < F.col("doc_id")).eqNullSafe(True).alias("is_copy")
    originals = copied.where("rows > 1").drop("rows")
    return splittable_join(counted, originals, ["digest"], "left").select(
        "doc_id", "part", "counts.*", is_copy
    )


def audit_filters(
    traits: DataFrame, labels: DataFrame, filters: Mapping[str, str] = STANDARD_FILTERS
) -> DataFrame:
    """One row per ``part``, ``filter_order`` and ``step``, also where nothing is removed. A letter names a filter.

    - ``kept``: the part's documents that are left after the step.
    - ``removed``: those that the step removes.
    - ``good_lost`` and ``toxic_lost``: those of them whose label ``quality``, or ``toxic``, is 1.
    - ``redundant``: those that fail the step's filter but are gone already.
    - ``unique_fails``: those that fail no other filter.
    - ``shapley``: what the filter removes in all orders together, which is its Shapley value times their number.

    Repeated rows each count. A document has a label if any row of ``labels`` gives it one, and a condition that is
    null is passed.
    """
    if not 0 < len(filters) <= MAX_FILTERS or any(len(name) != 1 for name in filters):
        raise ValueError(
            f"Give 1 to {MAX_FILTERS} filters, each named by one character."
        )
    bits = {name: 2**place for place, name in enumerate(filters)}
    failed = sum(
        F.when(F.expr(filters[name]), bit).otherwise(0) for name, bit in bits.items()
    )
    marks = labels.groupBy("doc_id").agg(
        F.expr("bool_or(quality = 1) AS good"), F.expr("bool_or(toxic = 1) AS toxic")
    )
    by_part = (
        splittable_join(
            traits.select("doc_id", "part", failed.alias("failed")),
            marks,
            ["doc_id"],
            "left",
        )
        .groupBy("part", "failed")
        .agg(
            F.count("*").alias("documents"),
            F.count_if("good").alias("good"),
            F.count_if("toxic").alias("toxic"),
        )
        .groupBy("part")
        .agg(
            F.collect_list(F.struct("failed", "documents", "good", "toxic")).alias(
                "sets"
            )
        )
    )

    def bits_of(letters: Column) -> Column:
        return sum(
            F.when(letters.contains(name), bit).otherwise(0)
            for name, bit in bits.items()
        )

    # One literal is much quicker to plan than one per order.
    joined = F.lit("".join(map("".join, permutations(filters))))
    all_orders = F.regexp_extract_all(joined, F.lit("(?s)" + "." * len(filters)), 0)
    steps = (
        by_part.withColumn("filter_order", F.explode(all_orders))
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(bits)))))
        .withColumn("own", bits_of(F.substring("filter_order", F.col("step"), 1)))
        .withColumn("earlier", bits_of(F.left("filter_order", F.col("step") - 1)))
    )
    return steps.select(
        "part",
        "filter_order",
        "step",
        *_build_step_aggregates(math.factorial(len(bits))),
    )


def _build_step_aggregates(orders: int) -> list[Column]:
    own = F.col("own")
    so_far = F.col("earlier") + F.col("own")

    def total(test: Callable[[Column], Column], amount: str = "documents") -> Column:
        chosen = F.filter("sets", lambda each: test(each["failed"]))
        return F.aggregate(
            chosen[amount],
            F.lit(0).cast("bigint"),
            lambda before, count: before + count,
        )

    def is_removed(failed: Column) -> Column:
        return failed.bitwiseAND(so_far) == own

    # Each of the filters that a document fails comes first among them in an equal share of the orders.
    shapley = F.aggregate(
        F.filter("sets", lambda each: each["failed"].bitwiseAND(own) > 0),
        F.lit(0).cast("bigint"),
        lambda before, each: before
        + each["documents"] * (orders / F.bit_count(each["failed"])).cast("bigint"),
    )
    return [
        total(lambda failed: failed.bitwiseAND(so_far) == 0).alias("kept"),
        total(is_removed).alias("removed"),
        total(lambda failed: (failed.bitwiseAND(own) > 0) & ~is_removed(failed)).alias(
            "redundant"
        ),
        total(lambda failed: failed == own).alias("unique_fails"),
        total(is_removed, "good").alias("good_lost"),
        total(is_removed, "toxic").alias("toxic_lost"),
        shapley.alias("shapley"),
    ]
