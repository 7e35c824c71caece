"""Mix sources to target weights without sorting or shuffling any text.

Each document gets a sample hash (``draw``) from its id and text. A source is repeated for as many full epochs as fit
into its target, and the remainder is filled with the documents whose hash is below a threshold. The threshold comes
from a histogram of sizes over the hash's leading bits, in which only the boundary bucket is refined. A larger target
therefore selects a superset of a smaller one, and reruns are deterministic. Everything here runs in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.llm.columns import adaptive_join, pack_row, surrogate_row_key, word_count
from rollbook.scaling.ordering import number_rows
from rollbook.storage import materialize

SAMPLE_HASH_BITS = 60
BUCKET_BITS = 12


@dataclass(frozen=True)
class SourceMix:
    """A sampling plan. ``sizes`` has one narrow row per document; ``sources`` has per-source targets and thresholds."""

    documents: DataFrame
    sizes: DataFrame
    sources: DataFrame
    seed: int

    def allocations(self) -> DataFrame:
        """Return each document's ``doc_id, size, taken, copies`` with its source's ``source_size`` and ``target``."""
        return adaptive_join(self.sizes, self.sources, ["source_key"]).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (_num_copies() * F.col("size")).alias("taken"),
            _num_copies().alias("copies"),
        )

    def rows(self, output_col: str = "epoch") -> DataFrame:
        """Return the mixed corpus, with one row per sampled copy of a document, numbered from 0 in ``output_col``."""
        hashed_df = pack_row(
            self.documents,
            source_key=_source_key(),
            draw=_sample_hash(self.documents, self.seed),
        )
        sampled_df = adaptive_join(hashed_df, self.sources, ["source_key"]).where(
            _num_copies() > 0
        )
        copies_df = sampled_df.select(
            "row", F.explode(F.sequence(F.lit(0), _num_copies() - 1)).alias("epoch")
        )
        return copies_df.select(
            F.col("row").withField(f"`{output_col}`", F.col("epoch")).alias("row")
        ).select("row.*")


def mix_sources(
    documents: DataFrame,
    weights_df: DataFrame,
    total_share: float = 1.0,
    max_epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
) -> SourceMix:
    """Allocate ``total_share`` times the total corpus size across sources using the ``(source, weight)`` rows.

    Each source's target is capped at ``max_epochs`` times its size, and the excess is redistributed by weight.
    Documents are never split, so a source misses its rounded target by at most half of the boundary document.

    ``size`` defaults to the word count, and a null size counts as 0. A null source is treated like any other.
    A source without a positive weight gets nothing, and duplicate weight rows are summed. Only rows with the same id
    and text (if that column exists) share a sample hash and are thus sampled together. Text length is not limited.
    """
    size = F.greatest((word_count() if size is None else size).cast("bigint"), F.lit(0))
    sizes_df = documents.select(
        "doc_id", _source_key(), size, _sample_hash(documents, seed)
    )
    sizes_df = materialize(sizes_df.toDF("doc_id", "source_key", "size", "draw"))
    weights_df = weights_df.groupBy(_source_key().alias("source_key")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    totals_df = sizes_df.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    sources_df = materialize(
        totals_df.join(weights_df, "source_key", "left").withColumn(
            "weight", F.greatest("weight", F.lit(0.0))
        )
    )

    targets_df = _allocate_targets(sources_df, total_share, max_epochs).selectExpr(
        "*",
        "bigint(round(target)) div greatest(source_size, 1) AS epochs",
        "bigint(round(target)) % greatest(source_size, 1) AS budget",
    )
    thresholds_df = compute_budget_thresholds(
        sizes_df, targets_df.select("source_key", "budget").where("budget > 0")
    )
    plan_df = targets_df.join(thresholds_df, ["source_key", "budget"], "left").fillna(
        0, ["threshold"]
    )
    return SourceMix(documents, sizes_df, materialize(plan_df), seed)


def assign_round_robin_weights(
    documents: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Return ``(source, weight)`` rows, cycling ``weights`` over the sources in code point order with null last."""
    sources_df = materialize(documents.select("source").distinct())
    numbered_df = number_rows(
        sources_df.withColumn("all", F.lit(0)), ["all"], [_source_key()], "place"
    )
    weight = F.array(*(F.lit(float(weight)) for weight in weights))[
        ((F.col("place") - 1) % len(weights)).cast("int")
    ]
    return numbered_df.select("source", weight.alias("weight"))


def compute_budget_thresholds(sizes_df: DataFrame, budgets_df: DataFrame) -> DataFrame:
    """For each ``(source_key, budget)``, find the hash ``threshold`` whose sampled size is closest to the budget.

    A source may have several budgets, each below its total size; their samples are nested. Ties go to the
    larger sample. Each pass scans the narrow ``(source_key, draw, size)`` rows once and shuffles only
    per-bucket aggregates.
    """
    sizes_df = sizes_df.where("size > 0")
    pending_df = budgets_df.selectExpr(
        "source_key", "budget", "0L AS prefix", "budget AS lacking"
    )
    preceding = (
        Window.partitionBy("source_key", "prefix")
        .orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    resolved_dfs = []
    for shift in range(SAMPLE_HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        prefixed_df = sizes_df.withColumn(
            "prefix", F.shiftright("draw", shift + BUCKET_BITS)
        )
        histogram_df = (
            adaptive_join(
                prefixed_df,
                pending_df.select("source_key", "prefix"),
                ["source_key", "prefix"],
                "left_semi",
            )
            .groupBy(
                "source_key", "prefix", F.shiftright("draw", shift).alias("bucket")
            )
            .agg(
                F.sum("size").alias("size"),
                F.min("draw").alias("lowest"),
                F.max("draw").alias("highest"),
            )
            .withColumn("before", F.coalesce(F.sum("size").over(preceding), F.lit(0)))
        )
        boundaries_df = materialize(
            histogram_df.join(pending_df, ["source_key", "prefix"])
            .withColumn("lacking", F.col("lacking") - F.col("before"))
            .where("lacking >= 0 AND lacking < size")
        )
        resolved_dfs.append(
            boundaries_df.where("lowest = highest").selectExpr(
                "source_key", "budget", "lowest + int(2 * lacking >= size) AS threshold"
            )
        )
        pending_df = boundaries_df.where("lowest < highest").selectExpr(
            "source_key", "budget", "bucket AS prefix", "lacking"
        )
        if pending_df.isEmpty():
            break
    return reduce(DataFrame.unionByName, resolved_dfs)


def _allocate_targets(
    sources_df: DataFrame, total_share: float, max_epochs: float
) -> DataFrame:
    """Allocate targets by water-filling: raise the size per unit of weight until no further source hits its cap."""
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    level, prev_capped_count = 0.0, -1
    while True:
        is_capped = cap <= level * weight
        total, capped_count, capped_size, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if capped_count <= prev_capped_count or not uncapped_weight:
            return sources_df.withColumn("target", F.least(cap, level * weight))
        level = (total_share * total - (capped_size or 0)) / uncapped_weight
        prev_capped_count = capped_count


def _source_key() -> Column:
    """Build a non-null join key that preserves the sort order of ``source``, with null last."""
    return F.coalesce(F.concat(F.lit("+"), F.col("source").cast("string")), F.lit("-"))


def _sample_hash(documents: DataFrame, seed: int) -> Column:
    row_key = surrogate_row_key() if "text" in documents.columns else F.col("doc_id")
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), row_key), 64 - SAMPLE_HASH_BITS)


def _num_copies() -> Column:
    return F.col("epochs") + (F.col("draw") < F.col("threshold")).cast("int")
