"""From raw documents to a training mix: filter, deduplicate, decontaminate, mask secrets, and mix.

Each stage takes the Spark session, the previous stage's output, and the corpus directory, which contains the labels
and benchmark tables. Every stage processes texts of any length without truncation, passes through extra columns
regardless of their names, and returns an empty result for empty input.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.corpus import read_table
from rollbook.llm.decontamination import drop_contaminated
from rollbook.llm.quality import fit_quality_rules, filter_by_quality
from rollbook.llm.reports import build_standard_mix
from rollbook.llm.secret_scan import MASK, mask_secrets
from rollbook.llm.similarity.jaccard_join import jaccard_join
from rollbook.operators.columns import make_unique_name
from rollbook.session import build_session
from rollbook.storage import materialize, get_or_build_table, temporary_copy


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or the rules fitted to the labels, including null and empty texts."""
    return filter_by_quality(
        docs, fit_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the lowest id, per near-duplicate cluster (Jaccard similarity >= 0.8 on 5-word shingles)."""
    return jaccard_join(
        docs, shingle_words=5, min_similarity=0.8, all_links=False
    ).distinct_documents()


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in benchmark passages. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask plaintext and encoded secrets and update ``n_chars`` to match. All rows and null texts are preserved."""
    masked_docs = mask_secrets(docs)
    if "n_chars" not in docs.columns:
        return masked_docs
    updated_n_chars = F.when(F.col("text").contains(MASK), F.length("text")).otherwise(
        F.col("n_chars")
    )
    return masked_docs.withColumn("n_chars", updated_n_chars)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents using the standard mix. Null counts as a source, and duplicate rows are sampled together.

    Copies of a document are numbered in ``epoch``, or in ``epoch_y`` if that column already exists.
    """
    return build_standard_mix(docs).rows(make_unique_name("epoch", docs.columns))


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", drop_near_copies),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", hide_secrets),
    ("source_mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``.

    Each stage reads the previous stage's output from shared storage, which is deleted once the next output is written.
    """
    docs, (*early_stages, penultimate, last) = read_table(spark, sf_dir, "documents"), (
        stage for _, stage in STAGES
    )
    with ExitStack() as temp_copies:
        for stage in early_stages:
            with temp_copies.pop_all():
                docs = temp_copies.enter_context(
                    temporary_copy(spark, stage(spark, docs, sf_dir))
                )
        docs = materialize(penultimate(spark, docs, sf_dir))
    return last(spark, docs, sf_dir)


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, output_dir: str
) -> dict[str, str]:
    """Like ``run``, but checkpoint every stage under ``output_dir`` and return the output paths by stage name.

    An interrupted run resumes after its last completed stage, so each corpus needs its own ``output_dir``.
    """
    docs = read_table(spark, sf_dir, "documents")
    stage_paths = {}
    for name, stage in STAGES:
        stage_paths[name] = get_or_build_table(
            spark, f"{output_dir}/{name}", partial(stage, spark, docs, sf_dir)
        )
        docs = spark.read.parquet(stage_paths[name])
    return stage_paths


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, and print each stage's row count and output path."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--corpus",
        required=True,
        help="the folder of the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="the folder for the stages; finished ones are not run again",
    )
    args = parser.parse_args(argv)
    spark = build_session()
    for name, path in run_with_checkpoints(spark, args.corpus, args.output).items():
        print(f"{name:28}{spark.read.parquet(path).count():>15,}  {path}")


if __name__ == "__main__":
    main()
