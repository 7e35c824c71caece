"""Reports that each apply one operator to a full table in a corpus folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm import personal_data
from rollbook.llm.conversations.repair import repair_conversations
from rollbook.llm.corpus import read_table
from rollbook.llm.decontamination import compute_benchmark_overlap
from rollbook.llm.extraction.main_text import extract_main_text, fit_content_model
from rollbook.llm.filter_audit import audit_filters, compute_document_stats
from rollbook.llm.mixing import SourceMix, assign_round_robin_weights, mix_sources
from rollbook.llm.quality import fit_quality_rules, evaluate_quality
from rollbook.llm.secret_scan import find_secrets
from rollbook.llm.similarity.jaccard_join import jaccard_join
from rollbook.llm.spans import count_findings, format_findings
from rollbook.llm.suffixes.repeats import find_repeats
from rollbook.llm.token_counts import (
    apply_edits,
    load_tokenizer,
    token_count,
    with_token_trees,
)
from rollbook.llm.toxicity import fit_toxicity_model
from rollbook.llm.url_filter import ALLOW, BLOCK, classify_urls
from rollbook.scaling.lookups import create_local_df

# Each rule is (host, path, verdict).
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout split used for evaluation. False for a null ``doc_id``."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def build_standard_mix(documents: DataFrame) -> SourceMix:
    """Build a mix of 1.5 times the corpus size, with round-robin source weights 3, 1, 2 and at most two epochs."""
    return mix_sources(
        documents,
        assign_round_robin_weights(documents, (3, 1, 2)),
        total_share=1.5,
        max_epochs=2,
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity, using models trained without the held-out labels."""
    documents = read_table(spark, folder, "documents")
    model = fit_toxicity_model(
        documents, read_table(spark, folder, "labels").where(~is_held_out())
    )
    return model.score(documents).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "toxicity.score",
        (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"),
        F.col("toxicity.toxic").alias("toxic_log_likelihood"),
        F.col("toxicity.ordinary").alias("ordinary_log_likelihood"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's text statistics, whether it is kept, and the rule that rejects it, if any."""
    documents = read_table(spark, folder, "documents")
    rules = fit_quality_rules(documents, read_table(spark, folder, "labels"))
    count_fields = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return documents.select("doc_id", evaluate_quality(rules).alias("quality")).select(
        "doc_id",
        *(f"quality.counts.{name}" for name in count_fields),
        "quality.base_failed",
        F.isnull("quality.rejected_by").alias("kept"),
        "quality.rejected_by",
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text, using a model trained on pages whose markup identifies their main content."""
    pages = read_table(spark, folder, "pages")
    texts_df = pages.select(
        "page_id",
        "url",
        extract_main_text(fit_content_model(pages))["text"].alias("text"),
    )
    return texts_df.withColumn("n_chars", F.length("text").cast("bigint"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report counts and a hash of each document's plaintext secret findings, plus all spans, including encoded ones."""
    findings_df = read_table(spark, folder, "documents").select(
        "doc_id", find_secrets().alias("found")
    )
    plain_findings = F.filter("found", lambda finding: F.size(finding["layers"]) == 0)
    return _build_findings_report(
        findings_df, plain_findings, "assign", "access", "hex"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words the standard mix samples from each document."""
    return build_standard_mix(read_table(spark, folder, "documents")).allocations()


def masked_token_counts(
    spark: SparkSession, folder: str, ranks_file: str | None = None
) -> DataFrame:
    """Count each document's tokens, then incrementally update the count for the edits that mask its PII."""
    tokenizer = load_tokenizer(spark, ranks_file)
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    tokenized_df = with_token_trees(
        documents.withColumn("edits", personal_data.personal_data_edits()), tokenizer
    )
    return apply_edits(
        tokenized_df.withColumn("n_tokens", token_count()), "edits", tokenizer
    ).select(
        "doc_id",
        "n_tokens",
        F.size("edits").cast("bigint").alias("n_edits"),
        token_count().alias("n_tokens_masked"),
        "reencoded_chars",
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much each document overlaps the benchmark, and with which items."""
    return compute_benchmark_overlap(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_copy_components(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents with a Jaccard similarity of at least 0.9 over three-word shingles."""
    documents = read_table(spark, folder, "documents")
    return jaccard_join(
        documents, shingle_words=3, min_similarity=0.9, all_links=False
    ).components()


def personal_data_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report counts and a hash of each document's plain PII findings, plus all spans, including obfuscated ones."""
    pii_df = read_table(spark, folder, "documents").select(
        "doc_id", personal_data.find_personal_data().alias("found")
    )
    return _build_findings_report(
        pii_df,
        F.filter("found", lambda pii: ~pii["disguised"]),
        *personal_data.PII_KINDS,
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page against ``URL_RULES`` by its own URL, falling back to its aliases."""
    rules_df = create_local_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return classify_urls(read_table(spark, folder, "pages"), rules_df)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Count, per source, what each of the five standard filters removes under every filter ordering."""
    return audit_filters(
        compute_document_stats(read_table(spark, folder, "documents")),
        read_table(spark, folder, "labels"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report the bytes removed from each document by deduplicating 50-byte passages seen in an earlier document."""
    return find_repeats(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("repeats").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repaired_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the turns of every conversation after its minimum-cost repair."""
    return repair_conversations(read_table(spark, folder, "conversations")).turns()


REPORTS = (
    toxicity_scores,
    quality_verdicts,
    main_texts,
    secret_findings,
    source_mix,
    masked_token_counts,
    benchmark_contamination,
    near_copy_components,
    personal_data_findings,
    url_verdicts,
    filter_interactions,
    repeated_passages,
    repaired_conversations,
)


def _build_findings_report(
    findings_df: DataFrame, plain_findings: Column, *kinds: str
) -> DataFrame:
    return findings_df.withColumn("plain", plain_findings).select(
        "doc_id",
        *(count_findings(F.col("plain"), kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_findings(F.col("plain")), 256).alias("base_sha256"),
        format_findings(F.col("found")).alias("spans"),
    )
