"""Test mixing targets against hand-computed values, and budget thresholds against a sort-based reference."""

from __future__ import annotations

import random
import re
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from rollbook.llm.mixing import compute_budget_thresholds, mix_sources
from rollbook.llm.reports import build_standard_mix
from rollbook.scaling.lookups import create_local_df
from tests.llm.support import PYTHON_NODE_PATTERN
from tests.support import assert_same_rows, get_final_plan, collect_sorted_rows


def test_thresholds_match_sorted_reference_even_when_draws_differ_only_in_low_bits(
    spark, many_tasks
):
    rng = random.Random(1)
    draws = {
        "wide": rng.sample(range(2**60), 3_000),
        "narrow": rng.sample(range(2**40, 2**40 + 900), 300),
    }
    rows = [
        (source, draw, rng.randint(1, 50)) for source in draws for draw in draws[source]
    ]
    budgets = [(source, budget) for source in draws for budget in (1, 777, 5_000)]
    thresholds = compute_budget_thresholds(
        create_local_df(spark, rows, "source_key string, draw bigint, size bigint"),
        create_local_df(spark, budgets, "source_key string, budget bigint"),
    ).collect()

    assert len(thresholds) == len(budgets)
    for source, budget, threshold in thresholds:
        source_rows = sorted(row[1:] for row in rows if row[0] == source)
        nearest_total = min(
            accumulate((size for _, size in source_rows), initial=0),
            key=lambda total: (abs(total - budget), -total),
        )
        assert (
            sum(size for draw, size in source_rows if draw < threshold) == nearest_total
        )


def test_standard_mix_matches_hand_computed_allocations(spark):
    # In code point order, the sources have weights 3, 1, 2, 3 and 1 and share a 6,000-word budget. "B" and the empty
    # "ü" are capped immediately, "é" is capped after their excess is redistributed, and the other two split the
    # remaining 2,800.
    counts = {"a": 140, "B": 20, "é": 140, None: 100}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (doc_id, "word " * 10, source, "mine", 7)
        for doc_id, source in enumerate(sources)
    ]
    rows += [(None, None, "ü", None, None), (1_000, "", "ü", None, None)]
    mix = build_standard_mix(
        create_local_df(
            spark,
            rows,
            "doc_id bigint, text string, source string, size string, epoch int",
        )
    )

    allocations = mix.allocations()
    totals = allocations.groupBy("source_size", "target").agg(
        F.sum("taken"), F.max("copies"), F.count("*")
    )
    assert_same_rows(
        totals,
        [
            (200, 400, 400, 2, 20),
            (1400, 1400, 1400, 1, 140),
            (1400, 2800, 2800, 2, 140),
            (1000, 1400, 1400, 2, 100),
        ]
        + [(0, 0, 0, 0, 2)],
    )
    copies = dict(collect_sorted_rows(allocations.select("doc_id", "copies")))
    assert_same_rows(
        mix.rows(),
        [(*row[:4], epoch) for row in rows for epoch in range(copies[row[0]])],
    )
    assert not re.search(
        f"{PYTHON_NODE_PATTERN}|Sort|Exchange hash", get_final_plan(mix.rows())
    )


def test_larger_mix_is_superset_of_smaller_mix_regardless_of_partitioning(spark):
    corpus = spark.range(3_000).selectExpr(
        "id % 2000 AS doc_id", "string(id % 2) AS source", "id % 17 AS tokens"
    )
    weights = create_local_df(
        spark, [("0", 1.0), ("absent", 9.0)], "source string, weight double"
    )

    def get_sampled_ids(df, fraction: float) -> set[int]:
        sampled = (
            mix_sources(df, weights, fraction, size=F.col("tokens"))
            .allocations()
            .where("taken > 0")
            .toPandas()
        )
        assert sampled.taken.sum() == pytest.approx(
            fraction * sum(i % 17 for i in range(3_000)), abs=16
        )
        return set(sampled.doc_id)

    assert (
        get_sampled_ids(corpus, 0.1)
        < get_sampled_ids(corpus.repartition(5), 0.3)
        < set(range(0, 2_000, 2))
    )


def test_null_id_documents_are_sampled_independently_and_long_documents_are_counted_in_full(
    spark,
):
    rows = [
        *((None, f"{i}{' word' * 9}", "a") for i in range(1_000)),
        (None, "word " * 400_000, "b"),
    ]
    corpus = create_local_df(spark, rows, "doc_id bigint, text string, source string")
    weights = create_local_df(
        spark, [("a", 1.0), ("b", 40.0)], "source string, weight double"
    )
    totals = (
        mix_sources(corpus, weights, 1.25, 2)
        .allocations()
        .groupBy("source_size", "target")
        .sum("taken")
    )
    assert_same_rows(totals, [(10_000, 12_500, 12_500), (400_000, 500_000, 400_000)])
