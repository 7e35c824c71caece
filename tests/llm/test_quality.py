"""Test text statistics against reference SQL and hand-computed values, and the rule learner on known rules."""

from __future__ import annotations

import math
import random
import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from rollbook.llm import decision_list
from rollbook.llm.decision_list import first_matching_rule, learn_rules
from rollbook.llm.quality import (
    fit_quality_rules,
    evaluate_quality,
    filter_by_quality,
    compute_text_counts,
)
from rollbook.llm.reports import quality_verdicts
from rollbook.scaling.lookups import create_local_df
from tests.llm.support import (
    PYTHON_NODE_PATTERN,
    documents,
    prose,
    run_reference_sql,
    values,
)
from tests.support import assert_same_rows, get_final_plan


def test_text_counts_match_hand_computed_values(spark):
    expected = {
        None: (0, 0, 0, 0, 0),
        " \n\n \n": (0, 0, 0, 0, 0),
        "a a a": (3, 3, 0, 0, 0),
        "a a a a": (4, 4, 0, 0, 4),
        "a b c d | a b c d e A b c": (13, 13, 1, 0, 8),
        "🙂<é> x\nsame\nsame \nsame\n\n\nsame": (5, 22, 2, 2, 4),
        "x y " * 40_000 + "z": (80_001, 80_001, 0, 0, 80_000),
    }
    field_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    actual = values(documents(spark, expected), compute_text_counts())
    assert [tuple(map(counts.get, field_names)) for counts in actual] == list(
        expected.values()
    )


def test_base_rules_at_boundary_values(spark):
    texts = [
        prose(1, 49),
        prose(1, 50),
        prose(2, 15) * 2 + prose(3, 30),
        prose(2, 15) * 2 + prose(3, 29),
    ]
    failed = values(
        documents(spark, [None, *map(" ".join, texts)]),
        evaluate_quality([])["base_failed"],
    )
    assert failed == [True, True, False, False, True]


def test_recovers_known_decision_list_from_noisy_labels(spark):
    rng = random.Random(4)
    points = [(rng.random(), rng.random(), rng.random(), 0.0) for _ in range(6_000)]
    true_labels = [a > 0.6 and b <= 0.3 or c > 0.9 for a, b, c, _ in points]
    rows = [
        (i, true_labels[i] != (rng.random() < 0.02), point)
        for i, point in enumerate(points)
    ]
    schema = "id bigint, positive boolean, statistics struct<a double, b double, c double, constant double>"
    examples = create_local_df(spark, rows, schema).coalesce(2)

    rules = learn_rules(examples.where("id < 4000"))
    matches = values(
        examples.withColumnRenamed("id", "doc_id"),
        first_matching_rule(rules, F.col("statistics")),
    )
    assert (
        sum(
            (match is not None) == label
            for match, label in zip(matches[4_000:], true_labels[4_000:])
        )
        >= 1_950
    )
    assert len(rules) <= 4 and {
        condition.statistic for condition in rules[0].conditions[:2]
    } <= {"a", "b", "c"}


def test_grow_rule_maximizes_gain_and_breaks_ties_by_statistic_order(spark):
    rng = random.Random(9)
    points = [dict(zip("abc", rng.choices(range(1, 13), k=3))) for _ in range(300)]
    examples = [
        ((point["a"] > 7 and point["b"] < 6) != (rng.random() < 0.04), point)
        for point in points
    ]
    rows = [
        (0, positive, (*point.values(), point["a"])) for positive, point in examples
    ]
    schema = "id bigint, positive boolean, statistics struct<a int, b int, c int, twin_of_a int>"
    conditions = decision_list._grow_rule(
        create_local_df(spark, rows, schema)
    ).conditions

    def get_covered(statistic: str, above: bool, threshold: float) -> list[tuple]:
        return [
            example
            for example in examples
            if (example[1][statistic] > threshold) == above
        ]

    def foil_gain(covered: list[tuple]) -> float:
        n_pos, n_pos_before = (
            sum(positive for positive, _ in subset) for subset in (covered, examples)
        )
        return n_pos and n_pos * math.log(
            n_pos / len(covered) * len(examples) / n_pos_before
        )

    assert {condition.statistic for condition in conditions[:2]} == {"a", "b"}
    for condition in conditions:
        best_gain = max(
            foil_gain(get_covered(*split))
            for split in product("abc", (False, True), range(13))
        )
        assert foil_gain(
            covered := get_covered(
                condition.statistic, condition.above, condition.threshold
            )
        ) == pytest.approx(best_gain)
        examples = covered


def test_filter_preserves_passing_rows_and_columns_without_python_udfs_or_shuffle(
    spark,
):
    texts = [" ".join(prose(seed, 60)) for seed in range(60)]
    texts = [text.upper() if seed % 3 == 0 else text for seed, text in enumerate(texts)]
    rows = [(seed, text, "mine") for seed, text in enumerate(texts)] * 2 + [
        (None, texts[1], None),
        (99, None, None),
    ]
    corpus = create_local_df(
        spark, rows, "doc_id bigint, text string, statistics string"
    )
    labels = [(seed, int(seed % 3 > 0)) for seed in range(45)] + [
        (None, 0),
        (99, 1),
        (50, None),
    ]
    labels = create_local_df(spark, labels, "doc_id bigint, quality int")

    rules = fit_quality_rules(corpus, labels)
    assert list(map(str, rules)) == ["capital_share > 0.5"]
    filtered_df = filter_by_quality(corpus, rules)
    assert_same_rows(filtered_df, [row for row in rows if row[1] and row[1].islower()])
    assert not re.search(f"{PYTHON_NODE_PATTERN}|Exchange", get_final_plan(filtered_df))
    assert fit_quality_rules(corpus, labels.limit(0)) == []


def test_report_matches_reference_sql_and_labels(spark, sample):
    report_df = quality_verdicts(spark, str(sample))
    expected = run_reference_sql(sample, "text_statistics")
    assert_same_rows(report_df.select(expected.column_names), expected)
    labelled_df = report_df.join(
        spark.read.parquet(f"{sample}/labels.parquet"), "doc_id"
    ).where("n_words >= 50")
    assert labelled_df.selectExpr("avg(int(kept = (quality = 1)))").first()[0] >= 0.98
