"""Tests for joins against a table too large to broadcast, and for their Bloom filter prefilter."""

from __future__ import annotations

import re

import pytest

from rollbook.llm import columns
from rollbook.llm.columns import selective_join, apply_bloom_filter
from rollbook.scaling.lookups import create_local_df
from tests.llm.support import PYTHON_NODE_PATTERN
from tests.support import assert_same_rows, get_final_plan, collect_sorted_rows


@pytest.mark.parametrize(
    ("words", "most_others"), [(2**20, 5), (125, 4_500), (1, 99_000)]
)
def test_bloom_filter_has_no_false_negatives_at_any_saturation(
    spark, words, most_others
):
    probe_df = spark.range(100_000)
    lookup_df = spark.range(0, 100_000, 100)
    candidates = set(
        collect_sorted_rows(apply_bloom_filter(probe_df, lookup_df, ["id"], words))
    )
    matches = set(collect_sorted_rows(lookup_df))
    assert matches <= candidates
    assert len(candidates - matches) <= most_others


@pytest.mark.parametrize("broadcast_rows", [10**6, 0])
def test_selective_join_returns_same_rows_with_and_without_broadcast(
    spark, many_tasks, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(columns, "MAX_BROADCAST_ROWS", broadcast_rows)
    probe_df = create_local_df(
        spark,
        [("a", 1), ("a", 1), ("b", 2), ("", 3), (None, 4)],
        "key string, number int",
    )
    lookup_df = create_local_df(
        spark,
        [("a", "x"), ("a", "y"), ("", "z"), (None, "n"), ("c", "u")],
        "key string, mark string",
    )
    joined_df = selective_join(probe_df, lookup_df, ["key"])
    assert_same_rows(joined_df, [*[("a", 1, "x"), ("a", 1, "y")] * 2, ("", 3, "z")])
    assert not re.search(PYTHON_NODE_PATTERN, get_final_plan(joined_df))
    assert_same_rows(selective_join(probe_df, lookup_df.limit(0), ["key"]), [])
