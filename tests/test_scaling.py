"""Tests for the skew-safe utilities on multi-partition input against plain Python results."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from rollbook.errors import LimitExceededError
from rollbook.scaling.components import connected_components
from rollbook.scaling.joins import fan_out_join, splittable_join
from rollbook.scaling.lookups import (
    collect_bounded,
    create_local_df,
    broadcast_if_small,
)
from rollbook.scaling.ordering import (
    SLICE_COLUMN,
    number_rows,
    assign_range_slices,
    with_previous_row,
)
from rollbook.session import session_settings
from tests.support import assert_same_rows, get_final_plan, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture
def uneven_rows() -> list[tuple]:
    """Return skewed rows, half of which share a single key."""
    numbers = random.Random(1).sample(range(10_000), 600)
    return [
        ("heavy" if index % 2 else f"key {number % 40}", number, f"text {number}")
        for index, number in enumerate(numbers)
    ]


def group_by_key(rows: list[tuple]) -> list[list[tuple]]:
    groups = defaultdict(list)
    for row in sorted(rows):
        groups[row[0]].append(row)
    return list(groups.values())


def test_skewed_key_is_split_into_multiple_slices(spark, uneven_rows):
    df = create_local_df(spark, uneven_rows, "key string, number int, text string")
    assert (
        assign_range_slices(df, ["key"], ["number"])
        .where("key = 'heavy'")
        .select(SLICE_COLUMN)
        .distinct()
        .count()
        >= 4
    )


def test_rows_are_numbered_across_slices(spark, uneven_rows):
    df = create_local_df(spark, uneven_rows, "key string, number int, text string")
    expected = [
        (*row, row_number)
        for group in group_by_key(uneven_rows)
        for row_number, row in enumerate(group, start=1)
    ]
    assert_same_rows(number_rows(df, ["key"], ["number"], "place"), expected)


@pytest.mark.parametrize("max_window_rows", [5, 1_000])
def test_previous_row_is_found_across_slices(spark, uneven_rows, max_window_rows):
    df = create_local_df(spark, uneven_rows, "key string, number int, text string")
    expected = [
        (*row, prev_row and prev_row[2])
        for group in group_by_key(uneven_rows)
        for row, prev_row in zip(group, [None, *group])
    ]
    actual_df = with_previous_row(df, ["key"], ["number"], ["text"], max_window_rows)
    assert_same_rows(
        actual_df.selectExpr("key", "number", "text", "previous.text AS before"),
        expected,
    )


@pytest.mark.parametrize("edges_in_memory", [20, 10_000])
def test_connected_components_on_chain_star_and_random_graphs(spark, edges_in_memory):
    rng = random.Random(2)
    edges = [(f"chain {n}", f"chain {n + 1}") for n in range(1_000)]
    edges += [("hub", f"spoke {n}") for n in range(500)] + [
        ("alone", "alone"),
        ("", "é"),
    ] * 2
    edges += [(f"v{rng.randrange(400)}", f"v{rng.randrange(400)}") for _ in range(220)]
    rng.shuffle(edges)
    expected = {vertex: {vertex} for edge in edges for vertex in edge}
    for source, target in edges:
        union = expected[source] | expected[target]
        expected.update(dict.fromkeys(union, union))

    actual = defaultdict(list)
    edges_df = create_local_df(spark, edges, "source string, target string")
    for vertex, component in collect_sorted_rows(
        connected_components(edges_df, edges_in_memory)
    ):
        actual[component].append(vertex)
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, set(map(frozenset, expected.values())))
    )


def test_skewed_key_is_split_when_joined_to_aggregate(spark):
    facts_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )
    counts_df = facts_df.groupBy("key").count()
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_settings(spark, low_skew_thresholds):
        assert "skew=true" not in get_final_plan(facts_df.join(counts_df, "key"))
        assert "skew=true" in get_final_plan(
            splittable_join(facts_df, counts_df, ["key"])
        )
        assert "skew=true" in get_final_plan(fan_out_join(counts_df, facts_df, ["key"]))


def test_fan_out_join_has_left_join_semantics(spark):
    left_df = create_local_df(
        spark, [("a", 1), ("a", 1), ("b", 2), (None, 3)], "key string, x int"
    )
    right_df = create_local_df(
        spark, [("a", 4), ("a", 4), ("c", 5), (None, 6)], "key string, y int"
    )
    assert_same_rows(
        fan_out_join(left_df, right_df, ["key"]),
        [("a", 1, 4)] * 4 + [("b", 2, None), (None, 3, None)],
    )


def test_lookup_is_broadcast_only_within_row_limit(spark):
    facts_df = spark.range(100)
    lookup_df = spark.range(10)
    assert "BroadcastHashJoin" in get_final_plan(
        facts_df.join(broadcast_if_small(lookup_df, max_rows=10), "id")
    )
    over_limit_df = facts_df.join(broadcast_if_small(lookup_df, max_rows=9), "id")
    assert "BroadcastHashJoin" not in get_final_plan(over_limit_df)
    assert over_limit_df.count() == 10


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(LimitExceededError, match="more than 3 courses"):
        collect_bounded(spark.range(4), "courses", max_rows=3)


def test_wide_lookup_is_size_checked_without_collecting_rows(spark, monkeypatch):
    collected = []
    to_arrow = type(spark.range(1)).toArrow
    monkeypatch.setattr(
        type(spark.range(1)),
        "toArrow",
        lambda df: collected.append(to_arrow(df)) or collected[-1],
    )
    wide_df = spark.range(40).selectExpr(
        "id", "array(named_struct('text', repeat(string(id % 10), 1000000))) AS texts"
    )
    assert broadcast_if_small(wide_df) is wide_df
    assert sum(table.nbytes for table in collected) < 10_000
    assert (
        broadcast_if_small(wide_df.where("id < 3"))
        .selectExpr("sum(length(texts[0].text))")
        .first()[0]
        == 3_000_000
    )
