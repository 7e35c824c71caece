"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.llm import columns
from rollbook.llm.reports import near_copy_components
from rollbook.llm.similarity import islands, voronoi
from rollbook.llm.similarity.jaccard_join import jaccard_join
from rollbook.llm.similarity.shingles import hash_shingle_set, compute_shingle_set
from rollbook.llm.similarity.voronoi import RegionLimits, assign_cells, links_in
from rollbook.scaling.lookups import create_local_df
from rollbook.session import session_settings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    tokenize_lowercase,
    prose,
    run_reference_sql,
)
from tests.support import assert_same_rows, get_final_plan, collect_sorted_rows


def get_shingles(text: str | None, width: int) -> frozenset:
    words = tokenize_lowercase(text)
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width, 0) + 1)
        if words
    )


def all_links(sets: list, threshold: Fraction) -> dict[tuple[int, int], float]:
    pairs = (
        (a, b) for a, b in combinations(range(len(sets)), 2) if sets[a] and sets[b]
    )
    similarities = {
        (a, b): Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in pairs
    }
    return {
        pair: float(similarity)
        for pair, similarity in similarities.items()
        if similarity >= threshold
    }


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 40), st.integers(1, 30)), min_size=1, max_size=60
    ),
    st.sampled_from([Fraction(1, 5), Fraction(4, 5), Fraction(9, 10), Fraction(1)]),
)
def test_recursive_partitioning_finds_each_link_exactly_once(spans, threshold):
    sets = [set(range(start, start + length)) for start, length in spans]
    rows = [
        {"set_id": i, "side": 0, "home": True, "shingles": sorted(shingles)}
        for i, shingles in enumerate(sets)
    ]
    actual = links_in(
        pa.Table.from_pylist(rows), threshold, RegionLimits(leaf_sets=2, pivots=3)
    )
    assert sorted(
        (row, other) for row, others, _ in actual for other in others
    ) == sorted(all_links(sets, threshold))


@pytest.mark.parametrize("buckets", [1, 7, 300, 8_000_000])
def test_exclusive_shingle_counts_are_independent_of_bucket_count(buckets):
    rng = np.random.default_rng(5)
    pool = rng.integers(-(2**63), 2**63, 400)
    sets = {owner: np.unique(rng.choice(pool, owner)) for owner in range(1, 40, 2)}
    packed_buckets = islands._pack_buckets(sets, buckets)
    actual = Counter()
    for i in range(len(packed_buckets)):
        actual.update(
            dict(
                zip(
                    *islands._count_exclusive_shingles([packed_buckets.slice(i, 1)] * 2)
                )
            )
        )
    doc_freq = Counter(shingle for shingles in sets.values() for shingle in shingles)
    assert actual == Counter(
        owner
        for owner, shingles in sets.items()
        for shingle in shingles
        if doc_freq[shingle] == 1
    )


def test_buckets_and_shards_are_each_shuffled_once_by_partition_id(spark):
    isolated_key = islands.owner_key(
        hash_shingle_set(compute_shingle_set("a b c d e", 1))
    )
    sets = create_local_df(
        spark, [(isolated_key, 5), (1, 5)], "owner bigint, n_shingles bigint"
    )
    plan = get_final_plan(
        islands.filter_candidate_sets(
            documents(spark, ["a b c d e"]), sets, 1, Fraction(4, 5)
        )
    ).lower()
    assert plan.count("exchange shufflepartitionidpassthrough") == 2
    assert (
        "hashpartitioning(bucket" not in plan and "hashpartitioning(shard" not in plan
    )


def test_only_sets_near_a_cell_boundary_are_replicated():
    distances = np.array([[0.1, 0.9], [0.3, 0.45], [0.55, 1.0], [1.0, 1.0]])
    home_cells, cell_mask = assign_cells(
        distances, np.array([True, True, False, True]), reach=0.1
    )
    assert home_cells.tolist() == [0, 0, -1, 2]
    assert cell_mask.astype(int).tolist() == [
        [1, 0, 0],
        [1, 1, 0],
        [1, 0, 1],
        [0, 0, 1],
    ]


@pytest.mark.parametrize(
    ("width", "least", "limits"),
    [
        (3, Fraction(9, 10), RegionLimits(4_000, 24, 4, 4)),
        (5, Fraction(4, 5), RegionLimits()),
    ],
)
def test_links_and_components_match_brute_force(
    spark, monkeypatch, width, least, limits
):
    monkeypatch.setattr(islands, "SHINGLES_IN_MEMORY", 300)
    rng = random.Random(3)
    story = prose("story", 500)
    template = prose("crowd", 120)
    footer = prose("footer", 60)
    chain = [story[start : start + 80] for start in range(0, 400, 3) if start % 100 > 9]
    near_duplicates = [
        [word if rng.random() > 0.012 else f"typo{n % 7}" for word in template]
        for n in range(70)
    ]
    with_footer = [prose(seed, seed) + footer for seed in range(1, 30)]
    at_threshold = [
        prose("tie", width + size - 1)
        for size in (least.denominator * 2, least.numerator * 2)
    ]
    texts = [
        *map(" ".join, chain + near_duplicates + with_footer + at_threshold),
        *EDGE_CASE_TEXTS * 2,
        "ONE",
        "é",
        "É",
    ]
    rng.shuffle(texts)

    sets = [get_shingles(text, width) for text in texts]
    links = all_links(sets, least)
    components = [{i} for i in range(len(texts))]
    for a, b in links:
        for member in (union := components[a] | components[b]):
            components[member] = union

    join = jaccard_join(documents(spark, texts), width, float(least), limits)
    assert_same_rows(
        join.components(),
        [
            (n, len(sets[n]), min(components[n]), sum(n in pair for pair in links))
            for n in range(len(texts))
        ],
    )
    without_links = jaccard_join(
        documents(spark, texts), width, float(least), limits, all_links=False
    )
    assert_same_rows(
        without_links.components(),
        [(n, len(sets[n]), min(components[n])) for n in range(len(texts))],
    )
    set_ids = [
        sets.index(shingles) if shingles else i for i, shingles in enumerate(sets)
    ]
    assert_same_rows(join.membership(), enumerate(set_ids))
    expected_pairs = [
        (a, b, round(links[a, b], 8))
        for a, b in links
        if (set_ids[a], set_ids[b]) == (a, b)
    ]
    assert_same_rows(join.pairs(), expected_pairs)
    if limits.task_sets < 100:
        region_names = [
            name
            for (name,) in collect_sorted_rows(join.regions.select("region").distinct())
        ]
        assert any(name.count("/") > 1 for name in region_names) and any(
            "#" in name for name in region_names
        )


def test_connected_cluster_skips_tiling_and_long_texts_are_not_truncated(spark):
    template = prose("crowd", 200)
    long_words = prose("long", 300_000)
    cluster = [
        " ".join([*template[: n % 200], f"typo{n}", *template[n % 200 + 1 :]])
        for n in range(1_500)
    ]
    corpus = documents(
        spark,
        [
            *cluster,
            *(" ".join(long_words[:length]) for length in (300_000, 271_000, 240_000)),
        ],
    )
    join = jaccard_join(corpus, 3, 0.9, all_links=False)
    assert_same_rows(
        join.components().groupBy("component_id").count(),
        [(0, 1_500), (1_500, 2), (1_502, 1)],
    )
    assert join.regions.count() <= 3
    with pytest.raises(ValueError, match="all links"):
        join.pairs()


def test_tile_replication_does_not_grow_with_shuffle_partitions(spark):
    cluster = spark.range(50_000).selectExpr(
        "'crowd' AS region", "id AS set_id", "1 AS n_shingles"
    )
    regions = create_local_df(spark, [("crowd",)], "region string")
    empty_cores = create_local_df(spark, [], "region string, set_id bigint, hub bigint")
    baseline_count = voronoi._build_tiles(
        cluster, regions, empty_cores, RegionLimits()
    ).count()
    with session_settings(spark, {"spark.sql.shuffle.partitions": "600"}):
        assert (
            voronoi._build_tiles(cluster, regions, empty_cores, RegionLimits()).count()
            == baseline_count
        )


def test_screening_prunes_unrelated_texts_using_under_half_their_shingles():
    texts = pa.record_batch(
        {"text": [" ".join(prose(seed, 404)) for seed in range(20)]}
    )
    packed_buckets = islands._partition_shingles(
        5, 1, islands.get_screening_fraction(5, Fraction(4, 5)), [texts]
    )
    owners, exclusive_counts = islands._count_exclusive_shingles(packed_buckets)
    assert (
        len(owners) == 20
        and 400 // 5 < exclusive_counts.min()
        and exclusive_counts.max() < 400 // 2
    )


@pytest.mark.parametrize("broadcast_rows", [10**6, 0])
def test_deduplication_keeps_one_row_per_component_with_null_or_duplicate_ids(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(columns, "MAX_BROADCAST_ROWS", broadcast_rows)
    first, second, third = (" ".join(prose(seed, 100)) for seed in range(3))
    expected = [
        (1, first, "a"),
        (1, second, "b"),
        (None, third, "c"),
        *[(7, None, "d")] * 2,
        (8, "", "e"),
    ]
    duplicates = [
        (1, first, "a"),
        (1, first, "z"),
        (None, first, "f"),
        (5, f"{second} more", "g"),
        (None, third, "c"),
    ]
    corpus = create_local_df(
        spark, duplicates + expected, "doc_id bigint, text string, key string"
    )
    assert_same_rows(jaccard_join(corpus).distinct_documents(), expected)


def test_report_matches_reference_sql(spark, sample):
    assert_same_rows(
        near_copy_components(spark, str(sample)),
        run_reference_sql(sample, "near_copy_components"),
    )
    with_links = jaccard_join(
        spark.read.parquet(f"{sample}/documents.parquet"), 3, 0.9
    ).components()
    assert_same_rows(with_links, run_reference_sql(sample, "near_copy_links"))
