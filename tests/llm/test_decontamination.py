"""Tests for winnowing-based decontamination against a brute-force comparison of every position and passage."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from rollbook.llm import columns, decontamination
from rollbook.llm.decontamination import (
    OverlapConfig,
    compute_benchmark_overlap,
    drop_contaminated,
    winnow,
)
from rollbook.llm.reports import benchmark_contamination
from rollbook.scaling.lookups import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    PYTHON_NODE_PATTERN,
    documents,
    tokenize_lowercase,
    prose,
    run_reference_sql,
    values,
)
from tests.support import assert_same_rows, get_final_plan

ITEMS_SCHEMA = "item_id bigint, text string"
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def brute_force_contamination(
    text: str | None, items: list[tuple], passage_words: int
) -> tuple:
    words = tokenize_lowercase(text, WORD)
    matched_positions = set()
    matched_items = set()
    for item_id, content in items:
        item_words = tokenize_lowercase(content, WORD)
        size = min(passage_words, len(item_words))
        passages = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
            if size
        }
        for start in range(len(words)):
            if tuple(words[start : start + size]) in passages:
                matched_positions.update(range(start, start + size))
                matched_items.add("" if item_id is None else str(item_id))
    return (
        len(words),
        len(matched_positions),
        ",".join(sorted(matched_items)),
        bool(matched_positions) and 20 * len(matched_positions) >= len(words),
    )


@pytest.mark.parametrize(
    ("overlap", "broadcast_rows"),
    [
        (OverlapConfig(), 10**6),
        (OverlapConfig(), 0),
        (OverlapConfig(6, gram_words=2), 10**6),
    ],
)
def test_benchmark_overlap_matches_brute_force(
    spark, many_tasks, monkeypatch, overlap, broadcast_rows
):
    monkeypatch.setattr(columns, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(7)
    contents = [prose(length, length) for length in (1, 2, 4, 5, 7, 12, 13, 14, 40)]
    contents += [rng.choices("ab", k=60), ["a"] * 20, ["É", "🙂"], contents[-1][5:25]]
    items = [(item_id, " ".join(words)) for item_id, words in enumerate(contents)]
    items += [items[3], (None, "no ID here"), (20, None), (21, "?!")]

    def generate_text(seed: int) -> str:
        words = prose(f"before {seed}", rng.choice([0, 3, 300]))
        for content in rng.sample(contents, 2):
            words += content[rng.choice([0, 0, 1]) :][: rng.choice([12, 13, 30])]
        return rng.choice([" ", ", ", "_\n"]).join(words).upper()

    texts = [
        *map(generate_text, range(150)),
        *EDGE_CASE_TEXTS,
        "é 🙂",
        "No id: here",
        " ".join(rng.choices("ab", k=3_000)),
    ]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (0, texts[1]),
        (None, texts[2]),
        (None, "clean"),
    ]
    corpus = create_local_df(spark, rows, "doc_id bigint, text string")
    overlap_df = compute_benchmark_overlap(
        corpus, create_local_df(spark, items, ITEMS_SCHEMA), overlap
    )
    assert_same_rows(
        overlap_df.select(
            "doc_id", "n_words", "n_hit", F.array_join("items", ","), "contaminated"
        ),
        [
            (doc_id, *brute_force_contamination(content, items, overlap.passage_words))
            for doc_id, content in rows
        ],
    )


def test_tokenizer_splits_on_non_alphanumeric_ascii(spark):
    text = "x".join(map(chr, [*range(0x300), 0x2028, 0x1F642]))
    tokens = values(
        documents(spark, [text]), columns.tokenize_words("text", decontamination.WORD)
    )
    assert tokens == [re.findall("[0-9A-Za-z\x80-\U0010ffff]+", text)]


def test_winnowing_selects_about_one_fifth_of_ngrams(spark):
    fingerprints = columns.let(
        columns.tokenize_words("text"), lambda words: winnow(words, 5, 9)
    )
    assert (
        900
        < len(
            set(values(documents(spark, [" ".join(prose(1, 5_000))]), fingerprints)[0])
        )
        < 1_100
    )


def test_short_items_add_few_fingerprints(spark):
    corpus = documents(spark, [" ".join(prose(1, 5_000))])
    items = [
        (length, " ".join(prose(f"item {length}", length)))
        for length in (1, 2, 3, 4, 5, 9, 40)
    ]
    _, schemes = decontamination._extract_benchmark_passages(
        create_local_df(spark, items, ITEMS_SCHEMA), OverlapConfig()
    )
    assert (
        900
        < decontamination._fingerprint_documents(corpus, schemes, 13).count()
        < 1_200
    )


def test_passages_shared_by_all_items_map_to_one_item_set(spark):
    instruction = " ".join(prose("instruction", 40))
    benchmark = create_local_df(
        spark,
        [(item_id, f"{instruction} question{item_id}") for item_id in range(200)],
        ITEMS_SCHEMA,
    )
    passages, item_set_members = decontamination._group_passages_by_item_set(
        decontamination._extract_benchmark_passages(benchmark, OverlapConfig())[0]
    )
    # The instruction's 28 passages share one set of 200 items; each item adds a unique passage and a singleton set.
    assert (passages.count(), item_set_members.count()) == (228, 400)
    overlap_df = compute_benchmark_overlap(
        documents(spark, [instruction, f"{instruction} question7", "other"]), benchmark
    )
    assert values(overlap_df, F.size("items")) == [200, 200, 0]


def test_drops_documents_at_five_percent_overlap_and_preserves_columns(spark):
    item_words = prose("item", 13)
    rows = [
        (1, " ".join(item_words + prose(1, 247)), "a"),
        (1, " ".join(item_words + prose(1, 248)), "b"),
    ]
    rows += [(None, None, "c")] * 2
    corpus = create_local_df(spark, rows, "doc_id bigint, text string, key string")
    benchmark = create_local_df(spark, [(1, " ".join(item_words))], ITEMS_SCHEMA)
    clean_df = drop_contaminated(corpus, benchmark)
    assert_same_rows(clean_df, rows[1:])
    assert not re.search(PYTHON_NODE_PATTERN, get_final_plan(clean_df))
    assert_same_rows(drop_contaminated(corpus, benchmark.limit(0)), rows)


def test_contamination_report_matches_reference_sql(spark, sample):
    expected = run_reference_sql(sample, "benchmark_contamination")
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(benchmark_contamination(spark, str(sample)), expected)
