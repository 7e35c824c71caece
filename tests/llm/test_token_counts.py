"""Tests that incrementally updated token counts match a full re-encoding of each text."""

from __future__ import annotations

import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from rollbook.errors import MissingInputError
from rollbook.llm.personal_data import mask_personal_data
from rollbook.llm.reports import masked_token_counts
from rollbook.llm.token_counts import (
    PRE_TOKEN_PATTERN,
    apply_edits,
    load_tokenizer,
    token_count,
    with_token_trees,
)
from rollbook.scaling.lookups import create_local_df
from rollbook.storage import materialize
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose, values
from tests.support import assert_same_rows

EDITS_SCHEMA = (
    "doc_id bigint, edits array<struct<start bigint, end bigint, text string>>"
)
FRAGMENTS = [
    *" \n\t '.,s1é🙂\x1c",
    "  ",
    "'ll",
    "'r",
    "e",
    "word",
    " the",
    "42",
    "漢字。",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer(spark):
    return load_tokenizer(spark)


@pytest.fixture(scope="module")
def count(tokenizer):
    encoding = tiktoken.Encoding(
        "whole",
        pat_str=PRE_TOKEN_PATTERN,
        mergeable_ranks=tokenizer.value.ranks,
        special_tokens={},
    )
    return lambda text: len(encoding.encode_ordinary(text or ""))


@pytest.mark.parametrize("leaf_chars", [1, 12])
def test_materialized_token_trees_stay_exact_after_random_edits(
    spark, tokenizer, count, leaf_chars
):
    rng = random.Random(leaf_chars)

    def make_random_text(max_fragments: int) -> str:
        return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, max_fragments)))

    texts = [*(make_random_text(60) for _ in range(400)), *EDGE_CASE_TEXTS[1:5]]
    trees_df = with_token_trees(
        documents(spark, texts), tokenizer, leaf_chars=leaf_chars
    )
    for _ in range(4):
        edits = []
        for doc_id, text in enumerate(texts):
            offsets = sorted(rng.choices(range(len(text) + 1), k=2 * rng.randint(0, 3)))
            doc_edits = [
                (start, end, make_random_text(rng.choice([0, 2, 40])))
                for start, end in zip(offsets[::2], offsets[1::2])
            ]
            for start, end, replacement in reversed(doc_edits):
                texts[doc_id] = (
                    texts[doc_id][:start] + replacement + texts[doc_id][end:]
                )
            edits.append((doc_id, doc_edits))
        with_edits_df = trees_df.join(
            create_local_df(spark, edits, EDITS_SCHEMA), "doc_id"
        )
        trees_df = materialize(
            apply_edits(with_edits_df, "edits", tokenizer, leaf_chars=leaf_chars).drop(
                "edits"
            )
        )
        assert values(trees_df, "text") == texts
        assert values(trees_df, token_count()) == list(map(count, texts))


def test_small_edit_to_long_text_reencodes_few_characters(spark, tokenizer, count):
    text = " ".join(prose(1, 50_000))
    edit = F.expr(
        "array(named_struct('start', 100000L, 'end', 100003L, 'text', 'new words'))"
    )
    edited_df = apply_edits(
        with_token_trees(documents(spark, [text]), tokenizer), edit, tokenizer
    )
    n_tokens, reencoded_chars = edited_df.select(
        token_count(), "reencoded_chars"
    ).first()
    assert (
        n_tokens == count(f"{text[:100_000]}new words{text[100_003:]}")
        and 0 < reencoded_chars < 300
    )


def test_handles_edge_case_edits_and_texts(spark, tokenizer, count):
    cases = [
        ("abc def", [(5, 99, "X"), (-4, 1, None)], "bc dX"),
        ("abc def", [(2, 5, "X"), (0, 3, "Y"), (3, 4, "Z")], "YXZef"),
        ("abc def", [None, (None, 2, "no"), (3, None, "1"), (3, 0, "2")], "abc12 def"),
        ("abc def", [(0, 7, "")], ""),
        (None, [(0, 0, "new text")], "new text"),
        *((text, edits, text) for text in EDGE_CASE_TEXTS for edits in (None, [])),
    ]
    rows = [
        (doc_id, edits, text, "mine") for doc_id, (text, edits, _) in enumerate(cases)
    ]
    trees_df = with_token_trees(
        create_local_df(spark, rows, f"{EDITS_SCHEMA}, text string, edited string"),
        tokenizer,
    )
    edited_df = apply_edits(trees_df, "edits", tokenizer)
    actual = values(
        edited_df, F.struct("text", token_count().alias("tokens"), "edited")
    )
    assert actual == [
        {"text": text, "tokens": count(text), "edited": "mine"} for *_, text in cases
    ]


def test_duplicate_rows_and_ids_are_edited_independently(spark, tokenizer, count):
    edits_by_expected_text = {
        "one two": [],
        "one, two": [(3, 3, ",")],
        "two": [(0, 4, "")],
    }
    doc_ids = (1, 1, None, None)
    rows = [
        (doc_id, edits, "one two")
        for doc_id in doc_ids
        for edits in edits_by_expected_text.values()
    ]
    trees_df = with_token_trees(
        create_local_df(spark, rows, f"{EDITS_SCHEMA}, text string"), tokenizer
    )
    edited_df = apply_edits(trees_df, "edits", tokenizer).select(
        "doc_id", "text", token_count()
    )
    assert_same_rows(
        edited_df,
        [
            (doc_id, text, count(text))
            for doc_id in doc_ids
            for text in edits_by_expected_text
        ],
    )


def test_missing_vocabulary_error_names_environment_variable(spark, monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(MissingInputError, match="TOKENIZER_DIR"):
        load_tokenizer(spark)


def test_report_counts_tokens_before_and_after_masking(spark, sample, count):
    corpus_df = spark.read.parquet(f"{sample}/documents.parquet")
    report = masked_token_counts(spark, str(sample)).toPandas().sort_values("doc_id")
    assert report.n_tokens.tolist() == list(map(count, values(corpus_df, "text")))
    assert report.n_tokens_masked.tolist() == list(
        map(count, values(corpus_df, mask_personal_data()))
    )
    assert 0 < report.reencoded_chars.sum() < 300 * report.n_edits.sum()
