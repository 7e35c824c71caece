"""Test the transducer against Python's UTF-8 decoder and sets, and the audit against sequentially applied filters."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.llm import byte_counts
from rollbook.llm.byte_counts import ByteCountTransducer
from rollbook.llm.filter_audit import audit_filters, compute_document_stats
from rollbook.llm.reports import filter_interactions
from rollbook.scaling.lookups import create_local_df
from tests.llm.support import EDGE_CASE_TEXTS, prose, run_reference_sql
from tests.support import assert_same_rows

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
# Fragments that form valid and malformed UTF-8, and words that differ only in their trailing bytes or length.
FRAGMENTS = [
    b" ",
    b"\x0b",
    b"\x1c",
    b"A",
    b"a",
    b"\x00",
    b"|",
    b"12345678",
    *(char.encode() for char in "é€🙂\x85"),
]
FRAGMENTS += [
    b"\x80",
    b"\xa0",
    b"\xc0",
    b"\xc3",
    b"\xe0",
    b"\xed",
    b"\xf0\x9f",
    b"\xf4",
    b"\xff",
]
TRANSDUCER = ByteCountTransducer(step_bytes=100)


def plain_counts(content: bytes) -> list[int]:
    words, char_classes = content.split(), (rb"[A-Z]", rb"[#$%&*|]")
    class_counts = [len(re.findall(pattern, content)) for pattern in char_classes]
    return [
        len(words),
        len(set(words)),
        len(content.decode(errors="replace")),
        *class_counts,
    ]


def run_transducer(contents: list[bytes]) -> list[list[int]]:
    offsets = np.cumsum([0, *(len(content) + 1 for content in contents)])
    data = np.frombuffer(b"".join(content + b" " for content in contents), np.uint8)
    return TRANSDUCER.count_joined(data, offsets).T.tolist()


def compute_expected_filter_steps(
    rows: list[tuple], labels: list[tuple], filter_ids: str = "ABCDE"
) -> list[tuple]:
    def get_failed_filters(doc_id: int | None, text: str | None) -> set[str]:
        n_words, n_distinct, n_code_points, n_capitals, n_symbols = plain_counts(
            (text or "").encode()
        )
        earlier_texts = (
            other
            for other_id, other, *_ in rows
            if None not in (other_id, doc_id) and other_id < doc_id
        )
        is_duplicate = (text or "") in {other or "" for other in earlier_texts}
        checks = (
            n_words < 200,
            2 * n_distinct < n_words,
            50 * n_capitals > n_code_points,
            n_symbols,
            is_duplicate,
        )
        return {
            filter_id
            for filter_id, failed in zip("ABCDE", checks)
            if failed and filter_id in filter_ids
        }

    good_ids, toxic_ids = (
        {row[0] for row in labels if row[column] == 1} - {None} for column in (1, 2)
    )
    evaluated = [(row[2] or "", row[0], get_failed_filters(*row[:2])) for row in rows]
    steps = []
    totals = Counter()
    for source in {source for source, _, _ in evaluated}:
        source_docs = [
            (doc_id, failures)
            for doc_source, doc_id, failures in evaluated
            if doc_source == source
        ]
        for order in permutations(filter_ids):
            remaining = source_docs
            for step, filter_id in enumerate(order, start=1):
                removed = [
                    doc_id for doc_id, failures in remaining if filter_id in failures
                ]
                remaining = [doc for doc in remaining if filter_id not in doc[1]]
                totals[source, filter_id] += len(removed)
                redundant = sum(
                    filter_id in failures for _, failures in source_docs
                ) - len(removed)
                removed_by_label = (
                    sum(doc_id in ids for doc_id in removed)
                    for ids in (good_ids, toxic_ids)
                )
                unique = sum(failures == {filter_id} for _, failures in source_docs)
                steps.append(
                    (
                        source,
                        "".join(order),
                        step,
                        len(remaining),
                        len(removed),
                        redundant,
                        unique,
                        *removed_by_label,
                    )
                )
    return [(*row, totals[row[0], row[1][row[2] - 1]]) for row in steps]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=120).map(b"".join) | st.binary(),
        max_size=6,
    )
)
def test_transducer_counts_match_python_reference(contents):
    contents = [content * 3 for content in contents]
    assert run_transducer(contents) == list(map(plain_counts, contents))


def test_distinct_word_count_is_exact_when_all_hashes_collide(monkeypatch):
    monkeypatch.setattr(byte_counts, "mixed", np.zeros_like)
    words = [
        f"{'x' * length}{suffix}"
        for length in (0, 7, 8, 15, 40)
        for suffix in ("a", "b", "a\x00")
    ] * 2
    contents = [" ".join(words).encode(), b"a b", b"a a"]
    assert run_transducer(contents) == list(map(plain_counts, contents))


def test_audit_matches_sequentially_applied_filters(spark, many_tasks):
    rng = random.Random(5)
    long_text = " ".join(prose(0, 200))
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text.upper(),
        f"{long_text} $",
        f"{long_text} {long_text} {long_text} A|",
        " ".join(prose(0, 199)),
    ]
    # Boundary cases: exactly at and just past the distinct-word and uppercase thresholds.
    texts += ["a b a b", "a b a b a", "A" + "é" * 49, "A" + "é" * 48]
    rows = [
        (*map(rng.choice, ([None, 7, i, i], texts, [None, "", "web"])), 1, 2)
        for i in range(80)
    ]
    labels = [
        (rng.choice([None, *range(80)]), *rng.choices([0, 1, None], k=2))
        for _ in range(90)
    ]
    documents = create_local_df(
        spark, rows, "doc_id bigint, text string, source string, part int, digest int"
    )
    stats_df = compute_document_stats(documents)
    labels_df = create_local_df(spark, labels, LABELS_SCHEMA)
    assert_same_rows(
        audit_filters(stats_df, labels_df), compute_expected_filter_steps(rows, labels)
    )
    two_filters = {"E": "is_copy", "D": "n_symbols > 0"}
    assert_same_rows(
        audit_filters(stats_df, labels_df.limit(0), two_filters),
        compute_expected_filter_steps(rows, [], "ED"),
    )
    with pytest.raises(ValueError, match="one character"):
        audit_filters(stats_df, labels_df, {"short": "n_words < 5"})


def test_report_matches_reference_sql(spark, sample):
    assert_same_rows(
        filter_interactions(spark, str(sample)),
        run_reference_sql(sample, "filter_interactions"),
    )
