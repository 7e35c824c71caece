"""Test PII detection against reference regexes and hand-written obfuscations. All addresses and numbers are fake."""

from __future__ import annotations

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.llm.personal_data import identifiers_in, mask_personal_data
from rollbook.llm.reports import personal_data_findings
from tests.llm.support import EDGE_CASE_TEXTS, documents, values
from tests.support import assert_same_rows


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text: str) -> bool:
    digits = extract_digits(text)[::-1]
    return (
        16 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(2 * n - 9 * (n > 4) for n in digits[1::2])) % 10
        == 0
    )


FRAGMENTS = [*"@.+- (a1٣", "a@b.c", "1.2.", "0255", "256", "4242", "4242 4242", " one "]
REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


@settings(max_examples=600, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25))
def test_unobfuscated_findings_equal_validated_leftmost_regex_matches(fragments):
    text = "".join(fragments)
    expected = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    assert [
        finding[:3] for finding in identifiers_in(text) if not finding.disguised
    ] == expected


@pytest.mark.parametrize(
    ("kind", "written"),
    [
        ("email", "ann [at] example (dot) org"),
        ("email", "ann dot lee at mail dot example dot org"),
        ("email", "ann.lee at example.org"),
        ("email", "ANN_AT_EXAMPLE_DOT_ORG"),
        ("email", "ann @ example.org"),
        ("email", "ann AT example.org"),
        ("email", "ann_at_example.org"),
        ("email", "jоhn@example.org"),
        ("email", "a\u200bnn＠ｅxample．org"),
        ("ip", "192 dot 0 dot 2 dot one"),
        ("ip", "192[.]0[.]2[.]𝟕"),
        ("card", " ".join(["four two"] * 8)),
        ("card", "4242-４２４２-four two four two-٤٢٤٢"),
        ("phone", "plus one (202) five five five-oh one 42"),
        ("phone", "two oh two, five five five, zero one four two"),
    ],
)
def test_obfuscated_identifier_is_detected_at_original_offsets(kind, written):
    prefix = "🙂 ﬁrst, one (dot) two; "
    findings = [
        finding
        for finding in identifiers_in(f"{prefix}{written}, thanks.")
        if finding.disguised
    ]
    assert findings == [(kind, len(prefix), len(prefix) + len(written), True)]


def test_no_false_positives_in_ordinary_prose_or_long_repeated_sequences():
    sentence = "Look at example.org at one, on the dot. Order 2025550142 has two parts."
    sentence += " Look At example.org, LOOK AT example.org, get v2 at example.com or v2.1 or setup.exe at example.com."
    assert not any(
        map(
            identifiers_in,
            [sentence, "1" * 300_000, "a." * 200_000, "9" * 5_000 + ".1.1.1"],
        )
    )


def test_reports_and_masks_personal_data(spark, tmp_path):
    corpus = documents(
        spark,
        ["🙂 +1 202 555 0142, bo(at)example.org, al@example.org", *EDGE_CASE_TEXTS],
    )
    with_duplicate = corpus.union(corpus.where("doc_id = 0"))
    with_duplicate.selectExpr("*", "1 AS found").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    plain_spans = "email:38:52,phone:2:17"
    digest = lambda spans: hashlib.sha256(spans.encode()).hexdigest()
    assert_same_rows(
        personal_data_findings(spark, str(tmp_path)),
        [(0, 1, 0, 0, 1, digest(plain_spans), f"email:19:36,{plain_spans}")] * 2
        + [(1 + i, 0, 0, 0, 0, digest(""), "") for i in range(len(EDGE_CASE_TEXTS))],
    )
    assert values(corpus, mask_personal_data()) == [
        "🙂 [PHONE], [EMAIL], [EMAIL]",
        "",
        *EDGE_CASE_TEXTS[1:],
    ]
