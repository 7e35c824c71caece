"""Tests for worklist-based secret scanning of nested encodings. All credentials are synthetic."""

from __future__ import annotations

import base64
import bz2
import gzip
import hashlib
import lzma
import re
import tracemalloc
import zlib
from functools import reduce
from urllib.parse import quote, quote_plus

import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.llm import decoders, secret_scan
from rollbook.llm.offsets import Rewrite, TextView
from rollbook.llm.reports import secret_findings
from rollbook.llm.secret_scan import SECRET_KINDS, mask_secrets, secrets_in
from rollbook.scaling.lookups import create_local_df
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose
from tests.support import assert_same_rows

ACCESS_KEY = "AKIA" + "MADEUP23" * 2
FRAGMENTS = [
    "ToKeN",
    "api_key",
    "ſecret",
    " ",
    "=",
    ":",
    '"',
    "AKIA",
    "abc123",
    "B" * 8,
    "🙂",
    "\n",
]
REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def packed_by(compress):
    return lambda text: base64.b64encode(compress(text.encode())).decode()


ENCODERS = [
    lambda text: quote(text, safe=""),
    lambda text: "".join(f"\\u{ord(character):04x}" for character in text),
    lambda text: "".join(f"&#{ord(character)};" for character in text),
    lambda text: base64.urlsafe_b64encode(text.encode()).decode().rstrip("="),
    lambda text: base64.encodebytes(text.encode()).decode(),
    lambda text: base64.b64encode(text.encode("utf-16-le")).decode(),
    lambda text: text.encode().hex().upper(),
    *map(
        packed_by,
        (
            bytes,
            gzip.compress,
            zlib.compress,
            bz2.compress,
            lzma.compress,
            zstandard.compress,
        ),
    ),
]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_plaintext_findings_match_reference_patterns(parts):
    text = "".join(parts) * 2
    expected = [
        (match.start(), kind_index, match.end())
        for kind_index, (pattern, group, min_length) in enumerate(
            REFERENCE_PATTERNS.values()
        )
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    actual = [
        (finding.start, secret_scan.SECRET_KINDS.index(finding.kind), finding.end)
        for finding in secrets_in(text)
        if not finding.layers
    ]
    assert actual == sorted(expected)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from(ENCODERS), min_size=1, max_size=3))
def test_access_key_is_detected_and_masked_under_nested_encodings(encoders):
    payload = reduce(lambda text, encode: encode(text), encoders, f"id: {ACCESS_KEY};")
    text = f"🙂 Before, {payload} and after."
    keys = [finding for finding in secrets_in(text) if finding.kind == "access"]
    assert keys and all(10 <= key.start < key.end <= 10 + len(payload) for key in keys)
    masked = (
        text[: min(key.start for key in keys)]
        + secret_scan.MASK
        + text[max(key.end for key in keys) :]
    )
    assert "access" not in {finding.kind for finding in secrets_in(masked)}


def test_spans_map_to_encoded_source_characters():
    def get_matches(text: str) -> list[tuple]:
        return [
            (text[finding.start : finding.end], finding.layers)
            for finding in secrets_in(text)
        ]

    assert get_matches(f"é ?q={quote(quote('x password=hunter22 y'))}") == [
        ("password%253Dhunter22", ("url", "url"))
    ]
    assert get_matches(quote_plus("token = hunter22;")) == [
        ("token+%3D+hunter22", ("url",))
    ]
    assert get_matches("ｐass\u200bword=hunter22") == [
        ("ｐass\u200bword=hunter22", ("unicode",))
    ]
    encode = packed_by(bytes)
    assert get_matches("see/" + encode(" " * 30 + "token=abcdef" + " " * 30)) == [
        (encode("token=abcdef"), ("base64",))
    ]
    assert get_matches(deeply_encoded := "secret%" + "25" * 200 + "3Dhunter22")[0] == (
        deeply_encoded,
        ("url",) * 201,
    )


def test_scan_terminates_on_decoding_cycle(monkeypatch):
    def reverse(view):
        yield decoders.DecodedLayer(
            view.excerpt(Rewrite(0, len(view.text), view.text[::-1]))
        )

    monkeypatch.setitem(decoders.DECODERS, "reversed", reverse)
    assert [finding.layers for finding in secrets_in(ACCESS_KEY[::-1])] == [
        ("reversed",)
    ]


@pytest.mark.parametrize(
    "compress", [gzip.compress, bz2.compress, lzma.compress, zstandard.compress]
)
def test_detects_secrets_after_padding_and_across_chunks_in_bounded_memory(compress):
    padding = " " * (decoders.CHUNK_BYTES - 9)
    decompression_bomb = packed_by(compress)(
        f"{padding}token=hunter22{padding * 15}{ACCESS_KEY}"
    )
    tracemalloc.start()
    findings = [
        finding
        for finding in secrets_in(f"Before {decompression_bomb} after")
        if finding.kind != "hex"
    ]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [finding[:3] for finding in findings] == [
        (kind, 7, 7 + len(decompression_bomb)) for kind in ("assign", "access")
    ]
    assert peak_bytes < 8 * decoders.CHUNK_BYTES


def compress_and_encode(codec: str, content: bytes) -> str:
    if codec == "xz":
        return base64.b64encode(lzma.compress(content, preset=6)).decode()
    parameters = zstandard.ZstdCompressionParameters(window_log=23)
    compressor = zstandard.ZstdCompressor(compression_params=parameters).compressobj()
    return base64.b64encode(compressor.compress(content) + compressor.flush()).decode()


@pytest.mark.parametrize("kind", ["xz", "zstd"])
def test_stream_with_oversized_window_is_scanned_up_to_limit_then_reported(
    monkeypatch, kind
):
    monkeypatch.setattr(decoders, "_MAX_WINDOW_BYTES", 2**20)
    assert [
        finding.kind
        for finding in secrets_in(compress_and_encode(kind, ACCESS_KEY.encode()))
    ] == ["access"]
    oversized = compress_and_encode(kind, ACCESS_KEY.encode() + b" " * 2**22)
    assert [finding[:3] for finding in secrets_in(f"a {oversized} b")] == [
        (secret_kind, 2, 2 + len(oversized)) for secret_kind in SECRET_KINDS[1::2]
    ]


def test_long_nested_stream_across_chunk_boundary_is_reported_as_unscanned(monkeypatch):
    monkeypatch.setattr(decoders, "CHUNK_BYTES", 4_000)
    monkeypatch.setattr(decoders, "OVERLAP_BYTES", 1_000)
    for padding, expected_kinds in [
        ("", ["access"]),
        (" ".join(prose(1, 3_000)), ["unscanned"]),
    ]:
        nested = gzip.compress(
            b" " * 3_980 + gzip.compress(f"{padding} {ACCESS_KEY}".encode(), mtime=0),
            mtime=0,
        )
        assert [
            finding.kind for finding in secrets_in(base64.b64encode(nested).decode())
        ] == expected_kinds


@pytest.mark.parametrize(
    "sign",
    [
        f"%{'25' * 200}3D",
        f"%{'25' * 4_000}3D",
        f"&{'amp;' * 4_000}#61;",
        f"%{'26#37;' * 100}3D",
    ],
    ids=["200 url", "4,000 url", "4,000 references", "200 in turn"],
)
def test_deeply_encoded_secret_in_long_line_is_masked_without_changing_surrounding_text(
    sign,
):
    words = " ".join(prose(2, 90_000))
    text = f"{words} secret{sign}hunter22 {words}"
    findings = secrets_in(text)
    assert [finding[:3] for finding in findings if finding.layers] == [
        ("assign", len(words) + 1, len(text) - len(words) - 1)
    ]
    masked = secret_scan._mask_or_none(text)
    assert masked.startswith(f"{words} secret") and masked.endswith(f"[SECRET] {words}")


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                "token",
                "%74oken",
                "=",
                "%3A",
                "%253A",
                " ",
                "  ",
                "%20",
                "x",
                "hunter22",
                "\n",
            ]
        )
    )
)
def test_windowed_scan_covers_all_matches_from_full_text_decoding(parts):
    text, expected_ends = "".join(parts) * 2, set()
    view = TextView(text)
    for _ in range(3):
        matches = re.finditer(REFERENCE_PATTERNS["assign"][0], view.text)
        expected_ends |= {
            view.source_span(*match.span())[1]
            for match in matches
            if len(match[2]) >= 6
        }
        escapes = re.finditer("%(..)", view.text)
        view = view.rewritten(
            Rewrite(*match.span(), chr(int(match[1], 16))) for match in escapes
        )
    assert all(
        any(finding.start < end <= finding.end for finding in secrets_in(text))
        for end in expected_ends
    )


def test_malformed_encodings_are_partially_decoded():
    # The inputs are deliberately truncated or corrupted.
    stream = gzip.compress(f"{ACCESS_KEY} {'filler ' * 20}".encode(), mtime=0)
    for malformed in (stream[:-9], stream[:-8] + b"\xff" * 8):
        assert [
            finding.kind for finding in secrets_in(base64.b64encode(malformed).decode())
        ] == ["access"]
    assert (
        secrets_in(
            "\u200b\n100% %zz \\ud800 \\u12 &#99999999; &#1; eJwAAAAAAAAAAAAAAAAA"
        )
        == []
    )


def test_reports_and_masks_secrets(spark, tmp_path):
    text = f'🙂 token = "{"ab" * 12}" {quote("passwd=hunter22")}'
    documents(spark, [text, *EDGE_CASE_TEXTS]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    plaintext_spans = "assign:2:35,hex:11:35"
    digest = lambda spans: hashlib.sha256(spans.encode()).hexdigest()
    assert_same_rows(
        secret_findings(spark, str(tmp_path)),
        [(0, 1, 0, 1, digest(plaintext_spans), f"{plaintext_spans},assign:37:54")]
        + [
            (1 + index, 0, 0, 0, digest(""), "")
            for index in range(len(EDGE_CASE_TEXTS))
        ],
    )
    rows = [*[(None, text, "mine")] * 2, (1, None, None), (2, "clean", "x")]
    masked_df = mask_secrets(
        create_local_df(spark, rows, "doc_id bigint, text string, masked string")
    )
    assert_same_rows(
        masked_df,
        [(None, '🙂 token = "[SECRET]" passwd%3D[SECRET]', "mine")] * 2 + rows[2:],
    )
