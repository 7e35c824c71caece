"""Detect and mask passwords, tokens and keys, including those under any number of nested encodings.

Starting from the raw text, each layer is scanned and passed to every decoder, and the decoded layers are processed
in turn until no new ones appear. Layers track their offsets, so findings are reported at the encoded characters
in the original document. The traversal is depth-first, so its stack holds one layer per nesting level.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.batches import map_texts
from rollbook.llm.columns import pack_row
from rollbook.llm.decoders import DECODERS, DecodedLayer
from rollbook.llm.offsets import TextView
from rollbook.llm.spans import build_mask_rewrites

MASK = "[SECRET]"

# Maps each kind to a pattern that captures the secret value in group 1, and the minimum length of that value.
_DETECTORS = {
    "assign": (
        re.compile(
            r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
        ),
        6,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"([0-9a-f]{24,})"), 24),
}
UNSCANNED = "unscanned"
SECRET_KINDS = (*_DETECTORS, UNSCANNED)


class SecretFinding(NamedTuple):
    """A detected secret. ``value_start`` skips any key name, and ``layers`` lists its encodings, outermost first."""

    kind: str
    start: int
    end: int
    value_start: int
    layers: tuple[str, ...]


def find_secrets(text: Column | str = "text") -> Column:
    """Return an array of ``SecretFinding`` structs, sorted by start, then ``SECRET_KINDS`` order; empty for null.

    Plaintext findings of the same kind never overlap, and an encoded finding is dropped if another of its kind covers
    it. Nesting depth and length are unlimited, so runtime scales with the decoded size. A compressed stream that cannot
    be read in bounded memory is reported as ``unscanned``, so that it is masked rather than trusted. This applies only
    to a stream that fills a window of over 128 MiB, or a long one that spans two chunks of an enclosing stream.
    """
    fields = "kind string, start bigint, end bigint, value_start bigint, layers array<string>"
    return map_texts(secrets_in, f"array<struct<{fields}>>", text)


def mask_secrets(documents: DataFrame) -> DataFrame:
    """Replace each secret value with ``MASK``. Null texts, texts without secrets and other columns are unchanged."""
    masked_df = pack_row(documents, masked=map_texts(_mask_or_none, "string", "text"))
    row = F.col("row").withField("text", F.coalesce("masked", "row.text"))
    return masked_df.select(row.alias("row")).select("row.*")


def secrets_in(text: str) -> list[SecretFinding]:
    """Return the secret findings in a single string, as described in ``find_secrets``."""
    findings: dict[tuple[int, int, int], SecretFinding] = {}
    for view, layers, unscanned in _iter_decoded_layers(text):
        for kind, start, end, value_start in [
            *_detect_secrets(view.text),
            *[(UNSCANNED, 0, len(view.text), 0)] * unscanned,
        ]:
            secret = SecretFinding(
                kind,
                *view.source_span(start, end),
                view.source_span(value_start, end)[0],
                layers,
            )
            key = secret.start, SECRET_KINDS.index(kind), -secret.end
            findings[key] = min(
                findings.get(key, secret),
                secret,
                key=lambda finding: len(finding.layers),
            )

    deduplicated, rightmost_by_kind = [], {}
    for secret in map(findings.get, sorted(findings)):
        rightmost = rightmost_by_kind.get(secret.kind)
        if rightmost is None or secret.end > rightmost.end:
            rightmost_by_kind[secret.kind] = secret
        elif secret.layers and secret.value_start >= rightmost.value_start:
            continue
        deduplicated.append(secret)
    return sorted(
        deduplicated,
        key=lambda finding: (
            finding.start,
            SECRET_KINDS.index(finding.kind),
            finding.end,
        ),
    )


def _iter_decoded_layers(text: str) -> Iterator[tuple[TextView, tuple[str, ...], bool]]:
    """Yield each layer's view, its encodings, and whether some of its content could not be read.

    Layers are deduplicated by content and source span. This breaks cycles (e.g. an archive that contains itself),
    merges the different decoding orders of independent encodings, and skips a decompression bomb's identical chunks.
    """

    def decode_layer(
        outer: DecodedLayer, encodings: tuple[str, ...]
    ) -> Iterator[tuple[DecodedLayer, tuple[str, ...]]]:
        for name, decoder in DECODERS.items():
            for inner in decoder(outer.view):
                unscanned = inner.unread or inner.unfinished and outer.cut
                yield inner._replace(
                    cut=inner.cut or outer.cut, unread=unscanned
                ), encodings + (name,) * inner.times

    yield (root_view := TextView(text)), (), False
    stack = [decode_layer(DecodedLayer(root_view), ())]
    seen = set()
    while stack:
        layer, encodings = next(stack[-1], (None, ()))
        if layer is None:
            stack.pop()
            continue
        digest = xxhash.xxh3_128_digest(
            layer.view.text.encode("utf-8", "surrogatepass")
        )
        if (
            dedup_key := (
                digest,
                layer.view.source_span(0, len(layer.view.text)),
                layer.unread,
            )
        ) not in seen:
            seen.add(dedup_key)
            yield layer.view, encodings, layer.unread
            stack.append(decode_layer(layer, encodings))


def _detect_secrets(text: str) -> Iterator[tuple[str, int, int, int]]:
    for kind, (pattern, min_len) in _DETECTORS.items():
        yield from (
            (kind, *match.span(), match.start(1))
            for match in pattern.finditer(text)
            if len(match[1]) >= min_len
        )


def _mask_or_none(text: str) -> str | None:
    rewrites = build_mask_rewrites(
        (secret.value_start, secret.end, MASK) for secret in secrets_in(text)
    )
    return TextView(text).rewritten(rewrites).text if rewrites else None
