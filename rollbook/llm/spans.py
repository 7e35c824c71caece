"""Helpers for scan findings: arrays of structs with ``kind``, ``start`` and ``end``.

Offsets are zero-based code point positions, and ends are exclusive. Findings may overlap.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.llm.offsets import Rewrite


def format_findings(findings: Column) -> Column:
    """Format the findings as a comma-separated string of ``kind:start:end`` entries."""
    formatted = F.transform(
        findings,
        lambda finding: F.concat_ws(
            ":", finding["kind"], finding["start"], finding["end"]
        ),
    )
    return F.array_join(formatted, ",")


def count_findings(findings: Column, kind: str) -> Column:
    """Count the findings of the given kind."""
    return F.size(F.filter(findings, lambda finding: finding["kind"] == kind)).cast(
        "bigint"
    )


def build_mask_rewrites(spans: Iterable[tuple[int, int, str]]) -> list[Rewrite]:
    """Build rewrites for ``(start, end, mask)`` spans. Overlapping spans are merged and use the first span's mask."""
    merged: list[Rewrite] = []
    for start, end, mask in sorted(spans):
        if merged and start < merged[-1].end:
            merged[-1] = merged[-1]._replace(end=max(end, merged[-1].end))
        else:
            merged.append(Rewrite(start, end, mask))
    return merged
