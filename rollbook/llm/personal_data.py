"""Detect and mask plain or obfuscated PII: email addresses, IP addresses, card numbers and phone numbers.

Each text is scanned as is, and again after a chain of transducers has deobfuscated it. Every step tracks
offsets, so findings in the deobfuscated text are reported at their positions in the original.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import regex
from pyspark.sql import Column

from rollbook.llm.batches import map_texts
from rollbook.llm.disguises import TRANSDUCERS
from rollbook.llm.offsets import Rewrite, TextView
from rollbook.llm.spans import build_mask_rewrites


class PiiFinding(NamedTuple):
    """A detected PII span. ``disguised`` is true if it is found only after deobfuscation."""

    kind: str
    start: int
    end: int
    disguised: bool


def _extract_digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def _is_ip_address(text: str) -> bool:
    return all(
        len(number := octet.lstrip("0")) <= 3 and int(number or 0) <= 255
        for octet in text.split(".")
    )


def _is_card_number(text: str) -> bool:
    digits = _extract_digits(text)[::-1]
    luhn_terms = (
        sum(divmod(int(digit) * (1 + i % 2), 10)) for i, digit in enumerate(digits)
    )
    return 16 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


# If a run fails to match at its first character, it fails at all of them. (*SKIP) skips it to keep the search linear.
_DETECTORS = {
    "email": (
        regex.compile(
            r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        bool,
    ),
    "ip": (regex.compile(r"[0-9]++(*SKIP)\.[0-9]++\.[0-9]++\.[0-9]++"), _is_ip_address),
    "card": (regex.compile(r"[0-9]++(?:[ -][0-9]++)*+"), _is_card_number),
    "phone": (
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda text: 8 <= len(_extract_digits(text)) <= 15,
    ),
}
PII_KINDS = tuple(_DETECTORS)

_DIGIT = regex.compile("[0-9]")
# Ten or eleven digits without a country code are ambiguous, so they count as a phone number only when obfuscated.
_NATIONAL_NUMBER = regex.compile(
    r"(?<![0-9+][ ().-]{0,2})[0-9](?:[ -]?[0-9]){9,10}(?![ .-]?[0-9])"
)
_MIN_OBFUSCATED_DIGITS = 3


def find_personal_data(text: Column | str = "text") -> Column:
    """Return an array of ``PiiFinding`` structs, sorted by kind (``PII_KINDS`` order), then start; empty for null.

    Plain findings of the same kind never overlap, and a candidate that fails validation is not searched for a shorter
    match. An obfuscated finding is included unless a plain finding of the same kind covers it.
    """
    return map_texts(
        identifiers_in,
        "array<struct<kind string, start bigint, end bigint, disguised boolean>>",
        text,
    )


def personal_data_edits(text: Column | str = "text") -> Column:
    """Return the sorted ``(start, end, text)`` edits that replace all findings with masks such as ``[EMAIL]``."""
    return_type = "array<struct<start bigint, end bigint, text string>>"
    return map_texts(
        lambda text: [rewrite[:3] for rewrite in _build_mask_rewrites(text)],
        return_type,
        text,
    )


def mask_personal_data(text: Column | str = "text") -> Column:
    """Return the text with all PII findings masked; empty for null."""
    return map_texts(
        lambda text: TextView(text).rewritten(_build_mask_rewrites(text)).text,
        "string",
        text,
    )


def identifiers_in(text: str) -> list[PiiFinding]:
    """Return the PII findings in a single string, as described in ``find_personal_data``."""
    findings = [PiiFinding(*match, disguised=False) for match in _detect_pii(text)]
    view = TextView(text)
    for transducer in TRANSDUCERS:
        view = view.rewritten(transducer(view.text))
    if view.parent is not None:
        findings += [
            PiiFinding(kind, *view.source_span(*span), disguised=True)
            for kind, *span in _detect_pii(view.text)
        ]
        findings += _find_obfuscated_national_numbers(text, view)

    findings.sort(
        key=lambda finding: (
            PII_KINDS.index(finding.kind),
            finding.start,
            finding.disguised,
            finding.end,
        )
    )
    deduplicated = []
    max_end_by_kind = dict.fromkeys(PII_KINDS, 0)
    for finding in findings:
        if not finding.disguised or finding.end > max_end_by_kind[finding.kind]:
            deduplicated.append(finding)
            max_end_by_kind[finding.kind] = max(
                max_end_by_kind[finding.kind], finding.end
            )
    return deduplicated


def _detect_pii(text: str) -> Iterator[tuple[str, int, int]]:
    has_digit = _DIGIT.search(text)
    for kind, (pattern, is_valid) in _DETECTORS.items():
        if "@" in text if kind == "email" else has_digit:
            yield from (
                (kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            )


def _find_obfuscated_national_numbers(
    text: str, view: TextView
) -> Iterator[PiiFinding]:
    for match in _NATIONAL_NUMBER.finditer(view.text):
        start, end = view.source_span(*match.span())
        if (
            len(_extract_digits(match[0])) - len(_DIGIT.findall(text, start, end))
            >= _MIN_OBFUSCATED_DIGITS
        ):
            yield PiiFinding("phone", start, end, disguised=True)


def _build_mask_rewrites(text: str) -> list[Rewrite]:
    return build_mask_rewrites(
        (pii.start, pii.end, f"[{pii.kind.upper()}]") for pii in identifiers_in(text)
    )
