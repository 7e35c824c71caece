"""Column expressions for string manipulation."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

_CASED_LETTER = r"[\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"
_WORD_START = f"(?<!{_CASED_LETTER})(?={_CASED_LETTER})"


def folded(text: Column | str) -> Column:
    """Trim and lowercase text to normalize user input for comparison."""
    return F.lower(F.trim(text))


def title_case(text: Column | str) -> Column:
    """Convert text to title case, treating any non-letter as a word boundary: ``O'NEIL-LAB`` becomes ``O'Neil-Lab``.

    This matches the casing of export file names. ``initcap`` alone treats only spaces as word boundaries.
    """
    words = F.split(F.lower(text), _WORD_START)
    return F.array_join(F.transform(words, lambda word: F.initcap(word)), "")


def text_after(text: Column | str, separator: str) -> Column:
    """Return the substring after the first separator, or null if the separator is not found."""
    return F.get(F.split(text, rf"\Q{separator}\E", 2), 1)


def first_line(text: Column | str) -> Column:
    """Return the substring before the first line feed, or the whole string if there is none."""
    return F.substring_index(text, "\n", 1)


def contains_any(text: Column, phrases: Iterable[str]) -> Column:
    """Check whether the text contains any of the phrases (case-sensitive)."""
    return reduce(or_, (text.contains(phrase) for phrase in phrases), F.lit(False))


def percent_decoded(text: Column | str) -> Column:
    """Decode a percent-encoded path, preserving plus signs and percent signs that don't start a valid escape."""
    escaped = F.regexp_replace(text, r"%(?!\p{XDigit}{2})", "%25")
    return F.url_decode(F.replace(escaped, F.lit("+"), F.lit("%2B")))


def parse_percentage(text: Column | str) -> Column:
    """Parse an unsigned integer or decimal as a double. Return null for other values, such as ``85%`` or ``pending``."""
    return F.regexp_extract(text, r"\A[0-9]+(?:\.[0-9]+)?\z", 0).try_cast("double")
