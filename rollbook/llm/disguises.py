"""Transducers that deobfuscate email addresses and numbers. Each yields the rewrites to apply to a text."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

from rollbook.llm.offsets import Rewrite

# Cyrillic and Greek letters and typographic marks, keyed by the ASCII character they resemble.
_HOMOGLYPHS_BY_ASCII = {
    "a": "аα",
    "c": "с",
    "d": "ԁ",
    "e": "е",
    "h": "һ",
    "i": "іι",
    "j": "ј",
    "k": "кκ",
    "m": "м",
    "o": "оο",
    "p": "рρ",
    "q": "ԛ",
    "s": "ѕ",
    "v": "ν",
    "w": "ԝ",
    "x": "хχ",
    "y": "у",
    "A": "АΑ",
    "B": "ВΒ",
    "C": "С",
    "E": "ЕΕ",
    "H": "НΗ",
    "I": "ІΙ",
    "J": "Ј",
    "K": "КΚ",
    "M": "МΜ",
    "N": "Ν",
    "O": "ОΟ",
    "P": "РΡ",
    "S": "Ѕ",
    "T": "ТΤ",
    "X": "ХΧ",
    "Y": "УΥ",
    "Z": "Ζ",
    "-": "‐‑‒–−",
    ".": "。｡",
}
_ASCII_BY_HOMOGLYPH = {
    glyph: ascii_char
    for ascii_char, glyphs in _HOMOGLYPHS_BY_ASCII.items()
    for glyph in glyphs
}

# Skip accented Latin letters: they are not obfuscation, and they account for most non-ASCII characters.
_NON_LATIN_CHAR = re.compile(r"[^\x00-\x7f\xc0-\u024f]")

_DIGIT_NAMES = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)
_DIGITS_BY_NAME = {name: str(digit) for digit, name in enumerate(_DIGIT_NAMES)} | {
    "oh": "0"
}
_DIGIT_NAME_PATTERN = re.compile(
    rf"\b(?:{'|'.join(_DIGITS_BY_NAME)})\b", re.IGNORECASE | re.ASCII
)
_DIGIT_SEPARATOR = re.compile(r"[ ,-]{1,3}")
_PLUS_PREFIX = re.compile(r"\bplus ?(?=[0-9])|\+ (?=[0-9])", re.IGNORECASE | re.ASCII)

_EMAIL_SYMBOLS = {"at": "@", "dot": ".", "@": "@", ".": "."}
_BRACKETED_SYMBOL = re.compile(
    r" {0,3}[\[({<] ?(at|dot|@|\.) ?[\])}>] {0,3}", re.IGNORECASE | re.ASCII
)
_SPELLED_DOT = re.compile(
    r"[ _-](?<=[a-z0-9].)dot[ _-](?=[a-z0-9])", re.IGNORECASE | re.ASCII
)
_SPELLED_AT = re.compile(r"[ _-](?<=[a-z0-9].)(at|@)[ _-]", re.IGNORECASE | re.ASCII)
_DOMAIN = re.compile(
    r"(?:[a-z0-9-]{1,63}(?:\.|[ _-]dot[ _-])){1,8}[a-z]{2,24}\b(?![.-]?[\w@])",
    re.I | re.ASCII,
)
# Matches two names, or an initial and a name, unless the second is a common file extension or top-level domain.
_LOCAL_PART_END = re.compile(
    r"[a-z](?:[._+]|[ _-]dot[ _-])(?!(?:com|css|csv|exe|html|json|net|org|pdf|php|txt|xml|zip)\Z)[a-z]{3,}[0-9]*\Z",
    re.IGNORECASE | re.ASCII,
)
_MAIL_PROVIDER = re.compile(
    r"(?:gmail|gmx|hotmail|protonmail)\.", re.IGNORECASE | re.ASCII
)
_MAX_LOCAL_PART_LENGTH = 64


def homoglyphs(text: str) -> Iterator[Rewrite]:
    """Normalize homoglyphs, full-width and styled forms and Unicode digits to ASCII, and drop invisible characters."""
    for match in _NON_LATIN_CHAR.finditer(text):
        character = match[0]
        category = unicodedata.category(character)
        if category == "Cf":
            replacement = ""
        elif category == "Nd":
            replacement = str(unicodedata.decimal(character))
        else:
            replacement = _ASCII_BY_HOMOGLYPH.get(character) or unicodedata.normalize(
                "NFKC", character
            )
        if replacement.isascii():
            yield Rewrite(*match.span(), replacement)


def spelled_digits(text: str) -> Iterator[Rewrite]:
    """Replace spelled-out digits with numerals, e.g. ``five five-one`` with ``551``."""
    previous_end = None
    for match in _DIGIT_NAME_PATTERN.finditer(text):
        if previous_end is not None and _DIGIT_SEPARATOR.fullmatch(
            text, previous_end, match.start()
        ):
            yield Rewrite(previous_end, match.start(), "")
        yield Rewrite(*match.span(), _DIGITS_BY_NAME[match[0].lower()])
        previous_end = match.end()


def spelled_plus(text: str) -> Iterator[Rewrite]:
    """Normalize a plus prefix before a number, e.g. ``plus 44`` to ``+44``."""
    return (Rewrite(*match.span(), "+") for match in _PLUS_PREFIX.finditer(text))


def bracketed_signs(text: str) -> Iterator[Rewrite]:
    """Replace ``[at]``, ``(dot)`` and similar forms with their symbols, removing the surrounding spaces."""
    if any(bracket in text for bracket in "[({<"):
        yield from (
            Rewrite(*match.span(), _EMAIL_SYMBOLS[match[1].lower()])
            for match in _BRACKETED_SYMBOL.finditer(text)
        )


def spelled_at(text: str) -> Iterator[Rewrite]:
    """Replace ``at`` before a domain with ``@`` when a second signal indicates an email address.

    The signals are a spelled-out dot, a known mail provider, a local part like ``ann.lee``, underscores, or ``AT``
    in lowercase text. So ``ann at example dot org`` matches; ``Look At example.org`` and ``v2 at example.org`` do not.
    """
    for match in _SPELLED_AT.finditer(text):
        if domain := _DOMAIN.match(text, match.end()):
            prefix = text[
                max(0, match.start() - _MAX_LOCAL_PART_LENGTH) : match.start()
            ]
            is_uppercase_at = match[1] == "AT" and (prefix[-1] + domain[0]).islower()
            has_email_signal = (
                _SPELLED_DOT.search(domain[0])
                or _MAIL_PROVIDER.match(domain[0])
                or _LOCAL_PART_END.search(prefix)
            )
            if (
                match[1] == "@"
                or match[0][0] == "_"
                or is_uppercase_at
                or has_email_signal
            ):
                yield Rewrite(*match.span(), "@")


def spelled_dots(text: str) -> Iterator[Rewrite]:
    """Replace ``dot`` between two words with ``.``."""
    return (Rewrite(*match.span(), ".") for match in _SPELLED_DOT.finditer(text))


TRANSDUCERS = (
    homoglyphs,
    spelled_digits,
    spelled_plus,
    bracketed_signs,
    spelled_at,
    spelled_dots,
)
