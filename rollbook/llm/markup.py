"""Tokenize HTML into a stream of tag and text events.

The standard library's parser raises or takes quadratic time on some malformed markup, and web crawls trigger both.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

START, END, DATA = "start", "end", "data"

# Matches a comment, a tag with its attributes, or a declaration. Each may be truncated at the end of the page.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))"""
    r"""|<(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?"""
    r"""|<[!?/][^>]*+>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# End patterns for raw text elements, whose content is not parsed as markup.
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.I)
    for tag in ("script", "style", "textarea", "title")
}
_LONG_NUMBER = re.compile(r"(?<=&#)[0-9]{9,}")


def events(source: str) -> Iterator[tuple[str, str, str]]:
    """Yield ``(START or END, tag name, raw attributes)`` for tags and ``(DATA, unescaped text, "")`` for text."""
    position = 0
    while match := _MARKUP.search(source, position):
        if match.start() > position:
            yield DATA, _unescape_html(source[position : match.start()]), ""
        position = match.end()
        closing_slash, name, raw_attrs = match.groups()
        if name:
            yield END if closing_slash else START, (name := name.lower()), raw_attrs
            if (
                not closing_slash
                and name in _RAW_TEXT_ENDS
                and not raw_attrs.endswith("/")
            ):
                start = position
                position = _RAW_TEXT_ENDS[name].search(source, position).start()
                yield DATA, _unescape_html(source[start:position]), ""
            elif raw_attrs.endswith("/") and (
                name in _RAW_TEXT_ENDS or name in ("svg", "iframe")
            ):
                yield END, name, ""
    yield DATA, _unescape_html(source[position:]), ""


def parse_attributes(raw_attrs: str) -> dict[str, str]:
    """Parse a tag's attributes into a dict keyed by lowercase name. Duplicate names keep their first value."""
    return {
        name.lower(): _unescape_html("".join(values))
        for name, *values in reversed(_ATTRIBUTE.findall(raw_attrs))
    }


def _unescape_html(text: str) -> str:
    if "&#" in text:
        # Python refuses to parse very long integers. Truncating is safe: eight digits already exceed any code point.
        text = _LONG_NUMBER.sub(lambda match: match[0].lstrip("0")[:8] or "0", text)
    return html.unescape(text)
