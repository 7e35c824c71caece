"""Parse HTML into a tree of block elements whose leaves are text runs."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

from rollbook.llm.markup import DATA, START, parse_attributes, events

TEXT_TAG = "#text"
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Block elements start a new text block, void elements have no content, and non-rendered elements hold no body text.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_RENDERED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Maps a start tag to (tags it implicitly closes, scope boundary tags that stop the search for an open element).
_IMPLIED_END_TAGS = {
    "a": (("a",), ()),
    "li": (("li",), ("ul", "ol", "menu")),
    "tr": (("tr",), ("table",)),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt"), ("dl",))),
}
_HIDDEN_STYLE = re.compile(
    r"display\s*+:\s*+none|visibility\s*+:\s*+hidden", re.IGNORECASE
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


@dataclass
class Node:
    """An element with the words from its class, id and role, or a text run with its link density.

    ``anchor`` is true for an element that has an id but no class.
    """

    parent: int
    tag: str
    names: frozenset[str] = frozenset()
    text: str = ""
    linked_share: float = 0.0
    anchor: bool = False


def parse_page(html: str) -> tuple[list[Node], str]:
    """Return the nodes in document order, root first, and the page title. Malformed markup is accepted."""
    builder = _TreeBuilder()
    for event_type, value, raw_attrs in events(html):
        if event_type == DATA:
            builder.add_text(value)
        elif event_type == START:
            builder.start_tag(value, raw_attrs)
        else:
            builder.end_tag(value)
    builder.end_run()
    return builder.nodes, " ".join("".join(builder.title).split())


class _TreeBuilder:
    def __init__(self) -> None:
        self.nodes, self.title = [Node(-1, "body")], []
        # Stack of open elements: (tag, index of the node that receives its text, whether that text is visible).
        self.open: list[tuple[str, int, bool]] = [("", 0, True)]
        self.depths: dict[str, list[int]] = defaultdict(list)
        self.run: list[str] = []
        self.run_chars = self.linked_chars = 0

    def start_tag(self, tag: str, raw_attrs: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_run()
            self._end(("p",), ("button", "noscript", "object", "template"))
        if tag in _IMPLIED_END_TAGS:
            self._end(*_IMPLIED_END_TAGS[tag])
        if tag == "br":
            self.add_text(" ")
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return

        attrs = parse_attributes(raw_attrs)
        _, node_idx, is_visible = self.open[-1]
        is_visible &= not (
            tag in _NON_RENDERED_TAGS
            or "hidden" in attrs
            or _HIDDEN_STYLE.search(attrs.get("style", ""))
        )
        if tag in _BLOCK_TAGS and is_visible:
            words = _NAME_WORD.findall(
                " ".join(
                    attrs.get(name, "") for name in ("class", "id", "role", "itemprop")
                )
            )
            is_anchor = "id" in attrs and "class" not in attrs
            self.nodes.append(
                Node(node_idx, tag, frozenset(map(str.lower, words)), anchor=is_anchor)
            )
            node_idx = len(self.nodes) - 1
        self.depths[tag].append(len(self.open))
        self.open.append((tag, node_idx, is_visible))

    def end_tag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_run()
        # A misnested inline element doesn't close the blocks inside it, unless it is a link or is hidden.
        if depth := self._innermost((tag,)):
            _, node_idx, is_visible = self.open[depth]
            if (
                tag in _BLOCK_TAGS
                or tag == "a"
                or not is_visible
                or node_idx == self.open[-1][1]
            ):
                self._end((tag,), ())

    def add_text(self, data: str) -> None:
        tag, _, is_visible = self.open[-1]
        if is_visible:
            self.run.append(data)
            self.run_chars += (num_chars := len(data.strip()))
            self.linked_chars += num_chars if self.depths["a"] else 0
        elif tag == "title" and not self.depths["svg"]:
            self.title.append(data)

    def end_run(self) -> None:
        if self.run_chars:
            text = " ".join("".join(self.run).split())
            self.nodes.append(
                Node(
                    self.open[-1][1],
                    TEXT_TAG,
                    text=text,
                    linked_share=self.linked_chars / self.run_chars,
                )
            )
        self.run.clear()
        self.run_chars = self.linked_chars = 0

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            (self.depths[tag][-1] for tag in tags if self.depths[tag]), default=0
        )

    def _end(self, tags: Iterable[str], boundary_tags: Iterable[str]) -> None:
        if (depth := self._innermost(tags)) and depth > self._innermost(boundary_tags):
            if self.open[depth - 1][1] != self.open[-1][1]:
                self.end_run()
            while len(self.open) > depth:
                self.depths[self.open.pop()[0]].pop()
