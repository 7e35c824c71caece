"""Node features for the content model: enclosing landmarks and class/id names, text density, and the node's text.

Names are never used as hard rules. The same word can mark boilerplate, describe a wrapper (``has-comments``) or be a
section anchor (``related-work``), so each scope is a separate feature and every word has its own weight.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Mapping, Sequence
from functools import cached_property

import numpy as np

from rollbook.llm.extraction.dom import HEADING_TAGS, TEXT_TAG, Node
from rollbook.llm.extraction.tree_model import Forest

# Prior weight of each feature: its contribution to the log-odds of content before training.
PRIOR_LOG_ODDS = {
    "any_node": -1.5,
    "in_declared_article": 3.5,
    "beside_declared_article": -3.0,
    "in_furniture_tag": -10.0,
    "in_box_named_furniture": -8.0,
    "in_section_named_furniture": -2.0,
    "in_topic_named_furniture": 0.0,
    "in_wrapper_named_furniture": 0.0,
    "in_densest_element": 3.5,
    "in_element_named_content": 0.5,
    "linked_share": -4.0,
    "text_length": 0.5,
    "ends_sentence": 0.2,
    "paragraph_text": 0.3,
    "headline": 4.0,
    "notice_wording": -2.0,
}
# The edge type depends on the child: a container, a text-flow element such as a paragraph or heading, or a text run.
NUM_EDGE_TYPES = 3

# Tags, and words in class names, ids and roles, that pages use to mark boilerplate or main content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads adsense advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog discussion disqus footer gdpr login masthead "
    "menu modal nav navbar navigation newsletter notice pagination popup promo recommended related replies reply "
    "respond responses search share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar "
    "widget".split()
)
_CONTENT_NAMES = frozenset("article body content entry main post story text".split())

_PARAGRAPH_TAGS = HEADING_TAGS | {"p", "pre"}
_TEXT_FLOW_TAGS = _PARAGRAPH_TAGS | frozenset(
    "blockquote dd dl dt figcaption figure li ol ul".split()
)
_NOTICE_PATTERN = re.compile(
    r"©|\b(?:rights reserved|advertisement|cookies|copyright|newsletter|privacy policy|subscribe)\b"
)
_MAX_NOTICE_CHARS = 300
_HEADLINE_BONUS = 4
_WORD_FEATURE_SCOPES = ("box", "section", "topic", "wrapper")


class PageFeatures:
    """Per-node features of a page. With ``use_landmarks=False``, landmark tags and class/id names are ignored."""

    def __init__(
        self, nodes: Sequence[Node], title: str, use_landmarks: bool = True
    ) -> None:
        self.nodes, self.landmarks = nodes, use_landmarks
        self.chars = self._summed(len(node.text) for node in nodes)
        self.prose = self._summed(
            len(node.text) * (1 - node.linked_share) for node in nodes
        )
        self.tagged = self._inherited(
            self._furniture_tags() if use_landmarks else [False] * len(nodes)
        )
        self.headline = self._headline(title)
        self.wraps = self._wrappers()
        node_scopes = [self._place_of_name(idx) for idx in range(len(nodes))]
        self.inside = list(
            zip(
                *(
                    self._inherited(node_scope == scope for node_scope in node_scopes)
                    for scope in _WORD_FEATURE_SCOPES
                )
            )
        )
        self.furniture = [
            in_tag or in_box for in_tag, (in_box, *_) in zip(self.tagged, self.inside)
        ]
        self.named = self._inherited(
            use_landmarks and not node.names.isdisjoint(_CONTENT_NAMES)
            for node in nodes
        )
        self.declared = self._inherited(
            self._declared_articles() if use_landmarks else [False] * len(nodes)
        )
        densest_idx = self._densest_element()
        self.dense = self._inherited(idx == densest_idx for idx in range(len(nodes)))

    def tree(self, vocabulary: Mapping[str, int]) -> Forest:
        """Build the model input for the given word-to-index mapping. Nodes inherit their ancestors' word features."""
        has_article = any(self.declared)
        num_base_features = len(PRIOR_LOG_ODDS)
        features = np.zeros(
            (len(self.nodes), num_base_features + len(vocabulary)), np.float32
        )
        features[:, :num_base_features] = [
            self._features(idx, node, has_article)
            for idx, node in enumerate(self.nodes)
        ]
        for idx, subtree_size in enumerate(
            self._summed(1 for _ in self.nodes) if self.landmarks else ()
        ):
            if self.nodes[idx].names and not self.wraps[idx]:
                for word in vocabulary.keys() & self.nodes[idx].names:
                    features[
                        idx : idx + subtree_size, num_base_features + vocabulary[word]
                    ] = 1
        edge_types = [
            2 if node.tag == TEXT_TAG else int(node.tag in _TEXT_FLOW_TAGS)
            for node in self.nodes
        ]
        return Forest(
            np.array([node.parent for node in self.nodes]),
            np.array(edge_types),
            features,
        )

    def _features(self, idx: int, node: Node, has_article: bool) -> tuple[float, ...]:
        return (
            1,
            self.declared[idx],
            has_article and not self.declared[idx],
            self.tagged[idx],
            *self.inside[idx],
            self.dense[idx],
            self.named[idx],
            1 - self.prose[idx] / self.chars[idx] if self.chars[idx] else 0,
            math.log1p(len(node.text)) / 5,
            node.text.endswith((".", "!", "?", "。")),
            node.tag == TEXT_TAG and self.nodes[node.parent].tag in _PARAGRAPH_TAGS,
            self.headline in (idx, node.parent),
            0 < len(node.text) <= _MAX_NOTICE_CHARS
            and bool(_NOTICE_PATTERN.search(node.text.lower())),
        )

    def _summed(self, values: Iterable[float]) -> list[float]:
        subtree_sums = list(values)
        for idx in range(len(subtree_sums) - 1, 0, -1):
            subtree_sums[self.nodes[idx].parent] += subtree_sums[idx]
        return subtree_sums

    def _inherited(self, flags: Iterable[bool]) -> list[bool]:
        flags = list(flags)
        for idx in range(1, len(flags)):
            flags[idx] = flags[idx] or flags[self.nodes[idx].parent]
        return flags

    def _furniture_tags(self) -> Iterable[bool]:
        """Flag the page header and elements with a boilerplate tag, unless they wrap the page, as a form may."""
        main_counts = self._summed(node.tag == "main" for node in self.nodes)
        h1_or_article_counts = self._summed(
            node.tag in ("h1", "article") for node in self.nodes
        )
        in_article = self._inherited(
            node.tag in ("article", "main") for node in self.nodes
        )
        for idx, node in enumerate(self.nodes):
            is_page_header = (node.tag == "header" or "header" in node.names) and not (
                in_article[idx] or node.names & _CONTENT_NAMES - {"main"}
            )
            wraps_page = (
                main_counts[idx]
                or h1_or_article_counts[idx]
                and self.prose[idx] > self.prose[0] / 2
            )
            yield (is_page_header or node.tag in _BOILERPLATE_TAGS) and not wraps_page

    def _wrappers(self) -> list[bool]:
        """Flag elements that contain ``main``, the lead article, or a lead node and over 25% of the non-link text.

        The lead nodes are the headline and the first paragraph after it. Reader comments, however long, come later.
        """
        search_range = range(self.headline or 0, len(self.nodes))
        paragraphs = (
            idx
            for idx in search_range
            if self.nodes[idx].tag == "p" and not self.tagged[idx]
        )
        lead_nodes = {
            self.headline,
            next((idx for idx in paragraphs if self.prose[idx]), None),
        }
        lead_counts = self._summed(idx in lead_nodes for idx in range(len(self.nodes)))
        articles = [
            idx
            for idx, node in enumerate(self.nodes)
            if node.tag == "article" and not self.tagged[idx]
        ]
        lead_articles = {idx for idx in articles if lead_counts[idx]} or articles[
            : self.headline is None
        ]
        landmark_counts = self._summed(
            node.tag == "main" or idx in lead_articles
            for idx, node in enumerate(self.nodes)
        )
        prose_threshold = self.prose[0] / 4
        return [
            bool(has_landmark or has_lead and prose > prose_threshold)
            for has_landmark, has_lead, prose in zip(
                landmark_counts, lead_counts, self.prose
            )
        ]

    def _place_of_name(self, idx: int) -> str | None:
        """Classify an element with a boilerplate name as a wrapper, topic, section or box. Return None for others.

        A section has a heading, anchor or ``section`` tag and consists mostly of its own paragraphs. A topic is a
        section whose multi-word id matches its heading.
        """
        node = self.nodes[idx]
        if not self.landmarks or node.names.isdisjoint(BOILERPLATE_NAMES):
            return None
        if self.wraps[idx]:
            return "wrapper"
        has_heading = any(
            candidate.tag in HEADING_TAGS for candidate in self.nodes[idx : idx + 2]
        )
        is_mostly_prose = self._flowing_prose[idx] > self.chars[idx] / 2
        heading = next(
            (
                candidate.text.lower()
                for candidate in self.nodes[idx + 1 : idx + 3]
                if candidate.text
            ),
            "",
        )
        if (
            is_mostly_prose
            and has_heading
            and node.anchor
            and len(node.names) > 1
            and all(word in heading for word in node.names)
        ):
            return "topic"
        return (
            "section"
            if is_mostly_prose and (has_heading or node.anchor or node.tag == "section")
            else "box"
        )

    @cached_property
    def _flowing_prose(self) -> list[float]:
        """The number of non-link characters in each element's own paragraphs, lists, tables and subsections."""
        prose_chars = [0.0] * len(self.nodes)
        for idx, node in reversed(list(enumerate(self.nodes))):
            if node.tag in _TEXT_FLOW_TAGS or node.tag == "table":
                prose_chars[idx] = self.prose[idx]
            if idx and (
                node.tag in _TEXT_FLOW_TAGS
                or node.tag in ("section", "table")
                or node.anchor
            ):
                prose_chars[node.parent] += prose_chars[idx]
        return prose_chars

    def _declared_articles(self) -> list[bool]:
        """Flag ``article`` elements, excluding teasers much shorter than the longest one. Fall back to ``main``."""
        content_chars = self._summed(
            len(node.text) * (not is_boilerplate)
            for node, is_boilerplate in zip(self.nodes, self.furniture)
        )
        h1_counts = self._summed(node.tag == "h1" for node in self.nodes)
        for tag, needs_headline in (
            ("article", True),
            ("article", False),
            ("main", False),
        ):
            candidate_mask = (
                node.tag == tag and (count > 0 or not needs_headline)
                for node, count in zip(self.nodes, h1_counts)
            )
            sizes = [
                chars * is_candidate
                for chars, is_candidate in zip(content_chars, candidate_mask)
            ]
            if (max_size := max(sizes)) and (
                needs_headline or tag == "main" or sum(sizes) > content_chars[0] / 4
            ):
                return [size > max_size / 3 for size in sizes]
        return [False] * len(self.nodes)

    def _headline(self, title: str) -> int | None:
        """Return the index of the longest heading contained in the page title, falling back to the first ``h1``."""
        candidates = [
            (
                len(node.text) * (node.text in title),
                self.nodes[node.parent].tag == "h1",
                -node.parent,
            )
            for node, is_boilerplate in zip(self.nodes, self.tagged)
            if node.text
            and not is_boilerplate
            and self.nodes[node.parent].tag in HEADING_TAGS
        ]
        match_length, is_h1, negated_idx = max(candidates, default=(0, False, 0))
        return -negated_idx if match_length or is_h1 else None

    def _densest_element(self) -> int:
        """Return the index of the element with the most non-link text, halving the weight at each container level."""
        scores = [
            len(node.text) * (1 - node.linked_share) * (not is_boilerplate)
            for node, is_boilerplate in zip(self.nodes, self.furniture)
        ]
        for idx in range(len(scores) - 1, 0, -1):
            node = self.nodes[idx]
            if node.tag == TEXT_TAG or node.tag in _TEXT_FLOW_TAGS:
                scores[node.parent], scores[idx] = scores[node.parent] + scores[idx], 0
            else:
                scores[node.parent] += scores[idx] / 2
        if (idx := self.headline) is not None:
            while idx and self.chars[idx] <= 2 * self.chars[self.headline]:
                idx = self.nodes[idx].parent
            scores[idx] *= _HEADLINE_BONUS if idx else 1
        return max(
            range(len(scores)), key=lambda idx: (self.declared[idx], scores[idx])
        )
