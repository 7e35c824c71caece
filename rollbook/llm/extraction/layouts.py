"""Generate synthetic labelled pages from the paragraphs of an unlabelled corpus.

Some paragraphs form an article, and others form the menus, ads, teasers and reader comments around and within it.
Each block is labelled by the role it was generated for, so labels are not derived from the model's features. Layouts
vary like real ones: with or without landmarks, and with class/id names that are descriptive, absent or misleading.
"""

from __future__ import annotations

import html
import random
from collections.abc import Sequence
from dataclasses import replace

from rollbook.llm.extraction.dom import Node, parse_page

# Common class names and ids for each page component.
_CLASS_NAMES = {
    "article": "article-body content entry-content main post story".split(),
    "menu": "breadcrumbs main-menu nav navbar pagination toolbar topbar".split(),
    "advert": "ad ad-slot ads adsense advert advertisement banner promo sponsored".split(),
    "notice": "alert cookie-consent gdpr login-modal newsletter-signup notice popup share-buttons subscribe".split(),
    "teasers": "recommended related related-posts search side sidebar social widget".split(),
    "comments": "comment-list comments comments-area discussion disqus_thread replies respond responses".split(),
    "footer": "copyright footer masthead site-footer".split(),
}
# Page state classes and article section titles that contain the same words as the boilerplate names.
_STATE_CLASSES = "ads-enabled comments-open cookies-accepted has-comments has-sidebar menu-closed tag-social".split()
_SECTION_TITLES = "Discussion,Methods,Navigation,Related work,Results,Search,Side effects,Social life,Responses".split(
    ","
)
# Templates for article content other than paragraphs.
_BLOCK_TEMPLATES = (
    "<ul><li>{}<li>{}</ul>",
    "<table><tr><td>{}<td>{}</table>",
    "<blockquote>{}</blockquote>",
    "<figure><figcaption>{}</figcaption></figure>",
    "<div>{}</div>",
    "<div><div><div><pre>{}</pre></div></div><div>{}</div></div>",
)
_NOTICES = (
    "We use cookies.",
    "Subscribe to our newsletter.",
    "Advertisement",
    "© All rights reserved.",
)

# A Unicode noncharacter that marks content blocks. It is stripped after the page is parsed.
_CONTENT_MARKER = "﷐"


def generate_synthetic_page(
    paragraphs: Sequence[str], seed: int
) -> tuple[list[Node], str, list[bool]]:
    """Build a page from sampled paragraphs and return its nodes, its title and a content label per text block."""
    nodes, title = parse_page(_SyntheticPageGenerator(paragraphs, seed).page())
    labels = [_CONTENT_MARKER in node.text for node in nodes if node.text]
    return (
        [replace(node, text=node.text.replace(_CONTENT_MARKER, "")) for node in nodes],
        title,
        labels,
    )


class _SyntheticPageGenerator:
    def __init__(self, paragraphs: Sequence[str], seed: int) -> None:
        self._paragraphs = paragraphs
        self._random = random.Random(seed)
        self._has_landmarks, self._has_names = self._chance(0.55), self._chance(0.7)

    def page(self) -> str:
        title = self._words(2, 9)
        main_html = (
            self._article(title)
            + self._perhaps(0.5, self._comments())
            + self._perhaps(0.2, self._menu())
        )
        if self._chance(0.5):
            main_html = self._element("main", self._misleading(), main_html)
        header_html = self._perhaps(
            0.4,
            self._element(
                "header", self._name("footer"), f"<h1>{self._words(1, 2)}</h1>"
            ),
        )
        header_html += self._perhaps(0.9, self._menu()) + self._perhaps(
            0.5, self._box()
        )
        footer_html = self._perhaps(0.5, self._teasers()) + self._perhaps(
            0.3, self._box()
        )
        footer_html += self._perhaps(
            0.8, self._element("footer", self._name("footer"), self._remark())
        )
        body = header_html + main_html + footer_html
        if self._chance(0.3):
            body = self._element("div", self._misleading(), body)
        return f"<title>{title} | Site</title>{body}"

    def _article(self, title: str) -> str:
        parts = [self._prose() for _ in range(self._random.randint(1, 6))]
        for template in self._random.sample(
            _BLOCK_TEMPLATES, self._random.choice([0, 1, 2])
        ):
            parts.append(
                template.format(
                    *(_CONTENT_MARKER + self._words(1, 12) for _ in range(2))
                )
            )
        if self._has_landmarks or self._has_names:
            parts += [self._section() for _ in range(self._random.choice([0, 0, 1, 3]))]
        if self._has_names:
            parts.insert(
                self._random.randint(1, len(parts)), self._perhaps(0.5, self._box())
            )
            parts += [
                self._perhaps(0.25, self._teasers()),
                self._perhaps(0.35, self._comments()),
            ]
        body = "".join(parts) + self._perhaps(0.3, self._menu())
        for _ in range(self._random.choice([0, 0, 0, 1, 1, 4])):
            body = self._element("div", self._name("article"), body)
        headline = self._perhaps(0.85, f"<h1>{_CONTENT_MARKER}{title}</h1>")
        return self._element(
            "article", self._misleading() or self._name("article"), headline + body
        )

    def _prose(self) -> str:
        link = self._perhaps(0.15, f"<a href=/>{self._words(1, 4)}</a> ")
        return f"<p>{_CONTENT_MARKER}{link}{self._perhaps(0.8 if link else 1, self._words(1, 90))}</p>"

    def _section(self) -> str:
        heading = self._random.choice(_SECTION_TITLES)
        id_attr = f"id={heading.lower().replace(' ', '-')}"
        body = self._prose() + self._perhaps(0.6, self._prose() * 3)
        if self._chance(0.3):
            return f"<h2 {id_attr}>{_CONTENT_MARKER}{heading}</h2>{body}"
        return self._element(
            "section",
            id_attr,
            self._perhaps(0.8, f"<h2>{_CONTENT_MARKER}{heading}</h2>") + body,
        )

    def _comments(self) -> str:
        texts = [
            f"<p>{self._words(2, 40)}</p>" for _ in range(self._random.randint(1, 4))
        ]
        heading = self._perhaps(0.5, f"<h2>{self._words(1, 2)}</h2>")
        if self._has_names and self._chance(0.4):
            attrs = self._random.choice(
                ["id=comments", "class=comments", "class=comment", "id=replies"]
            )
            return self._element("section", attrs, heading + "".join(texts))
        attrs = "class=comment" if self._has_names and self._chance(0.6) else ""
        author = self._perhaps(0.6, f"<div>{self._words(1, 2)}</div>")
        comments = (self._element("article", attrs, author + text) for text in texts)
        return self._element(
            "section", self._name("comments"), heading + "".join(comments)
        )

    def _teasers(self) -> str:
        excerpts = (self._perhaps(0.5, f"<p>{self._words(5, 30)}") for _ in range(2))
        teasers = (
            f"<div><a href=/>{self._words(2, 7)}</a>{excerpt}</div>"
            for excerpt in excerpts
        )
        content = (
            "".join(teasers)
            if self._chance(0.7)
            else f"<div><p>{self._words(8, 40)}</div>"
        )
        return self._element(
            self._random.choice(["aside", "div"]), self._name("teasers"), content
        )

    def _menu(self) -> str:
        links = "".join(
            f"<li><a href=/>{self._words(1, 2)}</a>"
            for _ in range(self._random.randint(2, 6))
        )
        return self._element("nav", self._name("menu"), f"<ul>{links}</ul>")

    def _box(self) -> str:
        return self._element(
            "div", self._name(self._random.choice(["advert", "notice"])), self._remark()
        )

    def _remark(self) -> str:
        return self._perhaps(0.3, "<p>") + (
            self._random.choice(_NOTICES) if self._chance(0.3) else self._words(2, 25)
        )

    def _element(self, tag: str, attrs: str, content: str) -> str:
        tag = tag if self._has_landmarks else "div"
        return f"<{tag} {attrs}>{content}</{tag}>"

    def _name(self, component: str) -> str:
        attribute = self._random.choice(["class", "class", "id"])
        return (
            f"{attribute}={self._random.choice(_CLASS_NAMES[component])}"
            if self._has_names
            else ""
        )

    def _misleading(self) -> str:
        return self._perhaps(0.3, f"class={self._random.choice(_STATE_CLASSES)}")

    def _words(self, min_words: int, max_words: int) -> str:
        words = (
            self._random.choice(self._paragraphs).replace(_CONTENT_MARKER, "?").split()
        )
        return html.escape(
            " ".join(words[-self._random.randint(min_words, max_words) :])
        )

    def _perhaps(self, probability: float, markup: str) -> str:
        return markup if self._chance(probability) else ""

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
