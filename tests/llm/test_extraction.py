"""Test message passing against brute-force enumeration, and extraction on synthetic pages with several layouts."""

from __future__ import annotations

import html
import random
import re
from itertools import product

import numpy as np
import pytest
from pyspark.sql import DataFrame

from rollbook.llm.extraction.main_text import (
    PRIOR_MODEL,
    extract_main_text,
    fit_content_model,
    extract_text_blocks,
)
from rollbook.llm.extraction.tree_model import UNLABELLED, Forest, TreeModel
from rollbook.llm.reports import main_texts
from rollbook.scaling.lookups import create_local_df
from tests.llm.support import documents, prose, values
from tests.support import assert_same_rows, collect_sorted_rows

LAYOUTS = [
    "<header><h1>Site</h1>{menu}</header><main><article><header>{title}</header>{body}<aside>{other}</aside>"
    "<footer>{short}</footer></article><section id=comments><article>{other}</article>{other}</section></main>",
    "<form id=page><div class='wrap has-sidebar'><div class=topNav>{menu}</div><div class=post>{title}"
    "<div class=ad-slot>{short}</div>{body}</div><div class=sidebar>{other}</div></div></form><p>© {short}",
    "<div class=x1>{menu}</div><div class=x2>{short}</div><div class=x3>{title}<div>{body}</div></div>"
    "<div class=x4><div><b>{short}</b>{other}</div><div>{other}</div></div><div>We use cookies.</div>",
    "<table><tr><td>{menu}<td>{title}{body}<td>{other}<tr><td colspan=3>{short}</table>",
    "<div>{menu}</div><div>{title}{body}<div>{menu}</div></div><div><article>{short}</article></div>",
]
# Article content has boilerplate-like class names and IDs, and reader comments are structured like article content.
MISLEADING_LAYOUTS = [
    "<nav>{menu}</nav><article class='post comments-open'>{title}{body}</article><div class=comments>{other}</div>",
    "<div class=has-comments><article>{title}{body}</article><ol class=comment-list><li>{other}<li>{other}</ol></div>",
    "<article>{title}{first}<section id=discussion>{section}</section><section id=comments>{other}</section></article>",
    "<main>{title}{first}<div id=related-work>{section}</div><div id=ad><p>{short}</div></main><footer>{short}",
    "<article>{title}{first}<section id=binary-search>{section}</section><div class=comments><h3>{short}</h3>{other}",
    "<div class='entry no-ads share-enabled'>{title}{body}<div class=related>{menu}</div></div><div id=side>{other}",
]


def page(seed: int, layouts: list[str] = LAYOUTS) -> tuple[str, list[str]]:
    """Generate a synthetic page and return its HTML and the text blocks of its article."""
    rng = random.Random(seed)

    def make_sentence(min_words: int, max_words: int) -> str:
        return " ".join(prose(rng.random(), rng.randint(min_words, max_words))) + "."

    title, *paragraphs = blocks = [
        make_sentence(3, 8),
        *(make_sentence(1, 60) for _ in range(rng.randint(3, 9))),
    ]
    body = layouts[seed % len(layouts)].format(
        title=f"<h1>{title}</h1>",
        body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
        first=f"<p>{paragraphs[0]}</p>",
        section=f"<h2>{paragraphs[1]}</h2>"
        + "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs[2:]),
        menu="<ul>"
        + "".join(f"<li><a href=/>{word}</a>" for word in prose(seed, 6))
        + "</ul>",
        other=f"<p>{make_sentence(10, 40)}</p>",
        short=make_sentence(2, 8),
    )
    return f"<html><head><title>{title} | Site</title></head><body>{body}", blocks


def test_marginals_and_gradient_match_brute_force_enumeration():
    rng = np.random.default_rng(1)
    parents = np.array([-1, 0, 0, 1, 1, 4, -1, 6])
    forest = Forest(parents, rng.integers(0, 2, 8), rng.normal(size=(8, 3)))
    model = TreeModel(rng.normal(size=3), rng.normal(size=(2, 2, 2)))
    labellings = np.array(list(product((0, 1), repeat=8)))
    labels = np.array([UNLABELLED, UNLABELLED, 1, 0, UNLABELLED, 1, UNLABELLED, 0])
    children = np.flatnonzero(parents >= 0)

    def probabilities(parameters: np.ndarray) -> np.ndarray:
        variant = model.with_parameters(parameters)
        edges = variant.potentials[
            forest.edge_kinds[children],
            labellings[:, parents[children]],
            labellings[:, children],
        ]
        scores = np.exp(
            labellings @ forest.features @ variant.weights + edges.sum(axis=1)
        )
        return scores / scores.sum()

    def log_likelihood(parameters: np.ndarray) -> float:
        return np.log(
            probabilities(parameters)[
                ((labellings == labels) | (labels == UNLABELLED)).all(axis=1)
            ].sum()
        )

    assert model.marginals(forest)[0] == pytest.approx(
        probabilities(model.parameters) @ labellings
    )
    steps = 1e-5 * np.eye(len(model.parameters))
    numerical_grad = [
        (log_likelihood(model.parameters + h) - log_likelihood(model.parameters - h))
        / 2e-5
        for h in steps
    ]
    assert model.gradient(forest, labels) == pytest.approx(numerical_grad, abs=1e-6)


def compute_exact_match_rate(
    spark, model: TreeModel, layouts: list[str] = LAYOUTS
) -> float:
    held_out = [page(seed, layouts) for seed in range(1_000, 1_200)]
    extracted = values(
        documents(spark, [markup for markup, _ in held_out]),
        extract_main_text(model, "text")["text"],
    )
    return np.mean(
        [text == " ".join(blocks) for text, (_, blocks) in zip(extracted, held_out)]
    )


def make_labelled_pages(spark, layouts: list[str]) -> DataFrame:
    pages = [page(seed, layouts) for seed in range(150)]
    page_blocks = values(
        documents(spark, [markup for markup, _ in pages]), extract_text_blocks("text")
    )
    rows = [
        (markup, [block in article for block in blocks])
        for (markup, article), blocks in zip(pages, page_blocks)
    ]
    rows += [(None, [True]), ("<p>a", None), ("<p>b", [None, True])]
    return create_local_df(spark, rows, "html string, y array<boolean>")


@pytest.fixture(scope="module")
def trained(spark, sample) -> TreeModel:
    return fit_content_model(spark.read.parquet(f"{sample}/pages.parquet"))


def test_zero_initialized_model_learns_from_labelled_pages(spark):
    zero_model = PRIOR_MODEL.with_parameters(0 * PRIOR_MODEL.parameters)
    assert (
        compute_exact_match_rate(
            spark,
            fit_content_model(
                make_labelled_pages(spark, LAYOUTS), "y", 200, zero_model
            ),
        )
        >= 0.95
    )


def test_labels_override_prior_for_site_specific_class_names(spark):
    layouts = [
        "<article>{title}{first}<div class=werbung>{other}</div><div class=widget>{section}</div></article>"
    ]
    assert compute_exact_match_rate(spark, PRIOR_MODEL, layouts) == 0
    assert (
        compute_exact_match_rate(
            spark,
            fit_content_model(make_labelled_pages(spark, layouts), "y", 200),
            layouts,
        )
        == 1
    )


def test_training_on_synthetic_pages_generalizes_to_other_layouts(spark, trained):
    same_layout_df = documents(
        spark, [page(seed)[0] for seed in range(300)]
    ).selectExpr("text AS html")
    for model in (fit_content_model(same_layout_df), trained):
        assert compute_exact_match_rate(spark, model) >= 0.95


def test_trained_model_outperforms_prior_on_misleading_layouts(spark, trained):
    assert compute_exact_match_rate(spark, PRIOR_MODEL, MISLEADING_LAYOUTS) < 0.7
    assert compute_exact_match_rate(spark, trained, MISLEADING_LAYOUTS) >= 0.95


def test_handles_duplicate_pages_and_column_name_collisions(spark, tmp_path):
    markup, blocks = page(0)
    rows = [(1, "a", markup, "mine", 0, None)] * 2 + [(None, None, None, None, 1, 2)]
    schema = (
        "page_id bigint, url string, html string, text string, digest int, labels int"
    )
    create_local_df(spark, rows, schema).write.parquet(f"{tmp_path}/pages.parquet")
    text = " ".join(blocks)
    assert_same_rows(
        main_texts(spark, str(tmp_path)),
        [(1, "a", text, len(text))] * 2 + [(None, None, "", 0)],
    )


def test_extracts_expected_text_from_edge_case_markup(spark, trained):
    expected = {
        None: "",
        "": "",
        "Only a sentence.": "Only a sentence.",
        "<nav><a href=/>Home</a></nav><script>let a = '<p>no</p>'</script>": "",
        "<article><p>A &amp;amp; <b>b</b>old&#x21;\n\t 🙂<br>next<p><i>open<p hidden>no<p>1 < 2<!-- no --></article>": (
            "A &amp; bold! 🙂 next open 1 < 2"
        ),
        "<article><p><a href=x>All linked</a></p><form>Name<input></form></span></div><ul><li>a<li>b</ul><![x]><p": (
            "All linked a b"
        ),
        "<main>" + "<div>" * 5_000 + "Deep.": "Deep.",
        "<article>" + "<p>Again." * 20_000: " ".join(["Again."] * 20_000),
    }
    for model in (PRIOR_MODEL, trained):
        assert values(
            documents(spark, expected), extract_main_text(model, "text")["text"]
        ) == list(expected.values())


def test_report_extracts_article_from_every_sample_page(spark, sample):
    expected = []
    for page_id, url, markup in collect_sorted_rows(
        spark.read.parquet(f"{sample}/pages.parquet")
    ):
        article = re.search("(?s)<article>(.*)</article>", markup)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(main_texts(spark, str(sample)), expected)
