"""Train the content model on labelled pages and apply it to extract the main text of every page."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.batches import (
    batch_by_size,
    map_batches,
    map_groups,
    map_texts,
    sanitize_utf8,
    values_of,
)
from rollbook.llm.extraction.dom import Node, parse_page
from rollbook.llm.extraction.features import (
    NUM_EDGE_TYPES,
    BOILERPLATE_NAMES,
    PRIOR_LOG_ODDS,
    PageFeatures,
)
from rollbook.llm.extraction.layouts import generate_synthetic_page
from rollbook.llm.extraction.tree_model import UNLABELLED, Forest, TreeModel
from rollbook.scaling.joins import get_shuffle_partitions
from rollbook.storage import materialize

MAX_LABELLED_PAGES = 1_200
PAGES_PER_SHARD = 200
SYNTHETIC_PAGES_PER_SHARD = 300
MAX_VOCABULARY_SIZE = 200
PRIOR_PRECISION = 0.5

# Under the prior, a child is e times as likely to share its parent's label as to differ from it, and all
# vocabulary words have zero weight.
PRIOR_MODEL = TreeModel(
    np.array(list(PRIOR_LOG_ODDS.values())), np.tile(np.eye(2), (NUM_EDGE_TYPES, 1, 1))
).with_words(sorted(BOILERPLATE_NAMES))

_NODES_PER_BATCH = 20_000


def extract_text_blocks(html_col: Column | str = "html") -> Column:
    """Return a page's visible text blocks in document order. Labels and marginals are aligned with this array."""
    return map_texts(
        lambda html: [node.text for node in parse_page(html)[0] if node.text],
        "array<string>",
        html_col,
    )


def fit_content_model(
    pages_df: DataFrame,
    labels_col: str | None = None,
    max_pages: int = MAX_LABELLED_PAGES,
    prior: TreeModel = PRIOR_MODEL,
) -> TreeModel:
    """Train the content model on a hash-based sample of at most ``max_pages`` distinct whole pages.

    ``labels_col`` names an array column with a nullable boolean per text block. If given, the vocabulary is extended
    with the most frequent words in the sample's class/id names. Otherwise, synthetic labelled pages are generated from
    the sample's paragraphs. Element nodes are unlabelled and are marginalized out. Each labelled page is also used with
    its landmarks ignored, so that the model generalizes to pages that have none. Shards of the sample are fitted in
    parallel and their parameters averaged (Mann et al., 2009). Returns the prior if there is no training data.
    """
    digest = F.xxhash64("html").alias("digest")
    n_shards = -(-max_pages // PAGES_PER_SHARD)
    labels_expr = F.col(labels_col) if labels_col else F.array().cast("array<boolean>")
    candidates_df = pages_df.select(
        digest, "html", labels_expr.alias("labels")
    ).dropna()
    sampled_digests_df = (
        candidates_df.select("digest").distinct().orderBy("digest").limit(max_pages)
    )
    sample_df = (
        candidates_df.join(F.broadcast(sampled_digests_df), "digest")
        .groupBy("digest")
        .agg(F.min(F.struct("html", "labels")).alias("page"))
        .select(
            F.pmod("digest", F.lit(n_shards)).alias("shard"),
            sanitize_utf8("page.html").alias("html"),
            "page.labels",
        )
    )
    if labels_col:
        sample_df = materialize(sample_df)
        prior = prior.with_words(_get_most_common_words(sample_df))
    fit_fn = partial(
        _fit_shard,
        prior,
        _parse_labelled_pages if labels_col else _generate_synthetic_pages,
    )
    sharded_df = sample_df.repartition(get_shuffle_partitions(pages_df), "shard")
    shard_models_df = map_groups(
        sharded_df, "shard", fit_fn, "pages bigint, parameters array<double>"
    )
    if not (
        shard_models := sorted(row for row in shard_models_df.collect() if row.pages)
    ):
        return prior
    page_counts, parameters = zip(*shard_models)
    return prior.with_parameters(np.average(parameters, axis=0, weights=page_counts))


def extract_main_text(model: TreeModel, html_col: Column | str = "html") -> Column:
    """Return a struct with a page's main ``text`` and the content ``marginals`` of all its text blocks.

    Blocks with a content probability above 0.5 are joined with single spaces in document order, with character
    references decoded and whitespace collapsed. The text is empty if the input is null or no block qualifies.
    Malformed markup is parsed on a best-effort basis, with no limit on length or nesting depth.
    """
    return map_batches(
        partial(_extract_batch, model), "text string, marginals array<float>", html_col
    )


def _get_leaf_indices(nodes: Sequence[Node]) -> list[int]:
    return [idx for idx, node in enumerate(nodes) if node.text]


def _get_most_common_words(sample_df: DataFrame) -> list[str]:
    def extract_name_words(html: str) -> list[str]:
        return sorted({word for node in parse_page(html)[0] for word in node.names})

    word_counts_df = (
        sample_df.select(
            F.explode(map_texts(extract_name_words, "array<string>", "html")).alias(
                "word"
            )
        )
        .groupBy("word")
        .count()
    )
    return [
        row.word
        for row in word_counts_df.orderBy(F.desc("count"), "word").take(
            MAX_VOCABULARY_SIZE
        )
    ]


def _parse_labelled_pages(
    shard: pa.Table,
) -> Iterator[tuple[PageFeatures, Sequence[bool | None]]]:
    for html, labels in zip(values_of(shard["html"]), values_of(shard["labels"])):
        nodes, title = parse_page(html)
        yield from (
            (PageFeatures(nodes, title, use_landmarks), labels)
            for use_landmarks in (True, False)
        )


def _generate_synthetic_pages(
    shard: pa.Table,
) -> Iterator[tuple[PageFeatures, Sequence[bool]]]:
    """Yield synthetic labelled pages. Each is used only once, since some layouts already lack landmarks."""
    parsed_pages = (parse_page(html)[0] for html in values_of(shard["html"]))
    paragraphs = [
        node.text
        for nodes in parsed_pages
        for node in nodes
        if node.text and not node.linked_share
    ]
    for page_idx in range(SYNTHETIC_PAGES_PER_SHARD if paragraphs else 0):
        nodes, title, labels = generate_synthetic_page(
            paragraphs, shard["shard"][0].as_py() * SYNTHETIC_PAGES_PER_SHARD + page_idx
        )
        yield PageFeatures(nodes, title), labels


def _fit_shard(
    prior: TreeModel,
    labelled_pages: Callable[[pa.Table], Iterable[tuple]],
    shard: pa.Table,
) -> pa.Table:
    trees = []
    labels = []
    vocabulary = _build_vocabulary_index(prior)
    for page, block_labels in labelled_pages(shard.sort_by("html")):
        trees.append(page.tree(vocabulary))
        labels.append(np.full(len(page.nodes), UNLABELLED))
        for idx, label in zip(_get_leaf_indices(page.nodes), block_labels):
            labels[-1][idx] = UNLABELLED if label is None else label
    model = (
        prior.fitted(Forest.of(trees), np.concatenate(labels), PRIOR_PRECISION)
        if trees
        else prior
    )
    return pa.table({"pages": [len(trees)], "parameters": [model.parameters]})


def _build_vocabulary_index(model: TreeModel) -> dict[str, int]:
    return {word: idx for idx, word in enumerate(model.vocabulary)}


def _extract_batch(
    model: TreeModel, sources: Iterable[str]
) -> Iterator[tuple[str, list[float]]]:
    parsed_pages = (PageFeatures(*parse_page(html)) for html in sources)
    vocabulary = _build_vocabulary_index(model)
    for pages in batch_by_size(
        parsed_pages, lambda page: len(page.nodes), _NODES_PER_BATCH
    ):
        marginals, _ = model.marginals(
            Forest.of([page.tree(vocabulary) for page in pages])
        )
        for page, page_marginals in zip(
            pages, np.split(marginals, np.cumsum([len(page.nodes) for page in pages]))
        ):
            leaf_indices = _get_leaf_indices(page.nodes)
            yield " ".join(
                page.nodes[idx].text
                for idx in leaf_indices
                if page_marginals[idx] > 0.5
            ), page_marginals[leaf_indices].tolist()
