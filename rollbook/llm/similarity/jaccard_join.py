"""Find all document pairs ("links") with similar word shingle sets, and group them into connected components.

Documents with identical sets are deduplicated before the join. ``islands`` separates sets that cannot match, and
``voronoi`` uses pivots to find the links within each candidate component. Results are neither sampled nor capped;
shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.batches import map_groups, map_texts, sanitize_utf8
from rollbook.llm.columns import (
    selective_join,
    adaptive_join,
    pack_row,
    surrogate_row_key,
)
from rollbook.llm.similarity.islands import (
    find_candidate_components,
    owner_key,
    get_screening_fraction,
    filter_candidate_sets,
)
from rollbook.llm.similarity.shingles import hash_shingle_set, compute_shingle_set
from rollbook.llm.similarity.voronoi import RegionLimits, links_in, partition_regions
from rollbook.scaling.components import connected_components
from rollbook.scaling.joins import splittable_join
from rollbook.storage import materialize


@dataclass(frozen=True)
class JaccardJoin:
    """A prepared join: narrow tables of documents and their distinct sets, plus the regions that contain the links.

    If ``all_links`` is false, the edges in ``shortcuts`` replace the links among sets known to be connected.
    """

    documents: DataFrame
    members: DataFrame
    sets: DataFrame
    regions: DataFrame
    shortcuts: DataFrame
    find_links: Callable
    all_links: bool

    def membership(self) -> DataFrame:
        """Return each ``doc_id`` with its ``representative``, the smallest id among documents with the same set."""
        return self._per_document(
            self.sets.select("digest", F.col("first_id").alias("representative"))
        ).select(
            "key.doc_id",
            F.coalesce("representative", "key.doc_id").alias("representative"),
        )

    def pairs(self) -> DataFrame:
        """Return each link between distinct sets once: representatives ``left_id``, ``right_id`` and ``similarity``."""
        if not self.all_links:
            raise ValueError("Only a join that keeps all links can list them.")
        links = self._per_region(
            _list_links, "one bigint, other bigint, similarity double"
        )
        for endpoint in ("one", "other"):
            links = splittable_join(
                links,
                self.sets.select("set_id", "first_id").toDF(endpoint, f"{endpoint}_id"),
                [endpoint],
            )
        ids = F.array_sort(F.array("one_id", "other_id"))
        return links.select(
            ids[0].alias("left_id"), ids[1].alias("right_id"), "similarity"
        )

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and, with ``all_links``, ``n_links`` per document.

        ``component_id`` is the smallest id in the connected component, and ``n_links`` counts the other rows linked
        to the document, including duplicates. Links are aggregated within their regions and never materialized.
        """
        return self._per_document(self._groups()).select(
            "key.doc_id",
            "n_shingles",
            F.coalesce("keeper.key.doc_id", "key.doc_id").alias("component_id"),
            *(
                [F.coalesce("n_links", F.lit(0)).alias("n_links")]
                if self.all_links
                else []
            ),
        )

    def distinct_documents(self) -> DataFrame:
        """Return the row with the smallest id in each component, plus every row that has no words."""
        duplicate_keys = materialize(
            self._per_document(self._groups())
            .where("keeper IS NOT NULL")
            .groupBy("key", (F.col("key") == F.col("keeper.key")).alias("stays"))
            .count()
            .where("NOT stays OR count > 1")
        )
        rows = pack_row(self.documents, key=surrogate_row_key())
        deduplicated = adaptive_join(
            rows, duplicate_keys.select("key"), ["key"], "left_anti"
        )
        if not (retained_keys := duplicate_keys.where("stays").select("key")).isEmpty():
            min_row = F.min_by("row", F.to_json("row")).alias("row")
            deduplicated = deduplicated.unionByName(
                selective_join(rows, retained_keys, ["key"]).groupBy("key").agg(min_row)
            )
        return deduplicated.select("row.*")

    def _per_region(self, func: Callable, schema: str) -> DataFrame:
        return map_groups(
            self.regions, "region", partial(func, self.find_links), schema
        )

    def _per_document(self, set_attributes: DataFrame) -> DataFrame:
        return splittable_join(self.members, set_attributes, ["digest"], "left")

    def _groups(self) -> DataFrame:
        """Return the link count and the component's first document for each set with links or duplicates."""
        summaries = materialize(
            self._per_region(
                _summarise_links, "set_id bigint, root bigint, partners bigint"
            )
        )
        edges = summaries.where("set_id <> root").selectExpr(
            "set_id AS source", "root AS target"
        )
        edges = edges.union(self.shortcuts).distinct()
        set_components = materialize(
            self.sets.join(
                connected_components(edges).toDF("set_id", "component"),
                "set_id",
                "left",
            )
            .where("component IS NOT NULL OR copies > 1")
            .join(
                summaries.groupBy("set_id").agg(F.sum("partners").alias("partners")),
                "set_id",
                "left",
            )
            .selectExpr(
                "digest",
                "first",
                "nvl(component, set_id) AS component",
                "copies - 1 + nvl(partners, 0) AS n_links",
            )
        )
        canonical_documents = set_components.groupBy("component").agg(
            F.min("first").alias("keeper")
        )
        return splittable_join(
            set_components, canonical_documents, ["component"]
        ).select("digest", "n_links", "keeper")


def jaccard_join(
    documents: DataFrame,
    shingle_words: int = 5,
    min_similarity: float = 0.8,
    limits: RegionLimits = RegionLimits(),
    all_links: bool = True,
) -> JaccardJoin:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``min_similarity``.

    A text with fewer than ``shingle_words`` words has one shingle. A text that is null or has no words is never
    linked. Repeated rows count as duplicates of each other, and null ids sort last.

    A cluster of near-duplicates has a quadratic number of links. If ``all_links`` is false, links cannot be listed
    or counted, but the components are the same and the cost of a well-connected cluster is linear in its size.
    """
    similarity = Fraction(min_similarity).limit_denominator(10**6)
    if not 0 < similarity <= 1 or shingle_words < 1:
        raise ValueError(
            "The similarity must be above 0 and at most 1, and a shingle needs a word."
        )

    def fingerprint_text(text: str) -> tuple[bytes, int, int]:
        digest = hash_shingle_set(shingles := compute_shingle_set(text, shingle_words))
        return digest, owner_key(digest), len(shingles)

    texts = documents.select(
        surrogate_row_key().alias("key"), sanitize_utf8("text").alias("text")
    )
    fingerprint = map_texts(
        fingerprint_text, "digest binary, owner bigint, n_shingles bigint", "text"
    )
    members = materialize(
        texts.select("key", fingerprint.alias("set")).select("key", "set.*")
    )
    sort_key = F.struct(F.isnull("key.doc_id").alias("nameless"), "key")
    sets = materialize(
        members.where("n_shingles > 0")
        .groupBy("digest", "owner", "n_shingles")
        .agg(F.count("*").alias("copies"), F.min(sort_key).alias("first"))
        .withColumns(
            {
                "first_id": F.col("first.key.doc_id"),
                "set_id": F.monotonically_increasing_id(),
            }
        )
    )

    screened_sets = sets
    if (sample_fraction := get_screening_fraction(shingle_words, similarity)) < 1:
        # Both endpoints of every link pass screening, so only the texts that pass need all their shingles shuffled.
        screened_sets = materialize(
            filter_candidate_sets(
                texts, sets, shingle_words, similarity, sample_fraction
            )
        )
        texts = materialize(
            selective_join(texts, screened_sets.select("first.key"), ["key"])
        )
    candidate_sets = filter_candidate_sets(
        texts, screened_sets, shingle_words, similarity
    )
    candidate_texts = selective_join(
        texts,
        materialize(
            candidate_sets.select("first.key", "set_id", "copies", "n_shingles")
        ),
        ["key"],
    )
    shingles = map_texts(
        lambda text: compute_shingle_set(text, shingle_words), "array<bigint>", "text"
    )
    shingle_sets = materialize(
        candidate_texts.dropDuplicates(["set_id"])
        .withColumn("shingles", shingles)
        .drop("key", "text")
    )

    initial_regions = find_candidate_components(shingle_sets, similarity).select(
        "set_id", F.col("island").cast("string").alias("region")
    )
    region_members = adaptive_join(
        shingle_sets, materialize(initial_regions), ["set_id"]
    )
    regions, shortcuts = partition_regions(
        region_members, similarity, limits, all_links
    )
    find_links = partial(links_in, similarity=similarity, limits=limits)
    return JaccardJoin(
        documents, members, sets, regions, shortcuts, find_links, all_links
    )


def _list_links(find_links: Callable, region: pa.Table) -> pa.Table:
    ids = region["set_id"].to_numpy()
    parts = [(ids[:0], ids[:0], np.empty(0))]
    parts += [
        (np.full(len(neighbors), ids[row]), ids[neighbors], scores)
        for row, neighbors, scores in find_links(region)
    ]
    return pa.table(
        [np.concatenate(column) for column in zip(*parts)],
        ["one", "other", "similarity"],
    )


def _summarise_links(find_links: Callable, region: pa.Table) -> pa.Table:
    """Return the local component root and the number of linked document rows for each linked set in a region."""
    ids = region["set_id"].to_numpy()
    copies = region["copies"].to_numpy()
    roots = ids.copy()
    link_counts = np.zeros(len(ids), np.int64)
    for row, neighbors, _ in find_links(region):
        link_counts[row] += copies[neighbors].sum()
        link_counts[neighbors] += copies[row]
        roots_to_merge = np.append(roots[neighbors], roots[row])
        if roots_to_merge.min() < roots_to_merge.max():
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return pa.table({"set_id": ids, "root": roots, "partners": link_counts}).filter(
        link_counts > 0
    )
