"""A topic model over hashed words, fitted by expectation maximisation (Hofmann's PLSA, 1999).

Each pass scans the full corpus. By contrast, MLlib's online LDA samples it, and its EM optimizer repeatedly shuffles
the whole document-term graph. Here each pass only broadcasts and aggregates the fixed-size feature-topic matrix.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.models import SEED

NUM_PASSES = 12

_ITERATIONS_PER_TEXT = 10
_WORDS_PER_BLOCK = 200_000
_SIZE_CLASSES_PER_DOUBLING = 3
_EPSILON = 1e-12

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class TopicModel:
    """A fitted topic model. ``shared`` broadcasts each feature's per-topic probability and its IDF weight."""

    shared: Broadcast[tuple[np.ndarray, np.ndarray]]

    def mix_of(self, features_col: str) -> Column:
        """Return the topic mixture of each text, given as a non-empty array of feature indices."""

        def infer_mixtures(texts: pa.Array) -> pa.Array:
            mixtures = np.concatenate(
                [
                    mixture
                    for mixture, _, _ in _infer_topic_mixtures(
                        texts, *self.shared.value
                    )
                ]
            )
            return pa.FixedSizeListArray.from_arrays(
                mixtures.ravel(), mixtures.shape[1]
            ).cast(pa.list_(pa.float64()))

        return F.arrow_udf(infer_mixtures, "array<double>")(features_col)

    def telling_features(self, top_n: int) -> list[list[int]]:
        """Return each topic's most distinctive features: those frequent in it and rarer in the other topics."""
        feature_probs = self.shared.value[0]
        scores = feature_probs * np.log(
            feature_probs / feature_probs.mean(axis=1, keepdims=True)
        )
        return np.argsort(-scores, axis=0)[:top_n].T.tolist()


def fit_topics(texts: DataFrame, n_topics: int, n_features: int) -> TopicModel:
    """Fit a topic model to materialized rows whose ``features`` are non-empty arrays of indices below ``n_features``."""
    sc = texts.sparkSession.sparkContext
    texts = texts.select("features")
    doc_freqs = (
        texts.selectExpr("explode(array_distinct(features)) AS feature")
        .groupBy("feature")
        .count()
        .toArrow()
    )
    idf = np.zeros(n_features, np.float32)
    idf[doc_freqs["feature"].to_numpy()] = np.log(
        (texts.count() + 1) / doc_freqs["count"].to_numpy()
    )

    def normalize_and_broadcast(counts: np.ndarray) -> Broadcast:
        return sc.broadcast(
            (
                ((counts + _EPSILON) / (counts + _EPSILON).sum(axis=0)).astype(
                    np.float32
                ),
                idf,
            )
        )

    topic_cols = [f"topic_{topic}" for topic in range(n_topics)]
    schema = ", ".join(["feature bigint", *(f"{name} double" for name in topic_cols)])
    broadcast_params = normalize_and_broadcast(
        np.random.default_rng(SEED).exponential(size=(n_features, n_topics))
        * (idf[:, None] > 0)
    )
    for _ in range(NUM_PASSES):
        partial_counts = texts.mapInArrow(
            partial(_accumulate_topic_weights, broadcast_params, topic_cols), schema
        )
        totals = partial_counts.groupBy("feature").sum(*topic_cols).toArrow()
        expected_counts = np.zeros((n_features, n_topics))
        expected_counts[totals["feature"].to_numpy()] = np.column_stack(
            totals.columns[1:]
        )
        broadcast_params.unpersist()
        broadcast_params = normalize_and_broadcast(expected_counts)
    return TopicModel(broadcast_params)


def _accumulate_topic_weights(
    shared: Broadcast, names: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    expected_counts = np.zeros(shared.value[0].shape[::-1])
    for batch in batches:
        for _, features, responsibilities in _infer_topic_mixtures(
            batch["features"], *shared.value
        ):
            for topic, topic_responsibilities in enumerate(responsibilities.T):
                expected_counts[topic] += np.bincount(
                    features, topic_responsibilities, expected_counts.shape[1]
                )
    nonzero_features = np.flatnonzero(expected_counts.any(axis=0))
    yield pa.record_batch(
        [nonzero_features, *expected_counts[:, nonzero_features]], ["feature", *names]
    )


def _infer_topic_mixtures(
    texts: pa.Array, feature_probs: np.ndarray, weights: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the topic mixtures, feature indices and weighted per-word topic responsibilities for each chunk of texts.

    Texts are bucketed by length into dense blocks, padded with zero-weight words. Each iteration then takes two
    ``einsum`` calls, and the responsibilities are computed only after the last one.
    """
    lengths = texts.value_lengths().to_numpy()
    for rows in np.split(
        np.arange(len(texts)),
        np.flatnonzero(np.diff(np.cumsum(lengths) // _WORDS_PER_BLOCK)) + 1,
    ):
        features = texts.take(rows).flatten().to_numpy()
        sizes = lengths[rows]
        offsets, size_classes = np.cumsum(sizes) - sizes, np.ceil(
            np.log2(sizes) * _SIZE_CLASSES_PER_DOUBLING
        )
        mixtures = np.empty((len(rows), feature_probs.shape[1]))
        word_features = []
        responsibilities = []
        for bucket in (
            np.flatnonzero(size_classes == size_class)
            for size_class in np.unique(size_classes)
        ):
            positions = np.arange(sizes[bucket].max())[:, None]
            block = features[offsets[bucket] + np.minimum(positions, sizes[bucket] - 1)]
            # Normalize by text length so that a single very long answer can't dominate a topic.
            block_weights = weights[block] / sizes[bucket] * (positions < sizes[bucket])
            mixtures[bucket], block_responsibilities = _settle(
                feature_probs.take(block, axis=0), block_weights
            )
            word_features.append(block.ravel())
            responsibilities.append(block_responsibilities)
        yield mixtures / mixtures.sum(axis=1, keepdims=True), np.concatenate(
            word_features
        ), np.hstack(responsibilities).T


def _settle(
    likelihoods: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM on ``(position, text, topic)`` likelihoods; return unnormalized mixtures and weighted responsibilities."""
    likelihoods = np.ascontiguousarray(likelihoods.transpose(2, 0, 1), np.float64)
    mixtures = np.ones((len(likelihoods), weights.shape[1]))
    for _ in range(_ITERATIONS_PER_TEXT):
        prev_mixtures = mixtures
        scales = weights / np.einsum("kpt,kt->pt", likelihoods, mixtures)
        mixtures = (
            prev_mixtures * np.einsum("kpt,pt->kt", likelihoods, scales) + _EPSILON
        )
    likelihoods *= scales
    likelihoods *= prev_mixtures[:, None]
    return mixtures.T, likelihoods.reshape(len(mixtures), -1)
