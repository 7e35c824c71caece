"""Tests comparing batched topic inference with a per-document reference implementation."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from rollbook.models import topics


def test_topic_inference_uses_few_batches_and_matches_per_document_results(monkeypatch):
    rng = np.random.default_rng(1)
    original_settle = topics._settle
    batch_calls = []
    monkeypatch.setattr(
        topics,
        "_settle",
        lambda *args: batch_calls.append(args) or original_settle(*args),
    )
    topic_probs = rng.random((50, 3), np.float32)
    feature_weights = rng.random(50, np.float32)
    documents = [
        rng.integers(0, 50, size) for size in [1, 5_000, *rng.integers(1, 60, 300)]
    ]
    expected_mixtures = []
    expected_counts = np.zeros((50, 3))
    for document in documents:
        mixture = np.ones(3)
        for _ in range(10):
            responsibilities = topic_probs[document] * mixture
            responsibilities *= (
                feature_weights[document] / responsibilities.sum(axis=1) / len(document)
            )[:, None]
            mixture = responsibilities.sum(axis=0) + 1e-12
        expected_mixtures.append(mixture / mixture.sum())
        np.add.at(expected_counts, document, responsibilities)

    ((actual_mixtures, feature_ids, responsibilities),) = topics._infer_topic_mixtures(
        pa.array(documents), topic_probs, feature_weights
    )
    np.testing.assert_allclose(actual_mixtures, expected_mixtures, rtol=1e-9)
    np.testing.assert_allclose(
        [
            np.bincount(feature_ids, topic_weights, 50)
            for topic_weights in responsibilities.T
        ],
        expected_counts.T,
        rtol=1e-9,
    )
    assert len(batch_calls) < 20
