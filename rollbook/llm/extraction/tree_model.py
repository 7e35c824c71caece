"""A tree-structured conditional random field that classifies nodes as content or boilerplate.

The score of a labelling is the weighted sum of its content nodes' features, plus a pairwise potential for every
parent-child edge. Sum-product message passing computes exact marginals in one upward and one downward pass. All
trees in a batch are processed together, level by level.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

UNLABELLED = -1

_LOG_ZERO = -1e4


@dataclass(frozen=True)
class Forest:
    """Per-node arrays of parent index (-1 for roots), incoming edge type and features. Parents precede children."""

    parents: np.ndarray
    edge_kinds: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, trees: Sequence[Forest]) -> Forest:
        """Concatenate several trees into one forest."""
        offsets = np.cumsum([0, *(len(tree.parents) for tree in trees)])
        parents = [
            np.where(tree.parents < 0, -1, tree.parents + offset)
            for tree, offset in zip(trees, offsets)
        ]
        return cls(
            np.concatenate(parents),
            np.concatenate([tree.edge_kinds for tree in trees]),
            np.concatenate([tree.features for tree in trees]),
        )

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """Node indices grouped by depth, excluding the roots."""
        depths: list[int] = []
        for parent in self.parents.tolist():
            depths.append(0 if parent < 0 else depths[parent] + 1)
        return np.split(
            np.argsort(depths, kind="stable"), np.cumsum(np.bincount(depths))[:-1]
        )[1:]


@dataclass(frozen=True)
class TreeModel:
    """A tree CRF with one weight per feature and log potentials indexed by (edge type, parent label, child label).

    The trailing features correspond to the words in ``vocabulary``.
    """

    weights: np.ndarray
    potentials: np.ndarray
    vocabulary: tuple[str, ...] = ()

    def marginals(
        self, forest: Forest, labels: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's content probability and 2x2 joint with its parent, conditioned on any observed labels."""
        log_odds = forest.features @ self.weights.astype(forest.features.dtype)
        beliefs = np.column_stack([np.zeros(len(forest.parents)), log_odds])
        if labels is not None:
            observed = np.flatnonzero(labels != UNLABELLED)
            beliefs[observed, 1 - labels[observed]] = _LOG_ZERO

        joints = np.zeros((len(beliefs), 2, 2))
        for level in reversed(forest.levels):
            scores = self.potentials[forest.edge_kinds[level]] + beliefs[level, None, :]
            messages = np.logaddexp(scores[:, :, 0], scores[:, :, 1])
            np.add.at(beliefs, forest.parents[level], messages - messages[:, :1])
            joints[level] = np.exp(scores - messages[:, :, None])

        # After the upward pass, joints are still conditional on the parent's label and only root beliefs are final.
        marginals = np.exp(beliefs - np.logaddexp(beliefs[:, :1], beliefs[:, 1:]))
        for level in forest.levels:
            joints[level] *= marginals[forest.parents[level], :, None]
            marginals[level] = joints[level].sum(axis=1)
        return marginals[:, 1], joints

    def gradient(self, forest: Forest, labels: np.ndarray) -> np.ndarray:
        """Return the log-likelihood gradient with respect to ``parameters``, marginalizing out unobserved labels."""
        (clamped, clamped_joints), (unclamped, unclamped_joints) = self.marginals(
            forest, labels
        ), self.marginals(forest)
        edge_gradient = np.eye(len(self.potentials))[forest.edge_kinds].T @ (
            clamped_joints - unclamped_joints
        ).reshape(-1, 4)
        return np.concatenate(
            [
                (clamped - unclamped).astype(forest.features.dtype) @ forest.features,
                edge_gradient.ravel(),
            ]
        )

    @property
    def parameters(self) -> np.ndarray:
        """The weights and potentials flattened into one vector."""
        return np.concatenate([self.weights, self.potentials.ravel()])

    def with_parameters(self, parameters: np.ndarray) -> TreeModel:
        """Return a model of the same shape with the given parameter vector."""
        weights, potentials = np.split(parameters, [len(self.weights)])
        return TreeModel(
            weights, potentials.reshape(self.potentials.shape), self.vocabulary
        )

    def with_words(self, words: Sequence[str]) -> TreeModel:
        """Return a copy with ``words`` added to the vocabulary. New words start with zero weight."""
        new_words = tuple(word for word in words if word not in self.vocabulary)
        return TreeModel(
            np.append(self.weights, np.zeros(len(new_words))),
            self.potentials,
            self.vocabulary + new_words,
        )

    def fitted(
        self,
        forest: Forest,
        labels: np.ndarray,
        prior_precision: float,
        num_steps: int = 50,
    ) -> TreeModel:
        """Return the MAP estimate under a Gaussian prior centred on this model, optimized with Rprop."""
        parameters = self.parameters
        step_sizes = np.full(len(parameters), 0.1)
        previous_direction = np.zeros(len(parameters))
        for _ in range(num_steps):
            penalty_gradient = prior_precision * (parameters - self.parameters)
            direction = np.sign(
                self.with_parameters(parameters).gradient(forest, labels)
                - penalty_gradient
            )
            sign_agreement = direction * previous_direction
            step_sizes *= np.select(
                [sign_agreement > 0, sign_agreement < 0], [1.2, 0.5], 1.0
            )
            previous_direction = np.where(sign_agreement < 0, 0, direction)
            parameters = parameters + step_sizes * previous_direction
        return self.with_parameters(parameters)
