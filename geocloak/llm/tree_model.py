"""A conditional random field with one binary state per node of a forest, and exact sum-product inference."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import cycle
from typing import NamedTuple

import numpy as np

from geocloak.llm.arrays import find_run_starts, sigmoid
from geocloak.llm.descent import minimize_adam

_STEPS = 500
_LEARNING_RATE = 0.04
_L2_PENALTY = 2e-3
_HIDDEN_UNITS = 24


class Forest:
    """Trees stored in a single parent array, where each root is its own parent. Traversals run level by level."""

    def __init__(self, parents: np.ndarray, depths: np.ndarray):
        self.parents, self.depths = parents, depths
        depth_order = np.argsort(depths, kind="stable")
        self.roots, *self.levels = np.split(
            depth_order, find_run_starts(depths[depth_order])[1:]
        )

    def sum_below(self, values: np.ndarray) -> np.ndarray:
        """Return the sum of `values` over each node and its descendants."""
        sums = values.astype(float)
        for nodes in reversed(self.levels):
            np.add.at(sums, self.parents[nodes], sums[nodes])
        return sums

    def sum_above(self, values: np.ndarray) -> np.ndarray:
        """Return the sum of `values` over each node and its ancestors."""
        sums = values.astype(float)
        for nodes in self.levels:
            sums[nodes] += sums[self.parents[nodes]]
        return sums

    def at_root(self, values: np.ndarray) -> np.ndarray:
        return self.sum_above(values * (self.depths == 0))


class TreeExamples(NamedTuple):
    """A training batch: a forest with each node's features, parent edge type (`kinds`) and true state."""

    forest: Forest
    features: np.ndarray
    kinds: np.ndarray
    states: np.ndarray


@dataclass(frozen=True)
class TreeModel:
    """A tree-structured CRF.

    The log-potential of a node in state 1 is the dot product of its `inputs` and `node_weights`. The log-potential
    of the edge to its parent is `edge_weights[edge type, parent state, node state]`.
    """

    node_weights: np.ndarray
    edge_weights: np.ndarray
    hidden_weights: np.ndarray | None = None

    def inputs(self, features: np.ndarray) -> np.ndarray:
        """Return the features concatenated with ReLU hidden activations, which capture feature interactions."""
        if self.hidden_weights is None:
            return features
        return np.hstack([features, np.maximum(features @ self.hidden_weights, 0)])

    def marginals(
        self, forest: Forest, features: np.ndarray, edge_types: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's probability of state 1 and the joint distribution of (parent state, node state)."""
        potentials = self.edge_weights[edge_types]
        # Upward pass: compute each node's log-odds given its subtree.
        log_odds = (self.inputs(features) @ self.node_weights).astype(float)
        for nodes in reversed(forest.levels):
            message = np.logaddexp(
                potentials[nodes, :, 0], potentials[nodes, :, 1] + log_odds[nodes, None]
            )
            np.add.at(log_odds, forest.parents[nodes], message[:, 1] - message[:, 0])
        # Downward pass: given its parent's state, a node is independent of everything outside its subtree.
        conditional = sigmoid(
            log_odds[:, None] + potentials[:, :, 1] - potentials[:, :, 0]
        )
        probs = sigmoid(log_odds)
        for nodes in forest.levels:
            probs[nodes] = (
                _binary_distribution(probs[forest.parents[nodes]]) * conditional[nodes]
            ).sum(axis=1)
        return probs, _binary_distribution(probs[forest.parents])[
            :, :, None
        ] * _binary_distribution(conditional)


def fit_tree_model(
    *datasets: Sequence[TreeExamples], n_edge_types: int = 3
) -> TreeModel:
    """Fit a model by maximum likelihood. Each step uses the next batch from every non-empty dataset."""
    if not (datasets := [dataset for dataset in datasets if dataset]):
        raise ValueError("there are no examples to learn from")
    n_features = datasets[0][0].features.shape[1]
    batches = zip(*map(cycle, datasets))
    ends = np.cumsum(
        [n_features + _HIDDEN_UNITS, 4 * n_edge_types, n_features * _HIDDEN_UNITS]
    )

    def build_model(weights: np.ndarray) -> TreeModel:
        nodes, edges, hidden = np.split(weights.astype(np.float32), ends[:-1])
        return TreeModel(
            nodes,
            edges.reshape(n_edge_types, 2, 2),
            hidden.reshape(n_features, _HIDDEN_UNITS),
        )

    def gradient(weights: np.ndarray) -> np.ndarray:
        return (
            sum(_nll_gradient(build_model(weights), batch) for batch in next(batches))
            + _L2_PENALTY * weights
        )

    return build_model(
        minimize_adam(
            gradient,
            np.random.default_rng(0).normal(0, 0.1, ends[-1]),
            _STEPS,
            _LEARNING_RATE,
        )
    )


def _nll_gradient(model: TreeModel, examples: TreeExamples) -> np.ndarray:
    """Return the gradient of the mean negative log-likelihood per tree: expected minus observed statistics."""
    forest, features, edge_types, states = examples
    (probs, joint), inputs = model.marginals(
        forest, features, edge_types
    ), model.inputs(features)
    node_errors = (probs - states).astype(np.float32)
    hidden_slice = slice(features.shape[1], None)
    edge_errors = (
        joint
        - _binary_distribution(states[forest.parents])[:, :, None]
        * _binary_distribution(states)[:, None, :]
    )
    edge_one_hot = (
        np.eye(len(model.edge_weights))[edge_types] * (forest.depths > 0)[:, None]
    )
    hidden_errors = (
        node_errors[:, None]
        * model.node_weights[hidden_slice]
        * (inputs[:, hidden_slice] > 0)
    )
    grads = [
        node_errors @ inputs,
        edge_one_hot.T @ edge_errors.reshape(-1, 4),
        features.T @ hidden_errors,
    ]
    return np.concatenate([grad.ravel() for grad in grads]) / len(forest.roots)


def _binary_distribution(probability: np.ndarray) -> np.ndarray:
    return np.stack([1.0 - probability, probability], axis=-1)
