"""A tree-structured conditional random field, with exact marginals by sum-product message passing.

A forest is stored as a single `parents` array, in which roots have parent -1 and parents precede
their children. Messages are passed level by level across all trees, first upward, then downward.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tracktally.llm.descent import (
    adam,
    to_sparse_indices,
    normalise_rows,
    build_feature_index,
    sum_by_group,
)


@dataclass(frozen=True)
class TreeCrf:
    """A tree CRF with log potentials `weights[feature, state]` and `edges[parent, child]`.

    `weights` holds the node potentials; `edges` is indexed by parent state and child state.
    """

    features: dict[str, int]
    weights: np.ndarray
    edges: np.ndarray

    @classmethod
    def fit(
        cls,
        parents: np.ndarray,
        symbols: np.ndarray,
        symbol_features: Sequence[Sequence[str]],
        states: np.ndarray,
        n_states: int,
        n_steps: int = 80,
        l2: float = 0.3,
    ) -> "TreeCrf":
        """Maximise the likelihood of `states`. Node `i` uses `symbol_features[symbols[i]]`."""
        features = build_feature_index(symbol_features)
        symbol_idx, feature_idx = to_sparse_indices(symbol_features, features)
        levels = group_nodes_by_depth(parents)
        one_hot = np.eye(n_states)[states]
        observed_edges = one_hot[parents[parents >= 0]].T @ one_hot[parents >= 0]

        def compute_gradients(
            weights: np.ndarray, edges: np.ndarray
        ) -> list[np.ndarray]:
            scores = sum_by_group(
                symbol_idx, weights[feature_idx], len(symbol_features)
            )[symbols]
            marginals, expected_edges = sum_product(parents, levels, scores, edges)
            symbol_grads = sum_by_group(
                symbols, marginals - one_hot, len(symbol_features)
            )
            return [
                sum_by_group(feature_idx, symbol_grads[symbol_idx], len(features)),
                expected_edges - observed_edges,
            ]

        shapes = [(len(features), n_states), (n_states, n_states)]
        return cls(features, *adam(compute_gradients, shapes, n_steps, rate=0.3, l2=l2))

    def marginals(
        self,
        parents: np.ndarray,
        symbols: np.ndarray,
        symbol_features: Sequence[Sequence[str]],
    ) -> np.ndarray:
        """Return the marginal probability of each state for every node."""
        symbol_idx, feature_idx = to_sparse_indices(symbol_features, self.features)
        scores = sum_by_group(
            symbol_idx, self.weights[feature_idx], len(symbol_features)
        )[symbols]
        return sum_product(parents, group_nodes_by_depth(parents), scores, self.edges)[
            0
        ]


def group_nodes_by_depth(parents: np.ndarray) -> list[np.ndarray]:
    """Return node indices grouped by depth, starting at depth 1 (roots are excluded)."""
    depths = []
    for parent in parents.tolist():
        depths.append(depths[parent] + 1 if parent >= 0 else 0)
    level_ends = np.cumsum(np.bincount(np.array(depths, np.int64)))
    return np.split(np.argsort(depths, kind="stable"), level_ends)[1:-1]


def sum_product(
    parents: np.ndarray,
    levels: Sequence[np.ndarray],
    scores: np.ndarray,
    edges: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the node marginals and the expected count of each (parent, child) state pair."""
    potentials = np.exp(edges)
    subtree_scores = scores.copy()
    up_messages = np.ones_like(scores)
    for nodes in reversed(levels):
        up_messages[nodes] = _softmax(subtree_scores[nodes]) @ potentials.T
        np.add.at(subtree_scores, parents[nodes], np.log(up_messages[nodes]))

    marginals = _softmax(subtree_scores)
    expected_edges = np.zeros_like(edges)
    for nodes in levels:
        # The downward message is the parent's belief with this child's message divided out.
        down_messages = marginals[parents[nodes]] / up_messages[nodes]
        expected_edges += potentials * (down_messages.T @ marginals[nodes])
        marginals[nodes] *= down_messages @ potentials
    return marginals, expected_edges


def _softmax(logits: np.ndarray) -> np.ndarray:
    return normalise_rows(np.exp(logits - logits.max(axis=1, keepdims=True)))
