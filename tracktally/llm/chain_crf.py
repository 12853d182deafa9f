"""A linear-chain conditional random field, vectorised over a batch of sequences.

Sequences are concatenated into one array of symbols, with `BORDER` before, between and after
them. A border always has the tag `OUTSIDE`. A token's scores come from the features of its own
symbol and of its two neighbours, so features are computed once per distinct symbol.
"""

from collections import Counter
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

BORDER = 0
OUTSIDE = 0

_CONTEXT_OFFSETS = (-1, 0, 1)
_IMPOSSIBLE_SCORE = -1e4
# Rarer features are dropped to avoid overfitting the training examples.
_MIN_OCCURRENCES = 3


@dataclass(frozen=True)
class ChainCrf:
    """A CRF with weights `emissions[offset, feature, tag]` and `transitions[previous tag, tag]`."""

    features: dict[str, int]
    emissions: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        symbols: np.ndarray,
        symbol_features: Sequence[Sequence[str]],
        tags: np.ndarray,
        n_tags: int,
        n_steps: int = 100,
        l2: float = 0.05,
    ) -> "ChainCrf":
        """Maximise the likelihood of `tags`; `symbol_features[s]` lists symbol `s`'s features."""
        counts = Counter(
            name for symbol in symbols.tolist() for name in symbol_features[symbol]
        )
        features = build_feature_index(
            [[name for name, n in counts.items() if n >= _MIN_OCCURRENCES]]
        )
        symbol_ids, feature_ids = to_sparse_indices(symbol_features, features)
        one_hot_tags = np.eye(n_tags)[tags]
        observed_transitions = one_hot_tags[:-1].T @ one_hot_tags[1:]

        def compute_gradients(
            emissions: np.ndarray, transitions: np.ndarray
        ) -> list[np.ndarray]:
            scores = _compute_emission_scores(
                symbols, len(symbol_features), symbol_ids, feature_ids, emissions
            )
            marginals, expected_transitions = forward_backward(
                scores, transitions, symbols == BORDER
            )
            errors = marginals - one_hot_tags
            symbol_grads = (
                sum_by_group(np.roll(symbols, -offset), errors, len(symbol_features))
                for offset in _CONTEXT_OFFSETS
            )
            feature_grads = [
                sum_by_group(feature_ids, grad[symbol_ids], len(features))
                for grad in symbol_grads
            ]
            return [
                np.stack(feature_grads),
                expected_transitions - observed_transitions,
            ]

        shapes = [(len(_CONTEXT_OFFSETS), len(features), n_tags), (n_tags, n_tags)]
        return cls(
            features, *adam(compute_gradients, shapes, n_steps, rate=0.15, l2=l2)
        )

    def tag(
        self, symbols: np.ndarray, symbol_features: Sequence[Sequence[str]]
    ) -> np.ndarray:
        """Predict the most likely tag sequence."""
        symbol_ids, feature_ids = to_sparse_indices(symbol_features, self.features)
        scores = _compute_emission_scores(
            symbols, len(symbol_features), symbol_ids, feature_ids, self.emissions
        )
        return viterbi(scores, self.transitions)


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, is_border: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's marginal tag probabilities and the expected transition counts."""
    emit = np.exp(scores - scores.max(axis=1, keepdims=True))
    trans = np.exp(transitions)
    steps = _positions_by_step(~is_border)
    # Both messages include the token's own emission; at a border they contain nothing else.
    forward, backward = emit.copy(), emit.copy()
    for pos in steps:
        forward[pos] = normalise_rows((forward[pos - 1] @ trans) * emit[pos])
    for pos in reversed(steps):
        backward[pos] = normalise_rows((backward[pos + 1] @ trans.T) * emit[pos])
    joint = (forward[:-1] @ trans) * backward[1:]
    totals = joint.sum(axis=1, keepdims=True)
    return np.vstack([emit[:1], joint / totals]), trans * (
        forward[:-1].T @ (backward[1:] / totals)
    )


def viterbi(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the best tag path, decoding all candidate spans together, one token per step."""
    steps = _positions_by_step(_may_be_inside(scores, transitions))
    tags = np.full(len(scores), OUTSIDE)
    trellis = []
    for pos in steps:
        incoming_scores = transitions[OUTSIDE]
        if trellis:
            incoming_scores = (trellis[-1][: len(pos), :, None] + transitions).max(
                axis=1
            )
        trellis.append(incoming_scores + scores[pos])
    for pos, path_scores in zip(reversed(steps), reversed(trellis)):
        tags[pos] = (path_scores + transitions.T[tags[pos + 1]]).argmax(axis=1)
    return tags


def _may_be_inside(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return a mask that is false where the best path is provably `OUTSIDE`, as in most prose.

    A span of other tags is on the best path only if it outscores tagging that span `OUTSIDE`.
    `gain` is an upper bound on each token's contribution to that margin, so a token is a
    candidate only if it lies in a span whose total gain offsets the exit transition cost.
    """
    self_transition = transitions[OUTSIDE, OUTSIDE]
    gain = (
        (scores + transitions.max(axis=0))[:, 1:].max(axis=1)
        - scores[:, OUTSIDE]
        - self_transition
    )
    cumulative_gain = np.cumsum(gain)
    suffix_max = np.maximum.accumulate(cumulative_gain[::-1])[::-1]
    max_span_gain = suffix_max - np.minimum.accumulate(cumulative_gain - gain)
    is_candidate = (
        max_span_gain + transitions[1:, OUTSIDE].max() - self_transition > -1e-3
    )
    return is_candidate & (scores[:, 1] != _IMPOSSIBLE_SCORE)


def _compute_emission_scores(
    symbols: np.ndarray,
    n_symbols: int,
    symbol_ids: np.ndarray,
    feature_ids: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    # Use a tag-major layout: NumPy reduces much faster across long rows than within short ones.
    scores = np.zeros((weights.shape[2], len(symbols)))
    for offset, weight in zip(_CONTEXT_OFFSETS, weights):
        scores += sum_by_group(symbol_ids, weight[feature_ids], n_symbols).T.take(
            np.roll(symbols, -offset), axis=1
        )
    scores[1:, symbols == BORDER] = _IMPOSSIBLE_SCORE
    return scores.T


def _positions_by_step(active: np.ndarray) -> list[np.ndarray]:
    """Return, for each step i, the positions of the i-th token of every active span."""
    starts, ends = (
        np.flatnonzero(np.diff(active, prepend=False, append=False)).reshape(-1, 2).T
    )
    longest_first = np.argsort(starts - ends, kind="stable")
    starts, neg_lengths = starts[longest_first], (starts - ends)[longest_first]
    n_active = np.searchsorted(neg_lengths, -np.arange(-neg_lengths.min(initial=0)))
    return [starts[:count] + step for step, count in enumerate(n_active)]
