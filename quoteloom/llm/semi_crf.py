"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

A labelling is a set of non-overlapping typed segments. Its score is the sum of each segment's
feature weights for its type. Tokens outside all segments score zero. Inside-token scores are capped
at zero, so a run of similar tokens cannot become an entity through length alone.

Features are hashes, stored in one row per template. The template id is ``hash % TEMPLATES``.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd

TEMPLATES = 64
# Rarer features are dropped so that the model learns to handle unknown ones.
_MIN_FEATURE_COUNT = 5
_LEARNING_RATE = 1.0
# Initial value of AdaGrad's squared-gradient accumulator. It damps updates to rare features.
_INERTIA = 1.0
_MODEST_WEIGHT = 1.0


class TokenFeatures(NamedTuple):
    """The features that a segment gets from its first token, every token, and its last token."""

    opening: np.ndarray
    inside: np.ndarray
    closing: np.ndarray


class TrainingBatch(NamedTuple):
    """A minibatch of texts: all candidate segments ``start:stop`` and their true ``kind`` or -1."""

    tokens: TokenFeatures
    text: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    whole: np.ndarray
    kind: np.ndarray


@dataclass(frozen=True)
class SemiCrf:
    """A trained semi-Markov CRF.

    ``weights`` has a column per type, a row per known feature and a last row for unknown features.
    """

    features: pd.Index
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        batches: Sequence[TrainingBatch],
        n_kinds: int,
        modest: Sequence[int],
        epochs: int = 4,
    ) -> SemiCrf:
        """Maximise the conditional likelihood with AdaGrad.

        Weights of the templates listed in ``modest`` have a small upper bound and no lower bound,
        which keeps their ``ceiling`` low.
        """
        parts = (part for batch in batches for part in (*batch.tokens, batch.whole))
        values, counts = map(np.concatenate, zip(*map(np.unique_counts, parts)))
        feature_counts = pd.Series(counts * (values > 0)).groupby(values).sum()
        features = feature_counts.index[feature_counts >= _MIN_FEATURE_COUNT]
        batches = [_with_feature_indices(features, batch) for batch in batches]
        weights = np.zeros((len(features) + 1, n_kinds), np.float32)
        squared_grad_sum = np.full_like(weights, _INERTIA)
        capped_rows = np.flatnonzero(np.isin(features % TEMPLATES, modest))
        for batch in batches * epochs:
            gradient = likelihood_gradient(weights, batch)
            squared_grad_sum += gradient**2
            weights[:-1] -= (_LEARNING_RATE * gradient / np.sqrt(squared_grad_sum))[:-1]
            weights[capped_rows] = weights[capped_rows].clip(max=_MODEST_WEIGHT)
        return cls(features, weights)

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Sum the weights of each column of features, per type."""
        return _sum_rows(self.weights, _feature_indices(self.features, features))

    def edge_scores(self, tokens: TokenFeatures) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end scores of each token.

        A segment's total token score is its first token's start score plus its last's end score.
        """
        return _edges(*map(self.scores, tokens))

    def ceiling(self, templates: Iterable[int]) -> np.ndarray:
        """Return a per-type upper bound on the score these templates can add to any segment."""
        template_ids = self.features.to_numpy() % TEMPLATES
        return sum(
            self.weights[:-1][template_ids == n].max(axis=0, initial=0)
            for n in templates
        )


def likelihood_gradient(weights: np.ndarray, batch: TrainingBatch) -> np.ndarray:
    """Return the negative log-likelihood gradient: expected minus observed feature counts.

    The features in ``batch`` must be row indices into ``weights``.
    """
    tokens, text_ids, start, stop, segment_features, kind = batch
    opening, inside, closing = (_sum_rows(weights, rows) for rows in tokens)
    start_scores, end_scores = _edges(opening, inside, closing)
    scores = (
        start_scores.take(start, axis=0)
        + end_scores.take(stop - 1, axis=0)
        + _sum_rows(weights, segment_features)
    )
    text_offsets = start[text_ids.searchsorted(text_ids)]
    errors = marginals(text_ids, start - text_offsets, stop - text_offsets, scores)
    errors[kind >= 0, kind[kind >= 0]] -= 1
    is_active = np.abs(errors).sum(axis=1) > 1e-5
    errors = errors[is_active]
    start_grad, end_grad = (
        _scatter_add(pos[is_active], errors, len(start_scores))
        for pos in (start, stop - 1)
    )
    inside_grad = np.cumsum(start_grad - end_grad, axis=0) + end_grad
    inside_grad[(inside > 0) & (inside_grad < 0)] = 0
    feature_grads = zip(
        (*tokens, segment_features[:, is_active]),
        (start_grad, inside_grad, end_grad, errors),
    )
    indices, grads = zip(*((row, grad) for rows, grad in feature_grads for row in rows))
    return _scatter_add(np.concatenate(indices), np.concatenate(grads), len(weights))


def marginals(
    text_ids: np.ndarray, start: np.ndarray, stop: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    """Compute the marginal probability of each segment and type by forward-backward.

    The sums are unscaled, so texts must be short.
    """
    potentials = np.exp(scores.clip(max=30))
    size = stop.max()
    max_length = (stop - start).max()
    lattice = np.zeros((text_ids.max() + 1, size, max_length))
    lattice[text_ids, start, stop - start - 1] = potentials.sum(axis=1)
    lattice[:, :, 0] += 1
    forward, backward = np.zeros((2, len(lattice), size + max_length + 1))
    forward[:, 0] = backward[:, size] = 1
    for pos in range(size):
        forward[:, pos + 1 : pos + 1 + max_length] += (
            forward[:, pos, None] * lattice[:, pos]
        )
    for pos in reversed(range(size)):
        backward[:, pos] = (
            lattice[:, pos] * backward[:, pos + 1 : pos + 1 + max_length]
        ).sum(axis=1)
    return (
        potentials
        * (
            forward[text_ids, start]
            * backward[text_ids, stop]
            / forward[text_ids, size]
        )[:, None]
    )


def best_segmentation(
    start: np.ndarray, stop: np.ndarray, score: np.ndarray
) -> list[int]:
    """Return the indices of the highest-scoring set of non-overlapping segments, in text order.

    This is the semi-Markov Viterbi recursion, visiting only the positions where a segment ends.
    A segment is skipped if it only ties the best score so far.
    """
    order = np.lexsort((start, stop)).tolist()
    stops = stop[order].tolist()
    predecessors = [
        bisect_right(stops, segment_start) for segment_start in start[order].tolist()
    ]
    best_scores = [0.0]
    for predecessor, segment_score in zip(predecessors, score[order].tolist()):
        best_scores.append(
            max(best_scores[-1], best_scores[predecessor] + segment_score)
        )
    selected, remaining = [], len(order)
    while remaining:
        if best_scores[remaining] > best_scores[remaining - 1]:
            selected.append(order[remaining - 1])
            remaining = predecessors[remaining - 1]
        else:
            remaining -= 1
    return selected[::-1]


def _feature_indices(vocabulary: pd.Index, features: np.ndarray) -> np.ndarray:
    return vocabulary.get_indexer(features.ravel()).reshape(features.shape)


def _with_feature_indices(vocabulary: pd.Index, batch: TrainingBatch) -> TrainingBatch:
    parts = (batch.whole, *batch.tokens)
    segment_features, *tokens = (
        _feature_indices(vocabulary, part).astype(np.int32) for part in parts
    )
    return batch._replace(tokens=TokenFeatures(*tokens), whole=segment_features)


def _sum_rows(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return sum(weights.take(indices, axis=0) for indices in rows)


def _edges(
    opening: np.ndarray, inside: np.ndarray, closing: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    penalties = np.minimum(inside, 0)
    prefix_sums = np.cumsum(penalties, axis=0, dtype=np.float64)
    return opening - (prefix_sums - penalties), closing + prefix_sums


def _scatter_add(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Accumulate each row of ``values`` at its output index. Index -1 is the last row."""
    n_kinds = values.shape[1]
    flat_indices = indices[:, None] % size * n_kinds + np.arange(n_kinds)
    sums = np.bincount(flat_indices.ravel(), values.ravel(), size * n_kinds)
    return sums.astype(np.float32).reshape(size, n_kinds)
