"""A weighted finite-state transducer from bytes to subword pieces, with shortest-path decoding.

The *lexicon* is a trie that returns to its root after each piece, with a byte fallback arc for
out-of-vocabulary characters. Composing it with a text gives the lattice of all segmentations.
Weights use the tropical semiring: they are summed along a path, and the best path has the
minimum total.

A unigram model weights each piece by its negative log probability. BPE scores are only merge
ranks, so summing them is meaningless. However, a segmentation matches the BPE output if and only
if BPE leaves every adjacent pair unmerged (Berglund et al., 2024). The BPE lattice is therefore
composed with a filter whose state is the previous piece and that gives all other pairs infinite
weight.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import cached_property
from itertools import count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from quoteloom.llm.batches import (
    sizes_to_bounds,
    flat_bytes,
    list_column,
    parent_indices,
)

# Labels below this value are fallback bytes. All others are piece ids offset by this value.
FIRST_PIECE = 256
_NO_MERGE_RANK = np.iinfo(np.int32).max
_PAIR_CACHE_SIZE = 1_048_573


class MergeFilter:
    """Filter that accepts pairs of pieces BPE can emit consecutively. Arcs are computed lazily."""

    def __init__(self, labels: Mapping[str, int], scores: np.ndarray):
        self._size = len(scores)
        rank_by_label = np.unique(-scores, return_inverse=True)[1].tolist()
        ranks = {piece: rank_by_label[label] for piece, label in labels.items()}
        merges = {
            labels[piece[:split]] * self._size + labels[piece[split:]]: rank
            for piece, rank in ranks.items()
            for split in range(1, len(piece))
            if piece[:split] in labels and piece[split:] in labels
        }
        self._merges = pd.Index(list(merges), dtype=np.int64)
        self._merge_ranks = np.array([*merges.values(), _NO_MERGE_RANK])

        # Each piece's merge history in isolation: (first symbol, last symbol, next merge rank).
        histories = [[(label, label, _NO_MERGE_RANK)] for label in range(self._size)]
        self.formed: dict[str, int] = {}
        for piece, label in labels.items():
            steps = list(_merge_steps(piece, ranks))
            if steps[-1][0] == piece and all(map(labels.__contains__, piece)):
                histories[label] = [
                    (labels[head], labels[tail], rank) for head, tail, rank in steps
                ]
                self.formed[piece] = label
        self._first_step = sizes_to_bounds(np.array(list(map(len, histories))))
        steps = [step for history in histories for step in history]
        self._head, self._tail, self._next_rank = np.array(steps, np.int32).T.copy()

    def allows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether the filter arc between each pair of labels has a finite weight."""
        pair_keys = left * self._size + right
        entries = self._known[pair_keys % _PAIR_CACHE_SIZE]
        is_cache_miss = entries >> 1 != pair_keys
        if is_cache_miss.any():
            missing_keys, inverse = np.unique(
                pair_keys[is_cache_miss], return_inverse=True
            )
            new_entries = missing_keys << 1 | self._stay_apart(
                *np.divmod(missing_keys, self._size)
            )
            self._known[missing_keys % _PAIR_CACHE_SIZE] = new_entries
            entries[is_cache_miss] = new_entries[inverse]
        return entries & 1 == 1

    @cached_property
    def _known(self) -> np.ndarray:
        return np.full(_PAIR_CACHE_SIZE, -1)

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE leaves each pair of pieces unmerged.

        Replays both pieces' merges in rank order, leftmost first on ties, until a merge would
        cross the boundary between them.
        """
        is_unmerged = np.zeros(len(left), bool)
        pair_idx, left_step, right_step = (
            np.arange(len(left)),
            self._first_step[left],
            self._first_step[right],
        )
        while len(pair_idx):
            boundary_key = (
                self._tail[left_step].astype(np.int64) * self._size
                + self._head[right_step]
            )
            boundary_rank = self._merge_ranks[self._merges.get_indexer(boundary_key)]
            left_rank = self._next_rank[left_step]
            right_rank = self._next_rank[right_step]
            is_valid = (boundary_rank >= left_rank) | (boundary_rank > right_rank)
            is_done = np.minimum(left_rank, right_rank) == _NO_MERGE_RANK
            is_unmerged[pair_idx[is_valid & is_done]] = True
            left_step, right_step = left_step + (
                left_rank <= right_rank
            ), right_step + (left_rank > right_rank)
            pair_idx, left_step, right_step = (
                values[is_valid & ~is_done]
                for values in (pair_idx, left_step, right_step)
            )
        return is_unmerged


class Transducer:
    """Lexicon transducer for a vocabulary, with per-label weights and an optional merge filter."""

    def __init__(
        self,
        labels: Mapping[str, int],
        weights: np.ndarray,
        merge_filter: MergeFilter | None,
    ):
        self._weights, self._pairs = weights, merge_filter
        self._lengths = np.ones(len(weights), np.int64)
        self._may_join = np.zeros((256, 256), bool)
        self._may_join[:, 0x80:0xC0] = True
        edges: dict[int, int] = {}
        outputs: dict[int, int] = {}
        for piece, label in labels.items():
            piece_bytes, state = piece.encode(), 0
            for byte in piece_bytes:
                state = edges.setdefault(state << 8 | byte, len(edges) + 1)
            for byte_pair in pairwise(piece_bytes):
                self._may_join[byte_pair] = True
            outputs[state], self._lengths[label] = label, len(piece_bytes)
        self._edges = pd.Index(list(edges), dtype=np.int64)
        self._outputs = np.array(
            [outputs.get(state, 0) for state in range(len(edges) + 1)]
        )

    def forced_cuts(self, data: np.ndarray) -> np.ndarray:
        """Mark bytes that start a piece on every path, where the lattice can safely be split."""
        is_joinable = np.zeros(len(data), bool)
        is_joinable[1:] = self._may_join.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        return ~is_joinable

    def shortest_paths(self, texts: pa.Array) -> pa.Array:
        """Return the labels on the shortest path for each non-empty text (Viterbi decoding).

        All texts are decoded together, one byte position at a time. One state per position is
        sufficient because the filter allows only one path to reach each position.
        """
        data, bounds = flat_bytes(texts)
        text_idx = parent_indices(bounds)
        starts, labels = map(
            np.concatenate, zip(*self._arcs(data, bounds[1:][text_idx]))
        )
        offsets = starts - bounds[text_idx[starts]]
        order = np.argsort(
            offsets.astype(np.min_scalar_type(offsets.max())), kind="stable"
        )
        sources = (starts + text_idx[starts])[order]
        labels = labels[order]
        targets = sources + self._lengths[labels]
        weights = self._weights[labels]

        state_bounds = bounds + np.arange(len(bounds))
        distance = np.full(state_bounds[-1], np.inf)
        best_label = np.zeros(state_bounds[-1], np.int64)
        distance[state_bounds[:-1]] = 0
        for low, high in pairwise(sizes_to_bounds(np.bincount(offsets)).tolist()):
            source = sources[low:high]
            label = labels[low:high]
            target = targets[low:high]
            new_distance = distance[source] + weights[low:high]
            is_better = new_distance < distance[target]
            if self._pairs:
                is_better &= self._pairs.allows(best_label[source], label)
            target = target[is_better]
            distance[target], best_label[target] = (
                new_distance[is_better],
                label[is_better],
            )

        on_path = np.zeros(state_bounds[-1], bool)
        state = state_bounds[1:] - 1
        initial = state_bounds[:-1]
        while len(state):
            on_path[state] = True
            state = state - self._lengths[best_label[state]]
            state, initial = state[state > initial], initial[state > initial]
        return list_column(
            best_label[on_path].astype(np.int32), sizes_to_bounds(on_path)[state_bounds]
        )

    def _arcs(
        self, data: np.ndarray, ends: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Compose the texts with the lexicon, yielding the start offset and label of every arc."""
        is_lead_byte = data & 0xC0 != 0x80
        start = np.flatnonzero(is_lead_byte)
        char_width = np.zeros(len(data), np.int64)
        char_width[start] = np.diff(start, append=len(data))
        has_piece = np.zeros(len(data), bool)
        state = np.zeros(len(start), np.int64)
        for length in count(1):
            state = self._edges.get_indexer(state << 8 | data[start + length - 1]) + 1
            label = self._outputs[state]
            match_starts = start[label > 0]
            has_piece[match_starts[char_width[match_starts] == length]] = True
            yield match_starts, label[label > 0]
            is_active = (state > 0) & (start + length < ends[start])
            start, state = start[is_active], state[is_active]
            if not len(start):
                break
        fallback_starts = np.flatnonzero(
            ~np.repeat(has_piece[is_lead_byte], char_width[is_lead_byte])
        )
        yield fallback_starts, data[fallback_starts].astype(np.int64)


def _merge_steps(
    piece: str, ranks: Mapping[str, int]
) -> Iterator[tuple[str, str, int]]:
    symbols = list(piece)
    while True:
        pair_ranks = [
            ranks.get(left + right, _NO_MERGE_RANK) for left, right in pairwise(symbols)
        ]
        best_rank = min(pair_ranks, default=_NO_MERGE_RANK)
        yield symbols[0], symbols[-1], best_rank
        if best_rank == _NO_MERGE_RANK:
            return
        merge_idx = pair_ranks.index(best_rank)
        symbols[merge_idx : merge_idx + 2] = [
            symbols[merge_idx] + symbols[merge_idx + 1]
        ]
