"""LSH collision counting within one index segment (Gan et al., 2012; Huang et al., 2015).

A segment sorts its vectors by their projection onto each of many random directions. A vector
*collides* with a query once per direction on which it falls in a window around the query's
projection. After enough collisions it is verified by computing its exact distance. The windows
widen until the verified neighbours lie within the current radius (*virtual rehashing*). Each step
scans only the entries that are new to the windows.
"""

from __future__ import annotations

import numpy as np

from quoteloom.llm.batches import concat_ranges
from quoteloom.llm.vectors import normalise_rows

SEGMENT_SCHEMA = (
    "radius double, ids binary, vectors binary, lines binary, members binary"
)

# Window half-width, in standard deviations of a vector's projected offset at the search radius.
_WINDOW_FACTOR = 1.25
_GROWTH_FACTOR = 1.25
_TRIALS = 10_000


def projected_offsets(directions: np.ndarray) -> np.ndarray:
    """Project random unit offsets onto ``directions``, for estimating thresholds by simulation."""
    offsets = np.random.default_rng(_TRIALS).normal(size=(_TRIALS, len(directions)))
    return normalise_rows(offsets) @ directions


def collision_threshold(directions: np.ndarray, miss_probability: float) -> int:
    """Return the collision count a vector at the search radius misses with ``miss_probability``.

    The count is simulated because orthogonal directions give it less variance than a binomial.
    """
    counts = (np.abs(projected_offsets(directions)) <= _WINDOW_FACTOR).sum(axis=1)
    return int(np.quantile(counts, miss_probability))


def build_segment(ids: np.ndarray, vectors: np.ndarray, directions: np.ndarray) -> dict:
    """Build a ``SEGMENT_SCHEMA`` record from vectors ordered by id."""
    projected = _to_float32(vectors @ directions).T
    members = projected.argsort(axis=1)
    # The initial search radius is the median nearest-neighbour distance of a few sampled vectors.
    dists = (
        np.linalg.norm(vectors - probe, axis=1)
        for probe in vectors[:: len(vectors) // 9 + 1]
    )
    return {
        "radius": np.median([dist[dist > 0].min(initial=np.inf) for dist in dists]),
        "ids": ids.tobytes(),
        "vectors": vectors.tobytes(),
        "lines": np.take_along_axis(projected, members, axis=1).tobytes(),
        "members": members.astype(np.min_scalar_type(len(ids))).tobytes(),
    }


class Segment:
    """A searchable index segment.

    For each direction, ``lines`` holds the sorted projections and ``members`` their vector indices.
    ``walked`` and ``verified`` count the entries scanned and the vectors verified by all searches.
    """

    def __init__(
        self, radius: float, ids: bytes, vectors: bytes, lines: bytes, members: bytes
    ):
        self.radius = radius
        self.ids = np.frombuffer(ids, np.int64)
        self.vectors = np.frombuffer(vectors).reshape(len(self.ids), -1)
        self.lines = np.frombuffer(lines, np.float32).reshape(-1, len(self.ids))
        self.members = np.frombuffer(members, np.min_scalar_type(len(self.ids)))
        self.walked = self.verified = 0

    def verified_distances(
        self,
        ids: np.ndarray,
        queries: np.ndarray,
        centres: np.ndarray,
        min_collisions: int,
        k: int,
        max_radii: np.ndarray | float = np.inf,
    ) -> np.ndarray:
        """Return the query-to-vector distance matrix, with NaN for vectors that were not verified.

        Each search stops at the lesser of its ``k``-th neighbour's distance and its maximum radius.
        """
        distances = np.full((len(queries), len(self.ids)), np.nan)
        counts = np.zeros(distances.shape, np.int64)
        is_pending = ids[:, None] != self.ids
        active = np.arange(len(queries))
        last = min(k, len(self.ids)) - 1
        max_radii = np.broadcast_to(max_radii, len(queries))
        radius = np.minimum(self.radius, max_radii)
        prev_windows = {}
        while len(active):
            for query, window in zip(
                active, self._windows(centres[active], _WINDOW_FACTOR * radius)
            ):
                counts[query] += self._entering(prev_windows.get(query), window)
                prev_windows[query] = window
                candidates = np.flatnonzero(
                    is_pending[query] & (counts[query] >= min_collisions)
                )
                offsets = self.vectors[candidates] - queries[query]
                distances[query, candidates] = np.linalg.norm(offsets, axis=1)
                is_pending[query, candidates] = False
                self.verified += len(candidates)
            kth = np.fmin(
                np.partition(distances[active], last, axis=1)[:, last],
                max_radii[active],
            )
            is_active = (kth > radius) & is_pending[active].any(axis=1)
            active = active[is_active]
            radius = np.minimum(kth, radius * _GROWTH_FACTOR)[is_active]
        return distances

    def _windows(self, centres: np.ndarray, half_width: np.ndarray) -> np.ndarray:
        """Return the start and end offsets into ``members`` of each query's windows."""
        lows = _to_float32(centres.T - half_width)
        highs = _to_float32(centres.T + half_width)
        bounds = [
            (projections.searchsorted(low), projections.searchsorted(high, "right"))
            for projections, low, high in zip(self.lines, lows, highs)
        ]
        return np.array(bounds).T + np.arange(len(self.lines)) * len(self.ids)

    def _entering(
        self, prev_window: np.ndarray | None, window: np.ndarray
    ) -> np.ndarray:
        """Count each vector's new collisions since ``prev_window``."""
        low, high = window
        if prev_window is not None:
            return self._walk([low, prev_window[1]], [prev_window[0], high])
        if 2 * (high - low).sum() <= len(self.members):
            return self._walk([low], [high])
        # The initial windows cover most entries, so it is cheaper to scan their complement.
        bounds = np.arange(len(self.lines) + 1) * len(self.ids)
        return len(self.lines) - self._walk([bounds[:-1], high], [low, bounds[1:]])

    def _walk(self, starts: list[np.ndarray], stops: list[np.ndarray]) -> np.ndarray:
        start = np.concatenate(starts)
        entries = concat_ranges(start, np.concatenate(stops) - start)
        self.walked += len(entries)
        return np.bincount(self.members.take(entries), minlength=len(self.ids))


def _to_float32(values: np.ndarray) -> np.ndarray:
    """Cast to float32. Rounding is monotonic, so a window with rounded bounds loses no entries."""
    with np.errstate(over="ignore"):
        return values.astype(np.float32)
