"""Pairwise comparison of hash bucket members within tasks, one bounded-size tile at a time.

A tile is a pair of blocks from the same bucket. Its rows are contiguous, with the left block first.
Pairs are represented only as row indices within a batch, so no step increases the row count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from quoteloom.llm.batches import (
    Batches,
    sizes_to_bounds,
    list_column,
    parent_indices,
    portions,
    concat_ranges,
    row_sizes,
    slice_batches,
    unpack_rows,
)

TILE_KEYS = ("table", "bucket", "left_block", "right_block")
_PAIRS_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class Matcher:
    """Configuration for finding and verifying candidate pairs of similar items.

    A sketch starts with one key of ``key_bytes`` (at most 8) for each of ``tables`` hash tables.
    ``screen`` takes the items' sketches and ``similarity`` takes their payloads. Both also take
    the pairs' left indices (sorted ascending) and right indices. Pairs that pass the screen and
    meet ``threshold`` are linked. Items that meet ``hub_threshold`` against the same hub are
    treated as linked to each other without being compared.
    """

    tables: int
    key_bytes: int
    screen: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]
    similarity: Callable[[pa.Array, np.ndarray, np.ndarray], np.ndarray]
    threshold: float
    hub_threshold: float


def join_hubs(matcher: Matcher, batches: Batches) -> Batches:
    """Set each item's ``star`` to its hub if they are similar enough, otherwise to itself."""
    for batch in slice_batches(batches, "payload"):
        node = batch["node"].to_numpy()
        hub = batch["hub"].to_numpy()
        _, hub_rows, hub_idx = np.unique(hub, return_index=True, return_inverse=True)
        sketches, payloads = (
            pa.concat_arrays([batch[name], batch[f"hub_{name}"].take(hub_rows)])
            for name in ("sketch", "payload")
        )
        right = np.argsort(hub_idx)
        left = len(batch) + hub_idx[right]
        is_candidate = (node != hub)[right] & matcher.screen(
            unpack_rows(sketches), left, right
        )
        left = left[is_candidate]
        right = right[is_candidate]
        matched_rows = right[
            matcher.similarity(payloads, left, right) >= matcher.hub_threshold
        ]
        star = node.copy()
        star[matched_rows] = hub[matched_rows]
        yield batch.select(["node", "copies", "bytes", "sketch"]).append_column(
            "star", star
        )


def screen_tiles(matcher: Matcher, batches: Batches) -> Batches:
    """Keep rows in pairs that pass the screen. ``partners`` holds forward offsets in the output."""
    for batch in _align_batches_to_tiles(batches):
        sketches = unpack_rows(batch["sketch"])
        digits = sketches[:, : matcher.tables * matcher.key_bytes].astype(np.int64)
        keys = digits.reshape(len(batch), matcher.tables, -1) @ 256 ** np.arange(
            matcher.key_bytes
        )
        star = batch["star"].to_numpy()
        table = batch["table"].to_numpy()
        candidates = []
        for left, right in _tile_pairs(batch):
            # A pair can collide in several hash tables. Deduplicate by keeping only the first.
            is_first_collision = (keys[left] == keys[right]).argmax(axis=1) == table[
                left
            ]
            pairs = np.stack([left, right])[
                :, is_first_collision & (star[left] != star[right])
            ]
            candidates.append(
                pairs[:, matcher.screen(sketches, *pairs)].astype(np.int32)
            )
        left, right = np.concatenate(candidates, axis=1)

        has_partner = np.zeros(len(batch), bool)
        has_partner[left] = has_partner[right] = True
        row_number = np.cumsum(has_partner, dtype=np.int32)
        counts = np.bincount(left, minlength=len(batch))[has_partner]
        partners = list_column(
            (row_number[right] - row_number[left]).astype(np.int16),
            sizes_to_bounds(counts),
        )
        yield batch.drop_columns("sketch").filter(has_partner).append_column(
            "partners", partners
        )


def confirm_tiles(matcher: Matcher, batches: Batches) -> Batches:
    """Verify pairs, yielding each linked row's minimum reachable star and linked copy count."""
    for batch in _align_batches_to_tiles(slice_batches(batches, "payload")):
        left = parent_indices(sizes_to_bounds(row_sizes(batch["partners"])))
        right = left + batch["partners"].flatten().to_numpy()
        is_match = (
            matcher.similarity(batch["payload"], left, right) >= matcher.threshold
        )
        left, right = left[is_match], right[is_match]

        copies = batch["copies"].to_numpy()
        linked_copies = np.zeros(len(batch), np.int64)
        np.add.at(linked_copies, left, copies[right])
        np.add.at(linked_copies, right, copies[left])
        stars, star_idx = np.unique(batch["star"].to_numpy(), return_inverse=True)
        min_star = stars[
            _connected_components(len(stars), star_idx[left], star_idx[right])[star_idx]
        ]
        columns = {
            "node": batch["node"],
            "star": batch["star"],
            "reaches": min_star,
            "linked": linked_copies,
        }
        yield pa.record_batch(columns).filter(linked_copies > 0)


def _tile_bounds(batch: pa.RecordBatch) -> np.ndarray:
    keys = np.column_stack([batch[name].to_numpy() for name in TILE_KEYS])
    return np.flatnonzero([True, *(keys[1:] != keys[:-1]).any(axis=1), True])


def _align_batches_to_tiles(batches: Batches) -> Batches:
    """Rebatch rows so no tile is split, carrying each batch's last tile over to the next batch."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        last_tile_start = _tile_bounds(batch)[-2]
        pending = [batch[last_tile_start:]]
        if last_tile_start:
            yield batch[:last_tile_start]
    yield from pending


def _tile_pairs(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each tile's row pairs. Pairs within block ``i`` belong to tile ``(i, i + 1)``."""
    block, left_block, right_block = (
        batch[name].to_numpy() for name in ("block", *TILE_KEYS[2:])
    )
    bounds = _tile_bounds(batch)
    rows = np.arange(len(batch))
    is_left = block == left_block
    tile_idx = parent_indices(bounds)
    right_start = bounds[:-1] + np.diff(sizes_to_bounds(is_left)[bounds])
    first_partner = np.where(
        right_block == left_block + 1, rows + 1, right_start[tile_idx]
    )
    counts = (bounds[1:][tile_idx] - first_partner) * is_left
    for chunk in portions(counts, _PAIRS_PER_BATCH):
        yield np.repeat(rows[chunk], counts[chunk]), concat_ranges(
            first_partner[chunk], counts[chunk]
        )


def _connected_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    root = np.arange(num_nodes)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, root[root]):
            root = root[root]
        left, right = root[left], root[right]
        left, right = left[left != right], right[left != right]
    return root
