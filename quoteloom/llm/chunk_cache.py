"""Per-task cache that tokenizes each distinct text chunk once, since most corpus words repeat."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quoteloom.llm.batches import binary_column, list_column

CACHE_BYTES = 48 << 20


class ChunkCache:
    """Memoize an encoder that maps a binary column of chunks to a list column of token ids."""

    def __init__(self, encode: Callable[[pa.Array], pa.Array]):
        self._encode = encode
        self._forget()

    def encode(
        self, data: np.ndarray, bounds: np.ndarray, is_boundary: np.ndarray
    ) -> pa.Array:
        """Return each text's token ids. ``is_boundary`` marks bytes that must start a new token."""
        is_boundary = np.append(is_boundary, True)
        is_boundary[bounds] = True
        splits = np.flatnonzero(is_boundary)
        chunks = binary_column(data, splits).dictionary_encode()
        ids = self._look_up(chunks.dictionary).take(chunks.indices)
        return list_column(
            ids.values, ids.offsets.to_numpy()[np.searchsorted(splits, bounds)]
        )

    def _look_up(self, chunks: pa.Array) -> pa.Array:
        if self._chunks.nbytes + self._ids.nbytes > CACHE_BYTES:
            self._forget()
        input_indices = (
            pc.index_in(self._chunks, chunks).fill_null(len(chunks)).to_numpy()
        )
        cache_indices = np.full(len(chunks) + 1, -1)
        cache_indices[input_indices] = np.arange(len(input_indices))
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        if len(misses):
            cache_indices[misses] = len(self._chunks) + np.arange(len(misses))
            uncached = chunks.take(misses)
            self._chunks = pa.concat_arrays([self._chunks, uncached])
            self._ids = pa.concat_arrays([self._ids, self._encode(uncached)])
        return self._ids.take(cache_indices[:-1])

    def _forget(self) -> None:
        self._chunks = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))
