"""Helpers for processing Arrow batches as flat NumPy arrays, sliced to bound task memory.

A ragged array is ``values`` plus ``bounds`` (offsets): item ``i`` is
``values[bounds[i] : bounds[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

Batches = Iterator[pa.RecordBatch]

SLICE_SIZE = 2 << 20
# For functions whose intermediate arrays are dozens of times larger than their input.
SMALL_SLICE_SIZE = SLICE_SIZE // 4


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to ragged array bounds."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:])
    return bounds


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the parent item index of each value in a ragged array."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def portions(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into contiguous slices that exceed ``limit`` by less than their last item."""
    slice_ids = sizes_to_bounds(sizes)[:-1] // limit
    slice_starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*slice_starts, len(sizes)]))


def row_sizes(column: pa.Array) -> np.ndarray:
    """Return each row's byte or list length, or 0 for null. Structs use their first field."""
    if pa.types.is_struct(column.type):
        return row_sizes(column.field(0))
    length_fn = (
        pc.list_value_length if pa.types.is_nested(column.type) else pc.binary_length
    )
    return length_fn(column).fill_null(0).to_numpy()


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert a string or binary column to a ragged byte array. Nulls are treated as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_column(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Convert a ragged array to a binary column holding each item's raw bytes."""
    offsets = pa.py_buffer(bounds.astype(np.int64) * values.itemsize)
    buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def list_column(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Convert a ragged array to a list column."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Pack each matrix row into one binary value."""
    return binary_column(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def unpack_rows(column: pa.Array, dtype: type = np.uint8) -> np.ndarray:
    """Unpack a column produced by ``pack_rows`` into a matrix."""
    return flat_bytes(column)[0].view(dtype).reshape(len(column), -1)


def slice_batches(batches: Batches, column_name: str) -> Batches:
    """Split batches so that each slice holds a few megabytes of the given column."""
    for batch in batches:
        for row_slice in portions(row_sizes(batch[column_name]), SLICE_SIZE):
            yield batch[row_slice]
    pa.default_memory_pool().release_unused()


def batch_udf(
    function: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_size: int = SLICE_SIZE,
) -> Callable[..., Column]:
    """Wrap a single-column function as an Arrow UDF over row slices of about ``slice_size``."""

    def apply(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            for row_slice in portions(row_sizes(column), slice_size):
                yield function(column[row_slice])
        # Workers are reused across tasks, so avoid holding peak batch memory while idle.
        pa.default_memory_pool().release_unused()

    return F.arrow_udf(apply, return_type)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts into words, returning the vocabulary and a ragged array of indices into it.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = tokens.flatten().dictionary_encode()
    indices = words.indices.to_numpy()
    is_word = (row_sizes(words.dictionary) > 0)[indices]
    return (
        words.dictionary,
        indices[is_word],
        sizes_to_bounds(is_word)[sizes_to_bounds(row_sizes(tokens))],
    )


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string."""
    byte_strings = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a ragged array of 64-bit word hashes, splitting each text with ``split_words``."""
    vocabulary, word_ids, bounds = split_words(texts)
    return string_hashes(vocabulary)[word_ids], bounds


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer in which each output bit depends on all input bits."""
    # Constants from the SplitMix64 finalizer.
    hashes = (hashes ^ (hashes >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> 27)) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> 31)
