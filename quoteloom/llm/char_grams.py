"""Character n-gram extraction for a batch of texts.

Only words matter for language identification, so letters are lowercased and each run of characters
other than letters and combining marks is collapsed to one space. Each text is left-padded and ends
with a space.
"""

from __future__ import annotations

import unicodedata
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from quoteloom.llm.batches import sizes_to_bounds, concat_ranges, mix_hashes

# The start-of-text padding symbol, and the wildcard for the last character of a pattern.
START, ANY = "^", "*"
_SPACE = ord(" ")


class CharNgrams:
    """Character n-grams of length ``order``, one ending at each character of the texts.

    ``distinct`` holds each unique n-gram as a row of code points. ``found`` and ``bounds`` encode
    the texts as a ragged array of indices into those rows.
    """

    def __init__(self, texts: pa.Array, order: int):
        symbols, bounds = _symbols(texts, order)
        windows = sliding_window_view(symbols, order)
        starts = np.flatnonzero(windows[:, -1] != ord(START))
        self.found, hashes = pd.factorize(hash_rows(windows)[starts])
        distinct_starts = np.zeros(len(hashes), np.intp)
        distinct_starts[self.found] = starts
        self.distinct = windows[distinct_starts]
        self.bounds = bounds - order * np.arange(len(bounds))

    def spellings(self) -> pa.Array:
        """Return the distinct n-grams as strings."""
        return pa.array(
            self.distinct.view(f"U{self.distinct.shape[1]}").ravel(), pa.string()
        )

    @cached_property
    def patterns(self) -> tuple[np.ndarray, np.ndarray]:
        """Pattern indices (one column per distinct n-gram) and the sorted hashes they refer to.

        An n-gram's patterns are all its suffixes, both unchanged and with the last character
        replaced by ``ANY``.
        """
        wildcard_ngrams = self.distinct.copy()
        order = self.distinct.shape[1]
        wildcard_ngrams[:, -1] = ord(ANY)
        suffixes = (
            rows[:, start:]
            for rows in (self.distinct, wildcard_ngrams)
            for start in range(order)
        )
        indices, hashes = pd.factorize(
            np.concatenate(list(map(hash_rows, suffixes))), sort=True
        )
        return indices.reshape(2 * order, -1), hashes

    def totals(self, weights: np.ndarray) -> np.ndarray:
        """Sum the pattern weights over all n-grams of each text."""
        totals = np.zeros(len(self.bounds) - 1)
        has_ngrams = np.diff(self.bounds) > 0
        ngram_weights = weights.take(self.patterns[0]).sum(axis=0)
        totals[has_ngrams] = np.add.reduceat(
            ngram_weights.take(self.found), self.bounds[:-1][has_ngrams]
        )
        return totals


def hash_rows(symbols: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each row of code points. Trailing zeros do not affect the hash."""
    factors = mix_hashes(np.arange(1, symbols.shape[1] + 1, dtype=np.uint64)) | 1
    hashes = np.zeros(len(symbols), np.uint64)
    for column, factor in zip(symbols.T, factors):
        hashes += column * factor
    return hashes.view(np.int64)


def hash_patterns(patterns: pa.Array) -> pa.Array:
    """Hash pattern strings into the lookup keys used by ``CharNgrams``."""
    strings = np.array(patterns.to_pylist())
    return pa.array(hash_rows(strings.view(np.uint32).reshape(len(strings), -1)))


def _symbols(texts: pa.Array, padding: int) -> tuple[np.ndarray, np.ndarray]:
    byte_strings = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    padded = [
        f"{' ' * padding}{text.decode(errors='replace')} " for text in byte_strings
    ]
    bounds = sizes_to_bounds(np.array(list(map(len, padded))))
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)

    is_present = np.zeros(code_points.max() + 1, bool)
    is_present[code_points] = True
    symbol_lookup = np.zeros(len(is_present), np.uint32)
    symbol_lookup[is_present] = [
        _normalise_char(chr(code)) for code in np.flatnonzero(is_present)
    ]
    symbols = symbol_lookup[code_points]

    is_space = symbols == _SPACE
    is_extra_space = is_space & np.roll(is_space, 1)
    pad_indices = concat_ranges(bounds[:-1], np.full(len(padded), padding))
    symbols[pad_indices], is_extra_space[pad_indices] = ord(START), False
    return symbols[~is_extra_space], bounds - np.flatnonzero(
        is_extra_space
    ).searchsorted(bounds)


def _normalise_char(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _SPACE
    )
