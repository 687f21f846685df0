"""Length-limited canonical Huffman codes, written most significant bit first."""

from __future__ import annotations

from functools import cached_property

import numpy as np

from quoteloom.llm.batches import sizes_to_bounds

MAX_CODE_BITS = 24


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits`` using package-merge.

    Unused symbols get length 0. When counts tie, the smaller symbol never gets the shorter code.
    """
    used = np.flatnonzero(counts)
    if not 0 < max_bits <= MAX_CODE_BITS or len(used) > 1 << max_bits:
        raise ValueError(
            f"{max_bits} bits must be at most {MAX_CODE_BITS} and fit {len(used)} ids"
        )
    used = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[used].astype(np.int64)
    levels, packages = [], leaves[:0]
    for _ in range(max_bits):
        items = np.concatenate([leaves, packages])
        order = np.argsort(items, kind="stable")
        levels.append(order < len(leaves))
        packages = items[order][: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.uint8)
    num_selected = max(2 * len(leaves) - 2, len(leaves))
    for is_leaf in reversed(levels):
        num_selected_leaves = int(is_leaf[:num_selected].sum())
        lengths[used[:num_selected_leaves]] += 1
        num_selected = 2 * (num_selected - num_selected_leaves)
    return lengths


class HuffmanCode:
    """Canonical Huffman code for the given lengths, ordered by code length and then by symbol."""

    def __init__(self, lengths: np.ndarray):
        self._lengths = np.asarray(lengths, np.uint8)
        self._longest = int(self._lengths.max(initial=1))
        order = np.argsort(self._lengths, kind="stable")
        self._symbols = order[self._lengths[order] > 0]
        self._shares = 1 << (
            self._longest - self._lengths[self._symbols].astype(np.int64)
        )

    def encode(
        self, symbols: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty sequences, padding each to whole bytes.

        Return the encoded bytes and each symbol's bit offset, followed by the total bit count.
        """
        symbols = symbols.astype(np.intp)
        widths = self._lengths.take(symbols)
        padding = -np.add.reduceat(widths, bounds[:-1], dtype=np.uint8) % 8
        widths[bounds[1:] - 1] += padding
        positions = sizes_to_bounds(widths)

        # A code may span two 32-bit words, so accumulate both halves for each word.
        shifted = self._codewords.take(symbols) >> (positions[:-1] & 31).view(np.uint64)
        word_pairs = np.zeros((positions[-1] >> 5) + 2, np.uint64)
        np.add.at(word_pairs, positions[:-1] >> 5, shifted)
        words = (word_pairs >> 32).astype(np.uint32)
        words[1:] |= word_pairs[:-1].astype(np.uint32)
        return words.astype(">u4").view(np.uint8)[: positions[-1] >> 3], positions

    def decode(
        self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Decode the blocks that begin at bit offsets ``starts`` and contain ``sizes`` symbols.

        Blocks are independent, so each step decodes the next symbol of every block at once.
        """
        padded = np.append(data, np.zeros(4, np.uint8))
        windows = np.ndarray(len(data) + 1, ">u4", padded, strides=(1,)).astype(
            np.uint32
        )
        position = starts.astype(np.int64)
        steps = np.arange(sizes.max(initial=0))
        entries = np.empty((len(steps), len(starts)), np.uint32)
        for step in steps:
            window = windows.take(position >> 3, mode="clip") << (position & 7).astype(
                np.uint32
            )
            entries[step] = self._table.take(window >> (32 - self._longest))
            position += entries[step] & 31
        return entries.T[steps < sizes[:, None]] >> 5

    @cached_property
    def _codewords(self) -> np.ndarray:
        """Each symbol's codeword, left-aligned in 64 bits."""
        codewords = np.zeros(len(self._lengths), np.uint64)
        codewords[self._symbols] = sizes_to_bounds(self._shares)[:-1]
        return codewords << (64 - self._longest)

    @cached_property
    def _table(self) -> np.ndarray:
        """Decoding table that maps the lookahead bits to ``next_symbol << 5 | code_length``."""
        entries = np.repeat(
            self._symbols << 5 | self._lengths[self._symbols], self._shares
        )
        return np.pad(entries, (0, (1 << self._longest) - len(entries))).astype(
            np.uint32
        )
