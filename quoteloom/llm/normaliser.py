"""A SentencePiece model's normaliser, compiled into a cascade of byte transducers.

The transducers are deterministic and unweighted, so composing a text with one of them yields a
single path. Its output is composed with the next transducer, and finally with the lexicon.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count, product

import numpy as np
import pandas as pd
from sentencepiece.sentencepiece_model_pb2 import NormalizerSpec

from quoteloom.llm.batches import sizes_to_bounds, concat_ranges

SPACE_MARK = "▁"

Texts = tuple[np.ndarray, np.ndarray]


def compile_normaliser(spec: NormalizerSpec) -> list[Rewriter | Sequential]:
    """Build the transducers in order. Like the lexicon, they use a space for the space mark."""
    cascade = []
    if spec.precompiled_charsmap:
        cascade.append(Rewriter.of_character_map(spec.precompiled_charsmap))
    if spec.remove_extra_whitespaces:
        cascade.append(Sequential.of(_drop_leading_and_repeated_spaces))
    cascade.append(Rewriter.of_rule(SPACE_MARK.encode(), b" "))
    if spec.remove_extra_whitespaces:
        cascade.append(Sequential.of(_drop_leading_spaces, backwards=True))
    if spec.add_dummy_prefix:
        cascade.append(Sequential.of(_add_leading_space))
    return cascade


@dataclass(frozen=True)
class Rewriter:
    """A trie that replaces leftmost-longest matches and copies all other bytes unchanged.

    ``arcs`` holds ``state << 8 | byte``. For an arc that completes a match, ``outputs`` holds the
    offset of its null-terminated replacement in ``spellings``. For other arcs it holds -1.
    """

    root: int
    arcs: pd.Index
    targets: np.ndarray
    outputs: np.ndarray
    spellings: np.ndarray

    @classmethod
    def of_rule(cls, pattern: bytes, replacement: bytes) -> Rewriter:
        """Build a rewriter for a single replacement rule."""
        states = np.arange(len(pattern))
        arcs = pd.Index(states << 8 | list(pattern))
        outputs = np.where(states < states[-1], -1, 0)
        return cls(
            0, arcs, states + 1, outputs, np.frombuffer(replacement + b"\0", np.uint8)
        )

    @classmethod
    def of_character_map(cls, charsmap: bytes) -> Rewriter:
        """Build a rewriter from a model's double-array trie, which stores one arc per unit.

        A unit's low byte is its label, and bit 8 marks a complete match. Bits 10 to 30 are its
        offset, in multiples of 256 if bit 9 is set. If bit 31 is set, it holds an output instead.
        """
        size = int.from_bytes(charsmap[:4], "little")
        units = np.frombuffer(charsmap, "<u4", size // 4, offset=4).astype(np.int64)
        idx = np.flatnonzero((units >> 31 == 0) & (units & 0xFF > 0))
        unit = units[idx]
        label, targets = unit & 0xFF, idx ^ _offset(unit)
        outputs = np.where(
            unit & 0x100, units.take(targets, mode="clip") & 0x7FFFFFFF, -1
        )
        arcs = (idx ^ label) << 8 | label
        replacements = np.frombuffer(charsmap[4 + size :], np.uint8)
        return cls(
            int(_offset(units[0])), pd.Index(arcs), targets, outputs, replacements
        )

    def transduce(self, data: np.ndarray, bounds: np.ndarray) -> Texts:
        """Apply the replacements to each text in a ragged byte array."""
        start, stop, output = self._matches(data, bounds)
        if not len(start):
            return data, bounds
        terminators = np.flatnonzero(self.spellings == 0)
        output_sizes = terminators[terminators.searchsorted(output)] - output
        sources, sizes = np.zeros((2, 2 * len(start) + 1), np.int64)
        sources[1::2], sources[2::2] = len(data) + output, stop
        sizes[1::2], sizes[::2] = (
            output_sizes,
            np.append(start, len(data)) - sources[::2],
        )
        shifts = sizes_to_bounds(output_sizes - (stop - start))[
            start.searchsorted(bounds)
        ]
        return (
            np.append(data, self.spellings)[concat_ranges(sources, sizes)],
            bounds + shifts,
        )

    def _matches(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        is_start_byte = self.arcs.get_indexer(self.root << 8 | np.arange(256)) >= 0
        start = np.flatnonzero(is_start_byte[data])
        end = bounds[bounds.searchsorted(start, "right")]
        matches = np.stack([start, start, start])
        active = np.arange(len(start))
        state = np.full(len(start), self.root)
        for length in count(1):
            if not len(active):
                break
            arc = self.arcs.get_indexer(state << 8 | data[start[active] + length - 1])
            active, arc = active[arc >= 0], arc[arc >= 0]
            stop = start[active] + length
            output = self.outputs[arc]
            matches[1:, active[output >= 0]] = stop[output >= 0], output[output >= 0]
            active, state = (
                active[stop < end[active]],
                self.targets[arc[stop < end[active]]],
            )
        return _drop_overlapping_matches(matches[:, matches[1] > start])


@dataclass(frozen=True)
class Sequential:
    """A sequential transducer with an arc for every state and byte. Each text starts in state 0."""

    targets: np.ndarray
    outputs: np.ndarray
    is_written: np.ndarray
    backwards: bool

    @classmethod
    def of(
        cls,
        transition: Callable[[int, bytes], tuple[int, bytes]],
        backwards: bool = False,
    ) -> Sequential:
        """Build lookup tables for a two-state transition function that emits at most two bytes."""
        targets, emitted = zip(
            *(transition(state, bytes([n])) for state, n in product((0, 1), range(256)))
        )
        outputs = np.array([list(output.ljust(2)) for output in emitted], np.uint8)
        is_written = np.arange(2) < np.array(list(map(len, emitted)))[:, None]
        return cls(
            np.array(targets, np.uint8).reshape(2, 256), outputs, is_written, backwards
        )

    def transduce(self, data: np.ndarray, bounds: np.ndarray) -> Texts:
        """Apply the transducer to each text in a ragged byte array."""
        if self.backwards:
            return _reverse_texts(*self._forwards(*_reverse_texts(data, bounds)))
        return self._forwards(data, bounds)

    def _forwards(self, data: np.ndarray, bounds: np.ndarray) -> Texts:
        arcs = self._states_before(data, bounds).astype(np.intp) << 8 | data
        is_written = self.is_written.take(arcs, axis=0)
        deletions = np.flatnonzero(~is_written[:, 0])
        insertions = np.flatnonzero(is_written[:, 1])
        bounds = (
            bounds + insertions.searchsorted(bounds) - deletions.searchsorted(bounds)
        )
        return (
            self.outputs.take(arcs, axis=0).ravel().compress(is_written.ravel()),
            bounds,
        )

    def _states_before(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Compute the state before each byte with a prefix scan.

        Per-byte transition functions are composed over doubling strides until they are constant.
        """
        transitions = self.targets.take(data, axis=1)
        text_starts = bounds[bounds < len(data)]
        transitions[1, text_starts] = transitions[0, text_starts]
        pending = np.flatnonzero(transitions[0] != transitions[1])
        stride = 1
        while len(pending):
            transitions[:, pending] = transitions[
                transitions[:, pending - stride], pending
            ]
            pending = pending[transitions[0, pending] != transitions[1, pending]]
            stride = 2 * stride
        states = np.roll(transitions[0], 1)
        states[text_starts] = 0
        return states


def _drop_leading_and_repeated_spaces(
    is_in_word: int, byte: bytes
) -> tuple[int, bytes]:
    return (0, byte * is_in_word) if byte == b" " else (1, byte)


def _drop_leading_spaces(has_begun: int, byte: bytes) -> tuple[int, bytes]:
    return (0, b"") if byte == b" " and not has_begun else (1, byte)


def _add_leading_space(has_begun: int, byte: bytes) -> tuple[int, bytes]:
    return 1, byte if has_begun else b" " + byte


def _offset(unit: np.ndarray) -> np.ndarray:
    return unit >> 10 << (unit >> 6 & 8)


def _reverse_texts(data: np.ndarray, bounds: np.ndarray) -> Texts:
    return data[::-1].copy(), len(data) - bounds[::-1]


def _drop_overlapping_matches(matches: np.ndarray) -> np.ndarray:
    """Drop matches that start inside a previously selected match."""
    start, stop, _ = matches
    if (start[1:] >= stop[:-1]).all():
        return matches
    successors = start.searchsorted(stop).tolist()
    selected = []
    idx = 0
    while idx < len(successors):
        selected.append(idx)
        idx = successors[idx]
    return matches[:, selected]
