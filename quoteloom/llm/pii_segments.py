"""Tokenisation and feature extraction for all segments up to the maximum entity length.

A token is a run of letters, a run of digits, or any other non-whitespace character. A segment has
features for its first token, each token it contains, its last token, and the segment as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np

from quoteloom.llm.batches import sizes_to_bounds, concat_ranges, mix_hashes
from quoteloom.llm.semi_crf import TEMPLATES, TokenFeatures

MAX_ENTITY_TOKENS = 16
# Segment-level feature template ids: for plain segments, then for those with a digit or an at sign.
WHOLE_TEMPLATES = (range(1, 3), range(3, 12))

_CONTEXT = 2
_STARTS_PER_CHUNK = 1 << 14
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_SPACE, _LETTER, _DIGIT, _MARK = range(4)
_BMP_CHARS = np.arange(1 << 16, dtype=np.uint32).view("U1")
_CHAR_TO_CLASS = np.select(
    [
        np.strings.isspace(_BMP_CHARS),
        np.strings.isalpha(_BMP_CHARS),
        (_BMP_CHARS >= "0") & (_BMP_CHARS <= "9"),
    ],
    [_SPACE, _LETTER, _DIGIT],
    _MARK,
).astype(np.uint8)
_IS_UPPER = np.strings.isupper(_BMP_CHARS)
_IS_LOWER = np.strings.islower(_BMP_CHARS)


def iter_token_chunks(
    texts: list[str], size: int | None = _STARTS_PER_CHUNK
) -> Iterator[Tokens]:
    """Tokenise the texts and yield chunks of ``size`` tokens, plus their surrounding context."""
    # Separate texts with sentinel tokens so that a text's context is independent of its neighbours.
    separator = " \0" * _CONTEXT + "  "
    offsets = sizes_to_bounds(
        np.array([len(text) + len(separator) for text in texts])
    ) + len(separator)
    codepoints = np.frombuffer(
        separator.join(["", *texts, ""]).encode("utf-32-le"), np.uint32
    )
    classes = _CHAR_TO_CLASS.take(codepoints, mode="clip")
    bounds = np.flatnonzero((classes[1:] != classes[:-1]) | (classes[1:] == _MARK)) + 1
    is_token = classes[bounds[:-1]] != _SPACE
    start = bounds[:-1][is_token]
    stop = bounds[1:][is_token]
    size = size or len(start)
    for chunk_start in range(0, len(start) - 2 * _CONTEXT, size):
        window = slice(
            chunk_start, chunk_start + size + MAX_ENTITY_TOKENS + 2 * _CONTEXT
        )
        char_start, char_stop = start[chunk_start], stop[window][-1] + 2
        local_offsets = (
            values - char_start for values in (start[window], stop[window], offsets)
        )
        yield Tokens(codepoints[char_start:char_stop], *local_offsets, size)


class Tokens:
    """A chunk of tokens. Segments begin only at ``starts``; the other tokens provide context."""

    def __init__(
        self,
        codepoints: np.ndarray,
        start: np.ndarray,
        stop: np.ndarray,
        text_offsets: np.ndarray,
        own: int,
    ):
        self.starts = np.arange(_CONTEXT, min(_CONTEXT + own, len(start) - _CONTEXT))
        self._start = start
        self._stop = stop
        self._offsets = text_offsets
        first_char, size = codepoints[start], stop - start
        classes = _CHAR_TO_CLASS.take(first_char, mode="clip")
        is_upper, is_second_upper = (
            _IS_UPPER.take(codepoints[start + n], mode="clip") for n in (0, 1)
        )
        self._outline = np.select(
            [
                classes == _MARK,
                classes == _DIGIT,
                _IS_LOWER.take(first_char, mode="clip"),
                ~is_upper,
            ],
            [first_char + 6, 0, 1, 2],
            np.where(size == 1, 3, 4 + is_second_upper),
        )
        self._shape = self._outline * 32 + (classes == _DIGIT) * size.clip(max=31)
        self._is_glued = np.append(False, start[1:] == stop[:-1])
        hash_starts = np.stack([start, np.maximum(start, stop - 3)])
        self._word, self._ending = _range_hashes(codepoints | 0x20, hash_starts, stop)

        is_number = classes == _DIGIT
        digits = codepoints[concat_ranges(start[is_number], size[is_number])] - ord("0")
        doubled = 2 * digits - 9 * (digits > 4)
        is_odd = np.arange(len(digits)) % 2 == 1
        self._luhn = np.stack(
            [
                _prefix_sums(np.where(mask, doubled, digits))
                for mask in (~is_odd, is_odd)
            ]
        )
        prefix = sum(
            codepoints[start + n].astype(np.int64) << 8 * (2 - n) for n in range(3)
        )
        exceeds_octet = (size > 3) | (
            (size == 3) & (prefix > int.from_bytes(b"255", "big"))
        )
        counts = {
            "breaks": first_char == 0,
            "ats": first_char == ord("@"),
            "words": classes == _LETTER,
            "digits": is_number * size,
            "large": is_number & exceeds_octet,
            "gaps": ~self._is_glued,
        }
        self._tallies = {
            name: sizes_to_bounds(values) for name, values in counts.items()
        }

    def segments(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ranges of segments that begin at ``starts`` and stay within one text."""
        max_lengths = np.minimum(
            MAX_ENTITY_TOKENS, len(self._start) - _CONTEXT - starts
        )
        start = np.repeat(starts, max_lengths)
        stop = concat_ranges(starts + 1, max_lengths)
        [n_breaks] = self._count(start, stop, "breaks")
        return start[n_breaks == 0], stop[n_breaks == 0]

    def places(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Return each segment's text index and its start and end in that text, in code points."""
        text_idx = self._offsets.searchsorted(self._start[start], "right") - 1
        offset = self._offsets[text_idx]
        return np.stack(
            [text_idx, self._start[start] - offset, self._stop[stop - 1] - offset]
        )

    def is_coded(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Return whether each segment has a digit or an at sign. ``stop`` may exceed the chunk."""
        return (
            sum(self._count(start, stop.clip(max=len(self._start)), "digits ats")) > 0
        )

    def token_features(self) -> TokenFeatures:
        """Return each token's features for starting, being inside, and ending a segment."""
        word = self._word
        shape = self._shape
        coarse_shape = self._outline
        is_adjacent = self._is_glued

        def shift(values: np.ndarray, offset: int) -> np.ndarray:
            return np.roll(values, -offset)

        start_templates = [
            (shape,),
            (word, coarse_shape),
            (shift(word, -1),),
            (shift(word, -2), shift(word, -1)),
            (is_adjacent, shift(shape, -1)),
        ]
        inside_templates = [
            (word,),
            (self._ending, coarse_shape),
            (shift(coarse_shape, -1), is_adjacent, shape),
        ]
        end_templates = [
            (shape,),
            (word,),
            (shift(word, 1),),
            (shift(is_adjacent, 1), shift(shape, 1)),
            (
                shift(is_adjacent, 1) & shift(is_adjacent, 2),
                shift(shape, 1),
                shift(coarse_shape, 2),
            ),
        ]
        first_id = WHOLE_TEMPLATES[-1].stop
        groups = enumerate([start_templates, inside_templates, end_templates])
        return TokenFeatures(
            *(_hash_templates(group, first_id + 8 * n) for n, group in groups)
        )

    def whole_features(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Return segment-level features, one row per template and zero where it does not apply."""
        first_shape = self._outline[start]
        is_adjacent = self._is_glued
        coarse_shapes = _hash(
            first_shape,
            _range_hashes(_hash(self._outline, is_adjacent), start + 1, stop),
        )
        (plain_ids, coded_ids), is_coded = WHOLE_TEMPLATES, self.is_coded(start, stop)
        features = np.zeros((len(coded_ids), len(start)), np.uint64)
        features[: len(plain_ids)] = _hash_templates(
            [(stop - start,), (coarse_shapes,)], plain_ids.start
        )
        templates = self._coded_parts(
            start[is_coded], stop[is_coded], coarse_shapes[is_coded]
        )
        features[:, is_coded] = _hash_templates(templates, coded_ids.start)
        return features

    def _coded_parts(
        self, start: np.ndarray, stop: np.ndarray, coarse_shapes: np.ndarray
    ) -> list:
        shape, last = self._shape, stop - 1
        shape_hashes = _range_hashes(_hash(shape, self._is_glued), start + 1, stop)
        n_at_signs, n_words, n_digits, n_large = self._count(
            start, stop, "ats words digits large"
        )
        [n_gaps] = self._count(start + 1, stop, "gaps")
        begin = self._tallies["digits"][start]
        end = self._tallies["digits"][stop]
        passes_luhn = (self._luhn[end % 2, end] - self._luhn[end % 2, begin]) % 10 == 0
        is_card = passes_luhn & (n_digits >= 13) & (n_digits <= 19) & (n_words == 0)
        return [
            (stop - start,),
            (shape[start], shape_hashes),
            (shape[start], shape_hashes, is_card, n_large > 0),
            (coarse_shapes, is_card, n_large > 0),
            (n_digits.clip(max=24), n_words > 0, is_card),
            (is_card,),
            (n_at_signs.clip(max=2), n_gaps.clip(max=5)),
            (shape[start], shape[last], n_at_signs > 0),
            (self._word[last], self._outline[start], n_words.clip(max=5)),
        ]

    def _count(
        self, start: np.ndarray, stop: np.ndarray, names: str
    ) -> list[np.ndarray]:
        return [
            self._tallies[name][stop] - self._tallies[name][start]
            for name in names.split()
        ]


def _hash_templates(templates: list[tuple], first_id: int) -> np.ndarray:
    """Hash the parts of each feature template, storing the template id in the low bits."""
    return np.stack(
        [_hash(*parts) * TEMPLATES + n for n, parts in enumerate(templates, first_id)]
    )


def _hash(*parts: np.ndarray) -> np.ndarray:
    combined = reduce(
        lambda acc, part: (acc ^ part.astype(np.uint64)) * _HASH_MULTIPLIER,
        parts,
        _HASH_MULTIPLIER,
    )
    return mix_hashes(combined)


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    return np.cumsum(np.append(np.uint64(0), values.astype(np.uint64)))


def _range_hashes(
    hashes: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> np.ndarray:
    """Compute a polynomial hash of each ``hashes[start:stop]``, in constant time per range."""
    inverse = np.uint64(pow(int(_HASH_MULTIPLIER), -1, 1 << 64))
    powers, inverses = (
        np.cumprod(np.full(len(hashes) + 1, base))
        for base in (_HASH_MULTIPLIER, inverse)
    )
    sums = _prefix_sums(hashes * powers[:-1])
    return (sums[stop] - sums[start]) * inverses[start]
