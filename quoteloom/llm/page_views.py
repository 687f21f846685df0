"""The two feature views of a page used to train the quality classifier.

*Content* features come from the text: words and their stems, repetition statistics, and character
class bigrams. *Metadata* features are those a crawl index has without reading the words: source,
language, declared and compressed size, and layout. Each view has numeric features (``measures``)
and categorical features (``tags``).
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from quoteloom.llm.batches import (
    sizes_to_bounds,
    flat_bytes,
    list_column,
    parent_indices,
    pack_rows,
    mix_hashes,
    row_sizes,
    split_words,
    string_hashes,
    unpack_rows,
)

VIEWS = ("content", "metadata")
_VIEW_FIELD_TYPES = {"measures": "binary", "tags": "array<int>"}
VIEW_COLUMNS = {
    f"{view}_{field}": dtype
    for view in VIEWS
    for field, dtype in _VIEW_FIELD_TYPES.items()
}

# Byte prefixes approximate word stems, so weights learned for one form generalise to the others.
_STEM_BYTES = range(3, 9)
_NO_TAG = -1

# Character classes. Lower-case letters and all non-ASCII bytes fall into an extra default class.
_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n\r\t",
    ".,;:'\"()-?",
    string.punctuation,
)
_BYTE_TO_CLASS = np.array(
    [
        next((n for n, chars in enumerate(_CHAR_CLASSES, 1) if chr(byte) in chars), 0)
        for byte in range(256)
    ],
    np.uint8,
)


@dataclass(frozen=True)
class View:
    """A feature view with one ``measures`` row per page. ``tags[i]`` belongs to ``pages[i]``."""

    measures: np.ndarray
    tags: np.ndarray
    pages: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, name: str) -> View:
        """Read the named view from a batch of ``describe`` output."""
        tags = batch[f"{name}_tags"]
        measures = unpack_rows(batch[f"{name}_measures"], np.float32).astype(np.float64)
        return cls(
            measures,
            tags.flatten().to_numpy(),
            parent_indices(sizes_to_bounds(row_sizes(tags))),
        )


def describe(pages: pa.StructArray, wanted: np.ndarray | None = None) -> pa.StructArray:
    """Extract both feature views from pages with non-null ``text``, ``n_chars`` and ``origin``.

    If ``wanted`` is given, only the content tags it lists are kept.
    """
    texts = pages.field("text")
    vocabulary, word_ids, bounds = split_words(texts)
    repetition, distinct_ids, distinct_bounds = _vocabulary_features(word_ids, bounds)
    content_tags = _word_tags(vocabulary, distinct_ids, distinct_bounds, wanted)
    content = np.column_stack([_char_class_bigrams(texts), *repetition]).astype(
        np.float32
    )
    layout = _layout_features(texts, pages.field("n_chars").to_numpy(), np.diff(bounds))

    # Also bucketise each layout feature into a tag, to capture both high and low outliers.
    buckets = np.round(8 * layout).astype(np.int64) * layout.shape[1] + np.arange(
        layout.shape[1]
    )
    origin_tags = _hash_tags(pages.field("origin").flatten()).reshape(len(texts), -1)
    metadata_tags = pa.array(list(np.hstack([origin_tags, buckets]).astype(np.int32)))
    columns = [pack_rows(content), content_tags, pack_rows(layout), metadata_tags]
    return pa.StructArray.from_arrays(columns, list(VIEW_COLUMNS))


def _char_class_bigrams(texts: pa.Array) -> np.ndarray:
    data, bounds = flat_bytes(texts)
    classes = _BYTE_TO_CLASS.take(data)
    n_classes = len(_CHAR_CLASSES) + 1
    counts = [
        np.bincount(text[:-1] * n_classes + text[1:], minlength=n_classes * n_classes)
        for text in np.split(classes, bounds[1:-1])
    ]
    return np.sqrt(np.array(counts) / (np.diff(bounds)[:, None] + 20))


def _hash_tags(strings: pa.Array) -> np.ndarray:
    return (string_hashes(strings) >> 33).astype(np.int32)


def _vocabulary_features(
    word_ids: np.ndarray, bounds: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Return each text's repetition features, and its distinct word ids as a ragged array."""
    lengths = np.diff(bounds)
    text_keys = parent_indices(bounds) << 32
    key_bounds = np.arange(len(bounds)) << 32
    distinct, counts = np.unique(text_keys | word_ids, return_counts=True)
    max_counts = np.zeros(len(lengths), np.int64)
    np.maximum.at(max_counts, distinct >> 32, counts)
    # Word ids are assigned per batch, so encode bigrams exactly: a hash would vary by batch.
    base = int(word_ids.max(initial=0)) + 1
    bigram_keys = ((text_keys[1:] >> 32) * base + word_ids[:-1]) * base + word_ids[1:]
    bigrams, _ = np.unique(
        bigram_keys[text_keys[1:] == text_keys[:-1]], return_counts=True
    )
    word_bounds = distinct.searchsorted(key_bounds)
    bigram_bounds = bigrams.searchsorted(np.arange(len(bounds)) * base**2)
    diversity = (np.diff([word_bounds, bigram_bounds]) + 5) / (lengths + 5)
    repetition = [
        *diversity,
        *np.log(diversity),
        max_counts / (lengths + 10),
        np.log1p(lengths),
    ]
    return repetition, distinct.astype(np.int32), word_bounds


def _word_tags(
    vocabulary: pa.Array,
    word_ids: np.ndarray,
    bounds: np.ndarray,
    wanted: np.ndarray | None,
) -> pa.Array:
    """Return each text's distinct word and stem tags, ignoring surrounding punctuation."""
    normalised = pc.utf8_lower(pc.ascii_trim(vocabulary, string.punctuation))
    form_tags = np.stack([_hash_tags(normalised), *_stem_tags(normalised)])
    is_wanted = form_tags != _NO_TAG
    if wanted is not None:
        in_allowlist = pc.is_in(
            pa.array(form_tags.ravel()), pa.array(wanted, pa.int32())
        )
        is_wanted &= in_allowlist.to_numpy(zero_copy_only=False).reshape(
            form_tags.shape
        )
    has_tags = is_wanted.any(axis=0)[word_ids]
    text_keys = parent_indices(bounds)[has_tags] << 32
    word_ids = word_ids[has_tags]
    form, idx = np.nonzero(is_wanted[:, word_ids])
    tags, _ = np.unique(
        text_keys[idx] | form_tags[form, word_ids[idx]], return_counts=True
    )
    return list_column(
        tags.astype(np.int32), tags.searchsorted(np.arange(len(bounds)) << 32)
    )


def _stem_tags(words: pa.Array) -> Iterator[np.ndarray]:
    """Yield the words' prefix tags for each stem length, with ``_NO_TAG`` for shorter words."""
    data, bounds = flat_bytes(words)
    windows = sliding_window_view(np.pad(data, (0, 8)), 8)
    prefixes = windows[bounds[:-1]].view("<u8").ravel()
    sizes = np.diff(bounds)
    for length in _STEM_BYTES:
        tags = mix_hashes(prefixes & np.uint64(256**length - 1)) >> 33
        yield np.where(sizes >= length, tags.astype(np.int32), _NO_TAG)


def _layout_features(
    texts: pa.Array, n_chars: np.ndarray, n_words: np.ndarray
) -> np.ndarray:
    size = row_sizes(texts) + 1
    n_lines = pc.count_substring(texts, "\n").to_numpy() + 1
    compressed_size = np.array(
        [pa.compress(text.as_buffer(), "snappy").size for text in texts]
    )
    measures = [
        n_chars + 1,
        size,
        n_lines,
        size / n_lines,
        size / (n_words + 1),
        size / compressed_size,
    ]
    return np.log(np.column_stack(measures)).astype(np.float32)
