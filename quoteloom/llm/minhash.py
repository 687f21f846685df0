"""Near-duplicate text detection with MinHash LSH and sequential Bayesian verification.

Texts that share a signature band are candidate pairs. Their signatures are compared in batches, and
a pair is pruned once its posterior probability of reaching the threshold is negligible (Satuluri
and Parthasarathy, 2012). The remaining pairs are verified on their full shingle sets.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.llm.batches import (
    batch_udf,
    sizes_to_bounds,
    parent_indices,
    pack_rows,
    portions,
    concat_ranges,
    mix_hashes,
    word_hashes,
)
from quoteloom.llm.frames import unwrap_row, wrap_row
from quoteloom.llm.linking import link_similar, row_key
from quoteloom.llm.tiles import Matcher

# A signature stores one byte per MinHash value, so different values collide with probability 1/256.
NUM_HASHES = 256
HASHES_PER_BATCH = 32
_RANDOM_MATCH_PROBABILITY = 1 / 256
_MULTIPLIERS = (
    mix_hashes(np.arange(1, NUM_HASHES + 1, dtype=np.uint64)).astype(np.uint32) | 1
)
_SHINGLES_PER_BATCH = 1 << 16


def near_duplicate_groups(
    docs: DataFrame,
    *,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_probability: float = 1e-4,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Texts are linked if the Jaccard similarity of their word shingle sets is at least ``threshold``.
    There are no false positives, and a true link is missed with at most ``miss_probability``.
    ``component_id`` is the minimum id in the connected component, and rows with that id are kept.

    Words are split on ASCII whitespace, ignoring ASCII case. A text with too few words forms one
    shingle; a null or blank text has none and is never linked. Long texts are not truncated. Rows
    with duplicate ids are each matched on their own text, and null ids sort last. Other columns
    are ignored. Empty input gives empty output.
    """
    return _link_near_duplicates(
        docs, threshold, shingle_words, miss_probability
    ).select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        F.col("leader.id").alias("component_id"),
        F.col("id").eqNullSafe(F.col("leader.id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_probability: float = 1e-4,
) -> DataFrame:
    """Keep one full row with the minimum id from each group in ``near_duplicate_groups``."""
    leaders = (
        _link_near_duplicates(docs, threshold, shingle_words, miss_probability)
        .select("leader")
        .distinct()
    )
    rows = wrap_row(
        docs, leader=row_key(F.col("doc_id"), F.coalesce("text", F.lit("")))
    )
    return unwrap_row(
        rows.dropDuplicates(["leader"]).join(leaders.hint("merge"), "leader")
    )


def choose_lsh_bands(threshold: float, miss_probability: float) -> tuple[int, int]:
    """Return the most selective (band count, rows per band) that meets ``miss_probability``."""
    if 0 < threshold <= 1 and 0 < miss_probability < 1:
        for rows_per_band in range(8, 0, -1):
            for num_bands in range(1, NUM_HASHES // rows_per_band + 1):
                if (1 - threshold**rows_per_band) ** num_bands <= miss_probability:
                    return num_bands, rows_per_band
    raise ValueError(
        f"{NUM_HASHES} hashes cannot find similarity {threshold} that surely"
    )


def min_matches_per_batch(threshold: float, miss_probability: float) -> list[int]:
    """Return the cumulative hash matches a pair needs after each batch to avoid being pruned.

    Under a uniform prior, ``m`` matches of ``n`` make the match rate Beta(m + 1, n - m + 1). Its
    mass above the threshold's rate ``p`` is P(Binomial(n + 1, p) <= m). Pruning where that is below
    ``miss_probability * (1 - p)``, split across batches, bounds each true link's miss probability.
    """
    rate = min(threshold + (1 - threshold) * _RANDOM_MATCH_PROBABILITY, 1 - 1e-9)
    posterior_cutoff = miss_probability * (1 - rate) / (NUM_HASHES // HASHES_PER_BATCH)

    def get_min_matches(n: int) -> int:
        pmf = (math.comb(n, m) * rate**m * (1 - rate) ** (n - m) for m in range(n))
        return sum(posterior < posterior_cutoff for posterior in accumulate(pmf))

    return [
        get_min_matches(n + 1)
        for n in range(HASHES_PER_BATCH, NUM_HASHES + 1, HASHES_PER_BATCH)
    ]


def survive_pruning(
    needed: list[int], signatures: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a mask of the signature pairs that have the ``needed`` matches after every batch."""
    active, matches = np.arange(len(left)), 0
    for batch, min_matches in zip(np.split(signatures, len(needed), axis=1), needed):
        is_match = batch[left[active]] == batch[right[active]]
        matches = matches + np.bitwise_count(is_match.view(np.uint64)).sum(axis=1)
        active = active[matches >= min_matches]
        matches = matches[matches >= min_matches]
    return np.bincount(active, minlength=len(left)) > 0


def _link_near_duplicates(
    docs: DataFrame, threshold: float, width: int, miss_probability: float
) -> DataFrame:
    matcher = Matcher(
        *choose_lsh_bands(threshold, miss_probability / 2),
        screen=partial(
            survive_pruning, min_matches_per_batch(threshold, miss_probability / 2)
        ),
        similarity=partial(_jaccard, width),
        threshold=threshold,
        hub_threshold=threshold,
    )
    signature_udf = batch_udf(
        partial(_signatures, width), "n_shingles long, signature binary"
    )
    texts = docs.select(
        F.col("doc_id").alias("id"), F.coalesce("text", F.lit("")).alias("payload")
    )
    hashed = texts.withColumn("signed", signature_udf("payload")).select(
        "id", "payload", "signed.*"
    )
    sketch = F.when(F.col("n_shingles") > 0, F.col("signature"))
    return link_similar(hashed.withColumn("sketch", sketch).drop("signature"), matcher)


def _shingle_sets(width: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct 64-bit shingle hashes of each text, and the bounds between texts."""
    words, bounds = word_hashes(texts)
    # Zero-pad each text so that one with fewer than width words still yields a full shingle.
    padded = np.zeros(len(words) + width * len(texts), np.uint64)
    padded[np.arange(len(words)) + width * parent_indices(bounds)] = words
    rolling_hashes = padded.copy()
    for offset in range(1, width):
        rolling_hashes[:-offset] = (
            rolling_hashes[:-offset] * np.uint64(0x9E3779B97F4A7C15) + padded[offset:]
        )
    counts = np.maximum(np.diff(bounds) - width + 1, np.diff(bounds) > 0)
    shingles = mix_hashes(
        rolling_hashes[
            concat_ranges(bounds[:-1] + width * np.arange(len(texts)), counts)
        ]
    )

    bounds = sizes_to_bounds(counts)
    for start, stop in pairwise(bounds.tolist()):
        shingles[start:stop].sort()
    is_new = np.ones(len(shingles) + 1, bool)
    is_new[1:-1] = shingles[1:] != shingles[:-1]
    is_new[bounds] = True
    return shingles[is_new[:-1]], sizes_to_bounds(is_new)[bounds]


def _signatures(width: int, texts: pa.Array) -> pa.Array:
    shingles, bounds = _shingle_sets(width, texts)
    sizes = np.diff(bounds)
    min_hashes = np.zeros((NUM_HASHES, len(texts)), np.uint32)
    for chunk in portions(sizes, _SHINGLES_PER_BATCH):
        values = shingles[bounds[chunk.start] : bounds[chunk.stop]].astype(np.uint32)
        rows = chunk.start + np.flatnonzero(sizes[chunk])
        starts, permuted = bounds[rows] - bounds[chunk.start], np.empty_like(values)
        min_hashes[:, rows] = [
            np.minimum.reduceat(np.multiply(values, multiplier, out=permuted), starts)
            for multiplier in _MULTIPLIERS
        ]
    signatures = pack_rows(mix_hashes(min_hashes.T.astype(np.uint64)).astype(np.uint8))
    return pa.StructArray.from_arrays(
        [pa.array(sizes), signatures], ["n_shingles", "signature"]
    )


def _jaccard(
    width: int, texts: pa.Array, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute exact Jaccard similarities, using a mask of each left text's shingles to intersect."""
    shingles, bounds = _shingle_sets(width, texts)
    sizes = np.diff(bounds)
    sets = np.split(
        pa.array(shingles).dictionary_encode().indices.to_numpy(), bounds[1:-1]
    )
    in_left = np.zeros(len(shingles), bool)
    intersection = np.zeros(len(left), np.int64)
    for start, stop in pairwise(
        np.flatnonzero(np.diff(left, prepend=-1, append=-1)).tolist()
    ):
        left_set, right_rows = sets[left[start]], right[start:stop]
        in_left[left_set] = True
        matches = in_left.take(
            np.concatenate([sets[row] for row in right_rows.tolist()])
        )
        intersection[start:stop] = np.add.reduceat(
            matches, sizes_to_bounds(sizes[right_rows])[:-1], dtype=np.int32
        )
        in_left[left_set] = False
    return intersection / (sizes[left] + sizes[right] - intersection)
