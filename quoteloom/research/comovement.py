"""Return correlations between the currently scored assets.

Each asset's recent daily returns are mean-centred and normalised to a unit vector. The dot product
of two such vectors is the assets' Pearson correlation.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.operators.joins import join_lookup, join_salted
from quoteloom.operators.scoring import IS_SCORED
from quoteloom.operators.sessions import session_calendar
from quoteloom.sources.scratch import materialize

Batches = Iterator[pa.RecordBatch]

# Typical assets have a correlation of about 0.3, so about 60% of their hash bits match.
_BASELINE_BIT_AGREEMENT = 0.6
_TARGET_BUCKET_SIZE = 32
_SIGNATURE_BITS = 512


def build_return_vectors(recent_features: DataFrame) -> DataFrame:
    """Build a unit ``vector`` of returns for each asset scored on the latest input date.

    Missing returns are filled with 0. Constant series cannot be normalised and are excluded.
    """
    returns = materialize(
        recent_features.select(
            "asset", "reference_date", "daily_return", "feature_status"
        )
    )
    entry_expr = "struct(session_no, coalesce(daily_return, 0D) AS value)"
    sparse_vectors = (
        join_lookup(
            returns, session_calendar(returns, "reference_date"), ["reference_date"]
        )
        .groupBy("asset")
        .agg(
            F.expr(f"collect_list({entry_expr}) AS entries"),
            F.expr(
                f"max(session_no) FILTER (WHERE sessions_after = 0 AND {IS_SCORED}) AS length"
            ),
        )
        .dropna(subset="length")
    )

    def normalise_vectors(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            entries = batch["entries"]
            sessions, values = (
                column.to_numpy() for column in entries.flatten().flatten()
            )
            series = np.zeros((len(batch), batch["length"][0].as_py()))
            series[entries.value_parent_indices().to_numpy(), sessions - 1] = values
            has_variance = np.ptp(series, axis=1) > 0
            centred = series[has_variance] - series[has_variance].mean(
                axis=1, keepdims=True
            )
            unit_vectors = centred / np.linalg.norm(centred, axis=1, keepdims=True)
            vectors = pa.array(list(unit_vectors), pa.list_(pa.float64()))
            yield pa.record_batch(
                {"asset": batch["asset"].filter(has_variance), "vector": vectors}
            )

    return materialize(
        sparse_vectors.mapInArrow(
            normalise_vectors, "asset string, vector array<double>"
        )
    )


def find_correlated_pairs(
    vectors: DataFrame,
    min_correlation: float = 0.9,
    miss_rate: float = 0.001,
    tile: int = 512,
) -> DataFrame:
    """Find asset pairs at or above ``min_correlation`` and return their exact correlations.

    Uses locality-sensitive hashing (LSH) with 512-bit random hyperplane signatures (Charikar,
    2002), where each hash samples a subset of the bits. Only signatures are shuffled into buckets;
    vectors are joined back just for pairs with a small Hamming distance. Hash length grows with the
    asset count, and the number of hashes targets a false negative rate of about ``miss_rate`` at
    the threshold. Skewed buckets are split into chunks of about ``tile`` assets across many tasks.
    """
    masks, max_distance = _choose_lsh_params(
        vectors.count(), min_correlation, miss_rate
    )
    members = materialize(_with_lsh_buckets(vectors, masks)).select(
        "asset", "signature", F.posexplode("buckets").alias("hash_no", "bucket")
    )
    bucket_keys = ["hash_no", "bucket"]
    shared_buckets = (
        members.groupBy(bucket_keys)
        .count()
        .filter("count > 1")
        .selectExpr(*bucket_keys, f"ceil(count / {tile}) AS pieces")
    )
    # A tile compares two chunks of a bucket (sides -1 and 1), or one chunk with itself (side 0).
    member_struct = F.expr("struct(int(sign(piece - other)) AS side, asset, signature)")
    tiles = (
        join_lookup(members, shared_buckets, bucket_keys)
        .withColumn("piece", F.pmod(F.xxhash64("asset"), "pieces"))
        .withColumn("other", F.explode(F.expr("sequence(0, pieces - 1)")))
        .groupBy(*bucket_keys, F.least("piece", "other"), F.greatest("piece", "other"))
        .agg(F.collect_list(member_struct).alias("members"))
        .select("hash_no", "members")
    )
    pair_columns = [
        F.least("one", "other").alias("asset_a"),
        F.greatest("one", "other").alias("asset_b"),
    ]
    pairs = materialize(
        _find_candidate_pairs(tiles, masks, max_distance).select(pair_columns)
    )
    for side in "ab":
        pairs = join_salted(
            pairs, vectors.toDF(f"asset_{side}", side), [f"asset_{side}"]
        )
    dot_product = (
        "aggregate(zip_with(a, b, (x, y) -> x * y), 0D, (total, x) -> total + x)"
    )
    correlations = pairs.selectExpr(
        "asset_a", "asset_b", f"least({dot_product}, 1D) AS correlation"
    )
    return correlations.filter(F.col("correlation") >= min_correlation)


def factor_loadings(vectors: DataFrame) -> DataFrame:
    """Compute the first principal component's asset loadings and explained variance ratio.

    Avoids building the asset correlation matrix by using the sessions-by-sessions Gram matrix,
    which has the same non-zero eigenvalues and a size independent of the number of assets.
    """

    def compute_partial_sums(batches: Batches) -> Batches:
        total = None
        for batch in filter(len, batches):
            unit_vectors = batch["vector"].flatten().to_numpy().reshape(len(batch), -1)
            # Append a column of ones so the product's last row holds the vector sum and count.
            augmented = np.column_stack([unit_vectors, np.ones(len(batch))])
            total = augmented.T @ augmented + (0 if total is None else total)
        if total is not None:
            yield pa.record_batch(
                {"cell": np.arange(total.size), "value": total.ravel()}
            )

    gram_values = (
        vectors.mapInArrow(compute_partial_sums, "cell bigint, value double")
        .groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")["value"]
        .to_numpy()
    )
    component, explained_share = np.zeros(0), 0.0
    if gram_values.size:
        gram = gram_values.reshape(math.isqrt(gram_values.size), -1)
        eigenvalues, eigenvectors = np.linalg.eigh(gram[:-1, :-1])
        component = eigenvectors[:, -1] * math.copysign(
            1, gram[-1, :-1] @ eigenvectors[:, -1]
        )
        explained_share = float(eigenvalues[-1] / gram[-1, -1])
    weights = ", ".join(f"{weight!r}D" for weight in component.tolist())
    products = f"zip_with(vector, array({weights}), (x, weight) -> x * weight)"
    return vectors.select(
        "asset",
        F.expr(f"aggregate({products}, 0D, (total, x) -> total + x) AS loading"),
        F.lit(explained_share).alias("explained_share"),
    )


def _choose_lsh_params(
    num_assets: int, min_correlation: float, miss_rate: float
) -> tuple[np.ndarray, int]:
    """Return each hash's signature bitmask and the maximum Hamming distance for a candidate."""
    flip_prob = math.acos(min_correlation) / math.pi
    distances = np.arange(_SIGNATURE_BITS + 1)
    binomial_coeffs = np.array(
        [float(math.comb(_SIGNATURE_BITS, k)) for k in distances]
    )
    distance_probs = (
        binomial_coeffs * flip_prob**distances * (1 - flip_prob) ** distances[::-1]
    )
    max_distance = int(np.searchsorted(distance_probs.cumsum(), 1 - miss_rate / 2))
    bits_per_hash = math.ceil(
        math.log(max(num_assets / _TARGET_BUCKET_SIZE, 4), 1 / _BASELINE_BIT_AGREEMENT)
    )
    miss_probs = 1 - (1 - distances / _SIGNATURE_BITS) ** bits_per_hash
    num_hashes = next(
        n for n in itertools.count(1) if distance_probs @ miss_probs**n <= miss_rate / 2
    )
    sampled_bits = np.tile(np.arange(_SIGNATURE_BITS) < bits_per_hash, (num_hashes, 1))
    masks = np.packbits(np.random.default_rng(0).permuted(sampled_bits, axis=1), axis=1)
    return masks.view(np.uint64), max_distance


def _with_lsh_buckets(vectors: DataFrame, masks: np.ndarray) -> DataFrame:
    def hash_vectors(batches: Batches) -> Batches:
        bit_indices = (
            np.unpackbits(masks.view(np.uint8), axis=1)
            .nonzero()[1]
            .reshape(len(masks), -1)
        )
        for batch in filter(len, batches):
            unit_vectors = batch["vector"].flatten().to_numpy().reshape(len(batch), -1)
            hyperplanes = np.random.default_rng(0).standard_normal(
                (unit_vectors.shape[1], _SIGNATURE_BITS)
            )
            sign_bits = unit_vectors @ hyperplanes > 0
            buckets = np.column_stack(
                [sign_bits[:, idx] @ (1 << np.arange(len(idx))) for idx in bit_indices]
            )
            signatures = list(map(bytes, np.packbits(sign_bits, axis=1)))
            yield pa.record_batch(
                [batch["asset"], signatures, list(buckets)], column_names
            )

    column_names = ["asset", "signature", "buckets"]
    return vectors.mapInArrow(
        hash_vectors, "asset string, signature binary, buckets array<bigint>"
    )


def _find_candidate_pairs(
    tiles: DataFrame, masks: np.ndarray, max_distance: int
) -> DataFrame:
    """Find pairs within the Hamming distance limit, deduplicated to their first shared bucket."""

    def compare_signatures(batches: Batches) -> Batches:
        for batch in batches:
            for hash_no, members in zip(batch["hash_no"].to_pylist(), batch["members"]):
                sides, assets, signatures = members.values.flatten()
                words = np.frombuffer(b"".join(signatures.to_pylist()), np.uint64)
                words = words.reshape(len(assets), -1)
                sides = sides.to_numpy()
                left = np.flatnonzero(sides <= 0)
                right = np.flatnonzero(sides >= 0)
                diff_bits = words[left, None] ^ words[right]
                is_close = np.bitwise_count(diff_bits).sum(axis=2) <= max_distance
                rows, columns = np.nonzero(
                    is_close if sides.any() else np.triu(is_close, 1)
                )
                for mask in masks[:hash_no] if len(rows) else ():
                    is_new = (diff_bits[rows, columns] & mask).any(axis=1)
                    rows, columns = rows[is_new], columns[is_new]
                if len(rows):
                    pairs = {
                        "one": assets.take(left[rows]),
                        "other": assets.take(right[columns]),
                    }
                    yield pa.record_batch(pairs)

    return tiles.mapInArrow(compare_signatures, "one string, other string")
