from __future__ import annotations

import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from quoteloom.llm.exact_products import exact_matmul, limb_bits, split_limbs
from quoteloom.llm.product_codes import (
    compress,
    decompress,
    train_codebooks,
    with_group_error,
)
from quoteloom.llm.queries import compressed_vectors
from tests.builders import INF, NAN, make_df, values
from tests.llm.corpus import make_embeddings, read_sample_rows, with_conflicting_columns


def reference_product_quantization(
    vectors: list, parts: int, entries: int, rounds: int, scale: int = 4096
) -> tuple:
    """Compute codebooks, codes and errors for vectors sorted by ID, using arbitrary-precision integers."""
    subvector_dim = len(vectors[0]) // parts
    quantized = [[math.floor(scale * x) for x in vector] for vector in vectors]

    def find_nearest_centroid(
        point: list[int], codebook: list[list[int]]
    ) -> tuple[int, int]:
        squared_distances = (
            sum((a - b) ** 2 for a, b in zip(point, centroid)) for centroid in codebook
        )
        return min(
            (distance, index) for index, distance in enumerate(squared_distances)
        )

    codebooks, subspace_matches = [], []
    for offset in range(0, parts * subvector_dim, subvector_dim):
        points = [vector[offset : offset + subvector_dim] for vector in quantized]
        codebook = points[:entries]
        for _ in range(rounds):
            assignments = [
                find_nearest_centroid(point, codebook)[1] for point in points
            ]
            for index in set(assignments):
                cluster = [
                    point
                    for point, assignment in zip(points, assignments)
                    if assignment == index
                ]
                codebook[index] = [
                    sum(column) // len(cluster) for column in zip(*cluster)
                ]
        codebooks.append(codebook)
        subspace_matches.append(
            [find_nearest_centroid(point, codebook) for point in points]
        )
    vector_matches = (zip(*matches) for matches in zip(*subspace_matches))
    return codebooks, [
        (bytes(indexes), sum(squared_distances))
        for squared_distances, indexes in vector_matches
    ]


def train_and_encode(rows, **settings) -> tuple:
    codebooks = train_codebooks(rows, **settings)
    return codebooks.entries.tolist(), values(
        compress(rows, codebooks).orderBy("vec_id"), "code", "error"
    )


@pytest.mark.parametrize("terms", [1, 8, 5000])
@pytest.mark.parametrize(
    "left_bits, right_bits", [(10, 10), (25, 25), (29, 30), (3, 46), (63, 63)]
)
def test_exact_matmul_matches_arbitrary_precision_integers(
    terms, left_bits, right_bits
):
    rng = np.random.default_rng(terms)
    left, right = (
        rng.integers(-(2**n), 2**n, (6, terms)) for n in (left_bits, right_bits)
    )
    left[:2], right[:2] = ([[-(2**n)], [2**n - 1]] for n in (left_bits, right_bits))
    actual = exact_matmul(left, right.T)

    assert actual.tolist() == (left.astype(object) @ right.T.astype(object)).tolist()
    assert (actual.dtype == np.int64) == (terms << left_bits + right_bits < 2**63)
    max_abs_limb = max(
        np.abs(limb).max() for limb in split_limbs(right, limb_bits(terms))
    )
    assert terms * int(max_abs_limb) ** 2 < 2**53


@pytest.mark.parametrize("offset", [0, 2**28, -(2**50)])
def test_codes_are_exact_beyond_double_precision(offset):
    matrix = (np.random.default_rng(0).integers(-3, 4, (90, 8)) + offset) / 4096
    settings = {"parts": 2, "entries": 5, "rounds": 3}
    actual = train_and_encode(make_embeddings(matrix).repartition(5), **settings)
    assert actual == reference_product_quantization(matrix.tolist(), **settings)


def test_ties_resolve_to_first_centroid_and_unused_centroid_is_unchanged():
    embeddings_df = make_embeddings([[-1.0], [-1.0], [3.0], [1.0], [-1.5]])
    assert train_and_encode(embeddings_df, parts=1, entries=3, rounds=1, scale=1) == (
        [[[-1], [-1], [3]]],
        [(b"\0", 0), (b"\0", 0), (b"\2", 0), (b"\0", 4), (b"\0", 1)],
    )


def test_handles_edge_case_rows():
    invalid_vectors = [None, [1.0, None], [1.0, NAN], [-INF, 1.0], [1e30, 1.0]]
    valid_rows = [
        (None, [9.0, 9.0, 9.0]),
        (7, [2.0]),
        (7, []),
        (7, [2.0]),
        (8, [0.0, 0.0, -0.5]),
    ]
    ids, vectors = zip(*enumerate(invalid_vectors), *valid_rows)
    embeddings_df = with_conflicting_columns(
        make_embeddings(vectors, ids), "code", "error", "grid", "coded"
    )
    codebooks = train_codebooks(embeddings_df, parts=2, scale=1)
    compressed_df = compress(embeddings_df, codebooks)

    assert codebooks.entries.tolist() == [
        [[0, 0], [2, 0], [2, 0], [0, 0], [9, 9]],
        [[0, 0], [0, 0], [0, 0], [-1, 0], [9, 0]],
    ]
    assert Counter(values(compressed_df, "vec_id", "code", "error", "grid")) == {
        (None, b"\4\4", 0, "mine"): 1,
        (7, b"\0\0", 0, "mine"): 1,
        (7, b"\1\0", 0, "mine"): 2,
        (8, b"\0\3", 0, "mine"): 1,
    }


def test_error_is_null_on_int64_overflow():
    embeddings_df = make_embeddings([[0.0], [2.0**40], [-(2.0**40)]])
    assert train_and_encode(embeddings_df, parts=1, entries=1, scale=1)[1] == [
        (b"\0", 0),
        *[(b"\0", None)] * 2,
    ]


def test_sums_errors_per_group_with_null_keys_in_one_group(either_size):
    errors = [(None, 1), (None, 2), *[(1, 5)] * 9, (2, None), (2, 1), *[(3, 2**62)] * 2]
    errors_df = with_conflicting_columns(
        make_df("label int, error long", errors), "group", "total"
    )
    actual = values(with_group_error(errors_df, "label"), "label", "label_error")
    assert Counter(actual) == {(None, 3): 2, (1, 45): 9, (2, None): 2, (3, None): 2}


def test_no_valid_vectors_returns_empty_codebooks_and_codes():
    assert train_and_encode(make_embeddings([None]), parts=2) == ([[], []], [])


def test_reconstruction_error_matches_reported_error():
    matrix = np.random.default_rng(1).normal(size=(200, 16))
    codebooks = train_codebooks(make_embeddings(matrix), rounds=2)
    df = compress(make_embeddings(matrix), codebooks).select("vec_id", "code", "error")
    df = decompress(
        df.union(make_df(df.schema.toDDL(), [(999, None, None)])), codebooks
    )
    *reconstructed, (null_embedding, _) = values(
        df.orderBy("vec_id"), "embedding", "error"
    )

    vectors, errors = map(np.array, zip(*reconstructed))
    distances = np.linalg.norm(vectors - matrix, axis=1)
    assert distances == pytest.approx(np.sqrt(errors) / 4096, abs=2 / 4096)
    assert np.square(distances).mean() < 0.25 * 16 and null_embedding is None


def test_sample_embeddings_match_brute_force(spark, small):
    rows = sorted(read_sample_rows(small, "embeddings"), key=lambda row: row["vec_id"])
    codebooks, codes = reference_product_quantization(
        [row["embedding"] for row in rows], parts=8, entries=16, rounds=6
    )
    digest = hashlib.sha256(
        ",".join(str(x) for x in sum(sum(codebooks, []), [])).encode()
    ).hexdigest()
    error_by_label = Counter()
    for row, (_, error) in zip(rows, codes):
        error_by_label[row["label"]] += error
    assert sorted(values(compressed_vectors(spark, small))) == [
        (row["vec_id"], code.hex(), error, error_by_label[row["label"]], digest)
        for row, (code, error) in zip(rows, codes)
    ]
