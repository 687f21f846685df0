from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest

from quoteloom.llm import linking
from quoteloom.llm.embedding_dedup import (
    fit_quantiser,
    learn_rotation,
    near_duplicate_vectors,
)
from quoteloom.llm.queries import embedding_near_duplicates
from quoteloom.llm.vectors import random_rotations, normalise_rows
from tests.builders import INF, NAN, values
from tests.llm.corpus import (
    make_embeddings,
    reference_connected_components,
    read_sample_rows,
    with_conflicting_columns,
)


def reference_dedup(matrix: np.ndarray) -> list[tuple]:
    norms = np.linalg.norm(matrix, axis=1)
    adjacency = matrix @ matrix.T / np.outer(norms, norms) >= 0.95
    roots = reference_connected_components(
        range(len(matrix)), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, adjacency[vec_id].sum() - 1, root, vec_id == root)
        for vec_id, root in roots.items()
    ]


def rotate_vectors(
    unit_vectors: np.ndarray, cosine: float | np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = normalise_rows(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_learned_rotation_reduces_quantisation_loss():
    rng = np.random.default_rng(0)
    points = normalise_rows(rng.normal(size=(500, 16)) * np.linspace(0.2, 2, 16))
    [initial] = random_rotations(16, 16, seed=0)
    learned = learn_rotation(points, initial)

    def loss(rotation: np.ndarray) -> float:
        return np.square(np.sign(points @ rotation) / 4 - points @ rotation).sum()

    assert np.allclose(learned.T @ learned, np.eye(16))
    assert loss(learned) < loss(initial)


def test_bits_are_balanced_for_vectors_with_nonzero_mean():
    points = normalise_rows(np.random.default_rng(0).normal(size=(4000, 32)) + 0.3)
    bit_means = (
        fit_quantiser(points, len(points), 0.95, 1e-3, seed=0).bits(points).mean(axis=0)
    )
    assert np.abs(bit_means - 0.5).max() < 0.05


def test_hash_codes_stay_balanced_and_selective_at_scale_with_large_mean_offset():
    rng = np.random.default_rng(0)
    points = normalise_rows(rng.normal(size=(100_000, 64)) + 1.53)
    assert np.mean(points[:300] @ points[300:600].T) == pytest.approx(0.7, abs=0.01)
    queries = points[-2000:]
    neighbours = rotate_vectors(points[-2000:], 0.95, rng)

    mean_collisions = []
    for row_count in (10_000, 100_000):
        quantiser = fit_quantiser(points[:2000], row_count, 0.95, 1e-3, seed=0)
        bits = quantiser.bits(queries)
        assert np.abs(bits.mean(axis=0) - 0.5).max() < 0.1
        bit_diffs = (bits != quantiser.bits(neighbours)).reshape(
            2000, quantiser.tables, -1
        )
        is_candidate = ~bit_diffs.any(axis=2).all(axis=1) & (
            bit_diffs.sum(axis=(1, 2)) <= quantiser.radius
        )
        assert is_candidate.mean() >= 0.99

        first_table = replace(
            quantiser, directions=quantiser.directions[:, : quantiser.key_bits]
        )
        bucket_keys = first_table.bits(points[:row_count]) @ 2 ** np.arange(
            quantiser.key_bits
        )
        mean_collisions.append(
            np.square(np.unique_counts(bucket_keys).counts).sum() / row_count - 1
        )
    assert max(mean_collisions) < 2 and mean_collisions[1] < 2 * mean_collisions[0]


def test_single_dense_cluster_needs_few_hash_tables():
    rng = np.random.default_rng(0)
    cluster = rotate_vectors(
        np.tile(normalise_rows(rng.normal(size=(1, 32))), (500, 1)), 0.999, rng
    )
    assert fit_quantiser(cluster, 10**6, 0.95, 1e-3, seed=0).tables < 100


def test_clusters_and_duplicates_match_brute_force(monkeypatch):
    monkeypatch.setattr(linking, "BLOCK_ITEMS", 16)
    rng = np.random.default_rng(1)
    base_vectors = normalise_rows(rng.normal(size=(300, 32)))
    tight_cluster = rotate_vectors(np.tile(base_vectors[0], (150, 1)), 0.998, rng)
    loose_cluster = rotate_vectors(
        np.tile(base_vectors[1], (60, 1)), rng.uniform(0.93, 1, (60, 1)), rng
    )
    matrix = rng.permutation(
        np.vstack(
            [
                base_vectors,
                tight_cluster,
                loose_cluster,
                loose_cluster[:9],
                7 * base_vectors[:5],
            ]
        )
    )
    assert sorted(
        values(near_duplicate_vectors(make_embeddings(matrix)))
    ) == reference_dedup(matrix)


def test_finds_pairs_just_above_threshold_and_none_below():
    rng = np.random.default_rng(2)
    originals = normalise_rows(rng.normal(size=(1000, 64)) + 0.5)
    above = rotate_vectors(originals[:500], 0.95001, rng)
    below = rotate_vectors(originals[500:], 0.94999, rng)
    result = near_duplicate_vectors(
        make_embeddings(np.vstack([originals, above, below]))
    )
    dropped = set(
        values(result.filter("NOT kept"), "vec_id", "component_id", "n_links")
    )
    assert dropped <= {(1000 + n, n, 1) for n in range(500)}
    assert len(dropped) >= 0.99 * 500


def test_handles_edge_case_vectors_and_ids():
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, NAN], [1.0, -INF]] * 2
    parallel = [
        [3.0, 4.0],
        [3.0, 4.0],
        [3e300, 4e300],
        [3e-320, 4e-320, 0.0],
        [6.0, 8.1],
    ]
    ids = [*range(12), 20, 20, 21, 22, None, 30]
    df = with_conflicting_columns(
        make_embeddings([*invalid, *parallel, [-3.0, -4.0]], ids), "id", "n_links"
    )
    assert values(near_duplicate_vectors(df).orderBy("vec_id")) == [
        (None, 4, 20, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(12)),
        *[(20, 4, 20, True)] * 2,
        (21, 4, 20, False),
        (22, 4, 20, False),
        (30, 0, 30, True),
    ]


def test_empty_input_returns_no_groups():
    assert near_duplicate_vectors(make_embeddings([])).collect() == []


def test_sample_table_matches_brute_force(spark, small):
    rows = sorted(
        (row["vec_id"], row["embedding"])
        for row in read_sample_rows(small, "embeddings")
    )
    expected = reference_dedup(np.array([vector for _, vector in rows]))
    assert sorted(values(embedding_near_duplicates(spark, small))) == expected
