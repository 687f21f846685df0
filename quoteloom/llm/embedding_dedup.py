"""Near-duplicate embedding detection using iterative quantisation and multi-index hashing.

Learned rotations turn each vector into a balanced binary code (Gong and Lazebnik, 2011). Each
substring of the code is the key for one hash table (Norouzi et al., 2012). Vectors that collide in
a table, and whose full codes lie within a Hamming radius, are reranked by exact cosine similarity.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from dataclasses import dataclass
from functools import partial
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.llm.batches import batch_udf, pack_rows, unpack_rows
from quoteloom.llm.frames import sample_by_hash
from quoteloom.llm.linking import link_similar
from quoteloom.llm.tiles import Matcher
from quoteloom.llm.vectors import (
    as_matrix,
    nearest_rotation,
    random_rotations,
    count_and_dimension,
    normalise_rows,
    valid_vector_or_null,
)
from quoteloom.sources.scratch import stage

_MIN_CODE_BITS = 256
_ITERATIONS = 12
# Cost of a random hash collision, relative to inserting a vector into a table.
_COLLISION_COST = 0.5
_VALUES_PER_BATCH = 1 << 20


def near_duplicate_vectors(
    vectors: DataFrame,
    *,
    threshold: float = 0.95,
    miss_probability: float = 1e-3,
    sample_rows: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Flag near-duplicates, returning ``vec_id``, ``n_links``, ``component_id``, ``kept`` per row.

    Rows are linked if their double-precision cosine similarity is at least ``threshold``. There are
    no false positives. A pair at the threshold is missed with about ``miss_probability``, and
    closer pairs far less often. ``component_id`` is the minimum id in the connected component, and
    rows with that id are kept. The rotations are fitted on at most ``sample_rows`` vectors, but all
    vectors are indexed.

    A vector that is null, empty or zero, or has a null or non-finite component, is never linked.
    Shorter vectors are zero-padded. Duplicate rows count separately and link to each other. Null
    ids sort last. Other columns are ignored. Empty input gives an empty result.
    """
    if not (0.5 <= threshold < 1 and 0 < miss_probability < 1):
        raise ValueError(
            "need a threshold from 0.5 to below 1, and a probability between 0 and 1"
        )
    rows = vectors.select("vec_id", valid_vector_or_null(F.col("embedding"))).toDF(
        "id", "embedding"
    )
    count, dimension = count_and_dimension(rows)
    keyed = rows.select(F.xxhash64("embedding").alias("key"), "embedding").dropna()
    sampled_embeddings = sample_by_hash(keyed, sample_rows, count).toArrow()[
        "embedding"
    ]
    sample = normalise_rows(as_matrix(sampled_embeddings, dimension))
    quantiser = fit_quantiser(sample, count, threshold, miss_probability, seed)

    encode_udf = batch_udf(quantiser.encode, "payload binary, code binary")
    encoded = rows.withColumn("coded", encode_udf("embedding")).select(
        "id",
        "coded.payload",
        F.when(F.isnotnull("embedding"), F.col("coded.code")).alias("sketch"),
    )
    matcher = Matcher(
        tables=quantiser.tables,
        key_bytes=-(-quantiser.key_bits // 8),
        screen=partial(_within_radius, quantiser.radius),
        similarity=_cosine,
        threshold=threshold,
        # By the triangle inequality, vectors within half the threshold angle of a hub all match.
        hub_threshold=math.cos(math.acos(threshold) / 2) + 1e-12,
    )
    return link_similar(stage(encoded), matcher, count_links=True).select(
        F.col("id").alias("vec_id"),
        "n_links",
        F.col("leader.id").alias("component_id"),
        F.col("id").eqNullSafe(F.col("leader.id")).alias("kept"),
    )


@dataclass(frozen=True)
class Quantiser:
    """Binary encoder: bit ``i`` is the sign of the centred projection onto ``directions[:, i]``."""

    centre: np.ndarray
    directions: np.ndarray
    tables: int
    key_bits: int
    radius: float

    def bits(self, matrix: np.ndarray) -> np.ndarray:
        """Return the binary code of each row."""
        num_batches = 1 + len(matrix) * self.directions.shape[1] // _VALUES_PER_BATCH
        batches = np.array_split(normalise_rows(matrix) - self.centre, num_batches)
        return np.vstack([batch @ self.directions > 0 for batch in batches])

    def encode(self, vectors: pa.Array) -> pa.Array:
        """Return each vector as packed doubles, and its code with keys padded to whole bytes."""
        matrix = as_matrix(vectors, len(self.centre))
        keys = np.packbits(
            self.bits(matrix).reshape(-1, self.tables, self.key_bits), axis=2
        )
        fields = [pack_rows(matrix), pack_rows(keys.reshape(len(matrix), -1))]
        return pa.StructArray.from_arrays(fields, ["payload", "code"])


class TablePlan(NamedTuple):
    """Hash table layout, with expected ``work`` per vector and a link's max bit ``flip`` rate."""

    work: float
    tables: int
    key_bits: int
    flip: float


def fit_quantiser(
    sample: np.ndarray, count: int, threshold: float, miss_probability: float, seed: int
) -> Quantiser:
    """Fit a quantiser on unit vectors, with codes long enough to index ``count`` vectors.

    Vectors are mean-centred, which balances every bit. However, a large, dense cluster can dominate
    the mean, and hyperplanes through it would separate its near-duplicates. Centring is therefore
    skipped if doing so halves the cost. ``miss_probability`` is split evenly between the hash
    tables and the Hamming radius filter.
    """
    mean = sample.sum(axis=0) / max(len(sample), 1)
    centred, uncentred = (
        plan_tables(sample, centre, count, threshold, miss_probability / 2)
        for centre in (mean, 0)
    )
    centre, plan = (
        (mean, centred) if centred.work <= 2 * uncentred.work else (0 * mean, uncentred)
    )
    bits = plan.tables * plan.key_bits
    flip_distribution = NormalDist(
        bits * plan.flip, math.sqrt(bits * plan.flip * (1 - plan.flip))
    )

    rotations = random_rotations(len(centre), bits, seed)
    directions = np.hstack(
        [learn_rotation(sample - centre, initial) for initial in rotations]
    )
    radius = flip_distribution.inv_cdf(1 - miss_probability / 2) + 2
    return Quantiser(centre, directions[:, :bits], plan.tables, plan.key_bits, radius)


def plan_tables(
    sample: np.ndarray,
    centre: np.ndarray | float,
    count: int,
    threshold: float,
    max_miss: float,
) -> TablePlan:
    """Choose the cheapest key length and table count with a miss probability below ``max_miss``.

    The probability that a bit differs between two vectors is their angle about the centre divided
    by pi. Longer keys need more tables, while shorter keys cause more unrelated vectors to collide.
    At the optimal length, a vector's random collisions per table are roughly constant in ``count``.
    """
    radii = np.linalg.norm(sample - centre, axis=1) if len(sample) else np.ones(1)
    half_chord = math.sqrt((1 - threshold) / 2)
    p_flip = 2 * np.arcsin(half_chord / radii.clip(min=half_chord)) / math.pi
    centred = normalise_rows(sample - centre)
    is_unrelated = (sample * np.roll(sample, 1, axis=0)).sum(axis=1) < threshold
    cosines = (centred * np.roll(centred, 1, axis=0)).sum(axis=1)[is_unrelated]
    p_agree = 1 - np.arccos(np.append(cosines, 0).clip(-1, 1)) / math.pi

    def build_plan(key_bits: int) -> TablePlan:
        p_miss = 1 - (1 - p_flip) ** key_bits
        choices = range(math.ceil(_MIN_CODE_BITS / key_bits), 1 << 30)
        tables = choices.start + bisect_left(
            choices, 1, key=lambda n: np.mean(p_miss**n) < max_miss
        )
        collisions = count * np.mean(p_agree**key_bits)
        return TablePlan(
            tables * (1 + _COLLISION_COST * collisions), tables, key_bits, p_flip.max()
        )

    return min(map(build_plan, range(1, 64)))


def learn_rotation(centred: np.ndarray, initial: np.ndarray) -> np.ndarray:
    """Fit a rotation by alternately assigning the nearest binary codes and refitting to them.

    Regularising towards ``initial`` stops separate rotations converging on the same hyperplanes.
    """
    regulariser = initial * max(len(centred), 1) / math.sqrt(len(initial))
    rotation = initial
    for _ in range(_ITERATIONS):
        rotation = nearest_rotation(
            centred.T @ np.sign(centred @ rotation) + regulariser
        )
    return rotation


def _within_radius(
    radius: float, codes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    return np.bitwise_count(codes[left] ^ codes[right]).sum(axis=1) <= radius


def _cosine(payloads: pa.Array, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    normalised = normalise_rows(unpack_rows(payloads, np.float64))
    num_batches = 1 + len(left) * normalised.shape[1] // _VALUES_PER_BATCH
    pairs = zip(np.array_split(left, num_batches), np.array_split(right, num_batches))
    return np.concatenate(
        [np.einsum("ij,ij->i", normalised[i], normalised[j]) for i, j in pairs]
    )
