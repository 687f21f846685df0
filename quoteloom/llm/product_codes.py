"""Compress embeddings to a few bytes each with product quantisation (Jegou et al., 2011).

Each vector is quantised to an integer grid and split into subvectors, and each subvector is
replaced by the index of the nearest centroid in its codebook. All arithmetic is exact, with
distances computed by limb-split matrix products, so codebooks and codes are independent of the
partitioning, the machine and its BLAS implementation.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.llm.batches import batch_udf, list_column, pack_rows, unpack_rows
from quoteloom.llm.exact_products import (
    exact_matmul,
    integer_type,
    max_abs,
    squared_distances,
)
from quoteloom.llm.frames import unwrap_row, wrap_row
from quoteloom.llm.vector_sums import long_column, quantise_to_grid, sum_over_batches
from quoteloom.llm.vectors import as_matrix, count_and_dimension
from quoteloom.operators.joins import join_lookup
from quoteloom.sources.scratch import stage


@dataclass(frozen=True)
class Codebooks:
    """One codebook per subspace.

    ``entries[part, index]`` is a centroid on an integer grid with ``scale`` steps per unit.
    """

    entries: np.ndarray
    scale: float

    @property
    def sha256(self) -> str:
        """SHA-256 of all components as comma-separated decimals. Store it with the codes."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel())).encode()
        ).hexdigest()

    def cut(self, grid_vectors: pa.Array) -> np.ndarray:
        """Split vectors into subvectors, returning an array of shape ``(parts, rows, width)``."""
        parts, _, width = self.entries.shape
        matrix = as_matrix(grid_vectors, parts * width, np.int64)
        return matrix.reshape(-1, parts, width).swapaxes(0, 1)

    def assign(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each subvector's nearest centroid and the squared distance to it.

        Ties go to the lowest index.
        """
        indexes, errors = [], []
        for subvectors, centroids in zip(parts, self.entries):
            distances = squared_distances(subvectors, centroids)
            indexes.append(distances.argmin(axis=1))
            errors.append(distances[np.arange(len(subvectors)), indexes[-1]])
        return np.stack(indexes), np.stack(errors)

    def tally(self, grid_vectors: pa.Array) -> np.ndarray:
        """Return the sum of the subvectors assigned to each centroid, followed by their count."""
        subvectors = self.cut(grid_vectors)
        centroid_ids = np.arange(self.entries.shape[1])[:, None]
        augmented = np.pad(subvectors, [(0, 0), (0, 0), (0, 1)], constant_values=1)
        one_hot = (
            (indexes == centroid_ids).astype(np.int64)
            for indexes in self.assign(subvectors)[0]
        )
        return np.stack(list(map(exact_matmul, one_hot, augmented)))

    def encode(self, grid_vectors: pa.Array) -> pa.Array:
        """Return the ``code`` and quantisation ``error`` of each vector."""
        indexes, errors = self.assign(self.cut(grid_vectors))
        errors = errors.astype(integer_type(len(errors) * max_abs(errors))).sum(axis=0)
        fields = [pack_rows(indexes.T.astype(np.uint8)), long_column(errors)]
        return pa.StructArray.from_arrays(fields, ["code", "error"])

    def decode(self, codes: pa.Array) -> pa.Array:
        """Reconstruct each vector as the centre of the grid cell that its code represents."""
        parts, _, width = self.entries.shape
        centroids = self.entries[
            np.arange(parts), unpack_rows(codes.fill_null(bytes(parts)))
        ]
        offsets = np.arange(len(codes) + 1) * parts * width
        return list_column((centroids.ravel() + 0.5) / self.scale, offsets)


def train_codebooks(
    vectors: DataFrame,
    *,
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    scale: float = 4096,
) -> Codebooks:
    """Run Lloyd's algorithm on all vectors, initialised from those with the lowest ``vec_id``.

    Each round is one scan that assigns every subvector and updates each centroid to the floor of
    its cluster's mean. Empty clusters keep their centroid. Only per-centroid sums are shuffled, so
    duplicates cannot cause skew.

    Invalid rows are dropped as in ``compress``, and rows are not deduplicated. Null ids sort last,
    and ties on id are broken by vector. Vectors are zero-padded to the maximum length, rounded up
    to a multiple of ``parts``. With fewer rows than ``entries``, there is one centroid per row.
    """
    if parts < 1 or not 1 <= entries <= 256:
        raise ValueError("need at least one part, and from 1 to 256 entries")
    quantised = quantise_to_grid(F.col("embedding"), scale).alias("embedding")
    valid_df = stage(vectors.select("vec_id", quantised)).dropna(subset="embedding")
    width = -(-count_and_dimension(valid_df)[1] // parts)
    seeds = (
        valid_df.orderBy(F.asc_nulls_last("vec_id"), "embedding")
        .limit(entries)
        .toArrow()
    )
    empty_codebooks = Codebooks(np.zeros((parts, 0, width), np.int64), scale)
    codebooks = Codebooks(empty_codebooks.cut(seeds["embedding"]), scale)
    for _ in range(rounds if len(seeds) else 0):
        totals = sum_over_batches(
            valid_df, codebooks.tally, (parts, len(seeds), width + 1), exact=True
        )
        sums, counts = np.split(totals, [width], axis=2)
        new_centroids = np.where(
            counts > 0, sums // np.maximum(counts, 1), codebooks.entries
        ).astype(np.int64)
        if np.array_equal(new_centroids, codebooks.entries):
            break
        codebooks = Codebooks(new_centroids, scale)
    return codebooks


def compress(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add ``code`` (one byte per subvector) and ``error`` (the squared distance on the grid).

    Rows are dropped if the vector is null or has a null or non-finite component. Zero, empty and
    short vectors are padded and encoded normally. Ties go to the first centroid, and an error that
    overflows 64 bits is null. Rows are encoded independently, without a shuffle, so duplicates get
    the same code and empty input gives empty output. Existing output columns are overwritten.
    """
    df = wrap_row(
        vectors, grid=quantise_to_grid(F.col("embedding"), codebooks.scale)
    ).dropna(subset="grid")
    df = df.withColumn(
        "coded", batch_udf(codebooks.encode, "code binary, error long")("grid")
    )
    return unwrap_row(df, code=F.col("coded.code"), error=F.col("coded.error"))


def decompress(df: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add or overwrite ``embedding`` by decoding ``code``. A null code gives a null embedding."""
    vector = batch_udf(codebooks.decode, "array<double>")("code")
    return df.withColumn("embedding", F.when(F.isnotnull("code"), vector))


def with_group_error(encoded_df: DataFrame, by: str) -> DataFrame:
    """Add ``<by>_error``, the sum of ``error`` grouped by ``by``. Null keys form one group.

    The sum is null if it overflows 64 bits. ``encoded_df`` is read twice, and a large group is
    never collected into a single task.
    """
    keyed_df = wrap_row(encoded_df, group=F.struct(by))
    total = F.when(F.count("row.error") == F.count("*"), F.try_sum("row.error"))
    totals_df = keyed_df.groupBy("group").agg(total.alias("total"))
    return unwrap_row(
        join_lookup(keyed_df, totals_df, ["group"]), **{f"{by}_error": F.col("total")}
    )
