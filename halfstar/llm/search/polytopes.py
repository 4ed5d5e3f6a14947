"""Multiprobe cross-polytope LSH (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015).

A unit vector is pseudo-randomly rotated and assigned to the nearest signed axis. Queries also probe the next-nearest
axes. For inner product search, corpus vectors are scaled into the unit ball and lifted onto the sphere with one extra
coordinate, which is zero for queries (Neyshabur and Srebro, 2015).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_ROTATION_ROUNDS = 3


@dataclass(frozen=True)
class PolytopeHasher:
    """Hasher with `n_tables` tables of 2**`bits` buckets, for vectors bounded by `dimension` and `largest_norm`."""

    dimension: int
    largest_norm: float
    bits: int
    n_tables: int
    seed: int = 0

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket id in each table. Bucket ids are unique across tables."""
        scaled = vectors / self.largest_norm
        extra_coord = np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))
        return self._best_buckets(np.column_stack([scaled, extra_coord]), 1)

    def probes(self, queries: np.ndarray, n_probes: int) -> np.ndarray:
        """Return the `n_probes` highest-scoring buckets per table for each query."""
        return self._best_buckets(
            queries / np.abs(queries).max(axis=1, keepdims=True), n_probes
        )

    def _best_buckets(self, vectors: np.ndarray, k: int) -> np.ndarray:
        """Return the top `k` buckets per table. A bucket is one vertex per polytope, scored by summed projections."""
        tables = []
        for table in range(self.n_tables):
            bucket_ids = np.full((len(vectors), 1), table)
            scores = np.zeros((len(vectors), 1), np.float32)
            for vertices in self._vertices(vectors, table):
                nearest = _top_k_indices(vertices, k)
                bucket_ids = (
                    bucket_ids[:, :, None] * vertices.shape[1] + nearest[:, None]
                ).reshape(len(vectors), -1)
                projections = np.take_along_axis(vertices, nearest, 1)
                scores = (scores[:, :, None] + projections[:, None]).reshape(
                    bucket_ids.shape
                )
                best = _top_k_indices(scores, k)
                bucket_ids = np.take_along_axis(bucket_ids, best, 1)
                scores = np.take_along_axis(scores, best, 1)
            tables.append(bucket_ids)
        return np.hstack(tables)

    def _vertices(self, vectors: np.ndarray, table: int) -> Iterator[np.ndarray]:
        """Yield the projections onto each polytope's signed axes. The last polytope uses only the remaining bits."""
        bits_per_polytope = self.dimension.bit_length() + 1
        rng = np.random.default_rng([self.seed, table])
        for used_bits in range(0, self.bits, bits_per_polytope):
            signs = rng.choice(
                np.float32([-1, 1]), (_ROTATION_ROUNDS, 1 << bits_per_polytope - 1)
            )
            axes = rotate(vectors, signs)[
                :, : 1 << min(bits_per_polytope, self.bits - used_bits) - 1
            ]
            yield np.hstack([axes, -axes])


def rotate(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Pad vectors to the width of `signs`, then apply a sign flip and fast Hadamard transform per row of `signs`."""
    width = signs.shape[1]
    columns = np.zeros((width, len(vectors)), np.float32)
    columns[: vectors.shape[1]] = vectors.T
    for flips in signs:
        columns *= flips[:, None] * width**-0.5
        for level in range(width.bit_length() - 1):
            halves = columns.reshape(-1, 2, len(vectors) << level)
            halves[:, 0], halves[:, 1] = (
                halves[:, 0] + halves[:, 1],
                halves[:, 0] - halves[:, 1],
            )
    return columns.T


def _top_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the `k` largest values in each row, in no particular order."""
    if k == 1:
        return values.argmax(axis=1)[:, None]
    return np.argpartition(-values, min(k, values.shape[1]) - 1, axis=1)[:, :k]
