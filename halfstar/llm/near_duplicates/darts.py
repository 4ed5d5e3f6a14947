"""DartMinHash (Christiani, 2020): signatures whose coordinates match with probability equal to weighted Jaccard.

Each element has a quadrant with weight on one axis and rank on the other, in which hashing places an average of one
point ("dart") per unit area. A dart hits a set if it lies within the weight of its element. Each dart is also assigned
to a coordinate, and the signature stores the lowest-ranked hit per coordinate. This takes about
`total weight + k log k` darts for k coordinates, versus `total weight * k` with one hash function per coordinate.
"""

import math

import numpy as np

from halfstar.llm.arrays import GOLDEN_RATIO_64, mix64, spread

EMPTY = np.iinfo(np.uint64).max
# The Poisson(1) CDF, scaled to the 64-bit hash range.
_POISSON_THRESHOLDS = (
    np.cumsum([math.exp(-1) / math.factorial(n) for n in range(15)]) * 2.0**64
).astype(np.uint64)
# Dart bit layout, from least significant: position on the weight axis, signature coordinate, rank.
_FIELD_BITS = 16
_FIELD_MASK = (1 << _FIELD_BITS) - 1


def dart_signatures(
    set_ids: np.ndarray, elements: np.ndarray, weights: np.ndarray, n_sets: int, k: int
) -> np.ndarray:
    """Compute a signature of `k` darts per set from parallel arrays of set IDs, element hashes and positive weights.

    Ranks are searched in regions of doubling height until all of a set's coordinates are filled. The signature of an
    empty set is all `EMPTY`.
    """
    signatures = np.full(n_sets * k, EMPTY, np.uint64)
    region = 0
    while len(set_ids):
        entry_indices, darts = _generate_darts(elements, weights, region)
        coordinates = ((darts >> _FIELD_BITS & _FIELD_MASK) * k >> _FIELD_BITS).astype(
            np.int64
        )
        min_darts = np.full_like(signatures, EMPTY)
        np.minimum.at(min_darts, set_ids[entry_indices] * k + coordinates, darts)
        signatures = np.where(signatures == EMPTY, min_darts, signatures)
        is_incomplete = (signatures == EMPTY).reshape(n_sets, k).any(axis=1)[set_ids]
        set_ids = set_ids[is_incomplete]
        elements = elements[is_incomplete]
        weights = weights[is_incomplete]
        region += 1
    return signatures.reshape(n_sets, k)


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, region: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (entry index, dart) for the hits in a region of height 2**region, with that many cells per unit weight."""
    scaled_weights = weights * 2.0**region
    entry_indices, columns = spread(np.ceil(scaled_weights).astype(np.int64))
    cell_hashes = mix64(
        mix64(elements + region)[entry_indices]
        + columns.astype(np.uint64) * GOLDEN_RATIO_64
    )
    cell_indices, dart_indices = spread(_POISSON_THRESHOLDS.searchsorted(cell_hashes))
    darts = mix64(
        cell_hashes[cell_indices] + dart_indices.astype(np.uint64) * GOLDEN_RATIO_64
    )
    entry_indices = entry_indices[cell_indices]
    is_hit = (
        columns[cell_indices] + (darts & _FIELD_MASK) / (_FIELD_MASK + 1)
        < scaled_weights[entry_indices]
    )
    return entry_indices[is_hit], darts[is_hit]
