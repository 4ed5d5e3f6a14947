"""Exact inner product scoring of a block of queries against a block of candidates."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from halfstar.llm.arrays import run_offsets, spread

_MAX_BLOCK_VALUES = 1 << 20
_ROUNDING_TOLERANCE = 1e-12


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert an Arrow list array to a float64 matrix with one row per list, zero-padding shorter lists."""
    lists = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = np.zeros((len(lists), dimension))
    matrix[np.arange(dimension) < lists.value_lengths().to_numpy()[:, None]] = (
        lists.flatten().to_numpy()
    )
    return matrix


def iter_row_blocks(n_rows: int, values_per_row: int) -> Iterator[slice]:
    """Yield row slices that bound the size of temporary matrices."""
    step = max(1, _MAX_BLOCK_VALUES // values_per_row)
    return (slice(start, start + step) for start in range(0, n_rows, step))


def top_k_pairs(
    queries: np.ndarray,
    candidates: np.ndarray,
    ids: np.ndarray,
    k: int,
    thresholds: np.ndarray | float = -np.inf,
) -> tuple[np.ndarray, ...]:
    """Return (query index, row index, score) for each query's top `k` inner products at or above its threshold.

    Ties are broken by the smaller id. Rounding in a matrix product varies by position, so it is used only to shortlist
    candidates. Scores are then summed in a fixed order, so identical vectors get identical scores in every block.
    """
    approx_scores = queries @ candidates.T
    kth = max(len(candidates) - k, 0)
    tolerance = (
        _ROUNDING_TOLERANCE * np.abs(queries).sum(axis=1) * np.abs(candidates).max()
    )
    cutoffs = (
        np.maximum(np.partition(approx_scores, kth, axis=1)[:, kth], thresholds)
        - tolerance
    )
    query_idx, row_idx = np.nonzero(approx_scores >= cutoffs[:, None])
    scores = np.empty(len(row_idx))
    for block in iter_row_blocks(len(row_idx), candidates.shape[1]):
        scores[block] = (queries[query_idx[block]] * candidates[row_idx[block]]).sum(
            axis=1
        )
    order = np.lexsort([ids[row_idx], -scores, query_idx])
    best = order[spread(np.diff(run_offsets(query_idx)))[1] < k]
    return query_idx[best], row_idx[best], scores[best]
