"""Suffix arrays and longest previous factor (LPF) arrays (Crochemore and Ilie, 2008) over one task's text chunks."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


def suffix_array(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of `data` at `starts` by their first `depth` bytes. Each must be at least that long.

    Returns the sort order and the longest common prefix (LCP) length of each sorted suffix with its predecessor.
    """
    windows = sliding_window_view(data, depth)
    order = windows[starts].view(f"S{depth}")[:, 0].argsort()
    prefixes = windows[starts[order]]
    is_mismatch = np.ones((len(order), depth + 1), bool)
    np.not_equal(prefixes[1:], prefixes[:-1], out=is_mismatch[1:, :depth])
    return order, is_mismatch.argmax(axis=1).astype(np.int32)


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, min_length: int = 1
) -> np.ndarray:
    """Return the length of each suffix's longest prefix that also starts earlier, or 0 if below `min_length`.

    `positions` must be distinct, and both it and `lcp` must be in suffix order. The longest earlier match is at the
    previous or next smaller position in that order, because the LCP never increases with distance.
    """
    meets_min_length = lcp >= min_length
    # A suffix whose LCP with both neighbours is below the minimum cannot be part of any match.
    matched = np.flatnonzero(meets_min_length | np.roll(meets_min_length, -1))
    positions = positions[matched]
    prev_lcp = np.where(meets_min_length, lcp, 0)[matched]
    next_lcp = np.roll(prev_lcp, -1)
    factors = np.zeros_like(lcp)
    factors[matched] = np.maximum(
        _lcp_with_previous_smaller(positions, prev_lcp),
        _lcp_with_previous_smaller(positions[::-1], next_lcp[::-1])[::-1],
    )
    return factors


def _lcp_with_previous_smaller(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP with the nearest preceding suffix that has a smaller position, using binary lifting.

    An LCP of 0 ends every match, so the search distance is bounded by the largest gap between zeros.
    """
    max_distance = np.diff(np.flatnonzero(np.append(lcp, 0) == 0)).max(initial=0)
    indices = np.arange(len(positions))
    sparse_table = [(positions, lcp)]
    while 1 << len(sparse_table) <= max_distance:
        prev_indices = np.maximum(indices - (1 << len(sparse_table) - 1), 0)
        sparse_table.append(
            tuple(
                np.minimum(values, values[prev_indices]) for values in sparse_table[-1]
            )
        )
    cursors = np.maximum(indices - 1, 0)
    match_lengths = lcp
    for level, (min_position, min_lcp) in reversed(list(enumerate(sparse_table))):
        should_jump = min_position[cursors] > positions
        match_lengths = np.where(
            should_jump, np.minimum(match_lengths, min_lcp[cursors]), match_lengths
        )
        cursors = np.maximum(cursors - (should_jump << level), 0)
    return match_lengths
