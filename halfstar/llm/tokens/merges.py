"""Vectorized byte-pair merges over a batch of words, using an index of pair positions."""

import heapq
from dataclasses import dataclass
from typing import Self

import numpy as np

from halfstar.llm.arrays import sizes_to_offsets, run_offsets

_NO_SYMBOL = -1


@dataclass(frozen=True)
class MergeTable:
    """Merge rules `left + right -> merged` as rows in rank order, with their pairs sorted for binary search."""

    rules: np.ndarray
    sorted_pairs: np.ndarray
    sorted_ranks: np.ndarray

    @classmethod
    def of(cls, rules: list[tuple[int, int, int]]) -> Self:
        """Build a merge table from rules in rank order.

        Raises ValueError if a token is used before the last rule that produces it, which no trained vocabulary does.
        """
        rank_by_token = {merged: rank for rank, (_, _, merged) in enumerate(rules)}
        if any(
            rank_by_token.get(token_id, -1) >= rank
            for rank, rule in enumerate(rules)
            for token_id in rule[:2]
        ):
            raise ValueError(
                "Each merge must come after the merges that make its two parts."
            )
        table = np.array(rules, np.int64).reshape(-1, 3)
        pairs = table[:, 0] << 32 | table[:, 1]
        ranks = np.argsort(pairs)
        return cls(
            table,
            np.append(pairs[ranks], np.iinfo(np.int64).max),
            np.append(ranks, _NO_SYMBOL).astype(np.int32),
        )

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or -1 if it has no merge rule."""
        pairs = left.astype(np.int64) << 32 | right
        indices = self.sorted_pairs.searchsorted(pairs)
        return np.where(
            self.sorted_pairs[indices] == pairs, self.sorted_ranks[indices], _NO_SYMBOL
        )

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges to each non-empty word `symbols[offsets[i]:offsets[i + 1]]` and return (token ids, offsets)."""
        index = _PairIndex(self, symbols, offsets)
        while index.active_ranks:
            index.merge_lowest_rank()
        has_symbol = index.symbols[:-1] != _NO_SYMBOL
        return index.symbols[:-1][has_symbol], sizes_to_offsets(has_symbol)[offsets]


class _PairIndex:
    """Words stored as linked lists of symbols, with the start positions of each mergeable pair.

    An extra, empty sentinel position marks the boundaries of every word. Entries are deleted lazily: a stale position
    stays in its former pair's occurrence list and is skipped when that list is processed.
    """

    _FIRST_PASS_STEP = 1 << 20

    def __init__(
        self, table: MergeTable, symbols: np.ndarray, offsets: np.ndarray
    ) -> None:
        sentinel = len(symbols)
        positions = np.arange(sentinel + 1, dtype=np.int32)
        self.table = table
        self.symbols = np.append(symbols, np.int32(_NO_SYMBOL))
        self.following = positions + 1
        self.preceding = positions - 1
        self.following[offsets - 1] = self.preceding[offsets] = sentinel
        self.rank_at = np.full(sentinel + 1, _NO_SYMBOL, np.int32)
        self.occurrences: dict[int, list[np.ndarray]] = {}
        self.active_ranks: list[int] = []
        for start in range(0, sentinel, self._FIRST_PASS_STEP):
            self._enter(positions[start : start + self._FIRST_PASS_STEP])

    def merge_lowest_rank(self) -> None:
        rank = heapq.heappop(self.active_ranks)
        starts = np.concatenate(self.occurrences.pop(rank))
        starts = starts[self.rank_at[starts] == rank]
        if not len(starts):
            return
        left, right, merged = self.table.rules[rank].tolist()
        if left == right:
            starts = self._without_overlaps(starts)
        right_positions = self.following[starts]
        self.symbols[starts] = merged
        self.symbols[right_positions] = self.rank_at[right_positions] = _NO_SYMBOL
        self.following[starts] = next_positions = self.following[right_positions]
        self.preceding[next_positions] = starts
        self._enter(np.concatenate([self.preceding[starts], starts]))

    def _without_overlaps(self, starts: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs in runs of a repeated symbol, keeping every other pair starting from the left."""
        starts = np.unique(starts)
        indices = np.arange(len(starts))
        overlaps_previous = np.append(False, self.following[starts[:-1]] == starts[1:])
        return starts[
            (indices - np.maximum.accumulate(np.where(overlaps_previous, 0, indices)))
            % 2
            == 0
        ]

    def _enter(self, starts: np.ndarray) -> None:
        """Add the pairs that now start at these positions to their occurrence lists."""
        self.rank_at[starts] = ranks = self.table.ranks(
            self.symbols[starts], self.symbols[self.following[starts]]
        )
        entries = np.sort((ranks.astype(np.int64) << 32 | starts)[ranks != _NO_SYMBOL])
        ranks = entries >> 32
        starts = entries.astype(np.int32)
        offsets = run_offsets(ranks)
        for rank, begin, end in zip(
            ranks[offsets[:-1]].tolist(),
            offsets.tolist(),
            offsets[1:].tolist(),
            strict=False,
        ):
            if rank not in self.occurrences:
                self.occurrences[rank] = []
                heapq.heappush(self.active_ranks, rank)
            self.occurrences[rank].append(starts[begin:end])
