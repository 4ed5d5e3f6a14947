"""Block-max WAND (Ding and Suel, 2011), vectorized across queries, to retrieve all items that meet a score threshold.

Blocks are fixed ranges of item IDs, so they are aligned across posting lists. A query skips any block in which the sum
of its terms' maximum weights is below the threshold. In the remaining blocks it advances its cursors from pivot to
pivot and scores only the pivot items.

Frequent terms occur in nearly every block but have low weights, so each block defers its most frequent terms as long as
their maximum weights sum to less than the threshold. A query's initial upper bound assumes it matches all deferred
terms, which are then looked up only in unpruned blocks. This avoids scanning long posting lists without losing recall.
"""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from halfstar.llm.arrays import bounded_slices, sizes_to_offsets, run_offsets, spread

ITEMS_PER_BLOCK = 4
_CURSOR_BATCH_SIZE = 1 << 17


class Hits(NamedTuple):
    """Matching (query, item) pairs and their scores."""

    queries: np.ndarray
    items: np.ndarray
    scores: np.ndarray


_NO_HITS = Hits(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))


class _SegmentIndex(NamedTuple):
    """CSR-style index over a subset of segments. Key i maps to `segments[bounds[i]:bounds[i + 1]]`."""

    segments: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, mask: np.ndarray) -> Self:
        selected = np.flatnonzero(mask)
        sizes = np.bincount(keys[selected], minlength=keys.max() + 1)
        return cls(
            selected[keys[selected].argsort(kind="stable")], sizes_to_offsets(sizes)
        )

    def sizes(self, keys: np.ndarray) -> np.ndarray:
        return self.bounds[keys + 1] - self.bounds[keys]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (index into `keys`, segment) arrays for all segments of the given keys."""
        key_indices, positions = spread(self.sizes(keys))
        return key_indices, self.segments[self.bounds[keys][key_indices] + positions]


@dataclass(frozen=True)
class InvertedIndex:
    """Postings sorted by term and item. A segment is the part of a term's posting list that falls in one block."""

    terms: np.ndarray
    items: np.ndarray
    weights: np.ndarray
    postings_of_segment: np.ndarray
    segment_terms: np.ndarray
    segment_blocks: np.ndarray
    segment_maxima: np.ndarray
    leading_by_term: _SegmentIndex
    deferred_by_block: _SegmentIndex
    deferred_weights: np.ndarray

    @classmethod
    def of(
        cls,
        terms: np.ndarray,
        items: np.ndarray,
        weights: np.ndarray,
        deferred_weight: float = 0.0,
    ) -> Self:
        """Index one or more postings (term hash, item, positive weight) for thresholds above `deferred_weight`."""
        order = np.lexsort([items, terms])
        items, weights = items[order], weights[order]
        unique_terms, term_ids, doc_freqs = np.unique(
            terms[order], return_inverse=True, return_counts=True
        )
        offsets = run_offsets(term_ids << 32 | items // ITEMS_PER_BLOCK)
        starts = offsets[:-1]
        term_ids = term_ids[starts]
        blocks = items[starts] // ITEMS_PER_BLOCK
        maxima = np.maximum.reduceat(weights, starts)
        is_deferred = _non_essential_segment_mask(
            deferred_weight, blocks, doc_freqs[term_ids], maxima
        )
        indexes = _SegmentIndex.of(term_ids, ~is_deferred), _SegmentIndex.of(
            blocks, is_deferred
        )
        deferred_weights = np.bincount(blocks, maxima * is_deferred)
        return cls(
            unique_terms,
            items,
            weights,
            offsets,
            term_ids,
            blocks,
            maxima,
            *indexes,
            deferred_weights,
        )

    @property
    def n_blocks(self) -> int:
        """Number of blocks in the index."""
        return len(self.deferred_weights)

    def term_numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Return the term ID for each hash, or -1 if the term is not indexed."""
        term_ids = self.terms[:-1].searchsorted(hashes)
        return np.where(self.terms[term_ids] == hashes, term_ids, -1)

    def retrieve(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> Hits:
        """Return all (query, item) pairs whose weights over the query's distinct terms sum to at least `threshold`.

        The inputs are parallel arrays of IDs: query `queries[i]` contains term `terms[i]`.
        """
        if threshold <= self.deferred_weights.max():
            raise ValueError(
                f"The threshold must lie above the weight that the index defers, not at {threshold}"
            )
        entries = np.sort((queries << 32 | terms)[terms >= 0])
        entries = entries[run_offsets(entries)[:-1]]
        queries = entries >> 32
        terms = entries & 0xFFFFFFFF
        query_offsets = run_offsets(queries)
        query_costs = (
            np.add.reduceat(self.leading_by_term.sizes(terms), query_offsets[:-1])
            + self.n_blocks
        )
        results = [_NO_HITS]
        for batch in bounded_slices(query_costs, _CURSOR_BATCH_SIZE):
            offsets = query_offsets[batch.start : batch.stop + 1]
            candidates = self._open_blocks(
                spread(np.diff(offsets))[0], terms[offsets[0] : offsets[-1]], threshold
            )
            for hits in self._search_blocks(*candidates, threshold):
                results.append(hits._replace(queries=queries[offsets[hits.queries]]))
        return Hits(*map(np.concatenate, zip(*results, strict=True)))

    def _open_blocks(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (search ID, segment) arrays for sorted (query, term) entries, pruning blocks by non-deferred terms."""
        entry_indices, essential = self.leading_by_term.find(terms)
        search_ids = (
            queries[entry_indices] * self.n_blocks + self.segment_blocks[essential]
        )
        upper_bounds = np.bincount(
            search_ids,
            self.segment_maxima[essential],
            (queries[-1] + 1) * self.n_blocks,
        )
        is_candidate = (
            upper_bounds.reshape(-1, self.n_blocks) + self.deferred_weights >= threshold
        ).ravel()
        candidates = np.flatnonzero(is_candidate)
        mask = is_candidate[search_ids]

        search_indices, deferred = self.deferred_by_block.find(
            candidates % self.n_blocks
        )
        query_keys = queries << 32 | terms
        lookup_keys = (candidates // self.n_blocks << 32)[
            search_indices
        ] | self.segment_terms[deferred]
        in_query = query_keys[query_keys[:-1].searchsorted(lookup_keys)] == lookup_keys
        return np.append(
            search_ids[mask], candidates[search_indices[in_query]]
        ), np.append(essential[mask], deferred[in_query])

    def _search_blocks(
        self, search_ids: np.ndarray, segments: np.ndarray, threshold: float
    ) -> list[Hits]:
        """Run WAND for each search, a (query, block) pair, using one cursor per segment."""
        maxima = self.segment_maxima[segments]
        is_candidate = np.bincount(search_ids, maxima) >= threshold
        candidates = np.flatnonzero(is_candidate)
        mask = is_candidate[search_ids]
        search_indices = (np.cumsum(is_candidate) - 1)[search_ids[mask]]
        segments = segments[mask]
        maxima = maxima[mask]
        cursors = self.postings_of_segment[segments]
        ends = self.postings_of_segment[segments + 1]
        first_items = candidates % self.n_blocks * ITEMS_PER_BLOCK
        results = []
        while len(cursors):
            # The pivot is the first item where the summed maxima of the cursors at or before it reach the threshold.
            slots = (
                search_indices * ITEMS_PER_BLOCK
                + self.items[cursors]
                - first_items[search_indices]
            )
            upper_bounds = (
                np.bincount(slots, maxima, len(candidates) * ITEMS_PER_BLOCK)
                .reshape(len(candidates), -1)
                .cumsum(axis=1)
            )
            pivots = first_items + (upper_bounds < threshold).sum(axis=1)
            targets = pivots[search_indices]
            self._advance(cursors, ends, targets)
            on_pivot = (cursors < ends) & (
                self.items.take(cursors, mode="clip") == targets
            )
            scores = np.bincount(
                search_indices[on_pivot],
                self.weights[cursors[on_pivot]],
                len(candidates),
            )
            is_hit = scores >= threshold
            results.append(
                Hits(
                    candidates[is_hit] // self.n_blocks, pivots[is_hit], scores[is_hit]
                )
            )
            cursors += on_pivot
            mask = cursors < ends
            search_indices = search_indices[mask]
            cursors = cursors[mask]
            ends = ends[mask]
            maxima = maxima[mask]
        return results

    def _advance(
        self, cursors: np.ndarray, ends: np.ndarray, targets: np.ndarray
    ) -> None:
        """Advance each cursor in place to its first posting at or after the target item, or to its segment's end."""
        pending = np.flatnonzero(self.items[cursors] < targets)
        while len(pending):
            cursors[pending] += 1
            pending = pending[cursors[pending] < ends[pending]]
            pending = pending[self.items[cursors[pending]] < targets[pending]]


def _non_essential_segment_mask(
    budget: float, blocks: np.ndarray, doc_freqs: np.ndarray, maxima: np.ndarray
) -> np.ndarray:
    """Flag the segments of each block's most frequent terms while their cumulative maxima stay below `budget`."""
    order = np.lexsort([-doc_freqs, blocks])
    prefix_sums = np.append(0, maxima[order].cumsum())
    block_offsets = run_offsets(blocks[order])
    mask = np.empty(len(order), bool)
    mask[order] = (
        prefix_sums[1:]
        - np.repeat(prefix_sums[block_offsets[:-1]], np.diff(block_offsets))
        < budget
    )
    return mask
