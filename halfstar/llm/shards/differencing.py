"""The largest differencing method (Karmarkar and Karp, 1982) for any number of shards."""

import heapq
from collections.abc import Sequence

import numpy as np


def difference(sizes: Sequence[int], loads: Sequence[float]) -> np.ndarray:
    """Return a shard for each of the positive `sizes`, so that shards with existing `loads` end up nearly balanced.

    A partial partition is a list of (total, root) subsets, largest first. Each size starts as its own partition, and
    the loads form one more. The two partitions with the largest spread are merged, pairing the largest subset of one
    with the smallest of the other, until only one remains. Union-find roots below the number of shards are shard ids.
    """
    n_shards = len(loads)
    parents = list(range(n_shards + len(sizes)))
    heap = [(-size, root, [(size, root)]) for root, size in enumerate(sizes, n_shards)]
    heap.append(
        (
            min(loads) - max(loads),
            0,
            sorted(zip(loads, parents, strict=False), reverse=True),
        )
    )
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, tiebreaker, left), (_, _, right) = heapq.heappop(heap), heapq.heappop(heap)
        # Empty subsets are omitted, so only the tails (smallest subsets) of the two lists are paired.
        left_only = n_shards - len(right)
        right_only = n_shards - len(left)
        merged = left[:left_only] + right[:right_only]
        for (total, root), (other_total, other_root) in zip(
            left[left_only:], reversed(right[right_only:]), strict=True
        ):
            parents[max(root, other_root)] = min(root, other_root)
            merged.append((total + other_total, min(root, other_root)))
        merged.sort(reverse=True)
        min_total = merged[-1][0] if len(merged) == n_shards else 0
        heapq.heappush(heap, (min_total - merged[0][0], tiebreaker, merged))
    for node, root in enumerate(parents):
        parents[node] = parents[root]
    return np.array(parents[n_shards:], np.int32)
