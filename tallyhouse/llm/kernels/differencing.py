"""Multiway number partitioning by the largest differencing method of Karmarkar and Karp (1982)."""

import heapq
from collections.abc import Sequence

import numpy as np

_EMPTY = (0, -1)


def largest_differencing(weights: Sequence[int], loads: Sequence[int]) -> np.ndarray:
    """Assign each weight to a bin so that the bin totals, including the existing ``loads``, are nearly equal.

    Bins that reach the average through their existing load or one added weight are excluded first. Their spread
    would otherwise always be the largest, reducing the method to greedy assignment for the other bins.
    """
    bin_ids = np.empty(len(weights), np.int32)
    pending = sorted(range(len(weights)), key=weights.__getitem__)
    open_bins = sorted(range(len(loads)), key=loads.__getitem__)
    total = sum(weights) + sum(loads)
    while pending and len(open_bins) > 1:
        if loads[open_bins[-1]] * len(open_bins) >= total:
            total -= loads[open_bins.pop()]
        elif (new_load := loads[open_bins[0]] + weights[pending[-1]]) * len(
            open_bins
        ) >= total:
            bin_ids[pending.pop()] = open_bins.pop(0)
            total -= new_load
        else:
            break
    bin_ids[pending] = np.take(
        open_bins,
        _merge_partitions([weights[i] for i in pending], [loads[i] for i in open_bins]),
    )
    return bin_ids


def _merge_partitions(weights: Sequence[int], loads: Sequence[int]) -> np.ndarray:
    """Merge partial partitions by differencing and return each weight's bin index.

    The loads form one partial partition, and each weight starts in its own. The two with the largest spread are
    merged, pairing the heaviest subset of one with the lightest of the other, until one remains. A subset is
    stored as (sum, root), where root is its union-find representative.
    """
    num_bins = len(loads)
    # Members 0 to num_bins - 1 are the bins. The lower index always becomes the parent, so each final root is a bin.
    parents = list(range(num_bins + len(weights)))
    partitions = [sorted(zip(loads, range(num_bins)), reverse=True)]
    partitions += (
        [(weight, member), *[_EMPTY] * (num_bins - 1)]
        for member, weight in enumerate(weights, num_bins)
    )
    heap = [
        (subsets[-1][0] - subsets[0][0], tiebreaker, subsets)
        for tiebreaker, subsets in enumerate(partitions)
    ]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, tiebreaker, wider), (_, _, narrower) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        subsets = []
        for left, right in zip(wider, reversed(narrower)):
            if left is _EMPTY or right is _EMPTY:
                subsets.append(right if left is _EMPTY else left)
            else:
                root, child = sorted((left[1], right[1]))
                parents[child] = root
                subsets.append((left[0] + right[0], root))
        subsets.sort(reverse=True)
        heapq.heappush(heap, (subsets[-1][0] - subsets[0][0], tiebreaker, subsets))
    for member, parent in enumerate(parents):
        parents[member] = parents[parent]
    return np.array(parents[num_bins:], np.int32)
