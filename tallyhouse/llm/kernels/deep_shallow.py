"""Deep-shallow suffix sorting: multikey quicksort down to a shallow depth, and blind tries below it.

The method is from Manzini and Ferragina, "Engineering a Lightweight Suffix Array Construction Algorithm" (2004).
Each step is vectorized across all suffix groups, so that the work happens inside numpy.
"""

from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallyhouse.llm.kernels.arrays import (
    expand_counts,
    sizes_to_offsets,
    find_run_bounds,
)

SHALLOW_DEPTH = 32

# The quicksort reads this many bytes as one character.
_CHARACTER_BYTES = 8
_LEADING_ZEROS = np.array([8 - byte.bit_length() for byte in range(256)])


def rank_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    buckets: np.ndarray,
    depth: int,
    shallow_depth: int = SHALLOW_DEPTH,
) -> np.ndarray:
    """Rank suffixes by bucket and then by their first ``depth`` bytes.

    Every suffix must be at least ``depth`` bytes long. Tied suffixes share the lowest of their ranks.
    """
    ranks = _multikey_quicksort(data, starts, buckets, min(shallow_depth, depth))
    tied = np.flatnonzero(np.bincount(ranks)[ranks] > 1)
    if len(tied):
        tied = tied[np.argsort(ranks[tied], kind="stable")]
        ranks[tied] += _BlindTries(
            data, starts[tied], find_run_bounds(ranks[tied]), depth
        ).ranks()
    return ranks


def _multikey_quicksort(
    data: np.ndarray, starts: np.ndarray, buckets: np.ndarray, depth: int
) -> np.ndarray:
    """Rank suffixes by bucket and then by the whole characters within ``depth`` bytes.

    Each pass partitions every active group around a random pivot; only the equal partition advances a character.
    """
    _, groups, sizes = np.unique(buckets, return_inverse=True, return_counts=True)
    offsets = sizes_to_offsets(sizes)[:-1]
    depths = np.zeros(len(sizes), np.int64)
    characters = np.ndarray(
        max(len(data) - _CHARACTER_BYTES + 1, 0), ">u8", data, strides=(1,)
    )
    ranks = np.empty(len(starts), np.int64)
    members = np.random.default_rng(0).permutation(len(starts))
    groups = groups[members]
    while True:
        ranks[members] = offsets[groups]
        is_active = (sizes > 1) & (depths + _CHARACTER_BYTES <= depth)
        if not is_active.any():
            return ranks
        in_active_group = is_active[groups]
        members = members[in_active_group]
        groups = (is_active.cumsum() - 1)[groups[in_active_group]]
        offsets = offsets[is_active]
        depths = depths[is_active]

        character = characters[starts[members] + depths[groups]].astype(np.uint64)
        pivots = np.empty(len(offsets), np.uint64)
        pivots[groups] = character
        pivot = pivots[groups]
        groups = 3 * groups + (character >= pivot) + (character > pivot)
        counts = np.bincount(groups, minlength=3 * len(offsets)).reshape(-1, 3)
        sizes = counts.ravel()
        offsets = (offsets[:, None] + counts.cumsum(axis=1) - counts).ravel()
        depths = (depths[:, None] + [0, _CHARACTER_BYTES, 0]).ravel()


class _BlindTries:
    """One binary blind trie per suffix group; ``bounds`` holds the group boundaries.

    A node stores only the index of its branch bit. A new suffix descends by those bits alone and is compared
    only with the leaf it reaches; the first differing bit determines the insertion point.

    Suffix ``i`` owns node ``i``, with children ``links[2 * i]`` and ``links[2 * i + 1]``; its leaf is encoded as ``~i``.
    A group's first suffix needs no node, so its first link stores the root.
    """

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, bounds: np.ndarray, depth: int
    ):
        self._data = data
        self._starts = starts
        self._prefixes = sliding_window_view(data, depth)
        groups, index_in_group = expand_counts(np.diff(bounds))
        self._roots = 2 * bounds[:-1]
        self._root_of = self._roots[groups]
        self._links = ~(np.arange(2 * len(starts)) // 2)
        self._branch_bits = np.zeros(len(starts), np.int64)
        self._leaf_of = np.arange(len(starts))
        insertion_order = np.argsort(index_in_group, kind="stable")
        for start, stop in pairwise(
            find_run_bounds(index_in_group[insertion_order])[1:]
        ):
            self._insert(insertion_order[start:stop])

    def ranks(self) -> np.ndarray:
        """Return each suffix's rank within its group: the number of suffixes to the left of its leaf."""
        num_suffixes = len(self._starts)
        children = self._links.reshape(-1, 2)
        levels, frontier = [], self._links[self._roots]
        while len(nodes := frontier[frontier >= 0]):
            levels.append(nodes)
            frontier = children[nodes].ravel()
        # Internal nodes index these arrays from the front, and leaves (negative indices) from the back.
        sizes, offsets = np.zeros((2, 2 * num_suffixes), np.int64)
        sizes[num_suffixes:] = np.bincount(self._leaf_of, minlength=num_suffixes)[::-1]
        for nodes in reversed(levels):
            sizes[nodes] = sizes[children[nodes]].sum(axis=1)
        for nodes in levels:
            left, right = children[nodes].T
            offsets[left], offsets[right] = offsets[nodes], offsets[nodes] + sizes[left]
        return offsets[~self._leaf_of]

    def _insert(self, suffixes: np.ndarray) -> None:
        """Insert a batch of suffixes, at most one per trie."""
        leaves = ~self._links[
            self._descend(suffixes, np.full(len(suffixes), np.iinfo(np.int64).max))
        ]
        difference = (
            self._prefixes[self._starts[suffixes]]
            ^ self._prefixes[self._starts[leaves]]
        )
        lcp_lengths = (difference != 0).argmax(axis=1)
        first_difference = difference[np.arange(len(suffixes)), lcp_lengths]
        differs = first_difference != 0
        self._leaf_of[suffixes[~differs]] = leaves[~differs]

        suffixes = suffixes[differs]
        bits = (8 * lcp_lengths + _LEADING_ZEROS[first_difference])[differs]
        link = self._descend(suffixes, bits)
        side = self._bit(suffixes, bits)
        self._branch_bits[suffixes] = bits
        self._links[2 * suffixes + 1 - side] = self._links[link]
        self._links[link] = suffixes

    def _descend(self, suffixes: np.ndarray, bit_limits: np.ndarray) -> np.ndarray:
        """Return the link where each suffix reaches a leaf, or a node that branches at or after its bit limit."""
        links = self._root_of[suffixes]
        active = np.arange(len(suffixes))
        while len(active):
            nodes = self._links[links[active]]
            can_descend = (nodes >= 0) & (self._branch_bits[nodes] < bit_limits[active])
            active = active[can_descend]
            nodes = nodes[can_descend]
            links[active] = 2 * nodes + self._bit(
                suffixes[active], self._branch_bits[nodes]
            )
        return links

    def _bit(self, suffixes: np.ndarray, bits: np.ndarray) -> np.ndarray:
        return (
            self._data[self._starts[suffixes] + (bits >> 3)] >> (7 - (bits & 7))
        ) & 1
