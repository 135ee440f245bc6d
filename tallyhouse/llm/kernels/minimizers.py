"""Group the sliding windows of a text into runs that share an anchor (minimizer).

A window's anchor is its fixed-size substring with the lowest hash, taking the leftmost on a tie, as in
Roberts et al. (2004). Identical windows have the same anchor at the same offset, regardless of their position.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_HASH_MULTIPLIERS = (
    np.random.default_rng(0).integers(1 << 63, size=64, dtype=np.uint64) * 2 + 1
)


class Runs(NamedTuple):
    """Per-run text index, first window offset, window count and anchor offset. Offsets index the flat byte array."""

    text: np.ndarray
    first: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray


def anchor_bytes(window_size: int) -> int:
    """Return the anchor size: the largest power of two that fits in a third of the window, and at least 1."""
    return 1 << (max(window_size // 3, 1).bit_length() - 1)


def find_anchored_runs(data: np.ndarray, offsets: np.ndarray, window_size: int) -> Runs:
    """Find the runs in the texts at ``offsets``. Each text must have at least ``window_size`` bytes."""
    anchor_size = anchor_bytes(window_size)
    hashes = data.astype(np.uint32)
    multipliers = _HASH_MULTIPLIERS.astype(np.uint32)
    for level in range(anchor_size.bit_length() - 1):
        hashes = hashes[: -(1 << level)] * multipliers[level] + hashes[1 << level :]
    hashes = (hashes ^ (hashes >> 15)) * multipliers[-1]

    minimizers = (hashes.astype(np.uint64) << 32) | np.arange(
        len(hashes), dtype=np.uint64
    )
    span = 1
    while step := min(span, window_size - anchor_size + 1 - span):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        span = span + step

    ends = offsets[1:] - window_size + 1
    bounds = np.sort(
        np.concatenate(
            [np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1, offsets[:-1], ends]
        )
    )
    text_ids = np.searchsorted(offsets[1:-1], bounds[:-1], "right")
    lengths = np.diff(bounds)
    is_valid = (bounds[:-1] < ends[text_ids]) & (lengths > 0)
    starts = bounds[:-1][is_valid]
    return Runs(
        text_ids[is_valid],
        starts,
        lengths[is_valid],
        (minimizers[starts] & 0xFFFFFFFF).astype(np.int64),
    )


def hash_anchors(data: np.ndarray, anchors: np.ndarray, window_size: int) -> np.ndarray:
    """Return a 64-bit hash of each anchor's bytes."""
    anchor_size = anchor_bytes(window_size)
    hashes = np.zeros(len(anchors), np.uint64)
    for word in (
        sliding_window_view(data, anchor_size)[anchors]
        .view(f"<u{min(anchor_size, 8)}")
        .T
    ):
        hashes = (hashes ^ word) * _HASH_MULTIPLIERS[0]
        hashes ^= hashes >> 32
    return hashes.view(np.int64)
