"""Detect large clusters of near-duplicate unit vectors that can skip pairwise comparison.

Two vectors within half the threshold angle of the same centroid are within the threshold angle of each other.
"""

import math
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.kernels.quantizer import normalize_rows

_MIN_SAMPLED_MEMBERS = 6
# Well above the floating-point error of a cosine similarity.
_SAFETY_MARGIN = 1e-9


class Cliques(NamedTuple):
    """Clique centroids and the minimum cosine similarity to a centroid required for membership."""

    centres: np.ndarray
    least_cosine: float

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's one-based clique ID, or 0 if it belongs to no clique."""
        similarities = np.column_stack(
            [np.full(len(vectors), self.least_cosine), vectors @ self.centres.T]
        )
        return similarities.argmax(axis=1).astype(np.int32)


def find_cliques(sample: np.ndarray, threshold: float) -> Cliques:
    """Find the centroid of each sufficiently large cluster in the sample, largest first."""
    adjacency = sample @ sample.T >= threshold
    centroids = np.empty((0, sample.shape[1]))
    while (degrees := adjacency.sum(axis=1)).max(initial=0) >= _MIN_SAMPLED_MEMBERS:
        members = np.flatnonzero(adjacency[degrees.argmax()])
        centroids = np.vstack([centroids, sample[members].mean(axis=0)])
        adjacency[members] = adjacency[:, members] = False
    return Cliques(
        normalize_rows(centroids), math.sqrt((1 + threshold) / 2) + _SAFETY_MARGIN
    )
