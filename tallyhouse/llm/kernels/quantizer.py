"""Encode unit vectors as binary codes using iterative quantization (ITQ), split into keys for multi-index hashing.

The rotation is learned as in Gong and Lazebnik, "Iterative Quantization" (2011). The keys are the disjoint
substrings of Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing" (2012).
"""

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

MAX_KEY_BITS = 31

_BITS_PER_ROTATION = 64
_ROTATION_STEPS = 30
_MAX_TABLES = 256
# Enough bits to separate similar vectors from unrelated ones, however many tables a large input needs.
_SKETCH_BITS = 192
_TRIAL_PAIRS = 4096


class Quantizer(NamedTuple):
    """A binary quantizer with ``key_bits`` hyperplanes through ``mean`` for each of ``tables`` hash tables.

    Two vectors form a candidate pair if their keys match in any table and their first ``sketch_keys`` keys are
    within Hamming distance ``radius``. ``recall`` is the measured recall for pairs at the similarity threshold.
    """

    mean: np.ndarray
    planes: np.ndarray
    tables: int
    key_bits: int
    sketch_keys: int = 1
    radius: int = 0
    recall: float = 1.0

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each unit vector as one key per hash table."""
        bits = ((vectors - self.mean) @ self.planes > 0).reshape(
            len(vectors), self.tables, self.key_bits
        )
        return (bits @ (1 << np.arange(self.key_bits))).astype(np.int32)


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row, rescaling first to avoid overflow on very large components."""
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled / np.maximum(
        np.linalg.norm(scaled, axis=1, keepdims=True), np.finfo(float).tiny
    )


def learn_rotation(
    projected: np.ndarray, rng: np.random.Generator, steps: int = _ROTATION_STEPS
) -> np.ndarray:
    """Learn a rotation that minimizes the quantization error of centred rows, alternating sign and Procrustes steps."""
    rotation = np.linalg.qr(rng.normal(size=(projected.shape[1],) * 2))[0]
    for _ in range(steps):
        u, _, vt = np.linalg.svd(projected.T @ np.copysign(1, projected @ rotation))
        rotation = u @ vt
    return rotation


def fit_quantizer(
    sample: np.ndarray, threshold: float, key_bits: int, target_recall: float, seed: int
) -> Quantizer:
    """Fit a quantizer to distinct unit vectors, adding tables until it reaches ``target_recall``.

    Recall is evaluated on two sets: similar pairs from the sample, and synthetic pairs exactly at the threshold.
    The latter use held-out vectors, because training vectors are biased away from the hyperplanes. If no number
    of tables meets the target on both sets, the keys are shortened. Zero-bit keys make every pair a candidate.
    """
    rng = np.random.default_rng(seed)
    mean = sample.mean(axis=0)
    held_out, training = sample[::2], sample[1::2]
    eval_sets = [
        _generate_pairs_at_cosine(threshold, held_out, rng),
        _sample_similar_pairs(sample, threshold, rng),
    ]
    eval_sets, rotations = [
        pairs for pairs in eval_sets if pairs.size
    ], _iter_rotated_planes(training - mean, rng)
    planes = np.empty((len(mean), 0))
    bit_diffs = [np.empty((pairs.shape[1], 0), bool) for pairs in eval_sets]
    for bits in count(key_bits, -1):
        hit_masks = [np.zeros(pairs.shape[1], bool) for pairs in eval_sets]
        for num_tables in range(1, _MAX_TABLES + 1):
            code_bits = num_tables * bits
            while planes.shape[1] < code_bits:
                new_planes = next(rotations)
                pair_codes = ((pairs - mean) @ new_planes > 0 for pairs in eval_sets)
                bit_diffs = [
                    np.hstack([diff, left != right])
                    for diff, (left, right) in zip(bit_diffs, pair_codes)
                ]
                planes = np.hstack([planes, new_planes])
            hit_masks = [
                hits | ~diff[:, code_bits - bits : code_bits].any(axis=1)
                for hits, diff in zip(hit_masks, bit_diffs)
            ]
            if (recall := min(hits.mean() for hits in hit_masks)) >= target_recall:
                sketch_keys = min(num_tables, _SKETCH_BITS // max(bits, 1))
                radius = max(
                    diff[:, : sketch_keys * bits].sum(axis=1).max()
                    for diff in bit_diffs
                )
                return Quantizer(
                    mean,
                    planes[:, :code_bits],
                    num_tables,
                    bits,
                    sketch_keys,
                    int(radius),
                    float(recall),
                )


def _iter_rotated_planes(
    centred: np.ndarray, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield rotated principal components indefinitely, learning each rotation from a new random initialization."""
    components = np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :_BITS_PER_ROTATION]
    while True:
        yield components @ learn_rotation(centred @ components, rng)


def _generate_pairs_at_cosine(
    cosine: float, vectors: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    origins, targets = vectors[rng.integers(len(vectors), size=(2, _TRIAL_PAIRS))]
    directions = targets + rng.normal(0, 1e-3, targets.shape)
    directions = normalize_rows(
        directions - origins * (directions * origins).sum(axis=1, keepdims=True)
    )
    return np.array([origins, cosine * origins + np.sqrt(1 - cosine**2) * directions])


def _sample_similar_pairs(
    vectors: np.ndarray, threshold: float, rng: np.random.Generator
) -> np.ndarray:
    pair_indices = np.flatnonzero(np.triu(vectors @ vectors.T >= threshold, 1))
    return vectors[
        np.array(np.divmod(rng.permutation(pair_indices)[:_TRIAL_PAIRS], len(vectors)))
    ]
