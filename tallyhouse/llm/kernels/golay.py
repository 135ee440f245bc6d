"""Fuzzy keys for 64-bit fingerprints from the perfect (23, 12) Golay code.

Every 23-bit word decodes to the unique codeword within Hamming distance 3. Decoding a word together with its 23
one-bit neighbours gives either one or six codewords. Two words within distance 2 have a common neighbour, and
so share one of these codewords. See Berkovich and El-Qawasmeh, "Reversing the Error-Correction Scheme for a
Fault-Tolerant Indexing" (2000).
"""

from functools import cache
from itertools import combinations

import numpy as np

MAX_DISTANCE = 5

_WORD_BITS, _CHECK_BITS, _INDEX_BITS = 23, 11, 12
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b1100_0111_0101
_NUM_NEARBY_CODEWORDS = 6
# The (bit offset, width) of each fingerprint segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def nearby_indices(words: np.ndarray) -> np.ndarray:
    """Decode each word and its one-bit neighbours into six 12-bit codeword indices, possibly with duplicates."""
    return (words[:, None] ^ _nearby_corrections()[_syndromes(words)]) >> _CHECK_BITS


def fuzzy_keys(
    fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and keys such that fingerprints within ``max_distance`` bits always share a key.

    Up to two bit errors leave one of the three segments intact, so a key combines that segment with a codeword
    index of the next. Up to five leave two segments with at most two errors each, so a key combines an index of each.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"Golay keys cover distances from 0 to {MAX_DISTANCE}, not {max_distance}"
        )
    segments = [
        (fingerprints >> offset) & ((1 << width) - 1) for offset, width in _SEGMENTS
    ]
    indices = [nearby_indices(segment) for segment in segments]
    keys = []
    for segment_id, segment in enumerate(segments):
        prefixes = (segment_id << _WORD_BITS) | (
            segment[:, None] if max_distance <= 2 else indices[segment_id]
        )
        suffixes = indices[(segment_id + 1) % len(segments)]
        keys += [(prefix[:, None] << _INDEX_BITS) | suffixes for prefix in prefixes.T]
    keys = np.sort(np.hstack(keys), axis=1)
    is_distinct = np.diff(keys, axis=1, prepend=-1) != 0
    return is_distinct.nonzero()[0], keys[is_distinct]


def _syndromes(words: np.ndarray) -> np.ndarray:
    for bit in range(_WORD_BITS - 1, _CHECK_BITS - 1, -1):
        words = words ^ ((words >> bit) & 1) * (
            _GENERATOR_POLYNOMIAL << (bit - _CHECK_BITS)
        )
    return words


@cache
def _nearby_corrections() -> np.ndarray:
    """Build a lookup table from syndrome to the XOR masks that map a word to its nearby codewords."""
    bit_masks = [1 << position for position in range(_WORD_BITS)]
    error_patterns = np.array(
        [sum(masks) for weight in range(4) for masks in combinations(bit_masks, weight)]
    )
    syndrome_table = error_patterns[np.argsort(_syndromes(error_patterns))]
    flips = np.array([0, *bit_masks])
    corrections = (
        flips ^ syndrome_table[np.arange(1 << _CHECK_BITS)[:, None] ^ _syndromes(flips)]
    )
    return np.array(
        [np.resize(np.unique(row), _NUM_NEARBY_CODEWORDS) for row in corrections]
    )
