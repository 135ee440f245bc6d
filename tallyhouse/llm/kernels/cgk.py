"""Locality-sensitive hashing of word windows: those within a small edit distance are likely to share a key.

The CGK embedding of Chakraborty, Goldenberg and Koucký (2016) maps edit distance to Hamming distance. A random
walk emits the symbol at its cursor and advances according to a random bit derived from the step and that symbol.
Walks over similar windows diverge at an edit and stay aligned once they resynchronize. A key is built by sampling
a few positions of the embedding, as in Zhang and Zhang, "EmbedJoin" (2017).
"""

from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Symbols are pseudorandom 32-bit integers. Zero pads the embedding and never advances the cursor.
_SYMBOL_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_STEPS_PER_SYMBOL = 2
_TABLES_PER_WALK = 4
_SAMPLES_PER_KEY = 4
_WALKS_PER_TRIAL = 2
_MAX_WALKS = 128
_TRIALS = 500


def ids_to_symbols(ids: np.ndarray) -> np.ndarray:
    """Map each zero-based ID to a distinct symbol."""
    hashed = (ids.astype(np.uint32) + 1) * _SYMBOL_HASH_MULTIPLIER
    return hashed ^ (hashed >> 15)


class WindowHasher(NamedTuple):
    """Hashes fixed-size windows using multiple random walks.

    ``coins`` is indexed by (step, walk) and the other fields by (sample, table, walk).
    """

    coins: np.ndarray
    sampled_steps: np.ndarray
    multipliers: np.ndarray

    @property
    def tables(self) -> int:
        """The number of hash tables, and hence of keys per window."""
        return self.sampled_steps[0].size

    def embed(self, windows: np.ndarray) -> np.ndarray:
        """Return the CGK embeddings, indexed by (step, walk, window)."""
        padded = np.pad(windows, ((0, 0), (0, 1)))
        cursors = np.tile(
            np.arange(0, padded.size, padded.shape[1]), (self.coins.shape[1], 1)
        )
        embeddings = np.empty((len(self.coins), *cursors.shape), np.uint32)
        for symbols, step_multipliers in zip(embeddings, self.coins):
            padded.take(cursors, out=symbols, mode="clip")
            cursors += (symbols * step_multipliers[:, None]) >> 31
        return embeddings

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return a 64-bit key for each window and hash table."""
        samples = self.embed(windows)[
            self.sampled_steps, np.arange(self.coins.shape[1])
        ]
        return (
            (samples * self.multipliers[..., None])
            .sum(axis=0)
            .reshape(self.tables, -1)
            .T
        )

    def walks(self, walk_slice: slice) -> "WindowHasher":
        """Return a hasher restricted to the selected walks."""
        return WindowHasher(*(field[..., walk_slice] for field in self))


@cache
def calibrated_hasher(
    size: int, edits: int, target_recall: float, seed: int
) -> WindowHasher:
    """Return the hasher with the fewest walks that reaches ``target_recall`` after ``edits`` random edits.

    As in a real search, the edited passage is probed at every nearby offset. If no number of walks reaches the
    target, fewer positions are sampled per key.
    """
    rng = np.random.default_rng([seed, size, edits])
    originals = ids_to_symbols(rng.integers(1, 1 << 30, (_TRIALS, size)))
    passages = np.array(
        [_apply_random_edits(window, edits, rng) for window in originals]
    )
    shifted = sliding_window_view(passages, size, axis=1)
    for num_samples in range(min(_SAMPLES_PER_KEY, size), 0, -1):
        hasher = _random_hasher(size, num_samples, rng)
        missed = np.arange(_TRIALS)
        for num_walks in range(_WALKS_PER_TRIAL, _MAX_WALKS + 1, _WALKS_PER_TRIAL):
            new_walks = hasher.walks(slice(num_walks - _WALKS_PER_TRIAL, num_walks))
            probe_keys = new_walks.keys(shifted[missed].reshape(-1, size)).reshape(
                len(missed), -1, new_walks.tables
            )
            missed = missed[
                ~(probe_keys == new_walks.keys(originals[missed])[:, None]).any(
                    axis=(1, 2)
                )
            ]
            if len(missed) <= (1 - target_recall) * _TRIALS:
                return hasher.walks(slice(num_walks))
    raise ValueError(
        f"A recall of {target_recall} is out of reach with {edits} edits in {size} words"
    )


def substring_edit_distance(
    pattern: Sequence[int], text: Sequence[int]
) -> tuple[int, int]:
    """Return the exact edit distance and end offset of the first best match of ``pattern`` in ``text``.

    Uses the bit-vector algorithm of Myers (1999), which stores a DP column as its positive and negative deltas.
    """
    symbol_masks: dict[int, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vert_pos = mask
    vert_neg = 0
    distance = len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, 1):
        matches = symbol_masks.get(symbol, 0) | vert_neg
        diag_zero = (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches
        horiz_pos = vert_neg | (mask & ~(diag_zero | vert_pos))
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_bit & 1) - (horiz_neg >> last_bit & 1)
        vert_pos = mask & (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1))
        vert_neg = mask & horiz_pos << 1 & diag_zero
        if distance < best[0]:
            best = distance, end
    return best


def _random_hasher(
    size: int, num_samples: int, rng: np.random.Generator
) -> WindowHasher:
    """Build a random hasher. Sample positions are stratified so that a key does not keep sampling the same word."""
    num_steps = _STEPS_PER_SYMBOL * size
    shape = (num_samples, _TABLES_PER_WALK, _MAX_WALKS)
    positions = (
        (np.arange(num_samples)[:, None, None] + rng.random(shape))
        * num_steps
        / num_samples
    )
    step_multipliers = (
        rng.integers(1 << 32, size=(num_steps, _MAX_WALKS), dtype=np.uint32) | 1
    )
    return WindowHasher(
        step_multipliers,
        positions.astype(int),
        rng.integers(1 << 64, size=shape, dtype=np.uint64) | 1,
    )


def _apply_random_edits(
    window: np.ndarray, edits: int, rng: np.random.Generator
) -> list[int]:
    """Apply random substitutions, insertions and deletions, then pad both ends with a non-matching symbol."""
    words = list(window)
    filler = ids_to_symbols(np.zeros(1))[0]
    for num_removed, num_added in rng.choice([(1, 1), (0, 1), (1, 0)], edits):
        position = rng.integers(max(len(words), 1))
        words[position : position + num_removed] = [filler] * num_added
    return ([filler] * edits + words + [filler] * 2 * edits)[: len(window) + 2 * edits]
