"""Detect exact and near matches of benchmark items in documents.

Item-sized sliding windows over each text are embedded with CGK random walks and looked up in bit-sampling LSH
tables built from the items' windows. Each hit is verified by exact edit distance. The benchmark is sent to tasks
in blocks of bounded size, so the search neither shuffles nor materializes the documents.
"""

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    explode,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tallyhouse.llm.columns import sanitize_text
from tallyhouse.llm.kernels.arrays import (
    expand_counts,
    build_list_array,
    sizes_to_offsets,
    split_words,
    build_struct_array,
)
from tallyhouse.llm.kernels.cgk import (
    calibrated_hasher,
    substring_edit_distance,
    ids_to_symbols,
)
from tallyhouse.llm.tasks import CHUNK_BYTES, map_texts
from tallyhouse.operators.joins import split_by_key_hash
from tallyhouse.session import materialize, workspace

# CGK walks diverge over long sequences, so longer items are split into parts that are searched separately.
_MAX_WINDOW_SIZE = 64
# Window sizes keep this many leading bits of an item's length, so items of similar length share walks.
_SIZE_BITS = 3
# Pad both sides of each text with unknown symbols so that windows cannot overlap the next text.
_MARGIN = _MAX_WINDOW_SIZE
_UNKNOWN_SYMBOL = ids_to_symbols(np.zeros(1))[0]
_KEY_BATCH_SIZE = 1 << 16
_MAX_FILTER_BITS = 23
_LEAK_FIELDS = "item_id: long, item_words: long, edits: long, end_word: long"


@dataclass(frozen=True)
class LeakSearchConfig:
    """Match threshold and search settings for leak detection.

    An item has leaked if its word-level edit distance (insertions, deletions, substitutions) to a span of text is at
    most ``max_edit_share`` of its word count. Words are case-insensitive runs of letters and digits. Exact matches
    are always found; ``target_recall`` applies at the maximum allowed edit distance. Tasks receive about
    ``block_bytes`` of items at a time, and each additional block costs another scan of the documents.
    """

    max_edit_share: float = 0.2
    target_recall: float = 0.99
    block_bytes: int = 2 << 20
    seed: int = 0


class _HashFilter:
    """Single-probe Bloom filter for 64-bit hashes, with a false positive rate of a few percent."""

    def __init__(self, hashes: np.ndarray):
        bits = min((16 * len(hashes) + 1).bit_length(), _MAX_FILTER_BITS)
        self._shift = 64 - bits
        self._slots = np.zeros(1 << bits, bool)
        self._slots[hashes >> self._shift] = True

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership. False positives are possible, but false negatives are not."""
        return self._slots.take((hashes >> self._shift).view(np.int64))


class _WindowHashTables:
    """LSH tables for item windows of one size, stored as a single sorted array of keys."""

    def __init__(
        self,
        size: int,
        windows: Sequence[tuple[int, int, int]],
        items: list[np.ndarray],
        config: LeakSearchConfig,
    ):
        self.size = size
        self._items, self._offsets, edits = np.array(windows).T
        self.edits = int(edits.max())
        self._hasher = calibrated_hasher(
            size, self.edits, config.target_recall, config.seed
        )
        words = np.concatenate(
            [items[item_idx][offset : offset + size] for item_idx, offset, _ in windows]
        )
        keys = np.concatenate(
            [keys for _, keys in self._keys_at(words, np.arange(0, len(words), size))]
        )
        order = keys.argsort()
        self._keys, self._windows = keys[order], (order // self._hasher.tables).astype(
            np.int32
        )
        self._sieve = _HashFilter(keys)

    def hits(
        self, words: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (window start, item index, offset in item) for each window that shares a key with an item window."""
        for chunk, keys in self._keys_at(words, starts):
            probe_indices = np.flatnonzero(self._sieve.may_hold(keys))
            lower, upper = (
                np.searchsorted(self._keys, keys[probe_indices], side)
                for side in ("left", "right")
            )
            hit_probes, positions = expand_counts(upper - lower)
            hit_starts = chunk[probe_indices[hit_probes] // self._hasher.tables]
            windows = self._windows[lower[hit_probes] + positions]
            hit_starts, windows = np.divmod(
                np.unique(hit_starts * len(self._items) + windows), len(self._items)
            )
            yield from zip(
                hit_starts.tolist(),
                self._items[windows].tolist(),
                self._offsets[windows].tolist(),
            )

    def _keys_at(
        self, words: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        chunk_size = _KEY_BATCH_SIZE // self._hasher.tables
        for offset in range(0, len(starts), chunk_size):
            chunk = starts[offset : offset + chunk_size]
            yield chunk, self._hasher.keys(
                sliding_window_view(words, self.size)[chunk]
            ).ravel()


class ItemIndex:
    """Search index over a block of benchmark items. Items with no words never match."""

    def __init__(
        self,
        item_ids: Sequence[int | None],
        texts: Sequence[str],
        config: LeakSearchConfig = LeakSearchConfig(),
    ):
        self._item_ids = pa.array(item_ids, pa.int64())
        item_indices, words = split_words(pa.array(texts, pa.string()))
        self._vocabulary = words.unique()
        symbols = self._symbols(words)
        self._items = np.split(
            symbols, np.searchsorted(item_indices, np.arange(1, len(texts)))
        )
        self._allowed_edits = [
            math.floor(len(item) * config.max_edit_share + 1e-9) for item in self._items
        ]

        self._known_pairs = _HashFilter(_hash_bigrams(symbols))
        windows_by_size = defaultdict(list)
        for item_idx, (item, max_edits) in enumerate(
            zip(self._items, self._allowed_edits)
        ):
            for size, offset, window_edits in _get_covering_windows(
                len(item), max_edits
            ):
                windows_by_size[size].append((item_idx, offset, window_edits))
        self._tables = [
            _WindowHashTables(size, windows, self._items, config)
            for size, windows in windows_by_size.items()
        ]

    def leaks(self, texts: pa.Array) -> pa.ListArray:
        """Return, for each text, the closest match of every benchmark item it contains."""
        text_indices, words = split_words(texts)
        text_offsets = sizes_to_offsets(
            np.bincount(text_indices, minlength=len(texts)) + 2 * _MARGIN
        )
        symbols = np.full(text_offsets[-1], _UNKNOWN_SYMBOL)
        symbols[np.arange(len(text_indices)) + (2 * text_indices + 1) * _MARGIN] = (
            self._symbols(words)
        )

        results = []
        for (text_idx, item_idx), spans in sorted(
            self._candidates(symbols, text_offsets.tolist()).items()
        ):
            text_symbols, pattern = (
                symbols[
                    text_offsets[text_idx]
                    + _MARGIN : text_offsets[text_idx + 1]
                    - _MARGIN
                ],
                self._items[item_idx].tolist(),
            )
            matches = (
                (
                    substring_edit_distance(pattern, text_symbols[start:stop].tolist()),
                    start,
                )
                for start, stop in _merge_intervals(spans)
            )
            edits, end = min((edits, start + end) for (edits, end), start in matches)
            if edits <= self._allowed_edits[item_idx]:
                results.append((text_idx, item_idx, len(pattern), edits, end))
        row_indices, item_indices, lengths, edits, ends = (
            np.array(results, np.int64).reshape(-1, 5).T
        )
        leaks = build_struct_array(
            item_id=self._item_ids.take(item_indices),
            item_words=lengths,
            edits=edits,
            end_word=ends,
        )
        return build_list_array(leaks, row_indices, len(texts))

    def _candidates(
        self, symbols: np.ndarray, text_offsets: list[int]
    ) -> dict[tuple[int, int], set[tuple[int, int]]]:
        """Return candidate word spans from the hash tables, keyed by (text index, item index)."""
        is_known = symbols != _UNKNOWN_SYMBOL
        is_known_bigram = (
            is_known[:-1]
            & is_known[1:]
            & self._known_pairs.may_hold(_hash_bigrams(symbols))
        )
        bigram_prefix_sums = sizes_to_offsets(is_known_bigram).astype(np.int32)
        spans = defaultdict(set)
        for tables in self._tables:
            for start, item_idx, offset in tables.hits(
                symbols,
                _find_candidate_starts(bigram_prefix_sums, tables.size, tables.edits),
            ):
                text_idx = bisect_right(text_offsets, start) - 1
                item_start = start - offset - text_offsets[text_idx] - _MARGIN
                slack = 2 * self._allowed_edits[item_idx]
                stop = item_start + len(self._items[item_idx]) + slack
                spans[text_idx, item_idx].add(
                    (max(item_start - slack, 0), max(stop, 0))
                )
        return spans

    def _symbols(self, words: pa.Array) -> np.ndarray:
        """Map words to symbols. Out-of-vocabulary words share one symbol, which preserves edit distances to items."""
        return ids_to_symbols(
            pc.index_in(words, self._vocabulary).fill_null(-1).to_numpy() + 1
        )


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Return ``doc_id`` and its benchmark ``leaks`` for every document row, including duplicates.

    ``benchmark_df`` needs ``item_id`` and ``text`` columns. Each leak holds the ``item_id``, the item's word count
    (``item_words``), the edit distance of the closest match (``edits``) and the exclusive end position of the first
    such match (``end_word``). Duplicate items are reported once, under their lowest id. Null or empty texts and
    items never match, and an empty benchmark produces empty lists.
    """
    leaks, prior_leaks_df = _search_blocks(docs_df, benchmark_df, config)
    if prior_leaks_df is None:
        return docs_df.select("doc_id", sort_array(leaks).alias("leaks"))
    joined_df = docs_df.select(
        "doc_id", _row_key().alias("key"), leaks.alias("last")
    ).join(prior_leaks_df, "key", "left")
    return joined_df.selectExpr(
        "doc_id", "sort_array(concat(last, coalesce(leaks, array()))) AS leaks"
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Drop the rows in which :func:`find_leaks` finds a leak, preserving all columns.

    With multiple benchmark blocks, potentially contaminated rows are shuffled. With one block, no rows are.
    """
    leaks, prior_leaks_df = _search_blocks(docs_df, benchmark_df, config)
    if prior_leaks_df is not None:
        candidates_df, unmatched_df = split_by_key_hash(
            docs_df, xxhash64(_row_key()), prior_leaks_df.select(xxhash64("key"))
        )
        docs_df = unmatched_df.union(
            candidates_df.join(
                prior_leaks_df, _row_key() == prior_leaks_df["key"], "left_anti"
            )
        )
    return docs_df.filter(F.size(leaks) == 0)


def _row_key() -> Column:
    """Build a join key that distinguishes rows with duplicate ids. Using a struct makes the comparison null-safe."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def _search_blocks(
    docs_df: DataFrame, benchmark_df: DataFrame, config: LeakSearchConfig
) -> tuple[Column, DataFrame | None]:
    """Return the last block's leaks column, and the ``leaks`` of any prior blocks by row ``key`` (otherwise None).

    Each block is a separate scan, so a task holds only one block. Rows without leaks are not materialized.
    """

    def build_leaks_column(block: int) -> Column:
        block_items = items_df.filter(
            pmod(xxhash64("text"), lit(num_blocks)) == block
        ).collect()
        index = ItemIndex(
            [item.item_id for item in block_items],
            [item.text for item in block_items],
            config,
        )
        return map_texts(
            sanitize_text(),
            index.leaks,
            f"array<struct<{_LEAK_FIELDS}>>",
            2 * CHUNK_BYTES,
        )

    def find_block_leaks(block: int) -> DataFrame:
        block_leaks_df = docs_df.select(
            _row_key().alias("key"), build_leaks_column(block).alias("leaks")
        )
        return block_leaks_df.select("key", explode("leaks").alias("leak"))

    items_df = materialize(
        benchmark_df.groupBy(sanitize_text().alias("text")).agg(
            F.min("item_id").alias("item_id")
        ),
        "items",
    )
    num_blocks = (
        items_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // config.block_bytes + 1
    if num_blocks == 1:
        return build_leaks_column(0), None
    with workspace(docs_df.sparkSession, "leaks") as materialize_temp:
        leaks_df = reduce(
            DataFrame.union,
            (
                materialize_temp(find_block_leaks(block))
                for block in range(num_blocks - 1)
            ),
        )
        prior_leaks_df = materialize(
            leaks_df.groupBy("key").agg(collect_set("leak").alias("leaks")), "leaks"
        )
    return build_leaks_column(num_blocks - 1), prior_leaks_df


def _get_covering_windows(num_words: int, max_edits: int) -> set[tuple[int, int, int]]:
    """Return (size, offset, allowed edits) for the windows covering an item, one at each end of each part.

    By the pigeonhole principle, at least one part has no more than ``max_edits // num_parts`` edits.
    """
    num_parts = math.ceil(num_words / _MAX_WINDOW_SIZE)
    windows = set()
    for part in range(num_parts):
        start, stop = num_words * part // num_parts, num_words * (part + 1) // num_parts
        dropped_bits = max((stop - start).bit_length() - _SIZE_BITS, 0)
        size = (stop - start) >> dropped_bits << dropped_bits
        windows |= {
            (size, offset, max_edits // num_parts) for offset in (start, stop - size)
        }
    return windows


def _hash_bigrams(symbols: np.ndarray) -> np.ndarray:
    return ((symbols[:-1].astype(np.uint64) << 32) | symbols[1:]) * np.uint64(
        0x9E3779B97F4A7C15
    )


def _find_candidate_starts(
    bigram_prefix_sums: np.ndarray, size: int, max_edits: int
) -> np.ndarray:
    """Return the starts of windows with enough known bigrams. An edit breaks at most two, so no match is missed."""
    span_length = size - 1 + 3 * max_edits
    bigram_counts = (
        bigram_prefix_sums[span_length:]
        - bigram_prefix_sums[: len(bigram_prefix_sums) - span_length]
    )
    return np.flatnonzero(bigram_counts >= size - 1 - 2 * max_edits) + max_edits


def _merge_intervals(intervals: set[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, stop in sorted(intervals):
        merged.append(
            (merged.pop()[0] if merged and start <= merged[-1][1] else start, stop)
        )
    return merged
