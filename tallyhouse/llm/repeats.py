"""Exact substring deduplication using a distributed suffix array.

A window is the first ``length`` bytes of a suffix. Suffixes are partitioned by their window's anchor (minimizer), so
identical windows are always co-located, and each partition's suffix array is built by deep-shallow sorting:

1. Shuffle only the anchor hashes. Suffixes whose anchor occurs once are unique and need no sorting.
2. Extract the remaining runs of suffixes from their texts as pieces, and deduplicate the pieces.
3. If too many pieces share an anchor, split them into bands keyed by a longer common substring.
4. Sort the suffixes of each task's pieces, and emit those whose window differs from its neighbours'.

Every step emits unique windows rather than duplicates. A unique window has a single location, so however often a
passage repeats, its copies can be aggregated before each shuffle and never need to be enumerated.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, first, lit, xxhash64

from tallyhouse.llm.columns import text_bytes
from tallyhouse.llm.kernels.arrays import (
    byte_sizes,
    expand_counts,
    flatten_bytes,
    sizes_to_offsets,
    find_run_bounds,
    iter_chunk_slices,
)
from tallyhouse.llm.kernels.deep_shallow import rank_suffixes
from tallyhouse.llm.kernels.minimizers import (
    Runs,
    anchor_bytes,
    hash_anchors,
    find_anchored_runs,
)
from tallyhouse.llm.tasks import (
    CHUNK_BYTES,
    Batches,
    map_batches,
    map_groups,
    shuffles_released,
)
from tallyhouse.operators.joins import join_dimension
from tallyhouse.session import Materializer, materialize, workspace

PASSAGE_BYTES = 200
MAX_BUCKET_PIECES = 256

_ROW_KEY = ["doc_id", "text_hash"]
_BAND_WIDTHS = (32, 4, 1)
_WINDOW_BATCH_SIZE = 1 << 16
_SUFFIX_BATCH_SIZE = 1 << 18
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})


def remove_repeats(
    docs: DataFrame,
    *,
    length: int = PASSAGE_BYTES,
    max_bucket_pieces: int = MAX_BUCKET_PIECES,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (start, end) and the ``kept`` bytes for each row.

    A byte is removed if it is part of a ``length``-byte substring that also occurs elsewhere in the input, in the
    same text or another, even overlapping. All occurrences are removed, so duplicate rows are emptied unless they
    are shorter than ``length``. Texts are UTF-8, null is treated as empty, and ``kept`` may be split mid-character.
    """
    if length < 1:
        raise ValueError(f"A passage has at least one byte, not {length}")
    texts = docs.select(
        "doc_id", xxhash64(text_bytes()).alias("text_hash"), text_bytes().alias("text")
    )
    with shuffles_released(docs.sparkSession), workspace(
        docs.sparkSession, "repeats"
    ) as materializer:
        anchor_ranges = materializer(
            _merge_ranges(_find_unique_anchor_ranges(texts, length))
        )
        pieces = _extract_candidate_pieces(
            _with_unique_ranges(texts, anchor_ranges), length
        )
        suffix_ranges = _find_unique_suffix_ranges(
            _assign_bounded_buckets(pieces, length, max_bucket_pieces, materializer),
            length,
        )
        exploded_ranges = anchor_ranges.selectExpr(
            *_ROW_KEY, "inline(arrays_zip(starts, stops)) AS (start, stop)"
        )
        unique_ranges = materialize(
            _merge_ranges(exploded_ranges.unionByName(suffix_ranges)), "unique-windows"
        )
    return _remove_duplicate_windows(_with_unique_ranges(texts, unique_ranges), length)


def _key_schema(df: DataFrame) -> str:
    return f"doc_id {dict(df.dtypes)['doc_id']}, text_hash long"


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Collect each document's disjoint window ranges into sorted ``starts`` and ``stops``, merging adjacent ones."""
    starts = collect_list("start").alias("starts")
    stops = collect_list("stop").alias("stops")
    return (
        ranges.groupBy(*_ROW_KEY)
        .agg(starts, stops)
        .selectExpr(
            *_ROW_KEY,
            "sort_array(array_except(starts, stops)) AS starts",
            "sort_array(array_except(stops, starts)) AS stops",
        )
    )


def _with_unique_ranges(texts: DataFrame, ranges: DataFrame) -> DataFrame:
    join_condition = texts["doc_id"].eqNullSafe(ranges["doc_id"]) & (
        texts["text_hash"] == ranges["text_hash"]
    )
    return texts.join(ranges, join_condition, "left").select(
        texts["*"], "starts", "stops"
    )


def _iter_gaps(batch: pa.RecordBatch, length: int) -> Iterator[tuple[int, int, int]]:
    """Yield (row index, start, stop) for each range of windows not known to be unique."""
    rows = zip(
        byte_sizes(batch["text"]).tolist(),
        batch["starts"].to_pylist(),
        batch["stops"].to_pylist(),
    )
    for row, (size, starts, stops) in enumerate(rows):
        for start, stop in zip(
            [0, *(stops or ())], [*(starts or ()), size - length + 1]
        ):
            if start < stop:
                yield row, start, stop


def _iter_runs_in_gaps(
    batches: Batches, length: int
) -> Iterator[tuple[np.ndarray, Runs, pa.RecordBatch]]:
    """Yield byte chunks with their anchored runs, plus each run's row key and ``start`` offset in its text."""
    for batch in batches:
        data, offsets = flatten_bytes(batch["text"])
        blocks = [
            (
                row,
                block_start,
                min(block_start + _WINDOW_BATCH_SIZE, stop) - block_start + length - 1,
            )
            for row, start, stop in _iter_gaps(batch, length)
            for block_start in range(start, stop, _WINDOW_BATCH_SIZE)
        ]
        blocks = np.array(blocks, np.int64).reshape(-1, 3)
        for chunk in iter_chunk_slices(blocks[:, 2], _WINDOW_BATCH_SIZE):
            rows, block_starts, sizes = blocks[chunk].T
            buffer = np.concatenate(
                [
                    data[pos : pos + size]
                    for pos, size in zip(offsets[rows] + block_starts, sizes)
                ]
            )
            buffer_offsets = sizes_to_offsets(sizes)
            runs = find_anchored_runs(buffer, buffer_offsets, length)
            starts = (
                block_starts[runs.text] + runs.first - buffer_offsets[runs.text]
            ).astype(np.int32)
            yield buffer, runs, batch.select(_ROW_KEY).take(
                rows[runs.text]
            ).append_column("start", pa.array(starts))


def _find_unique_anchor_ranges(texts: DataFrame, length: int) -> DataFrame:
    """Find window ranges whose anchor occurs in exactly one run. Hash collisions only cause extra sorting."""

    def extract_anchors(batches: Batches) -> Batches:
        for data, runs, locations in _iter_runs_in_gaps(batches, length):
            stops = pa.array(locations["start"].to_numpy() + runs.windows, pa.int32())
            hashes = pa.array(hash_anchors(data, runs.anchor, length))
            yield locations.append_column("stop", stops).append_column("anchor", hashes)

    input_df = texts.selectExpr(
        "*", "CAST(NULL AS array<int>) AS starts", "CAST(NULL AS array<int>) AS stops"
    )
    runs = map_batches(
        input_df,
        extract_anchors,
        f"{_key_schema(texts)}, start int, stop int, anchor long",
    )
    location_aggs = (first(name).alias(name) for name in (*_ROW_KEY, "start", "stop"))
    return (
        runs.groupBy("anchor")
        .agg(count("*").alias("runs"), *location_aggs)
        .filter("runs = 1")
    )


def _extract_candidate_pieces(texts: DataFrame, length: int) -> DataFrame:
    """Extract each remaining run's bytes as ``piece``, and the anchor's offset in its first window as ``lead``."""

    def extract_pieces(batches: Batches) -> Batches:
        for data, runs, locations in _iter_runs_in_gaps(batches, length):
            text, stops = data.tobytes(), runs.first + runs.windows + length - 1
            pieces = pa.array(
                [
                    text[start:stop]
                    for start, stop in zip(runs.first.tolist(), stops.tolist())
                ]
            )
            anchor_offsets = pa.array(runs.anchor - runs.first, pa.int32())
            yield locations.append_column("piece", pieces).append_column(
                "lead", anchor_offsets
            )

    pieces = map_batches(
        texts,
        extract_pieces,
        f"{_key_schema(texts)}, start int, piece binary, lead int",
    )
    return pieces.withColumn("copies", lit(1))


def _assign_bounded_buckets(
    pieces: DataFrame, length: int, max_pieces: int, keep: Materializer
) -> DataFrame:
    """Deduplicate pieces and assign each to a ``bucket`` of at most ``max_pieces``, co-locating identical windows.

    Windows whose anchor offsets fall in the same band share a substring, which gets longer as the band narrows.
    At band width 1 that substring is the whole window, so the bucket deduplicates to a single piece.
    """
    max_width = length - anchor_bytes(length) + 1
    bounded_dfs = []
    for width in (max_width, *(width for width in _BAND_WIDTHS if width < max_width)):
        banded = (
            pieces if width == max_width else _split_into_bands(pieces, length, width)
        )
        location_aggs = (first(name).alias(name) for name in (*_ROW_KEY, "start"))
        deduped = banded.groupBy("piece", "lead").agg(
            F.sum("copies").alias("copies"), *location_aggs
        )
        common_substring = f"substring(piece, lead % {width} + 1, {length - width + 1})"
        deduped = keep(
            deduped.selectExpr(
                "*",
                f"xxhash64({width}, lead div {width}, {common_substring}) AS bucket",
            )
        )
        oversized_buckets = keep(
            deduped.groupBy("bucket").count().filter(col("count") > max_pieces)
        )
        if width == 1 or oversized_buckets.isEmpty():
            return reduce(DataFrame.unionByName, bounded_dfs, deduped)
        with_counts = join_dimension(
            deduped, oversized_buckets, "bucket", spread_by="piece"
        )
        bounded_dfs.append(with_counts.filter("count IS NULL").drop("count"))
        pieces = with_counts.filter("count IS NOT NULL")


def _split_into_bands(pieces: DataFrame, length: int, width: int) -> DataFrame:
    last_lead = f"(lead - length(piece) + {length})"
    bands = pieces.selectExpr(
        "*",
        f"explode(sequence({last_lead} - {last_lead} % {width}, lead, {width})) AS floor",
    )
    max_lead = f"least(floor + {width - 1}, lead)"
    min_lead = f"greatest(floor, {last_lead})"
    return bands.selectExpr(
        *_ROW_KEY,
        "copies",
        f"start + lead - {max_lead} AS start",
        f"substring(piece, lead - {max_lead} + 1, {max_lead} - {min_lead} + {length}) AS piece",
        f"{max_lead} AS lead",
    )


def _find_unique_suffix_ranges(pieces: DataFrame, length: int) -> DataFrame:
    """Find ranges of windows that occur exactly once across all pieces, in a piece that has no duplicates."""

    def process_buckets(batch: pa.RecordBatch, bounds: np.ndarray) -> Batches:
        window_counts = byte_sizes(batch["piece"]) - length + 1
        for chunk in iter_chunk_slices(
            np.add.reduceat(window_counts, bounds[:-1]), _SUFFIX_BATCH_SIZE
        ):
            offsets = bounds[chunk.start : chunk.stop + 1]
            yield _find_unique_ranges_in_batch(
                batch[offsets[0] : offsets[-1]], offsets - offsets[0], length
            )

    return map_groups(
        pieces,
        ["bucket"],
        process_buckets,
        f"{_key_schema(pieces)}, start int, stop int",
    )


def _find_unique_ranges_in_batch(
    pieces: pa.RecordBatch, bounds: np.ndarray, length: int
) -> pa.RecordBatch:
    data, offsets = flatten_bytes(pieces["piece"])
    leads = pieces["lead"].to_numpy()
    starts = pieces["start"].to_numpy()
    is_singleton = pieces["copies"].to_numpy() == 1
    buckets = expand_counts(np.diff(bounds))[0]
    needs_sort = np.logical_or.reduceat(is_singleton, bounds[:-1])[buckets]
    piece_idx, window_idx = expand_counts((np.diff(offsets) - length + 1) * needs_sort)
    ranks = rank_suffixes(
        data,
        offsets[piece_idx] + window_idx,
        buckets[piece_idx] * length + leads[piece_idx] - window_idx,
        length,
    )
    is_unique = (np.bincount(ranks)[ranks] == 1) & is_singleton[piece_idx]

    run_bounds = find_run_bounds(piece_idx, is_unique)
    run_starts = run_bounds[:-1][is_unique[run_bounds[:-1]]]
    run_lengths = np.diff(run_bounds)[is_unique[run_bounds[:-1]]]
    range_starts = starts[piece_idx[run_starts]] + window_idx[run_starts]
    ranges = (
        pieces.select(_ROW_KEY)
        .take(piece_idx[run_starts])
        .append_column("start", pa.array(range_starts, pa.int32()))
    )
    return ranges.append_column(
        "stop", pa.array(range_starts + run_lengths, pa.int32())
    )


def _remove_duplicate_windows(texts: DataFrame, length: int) -> DataFrame:
    """Remove the bytes of every window that is not unique."""

    def dedupe_batch(docs: pa.RecordBatch) -> pa.RecordBatch:
        spans = [[] for _ in range(len(docs))]
        contents = docs["text"].to_pylist()
        for row, start, stop in _iter_gaps(docs, length):
            if spans[row] and start <= spans[row][-1][1]:
                start = spans[row].pop()[0]
            spans[row].append((start, stop + length - 1))
        for row, removed_spans in enumerate(spans):
            if removed_spans:
                starts, ends = zip(*removed_spans)
                contents[row] = b"".join(
                    contents[row][pos:stop]
                    for pos, stop in zip((0, *ends), (*starts, None))
                )
        columns = (
            docs["doc_id"],
            byte_sizes(docs["text"]),
            pa.array(spans, pa.list_(_SPAN_TYPE)),
            pa.array(contents),
        )
        return pa.record_batch(list(columns), ["doc_id", "n_bytes", "spans", "kept"])

    def dedupe_batches(batches: Batches) -> Batches:
        return (
            dedupe_batch(batch[chunk])
            for batch in batches
            for chunk in iter_chunk_slices(byte_sizes(batch["text"]), CHUNK_BYTES)
        )

    result_fields = (
        "n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    )
    return map_batches(
        texts, dedupe_batches, f"doc_id {dict(texts.dtypes)['doc_id']}, {result_fields}"
    )
