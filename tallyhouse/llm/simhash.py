"""Near-duplicate detection with SimHash, using Golay-code keys so that every close fingerprint pair shares a bucket.

Fingerprinting reads each text once and never shuffles it. Fingerprints are deduplicated first, so exact duplicates
form a single graph node.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct, xxhash64

from tallyhouse.llm.columns import text_bytes
from tallyhouse.llm.kernels.golay import fuzzy_keys
from tallyhouse.llm.kernels.spacing import iter_word_blocks
from tallyhouse.llm.tasks import Batches, map_batches, map_texts
from tallyhouse.llm.tiles import (
    PART_ROWS,
    SpanningForest,
    Tile,
    find_skewed_buckets,
    replicate_to_tiles,
    map_tiles,
    with_components,
)
from tallyhouse.operators.joins import join_dimension, split_by_key_hash
from tallyhouse.session import materialize, workspace

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
_HASH_SEED = 42
_ROW_KEY = ["doc_id", "text_hash"]


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the unsigned fingerprint: a bit is set if it is set in more than half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words`` words is
    treated as a single shingle, and a text with no words has fingerprint 0.
    """
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    trailing_words = []
    for block in iter_word_blocks(text):
        words = trailing_words + block.lower().split()
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), ">u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles = num_shingles + len(hashes)
        trailing_words = words[len(hashes) :]
    if not num_shingles:
        return (
            xxhash.xxh64_intdigest(b" ".join(trailing_words), _HASH_SEED)
            if trailing_words
            else 0
        )
    return int.from_bytes(np.packbits(2 * bit_counts > num_shingles).tobytes())


def simhash_groups(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``fingerprint``, ``root`` and ``component_id`` for every row.

    Duplicate rows are preserved. Fingerprints match at a Hamming distance of at most ``max_distance``, with no
    false negatives. ``component_id`` is the minimum ``doc_id`` in the connected component; it is null only if all
    of the component's ids are null. Null, empty and blank texts have fingerprint 0 and match like any other. When
    ids are duplicated or null, ``text_hash`` distinguishes rows and ``root``, the component's minimum fingerprint,
    distinguishes components.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        unsigned = [simhash(text, shingle_words) for text in texts.to_pylist()]
        return pa.array(np.array(unsigned, np.uint64).view(np.int64))

    fingerprint_col = map_texts(text_bytes(), compute_fingerprints, "long")
    fingerprints_df = docs.select(
        "doc_id",
        xxhash64("text").alias("text_hash"),
        fingerprint_col.alias("fingerprint"),
    )
    return link_fingerprints(materialize(fingerprints_df, "fingerprints"), max_distance)


def link_fingerprints(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    part_rows: int = PART_ROWS,
) -> DataFrame:
    """Add ``root`` and ``component_id`` to (``doc_id``, ``fingerprint``) rows. The input is scanned several times."""

    def add_bucket_keys(batches: Batches) -> Batches:
        for batch in batches:
            fingerprints = batch["node"].to_numpy()
            row_indices, keys = fuzzy_keys(fingerprints, max_distance)
            yield pa.record_batch({"bucket": keys, "node": fingerprints[row_indices]})

    def verify_candidates(batch: pa.RecordBatch, tiles: Iterator[Tile]) -> Batches:
        fingerprints = batch["node"].to_numpy()
        forest = SpanningForest(fingerprints)
        bits = fingerprints.view(np.uint64)
        for tile in tiles:
            distances = np.bitwise_count(bits[tile.left, None] ^ bits[tile.right])
            forest.link(tile, (distances <= max_distance) & tile.wanted)
        yield pa.record_batch(list(forest.edges()), ["a", "b"])

    with workspace(fingerprints_df.sparkSession, "simhash") as persist:
        nodes = persist(
            fingerprints_df.groupBy(col("fingerprint").alias("node")).agg(
                F.min("doc_id").alias("first_id")
            )
        )
        entries = map_batches(
            nodes.select("node"), add_bucket_keys, "bucket long, node long"
        ).withColumn("clique", lit(0))
        skewed_buckets = persist(find_skewed_buckets(entries, part_rows))
        if max_distance <= 2 and not skewed_buckets.isEmpty():
            entries = _rebucket_by_midpoints(entries, skewed_buckets)
        edges = map_tiles(
            replicate_to_tiles(entries, skewed_buckets),
            verify_candidates,
            "a long, b long",
        )
        components = with_components(nodes, edges, persist).selectExpr(
            "node AS fingerprint", "root", "component_id"
        )
        components = materialize(components, "simhash-components")
    joined = join_dimension(
        fingerprints_df, components, "fingerprint", spread_by="doc_id"
    )
    return joined.select(*fingerprints_df.columns, "root", "component_id")


def _rebucket_by_midpoints(entries: DataFrame, skewed_buckets: DataFrame) -> DataFrame:
    """Split skewed buckets into buckets of at most 65 fingerprints, so that dense clusters take linear time.

    Two fingerprints within Hamming distance 2 are both within distance 1 of a midpoint, which keys their bucket.
    """
    joined = join_dimension(entries, skewed_buckets, "bucket", spread_by="node")
    midpoints_expr = "explode(array_append(transform(sequence(0, 63), bit -> node ^ shiftleft(1L, bit)), node))"
    skewed_nodes = (
        joined.filter("parts IS NOT NULL").select("node", "clique").distinct()
    )
    rekeyed = skewed_nodes.withColumn("midpoint", expr(midpoints_expr)).withColumn(
        "bucket", xxhash64("midpoint")
    )
    return (
        joined.filter("parts IS NULL")
        .select(*entries.columns)
        .union(rekeyed.select(*entries.columns))
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate group, preserving all columns.

    If several rows share that id, exactly one is kept. Only candidates for removal are shuffled.
    """
    groups = simhash_groups(
        docs, shingle_words=shingle_words, max_distance=max_distance
    )
    versions = materialize(
        groups.groupBy("root", *_ROW_KEY).agg(count("*").alias("copies")),
        "simhash-versions",
    )
    first_version = expr(
        "min(struct(doc_id IS NULL AS unnamed, doc_id, text_hash, copies)) AS first"
    )
    canonical_keys = materialize(
        versions.groupBy("root").agg(first_version).select("first.*"), "simhash-keepers"
    )
    keys_to_drop = versions.select(*_ROW_KEY).exceptAll(
        canonical_keys.filter("copies = 1").select(*_ROW_KEY)
    )
    keys_to_drop = materialize(keys_to_drop, "simhash-surplus")
    tied_keys = canonical_keys.filter("copies > 1")
    candidates, unaffected_docs = split_by_key_hash(
        docs,
        xxhash64("doc_id", xxhash64("text")),
        keys_to_drop.select(xxhash64(*_ROW_KEY)),
    )

    def build_join_condition(keys: DataFrame) -> Column:
        return docs["doc_id"].eqNullSafe(keys["doc_id"]) & (
            xxhash64(docs["text"]) == keys["text_hash"]
        )

    deduplicated = unaffected_docs.union(
        candidates.join(keys_to_drop, build_join_condition(keys_to_drop), "left_anti")
    )
    if tied_keys.isEmpty():
        return deduplicated
    tied_docs = candidates.join(tied_keys, build_join_condition(tied_keys), "left_semi")
    keyed_docs = tied_docs.select(
        "doc_id", xxhash64("text").alias("text_hash"), struct("*").alias("row")
    )
    return deduplicated.union(keyed_docs.dropDuplicates(_ROW_KEY).select("row.*"))
