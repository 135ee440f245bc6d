"""Near-duplicate vector detection: retrieve candidates by binary code, then verify with the original vectors.

Identical vectors are deduplicated first, and links within large, dense clusters are counted without pairwise
comparison. Only a prefix of each code is shuffled into the Hamming tables; a full vector is sent only to the
tiles where it has a candidate. Tasks emit link counts and spanning edges, never the full set of pairs.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, size

from tallyhouse.llm.kernels.arrays import expand_counts
from tallyhouse.llm.kernels.cliques import Cliques, find_cliques
from tallyhouse.llm.kernels.quantizer import (
    MAX_KEY_BITS,
    Quantizer,
    fit_quantizer,
    normalize_rows,
)
from tallyhouse.llm.sampling import sampling_hash_threshold
from tallyhouse.llm.tasks import Batches, map_batches
from tallyhouse.llm.tiles import (
    PART_ROWS,
    TILE_KEYS,
    SpanningForest,
    Tile,
    find_skewed_buckets,
    replicate_to_tiles,
    map_tiles,
    with_components,
)
from tallyhouse.operators.joins import join_dimension
from tallyhouse.session import Materializer, materialize, workspace

MIN_COSINE = 0.93

# Key length scales with the largest label group, so a bucket holds about this many unrelated vectors at any scale.
_ROWS_PER_BUCKET = 128
_LEAST_KEY_BITS = 8
_CODE_BATCH_SIZE = 32
_VECTOR_BATCH_SIZE = 1024
_DIGEST_COLUMNS = ("digest", "second_digest")


def embedding_groups(
    vectors_df: DataFrame,
    *,
    min_cosine: float = MIN_COSINE,
    target_recall: float = 0.995,
    sample_size: int = 2048,
    part_rows: int = PART_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Group near-duplicate vectors, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row.

    The input needs ``vec_id``, ``embedding`` and ``label`` columns. Rows are linked only if they have the same label
    and dimension, and a double-precision cosine similarity of at least ``min_cosine``. The quantizer is fitted on
    ``sample_size`` distinct vectors to reach ``target_recall`` for pairs at the threshold. Recall is higher for
    closer pairs, and identical vectors are always found.

    ``component_id`` is the lowest id in the connected component, and ``kept`` flags the rows with that id. A row has
    no links, and is kept, if its id, label or vector is null, or the vector is empty, zero, or has a null or
    non-finite element. Duplicate rows link to each other.
    """
    if not (-1 <= min_cosine <= 1 and 0 < target_recall <= 1):
        raise ValueError(
            "min_cosine must lie from -1 to 1, and target_recall above 0 and at most 1"
        )
    is_valid = """vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x != 0)
        AND forall(embedding, x -> abs(x) < double('Infinity'))"""
    digest_exprs = (
        "xxhash64(label, embedding) AS digest",
        "xxhash64(1, embedding, label) AS second_digest",
    )
    valid_df = vectors_df.select("vec_id", "label", "embedding").filter(is_valid)
    with workspace(vectors_df.sparkSession, "embeddings") as materialize_temp:
        grouped = valid_df.groupBy("label", "embedding")
        distinct_df = grouped.agg(
            F.min("vec_id").alias("first_id"), count("*").alias("copies")
        )
        scope_expr = "xxhash64(label, size(embedding)) AS scope"
        nodes_df = materialize_temp(
            distinct_df.selectExpr(
                "*", *digest_exprs, scope_expr, "monotonically_increasing_id() AS node"
            )
        )
        quantizer, cliques = _fit(
            nodes_df, min_cosine, target_recall, sample_size, seed
        )
        encoded_df = materialize_temp(_encode(nodes_df, quantizer, cliques))
        candidates_df = _retrieve_candidates(
            encoded_df, quantizer, materialize_temp, part_rows
        ).join(nodes_df.select("node", "embedding"), "node")
        edges_df = materialize_temp(
            _rerank(candidates_df, quantizer, min_cosine).union(
                _build_clique_edges(encoded_df, materialize_temp)
            )
        )
        link_counts_df = edges_df.groupBy(col("a").alias("node")).agg(
            F.sum("links").alias("links")
        )
        components_df = with_components(
            nodes_df.select(*_DIGEST_COLUMNS, "node", "first_id", "copies"),
            edges_df,
            materialize_temp,
        )
        assignments_df = components_df.join(link_counts_df, "node", "left").selectExpr(
            *_DIGEST_COLUMNS,
            "copies - 1 + coalesce(links, 0) AS n_links",
            "component_id",
        )
        assignments_df = materialize(assignments_df, "embedding-groups")
    linked_df = join_dimension(
        valid_df.selectExpr("vec_id", *digest_exprs),
        assignments_df,
        _DIGEST_COLUMNS,
        spread_by="vec_id",
    ).drop(*_DIGEST_COLUMNS)
    invalid_df = vectors_df.filter(f"({is_valid}) IS NOT TRUE").selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    return linked_df.unionByName(invalid_df).withColumn(
        "kept", col("vec_id").eqNullSafe(col("component_id"))
    )


def _fit(
    nodes_df: DataFrame,
    min_cosine: float,
    target_recall: float,
    sample_size: int,
    seed: int,
) -> tuple[Quantizer, Cliques]:
    scope_stats_df = nodes_df.groupBy("scope").agg(
        count("*").alias("rows"), F.max(size("embedding")).alias("length")
    )
    total_rows, max_scope_rows, dimensions = scope_stats_df.agg(
        F.sum("rows"), F.max("rows"), F.max("length")
    ).first()
    if not total_rows:
        return Quantizer(np.zeros(1), np.zeros((1, 0)), tables=1, key_bits=0), Cliques(
            np.zeros((0, 1)), 1
        )
    sample_df = nodes_df.filter(
        col("digest") <= sampling_hash_threshold(sample_size, total_rows)
    ).orderBy(*_DIGEST_COLUMNS)
    sample = _to_normalized_matrix(
        pa.array(
            [row.embedding for row in sample_df.select("embedding").take(sample_size)]
        ),
        dimensions,
    )
    key_bits = min(
        max(math.ceil(math.log2(max_scope_rows / _ROWS_PER_BUCKET)), _LEAST_KEY_BITS),
        MAX_KEY_BITS,
    )
    cliques = find_cliques(sample, min_cosine)
    # Represent each clique by its centre; otherwise a large clique would bias every hyperplane to pass through it.
    training_vectors = np.vstack([sample[cliques.assign(sample) == 0], cliques.centres])
    return (
        fit_quantizer(training_vectors, min_cosine, key_bits, target_recall, seed),
        cliques,
    )


def _encode(nodes_df: DataFrame, quantizer: Quantizer, cliques: Cliques) -> DataFrame:
    """Compute each node's ``code`` (one key per hash table) and assign its ``clique``."""

    def encode_batches(batches: Batches) -> Batches:
        for batch in batches:
            for offset in range(0, len(batch), _VECTOR_BATCH_SIZE):
                chunk = batch[offset : offset + _VECTOR_BATCH_SIZE]
                unit_vectors = _to_normalized_matrix(
                    chunk["embedding"], len(quantizer.mean)
                )
                codes = pa.FixedSizeListArray.from_arrays(
                    quantizer.encode(unit_vectors).ravel(), quantizer.tables
                )
                encoded = chunk.drop_columns("embedding").append_column(
                    "code", codes.cast(pa.list_(pa.int32()))
                )
                yield encoded.append_column(
                    "clique", pa.array(cliques.assign(unit_vectors))
                )

    input_df = nodes_df.select("node", "scope", "copies", "embedding")
    return map_batches(
        input_df,
        encode_batches,
        "node long, scope long, copies long, code array<int>, clique int",
    )


def _build_clique_edges(encoded_df: DataFrame, keep: Materializer) -> DataFrame:
    """Link each clique member to the clique's lowest node, with the other members' total row count as ``links``."""
    members_df = encoded_df.filter("clique > 0")
    clique_keys = ["scope", "clique"]
    totals_df = keep(
        members_df.groupBy(*clique_keys).agg(
            F.min("node").alias("b"), F.sum("copies").alias("rows")
        )
    )
    return join_dimension(
        members_df, totals_df, clique_keys, spread_by="node"
    ).selectExpr("node AS a", "b", "rows - copies AS links")


def _retrieve_candidates(
    encoded_df: DataFrame, quantizer: Quantizer, keep: Materializer, part_rows: int
) -> DataFrame:
    """Return each encoded node once per Hamming table tile in which it has a candidate match."""
    output_columns = [*TILE_KEYS, "part", "table", "node"]

    def filter_candidates(batch: pa.RecordBatch, tiles: Iterator[Tile]) -> Batches:
        has_candidate = np.zeros(len(batch), bool)
        for tile, candidate_mask in _candidates(batch, tiles, quantizer):
            has_candidate[tile.left[candidate_mask.any(axis=1)]] = True
            has_candidate[tile.right[candidate_mask.any(axis=0)]] = True
        yield batch.select(output_columns).filter(has_candidate)

    exploded_df = encoded_df.selectExpr("*", "posexplode(code) AS (table, key)")
    sketch_expr = f"slice(code, 1, {quantizer.sketch_keys}) AS code"
    entries_df = exploded_df.selectExpr(
        "xxhash64(scope, table, key) AS bucket", "table", "node", sketch_expr, "clique"
    )
    tiled_df = replicate_to_tiles(
        entries_df, keep(find_skewed_buckets(entries_df, part_rows))
    )
    candidates_df = map_tiles(
        tiled_df,
        filter_candidates,
        "bucket long, low_part int, high_part int, part int, table int, node long",
    )
    return candidates_df.join(encoded_df, "node")


def _rerank(
    candidates_df: DataFrame, quantizer: Quantizer, min_cosine: float
) -> DataFrame:
    """Verify candidates by exact cosine; emit spanning edges ``(a, b, 0)`` and partial link counts ``(a, a, links)``."""

    def verify_candidates(batch: pa.RecordBatch, tiles: Iterator[Tile]) -> Batches:
        nodes, scopes, copies = (
            batch[name].to_numpy() for name in ("node", "scope", "copies")
        )
        unit_vectors = _to_normalized_matrix(batch["embedding"], len(quantizer.mean))
        forest = SpanningForest(nodes)
        link_counts = np.zeros(len(batch), np.int64)
        for tile, candidate_mask in _candidates(batch, tiles, quantizer):
            is_similar = (
                unit_vectors[tile.left] @ unit_vectors[tile.right].T >= min_cosine
            )
            is_linked = (
                candidate_mask
                & is_similar
                & (scopes[tile.left, None] == scopes[tile.right])
            )
            link_counts[tile.left] += is_linked @ copies[tile.right]
            link_counts[tile.right] += copies[tile.left] @ is_linked
            forest.link(tile, is_linked)
        members, roots = forest.edges()
        yield pa.record_batch(
            {"a": members, "b": roots, "links": np.zeros_like(members)}
        )
        yield pa.record_batch({"a": nodes, "b": nodes, "links": link_counts}).filter(
            link_counts > 0
        )

    return map_tiles(candidates_df, verify_candidates, "a long, b long, links long")


def _candidates(
    batch: pa.RecordBatch, tiles: Iterator[Tile], quantizer: Quantizer
) -> Iterator[tuple[Tile, np.ndarray]]:
    """Yield each tile with a mask of its pairs within the Hamming radius, excluding pairs in the same clique.

    To avoid double counting, a pair is emitted only for the first table in which its keys match. When only a code
    prefix is available, this check excludes just the pairs with an earlier match within that prefix.
    """
    codes = batch["code"].flatten().to_numpy().reshape(len(batch), -1)
    tables = np.minimum(batch["table"].to_numpy(), codes.shape[1])
    cliques = batch["clique"].to_numpy()
    # Append an always-matching sentinel key to represent the tables beyond the code prefix.
    codes = np.pad(codes, ((0, 0), (0, 1)))
    for tile in tiles:
        mask_chunks = []
        for offset in range(0, len(tile.left), _CODE_BATCH_SIZE):
            left = tile.left[offset : offset + _CODE_BATCH_SIZE, None]
            hamming_distances = np.bitwise_count(codes[left] ^ codes[tile.right])
            not_same_clique = (cliques[left] == 0) | (
                cliques[left] != cliques[tile.right]
            )
            within_radius = (
                hamming_distances[:, :, : quantizer.sketch_keys].sum(axis=2)
                <= quantizer.radius
            )
            mask_chunks.append(
                not_same_clique
                & within_radius
                & (hamming_distances.argmin(axis=2) == tables[left])
            )
        yield tile, np.vstack(mask_chunks) & tile.wanted


def _to_normalized_matrix(embeddings: pa.Array, dimensions: int) -> np.ndarray:
    """Convert vectors to L2-normalized float64 rows. Shorter vectors are zero-padded, which preserves angles."""
    matrix = np.zeros((len(embeddings), dimensions))
    matrix[expand_counts(pc.list_value_length(embeddings).to_numpy())] = (
        embeddings.flatten().to_numpy()
    )
    return normalize_rows(matrix)
