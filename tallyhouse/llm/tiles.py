"""Compare rows pairwise within each bucket, in tiles of bounded size, and group matches into connected components.

An oversized bucket is hash-partitioned into parts, and each pair of parts forms a tile. Every pair of rows in a
bucket is therefore compared in exactly one tile, and a task needs at most two parts at a time. Rows in the same
clique are already known to be connected, so the parts of a bucket's largest clique are paired only with the
remaining parts. This makes the cost of a large near-duplicate cluster linear rather than quadratic in its size.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct

from tallyhouse.llm.tasks import Batches, map_groups
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import join_dimension
from tallyhouse.session import Materializer

PART_ROWS = 512
TILE_KEYS = ("bucket", "low_part", "high_part")


class Tile(NamedTuple):
    """Candidate pairs in a batch: the cross product of row indices ``left`` and ``right``, masked by ``wanted``."""

    left: np.ndarray
    right: np.ndarray
    wanted: np.ndarray


def find_skewed_buckets(entries: DataFrame, part_rows: int = PART_ROWS) -> DataFrame:
    """Return the buckets with more than ``part_rows`` rows, and how to split each one.

    ``core`` is the bucket's largest clique, ``core_parts`` is that clique's part count, and ``parts`` is the part
    count for the remaining rows. ``entries`` must have ``bucket``, ``node`` and ``clique`` (0 for none) columns.
    """
    bucket_sizes = (
        entries.groupBy("bucket")
        .agg(count("*").alias("rows"))
        .filter(col("rows") > part_rows)
    )
    clique_sizes = entries.filter("clique > 0").groupBy("bucket", "clique").count()
    largest_cliques = clique_sizes.groupBy("bucket").agg(
        F.max(struct("count", "clique")).alias("largest")
    )
    return bucket_sizes.join(largest_cliques, "bucket", "left").selectExpr(
        "bucket",
        "largest.clique AS core",
        f"int(ceil(largest.count / {part_rows})) AS core_parts",
        f"int(greatest(ceil((rows - coalesce(largest.count, 0)) / {part_rows}), 1)) AS parts",
    )


def replicate_to_tiles(entries: DataFrame, skewed_buckets: DataFrame) -> DataFrame:
    """Replicate each entry to all of its tiles, adding its ``part`` and the tile's ``low_part`` and ``high_part``."""
    joined = join_dimension(entries, skewed_buckets, "bucket", spread_by="node").fillna(
        {"parts": 1, "core_parts": 0}
    )
    hash_expr = "xxhash64(bucket, node)"
    replicated = joined.selectExpr(
        "*",
        f"int(IF(clique = core, parts + pmod({hash_expr}, core_parts), pmod({hash_expr}, parts))) AS part",
        "explode(sequence(0, IF(clique = core, parts, parts + core_parts) - 1)) AS partner",
    )
    return replicated.selectExpr(
        *entries.columns,
        "part",
        "least(part, partner) AS low_part",
        "greatest(part, partner) AS high_part",
    )


def map_tiles(
    tiled_entries: DataFrame,
    compare: Callable[[pa.RecordBatch, Iterator[Tile]], Batches],
    output_schema: str,
) -> DataFrame:
    """Call ``compare`` with each batch of complete tiles and an iterator over the tiles that contain a pair."""

    def iter_tiles(batch: pa.RecordBatch, bounds: np.ndarray) -> Iterator[Tile]:
        part, low_part, high_part = (
            batch[name].to_numpy() for name in ("part", "low_part", "high_part")
        )
        for tile_index in np.flatnonzero(np.diff(bounds) > 1):
            rows = np.arange(bounds[tile_index], bounds[tile_index + 1])
            if low_part[rows[0]] == high_part[rows[0]]:
                yield Tile(rows, rows, rows[:, None] < rows)
            else:
                is_low = part[rows] == low_part[rows]
                if 0 < is_low.sum() < len(rows):
                    yield Tile(rows[is_low], rows[~is_low], np.True_)

    return map_groups(
        tiled_entries,
        TILE_KEYS,
        lambda batch, bounds: compare(batch, iter_tiles(batch, bounds)),
        output_schema,
    )


class SpanningForest:
    """Union-find over a batch's nodes, so that a task emits at most one edge per node instead of all matching pairs."""

    _PENDING_LINKS = 1 << 18

    def __init__(self, nodes: np.ndarray):
        self._nodes, self._node_of_row = np.unique(nodes, return_inverse=True)
        self._roots = np.arange(len(self._nodes))
        self._pending: list[np.ndarray] = []
        self._pending_links = 0

    def link(self, tile: Tile, match_mask: np.ndarray) -> None:
        """Add an edge for each pair in the tile where the ``match_mask`` matrix is true."""
        left, right = match_mask.nonzero()
        if len(left):
            self._pending.append(np.array([tile.left[left], tile.right[right]]))
            self._pending_links += len(left)
            if self._pending_links > self._PENDING_LINKS:
                self._merge()

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the non-root nodes and their roots. A root is the minimum node in its tree."""
        self._merge()
        has_parent = self._roots != np.arange(len(self._roots))
        return self._nodes[has_parent], self._nodes[self._roots[has_parent]]

    def _merge(self) -> None:
        endpoints = self._roots[
            self._node_of_row[np.hstack([np.empty((2, 0), int), *self._pending])]
        ]
        self._pending, self._pending_links = [], 0
        while endpoints.size:
            np.minimum.at(self._roots, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents
            endpoints = self._roots[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]


def with_components(
    nodes: DataFrame, edges: DataFrame, persist: Materializer
) -> DataFrame:
    """Add ``root`` and ``component_id``: the minimum ``node`` and ``first_id`` reachable over the edges ``(a, b)``."""
    roots = connected_components(edges)
    nodes_with_root = persist(
        nodes.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))
    )
    components = nodes_with_root.groupBy("root").agg(
        F.min("first_id").alias("component_id"), count("*").alias("members")
    )
    joined = join_dimension(
        nodes_with_root,
        persist(components.filter("members > 1").drop("members")),
        "root",
        spread_by="node",
    )
    return joined.withColumn("component_id", coalesce("component_id", "first_id"))
