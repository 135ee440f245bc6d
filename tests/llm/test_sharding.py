"""Tests for the largest differencing method (Karmarkar-Karp) against a textbook reference, and for shard invariants."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallyhouse.llm.kernels.differencing import largest_differencing
from tallyhouse.llm.queries import balanced_shards, read_corpus_table
from tallyhouse.llm.sharding import assign_shards, write_shards
from tests.llm.support import sort_rows, edge_case_texts, generate_text, table


def shard_sizes(rows: list, group_col: str = "content") -> list[int]:
    """Return ascending shard sizes in bytes, asserting that slots are contiguous and no group spans shards."""
    slots_by_shard = defaultdict(list)
    shard_by_group = {}
    sizes = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        sizes[row.shard] += row.size
        assert shard_by_group.setdefault(row[group_col] or "", row.shard) == row.shard
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sorted(sizes.values())


@pytest.mark.parametrize("bins", [1, 2, 3, 16])
def test_bin_sums_match_reference_differencing(bins):
    weights = random.Random(bins).sample(range(10**9), 200)
    partial_sums = [[weight] + [0] * (bins - 1) for weight in weights]
    while len(partial_sums) > 1:
        partial_sums.sort(key=lambda sums: max(sums) - min(sums))
        partial_sums.append(
            [
                a + b
                for a, b in zip(
                    sorted(partial_sums.pop()), sorted(partial_sums.pop(), reverse=True)
                )
            ]
        )
    assert sorted(
        np.bincount(largest_differencing(weights, [0] * bins), weights)
    ) == sorted(partial_sums[0])


def test_differencing_outperforms_greedy_and_balances_initial_loads():
    weights = [8, 7, 6, 5, 4]
    assert sorted(np.bincount(largest_differencing(weights, [0, 0]), weights)) == [
        14,
        16,
    ]
    assert largest_differencing([5, 3], [2, 5, 0]).tolist() == [2, 0]


def test_multiple_batches_balance_groups_larger_than_one_batch(cluster):
    rows = [(i, generate_text(i, 1 + i % 30)) for i in range(1500)]
    rows += [(i, generate_text(i % 2, 14)) for i in range(1500, 2250)]
    assignments = assign_shards(table(cluster, rows), 4, groups_per_hand=100).collect()
    sizes = shard_sizes(assignments)
    assert len(sizes) == 4 and sizes[-1] - sizes[0] <= 2
    repartitioned_assignments = assign_shards(
        table(cluster, rows).repartition(5), 4, groups_per_hand=100
    ).collect()
    assert sort_rows(repartitioned_assignments) == sort_rows(assignments)


def test_assigns_edge_case_rows_and_isolates_oversized_document(cluster):
    rows = [
        *edge_case_texts(0),
        (20, generate_text(0, 300_000)),
        *((i, generate_text(i, 9)) for i in range(30, 200)),
    ]
    assignments = assign_shards(table(cluster, rows), 3).collect()
    assert sort_rows(row[:3] for row in assignments) == sort_rows(
        (*row, len((row[1] or "").encode()) + 1) for row in rows
    )
    low, high, oversized = shard_sizes(assignments)
    assert high - low <= 2 and oversized == len(generate_text(0, 300_000)) + 1


def test_written_shards_colocate_rows_by_custom_group_key(spark, tmp_path):
    docs_df = table(spark, [(i, f"site{i % 9} {i}") for i in range(90)])
    write_shards(
        assign_shards(docs_df, 3, group=col("doc_id") % 9), str(tmp_path / "shards")
    )
    written_rows = (
        spark.read.parquet(str(tmp_path / "shards"))
        .selectExpr("*", "doc_id % 9 AS site")
        .collect()
    )
    assert len(written_rows) == 90 and len(shard_sizes(written_rows, "site")) == 3


def test_empty_input_produces_no_assignments(cluster):
    assert assign_shards(table(cluster, []), 16).collect() == []


def test_sample_corpus_shards_are_balanced_within_ten_bytes(spark, sample_location):
    texts = {
        row.doc_id: row.text.encode()
        for row in read_corpus_table(spark, sample_location, "documents").collect()
    }
    assignments = balanced_shards(spark, sample_location).collect()
    assert sorted(row[:4] for row in assignments) == sorted(
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes")
        for doc_id, text in texts.items()
    )
    sizes = shard_sizes(assignments, "text_crc32")
    assert len(sizes) == 16 and sizes[-1] - sizes[0] < 10
