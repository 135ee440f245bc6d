"""Tests for SimHash fingerprints against naive bit counting, and clustering against brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tallyhouse.llm.kernels import spacing
from tallyhouse.llm.kernels.golay import fuzzy_keys, nearby_indices
from tallyhouse.llm.queries import simhash_near_dedup
from tallyhouse.llm.simhash import drop_near_duplicates, link_fingerprints, simhash
from tests.llm.support import (
    sort_rows,
    reference_component_roots,
    edge_case_texts,
    generate_text,
    table,
)


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_cluster_roots(
    fingerprints: list[int], max_distance: int = 2
) -> list[int]:
    pairs = combinations(enumerate(fingerprints), 2)
    edges = (
        (i, j)
        for (i, a), (j, b) in pairs
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    )
    return reference_component_roots(len(fingerprints), edges)


def flips(bits) -> int:
    return sum(-(1 << bit) if bit == 63 else 1 << bit for bit in bits)


def test_fingerprints_are_independent_of_block_boundaries(monkeypatch):
    monkeypatch.setattr(spacing, "BLOCK_BYTES", 4)
    rng = random.Random(0)
    for size in range(120):
        text = "".join(
            rng.choices([*" \t\n\x0b\x0c\r\x1c\u00a0aBÉ", "word", "😀"], k=size)
        )
        assert simhash(text.encode()) == reference_simhash(text)


def test_each_word_has_one_or_six_nearby_golay_codewords():
    counts = [len(set(row)) for row in nearby_indices(np.arange(2048)).tolist()]
    assert (counts.count(1), counts.count(6)) == (1 + 23 + 253, 1771)


@pytest.mark.parametrize("distance", [1, 2, 3, 5])
def test_fingerprints_within_hamming_distance_always_share_a_key(distance):
    rng = random.Random(distance)
    flip_patterns = [rng.sample(range(64), distance) for _ in range(3000)]
    flip_patterns += list(combinations(range(64), min(distance, 2))) * 3
    originals = np.array([rng.getrandbits(64) - 2**63 for _ in flip_patterns])
    keys, flipped_keys = (
        set(zip(*(column.tolist() for column in fuzzy_keys(fingerprints, distance))))
        for fingerprints in (
            originals,
            originals ^ np.array(list(map(flips, flip_patterns))),
        )
    )
    assert {row for row, _ in keys & flipped_keys} == set(range(len(flip_patterns)))


@pytest.mark.parametrize("max_distance", [2, 3])
def test_chain_and_dense_cluster_components_match_reference(cluster, max_distance):
    rng = random.Random(0)
    fingerprints = [rng.getrandbits(63) for _ in range(100)]
    fingerprints += [
        fingerprints[0] ^ flips(range(64 - 2 * step, 64)) for step in range(12)
    ] + [fingerprints[1] ^ flips([0, 30, 60])]
    fingerprints += [
        fingerprints[2] ^ flips(rng.sample(range(0, 64, 4), 3)) for _ in range(150)
    ] + [fingerprints[3]] * 100
    rng.shuffle(fingerprints)
    fingerprints_df = cluster.createDataFrame(
        enumerate(fingerprints), "doc_id long, fingerprint long"
    )
    actual = (
        link_fingerprints(fingerprints_df, max_distance, part_rows=16)
        .select("doc_id", "component_id")
        .collect()
    )
    assert sorted(map(tuple, actual)) == list(
        enumerate(reference_cluster_roots(fingerprints, max_distance))
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    long_text = generate_text("long", 50_000)
    return [
        (3, long_text),
        (2, long_text.upper().replace(" ", "\n")),
        (1, f"{long_text} one more"),
        (None, long_text),
        *edge_case_texts(10),
    ]


def test_assigns_fingerprint_and_component_to_every_edge_case_row(
    spark, tmp_path, rows
):
    table(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    fingerprints = [reference_simhash(text) for _, text in rows]
    roots = reference_cluster_roots(fingerprints)
    doc_ids_by_root = {
        root: [
            doc_id
            for (doc_id, _), doc_root in zip(rows, roots)
            if doc_root == root and doc_id
        ]
        for root in roots
    }
    component_ids = (min(doc_ids_by_root[root], default=None) for root in roots)
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for (doc_id, _), fingerprint, component_id in zip(
            rows, fingerprints, component_ids
        )
    ]
    assert sort_rows(simhash_near_dedup(spark, str(tmp_path)).collect()) == sort_rows(
        expected
    )
    assert roots[:4] == [0] * 4


def test_deduplication_keeps_exactly_one_row_per_component(sieving_cluster, rows):
    deduplicated_df = drop_near_duplicates(table(sieving_cluster, rows))
    expected = {
        rows[2],
        (10, None),
        *(row for row in edge_case_texts(10) if (row[1] or "").strip()),
    }
    assert sort_rows(deduplicated_df.collect()) == sort_rows(
        table(sieving_cluster, expected).collect()
    )


def test_empty_input_produces_no_rows(spark):
    assert drop_near_duplicates(table(spark, [])).collect() == []
