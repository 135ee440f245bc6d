"""Tests for embedding grouping against brute-force pairwise cosine similarity."""

import numpy as np
import pytest

from tallyhouse.llm import embeddings
from tallyhouse.llm.embeddings import embedding_groups
from tallyhouse.llm.kernels.quantizer import (
    fit_quantizer,
    learn_rotation,
    normalize_rows,
)
from tests.llm.support import sort_rows, reference_component_roots, table

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def make_similar_vectors(
    vectors: np.ndarray, cosines: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize_rows(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return vectors * cosines[:, None] + orthogonal * np.sqrt(1 - cosines**2)[:, None]


def reference_adjacency_matrix(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(labels), dtype=bool)
    )


def collect_embedding_groups(
    spark, vectors: np.ndarray, labels: np.ndarray, **kwargs
) -> list:
    rows = zip(range(len(labels)), vectors.tolist(), labels.tolist())
    return sorted(
        embedding_groups(table(spark, rows, VECTOR_SCHEMA), **kwargs).collect()
    )


def test_learned_rotation_reduces_quantization_error_and_bits_are_balanced():
    rng = np.random.default_rng(0)
    sample = normalize_rows(
        rng.normal(size=(1000, 16)) * np.geomspace(1, 0.05, 16) + 0.3
    )
    centered = sample - sample.mean(axis=0)
    initial, learned = (
        centered @ learn_rotation(centered, np.random.default_rng(1), steps)
        for steps in (0, 30)
    )
    assert np.allclose(
        np.linalg.norm(learned, axis=1), np.linalg.norm(centered, axis=1)
    )
    assert (
        np.square(np.sign(learned) - learned).sum()
        < np.square(np.sign(initial) - initial).sum()
    )
    bit_frequencies = (
        centered @ fit_quantizer(sample, 0.93, 8, 0.99, seed=0).planes > 0
    ).mean(axis=0)
    assert 0.35 < bit_frequencies.min() and bit_frequencies.max() < 0.65


@pytest.mark.parametrize("dimensions, key_bits", [(64, 8), (64, 22), (300, 14)])
def test_long_hash_keys_maintain_recall_on_held_out_pairs(dimensions, key_bits):
    rng = np.random.default_rng(0)
    sample, held_out = np.split(normalize_rows(rng.normal(size=(2000, dimensions))), 2)
    quantizer = fit_quantizer(sample, 0.93, key_bits, 0.99, seed=0)
    neighbors = make_similar_vectors(held_out, np.full(1000, 0.93), rng)
    hamming_distances = np.bitwise_count(
        quantizer.encode(held_out) ^ quantizer.encode(neighbors)
    )
    assert quantizer.key_bits == key_bits
    within_radius = (
        hamming_distances[:, : quantizer.sketch_keys].sum(axis=1) <= quantizer.radius
    )
    assert np.mean((hamming_distances.min(axis=1) == 0) & within_radius) > 0.97


def test_links_pairs_just_above_threshold_once_and_none_below(spark, monkeypatch):
    # Force the key length used for millions of vectors, which needs more hash tables than a sketch covers.
    monkeypatch.setattr(embeddings, "_LEAST_KEY_BITS", 16)
    rng = np.random.default_rng(0)
    base_vectors = normalize_rows(rng.normal(size=(1500, 64)) + 0.4)
    vectors = np.vstack(
        [
            base_vectors,
            3 * make_similar_vectors(base_vectors, rng.uniform(0.92, 0.94, 1500), rng),
        ]
    )
    labels = np.tile(np.arange(1500) % 3, 2)
    actual = np.array(
        [
            row.n_links
            for row in collect_embedding_groups(spark, vectors, labels, sample_size=500)
        ]
    )
    expected = reference_adjacency_matrix(vectors, labels).sum(axis=1)
    assert (actual <= expected).all()
    assert actual.sum() / expected.sum() > 0.97


def test_dense_cluster_with_duplicates_and_chain_match_reference(cluster):
    rng = np.random.default_rng(1)
    # The last vector is too far from the center to join the clique, but is similar to all of its members.
    cosines = np.array([0.999] * 119 + [0.975])
    dense_cluster = make_similar_vectors(
        np.tile(normalize_rows(rng.normal(size=(1, 32))), (120, 1)), cosines, rng
    )
    angles = np.arange(10)[:, None] * 0.2
    chain = np.hstack([np.cos(angles), np.sin(angles), np.zeros((10, 30))])
    vectors = np.vstack(
        [
            rng.normal(size=(150, 32)),
            dense_cluster,
            dense_cluster[:3].repeat(20, axis=0),
            chain,
        ]
    )
    labels = (np.arange(len(vectors)) % 11 == 1) & (np.arange(len(vectors)) < 330)
    adjacency = reference_adjacency_matrix(vectors, labels)
    roots = reference_component_roots(len(vectors), zip(*adjacency.nonzero()))
    expected = [
        (vec_id, adjacency[vec_id].sum(), root, vec_id == root)
        for vec_id, root in enumerate(roots)
    ]
    assert (
        list(
            map(
                tuple,
                collect_embedding_groups(
                    cluster, vectors, labels.astype(int), part_rows=16
                ),
            )
        )
        == expected
    )


def test_dominant_cluster_does_not_reduce_key_bits(spark, monkeypatch):
    rng, quantizers = np.random.default_rng(2), []
    monkeypatch.setattr(
        embeddings,
        "fit_quantizer",
        lambda *args: quantizers.append(fit_quantizer(*args)) or quantizers[0],
    )
    vectors = np.vstack([rng.normal(1, 0.02, (950, 16)), rng.normal(size=(50, 16))])
    actual = collect_embedding_groups(spark, vectors, np.zeros(1000, int))
    assert [row.n_links for row in actual] == reference_adjacency_matrix(
        vectors, np.zeros(1000)
    ).sum(axis=1).tolist()
    assert quantizers[0].key_bits == 8


def test_invalid_rows_have_no_links(cluster):
    valid_rows = [
        (1, [1.0, 2.0], 0),
        (2, [1e300, 2.1e300], 0),
        (2, [1e300, 2.1e300], 0),
        (3, [1.0, 2.0, 0.0], 0),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    invalid_rows = [
        (vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors, 10)
    ]
    invalid_rows += [
        (30, [1.0, 2.0], None),
        (31, [1.0, 2.0], None),
        (None, [1.0, 2.0], 0),
    ]
    expected = [(1, 2, 1, True), (2, 2, 1, False), (2, 2, 1, False), (3, 0, 3, True)]
    expected += [(vec_id, 0, vec_id, True) for vec_id, _, _ in invalid_rows]
    assert sort_rows(
        embedding_groups(
            table(cluster, valid_rows + invalid_rows, VECTOR_SCHEMA)
        ).collect()
    ) == sort_rows(expected)


@pytest.mark.parametrize("rows", [[], [(5, [2.0], 1)]])
def test_handles_empty_and_single_row_inputs(spark, rows):
    assert sort_rows(embedding_groups(table(spark, rows, VECTOR_SCHEMA)).collect()) == [
        (5, 0, 5, True)
    ] * len(rows)
