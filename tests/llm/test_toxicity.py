"""Tests for block-max search against brute-force dot products, and held-out toxicity scores. Toxic terms are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.kernels.block_max import BlockMaxIndex, SparseRows
from tallyhouse.llm.queries import read_corpus_table, toxicity_scores
from tallyhouse.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from tests.llm.support import sort_rows, edge_case_texts, generate_text, table
from tests.support.compare import get_query_plan

INSULTS = "snorg flumph wazzle grobnik yarx quonk".split()
LABEL_SCHEMA = "doc_id long, toxic int"


def make_document_text(doc_id: int) -> str:
    """Generate deterministic text, adding a few toxic terms when ``doc_id`` is a multiple of five."""
    rng = random.Random(doc_id)
    words = generate_text(doc_id, 80).split()
    words += rng.choices(INSULTS, k=0 if doc_id % 5 else rng.randint(2, 5))
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def model(spark):
    docs_df = table(
        spark,
        [(doc_id, make_document_text(doc_id)) for doc_id in range(600)]
        + edge_case_texts(1000),
    )
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    labels += [
        (0, 0),
        (1, 0),
        (2, None),
        (None, 1),
        (9999, 1),
        (1000, 0),
        (1005, 0),
        (1006, 0),
    ]
    return fit_toxicity_model(
        docs_df, table(spark, labels, LABEL_SCHEMA), max_examples=200
    )


@pytest.mark.parametrize("k", [1, 7, 5000])
def test_block_max_search_returns_exact_top_k_and_prunes_blocks(k):
    rng = np.random.default_rng(k)
    # Small integers keep the sums exact and produce many ties.
    matrix = rng.geometric(0.5, (2000, 40)) * (rng.random((2000, 40)) < 0.05) * 1.0
    index = BlockMaxIndex(
        SparseRows(*matrix.nonzero(), matrix[matrix > 0]), 41, block_rows=8
    )
    scored_block_counts = []
    for _ in range(60):
        terms = np.sort(rng.choice(40, rng.integers(1, 8), replace=False))
        weights = rng.integers(1, 4, len(terms)) * 1.0
        dot_products = matrix[:, terms] @ weights
        top_k = np.argsort(-dot_products, kind="stable")[
            : min(k, np.count_nonzero(dot_products))
        ]
        actual = index.nearest(terms, weights, k)
        assert (actual.rows.tolist(), actual.scores.tolist()) == (
            top_k.tolist(),
            dot_products[top_k].tolist(),
        )
        scored_block_counts.append(actual.scored_blocks)
    assert k > 2000 or np.mean(scored_block_counts) < 250 / 4
    assert len(index.nearest(np.array([40]), np.ones(1), k).rows) == 0


def test_model_caps_examples_and_computes_idf_over_full_corpus(model):
    terms = model.terms.to_pylist()
    assert set(terms[: len(INSULTS)]) == set(INSULTS) and len(model.example_ids) <= 200
    doc_frequency = sum(
        "snorg" in make_document_text(doc_id).split() for doc_id in range(600)
    )
    assert model.idf[terms.index("snorg")] == pytest.approx(
        1 + np.log((1 + 600 + len(edge_case_texts(0))) / (1 + doc_frequency))
    )


def test_evidence_lists_examples_with_highest_cosine_similarity(model):
    def compute_tfidf(doc_id: int) -> np.ndarray:
        counts = np.array(
            [
                make_document_text(doc_id).split().count(term)
                for term in model.terms.to_pylist()
            ]
        )
        weights = (counts > 0) * (1 + np.log(counts.clip(1))) * model.idf
        return weights / (np.linalg.norm(weights) or 1)

    evidence = model.judge(pa.array([make_document_text(505)]))[0]["evidence"].as_py()
    cosines = {
        doc_id: compute_tfidf(doc_id) @ compute_tfidf(505)
        for doc_id in model.example_ids.tolist()
        if doc_id < 600
    }
    assert [neighbor["cosine"] for neighbor in evidence] == pytest.approx(
        sorted(cosines.values())[:-4:-1]
    )
    assert all(
        neighbor["toxic"]
        and neighbor["cosine"] == pytest.approx(cosines[neighbor["example_id"]])
        for neighbor in evidence
    )


def test_drops_unseen_toxic_documents_and_keeps_clean_and_edge_case_rows(
    cluster, model
):
    clean_rows = [
        (doc_id, make_document_text(doc_id)) for doc_id in range(400, 600) if doc_id % 5
    ] + edge_case_texts(1000)
    toxic_rows = [(doc_id, make_document_text(doc_id)) for doc_id in range(400, 600, 5)]
    toxic_rows.append((2000, "ba ke " * 300_000 + "SNORG,flumph… yarx"))
    filtered_df = drop_toxic(table(cluster, clean_rows + toxic_rows), model)
    assert sort_rows(filtered_df.collect()) == sort_rows(
        table(cluster, clean_rows).collect()
    )
    assert "Exchange" not in get_query_plan(filtered_df)


@pytest.mark.parametrize(
    "labels, low, high",
    [([], 0.5, 0.5), ([(1, 0), (2, 0)], 0, 0.2), ([(1, 1), (2, 1)], 0.8, 1)],
)
def test_score_is_constant_when_trained_on_fewer_than_two_classes(
    spark, labels, low, high
):
    docs_df = table(spark, [(1, "one text"), (2, None)])
    degenerate_model = fit_toxicity_model(docs_df, table(spark, labels, LABEL_SCHEMA))
    (score,) = {
        row.score for row in score_toxicity(docs_df, degenerate_model).collect()
    }
    assert low <= score <= high


def test_empty_input_produces_no_scores(cluster, model):
    assert score_toxicity(table(cluster, []), model).collect() == []


def test_held_out_sample_documents_get_calibrated_scores(spark, sample_location):
    labels_df = read_corpus_table(spark, sample_location, "labels")
    held_out_df = (
        toxicity_scores(spark, sample_location)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    metric_exprs = (
        "avg(int(predicted = toxic))",
        "avg(pow(score - toxic, 2)) / var_pop(toxic)",
        "avg(score - toxic)",
    )
    accuracy, normalized_mse, bias = held_out_df.selectExpr(*metric_exprs).first()
    assert accuracy > 0.93 and normalized_mse < 0.4 and abs(bias) < 0.05
