"""Tests for byte-level CNN gradients and language predictions on held-out and edge-case texts."""

import numpy as np
import pytest

from tallyhouse.llm.kernels import byte_cnn
from tallyhouse.llm.language import fit_language_model, identify_languages
from tallyhouse.llm.queries import language_id, read_corpus_table
from tests.llm.support import sort_rows, edge_case_texts, generate_text, table
from tests.support.compare import get_query_plan

# Synthetic languages. The first two share an alphabet and differ only in letter order.
LANGUAGES = {
    "ab": "ka to mi su".split(),
    "ba": "ak ot im us".split(),
    "cy": "жи ло да ну".split(),
}
LABELLED_DOCUMENT_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, generate_text(i, 60, LANGUAGES[lang]), lang)
        for i, lang in enumerate(list(LANGUAGES) * 20)
    ]
    invalid_rows = [
        (None, None, "xx"),
        (100, "123 456", "xx"),
        (101, "unlabelled", None),
    ]
    return fit_language_model(
        table(spark, rows + invalid_rows, LABELLED_DOCUMENT_SCHEMA),
        steps_per_language=40,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    data = rng.integers(0, 40, 512).astype(np.uint8)
    labels = np.array([0, 1, 2, 1])
    trained = byte_cnn.train(
        data, np.arange(0, 513, 128), labels, filters_per_width=2, steps=2, seed=0
    )
    network = byte_cnn.ByteCnn(*(param.astype(float) for param in trained))
    windows = data.reshape(4, 128)
    assert np.count_nonzero(network.filters, axis=0).tolist() == [
        16,
        16,
        24,
        24,
        40,
        40,
    ]

    def compute_loss(cnn: byte_cnn.ByteCnn) -> float:
        return -np.log(cnn.probabilities(windows)[np.arange(4), labels]).mean()

    for name, param, gradient in zip(
        network._fields, network, network.gradients(windows, labels)
    ):
        perturbation = 1e-7 * rng.normal(size=param.shape) * (param != 0)
        loss_delta = compute_loss(
            network._replace(**{name: param + perturbation})
        ) - compute_loss(network)
        assert loss_delta == pytest.approx((gradient * perturbation).sum(), rel=1e-3)


def test_training_ignores_rows_without_label_or_letters(model):
    assert model.languages == ("ab", "ba", "cy")


def test_long_text_prediction_aggregates_all_windows(cluster, model):
    text = (
        generate_text(1, 100_000, LANGUAGES["ab"])
        + " "
        + generate_text(2, 300_000, LANGUAGES["ba"])
    )
    rows = [
        (1, text),
        (2, generate_text(3, 8, LANGUAGES["ab"])),
        (3, generate_text(4, 3, LANGUAGES["cy"])),
    ]
    long_doc, *short_docs = sorted(
        identify_languages(table(cluster, rows), model).collect()
    )
    assert (long_doc.lang_pred, long_doc.score) == ("ba", pytest.approx(0.75, abs=0.03))
    assert [row.lang_pred for row in short_docs] == ["ab", "cy"]


def test_predicts_every_edge_case_row_without_shuffle(cluster, model):
    rows = [*edge_case_texts(0), (20, "42 + 7 = 49 😀")]
    predictions_df = identify_languages(table(cluster, rows), model)
    actual = predictions_df.collect()
    assert sort_rows(
        (row.doc_id, row.lang_pred == "und") for row in actual
    ) == sort_rows(
        (doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text in rows
    )
    assert all(
        0 <= row.score <= 1 and (row.score == 0) == (row.lang_pred == "und")
        for row in actual
    )
    assert "Exchange" not in get_query_plan(predictions_df)


def test_model_fit_on_empty_input_predicts_undetermined(cluster):
    empty_df = table(cluster, [], LABELLED_DOCUMENT_SCHEMA)
    untrained_model = fit_language_model(empty_df)
    assert identify_languages(empty_df, untrained_model).collect() == []
    assert sort_rows(
        identify_languages(table(cluster, [(1, "word")]), untrained_model).collect()
    ) == [(1, "und", 0.0)]


def test_identifies_language_of_held_out_documents(spark, sample_location):
    docs_df = read_corpus_table(spark, sample_location, "documents")
    held_out_df = (
        language_id(spark, sample_location).filter("held_out").join(docs_df, "doc_id")
    )
    count, accuracy = held_out_df.selectExpr(
        "count(*)", "avg(int(lang = lang_pred))"
    ).first()
    assert 0.2 < count / docs_df.count() < 0.3
    assert accuracy > 0.98
