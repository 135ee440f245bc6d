"""Tests for the pipeline stages from raw documents to sequences. The toxic terms and the credential are synthetic."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallyhouse.llm.queries import TOKENIZER
from tallyhouse.llm.tokens import resolve_tokenizer_path
from tallyhouse.session import materialize
from tests.llm.support import sort_rows, edge_case_texts, generate_text, table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = generate_text("item", 30)
CLEAN_DOCS = [(i, generate_text(i, 60)) for i in range(100)]
TOXIC_DOCS = [
    (i, f"{generate_text(i, 60)} snorg flumph wazzle") for i in range(100, 130)
]
DUPLICATE_DOCS = [(200, CLEAN_DOCS[0][1]), (201, CLEAN_DOCS[1][1].upper())]
CONTAMINATED_DOCS = [(300, f"{generate_text(300, 60)} {BENCHMARK_ITEM}")]
SECRET, REDACTED = (
    (400, f"{generate_text(400, 60)} password={value}")
    for value in ("00112233445566778899", "[REDACTED]")
)


def documents(spark, rows):
    rows_with_metadata = [
        (doc_id, text, None, f"src{doc_id % 3}" if doc_id else None, len(text or ""))
        for doc_id, text in rows
    ]
    return table(spark, rows_with_metadata, DOCUMENT_SCHEMA)


def write_corpus(spark, corpus_dir, rows, labels, items) -> str:
    documents(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    table(spark, items, "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def location(spark, tmp_path_factory) -> str:
    rows = [
        *CLEAN_DOCS,
        *TOXIC_DOCS,
        *DUPLICATE_DOCS,
        *CONTAMINATED_DOCS,
        SECRET,
        *edge_case_texts(500),
    ]
    labels = [(doc_id, int(doc_id >= 100)) for doc_id in range(125)]
    return write_corpus(
        spark, tmp_path_factory.mktemp("corpus"), rows, labels, [(1, BENCHMARK_ITEM)]
    )


def test_each_stage_returns_expected_rows_and_preserves_schema(spark, location):
    distinct_edge_cases = list(
        {(500, None), *(row for row in edge_case_texts(500) if (row[1] or "").strip())}
    )
    expected_by_stage = [
        [
            *CLEAN_DOCS,
            *DUPLICATE_DOCS,
            *CONTAMINATED_DOCS,
            SECRET,
            *edge_case_texts(500),
        ],
        [*CLEAN_DOCS, *CONTAMINATED_DOCS, SECRET, *distinct_edge_cases],
        [*CLEAN_DOCS, SECRET, *distinct_edge_cases],
        [*CLEAN_DOCS, REDACTED, *distinct_edge_cases],
    ]
    docs_df = spark.read.parquet(f"{location}/documents.parquet")
    for (name, stage), rows in zip(corpus_pipeline.STAGES, expected_by_stage):
        docs_df = materialize(stage(spark, docs_df, location), name)
        expected_df = documents(spark, rows)
        assert docs_df.dtypes == expected_df.dtypes, name
        assert sort_rows(docs_df.collect()) == sort_rows(expected_df.collect()), name


def test_sequences_contain_tokens_of_cleaned_documents(spark, location):
    segments = (
        corpus_pipeline.run(spark, location)
        .filter("doc_id < 500")
        .orderBy("doc_id", "start")
        .collect()
    )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for _, text in [*CLEAN_DOCS, REDACTED]
    ]
    assert np.frombuffer(
        b"".join(segment.ids for segment in segments), "<u4"
    ).tolist() == sum(expected, [])


def test_run_retains_only_latest_intermediate_output(
    spark, location, tmp_path, monkeypatch
):
    def record_scratch_listing(spark, docs_df, location):
        scratch_listings.append([path.name for path in tmp_path.iterdir()])
        return docs_df

    scratch_listings = []
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, record_scratch_listing) for name in "abcd"]
    )
    monkeypatch.setattr(
        corpus_pipeline, "scratch_path", lambda _, name: str(tmp_path / name)
    )
    record_scratch_listing(spark, corpus_pipeline.run(spark, location), location)
    assert scratch_listings == [[], ["a"], ["b"], ["c"], ["d"]]


def test_failed_job_resumes_after_last_completed_stage(
    spark, location, tmp_path, monkeypatch
):
    def fail_stage(spark, docs_df, location):
        return docs_df.filter("assert_true(doc_id <=> 0, 'broke off') IS NULL")

    stages = corpus_pipeline.STAGES
    failing_stages = [(name, fail_stage) for name, _ in corpus_pipeline.STAGES]
    output_path = str(tmp_path / "prepared")
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    with pytest.raises(Exception, match="broke off"):
        corpus_pipeline.prepare(spark, location, output_path)
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:])
    row_counts = corpus_pipeline.prepare(spark, location, output_path)

    assert (
        row_counts["simhash_near_dedup"] - len(CONTAMINATED_DOCS)
        == row_counts["benchmark_decontamination"]
        == row_counts["secret_scans"]
    )
    segments, sequences = (
        spark.read.parquet(f"{output_path}/{name}.parquet").collect()
        for name in ("packing", "sequences")
    )
    assert (
        sum(segment.length for segment in segments)
        == sum(sequence.tokens for sequence in sequences)
        > 0
    )
    with pytest.raises(ValueError, match="was prepared from"):
        corpus_pipeline.prepare(
            spark, write_corpus(spark, tmp_path / "other", [], [], []), output_path
        )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], [])).collect()
        == []
    )
