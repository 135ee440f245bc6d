"""Build training sequences from raw documents: drop toxic, duplicate and contaminated ones, redact secrets, and pack.

Each stage takes the Spark session, the previous stage's output, and the directory of the corpus tables.
Every stage except the last preserves the document schema.

    spark-submit corpus_pipeline.py --input corpus --output prepared
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from tallyhouse.llm import decontamination, packing, secrets, simhash, toxicity
from tallyhouse.llm.queries import TOKENIZER, read_corpus_table, toxicity_model
from tallyhouse.llm.tokens import resolve_tokenizer_path
from tallyhouse.session import build_session, scratch_path, write_and_reopen
from tallyhouse.sources.filesystem import FileSystem


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by their nearest labelled examples; null and empty texts score low."""
    return toxicity.drop_toxic(docs, toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash distance, keeping the lowest id in each cluster. All blank texts form one cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing an exact or fuzzy match of a benchmark item; null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars`` for modified texts; no documents are dropped."""
    return secrets.redact_secrets(
        docs,
        secrets.SecretScanner(secrets.get_frequent_words(docs)),
        length_column="n_chars",
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document chunks with their token ids, assigned to sequences that each reflect the source mixture."""
    return packing.pack_documents(docs, resolve_tokenizer_path(TOKENIZER)).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scans", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a corpus. Each output is materialized, so executor loss only reruns one stage's tasks.

    An output is deleted once the next is fully written, so the scratch directory holds at most two.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_path = None
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        docs = write_and_reopen(stage(spark, docs, sf_dir), path)
        if previous_path:
            FileSystem(spark, previous_path).delete(previous_path)
        previous_path = path
    return docs


def prepare(spark: SparkSession, location: str, output: str) -> dict[str, int]:
    """Write each stage's output and the training ``sequences`` as tables under ``output``; return their row counts.

    A table is renamed to its final path only once fully written, so an interrupted job resumes after its last
    completed stage. A modified corpus needs a new ``output``, and one from a different directory is rejected.
    """
    fs = FileSystem(spark, output)
    marker_path = f"{output}/_prepared_from"
    docs = read_corpus_table(spark, location, "documents")
    source = FileSystem(spark, location).qualified(location)
    if not fs.exists(marker_path):
        fs.create_text(marker_path, source)
    elif (original_source := fs.read_text(marker_path)) != source:
        raise ValueError(
            f"{output} was prepared from {original_source}, not from {source}"
        )

    row_counts = {}
    for name, stage in [*STAGES, ("sequences", _assemble)]:
        path = f"{output}/{name}.parquet"
        if not fs.exists(path):
            temp_path = f"{output}/_{name}-{uuid.uuid4().hex}"
            stage(spark, docs, location).write.parquet(temp_path)
            if not fs.rename(temp_path, path):
                raise OSError(f"Cannot give {temp_path} its final name")
        docs = spark.read.parquet(path)
        row_counts[name] = docs.count()
    return row_counts


def _assemble(spark: SparkSession, pieces: DataFrame, location: str) -> DataFrame:
    return packing.assemble_sequences(pieces)


def main() -> None:
    """Prepare the corpus given on the command line and print each stage's row count."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "--input",
        required=True,
        help="folder of the documents, labels and benchmark tables",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="folder for the results; name it again to resume a job",
    )
    args = parser.parse_args()
    for name, row_count in prepare(
        build_session("corpus pipeline"), args.input, args.output
    ).items():
        print(f"{name}: {row_count} rows")


if __name__ == "__main__":
    main()
