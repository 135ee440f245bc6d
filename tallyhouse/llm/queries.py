"""Queries that run the corpus operators on a directory of tables and return compact, comparable results."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
)

from tallyhouse.llm import (
    decontamination,
    embeddings,
    language,
    packing,
    repeats,
    secrets,
    sharding,
    simhash,
    toxicity,
    warc,
)
from tallyhouse.llm.columns import in_fold, text_bytes
from tallyhouse.llm.tokens import resolve_tokenizer_path
from tallyhouse.operators.layout import repartition_small_input
from tallyhouse.session import materialize, scratch_path
from tallyhouse.sources.filesystem import FileSystem

SHARDS = 16
TOKENIZER = "word_bpe_49k.json"

# DuckDB SQL equivalent of warc_revisits.
WARC_REVISITS_SQL = """
    WITH payloads AS (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
               min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id,
               payload_bytes >= 100 AND page_id IS DISTINCT FROM first_id AS is_revisit
        FROM pages
    )
    SELECT page_id, payload_bytes, payload_digest,
           IF(is_revisit, 'revisit', 'response') AS record_type, IF(is_revisit, first_id, NULL) AS refers_to
    FROM payloads
"""


def read_corpus_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``location``, repartitioning a small single-file table across the cores."""
    path = f"{location.rstrip('/')}/{name}.parquet"
    df = spark.read.parquet(path)
    return repartition_small_input(df) if FileSystem(spark, path).is_file(path) else df


def language_id(spark: SparkSession, location: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training for evaluation."""
    docs = read_corpus_table(spark, location, "documents")
    is_holdout = in_fold("doc_id", 4, 2)
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.filter(~is_holdout))
    )
    return predictions.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score"
    )


def secret_scan(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of its fixed-pattern matches.

    Fixed-pattern spans cover the full match, including an assignment's key. Spans are sorted by start, then kind.
    """
    kind_order = lit([*secrets.FIXED_SHAPES, secrets.HARD_TO_GUESS_KIND])

    def to_sortable_span(span: Column) -> Column:
        start = coalesce(span.shape_start, span.start)
        rank = array_position(kind_order, span.kind)
        label = concat_ws(":", span.kind, start, span.end)
        return struct(start.alias("start"), rank.alias("rank"), label.alias("label"))

    def format_spans(spans: Column) -> Column:
        return array_join(sort_array(transform(spans, to_sortable_span))["label"], ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    docs = read_corpus_table(spark, location, "documents")
    return secrets.scan_secrets(
        docs, secrets.SecretScanner(secrets.get_frequent_words(docs))
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secrets.FIXED_SHAPES
        ),
        sha2(format_spans(filter_by_kind(*secrets.FIXED_SHAPES)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
        array_max("secrets.guess_bits").alias("max_guess_bits"),
    )


def mixture_packing(spark: SparkSession, location: str) -> DataFrame:
    """Pack documents into sequences that match the corpus's source mixture, and return each piece's position."""
    pieces = packing.pack_documents(
        read_corpus_table(spark, location, "documents"),
        resolve_tokenizer_path(TOKENIZER),
    )
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def embedding_near_dedup(spark: SparkSession, location: str) -> DataFrame:
    """Return each vector's links to near duplicates with the same label, its group, and whether to keep it."""
    return embeddings.embedding_groups(read_corpus_table(spark, location, "embeddings"))


def balanced_shards(spark: SparkSession, location: str) -> DataFrame:
    """Assign documents to 16 shards balanced by byte size, with identical texts in the same shard."""
    docs = read_corpus_table(spark, location, "documents")
    return sharding.assign_shards(docs, SHARDS, content=crc32(text_bytes())).selectExpr(
        "doc_id",
        "size",
        "content AS text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def repeated_passages(spark: SparkSession, location: str) -> DataFrame:
    """Remove repeated passages, and return each document's removal counts and a digest of the remaining bytes."""
    return repeats.remove_repeats(
        read_corpus_table(spark, location, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def warc_revisits(spark: SparkSession, location: str) -> DataFrame:
    """Write pages to WARC archives with deduplicated payloads, then read them back and summarize each page."""
    archive_dir = scratch_path(spark, "archives")
    records = warc.build_response_records(
        read_corpus_table(spark, location, "pages"), datetime.now(UTC)
    )
    warc.write_archives(warc.deduplicate_payloads(records), archive_dir)
    headers = warc.read_archives(spark, archive_dir).selectExpr(
        *("page_id", "record_id", "record_type", "date", "payload_digest"),
        "bigint(length(payload)) AS payload_bytes",
        "sha2(payload, 256) AS sha256",
    )
    return warc.resolve_revisits(
        materialize(headers, "warc-headers"), ["payload_bytes", "sha256"]
    ).selectExpr(
        "page_id",
        "payload_bytes",
        "sha256 AS payload_digest",
        "record_type",
        "original.page_id AS refers_to",
    )


def toxicity_model(spark: SparkSession, location: str) -> toxicity.ToxicityModel:
    """Fit a toxicity model on the labelled documents, holding out a third of the labels for evaluation."""
    docs, labels = (
        read_corpus_table(spark, location, name) for name in ("documents", "labels")
    )
    return toxicity.fit_toxicity_model(docs, labels.filter(~_is_toxicity_holdout()))


def _is_toxicity_holdout() -> Column:
    return in_fold("doc_id", 3, 1)


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and nearest labelled examples."""
    scored = toxicity.score_toxicity(
        read_corpus_table(spark, location, "documents"), toxicity_model(spark, location)
    )
    return scored.select(
        "doc_id",
        _is_toxicity_holdout().alias("held_out"),
        "score",
        (col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        to_json("evidence").alias("evidence"),
    )


def benchmark_contamination(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark item count, highest similarity and evidence."""
    docs, benchmark = (
        read_corpus_table(spark, location, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_leaks(docs, benchmark).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "bigint(size(leaks)) AS n_items",
        "coalesce(array_max(transform(leaks, leak -> 1 - leak.edits / leak.item_words)), 0) AS similarity",
        "to_json(leaks) AS evidence",
    )


def simhash_near_dedup(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the lowest id in its near-duplicate group."""
    groups = simhash.simhash_groups(read_corpus_table(spark, location, "documents"))
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )
