"""Pack documents into training sequences that each match a target mixture of sources.

Each source is a queue of its documents' tokens, in a deterministic pseudorandom order. Deficit round-robin decides
how many tokens each queue contributes to each sequence. Texts are tokenized once, and token ids are shuffled once.
"""

from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    exists,
    grouping,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)

from tallyhouse.llm.columns import sanitize_text
from tallyhouse.llm.kernels.arrays import (
    byte_sizes,
    flatten_bytes,
    sizes_to_offsets,
    iter_chunk_slices,
)
from tallyhouse.llm.kernels.round_robin import RoundRobin
from tallyhouse.llm.offsets import with_offset
from tallyhouse.llm.tasks import CHUNK_BYTES, Batches, map_batches, map_texts
from tallyhouse.llm.tokens import shared_encoder
from tallyhouse.session import materialize

SEQUENCE_TOKENS = 2048
END_ID = 1
PIECE_ID_TYPE = np.dtype("<u4")


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    targets: Mapping[str | None, float] | None = None,
    max_queues: int = 64,
) -> DataFrame:
    """Return one row per document piece, with ``doc_id``, ``source``, ``start``, ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` and ``ids`` (the piece's token ids as little-endian 32-bit integers).

    Every token belongs to exactly one piece, and every sequence but the last is full. ``targets`` maps sources to
    their share of each sequence. Other sources split the remainder by token count, so without targets every sequence
    matches the corpus distribution. A share of less than one token is met across several sequences. When a source is
    exhausted, its share is redistributed proportionally. Target sources and the ``max_queues`` largest other sources
    each get a dedicated queue, and all smaller sources share one.

    Null text is treated as empty and yields only ``end_id``. A null source is its own source. Duplicate rows are kept.
    """
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    id_type = shared_encoder(tokenizer_json, end_id).id_type

    def encode(texts: pa.Array) -> pa.Array:
        return shared_encoder(tokenizer_json, end_id).encode(texts)

    ids = map_texts(sanitize_text(), encode, "binary", 2 * CHUNK_BYTES)
    encoded = docs.select("doc_id", col("source").cast("string"), ids.alias("ids"))
    encoded = encoded.selectExpr(
        "*",
        f"length(ids) div {id_type.itemsize} AS doc_tokens",
        "xxhash64(ids) AS ids_hash",
    )
    encoded = materialize(encoded, "tokens")

    queue_id, schedule = _plan_queues(
        encoded, targets or {}, max_queues, sequence_tokens
    )
    key_cols = ["doc_id", "source", "ids_hash"]
    queued = with_offset(
        encoded.withColumn("queue", queue_id),
        "first",
        "queue",
        col("doc_tokens"),
        key_cols,
    )

    def split_documents(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in iter_chunk_slices(byte_sizes(batch["ids"]), CHUNK_BYTES):
                yield _split_into_pieces(batch[chunk], schedule, id_type)

    position_fields = (
        "start long, length long, doc_tokens long, sequence_id long, offset long"
    )
    return map_batches(
        queued,
        split_documents,
        f"doc_id {dict(encoded.dtypes)['doc_id']}, source string, {position_fields}, ids binary",
    )


def assemble_sequences(
    pieces: DataFrame, *, sequence_tokens: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with ``sequence_id``, ``tokens``, piece ``boundaries`` and the training ``ids``.

    The ids are padded to ``sequence_tokens`` unless the token count is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    padded_length = when(bit_count("tokens") == 1, col("tokens")).otherwise(
        sequence_tokens
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padding = lit(np.array(pad_id, PIECE_ID_TYPE).tobytes())
    padded = rpad(ids, (padded_length * PIECE_ID_TYPE.itemsize).cast("int"), padding)
    return sequences.select(
        "sequence_id",
        "tokens",
        col("pieces.offset").alias("boundaries"),
        padded.alias("ids"),
    )


def _plan_queues(
    encoded: DataFrame,
    targets: Mapping[str | None, float],
    max_queues: int,
    sequence_tokens: int,
) -> tuple[Column, RoundRobin]:
    """Return the queue id expression and the round-robin schedule. Smaller sources share the last queue."""
    if min(targets.values(), default=1) <= 0 or sum(targets.values()) > 1 + 1e-9:
        raise ValueError("Target shares must be positive and add up to 1 at most")
    is_target = exists(
        lit(list(targets)).cast("array<string>"), col("source").eqNullSafe
    )
    # The rollup adds a grand total row, which sorts first.
    sizes = encoded.rollup("source").agg(
        F.sum("doc_tokens").alias("tokens"), grouping("source").alias("is_total")
    )
    ranked = sizes.orderBy(desc("is_total"), is_target.desc(), desc("tokens"), "source")
    grand_total, *source_rows = ranked.take(1 + len(targets) + max_queues) or [None]

    queue_tokens = [row.tokens for row in source_rows]
    queue_tokens.append(grand_total.tokens - sum(queue_tokens) if grand_total else 0)
    target_shares = [targets.get(row.source) for row in source_rows] + [None]
    untargeted_tokens = sum(
        tokens for tokens, share in zip(queue_tokens, target_shares) if not share
    )
    remaining_share = max(1 - sum(filter(None, target_shares)), 0)
    default_shares = (
        remaining_share * (tokens / untargeted_tokens if untargeted_tokens else 1)
        for tokens in queue_tokens
    )
    shares = [share or default for share, default in zip(target_shares, default_shares)]
    queue_cases = (
        when(col("source").eqNullSafe(row.source), queue_id)
        for queue_id, row in enumerate(source_rows)
    )
    return coalesce(*queue_cases, lit(len(source_rows))), RoundRobin(
        queue_tokens, shares, sequence_tokens
    )


def _split_into_pieces(
    docs: pa.RecordBatch, schedule: RoundRobin, id_type: np.dtype
) -> pa.RecordBatch:
    """Split documents into pieces. Pieces are ordered and contiguous, so the id buffer only needs new offsets."""
    pieces = schedule.cut(
        *(docs[name].to_numpy() for name in ("queue", "first", "doc_tokens"))
    )
    ids = flatten_bytes(docs["ids"])[0].view(id_type).astype(PIECE_ID_TYPE)
    offsets = (sizes_to_offsets(pieces.length) * PIECE_ID_TYPE.itemsize).astype(
        np.int32
    )
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(pieces.document),
            "source": docs["source"].take(pieces.document),
            "start": pieces.start,
            "length": pieces.length,
            "doc_tokens": docs["doc_tokens"].take(pieces.document),
            "sequence_id": pieces.window,
            "offset": pieces.offset,
            "ids": pa.Array.from_buffers(
                pa.binary(),
                len(pieces.start),
                [None, *map(pa.py_buffer, (offsets, ids))],
            ),
        }
    )
