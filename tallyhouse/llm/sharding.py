"""Assign documents to shards of nearly equal byte size without splitting groups, using Karmarkar-Karp differencing.

Like the differencing algorithm itself, the jobs handle the largest imbalances first. Heavy groups are assigned first.
Light groups are hash-partitioned into batches, and one task balances each batch against its share of the imbalance
left by the heavy groups. One batch is reserved for a final pass that balances the exact shard totals.
"""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    pmod,
    sha2,
    unhex,
    xxhash64,
)

from tallyhouse.llm.columns import text_bytes
from tallyhouse.llm.kernels.differencing import largest_differencing
from tallyhouse.llm.offsets import with_offset
from tallyhouse.llm.tasks import prepare_workers
from tallyhouse.operators.joins import join_dimension
from tallyhouse.session import Materializer, materialize, workspace

GROUPS_PER_BATCH = 8192
# A batch can balance groups that weigh up to this fraction of its contribution to a single shard.
_LIGHT_SHARE = 1 / 4


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    *,
    group: Column | None = None,
    content: Column | None = None,
    groups_per_hand: int = GROUPS_PER_BATCH,
) -> DataFrame:
    """Return ``doc_id``, ``content``, ``size``, ``shard`` and ``slot`` for every row, including duplicates.

    ``size`` is the text's UTF-8 byte length plus one for a separator. Rows with the same ``group`` (default: the
    text) share a shard; null is treated as empty. A group larger than the average shard gets a dedicated shard, and
    the remaining shards are balanced. Slots are consecutive from 0, in a deterministic pseudorandom order.
    ``content`` (default: the text) is passed through. Ties are broken by hash, so the result does not depend on
    partitioning.
    """
    if num_shards < 1:
        raise ValueError(f"There must be at least one shard, not {num_shards}")
    group_key = (
        text_bytes() if group is None else coalesce(group.cast("string"), lit(""))
    )
    keyed_docs = docs.select(
        "doc_id",
        (col("text") if content is None else content).alias("content"),
        (length(text_bytes()).cast("long") + 1).alias("size"),
        unhex(sha2(group_key, 256)).substr(1, 16).alias("group"),
    )
    keyed_docs = materialize(keyed_docs, "shard-members")
    with workspace(docs.sparkSession, "sharding") as persist:
        groups = persist(keyed_docs.groupBy("group").agg(F.sum("size").alias("weight")))
        batch_size = max(groups_per_hand, math.ceil(4 * num_shards / _LIGHT_SHARE))
        assignments = materialize(
            _place(groups, num_shards, batch_size, persist).select("group", "shard"),
            "shard-groups",
        )
    sharded_docs = materialize(
        join_dimension(
            keyed_docs, assignments, "group", spread_by="doc_id", how="inner"
        ),
        "sharded",
    )
    return with_offset(sharded_docs, "slot", "shard", lit(1), ["doc_id", "group"]).drop(
        "group"
    )


def write_shards(sharded_docs: DataFrame, output_dir: str) -> None:
    """Write the result of :func:`assign_shards` as Parquet, with a new directory per shard, sorted by slot."""
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(output_dir)


def _place(
    groups: DataFrame, num_shards: int, batch_size: int, persist: Materializer
) -> DataFrame:
    """Assign a ``shard`` to each (``group``, ``weight``) row. At most half are heavy, so the recursion terminates."""
    num_groups, total_weight = groups.agg(count("*"), F.sum("weight")).first()
    num_batches = max(1, math.ceil(num_groups / batch_size))
    batched_groups = groups.withColumn(
        "hand", pmod(xxhash64("group"), lit(num_batches))
    )
    if num_batches == 1:
        return persist(_assign_by_differencing(batched_groups, [0] * num_shards))
    is_heavy = col("weight") > _LIGHT_SHARE * total_weight / (num_batches * num_shards)
    assignments, light_groups = _place(
        groups.filter(is_heavy), num_shards, batch_size, persist
    ), batched_groups.filter(~is_heavy)
    loads_per_batch = [
        load // (num_batches - 1) for load in _get_shard_loads(assignments, num_shards)
    ]
    assignments = assignments.union(
        persist(
            _assign_by_differencing(light_groups.filter("hand > 0"), loads_per_batch)
        )
    )
    return assignments.union(
        persist(
            _assign_by_differencing(
                light_groups.filter("hand = 0"),
                _get_shard_loads(assignments, num_shards),
            )
        )
    )


def _assign_by_differencing(
    batched_groups: DataFrame, initial_loads: list[int]
) -> DataFrame:
    def assign_batch(batch: pa.Table) -> pa.Table:
        batch = batch.select(["group", "weight"]).sort_by("group")
        return batch.append_column(
            "shard",
            pa.array(largest_differencing(batch["weight"].to_pylist(), initial_loads)),
        )

    prepare_workers(batched_groups.sparkSession)
    return batched_groups.groupBy("hand").applyInArrow(
        assign_batch, "group binary, weight long, shard int"
    )


def _get_shard_loads(assignments: DataFrame, num_shards: int) -> list[int]:
    loads = dict(assignments.groupBy("shard").sum("weight").collect())
    return [loads.get(shard, 0) for shard in range(num_shards)]
