"""Helpers for running NumPy and Arrow code inside Spark tasks."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from tallyhouse.llm.kernels.arrays import byte_sizes, find_run_bounds, iter_chunk_slices
from tallyhouse.session import scratch_path
from tallyhouse.sources.filesystem import FileSystem

# Intermediate arrays are many times larger than their input, so texts are processed in chunks of about this size.
CHUNK_BYTES = 1 << 20

Batches = Iterator[pa.RecordBatch]

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_prepared_contexts: weakref.WeakSet = weakref.WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors, once per application, so that it need not be installed there.

    Also limit the Arrow batch size unless the session already configures it: the JVM and the Python worker each
    hold several copies of a batch in off-heap memory that Spark does not track.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 8 * CHUNK_BYTES)
    if spark.sparkContext in _prepared_contexts:
        return
    package_dir = Path(__file__).parents[1]
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{scratch_path(spark, 'library')}.zip"
    FileSystem(spark, path).create(path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _prepared_contexts.add(spark.sparkContext)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each job. Use for a chain of jobs whose results are all materialized."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def map_texts(
    texts: Column,
    compute: Callable[[pa.Array], pa.Array],
    returns: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``compute`` to a string or binary column in chunks, as an Arrow UDF returning one result per value."""

    def apply_in_chunks(values: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [
                compute(values[chunk])
                for chunk in iter_chunk_slices(byte_sizes(values), chunk_bytes)
            ]
        )
        # Workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()
        return results

    prepare_workers(SparkSession.active())
    # The UDF is deterministic. The flag only stops the optimizer from duplicating the call in downstream filters.
    return arrow_udf(apply_in_chunks, returns).asNondeterministic()(texts)


def map_batches(
    rows: DataFrame, compute: Callable[[Batches], Batches], returns: str
) -> DataFrame:
    """Call ``mapInArrow`` after making this package available on the executors."""
    prepare_workers(rows.sparkSession)
    return rows.mapInArrow(compute, returns)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    compute: Callable[[pa.RecordBatch, np.ndarray], Batches],
    returns: str,
) -> DataFrame:
    """Repartition by integer ``keys`` and call ``compute`` with batches of complete groups and their row boundaries.

    Unlike ``applyInArrow``, this has negligible per-group overhead. The caller must ensure group sizes are bounded.
    """

    def process_partition(batches: Batches) -> Batches:
        pending_group = None
        for batch in batches:
            batch = (
                batch
                if pending_group is None
                else pa.concat_batches([pending_group, batch])
            )
            bounds = find_run_bounds(*(batch[key].to_numpy() for key in keys))[:-1]
            if len(bounds) > 1:
                yield from compute(batch[: bounds[-1]], bounds)
            pending_group = batch[bounds[-1] :]
        if pending_group is not None:
            yield from compute(pending_group, np.array([0, len(pending_group)]))

    return map_batches(
        rows.repartition(*keys).sortWithinPartitions(*keys), process_partition, returns
    )
