"""Spark session setup, materialization to a shared scratch directory, and concurrent job execution."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.filesystem import FileSystem

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_MAX_CONCURRENT_ACTIONS = 8


def build_session(
    app_name: str = "tallyhouse", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session; master and resource config come from ``spark-submit`` or ``settings``."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        # One load generates more classes than the default codegen cache holds, so each run would recompile them.
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Recording a Python call site for every column expression triples the time to build a plan.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map=defaults | (settings or {}))
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local (single-process) mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory set by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/tallyhouse/{label}-{uuid.uuid4().hex}"


def write_and_reopen(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as a new Parquet table and read it back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` as Parquet in the shared scratch directory.

    Unlike caching, this survives executor loss, truncates the lineage and provides real size statistics.
    """
    return write_and_reopen(rows, scratch_path(rows.sparkSession, label))


Materializer = Callable[[DataFrame], DataFrame]


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a function like :func:`materialize` whose tables are deleted when the context exits."""
    scratch_dir = scratch_path(spark, label)
    try:
        yield lambda rows: write_and_reopen(rows, f"{scratch_dir}/{uuid.uuid4().hex}")
    finally:
        FileSystem(spark, scratch_dir).delete(scratch_dir)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so small jobs can use task slots that large ones leave idle.

    Returns the results in input order. An exception is raised only after all actions have finished.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
