"""Read landing directories as streams with bounded micro-batch sizes."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

BATCH_BYTES_SETTING = "spark.tallyhouse.stream.bytesPerBatch"
_DEFAULT_BATCH_BYTES = str(16 << 30)


def build_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Build a reader that limits micro-batches to ``files_per_batch`` if set, or else to the configured byte size.

    Remaining files are deferred to later micro-batches, so a failure reprocesses only part of a backlog.
    """
    if files_per_batch:
        return spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.option(
        "maxBytesPerTrigger", spark.conf.get(BATCH_BYTES_SETTING, _DEFAULT_BATCH_BYTES)
    )
