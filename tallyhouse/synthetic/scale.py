"""Scale up the fact table for load tests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit, sequence

from tallyhouse.schemas import SALE_COLUMNS
from tallyhouse.session import scratch_path, write_and_reopen
from tallyhouse.sources.tables import read_table


def replicate_facts(facts: DataFrame, copies: int) -> DataFrame:
    """Replicate each fact ``copies`` times without a shuffle, suffixing its id with ``copy_no``."""
    if copies < 1:
        raise ValueError("copies must be at least 1")
    replicated = facts.withColumn("copy_no", explode(sequence(lit(0), lit(copies - 1))))
    return replicated.withColumn(
        "transaction_id", expr("transaction_id || '-' || copy_no")
    )


def fact_scale_up(
    spark: SparkSession, location: str, copies: int = 3, output: str | None = None
) -> DataFrame:
    """Write the scaled-up table as ``fact_sales.parquet`` under ``output``, where every report can read it."""
    path = f"{output or scratch_path(spark, 'scaled')}/fact_sales.parquet"
    return write_and_reopen(
        replicate_facts(read_table(spark, location, "fact_sales"), copies), path
    ).select("copy_no", *SALE_COLUMNS)
