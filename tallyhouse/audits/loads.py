"""Audits of past sales loads: row count reconciliation and recovery of rejected records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, explode, expr

from tallyhouse.operators.ranking import sample_per_group
from tallyhouse.operators.rules import split_reasons
from tallyhouse.session import materialize
from tallyhouse.sources.tables import read_table, read_tables


def summarize_reject_recovery(rejects: DataFrame, facts: DataFrame) -> DataFrame:
    """Count rejects per individual reason, and how many of their transactions were loaded later, earlier or never."""
    reject_stats = (
        rejects.withColumn("reason", explode(split_reasons("reject_reason")))
        .groupBy("reason", "transaction_id")
        .agg(expr("count(*) AS rejects"), expr("min(rejected_at) AS first_rejected"))
    )
    joined = reject_stats.join(
        facts.select("transaction_id", "loaded_at"), "transaction_id", "left"
    )
    return joined.groupBy("reason").agg(
        expr("sum(rejects) AS rejects"),
        expr("sum(IF(transaction_id IS NULL, rejects, 0)) AS without_id"),
        expr("count(transaction_id) AS transactions"),
        expr("count_if(loaded_at > first_rejected) AS loaded_later"),
        expr("count_if(loaded_at <= first_rejected) AS already_loaded"),
        expr("count(transaction_id) - count(loaded_at) AS still_missing"),
    )


def reconcile_run_counts(
    runs: DataFrame, facts: DataFrame, rejects: DataFrame
) -> DataFrame:
    """Compare each run's logged counts with the actual row counts for its run id.

    Finding fewer facts than were written is valid, since a later correction overwrites a fact's run id.
    """

    def count_by_run(df: DataFrame, count_column: str) -> DataFrame:
        run_ids = df.selectExpr("load_run_id AS run_id").filter("run_id IS NOT NULL")
        return run_ids.groupBy("run_id").agg(count("*").alias(count_column))

    logged_counts = runs.selectExpr(
        "run_id",
        "status",
        "rows_inserted + rows_updated AS logged_written",
        "rows_rejected AS logged_rejected",
    )
    with_facts = logged_counts.join(
        count_by_run(facts, "facts_found"), "run_id", "full"
    )
    joined = with_facts.join(count_by_run(rejects, "rejects_found"), "run_id", "full")
    return joined.fillna(0, ["facts_found", "rejects_found"]).selectExpr(
        *(
            "run_id",
            "status",
            "logged_written",
            "facts_found",
            "logged_rejected",
            "rejects_found",
        ),
        """status IS NOT NULL AND rejects_found = coalesce(logged_rejected, 0)
           AND facts_found <= coalesce(logged_written, 0) AS consistent""",
    )


def sample_rejects(rejects: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample ``size`` random rejects per ``reject_reason``, with the total row count for that reason.

    Only ids are shuffled for sampling; payloads are joined back for the sampled rows.
    """
    sample = sample_per_group(
        rejects.select("reject_reason", "reject_id"),
        "reject_reason",
        "reject_id",
        size,
        seed,
    )
    counts = rejects.groupBy("reject_reason").agg(count("*").alias("reason_rows"))
    # Materialize the sample so Spark knows its size and can broadcast it when small, avoiding a shuffle.
    joined = rejects.join(
        materialize(
            sample.join(counts, "reject_reason").drop("reject_reason"), "picks"
        ),
        "reject_id",
    )
    return joined.select(
        "reject_id", "reject_reason", "transaction_id", "raw_payload", "reason_rows"
    )


def quarantine_recovery(spark: SparkSession, location: str) -> DataFrame:
    """Summarize, by reject reason, how many quarantined sales were recovered and how many are still missing."""
    return summarize_reject_recovery(
        *read_tables(spark, location, "rejected_records", "fact_sales")
    )


def load_run_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Reconcile each sales run's log entry with its stored facts and rejects."""
    return reconcile_run_counts(
        *read_tables(spark, location, "etl_run_log", "fact_sales", "rejected_records")
    )


def reject_review_sample(
    spark: SparkSession, location: str, size: int = 20, seed: int = 42
) -> DataFrame:
    """Return a reproducible sample of quarantined records for manual review."""
    return sample_rejects(read_table(spark, location, "rejected_records"), size, seed)
