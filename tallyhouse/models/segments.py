"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import datediff, expr, get, lit

from tallyhouse.functions.numbers import money_total
from tallyhouse.models.common import STABLE_DIGITS, feature_vector
from tallyhouse.session import materialize
from tallyhouse.sources.tables import read_table

SEGMENTS = 5
FEATURES = ("recency_days", "log1p(transactions)", "log1p(greatest(net_total, 0))")
_CUSTOMERS_PER_TASK = 250_000
_MIN_TASKS = 8


def segment_customers_by_value(facts: DataFrame, seed: int) -> DataFrame:
    """Cluster buyers with k-means on standardized features, numbering segments in ascending order of spend."""
    buyers = facts.groupBy("customer_id").agg(
        expr("date(max(transaction_date)) AS last_day"),
        expr("count(*) AS transactions"),
        money_total("net_amount").alias("net_total"),
    )
    recency = datediff(
        facts.selectExpr("date(max(transaction_date))").scalar(), "last_day"
    )
    buyers = buyers.select(
        "customer_id", recency.alias("recency_days"), "transactions", "net_total"
    )
    buyers = materialize(buyers, "buyers")

    num_buyers, *moments = buyers.selectExpr(
        "count(*)", *(f"struct(avg({f}), stddev_pop({f}))" for f in FEATURES)
    ).first()
    if num_buyers < 2:
        return buyers.withColumn("segment", lit(0))
    standardized = [
        _z_score_sql(feature, *moment)
        for feature, moment in zip(FEATURES, moments, strict=True)
    ]
    features_df = buyers.withColumn("features", feature_vector(standardized))

    # Initial centroids are sampled by row position, so partitioning and row order must be deterministic.
    num_partitions = max(num_buyers // _CUSTOMERS_PER_TASK, _MIN_TASKS)
    train_df = features_df.repartition(
        num_partitions, "customer_id"
    ).sortWithinPartitions("customer_id")
    model = KMeans(k=SEGMENTS, seed=seed, maxIter=60, tol=5e-3).fit(train_df)
    cluster_spend = [
        (centroid[-1], cluster)
        for cluster, centroid in enumerate(model.clusterCenters())
    ]
    segment_id = get(
        lit([sorted(cluster_spend).index(cluster) for cluster in cluster_spend]),
        "prediction",
    )
    return model.transform(features_df).select(
        *buyers.columns, segment_id.alias("segment")
    )


def _z_score_sql(feature: str, mean: float, stddev: float) -> str:
    """Return SQL for a feature's z-score, or "0" if the feature is constant."""
    if not round(stddev, STABLE_DIGITS):
        return "0"
    return f"({feature} - {mean:.{STABLE_DIGITS}f}D) / {stddev:.{STABLE_DIGITS}f}D"


def customer_value_segments(
    spark: SparkSession, location: str, seed: int = 42
) -> DataFrame:
    """Group the store's buyers into five segments for loyalty campaigns."""
    return segment_customers_by_value(read_table(spark, location, "fact_sales"), seed)
