"""Predict repeat purchase probability using logistic regression on purchase history up to a cutoff date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import datediff, expr

from tallyhouse.models.common import SPLIT_BY_CUSTOMER_ID, fit_linear_predictor
from tallyhouse.session import materialize
from tallyhouse.sources.tables import read_table

HORIZON_DAYS = 90
RECENT_DAYS = 180
FEATURES = (
    "log1p(recent_transactions)",
    "log1p(last_year_transactions)",
    "log1p(transactions)",
    "log1p(days_since_last)",
    "log1p(days_since_first)",
)


def purchase_history(facts: DataFrame) -> DataFrame:
    """Build features and a label for each customer known at the cutoff, ``HORIZON_DAYS`` before the latest sale."""
    cutoff = facts.selectExpr(f"date(max(transaction_date)) - {HORIZON_DAYS}").scalar()
    facts_with_age = facts.withColumn(
        "age", datediff(cutoff, expr("date(transaction_date)"))
    )
    history = facts_with_age.groupBy("customer_id").agg(
        expr(f"count_if(age >= 0 AND age < {RECENT_DAYS}) AS recent_transactions"),
        expr("count_if(age >= 0 AND age < 365) AS last_year_transactions"),
        expr("count_if(age >= 0) AS transactions"),
        expr("min(IF(age >= 0, age, NULL)) AS days_since_last"),
        expr("max(age) AS days_since_first"),
        expr("bool_or(age < 0) AS bought_again"),
    )
    return history.filter("transactions > 0").selectExpr(
        "*", f"{SPLIT_BY_CUSTOMER_ID} AS role"
    )


def score_repeat_purchases(facts: DataFrame) -> DataFrame:
    """Compute each customer's repeat purchase ``score`` with a model fitted only on the ``train`` split."""
    history = materialize(purchase_history(facts), "purchase_history")
    train_df = history.filter("role = 'train'")
    num_positive, num_negative = train_df.selectExpr(
        "count_if(bought_again)", "count_if(NOT bought_again)"
    ).first()
    if num_positive and num_negative:
        score = f"1 / (1 + exp(-({fit_linear_predictor(train_df, 'bought_again', FEATURES, 'binomial', 0.01)})))"
    else:
        # Fitting requires both classes, so fall back to the Laplace-smoothed base rate.
        score = f"{(num_positive + 1) / (num_positive + num_negative + 2)}D"
    return history.selectExpr(
        "customer_id",
        "role",
        "recent_transactions",
        "bought_again",
        f"{score} AS score",
    )


def repeat_purchase_prediction(spark: SparkSession, location: str) -> DataFrame:
    """Predict each customer's probability of buying within 90 days, to target offers at those likely to churn."""
    return score_repeat_purchases(read_table(spark, location, "fact_sales"))
