"""Impute customers' home regions from their purchase regions using multinomial naive Bayes.

The model consists of P(sale region | home region) and a class prior based on each home region's
customer count. Fitting takes a single aggregation and needs no random seed.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from tallyhouse.models.common import SPLIT_BY_CUSTOMER_ID, STABLE_DIGITS
from tallyhouse.schemas import REGIONS
from tallyhouse.session import materialize
from tallyhouse.sources.tables import read_tables

# Pseudocounts that smooth the estimates and provide a fallback when there are no labels.
_PRIOR_AT_HOME = 3.0
_PRIOR_AWAY = 1.0
_PRIOR_CUSTOMERS = 10


def impute_regions(customer_master: DataFrame, facts: DataFrame) -> DataFrame:
    """Predict the home region and its probability for each customer with sales, using only ``train`` labels."""
    region_counts = (
        expr(f"count_if(region = '{region}') AS {region}") for region in REGIONS
    )
    sales = facts.groupBy("customer_id").agg(
        expr("count(*) AS transactions"), *region_counts
    )
    customers = customer_master.selectExpr(
        "customer_id",
        f"IF(region IN {REGIONS}, {SPLIT_BY_CUSTOMER_ID}, 'imputed') AS role",
        "region AS stored_region",
    )
    buyers = materialize(customers.join(sales, "customer_id"), "buyers")

    # Weight customers equally so that one high-volume account cannot dominate its region.
    by_home_region = buyers.filter("role = 'train'").groupBy("stored_region")
    stats_rows = by_home_region.agg(
        count("*"), *(expr(f"sum({region} / transactions)") for region in REGIONS)
    ).collect()
    region_stats = {home: counts for home, *counts in stats_rows}
    scores = ", ".join(
        _log_likelihood(home, *region_stats.get(home, [0] * (1 + len(REGIONS))))
        for home in REGIONS
    )

    return buyers.selectExpr("*", f"array({scores}) AS scores").selectExpr(
        *("customer_id", "role", "stored_region", "transactions"),
        f"element_at(array{REGIONS}, int(array_position(scores, array_max(scores)))) AS predicted_region",
        "1 / aggregate(scores, 0D, (total, score) -> total + exp(score - array_max(scores))) AS confidence",
    )


def _log_likelihood(home_region: str, num_customers: int, *sale_shares: float) -> str:
    """Return SQL for log(P(home_region) * P(customer's sales | home_region)), up to an additive constant."""
    weights = {
        region: share + (_PRIOR_AT_HOME if region == home_region else _PRIOR_AWAY)
        for region, share in zip(REGIONS, sale_shares, strict=True)
    }
    total = sum(weights.values())
    terms = (
        f"{math.log(weight / total):.{STABLE_DIGITS}f}D * {region}"
        for region, weight in weights.items()
    )
    return f"{math.log(num_customers + _PRIOR_CUSTOMERS)}D + {' + '.join(terms)}"


def customer_region_imputation(spark: SparkSession, location: str) -> DataFrame:
    """Impute home regions for customers recorded as Unknown. Use the ``holdout`` rows to evaluate accuracy."""
    return impute_regions(
        *read_tables(spark, location, "customer_master", "fact_sales")
    )
