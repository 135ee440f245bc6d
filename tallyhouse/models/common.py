"""Shared model utilities: the holdout split and generalized linear models scored as SQL expressions."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

# Deterministically hold out 20% of customers by the last digit of their ID.
SPLIT_BY_CUSTOMER_ID = "IF(right(customer_id, 1) IN ('0', '5'), 'holdout', 'train')"

# Round fitted parameters to this many decimals; further digits depend on floating-point summation order.
STABLE_DIGITS = 8


def feature_vector(features: Sequence[str]) -> Column:
    """Assemble SQL expressions into a feature vector column for Spark ML estimators."""
    return array_to_vector(
        expr(f"array({', '.join(f'double({feature})' for feature in features)})")
    )


def fit_linear_predictor(
    train_df: DataFrame,
    label: str,
    features: Sequence[str],
    family: str,
    reg_param: float,
) -> str:
    """Fit an L2-regularized GLM on SQL expressions and return its linear predictor as SQL.

    Fitting takes a few iterations, each a single distributed pass that aggregates a small matrix.
    """
    examples = train_df.select(
        expr(f"double({label}) AS label"), feature_vector(features).alias("features")
    )
    model = GeneralizedLinearRegression(
        family=family, regParam=reg_param, tol=1e-4
    ).fit(examples)
    terms = zip((model.intercept, *model.coefficients), ("1", *features), strict=True)
    return " + ".join(
        f"{weight:.{STABLE_DIGITS}f}D * double({feature})" for weight, feature in terms
    )
