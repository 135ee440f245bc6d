"""Tests for model quality on holdout data and for valid output on sparse or degenerate input."""

import math
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from tallyhouse.models.forecast import daily_sales_forecast, forecast_daily_sales
from tallyhouse.models.home_region import customer_region_imputation, impute_regions
from tallyhouse.models.repeat_purchase import (
    repeat_purchase_prediction,
    score_repeat_purchases,
)
from tallyhouse.models.segments import (
    customer_value_segments,
    segment_customers_by_value,
)
from tallyhouse.schemas import REGIONS
from tallyhouse.sources.tables import read_table
from tests.support.compare import collect_sorted_rows
from tests.support.tables import make_fact, member, write_tables

HOLDOUT_CONDITION = "customer_id RLIKE '[05]$'"


@pytest.fixture(scope="module")
def facts(spark, sample_location):
    return read_table(spark, sample_location, "fact_sales")


@pytest.fixture(scope="module")
def sales(facts) -> pd.DataFrame:
    return facts.selectExpr("*", "date(transaction_date) AS day").toPandas()


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_segments_are_compact_and_deterministic(spark, sample_location, facts, sales):
    result_df = customer_value_segments(spark, sample_location)
    result_pdf = (
        result_df.toPandas()
        .sort_values(["net_total", "customer_id"])
        .set_index("customer_id")
    )
    assert (
        result_pdf.transactions.to_dict()
        == sales.groupby("customer_id").size().to_dict()
    )
    last_sale_dates = sales.groupby("customer_id").day.max()
    assert result_pdf.recency_days.to_dict() == {
        key: (last_sale_dates.max() - day).days for key, day in last_sale_dates.items()
    }

    features = np.column_stack(
        [
            result_pdf.recency_days,
            np.log1p(result_pdf.transactions),
            np.log1p(result_pdf.net_total.clip(0)),
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)

    def get_squared_distances(labels) -> np.ndarray:
        return np.column_stack(
            [
                ((features - features[labels == n].mean(axis=0)) ** 2).sum(axis=1)
                for n in range(5)
            ]
        )

    row_indices = np.arange(len(result_pdf))
    segments = result_pdf.segment.to_numpy()
    quintiles = row_indices * 5 // len(result_pdf)
    assert set(segments) == set(range(5))
    assert (get_squared_distances(segments).argmin(axis=1) == segments).mean() >= 0.95
    assert (
        get_squared_distances(segments)[row_indices, segments].sum()
        < get_squared_distances(quintiles)[row_indices, quintiles].sum()
    )
    assert collect_sorted_rows(
        segment_customers_by_value(facts.repartition(5), seed=42)
    ) == collect_sorted_rows(result_df)


def test_region_imputation_meets_mode_baseline_without_holdout_leakage(
    spark, sample_location, facts, sales
):
    result_df = customer_region_imputation(spark, sample_location)
    holdout_pdf = (
        result_df.where("role = 'holdout'").toPandas().set_index("customer_id")
    )
    baseline_regions = sales.groupby("customer_id").region.agg(
        lambda regions: regions.mode()[0]
    )[holdout_pdf.index]
    tolerance = 0.02 + 0.6 / math.sqrt(len(holdout_pdf))
    labels = holdout_pdf.stored_region
    assert (holdout_pdf.predicted_region == labels).mean() >= (
        baseline_regions == labels
    ).mean() - tolerance

    perturbed_region = expr(
        f"IF({HOLDOUT_CONDITION} AND region IN {REGIONS}, 'West', region)"
    )
    master_df = read_table(spark, sample_location, "customer_master").withColumn(
        "region", perturbed_region
    )
    assert collect_sorted_rows(
        impute_regions(master_df, facts).drop("stored_region")
    ) == collect_sorted_rows(result_df.drop("stored_region"))


def test_forecast_meets_weekday_mean_baseline_without_holdout_leakage(
    spark, sample_location, facts, sales
):
    result_df = daily_sales_forecast(spark, sample_location)
    result_pdf = result_df.toPandas()
    holdout_start = sales.day.max() - timedelta(days=27)
    daily_sales = sales.groupby(["region", "day"]).net_amount.sum()
    assert len(result_pdf) == 28 * sales.region.nunique()
    for row in result_pdf.itertuples():
        lookback_dates = (holdout_start - timedelta(days=lag) for lag in range(1, 57))
        same_weekday_sales = [
            daily_sales.get((row.region, day), 0)
            for day in lookback_dates
            if day.weekday() == row.sales_date.weekday()
        ]
        assert row.baseline_sales == pytest.approx(np.mean(same_weekday_sales))
        assert row.actual_sales == pytest.approx(
            daily_sales.get((row.region, row.sales_date), 0)
        )
    mae = (
        result_pdf[["forecast_sales", "baseline_sales"]]
        .sub(result_pdf.actual_sales, axis=0)
        .abs()
        .mean()
    )
    assert mae.forecast_sales <= 1.2 * mae.baseline_sales

    perturbed_df = facts.withColumn(
        "net_amount",
        expr(f"net_amount * IF(date(transaction_date) >= '{holdout_start}', 3, 1)"),
    )
    assert collect_sorted_rows(
        forecast_daily_sales(perturbed_df).drop("actual_sales")
    ) == collect_sorted_rows(result_df.drop("actual_sales"))


def test_repeat_purchase_scores_meet_recent_purchases_baseline_without_holdout_leakage(
    spark, sample_location, facts, sales
):
    result_df = repeat_purchase_prediction(spark, sample_location)
    result_pdf = result_df.toPandas().set_index("customer_id")
    cutoff = sales.day.max() - timedelta(days=90)
    assert set(result_pdf.index) == set(sales[sales.day <= cutoff].customer_id)
    assert set(result_pdf[result_pdf.bought_again].index) == set(
        sales[sales.day > cutoff].customer_id
    ) & set(result_pdf.index)

    holdout_pdf = result_pdf[result_pdf.role == "holdout"]
    labels = holdout_pdf.bought_again
    baseline_auc = area_under_curve(holdout_pdf.recent_transactions, labels)
    assert area_under_curve(
        holdout_pdf.score, labels
    ) >= baseline_auc - 0.5 / math.sqrt(labels.value_counts().min())

    last_day = expr(f"TIMESTAMP_NTZ '{sales.day.max()}'")
    perturbed_df = facts.union(
        facts.where(HOLDOUT_CONDITION).withColumn("transaction_date", last_day)
    )
    assert collect_sorted_rows(
        score_repeat_purchases(perturbed_df).drop("bought_again")
    ) == collect_sorted_rows(result_df.drop("bought_again"))


@pytest.fixture(scope="module")
def uniform_location(tmp_path_factory) -> str:
    """Write tables in which all customers have identical purchases on the same two days."""
    days = ("2023-01-01", "2024-06-01")
    fact_rows = [
        make_fact(f"T{i}{day}", customer_id=f"C{i}", date=day)
        for i in range(8)
        for day in days
    ]
    return write_tables(
        tmp_path_factory.mktemp("uniform"),
        fact_sales=fact_rows,
        customer_master=[member(region="Unknown")],
    )


@pytest.mark.parametrize(
    "tables", ["awkward_location", "uniform_location", "empty_location"]
)
@pytest.mark.parametrize(
    ("query", "is_sane"),
    [
        (customer_value_segments, "segment BETWEEN 0 AND 4"),
        (
            customer_region_imputation,
            f"predicted_region IN {REGIONS} AND confidence BETWEEN 0.25 AND 1",
        ),
        (daily_sales_forecast, "forecast_sales BETWEEN 0 AND 1e9"),
        (repeat_purchase_prediction, "score BETWEEN 0 AND 1"),
    ],
)
def test_predictions_stay_in_valid_range_on_sparse_data(
    spark, request, tables, query, is_sane
):
    check_results = {
        row[0]
        for row in query(spark, request.getfixturevalue(tables))
        .selectExpr(is_sane)
        .collect()
    }
    assert check_results == (set() if tables == "empty_location" else {True})
