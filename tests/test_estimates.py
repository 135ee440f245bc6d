"""Tests that compare sketch-based estimates and samples with exact results."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tallyhouse.audits.loads import reject_review_sample
from tallyhouse.reports.estimates import (
    approx_active_customers,
    approx_dominant_keys,
    approx_sale_value_quantiles,
)
from tests.support.tables import product, write_tables

DATASET_FIXTURES = ["sample_location", "awkward_location", "empty_location"]


@pytest.fixture(scope="module")
def crowded_location(tmp_path_factory) -> str:
    """Write a skewed, high-cardinality dataset.

    It has too many distinct customers for any sketch to be exact, and one hot key accounts for a third of the sales.
    """
    rng = random.Random(0)
    sales = [
        {
            "transaction_id": str(i),
            "customer_id": rng.choice(
                ("counter", f"C{int(rng.paretovariate(0.4))}", f"once{i}")
            ),
            "product_id": f"P{rng.randrange(220)}",
            "region": rng.choice(("North", "South")),
            "transaction_date": datetime(2024, rng.randint(1, 2), 1),
        }
        for i in range(120_000)
    ]
    facts = [row | {"net_amount": round(rng.lognormvariate(5, 1), 2)} for row in sales]
    output_dir = tmp_path_factory.mktemp("crowded")
    return write_tables(
        output_dir, fact_sales=facts, wh_fact_sales=sales, dim_product=[product()]
    )


@pytest.fixture(params=[*DATASET_FIXTURES, "crowded_location"])
def location(request) -> str:
    return request.getfixturevalue(request.param)


def read(location: str, table: str) -> list[dict]:
    return pq.read_table(f"{location}/{table}.parquet").to_pylist()


def test_approx_active_customers_are_within_five_percent(spark, location):
    customers_by_group = defaultdict(list)
    for row in read(location, "wh_fact_sales"):
        month = f"{row['transaction_date']:%Y-%m}"
        region = row["region"]
        for key in (
            (0, month, region),
            (1, month, "(all)"),
            (2, "(all)", region),
            (3, "(all)", "(all)"),
        ):
            customers_by_group[key].append(row["customer_id"])
    estimates = approx_active_customers(spark, location).collect()
    assert sorted(row[:4] for row in estimates) == sorted(
        (*key, len(ids)) for key, ids in customers_by_group.items()
    )
    for row in estimates:
        assert row.customers == pytest.approx(
            len(set(customers_by_group[row[:3]])), rel=0.05, abs=2
        )


def test_approx_quantiles_are_input_values_within_half_percent_rank_error(
    spark, location
):
    categories = {
        row["product_id"]: row["category"] for row in read(location, "dim_product")
    }
    amounts_by_group = defaultdict(list)
    for row in read(location, "fact_sales"):
        amounts_by_group[
            row["region"], categories.get(row["product_id"], "(none)")
        ].append(row["net_amount"])
    estimates = approx_sale_value_quantiles(spark, location).collect()
    assert sorted(row[:3] for row in estimates) == sorted(
        (*key, len(values)) for key, values in amounts_by_group.items()
    )
    for row in estimates:
        values = sorted(amounts_by_group[row[:2]])
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            assert estimate in values
            assert bisect_left(values, estimate) <= (quantile + 0.005) * len(values) + 1
            assert (
                bisect_right(values, estimate) >= (quantile - 0.005) * len(values) - 1
            )


def test_approx_dominant_keys_include_all_heavy_hitters_and_exclude_rare_keys(
    spark, location
):
    facts = read(location, "fact_sales")
    exact_counts = Counter(
        (key_type, row[f"{key_type}_id"])
        for row in facts
        for key_type in ("customer", "product")
    )
    estimates = {
        row[:2]: row for row in approx_dominant_keys(spark, location).collect()
    }
    assert {
        key for key, count in exact_counts.items() if count > 0.005 * len(facts)
    } <= set(estimates)
    for key, row in estimates.items():
        assert exact_counts[key] >= 0.004 * len(facts)
        assert abs(row.transactions - exact_counts[key]) <= math.ceil(
            0.001 * len(facts)
        )
        assert row.total_transactions == len(facts)


@pytest.mark.parametrize("location", DATASET_FIXTURES, indirect=True)
def test_review_sample_returns_up_to_twenty_source_rows_per_reason(spark, location):
    rejects_by_id = {
        row["reject_id"]: row for row in read(location, "rejected_records")
    }
    reason_counts = Counter(row["reject_reason"] for row in rejects_by_id.values())
    sample = reject_review_sample(spark, location).collect()
    assert Counter(row.reject_reason for row in set(sample)) == {
        reason: min(20, count) for reason, count in reason_counts.items()
    }
    for row in sample:
        assert (
            row.asDict().items()
            <= (
                rejects_by_id[row.reject_id]
                | {"reason_rows": reason_counts[row.reject_reason]}
            ).items()
        )
