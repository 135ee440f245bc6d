"""Tests for the physical plan properties that jobs need in order to scale to large tables."""

import re

import pytest
from tallyhouse.reports import customers, dashboard, estimates, patterns, sales
from tallyhouse.sales import inspection, previews, records
from tallyhouse.session import materialize, workspace
from tallyhouse.sources.tables import read_table
from tests.support import tables as made
from tests.support.compare import get_query_plan, collect_sorted_rows


def get_scanned_columns(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+):", fields))
        for fields in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


def test_high_value_filter_is_pushed_down_to_single_column_scan(spark, sample_location):
    plan = get_query_plan(sales.high_value_transaction_count(spark, sample_location))
    assert "GreaterThan(net_amount,1000.0)" in plan
    assert get_scanned_columns(plan) == [{"net_amount"}]


def test_report_prunes_unused_columns(spark, sample_location):
    plan = get_query_plan(sales.sales_by_region_category(spark, sample_location))
    assert get_scanned_columns(plan) == [
        {"region", "product_id", "quantity", "net_amount"},
        {"product_id", "category"},
    ]


def test_payloads_are_parsed_once_and_deduplicated_before_shuffle(
    spark, sample_location
):
    plan = get_query_plan(inspection.sales_accepted_records(spark, sample_location))
    assert sum("from_json" in line for line in plan.splitlines()) == 1
    assert "partial_min_by" in plan


def test_accepted_record_payloads_are_not_shuffled(spark, sample_location):
    feed_df = read_table(spark, sample_location, "sales_feed")
    with workspace(spark, "test") as checkpoint:
        validated_df = checkpoint(records.validate_and_prune(feed_df))
        assert validated_df.filter(
            "reject_reason IS NULL AND raw_payload IS NOT NULL"
        ).isEmpty()
        plan = get_query_plan(
            records.get_rejected_sales(feed_df, validated_df, checkpoint), "simple"
        )
    assert "BroadcastHashJoin" in plan
    assert re.findall(r"\bExchange .*?(REBALANCE|$)", plan, re.MULTILINE) == [
        "REBALANCE"
    ]


def test_accepted_record_keys_are_not_broadcast(spark):
    sale_records = [*(made.make_sale(f"T{i}") for i in range(50)), made.make_sale("T7")]
    feed_df = made.create_table_df(
        spark, "sales_feed", made.make_sales_feed(day=sale_records)
    )
    plans = []

    def capture_plan_and_materialize(df):
        # Execute first: the join strategies chosen by AQE only appear in the final plan.
        df.collect()
        plans.append(get_query_plan(df, "simple"))
        return materialize(df, "test")

    rejected_df = records.get_rejected_sales(
        feed_df,
        materialize(records.validate_and_prune(feed_df), "test"),
        capture_plan_and_materialize,
    )
    assert collect_sorted_rows(rejected_df, "transaction_id", "reject_reason") == [
        ("T7", records.DUPLICATE_REASON)
    ]
    (plan,) = plans
    assert "isFinalPlan=true" in plan and "Broadcast" not in plan


def test_dominant_key_sketches_use_two_level_aggregation(spark, sample_location):
    plan = get_query_plan(
        estimates.approx_dominant_keys(spark, sample_location), "simple"
    )
    assert re.findall(r"Exchange|partial_approx_top_k_\w+", plan) == [
        *("Exchange", "partial_approx_top_k_combine", "partial_approx_top_k_combine"),
        *(
            "Exchange",
            "partial_approx_top_k_accumulate",
            "partial_approx_top_k_accumulate",
        ),
    ]


@pytest.mark.parametrize(
    "query",
    [
        sales.monthly_sales_trend,
        sales.sales_detail_view,
        dashboard.sales_year_to_date,
        patterns.sales_spike_days,
        customers.customer_sales_profile,
        customers.customer_cohort_retention,
        previews.monthly_sales_restatement,
        previews.sales_late_arrivals,
    ],
)
def test_large_table_plans_avoid_broadcasts_cross_joins_python_udfs_and_coalesce(
    large_spark, sample_location, query
):
    plan = get_query_plan(query(large_spark, sample_location))
    assert not re.search("Broadcast|Cartesian|Python|Coalesce ", plan)


@pytest.mark.parametrize(
    "query",
    [
        inspection.sales_accepted_records,
        inspection.sales_duplicate_keys,
        inspection.sales_reject_profile,
    ],
)
def test_codegen_methods_stay_below_jit_size_limit(large_spark, sample_location, query):
    large_spark.conf.set("spark.sql.adaptive.enabled", "false")
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)",
        get_query_plan(query(large_spark, sample_location), "codegen"),
    )
    assert max(map(int, method_sizes)) < 8000
