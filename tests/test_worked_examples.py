"""Query tests on small inputs with hand-computed results, each covering a tie, a null or a boundary value."""

import json
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date, datetime, timedelta
from decimal import Decimal
from typing import NamedTuple

import pytest

from tallyhouse import catalog
from tests.support.compare import collect_sorted_rows
from tests.support.tables import (
    make_dim_customer,
    customer,
    customer_files,
    make_fact,
    make_sales_feed,
    member,
    product,
    to_warehouse_fact,
    make_sale,
    write_tables,
)

NOON = datetime(2024, 12, 1, 12)
SECOND = timedelta(seconds=1)
SINGLE_UNIT_NO_DISCOUNT = {"quantity": 1, "discount": 0}


class Example(NamedTuple):
    """A test case with input tables, the output columns to compare and the expected rows."""

    tables: dict[str, list[dict]]
    columns: str
    rows: list[tuple]


def make_simple_fact(
    key: str, price: float, day: str = "2024-03-05", **overrides
) -> dict:
    """Build a fact row that defaults to one unit and no discount, so its net amount equals its price."""
    return make_fact(key, price=price, date=day, **SINGLE_UNIT_NO_DISCOUNT | overrides)


def make_warehouse_fact(
    key: str, price: float, day: str = "2024-03-05", **overrides
) -> dict:
    return to_warehouse_fact(make_simple_fact(key, price, day, **overrides))


def sent(key: str, price: float, day: str = "2024-03-05", **overrides) -> dict:
    return make_sale(key, price=price, date=day, **SINGLE_UNIT_NO_DISCOUNT | overrides)


def run(
    run_id: str,
    source_file: str | None,
    status: str,
    offset_seconds: int = 0,
    **overrides,
) -> dict:
    return {
        "run_id": run_id,
        "source_file": source_file,
        "status": status,
        "started_at": NOON + offset_seconds * SECOND,
    } | overrides


def make_rejected_record(
    key: str | None, reasons: str, offset_seconds: int = 0, run_id: str | None = None
) -> dict:
    rejected_at = NOON + offset_seconds * SECOND
    return {
        "transaction_id": key,
        "reject_reason": reasons,
        "rejected_at": rejected_at,
        "load_run_id": run_id,
    }


def error(
    customer_id: str, reason: str, run_id: str | None, logged_at: datetime | None = NOON
) -> dict:
    return {
        "customer_id": customer_id,
        "error_reason": reason,
        "run_id": run_id,
        "logged_at": logged_at,
    }


EXAMPLES = {
    "transaction_change_history": Example(
        {
            "fact_sales": [make_simple_fact("T1", 10)],
            "sales_feed": make_sales_feed(
                a=[sent("T1", 10, discount=0.00001), sent("T2", 5)],
                b=[
                    sent("T1", 10, name="Urn"),
                    sent("T2", 6, region="West"),
                    sent("T2", 7),
                ],
                c=[sent("T1", 10, name="Urn", quantity=2)],
            ),
        },
        "transaction_id change_no source_file changed_fields net_before net_after",
        [
            ("T1", 1, "b", "product_details", 10, 10),
            ("T1", 2, "c", "quantity", 10, 20),
            ("T2", 1, "b", "unit_price,region", 5, 6),
        ],
    ),
    "product_price_history": Example(
        {
            "fact_sales": [
                make_simple_fact(f"T{i}", price, f"2024-01-{day}")
                for i, (day, price) in enumerate(
                    [(1, 9), (1, 8), (4, 8), (5, 9), (5, 9), (5, 1), (9, 8)]
                )
            ]
        },
        "period_no valid_from valid_to price transactions",
        [
            (1, date(2024, 1, 1), date(2024, 1, 5), 8, 3),
            (2, date(2024, 1, 5), date(2024, 1, 9), 9, 3),
            (3, date(2024, 1, 9), None, 8, 1),
        ],
    ),
    "quarantine_recovery": Example(
        {
            "rejected_records": [
                make_rejected_record("T1", "a; a", -1),
                make_rejected_record("T1", "a; b"),
                make_rejected_record(None, "b"),
                make_rejected_record("t1", "b"),
            ],
            "fact_sales": [make_fact("T1") | {"loaded_at": NOON}],
        },
        "reason rejects without_id transactions loaded_later already_loaded still_missing",
        [("a", 2, 0, 1, 1, 0, 0), ("b", 3, 1, 2, 0, 1, 1)],
    ),
    "load_run_history": Example(
        {
            "etl_run_log": [
                run("r2", "a", "SUCCESS", finished_at=NOON + 1.9 * SECOND),
                run("r1", "a", "FAILED", finished_at=NOON - 1.9 * SECOND),
                run("r3", "a", "RUNNING"),
                run("r0", None, "FAILED", 1),
                run("r4", None, "SUCCESS", 2),
            ]
        },
        "run_id position seconds needs_retry",
        [
            ("r0", 4, None, True),
            ("r1", 1, -1, False),
            ("r2", 2, 1, False),
            ("r3", 3, None, True),
            ("r4", 5, None, False),
        ],
    ),
    "load_run_reconciliation": Example(
        {
            "etl_run_log": [
                run(
                    "r0",
                    "a",
                    "SUCCESS",
                    rows_inserted=1,
                    rows_updated=1,
                    rows_rejected=1,
                ),
                run("r1", "b", "FAILED"),
                run(
                    "r2",
                    "c",
                    "SUCCESS",
                    rows_inserted=0,
                    rows_updated=0,
                    rows_rejected=1,
                ),
            ],
            "fact_sales": [make_fact("T1"), make_fact("T2") | {"load_run_id": None}],
            "rejected_records": [
                make_rejected_record(None, "a", run_id="r0"),
                make_rejected_record(None, "a", run_id="r9"),
            ],
        },
        "run_id logged_written facts_found rejects_found consistent",
        [
            ("r0", 2, 1, 1, True),
            ("r1", None, 0, 0, True),
            ("r2", 0, 0, 0, False),
            ("r9", None, 0, 1, False),
        ],
    ),
    "dashboard_sales_summary": Example(
        {
            "wh_fact_sales": [
                make_warehouse_fact("T1", 1000),
                make_warehouse_fact("T2", 1000.01, product_id="GONE"),
            ],
            "dim_product": [product()],
        },
        "level category customers total_sales high_value_transactions",
        [
            row
            for level in (0, 2, 4, 6)
            for row in (
                (level, "(none)", 1, Decimal("1000.01"), 1),
                (level, "Kitchen", 1, 1000, 0),
                (level + 1, "(all)", 1, Decimal("2000.01"), 1),
            )
        ],
    ),
    "sales_feed_schema_drift": Example(
        {
            "sales_feed": make_sales_feed(
                a=[{"quantity": 2}, {"quantity": 2.5}, '{"quantity": 2}],"x":[1'],
                b=[
                    {"quantity": "2", "product": {"Id": None}},
                    '{"\\u0071uantity": 1}',
                    json.dumps([{"x": 1}]),
                ],
            )
        },
        "source_file path json_type records expected first_file",
        [
            ("a", "quantity", "number", 2, True, "a"),
            ("b", "product", "object", 1, True, "b"),
            ("b", "product.Id", "null", 1, False, "b"),
            ("b", "quantity", "number", 1, True, "a"),
            ("b", "quantity", "string", 1, True, "b"),
        ],
    ),
    "sales_arrival_lag": Example(
        {
            "fact_sales": [
                make_simple_fact("T1", 1, "2024-03-29")
                | {"loaded_at": datetime(2024, 3, 31, 23, 59)},
                make_simple_fact("T2", 2, "2024-03-29 23:59:59")
                | {"loaded_at": datetime(2024, 4, 1)},
                make_simple_fact("T3", 4, "2024-03-01")
                | {"loaded_at": datetime(2024, 3, 31), "updated_at": NOON},
            ]
        },
        "sales_month transactions over_2_days over_7_days over_30_days longest_days net_after_month_end",
        [("2024-03", 3, 2, 1, 0, 30, 6)],
    ),
    "customer_error_profile": Example(
        {
            "customer_errors": [
                *[error("C1", "a", "r1")] * 3,
                error("C1", "b", "r1", None),
                error("C1", "a", None),
            ]
        },
        "run_id error_reason errors last_logged share_pct",
        [("r1", "a", 3, NOON, 75), ("r1", "b", 1, None, 25), (None, "a", 1, NOON, 100)],
    ),
    "customer_recurring_errors": Example(
        {
            "customer_errors": [
                *(
                    error(customer_id, "a", run_id)
                    for customer_id, run_id in (
                        ("C1", "r1"),
                        (" C1 ", "r2"),
                        ("C1", None),
                    )
                ),
                *(error("c1", "a", run_id) for run_id in ("r1", "r1", None)),
            ],
            "customer_master": [member("c1")],
        },
        "customer_id runs errors in_master",
        [("C1", 2, 3, False)],
    ),
    "customer_change_preview": Example(
        {
            "customer_master": [member(email=None)],
            "customer_files": customer_files(
                [customer(customer_name="Lost")],
                [customer("NEW"), customer(region=" ", loyalty_points=11)],
            ),
        },
        "attribute old_value new_value effect file_id source_row_num",
        [
            ("email", None, "ada@shop.example", "filled", 2, 2),
            ("loyalty_points", "10", "11", "replaced", 2, 2),
            ("region", "North", "Unknown", "erased", 2, 2),
        ],
    ),
    "customer_identity_groups": Example(
        {
            "customer_master": [
                member(f"C{i}", email=email)
                for i, email in enumerate(("a@x.y", "b@x.y", None, "", ""))
            ],
            "customer_staging": [
                member("C9", email=" A@X.Y"),
                member("C9", email="b@x.y"),
            ],
        },
        "customer_id group_id group_size",
        [
            ("C0", "C0", 3),
            ("C1", "C0", 3),
            ("C2", "C2", 1),
            ("C3", "C3", 1),
            ("C4", "C4", 1),
            ("C9", "C0", 3),
        ],
    ),
    "customer_cohort_retention": Example(
        {
            "dim_customer": [
                make_dim_customer("C1", datetime(2023, 12, 31)),
                make_dim_customer("C2", datetime(2023, 12, 1)),
            ],
            "fact_sales": [
                make_simple_fact("T1", 1, "2023-11-30"),
                make_simple_fact("T2", 2, "2024-01-01"),
                make_simple_fact("T3", 4, "2024-01-31"),
            ],
        },
        "cohort_month months_since cohort_size active_customers retention_pct net_total",
        [("2023-12", 1, 2, 1, 50, 6)],
    ),
    "customer_sales_profile": Example(
        {
            "customer_master": [member("C2")],
            "dim_product": [product("P1", category="b"), product("P2", category="a")],
            "fact_sales": [
                make_simple_fact(f"T{i}", 1, product_id=product_id)
                for i, product_id in enumerate(("P1", "P2", "GONE", "GONE"))
            ],
        },
        "customer_id coverage transactions net_total days_since_last top_category",
        [("C1", "sales_only", 4, 4, 0, "a"), ("C2", "master_only", 0, 0, None, None)],
    ),
    "monthly_sales_restatement": Example(
        {
            "fact_sales": [
                make_simple_fact("T1", 10, "2024-01-31"),
                make_simple_fact("T2", 5, "2024-02-01"),
            ],
            "sales_feed": make_sales_feed(
                a=[sent("T1", 12, "2024-02-29"), sent("T3", 9, "2024-03-01")]
            ),
        },
        "sales_month transactions_before transactions_after sales_change",
        [("2024-01", 1, 0, -10), ("2024-02", 1, 2, 12)],
    ),
    "sales_late_arrivals": Example(
        {
            "fact_sales": [],
            "sales_feed": make_sales_feed(
                a=[sent("T1", 1)],
                b=[
                    sent("T1", 2, "2020-1-1"),
                    sent("T2", 1),
                    sent("T3", 1, "2024-3-4 23:59:59"),
                ],
                c=[sent("T4", 1, "2024-3-5 0:0:1")],
            ),
        },
        "transaction_id days_late",
        [("T2", 0), ("T3", 1)],
    ),
    "sales_duplicate_keys": Example(
        {
            "sales_feed": make_sales_feed(
                a=[
                    sent("T1", 0),
                    sent(" T1", 1),
                    sent("T1", 1),
                    sent("t1", 1),
                    *[sent("T2", 0)] * 2,
                ]
            )
        },
        "transaction_id records valid_records versions kept_record_id last_record_id",
        [("T1", 3, 2, 1, 3, 6), ("T2", 2, 0, 0, None, 15)],
    ),
    "sales_spike_days": Example(
        {
            "fact_sales": [
                make_simple_fact(
                    f"T{day}{region}", price, f"2024-01-{day}", region=region
                )
                for day, region, price in (
                    (1, "North", 28),
                    (29, "North", 2),
                    (1, "East", 28),
                    (29, "East", 2.5),
                )
            ]
        },
        "region sales_date baseline lift",
        [("East", date(2024, 1, 29), 1, 2.5)],
    ),
    "sale_price_outliers": Example(
        {
            "fact_sales": [
                make_simple_fact(f"T{price}", price) for price in (1.5, 2, 5, 7, 18, 24)
            ]
        },
        "unit_price median_price price_ratio",
        [(1.5, 6, 0.25), (24, 6, 4)],
    ),
    "monthly_sales_trend": Example(
        {
            "fact_sales": [
                make_simple_fact("T1", 400, "2023-11-30 23:59:59"),
                make_simple_fact("T2", 399, "2024-02-01"),
            ]
        },
        "sales_month total_sales mom_change_pct",
        [("2023-11", 400, None), ("2024-02", 399, -0.3)],
    ),
    "top_products_by_revenue": Example(
        {
            "dim_product": [product(f"P{i}") for i in range(1, 7)],
            "fact_sales": [
                make_simple_fact(f"T{i}", price, product_id=f"P{i}")
                for i, price in enumerate((99, 1, 1, 1, 1, 1, 2))
            ],
        },
        "position product_id",
        [(1, "P6"), (2, "P1"), (3, "P2"), (4, "P3"), (5, "P4")],
    ),
    "high_value_by_region": Example(
        {
            "fact_sales": [
                make_simple_fact("T1", 1000),
                make_simple_fact("T2", 1000.01, region="East"),
            ]
        },
        "region transactions_over_1000",
        [("East", 1)],
    ),
    "sales_year_to_date": Example(
        {
            "wh_fact_sales": [
                make_warehouse_fact("T1", 3, "2023-12-30"),
                make_warehouse_fact("T2", 4, "2024-01-01"),
            ]
        },
        "sales_date daily_sales sales_ytd",
        [
            (date(2023, 12, 30), 3, 3),
            (date(2023, 12, 31), 0, 3),
            (date(2024, 1, 1), 4, 4),
        ],
    ),
    "loyalty_points_by_region": Example(
        {
            "customer_master": [
                member("C1", loyalty_points=0),
                member("C2", region="north", loyalty_points=0),
            ]
        },
        "region customers points_share_pct",
        [("North", 1, None), ("north", 1, None)],
    ),
    "warehouse_reconciliation": Example(
        {
            "fact_sales": [
                make_simple_fact("T1", 1),
                make_simple_fact("T2", 2),
                make_simple_fact("T3", 4),
            ],
            "wh_fact_sales": [
                make_warehouse_fact("T1", 1),
                make_warehouse_fact("T2", 8, "2024-02-01"),
                make_warehouse_fact("t3", 16, "2024-02-01"),
            ],
        },
        "sales_month matching differing store_only warehouse_only store_net warehouse_net",
        [("2024-02", 0, 0, 0, 1, 0, 16), ("2024-03", 1, 1, 1, 0, 7, 9)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> dict[str, Future]:
    """Collect the query results concurrently, since a single query leaves cores idle."""
    queries = catalog.discover_queries()
    base_dir = tmp_path_factory.mktemp("examples")

    def run_example(name: str, example: Example) -> list[tuple]:
        return collect_sorted_rows(
            queries[name](spark, write_tables(base_dir / name, **example.tables)),
            *example.columns.split(),
        )

    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run_example, name, example)
            for name, example in EXAMPLES.items()
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    assert results[name].result() == EXAMPLES[name].rows
