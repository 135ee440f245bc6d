"""Small tables covering common edge cases. All data, including the corrupted text, is synthetic."""

import json
import random
from datetime import date, datetime, timedelta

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
)

_VALID_SALE_JSON = json.dumps(make_sale("T-whole"))

MALFORMED_PAYLOADS = (
    *(
        None,
        "",
        " ",
        "null",
        "7",
        '"text"',
        "[]",
        "{}",
        f"[{_VALID_SALE_JSON}]",
        _VALID_SALE_JSON[:-1],
        _VALID_SALE_JSON[:70],
    ),
    *(
        f"{_VALID_SALE_JSON} x",
        f"{_VALID_SALE_JSON},{_VALID_SALE_JSON}",
        f"{_VALID_SALE_JSON}{_VALID_SALE_JSON}",
        f"{_VALID_SALE_JSON}}}",
        _VALID_SALE_JSON.replace('"', "'"),
    ),
    *(
        f'{_VALID_SALE_JSON}],"closed":true}}',
        _VALID_SALE_JSON.replace("Kettle", "Ket\ntle"),
        _VALID_SALE_JSON.replace(": 2,", ": 02,"),
    ),
    f'{_VALID_SALE_JSON}],"x":[1',
)
EDGE_CASE_SALE_VALUES = {
    "customer_id": (None, "", "\t", " c1\u00a0", "\u3000c2\n", 7, True, "é"),
    "product": (
        None,
        "P1",
        "",
        5,
        [],
        [{"id": "P1"}],
        {},
        '{"id": "P1", "name": "x", "category": "y", "price": 1}',
    ),
    "product_id": (None, " p2 ", 12),
    "name": (
        None,
        " ",
        'Tea "pot", 1\\2',
        "a\tb\nc",
        "x\x1b\x0b\x01y",
        "\\u001B",
        "Käse 🧀",
        "a\u2028\x7fb",
        [1, 2],
    ),
    "category": (None, "\u2003Garden\u0085", {"a": 1}, False),
    "price": (
        None,
        0,
        -1,
        0.004,
        0.005,
        0.015,
        2.675,
        1.005,
        "19.99",
        " 1e2 ",
        "+.5",
        "5.",
        "5d",
        "NaN",
        "",
        True,
    ),
    "quantity": (
        None,
        0,
        -1,
        -1.5,
        2.5,
        3.0,
        "2",
        "2.0",
        "two",
        "0x10",
        "1e400",
        "\t2",
        "1_0",
        [2],
        1e3,
    ),
    "discount": (
        None,
        0,
        1,
        1.0001,
        -0.1,
        "",
        "0.2",
        "x",
        0.12355,
        0.00005,
        0.10002,
        0.03125,
        False,
        {},
    ),
    "date": (
        *(
            "2024/3/5 1:2:3",
            "2024-03-10T02:30:00Z",
            "2024-11-03T01:30:00",
            "3-5-2024",
            " 2024-02-29\t",
            "2024-3-5",
        ),
        *(
            None,
            "",
            "2023-02-29",
            "2024-13-01",
            "13-01-2024",
            "24-03-05",
            "2024/03/05",
            "2024-03-05 24:00:00",
        ),
        *(
            "2024-03-05T10:00:00+01:00",
            "2024-03-05 10:00:00.5",
            "2024-03-05 10:00",
            "2024-03-05 10:00:00Z",
            20240305,
        ),
    ),
    "region": (None, "", " nORTH\t", "WEST", "Nrth", "North East", 1),
}
EDGE_CASE_SALES = tuple(
    make_sale(f"T-{field}-{i}", **{field: value})
    for field, values in EDGE_CASE_SALE_VALUES.items()
    for i, value in enumerate(values)
) + (
    make_sale(None),
    make_sale(" "),
    make_sale(42),
    make_sale(" t1 "),
    make_sale("T-extra", note={"deep": [1, None]}),
    {"region": "x"},
)
# Distinct JSON keys that could easily be treated as the same key.
SIMILAR_KEYS = (
    {"a": 1, "b": 1},
    {"a: BIGINT, b": 1},
    {"A": 1, "b": 1},
    {"product.id": 1, "product": {"id": 1}},
)

_VALID_CUSTOMERS_JSON = json.dumps([customer("C-whole")])

UNREADABLE_FILES = (
    *(
        None,
        "",
        "null",
        "{}",
        json.dumps(customer()),
        _VALID_CUSTOMERS_JSON[:-1],
        f"{_VALID_CUSTOMERS_JSON} x",
        f"[{_VALID_CUSTOMERS_JSON}]",
    ),
    *(
        f"{_VALID_CUSTOMERS_JSON[:-1]}, {item}]"
        for item in ("null", "1", '"text"', '""', "[]")
    ),
    f'{_VALID_CUSTOMERS_JSON}],"x":[1',
)
EDGE_CASE_CUSTOMER_VALUES = {
    "customer_name": (None, "", "  ", " Bo ", "\tBo", "x" * 99 + " y", "🧀" * 120, 5),
    "email": (
        None,
        "",
        " ",
        " a@b.example ",
        "a.b@c",
        "@a.b",
        "a@b",
        "a.b",
        "a@b." + "c" * 250,
        "a@b." + "c" * 251,
        1,
    ),
    "region": (None, " ", "north", "Abroad"),
    "join_date": (
        *(
            "2023/04/05",
            "2023-04-05T23:59:59Z",
            "2023-4-5",
            " 2023-04-05",
            "2023-04-05 later",
            "2023-02-30",
        ),
        *("2023-04-05T25:00:00Z", "2023-04-05\n", "1500-01-01", None, 20230405),
    ),
    "loyalty_points": (
        None,
        0,
        -1,
        "5",
        "",
        1.0,
        1.5,
        1e30,
        True,
        [1],
        {"a": 1},
        2**53 + 1,
        2**63,
        -(2**63),
    ),
}
EDGE_CASE_CUSTOMERS = (
    *(
        customer(f"{field[:9]}{i}", **{field: value})
        for field, values in EDGE_CASE_CUSTOMER_VALUES.items()
        for i, value in enumerate(values)
    ),
    *map(
        customer,
        (None, "", "   ", " C2 ", "c2", "\t", 77, "x" * 20, "x" * 21, " " * 25 + "y"),
    ),
    customer(None, loyalty_points="5"),
    customer("C3", email="@", note="n" * 5000),
    {},
)

_PRODUCTS = ("P1", "P1", "P1", "P2", "P3", "P4", "P5", "P6", "P-GONE")
_CUSTOMERS = ("C1", "C1", "C1", "C2", "C3", "C4", "C5", "C10", "C-GONE")
_DAYS = (
    "2023-12-31",
    "2024-01-01",
    "2024-01-02",
    "2024-01-28",
    "2024-01-29",
    "2024-03-10",
    "2024-09-30",
    "2024-10-01",
)


def generate_sale_kwargs(rng: random.Random, transaction_id: str) -> dict:
    """Generate keyword arguments for a valid sale, using low-cardinality values so that ties are common."""
    return {
        "transaction_id": transaction_id,
        "customer_id": rng.choice(_CUSTOMERS),
        "product_id": rng.choice(_PRODUCTS),
        "price": rng.choice((10, 125, 125, 250, 999.99)),
        "quantity": rng.choice((1, 4, 8)),
        "discount": rng.choice((None, 0, 0.125)),
        "date": rng.choice(_DAYS) + rng.choice(("", " 02:30:00", " 23:59:59")),
        "region": rng.choice(("North", "South", "East")),
    }


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    sales_kwargs = [generate_sale_kwargs(rng, f"T{i}") for i in range(120)]
    facts = [make_fact(**kwargs) for kwargs in sales_kwargs]
    facts[0] |= {
        "region": "north ",
        "customer_id": "c1",
        "source_file": None,
        "load_run_id": None,
    }
    facts[1] |= {
        "region": "Void",
        "quantity": 0,
        "gross_amount": 0.0,
        "discount_amount": 0.0,
        "net_amount": 0.0,
    }
    facts[2] |= {
        "unit_price": -3.0,
        "discount": 1.5,
        "net_amount": -12.34,
        "load_run_id": "unlogged",
    }
    for recent_fact in facts[100:]:
        recent_fact |= {
            rng.choice(("loaded_at", "updated_at")): datetime(2024, 12, 24),
            "load_run_id": "r2",
        }
    return {
        "sales_feed": _generate_sales_feed(rng, sales_kwargs),
        "fact_sales": facts,
        "dim_product": [
            product(f"P{n}", category=("Kitchen", "kitchen", "Café")[n % 3])
            for n in range(1, 9)
        ],
        "dim_customer": [
            make_dim_customer(f"C{n}", datetime.fromisoformat(_DAYS[n % 6]))
            for n in range(1, 12)
        ],
        "wh_fact_sales": [
            *(to_warehouse_fact(row) for row in facts[:80]),
            *(
                to_warehouse_fact(make_fact(**generate_sale_kwargs(rng, f"T{i}")))
                for i in (*range(90, 110), 900, 901)
            ),
            to_warehouse_fact(
                make_fact("T-retired", product_id="P0"),
                region="Central",
                net_amount=1000.0001,
            ),
        ],
        "wh_dim_customer": [
            *(
                member("C1"),
                member("C2", email=None),
                member("C-LEFT", region="Unknown"),
            ),
            {"customer_id": "C3", "updated_at": datetime(2024, 1, 1)},
        ],
        **_generate_log_tables(rng),
        **_generate_customer_tables(rng),
    }


def _generate_sales_feed(rng: random.Random, sales_kwargs: list[dict]) -> list[dict]:
    def generate_incoming_sale() -> dict:
        original_sale = rng.choice(sales_kwargs[:30])
        new_sale = generate_sale_kwargs(rng, f"N{rng.randrange(15)}")
        corrected_sale = generate_sale_kwargs(rng, original_sale["transaction_id"])
        return make_sale(
            **rng.choice(
                (
                    original_sale,
                    original_sale | {"name": "Urn"},
                    corrected_sale,
                    new_sale,
                )
            )
        )

    files = {
        f"{name}.json": [generate_incoming_sale() for _ in range(50)]
        for name in ("b", "B", "it's 100% c")
    }
    files |= {
        "a.json": EDGE_CASE_SALES,
        "broken.json": MALFORMED_PAYLOADS + SIMILAR_KEYS,
        "storm.json": [make_sale("T7")] * 100,
    }
    rows = make_sales_feed(**files)
    rng.shuffle(rows)
    return rows


def _generate_log_tables(rng: random.Random) -> dict[str, list[dict]]:
    row_counts = {
        "rows_extracted": 120,
        "rows_rejected": 0,
        "rows_inserted": 100,
        "rows_updated": 20,
        "rows_skipped": 0,
    }
    runs = []
    for i in range(12):
        status = rng.choice(("SUCCESS", "FAILED", "RUNNING"))
        started_at = datetime(2024, 3, 10, rng.randrange(1, 4))
        finished_at = (
            None
            if status == "RUNNING"
            else started_at + timedelta(seconds=rng.choice((-1.5, 0.9, 7200)))
        )
        run = {
            "run_id": f"r{i}",
            "source_file": rng.choice((None, "a", "b")),
            "status": status,
        }
        runs.append(
            run
            | {"started_at": started_at, "finished_at": finished_at}
            | (row_counts if status == "SUCCESS" else {})
        )
    reasons = (
        "invalid region",
        "unparseable date; invalid region",
        "x; x",
        "x;  y",
        "",
        *"abcdefgh",
    )
    rejects = [
        {
            "reject_id": i,
            "load_run_id": rng.choice(("r1", "r2", "lost")),
            "transaction_id": rng.choice((None, "T1", "T2", "t2", "T110", "T-never")),
            "reject_reason": rng.choice((reasons[0], rng.choice(reasons))),
            "raw_payload": "{}",
            "rejected_at": datetime(2024, rng.choice((11, 12)), rng.choice((1, 2))),
        }
        for i in range(80)
    ]
    return {"etl_run_log": runs, "rejected_records": rejects}


def _generate_customer_tables(rng: random.Random) -> dict[str, list[dict]]:
    def generate_customer_row(customer_id: str) -> dict:
        return member(
            customer_id,
            customer_name=rng.choice(("Unknown", "Ada", "Bo")),
            email=rng.choice(
                (
                    None,
                    "",
                    " A@x.example",
                    "a@X.example",
                    f"{rng.randrange(9)}@x.example",
                )
            ),
            region=rng.choice(("Unknown", "North", "north", "South")),
            join_date=rng.choice((None, date(2020, 2, 29))),
            loyalty_points=rng.choice((0, 5, 2**55 + 1)),
        )

    staging_rows = [
        generate_customer_row(f"C{rng.randrange(20)}")
        | {
            "source_row_num": rng.randrange(3),
            "run_id": rng.choice((None, "20241201", "20241228", "20241228")),
            "etl_load_date": datetime(2024, 12, 25)
            + timedelta(seconds=rng.choice((-1, 0, 10**6))),
        }
        for _ in range(60)
    ]
    errors = [
        {
            "error_id": i,
            "package_name": rng.choice((None, "", "load")),
            "customer_id": rng.choice((None, " ", "C1", " C1 ", "c1", "C99")),
            "error_reason": rng.choice(
                (None, "Invalid email", "Negative loyalty points")
            ),
            "raw_record": rng.choice((None, "", " {\n} ")),
            "logged_at": rng.choice(
                (None, datetime(2024, 10, 3), datetime(2024, 10, 2, 23, 59, 59))
            ),
            "run_id": rng.choice((None, "", "r1", "r2")),
        }
        for i in range(60)
    ]
    updates = [
        customer("C1", email=None),
        customer("C1", loyalty_points=-1),
        customer("C2", region="West"),
    ]
    return {
        "customer_master": [
            generate_customer_row(f"C{i}") for i in (1, 2, *range(4, 15))
        ],
        "customer_staging": staging_rows + staging_rows[:5],
        "customer_errors": errors,
        "customer_files": customer_files(
            list(EDGE_CASE_CUSTOMERS), *UNREADABLE_FILES, [], updates
        ),
    }
