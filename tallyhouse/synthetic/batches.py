"""Generate raw sales test batches of any size, with known defects, duplicates, corrections and late records.

Every value is derived from a hash of the seed and the record number. A batch is therefore independent
of partitioning, and a duplicate is generated by reusing a record number.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, get, lit, when

from tallyhouse.functions.hashing import seeded_choice, seeded_index
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.ranking import (
    sample_exactly,
    with_global_row_number,
    with_permuted_index,
)
from tallyhouse.schemas import REGIONS, STAR_SCHEMA
from tallyhouse.session import materialize, run_concurrently, scratch_path
from tallyhouse.sources.tables import read_tables

SEED = 42

# Value ranges for valid records.
MAX_QUANTITY = 8
DISCOUNTS = (None, 0.0, 0.05, 0.1, 0.15, 0.2)
INITIAL_PERIOD = (date(2023, 1, 1), date(2023, 12, 31))
NEW_PERIOD = (date(2025, 1, 1), date(2025, 2, 28))
LATE_PERIOD = (date(2024, 11, 1), date(2024, 12, 20))

# Maps each defect to the field it corrupts and the SQL expression for the invalid value.
DEFECTS = {
    "null_customer": ("customer_id", "NULL"),
    "neg_qty": ("quantity", "-1 - quantity"),
    "zero_qty": ("quantity", "0"),
    "bad_region": ("region", "IF(quantity % 2 = 0, reverse(region), 'Overseas')"),
    "bad_date": ("date_text", "IF(quantity % 2 = 0, '2023-02-30', 'last Tuesday')"),
    "neg_price": ("price", "-abs(price)"),
    "bad_discount": ("discount", "IF(quantity % 2 = 0, 1.25, -0.1)"),
    "missing_product": ("product_id", "NULL"),
}
INITIAL_DEFECT_RATE = 0.1
INCREMENTAL_DEFECT_RATE = 0.05

# Number of records of each kind in an incremental batch, per 800 existing sales.
INCREMENTAL_MIX = {"new": 150, "late": 3, "repeat": 15, "changed": 5}

_FIELDS = (
    *(
        "kind",
        "defect",
        "transaction_id",
        "customer_id",
        "product_id",
        "product_name",
        "category",
    ),
    *("price", "quantity", "discount", "date_text", "region"),
)


def generate_catalog(
    spark: SparkSession, num_products: int, num_customers: int, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Generate synthetic products and customers for an initial batch when no store exists yet."""
    catalog = spark.range(1, num_products + 1).withColumn(
        "list_price", seeded_index("id", seed, "price", 1000) + 0.99
    )
    return (
        catalog.selectExpr(
            "'P' || id AS product_id",
            "'Item ' || id AS product_name",
            "'Range ' || id % 3 AS category",
            "list_price",
        ),
        spark.range(1, num_customers + 1).selectExpr("'C' || id AS customer_id"),
    )


def generate_initial_batch(
    products: DataFrame, customers: DataFrame, size: int, seed: int = SEED
) -> DataFrame:
    """Generate ``size`` new records, 10% of them defective, plus 2% exact and 1% modified duplicates.

    Records are generated in ``row_num`` order; the sequence has a few gaps.
    """
    num_exact_duplicates = size * 2 // 100
    num_modified_duplicates = size // 100
    num_records = size + num_exact_duplicates + num_modified_duplicates
    radix = _permutation_radix(num_records)
    row_numbers = products.sparkSession.range(radix * radix).toDF("row_num")
    kind_sql = f"CASE WHEN slot < {size} THEN 'fresh' WHEN slot < {size + num_exact_duplicates} THEN 'copy' ELSE 'altered' END"
    original_number = seeded_index("slot", seed, "original", max(size, 1))
    slots = with_permuted_index(row_numbers, "row_num", "slot", radix, seed).filter(
        f"slot < {num_records}"
    )
    slots = slots.withColumns(
        {
            "kind": expr(kind_sql),
            "number": when(col("slot") < size, col("slot")).otherwise(original_number),
        }
    )
    event_time = _random_timestamp(INITIAL_PERIOD, seed)
    records = _draw(
        slots, products, customers, seed, "T", event_time, lit(INITIAL_DEFECT_RATE)
    )
    return records.withColumn(
        "quantity", expr("quantity + IF(kind = 'altered', 1, 0)")
    ).select("row_num", *_FIELDS)


def generate_incremental_batch(
    facts: DataFrame, products: DataFrame, customers: DataFrame, seed: int = SEED
) -> DataFrame:
    """Generate a batch of new and late sales, plus duplicates and corrections of valid rows in ``facts``."""
    valid_facts = facts.filter(
        f"quantity > 0 AND unit_price > 0 AND region IN {REGIONS}"
    )
    product_attributes = products.select("product_id", "product_name", "category")
    candidates = join_dimension(
        valid_facts,
        product_attributes,
        "product_id",
        spread_by="transaction_id",
        how="inner",
    )
    num_candidates, id_prefix = run_concurrently(
        facts.sparkSession, candidates.count, lambda: _find_unused_prefix(facts)
    )
    num_new, num_late, num_duplicates, num_changed = (
        num_candidates * weight // 800 for weight in INCREMENTAL_MIX.values()
    )

    def generate_new_and_late_sales() -> DataFrame:
        slots = facts.sparkSession.range(num_new + num_late).selectExpr(
            "id AS slot", "id AS number", f"IF(id < {num_new}, 'new', 'late') AS kind"
        )
        is_new = col("kind") == "new"
        event_time = when(is_new, _random_timestamp(NEW_PERIOD, seed)).otherwise(
            _random_timestamp(LATE_PERIOD, seed)
        )
        return _draw(
            slots,
            products,
            customers,
            seed,
            id_prefix,
            event_time,
            when(is_new, INCREMENTAL_DEFECT_RATE),
        )

    def sample_resent_sales() -> DataFrame:
        return sample_exactly(
            candidates,
            "transaction_id",
            num_duplicates + num_changed,
            num_candidates,
            seed,
        ).withColumns(
            {
                "slot": expr(f"{num_new + num_late} + position - 1"),
                "kind": expr(f"IF(position <= {num_duplicates}, 'repeat', 'changed')"),
                "defect": lit(None).cast("string"),
                "price": col("unit_price"),
                "quantity": expr(f"quantity + IF(position <= {num_duplicates}, 0, 3)"),
                "date_text": expr("left(string(transaction_date), 19)"),
            }
        )

    generated, resent = (
        df.select("slot", *_FIELDS)
        for df in run_concurrently(
            facts.sparkSession, generate_new_and_late_sales, sample_resent_sales
        )
    )
    radix = _permutation_radix(num_new + num_late + num_duplicates + num_changed)
    return with_permuted_index(
        generated.union(resent), "slot", "row_num", radix, seed
    ).select("row_num", *_FIELDS)


def write_batch(batch: DataFrame, path: str, source_file: str) -> None:
    """Write a batch as JSON Lines with a nested product, the format ``load_sales`` reads with ``json_lines``."""
    records = batch.orderBy("row_num").selectExpr(
        "transaction_id",
        "customer_id",
        "struct(product_id AS id, product_name AS name, category, price) AS product",
        "quantity",
        "discount",
        "date_text AS date",
        "region",
    )
    records.write.option("ignoreNullFields", "false").json(
        f"{path}/source_file={source_file}"
    )


def _draw(
    slots: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    seed: int,
    id_prefix: str,
    event_time: Column,
    defect_rate: Column,
) -> DataFrame:
    """Generate a sales record for each row of ``slots``, derived deterministically from its ``number``."""
    product_attributes = products.selectExpr(
        "product_id", "product_name", "category", "list_price AS price"
    )
    indexed_dimensions = run_concurrently(
        slots.sparkSession,
        lambda: with_global_row_number(product_attributes, ["product_id"]),
        lambda: with_global_row_number(
            customers.select("customer_id"), ["customer_id"]
        ),
    )
    # The join keys are uniformly distributed, so these joins are not skewed.
    for join_key, (dimension, num_rows) in zip(
        ("product_no", "customer_no"), indexed_dimensions, strict=True
    ):
        slots = slots.withColumn(
            join_key, seeded_index("number", seed, join_key, max(num_rows, 1)) + 1
        )
        slots = slots.join(
            dimension.withColumnRenamed("position", join_key), join_key, "left"
        )

    is_defective = (
        seeded_index("number", seed, "defective", 10**9) < defect_rate * 10**9
    )
    valid_records = slots.withColumn("time", event_time.cast("string")).withColumns(
        {
            "transaction_id": expr(
                f"'{id_prefix}' || lpad(string(number + 1), 14, '0')"
            ),
            "quantity": seeded_index("number", seed, "quantity", MAX_QUANTITY) + 1,
            "discount": seeded_choice("number", seed, "discount", DISCOUNTS),
            "region": seeded_choice("number", seed, "region", REGIONS),
            "date_text": get(
                _date_format_variants("time"),
                seeded_index("number", seed, "layout", 4).cast("int"),
            ),
            "defect": when(
                is_defective, seeded_choice("number", seed, "defect", list(DEFECTS))
            ),
        }
    )
    defect_expressions: dict[str, str] = {}
    for defect, (field, expression) in DEFECTS.items():
        defect_expressions[field] = (
            f"IF(defect = '{defect}', {expression}, {defect_expressions.get(field, field)})"
        )
    return valid_records.withColumns(
        {field: expr(expression) for field, expression in defect_expressions.items()}
    )


def _random_timestamp(period: tuple[date, date], seed: int) -> Column:
    start_date, end_date = period
    offset_seconds = seeded_index(
        "number", seed, "time", ((end_date - start_date).days + 1) * 86_400
    )
    return expr(f"TIMESTAMP_NTZ '{start_date}'") + offset_seconds * expr(
        "INTERVAL '1' SECOND"
    )


def _date_format_variants(column: str) -> Column:
    """Return an array with a ``yyyy-MM-dd HH:mm:ss`` string in four of the date formats that the load accepts."""
    return expr(
        f"""array(replace({column}, '-', '/'), replace({column}, ' ', 'T') || 'Z',
                            substring({column}, 6, 5) || '-' || left({column}, 4), left({column}, 10))"""
    )


def _find_unused_prefix(facts: DataFrame) -> str:
    """Return a prefix (N1-, N2-, ...) that no stored transaction id starts with."""
    prefix_number_sql = (
        "bigint(nullif(regexp_extract(transaction_id, '^N([0-9]{1,18})-'), ''))"
    )
    max_prefix_number = (
        facts.filter("transaction_id LIKE 'N%'")
        .selectExpr(f"max({prefix_number_sql})")
        .first()[0]
    )
    return f"N{(max_prefix_number or 0) + 1}-"


def _permutation_radix(num_records: int) -> int:
    return math.isqrt(num_records) + 1


def synthetic_initial_batch(
    spark: SparkSession,
    location: str,
    size: int | None = None,
    seed: int = SEED,
    output: str | None = None,
) -> DataFrame:
    """Write and return an initial batch for the store's products and customers; ``size`` defaults to its fact count."""
    facts, products, customers = read_tables(spark, location, *STAR_SCHEMA)
    batch = materialize(
        generate_initial_batch(
            products, customers, facts.count() if size is None else size, seed
        ),
        "batch",
    )
    write_batch(batch, output or scratch_path(spark, "synthetic"), "batch_1")
    return batch


def synthetic_incremental_batch(
    spark: SparkSession, location: str, seed: int = SEED, output: str | None = None
) -> DataFrame:
    """Write and return an incremental batch based on the store's existing sales."""
    batch = materialize(
        generate_incremental_batch(*read_tables(spark, location, *STAR_SCHEMA), seed),
        "batch",
    )
    write_batch(batch, output or scratch_path(spark, "synthetic"), "batch_2")
    return batch
