"""What loading the waiting customer files would change, worked out without writing anything."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.customers import records
from tallyhouse.operators.merge import join_old_and_new
from tallyhouse.schemas import CUSTOMER_ATTRIBUTES, UNKNOWN
from tallyhouse.sources.tables import read_tables

# Defaults the load stores for missing attributes, as SQL string literals; other attributes stay null.
_DEFAULTS = {
    "customer_name": f"'{UNKNOWN}'",
    "region": f"'{UNKNOWN}'",
    "loyalty_points": "'0'",
}


def get_attribute_changes(master: DataFrame, latest_records: DataFrame) -> DataFrame:
    """Return one row per existing customer and changed attribute, with the old and new values as strings.

    The ``effect`` is ``filled`` when a missing value is populated, ``erased`` when a value is reset to
    null or the default, and ``replaced`` otherwise.
    """
    stack_args = ", ".join(
        f"'{name}', string(old.{name}), string(new.{name}), {_DEFAULTS.get(name, 'NULL')}"
        for name in CUSTOMER_ATTRIBUTES
    )
    matched = join_old_and_new(master, latest_records, "customer_id", how="inner")
    unpivoted = matched.selectExpr(
        "customer_id",
        f"stack({len(CUSTOMER_ATTRIBUTES)}, {stack_args}) AS (attribute, old_value, new_value, gap)",
        "new.file_id",
        "new.source_row_num",
    )
    return unpivoted.filter("NOT old_value <=> new_value").selectExpr(
        "* EXCEPT (gap)",
        "CASE WHEN old_value <=> gap THEN 'filled' WHEN new_value <=> gap THEN 'erased' ELSE 'replaced' END AS effect",
    )


def customer_change_preview(spark: SparkSession, location: str) -> DataFrame:
    """Preview the attributes that pending files would fill, replace or erase, since the master keeps no history."""
    files, master = read_tables(spark, location, "customer_files", "customer_master")
    valid = records.valid_records(records.validate(records.parse_records(files)))
    return get_attribute_changes(master, records.get_latest_records(valid))
