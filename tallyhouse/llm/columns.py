"""Column expressions that the operators use to read text input."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, crc32, lit, make_valid_utf8


def sanitize_text(col_name: str = "text") -> Column:
    """Return valid Unicode text: nulls become empty strings and invalid bytes become replacement characters."""
    return coalesce(make_valid_utf8(col(col_name).cast("string")), lit(""))


def text_bytes(col_name: str = "text") -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return coalesce(col(col_name).cast("binary"), lit(b""))


def in_fold(col_name: str, num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the id string modulo ``num_folds`` equals ``fold``. Null ids are in no fold."""
    return (crc32(col(col_name).cast("string")) % num_folds).eqNullSafe(fold)
