"""Numeric parsing, and rounding and aggregation of monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

# A plain cast would also accept "5d", "NaN" and hexadecimal floats.
DECIMAL_NUMBER = r"^ *[+-]?([0-9]++(\.[0-9]*+)?|\.[0-9]++)([eE][+-]?[0-9]++)? *\z"


def parse_number(text: str) -> Column:
    """Parse a decimal string as a double, returning null if it is invalid or not finite."""
    number = f"IF({text} RLIKE r'{DECIMAL_NUMBER}', try_cast({text} AS double), NULL)"
    return expr(f"nullif(nullif({number}, double('inf')), double('-inf'))")


def to_cents(amount: str) -> Column:
    """Round to 2 decimals, half to even, in double arithmetic. This is the rounding rule for sale amounts."""
    return expr(f"rint(({amount}) * 100) / 100")


def format_fixed_point(value: str, decimals: int) -> Column:
    """Format a non-negative double with ``decimals`` decimal places, exactly matching C's printf.

    ``format_string`` rounds the shortest decimal representation instead of the binary value, so it
    differs on inputs such as 0.12355. When the scaled value is exactly halfway between two integers,
    the rounding error of the multiplication (Dekker's exact product) breaks the tie.
    """
    scale = 10**decimals
    scaled = f"({value} * {scale})"
    high = f"({value} * 134217729 - ({value} * 134217729 - {value}))"
    error = f"(({high} * {scale} - {scaled}) + ({value} - {high}) * {scale})"
    rounded = f"rint({scaled} + IF(abs({scaled} - rint({scaled})) = 0.5, signum({error}) / 2, 0))"
    return expr(
        f"IF({scaled} < 4e15, string(bigint({rounded}) * {1 / scale:.{decimals}f}BD),"
        f" format_string('%.{decimals}f', {value}))"
    )


def _sum_in_cents(amount: str) -> str:
    # Whole cents sum exactly as doubles, so totals do not depend on partitioning.
    # Fractional cents, which only occur in malformed amounts, are summed separately.
    in_cents = f"({amount}) * 100D"
    return f"(sum(rint({in_cents})) + round(sum({in_cents} - rint({in_cents})), 6))"


def money_subtotal(amount: str) -> Column:
    """Return the unrounded sum of an amount, for further aggregation with :func:`money_total`."""
    return expr(f"{_sum_in_cents(amount)} / 100")


def money_total(amount: str) -> Column:
    """Sum an amount as a double, rounded half away from zero to 2 decimals. Return 0 for empty input."""
    return expr(f"coalesce(round({_sum_in_cents(amount)}) / 100, 0)")


def percent(numerator: str, denominator: str) -> Column:
    """Return 100 * numerator / denominator as a double, or null if the denominator is 0."""
    return expr(f"try_divide(100 * double({numerator}), double({denominator}))")


def round_half_away(value: Column, decimals: int) -> Column:
    """Round a double half away from zero, first removing floating-point error that could round a tie down."""
    return F.round(F.round(value, 9), decimals)
