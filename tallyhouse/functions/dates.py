"""Date parsing and calendar helpers for timezone-naive timestamps."""

import re
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit

_YEAR = "(?!0000)[0-9]{4}"


def _format_to_regex(fmt: str, full_width: bool) -> str:
    pattern = re.sub("MM|dd|HH|mm|ss", "[0-9]{2}" if full_width else "[0-9]{1,2}", fmt)
    return rf"^{pattern.replace('yyyy', _YEAR)}\z"


def match_format_index(
    text: str, formats: Sequence[str], *, full_width: bool = False
) -> Column:
    """Return the 1-based index of the first format that matches the text, or null if none does.

    Formats use yyyy, MM, dd, HH, mm and ss; other characters are literals.
    Years need four digits. Other fields take one or two, or exactly two with ``full_width``.
    """
    branches = " ".join(
        f"WHEN {text} RLIKE r'{_format_to_regex(fmt, full_width)}' THEN {index}"
        for index, fmt in enumerate(formats, start=1)
    )
    return expr(f"CASE {branches} END")


def parse_timestamp(text: str, format_index: str, formats: Sequence[str]) -> Column:
    """Parse text using its ``format_index`` from :func:`match_format_index`; invalid timestamps become null.

    The text is rearranged into ISO order and cast. This is much cheaper than trying each formatter
    in turn, because each one throws on a mismatch.
    """
    reordered = f"concat(right({text}, 4), '-', left({text}, length({text}) - 5))"
    branches = " ".join(
        f"WHEN {index} THEN {text if fmt.startswith('yyyy') else reordered}"
        for index, fmt in enumerate(formats, start=1)
    )
    return expr(
        f"try_cast(replace(CASE {format_index} {branches} END, '/', '-') AS timestamp_ntz)"
    )


def month_start(timestamp: str) -> Column:
    """Truncate to the first day of the month, which is a cheaper grouping key than the month label."""
    return expr(f"trunc(date({timestamp}), 'month')")


def month_label(timestamp: str) -> Column:
    """Format a date or timestamp as yyyy-MM."""
    return expr(f"substring_index(string(date({timestamp})), '-', 2)")


def timestamp_literal(timestamp: datetime | None) -> Column:
    """Return a ``timestamp_ntz`` literal; plain ``lit`` would interpret it in the system time zone."""
    return lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how the tables store it."""
    return datetime.now(UTC).replace(tzinfo=None)
