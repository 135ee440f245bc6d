"""Named data-quality rules, all evaluated in a single pass over the data."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import array_distinct, expr, split

REASON_SEPARATOR = "; "


class ValidationRule(NamedTuple):
    """A rule that fails rows where the SQL predicate ``broken_when`` is true. A null result passes."""

    reason: str
    broken_when: str

    @property
    def branch(self) -> str:
        """The rule as a WHEN clause of a CASE expression."""
        escaped_reason = self.reason.replace("\\", "\\\\").replace("'", "\\'")
        return f"WHEN {self.broken_when} THEN '{escaped_reason}'"


def all_failure_reasons(rules: Sequence[ValidationRule]) -> Column:
    """Return the reasons for all failed rules, concatenated in rule order, or null if all rules pass."""
    case_exprs = ", ".join(f"CASE {rule.branch} END" for rule in rules)
    return expr(f"nullif(concat_ws('{REASON_SEPARATOR}', {case_exprs}), '')")


def first_failure_reason(rules: Sequence[ValidationRule]) -> Column:
    """Return the reason for the first failed rule, or null if all rules pass."""
    return expr(f"CASE {' '.join(rule.branch for rule in rules)} END")


def split_reasons(reasons_column: str) -> Column:
    """Split a column produced by :func:`all_failure_reasons` into an array of distinct reasons."""
    return array_distinct(split(reasons_column, REASON_SEPARATOR))
