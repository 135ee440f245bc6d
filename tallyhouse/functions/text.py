"""Text cleaning helpers."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr

# All Unicode whitespace characters; the highest is the ideographic space, U+3000.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def clean_text(text: str) -> Column:
    """Trim leading and trailing Unicode whitespace, returning null if the result is empty."""
    # Trimming with a character list is slow, so skip it for ASCII text that starts and ends with a visible character.
    is_trimmed_ascii = f"octet_length({text}) = length({text}) AND least({text}, substring({text}, -1)) >= '!'"
    return expr(
        f"nullif(IF({is_trimmed_ascii}, {text}, btrim({text}, '{WHITESPACE}')), '')"
    )


def trim_spaces(text: str) -> Column:
    """Trim leading and trailing spaces (not tabs or other whitespace), returning null if the result is empty."""
    return expr(f"nullif(trim({text}), '')")


def normalize_choice(text: str, choices: Iterable[str]) -> Column:
    """Return the value in ``choices`` that matches the text case-insensitively, or null if none does."""
    map_entries = ", ".join(f"'{choice.lower()}', '{choice}'" for choice in choices)
    return expr(f"try_element_at(map({map_entries}), lower({text}))")
