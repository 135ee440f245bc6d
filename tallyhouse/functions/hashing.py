"""Content hashing and deterministic, hash-based random values."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, get, lit


def json_hash(json_text: str) -> Column:
    """Return the SHA-256 of ``to_json`` output, with escapes normalized to match other JSON writers.

    Spark escapes control characters with uppercase hex digits; stored hashes use lowercase.
    """
    normalized = json_text
    for digit in "ABCDEF":
        normalized = rf"regexp_replace({normalized}, r'(?<!\\)((?:\\\\)*\\u00[01]){digit}', '$1{digit.lower()}')"
    return expr(
        rf"sha2(IF(contains({json_text}, r'\u00'), {normalized}, {json_text}), 256)"
    )


def seeded_hash(key: str, seed: int, salt: str) -> Column:
    """Return a pseudorandom 64-bit hash that depends only on the key, seed and salt.

    Unlike ``rand``, the result is unaffected by partitioning, row order or task retries.
    """
    return expr(f"xxhash64({key}, {seed}L, '{salt}')")


def seeded_index(key: str, seed: int, salt: str, size: int) -> Column:
    """Return a deterministic, uniformly distributed integer from 0 to ``size`` - 1."""
    return expr(f"pmod(xxhash64({key}, {seed}L, '{salt}'), {size}L)")


def seeded_choice(key: str, seed: int, salt: str, choices: Sequence[object]) -> Column:
    """Return a deterministic, uniformly sampled value from a list of constants."""
    return get(
        lit(list(choices)), seeded_index(key, seed, salt, len(choices)).cast("int")
    )
