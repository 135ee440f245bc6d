"""Strict JSON parsing against a declared schema."""

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import expr

_STRICT = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'damage')"
_OPENING_KEY = secrets.token_hex(8)
_CLOSING_KEY = secrets.token_hex(8)


def parse_strict(text: str, data_type: str, then: str = "value") -> Column:
    """Parse exactly one JSON value of ``data_type``, or return null. ``then`` can transform the parsed ``value``.

    ``from_json`` ignores trailing content and returns partially parsed records, so the text is
    wrapped in an envelope that is only well formed around a complete value. The envelope keys
    are random to prevent injection: the input cannot close the envelope and forge another.
    """
    envelope = f"""concat('{{"sealed":{{"{_OPENING_KEY}":[', {text}, '],"{_CLOSING_KEY}":[]}}}}')"""
    parsed = f"from_json({envelope}, 'sealed map<string, array<{data_type}>>, damage string', {_STRICT})"
    is_complete = f"""envelope.damage IS NULL AND map_keys(envelope.sealed) = array('{_OPENING_KEY}', '{_CLOSING_KEY}')
                      AND size(get(map_values(envelope.sealed), 0)) = 1"""
    items = f"get(map_values(get(filter(array({parsed}), envelope -> {is_complete}), 0).sealed), 0)"
    return expr(f"get(transform({items}, value -> IF(value IS NULL, NULL, {then})), 0)")


def json_type(variant: str) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, array or object."""
    return expr(f"""
        CASE left(coalesce(schema_of_variant({variant}), 'VOID'), 4)
            WHEN 'STRI' THEN 'string' WHEN 'BOOL' THEN 'boolean' WHEN 'VOID' THEN 'null'
            WHEN 'ARRA' THEN 'array' WHEN 'OBJE' THEN 'object' ELSE 'number'
        END""")
