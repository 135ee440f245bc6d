"""Tests that compare the column expressions with equivalent results in plain Python."""

import hashlib
import json
import random
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tallyhouse.functions.dates import (
    match_format_index,
    month_label,
    timestamp_literal,
)
from tallyhouse.functions.hashing import json_hash, seeded_index
from tallyhouse.functions.json import json_type, parse_strict
from tallyhouse.functions.numbers import (
    to_cents,
    format_fixed_point,
    money_total,
    parse_number,
    percent,
    round_half_away,
)
from tallyhouse.functions.text import normalize_choice, clean_text, trim_spaces
from tallyhouse.sales.records import DATE_LAYOUTS
from tests.support import model
from tests.support.tables import create_df


def evaluate(spark, expression: Column, values, dtype: str = "string") -> list:
    """Evaluate ``expression`` over ``values`` as column ``x`` and collect the results."""
    return [
        row[0]
        for row in create_df(spark, ((value,) for value in values), x=dtype)
        .select(expression)
        .collect()
    ]


def test_clean_text_strips_all_whitespace_and_trim_spaces_strips_only_spaces(spark):
    texts = [None, "", " \t\n", "\u00a0a b\u3000", " \ta ", "\u200ba"]
    assert evaluate(spark, clean_text("x"), texts) == [
        None,
        None,
        None,
        "a b",
        "a",
        "\u200ba",
    ]
    assert evaluate(spark, trim_spaces("x"), texts) == [
        None,
        None,
        "\t\n",
        "\u00a0a b\u3000",
        "\ta",
        "\u200ba",
    ]


def test_normalize_choice_ignores_case_only(spark):
    normalized = normalize_choice("x", ["North", "South"])
    assert evaluate(spark, normalized, ["nORTH", "south", " North", "East", None]) == [
        "North",
        "South",
        None,
        None,
        None,
    ]


def test_parse_number_accepts_only_finite_decimal_numbers(spark):
    valid_cases = {"5": 5, " -1.5e2 ": -150, "+.5": 0.5, "5.": 5, "1e-400": 0}
    invalid_cases = [
        None,
        "",
        ".",
        "5d",
        "5f",
        "NaN",
        "Infinity",
        "0x1p3",
        "1e400",
        "1,5",
        "\t5",
        "5\n",
        "٥",
        "1e",
    ]
    assert evaluate(spark, parse_number("x"), valid_cases) == list(valid_cases.values())
    assert set(evaluate(spark, parse_number("x"), invalid_cases)) == {None}


def test_to_cents_rounds_half_to_even_in_double_precision(spark):
    amounts = [i / 1000 for i in range(-500, 5000)]
    assert evaluate(spark, to_cents("x"), amounts, "double") == list(
        map(model.cents, amounts)
    )


def test_format_fixed_point_matches_printf(spark):
    rng = random.Random(0)
    values = [i / 100_000 for i in range(0, 100_001, 5)] + [
        rng.random() * 10**n for n in range(11)
    ]
    for scale in (2, 4):
        assert evaluate(spark, format_fixed_point("x", scale), values, "double") == [
            f"{x:.{scale}f}" for x in values
        ]


def test_money_total_is_exact_regardless_of_partitioning(spark):
    rng = random.Random(0)
    amounts = [Decimal(rng.randrange(-(10**6), 10**10)) / 100 for _ in range(5000)]
    df = create_df(spark, ((float(amount),) for amount in amounts), x="double")
    totals = {
        df.repartition(num_partitions).select(money_total("x")).first()[0]
        for num_partitions in (1, 7)
    }
    assert totals == {float(sum(amounts))}


def test_money_total_rounds_to_cents_after_summing(spark):
    assert evaluate(spark, money_total("x"), [0.004, 0.004, 0.007], "double") == [0.02]
    assert evaluate(spark, money_total("x"), [], "double") == [0]


def test_rounds_half_away_from_zero_despite_floating_point_error(spark):
    assert evaluate(
        spark, round_half_away(expr("x * 100"), 0), [1.005, -1.005, 1.004], "double"
    ) == [101, -101, 100]


def test_percent_returns_null_for_zero_or_null_denominator(spark):
    assert evaluate(spark, percent("1", "x"), [4, 0, None], "bigint") == [
        25,
        None,
        None,
    ]


def test_match_format_index_identifies_all_six_sale_date_formats(spark):
    valid_dates = [
        "2024/1/2 3:4:5",
        "2024-01-02T03:04:05Z",
        "2024-1-2T3:4:5",
        "2024-1-2 3:4:5",
        "1-2-2024",
        "2024-1-2",
    ]
    invalid_dates = ["24-1-2", "2024-1-2\n", "0000-01-02"]
    assert evaluate(
        spark, match_format_index("x", DATE_LAYOUTS), valid_dates + invalid_dates
    ) == [1, 2, 3, 4, 5, 6, None, None, None]


def test_timestamps_are_independent_of_session_time_zone(large_spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    year_end = datetime(2023, 12, 31, 23, 59, 59)
    assert evaluate(large_spark, timestamp_literal(dst_gap_time), [""]) == [
        dst_gap_time
    ]
    assert evaluate(large_spark, month_label("x"), [year_end], "timestamp_ntz") == [
        "2023-12"
    ]


def test_parse_strict_returns_null_unless_input_is_single_valid_object(spark):
    parsed = parse_strict("x", "struct<a: string>", then="value.a")
    assert evaluate(spark, parsed, ['{"a": "x"}', ' {"b": [1], "a": 5}\n']) == [
        "x",
        "5",
    ]
    malformed = [
        '{"a": "x"',
        '{"a": "x"} 1',
        '{"a": "x",}',
        "{'a': 'x'}",
        '{"a": "x", "b": NaN}',
        '[{"a": "x"}]',
    ]
    assert set(
        evaluate(spark, parsed, [*malformed, '{"a": "x"},{"a": "y"}', "", None])
    ) == {None}


def test_parse_strict_matches_reference_parser_on_leading_and_trailing_text(spark):
    fragments = (
        "",
        *" ]}[{,1",
        '],"x":[1',
        '],"x":[',
        ']},"sealed":{"x":[',
        '{"a":"y"}',
        '"',
        "\\",
    )
    texts = [
        f'{a}{{"a": "x"}}{b}{c}'
        for a in fragments
        for b in fragments
        for c in fragments
    ]
    expected = [isinstance(model.parse_json(text), dict) for text in texts]
    assert (
        evaluate(spark, parse_strict("x", "struct<a: string>").isNotNull(), texts)
        == expected
    )


def test_json_type_returns_type_of_raw_value(spark):
    expected_types = {
        '"1"': "string",
        "1": "number",
        "1e3": "number",
        "1.5": "number",
        "true": "boolean",
        "null": "null",
    }
    expected_types |= {"[]": "array", "{}": "object"}
    assert evaluate(spark, json_type("parse_json(x)"), expected_types) == list(
        expected_types.values()
    )


def test_json_hash_matches_python_escaping(spark):
    texts = [
        *map(chr, range(0x80)),
        "\x1b\x1b\x0b",
        "\\u001B",
        "\\\x1f",
        "\\\\u000E\x0e",
        "é🧀\u2028",
        "",
    ]
    expected = [
        hashlib.sha256(json.dumps([text], ensure_ascii=False).encode()).hexdigest()
        for text in texts
    ]
    assert evaluate(spark, json_hash("to_json(array(x))"), texts) == expected


def test_seeded_index_is_uniform_and_independent_across_salts(spark):
    indices_df = spark.range(32_000).select(
        *(seeded_index("id", 1, salt, 4).alias(salt) for salt in "ab")
    )
    counts = [row["count"] for row in indices_df.groupBy("a", "b").count().collect()]
    assert len(counts) == 16
    assert all(1800 < count < 2200 for count in counts)
