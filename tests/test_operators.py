"""Tests for the generic operators against brute-force results and with a hot key covering a third of the rows."""

import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import desc, spark_partition_id, xxhash64

from tallyhouse.operators import sizing
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.dedup import get_first_per_key, get_last_per_key
from tallyhouse.operators.joins import (
    join_dimension,
    prefilter_by_join_key,
    split_by_key_hash,
)
from tallyhouse.operators.layout import repartition_small_input
from tallyhouse.operators.median import exact_median
from tallyhouse.operators.merge import upsert
from tallyhouse.operators.ranking import (
    sample_exactly,
    sample_per_group,
    top_k,
    with_global_row_number,
    with_permuted_index,
)
from tallyhouse.operators.rules import (
    ValidationRule,
    all_failure_reasons,
    first_failure_reason,
)
from tests.support.compare import get_query_plan, collect_sorted_rows
from tests.support.tables import create_df

SKEWED_KEY = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 10 > 0 THEN id % 5000 END AS key"


def test_first_and_last_per_key_order_by_multiple_columns_with_nulls_first(spark):
    rows = [("a", 1, "y"), ("a", 1, None), ("a", 2, "x"), ("a", 2, "z"), (None, 5, "n")]
    df = create_df(spark, rows, key="string", place="int", value="string")
    assert set(
        collect_sorted_rows(get_first_per_key(df, ["key"], ["place", "value"]))
    ) == {("a", 1, None), (None, 5, "n")}
    assert set(
        collect_sorted_rows(get_last_per_key(df, ["key"], ["place", "value"]))
    ) == {("a", 2, "z"), (None, 5, "n")}


@pytest.mark.parametrize("how", ["left", "inner"])
def test_join_dimension_matches_plain_join(any_spark, how):
    skewed_df = any_spark.range(30_000).selectExpr("id", SKEWED_KEY)
    dimension_df = any_spark.range(4000).selectExpr("id AS key", "-id AS value")
    columns = ("id", "key", "value")
    actual = collect_sorted_rows(
        join_dimension(skewed_df, dimension_df, "key", spread_by="id", how=how),
        *columns,
    )
    assert actual == collect_sorted_rows(
        skewed_df.join(dimension_df, "key", how), *columns
    )


def test_join_dimension_spreads_hot_key_across_partitions_when_broadcast_is_disabled(
    large_spark,
):
    large_spark.conf.set("spark.sql.shuffle.partitions", "16")
    skewed_df = large_spark.range(160_000).selectExpr("id", SKEWED_KEY)
    joined_df = join_dimension(
        skewed_df, large_spark.range(4000).toDF("key"), "key", spread_by="id"
    )
    assert "Broadcast" not in get_query_plan(joined_df)
    assert (
        max(
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        < 13_000
    )


@pytest.mark.parametrize(
    ("limit", "broadcast"),
    [("10MB", True), ("9k", True), ("7k", False), ("100", False)],
)
def test_join_dimension_respects_broadcast_threshold(large_spark, limit, broadcast):
    large_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    joined_df = join_dimension(
        large_spark.range(10_000), large_spark.range(1000), "id", spread_by="id"
    )
    assert ("Broadcast" in get_query_plan(joined_df)) == broadcast


@pytest.mark.parametrize(
    ("most_keys", "kept"),
    [(1000, range(950, 1000)), (10, range(900, 1000)), (0, range(1000))],
)
def test_prefilter_keeps_all_matches_at_any_broadcast_key_limit(
    broadcasting_spark, monkeypatch, most_keys, kept
):
    monkeypatch.setattr(
        sizing, "MAX_BROADCAST_KEY_BYTES", most_keys * sizing.BYTES_PER_HASHED_KEY
    )
    spark = broadcasting_spark
    key_expr = "format_string('T%06d', id) AS key"
    # The first key has no match, but widens the batch's key range to cover the whole table.
    batch_df = spark.sql("SELECT 'A' AS key").union(
        spark.range(950, 1200).selectExpr(key_expr)
    )
    filtered_df = prefilter_by_join_key(
        spark.range(1000).selectExpr("id", key_expr), batch_df, "key"
    )
    assert sorted(row.id for row in filtered_df.collect()) == list(kept)


def test_prefilter_pushes_key_range_down_to_scan(large_spark, tmp_path):
    large_spark.range(10, 99).selectExpr("string(id) AS key").write.parquet(
        str(tmp_path / "table")
    )
    table_df = large_spark.read.parquet(str(tmp_path / "table"))
    batch_df = create_df(large_spark, [("20",), ("22",), (None,)], key="string")
    filtered_df = prefilter_by_join_key(table_df, batch_df, "key")
    assert "GreaterThanOrEqual(key,20), LessThanOrEqual(key,22)" in get_query_plan(
        filtered_df
    )
    assert collect_sorted_rows(filtered_df) == [("20",), ("21",), ("22",)]
    assert (
        collect_sorted_rows(prefilter_by_join_key(table_df, batch_df.limit(0), "key"))
        == []
    )


def test_repartition_small_input_skips_tiny_and_huge_inputs(spark):
    tiny_df = spark.range(10)
    huge_df = spark.range(10**12)
    assert repartition_small_input(tiny_df, "id") is tiny_df
    assert repartition_small_input(huge_df, "id") is huge_df


def test_upsert_overwrites_with_nulls_and_preserves_keep_columns(spark):
    schema = {"key": "int", "value": "string", "since": "int"}
    target_df = create_df(spark, [(1, "old", 10), (2, "old", 10)], **schema)
    source_df = create_df(spark, [(2, None, 20), (3, "new", 20)], **schema)
    assert collect_sorted_rows(upsert(target_df, source_df, "key", keep=["since"])) == [
        (1, "old", 10, "kept"),
        (2, None, 10, "updated"),
        (3, "new", 20, "inserted"),
    ]


def test_rules_return_all_or_first_failure_reason_and_allow_nulls(spark):
    rules = [
        ValidationRule("it's negative", "x < 0"),
        ValidationRule("odd", "x % 2 <> 0"),
    ]
    reasons_df = create_df(spark, [(-1,), (1,), (2,), (None,)], x="int").select(
        all_failure_reasons(rules), first_failure_reason(rules)
    )
    assert reasons_df.collect() == [
        ("it's negative; odd", "it's negative"),
        ("odd", "odd"),
        (None, None),
        (None, None),
    ]


def test_exact_median_matches_statistics_median(spark):
    rng = random.Random(0)
    groups = {
        size: [rng.choice((-5.0, 0.0, 1.0, 1.0001, 1e9)) for _ in range(size)]
        for size in range(1, 30)
    }
    groups[0] = [100 + rng.random() for _ in range(2000)]
    rows = [(key, value) for key, values in groups.items() for value in (*values, None)]
    medians_df = exact_median(
        create_df(spark, rows, key="int", price="double"), "key", "price"
    )
    assert set(collect_sorted_rows(medians_df)) == {
        (key, statistics.median(values), len(values)) for key, values in groups.items()
    }


def test_connected_components_match_depth_first_search(any_spark):
    rng = random.Random(0)
    chain = rng.sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (7, 7),
        (999, 999),
    ]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    roots = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in roots:
                roots[node] = start
                stack += neighbours[node]
    actual = connected_components(
        create_df(any_spark, edges * 2, a="int", b="int")
    ).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_global_row_number_is_consecutive_across_range_partitions(large_spark):
    numbered_df, row_count = with_global_row_number(
        large_spark.range(5000).repartition(5), [desc("id")]
    )
    assert row_count == 5000
    assert set(collect_sorted_rows(numbered_df)) == {(i, 5000 - i) for i in range(5000)}
    assert with_global_row_number(large_spark.range(0), ["id"])[1] == 0


@pytest.mark.parametrize("side", [1, 2, 45])
def test_with_permuted_index_produces_permutation(spark, side):
    indices = [
        row.place
        for row in with_permuted_index(
            spark.range(side**2), "id", "place", side, seed=3
        ).collect()
    ]
    assert sorted(indices) == list(range(side**2))
    if side > 2:
        assert abs(statistics.correlation(indices, range(side**2))) < 0.1


def test_top_k_adds_row_numbers(spark):
    assert top_k(spark.range(100), [desc("id")], 2).collect() == [(99, 1), (98, 2)]


def test_sample_per_group_is_correctly_sized_deterministic_and_uniform(spark):
    df = spark.range(4003).selectExpr("id", "id div 10 AS team")
    sampled_rows = collect_sorted_rows(sample_per_group(df, "team", "id", 5, seed=1))
    assert Counter(team for _, team in sampled_rows) == {
        **dict.fromkeys(range(400), 5),
        400: 3,
    }
    assert all(
        150 < count < 250
        for count in Counter(row_id % 10 for row_id, _ in sampled_rows).values()
    )
    assert sampled_rows == collect_sorted_rows(
        sample_per_group(df.repartition(7), "team", "id", 5, seed=1)
    )
    assert sampled_rows != collect_sorted_rows(
        sample_per_group(df, "team", "id", 5, seed=2)
    )


@pytest.mark.parametrize("claimed_total", [1000, 10**9])
def test_sample_exactly_returns_requested_size_even_if_initial_sample_is_too_small(
    spark, claimed_total
):
    sampled_rows = sample_exactly(
        spark.range(1000), "id", 50, claimed_total, seed=1
    ).collect()
    assert sorted(row.position for row in sampled_rows) == list(range(1, 51))
    assert len({row.id for row in sampled_rows}) == 50


@pytest.mark.parametrize(
    ("threshold", "most_passing"), [("10m", 11_500), ("500b", 22_000), ("-1", 50_000)]
)
def test_split_by_key_hash_has_no_false_negatives_and_bounded_false_positives(
    large_spark, threshold, most_passing
):
    large_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    df = large_spark.range(50_000)
    candidates_df, unmatched_df = split_by_key_hash(
        df, xxhash64("id"), df.filter("id % 5 = 0").select(xxhash64("id"))
    )
    candidate_count, match_count = candidates_df.selectExpr(
        "count(*)", "count_if(id % 5 = 0)"
    ).first()
    assert (
        match_count == 10_000
        and candidate_count <= most_passing
        and candidate_count + unmatched_df.count() == 50_000
    )
