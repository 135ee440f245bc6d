"""Tests for benchmark decontamination against a dynamic-programming edit distance reference."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse import session
from tallyhouse.llm.decontamination import (
    ItemIndex,
    LeakSearchConfig,
    drop_contaminated,
    find_leaks,
)
from tallyhouse.llm.kernels.cgk import (
    calibrated_hasher,
    substring_edit_distance,
    ids_to_symbols,
)
from tallyhouse.llm.queries import benchmark_contamination, read_corpus_table
from tests.llm.support import sort_rows, edge_case_texts, generate_text, table
from tests.support.compare import get_query_plan

ITEM_SCHEMA = "item_id long, text string"


def reference_edit_distance(pattern: list, text: list) -> tuple[int, int]:
    row = [0] * (len(text) + 1)
    for i, pattern_symbol in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_symbol != text_symbol),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row), row.index(min(row))


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        position, (num_deleted, num_inserted) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        words[position : position + num_deleted] = [
            generate_text(rng.random(), 1)
        ] * num_inserted
    return " ".join(words)


def test_bit_vector_edit_distance_matches_reference():
    rng = random.Random(0)
    for _ in range(300):
        pattern, text = (
            rng.choices(range(3), k=rng.randint(min_length, 80))
            for min_length in (1, 0)
        )
        assert substring_edit_distance(pattern, text) == reference_edit_distance(
            pattern, text
        )


def test_cgk_embedding_preserves_symbol_order_and_maps_shifts_to_small_hamming_distance():
    window = ids_to_symbols(np.arange(1, 42))
    windows = np.array([window[:40], np.delete(window, 3), window[::-1][:40]])
    embedded = calibrated_hasher(40, 8, 0.99, 0).embed(windows)
    visited = [symbol for symbol in dict.fromkeys(embedded[:, 0, 0]) if symbol]
    assert visited == window[: len(visited)].tolist()
    assert np.mean(windows[0] != windows[1]) > 0.9
    assert (
        np.mean(embedded[..., 0] != embedded[..., 1])
        < 0.45
        < 0.85
        < np.mean(embedded[..., 0] != embedded[..., 2])
    )


@pytest.mark.parametrize("words", [5, 14, 39, 59, 150])
def test_meets_target_recall_at_max_edit_distance(words):
    rng = random.Random(words)
    items = [generate_text((words, item_id), words) for item_id in range(300)]
    passages = (apply_random_edits(item, words // 5, rng) for item in items)
    texts = [
        f"{generate_text(i, i % 40)} {passage} {generate_text(-i, i % 7)}"
        for i, passage in enumerate(passages)
    ]
    leaks = ItemIndex(range(300), items).leaks(pa.array(texts)).to_pylist()
    assert (
        np.mean(
            [
                item_id in [leak["item_id"] for leak in doc_leaks]
                for item_id, doc_leaks in enumerate(leaks)
            ]
        )
        >= 0.97
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 700])
def test_find_leaks_returns_exactly_the_matches_within_edit_threshold(
    cluster, block_bytes
):
    rng = random.Random(1)
    items = {i: generate_text(("item", i), 12 + 5 * i) for i in range(8)}
    rows = [
        (
            i,
            f"{generate_text(i, 20)} {apply_random_edits(items[i % 8], i // 8 * 2, rng)} {items[0] * (i == 3)}",
        )
        for i in range(64)
    ]
    expected = {
        (doc_id, item_id, len(item.split()), *match)
        for doc_id, text in rows
        for item_id, item in items.items()
        if (match := reference_edit_distance(item.split(), text.split()))[0]
        <= len(item.split()) // 5
    }
    leaks_df = find_leaks(
        table(cluster, rows),
        table(cluster, items.items(), ITEM_SCHEMA),
        LeakSearchConfig(block_bytes=block_bytes),
    )
    assert {
        (row.doc_id, *leak) for row in leaks_df.collect() for leak in row.leaks
    } == expected
    assert 20 < len(expected) < 50


def test_drops_contaminated_documents_and_keeps_edge_cases(cluster):
    item = generate_text("item", 30)
    words = item.split()
    benchmark_df = table(
        cluster,
        [(7, item), (4, item), (None, "Tiny item"), (1, None), (2, ""), (3, "?!")],
        ITEM_SCHEMA,
    )
    contaminated_rows = [
        (1, item),
        (2, ",\n".join(words).upper()),
        (3, f"{generate_text(0, 300_000)} {item}"),
        (4, "a tiny item"),
    ]
    clean_rows = [
        (5, " ".join(words[:15])),
        (6, " ".join(words[15:])),
        (7, " ".join(sorted(words))),
        *edge_case_texts(10),
    ]
    docs_df = table(cluster, contaminated_rows + clean_rows)
    decontaminated_df = drop_contaminated(docs_df, benchmark_df)
    assert sort_rows(decontaminated_df.collect()) == sort_rows(
        table(cluster, clean_rows).collect()
    )
    assert "Exchange" not in get_query_plan(decontaminated_df)
    leaks_df = find_leaks(docs_df, benchmark_df).selectExpr(
        "doc_id", "explode(leaks.item_id)"
    )
    assert sort_rows(leaks_df.collect()) == [(1, 4), (2, 4), (3, 4), (4, None)]


def test_multi_block_benchmark_matches_single_block_without_materializing_documents(
    sieving_cluster, monkeypatch
):
    items = [(i, generate_text(("item", i), 30)) for i in range(8)]
    contaminated_rows = [
        (doc_id, f"{generate_text(item_id, 20)} {item}")
        for item_id, item in items
        for doc_id in (item_id, item_id, None)
    ]
    contaminated_rows.append((8, " ".join(item for _, item in items)))
    clean_rows = [*((i, generate_text(i, 40)) for i in range(8)), *edge_case_texts(10)]
    docs_df = table(sieving_cluster, contaminated_rows + clean_rows)
    benchmark_df = table(sieving_cluster, items, ITEM_SCHEMA)
    single_block_rows = find_leaks(docs_df, benchmark_df).collect()
    multi_block_config = LeakSearchConfig(block_bytes=500)

    written_dfs = []
    original_write = session.write_and_reopen
    monkeypatch.setattr(
        session,
        "write_and_reopen",
        lambda df, path: written_dfs.append(df) or original_write(df, path),
    )
    assert sort_rows(
        find_leaks(docs_df, benchmark_df, multi_block_config).collect()
    ) == sort_rows(single_block_rows)
    decontaminated_df = drop_contaminated(docs_df, benchmark_df, multi_block_config)
    assert sort_rows(decontaminated_df.collect()) == sort_rows(
        table(sieving_cluster, clean_rows).collect()
    )
    assert {tuple(df.columns) for df in written_dfs} == {
        ("text", "item_id"),
        ("key", "leak"),
        ("key", "leaks"),
    }


def test_empty_inputs_produce_no_leaks(spark):
    docs_df = table(spark, [(1, "a text")])
    benchmark_df = table(spark, [(1, "a text")], ITEM_SCHEMA)
    assert sort_rows(find_leaks(docs_df, benchmark_df.limit(0)).collect()) == [(1, [])]
    assert find_leaks(docs_df.limit(0), benchmark_df).collect() == []


def test_flags_sample_documents_containing_benchmark_items(spark, sample_location):
    docs, items = (
        read_corpus_table(spark, sample_location, name).collect()
        for name in ("documents", "benchmark")
    )
    exact_match_ids = {
        doc.doc_id for doc in docs if any(item.text in doc.text for item in items)
    }
    actual = benchmark_contamination(spark, sample_location).collect()
    flagged_ids = {row.doc_id for row in actual if row.contaminated}
    assert (
        len(actual) == len(docs)
        and exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) < 1.5 * len(exact_match_ids)
    )
