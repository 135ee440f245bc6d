"""Tests for suffix sorting against ``sorted``, and repeated passage removal against brute-force window counts."""

import hashlib
import random
import re
from bisect import bisect_left
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm import repeats
from tallyhouse.llm.kernels.deep_shallow import rank_suffixes
from tallyhouse.llm.kernels.minimizers import find_anchored_runs
from tallyhouse.llm.queries import read_corpus_table, repeated_passages
from tests.llm.support import sort_rows, edge_case_texts, generate_text, table


def reference_repeat_removal(rows: list[tuple], length: int) -> list[tuple]:
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        text[start : start + length]
        for _, text in texts
        for start in range(len(text) - length + 1)
    )
    results = []
    for doc_id, text in texts:
        is_repeated = np.zeros(len(text), bool)
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                is_repeated[start : start + length] = True
        spans = [match.span() for match in re.finditer(b"\x01+", is_repeated.tobytes())]
        results.append(
            (
                doc_id,
                len(text),
                spans,
                np.frombuffer(text, np.uint8)[~is_repeated].tobytes(),
            )
        )
    return sort_rows(results)


def run_repeat_removal(spark, rows: list[tuple], **kwargs) -> list[tuple]:
    results = repeats.remove_repeats(table(spark, rows), **kwargs).collect()
    return sort_rows(
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in results
    )


@pytest.mark.parametrize(
    "depth, shallow_depth", [(3, 32), (20, 0), (20, 8), (45, 32), (64, 64)]
)
@pytest.mark.parametrize("noise", [0, 0.02, 1])
def test_suffix_ranks_match_sorted_prefixes(depth, shallow_depth, noise):
    rng = np.random.default_rng(depth)
    periodic_bytes = np.arange(1500) % 7
    noise_bytes = rng.choice([0, 1, 128, 255], 1500)
    data = np.where(rng.random(1500) < noise, noise_bytes, periodic_bytes).astype(
        np.uint8
    )
    starts = np.arange(len(data) - depth + 1)
    keys = [(start % 2, data[start : start + depth].tobytes()) for start in starts]
    sorted_keys = sorted(keys)
    ranks = rank_suffixes(data, starts, starts % 2, depth, shallow_depth)
    assert ranks.tolist() == [bisect_left(sorted_keys, key) for key in keys]


def test_identical_windows_have_same_anchor_offset():
    data = np.random.default_rng(0).integers(0, 2, 5000).astype(np.uint8)
    anchor_offsets, window_starts = {}, []
    for _, run_start, num_windows, anchor in zip(
        *find_anchored_runs(data, np.array([0, 12, 3000, 5000]), 12)
    ):
        for start in range(run_start, run_start + num_windows):
            assert (
                anchor_offsets.setdefault(
                    data[start : start + 12].tobytes(), anchor - start
                )
                == anchor - start
            )
            window_starts.append(start)
    assert window_starts == [0, *range(12, 2989), *range(3000, 4989)]


def test_removes_repeats_at_min_length_and_keeps_shorter_ones(cluster):
    passage, short_passage, intra_doc_passage, split_passage = (
        generate_text(seed, 80)[:size] for seed, size in enumerate((200, 199, 230, 300))
    )
    texts = [
        f"A{passage}B",
        f"C{passage}D{short_passage}E",
        f"F{short_passage}G",
        f"{intra_doc_passage}é{intra_doc_passage}",
        "z" * 201,
        "y" * 200,
        "ab" * 5000,
    ]
    texts += [
        split_passage,
        split_passage[:150],
        split_passage[150:],
        generate_text("long", 40_000) + passage + passage[::-1],
        passage[::-1],
    ]
    rows = [*enumerate(texts), *edge_case_texts(20)]
    assert run_repeat_removal(cluster, rows) == reference_repeat_removal(rows, 200)


@pytest.mark.parametrize("length", [1, 13])
def test_small_alphabet_random_texts_match_reference(spark, length):
    rng = random.Random(length)
    rows = [
        (i, "".join(rng.choices("aé", k=rng.randint(0, 40))) + chr(48 + i))
        for i in range(60)
    ]
    assert run_repeat_removal(
        spark, rows, length=length, max_bucket_pieces=6
    ) == reference_repeat_removal(rows, length)


def test_frequent_passage_does_not_skew_bucket_sizes(cluster, monkeypatch):
    bucket_sizes = []
    original_map_groups = repeats.map_groups

    def record_bucket_sizes(segments_df, *args):
        bucket_sizes.extend(
            row["count"] for row in segments_df.groupBy("bucket").count().collect()
        )
        return original_map_groups(segments_df, *args)

    monkeypatch.setattr(repeats, "map_groups", record_bucket_sizes)
    shared_passages = [
        generate_text("passage", 60),
        generate_text("line", 60)[:190],
        "",
    ]
    rows = [
        (i, generate_text(i, 40) + shared_passages[i % 3] + generate_text(-i - 1, 40))
        for i in range(240)
    ]
    assert run_repeat_removal(
        cluster, rows, max_bucket_pieces=4
    ) == reference_repeat_removal(rows, 200)
    assert max(bucket_sizes) <= 4


def test_empty_input_produces_no_rows(spark):
    assert run_repeat_removal(spark, []) == []


def test_sample_corpus_matches_reference(spark, sample_location):
    rows = (
        read_corpus_table(spark, sample_location, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in reference_repeat_removal(rows, 200)
    ]
    assert sort_rows(repeated_passages(spark, sample_location).collect()) == sort_rows(
        expected
    )
