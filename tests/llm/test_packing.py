"""Tests that sequence packing matches a token-by-token deficit round-robin and round-trips token IDs exactly."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallyhouse.llm import tokens
from tallyhouse.llm.kernels.round_robin import CREDITS_PER_TOKEN, RoundRobin
from tallyhouse.llm.packing import assemble_sequences, pack_documents
from tallyhouse.llm.queries import TOKENIZER, mixture_packing, read_corpus_table
from tests.llm.support import sort_rows, edge_case_texts, generate_text, table

SOURCED_DOCUMENT_SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def tokenizer_path() -> str:
    return tokens.resolve_tokenizer_path(TOKENIZER)


@pytest.fixture(scope="module")
def encode(tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def reference_token_schedule(schedule: RoundRobin) -> list[int]:
    """Return the queue index of each token in the stream, carrying deficits over between rounds."""
    remaining = schedule.totals.tolist()
    deficits = [0] * len(schedule.totals)
    stream = []
    quanta = schedule.quanta.tolist()
    while any(remaining):
        active_queues = (
            queue for queue, tokens_left in enumerate(remaining) if tokens_left
        )
        idle_rounds = min(
            (CREDITS_PER_TOKEN - 1 - deficits[queue]) // quanta[queue]
            for queue in active_queues
        )
        for queue, quantum in enumerate(quanta):
            deficits[queue] += (idle_rounds + 1) * quantum
            while remaining[queue] and deficits[queue] >= CREDITS_PER_TOKEN:
                stream.append(queue)
                remaining[queue] -= 1
                deficits[queue] -= CREDITS_PER_TOKEN
    return stream


def sequence_sizes(segments: list) -> list[int]:
    sizes = Counter()
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == sizes[segment.sequence_id] and segment.length > 0
        sizes[segment.sequence_id] += segment.length
    return [sizes[sequence_id] for sequence_id in range(len(sizes))]


@pytest.mark.parametrize("seed", range(25))
def test_windows_match_reference_round_robin(seed):
    rng = random.Random(seed)
    totals = [rng.choice([0, 1, 40, 700]) for _ in range(rng.randint(0, 9))] + [300]
    schedule = RoundRobin(
        totals,
        [rng.random() ** 3 for _ in totals],
        window_size := rng.choice([1, 4, 37, 256]),
    )
    stream = reference_token_schedule(schedule)
    expected = [
        queue
        for start in range(0, len(stream), window_size)
        for queue in sorted(stream[start : start + window_size])
    ]

    queues = np.flatnonzero(totals)
    actual = [None] * len(stream)
    for doc_index, _, length, window_index, offset in zip(
        *schedule.cut(queues, 0 * queues, schedule.totals[queues])
    ):
        actual[
            window_index * window_size
            + offset : window_index * window_size
            + offset
            + length
        ] = [queues[doc_index]] * length
    assert actual == expected


def test_fractional_token_share_accumulates_and_zero_weight_queue_is_deferred():
    schedule = RoundRobin([2048 * 1000, 500, 500], [0.9999, 0.0001, 0], 2048)
    segments = schedule.cut(np.arange(3), np.zeros(3, np.int64), schedule.totals)
    is_early = segments.window < 1000
    assert np.bincount(
        segments.document[is_early], segments.length[is_early], 3
    ).tolist() == [2048 * 1000 - 204, 204, 0]
    assert set(np.diff(segments.window[is_early & (segments.document == 1)])) == {4, 5}
    assert (
        np.bincount(segments.document, segments.length).tolist()
        == schedule.totals.tolist()
    )


def test_rare_source_split_cost_scales_with_tokens_not_windows():
    schedule = RoundRobin([10**14, 10**5], [1, 1e-9], 2048)
    segments = schedule.cut(np.array([1]), np.array([0]), np.array([10**5]))
    assert segments.start.tolist() == list(range(10**5)) and segments.window[-1] > 10**9


def test_schedule_is_exact_after_trillions_of_tokens():
    schedule = RoundRobin([3 * 10**13, 10**13, 10**9], [0.5, 0.001, 0.499], 2048)
    positions = np.array([10**9, 10**13, 4 * 10**13]) + 7
    assert schedule.sent_before(positions).sum(axis=1).tolist() == positions.tolist()


@pytest.mark.parametrize(
    "name, by_word", [(TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_tokenizer_ids(monkeypatch, name, by_word):
    monkeypatch.setattr(tokens, "CACHED_WORDS", 20)
    tokenizer = Tokenizer.from_file(tokens.resolve_tokenizer_path(name))
    encoder = tokens.Encoder(tokenizer.to_str(), end_id=1)
    rng = random.Random(0)
    fragments = [
        *" \t\n\r\x0b\x0c\x1c\x85\u00a0\u2003",
        "e",
        "\u0301",
        "ΟΔΟΣ",
        "İ",
        "'s",
        "it",
        "42",
        "?!",
    ]
    fragments += ["😀", "<|endoftext|>", " ", " ", ".", ",", "ÉTÉ", "Größe", "×", "ÿ"]
    assert encoder.drops_white_space == encoder.only_lowers_plain_words == by_word
    for texts in [
        [""],
        *(
            ["".join(rng.choices(fragments, k=size)) for size in range(30)]
            for _ in range(10)
        ),
    ]:
        actual = [
            np.frombuffer(ids, encoder.id_type).tolist()
            for ids in encoder.encode(pa.array(texts)).to_pylist()
        ]
        assert actual == [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
        ]


def test_packs_every_token_of_edge_case_rows_exactly_once(
    cluster, tokenizer_path, encode
):
    rows = [
        (*row, [None, "a", "b", "c"][i % 4]) for i, row in enumerate(edge_case_texts(0))
    ]
    rows += [
        (50, generate_text(0, 30_000), "a"),
        *[(51, generate_text(1, 90), "b")] * 3,
    ]
    packed_df = pack_documents(
        table(cluster, rows, SOURCED_DOCUMENT_SCHEMA),
        tokenizer_path,
        sequence_tokens=100,
        max_queues=2,
    )
    segments = packed_df.collect()

    sizes = sequence_sizes(segments)
    assert set(sizes[:-1]) == {100}
    assembled = assemble_sequences(packed_df, sequence_tokens=100, pad_id=7).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in assembled
    }
    assert sequences[len(sizes) - 1][sizes[-1] :] == (
        [] if sizes[-1].bit_count() == 1 else [7] * (100 - sizes[-1])
    )
    actual = Counter(
        (segment.doc_id, segment.doc_tokens, segment.start + i, token)
        for segment in segments
        for i, token in enumerate(
            sequences[segment.sequence_id][segment.offset :][: segment.length]
        )
    )
    encoded = [(doc_id, encode(text)) for doc_id, text, _ in rows]
    assert actual == Counter(
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in encoded
        for indexed_token in enumerate(ids)
    )


def test_mixture_meets_targets_until_source_is_exhausted_regardless_of_partitioning(
    cluster, tokenizer_path
):
    def pack(num_partitions: int) -> list:
        cluster.conf.set("spark.sql.shuffle.partitions", num_partitions)
        docs_df = table(cluster, rows, SOURCED_DOCUMENT_SCHEMA).repartition(
            num_partitions
        )
        return pack_documents(
            docs_df,
            tokenizer_path,
            sequence_tokens=128,
            targets={"code": 0.3, None: 0.1},
        ).collect()

    rows = [
        (i, generate_text(i, 40), ["web", "web", "web", "code", None][i % 5])
        for i in range(200)
    ]
    segments, mixtures = pack(2), defaultdict(Counter)
    for segment in segments:
        mixtures[segment.sequence_id][segment.source] += segment.length
    mixtures_with_code = [
        mixtures[sequence_id]
        for sequence_id in sorted(mixtures)
        if mixtures[sequence_id]["code"]
    ][:-1]
    for source, share in {"web": 0.6, "code": 0.3, None: 0.1}.items():
        assert all(
            abs(mixture[source] - 128 * share) < 2 for mixture in mixtures_with_code
        )
        assert (
            abs(
                sum(mixture[source] for mixture in mixtures_with_code)
                - 128 * share * len(mixtures_with_code)
            )
            < 2
        )
    assert set(sequence_sizes(segments)[:-1]) == {128}
    assert sort_rows(segments) == sort_rows(pack(7))


def test_empty_input_produces_no_segments_and_invalid_targets_raise(
    cluster, tokenizer_path
):
    empty_df = table(cluster, [], SOURCED_DOCUMENT_SCHEMA)
    assert pack_documents(empty_df, tokenizer_path).collect() == []
    with pytest.raises(ValueError, match="add up"):
        pack_documents(empty_df, tokenizer_path, targets={"a": 0.7, "b": 0.7})


def test_sample_corpus_is_packed_without_padding(spark, sample_location, encode):
    token_ids_by_doc = {
        row.doc_id: encode(row.text)
        for row in read_corpus_table(spark, sample_location, "documents").collect()
    }
    segments = mixture_packing(spark, sample_location).collect()
    sizes = sequence_sizes(segments)
    assert set(sizes[:-1]) == {2048} and sum(sizes) == sum(
        map(len, token_ids_by_doc.values())
    )
    for segment in segments:
        expected_ids = token_ids_by_doc[segment.doc_id][
            segment.start : segment.start + segment.length
        ]
        assert segment.ids_crc32 == zlib.crc32(np.array(expected_ids, "<u4"))
