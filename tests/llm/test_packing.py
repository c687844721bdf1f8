from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from storeatlas.llm import packing, queries
from storeatlas.llm.round_robin import PACKET, Schedule
from tests.llm.samples import EDGE_CASE_ROWS, make_documents_df, library, generate_text


def reference_round_robin(token_counts, weights, round_tokens, packet_tokens):
    """Run naive deficit round robin and return each token's (queue, position) in output order."""
    sent = [0] * len(token_counts)
    deficits = [0] * len(token_counts)
    output = []
    while active_queues := [
        queue for queue, count in enumerate(token_counts) if sent[queue] < count
    ]:
        total_weight = sum(weights[queue] for queue in active_queues)
        for queue in active_queues:
            deficits[queue] += math.ceil(
                weights[queue] / total_weight * (round_tokens // packet_tokens) * PACKET
            )
            while deficits[queue] >= PACKET and sent[queue] < token_counts[queue]:
                stop = min(token_counts[queue], sent[queue] + packet_tokens)
                output += [(queue, position) for position in range(sent[queue], stop)]
                sent[queue], deficits[queue] = stop, deficits[queue] - PACKET
    return output


def assert_contiguous(pieces, window):
    position = 0
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (piece.sequence_id, piece.offset) == divmod(position, window)
        assert 0 < piece.length <= window - piece.offset
        position += piece.length


def mixtures_by_sequence(pieces):
    by_sequence = defaultdict(Counter)
    for piece in pieces:
        by_sequence[piece.sequence_id][piece.source] += piece.length
    return [by_sequence[sequence_id] for sequence_id in range(len(by_sequence))]


@pytest.mark.parametrize("seed", range(25))
def test_schedule_matches_reference_from_any_offset(seed):
    rng = random.Random(seed)
    token_counts = [rng.choice([0, 1, 5, 300, 2000]) for _ in range(rng.randint(1, 6))]
    weights = [rng.choice([1, 3, 200]) for _ in token_counts]
    packet_tokens = rng.choice([1, 4])
    schedule = Schedule(token_counts, weights, 16, packet_tokens)
    output = {}
    for queue, count in enumerate(token_counts):
        for start in range(0, count, 77):
            for turn_start, turn_stop, output_offset in zip(
                *schedule.turns(queue, start, min(count, start + 77))
            ):
                output |= {
                    output_offset + n: (queue, turn_start + n)
                    for n in range(turn_stop - turn_start)
                }
    assert output == dict(
        enumerate(reference_round_robin(token_counts, weights, 16, packet_tokens))
    )


def test_packs_each_token_exactly_once_on_edge_cases(spark, word_bpe):
    encode, _ = library(word_bpe)
    rows = [
        (*row, [None, "a", "b", "c"][n % 4]) for n, row in enumerate(EDGE_CASE_ROWS)
    ]
    pieces = packing.pack(
        make_documents_df(spark, rows), word_bpe, 1, window=512, max_queues=2
    ).collect()
    assert_contiguous(pieces, 512)
    assert Counter(
        (piece.doc_id, piece.source, piece.doc_tokens, *indexed_token)
        for piece in pieces
        for indexed_token in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    ) == Counter(
        (doc_id, source, len(ids), *indexed_token)
        for doc_id, text, source in rows
        for ids in [[*encode(text), 1]]
        for indexed_token in enumerate(ids)
    )


def test_windows_match_target_mixture_regardless_of_partitioning(spark, word_bpe):
    documents_df = make_documents_df(
        spark, [(n, generate_text(60, n), "abc"[n % 3]) for n in range(150)]
    )
    weights = {"a": 0.6, "b": 0.3, "c": 0.1}
    pieces = packing.pack(
        documents_df, word_bpe, 1, window=128, weights=weights
    ).collect()
    windows = mixtures_by_sequence(pieces)
    all_source_windows = windows[: sum("a" in window for window in windows) - 2]
    assert len(all_source_windows) > 50 and set(windows[-1]) == {"c"}
    for source, weight in weights.items():
        errors = [window[source] - 128 * weight for window in all_source_windows]
        assert np.abs(errors).max() < 3 and np.abs(np.cumsum(errors)).max() < 3
    repacked_df = packing.pack(
        documents_df.repartition(7), word_bpe, 1, window=128, weights=weights
    )
    assert sorted(repacked_df.collect()) == sorted(pieces)


@pytest.mark.parametrize(
    ("words", "last"), [(18, [320, 320, 1] + [7] * 13), (19, [320] * 3 + [1])]
)
def test_sequences_are_padded_unless_their_length_is_a_power_of_two(
    spark, word_bpe, words, last
):
    pieces_df = packing.pack(
        make_documents_df(spark, [(1, "a " * words)]), word_bpe, 1, window=16
    )
    rows = sorted(packing.build_sequences(pieces_df, window=16, pad_id=7).collect())
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in rows] == [
        [320] * 16,
        last,
    ]


def test_handles_empty_input(spark, word_bpe):
    assert packing.pack(make_documents_df(spark, []), word_bpe, 1).collect() == []


def test_query_packs_full_corpus_and_preserves_source_proportions(
    spark, corpus_dir, corpus, word_bpe
):
    encode, _ = library(word_bpe)
    ids_by_doc = {
        doc_id: np.array([*encode(text), 1], "<u4") for doc_id, text in corpus.items()
    }
    pieces = queries.pack_documents(spark, corpus_dir).collect()
    assert_contiguous(pieces, 2048)
    packed_counts = Counter()
    for piece in sorted(pieces):
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(ids_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            ids_by_doc[piece.doc_id][piece.start :][: piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    totals = sum(windows := mixtures_by_sequence(pieces), Counter())
    for source, token_count in totals.items():
        assert all(
            abs(w[source] - 2048 * token_count / totals.total()) < 20
            for w in windows[:-2]
        )
