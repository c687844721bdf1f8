from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from storeatlas.llm import pivot_search, queries, simhash
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
)


def reference_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[n : n + 4] for n in range(max(1, len(words) - 3))] if words else []
    )
    hashes = np.array(
        [xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def pairs_within_hamming_distance(fingerprints, max_bits):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_bits
    ]


def connected_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return components


def expected_rows(rows) -> Counter:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    distinct = {value for _, value in fingerprints}
    components = connected_components(
        distinct, pairs_within_hamming_distance(distinct, 4)
    )
    rows_with_id = [row for row in fingerprints if row[0] is not None]
    return Counter(
        (
            doc_id,
            value,
            min((n for n, v in rows_with_id if v in components[value]), default=None),
        )
        for doc_id, value in fingerprints
    )


def test_fingerprints_match_reference_across_blocks():
    long_texts = [generate_text(170_000, 3), "a" + " " * 2_500_000 + "b"]
    for text in [*EDGE_CASE_TEXTS, "a b c d", "a b c d e", *long_texts]:
        assert simhash.fingerprint((text or "").encode()) == reference_fingerprint(text)


def test_pivot_lower_bound_holds_and_prunes_nearly_all_unrelated_pairs():
    left, right = np.random.default_rng(0).integers(0, 2**64, (2, 5000), np.uint64)
    differences = pivot_search.compute_pivot_distances(
        left
    ) - pivot_search.compute_pivot_distances(right)
    lower_bound = np.abs(differences).max(axis=1)
    assert (lower_bound <= np.bitwise_count(left ^ right)).all()
    assert (lower_bound > 4).mean() > 0.999


@pytest.mark.parametrize(
    ("max_bits", "max_cell_rows", "usual"),
    [(4, 2048, 512), (4, 40, 512), (2, 40, 1e-5)],
)
def test_spanning_edges_preserve_connected_components(
    spark, monkeypatch, max_bits, max_cell_rows, usual
):
    monkeypatch.setattr(pivot_search, "USUAL_CELL_ROWS", usual)
    rng, fingerprints = random.Random(max_bits), set()
    for size in [400] + [4] * 200:
        cluster = [rng.getrandbits(64)]
        while len(cluster) < size:
            flipped_bits = rng.sample(range(64), rng.randint(1, max_bits + 1))
            cluster.append(
                rng.choice(cluster[:20]) ^ sum(1 << bit for bit in flipped_bits)
            )
        fingerprints |= {value - 2**63 for value in cluster}
    df = spark.createDataFrame([(value,) for value in fingerprints], "fingerprint long")
    edges = pivot_search.find_spanning_edges(df, max_bits, max_cell_rows).collect()
    assert connected_components(fingerprints, edges) == connected_components(
        fingerprints, pairs_within_hamming_distance(fingerprints, max_bits)
    )


def test_grouping_handles_edge_cases_and_large_duplicate_group(spark):
    base_text = generate_text(400, 5)
    rows = EDGE_CASE_ROWS + [(100 + n, base_text + f"edit{n % 40}") for n in range(200)]
    actual = simhash.find_near_duplicate_groups(
        make_documents_df(spark, rows)
    ).collect()
    assert Counter(
        (doc_id, value % 2**64, group_id) for doc_id, value, group_id in actual
    ) == expected_rows(rows)


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    input_df = make_documents_df(
        spark, [*EDGE_CASE_ROWS, (None, "one"), (70, EDGE_CASE_TEXTS[8] + " more")]
    )
    deduplicated_df = simhash.drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [0, *range(3, 9), 50, 50, None]
    )


def test_empty_input(spark):
    assert (
        simhash.find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []
    )


def test_query_matches_brute_force(spark, corpus_dir, corpus):
    actual = queries.group_near_duplicates(spark, corpus_dir).collect()
    expected = [
        (doc_id, f"{value:016x}", group_id)
        for doc_id, value, group_id in expected_rows(corpus.items())
    ]
    assert sorted(map(tuple, actual)) == sorted(expected)
