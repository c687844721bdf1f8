from __future__ import annotations

import math
import operator

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from storeatlas.llm import exact_search, queries
from storeatlas.llm.neighbours import ALL_BUCKETS, NeighbourIndex
from storeatlas.llm.stable_hash import (
    HashSettings,
    HashTables,
    generate_perturbation_sets,
)

SCHEMA = "vec_id long, embedding array<double>, score string, query_id string, buckets string"
INVALID_VECTORS = [
    (900, None),
    (901, []),
    (902, [1.0, None, 0.0]),
    (903, [math.nan, 1.0, 0.0]),
    (904, [-math.inf, 1.0, 0.0]),
    (None, [1.0, 1.0, 1.0]),
]


def create_vectors_df(spark, rows):
    return spark.createDataFrame(
        [(*row, "x", "x", "x") for row in rows], SCHEMA
    ).coalesce(3)


def brute_force_top_k(query_rows, corpus_rows, k, score_fn):
    results = []
    for query_id, query in query_rows:
        candidates = [
            (vec_id, vector)
            for vec_id, vector in corpus_rows
            if vec_id != query_id and len(vector) == len(query)
        ]
        top_k = sorted(
            (-score_fn(query, vector), vec_id) for vec_id, vector in candidates
        )[:k]
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, 1)
        ]
    return sorted(results)


def quantized_product(one, other):
    product = sum(math.floor(64 * a) * math.floor(64 * b) for a, b in zip(one, other))
    return max(-(2**63), min(2**63 - 1, product))


def cosine(one, other):
    return sum(map(operator.mul, one, other)) / (math.hypot(*one) * math.hypot(*other))


def compute_recall(actual, expected):
    expected_pairs = {(query_id, vec_id) for query_id, _, vec_id, _ in expected}
    return len(expected_pairs & {(row.query_id, row.vec_id) for row in actual}) / len(
        expected_pairs
    )


@pytest.mark.parametrize(("slices", "block_values"), [(2, 10**6), (5, 150)])
def test_top_k_is_exact_with_ties_duplicates_and_edge_cases(
    spark, slices, block_values
):
    matrix = np.random.default_rng(slices).integers(-3, 4, (300, 6)) / 64
    matrix[100:200] = matrix[0]
    rows = [*enumerate(matrix.tolist()), (7, matrix[7].tolist())]
    rows += [
        (400, [1.0, 2.0, -0.3]),
        (401, [-1.0, -2.0, 0.0]),
        (402, [0.0] * 3),
        (410, [5.0]),
    ]
    rows += [
        (500 + n, [value, 1 / 64])
        for n, value in enumerate([3e7 + 1, -1e15, 1e15, 1.0] * 3)
    ]
    corpus_df = exact_search.quantize(
        create_vectors_df(spark, rows + INVALID_VECTORS), 64
    )
    actual_df = exact_search.top_k(
        corpus_df.filter("vec_id % 10 = 0"), corpus_df, 7, slices, block_values
    )
    query_rows = [row for row in rows if row[0] % 10 == 0]
    assert sorted(map(tuple, actual_df.collect())) == brute_force_top_k(
        query_rows, rows, 7, quantized_product
    )


def test_overflowing_components_are_clamped_to_long_range(spark):
    corpus_df = exact_search.quantize(
        create_vectors_df(spark, [(0, [3e38]), (1, [-3e38]), (2, [0.0])]), 64
    )
    actual = exact_search.top_k(corpus_df.filter("vec_id = 0"), corpus_df, 5).collect()
    assert sorted(map(tuple, actual)) == [(0, 1, 2, 0), (0, 2, 1, -(2**63))]


def test_cutoff_preserves_top_k_with_small_shards(spark, monkeypatch):
    monkeypatch.setattr(exact_search, "SHARD_VALUES", 10)
    rows = list(enumerate(np.random.default_rng(1).normal(size=(400, 8)).tolist()))
    corpus_df = exact_search.quantize(create_vectors_df(spark, rows), 64)
    actual = exact_search.top_k(
        corpus_df.filter("vec_id < 20"), corpus_df, 10
    ).collect()
    assert sorted(map(tuple, actual)) == brute_force_top_k(
        rows[:20], rows, 10, quantized_product
    )


def test_top_k_query_matches_reference_sql(spark, corpus_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{corpus_dir}/embeddings.parquet").create_view(
        "embeddings"
    )
    actual = queries.top_inner_products(spark, corpus_dir).collect()
    expected = connection.sql(queries.TOP_INNER_PRODUCTS_SQL).fetchall()
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_perturbation_sets_are_distinct_and_valid():
    sets = generate_perturbation_sets(3, 100)
    assert len(sets) == len(np.unique(sets, axis=0)) == 3**3
    assert not sets[0].any() and not (sets * sets[:, ::-1]).any()


def test_earlier_probes_have_higher_hit_rate():
    rng = np.random.default_rng(0)
    tables = HashTables(HashSettings(), 32)
    query = np.eye(32)[0]
    neighbours = query + 0.12 * rng.normal(size=(300, 32))
    buckets = tables.buckets(neighbours)
    probes = tables.probes(query)
    assert set(probes[:32]) == set(tables.buckets(query[None])[0])
    hits = [
        np.isin(buckets, probes[start : start + 32]).sum()
        for start in (0, 128, 1024, 8000)
    ]
    assert hits == sorted(hits, reverse=True) and hits[0] > 10 * hits[-1]


def test_clustered_vectors_need_few_probes(spark):
    rng = np.random.default_rng(2)
    centres = np.repeat(rng.normal(size=(60, 24)), 20, axis=0)
    matrix = centres + 0.3 * rng.normal(size=(1200, 24))
    rows = list(enumerate(matrix.tolist()))
    index = NeighbourIndex.build(create_vectors_df(spark, rows))
    probe_count = index.probes_for(5)
    actual = index.search(
        create_vectors_df(spark, rows[::30]), 5, probe_count, block_values=600
    ).collect()
    assert probe_count < 100
    assert compute_recall(actual, brute_force_top_k(rows[::30], rows, 5, cosine)) >= 0.9


def test_search_finds_all_edge_case_neighbours_and_breaks_ties_by_id(spark):
    rows = [(n, [0.3, 0.1, 0.7]) for n in range(40)] + [(1, [0.3, 0.1, 0.7])]
    rows += [(100, [1.0, 0.0]), (101, [-1.0, 0.1]), (102, [-2.0, -1.0]), (200, [4.0])]
    corpus_df = create_vectors_df(spark, [*rows, *INVALID_VECTORS, (800, [0.0] * 3)])
    queries_df = corpus_df.filter("vec_id % 100 = 0")
    actual = sorted(
        NeighbourIndex.build(corpus_df).search(queries_df, 5, probes=32).collect()
    )
    expected = brute_force_top_k(
        [row for row in rows if row[0] % 100 == 0], rows, 5, cosine
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row.score for row in actual] == pytest.approx(
        [row[3] for row in expected], abs=1e-14
    )


def test_unreachable_recall_target_probes_all_buckets(spark):
    orthogonal_df = create_vectors_df(spark, enumerate(np.eye(8).tolist()))
    index = NeighbourIndex.build(orthogonal_df, HashSettings(width=0.2))
    assert index.probes_for(5) == ALL_BUCKETS


def test_empty_input(spark):
    empty_df = create_vectors_df(spark, [])
    index = NeighbourIndex.build(empty_df)
    assert index.search(empty_df, 5, index.probes_for(5)).collect() == []
    assert exact_search.top_k(empty_df, empty_df, 5).collect() == []


def test_neighbour_query_meets_recall_target(spark, data_root):
    table = pq.read_table(data_root / "sf0.1" / "embeddings.parquet").to_pydict()
    embeddings = dict(zip(table["vec_id"], table["embedding"]))
    query_rows = [row for row in embeddings.items() if row[0] % 50 == 0]
    expected = brute_force_top_k(query_rows, embeddings.items(), 5, cosine)
    actual = queries.nearest_neighbours(spark, str(data_root / "sf0.1")).collect()
    assert len(actual) == len(expected) and compute_recall(actual, expected) >= 0.9
    for row in actual:
        assert row.score == pytest.approx(
            cosine(embeddings[row.query_id], embeddings[row.vec_id]), abs=1e-14
        )
