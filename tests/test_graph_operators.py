"""Check connected components and greedy assignment against in-memory reference implementations."""

from __future__ import annotations

import random

import pytest

from storeatlas.operators import assignment
from storeatlas.operators.assignment import assign_greedily
from storeatlas.operators.components import connected_components
from storeatlas.session import materialize_as_parquet
from tests.support import assert_same_rows, create_df

EDGE_SCHEMA = "left_group string, right_group string, grade bigint"


@pytest.mark.parametrize("edges_per_merge", [10**6, 25])
def test_connected_components_on_chains_stars_and_self_loops(spark, edges_per_merge):
    rng = random.Random(4)
    chain = rng.sample(range(1000, 1200), 200)
    edges = [*zip(chain, chain[1:]), *((2050, n) for n in range(2000, 2100)), (7, 7)]
    edges += [(rng.randrange(100), rng.randrange(100)) for _ in range(70)] * 2
    components = {node: {node} for edge in edges for node in edge}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))

    edges_df = create_df(spark, rng.sample(edges, len(edges)), "a bigint, b bigint")
    labels_df = connected_components(edges_df, edges_per_merge)
    assert_same_rows(
        labels_df, [(node, min(component)) for node, component in components.items()]
    )


@pytest.mark.parametrize(("groups", "max_task_rows"), [(25, 10**6), (3, 30)])
def test_greedy_assignment_with_ties_and_duplicates(spark, groups, max_task_rows):
    rng = random.Random(6)
    edge_ranks = {
        (f"L{rng.randrange(groups)}", f"R{rng.randrange(groups)}"): rng.randrange(3)
        for _ in range(2 * groups)
    }
    edge_ranks |= {("L0", "R0"): 0, ("L1", "R0"): 0, ("L0", "R1"): 0}
    members = [
        (f"{side}{0 if n % groups and n < 40 else rng.randrange(groups)}", n)
        for side in "LR"
        for n in range(10 * groups)
    ]
    ranked_pairs = sorted(
        (edge_ranks[left_group, right_group], left_id, right_id)
        for left_group, left_id in members
        for right_group, right_id in members
        if (left_group, right_group) in edge_ranks
    )
    expected = {}
    for _, left_id, right_id in ranked_pairs:
        if left_id not in expected and right_id not in expected.values():
            expected[left_id] = right_id

    edges_df = create_df(
        spark, [(*edge, rank) for edge, rank in edge_ranks.items()], EDGE_SCHEMA
    )
    assigned_df = assign_greedily(
        edges_df,
        create_df(spark, members, "member_group string, id bigint"),
        max_task_rows,
    )
    assert_same_rows(assigned_df.select("left_id", "right_id"), expected.items())


def test_large_tied_groups_with_interleaved_ids_are_matched_in_one_iteration(
    spark, monkeypatch
):
    calls = []
    original_fn = assignment._unbeatable_pairs
    monkeypatch.setattr(
        assignment,
        "_unbeatable_pairs",
        lambda *args: calls.append(1) or original_fn(*args),
    )
    edges_df = create_df(
        spark, [(f"L{a}", f"R{b}", 0) for a in range(3) for b in range(2)], EDGE_SCHEMA
    )
    members_df = spark.range(100_000).selectExpr(
        "if(id < 60000, 'L' || id % 3, 'R' || id % 2) AS member_group", "id"
    )
    pairs_df = assign_greedily(edges_df, members_df, max_task_rows=186)
    offsets_df = (
        pairs_df.selectExpr("right_id - left_id AS offset").groupBy("offset").count()
    )
    assert_same_rows(offsets_df, [(60_000, 40_000)])
    assert len(calls) == 1


def test_plan_size_estimate_stays_bounded_across_iterations(spark):
    df = spark.range(0, 100, 1, 1)
    for _ in range(15):
        df = materialize_as_parquet(df.join(df, "id").join(df, "id"))
    assert df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 10_000
