"""Greedy one-to-one bipartite matching over groups of equivalent members.

Pairs are ranked by `grade`, then left id, then right id; a pair is matched unless a higher-ranked
match already uses one of its members. All members of a group have the same candidates at the same
grades, so a link between two groups represents their cross product, which is never materialized.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from functools import reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructType

from storeatlas.functions.sql import exprs, struct
from storeatlas.operators.components import connected_components
from storeatlas.operators.scans import sum_before, with_scans
from storeatlas.operators.skew import HotKeys, lookup
from storeatlas.session import materialize_as_parquet, task_count

# Maximum size (links plus members) of a connected component that is matched in a single task.
MAX_TASK_ROWS = 1_000_000


def assign_greedily(
    links: DataFrame, members: DataFrame, max_task_rows: int = MAX_TASK_ROWS
) -> DataFrame:
    """Return the matched pairs, with the link columns followed by `left_id` and `right_id`.

    `links` has `left_group`, `right_group` and a bigint `grade` (lower is better). `members` has
    `member_group` and a bigint `id`. A group must not appear on both sides.

    Components too large for one task are reduced iteratively: each pass extracts the pairs that
    cannot be outranked, until the remainder splits into components that fit.
    """
    matches = []
    while True:
        labels = connected_components(links.select("left_group", "right_group"))
        labelled_links = lookup(
            links, labels.toDF("left_group", "component"), ["left_group"]
        )
        labelled_members = lookup(
            members, labels.toDF("member_group", "component"), ["member_group"], "inner"
        )
        rows = materialize_as_parquet(
            labelled_links.unionByName(labelled_members, allowMissingColumns=True)
        )
        oversized = HotKeys.of(rows, ["component"], max_task_rows)

        matches.append(
            _assign_by_bucket(oversized.without(rows), links.schema, max_task_rows)
        )
        if not oversized:
            return reduce(DataFrame.unionByName, matches)

        rows = oversized.only(rows)
        links = rows.filter("id IS NULL").select(*links.columns)
        members = rows.filter("id IS NOT NULL").select("member_group", "id")
        confirmed = materialize_as_parquet(_unbeatable_pairs(links, members))
        matches.append(confirmed)
        assigned = confirmed.select("left_group", "left_id").union(
            confirmed.select("right_group", "right_id")
        )
        members = materialize_as_parquet(
            members.join(assigned.toDF(*members.columns), members.columns, "anti")
        )
        links = materialize_as_parquet(
            _with_min_member_ids(links, members).select(*links.columns)
        )


def _assign_by_bucket(
    rows: DataFrame, link_schema: StructType, max_task_rows: int
) -> DataFrame:
    """Hash whole components into buckets of bounded size and match each bucket independently."""
    columns = link_schema.names
    schema = (
        link_schema.toNullable().add("left_id", LongType()).add("right_id", LongType())
    )
    num_buckets = max(
        task_count(rows.sparkSession), math.ceil(rows.count() / max_task_rows)
    )

    def match_bucket(bucket: pa.Table) -> pa.Table:
        links = bucket.filter(bucket["id"].is_null()).select(columns).sort_by("grade")
        matches = _greedy_match(links, bucket.filter(bucket["id"].is_valid()))
        link_indices, left_ids, right_ids = (
            pa.array([pair[n] for pair in matches], pa.int64()) for n in range(3)
        )
        return (
            links.take(link_indices)
            .append_column("left_id", left_ids)
            .append_column("right_id", right_ids)
        )

    bucketed = rows.selectExpr(
        "*", f"pmod(xxhash64(component), {num_buckets}) AS bucket"
    )
    return bucketed.groupBy("bucket").applyInArrow(match_bucket, schema)


def _greedy_match(links: pa.Table, members: pa.Table) -> list[tuple[int, int, int]]:
    """Return (link row index, left id, right id) per match. `links` must be sorted by grade."""
    unmatched = defaultdict(list)
    members = members.sort_by([("id", "descending")])
    for group, member_id in zip(
        members["member_group"].to_pylist(), members["id"].to_pylist()
    ):
        unmatched[group].append(member_id)

    matches = []
    columns = (
        links[name].to_pylist() for name in ("grade", "left_group", "right_group")
    )
    for _, tied_links in groupby(zip(*columns, range(len(links))), key=itemgetter(0)):
        adjacency = defaultdict(list)
        for _, left, right, row in tied_links:
            adjacency[left].append((right, row))
        heap = sorted(
            (unmatched[left][-1], left) for left in adjacency if unmatched[left]
        )
        while heap:
            _, left = heapq.heappop(heap)
            candidates = [
                (unmatched[right][-1], right, row)
                for right, row in adjacency[left]
                if unmatched[right]
            ]
            if candidates:
                _, right, row = min(candidates)
                matches.append((row, unmatched[left].pop(), unmatched[right].pop()))
                if unmatched[left]:
                    heapq.heappush(heap, (unmatched[left][-1], left))
    return matches


def _with_min_member_ids(links: DataFrame, members: DataFrame) -> DataFrame:
    """Keep links whose groups both still have members, and add each side's minimum member id."""
    min_ids = members.groupBy("member_group").agg(*exprs("min(id)"))
    for side in ("left", "right"):
        group_col = f"{side}_group"
        links = lookup(
            links, min_ids.toDF(group_col, f"{side}_head"), [group_col], "inner"
        )
    return links


def _best_links_per_group(
    active_links: DataFrame, side: str, other_side: str
) -> DataFrame:
    """Return the best-graded links of each group on `side`, with a `{side}_kind` signature.

    Groups with the same signature have the same best candidates at the same grade, so their
    members can be ranked together in this pass.
    """
    group_col = f"{side}_group"
    best_grades = active_links.groupBy(group_col).agg(*exprs("min(grade) AS grade"))
    best_links = lookup(active_links, best_grades, [group_col, "grade"], "left_semi")
    hash_exprs = (
        f"bit_xor(xxhash64({seed}, {other_side}_group)) AS partners_{seed}"
        for seed in (1, 2)
    )
    signature_expr = f"{struct(['min(grade) AS grade', *hash_exprs])} AS {side}_kind"
    return lookup(
        best_links,
        best_links.groupBy(group_col).agg(*exprs(signature_expr)),
        [group_col],
    )


def _unbeatable_pairs(links: DataFrame, members: DataFrame) -> DataFrame:
    """Match members in id order between group signatures that are mutual best matches.

    Matching stops at the first id outranked by a member of another signature at the same grade.
    """
    group_cols = ["left_group", "right_group"]
    sides = (("left", "right"), ("right", "left"))
    active_links = materialize_as_parquet(
        _with_min_member_ids(links.select(*group_cols, "grade"), members)
    )
    left_best, right_best = (
        _best_links_per_group(active_links, side, other_side)
        for side, other_side in sides
    )
    best_links = materialize_as_parquet(
        left_best.join(right_best, active_links.columns, "full")
    )

    def get_top_candidates(side: str, other_side: str) -> DataFrame:
        return (
            best_links.filter(f"{side}_kind IS NOT NULL")
            .groupBy("left_kind", "right_kind")
            .agg(*exprs(f"min({other_side}_head) AS head"))
            .selectExpr(
                "*",
                f"row_number() OVER (PARTITION BY {side}_kind ORDER BY head) AS place",
            )
            .filter("place <= 2")
            .groupBy(f"{side}_kind")
            .agg(
                *exprs(
                    f"min_by({other_side}_kind, place) AS {other_side}_kind",
                    f"min(head) FILTER (WHERE place = 2) AS {other_side}_stop",
                )
            )
        )

    left_top, right_top = (
        get_top_candidates(side, other_side) for side, other_side in sides
    )
    mutual_best = materialize_as_parquet(
        left_top.join(right_top, ["left_kind", "right_kind"])
    )

    def rank_members(side: str) -> DataFrame:
        group_col = f"{side}_group"
        kind_col = f"{side}_kind"
        id_col = f"{side}_id"
        eligible_groups = lookup(
            best_links.select(group_col, kind_col).distinct(),
            mutual_best,
            [kind_col],
            "inner",
        )
        eligible_members = materialize_as_parquet(
            lookup(
                members.toDF(group_col, id_col), eligible_groups, [group_col], "inner"
            )
            .filter(f"{side}_stop IS NULL OR {id_col} < {side}_stop")
            .select("left_kind", group_col, id_col)
        )
        return with_scans(
            eligible_members, ["left_kind"], [id_col], {"turn": sum_before("1")}
        )

    pairs = rank_members("left").join(rank_members("right"), ["left_kind", "turn"])
    return lookup(pairs, links, group_cols).select(
        *links.columns, "left_id", "right_id"
    )
