"""Spatial searches using the box tree agree with a brute-force search."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from storeatlas.analysis.market import find_nearest_competitors
from storeatlas.operators import box_tree
from storeatlas.operators.density import with_approx_neighbour_count
from tests.support import (
    assert_same_rows,
    distance_km,
    create_df,
    generate_coordinates,
    shuffled_rows,
    to_sorted_tuples,
)

STORE_SCHEMA = (
    "magasin_key string, nom_magasin string, latitude double, longitude double"
)


def generate_skewed_stores(brands: str) -> list[tuple]:
    rng = random.Random(5)
    positions = (
        generate_coordinates(350, 0.08, rng)
        + generate_coordinates(50, 5, rng)
        + [(47.0, 2.0)] * 200
    )
    rows = [
        (f"k{n}", rng.choice(brands), *position) for n, position in enumerate(positions)
    ]
    return rows + [(f"far{n}", brands[0], -50.0, -70 + n / 1000) for n in range(40)]


@pytest.mark.parametrize("brands", ["ABCDE", "A" * 60 + "B", "A"])
def test_nearest_competitor(spark, monkeypatch, brands):
    monkeypatch.setattr(box_tree, "MAX_BROADCAST_ROWS", 20)
    rows = generate_skewed_stores(brands)
    expected = []
    for key, brand, *position in rows:
        competitors = [
            (distance_km(position, other[2:]), other[0])
            for other in rows
            if other[1] != brand
        ]
        expected.append((key, brand, *reversed(min(competitors, default=(None, None)))))
    dimension_df = create_df(spark, rows, STORE_SCHEMA).selectExpr(
        "*", "true AS is_current"
    )
    assert_same_rows(find_nearest_competitors(dimension_df), expected)


def test_count_in_squares_is_exact_at_boundaries(spark):
    rng = random.Random(8)
    grid_points = [
        (
            rng.choice("ab"),
            round(47 + rng.randrange(40) / 1000, 3),
            round(rng.randrange(40) / 1000, 3),
        )
        for _ in range(1500)
    ]
    centres = {*grid_points[:200], ("c", 47.0, 0.0), ("a", 0.0, 0.0)}
    points = Counter(grid_points[200:])

    def count_neighbours(scope, lat, lon) -> int:
        neighbours = (
            p for p in points if abs(p[1] - lat) < 0.01 and abs(p[2] - lon) < 0.01
        )
        return sum(points[p] for p in neighbours if p[0] == scope)

    schema = "scope string, latitude double, longitude double"
    weighted_df = create_df(
        spark, [(*p, n) for p, n in points.items()], f"{schema}, weight bigint"
    )
    counts_df = box_tree.count_in_squares(
        create_df(spark, centres, schema), weighted_df, 0.01
    )
    assert_same_rows(
        counts_df, [(*centre, count_neighbours(*centre)) for centre in centres]
    )


def test_shuffled_rows_per_centre_are_bounded_for_dense_points(spark, monkeypatch):
    monkeypatch.setattr(box_tree, "MAX_BROADCAST_ROWS", 20)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    rng = random.Random(3)
    dense_points = [
        ("a", 47 + rng.random() / 25, 2 + rng.random() / 25) for _ in range(5000)
    ]
    centres_df = create_df(
        session, dense_points, "scope string, latitude double, longitude double"
    )
    counts_df = box_tree.count_in_squares(
        centres_df, centres_df.selectExpr("*", "1L AS weight"), 0.01
    )
    assert len(dense_points) <= shuffled_rows(counts_df) <= 9 * len(dense_points)


def test_points_in_salted_cells_are_counted_once(spark, monkeypatch):
    monkeypatch.setattr(box_tree, "ROWS_PER_SALT", 5)
    rng = random.Random(4)
    points = Counter(
        (rng.choice("ab"), *rng.choices(range(-6, 6), k=3)) for _ in range(600)
    )
    unmatched_points = [("a", 99, 0, 0), ("a", None, 0, 0), (None, 0, 0, 0)]

    def count_neighbours(scope, *centre) -> int:
        return sum(
            n
            for p, n in points.items()
            if p[0] == scope and math.dist(p[1:], centre) < 5
        )

    schema = "scope string, x bigint, y bigint, z bigint"
    weighted_rows = [(*p, n) for p, n in points.items()] + [
        (*p, 1) for p in unmatched_points[1:]
    ]
    weighted_df = create_df(spark, weighted_rows, f"{schema}, weight bigint")
    counts_df = box_tree.count_in_balls(
        create_df(spark, [*points, *unmatched_points], schema), weighted_df, 5.0
    )
    assert_same_rows(
        counts_df,
        [(*p, count_neighbours(*p)) for p in points]
        + [(*p, 0) for p in unmatched_points],
    )


def test_approx_neighbour_count_is_within_tolerance(spark):
    rows = generate_skewed_stores("AAABC")
    result_rows = to_sorted_tuples(
        with_approx_neighbour_count(
            create_df(spark, rows, STORE_SCHEMA), "nom_magasin", 5.0, 0.5, "n"
        )
    )
    assert len(result_rows) == len(rows)
    for _, brand, *position, estimate in result_rows:
        distances_km = [
            distance_km(position, other[2:]) for other in rows if other[1] != brand
        ]
        assert (
            sum(km < 4.5 for km in distances_km)
            <= estimate
            <= sum(km < 5.5 for km in distances_km)
        )
