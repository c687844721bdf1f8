"""Check queries without a SQL definition against exact results and expected invariants."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from storeatlas.queries import duplicates, market, positions
from storeatlas.queries.catalog import QUERIES
from storeatlas.queries.sql import definitions
from tests.support import SqlModel, assert_same_rows, distance_km, to_sorted_tuples

ALWAYS_NON_EMPTY_QUERIES = {"audit_daily_run", "publish_monitoring_views"}


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir"])
def world(request):
    input_dir = request.getfixturevalue(request.param)
    return input_dir, SqlModel(input_dir)


def test_one_to_one_matching_equals_greedy_reference(spark, world):
    input_dir, model = world
    pairs = to_sorted_tuples(model.result("confirmed_duplicate_pairs"))
    expected = []
    for pair in sorted(pairs, key=lambda p: (-p[2], round(p[3], 6), p[0], p[1])):
        if all(pair[0] != other[0] and pair[1] != other[1] for other in expected):
            expected.append(pair)
    assert_same_rows(duplicates.one_to_one_matching(spark, input_dir), expected)


def test_approx_duplicate_pairs_have_high_recall_and_no_false_positives(spark, world):
    input_dir, model = world
    exact = {
        pair[:2]: pair
        for pair in to_sorted_tuples(model.result("confirmed_duplicate_pairs"))
    }
    actual = to_sorted_tuples(duplicates.approx_duplicate_pairs(spark, input_dir))
    assert_same_rows(actual, {exact[pair[:2]] for pair in actual})
    assert len(actual) >= int(0.97 * len(exact))


def test_approx_commune_match_has_high_recall(spark, world):
    input_dir, model = world
    approx_df = positions.approx_commune_match(spark, input_dir)
    exact = {
        row[:2]: row
        for row in to_sorted_tuples(
            model.result("enrich_stores").select(approx_df.columns)
        )
    }
    actual = to_sorted_tuples(approx_df)
    correct_matches = [row for row in actual if row[2] == exact[row[:2]][2]]
    assert all(0.3 < row[3] <= exact[row[:2]][3] for row in actual)
    assert_same_rows(correct_matches, [exact[row[:2]] for row in correct_matches])
    assert len(correct_matches) >= int(0.95 * len(exact))


def test_approx_commune_match_has_high_recall_on_larger_dataset(spark, data_root):
    input_dir = str(data_root / "sf0.01")
    match_columns = ["source_system", "magasin_id", "matched_code_insee"]
    exact = set(
        to_sorted_tuples(
            positions.enrich_stores(spark, input_dir).select(match_columns)
        )
    )
    actual = set(
        to_sorted_tuples(
            positions.approx_commune_match(spark, input_dir).select(match_columns)
        )
    )
    assert len(exact & actual) >= 0.95 * len(exact)


def test_approx_quantiles_are_within_rank_tolerance(spark, world):
    input_dir, model = world
    distances_by_group = defaultdict(list)
    for store in model.rows("validate_store_gps"):
        for department in (store["dep_code_from_name"], None):
            distances_by_group[store["source_system"], department].append(
                store["distance_gps_vs_commune"]
            )
    actual = to_sorted_tuples(positions.approx_gps_error_quantiles(spark, input_dir))
    assert {row[:2]: row[2] for row in actual} == {
        key: len(distances) for key, distances in distances_by_group.items()
    }
    for source, department, count, *estimates in actual:
        distances, tolerance = (
            sorted(distances_by_group[source, department]),
            count / 100 + 1,
        )
        for quantile, km in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(distances, km - 1e-9) + 1
            max_rank = bisect_right(distances, km + 1e-9)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_approx_competitor_density_is_within_bounds(spark, world):
    input_dir, model = world
    stores = {
        store[0]: store for store in to_sorted_tuples(model.result("branded_stores"))
    }
    actual = to_sorted_tuples(market.approx_competitor_density(spark, input_dir))
    assert [row[:2] for row in actual] == [store[:2] for store in stores.values()]
    for key, brand, estimate in actual:
        distances = [
            distance_km(stores[key][2:], other[2:])
            for other in stores.values()
            if other[1] != brand
        ]
        assert (
            sum(km < 4.5 for km in distances)
            <= estimate
            <= sum(km < 5.5 for km in distances)
        )


def test_isochrones_are_closed_and_nested_with_plausible_speeds(spark, world):
    input_dir, model = world
    coordinates_sql = (
        "SELECT magasin_key, latitude, longitude FROM dim_magasin WHERE is_current"
    )
    stores = {
        key: coords
        for key, *coords in to_sorted_tuples(model.select(coordinates_sql))
        if None not in coords
    }
    radii_by_store = defaultdict(dict)
    for key, minutes, mean_km, area, polygon_wkt in to_sorted_tuples(
        market.catchment_isochrones(spark, input_dir)
    ):
        ring = [
            (float(y), float(x))
            for x, y in re.findall(r"([-\d.]+) ([-\d.]+)", polygon_wkt)
        ]
        radii = radii_by_store[key][minutes] = [
            distance_km(stores[key], vertex) for vertex in ring[:-1]
        ]
        assert ring[0] == ring[-1]
        assert mean_km == pytest.approx(sum(radii) / len(radii), abs=0.01)
        assert all(15 < km / minutes * 60 < 60 for km in radii)
        assert 2.9 * min(radii) ** 2 < area < 3.15 * max(radii) ** 2
    assert radii_by_store.keys() == stores.keys()
    assert all(
        a < b < c
        for r in radii_by_store.values()
        for a, b, c in zip(r[15], r[30], r[60])
    )


def test_potential_scores_span_full_range_and_penalize_saturated_markets(spark, world):
    input_dir, model = world
    coverage = model.result("commune_store_coverage").drop_columns("is_unserved")
    scores = market.store_potential_score(spark, input_dir).toArrow()
    assert_same_rows(scores.select(coverage.column_names), coverage)
    ranked = scores.sort_by("potential_score").to_pylist()
    assert (ranked[0]["potential_score"], ranked[-1]["potential_score"]) == (0, 100)
    assert ranked[-1]["open_stores"] < max(row["open_stores"] for row in ranked)
    assert all(
        0 <= row["confidence"] < 1 and row["revenue_index"] >= 0 for row in ranked
    )


@pytest.mark.parametrize(
    "name", sorted(QUERIES.keys() - definitions().keys() - ALWAYS_NON_EMPTY_QUERIES)
)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).isEmpty()
