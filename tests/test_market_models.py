"""Compare catchments with a stepwise drive simulation, and sanity-check both market models."""

from __future__ import annotations

import math
from collections import Counter
from statistics import mean

import numpy as np
import pytest

from storeatlas.analysis.catchments import TravelModel, build_isochrones
from storeatlas.queries import communes, read_dimension, market
from tests.support import (
    SqlModel,
    assert_same_rows,
    to_sorted_tuples,
    version,
    write_inputs,
)

TRAVEL_MODEL = TravelModel()


def cell_along(
    start: tuple[float, float], bearing: float = 0.0, km: float = 0.0
) -> tuple:
    """Return the grid cell reached by rotating the unit vector of ``start`` along a great circle."""
    latitude, longitude = map(math.radians, start)
    east = np.array([-math.sin(longitude), math.cos(longitude), 0])
    origin = np.array(
        [*(math.cos(latitude) * np.array([east[1], -east[0]])), math.sin(latitude)]
    )
    heading = math.cos(bearing) * np.cross(origin, east) + math.sin(bearing) * east
    destination = math.cos(km / 6371) * origin + math.sin(km / 6371) * heading
    return tuple(np.floor(6371 * destination / TRAVEL_MODEL.cell_km))


def compute_drive_distance_km(
    start: tuple[float, float], bearing: float, minutes: float, cell_load: Counter
) -> float:
    km = 0.0
    while minutes > 0:
        congestion = (
            1 + cell_load[cell_along(start, bearing, km)] / TRAVEL_MODEL.half_speed_load
        )
        speed = (
            TRAVEL_MODEL.town_kmh
            + (TRAVEL_MODEL.open_country_kmh - TRAVEL_MODEL.town_kmh) / congestion
        )
        step_minutes = 60 * TRAVEL_MODEL.cell_km * TRAVEL_MODEL.detour / speed
        km += TRAVEL_MODEL.cell_km * min(1, minutes / step_minutes)
        minutes -= step_minutes
    return km


def test_catchments_match_drive_simulation(spark, sample_dir):
    model = SqlModel(sample_dir)
    current_versions = model.select(
        "SELECT magasin_key, latitude, longitude FROM dim_magasin WHERE is_current"
    )
    stores = {
        row[0]: row[1:] for row in to_sorted_tuples(current_versions) if None not in row
    }
    centroids = [row[-2:] for row in to_sorted_tuples(model.result("clean_communes"))]
    cell_load = Counter(map(cell_along, centroids))
    store_counts = Counter(map(cell_along, stores.values()))
    cell_load.update(
        {
            cell: count * len(store_counts) / len(stores)
            for cell, count in store_counts.items()
        }
    )
    start_by_cell = {
        cell_along(position): position
        for position in sorted(stores.values(), reverse=True)
    }
    # Match the polygons' anticlockwise bearings: from (0, 0), four rays run along cell boundaries.
    bearings = np.linspace(0, -2 * math.pi, TRAVEL_MODEL.bearings, endpoint=False)

    for key, minutes, reach_km, *_ in to_sorted_tuples(
        market.catchment_isochrones(spark, sample_dir)
    ):
        start = start_by_cell[cell_along(stores[key])]
        assert reach_km == pytest.approx(
            mean(
                compute_drive_distance_km(start, b, minutes, cell_load)
                for b in bearings
            )
        )


def test_duplicating_every_store_leaves_isochrones_unchanged(spark, sample_dir):
    dimension_df = read_dimension(spark, sample_dir)
    communes_df = communes.clean_communes(spark, sample_dir)
    duplicated_df = dimension_df.selectExpr("*", "explode(sequence(1, 10)) AS copy")
    assert_same_rows(
        build_isochrones(duplicated_df, communes_df).distinct(),
        build_isochrones(dimension_df, communes_df),
    )


def test_potential_score_reflects_supply_demand_gap(spark, tmp_path):
    # Two synthetic regions of 7x7 communes, with high and low store density, each with outliers.
    store_counts = {
        (r, y, x): [8, 1][r] for r in range(2) for y in range(7) for x in range(7)
    }
    underserved = (0, 3, 1)
    saturated = (0, 3, 5)
    baseline = (0, 6, 3)
    remote = (1, 3, 1)
    store_counts |= {underserved: 0, saturated: 30, remote: 0}
    centroids = {
        (r, y, x): (44 + 4 * r + 0.11 * y, 2 + 0.16 * x) for r, y, x in store_counts
    }
    tables = {
        "communes": [
            (str(commune), "Nom", None, "1", "D", "1", "R", *centroids[commune])
            for commune in store_counts
        ],
        "dim_magasin": [
            version(
                f"{commune}{n}",
                f"{commune}{n}",
                latitude=centroids[commune][0],
                longitude=centroids[commune][1],
            )
            for commune, count in store_counts.items()
            for n in range(count)
        ],
    }
    rows = market.store_potential_score(spark, write_inputs(tmp_path, tables)).collect()
    revenue_index = {row.code_insee: row.revenue_index for row in rows}
    assert (
        revenue_index[str(underserved)]
        > 2 * revenue_index[str(baseline)]
        > 4 * revenue_index[str(saturated)]
    )
    assert revenue_index[str(underserved)] > 2 * revenue_index[str(remote)]
    for row in rows:
        percentile = 100 * mean(
            other < row.revenue_index for other in revenue_index.values()
        )
        is_best = row.code_insee == str(underserved)
        assert row.potential_score == pytest.approx(
            100 if is_best else percentile, abs=1
        )
