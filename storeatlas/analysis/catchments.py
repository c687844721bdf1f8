"""Drive-time isochrones around stores, estimated without a road network.

Speed is highest in open country and decreases with the number of commune centres and stores in
each cell. Store counts are normalized by the mean over cells with stores, so the model does not
depend on table size. Rays are traced along evenly spaced bearings once per grid cell with a store,
so cost scales with the area covered. Coastlines, rivers and motorways are not modelled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from storeatlas.functions.geo import POSITION, destination_point, has_coordinates
from storeatlas.functions.numbers import fixed_point
from storeatlas.functions.sql import exprs, literal_list, literal, struct
from storeatlas.history.versioning import get_current_versions
from storeatlas.operators.grid import cell_id_expr
from storeatlas.operators.skew import lookup, repartition_evenly
from storeatlas.session import materialize
from storeatlas.stores.communes import CENTRE


@dataclass(frozen=True)
class TravelModel:
    """Parameters of the drive-time model."""

    open_country_kmh: float = 75.0
    town_kmh: float = 22.0

    # Load at which speed is halfway between the town and open-country speeds. A cell's load is its
    # commune centre count plus its store count divided by the mean over cells with stores.
    half_speed_load: float = 4.0

    # Ratio of road distance to straight-line distance.
    detour: float = 1.3

    cell_km: float = 5.0
    bearings: int = 12

    def minutes_per_cell(self, load: str) -> str:
        """Return a SQL expression for the minutes needed to cross a cell with the given `load`."""
        speed_factor = f"1 / (1 + {load} / {literal(self.half_speed_load)})"
        speed_range_kmh = literal(self.open_country_kmh - self.town_kmh)
        speed = f"({literal(self.town_kmh)} + {speed_range_kmh} * {speed_factor})"
        return f"({literal(60 * self.cell_km * self.detour)} / {speed})"


def build_isochrones(
    dimension: DataFrame,
    clean_communes: DataFrame,
    minutes: Sequence[int] = (15, 30, 60),
    model: TravelModel = TravelModel(),
) -> DataFrame:
    """Return the isochrone area and WKT polygon per current geolocated store and travel time."""
    stores = (
        get_current_versions(dimension)
        .filter(has_coordinates())
        .selectExpr(
            "magasin_key", *POSITION, f"{cell_id_expr(POSITION, model.cell_km)} AS cell"
        )
    )
    angle_step = 2 * math.pi / model.bearings
    point = destination_point(
        POSITION, f"n % {model.bearings} * {literal(-angle_step)}", "km"
    )
    vertex = f"concat({fixed_point(point.longitude, 5)}, ' ', {fixed_point(point.latitude, 5)})"
    ring = f"transform(array_append(reaches, reaches[0]), (km, n) -> {vertex})"
    radius_products = (
        f"transform(reaches, (km, n) -> km * reaches[(n + 1) % {model.bearings}])"
    )
    cell_isochrones = _compute_travel_distances(
        stores, clean_communes, minutes, model
    ).selectExpr(
        "*",
        f"{_array_sum('reaches')} / {model.bearings} AS mean_reach_km",
        f"{_array_sum(radius_products)} * {literal(math.sin(angle_step) / 2)} AS area_km2",
    )
    return lookup(
        repartition_evenly(stores), materialize(cell_isochrones), ["cell"]
    ).selectExpr(
        "magasin_key",
        "minutes",
        "mean_reach_km",
        "area_km2",
        f"concat('POLYGON((', array_join({ring}, ', '), '))') AS outline_wkt",
    )


def _array_sum(values: str) -> str:
    return f"aggregate({values}, 0D, (total, value) -> total + value)"


def _compute_travel_distances(
    stores: DataFrame,
    clean_communes: DataFrame,
    minutes: Sequence[int],
    model: TravelModel,
) -> DataFrame:
    """Return the km reachable along each bearing, anticlockwise, per store cell and travel time."""
    centres = clean_communes.selectExpr(
        f"{cell_id_expr(CENTRE, model.cell_km)} AS cell"
    )
    cell_counts = materialize(
        stores.selectExpr("cell", f"{struct(POSITION)} AS start")
        .unionByName(centres, allowMissingColumns=True)
        .groupBy("cell")
        .agg(
            *exprs(
                "count(start) AS stores", "count(*) AS points", "min(start) AS start"
            )
        )
    )
    avg_stores_per_cell = cell_counts.selectExpr("avg(nullif(stores, 0))").scalar()
    cell_loads = cell_counts.withColumn("usual", avg_stores_per_cell).selectExpr(
        "cell", "start", "stores / usual + (points - stores) AS load"
    )
    max_distance_km = max(minutes) / 60 * model.open_country_kmh / model.detour
    heading = f"bearing * {literal(-2 * math.pi / model.bearings)}"
    point = destination_point(
        POSITION.of("start"), heading, f"step * {literal(model.cell_km)}"
    )
    distance_exprs = (
        f"{literal(model.cell_km)} * sum(greatest(0, least(1, ({limit} - elapsed) / taken + 1)))"
        for limit in minutes
    )
    return (
        repartition_evenly(cell_loads.filter("start IS NOT NULL"))
        .selectExpr(
            "cell AS home",
            "start",
            f"explode(sequence(0, {model.bearings - 1})) AS bearing",
            f"explode(sequence(0, {int(max_distance_km / model.cell_km)})) AS step",
        )
        .selectExpr(
            "home", "bearing", "step", *(f"{v} AS {c}" for v, c in zip(point, POSITION))
        )
        .selectExpr(
            "home",
            "bearing",
            "step",
            f"{cell_id_expr(POSITION, model.cell_km)} AS cell",
        )
        .transform(lookup, cell_loads.drop("start"), ["cell"])
        .selectExpr("*", f"{model.minutes_per_cell('coalesce(load, 0)')} AS taken")
        .selectExpr(
            "*", "sum(taken) OVER (PARTITION BY home, bearing ORDER BY step) AS elapsed"
        )
        .groupBy("home", "bearing")
        .agg(*exprs(f"array({', '.join(distance_exprs)}) AS km"))
        .groupBy("home")
        .agg(*exprs("sort_array(collect_list(struct(bearing, km))) AS rays"))
        .selectExpr(
            "home",
            "rays",
            f"posexplode(array({literal_list(minutes)})) AS (band, minutes)",
        )
        .selectExpr(
            "home AS cell", "minutes", "transform(rays, ray -> ray.km[band]) AS reaches"
        )
    )
