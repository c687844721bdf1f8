"""A 3D Cartesian grid over the globe that turns a radius search into an equi-join.

Chord distance never exceeds great-circle distance, so two positions within a radius differ
by at most that radius in each of x, y and z. This also holds at the poles and the antimeridian.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from storeatlas.functions.geo import Position, cartesian_km

# Tolerance for rounding differences between Euclidean and haversine distances.
MARGIN_KM = 1e-6

# Each of a cell's three indexes gets 21 bits, which is enough for cells down to this size.
MIN_CELL_KM = 0.01

AXES = ("_x", "_y", "_z")


def _pack_cell_indexes(indexes: Iterable[str]) -> str:
    return (
        "("
        + " + ".join(f"{index} * {1 << 21 * n}L" for n, index in enumerate(indexes))
        + ")"
    )


def cell_id_expr(position: Position, cell_km: float) -> str:
    """Return SQL for the id of the cell containing `position`."""
    cell_size = max(cell_km, MIN_CELL_KM)
    return _pack_cell_indexes(
        f"floor({coordinate} / {cell_size}D)" for coordinate in cartesian_km(position)
    )


def explode_cells_in_radius(
    df: DataFrame, position: Position, radius_km: float, cell_km: float
) -> DataFrame:
    """Explode each row into one row per `cell` within `radius_km` of its position."""
    cell_size = max(cell_km, MIN_CELL_KM)
    radius_cells = (radius_km + MARGIN_KM) / cell_size
    scaled_coords = (
        f"{value} / {cell_size}D AS {axis}"
        for axis, value in zip(AXES, cartesian_km(position))
    )
    index_exprs = (
        f"explode(sequence(floor({a} - {radius_cells}D), floor({a} + {radius_cells}D))) AS {a}_at"
        for a in AXES
    )
    squared_distances = (
        f"pow(greatest(abs({a} - {a}_at - 0.5D) - 0.5D, 0D), 2D)" for a in AXES
    )
    return (
        df.selectExpr("*", *scaled_coords)
        .selectExpr("*", *index_exprs)
        .filter(f"{' + '.join(squared_distances)} <= {radius_cells**2}D")
        .selectExpr(
            *df.columns, f"{_pack_cell_indexes(f'{a}_at' for a in AXES)} AS cell"
        )
    )
