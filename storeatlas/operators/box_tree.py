"""Exact nearest-neighbour and range-count queries between two large sets of points.

Nearest-neighbour search runs one equi-join per level of a packed R-tree. Points are sorted along
a space-filling curve and packed recursively into bounding boxes with a fixed fan-out. Boxes are
equally full regardless of the area they cover, so dense regions do not skew the join key, and
each query expands only the boxes that could contain its result.

A range count would expand every box on its boundary, and their number grows with density. Counts
therefore use grid cells, where each centre produces a few rows regardless of point density.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storeatlas.functions.geo import POSITION, Position, cartesian_km, haversine_km
from storeatlas.functions.sql import exprs, literal
from storeatlas.operators.grid import MARGIN_KM
from storeatlas.operators.range_sums import Points, sum_in_balls, sum_in_squares
from storeatlas.operators.skew import MAX_BROADCAST_ROWS
from storeatlas.operators.tiles import map_tiles, nullable_schema
from storeatlas.session import materialize, task_count

FAN_OUT = 16
XYZ = ("x", "y", "z")

# Range-count cells are four search radii wide, so a query overlaps one or two along each axis.
CELL_SIZE_FACTOR = 4

# A cell with more centres or points than this is salted across several tasks.
ROWS_PER_SALT = 200_000


def _euclidean_norm(side: str) -> str:
    """Return SQL for the Euclidean norm, given a per-axis component template `side`."""
    return "sqrt(" + " + ".join(f"pow({side.format(axis)}, 2D)" for axis in XYZ) + ")"


# Minimum and maximum distance from a point to a bounding box.
MIN_BOX_DISTANCE = _euclidean_norm("greatest(low_{0} - {0}, {0} - high_{0}, 0D)")
MAX_BOX_DISTANCE = _euclidean_norm("greatest({0} - low_{0}, high_{0} - {0})")


def _z_order_index(position: Position) -> str:
    """Return SQL for the Z-order index, interleaving bits by parsing binary digits as base 4."""
    lat_bits, lon_bits = (
        f"bigint(conv(bin(pmod(floor(({degrees} + 180) / 360 * {2**30}), {2**31})), 4, 10))"
        for degrees in position
    )
    return f"2 * {lat_bits} + {lon_bits}"


class BoxTree:
    """A packed R-tree of points, stored as one DataFrame of bounding boxes per level.

    Each box has a `node` id, a `parent` id, and `low_` and `high_` bounds for each column in
    `bound_cols`. Points are stored as zero-size boxes.
    """

    def __init__(self, points: DataFrame, bound_cols: Sequence[str]):
        sort_cols = ["curve", *POSITION]
        sorted_points = materialize(
            points.selectExpr("*", f"{_z_order_index(POSITION)} AS curve")
            .repartitionByRange(task_count(points.sparkSession), *sort_cols)
            .sortWithinPartitions(*sort_cols)
            .selectExpr(
                "*",
                "spark_partition_id() AS part",
                "monotonically_increasing_id() AS n",
            )
        )
        row_offset = f"n % {2**33}"
        num_partitions, stride = sorted_points.agg(
            *exprs("max(part) + 1", f"max({row_offset}) + 1")
        ).first()
        self.points = sorted_points.selectExpr(
            *points.columns, f"part * {stride or 1}L + {row_offset} AS node"
        )

        bound_exprs = [
            f"{column} AS {bound}_{column}"
            for column in bound_cols
            for bound in ("low", "high")
        ]
        level = self.points.selectExpr("node", *bound_exprs)
        size = (num_partitions or 1) * (stride or 1)
        self._levels = [(level, size)]
        while size > FAN_OUT:
            level = level.groupBy(F.expr(f"node div {FAN_OUT} AS node")).agg(
                *exprs(
                    *(f"min(low_{column}) AS low_{column}" for column in bound_cols),
                    *(f"max(high_{column}) AS high_{column}" for column in bound_cols),
                )
            )
            level = materialize(level)
            size = -(-size // FAN_OUT)
            self._levels.append((level, size))

    def top_down(self) -> Iterator[DataFrame]:
        """Yield each level, from the children of the root (box 0) down to the leaf points."""
        for level, size in reversed(self._levels):
            level = level.selectExpr("*", f"node div {FAN_OUT} AS parent")
            yield F.broadcast(level) if size <= MAX_BROADCAST_ROWS else level


def _with_root_box(rows: DataFrame) -> DataFrame:
    """Start queries at root `box` 0. A plain literal would be constant-folded out of the join key."""
    return rows.selectExpr("*", "explode(array(0L)) AS box")


def nearest_with_other_label(points: DataFrame) -> DataFrame:
    """For each point whose items share one label, find the nearest item with a different label.

    `points` has one row per `latitude` and `longitude`, with the smallest item `key` there, its
    `label`, and `other_key`, the smallest key there under any other label or null. The result has
    the position, `nearest_key` and `distance_km`; ties go to the smallest key.
    """
    xyz_exprs = (
        f"{value} AS {axis}" for axis, value in zip(XYZ, cartesian_km(POSITION))
    )
    cartesian_points = points.selectExpr("*", *xyz_exprs)
    tree = BoxTree(cartesian_points, [*XYZ, *POSITION, "label", "key", "other_key"])

    # Neighbours in Z-order give an initial upper bound on the search radius.
    window = "OVER (PARTITION BY patch ORDER BY search)"
    neighbours = ", ".join(
        f"lead(struct(x, y, z, label, other_key), {offset}) {window}"
        for offset in (-2, -1, 1, 2)
    )
    eligible_neighbours = (
        "filter(neighbours, n -> n.label != label OR n.other_key IS NOT NULL)"
    )
    initial_radius = f"array_min(transform({eligible_neighbours}, n -> {_euclidean_norm('{0} - n.{0}')}))"
    query_cols = ["patch", "search", *POSITION, *XYZ, "label"]
    queries = (
        tree.points.selectExpr("*", "node AS search", f"node div {FAN_OUT**2} AS patch")
        .repartition(task_count(points.sparkSession), "patch")
        .selectExpr("*", f"array({neighbours}) AS neighbours")
        .filter("other_key IS NULL")
        .selectExpr(*query_cols, f"coalesce({initial_radius}, double('inf')) AS reach")
        .transform(_with_root_box)
    )

    has_other_label = (
        "low_label != label OR high_label != label OR low_other_key IS NOT NULL"
    )
    join_condition = F.expr(
        f"box = parent AND {MIN_BOX_DISTANCE} <= reach + {MARGIN_KM}D AND ({has_other_label})"
    )
    updated_radius = (
        f"least(reach, min({MAX_BOX_DISTANCE}) OVER (PARTITION BY patch, search))"
    )
    for level in tree.top_down():
        candidates = queries.join(level, join_condition)
        queries = (
            candidates.selectExpr(
                *query_cols,
                f"{updated_radius} AS reach",
                "node AS box",
                f"{MIN_BOX_DISTANCE} AS gap",
            )
            .filter(f"gap <= reach + {MARGIN_KM}D")
            .drop("gap")
        )

    distance = haversine_km(POSITION, Position("low_latitude", "low_longitude"))
    candidate_key = "if(low_label != label, low_key, low_other_key)"
    return (
        candidates.groupBy("patch", *POSITION)
        .agg(
            *exprs(
                f"min(struct({distance} AS distance_km, {candidate_key} AS nearest_key)) AS best"
            )
        )
        .select(*POSITION, "best.*")
    )


def count_in_squares(
    centres: DataFrame, points: DataFrame, half_side: float
) -> DataFrame:
    """Add `inside` to distinct `centres`: the total `weight` of `points` in the square around each.

    Both have `latitude`, `longitude` and a non-null `scope`; a point counts if it has the same
    scope and each coordinate differs by strictly less than `half_side` degrees.
    """
    return _count(centres, points, POSITION, half_side, sum_in_squares)


def count_in_balls(centres: DataFrame, points: DataFrame, radius: float) -> DataFrame:
    """Like `count_in_squares`, but for points strictly within `radius` in `x`, `y`, `z` space.

    Distances to nearby points are computed individually, so pre-aggregate the points on a grid.
    """
    return _count(centres, points, XYZ, radius, sum_in_balls)


def _count(
    centres: DataFrame,
    points: DataFrame,
    axes: Sequence[str],
    radius: float,
    range_sum_fn: Callable[[Points, Points, np.ndarray, float], np.ndarray],
) -> DataFrame:
    """Replicate each centre to the grid cells within `radius` and aggregate the partial sums."""
    cell_size = literal(CELL_SIZE_FACTOR * radius if radius > 0 else 1)
    cell_cols = [f"{axis}_cell" for axis in axes]
    point_cell_exprs = (
        f"floor({axis} / {cell_size}) AS {cell_col}"
        for axis, cell_col in zip(axes, cell_cols)
    )
    centre_cell_exprs = (
        f"explode_outer(sequence(floor(({axis} - {literal(radius)}) / {cell_size}),"
        f" floor(({axis} + {literal(radius)}) / {cell_size}))) AS {cell_col}"
        for axis, cell_col in zip(axes, cell_cols)
    )
    centre = F.struct(*centres.columns).cast(nullable_schema(centres)).alias("centre")

    def compute_partial_sums(rows: pa.Table, tiles: np.ndarray) -> Iterator[pa.Table]:
        is_centre = rows["is_left"].to_numpy()
        weights = rows["weight"].to_numpy()
        coords = [tiles, *(rows[axis].to_numpy() for axis in axes)]
        centre_coords, point_coords = (
            [column[mask] for column in coords] for mask in (is_centre, ~is_centre)
        )
        sums = range_sum_fn(centre_coords, point_coords, weights[~is_centre], radius)
        yield pa.table({"centre": rows["centre"].filter(is_centre), "found": sums})

    partial_sums = map_tiles(
        centres.select(centre, "scope", *axes).selectExpr("*", *centre_cell_exprs),
        points.selectExpr("scope", *axes, "weight", *point_cell_exprs),
        [*cell_cols, "scope"],
        [
            "centre",
            "coalesce(weight, 0L) AS weight",
            *(f"double({a}) AS {a}" for a in axes),
        ],
        compute_partial_sums,
        StructType().add("centre", nullable_schema(centres)).add("found", "long"),
        ROWS_PER_SALT,
    )
    cell_sums = partial_sums.select("centre.*", "found")
    return cell_sums.groupBy(*centres.columns).agg(*exprs("sum(found) AS inside"))
