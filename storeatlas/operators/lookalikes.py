"""Exact similarity join on geographic distance and name similarity.

Rows are grouped by grid cell in a single shuffle. In dense cells, such as at default coordinates,
candidates must also share one of their rarest n-grams (prefix filtering), and very large cells are
salted across tasks. Neither step drops a matching pair. N-grams are computed inside the tasks and
never shuffled, so a dense cell uses no more disk than the same number of scattered rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storeatlas.functions.geo import (
    POSITION,
    Position,
    cartesian_km,
    haversine_km,
    has_coordinates,
)
from storeatlas.functions.sql import literal
from storeatlas.functions.text import similarity_from_edit_distance
from storeatlas.operators.grid import (
    AXES,
    MARGIN_KM,
    cell_id_expr,
    explode_cells_in_radius,
)
from storeatlas.operators.name_filter import generate_candidate_pairs
from storeatlas.operators.tiles import map_tiles, nullable_schema

# Cells are four radii wide, so a row's search radius intersects about three cells.
CELL_SIZE_FACTOR = 4

# Cells that would need more comparisons than this use prefix filtering.
MAX_CELL_PAIRS = 1_000_000

# Cells with more rows than this on one side are salted across several tasks.
ROWS_PER_SALT = 50_000

# Similarities have six decimal places, so a pair this far below the threshold may still meet it.
TOLERANCE = 1e-6


def lookalike_pairs(
    left: DataFrame,
    right: DataFrame,
    min_similarity: float,
    radius_km: float,
    *,
    within: Sequence[str] = (),
    max_cell_pairs: int = MAX_CELL_PAIRS,
) -> DataFrame:
    """Return all pairs with name similarity >= `min_similarity` and distance <= `radius_km`.

    Both inputs need `name`, `latitude` and `longitude`, and are read twice; `right` should be
    the smaller one. All input columns are shuffled. Pairs must also match on the `within` columns.
    The result has the two rows as structs `a` and `b`, plus `name_similarity` and `distance_km`.
    """
    if not TOLERANCE < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    max_edit_ratio = 1 - min_similarity + TOLERANCE
    cell_km = CELL_SIZE_FACTOR * radius_km

    def find_candidates(rows: pa.Table, tiles: np.ndarray) -> Iterator[pa.Table]:
        names, is_left, *axes = (
            rows[c].to_numpy() for c in ("folded", "is_left", *AXES)
        )
        for a, b in generate_candidate_pairs(
            names, is_left, tiles, max_edit_ratio, max_cell_pairs
        ):
            in_radius = (
                sum((axis[a] - axis[b]) ** 2 for axis in axes)
                <= (radius_km + MARGIN_KM) ** 2
            )
            if in_radius.any():
                yield pa.table(
                    {
                        "a": rows["a"].take(a[in_radius]),
                        "b": rows["b"].take(b[in_radius]),
                    }
                )

    cell_expr = f"{cell_id_expr(POSITION.of('a'), cell_km)} AS cell"
    position = Position(*(f"coalesce(a.{column}, b.{column})" for column in POSITION))
    cartesian_exprs = (
        f"{value} AS {axis}" for axis, value in zip(AXES, cartesian_km(position))
    )
    candidates = map_tiles(
        _select_matchable_rows(left, within, "a").selectExpr("*", cell_expr),
        explode_cells_in_radius(
            _select_matchable_rows(right, within, "b"),
            POSITION.of("b"),
            radius_km,
            cell_km,
        ),
        ["cell", *within],
        ["a", "b", "upper(coalesce(a.name, b.name)) AS folded", *cartesian_exprs],
        find_candidates,
        StructType().add("a", nullable_schema(left)).add("b", nullable_schema(right)),
        ROWS_PER_SALT,
    )
    return _verify_candidate_pairs(
        candidates, min_similarity, radius_km, max_edit_ratio
    )


def _select_matchable_rows(
    rows: DataFrame, within: Sequence[str], side: str
) -> DataFrame:
    row_struct = F.struct(*rows.columns).cast(nullable_schema(rows)).alias(side)
    return rows.filter(f"name IS NOT NULL AND {has_coordinates()}").select(
        *within, row_struct
    )


def _verify_candidate_pairs(
    candidates: DataFrame,
    min_similarity: float,
    radius_km: float,
    max_edit_ratio: float,
) -> DataFrame:
    """Score candidate pairs (`a`, `b`) and filter by the similarity and distance thresholds."""
    distance = haversine_km(POSITION.of("a"), POSITION.of("b"))
    lengths = "length(a.name), length(b.name)"
    max_edits = f"int(greatest({lengths}) * {literal(max_edit_ratio)})"
    edit_distance = f"if(a.name = b.name, 0, levenshtein(upper(a.name), upper(b.name), {max_edits}))"
    score = f"{similarity_from_edit_distance('edits', lengths)} AS name_similarity"
    return (
        # explode() blocks predicate pushdown, so the filters do not recompute the edit distance.
        candidates.selectExpr("a", "b", f"explode(array({edit_distance})) AS edits")
        .filter("edits >= 0")
        .selectExpr("a", "b", score, f"{distance} AS distance_km")
        .filter(f"name_similarity >= {literal(min_similarity)}")
        .filter(f"distance_km <= {literal(radius_km)}")
    )
