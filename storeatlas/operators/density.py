"""Approximate neighbour counts whose cost scales with the area covered, not the number of pairs."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from storeatlas.functions.geo import POSITION, cartesian_km
from storeatlas.functions.sql import exprs, literal
from storeatlas.operators.box_tree import XYZ, count_in_balls
from storeatlas.operators.skew import lookup
from storeatlas.session import materialize


def with_approx_neighbour_count(
    df: DataFrame,
    label_col: str,
    radius_km: float,
    tolerance_km: float,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the count of rows within about `radius_km` with a different, non-empty label.

    Rows are pre-aggregated into voxels, and the counts around each voxel are summed exactly: once
    across all labels and once per label. Snapping two rows to their voxel centres changes their
    distance by less than `tolerance_km`, so the result lies between the exact counts for
    `radius_km - tolerance_km` and `radius_km + tolerance_km`.
    """
    voxel_km = 0.99 * tolerance_km / math.sqrt(3)
    voxel_exprs = (
        f"floor({v} / {literal(voxel_km)}) AS {a}"
        for a, v in zip(XYZ, cartesian_km(POSITION))
    )
    binned = df.selectExpr("*", *voxel_exprs, f"{label_col} AS scope")
    voxels = materialize(
        binned.selectExpr(*XYZ, *POSITION, "explode(array(scope, '')) AS scope")
        .groupBy("scope", *XYZ)
        .agg(*exprs("count(*) AS weight", *(f"min({c}) AS {c}" for c in POSITION)))
    )
    totals = materialize(
        count_in_balls(voxels.select("scope", *XYZ), voxels, radius_km / voxel_km)
    )

    all_label_counts = totals.filter("scope = ''").selectExpr(
        *XYZ, "inside AS everyone"
    )
    other_label_counts = lookup(
        totals.filter("scope != ''"), all_label_counts, XYZ
    ).selectExpr("scope", *XYZ, f"everyone - inside AS {output_col}")
    return lookup(binned, other_label_counts, ["scope", *XYZ]).drop("scope", *XYZ)
