"""Clean the commune reference list and compare its yearly editions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from storeatlas.functions.geo import POSITION, Position, has_coordinates
from storeatlas.functions.sql import struct
from storeatlas.operators.places import PlaceMatcher
from storeatlas.operators.skew import (
    MAX_BROADCAST_ROWS,
    first_per_key,
    repartition_evenly,
)
from storeatlas.rules import DEFAULT_RULES, Rules
from storeatlas.sources.schemas import COMMUNES_SCHEMA

CENTRE = Position("latitude_centre", "longitude_centre")
ATTRIBUTES = COMMUNES_SCHEMA.names[1:]


def clean_commune_list(communes: DataFrame) -> DataFrame:
    """Keep the first row with coordinates per code, ordered by name, then other columns, nulls last."""
    sort_exprs = [
        expr for column in ATTRIBUTES for expr in (f"isnull({column})", column)
    ]
    with_coordinates = communes.filter(has_coordinates(CENTRE)).selectExpr(
        *COMMUNES_SCHEMA.names
    )
    return first_per_key(with_coordinates, ["code_insee"], sort_exprs)


def build_commune_matcher(
    communes: DataFrame,
    *extra_columns: str,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> PlaceMatcher:
    """Build a matcher over the communes with coordinates, including any `extra_columns`.

    Ties are broken by code, then name.
    """
    with_coordinates = communes.filter(has_coordinates(CENTRE))
    places = with_coordinates.selectExpr(
        "code_insee", "nom_standard", *CENTRE, *extra_columns
    )
    return PlaceMatcher(places, "nom_standard", CENTRE, max_broadcast_rows)


def compare_editions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two cleaned editions, returning each code's latest values and its change type."""
    before = old.selectExpr("code_insee", f"{struct(ATTRIBUTES)} AS old")
    after = new.selectExpr("code_insee", f"{struct(ATTRIBUTES)} AS new")
    return before.join(after, "code_insee", "full").selectExpr(
        "code_insee",
        *(f"coalesce(new, old).{column} AS {column}" for column in ATTRIBUTES),
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'retired'"
        " WHEN old = new THEN 'same' ELSE 'changed' END AS change_type",
    )


def stores_changing_commune(
    dimension: DataFrame, old: DataFrame, new: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return current stores whose nearest commune differs between two cleaned editions."""
    stores = repartition_evenly(
        dimension.filter(f"is_current AND {has_coordinates()}").select(
            "magasin_key", *POSITION
        )
    )
    for edition, communes in (("old", old), ("new", new)):
        stores = build_commune_matcher(communes).with_nearest(
            stores, edition, rules.geocode_radius_km
        )
    comparison_struct = struct(
        [
            f"{edition}.place.code_insee AS {edition}_code_insee"
            for edition in ("old", "new")
        ]
        + [f"{edition}.km AS {edition}_km" for edition in ("old", "new")]
    )
    code_changed = "found -> NOT (found.old_code_insee <=> found.new_code_insee)"
    return stores.selectExpr(
        "magasin_key", f"inline(filter(array({comparison_struct}), {code_changed}))"
    )
