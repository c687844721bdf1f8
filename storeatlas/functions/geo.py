"""Distance calculations and plausibility checks for coordinates in degrees."""

from __future__ import annotations

from typing import NamedTuple

from storeatlas.functions.sql import bucketize, literal
from storeatlas.rules import (
    SEVERITY_THRESHOLDS_KM,
    SEVERITY_NONE,
    MAINLAND_LATITUDES,
    MAINLAND_LONGITUDES,
)

EARTH_RADIUS_KM = 6371


class Position(NamedTuple):
    """A pair of SQL expressions for latitude and longitude."""

    latitude: str = "latitude"
    longitude: str = "longitude"

    def of(self, qualifier: str) -> Position:
        """Qualify both columns with a struct name or table alias."""
        return Position(f"{qualifier}.{self.latitude}", f"{qualifier}.{self.longitude}")


POSITION = Position()


def has_coordinates(position: Position = POSITION) -> str:
    """Check whether both coordinates are non-null."""
    return f"({position.latitude} IS NOT NULL AND {position.longitude} IS NOT NULL)"


def haversine_km(start: Position, end: Position) -> str:
    """Return the great-circle distance; null if any coordinate is null, finite for antipodes."""
    lat_term, lon_term = (
        f"pow(sin(radians({b} - {a}) / 2), 2)" for a, b in zip(start, end)
    )
    cos_lat_product = f"cos(radians({start.latitude})) * cos(radians({end.latitude}))"
    half_angle = (
        f"nanvl(asin(sqrt({lat_term} + {cos_lat_product} * {lon_term})), pi() / 2)"
    )
    return f"({2 * EARTH_RADIUS_KM} * {half_angle})"


def destination_point(start: Position, bearing: str, distance_km: str) -> Position:
    """Return the great-circle destination from `start`; `bearing` is radians east of north."""
    latitude = f"radians({start.latitude})"
    arc = f"({distance_km}) / {EARTH_RADIUS_KM}"
    sin_dest_lat = f"(sin({latitude}) * cos({arc}) + cos({latitude}) * sin({arc}) * cos({bearing}))"
    x = f"cos({latitude}) * cos({arc}) - sin({latitude}) * sin({arc}) * cos({bearing})"
    return Position(
        f"degrees(asin(greatest(-1, least(1, {sin_dest_lat}))))",
        f"({start.longitude} + degrees(atan2(sin({bearing}) * sin({arc}), {x})))",
    )


def cartesian_km(position: Position) -> tuple[str, str, str]:
    """Convert to Earth-centred x, y, z, avoiding discontinuities at the antimeridian and poles."""
    latitude, longitude = (f"radians({coord})" for coord in position)
    return (
        f"({EARTH_RADIUS_KM} * cos({latitude}) * cos({longitude}))",
        f"({EARTH_RADIUS_KM} * cos({latitude}) * sin({longitude}))",
        f"({EARTH_RADIUS_KM} * sin({latitude}))",
    )


def in_mainland(position: Position = POSITION) -> str:
    """Check whether a position is inside the mainland bounding box."""
    conditions = (
        f"{coord} >= {literal(low)} AND {coord} <= {literal(high)}"
        for coord, (low, high) in zip(
            position, (MAINLAND_LATITUDES, MAINLAND_LONGITUDES)
        )
    )
    return f"({' AND '.join(conditions)})"


def has_whole_degree(position: Position = POSITION) -> str:
    """Check whether either coordinate is an integer, which suggests a guessed position."""
    return "(" + " OR ".join(f"{coord} = rint({coord})" for coord in position) + ")"


def has_two_decimals(position: Position = POSITION) -> str:
    """Check whether either coordinate has at most two decimal places (about 1 km precision)."""
    return "(" + " OR ".join(f"{coord} * 1000 % 10 = 0" for coord in position) + ")"


def severity_level(distance_km: str) -> str:
    """Return the severity level of a position error."""
    return bucketize(distance_km, SEVERITY_THRESHOLDS_KM, SEVERITY_NONE)
