"""Business rules: configurable thresholds and domain constants."""

from __future__ import annotations

from dataclasses import dataclass

# Source feeds, highest priority first.
SOURCES = ("TH", "GI")

# Bounding box of mainland France, in degrees, inclusive.
MAINLAND_LATITUDES = (41.0, 51.5)
MAINLAND_LONGITUDES = (-5.5, 10.0)

# Severity of a coordinate error: each level applies strictly above its distance in km.
SEVERITY_THRESHOLDS_KM = {"CRITIQUE": 50, "MAJEURE": 10, "MINEURE": 1}
SEVERITY_NONE = "OK"
SEVERITY_LEVELS = (*SEVERITY_THRESHOLDS_KM, SEVERITY_NONE)

# Feed freshness: each status applies strictly above its number of hours since the last load.
FRESHNESS_THRESHOLDS_HOURS = {"error": 24, "warn": 12}

# A source is anomalous if more than this percentage of its coordinates is outside the bounding box.
MAX_OUTSIDE_PCT = 10


@dataclass(frozen=True)
class Rules:
    """Thresholds and options for a run. The defaults are the production settings."""

    # A commune is a candidate match if name similarity exceeds the threshold or it is in the radius.
    city_similarity: float = 0.5
    city_radius_km: float = 50.0

    # Stores with no commune centre within this radius are assumed to be abroad and excluded.
    geocode_radius_km: float = 100.0

    # Coordinates farther than this from their commune are replaced with the commune's centre.
    correct_above_km: float = 10.0

    # Minimum name similarity and maximum distance (both inclusive) for two stores to be duplicates.
    duplicate_similarity: float = 0.85
    duplicate_radius_km: float = 0.5

    # A full store name matches a commune name only if their similarity exceeds this threshold.
    name_similarity: float = 0.3

    # Minimum similarity and maximum distance (both inclusive) for that match to be reliable.
    reliable_similarity: float = 0.7
    reliable_radius_km: float = 50.0

    # Expected row count bounds for the checks; validated stores still include duplicates.
    min_rows: int = 60_000
    max_rows: int = 65_000
    max_validated_rows: int = 70_000

    # Keep an unmatched store whose ID collides with that of a matched store in the other feed.
    keep_id_clashes: bool = False

    # Open a new version when a tracked value changes to or from null.
    null_is_change: bool = False

    # Close the current versions of stores that are missing from the run's input.
    close_vanished: bool = False


DEFAULT_RULES = Rules()
