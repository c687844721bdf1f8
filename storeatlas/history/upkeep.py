"""Dimension maintenance: repair, consolidation, rollback and retention."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from storeatlas.functions.geo import POSITION, has_coordinates
from storeatlas.functions.sql import as_utc, exprs, literal, struct
from storeatlas.history.versioning import (
    LATEST_KEY,
    TRACKED_COLUMNS,
    select_dimension_columns,
    get_current_versions,
)
from storeatlas.operators.scans import following, previous, with_scans
from storeatlas.operators.skew import lookup
from storeatlas.rules import DEFAULT_RULES, Rules
from storeatlas.session import materialize
from storeatlas.stores.enrichment import enrich
from storeatlas.stores.staging import STORE_KEY

COMMUNE_ATTRIBUTES = (
    "commune_nom",
    "code_postal",
    "dep_nom",
    "reg_nom",
    "match_fiable",
    "coords_correction_requise",
)


def repair_current_versions(dimension: DataFrame) -> DataFrame:
    """Leave only each store's latest current version current, and flag the others `repaired`."""
    duplicates = (
        get_current_versions(dimension)
        .groupBy(*STORE_KEY)
        .agg(*exprs(f"if(count(*) > 1, {LATEST_KEY}, NULL) AS latest"))
        .filter("latest IS NOT NULL")
    )
    is_superseded = "coalesce(is_current AND magasin_key != latest, false)"
    return select_dimension_columns(
        lookup(dimension, duplicates, STORE_KEY),
        f"{is_superseded} AS repaired",
        is_current=f"is_current AND NOT {is_superseded}",
    )


def consolidate_history(dimension: DataFrame) -> DataFrame:
    """Remove empty, duplicate and unchanged versions from the history, and resolve overlaps.

    Versions with the same start are deduplicated, preferring the current one, then the highest
    key. Each version ends no later than the next one starts, and contiguous versions with the
    same tracked values are merged into the first.
    """
    preferred = (
        "max(struct(is_current, magasin_key, struct(*) AS version)).version AS version"
    )
    deduplicated = materialize(
        dimension.filter("valid_to IS NULL OR valid_to > valid_from")
        .groupBy(*STORE_KEY, "valid_from")
        .agg(*exprs(preferred))
        .select("version.*")
        .selectExpr(
            "*",
            f"struct({struct(TRACKED_COLUMNS)} AS state, valid_from, valid_to) AS own",
        )
    )

    def has_gap_or_change(earlier: str, later: str) -> str:
        has_gap = f"({earlier}.valid_to < {later}.valid_from) IS TRUE"
        return f"({has_gap} OR NOT {earlier}.state <=> {later}.state)"

    scans = {"before": previous("own"), "after": following("own")}
    boundaries = materialize(
        with_scans(deduplicated, STORE_KEY, ["valid_from"], scans)
        .selectExpr(
            *dimension.columns,
            "struct(least(valid_to, after.valid_from) AS at) AS ending",
            f"{has_gap_or_change('before', 'own')} AS opens",
            f"{has_gap_or_change('own', 'after')} AS closes",
        )
        .filter("opens OR closes")
    )
    versions = with_scans(
        boundaries, STORE_KEY, ["valid_from"], {"next_ending": following("ending")}
    )
    end = "if(closes, ending, next_ending).at"
    return select_dimension_columns(
        versions.filter("opens"), valid_to=end, is_current=f"{end} IS NULL"
    )


def refresh_communes(
    dimension: DataFrame, clean_communes: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rematch current versions against a commune list and overwrite their commune attributes.

    The `outcome` is 'updated', 'same', 'unmatched', or 'skipped' for a version that is closed or
    is missing a name or coordinates.
    """
    is_eligible = f"(is_current AND nom_magasin IS NOT NULL AND {has_coordinates()})"
    eligible = dimension.filter(is_eligible).select(
        "magasin_key", "nom_magasin", *POSITION
    )
    matches = enrich(eligible, clean_communes, rules).selectExpr(
        "magasin_key", f"{struct(COMMUNE_ATTRIBUTES)} AS fresh"
    )
    classified = dimension.join(matches, "magasin_key", "left").selectExpr(
        "*",
        f"CASE WHEN NOT {is_eligible} THEN 'skipped' WHEN fresh IS NULL THEN 'unmatched'"
        f" WHEN fresh = {struct(COMMUNE_ATTRIBUTES)} THEN 'same' ELSE 'updated' END AS outcome",
    )
    overrides = {
        column: f"if(fresh IS NULL, {column}, fresh.{column})"
        for column in COMMUNE_ATTRIBUTES
    }
    return select_dimension_columns(classified, "outcome", **overrides)


def roll_back(dimension: DataFrame, instant: datetime) -> DataFrame:
    """Restore the dimension as of `instant`: drop later versions and reopen those closed since."""
    should_reopen = f"valid_to > {literal(instant)}"
    return select_dimension_columns(
        dimension.filter(f"valid_from <= {literal(instant)}"),
        valid_to=f"if({should_reopen}, NULL, valid_to)",
        is_current=f"if({should_reopen}, true, is_current)",
    )


def is_expired(run_time: datetime, years: int) -> str:
    """Return a non-null predicate for versions closed more than `years` before `run_time`."""
    now = as_utc(run_time)
    is_leap_day = (now.month, now.day) == (2, 29)
    cutoff = now.replace(year=now.year - years, day=28 if is_leap_day else now.day)
    return f"(NOT is_current AND valid_to IS NOT NULL AND valid_to < {literal(cutoff)})"
