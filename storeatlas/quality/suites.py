"""Data quality expectation suites for each table."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame

from storeatlas.functions.geo import POSITION
from storeatlas.functions.sql import exprs, literal, struct
from storeatlas.history.versioning import (
    TRACKED_COLUMNS,
    VERSION_ORDER,
    get_current_versions,
)
from storeatlas.operators.intervals import (
    overlapping_periods,
    periods_overlapping_earlier,
)
from storeatlas.operators.scans import max_before, previous, with_scans
from storeatlas.quality.expectations import (
    WARN,
    Expectation,
    accepted_values,
    between,
    no_rows,
    not_null,
    row_count,
    unique,
    verdicts,
)
from storeatlas.rules import (
    DEFAULT_RULES,
    SEVERITY_LEVELS,
    MAINLAND_LATITUDES,
    MAINLAND_LONGITUDES,
    SOURCES,
    Rules,
)
from storeatlas.stores.staging import filter_by_source

# Sentinel `valid_to` for open-ended versions.
END_OF_TIME = datetime(9999, 12, 31)

STORE_KEY_COLUMNS = ("magasin_id", "source_system")

FEED_EXPECTATIONS = (not_null("id"), not_null("name"), unique("id"))


def check_feeds(feeds: DataFrame) -> DataFrame:
    """Evaluate the expectations on each raw feed, labelling the results by `source_system`."""
    reports = (
        verdicts(filter_by_source(feeds, source), FEED_EXPECTATIONS).selectExpr(
            f"{literal(source)} AS source_system", "*"
        )
        for source in SOURCES
    )
    return reduce(DataFrame.union, reports)


def validated_expectations(rules: Rules = DEFAULT_RULES) -> list[Expectation]:
    """Return the expectations for the validated stores."""
    return [
        row_count(rules.min_rows, rules.max_validated_rows),
        accepted_values("niveau_anomalie_gps", SEVERITY_LEVELS),
        not_null("ville_extraite", where="contains(nom_magasin, '-')"),
    ]


def deduplicated_expectations(rules: Rules = DEFAULT_RULES) -> list[Expectation]:
    """Return the expectations for the deduplicated stores."""
    return [
        row_count(rules.min_rows, rules.max_rows, WARN),
        *map(
            not_null, (*STORE_KEY_COLUMNS, "nom_magasin", *POSITION, "sources_merged")
        ),
        unique("magasin_id"),
        accepted_values("source_system", SOURCES),
        between(
            "merge_name_similarity", rules.duplicate_similarity, 1, "is_merged_record"
        ),
        between(
            "merge_distance_km", 0, rules.duplicate_radius_km, "is_merged_record", WARN
        ),
    ]


def dimension_expectations(rules: Rules = DEFAULT_RULES) -> list[Expectation]:
    """Return the expectations for all versions in the dimension."""
    in_bounds_column = "coords_dans_plage_france"
    flag_columns = (
        in_bounds_column,
        "match_fiable",
        "coords_correction_requise",
        "is_current",
    )
    return [
        row_count(rules.min_rows, rules.max_rows, WARN),
        *map(
            not_null,
            (
                "magasin_key",
                *STORE_KEY_COLUMNS,
                "nom_magasin",
                *POSITION,
                "valid_from",
                *flag_columns,
            ),
        ),
        unique("magasin_key"),
        accepted_values("source_system", SOURCES),
        accepted_values(in_bounds_column, (True, False)),
        accepted_values("is_current", (True, False)),
        between("latitude", *MAINLAND_LATITUDES, where=in_bounds_column, severity=WARN),
        between(
            "longitude", *MAINLAND_LONGITUDES, where=in_bounds_column, severity=WARN
        ),
    ]


def stores_current_twice(dimension: DataFrame) -> DataFrame:
    """Find stores with more than one current version."""
    counts = (
        get_current_versions(dimension)
        .groupBy(*STORE_KEY_COLUMNS)
        .agg(*exprs("count(*) AS current_count"))
    )
    return counts.filter("current_count > 1")


def _validity_periods(dimension: DataFrame, *extra_exprs: str) -> DataFrame:
    valid_to_expr = f"coalesce(valid_to, {literal(END_OF_TIME)}) AS valid_to"
    return dimension.selectExpr(
        *STORE_KEY_COLUMNS, "magasin_key", "valid_from", valid_to_expr, *extra_exprs
    )


def overlapping_versions(dimension: DataFrame) -> DataFrame:
    """Find each store's overlapping version pairs with different start times, in both orders."""
    return (
        overlapping_periods(
            _validity_periods(dimension), STORE_KEY_COLUMNS, "magasin_key"
        )
        .selectExpr(
            *STORE_KEY_COLUMNS,
            "stack(2, earlier, later, later, earlier) AS (period1, period2)",
        )
        .selectExpr(
            *STORE_KEY_COLUMNS,
            *(
                f"{period}.{column} AS {period}_{suffix}"
                for period in ("period1", "period2")
                for column, suffix in (("valid_from", "start"), ("valid_to", "end"))
            ),
        )
    )


def versions_overlapping_earlier(dimension: DataFrame) -> DataFrame:
    """Return one row per version that overlaps at least one earlier version."""
    return periods_overlapping_earlier(
        _validity_periods(dimension), STORE_KEY_COLUMNS, "magasin_key"
    )


def find_timeline_violations(dimension: DataFrame) -> DataFrame:
    """Find timeline violations not covered by the release checks, by version and `fault`."""
    scans = {"covered_until": max_before("valid_to"), "before": previous("state")}
    conditions = {
        "gap_before": "covered_until < valid_from",
        "changes_nothing": "before = state AND covered_until >= valid_from",
        "ends_before_start": "valid_to < valid_from",
        "open_but_not_current": f"valid_to = {literal(END_OF_TIME)} AND NOT is_current",
        "current_but_closed": f"valid_to < {literal(END_OF_TIME)} AND is_current",
    }
    violations_sql = ", ".join(
        f"if({condition}, {literal(name)}, NULL)"
        for name, condition in conditions.items()
    )
    versions = _validity_periods(
        dimension, "is_current", f"{struct(TRACKED_COLUMNS)} AS state"
    )
    return with_scans(versions, STORE_KEY_COLUMNS, VERSION_ORDER, scans).selectExpr(
        "magasin_key",
        *STORE_KEY_COLUMNS,
        "valid_from",
        f"explode(array_compact(array({violations_sql}))) AS fault",
    )


def stores_without_current_version(
    stores: DataFrame, dimension: DataFrame
) -> DataFrame:
    """Find incoming stores with no current version in the dimension."""
    current_keys = (
        get_current_versions(dimension).selectExpr(*STORE_KEY_COLUMNS).distinct()
    )
    return stores.selectExpr(*STORE_KEY_COLUMNS).join(
        current_keys, list(STORE_KEY_COLUMNS), "left_anti"
    )


def check_history(dimension: DataFrame, stores: DataFrame) -> DataFrame:
    """Check the dimension's SCD Type 2 integrity. Overlaps are counted by version, not by pair."""
    violations_by_rule = {
        "one_current_version": stores_current_twice(dimension),
        "no_overlap": versions_overlapping_earlier(dimension),
        "all_stores_current": stores_without_current_version(stores, dimension),
    }
    reports = (
        verdicts(violations, [no_rows(rule)])
        for rule, violations in violations_by_rule.items()
    )
    return reduce(DataFrame.union, reports)
