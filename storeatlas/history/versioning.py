"""SCD Type 2 versioning: open and close dimension versions from the latest store snapshot."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from storeatlas.functions.keys import version_key
from storeatlas.functions.sql import exprs, literal
from storeatlas.operators.skew import HotKeys, lookup
from storeatlas.rules import DEFAULT_RULES, Rules
from storeatlas.session import materialize
from storeatlas.sources.schemas import DIMENSION_SCHEMA
from storeatlas.stores.staging import STORE_KEY

# A change in any of these opens a new version. Commune attributes and match flags are untracked.
TRACKED_COLUMNS = ("nom_magasin", "latitude", "longitude", "coords_dans_plage_france")

VERSION_ORDER = ("valid_from", "magasin_key")
LATEST_KEY = "max(struct(valid_from, magasin_key)).magasin_key"

# Columns copied from the store record to its version.
INHERITED_COLUMNS = [
    c
    for c in DIMENSION_SCHEMA.names
    if c not in (*VERSION_ORDER, "valid_to", "is_current")
]


def get_current_versions(dimension: DataFrame) -> DataFrame:
    """Return the versions flagged as current."""
    return dimension.filter("is_current")


def select_dimension_columns(
    rows: DataFrame, *extra_exprs: str, **overrides: str
) -> DataFrame:
    """Select the dimension columns in schema order, applying the expressions in `overrides`."""
    return rows.selectExpr(
        *(f"{overrides.get(c, c)} AS {c}" for c in DIMENSION_SCHEMA.names), *extra_exprs
    )


def build_new_versions(stores: DataFrame, run_time: datetime) -> DataFrame:
    """Build an open version for each enriched store, valid from `run_time`."""
    return select_dimension_columns(
        stores,
        magasin_key=version_key(run_time),
        valid_from=literal(run_time),
        valid_to="timestamp(NULL)",
        is_current="true",
    )


def classify(
    stores: DataFrame, dimension: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add `change_type` ('INSERT', 'UPDATE' or 'NO_CHANGE') and the matched `existing_key`.

    Bad data can leave a store with multiple current versions. One of them differs from the incoming
    value if and only if their min or max does, so they are aggregated before the join.
    """
    stats = [
        f"{agg}({column}) AS _{agg}_{column}"
        for column in TRACKED_COLUMNS
        for agg in ("min", "max")
    ]
    conditions = [
        f"_{agg}_{column} != {column}"
        for column in TRACKED_COLUMNS
        for agg in ("min", "max")
    ]
    if rules.null_is_change:
        stats += [
            f"bool_or({column} IS NULL) AS _null_{column}" for column in TRACKED_COLUMNS
        ]
        conditions += [
            f"if({c} IS NULL, _min_{c} IS NOT NULL, _null_{c})" for c in TRACKED_COLUMNS
        ]
    # Use a separate flag so the long key is only shuffled when the caller reads it.
    is_known = (
        "max(struct(valid_from, magasin_key IS NOT NULL AS keyed)).keyed AS _known"
    )
    agg_exprs = exprs(f"{LATEST_KEY} AS existing_key", is_known, *stats)
    existing = get_current_versions(dimension).groupBy(*STORE_KEY).agg(*agg_exprs)
    return stores.join(existing, list(STORE_KEY), "left").selectExpr(
        *stores.columns,
        f"if(_known, if({' OR '.join(conditions)}, 'UPDATE', 'NO_CHANGE'), 'INSERT') AS change_type",
        "existing_key",
    )


def changed_stores(
    stores: DataFrame, dimension: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return new and changed stores with their `change_type`, materialized for reuse."""
    classified = classify(stores.select(*INHERITED_COLUMNS), dimension, rules)
    return materialize(
        classified.filter("change_type != 'NO_CHANGE'").drop("existing_key")
    )


def find_missing_stores(dimension: DataFrame, stores: DataFrame) -> DataFrame:
    """Return the current versions of stores missing from the incoming snapshot."""
    return get_current_versions(dimension).join(
        stores.selectExpr(*STORE_KEY), list(STORE_KEY), "left_anti"
    )


def build_missing_stores_report(
    dimension: DataFrame, stores: DataFrame, feeds: DataFrame
) -> DataFrame:
    """Report missing stores, flagging those still in a feed but dropped or merged in processing."""
    feed_keys = feeds.selectExpr(
        "source_system", "string(id) AS magasin_id", "true AS named"
    )
    return lookup(
        find_missing_stores(dimension, stores), feed_keys.distinct(), STORE_KEY
    ).selectExpr(
        "magasin_key",
        "magasin_id",
        "source_system",
        "nom_magasin",
        "valid_from",
        "named IS NOT NULL AS still_in_feed",
    )


def build_change_set(
    stores: DataFrame,
    dimension: DataFrame,
    run_time: datetime,
    rules: Rules = DEFAULT_RULES,
    changed: DataFrame | None = None,
) -> DataFrame:
    """Return the versions that a run closes and opens.

    Pass a precomputed `changed_stores` result as `changed` to avoid recomputing it.
    """
    changed = changed_stores(stores, dimension, rules) if changed is None else changed
    updated_keys = changed.filter("change_type = 'UPDATE'").selectExpr(*STORE_KEY)
    # A version opened at the same run time shares the new version's key and is overwritten instead.
    to_close = (
        get_current_versions(dimension)
        .join(updated_keys, list(STORE_KEY), "left_semi")
        .filter(f"magasin_key != {version_key(run_time)}")
    )
    if rules.close_vanished:
        to_close = to_close.unionByName(find_missing_stores(dimension, stores))
    closed = select_dimension_columns(
        to_close, valid_to=literal(run_time), is_current="false"
    )
    return closed.unionByName(build_new_versions(changed, run_time))


def merge(dimension: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the dimension with `changes` upserted on `magasin_key`.

    Closed versions accumulate and are rarely replaced, so only their keys are shuffled.
    """
    change_keys = changes.select("magasin_key")
    closed = dimension.filter("is_current IS NOT TRUE")
    if not closed.isEmpty():
        replaced_keys = closed.select("magasin_key").join(
            change_keys, "magasin_key", "left_semi"
        )
        closed = HotKeys(replaced_keys).without(closed)
    unchanged = get_current_versions(dimension).join(
        change_keys, "magasin_key", "left_anti"
    )
    return unchanged.unionByName(closed).unionByName(changes)
