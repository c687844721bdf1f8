"""Rebuild store versions by replaying archived source records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from storeatlas.functions.sql import exprs, struct
from storeatlas.functions.timeline import DAY, period_number, period_start
from storeatlas.operators.scans import following, previous, with_scans
from storeatlas.session import materialize
from storeatlas.stores.staging import IS_COMPLETE, STORE_KEY

STATE_COLUMNS = ("nom_magasin", "latitude", "longitude")
VERSION_EXPRS = (
    *STORE_KEY,
    "state.*",
    "valid_from",
    "valid_to",
    "valid_to IS NULL AS is_current",
)


def store_records(updates: DataFrame) -> DataFrame:
    """Keep source records with a name and coordinates, renaming columns to match the dimension."""
    return updates.filter(IS_COMPLETE).withColumnsRenamed(
        {"id": "magasin_id", "name": "nom_magasin"}
    )


def build_event_time_versions(records: DataFrame) -> DataFrame:
    """Build a version for each record that differs from the previous one in event-time order.

    Records with the same store and timestamp are deduplicated, keeping the highest `update_id`.
    """
    latest_state = (
        f"max(struct(update_id, {struct(STATE_COLUMNS)} AS state)).state AS state"
    )
    states = materialize(
        records.groupBy(*exprs(*STORE_KEY, "changed_at AS valid_from")).agg(
            *exprs(latest_state)
        )
    )
    changes = materialize(
        with_scans(states, STORE_KEY, ["valid_from"], {"before": previous("state")})
        .filter("NOT (state <=> before)")
        .drop("before")
    )
    versions = with_scans(
        changes, STORE_KEY, ["valid_from"], {"valid_to": following("valid_from")}
    )
    return versions.selectExpr(*VERSION_EXPRS)


def build_daily_versions(records: DataFrame) -> DataFrame:
    """Build the versions a daily midnight UTC batch would create from the records loaded by then.

    Records are first reduced to one per store and day, which bounds the window partition size.
    """
    next_run = period_start(f"{period_number('source_loaded_at', DAY)} + 1", DAY)
    latest_record = f"max(struct(changed_at, update_id, {struct(STATE_COLUMNS)} AS state)) AS newest"
    store_window = f"OVER (PARTITION BY {', '.join(STORE_KEY)} ORDER BY valid_from)"
    return (
        records.groupBy(*exprs(*STORE_KEY, f"{next_run} AS valid_from"))
        .agg(*exprs(latest_record))
        .selectExpr(
            *STORE_KEY, "valid_from", f"(max(newest) {store_window}).state AS state"
        )
        .selectExpr("*", f"lag(state) {store_window} AS before")
        .filter("NOT (state <=> before)")
        .selectExpr("*", f"lead(valid_from) {store_window} AS valid_to")
        .selectExpr(*VERSION_EXPRS)
    )
