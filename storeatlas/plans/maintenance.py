"""Maintenance jobs for the dimension and commune tables. Each is safe to interrupt and rerun."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from storeatlas.functions.sql import literal_list, literal
from storeatlas.history import upkeep
from storeatlas.history.versioning import (
    select_dimension_columns,
    get_current_versions,
    merge,
)
from storeatlas.quality.suites import stores_current_twice, versions_overlapping_earlier
from storeatlas.rules import SOURCES
from storeatlas.session import materialize
from storeatlas.sources import commune_file
from storeatlas.sources.inputs import Inputs
from storeatlas.sources.warehouse import CURRENT_VERSIONS, Warehouse
from storeatlas.stores import communes, lineage


class WriteValidationError(Exception):
    """Raised when written data fails validation. The table is left unchanged."""


def read_latest_dimension(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Read the stored dimension, falling back to the input table until one is written."""
    table = warehouse["dimension"]
    return (
        select_dimension_columns(table.read())
        if table.exists()
        else inputs.table("dim_magasin")
    )


def read_latest_communes(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Read the active communes of the last merged edition, falling back to the input table."""
    table = warehouse["communes"]
    if not table.exists():
        return inputs.table("communes")
    return table.read().filter("NOT is_retired").drop("is_retired")


def read_lineage(warehouse: Warehouse, magasin_key: str | None = None) -> DataFrame:
    """Return the source feed records of one version, or all, using only warehouse tables."""
    predicate = (
        "true" if magasin_key is None else f"magasin_key = {literal(magasin_key)}"
    )
    tables = (
        warehouse[name].read().filter(predicate)
        for name in ("dimension", "version_origins")
    )
    return lineage.trace_versions(*tables)


def publish_current(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Overwrite `current_stores`, partitioned by feed.

    Unknown sources share one partition, as directory names cannot preserve every string exactly.
    """
    partition_expr = f"if(source_system IN ({literal_list(SOURCES)}), source_system, 'other') AS source_folder"
    current = get_current_versions(read_latest_dimension(inputs, warehouse)).selectExpr(
        "*", partition_expr
    )
    return warehouse["current_stores"].replace(current).drop("source_folder")


def repair(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Rewrite the dimension with one current version per store; return it with a `repaired` column."""

    def validate(written: DataFrame) -> None:
        if not stores_current_twice(written).isEmpty():
            raise WriteValidationError(
                "some stores still have several current versions"
            )

    repaired = materialize(
        upkeep.repair_current_versions(read_latest_dimension(inputs, warehouse))
    )
    warehouse["dimension"].replace(repaired.drop("repaired"), check=validate)
    return repaired


def consolidate(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Rewrite a corrupt dimension, saving removed or modified rows to `consolidation_audit`."""
    original = read_latest_dimension(inputs, warehouse)

    def validate_and_audit(written: DataFrame) -> None:
        for find_violations in (versions_overlapping_earlier, stores_current_twice):
            if not find_violations(written).isEmpty():
                raise WriteValidationError(
                    "some versions still overlap or are current together"
                )
        warehouse["consolidation_audit"].add_missing(original.exceptAll(written))

    return warehouse["dimension"].replace(
        upkeep.consolidate_history(original), check=validate_and_audit
    )


def reenrich(lines: DataFrame, inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Load a commune file and refresh the current versions; return all versions with `outcome`."""
    edition = communes.clean_commune_list(load_communes(lines, warehouse))
    refreshed = materialize(
        upkeep.refresh_communes(read_latest_dimension(inputs, warehouse), edition)
    )
    table = warehouse["dimension"]
    versions = refreshed.drop("outcome")
    if table.exists():
        table.rewrite([CURRENT_VERSIONS], get_current_versions(versions))
    else:
        table.replace(versions)
    return refreshed


def restore(inputs: Inputs, warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Roll the dimension back to `as_of`, committing only if the row count is as expected."""
    dimension = read_latest_dimension(inputs, warehouse)
    archive_table = warehouse["dimension_archive"]
    closed_since = f"valid_to > {literal(as_of)}"
    if (
        archive_table.exists()
        and not archive_table.read().filter(closed_since).isEmpty()
    ):
        raise ValueError(
            f"cannot restore to {as_of}: versions closed since then are archived"
        )
    expected = dimension.filter(f"valid_from <= {literal(as_of)}").count()

    def validate(written: DataFrame) -> None:
        if (actual := written.count()) != expected:
            raise WriteValidationError(
                f"the restored dimension has {actual} rows instead of {expected}"
            )

    return warehouse["dimension"].replace(
        upkeep.roll_back(dimension, as_of), check=validate
    )


def archive(
    inputs: Inputs, warehouse: Warehouse, run_time: datetime, years: int = 2
) -> DataFrame:
    """Move versions closed over `years` ago to `dimension_archive`, and return `read_all_tiers`.

    The archive is written first and only missing keys are inserted, so a failure between the
    writes loses no data and a rerun creates no duplicates.
    """
    dimension = read_latest_dimension(inputs, warehouse)
    expired = upkeep.is_expired(run_time, years)
    warehouse["dimension_archive"].add_missing(dimension.filter(expired))
    warehouse["dimension"].replace(dimension.filter(f"NOT {expired}"))
    return read_all_tiers(inputs, warehouse)


def read_all_tiers(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Return each version exactly once with its `tier`, even after an interrupted archive run."""
    live = read_latest_dimension(inputs, warehouse).selectExpr("*", "'live' AS tier")
    if not warehouse["dimension_archive"].exists():
        return live
    archived = (
        warehouse["dimension_archive"].read().selectExpr("*", "'archive' AS tier")
    )
    return merge(live, archived)


def clean_edition(lines: DataFrame) -> DataFrame:
    """Parse a commune file and return its valid rows with coordinates, deduplicated by code."""
    return communes.clean_commune_list(
        commune_file.accepted_communes(commune_file.parse_lines(lines))
    )


def load_communes(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite `commune_edition` with a file's valid lines, and quarantine the rejected ones."""
    parsed = materialize(commune_file.parse_lines(lines))
    warehouse["commune_edition_rejects"].replace(commune_file.rejected_lines(parsed))
    return warehouse["commune_edition"].replace(commune_file.accepted_communes(parsed))


def upsert_communes(
    lines: DataFrame, inputs: Inputs, warehouse: Warehouse
) -> DataFrame:
    """Upsert a commune file into the `communes` table, and return a change report.

    Retired communes are soft-deleted, since historical store versions still reference them.
    Later daily runs match only against active communes.
    """
    table = warehouse["communes"]
    new = clean_edition(lines)
    is_initial_load = not table.exists() and not inputs.location("communes").exists()
    old = (
        new.filter("false")
        if is_initial_load
        else communes.clean_commune_list(read_latest_communes(inputs, warehouse))
    )
    report = materialize(communes.compare_editions(old, new))
    updates = report.filter("change_type != 'same'") if table.exists() else report
    table.upsert(
        updates.selectExpr(
            "* EXCEPT (change_type)", "change_type = 'retired' AS is_retired"
        )
    )
    return report
