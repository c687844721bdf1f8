"""The pipeline from the raw feeds to the enriched stores."""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame

from storeatlas.operators.places import PlaceMatcher
from storeatlas.rules import DEFAULT_RULES, Rules
from storeatlas.session import materialize_as_parquet, materialize
from storeatlas.sources.inputs import Inputs
from storeatlas.stores import (
    duplicates,
    enrichment,
    lineage,
    merging,
    staging,
    validation,
)
from storeatlas.stores.communes import clean_commune_list


class StoreChain:
    """The store pipeline, with each step computed on first access.

    Properties materialize expensive results in shared storage, so they can be read repeatedly.
    Methods leave the last step lazy, for callers that read it once or persist it themselves.
    `communes` overrides the input commune list.
    """

    def __init__(
        self,
        inputs: Inputs,
        run_time: datetime,
        rules: Rules = DEFAULT_RULES,
        communes: DataFrame | None = None,
    ):
        self.inputs = inputs
        self.run_time = run_time
        self.rules = rules
        self.feeds = inputs.feeds()
        self.communes = inputs.table("communes") if communes is None else communes

    @cached_property
    def stores(self) -> DataFrame:
        """The latest staged record for each store."""
        return staging.latest_record_per_store(staging.stage(self.feeds, self.run_time))

    @cached_property
    def commune_places(self) -> PlaceMatcher:
        """The commune matcher used for position validation."""
        return validation.commune_places(self.communes)

    @cached_property
    def clean_communes(self) -> DataFrame:
        """The communes that have coordinates, deduplicated by code."""
        return clean_commune_list(self.communes)

    def validate(self) -> DataFrame:
        """Validate and correct the stores' positions."""
        return validation.validate_positions(
            self.stores, self.commune_places, self.rules
        )

    def deduplicate(self) -> DataFrame:
        """Merge the stores that appear in both feeds."""
        return self.merge.stores()

    def enrich(self, deduplicated: DataFrame | None = None) -> DataFrame:
        """Add commune data to the stores, starting from `deduplicated` if provided."""
        deduplicated = (
            materialize(self.deduplicate()) if deduplicated is None else deduplicated
        )
        return enrichment.enrich(deduplicated, self.clean_communes, self.rules)

    def enriched_records(self, *columns: str) -> DataFrame:
        """Return the source feed records of the enriched stores, with those stores' `columns`."""
        return lineage.feed_records(
            self.merge.members(), self.enrich(self.deduplicated), *columns
        )

    @cached_property
    def validated(self) -> DataFrame:
        """The result of `validate`, stored as Parquet since most readers need few columns."""
        return materialize_as_parquet(self.validate())

    @cached_property
    def links(self) -> duplicates.ProfileLinks:
        """The duplicate pairs among the validated stores, in compact form."""
        return duplicates.build_profile_links(self.validated, self.rules)

    @cached_property
    def merge(self) -> merging.MergeResult:
        """The mapping from validated stores to merged records."""
        return merging.MergeResult(self.validated, self.links, self.rules)

    @cached_property
    def deduplicated(self) -> DataFrame:
        """The result of `deduplicate` without the unbounded lists of feed ids."""
        return materialize(
            self.deduplicate().drop(*merging.ORIGINAL_ID_COLUMNS.values())
        )

    def table(self, name: str) -> DataFrame:
        """Return a step's result by table name; 'dimension' is read from the inputs."""
        match name:
            case "feeds":
                return self.feeds
            case "validated":
                return self.validated
            case "deduplicated":
                return self.deduplicated
            case "enriched":
                return self.enrich(self.deduplicated)
            case "dimension":
                return self.inputs.table("dim_magasin")
        raise ValueError(f"the chain has no table {name!r}")
