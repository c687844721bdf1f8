"""Merge duplicate pairs into golden records and build the deduplicated store list."""

from __future__ import annotations

from pyspark.sql import DataFrame

from storeatlas.functions.geo import Position
from storeatlas.functions.keys import golden_key, id_list
from storeatlas.functions.numbers import millionths
from storeatlas.functions.sql import exprs, literal_list, literal
from storeatlas.operators.skew import lookup
from storeatlas.rules import SOURCES, Rules
from storeatlas.session import materialize
from storeatlas.stores.duplicates import ABROAD, PAIR_ID_EXPRS, PRECISE, ProfileLinks
from storeatlas.stores.staging import STORE_KEY
from storeatlas.stores.validation import CORRECTED_POSITION

GOLDEN_POSITION = Position("golden_latitude", "golden_longitude")
ORIGINAL_ID_COLUMNS = {source: f"original_{source.lower()}_id" for source in SOURCES}
MEMBER_COLUMNS = (
    "magasin_id",
    "source_system",
    "nom_magasin",
    "is_merged_record",
    "feed",
    "feed_id",
)

# Prefer the more reliable position, or TH on a tie. If both are abroad, prefer the latest load.
PREFER_TH_POSITION = f"if(least(th.doubt, gi.doubt) = {ABROAD}, th.loaded_at > gi.loaded_at, th.doubt <= gi.doubt)"
SURVIVORSHIP_EXPRS = (
    "if(length(gi.name) > length(th.name), gi.name, th.name) AS golden_nom",
    f"if({PREFER_TH_POSITION}, th, gi).latitude AS golden_latitude",
    f"if({PREFER_TH_POSITION}, th, gi).longitude AS golden_longitude",
    f"if(gi.doubt = {PRECISE} AND th.doubt != {PRECISE}, gi, th).source_system AS golden_source",
    "greatest(th.loaded_at, gi.loaded_at) AS golden_loaded_at",
    "name_similarity AS merge_name_similarity",
    "distance_km AS merge_distance_km",
)


def apply_survivorship(pairs: DataFrame) -> DataFrame:
    """Select the surviving name, position and primary source per `find_duplicate_pairs` row."""
    return pairs.selectExpr(*PAIR_ID_EXPRS, *SURVIVORSHIP_EXPRS)


def aggregate_contributions(duplicates: ProfileLinks) -> DataFrame:
    """Aggregate pair metrics to one row per golden record and member store.

    Each pair is counted twice, once per store, which does not affect the means.
    """
    per_profile = (
        duplicates.links.selectExpr(
            *SURVIVORSHIP_EXPRS,
            "inline(array(struct(th.profile, gi.copies), struct(gi.profile, th.copies)))",
        )
        .selectExpr("*", f"{golden_key('golden_nom', GOLDEN_POSITION)} AS golden_id")
        .groupBy("golden_id", "golden_nom", "profile")
        .agg(
            *exprs(
                *(
                    f"max({column}) AS {column}"
                    for column in (*GOLDEN_POSITION, "golden_loaded_at")
                ),
                "min(golden_source) AS golden_source",
                "sum(double(copies)) AS pairs",
                f"sum(double(copies) * {millionths('merge_name_similarity')}) AS similarity_sum",
                "sum(copies * merge_distance_km) AS km_sum",
                "min(merge_distance_km) AS km_min",
                "max(merge_distance_km) AS km_max",
            )
        )
    )
    stores = duplicates.members.selectExpr("profile", *STORE_KEY)
    return lookup(stores, per_profile, ["profile"], "inner")


def golden_records(contributions: DataFrame) -> DataFrame:
    """Build one golden record per surviving name and position, with all its source store ids."""
    mean_km = "sum(km_sum) / sum(pairs)"
    return (
        contributions.groupBy("golden_id", "golden_nom")
        .agg(
            *exprs(
                "max(golden_latitude) AS latitude",
                "max(golden_longitude) AS longitude",
                "min(golden_source) AS source_system",
                "max(golden_loaded_at) AS loaded_at",
                "sum(similarity_sum) / (sum(pairs) * 1e6) AS merge_name_similarity",
                # Clamp the mean, since floating-point error could push it outside [min, max].
                f"least(greatest({mean_km}, min(km_min)), max(km_max)) AS merge_distance_km",
                *(
                    f"{id_list(source)} AS {column}"
                    for source, column in ORIGINAL_ID_COLUMNS.items()
                ),
            )
        )
        .withColumnsRenamed({"golden_id": "magasin_id", "golden_nom": "nom_magasin"})
    )


class MergeResult:
    """The result of merging duplicates: deduplicated stores and their source feed records.

    By default a store counts as paired when any paired store has the same id, even one from the
    other feed; `Rules.keep_id_clashes` adds the feed to the join key.
    """

    def __init__(self, validated: DataFrame, duplicates: ProfileLinks, rules: Rules):
        join_keys = list(STORE_KEY) if rules.keep_id_clashes else ["magasin_id"]
        self._contributed = materialize(aggregate_contributions(duplicates))
        self._unpaired = validated.join(
            self._contributed.select(*join_keys), join_keys, "left_anti"
        )

    def stores(self) -> DataFrame:
        """Return the golden records and unpaired stores, each with its feed ids as strings."""
        unpaired = self._unpaired.selectExpr(
            "string(magasin_id) AS magasin_id",
            "nom_magasin",
            f"{CORRECTED_POSITION.latitude} AS latitude",
            f"{CORRECTED_POSITION.longitude} AS longitude",
            "source_system",
            "array(source_system) AS sources_merged",
            "loaded_at",
            "false AS is_merged_record",
            "double(NULL) AS merge_name_similarity",
            "double(NULL) AS merge_distance_km",
            *(
                f"if(source_system = {literal(source)}, string(magasin_id), NULL) AS {column}"
                for source, column in ORIGINAL_ID_COLUMNS.items()
            ),
        )
        merged = golden_records(self._contributed).selectExpr(
            "*",
            f"array({literal_list(SOURCES)}) AS sources_merged",
            "true AS is_merged_record",
        )
        return unpaired.unionByName(merged)

    def members(self) -> DataFrame:
        """Return one row per store and source record (`feed`, `feed_id`), without collecting ids."""
        golden_keys = ["golden_id", "golden_nom"]
        primary_sources = self._contributed.groupBy(*golden_keys).agg(
            *exprs("min(golden_source) AS main")
        )
        merged = lookup(self._contributed, primary_sources, golden_keys).selectExpr(
            "golden_id", "main", "golden_nom", "true", *STORE_KEY
        )
        unpaired = self._unpaired.selectExpr(
            "string(magasin_id)", "source_system", "nom_magasin", "false", *STORE_KEY
        )
        return unpaired.toDF(*MEMBER_COLUMNS).union(merged)
