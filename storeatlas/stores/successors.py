"""Link missing stores to their current successors to distinguish id changes from closures."""

from __future__ import annotations

from pyspark.sql import DataFrame

from storeatlas.functions.geo import POSITION, haversine_km
from storeatlas.functions.sql import exprs, struct
from storeatlas.functions.text import similarity
from storeatlas.operators.lookalikes import lookalike_pairs
from storeatlas.operators.skew import lookup
from storeatlas.rules import DEFAULT_RULES, Rules
from storeatlas.session import materialize
from storeatlas.stores.lineage import feed_records
from storeatlas.stores.staging import STORE_KEY

FUZZY_MATCH_COLUMNS = ("name", *POSITION)

# The only columns of the current stores needed to link successors.
CANDIDATE_COLUMNS = (*STORE_KEY, "nom_magasin", *POSITION)


def link_successors(
    missing_versions: DataFrame,
    stores: DataFrame,
    members: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Link each missing version to its successor in the current `stores`, if any.

    `link` is 'same_record' for a store built from the version's feed record, falling back to
    'lookalike' for a fuzzy duplicate match. Candidates are ranked by similarity, then distance.
    """
    versions = materialize(
        missing_versions.selectExpr(
            "magasin_key", *STORE_KEY, "nom_magasin AS name", *POSITION
        )
    )
    linked = versions.join(
        _match_by_feed_record(versions, stores, members), "magasin_key", "left"
    )
    return (
        lookup(
            linked, _match_by_similarity(versions, stores, rules), FUZZY_MATCH_COLUMNS
        )
        .selectExpr("*", "coalesce(by_record, by_look) AS successor")
        .selectExpr(
            "magasin_key",
            "magasin_id",
            "source_system",
            "CASE WHEN by_record IS NOT NULL THEN 'same_record'"
            " WHEN by_look IS NOT NULL THEN 'lookalike' ELSE 'none' END AS link",
            "successor.store.magasin_id AS successor_id",
            "successor.store.source_system AS successor_source",
            "successor.name_similarity",
            "successor.distance_km",
        )
    )


def _best(store_expr: str) -> str:
    sort_exprs = [
        "-name_similarity AS unlikeness",
        "round(distance_km, 6) AS km",
        f"{store_expr} AS store",
    ]
    return f"min({struct([*sort_exprs, 'name_similarity', 'distance_km'])})"


def _match_by_feed_record(
    versions: DataFrame, stores: DataFrame, members: DataFrame
) -> DataFrame:
    """Match versions by feed record, joining `members` first to limit the join to `stores`."""
    records = versions.selectExpr(
        "magasin_key",
        "source_system AS feed",
        "magasin_id AS feed_id",
        f"{struct(FUZZY_MATCH_COLUMNS)} AS gone",
    )
    current_members = members.selectExpr(
        *STORE_KEY, "nom_magasin", "feed", "string(feed_id) AS feed_id"
    )
    candidates = lookup(records, current_members, ["feed", "feed_id"], "inner")
    return (
        feed_records(candidates, stores, *POSITION)
        .selectExpr(
            "*",
            f"{similarity('gone.name', 'nom_magasin')} AS name_similarity",
            f"{haversine_km(POSITION.of('gone'), POSITION)} AS distance_km",
        )
        .groupBy("magasin_key")
        .agg(*exprs(f"{_best(struct(STORE_KEY))} AS by_record"))
    )


def _match_by_similarity(
    versions: DataFrame, stores: DataFrame, rules: Rules
) -> DataFrame:
    """Find the best fuzzy match per name and position, deduplicating both sides first."""
    candidates = stores.groupBy(*exprs("nom_magasin AS name", *POSITION)).agg(
        *exprs(f"min({struct(STORE_KEY)}) AS store")
    )
    pairs = lookalike_pairs(
        materialize(candidates),
        versions.select(*FUZZY_MATCH_COLUMNS).distinct(),
        rules.duplicate_similarity,
        rules.duplicate_radius_km,
    )
    return (
        pairs.selectExpr("b.*", "a.store", "name_similarity", "distance_km")
        .groupBy(*FUZZY_MATCH_COLUMNS)
        .agg(*exprs(f"{_best('store')} AS by_look"))
    )
