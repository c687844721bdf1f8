"""Detect duplicates among validated stores."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from storeatlas.functions.geo import Position, haversine_km
from storeatlas.functions.sql import exprs, literal, struct
from storeatlas.operators.lookalikes import lookalike_pairs
from storeatlas.operators.skew import lookup, repartition_evenly
from storeatlas.rules import DEFAULT_RULES, SOURCES, Rules
from storeatlas.session import materialize
from storeatlas.stores.staging import STORE_KEY, filter_by_source
from storeatlas.stores.validation import CORRECTED_POSITION, DECLARED_POSITION

# Uncertainty levels of a declared position, from most to least reliable.
PRECISE, ROUNDED, ABROAD = range(3)
POSITION_UNCERTAINTY_EXPR = f"if(coords_dans_plage_france, if(coords_arrondies, {ROUNDED}, {PRECISE}), {ABROAD})"

# All attributes used for matching and merging. Stores with identical values share a profile.
PROFILE_COLUMNS = (
    "source_system",
    "latitude",
    "longitude",
    "doubt",
    "loaded_at",
    "name",
)

PAIR_ID_EXPRS = ("th.magasin_id AS th_id", "gi.magasin_id AS gi_id")
PAIR_METRIC_COLUMNS = ("name_similarity", "distance_km")


@dataclass(frozen=True)
class ProfileLinks:
    """Duplicate pairs in compact form: one link per profile pair, regardless of store count.

    `members` has one row per store, with its `profile` id and `PROFILE_COLUMNS`. `links` has the
    two profiles as structs `th` and `gi`, each with its store count in `copies`, plus
    `PAIR_METRIC_COLUMNS`.
    """

    members: DataFrame
    links: DataFrame


def prepare_for_matching(
    validated: DataFrame, position: Position = CORRECTED_POSITION, *extra_exprs: str
) -> DataFrame:
    """Project validated stores to the schema used for matching."""
    return validated.selectExpr(
        *STORE_KEY,
        "nom_magasin AS name",
        f"{position.latitude} AS latitude",
        f"{position.longitude} AS longitude",
        f"{POSITION_UNCERTAINTY_EXPR} AS doubt",
        "loaded_at",
        *extra_exprs,
    )


def with_both_stores(pairs: DataFrame, stores: DataFrame) -> DataFrame:
    """Inner join stores on `th_id` and `gi_id`, adding them as structs `th` and `gi`."""
    for source in SOURCES:
        side = source.lower()
        source_stores = filter_by_source(stores, source).selectExpr(
            f"magasin_id AS {side}_id", f"struct(*) AS {side}"
        )
        pairs = lookup(pairs, source_stores, [f"{side}_id"], "inner")
    return pairs


def _match_across_feeds(rows: DataFrame, rules: Rules, **options) -> DataFrame:
    return lookalike_pairs(
        filter_by_source(rows, "TH"),
        filter_by_source(rows, "GI"),
        rules.duplicate_similarity,
        rules.duplicate_radius_km,
        **options,
    ).toDF("th", "gi", *PAIR_METRIC_COLUMNS)


def find_duplicate_pairs(
    validated: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return all TH/GI duplicate pairs as structs `th` and `gi` with `PAIR_METRIC_COLUMNS`."""
    return _match_across_feeds(prepare_for_matching(validated), rules)


def select_pair_ids(pairs: DataFrame) -> DataFrame:
    """Select both store ids and the match metrics from `find_duplicate_pairs` output."""
    return pairs.selectExpr(*PAIR_ID_EXPRS, *PAIR_METRIC_COLUMNS)


def build_profile_links(
    validated: DataFrame, rules: Rules = DEFAULT_RULES
) -> ProfileLinks:
    """Find the matches of `find_duplicate_pairs` at profile level, for jobs that only aggregate."""
    stores = prepare_for_matching(validated).filter("name IS NOT NULL")
    profiles = stores.groupBy(*PROFILE_COLUMNS).agg(*exprs("count(*) AS copies"))
    # Add the id after the join, since it is as large as the rest of the profile.
    side_exprs = (
        f"{struct([f'{side}.*', _profile_id(f'{side}.')])} AS {side}"
        for side in ("th", "gi")
    )
    links = _match_across_feeds(materialize(profiles), rules).selectExpr(
        *side_exprs, *PAIR_METRIC_COLUMNS
    )
    return ProfileLinks(stores.selectExpr("*", _profile_id()), links)


def _profile_id(prefix: str = "") -> str:
    parts = (
        f"unix_micros({prefix}{c})" if c == "loaded_at" else prefix + c
        for c in PROFILE_COLUMNS
    )
    return f"md5(concat_ws('|', {', '.join(parts)})) AS profile"


def expand_profile_links(duplicates: ProfileLinks) -> DataFrame:
    """Expand profile links into the rows of `select_pair_ids`, reusing each link's metrics.

    The TH stores are repartitioned evenly before the join to the GI stores to avoid skew.
    """
    th, gi = (
        filter_by_source(duplicates.members, s).select("profile", "magasin_id")
        for s in SOURCES
    )
    links = duplicates.links.selectExpr(
        "th.profile AS th", "gi.profile AS gi", *PAIR_METRIC_COLUMNS
    )
    with_th = repartition_evenly(lookup(th.toDF("th", "th_id"), links, ["th"], "inner"))
    return lookup(with_th, gi.toDF("gi", "gi_id"), ["gi"], "inner").select(
        "th_id", "gi_id", *PAIR_METRIC_COLUMNS
    )


def same_feed_pairs(validated: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Find duplicates with different ids within a feed, using the cross-feed matching rule."""
    stores = prepare_for_matching(validated).selectExpr(
        *STORE_KEY, "name", "latitude", "longitude"
    )
    pairs = lookalike_pairs(
        stores,
        stores,
        rules.duplicate_similarity,
        rules.duplicate_radius_km,
        within=["source_system"],
    )
    return pairs.filter("a.magasin_id < b.magasin_id").selectExpr(
        "a.source_system",
        "a.magasin_id AS low_id",
        "b.magasin_id AS high_id",
        *PAIR_METRIC_COLUMNS,
    )


def correction_effect(validated: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Label duplicate pairs as 'kept', 'gained' or 'lost' after position correction."""
    radius = literal(rules.duplicate_radius_km)
    before = prepare_for_matching(
        validated,
        DECLARED_POSITION,
        *DECLARED_POSITION,
        *CORRECTED_POSITION,
        "false AS corrected",
    )
    after = prepare_for_matching(
        validated,
        CORRECTED_POSITION,
        *DECLARED_POSITION,
        *CORRECTED_POSITION,
        "true AS corrected",
    )
    stores = before.unionByName(after).drop("doubt", "loaded_at")
    return (
        _match_across_feeds(stores, rules, within=["corrected"])
        .selectExpr(
            *PAIR_ID_EXPRS,
            f"{haversine_km(DECLARED_POSITION.of('th'), DECLARED_POSITION.of('gi'))} AS declared_km",
            f"{haversine_km(CORRECTED_POSITION.of('th'), CORRECTED_POSITION.of('gi'))} AS corrected_km",
            "th.corrected",
        )
        .filter(f"corrected OR corrected_km > {radius}")
        .selectExpr(
            "* EXCEPT (corrected)",
            f"if(corrected, if(declared_km <= {radius}, 'kept', 'gained'), 'lost') AS effect",
        )
    )
