"""Enrich each store with the commune whose name is most similar to the full store name."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeatlas.functions.geo import (
    EARTH_RADIUS_KM,
    POSITION,
    has_two_decimals,
    in_mainland,
)
from storeatlas.functions.sql import literal, explode_non_null
from storeatlas.functions.text import similarity
from storeatlas.operators.skew import repartition_evenly
from storeatlas.rules import DEFAULT_RULES, Rules
from storeatlas.stores.communes import CENTRE, build_commune_matcher
from storeatlas.stores.staging import STORE_KEY

ADMINISTRATIVE_COLUMNS = ("code_postal", "dep_code", "dep_nom", "reg_code", "reg_nom")
MATCH_INPUT_COLUMNS = (*STORE_KEY, "nom_magasin", *POSITION)
MATCH_EXPRS = (
    "best.place.code_insee AS matched_code_insee",
    "-best.unlikeness AS similarity_score",
    "best.km AS distance_km",
)

# Above this similarity, a commune found in the store name is rarely outscored by a chance match.
WORD_MATCH_THRESHOLD = 0.44


def _reliable_match_expr(rules: Rules) -> str:
    is_similar = f"-best.unlikeness >= {literal(rules.reliable_similarity)}"
    return f"{is_similar} AND best.km <= {literal(rules.reliable_radius_km)} AS match_fiable"


def enrich(
    stores: DataFrame, clean_communes: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add the best commune match nationwide and its quality flags, dropping unmatched stores."""
    matcher = build_commune_matcher(clean_communes, *ADMINISTRATIVE_COLUMNS)
    return (
        matcher.with_best_by_name(stores, "best", "nom_magasin", rules.name_similarity)
        .selectExpr(*stores.columns, f"{explode_non_null('best')} AS best")
        .selectExpr(
            *stores.columns,
            f"{in_mainland()} AS coords_dans_plage_france",
            f"{has_two_decimals()} AS coords_arrondies",
            *MATCH_EXPRS,
            "best.place.nom_standard AS commune_nom",
            *(f"best.place.{column}" for column in ADMINISTRATIVE_COLUMNS),
            "best.place.latitude_centre AS commune_latitude",
            "best.place.longitude_centre AS commune_longitude",
            _reliable_match_expr(rules),
            f"best.km > {literal(rules.reliable_radius_km)} AS coords_correction_requise",
        )
    )


def match_in_box(
    stores: DataFrame,
    clean_communes: DataFrame,
    half_side: float = 0.5,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Match each store to the best commune within a bounding box of +/- `half_side` degrees."""
    matcher = build_commune_matcher(clean_communes)
    search_radius_km = math.ceil(
        EARTH_RADIUS_KM * math.radians(half_side) * math.sqrt(2)
    )
    in_box = " AND ".join(
        f"{coord} >= {centre} - {literal(half_side)} AND {coord} <= {centre} + {literal(half_side)}"
        for coord, centre in zip(POSITION, CENTRE.of("place"))
    )
    is_similar = f"{similarity('nom_magasin', 'place.nom_standard')} > {literal(rules.name_similarity)}"
    return (
        matcher.with_places_around(
            repartition_evenly(stores), "around", search_radius_km
        )
        .selectExpr(*stores.columns, "explode(around) AS place")
        .filter(f"{in_box} AND {is_similar}")
        .groupBy(*STORE_KEY)
        .agg(F.expr(f"min({matcher.scored('nom_magasin')}) AS best"))
        .selectExpr(*STORE_KEY, *MATCH_EXPRS, _reliable_match_expr(rules))
    )


def match_by_words_first(
    stores: DataFrame,
    clean_communes: DataFrame,
    word_match_threshold: float = WORD_MATCH_THRESHOLD,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Approximate the `enrich` match with half the searches; a few percent of stores differ.

    Most store names contain their commune, so an equi-join on words finds it. Matches with a
    similarity above `word_match_threshold` are accepted, and only the remaining stores are
    searched nationwide. A store's match never depends on the other stores. `stores` is read
    twice, so it should be materialized.
    """
    matched = build_commune_matcher(clean_communes).with_best_by_name(
        stores.selectExpr(*MATCH_INPUT_COLUMNS),
        "best",
        "nom_magasin",
        rules.name_similarity,
        settled_above=word_match_threshold,
    )
    best_matches = matched.selectExpr(*STORE_KEY, f"{explode_non_null('best')} AS best")
    return best_matches.selectExpr(*STORE_KEY, *MATCH_EXPRS)
