"""Match stores to communes with a model trained on manual review labels.

A store's candidates are its nearest commune and the best matches for its name, with and without
a trailing word such as 'GARE'. The model weighs name similarity against distance.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Model
from pyspark.sql import DataFrame

from storeatlas.functions.geo import POSITION, haversine_km
from storeatlas.functions.sql import literal, struct
from storeatlas.functions.text import (
    normalize_name,
    similarity,
    drop_first_word,
    drop_last_word,
)
from storeatlas.learning.models import Classifier, compute_accuracy
from storeatlas.operators.grid import MARGIN_KM
from storeatlas.operators.skew import first_per_key, lookup, repartition_evenly
from storeatlas.rules import DEFAULT_RULES, Rules
from storeatlas.session import materialize
from storeatlas.sources.warehouse import Warehouse
from storeatlas.stores.communes import CENTRE, build_commune_matcher
from storeatlas.stores.staging import STORE_KEY

# Similarity between store and commune names. More complete name variants get a higher weight.
NAME_SCORE_EXPR = (
    f"greatest({similarity('tail', 'place.nom_standard')},"
    f" 0.97 * {similarity('stem', 'place.nom_standard')},"
    " if(contains(concat(' ', words, ' '), concat(' ', place.nom_standard, ' ')), 0.9, 0))"
)
DISTANCE_KM_EXPR = haversine_km(POSITION, CENTRE.of("place"))

# No commune matches the name well, so matching falls back to position alone.
NO_NAME_MATCH = "best_fit < 0.7"
IS_NEAREST = f"km <= nearest_km + {MARGIN_KM}"

FEATURES = {
    "fit": "fit",
    "fits_well": "fit >= 0.8",
    "fit_shortfall": "best_fit - fit",
    "is_best_by_name": f"fit = best_fit AND km <= best_km + {MARGIN_KM}",
    "distance": "log1p(km)",
    "is_nearest": IS_NEAREST,
    "is_nearest_of_unnamed": f"{NO_NAME_MATCH} AND {IS_NEAREST}",
    "detour_of_unnamed": f"if({NO_NAME_MATCH}, log1p(greatest(km - nearest_km, 0)), 0)",
}
CLASSIFIER = Classifier("commune_match", tuple(FEATURES.values()), smooth=True)


def _normalize_commune_names(clean_communes: DataFrame) -> DataFrame:
    normalized_name = f"{normalize_name('nom_standard')} AS nom_standard"
    return clean_communes.selectExpr("code_insee", normalized_name, *CENTRE)


def with_candidates(
    stores: DataFrame, clean_communes: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add each store's `candidates`, plus the score and distance of its best name match.

    `stores` must include `code_insee_from_gps`, the code of the nearest commune.
    """
    communes = _normalize_commune_names(clean_communes)
    matcher = build_commune_matcher(communes)
    nearest = communes.selectExpr(
        "code_insee AS code_insee_from_gps", "struct(*) AS nearest"
    )
    expanded_name = (
        rf"regexp_replace({normalize_name('nom_magasin')}, r'\bST(E?)\b', 'SAINT$1')"
    )
    df = (
        repartition_evenly(lookup(stores, nearest, ["code_insee_from_gps"], "inner"))
        .selectExpr(*STORE_KEY, *POSITION, "nearest", f"{expanded_name} AS words")
        .selectExpr("*", f"{drop_first_word('words')} AS tail")
        .selectExpr("*", f"{drop_last_word('tail')} AS stem")
    )
    base_columns = df.columns
    for variant in ("tail", "stem"):
        df = materialize(df)
        df = matcher.with_best_by_name(
            df, f"by_{variant}", variant, rules.city_similarity
        )
    candidates_expr = (
        "array_distinct(array_compact(array(nearest, by_tail.place, by_stem.place)))"
    )
    sort_key = struct([f"{NAME_SCORE_EXPR} AS fit", f"-{DISTANCE_KM_EXPR} AS nearness"])
    return (
        df.selectExpr(*base_columns, f"{candidates_expr} AS candidates")
        .selectExpr(
            "*", f"array_max(transform(candidates, place -> {sort_key})) AS best"
        )
        .selectExpr(
            "* EXCEPT (best, nearest)",
            "best.fit AS best_fit",
            "-best.nearness AS best_km",
            f"{haversine_km(POSITION, CENTRE.of('nearest'))} AS nearest_km",
        )
    )


def _with_match_metrics(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", f"{NAME_SCORE_EXPR} AS fit", f"{DISTANCE_KM_EXPR} AS km")


def select_best_match(candidates: DataFrame, model: Model) -> DataFrame:
    """Select the most likely commune and its `probability` for each row of `with_candidates`."""
    pairs = candidates.selectExpr(
        "* EXCEPT (candidates)", "explode(candidates) AS place"
    )
    # Prune communes farther away than the best name match: they win on neither name nor distance.
    pairs = _with_match_metrics(pairs).filter(f"km <= best_km + {MARGIN_KM}")
    scored = CLASSIFIER.with_chances(pairs, model).selectExpr(
        *STORE_KEY, "place.code_insee", "chances[1] AS probability", "fit", "km"
    )
    order_by = ["-probability", "-fit", "km", "code_insee"]
    return first_per_key(scored, STORE_KEY, order_by).drop("fit", "km")


def train_and_match(
    stores: DataFrame,
    clean_communes: DataFrame,
    reviews: DataFrame,
    train_cutoff: datetime,
    warehouse: Warehouse,
) -> DataFrame:
    """Match each store to a commune using a model trained on reviews before `train_cutoff`.

    The model is saved, and its accuracy on the later reviews is recorded.
    """
    candidates = materialize(with_candidates(stores, clean_communes))
    commune_lookup = _normalize_commune_names(clean_communes).selectExpr(
        "code_insee AS proposal", "struct(*) AS place"
    )
    labels = reviews.filter("is_correct IS NOT NULL").withColumnsRenamed(
        {"id": "magasin_id", "code_insee": "proposal"}
    )
    is_train = f"reviewed_at < {literal(train_cutoff)}"

    train_df = lookup(labels.filter(is_train), commune_lookup, ["proposal"], "inner")
    train_df = _with_match_metrics(lookup(train_df, candidates, STORE_KEY, "inner"))
    model = CLASSIFIER.train(train_df, "is_correct")
    CLASSIFIER.save(warehouse, model)

    matches = materialize(select_best_match(candidates, model))
    eval_df = lookup(
        labels.filter(f"is_correct AND NOT {is_train}"), matches, STORE_KEY, "inner"
    )
    CLASSIFIER.record_quality(
        warehouse, "accuracy", compute_accuracy(eval_df, "code_insee = proposal")
    )
    return matches
