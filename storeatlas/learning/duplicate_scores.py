"""Score TH/GI store pairs as duplicates with a model trained on manual review labels."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Model
from pyspark.sql import DataFrame

from storeatlas.functions.geo import POSITION, haversine_km
from storeatlas.functions.sql import literal
from storeatlas.functions.text import extract_brand, normalize_name, similarity
from storeatlas.learning.models import Classifier, area_under_roc
from storeatlas.operators.skew import lookup
from storeatlas.session import materialize
from storeatlas.sources.warehouse import Warehouse
from storeatlas.stores.duplicates import prepare_for_matching, with_both_stores
from storeatlas.stores.validation import CORRECTED_POSITION, DECLARED_POSITION

PAIR_KEY = ("th_id", "gi_id")

# Pairs at or above this probability are classified as duplicates.
MIN_PROBABILITY = 0.9

FEATURES = {
    "name_similarity": similarity("th.name", "gi.name"),
    "word_similarity": similarity("th_words", "gi_words"),
    "brand_similarity": similarity(
        extract_brand("th_words"), extract_brand("gi_words")
    ),
    "one_extends_other": "contains(th_words, gi_words) OR contains(gi_words, th_words)",
    "same_digits": r"regexp_replace(th.name, r'\D', '') = regexp_replace(gi.name, r'\D', '')",
    "declared_km": haversine_km(DECLARED_POSITION.of("th"), DECLARED_POSITION.of("gi")),
    "corrected_km": haversine_km(POSITION.of("th"), POSITION.of("gi")),
    "same_commune": "th.code_insee_from_name = gi.code_insee_from_name",
    "positions_corrected": "int(th.coords_corrigees) + int(gi.coords_corrigees)",
    "position_doubt": "greatest(th.doubt, gi.doubt)",
}
CLASSIFIER = Classifier("duplicate_scores", tuple(FEATURES))


def build_pair_features(pairs: DataFrame, validated: DataFrame) -> DataFrame:
    """Compute `FEATURES` for each distinct pair whose stores are both in `validated`."""
    stores = prepare_for_matching(
        validated,
        CORRECTED_POSITION,
        *DECLARED_POSITION,
        "code_insee_from_name",
        "coords_corrigees",
    )
    return (
        with_both_stores(pairs.selectExpr(*PAIR_KEY).distinct(), stores)
        .selectExpr(
            "*",
            *(
                f"{normalize_name(f'{side}.name')} AS {side}_words"
                for side in ("th", "gi")
            ),
        )
        .selectExpr(
            *PAIR_KEY, *(f"{expr} AS {name}" for name, expr in FEATURES.items())
        )
    )


def score(features: DataFrame, model: Model) -> DataFrame:
    """Return `probability` and `is_duplicate` for each row of `build_pair_features`."""
    return (
        CLASSIFIER.with_chances(features, model)
        .selectExpr(*PAIR_KEY, "chances[1] AS probability")
        .selectExpr("*", f"probability >= {literal(MIN_PROBABILITY)} AS is_duplicate")
    )


def train_and_score(
    validated: DataFrame,
    pairs: DataFrame,
    reviews: DataFrame,
    train_cutoff: datetime,
    warehouse: Warehouse,
) -> DataFrame:
    """Score `pairs` and all reviewed pairs using a model trained on reviews before `train_cutoff`.

    The model is saved, and its ROC AUC on the later reviews is recorded.
    """
    all_pairs = pairs.selectExpr(*PAIR_KEY).union(reviews.selectExpr(*PAIR_KEY))
    features = materialize(build_pair_features(all_pairs, validated))
    labels = reviews.filter("same_store IS NOT NULL")
    is_train = f"reviewed_at < {literal(train_cutoff)}"

    model = CLASSIFIER.train(
        lookup(labels.filter(is_train), features, PAIR_KEY, "inner"), "same_store"
    )
    CLASSIFIER.save(warehouse, model)

    scores = materialize(score(features, model))
    eval_df = lookup(labels.filter(f"NOT {is_train}"), scores, PAIR_KEY, "inner")
    auc = area_under_roc(eval_df, "probability", "same_store")
    CLASSIFIER.record_quality(warehouse, "area_under_roc", auc)
    return scores
