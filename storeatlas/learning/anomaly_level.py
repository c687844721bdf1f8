"""Predict GPS anomaly severity using another, already validated feed as training data.

City locations are estimated from that feed's accurately located stores. Only their names,
declared positions and severity levels are used, never the commune list.
"""

from __future__ import annotations

from pyspark.ml import Model
from pyspark.sql import DataFrame

from storeatlas.functions.geo import POSITION, has_whole_degree, haversine_km
from storeatlas.functions.sql import exprs, literal_list
from storeatlas.functions.text import (
    extract_city,
    normalize_name,
    drop_first_word,
    drop_last_word,
)
from storeatlas.learning.models import Classifier, compute_accuracy
from storeatlas.operators.grid import cell_id_expr
from storeatlas.operators.skew import lookup
from storeatlas.rules import SEVERITY_LEVELS
from storeatlas.session import materialize
from storeatlas.sources.warehouse import Warehouse
from storeatlas.stores.validation import DECLARED_POSITION

LEVELS = f"array({literal_list(SEVERITY_LEVELS)})"

# Cities with the same name are distinct if they fall in different grid cells of this size.
NAMESAKE_CELL_KM = 150.0

# A store within 1 km of its commune's centre estimates that centre better than one within 10 km.
LEVEL_WEIGHT_EXPR = "CASE level WHEN 'OK' THEN 20 WHEN 'MINEURE' THEN 1 END"

NUM_FOLDS = 5

CLASSIFIER = Classifier(
    "gps_anomaly_level",
    (
        "by_tail.km",
        "by_tail.support",
        "by_stem.km",
        "length(city)",
        "length(city) - length(tail)",
        "try_divide(length(stem), length(city))",
        has_whole_degree(),
    ),
    classes=len(SEVERITY_LEVELS),
)


def select_source_columns(validated: DataFrame) -> DataFrame:
    """Select the original feed values and the severity `level` of validated stores."""
    position_exprs = (
        f"{declared} AS {name}" for declared, name in zip(DECLARED_POSITION, POSITION)
    )
    return validated.selectExpr(
        "magasin_id", "nom_magasin", *position_exprs, "niveau_anomalie_gps AS level"
    )


def _with_name_variants(stores: DataFrame) -> DataFrame:
    tail_expr = f"{drop_first_word(normalize_name('nom_magasin'))} AS tail"
    parsed = stores.selectExpr("*", f"{extract_city('nom_magasin')} AS city", tail_expr)
    return parsed.selectExpr("*", f"{drop_last_word('tail')} AS stem")


def _estimate_city_locations(train_df: DataFrame) -> DataFrame:
    """Estimate out-of-fold city centroids for each name and `fold`; fold -1 uses all stores."""
    weighted_means = (
        f"sum(weight * {column}) / sum(weight) AS {column}" for column in POSITION
    )
    return (
        train_df.selectExpr(
            "tail",
            *POSITION,
            f"{LEVEL_WEIGHT_EXPR} AS weight",
            f"{cell_id_expr(POSITION, NAMESAKE_CELL_KM)} AS cell",
            f"explode(array_remove(sequence(-1, {NUM_FOLDS - 1}), fold)) AS fold",
        )
        .filter("tail IS NOT NULL AND weight IS NOT NULL")
        .groupBy("tail", "fold", "cell")
        .agg(*exprs(*weighted_means, "sum(weight) AS support"))
        .groupBy("tail", "fold")
        .agg(*exprs("collect_list(struct(latitude, longitude, support)) AS sites"))
    )


def _with_distances(stores: DataFrame, cities: DataFrame) -> DataFrame:
    # Round to metres so that floating-point summation order cannot change the trained model.
    km = f"round({haversine_km(POSITION, POSITION.of('site'))}, 3)"
    nearest = f"array_min(transform(sites, site -> struct({km} AS km, site.support AS support)))"
    for variant in ("tail", "stem"):
        joined = lookup(
            stores, cities.toDF(variant, "fold", "sites"), [variant, "fold"]
        )
        stores = joined.selectExpr(*stores.columns, f"{nearest} AS by_{variant}")
    return stores


def predict(stores: DataFrame, model: Model, cities: DataFrame) -> DataFrame:
    """Return each store's `predicted_level` and `probability`, using only its name and position."""
    inputs = _with_name_variants(
        stores.selectExpr("magasin_id", "nom_magasin", *POSITION, "-1 AS fold")
    )
    return CLASSIFIER.with_chances(_with_distances(inputs, cities), model).selectExpr(
        "magasin_id",
        f"{LEVELS}[int(array_position(chances, array_max(chances))) - 1] AS predicted_level",
        "array_max(chances) AS probability",
    )


def train_and_predict(
    train_df: DataFrame, test_df: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Train on `train_df` and predict on `test_df`, both outputs of `select_source_columns`.

    Training distances use out-of-fold city locations, so each store is treated as unseen data.
    The model is saved, and the labels in `test_df` are used only to record its accuracy.
    """
    fold_expr = f"pmod(hash(nom_magasin, latitude, longitude), {NUM_FOLDS}) AS fold"
    train_df = materialize(_with_name_variants(train_df).selectExpr("*", fold_expr))
    cities = materialize(_estimate_city_locations(train_df))
    model = CLASSIFIER.train(
        _with_distances(train_df, cities), f"array_position({LEVELS}, level) - 1"
    )
    CLASSIFIER.save(warehouse, model, cities=cities)

    predictions = materialize(predict(test_df, model, cities))
    eval_df = predictions.join(test_df, "magasin_id")
    CLASSIFIER.record_quality(
        warehouse, "accuracy", compute_accuracy(eval_df, "predicted_level = level")
    )
    return predictions
