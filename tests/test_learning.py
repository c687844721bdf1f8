"""Test model quality on holdout labels and check that those labels do not leak into training."""

from __future__ import annotations

from collections import Counter
from statistics import mean

import pytest

from storeatlas.learning import anomaly_level, commune_match, duplicate_scores
from storeatlas.queries import build_store_chain, learned
from storeatlas.sources.warehouse import Warehouse
from storeatlas.stores.staging import filter_by_source
from tests.odd_world import generate_edge_case_tables
from tests.support import SqlModel, assert_same_rows, to_sorted_tuples, write_inputs

LATER_REVIEWS_FILTER = "reviewed_at >= '2025-10-01 00:00:00+00'"


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def validated(spark, folder):
    return build_store_chain(spark, folder).validated


def read_recorded_quality(warehouse: Warehouse) -> tuple[float, int]:
    (quality,) = to_sorted_tuples(
        warehouse["model_quality"].read().select("value", "examples")
    )
    return quality


def test_duplicate_scores(spark, folder, validated):
    warehouse = Warehouse(spark)
    scores_df = learned.learned_duplicate_scores(spark, folder, warehouse.folder)
    probabilities = {row[:2]: row[2] for row in to_sorted_tuples(scores_df)}
    reviews = SqlModel(folder).select(
        f"SELECT th_id, gi_id, same_store FROM pair_reviews WHERE {LATER_REVIEWS_FILTER}"
    )
    positives, negatives = (
        [
            probabilities[row[:2]]
            for row in to_sorted_tuples(reviews)
            if row[:2] in probabilities and row[2] is label
        ]
        for label in (True, False)
    )
    roc_auc = mean(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    assert roc_auc >= 0.88
    assert read_recorded_quality(warehouse) == (
        pytest.approx(roc_auc, abs=0.005),
        len(positives) + len(negatives),
    )

    saved_model = duplicate_scores.CLASSIFIER.load(warehouse)
    rescored_df = duplicate_scores.score(
        duplicate_scores.build_pair_features(scores_df, validated), saved_model
    )
    assert_same_rows(rescored_df, scores_df)


def test_commune_match(spark, folder):
    warehouse = Warehouse(spark)
    predictions = {
        r[:2]: r[2]
        for r in to_sorted_tuples(
            learned.learned_commune_match(spark, folder, warehouse.folder)
        )
    }
    reviews = SqlModel(folder).select(
        f"SELECT source_system, id, code_insee FROM commune_reviews WHERE is_correct AND {LATER_REVIEWS_FILTER}"
    )
    is_correct = [
        predictions[row[:2]] == row[2]
        for row in to_sorted_tuples(reviews)
        if row[:2] in predictions
    ]
    assert mean(is_correct) >= 0.88
    assert read_recorded_quality(warehouse) == (
        pytest.approx(mean(is_correct)),
        len(is_correct),
    )
    assert commune_match.CLASSIFIER.load(warehouse).numFeatures == len(
        commune_match.CLASSIFIER.features
    )


def test_anomaly_level(spark, folder, validated):
    warehouse = Warehouse(spark)
    predictions = to_sorted_tuples(
        learned.learned_gps_anomaly_level(spark, folder, warehouse.folder)
    )
    th_df, gi_df = (
        anomaly_level.select_source_columns(filter_by_source(validated, source))
        for source in ("TH", "GI")
    )
    labels = dict(to_sorted_tuples(gi_df.select("magasin_id", "level")))
    (majority_class,), _ = Counter(to_sorted_tuples(th_df.select("level"))).most_common(
        1
    )[0]
    accuracy = mean(level == labels[store_id] for store_id, level, _ in predictions)
    assert accuracy >= mean(level == majority_class for level in labels.values()) + 0.15
    assert read_recorded_quality(warehouse) == (pytest.approx(accuracy), len(labels))

    classifier = anomaly_level.CLASSIFIER
    saved_artifacts = classifier.load(warehouse), classifier.load_table(
        warehouse, "cities"
    )
    assert_same_rows(
        anomaly_level.predict(gi_df.drop("level"), *saved_artifacts), predictions
    )


@pytest.fixture(scope="module")
def contradicted_dir(tmp_path_factory) -> str:
    """Write the edge-case tables in reverse row order, with every holdout label flipped."""
    tables = {name: rows[::-1] for name, rows in generate_edge_case_tables().items()}
    for name in ("pair_reviews", "commune_reviews"):
        tables[name] = [
            (
                *row[:-2],
                row[-2] if row[-1] < learned.TRAINED_UNTIL else not row[-2],
                row[-1],
            )
            for row in tables[name]
        ]
    return write_inputs(tmp_path_factory.mktemp("contradicted"), tables)


@pytest.mark.parametrize(
    ("query", "keys"),
    [
        (
            learned.learned_commune_match,
            "SELECT source_system, magasin_id FROM nearest_commune",
        ),
        (
            learned.learned_duplicate_scores,
            "SELECT th_id, gi_id FROM confirmed_duplicate_pairs UNION"
            " SELECT th_id, gi_id FROM pair_reviews"
            " SEMI JOIN comparable_stores th ON th.source_system = 'TH' AND th.id = th_id"
            " SEMI JOIN comparable_stores gi ON gi.source_system = 'GI' AND gi.id = gi_id",
        ),
    ],
    ids=["commune_match", "duplicate_scores"],
)
def test_edge_case_rows_are_scored_independently_of_holdout_labels(
    spark, odd_dir, contradicted_dir, query, keys
):
    model = SqlModel(odd_dir)
    model.result("confirmed_duplicate_pairs")
    scored_rows = to_sorted_tuples(query(spark, odd_dir))
    assert_same_rows([row[:2] for row in scored_rows], model.select(keys))
    assert all(None not in row for row in scored_rows)
    assert to_sorted_tuples(query(spark, contradicted_dir)) == scored_rows
