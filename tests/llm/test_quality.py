from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from storeatlas.llm import attention, quality, queries
from storeatlas.llm.passages import extract_passage_features
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
)

LABELS_SCHEMA = "doc_id long, quality int"

# Synthetic low-quality text.
SPAM_TEXT = "BUY!! NOW$$$ " * 170


def held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def generate_document(seed: int, include_spam: bool) -> str:
    prefix_words = random.Random(seed).randrange(1000)
    return (
        generate_text(prefix_words, seed)
        + SPAM_TEXT * include_spam
        + generate_text(1000 - prefix_words, -seed)
    )


@pytest.fixture(scope="module")
def model(spark):
    train_df = make_documents_df(
        spark,
        [(100 + n, generate_document(n, n % 3 == 0)) for n in range(90)]
        + EDGE_CASE_ROWS[:4],
    )
    labels = [(100 + n, int(n % 3 > 0)) for n in range(90)]
    labels += [(0, 1), (1, 1), (1, 0), (2, None), (None, 0), (5000, 0)]
    return quality.fit_classifier(
        train_df, spark.createDataFrame(labels, LABELS_SCHEMA)
    )


def test_gradients_equal_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = attention.init_weights(
        3, attention.TrainingConfig(encoding=4, attention=2), rng
    )
    weights = {
        name: rng.normal(size=value.shape) for name, value in initial_weights.items()
    }
    instances = rng.normal(size=(7, 3))
    bounds = np.array([0, 1, 4, 7])
    labels = np.array([1, 0, 1])

    def loss(name, step):
        scores = attention.forward(
            weights | {name: weights[name] + step}, instances, bounds
        ).scores
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, grad in attention.compute_gradients(
        weights, instances, bounds, labels
    ).items():
        step = 1e-6 * rng.normal(size=grad.shape)
        assert loss(name, step) - loss(name, -step) == pytest.approx(
            2 * (grad * step).sum(), 1e-4
        )


def test_features_are_independent_of_other_texts_in_batch():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        SPAM_TEXT,
        generate_text(90_000, 1),
    ]
    batch_features, _ = extract_passage_features(pa.array(texts))
    assert np.isfinite(batch_features).all()
    assert np.array_equal(
        batch_features,
        np.vstack([extract_passage_features(pa.array([text]))[0] for text in texts]),
    )


def test_attention_detects_spam_passage_even_at_document_end(spark, model):
    rows = [
        (0, generate_document(500, False)),
        (1, generate_document(501, True)),
        (2, generate_text(1500, 7) + SPAM_TEXT),
    ]
    clean, embedded_spam, trailing_spam = sorted(
        quality.score_documents(make_documents_df(spark, rows), model).collect()
    )
    assert clean.score > 0.8 and embedded_spam.score < 0.2 and trailing_spam.score < 0.5
    assert sum(trailing_spam.attention[-3:]) > 0.5 and sum(
        trailing_spam.attention
    ) == pytest.approx(1)


def test_edge_case_rows_are_scored_and_filtered_by_threshold(spark, model):
    input_df = make_documents_df(spark, [*EDGE_CASE_ROWS, (99, SPAM_TEXT)])
    scores = quality.score_documents(input_df, model).collect()
    assert len(scores) == len(EDGE_CASE_ROWS) + 1 and all(
        0 <= row.score <= 1 for row in scores
    )
    filtered_df = quality.drop_low_quality(input_df, model)
    assert filtered_df.columns == input_df.columns
    assert filtered_df.count() == sum(row.score >= 0.5 for row in scores) < len(scores)


@pytest.mark.parametrize("bound", [{"max_documents": 1}, {"max_passages": 1}])
def test_training_sample_respects_size_limits(spark, bound):
    texts = [generate_text(50, 1), SPAM_TEXT[:500]]
    labels_df = spark.createDataFrame([(0, 1), (1, 0)], LABELS_SCHEMA)
    classifier = quality.fit_classifier(
        make_documents_df(spark, enumerate(texts)),
        labels_df,
        training=attention.TrainingConfig(steps=1),
        **bound,
    )
    assert any(
        np.allclose(classifier.centre, passage)
        for passage in extract_passage_features(pa.array(texts))[0]
    )


def test_model_without_labels_returns_neutral_score(spark):
    untrained_model = quality.fit_classifier(
        make_documents_df(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert (
        quality.score_documents(make_documents_df(spark, [(1, "a")]), untrained_model)
        .first()
        .score
        == 0.5
    )
    assert (
        quality.score_documents(make_documents_df(spark, []), untrained_model).collect()
        == []
    )


def test_query_is_accurate_on_held_out_set_without_label_leakage(
    spark, tmp_path, corpus_dir
):
    labels = pq.read_table(f"{corpus_dir}/labels.parquet").to_pylist()
    # Flip the held-out labels so that any leakage into training would degrade accuracy.
    flipped_labels = [
        row | {"quality": row["quality"] ^ held_out(row["doc_id"])} for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{corpus_dir}/documents.parquet")
    predictions = {
        row.doc_id: row for row in queries.score_quality(spark, str(tmp_path)).collect()
    }
    assert predictions == {
        row.doc_id: row for row in queries.score_quality(spark, corpus_dir).collect()
    }
    assert all(row.held_out == held_out(doc_id) for doc_id, row in predictions.items())
    held_out_labels = [row for row in labels if held_out(row["doc_id"])]
    assert (
        np.mean(
            [
                predictions[row["doc_id"]].predicted == row["quality"]
                for row in held_out_labels
            ]
        )
        > 0.95
    )
