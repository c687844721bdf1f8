"""Document quality classifier using attention-based multiple-instance learning.

Each document is a bag of passages. Every passage in the text is encoded, the encodings are pooled
with gated attention, and the result is scored. The model is trained on a bounded sample of
documents using only document-level labels. Scoring is a single pass with no shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeatlas.llm.attention import AttentionModel, TrainingConfig
from storeatlas.llm.batches import (
    sizes_to_offsets,
    map_column,
    unique_column_name,
    sanitized_text,
)
from storeatlas.llm.passages import (
    NUM_FEATURES,
    PASSAGE_BYTES,
    extract_passage_features,
)

MAX_TRAINING_DOCUMENTS = 20_000
MAX_TRAINING_PASSAGES = 100_000
THRESHOLD = 0.5


def fit_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_passages: int = MAX_TRAINING_PASSAGES,
    training: TrainingConfig = TrainingConfig(),
) -> AttentionModel:
    """Train a model to predict `quality` (0 or 1) from text alone, using `labels` by `doc_id`.

    The training sample is selected by a hash of the id and is capped at `max_documents` whole
    documents and `max_passages` total passages. Null labels and ids are ignored, and multiple
    labels for the same id are averaged. If there are no labels, every text scores 0.5.
    """

    def build_bags(texts: pa.Array) -> list[pa.Array]:
        features, offsets = extract_passage_features(texts)
        return [pa.ListArray.from_arrays(NUM_FEATURES * offsets, features.ravel())]

    texts = documents.select("doc_id", sanitized_text().alias("text"))
    training_docs = texts.join(
        F.broadcast(
            _sample_training_documents(texts, labels, max_documents, max_passages)
        ),
        "doc_id",
    )
    passthrough_cols = ["label", F.xxhash64("doc_id", "text").alias("lot")]
    sample = map_column(
        training_docs, F.col("text"), build_bags, "bag array<float>", passthrough_cols
    ).toArrow()
    sample = sample.sort_by("lot")
    return AttentionModel.fit(
        pc.list_flatten(sample["bag"]).to_numpy().reshape(-1, NUM_FEATURES),
        sizes_to_offsets(
            pc.list_value_length(sample["bag"]).to_numpy() // NUM_FEATURES
        ),
        sample["label"].to_numpy(),
        training,
    )


def score_documents(documents: DataFrame, model: AttentionModel) -> DataFrame:
    """Return `doc_id`, `score` and per-passage `attention` weights for every row.

    The score estimates the probability of label 1. A null or empty text is treated as one empty
    passage.
    """

    def score_batch(texts: pa.Array) -> list:
        features, offsets = extract_passage_features(texts)
        result = model.apply(features, offsets)
        return [result.scores, pa.ListArray.from_arrays(offsets, result.attention)]

    return map_column(
        documents,
        sanitized_text(),
        score_batch,
        "score double, attention array<double>",
    )


def drop_low_quality(
    documents: DataFrame, model: AttentionModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score at least `threshold`, preserving all input columns."""

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        return [model.apply(*extract_passage_features(texts)).scores]

    score_col = unique_column_name(documents, "score")
    scored = map_column(
        documents, sanitized_text(), score_batch, f"{score_col} double", ["*"]
    )
    return scored.filter(F.col(score_col) >= threshold).drop(score_col)


def _sample_training_documents(
    texts: DataFrame, labels: DataFrame, max_documents: int, max_passages: int
) -> DataFrame:
    """Return the `doc_id` and `label` of the documents sampled for training."""
    avg_labels = labels.groupBy("doc_id").agg(
        F.avg(F.col("quality").cast("double")).alias("label")
    )
    num_passages = F.greatest(F.lit(1), F.ceil(F.octet_length("text") / PASSAGE_BYTES))
    candidates = (
        texts.groupBy("doc_id")
        .agg(F.sum(num_passages).alias("passages"))
        .join(avg_labels.filter("label IS NOT NULL"), "doc_id")
        .filter(F.col("passages") <= max_passages)
    )
    sample = candidates.orderBy(F.xxhash64("doc_id")).limit(max_documents).toArrow()
    capped_sample = sample.filter(
        np.cumsum(sample["passages"].to_numpy()) <= max_passages
    )
    return texts.sparkSession.createDataFrame(capped_sample, candidates.schema).drop(
        "passages"
    )
